"""Empty tables, long broken texts, hot groups and clashing names. All texts, and the secrets in them, are made up here."""

import itertools
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstar.llm import language, personal_data, pieces, secret_scan, shingle_join, toxicity
from reelstar.sources.tables import write_table

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the river runs to the sea and it carries sand with it that was once a part of the hills"
GERMAN = "der Fluss fließt in das Meer und er trägt den Sand mit sich der einmal ein Teil der Berge war"


def _seconds(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_languages_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    model = language.fit_text_model(docs)
    pages = spark.createDataFrame([(1, "http://a.example", "<p>hello there")], "page_id bigint, url string, html string")
    assert language.identify_pages(pages.limit(0), model).count() == 0
    assert [r.language for r in language.identify_pages(pages, model).collect()] == [language.OTHER]
    assert language.without_unknown_language(docs).count() == 0


def test_unclosed_tags_take_linear_time(spark):
    docs = spark.createDataFrame([(1, ENGLISH, "en", "s", 1), (2, GERMAN, "de", "s", 1)], DOCS)
    model = language.fit_text_model(docs)
    for part in ("<script>", "<!--", "<a ", "<html "):
        page = f"<p>{ENGLISH}</p>" + part * 100_000
        pages = spark.createDataFrame([(1, "http://a.example", page)], "page_id bigint, url string, html string")
        found = []
        assert _seconds(lambda: found.extend(language.identify_pages(pages, model).collect())) < 30  # quadratic time would take minutes
        assert found[0].text_language == "en"


def _plain_secrets(text):
    spans = []
    for rank, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), rank, rule.kind, m.end()))
    return sorted(spans)


def test_secrets_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["password=", "Token: '", "api_key = ", "AKIA", "ABCDEFGH12345678", "é😀 ", "0123456789abcdef", "deadbeef", "\n", " ", "x", "-----BEGIN RSA PRIVATE KEY-----", "secret"]
    texts = ["".join(rng.choices(parts, k=n)) for n in [1, 5, 20, 60] * 40 + [5000]] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    found = rows.select("id", secret_scan.find_secrets(F.coalesce("text", F.lit(""))).alias("s")).collect()
    assert {r.id: [tuple(s) for s in r.s] for r in found} == {k: _plain_secrets(t) for k, t in enumerate(texts)}


def test_many_secrets_in_one_text_take_linear_time(spark):
    text = "password=abcdef12 " * 100_000
    rows = spark.createDataFrame([(text,)], "text string")
    found = []
    assert _seconds(lambda: found.extend(rows.select(secret_scan.find_secrets(F.col("text")).alias("s")).select(F.size("s").alias("n"), F.col("s")[99_999]["start"].alias("last")).collect())) < 60
    assert tuple(found[0]) == (100_000, 99_999 * 18)


def test_columns_that_differ_only_in_case(spark):
    docs = spark.createDataFrame([(1, "hello a@b.example", 7)], "doc_id bigint, text string, x int")
    encoded = pieces.encode_and_decode(docs.withColumnRenamed("x", "IDS"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = toxicity.with_toxicity(docs.withColumnRenamed("x", "Score"), toxicity.SentenceModel(*toxicity.np.zeros((2, 0)), -5.0))
    spans = personal_data.with_personal_data(docs.withColumnRenamed("x", "Spans"))
    assert (encoded.columns, scored.columns, spans.columns) == (["doc_id", "ids", "decoded"], ["doc_id", "score", "offending"], ["doc_id", "spans"])
    assert encoded.count() == scored.count() == spans.count() == 1


@pytest.mark.parametrize("together", [1024, 16])
def test_a_large_group_of_near_copies(spark, monkeypatch, together):
    monkeypatch.setattr(shingle_join, "_TOGETHER", together)
    rng = random.Random(6)
    texts, words = [], [f"w{k}" for k in range(60)]
    for _ in range(200):  # copies drift apart: neighbours are linked, the ends are not
        if rng.random() < 0.1:
            words = [f"w{k}" for k in range(60)]
        words = [*words]
        words[rng.randrange(60)] = f"v{rng.randrange(9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert {r.doc_id: r.component_id for r in shingle_join.near_duplicate_groups(docs).collect()} == dict(enumerate(root))


def test_the_whole_pipeline(spark, scratch):
    """Unknown languages, near copies and personal data go; the rest is encoded and decodes to itself."""
    rng = random.Random(8)
    rows = []
    for k in range(60):
        lang, words = ("en", ENGLISH.split()) if k % 2 else ("de", GERMAN.split())
        rows.append((k, " ".join(rng.choices(words, k=40)), lang, f"s{k % 3}", 0))
    rows += [(100, rows[1][1], "en", "s1", 0), (101, "0 1 2 3", "en", "s1", 0), (102, None, None, None, None), (103, rows[3][1] + " mail jo@site.example", "en", "s2", 0)]
    write_table(spark.createDataFrame(rows, DOCS), f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in found}
    assert not kept & {100, 101, 102} and len(kept) > 30
    texts = {r[0]: r[1] for r in rows}
    assert all(r.decoded == texts[r.doc_id] for r in found if r.doc_id < 100)
    write_table(spark.createDataFrame([], DOCS), f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
