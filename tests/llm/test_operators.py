"""Every operator on small rows made up here, against brute force, a round trip or the library it has to match."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstar.llm import language, mixing, near_vectors, personal_data, pieces, secret_scan, shingle_join, token_blocks, toxicity, vector_search

DOCS = "doc_id bigint, text string, lang string, source string, ids int"
WORDS = [f"w{k}" for k in range(60)]
# Made-up texts: an original, near and exact copies, odd and missing ones.
TEXTS = [
    " ".join(WORDS), " ".join([*WORDS[:59], "other"]), " ".join(WORDS), " ".join(reversed(WORDS)), "", None, "one", "One", " \n ", "two words",
    "é ﬁ 日本 😀\t\x01 ▁x  y\n\nz <|endoftext|> don't", "x" * 3000, "the " * 2000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "en", None if k % 3 else "s", 1) for k, t in enumerate(TEXTS)], DOCS)


def _groups(sets, percent):
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and 100 * common >= percent * union:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_shingle_join_finds_all_links(docs, words, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    sets = {k: shingles(t) for k, t in enumerate(TEXTS)}
    rows = shingle_join.near_duplicate_groups(docs, shingle_join.ShingleJoin(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), c) for k, c in _groups(sets, percent).items()}


def test_linked_sets_share_a_signature_when_all_shingles_are_frequent():
    random, join = np.random.default_rng(1), shingle_join.ShingleJoin(percent=80)
    for size in (3, 20, 24, 30, 100, 700):
        a = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64))
        b = a[join.may_miss(len(a)) :]
        levels = lambda x: np.full(len(x), 20, np.uint8)
        assert np.intersect1d(shingle_join.signatures(a, levels(a), 5, join), shingle_join.signatures(b, levels(b), 5, join)).size


def test_one_row_of_each_group_stays(docs):
    kept = shingle_join.one_of_each_group(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 9, 10, 11, 12]


def test_piece_ids_are_the_librarys(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.PieceCodec(open(path, "rb").read()).library
    for row in pieces.encode_and_decode(docs, path).collect():
        expected = library.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (expected, library.decode(expected))


def test_token_blocks_round_trip(docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_blocks.Tokenizer.from_file(path)
    token_blocks.write_token_blocks(docs, scratch, path, end_id=1)
    start = 0
    for row in sorted(token_blocks.read_token_blocks(docs.sparkSession, scratch).collect(), key=lambda r: r.doc_id):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1])
        start += len(ids)


def test_documents_are_read_by_id(spark, scratch):
    # Made-up texts; id 7 occurs twice and one id is missing.
    rows = [(None, "none"), (7, "a b"), (7, "c"), *((k, f"text {k} " * (k % 5)) for k in range(10, 900))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.write_token_blocks(spark.createDataFrame(rows, "doc_id bigint, text string"), scratch, path, end_id=1)
    wanted = [7, 8, 10, 500, 899, 5000]
    every = [tuple(r) for r in token_blocks.read_token_blocks(spark, scratch).collect() if r.doc_id in wanted]
    found = [tuple(r) for r in token_blocks.read_documents(spark, scratch, wanted).collect()]
    assert sorted(found) == sorted(every) and sorted(r[0] for r in found) == [7, 7, 10, 500, 899]


@pytest.mark.parametrize("values", [[], [7], [3, 3, 9], list(range(0, 9000, 3)), [-(1 << 62), 0, 1 << 62]])
def test_rising_sequence_gives_back_its_values(values):
    held = token_blocks.RisingSequence.from_bytes(token_blocks.RisingSequence.of(np.array(values, np.int64)).to_bytes())
    assert held.values().tolist() == values
    assert [held.select(k) for k in range(len(values))] == values


def test_personal_data_spans_and_masks():
    # Made-up contact data and a published test card number.
    text = "Mail a.b@c.example, call +44 20 7946 0958, card 4111 1111 1111 1111, not 4111111111111112, host 10.0.0.255 or 10.0.0.256"
    spans = personal_data.find_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    assert personal_data.masked(text, spans, 0.5).startswith("Mail [email], call [phone], card [card], not 4111111111111112")
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []


def test_bank_accounts_are_found_as_printed():
    # Published example accounts; the one that ends in 01 is made up and fails its checksum.
    accounts = ["DE89 3704 0044 0532 0130 00", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]
    text = "Pay {} or {} FROM {} NOW, ROOM AB12 {} then {}; not DE89 3704 0044 0532 0130 01".format(*accounts)
    spans = [s for s in personal_data.find_spans(text) if s.kind == "iban"]
    assert [text[s.start : s.end] for s in spans] == accounts
    assert personal_data.masked(text, spans, 0.5) == "Pay [iban] or [iban] FROM [iban] NOW, ROOM AB12 [iban] then [iban]; not DE89 3704 0044 0532 0130 01"
    grouped = "AB12 " + accounts[0]
    assert personal_data.masked(grouped, personal_data.find_spans(grouped), 0.5) == "AB12 [iban]"


def test_secret_scan_reads_each_content_once(spark, scratch):
    # Made-up secrets.
    rows = [(1, 'é token = "abcdef123"'), (2, 'é token = "abcdef123"'), (3, None), (4, "AKIA" + "A1" * 8), (5, "0123456789abcdef01234567")]
    versions = spark.createDataFrame(rows, "path int, text string")
    for _ in range(2):
        found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_versions(versions, scratch, "path").collect()}
        assert found == {1: [("assign", 2, 20)], 2: [("assign", 2, 20)], 3: [], 4: [("access", 0, 20)], 5: [("hex", 0, 24)]}
    assert spark.read.parquet(scratch).count() == 4


def test_mix_meets_its_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'abcd' text", "if(id % 3 = 0, 'a', null) source")
    mixed = mixing.mix_sources(docs, weights={"a": 3.0, None: 1.0}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert counts["a"] == pytest.approx(4500, rel=0.08) and counts[None] == pytest.approx(1500, rel=0.12)


def test_language_by_text_and_by_host(spark):
    rows = [(k, t, l, l) for k, (t, l) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    docs = spark.createDataFrame([*rows, (90, "x", "de", "de"), (91, "12 34", "en", "en"), (92, None, None, None)], "doc_id int, text string, lang string, source string")
    found = language.identify_languages(docs, language.fit_text_model(docs), "text", docs["lang"], [docs["source"]], "doc_id")
    found = {r.doc_id: r.language for r in found.collect()}
    assert (found[0], found[1], found[90], found[91], found[92]) == ("en", "de", "de", None, None)
    assert {r.doc_id for r in language.without_unknown_language(docs).collect()} == {*range(40), 90}


def test_texts_in_no_known_language_are_left_out(spark):
    # Made-up sentences of common words; the Polish, Russian and random ones claim to be English.
    random = np.random.default_rng(5)
    words = {
        "en": "the people of this town have always been free to speak their mind about what they think is right and wrong".split(),
        "de": "die menschen dieser stadt haben immer schon frei gesagt was sie über recht und unrecht denken und nicht geschwiegen".split(),
    }
    known = [(" ".join(random.choice(words[l], 60)), l) for l in ("en", "de") * 150]
    mixed = [(" ".join(random.choice(words["en"] + words["de"], 60)), "en")]
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью."
    noise = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz    "), 1500)) for _ in range(5)]
    rows = [(k, t, l, "host") for k, (t, l) in enumerate([*known, *mixed, *((t, "en") for t in (polish, russian, *noise))])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    model = language.fit_text_model(docs.where("doc_id < 300"))
    for fitted in (model, None):
        assert {r.doc_id for r in language.without_unknown_language(docs, fitted).collect()} == set(range(301))
    pages = docs.where("doc_id >= 299").selectExpr("doc_id page_id", "'http://a.example/' url", "concat('<html lang=en><p>', text, '</p>') html")
    found = {r.page_id: r.language for r in language.identify_pages(pages, model).collect()}
    assert found[299] == "de" and found[300] in ("en", "de") and {found[k] for k in range(301, 308)} == {language.OTHER}


def test_toxic_sentences_are_located():
    # Made-up insults among neutral sentences.
    texts = pa.array([f"Fine day {k}. " + ("You zork! " if k % 4 == 0 else "") + "All good." for k in range(200)])
    model = toxicity.fit_sentence_model(texts, np.array([k % 4 == 0 for k in range(200)], int))
    assert len(model.words) == 2 and model.weights.sum() > 5
    assert len(toxicity.fit_sentence_model(texts, np.zeros(200, int)).words) == 0


def test_toxicity_learns_from_up_to_15000_documents(spark):
    docs = spark.range(14_000).selectExpr("id doc_id", "concat('text ', id) text")
    texts, toxic = toxicity.training_sample(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"), F.lit(True))
    assert len(texts) == len(toxic) == 14_000


def _vectors(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 8))
    rows = [*base, *(base[:10] + 0.05 * random.standard_normal((10, 8))), base[0], np.zeros(8)]
    extra = [(100, None), (101, [1.0, None]), (102, [float("nan")] * 8), (103, [1.0, 2.0])]
    return spark.createDataFrame([*((k, r.tolist()) for k, r in enumerate(rows)), *extra], "vec_id bigint, embedding array<double>"), np.array(rows)


def test_near_vectors_match_brute_force(spark):
    vectors, rows = _vectors(spark)
    units = rows[:-1] / np.linalg.norm(rows[:-1], axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(vectors).collect()}
    assert found == {**dict(enumerate(links.tolist())), 51: 0, 100: 0, 101: 0, 102: 0, 103: 0}


def test_vector_search_matches_brute_force(spark):
    vectors, rows = _vectors(spark)
    whole = np.floor(256 * rows).astype(int)
    found = vector_search.top_matches(vectors, vectors.where("vec_id < 3 or vec_id > 99"), k=4).collect()
    for query in range(3):
        scores = [(-int(s), k) for k, s in enumerate(whole @ whole[query]) if k != query]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(i + 1, k, -s) for i, (s, k) in enumerate(sorted(scores)[:4])]
    assert {r.query_id for r in found} == {0, 1, 2}


def test_vector_search_skips_rows_too_short_for_a_low_cosine(monkeypatch):
    rows = np.concatenate([np.full((10, 4), 100.0), np.full((30, 4), 1.0)])
    multiplied, products = [], vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda q, r: multiplied.append(len(r)) or products(q, r))
    ((query, found, scores),) = vector_search.bucket_matches(np.array([99]), np.full((1, 4), 10.0), np.array([2000.0]), np.arange(40), rows, 5)
    assert (query, found.tolist(), scores.tolist(), multiplied) == (99, [0, 1, 2, 3, 4], [4000] * 5, [10])
