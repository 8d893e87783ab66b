"""Spelling variants on made-up words, against a comparison of all pairs."""

import collections
import itertools

import numpy as np
import pyarrow as pa
import pytest

from reelstar.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(uses, least_letters, least_uses, times):
    n = {w: c for w, c in collections.Counter(w for w in uses if w and len(w) >= least_letters).items() if c >= least_uses}
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(n, 2):
        if _one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


@pytest.fixture(scope="module")
def uses():
    random = np.random.default_rng(5)
    stems = ["".join(random.choice(list("abcdeéñ"), random.integers(5, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * 200
        for _ in range(12):
            k = random.integers(0, len(stem))
            changed = [stem[:k] + stem[k + 1 :], stem[:k] + "x" + stem[k:], stem[:k] + "y" + stem[k + 1 :]][random.integers(0, 3)]
            words += [changed] * int(random.choice([1, 2, 3, 15, 20, 30]))
            words += [changed[1:]] * 2
    # Repeated letters, ties, a chain of forms, a very long word and a missing one.
    words += ["aaaaaa"] * 3 + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 3 + ["tiesame"] * 2 + ["tiesamea"] * 20 + ["tiesameb"] * 20
    words += ["chained"] * 2 + ["chainedo"] * 20 + ["chainedon"] * 200 + ["chainedone"] * 2000
    return words + ["z" * 70_000] * 2 + ["z" * 69_999] * 2 + [None, ""]


@pytest.mark.parametrize("part_words", [1 << 16, 40])
def test_variants_equal_a_comparison_of_all_pairs(spark, uses, monkeypatch, part_words):
    # Small parts use deeper routes and chunks of large parts.
    monkeypatch.setattr(spelling, "_PART_WORDS", part_words)
    runs = spark.createDataFrame([(w, 1) for w in uses], "word string, N int")
    found = spelling.spelling_variants(runs, least_letters=5)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(uses, 5, 2, 10)


def test_search_in_small_blocks_finds_the_same_pairs(uses, monkeypatch):
    words = pa.array(sorted({w for w in uses if w and len(w) < 100}))
    pairs = lambda: {(int(a), int(b)) for q, w in spelling.near_words(words, words) for a, b in zip(q, w)}
    whole = pairs()
    monkeypatch.setattr(spelling, "_BLOCK", 256)
    assert whole == pairs() != set()


def test_runs_of_letters(spark):
    texts = ["Don't STOP, Élan—naïve x2y", None, "", "ÀÉ ÷×"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS WORD_")
    runs = [(r.doc_id, r.word) for r in spelling.word_runs(docs).collect()]
    assert sorted(runs) == sorted([(0, "don"), (0, "t"), (0, "stop"), (0, "Élan"), (0, "naïve"), (0, "x"), (0, "y"), (3, "ÀÉ"), (3, "÷×")])
    assert [r.word for r in spelling.word_runs(docs, 4).orderBy("word").collect()] == ["naïve", "stop", "Élan"]


def test_nothing_gives_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), times=1)
