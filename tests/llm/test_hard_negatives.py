"""Hard negatives on small random vectors, against a comparison with every row."""

import numpy as np
import pytest

from reelstar.llm import hard_negatives
from reelstar.llm.hard_negatives import Mining

SCHEMA = "vec_id bigint, label string, embedding array<float>, V array<int>, Score int"


def _expected(rows, anchors, mining, scale=256):
    def sound(row):
        return row[0] is not None and row[1] is not None and row[2] and all(x is not None and np.isfinite(x) for x in row[2])

    whole = [(i, lab, [int(np.floor(scale * float(np.float32(x)))) for x in v]) for i, lab, v, *_ in filter(sound, rows)]
    asked, out = {i: (lab, v) for i, lab, v in whole if i in anchors}, set()
    for a, (lab, v) in asked.items():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if i != a and len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == lab][: mining.positives]:
            fits = [(s, i) for s, i, other in scored if other != lab and mining.least_percent * -ps <= 100 * -s <= mining.most_percent * -ps]
            out |= {(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(fits[: mining.negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 8))
    found = []
    for k in range(900):
        v = centres[k % 6] + random.normal(size=8) * random.choice([0.02, 0.3, 1])
        v *= random.choice([0.1, 1, 1, 3]) / np.linalg.norm(v)
        # A hot label, and close vectors of different labels.
        found.append((k, "hot" if random.random() < 0.4 else "abc"[k % 3], [float(x) for x in v]))
    found += [(900 + k, found[k][1], found[k][2]) for k in range(40)]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [0.0] * 8, [0.5, 0.5], [0.5, 0.4], [0.4, 0.5]]
    found += [(1000 + k, "ab"[k % 2], v) for k, v in enumerate(odd)] + [(1020, None, [1.0] * 8), (1021, "alone", [0.3] * 8)]
    return [(*row, [1], 7) for row in found]


@pytest.mark.parametrize("mining", [Mining(), Mining(positives=2, negatives=3, least_percent=50, most_percent=99)])
def test_equals_a_comparison_with_every_row(spark, rows, monkeypatch, mining):
    monkeypatch.setattr(hard_negatives, "_TASK_COMPONENTS", 2000)
    monkeypatch.setattr(hard_negatives, "_TASK_ANCHORS", 30)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 9 = 0 or vec_id >= 1000"), mining)
    found = [tuple(r) for r in found.collect()]
    anchors = {r[0] for r in rows if r[0] % 9 == 0 or r[0] >= 1000}
    assert len(found) == len(set(found)) and set(found) == _expected(rows, anchors, mining)


def test_narrow_ranges_lose_no_row():
    random = np.random.default_rng(3)
    rows = np.floor(256 * random.normal(size=(5000, 6)))
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths)
    rows, lengths = rows[order], lengths[order]
    bucket = hard_negatives.Bucket(order, np.zeros(5000), rows, lengths)
    for cosine in (0.7, 0.9, 0.999):
        for a in range(50):
            close = np.flatnonzero(bucket.directions @ bucket.directions[a] >= cosine)
            found = bucket.feasible(bucket.directions[a], cosine)
            assert set(close) <= set(found) and len(found) < 5000


def test_no_rows_or_anchors(spark, rows):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows[:20], SCHEMA)
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(some, none).count() == 0
