"""Movies that share buckets of common keywords."""

import random

from reelstar.plans import similarity


def test_buckets_in_parts_give_the_same_pairs(spark, monkeypatch):
    # Few keywords in all, so that most movies meet in some bucket though few are similar.
    draw = random.Random(5)
    words = [f"k{i}" for i in range(25)]
    rows = [(i, draw.sample(words, draw.randint(3, 9))) for i in range(300)]
    movies = spark.createDataFrame(rows, "tmdb_id bigint, keywords array<string>")
    whole = sorted(map(tuple, similarity.similar_movies(movies).collect()))
    monkeypatch.setattr(similarity, "BUCKET_ROWS", 7)
    assert sorted(map(tuple, similarity.similar_movies(movies).collect())) == whole
    sets = {i: set(kw) for i, kw in rows}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert all(exact[a, b] == j >= 0.5 for a, b, j in whole)
    strong = {pair for pair, j in exact.items() if j >= 0.6}
    assert len(strong & {(a, b) for a, b, _ in whole}) >= 0.9 * len(strong) > 0
