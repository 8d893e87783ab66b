"""Components, arrival lateness and rating prediction against brute-force versions."""

import os

import pandas as pd
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.plans import arrival, graph, recommend
from reelstar.sources import RawInputs


def test_components_equal_union_find(spark, data_root):
    credits = RawInputs(spark, os.path.join(data_root, "odd")).credits
    edges = graph.person_movie_edges(credits).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = {}
    for e in edges:
        by_movie.setdefault(e.movie_id, []).append(e.person_id)
    for people in by_movie.values():
        for p in people:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in {e.person_id for e in edges}:
        groups.setdefault(find(p), []).append(p)
    expected = {p: min(members) for members in groups.values() for p in members}
    got = {r.person_id: r.component for r in graph.collaboration_components(graph.person_movie_edges(credits)).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # Made-up credits: people k and k + 1 share movie k for 300 movies; person 999 is alone in movie 500.
    edges = [(k, k + d) for k in range(1, 301) for d in (0, 1)]
    got = graph.collaboration_components(spark.createDataFrame([*edges, (500, 999)], "movie_id bigint, person_id bigint"))
    assert {r.person_id: r.component for r in got.collect()} == {**dict.fromkeys(range(1, 302), 1), 999: 999}


def test_lateness_equals_running_max(spark):
    ts = [100, 50, 200, 200, 150, 10, 300, 299, 5000, 1000]
    df = spark.createDataFrame([(i, 1, 1.0, t) for i, t in enumerate(ts)], schemas.LENS_RATINGS).coalesce(1)
    got = [r.lateness for r in arrival.arrival_lateness(df).orderBy("userId").collect()]
    best, expected = None, []
    for t in ts:
        expected.append(max(0, best - t) if best is not None else 0)
        best = t if best is None else max(best, t)
    assert got == expected
    multi = spark.createDataFrame([(i, 1, 1.0, t) for i, t in enumerate(ts)], schemas.LENS_RATINGS).repartition(1)
    report = {r.lateness_class: r.ratings for r in arrival.late_arrival_report(multi).collect()}
    assert sum(report.values()) == len(ts)


def test_arrival_follows_file_names_not_sizes(spark, scratch):
    # Made-up ratings: a small file that arrives first, then a much larger and newer one.
    for name, times in (("a", range(100)), ("b", range(1000, 21000))):
        rows = spark.createDataFrame([(1, 1, 1.0, t) for t in times], schemas.LENS_RATINGS)
        rows.coalesce(1).write.parquet(f"{scratch}/part={name}")
    stored = spark.read.schema(schemas.LENS_RATINGS).parquet(f"{scratch}/part=a", f"{scratch}/part=b")
    late = arrival.arrival_lateness(arrival.in_arrival_order(stored))
    assert late.count() == 20100 and late.where("lateness > 0").count() == 0


def test_prediction_quality_counts_and_baseline(spark, data_root):
    lr = RawInputs(spark, os.path.join(data_root, "sf0.001")).lens_ratings
    out = recommend.rating_prediction_quality(lr).first()
    pdf = lr.toPandas().sort_values(["timestamp", "rating"]).groupby(["userId", "movieId"]).tail(1)
    test_mask = (pdf.userId * 31 + pdf.movieId) % 10 == 0
    train, test = pdf[~test_mask], pdf[test_mask]
    test = test[test.userId.isin(train.userId) & test.movieId.isin(train.movieId)]
    means = train.groupby("movieId").rating.mean()
    pred = test.movieId.map(means).clip(0.5, 5.0)
    baseline = float(((pred - test.rating) ** 2).mean() ** 0.5)
    assert out.n_test == len(test)
    assert abs(out.baseline_rmse - baseline) < 1e-9
    assert out.rmse <= out.baseline_rmse + 1e-12


def test_recommendations_are_catalogue_movies(spark, data_root):
    raw = RawInputs(spark, os.path.join(data_root, "sf0.001"))
    recs = recommend.recommend_movies(raw.lens_ratings, raw.lens_movies)
    assert recs.join(raw.lens_movies, "movieId", "left_anti").count() == 0
    per_user = recs.groupBy("userId").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r")).collect()
    assert all(r.n == r.r <= 10 for r in per_user)


def test_similar_keyword_pairs_against_all_pairs(spark, data_root):
    from itertools import combinations

    from reelstar.plans import similarity
    from reelstar.plans.staging import Staged

    movies = Staged(RawInputs(spark, os.path.join(data_root, "sf0.01"))).movies
    sets = {r.movie: set(r.kw) for r in similarity.keyword_sets(movies).collect()}
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        exact[(a, b)] = j
    got = {(r.movie_a, r.movie_b): r.jaccard for r in similarity.similar_movies(movies, threshold=0.4).collect()}
    assert all(abs(exact[k] - v) < 1e-12 and v >= 0.4 for k, v in got.items())
    strong = [k for k, v in exact.items() if v >= 0.6]
    if strong:
        assert sum(k in got for k in strong) >= 0.9 * len(strong)


def test_genre_prediction_covers_every_staged_movie(spark, data_root):
    from reelstar.plans import text
    from reelstar.plans.staging import Staged

    movies = Staged(RawInputs(spark, os.path.join(data_root, "sf0.001"))).movies
    pred = text.genre_from_overview(movies)
    assert pred.count() == movies.count() == pred.select("tmdb_id").distinct().count()
    known = {g for r in movies.select(F.explode("genres").alias("g")).distinct().collect() for g in [r.g]}
    for r in pred.collect():
        assert set(r.predicted_genres) <= known and r.split in ("train", "test")
    q = text.genre_prediction_quality(pred).first()
    assert q.movies > 0
