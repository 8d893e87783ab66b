"""Approximate queries stay within their stated error bounds on the real tables."""

import os

import pytest
from pyspark.sql import functions as F

from reelstar.plans import approx
from reelstar.plans.catalogue import genre_list
from reelstar.sources import RawInputs


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawInputs(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_raters_within_bounds(raw):
    exact = raw.lens_ratings.groupBy("movieId").agg(
        F.countDistinct("userId").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    rows = approx.approx_distinct_raters(raw.lens_ratings).join(exact, "movieId").collect()
    assert len(rows) == exact.count()
    for r in rows:
        allowed = 0.05 * r.n if r.n >= 1000 else max(0.10 * r.n, 2)
        assert abs(r.raters_estimate - r.n) <= allowed
        assert r.raters_estimate <= r.rows


def test_quantiles_are_actual_ratings_within_rank_error(raw):
    genres = raw.lens_movies.select("movieId", F.explode(genre_list("genres")).alias("genre"))
    pdf = raw.lens_ratings.join(genres, "movieId").select("genre", "rating").toPandas()
    got = {r.genre: r for r in approx.approx_rating_quantiles(raw.lens_ratings, raw.lens_movies).collect()}
    assert set(got) == set(pdf.genre)
    for genre, values in pdf.groupby("genre").rating:
        v = sorted(values)
        n = len(v)
        r = got[genre]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in v
            lo = v.index(est) + 1
            hi = n - v[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_rated_sketch_within_bounds(raw):
    exact = {r.movieId: r["count"] for r in raw.lens_ratings.groupBy("movieId").count().collect()}
    total = sum(exact.values())
    got = {r.movieId: r.count_estimate for r in approx.approx_top_rated_movies(raw.lens_ratings).collect()}
    assert len(got) <= 10
    for movie, est in got.items():
        assert abs(est - exact[movie]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = [m for m, c in exact.items() if c > tenth + 0.002 * total]
    assert all(m in got for m in must)
