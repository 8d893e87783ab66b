"""Fair ratings equal the dense least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar.plans.catalogue import latest_ratings
from reelstar.plans.fair_ratings import PRIOR, fair_movie_ratings
from reelstar.sources import RawInputs


def _dense(rows):
    """Movie offsets plus mean from the full matrix of equations."""
    users, movies = sorted({r.userId for r in rows}), sorted({r.movieId for r in rows})
    a = np.zeros((len(rows), len(users) + len(movies)))
    for i, r in enumerate(rows):
        a[i, users.index(r.userId)] = a[i, len(users) + movies.index(r.movieId)] = 1
    rating = np.array([r.rating for r in rows])
    offsets = np.linalg.solve(a.T @ a + PRIOR * np.eye(a.shape[1]), a.T @ (rating - rating.mean()))
    return dict(zip(movies, rating.mean() + offsets[len(users):]))


def test_equals_dense_solution(spark, data_root):
    ratings = RawInputs(spark, f"{data_root}/odd").lens_ratings.where("userId % 3 = 0")
    # Made-up ratings that are no numbers, which must not count.
    dirty = ratings.unionByName(ratings.limit(3).withColumn("rating", F.lit(float("nan")))).unionByName(
        ratings.limit(3).withColumn("rating", F.lit(float("-inf"))))
    current = latest_ratings(ratings.where("abs(rating) < double('inf')")).collect()
    expected = _dense(current)
    found = {r.movieId: r for r in fair_movie_ratings(dirty).collect()}
    assert {m: r.fair_rating for m, r in found.items()} == pytest.approx(expected, abs=1e-8)
    for movie in expected:
        own = [r.rating for r in current if r.movieId == movie]
        assert (found[movie].ratings, found[movie].avg_rating) == (len(own), pytest.approx(np.mean(own)))


def test_equal_and_no_ratings(spark):
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    same = spark.createDataFrame([(u, m, 4.0, 1) for u in range(3) for m in range(4)], schema)
    assert {r.fair_rating for r in fair_movie_ratings(same).collect()} == {4.0}
    assert fair_movie_ratings(spark.createDataFrame([], schema)).collect() == []
