"""Collaborative filtering over the current ratings.

Recommendations come from Spark's alternating least squares. Prediction
quality is measured on a fixed held-out share of (user, movie) pairs against
the per-movie mean; the predictor is chosen on a validation split cut from
the training pairs, so it is never chosen by looking at the test pairs.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.factors import best_new_items
from reelstar.plans.catalogue import latest_ratings
from reelstar.sources import RawInputs

TOP_K = 10
MIN_RATING, MAX_RATING = 0.5, 5.0


def als_model(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7):
    """Fit ALS on (userId, movieId, rating); checkpoints cut the iteration lineage."""
    als = ALS(
        userCol="userId", itemCol="movieId", ratingCol="rating", rank=rank, maxIter=max_iter,
        regParam=reg, coldStartStrategy="drop", nonnegative=False, seed=seed, checkpointInterval=5,
    )
    return als.fit(ratings.select("userId", "movieId", "rating"))


def recommend_movies(lens_ratings: DataFrame, lens_movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k catalogue movies that a user hasn't rated yet, by ALS score: userId, rank, movieId, score. Fewer if fewer are left."""
    current = latest_ratings(lens_ratings).join(lens_movies.select("movieId"), "movieId", "left_semi").select("userId", "movieId", "rating")
    return new_movies(als_model(current), current, k)


def new_movies(model: ALSModel, current: DataFrame, k: int) -> DataFrame:
    """Each user's k best movies of ``model`` outside ``current``."""
    rated = current.groupBy(F.col("userId").cast("int").alias("id")).agg(F.collect_set(F.col("movieId").cast("int")).alias("known"))
    best = best_new_items(model.userFactors.join(rated, "id"), model.itemFactors, k)
    return best.select(F.col("user").cast("int").alias("userId"), "rank", F.col("item").alias("movieId"), "score")


def held_out(pairs: DataFrame) -> Column:
    """The fixed test share: pairs with (userId * 31 + movieId) mod 10 = 0."""
    return ((F.col("userId") * 31 + F.col("movieId")) % 10) == 0


def _clip(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def _rmse(pred: DataFrame, col: str) -> Column:
    return F.sqrt(F.avg(F.pow(_clip(F.col(col)) - F.col("rating"), 2)))


def _bias_predictions(train: DataFrame, target: DataFrame, user_reg: float | None) -> DataFrame:
    """Movie mean plus a shrunk user offset (no offset when ``user_reg`` is None)."""
    movie = train.groupBy("movieId").agg(F.avg("rating").alias("m_mean"))
    out = target.join(movie, "movieId")
    if user_reg is None:
        return out.withColumn("pred", F.col("m_mean"))
    resid = train.join(movie, "movieId").groupBy("userId").agg(
        (F.sum(F.col("rating") - F.col("m_mean")) / (F.count(F.lit(1)) + F.lit(user_reg))).alias("u_bias")
    )
    return out.join(resid, "userId", "left").withColumn("pred", F.col("m_mean") + F.coalesce("u_bias", F.lit(0.0)))


def _als_predictions(train: DataFrame, target: DataFrame) -> DataFrame:
    model = als_model(train)
    return model.transform(target).withColumnRenamed("prediction", "pred").where(F.col("pred").isNotNull())


def rating_prediction_quality(lens_ratings: DataFrame) -> DataFrame:
    """n_test, rmse of the chosen predictor and rmse of the per-movie training mean."""
    pairs = latest_ratings(lens_ratings).select("userId", "movieId", "rating")
    train = pairs.where(~held_out(pairs))
    test = pairs.where(held_out(pairs))
    test = test.join(train.select("userId").distinct(), "userId", "left_semi").join(
        train.select("movieId").distinct(), "movieId", "left_semi"
    )
    # Choose the predictor on a validation share of the training pairs.
    is_val = (F.xxhash64("userId", "movieId") % 5) == 0
    fit, val = train.where(~is_val), train.where(is_val)
    candidates = {"movie_mean": None, "user_bias_5": 5.0, "user_bias_20": 20.0}
    scores = {}
    for name, reg in candidates.items():
        p = _bias_predictions(fit, val, reg)
        scores[name] = p.agg(_rmse(p, "pred").alias("e")).first()["e"]
    als_val = _als_predictions(fit, val).join(val.select("userId", "movieId"), ["userId", "movieId"])
    if als_val.limit(1).count():
        scores["als"] = als_val.agg(_rmse(als_val, "pred").alias("e")).first()["e"]
    best = min((v, k) for k, v in scores.items() if v is not None)[1]
    baseline = _bias_predictions(train, test, None)
    if best == "als":
        chosen = _als_predictions(train, test)
        chosen = baseline.select("userId", "movieId", "rating", F.col("pred").alias("fallback")).join(
            chosen.select("userId", "movieId", "pred"), ["userId", "movieId"], "left"
        ).withColumn("pred", F.coalesce("pred", "fallback"))
    else:
        chosen = _bias_predictions(train, test, candidates[best])
    b = baseline.agg(F.count(F.lit(1)).alias("n_test"), _rmse(baseline, "pred").alias("baseline_rmse"))
    c = chosen.agg(_rmse(chosen, "pred").alias("rmse"))
    return b.select("n_test", F.lit(c.first()["rmse"]).cast("double").alias("rmse"), "baseline_rmse")


def recommend_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return recommend_movies(raw.lens_ratings, raw.lens_movies)


def rating_prediction_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_prediction_quality(RawInputs(spark, folder).lens_ratings)
