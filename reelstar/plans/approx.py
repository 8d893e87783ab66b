"""Approximate statistics of the rating catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.catalogue import genre_list
from reelstar.sources import RawInputs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters(lens_ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie, never above its row count."""
    return lens_ratings.groupBy("movieId").agg(
        F.least(F.approx_count_distinct("userId", rsd), F.count(F.lit(1))).alias("raters_estimate")
    )


def approx_rating_quantiles(lens_ratings: DataFrame, lens_movies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ratings per catalogue genre, exact counts."""
    genres = lens_movies.select("movieId", F.explode(genre_list("genres")).alias("genre"))
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        lens_ratings.join(genres, "movieId")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_rated_movies(lens_ratings: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The k most-rated movies from a frequency sketch that tracks ``capacity`` movies at most."""
    top = lens_ratings.where("movieId is not null").agg(F.expr(f"approx_top_k(movieId, {k}, {capacity})").alias("top"))
    return top.select(F.inline("top").alias("movieId", "count_estimate")).orderBy(F.desc("count_estimate"), "movieId")


def approx_distinct_raters_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters(RawInputs(spark, folder).lens_ratings)


def approx_rating_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return approx_rating_quantiles(raw.lens_ratings, raw.lens_movies)


def approx_top_rated_movies_sketch_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_rated_movies(RawInputs(spark, folder).lens_ratings)
