"""Movie ratings that don't depend on who happened to rate: harsh and generous raters are corrected for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.linear import conjugate_gradients
from reelstar.plans.catalogue import latest_ratings
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_and_read

#: How many ratings at the overall mean every user and movie starts with.
PRIOR = 5.0


def fair_movie_ratings(lens_ratings: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Per rated movie: its number of current ratings, their mean, and its fair rating.

    A rating is taken as the overall mean plus an offset of its user plus one of its movie.
    The offsets are those with the least squared error, where ``prior`` times
    their squares counts as error too: few ratings move a movie less than
    many. The fair rating is the overall mean plus the movie's offset. Ratings that aren't finite numbers are left out.

    Users' offsets follow from the movies', so only the latter are solved for.
    Each step sends one number along every rating and back, added up by user and by movie.
    """
    folder = new_run_folder(lens_ratings.sparkSession, "fair-ratings")
    finite = lens_ratings.where(F.abs("rating") < float("inf"))  # NaN is larger than infinity
    current = write_and_read(latest_ratings(finite).select("userId", "movieId", "rating"), f"{folder}/current")
    mean = current.agg(F.avg("rating")).first()[0] or 0.0
    above = F.col("rating") - mean
    users = write_and_read(current.groupBy("userId").agg((F.count("*") + prior).alias("n"), F.sum(above).alias("s")), f"{folder}/users")
    left = F.sum(above - F.col("s") / F.col("n"))
    movies = write_and_read(current.join(users, "userId").groupBy("movieId").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"), left.alias("left")), f"{folder}/movies")

    # Dividing by the root of a movie's weight keeps the number of steps low.
    root = F.sqrt(F.col("ratings") + prior)
    pairs = current.select("userId", "movieId")

    def times(state: DataFrame) -> DataFrame:
        sent = pairs.join(state.select("movieId", (F.col("p") / root).alias("share")), "movieId")
        by_user = sent.groupBy("userId").agg(F.sum("share").alias("total")).join(users, "userId").select("userId", (F.col("total") / F.col("n")).alias("back"))
        got = pairs.join(by_user, "userId").groupBy("movieId").agg(F.sum("back").alias("got"))
        return state.join(got, "movieId").withColumn("ap", F.col("p") - F.col("got") / root).drop("got")

    solved = conjugate_gradients(movies.select("movieId", "ratings", "avg_rating", (F.col("left") / root).alias("b")), times)
    return solved.select("movieId", "ratings", "avg_rating", (mean + F.col("x") / root).alias("fair_rating"))


def fair_movie_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return fair_movie_ratings(RawInputs(spark, folder).lens_ratings)
