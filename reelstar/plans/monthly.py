"""The rating catalogue month by month: rating documents of one month each, and charts of the most rated movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar import schemas
from reelstar.functions import derive
from reelstar.plans.catalogue import links_text, rating_line_text
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs

_MONTH = "CAST(date_trunc('month', make_timestamp(\"timestamp\" * 1000000)) AS DATE)"

# DuckDB: one rating document per linked catalogue movie and month with ratings.
MONTHLY_RATING_DOCS_SQL = f"""
SELECT r.month AS month, m.title AS movie, 'Genres: ' || COALESCE(replace(m.genres, '|', ', '), 'N/A') AS details, r.lines AS ratings,
       'IMDB ID: ' || l.imdbId || ', TMDB ID: ' || COALESCE(CAST(l.tmdbId AS VARCHAR) || '.0', 'nan') AS external_links
FROM lens_movies m JOIN lens_links l ON l.movieId = m.movieId
JOIN (SELECT movieId, {_MONTH} AS month,
             list_sort(list('Rated ' || rating || ' by user ' || userId || '.0 at ' || "timestamp" || '.0')) AS lines
      FROM lens_ratings GROUP BY ALL) r ON r.movieId = m.movieId
"""

# DuckDB: for every month, the ten movies with the most raters in the twelve months that end with it.
MONTHLY_MOVIE_CHARTS_SQL = f"""
WITH rated AS (SELECT DISTINCT movieId, userId, {_MONTH} AS m FROM lens_ratings),
     counted AS (SELECT movieId, CAST(m + to_months(CAST(later AS INTEGER)) AS DATE) AS month, count(DISTINCT userId) AS raters
                 FROM rated, range(12) t(later) GROUP BY ALL),
     chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY raters DESC, movieId) AS INTEGER) AS rank
               FROM counted WHERE month <= (SELECT max(m) FROM rated) QUALIFY rank <= 10)
SELECT c.month, c.rank, c.movieId, l.title, c.raters, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.movieId = c.movieId AND p.month = c.month - to_months(1)
LEFT JOIN lens_movies l ON l.movieId = c.movieId
"""

MONTHLY_DOCS = T.StructType([*schemas.RATING_DOCS.fields, T.StructField("month", T.DateType())])


def utc_date(seconds: str) -> Column:
    """UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def monthly_rating_docs(lens_movies: DataFrame, lens_ratings: DataFrame, lens_links: DataFrame) -> DataFrame:
    """One rating document per linked catalogue movie and month with ratings, so no document holds a movie's whole history."""
    lines = lens_ratings.select("movieId", F.trunc(utc_date("timestamp"), "month").alias("month"), rating_line_text().alias("line"))
    by_month = lines.where("line is not null").groupBy("movieId", "month").agg(F.array_sort(F.collect_list("line")).alias("ratings"))
    movies = lens_movies.join(lens_links.select("movieId", "imdbId", "tmdbId"), "movieId")
    return by_month.join(movies, "movieId").select(
        "month", F.col("title").alias("movie"), derive.genre_details("genres").alias("details"), "ratings", links_text().alias("external_links"))


def export_monthly_docs(docs: DataFrame, folder: str, month: str | None = None) -> None:
    """Write documents as JSON lines, in a folder ``month=YYYY-MM-DD`` for each month.

    Every month that ``docs`` holds replaces its earlier export and the others
    stay. With ``month`` only that one is written, also if no document is left
    in it. Documents are dealt by month and title, so a month is written by as
    many tasks as its size needs and a task writes few files.
    """
    if month is not None:
        chosen = docs.where(F.col("month") == F.to_date(F.lit(month))).drop("month")
        chosen.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/month={month}")
        return
    writer = docs.repartitionByRange("month", "movie").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("ignoreNullFields", "false").partitionBy("month").json(folder)


def read_monthly_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written by :func:`export_monthly_docs`; a filter on ``month`` reads only those folders."""
    return spark.read.schema(MONTHLY_DOCS).json(folder).select("month", *schemas.RATING_DOCS.fieldNames())


def monthly_movie_charts(lens_ratings: DataFrame, lens_movies: DataFrame, places: int = 10, span: int = 12) -> DataFrame:
    """For every month, the movies that most people rated in the ``span`` months ending with it, and their places a month earlier.

    A user counts for a movie from a month with a rating up to their next such
    month, or for ``span`` months. So each rating adds one rater at its month
    and takes one away later, and a running sum gives every month's raters
    without a copy of the ratings per month.
    """
    date = utc_date("timestamp")
    rated = lens_ratings.select("movieId", "userId", (F.year(date) * 12 + F.month(date) - 1).alias("at")).distinct()
    again = F.lead("at").over(Window.partitionBy("movieId", "userId").orderBy("at"))
    spans = rated.withColumn("end", F.least(F.col("at") + span, again))
    step = lambda month, by: F.struct(F.col(month).alias("at"), F.lit(by).alias("by"))
    steps = spans.select("movieId", F.inline(F.array(step("at", 1), step("end", -1)))).groupBy("movieId", "at").agg(F.sum("by").alias("by"))

    in_time = Window.partitionBy("movieId").orderBy("at")
    levels = steps.select("movieId", "at", F.sum("by").over(in_time).alias("raters"), F.lead("at").over(in_time).alias("until"))
    newest = rated.agg(F.max("at").alias("at")).scalar()
    months = F.sequence("at", F.least(F.col("until") - 1, newest))
    monthly = levels.where((F.col("raters") > 0) & (F.col("at") <= newest)).select("movieId", "raters", F.explode(months).alias("at"))

    order = Window.partitionBy("at").orderBy(F.col("raters").desc(), "movieId")
    chart = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    previous = F.when(F.lag("at").over(in_time) == F.col("at") - 1, F.lag("rank").over(in_time))
    return chart.withColumn("previous_rank", previous).join(lens_movies.select("movieId", "title"), "movieId", "left").select(
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        "rank", "movieId", "title", "raters", "previous_rank")


# ---- queries over an input folder ------------------------------------------------


def export_monthly_rating_docs_query(spark: SparkSession, folder: str) -> DataFrame:
    raw, out = RawInputs(spark, folder), new_run_folder(spark, "monthly-docs")
    export_monthly_docs(monthly_rating_docs(raw.lens_movies, raw.lens_ratings, raw.lens_links), out)
    return read_monthly_docs(spark, out)


def monthly_movie_charts_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return monthly_movie_charts(raw.lens_ratings, raw.lens_movies)
