"""The analytical questions over the star schema.

Each question aggregates the fact per movie first (a map-side combined
aggregate, so a movie holding a large share of ratings is reduced inside
every task) and only then joins the much smaller per-movie result to bridges
and dimensions. Half-star ratings make the per-movie sums exact, so the
means equal a mean over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.functions import derive
from reelstar.plans.star import Star
from reelstar.plans import staging
from reelstar.plans.star import FACT_ROWS_SQL

HIGH_RATING = 4.0
TOP_ACTORS = 100

_FACT = f"({FACT_ROWS_SQL})"
_PEOPLE = f"({staging.STAGE_PEOPLE_SQL})"
_SEASON = (
    "CASE WHEN is_christmas THEN 'Christmas' WHEN is_new_year THEN 'New Year' "
    "WHEN is_summer THEN 'Summer' WHEN is_spring THEN 'Spring' "
    "WHEN is_thanksgiving THEN 'Thanksgiving' WHEN is_halloween THEN 'Halloween' "
    "WHEN is_valentines THEN 'Valentines' ELSE 'Other' END"
)

# DuckDB: do high-budget movies' ratings average higher than the others'?
HIGH_BUDGET_COMPARISON_SQL = f"""
SELECT high_mean > other_mean AS high_budget_higher_rating, high_mean, other_mean FROM (
  SELECT avg(rating_value) FILTER (WHERE high_budget) AS high_mean,
         avg(rating_value) FILTER (WHERE NOT high_budget) AS other_mean
  FROM {_FACT} WHERE rating_value IS NOT NULL)
"""

# DuckDB: ratings, movies and mean per high_budget value.
BUDGET_GROUP_MEANS_SQL = f"""
SELECT high_budget, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating_value) AS avg_rating
FROM {_FACT} WHERE rating_value IS NOT NULL GROUP BY high_budget
"""

# DuckDB: the 100 actor names in the most distinct movies rated 4 or higher.
ACTORS_IN_HIGH_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank,
       name AS cast_member_name, n AS high_rated_movie_count
FROM (SELECT name, count(*) AS n
      FROM (SELECT DISTINCT name, tmdb_id FROM {_PEOPLE} WHERE role = 'cast')
      WHERE tmdb_id IN (SELECT movie_id FROM {_FACT} WHERE rating_value >= 4)
      GROUP BY name)
ORDER BY rank LIMIT 100
"""

# DuckDB: per director name, rated movies, rated rows and mean rating.
DIRECTOR_MEAN_RATINGS_SQL = f"""
SELECT p.name AS director_name, count(DISTINCT f.movie_id) AS movies, count(*) AS ratings,
       avg(f.rating_value) AS avg_rating
FROM (SELECT DISTINCT name, tmdb_id FROM {_PEOPLE} WHERE role = 'director') p
JOIN {_FACT} f ON f.movie_id = p.tmdb_id
WHERE f.rating_value IS NOT NULL
GROUP BY p.name
"""

# DuckDB: the director with the highest mean rating.
BEST_DIRECTOR_SQL = f"""
SELECT director_name, avg_rating FROM ({DIRECTOR_MEAN_RATINGS_SQL})
ORDER BY avg_rating DESC, director_name LIMIT 1
"""

# DuckDB: rated rows and mean rating per release season.
SEASON_MEAN_RATINGS_SQL = f"""
SELECT {_SEASON} AS season, count(*) AS ratings, avg(f.rating_value) AS avg_rating
FROM {_FACT} f JOIN ({staging.RELEASE_DATE_FLAGS_SQL}) d ON d.tmdb_id = f.movie_id
WHERE f.rating_value IS NOT NULL
GROUP BY 1
"""

# DuckDB: the season with the highest mean rating.
BEST_SEASON_SQL = f"SELECT season, avg_rating FROM ({SEASON_MEAN_RATINGS_SQL}) ORDER BY avg_rating DESC, season LIMIT 1"


def _rated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("rating_value").isNotNull())


def per_movie_sums(fact: DataFrame) -> DataFrame:
    """Sum and count of non-null ratings per movie."""
    return _rated(fact).groupBy("movie_id").agg(
        F.sum("rating_value").alias("__sum"), F.count(F.lit(1)).alias("__n")
    )


def _ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank (a top-k, then a sort of k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def high_budget_comparison(fact: DataFrame) -> DataFrame:
    """Whether high-budget movies' ratings average higher than the others' (one row)."""
    r = F.col("rating_value")
    means = _rated(fact).agg(
        F.avg(F.when(F.col("high_budget"), r)).alias("high_mean"),
        F.avg(F.when(~F.col("high_budget"), r)).alias("other_mean"),
    )
    return means.select(
        (F.col("high_mean") > F.col("other_mean")).alias("high_budget_higher_rating"),
        "high_mean", "other_mean",
    )


def budget_group_means(fact: DataFrame) -> DataFrame:
    """Ratings, distinct movies and mean rating per high_budget value."""
    return _rated(fact).groupBy("high_budget").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating_value").alias("avg_rating"),
    )


def actors_in_high_rated_movies(star, threshold: float = HIGH_RATING, k: int = TOP_ACTORS) -> DataFrame:
    """The k actor names in the most distinct movies that got a rating >= threshold."""
    high = star.fact_rows.where(F.col("rating_value") >= threshold).select("movie_id").distinct()
    pairs = star.person_movies("cast")
    counts = pairs.join(high, "movie_id", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("high_rated_movie_count")
    )
    order = [F.col("high_rated_movie_count").desc(), F.col("name").asc()]
    return _ranked(counts, order, k).select(
        "rank", F.col("name").alias("cast_member_name"), "high_rated_movie_count"
    )


def director_mean_ratings(star) -> DataFrame:
    """Per director name: rated movies, rated fact rows and their mean rating."""
    pairs = star.person_movies("director")
    sums = per_movie_sums(star.fact_rows)
    return pairs.join(sums, "movie_id").groupBy("name").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("__n").alias("ratings"),
        (F.sum("__sum") / F.sum("__n")).alias("avg_rating"),
    ).select(F.col("name").alias("director_name"), "movies", "ratings", "avg_rating")


def best_director(star) -> DataFrame:
    """The director name with the highest mean rating (ties by name)."""
    means = director_mean_ratings(star)
    return means.orderBy(F.col("avg_rating").desc(), F.col("director_name").asc()).limit(1).select(
        "director_name", "avg_rating"
    )


def season_mean_ratings(star) -> DataFrame:
    """Rated fact rows and mean rating per release season label."""
    sums = per_movie_sums(star.fact_rows)
    seasons = star.dim_date.select(F.col("id").alias("movie_id"), derive.season_label().alias("season"))
    return sums.join(seasons, "movie_id").groupBy("season").agg(
        F.sum("__n").alias("ratings"), (F.sum("__sum") / F.sum("__n")).alias("avg_rating")
    )


def best_season(star) -> DataFrame:
    """The release season with the highest mean rating (ties by season name)."""
    return season_mean_ratings(star).orderBy(F.col("avg_rating").desc(), F.col("season").asc()).limit(1).select(
        "season", "avg_rating"
    )


QUESTIONS = {
    "q1_high_budget_rates_higher": lambda star: high_budget_comparison(star.fact_rows),
    "q2_actor_high_rated_movies": actors_in_high_rated_movies,
    "q3_best_director": best_director,
    "q4_best_season": best_season,
}


# ---- queries over an input folder ------------------------------------------------


def q1_high_budget_rates_higher(spark: SparkSession, folder: str) -> DataFrame:
    return high_budget_comparison(Star.from_folder(spark, folder).fact_rows)


def q2_actor_high_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    return actors_in_high_rated_movies(Star.from_folder(spark, folder))


def q3_best_director(spark: SparkSession, folder: str) -> DataFrame:
    return best_director(Star.from_folder(spark, folder))


def q4_best_season(spark: SparkSession, folder: str) -> DataFrame:
    return best_season(Star.from_folder(spark, folder))


def season_mean_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return season_mean_ratings(Star.from_folder(spark, folder))


def director_mean_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return director_mean_ratings(Star.from_folder(spark, folder))


def budget_group_means_query(spark: SparkSession, folder: str) -> DataFrame:
    return budget_group_means(Star.from_folder(spark, folder).fact_rows)
