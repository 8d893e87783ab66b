"""Credits: cast and director rows flattened from JSON list cells.

Rows sharing a movie id are exact copies and are used once. Crew lists are
filtered to the wanted jobs inside the array, before the explode, so only
director elements become rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions import derive, parse
from reelstar.plans import _sql
from reelstar.schemas import CAST_LIST, CREW_LIST
from reelstar.sources import RawInputs

DIRECTOR_JOBS = ("Director",)

_DISTINCT_CREDITS = "(SELECT DISTINCT ON (movie_id) * FROM credits)"

# DuckDB: one row per cast element of a valid cast list.
CAST_MEMBERS_SQL = f"""
SELECT tmdb_id, m.name AS name, m.character AS character,
       CASE WHEN m.gender = 1 THEN 'F' ELSE 'M' END AS gender, m."order" AS order_no
FROM (SELECT movie_id AS tmdb_id,
             unnest(from_json("cast", '[{{"name":"VARCHAR","character":"VARCHAR","gender":"INTEGER","order":"INTEGER"}}]')) AS m
      FROM {_DISTINCT_CREDITS} WHERE {_sql.valid_list('"cast"')})
"""

# DuckDB: one row per crew element whose job is Director.
DIRECTORS_SQL = f"""
SELECT tmdb_id, m.name AS name, m.job AS job, m.department AS department,
       CASE WHEN m.gender = 1 THEN 'F' ELSE 'M' END AS gender
FROM (SELECT movie_id AS tmdb_id,
             unnest(list_filter(from_json(crew, '[{{"name":"VARCHAR","job":"VARCHAR","department":"VARCHAR","gender":"INTEGER"}}]'),
                                lambda x: x.job = 'Director')) AS m
      FROM {_DISTINCT_CREDITS} WHERE {_sql.valid_list('"cast"')} AND {_sql.valid_list('crew')})
"""


def distinct_credits(credits: DataFrame) -> DataFrame:
    """One credits row per movie id (rows sharing a movie id are exact copies)."""
    return credits.distinct()


def cast_members(credits: DataFrame) -> DataFrame:
    """One row per cast element of a valid cast list, with a gender letter."""
    c = distinct_credits(credits).select(
        "movie_id", parse.parse_json_list("cast", CAST_LIST).alias("cast")
    )
    return c.select("movie_id", F.explode("cast").alias("m")).select(
        F.col("movie_id").alias("tmdb_id"),
        F.col("m.name").alias("name"),
        F.col("m.character").alias("character"),
        derive.gender_letter("m.gender").alias("gender"),
        F.col("m.order").cast("int").alias("order_no"),
    )


def directors(credits: DataFrame, jobs: Sequence[str] | None = DIRECTOR_JOBS) -> DataFrame:
    """One row per crew element whose job is one of ``jobs`` (exact text); None takes every job."""
    c = distinct_credits(credits).select(
        "movie_id",
        parse.parse_json_list("cast", CAST_LIST).alias("cast"),
        parse.parse_json_list("crew", CREW_LIST).alias("crew"),
    )
    wanted = F.col("crew") if jobs is None else F.filter("crew", lambda m: m["job"].isin(*jobs))
    return (
        c.where(F.col("cast").isNotNull())
        .select("movie_id", F.explode(wanted).alias("m"))
        .select(
            F.col("movie_id").alias("tmdb_id"),
            F.col("m.name").alias("name"),
            F.col("m.job").alias("job"),
            F.col("m.department").alias("department"),
            derive.gender_letter("m.gender").alias("gender"),
        )
    )


def cast_members_query(spark: SparkSession, folder: str) -> DataFrame:
    return cast_members(RawInputs(spark, folder).credits)


def directors_query(spark: SparkSession, folder: str) -> DataFrame:
    return directors(RawInputs(spark, folder).credits)
