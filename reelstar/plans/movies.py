"""Movie records: JSON list cells to arrays, dates, budget flag and age restriction.

Rows sharing an id are exact copies, so records are first reduced to one row
per id. A record enters the cleaned table only when all five JSON list cells
are valid; the others go to a quarantine with the first bad column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions import derive, parse
from reelstar.plans import _sql
from reelstar.schemas import NAMED_LIST
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_and_read

# The JSON list cells of a movie record, in the order validity is reported.
LIST_CELLS = ("genres", "keywords", "production_companies", "production_countries", "spoken_languages")

_DISTINCT_MOVIES = "(SELECT DISTINCT ON (id) * FROM movies)"
_ALL_VALID = " AND ".join(_sql.valid_list(c) for c in LIST_CELLS)
_GENRES = _sql.names("genres")

# DuckDB: typed movies of records whose five list cells are all valid.
CLEAN_MOVIES_SQL = f"""
SELECT id AS tmdb_id, title, original_language, overview,
       {_GENRES} AS genres,
       {_sql.names("keywords")} AS keywords,
       {_sql.names("production_companies")} AS companies,
       {_sql.names("production_countries")} AS countries,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(release_date AS DATE) END AS release_date,
       runtime,
       COALESCE({_sql.num("trim(budget)")} > 1000000, false) AS high_budget,
       CASE WHEN list_has_any({_GENRES}, ['Horror']) THEN 'R'
            WHEN list_has_any({_GENRES}, ['Action', 'Thriller', 'Crime', 'Science Fiction', 'War', 'Western']) THEN 'PG-13'
            WHEN list_has_any({_GENRES}, ['Romance', 'Drama', 'Comedy']) THEN 'PG'
            ELSE 'G' END AS age_restriction
FROM {_DISTINCT_MOVIES}
WHERE {_ALL_VALID}
"""

# DuckDB: records with an invalid list cell, the first such column and its length.
MOVIE_JSON_REJECTS_SQL = f"""
SELECT tmdb_id, "column", CAST(value_length AS INTEGER) AS value_length FROM (
  SELECT id AS tmdb_id,
         CASE {" ".join(f"WHEN NOT {_sql.valid_list(c)} THEN '{c}'" for c in LIST_CELLS)} END AS "column",
         CASE {" ".join(f"WHEN NOT {_sql.valid_list(c)} THEN COALESCE(length({c}), 0)" for c in LIST_CELLS)} END AS value_length
  FROM {_DISTINCT_MOVIES})
WHERE "column" IS NOT NULL
"""

# DuckDB: long form of every valid list cell.
JSON_NAMES_SQL = " UNION ALL ".join(
    f"""
SELECT tmdb_id, '{c}' AS field, CAST(pos AS INTEGER) AS pos, items[pos].name AS name
FROM (SELECT id AS tmdb_id, from_json({c}, '[{{"name":"VARCHAR"}}]') AS items
      FROM {_DISTINCT_MOVIES} WHERE {_sql.valid_list(c)}) t,
     range(1, len(items) + 1) r(pos)
"""
    for c in LIST_CELLS
)

# DuckDB: movies per budget class and that class's flag.
BUDGET_FLAG_AUDIT_SQL = f"""
SELECT budget_class, count(*) AS movies, bool_or(high) AS high_budget FROM (
  SELECT CASE WHEN trim(budget) IS NULL OR trim(budget) = '' THEN 'missing'
              WHEN {_sql.num("trim(budget)")} IS NULL THEN 'unparseable'
              WHEN {_sql.num("trim(budget)")} = 0 THEN 'zero'
              WHEN {_sql.num("trim(budget)")} > 1000000 THEN 'high'
              WHEN {_sql.num("trim(budget)")} > 0 THEN 'low'
              ELSE 'unparseable' END AS budget_class,
         COALESCE({_sql.num("trim(budget)")} > 1000000, false) AS high
  FROM {_DISTINCT_MOVIES})
GROUP BY budget_class
"""

# DuckDB: cleaned movies per age restriction.
AGE_RESTRICTION_COUNTS_SQL = f"SELECT age_restriction, count(*) AS movies FROM ({CLEAN_MOVIES_SQL}) GROUP BY 1"


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One record per movie id.

    Records sharing an id are exact copies, so removing whole-row repeats
    leaves one per id; this is a hash aggregate that drops copies map-side,
    where keeping the first row per id would sort every record.
    """
    return movies.distinct()


def _with_parsed_cells(movies: DataFrame) -> DataFrame:
    return distinct_movies(movies).select(
        "*", *[parse.parse_json_list(c, NAMED_LIST).alias(f"__{c}") for c in LIST_CELLS]
    )


def clean_movies(movies: DataFrame, budget_threshold: float = derive.BUDGET_THRESHOLD) -> DataFrame:
    """Typed movies: list columns of names, release date, budget flag, age restriction."""
    p = _with_parsed_cells(movies)
    all_valid = None
    for c in LIST_CELLS:
        ok = F.col(f"__{c}").isNotNull()
        all_valid = ok if all_valid is None else all_valid & ok
    genres = parse.names_of("__genres")
    return p.where(all_valid).select(
        F.col("id").alias("tmdb_id"),
        "title",
        "original_language",
        "overview",
        genres.alias("genres"),
        parse.names_of("__keywords").alias("keywords"),
        parse.names_of("__production_companies").alias("companies"),
        parse.names_of("__production_countries").alias("countries"),
        parse.strict_date("release_date").alias("release_date"),
        "runtime",
        derive.high_budget("budget", budget_threshold).alias("high_budget"),
        derive.age_restriction(genres).alias("age_restriction"),
    )


def movie_json_rejects(movies: DataFrame) -> DataFrame:
    """Movies with a JSON list cell that is not a valid list: first bad column and its length."""
    p = _with_parsed_cells(movies)
    bad = None
    length = None
    for c in LIST_CELLS:
        is_bad = F.col(f"__{c}").isNull()
        bad = F.when(is_bad, F.lit(c)) if bad is None else bad.when(is_bad, F.lit(c))
        n = F.coalesce(F.length(c), F.lit(0))
        length = F.when(is_bad, n) if length is None else length.when(is_bad, n)
    return (
        p.select(F.col("id").alias("tmdb_id"), bad.alias("column"), length.cast("int").alias("value_length"))
        .where(F.col("column").isNotNull())
    )


def json_names(movies: DataFrame) -> DataFrame:
    """Long form of every valid JSON list cell: tmdb_id, field, 1-based pos, name."""
    p = _with_parsed_cells(movies)
    per_field = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(f"__{c}").alias("items")) for c in LIST_CELLS]
    )
    fields = p.select(F.col("id").alias("tmdb_id"), F.explode(per_field).alias("f"))
    return fields.select(
        "tmdb_id", F.col("f.field").alias("field"), F.posexplode("f.items").alias("pos0", "item")
    ).select(
        "tmdb_id", "field", (F.col("pos0") + 1).cast("int").alias("pos"), F.col("item.name").alias("name")
    )


def budget_flag_audit(movies: DataFrame, budget_threshold: float = derive.BUDGET_THRESHOLD) -> DataFrame:
    """Movies per budget class and the flag that class gets."""
    return (
        distinct_movies(movies)
        .select(
            derive.budget_class("budget", budget_threshold).alias("budget_class"),
            derive.high_budget("budget", budget_threshold).alias("high_budget"),
        )
        .groupBy("budget_class")
        .agg(F.count(F.lit(1)).alias("movies"), F.max("high_budget").alias("high_budget"))
    )


def age_restriction_counts(clean: DataFrame) -> DataFrame:
    """Number of cleaned movies per age restriction."""
    return clean.groupBy("age_restriction").agg(F.count(F.lit(1)).alias("movies"))


# ---- queries over an input folder ------------------------------------------------


def movies_clean_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the movie records and write the cleaned movies table."""
    clean = clean_movies(RawInputs(spark, folder).movies)
    return write_and_read(clean, f"{new_run_folder(spark, 'movies')}/movies_clean")


def movie_json_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of movie records with invalid JSON list cells."""
    rejects = movie_json_rejects(RawInputs(spark, folder).movies)
    return write_and_read(rejects, f"{new_run_folder(spark, 'quarantine')}/movies")


def json_names_query(spark: SparkSession, folder: str) -> DataFrame:
    return json_names(RawInputs(spark, folder).movies)


def budget_flag_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return budget_flag_audit(RawInputs(spark, folder).movies)


def age_restriction_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return age_restriction_counts(clean_movies(RawInputs(spark, folder).movies))
