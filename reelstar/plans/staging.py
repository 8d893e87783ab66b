"""Staging: restrict ratings, movies and people to movies known on both sides.

A movie id is common when it is a movie record id and the TMDB id of at
least one counting rating line. The staged tables (ratings, movies, cast,
crew, holidays) are what the star-schema load reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.functions import derive, parse
from reelstar.operators.ids import chosen_first
from reelstar.plans import credits as credits_plan
from reelstar.plans import ingest, movies as movies_plan
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, read_table, write_and_read, write_first_batch

STAGED_TABLES = ("ratings", "movies", "cast", "crew", "holidays")
PARSED_LINES = "parsed_lines"

# DuckDB: ids of movie records that are TMDB ids of parsed rating lines.
COMMON_MOVIE_IDS_SQL = f"""
SELECT DISTINCT id AS tmdb_id FROM movies
WHERE id IS NOT NULL
  AND id IN (SELECT tmdb_id FROM ({ingest.PARSE_RATING_LINES_SQL}) WHERE tmdb_id IS NOT NULL)
"""

# DuckDB: parsed rating lines of common movies.
STAGE_RATINGS_SQL = f"""
SELECT user_id, rating, tmdb_id, rated_at FROM ({ingest.PARSE_RATING_LINES_SQL})
WHERE tmdb_id IN ({COMMON_MOVIE_IDS_SQL})
"""

# DuckDB: cleaned movies of common movie ids.
STAGE_MOVIES_SQL = f"SELECT * FROM ({movies_plan.CLEAN_MOVIES_SQL}) WHERE tmdb_id IN ({COMMON_MOVIE_IDS_SQL})"

# DuckDB: cast and directors of common movies with a role column.
STAGE_PEOPLE_SQL = f"""
SELECT * FROM (
  SELECT tmdb_id, 'cast' AS role, name, gender, character,
         CAST(NULL AS VARCHAR) AS job, CAST(NULL AS VARCHAR) AS department
  FROM ({credits_plan.CAST_MEMBERS_SQL})
  UNION ALL
  SELECT tmdb_id, 'director' AS role, name, gender, CAST(NULL AS VARCHAR) AS character, job, department
  FROM ({credits_plan.DIRECTORS_SQL}))
WHERE tmdb_id IN ({COMMON_MOVIE_IDS_SQL})
"""

_MD = "(month(release_date) * 100 + day(release_date))"

# DuckDB: holiday and season flags of staged movies.
RELEASE_DATE_FLAGS_SQL = f"""
SELECT tmdb_id, release_date,
       {_MD} BETWEEN 1201 AND 1225 AS is_christmas,
       {_MD} BETWEEN 1201 AND 1231 AS is_new_year,
       {_MD} BETWEEN 1101 AND 1130 AS is_thanksgiving,
       {_MD} BETWEEN 1001 AND 1031 AS is_halloween,
       {_MD} BETWEEN 201 AND 214 AS is_valentines,
       {_MD} BETWEEN 601 AND 831 AS is_summer,
       {_MD} BETWEEN 301 AND 531 AS is_spring
FROM ({STAGE_MOVIES_SQL})
"""

# DuckDB: row counts of the five staged tables.
STAGE_INPUTS_SQL = f"""
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ({STAGE_RATINGS_SQL})) AS rows
UNION ALL SELECT 'movies', (SELECT count(*) FROM ({STAGE_MOVIES_SQL}))
UNION ALL SELECT 'cast', (SELECT count(*) FROM ({STAGE_PEOPLE_SQL}) WHERE role = 'cast')
UNION ALL SELECT 'crew', (SELECT count(*) FROM ({STAGE_PEOPLE_SQL}) WHERE role = 'director')
UNION ALL SELECT 'holidays', (SELECT count(*) FROM ({STAGE_MOVIES_SQL}))
"""


def common_movie_ids(movies: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct ids that are movie record ids and TMDB ids of rated documents.

    A document contributes its id when any of its lines counts as a rating;
    that is decided inside the array, so no line is exploded here.
    """
    rated = (
        docs.where(F.exists("ratings", parse.counts_as_rating))
        .select(parse.tmdb_id_from_links("external_links").alias("tmdb_id"))
        .where(F.col("tmdb_id").isNotNull())
        .distinct()
    )
    ids = movies.select(F.col("id").alias("tmdb_id")).where(F.col("tmdb_id").isNotNull()).distinct()
    return ids.join(rated, "tmdb_id", "left_semi")


def common_ids_of_parsed(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Distinct ids that are movie record ids and TMDB ids of parsed rating lines."""
    rated = parsed.select("tmdb_id").where(F.col("tmdb_id").isNotNull()).distinct()
    ids = movies.select(F.col("id").alias("tmdb_id")).where(F.col("tmdb_id").isNotNull()).distinct()
    return ids.join(rated, "tmdb_id", "left_semi")


def stage_ratings(parsed: DataFrame, common: DataFrame) -> DataFrame:
    """Parsed rating lines of common movies; repeats and incomplete rows are kept."""
    return parsed.join(common, "tmdb_id", "left_semi").select("user_id", "rating", "tmdb_id", "rated_at")


def entering_first(ratings: DataFrame, staged_movies: DataFrame) -> DataFrame:
    """Staged ratings as they are written: in every file, those that will enter the fact come first, so that it needs no copy to get its ids."""
    staged = staged_movies.select("tmdb_id", F.lit(True).alias("__staged"))
    enters = F.col("__staged").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").isNotNull()
    return chosen_first(ratings.join(staged, "tmdb_id", "left"), enters).select(*ratings.columns)


def stage_movies(clean: DataFrame, common: DataFrame) -> DataFrame:
    """Cleaned movies of common movie ids."""
    return clean.join(common, "tmdb_id", "left_semi")


def stage_people(cast: DataFrame, directors: DataFrame, common: DataFrame) -> DataFrame:
    """Cast and directors of common movies in one table, with a role column."""
    c = cast.select(
        "tmdb_id", F.lit("cast").alias("role"), "name", "gender", "character",
        F.lit(None).cast("string").alias("job"), F.lit(None).cast("string").alias("department"),
    )
    d = directors.select(
        "tmdb_id", F.lit("director").alias("role"), "name", "gender",
        F.lit(None).cast("string").alias("character"), "job", "department",
    )
    return c.unionByName(d).join(common, "tmdb_id", "left_semi")


def release_date_flags(staged_movies: DataFrame) -> DataFrame:
    """Holiday and season flags of each staged movie; a NULL date gives NULL flags."""
    flags = derive.date_flags("release_date")
    return staged_movies.select(
        "tmdb_id", "release_date",
        *[flags[n].alias(n) for n in (
            "is_christmas", "is_new_year", "is_thanksgiving", "is_halloween",
            "is_valentines", "is_summer", "is_spring",
        )],
    )


@dataclass
class Staged:
    """Staged tables of one set of raw inputs.

    Ratings and people stay lazy. The two small tables every other table
    depends on, the common movie ids and the staged movies (one row per
    movie), are checkpointed into ``spark.checkpoint.dir`` on first use, so
    the dimensions built from them do not each re-read the raw documents.
    """

    raw: RawInputs

    @cached_property
    def parsed(self) -> DataFrame:
        return ingest.parse_rating_lines(self.raw.rating_docs)

    @cached_property
    def clean_movies(self) -> DataFrame:
        return movies_plan.clean_movies(self.raw.movies)

    @cached_property
    def common(self) -> DataFrame:
        return common_movie_ids(self.raw.movies, self.raw.rating_docs).checkpoint(eager=True)

    @cached_property
    def ratings(self) -> DataFrame:
        return stage_ratings(self.parsed, self.common)

    @cached_property
    def stored_ratings(self) -> DataFrame:
        """The staged ratings as a stored table, whose files can number the fact."""
        return write_and_read(entering_first(self.ratings, self.movies), f"{new_run_folder(self.raw.spark, 'staged')}/ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return stage_movies(self.clean_movies, self.common).checkpoint(eager=True)

    @cached_property
    def people(self) -> DataFrame:
        credits = self.raw.credits
        return stage_people(
            credits_plan.cast_members(credits), credits_plan.directors(credits), self.common
        )

    @cached_property
    def holidays(self) -> DataFrame:
        return release_date_flags(self.movies)

    def cast(self) -> DataFrame:
        return self.people.where(F.col("role") == "cast")

    def crew(self) -> DataFrame:
        return self.people.where(F.col("role") == "director")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "ratings": entering_first(self.ratings, self.movies),
            "movies": self.movies,
            "cast": self.cast(),
            "crew": self.crew(),
            "holidays": self.holidays,
        }


class WrittenStaged(Staged):
    """Staged tables read back from a folder written by :func:`run_staging`."""

    def __init__(self, raw: RawInputs, folder: str):
        super().__init__(raw)
        self.folder = folder.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.raw.spark, f"{self.folder}/{name}", schemas.STAGED[name]).select(*schemas.STAGED[name].fieldNames())

    @cached_property
    def parsed(self) -> DataFrame:
        return self._read(PARSED_LINES).select(*ingest.PARSED_COLUMNS)

    @cached_property
    def common(self) -> DataFrame:
        return self._read("common_ids")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._read("ratings")

    @cached_property
    def stored_ratings(self) -> DataFrame:
        return self.ratings

    @cached_property
    def movies(self) -> DataFrame:
        return self._read("movies")

    @cached_property
    def people(self) -> DataFrame:
        return self._read("cast").unionByName(self._read("crew"))

    @cached_property
    def holidays(self) -> DataFrame:
        return self._read("holidays")

    def cast(self) -> DataFrame:
        return self._read("cast")

    def crew(self) -> DataFrame:
        return self._read("crew")


def run_staging(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """The staging job: read the raw sources, write five staged tables and two quarantines.

    The documents are parsed once, into ``parsed_lines`` (every counting line
    with its fields and text); the common movie ids, the staged ratings and the
    quarantine of bad lines are all read from that table, and the common ids
    are written before the tables that join with them, so the planner sees a
    small file it can broadcast. Every table is replaced on a rerun; later
    deliveries add batches to it. Returns
    one row per staged table with its row count, counted from the written files.
    """
    raw = RawInputs(spark, raw_folder)
    out = out_folder.rstrip("/")
    written = WrittenStaged(raw, out)
    write_first_batch(ingest.parsed_lines(raw.rating_docs), f"{out}/{PARSED_LINES}")
    lines = written._read(PARSED_LINES)
    write_first_batch(common_ids_of_parsed(raw.movies, lines), f"{out}/common_ids")
    staged = Staged(raw)
    staged.parsed = written.parsed
    staged.common = written.common
    for name, df in staged.tables().items():
        write_first_batch(df, f"{out}/{name}")
    write_first_batch(ingest.line_rejects(lines), f"{out}/quarantine/rating_lines")
    write_first_batch(movies_plan.movie_json_rejects(raw.movies), f"{out}/quarantine/movies")
    counts = [written._read(name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name in STAGED_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def read_staged(spark: SparkSession, raw_folder: str, folder: str) -> WrittenStaged:
    """The staged tables written by :func:`run_staging`."""
    return WrittenStaged(RawInputs(spark, raw_folder), folder)


# ---- queries over an input folder ------------------------------------------------


def common_movie_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(RawInputs(spark, folder)).common


def stage_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged ratings table."""
    staged = Staged(RawInputs(spark, folder))
    return write_and_read(staged.ratings, f"{new_run_folder(spark, 'staged')}/ratings")


def stage_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged movies table."""
    staged = Staged(RawInputs(spark, folder))
    return write_and_read(staged.movies, f"{new_run_folder(spark, 'staged')}/movies")


def stage_people_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged cast and crew tables; return both as one table."""
    staged = Staged(RawInputs(spark, folder))
    out = new_run_folder(spark, "staged")
    cast = write_and_read(staged.cast(), f"{out}/cast")
    crew = write_and_read(staged.crew(), f"{out}/crew")
    return cast.unionByName(crew)


def release_date_flags_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged holidays table."""
    staged = Staged(RawInputs(spark, folder))
    return write_and_read(staged.holidays, f"{new_run_folder(spark, 'staged')}/holidays")


def stage_inputs_query(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, new_run_folder(spark, "staging"))
