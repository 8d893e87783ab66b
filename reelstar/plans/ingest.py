"""Rating documents: explode log lines into typed ratings, quarantine bad lines.

A rating document holds a movie title, a genre text, an array of free-text
log lines and a link text with the movie's IMDB and TMDB ids. Only lines
holding 'Rated' are ratings; the rest (views and the like) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions import parse
from reelstar.operators.keys import count_copies
from reelstar.plans import _sql
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_and_read

PARSED_COLUMNS = ("tmdb_id", "user_id", "rating", "rated_at")

_LINE = "trim(line)"
_RATING_LINE = "'Rated (\\S*) by user (\\S*) at (\\S*)'"

# DuckDB: every counting line with the document's TMDB id and the parsed fields.
PARSED_LINES_SQL = f"""
SELECT tmdb_id, line,
       {_sql.whole(f"regexp_extract({_LINE}, {_RATING_LINE}, 2)")} AS user_id,
       {_sql.num(f"regexp_extract({_LINE}, {_RATING_LINE}, 1)")} AS rating,
       make_timestamp({_sql.whole(f"regexp_extract({_LINE}, {_RATING_LINE}, 3)")} * 1000000) AS rated_at
FROM (SELECT {_sql.whole("regexp_extract(external_links, 'TMDB ID: ([^,\\s]*)', 1)")} AS tmdb_id,
             unnest(ratings) AS line
      FROM rating_docs)
WHERE contains(line, 'Rated')
"""

# DuckDB: one typed row per counting rating line.
PARSE_RATING_LINES_SQL = f"SELECT tmdb_id, user_id, rating, rated_at FROM ({PARSED_LINES_SQL})"

# DuckDB: counting lines lacking a movie, user or rating, with the first failing field.
RATING_LINE_REJECTS_SQL = f"""
SELECT line,
       CASE WHEN tmdb_id IS NULL THEN 'movie' WHEN user_id IS NULL THEN 'user' ELSE 'rating' END AS reason,
       tmdb_id, user_id, rating
FROM ({PARSED_LINES_SQL})
WHERE tmdb_id IS NULL OR user_id IS NULL OR rating IS NULL
"""

# DuckDB: ids and line count of every document.
PARSE_EXTERNAL_LINKS_SQL = f"""
SELECT movie,
       {_sql.whole("regexp_extract(external_links, 'IMDB ID: ([^,\\s]*)', 1)")} AS imdb_id,
       {_sql.whole("regexp_extract(external_links, 'TMDB ID: ([^,\\s]*)', 1)")} AS tmdb_id,
       CAST(COALESCE(len(ratings), 0) AS INTEGER) AS n_lines
FROM rating_docs
"""

# DuckDB: counts of rating, rejected and ignored lines and of empty documents.
LINE_KIND_COUNTS_SQL = f"""
SELECT kind, count(*) AS count FROM (
  SELECT CASE WHEN NOT contains(line, 'Rated') THEN 'ignored'
              WHEN tmdb_id IS NOT NULL
                   AND {_sql.whole(f"regexp_extract({_LINE}, {_RATING_LINE}, 2)")} IS NOT NULL
                   AND {_sql.num(f"regexp_extract({_LINE}, {_RATING_LINE}, 1)")} IS NOT NULL THEN 'rating'
              ELSE 'rejected' END AS kind
  FROM (SELECT {_sql.whole("regexp_extract(external_links, 'TMDB ID: ([^,\\s]*)', 1)")} AS tmdb_id,
               unnest(ratings) AS line
        FROM rating_docs)
  UNION ALL
  SELECT 'empty_document' AS kind FROM rating_docs WHERE ratings IS NULL OR len(ratings) = 0)
GROUP BY kind
"""

# DuckDB: distinct documents with their number of copies.
DEDUPE_RATING_DOCS_SQL = """
SELECT movie, details, ratings, external_links, count(*) AS copies
FROM rating_docs GROUP BY ALL
"""


def counting_lines(docs: DataFrame) -> DataFrame:
    """One row per counting line: the document's TMDB id and the line, untrimmed.

    The link text is parsed once per document, before the explode.
    """
    return (
        docs.select(
            parse.tmdb_id_from_links("external_links").alias("tmdb_id"),
            F.explode("ratings").alias("line"),
        )
        .where(parse.counts_as_rating("line"))
    )


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Counting lines with their parsed fields and the original line."""
    lines = counting_lines(docs)
    fields = parse.rating_line_fields("line")
    return lines.select("tmdb_id", "line", *[v.alias(k) for k, v in fields.items()])


def parse_rating_lines(docs: DataFrame) -> DataFrame:
    """One typed row per counting line: tmdb_id, user_id, rating, rated_at."""
    return parsed_lines(docs).select(*PARSED_COLUMNS)


def rating_line_rejects(docs: DataFrame) -> DataFrame:
    """Counting lines missing a movie, user or rating, with the first failing field."""
    return line_rejects(parsed_lines(docs))


def line_rejects(p: DataFrame) -> DataFrame:
    """Rejected lines among parsed counting lines (see :func:`parsed_lines`)."""
    reason = (
        F.when(F.col("tmdb_id").isNull(), "movie")
        .when(F.col("user_id").isNull(), "user")
        .when(F.col("rating").isNull(), "rating")
    )
    return (
        p.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line", "reason", "tmdb_id", "user_id", "rating")
    )


def parse_external_links(docs: DataFrame) -> DataFrame:
    """Ids of every document: movie, imdb_id, tmdb_id and the number of log lines."""
    return docs.select(
        "movie",
        parse.imdb_id_from_links("external_links").alias("imdb_id"),
        parse.tmdb_id_from_links("external_links").alias("tmdb_id"),
        F.when(F.col("ratings").isNull(), 0).otherwise(F.size("ratings")).cast("int").alias("n_lines"),
    )


def dedupe_rating_docs(docs: DataFrame) -> DataFrame:
    """One row per distinct document (all four columns equal), with its number of copies."""
    return count_copies(docs.select("movie", "details", "ratings", "external_links"))


def line_kind_counts(docs: DataFrame) -> DataFrame:
    """Counts of line kinds: 'rating', 'rejected', 'ignored', plus 'empty_document'."""
    lines = docs.select(
        parse.tmdb_id_from_links("external_links").alias("tmdb_id"),
        F.explode("ratings").alias("line"),
    )
    fields = parse.rating_line_fields("line")
    complete = (
        F.col("tmdb_id").isNotNull() & fields["user_id"].isNotNull() & fields["rating"].isNotNull()
    )
    kind = (
        F.when(~parse.counts_as_rating("line"), "ignored")
        .when(complete, "rating")
        .otherwise("rejected")
    )
    per_line = lines.select(kind.alias("kind"))
    empty = docs.where(F.col("ratings").isNull() | (F.size("ratings") == 0)).select(
        F.lit("empty_document").alias("kind")
    )
    return per_line.unionByName(empty).groupBy("kind").agg(F.count(F.lit(1)).alias("count"))


# ---- queries over an input folder ------------------------------------------------


def parse_rating_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the documents and write the parsed ratings table."""
    parsed = parse_rating_lines(RawInputs(spark, folder).rating_docs)
    return write_and_read(parsed, f"{new_run_folder(spark, 'parsed')}/ratings")


def rating_line_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of rating lines that lack a movie, user or rating."""
    rejects = rating_line_rejects(RawInputs(spark, folder).rating_docs)
    return write_and_read(rejects, f"{new_run_folder(spark, 'quarantine')}/rating_lines")


def parse_external_links_query(spark: SparkSession, folder: str) -> DataFrame:
    return parse_external_links(RawInputs(spark, folder).rating_docs)


def dedupe_rating_docs_query(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_rating_docs(RawInputs(spark, folder).rating_docs)
