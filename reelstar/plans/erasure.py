"""Erase users on request: from the raw rating documents and from every table of a warehouse made from them.

A movie that only erased users had rated leaves the warehouse with them, and
so do people who were in no other movie. Afterwards the warehouse is what a
load of the remaining documents and users would give. Of each table only the
batches that hold something to erase are written again. Erasing again changes
nothing, so a job that was stopped is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar import schemas
from reelstar.plans import deliveries, ingest, star
from reelstar.session import new_run_folder
from reelstar.sources import BATCH, RawInputs, read_batches, write_and_read, write_batch

_USER = r"(?i)\buser\s+([+-]?[0-9]+(?:\.[0-9]*)?(?:e[+-]?[0-9]+)?)"

#: Users whom :func:`erase_users_query` erases.
ERASED = (1, 2, 3)

# DuckDB: documents without the lines that name users 1, 2 or 3.
ERASED_DOCS_SQL = r"""
SELECT movie, details,
       list_filter(ratings, lambda l: NOT COALESCE(regexp_matches(l, '(?i)\buser\s+0*[123](\.0*)?([^0-9.]|$)'), false)) AS ratings,
       external_links
FROM rating_docs
"""


def names_user(line: Column | str, users: Sequence[int]) -> Column:
    """Whether a log line holds the word 'user', in any case, before the number of one of ``users``: 'User 1' and 'user 1.0' are the same."""
    found = F.regexp_extract_all(line, F.lit(_USER), F.lit(1))
    return F.coalesce(F.exists(found, lambda n: n.try_cast("double").isin([float(u) for u in users])), F.lit(False))


def documents_without(docs: DataFrame, users: Sequence[int]) -> DataFrame:
    """The same documents without any line that names one of ``users``; all else stays as it is."""
    return docs.withColumn("ratings", F.filter("ratings", lambda line: ~names_user(line, users)))


def _rewrite(spark: SparkSession, path: str, schema: T.StructType, stays: Callable[[DataFrame], DataFrame]) -> None:
    """Write those batches of a table again that lose rows. They are complete elsewhere before the old ones are replaced."""
    rows = read_batches(spark, path, schema)
    kept = write_and_read(stays(rows).select(*rows.columns), new_run_folder(spark, "erasure"))
    left = kept.groupBy(BATCH).agg(F.count("*").alias("left"))
    changed = rows.groupBy(BATCH).agg(F.count("*").alias("rows")).join(left, BATCH, "left").where("rows <> coalesce(left, 0)")
    for row in changed.select(BATCH).collect():  # one row a delivery at most
        write_batch(kept.where(F.col(BATCH) == row[BATCH]).drop(BATCH), path, row[BATCH])


def erase_users(spark: SparkSession, users: Sequence[int], warehouse: str) -> None:
    """Erase users from all tables of a warehouse that was loaded by deliveries, then renew its stored results."""
    warehouse = warehouse.rstrip("/")
    staged = {name: (f"{warehouse}/staged/{name}", schema) for name, schema in schemas.STAGED.items()}
    tables = {name: (f"{warehouse}/{name}", schema) for name, schema in schemas.STAR.items()}

    # Lines that name a user but can't be parsed have no user id in the tables; they are taken out by their other values.
    lines = read_batches(spark, *staged["parsed_lines"]).drop(BATCH)
    erased = write_and_read(lines.where(names_user("line", users)), new_run_folder(spark, "erased-lines"))
    unparsed = erased.where("user_id is null").select(*ingest.PARSED_COLUMNS)

    def without_users(rows: DataFrame) -> DataFrame:
        others = rows.where(~F.coalesce(F.col("user_id").isin(*users), F.lit(False)))
        values = list(ingest.PARSED_COLUMNS)
        copies = unparsed.groupBy(*values).agg(F.count("*").alias("gone"))
        nameless = others.where("user_id is null")
        nth = F.row_number().over(Window.partitionBy(*values).orderBy(BATCH))
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in values]
        left = nameless.withColumn("nth", nth).alias("a").join(copies.alias("b"), same, "left").where("gone is null or nth > gone")
        return others.where("user_id is not null").unionByName(left.select(*[F.col(f"a.{c}") for c in rows.columns]))

    _rewrite(spark, *staged["ratings"], without_users)
    _rewrite(spark, f"{warehouse}/{star.FACT_REJECTS_TABLE}", schemas.STORED_REJECTS, without_users)
    by_user = lambda column: lambda rows: rows.where(~F.coalesce(F.col(column).isin(*users), F.lit(False)))
    _rewrite(spark, *tables["star_fact"], by_user("user_id"))
    _rewrite(spark, *tables["dim_user"], by_user("id"))
    _rewrite(spark, f"{warehouse}/received/users", schemas.USERS, by_user("user_id"))

    # Movies that nobody else has rated.
    touched = erased.select("tmdb_id").distinct().join(read_batches(spark, *staged["common_ids"]), "tmdb_id", "left_semi")
    lost = write_and_read(touched.join(read_batches(spark, *staged["ratings"]), "tmdb_id", "left_anti"), new_run_folder(spark, "lost-movies"))
    without_lost = lambda column: lambda rows: rows.join(lost.withColumnRenamed("tmdb_id", column), column, "left_anti")
    for name in ("common_ids", "movies", "holidays", "cast", "crew"):
        _rewrite(spark, *staged[name], without_lost("tmdb_id"))
    for name in ("dim_date", "dim_genre", "dim_keyword", "dim_movie"):
        _rewrite(spark, *tables[name], without_lost("id"))
    for bridge, dim, key in star.PERSON_ROLES.values():
        _rewrite(spark, *tables[bridge], without_lost("movie_id"))
        linked = read_batches(spark, *tables[bridge]).select(F.col(key).alias("id"))
        _rewrite(spark, *tables[dim], lambda rows, linked=linked: rows.join(linked, "id", "left_semi"))

    _rewrite(spark, f"{warehouse}/staged/quarantine/rating_lines", ingest.line_rejects(lines).schema, lambda rows: rows.where(~names_user("line", users)))
    _rewrite(spark, *staged["parsed_lines"], lambda rows: rows.where(~names_user("line", users)))  # last, as the steps before read it
    deliveries.check(spark, warehouse)
    deliveries.renew_stored_results(spark, warehouse)


def erase_users_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, then erase three users from it and from the documents; returns the documents."""
    run = new_run_folder(spark, "erase-users")
    deliveries.first_delivery(spark, folder, f"{run}/warehouse")
    erase_users(spark, ERASED, f"{run}/warehouse")
    return write_and_read(documents_without(RawInputs(spark, folder).rating_docs, ERASED), f"{run}/rating_docs.parquet")
