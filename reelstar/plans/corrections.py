"""Corrected and withdrawn movie records carried through a loaded warehouse.

Everything that the warehouse holds about the movies concerned is derived
again from their new records and the rating lines it has kept; all else stays.
Ratings of a withdrawn movie go to quarantine, and ratings that waited there
for a valid record enter the fact. People and ratings that remain keep their ids.

The received records change last. A job that was stopped therefore still sees
what differs when it runs again, and a delivery that came before finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar import schemas
from reelstar.operators.ids import with_sequence_ids
from reelstar.plans import deliveries, ingest, movies as movie_records, staging, star
from reelstar.plans.credits import cast_members, directors
from reelstar.session import new_run_folder
from reelstar.sources import BATCH, read_batches, write_and_read, write_batch


def _replace(spark: SparkSession, path: str, schema: T.StructType, goes: DataFrame, fresh: DataFrame) -> None:
    """Take the rows out of a table whose key is in ``goes`` and put ``fresh`` ones in, by default into batch 0.

    Only batches that change are written again. They are complete elsewhere before the old ones are replaced.
    """
    rows = read_batches(spark, path, schema)
    key = goes.columns[0]
    changed = {0} | {r[BATCH] for r in rows.join(goes, key, "left_semi").select(BATCH).distinct().collect()}  # one row a delivery at most
    if BATCH not in fresh.columns:
        fresh = fresh.withColumn(BATCH, F.lit(0))
    stay = rows.where(F.col(BATCH).isin(*changed)).join(goes, key, "left_anti")
    new = write_and_read(stay.select(*rows.columns).unionByName(fresh.select(*rows.columns)), new_run_folder(spark, "corrected"))
    for number in sorted(changed):
        write_batch(new.where(F.col(BATCH) == number).drop(BATCH), path, number)


def _numbered_after(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows with ids that go on from the table's largest one."""
    last = table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return with_sequence_ids(rows, "id").withColumn("id", F.col("id") + last)


def _differing(old: DataFrame, new: DataFrame, key: str, named: DataFrame) -> DataFrame:
    """Ids among ``named`` whose rows aren't the same in both tables; copies don't count."""
    old = old.select(*new.columns).join(named.toDF(key), key, "left_semi").select(*new.columns)
    return old.subtract(new).unionByName(new.subtract(old)).select(F.col(key).alias("tmdb_id"))


def apply_corrections(movies: DataFrame, credits: DataFrame, withdrawn: DataFrame, warehouse: str) -> dict[str, int]:
    """Bring a warehouse loaded by deliveries up to date with corrected records.

    ``movies`` and ``credits`` hold all records of each corrected movie as they
    should be, ``withdrawn`` (one column) the ids of movies without records
    from now on. Raises ``ValueError`` when a table's row count differs from its
    source. Returns the row count of each star table.
    """
    spark, warehouse = movies.sparkSession, warehouse.rstrip("/")
    run, received = new_run_folder(spark, "corrections"), deliveries.Received(spark, warehouse)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return write_and_read(rows, f"{run}/{name}")

    gone = withdrawn.toDF("id").distinct()
    movies = keep(movies.select(*schemas.MOVIES.fieldNames()).distinct().join(gone, "id", "left_anti").select(*schemas.MOVIES.fieldNames()), "movies")
    credits = keep(credits.select(*schemas.CREDITS.fieldNames()).distinct().join(gone.toDF("movie_id"), "movie_id", "left_anti").select(*schemas.CREDITS.fieldNames()), "credits")
    named = gone.union(movies.select("id")).union(credits.select("movie_id")).distinct()
    touched = keep(_differing(received.movies, movies, "id", named).union(_differing(received.credits, credits, "movie_id", named)).distinct(), "touched")
    if touched.isEmpty():
        return deliveries.check(spark, warehouse)

    def of_touched(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(touched.toDF(key), key, "left_semi")

    # The staged rows of these movies, from their new records.
    records, people_of = of_touched(movies, "id"), of_touched(credits, "movie_id")
    lines = of_touched(read_batches(spark, f"{warehouse}/staged/parsed_lines", schemas.STAGED["parsed_lines"]), "tmdb_id").select(*ingest.PARSED_COLUMNS)
    common = keep(staging.common_ids_of_parsed(records, lines), "common_ids")
    staged_movies = keep(staging.stage_movies(movie_records.clean_movies(records), common), "staged-movies")
    people = staging.stage_people(cast_members(people_of), directors(people_of), common)
    staged = {
        "common_ids": common,
        "movies": staged_movies,
        "holidays": staging.release_date_flags(staged_movies),
        "cast": keep(people.where("role = 'cast'"), "cast"),
        "crew": keep(people.where("role = 'director'"), "crew"),
        "ratings": keep(staging.stage_ratings(lines, common), "ratings"),
    }
    for name, rows in staged.items():
        _replace(spark, f"{warehouse}/staged/{name}", schemas.STAGED[name], touched, rows)
    bad_records = movie_records.movie_json_rejects(records)
    _replace(spark, f"{warehouse}/staged/quarantine/movies", bad_records.schema, touched, bad_records)
    _replace(spark, f"{warehouse}/{star.FACT_REJECTS_TABLE}", schemas.STORED_REJECTS, touched, star.fact_rejects(lines, common, staged_movies))

    def table(name: str) -> DataFrame:
        return read_batches(spark, f"{warehouse}/{name}", schemas.STAR[name])

    def replace(name: str, key: str, fresh: DataFrame, goes: DataFrame = touched) -> None:
        _replace(spark, f"{warehouse}/{name}", schemas.STAR[name], goes.toDF(key), fresh)

    replace("dim_date", "id", star.dim_date(staged["holidays"]))
    replace("dim_genre", "id", star.dim_genre(staged_movies))
    replace("dim_keyword", "id", star.dim_keyword(staged_movies))
    replace("dim_movie", "id", star.dim_movie(staged_movies))

    for role, keyed in (("cast", star.keyed_cast), ("crew", star.keyed_crew)):
        bridge, dim, key = star.PERSON_ROLES["cast" if role == "cast" else "director"]
        entries, known = staged[role], table(dim).drop(BATCH)
        same = entries["name"].eqNullSafe(known["name"]) & (entries["gender"] == known["gender"])
        new = keep(_numbered_after(entries.join(known, same, "left_anti").select("name", "gender").distinct(), known), f"new-{dim}")
        replace(bridge, "movie_id", _numbered_after(keyed(entries, known.unionByName(new)), table(bridge)))
        unnamed = keep(known.join(table(bridge).select(F.col(key).alias("id")), "id", "left_anti").select("id"), f"unnamed-{dim}")
        replace(dim, "id", new, goes=unnamed)

    fact, attributes = table("star_fact"), star.movie_attributes(staged_movies).withColumnRenamed("tmdb_id", "movie_id")
    remaining = fact.drop(*[c for c in attributes.columns if c != "movie_id"]).join(attributes, "movie_id")
    entering = staged["ratings"].join(fact.select(F.col("movie_id").alias("tmdb_id")), "tmdb_id", "left_anti")
    entering = _numbered_after(star.fact_rows(entering, staged_movies), fact).withColumn(BATCH, F.lit(0))
    replace("star_fact", "movie_id", remaining.unionByName(entering))

    counts = deliveries.check(spark, warehouse)
    deliveries.renew_stored_results(spark, warehouse)
    for name, rows in (("movies", records), ("credits", people_of)):
        _replace(spark, f"{warehouse}/received/{name}", schemas.RAW[name], touched.toDF(deliveries.RECEIVED[name]), rows)
    return counts
