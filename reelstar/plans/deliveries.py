"""Later deliveries of documents, movies, credits and users to a loaded warehouse.

Every table of the warehouse grows by one batch for each delivery; nothing
that is already there is written again, so loaded people and ratings keep
their ids. A movie enters the star once it has both a record and a rating,
whichever comes first. So the warehouse keeps the records it has received,
and ratings whose movie is missing wait in quarantine.

A delivery is known by a fingerprint of its rows, noted when all its tables
are written. One that is noted changes nothing when it comes again; one that
was stopped before is written again under the same batch number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar import schemas
from reelstar.operators.ids import POSITION, with_file_ids, with_file_position, with_sequence_ids
from reelstar.plans import answers, browse, ingest, movies, staging, star
from reelstar.plans.credits import cast_members, directors
from reelstar.sources import BATCH, RawInputs, read_batches, write_batch, write_first_batch

#: Records kept as received, with their key.
RECEIVED = {"movies": "id", "credits": "movie_id", "users": "user_id"}
_LOG = T.StructType([T.StructField("fingerprint", T.StringType())])


def fingerprint(raw: RawInputs) -> str:
    """A text that two deliveries share only if they hold the same rows, in any order."""
    parts = []
    for name in ("rating_docs", *RECEIVED):
        rows = getattr(raw, name)
        hashed = rows.select(F.xxhash64(*rows.columns).alias("h"), F.hash(*rows.columns).alias("g"))
        total = F.sum(F.col("h").cast("decimal(38,0)"))
        parts.append("{}:{}:{}".format(*hashed.agg(F.count("*"), F.coalesce(total, F.lit(0)), F.coalesce(F.sum("g"), F.lit(0))).first()))
    return "/".join(parts)


class Received:
    """All records that a warehouse has received so far."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.folder = spark, f"{warehouse}/received"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RECEIVED:
            raise AttributeError(name)
        return read_batches(self.spark, f"{self.folder}/{name}", schemas.RAW[name])


def renew_stored_results(spark: SparkSession, warehouse: str) -> None:
    """Compute the stored overview and answers from the star tables as they are now."""
    browse.store_overview(star.WrittenStar(spark, warehouse), warehouse)
    answers.stored_question_answers(spark, warehouse, f"{warehouse}/answers")


def first_delivery(spark: SparkSession, inputs: str, warehouse: str) -> DataFrame:
    """Load a warehouse that deliveries can be added to, replacing what it holds. Returns row counts by table."""
    warehouse, raw = warehouse.rstrip("/"), RawInputs(spark, inputs)
    counts = star.build_star_schema(spark, inputs, warehouse)
    for name in RECEIVED:
        write_first_batch(getattr(raw, name).distinct(), f"{warehouse}/received/{name}")
    renew_stored_results(spark, warehouse)
    write_first_batch(spark.createDataFrame([(fingerprint(raw),)], _LOG), f"{warehouse}/deliveries")
    return counts


class _Delivery:
    """The tables of one delivery, each written as batch ``number`` and read back."""

    def __init__(self, spark: SparkSession, warehouse: str, number: int):
        self.spark, self.warehouse, self.number = spark, warehouse, number

    def before(self, path: str, schema: T.StructType) -> DataFrame:
        """A table without this delivery, of which a stopped run may have left a part."""
        return read_batches(self.spark, f"{self.warehouse}/{path}", schema).where(F.col(BATCH) != self.number).drop(BATCH)

    def write(self, rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
        """Write the delivery's rows of a table; returns them."""
        write_batch(rows.select(*schema.fieldNames()), f"{self.warehouse}/{path}", self.number)
        written = read_batches(self.spark, f"{self.warehouse}/{path}", schema)
        return written.where(F.col(BATCH) == self.number).drop(BATCH)

    def staged(self, rows: DataFrame, name: str) -> DataFrame:
        return self.write(rows, f"staged/{name}", schemas.STAGED[name])

    def staged_before(self, name: str) -> DataFrame:
        return self.before(f"staged/{name}", schemas.STAGED[name])

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows of a star table with ids that go on from its largest one."""
        last = self.before(name, schemas.STAR[name]).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        number = with_file_ids if set(POSITION) <= set(rows.columns) else with_sequence_ids
        return self.write(number(rows, "id").withColumn("id", F.col("id") + last), name, schemas.STAR[name])

    def new_records(self, raw: RawInputs, name: str) -> tuple[DataFrame, DataFrame]:
        """Records received before and those that are new, one for each key."""
        key, old = RECEIVED[name], self.before(f"received/{name}", schemas.RAW[name])
        new = getattr(raw, name).distinct().join(old.select(key), key, "left_anti")
        return old, self.write(new, f"received/{name}", schemas.RAW[name])

    def people(self, staged: DataFrame, dim: str) -> DataFrame:
        """Write the people whom the dimension doesn't know yet; returns all."""
        known = self.before(dim, schemas.STAR[dim])
        same: Column = staged["name"].eqNullSafe(known["name"]) & (staged["gender"] == known["gender"])
        new = staged.join(known, same, "left_anti").select("name", "gender").distinct()
        return known.unionByName(self.numbered(new, dim))


def add_delivery(spark: SparkSession, inputs: str, warehouse: str) -> DataFrame:
    """Add the raw tables in ``inputs`` to a warehouse loaded by :func:`first_delivery`.

    Records whose key the warehouse has received before are copies and are
    left out; ratings count however often they come, unless the whole delivery
    has come before. Raises ``ValueError`` when a table's row count differs
    from its source. Returns row counts by table.
    """
    warehouse, raw = warehouse.rstrip("/"), RawInputs(spark, inputs)
    noted = {r["fingerprint"] for r in read_batches(spark, f"{warehouse}/deliveries", _LOG).collect()}  # one row a delivery
    if not noted:
        raise ValueError(f"{warehouse} holds no first delivery")
    key = fingerprint(raw)
    if key not in noted:
        number = -len(noted)
        _add(_Delivery(spark, warehouse, number), raw)
        check(spark, warehouse)
        renew_stored_results(spark, warehouse)
        write_batch(spark.createDataFrame([(key,)], _LOG), f"{warehouse}/deliveries", number)
    counts = check(spark, warehouse)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def check(spark: SparkSession, warehouse: str) -> dict[str, int]:
    """Row count of each star table; raises ``ValueError`` naming the tables that differ from their source."""
    staged = staging.WrittenStaged(Received(spark, warehouse), f"{warehouse}/staged")
    return star.reconciled_counts(star.WrittenStar(spark, warehouse), staged, star.read_quarantine(spark, warehouse))


def _add(to: _Delivery, raw: RawInputs) -> None:
    old_movies, new_movies = to.new_records(raw, "movies")
    old_credits, new_credits = to.new_records(raw, "credits")
    _, new_users = to.new_records(raw, "users")
    lines = to.staged(ingest.parsed_lines(raw.rating_docs), "parsed_lines")
    to.write(ingest.line_rejects(lines), "staged/quarantine/rating_lines", ingest.line_rejects(lines).schema)
    bad_records = movies.movie_json_rejects(new_movies)
    to.write(bad_records, "staged/quarantine/movies", bad_records.schema)

    # Movies that now have both a record and a rating.
    old_common = to.staged_before("common_ids")
    waiting = to.before(star.FACT_REJECTS_TABLE, schemas.STORED_REJECTS).where("reason = 'no_movie' and tmdb_id is not null").join(old_common, "tmdb_id", "left_anti")
    records = old_movies.unionByName(new_movies)
    rated = lines.select("tmdb_id").unionByName(waiting.select("tmdb_id"))
    new_common = to.staged(staging.common_ids_of_parsed(records, rated).join(old_common, "tmdb_id", "left_anti"), "common_ids")
    common = old_common.unionByName(new_common)

    arrived = records.join(new_common.withColumnRenamed("tmdb_id", "id"), "id", "left_semi")
    new_staged = to.staged(movies.clean_movies(arrived), "movies")
    all_staged = to.staged_before("movies").unionByName(new_staged)
    holidays = to.staged(staging.release_date_flags(new_staged), "holidays")

    by_movie = lambda ids: ids.withColumnRenamed("tmdb_id", "movie_id")
    credits = old_credits.join(by_movie(new_common), "movie_id", "left_semi").unionByName(new_credits.join(by_movie(common), "movie_id", "left_semi"))
    people = staging.stage_people(cast_members(credits), directors(credits), common)
    cast, crew = to.staged(people.where("role = 'cast'"), "cast"), to.staged(people.where("role = 'director'"), "crew")

    released = waiting.join(new_common, "tmdb_id", "left_semi")
    entering = reduce(DataFrame.unionByName, (rows.select(*ingest.PARSED_COLUMNS) for rows in (lines, released)))
    ratings = to.staged(staging.entering_first(staging.stage_ratings(entering, common), all_staged), "ratings")
    to.write(star.fact_rejects(entering, common, all_staged), star.FACT_REJECTS_TABLE, schemas.STORED_REJECTS)

    for name, rows in {
        "dim_user": star.dim_user(new_users),
        "dim_date": star.dim_date(holidays),
        "dim_genre": star.dim_genre(new_staged),
        "dim_keyword": star.dim_keyword(new_staged),
        "dim_movie": star.dim_movie(new_staged),
    }.items():
        to.write(rows, name, schemas.STAR[name])
    to.numbered(star.keyed_cast(cast, to.people(cast, "dim_cast")), "bridge_cast")
    to.numbered(star.keyed_crew(crew, to.people(crew, "dim_crew")), "bridge_crew")
    to.numbered(star.fact_rows(with_file_position(ratings), all_staged), "star_fact")
