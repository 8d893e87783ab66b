"""Streams of rating documents: parse into ratings, count line kinds, append to the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.operators.ids import with_sequence_ids
from reelstar.plans import ingest
from reelstar.plans.staging import stage_ratings
from reelstar.plans.star import FACT_REJECTS_TABLE, WrittenStar, fact_rejects, fact_rows
from reelstar.sources import BATCH, read_table, write_batch
from reelstar.streaming.sinks import BatchTable, batch_sink, run_to_end


def read_doc_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Rating documents arriving as Parquet files in ``source``, with the declared schema.

    One task reads a file of a single row group, however large. Parsing its
    lines is the long step, so the documents are dealt to all cores first.
    """
    return (
        spark.readStream.schema(schemas.RATING_DOCS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .repartition(spark.sparkContext.defaultParallelism)
    )


def ingest_rating_docs_writer(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1):
    """A stream writer appending parsed rating lines to a Parquet table.

    The file sink commits each micro-batch through its own log, and the
    checkpoint records which input files were read, so a restarted stream
    neither repeats nor skips documents.
    """
    parsed = ingest.parse_rating_lines(read_doc_stream(spark, source, files_per_batch))
    return (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )


def ingest_rating_docs(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Parse every available document into the ratings table; returns the table."""
    run_to_end(ingest_rating_docs_writer(spark, source, table, checkpoint, files_per_batch))
    return read_table(spark, table, schemas.STAGED_RATINGS).select(*ingest.PARSED_COLUMNS)


def doc_quality_counts(spark: SparkSession, source: str, results: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running counts of rating, rejected and ignored lines and empty documents."""
    table = BatchTable(spark, results, "kind string, count bigint", lambda rows: rows.groupBy("kind").agg(F.sum("count").alias("count")))
    docs = read_doc_stream(spark, source, files_per_batch)
    run_to_end(docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_sink(table, ingest.line_kind_counts)))
    return table.read()


def append_fact_writer(spark: SparkSession, source: str, star_folder: str, checkpoint: str, files_per_batch: int = 1):
    """A stream writer adding the ratings of arriving documents to the fact of a loaded warehouse.

    ``star_folder`` is the output folder of the load, whose staged movies and
    common movie ids are used. The loaded fact is batch 0; micro-batch
    ``epoch`` writes batch ``epoch + 1`` with ids from
    ``(epoch + 1) * 2^40 + 1``, above the loaded ones. Parsed lines, staged ratings and
    rejects get the same batch. A replayed batch overwrites its
    own folders only, so a restart never duplicates rows.
    """
    movies = read_table(spark, f"{star_folder}/staged/movies")
    common = read_table(spark, f"{star_folder}/staged/common_ids")

    def write(batch: DataFrame, epoch: int) -> None:
        part = epoch + 1
        write_batch(ingest.parsed_lines(batch), f"{star_folder}/staged/parsed_lines", part)
        lines = read_table(spark, f"{star_folder}/staged/parsed_lines/{BATCH}={part}", schemas.STAGED["parsed_lines"])
        parsed = lines.select(*ingest.PARSED_COLUMNS)
        staged = stage_ratings(parsed, common)
        rows = fact_rows(staged, movies)
        numbered = with_sequence_ids(rows, "id").withColumn(
            "id", F.col("id") + F.lit(part << 40)
        )
        write_batch(staged, f"{star_folder}/staged/ratings", part)
        write_batch(fact_rejects(parsed, common, movies), f"{star_folder}/{FACT_REJECTS_TABLE}", part)
        write_batch(numbered, f"{star_folder}/star_fact", part)

    return (
        read_doc_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )


def append_fact_stream(
    spark: SparkSession, source: str, star_folder: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Run :func:`append_fact_writer` over everything available; returns the fact table."""
    run_to_end(append_fact_writer(spark, source, star_folder, checkpoint, files_per_batch))
    return WrittenStar(spark, star_folder).fact
