"""Parquet tables: the raw inputs of the warehouse and the tables it writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are read as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw input ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.RAW[name])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet; the default replaces an earlier run's table."""
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing an earlier version) and return it as read from storage.

    The result's lineage starts at the written files, so later steps neither
    recompute the table nor keep its whole plan.
    """
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


#: Partition column of tables that grow by batches: 0 for the load, above it streamed batches, below it deliveries.
BATCH = "batch"


def write_first_batch(df: DataFrame, path: str) -> None:
    """Write a table of batches anew: all earlier batches go, and this one is number 0."""
    first = df.withColumn(BATCH, F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static")
    first.partitionBy(BATCH).parquet(path)


def write_batch(df: DataFrame, path: str, number: int) -> None:
    """Write one batch of a table, replacing only an earlier attempt at the same batch."""
    write_table(df, f"{path}/{BATCH}={number}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of batches with its declared columns and the batch number."""
    return read_table(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType())]))


@dataclass
class RawInputs:
    """The raw inputs of the warehouse, each read lazily with its declared schema."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)
