"""How late ratings arrive.

Arrival order is the order of the input files by name, then of the rows in a
file. A rating's lateness is how far its timestamp lies behind the newest
timestamp that arrived before it. The rows are range-partitioned in that order;
the running maximum is computed per partition plus the maximum of all earlier
partitions, a small table with one row each, so no step orders all rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.sources import RawInputs

_PART_BITS = 33
# Lateness classes as (label, upper bound in seconds), checked in order.
LATENESS_CLASSES = (("on_time", 0), ("up_to_1h", 3600), ("up_to_1d", 86400), ("up_to_10d", 864000))
BEYOND = "over_10d"


def in_arrival_order(stored: DataFrame) -> DataFrame:
    """Rows read from files, ordered by file name and place in the file.

    Spark itself hands out file splits by size, so partition order says nothing about arrival.
    """
    keys = {"__file": F.col("_metadata.file_path"), "__at": F.col("_metadata.row_index")}
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored.select("*", *[c.alias(name) for name, c in keys.items()])
    return placed.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).drop(*keys)


def arrival_lateness(ratings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Each rating of an ordered table with ``lateness``: newest earlier timestamp minus its own, 0 when not behind."""
    tagged = ratings.withColumn("__pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("__pos", _PART_BITS)
    per_split = tagged.groupBy(part.alias("__part")).agg(F.max(ts).alias("__split_max"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    before = per_split.select("__part", F.max("__split_max").over(earlier).alias("__before"))
    within = Window.partitionBy("__part").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("__before"), F.max(ts).over(within))
    return (
        tagged.withColumn("__part", part)
        .join(F.broadcast(before), "__part")
        .withColumn("lateness", F.greatest(F.coalesce(seen - F.col(ts), F.lit(0)), F.lit(0)))
        .drop("__part", "__pos", "__before")
    )


def late_arrival_report(ratings: DataFrame) -> DataFrame:
    """Ratings per lateness class with their share and largest lateness."""
    late = arrival_lateness(ratings)
    cls = None
    for label, bound in LATENESS_CLASSES:
        cond = F.col("lateness") <= bound
        cls = F.when(cond, label) if cls is None else cls.when(cond, label)
    cls = cls.otherwise(BEYOND)
    counts = late.groupBy(cls.alias("lateness_class")).agg(
        F.count(F.lit(1)).alias("ratings"), F.max("lateness").alias("max_lateness_seconds")
    )
    total = late.agg(F.count(F.lit(1))).scalar()
    return counts.select("lateness_class", "ratings", (F.col("ratings") / total).alias("share"), "max_lateness_seconds")


def late_arrival_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_report(in_arrival_order(RawInputs(spark, folder).lens_ratings))
