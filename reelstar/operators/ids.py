"""Dense sequence ids 1..n without moving all rows into one task.

A global ``row_number()`` window has no partition key, so Spark plans it as a
single-partition exchange. Here rows are numbered inside each partition and
shifted by the row counts of the partitions before them: a cheap aggregate
over partition ids, bounded by the number of partitions.

Rows that are stored already need no such copy: their place in their file
never changes, so it can number them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "__row"
_PART = "__part"
_OFFSET = "__offset"
POSITION = (_PART, _ROW)
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_sequence_ids(
    df: DataFrame,
    id_col: str = "id",
    order_by: Sequence[Column | str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` holding 1..n.

    With ``order_by``, ids follow that order (range partitioning plus a sort
    within each partition, so partition i holds smaller keys than partition
    i+1). Without it, ids are distinct but follow no fixed order and no shuffle
    happens. The tagged rows are checkpointed into ``spark.checkpoint.dir``
    so the numbering and the per-partition counts come from the same rows, even
    if an executor is lost and tasks are re-run.
    """
    spark = df.sparkSession
    if order_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
        df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = df.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(_ROW), _PART_BITS)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per non-empty partition: a size bound set by the partition count.
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    pos = F.col(_ROW) - F.shiftleft(F.col(_PART), _PART_BITS)
    out = (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFFSET) + pos + 1).cast("bigint"))
    )
    cols = [id_col] + [c for c in df.columns if c != id_col]
    return out.select(*cols)


def chosen_first(df: DataFrame, chosen: Column) -> DataFrame:
    """The same rows, in every task those that are ``chosen`` first, so that :func:`with_file_ids` can number them once stored."""
    return df.sortWithinPartitions(F.when(chosen, 0).otherwise(1))


def with_file_position(stored: DataFrame) -> DataFrame:
    """Rows of a Parquet table with their file and their place in it."""
    return stored.select("*", F.col("_metadata.file_path").alias(_PART), F.col("_metadata.row_index").alias(_ROW))


def with_file_ids(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Replace the file positions of ``rows`` by ``id_col`` holding 1..n, without a shuffle or a copy of the rows.

    ``rows`` come from :func:`with_file_position`; some rows of the table may
    have been left out since, none repeated. Where those left out were the last of their
    files, an id is the place in the file plus the rows of all files before
    it. Otherwise ids would have gaps, and :func:`with_sequence_ids` gives them.
    """
    files = rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), F.max(_ROW).alias("__last")).checkpoint(eager=True)
    if files.where("__last + 1 <> __n").limit(1).count():
        return with_sequence_ids(rows.drop(*POSITION), id_col)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of the table.
    offsets = files.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = rows.join(F.broadcast(offsets), _PART).withColumn(id_col, F.col(_OFFSET) + F.col(_ROW) + 1)
    return numbered.select(id_col, *[c for c in rows.columns if c not in (*POSITION, id_col)])
