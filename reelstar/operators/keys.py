"""Per-key operators: latest row per key, first/last id per key, exact duplicate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: the values of the row largest by ``order`` (ties by the values).

    Uses ``max`` over a struct, an aggregate with map-side partial combine, so a
    key holding a large share of rows is reduced inside every task before the
    shuffle rather than sorted in one task.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + [v for v in values if v not in order]])
    aggs = [F.max(packed).alias("__best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"__best.{c}").alias(c) for c in list(order) + [v for v in values if v not in order]]
    rest = [count_col] if count_col else []
    return out.select(*keys, *picked, *rest)


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row with the number of times it occurs (null equals null)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def last_id_per_name(dim: DataFrame, name_col: str = "name", id_col: str = "id") -> DataFrame:
    """Map each name to its largest dimension id and the number of rows holding it."""
    return dim.groupBy(name_col).agg(
        F.max(id_col).alias(id_col), F.count(F.lit(1)).cast("int").alias("genders")
    )
