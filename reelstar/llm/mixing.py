"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mix over its size.
A document's number of copies is drawn from a Poisson distribution with that
mean by inverting the distribution at a number hashed from the document, so
the draw needs no coordination, is the same on every run and re-run task, and
sources meet their shares in the mean. The copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read

#: Up to this many sources the rates are sent to every task; beyond it they are joined by shuffle.
_BROADCAST_SOURCES = 10_000
#: A higher rate is drawn as a sum of parts no larger than this.
_PART_RATE = 64.0


def _poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until it is 1 in double precision."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * rate / k
        return F.struct(p.alias("p"), (done["sum"] + p).alias("sum"), F.array_append(done["steps"], done["sum"] + p).alias("steps"))

    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["steps"])


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text", weights: Mapping[str | None, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """Per source: (source, size in characters, rate), rates such that the mix is as large as the corpus.

    ``weights`` gives target shares (any positive scale; a source that is
    absent has 0). Without it a source's share is its size to the power
    ``flatten``: 1 keeps the mix as it is, 0 makes all sources equal. A null
    source counts as one source; texts count one character at least.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.greatest(F.coalesce(F.char_length(text), F.lit(0)), F.lit(1)).cast("double")).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "of string, weight double")
        weighted = sizes.join(F.broadcast(given), F.col("of").eqNullSafe(F.col("source")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighted = write_and_read(weighted, new_run_folder(docs.sparkSession, "source-sizes"))
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = (total["size"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select("source", "size", (F.col("weight") * scale / F.col("size")).alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source", id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row as often as its draw says, all rows in an order that is random over the whole result.

    Columns stay as they are. Rows with equal id and text have equal draws.
    """
    parts = F.greatest(F.ceil(F.col("rate") / _PART_RATE), F.lit(1)).cast("int")
    steps = rates.select(F.col("source").alias("__of"), parts.alias("__parts"), _poisson_steps(F.col("rate") / parts).alias("__steps"))
    if rates.count() <= _BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    row = F.xxhash64(F.lit(seed), id_col, text)
    chance = lambda part: F.shiftrightunsigned(F.xxhash64("__row", part), 11) / F.lit(float(1 << 53))
    draw = lambda part: F.size(F.filter("__steps", lambda p: p <= chance(part)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda n, part: n + draw(part))
    drawn = docs.withColumn("__row", row).join(steps, F.col(source).eqNullSafe(F.col("__of"))).withColumn("__copies", copies)
    copied = drawn.withColumn("__copy", F.explode(F.when(F.col("__copies") > 0, F.sequence(F.lit(1), F.col("__copies")))))
    placed = copied.withColumn("__place", F.xxhash64(F.lit("place"), "__row", "__copy"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select(*docs.columns, "__place").repartition(tasks, "__place").sortWithinPartitions("__place").drop("__place")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5, seed: int = 0) -> DataFrame:
    """Documents (doc_id, text, source and any others) repeated or left out so that sources meet their target weights."""
    return replicate(docs, repetition_rates(docs, weights=weights, flatten=flatten), seed)


def mixed_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus remixed, every source's share flattened to the square root of its size."""
    return mix_sources(read_table(spark, f"{folder}/documents.parquet"))
