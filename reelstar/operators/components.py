"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources.tables import write_and_read


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (v, m) with v > m."""
    both = links.union(links.select("m", "v")).toDF("u", "w")
    least = both.groupBy("u").agg(F.min("w").alias("w")).select(F.col("u").alias("m"), F.least("u", "w").alias("c"))
    large = links.join(least, "m").select("v", F.col("c").alias("m")).distinct()
    root = large.groupBy("v").agg(F.min("m").alias("c"))
    small = large.join(root, "v").select(F.col("m").alias("v"), F.col("c").alias("m")).where("v <> m")
    return small.union(root).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per id in a link: (id, component), the smallest id reachable from it, itself included.

    Links need no direction; repeats, self-links and links with a null end
    change nothing. Each round hooks every id to the smallest neighbour of its
    neighbours, so chains shrink by a constant factor per round, and only
    per-id minimums are ever gathered, never an id's list of neighbours. The
    links are written to the shared folder each round; the loop ends when a
    round changes nothing.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    ends = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, seen, step = write_and_read(ends.distinct(), f"{folder}/0"), None, 0
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m")), F.sum(F.xxhash64("m", "v").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            break
        seen, step = now, step + 1
        links = write_and_read(_round(links), f"{folder}/{step}")
    return links.union(links.select("m", "m").distinct()).toDF("id", "component")
