"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every list sorts the vectors by one random projection. Two vectors collide in
a list when each lies in the window around the other. Pairs that collide in
enough lists are verified by cosine. The count is calibrated: it is the
largest that a pair at the least cosine reaches with the wanted recall. One
projection alone leaves a fixed share of all pairs in a window, so a list is
first divided into cells by the signs of further projections; their number
follows the number of vectors, which keeps cells the same size.

A pair is verified in the first list in which it collides, so links are
counted where they are found and no pair is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.components import connected_components
from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read

_CELL_ROWS = 256
#: Larger cells are divided into chunks of this size, compared two at a time.
_CHUNK_ROWS = 2048
#: Half a window's width in standard deviations of a linked pair's distance.
_WINDOW = 2.5


@dataclass(frozen=True)
class Projections:
    """How many lists there are, how they are divided, and how many collisions make a candidate."""

    cosine: float
    signs: int
    lists: int
    count: int

    @classmethod
    def calibrated(cls, rows: int, cosine: float = 0.95, recall: float = 0.999) -> Projections:
        """The fewest lists in which a pair at ``cosine`` collides twice with probability ``recall``, and its count."""
        signs = max(0, math.ceil(math.log2(max(1, rows) / _CELL_ROWS)))
        hit = (1 - math.acos(cosine) / math.pi) ** signs * math.erf(_WINDOW / math.sqrt(2))
        reached = lambda lists, count: 1 - sum(math.comb(lists, k) * hit**k * (1 - hit) ** (lists - k) for k in range(count))
        lists = next(n for n in range(2, 100_000) if reached(n, 2) >= recall)
        return cls(cosine, signs, lists, max(c for c in range(2, lists + 1) if reached(lists, c) >= recall))

    def of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each unit vector's cell and place in every list."""
        directions = np.random.default_rng(units.shape[1]).standard_normal((units.shape[1], self.lists, self.signs + 1))
        found = np.einsum("nd,dlk->nlk", units, directions, optimize=True)
        return (found[:, :, 1:] > 0) @ (1 << np.arange(self.signs, dtype=np.int64)), found[:, :, 0]


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n rows with links a-b: the first row each is linked with, over any number of links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _linked(units: np.ndarray, chunk: np.ndarray, in_list: int, rule: Projections) -> tuple[np.ndarray, np.ndarray]:
    """Links among a cell's rows that this list has to find: rows of one chunk, or of two different ones."""
    cells, places = rule.of(units)
    width = _WINDOW * math.sqrt(2 - 2 * rule.cosine)
    a_all, b_all = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    two = chunk.min() != chunk.max()
    for first in range(0, len(units), 256):
        rows = slice(first, first + 256)
        count = np.zeros((len(units[rows]), len(units)), np.int16)
        for k in range(rule.lists):
            hit = (cells[rows, k, None] == cells[:, k]) & (np.abs(places[rows, k, None] - places[:, k]) <= width)
            if k == in_list:
                ours = hit & (count == 0)
            count += hit
        ours &= (count >= rule.count) & (np.arange(first, first + len(count))[:, None] < np.arange(len(units)))
        if two:
            ours &= chunk[rows, None] != chunk
        a, b = np.nonzero(ours)
        good = np.einsum("nd,nd->n", units[first + a], units[b]) >= rule.cosine
        a_all.append(a[good] + first)
        b_all.append(b[good])
    return np.concatenate(a_all), np.concatenate(b_all)


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: id, n_links (other rows at ``cosine`` or more), component_id (smallest id reachable) and kept.

    Equal vectors are compared once. Vectors that are null, zero, or hold null
    or non-finite components link with nothing, nor do vectors of different
    lengths with each other. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "near-vectors")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(sound, F.col(vector).cast("array<double>")).alias("v")).withColumn("print", F.xxhash64("v"))
    classes = write_and_read(rows.where("v is not null").groupBy("v", "print").agg(F.min("id").alias("first"), F.count("*").alias("copies")), f"{folder}/classes")
    rule = Projections.calibrated(classes.count(), cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                units = _units(part.column(0).flatten().to_numpy().reshape(-1, size))
                cells, _ = rule.of(units)
                for k in range(rule.lists):
                    yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), part.column(0), pa.array(np.full(len(units), size, np.int32)), pa.array(np.full(len(units), k, np.int32)), pa.array(cells[:, k])], ["first", "copies", "v", "dims", "list", "cell"])

    cell = ["dims", "list", "cell"]
    placed = classes.select("v", "first", "copies").mapInArrow(place, "first bigint, copies bigint, v array<double>, dims int, list int, cell bigint")
    large = placed.groupBy(*cell).count().where(F.col("count") > _CHUNK_ROWS).select(*cell, F.ceil(F.col("count") / _CHUNK_ROWS).cast("int").alias("chunks"))
    large = write_and_read(large, f"{folder}/large-cells")
    dealt = placed.join(large, cell, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("chunk", F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int"))
    # A chunk meets every chunk of its cell, itself included.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))

    def link(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("first")
        ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()
        chunk, size, in_list = group["chunk"].to_numpy(), key[0].as_py(), key[1].as_py()
        a = b = np.zeros(0, np.int64)
        if key[3].as_py() == key[4].as_py() or chunk.min() != chunk.max():
            a, b = _linked(_units(group["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)), chunk, in_list, rule)
        links = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
        some = np.flatnonzero(links)
        return pa.table({"first": ids[some], "links": links[some].astype(np.int64), "root": ids[_roots(len(ids), a, b)][some]})

    found = dealt.select("first", "copies", "v", *cell, "chunk", "low", "high").groupBy(*cell, "low", "high").applyInArrow(link, "first bigint, links bigint, root bigint")
    found = write_and_read(found, f"{folder}/links")
    groups = connected_components(found, "first", "root").toDF("first", "component")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    by_class = classes.join(links, "first", "left").join(groups, "first", "left")
    by_class = write_and_read(by_class.select("v", "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component")), f"{folder}/components")
    known = rows.join(by_class, ["print", "v"], "left")
    component = F.coalesce("component", "id")
    return known.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_vectors(read_table(spark, f"{folder}/embeddings.parquet"))
