"""Hard negatives for contrastive training: close rows of another label, but not as close as the positives.

Both searches, for an anchor's positives and for its negatives, are exact and
prune like this. Rows are held in buckets of similar length. An anchor brings
the least score that still matters; over the lengths of anchor and bucket this
is the cosine a row of the bucket needs. Above 1 the bucket is skipped. A high
cosine leaves each coordinate only a narrow range of values: these ranges are
looked up in the bucket's sorted coordinate lists for the anchor's largest
coordinates, and only rows found in every list are multiplied out. A low one
only sets a least length. The least score rises as better rows are found,
longest buckets first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.vector_search import products
from reelstar.session import new_run_folder
from reelstar.sources.tables import write_and_read

_BUCKET_ROWS = 2048
#: Largest coordinates of an anchor whose lists are looked up.
_FOCUS = 4
#: From this cosine on, the ranges are narrow enough to be worth looking up.
_NARROW_COSINE = 0.7
#: Components of the vectors, and number of anchors, that one task searches at a time.
_TASK_COMPONENTS, _TASK_ANCHORS = 1 << 22, 2048
_TOGETHER = 128
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_SLACK = 1e-9


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each positive gets, and their scores in percent of the positive's."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90


class Bucket:
    """Rows of similar length, longest first, with a sorted list of values for each coordinate that is asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.rows, self.lengths = ids, labels, rows, lengths
        self.directions = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def between(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Places of rows whose direction has a value from ``low`` to ``high`` there."""
        if coordinate not in self.lists:
            order = self.directions[:, coordinate].argsort()
            self.lists[coordinate] = order, self.directions[order, coordinate]
        order, values = self.lists[coordinate]
        return order[np.searchsorted(values, low - _SLACK) : np.searchsorted(values, high + _SLACK, side="right")]

    def feasible(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Places of rows that can reach ``cosine`` with ``direction`` by each of its largest coordinates."""
        reach, found = math.acos(min(1.0, cosine)), None
        for coordinate in np.argsort(-np.abs(direction))[:_FOCUS]:
            angle = math.acos(max(-1.0, min(1.0, direction[coordinate])))
            places = self.between(int(coordinate), math.cos(min(math.pi, angle + reach)), math.cos(max(0.0, angle - reach)))
            found = places if found is None else np.intersect1d(found, places, assume_unique=True)
        return found


class Ranking:
    """The k best scores between ``low`` and ``high`` so far; ``low`` rises with them."""

    def __init__(self, k: int, low: int, high: int):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros((2, 0), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.k:
            self.low = max(self.low, int(self.scores[-1]))


def search(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, rankings: list[list[Ranking]], buckets: Iterable[Bucket], same_label: bool) -> None:
    """Add to each anchor's rankings the rows of the same label, or of other labels, except rows with the anchor's id."""
    lengths = np.linalg.norm(anchors, axis=1)
    directions = anchors / np.where(lengths > 0, lengths, 1)[:, None]
    for bucket in buckets:
        least = np.array([min((r.low for r in of), default=_HIGHEST) for of in rankings], np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(lengths > 0, least / lengths, np.where(least > 0, np.inf, -np.inf))
            cosine = np.where(shortest > 0, shortest / bucket.lengths[0], -1.0)
        narrow = np.flatnonzero((cosine >= _NARROW_COSINE) & (cosine <= 1 + _SLACK))
        work = [(np.array([a]), bucket.feasible(directions[a], cosine[a] - _SLACK)) for a in narrow]
        wide = np.flatnonzero(cosine < _NARROW_COSINE)
        wide = wide[np.argsort(shortest[wide])]
        for part in (wide[k : k + _TOGETHER] for k in range(0, len(wide), _TOGETHER)):
            work.append((part, np.flatnonzero(bucket.lengths >= shortest[part[0]] * (1 - _SLACK))))
        for part, places in work:
            for a, scores in zip(part, products(anchors[part], bucket.rows[places])):
                near = scores >= min(r.low for r in rankings[a])
                near &= ((bucket.labels[places] == labels[a]) == same_label) & (bucket.ids[places] != ids[a])
                for ranking in rankings[a] if near.any() else []:
                    ranking.add(bucket.ids[places[near]], scores[near])


def _matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _found(anchors: DataFrame, rows: DataFrame, keys: list[str], k: int, same_label: bool, scale: float, folder: str) -> DataFrame:
    """Per anchor and band (``low``, ``high``): the k best rows that share its ``keys``: anchor_id, band, id and score.

    Tasks get anchors in blocks and rows in slices, both of bounded size. Rows
    shorter than any anchor of their key needs are left out before.
    """
    parts = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.first("dims").alias("size"))
    asks = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / _TASK_ANCHORS).cast("int").alias("blocks"), F.min("shortest").alias("needed"))
    sizes = parts.join(asks, keys).select(*keys, "blocks", "needed", F.ceil(F.col("rows") * F.col("size") / _TASK_COMPONENTS).cast("int").alias("slices"))
    sizes = write_and_read(sizes.withColumn("slices", F.greatest("slices", F.lit(1))), f"{folder}/sizes")
    share = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    asked = anchors.join(sizes, keys).select(*anchors.columns, share("blocks").alias("block"), every("slices").alias("slice"))
    held = rows.join(sizes, keys).where(F.col("length") >= F.col("needed") * (1 - _SLACK)).select(*rows.columns, share("slices").alias("slice"), every("blocks").alias("block"))

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        bands = [list(zip(low, high)) for low, high in zip(asked["low"].to_pylist(), asked["high"].to_pylist())]
        rankings = [[Ranking(k, *band) for band in of] for of in bands]
        ids, labels = asked["id"].to_numpy(), np.array(asked["label"].to_pylist())
        if len(ids) and len(held):
            held = held.sort_by([("length", "descending")])
            vectors, lengths = _matrix(held["v"], scale), held["length"].to_numpy()
            held_ids, held_labels = held["id"].to_numpy(), np.array(held["label"].to_pylist())
            parts = (slice(a, a + _BUCKET_ROWS) for a in range(0, len(lengths), _BUCKET_ROWS))
            buckets = (Bucket(held_ids[p], held_labels[p], vectors[p], lengths[p]) for p in parts)
            search(ids, labels, _matrix(asked["v"], scale), rankings, buckets, same_label)
        rows = [(a, band, r) for a, of in zip(ids, rankings) for band, r in enumerate(of) if len(r.ids)]
        counts = [len(r.ids) for _, _, r in rows]
        none = np.zeros(0, np.int64)
        return pa.table({
            "anchor_id": np.repeat(np.array([a for a, _, _ in rows], np.int64), counts),
            "band": np.repeat(np.array([band for _, band, _ in rows], np.int32), counts),
            "id": np.concatenate([none, *(r.ids for _, _, r in rows)]),
            "score": np.concatenate([none, *(r.scores for _, _, r in rows)]),
        })

    place = [*keys, "block", "slice"]
    found = asked.groupBy(*place).cogroup(held.groupBy(*place)).applyInArrow(best, "anchor_id bigint, band int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, mining: Mining = Mining(), scale: float = 256.0, id_col: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Per anchor, positive and rank: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Components become floor(scale * x); a score is the inner product with the
    anchor, the higher the better, ties to the smaller id. An anchor's positives
    are its best other rows of the same label. A positive's negatives are the
    best rows of other labels that score from ``least_percent`` to
    ``most_percent`` of it. Fewer come back where there are fewer.

    Rows take no part with a null id or label, a null or empty vector, or a null
    or non-finite component; vectors of different sizes do not compare. Of an
    anchor's id that occurs in several rows, one row asks; other repeated rows
    each count. Other columns are not read. ``anchors`` are rows of the same form.
    """
    folder = new_run_folder(vectors.sparkSession, "hard-negatives")
    whole = lambda x: F.floor(x.cast("double") * scale).cast("double")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + whole(x) * whole(x)))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def taking_part(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
        return rows.where(sound).withColumn("dims", F.size("v")).withColumn("length", length)

    rows = write_and_read(taking_part(vectors), f"{folder}/rows")
    asking = write_and_read(taking_part(anchors).dropDuplicates(["id"]), f"{folder}/anchors")
    bounds = lambda low, high: (F.array(F.lit(low)).alias("low"), F.array(F.lit(high)).alias("high"))
    first = asking.select("*", *bounds(_LOWEST, _HIGHEST), F.lit(float("-inf")).alias("shortest"))
    positives = _found(first, rows, ["dims", "label"], mining.positives, True, scale, f"{folder}/positives")
    positives = write_and_read(positives.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives/found")

    percent = lambda share: F.col("positive_score").cast("decimal(20,0)") * share / 100
    bands = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", F.ceil(percent(mining.least_percent)).cast("bigint").alias("low"), F.floor(percent(mining.most_percent)).cast("bigint").alias("high")))).alias("bands"))
    second = asking.join(bands, F.col("id") == F.col("anchor_id")).select(*asking.columns, F.col("bands.low").alias("low"), F.col("bands.high").alias("high"))
    second = second.withColumn("shortest", F.when(F.col("length") > 0, F.array_min("low") / F.col("length")).otherwise(float("-inf")))
    negatives = _found(second, rows, ["dims"], mining.negatives, False, scale, f"{folder}/negatives")
    negatives = negatives.select("anchor_id", (F.col("band") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negatives.join(positives, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
