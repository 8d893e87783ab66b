"""Exact top-k search by inner product over integer vectors, in buckets of similar length.

Rows are sorted by length and packed into blocks, the buckets. A query block
meets every bucket. Its queries bring a score that k rows already reach; over
the lengths of query and bucket this is the cosine a row of that bucket needs.
Above 1 the bucket is skipped. A high cosine confines each coordinate of a
row to a narrow range, so rows are filtered by the query's largest coordinate;
a low one only sets a least length. What is left is multiplied out. Among
vectors of equal length a low cosine leaves nothing to skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read

BLOCK_ROWS = 4096
#: From this cosine on, a coordinate's range is narrow enough to filter by.
_COORDINATE_COSINE = 0.7
#: Queries that are multiplied out together, over the rows long enough for any of them.
_TOGETHER = 256
_EXACT = float(1 << 53)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors held as doubles, exact; beyond 64 bits they stop at its ends."""
    if len(rows) and len(queries) and np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < _EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(x.shape)
    exact = whole(queries) @ whole(rows).T
    return np.array([[max(-(1 << 63), min(int(v), (1 << 63) - 1)) for v in row] for row in exact], np.int64).reshape(exact.shape)


def _blocks(vectors: DataFrame, id_col: str, vector: str, scale: float) -> DataFrame:
    """Valid vectors as whole numbers, longest first, BLOCK_ROWS to a row."""
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    valid = F.col(vector).isNotNull() & F.col(id_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = vectors.where(valid).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("dims"), length.alias("length"))
    order = [F.col("dims"), F.col("length").desc(), F.col("id")]
    placed = kept.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(dims)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                for first in range(a, b, BLOCK_ROWS):
                    last = min(first + BLOCK_ROWS, b)
                    rows = np.floor(scale * batch.column(1).slice(first, last - first).flatten().to_numpy())
                    yield pa.RecordBatch.from_pydict({"dims": [int(dims[a])], "ids": [ids[first:last].tobytes()], "rows": [rows.tobytes()]})

    return placed.mapInArrow(pack, "dims bigint, ids binary, rows binary")


def _unpack(dims: int, ids: bytes, rows: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(rows, np.float64).reshape(len(ids), dims)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        worst = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= worst)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def bucket_matches(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and ids and scores of its k best rows in one bucket among those scoring ``least`` or more."""
    lengths = np.linalg.norm(rows, axis=1)
    own = np.linalg.norm(queries, axis=1)
    longest = lengths.max(initial=0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(own * longest > 0, least / (own * longest), np.where(least > 0, np.inf, -np.inf))
        unit = rows / np.where(lengths > 0, lengths, 1)[:, None]
        shortest = np.where(own > 0, least / own, -np.inf)
    slack = 1e-9
    wide = np.flatnonzero(cosine < _COORDINATE_COSINE)
    wide = wide[np.argsort(shortest[wide])]
    scored = {}
    for first in range(0, len(wide), _TOGETHER):
        part = wide[first : first + _TOGETHER]
        long = np.flatnonzero(lengths >= shortest[part[0]] * (1 - slack))
        scored |= {int(q): (long, found) for q, found in zip(part, products(queries[part], rows[long]))}
    for q in np.flatnonzero(cosine <= 1 + slack):
        if q in scored:
            near, scores = scored.pop(q)
            other = ids[near] != query_ids[q]
            near, scores = near[other], scores[other]
        else:
            focus = int(np.abs(queries[q]).argmax())
            x, t = queries[q, focus] / own[q], min(1.0, cosine[q])
            reach = np.sqrt((1 - t * t) * max(0.0, 1 - x * x)) + slack
            near = np.flatnonzero((unit[:, focus] >= t * x - reach if x > 0 else unit[:, focus] <= t * x + reach) & (lengths * own[q] >= least[q] - slack) & (ids != query_ids[q]))
            scores = products(queries[q : q + 1], rows[near])[0]
        good = np.flatnonzero(scores >= least[q])
        chosen = good[_best(ids[near[good]], scores[good], k)]
        yield int(query_ids[q]), ids[near[chosen]], scores[chosen]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query its k best other rows: query_id, rank (from 1), vec_id and score.

    Components become floor(scale * x); the score is the inner product. Ties
    go to the smaller id. Rows with a null id, a null vector or a null or
    non-finite component take no part; vectors of different lengths do not
    compare. ``queries`` is a stated set of rows, taken in blocks.
    """
    folder = new_run_folder(vectors.sparkSession, "vector-search")
    buckets = write_and_read(_blocks(vectors, id_col, vector, scale), f"{folder}/buckets")
    asked = write_and_read(_blocks(queries, id_col, vector, scale), f"{folder}/queries")
    # One bucket of each vector size gives every query a first score to beat.
    first = {r["dims"]: (r["b"]["ids"], r["b"]["rows"]) for r in buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "rows"), F.length("ids")).alias("b")).toLocalIterator()}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["q_dims"] != pair["dims"]:
                    continue
                query_ids, of = _unpack(pair["q_dims"], pair["q_ids"], pair["q_rows"])
                ids, rows = _unpack(pair["dims"], pair["ids"], pair["rows"])
                sample_ids, sample = _unpack(pair["dims"], *first[pair["dims"]])
                known = products(of, sample).astype(np.float64)
                known[query_ids[:, None] == sample_ids] = -np.inf
                least = np.partition(known, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(of), -np.inf)
                for query, found, scores in bucket_matches(query_ids, of, least, ids, rows, k):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    pairs = asked.toDF("q_dims", "q_ids", "q_rows").repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))).crossJoin(buckets)
    found = pairs.mapInArrow(match, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
