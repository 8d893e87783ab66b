"""The best new items of every user by a factor model, exact and in blocks.

A score is the inner product of a user's and an item's factors, so it is at
most the product of their lengths. Users and items are packed into blocks and
every pair of blocks is one row of work. The longest items give each user a
score to beat; in a block only the items long enough to beat it are multiplied
out, and only those that do beat it are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources import write_and_read

USER_ROWS = 4096
ITEM_ROWS = 32768
#: A block of users ends early when they know more items than this in all.
KNOWN_ITEMS = 1 << 20
#: Longest items, which give every user a first score to beat.
FIRST_ITEMS = 2048
#: Users that are multiplied out together.
_TOGETHER = 256


def _floats(column: pa.Array) -> bytes:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).tobytes()


def _item_blocks(items: DataFrame) -> DataFrame:
    """Items (id, features), the longest first, ITEM_ROWS to a row."""
    length = F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    order = [F.col("length").desc(), F.col("id")]
    parts = -(-items.count() // ITEM_ROWS) or 1
    placed = items.select("id", "features", length.alias("length")).repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ITEM_ROWS):
                part = batch.slice(first, ITEM_ROWS)
                ids = part.column(0).to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({"items": [ids.tobytes()], "item_factors": [_floats(part.column(1))]})

    return placed.mapInArrow(pack, "items binary, item_factors binary")


def _user_blocks(users: DataFrame) -> DataFrame:
    """Users (id, features, known items), up to USER_ROWS to a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
            first = 0
            while first < batch.num_rows:
                before = ends[first - 1] if first else 0
                last = min(first + USER_ROWS, max(first + 1, int(np.searchsorted(ends, before + KNOWN_ITEMS, "right"))))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_pydict({
                    "users": [part.column(0).to_numpy().astype(np.int64).tobytes()], "user_factors": [_floats(part.column(1))],
                    "n_known": [np.diff(ends[first:last], prepend=before).astype(np.int64).tobytes()],
                    "known": [part.column(2).flatten().to_numpy().astype(np.int64).tobytes()],
                })
                first = last

    return users.mapInArrow(pack, "users binary, user_factors binary, n_known binary, known binary")


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among ``ids``, and where."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    found = np.flatnonzero(ids[at] == wanted)
    return found, at[found]


def pair_scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products of rows, added up in single precision as the model's own scores are, so that they don't depend on the block."""
    total = np.zeros(len(users), np.float32)
    for of_user, of_item in zip(users.T, items.T):
        total += of_user * of_item
    return total.astype(np.float64)


def block_best(users: np.ndarray, owner: np.ndarray, known: np.ndarray, first: tuple[np.ndarray, np.ndarray], ids: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of users, places of items and scores: per user the k best unknown items of a block, without those that k items of ``first`` beat.

    User ``owner[i]`` knows item ``known[i]``.
    """
    scores = users @ first[1].T
    found, at = _places(first[0], known)
    scores[owner[found], at] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(users), -np.inf, np.float32)
    own, lengths = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    least = least - 1e-5 * (own * np.linalg.norm(first[1], axis=1).max() + 1e-30)  # single precision
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.where(own > 0, least / own, -np.inf)
    found, at = _places(ids, known)
    taken = np.sort(owner[found] * len(ids) + at)
    order = np.argsort(shortest)
    chosen = []
    for start in range(0, len(order), _TOGETHER):
        part = order[start : start + _TOGETHER]
        long = np.flatnonzero(lengths >= shortest[part[0]] * (1 - 1e-5))
        if not len(long):
            break  # the users that follow need longer items still
        good = np.flatnonzero(((users[part] @ items[long].T) >= least[part][:, None]).ravel())
        user, item = part[good // len(long)], long[good % len(long)]
        new = ~np.isin(user * len(ids) + item, taken, assume_unique=True)
        user, item = user[new], item[new]
        score = pair_scores(users[user], items[item])
        best = np.lexsort((ids[item], -score, user))
        user, item, score = user[best], item[best], score[best]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        chosen.append((user[rank < k], item[rank < k], score[rank < k]))
    if not chosen:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(column) for column in zip(*chosen))


def best_new_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Per user the k items of highest score among those not known: user, rank (from 1), item, score; ties to smaller ids.

    ``users`` has id, features and known (an array of item ids), ``items`` has
    id and features. Fewer than k rows if fewer items are left.
    """
    folder = new_run_folder(items.sparkSession, "best-items")
    asked = write_and_read(_user_blocks(users.select("id", "features", "known")), f"{folder}/users")
    blocks = write_and_read(_item_blocks(items), f"{folder}/items")
    length = F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = items.orderBy(length.desc(), "id").limit(FIRST_ITEMS).select("id", "features").collect()
    first = np.array([r.id for r in longest], np.int64), np.array([r.features for r in longest], np.float32)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                users, ids = np.frombuffer(value["users"], np.int64), np.frombuffer(value["items"], np.int64)
                owner = np.repeat(np.arange(len(users)), np.frombuffer(value["n_known"], np.int64))
                factors = [np.frombuffer(value[side], np.float32).reshape(n, -1) for side, n in (("user_factors", len(users)), ("item_factors", len(ids)))]
                user, item, score = block_best(factors[0], owner, np.frombuffer(value["known"], np.int64), first, ids, factors[1], k)
                yield pa.RecordBatch.from_arrays([pa.array(users[user]), pa.array(ids[item]), pa.array(score)], ["user", "item", "score"])

    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = asked.repartition(parts).crossJoin(blocks).mapInArrow(match, "user bigint, item bigint, score double")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")
