"""Token ids of a corpus in binary blocks, with near-minimal document boundaries.

A block holds the ids of consecutive documents as one little-endian array of
32-bit integers. Where documents begin is a rising sequence, kept in
Elias-Fano form: about two bits a document plus the low bits of its start,
instead of a table of 64-bit offsets. Blocks are rows of a Parquet table,
which gives them Spark's write commit, retries and any storage it reaches.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstar.llm.segments import SegmentIds, distinct_segments, put_together
from reelstar.llm.words import slices
from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table

#: A block is closed once it has this many ids; one longer document fills its own block.
BLOCK_IDS = 1 << 21
_SAMPLE = 256
_PARTING = "\x01"


class RisingSequence:
    """Whole numbers that never fall, in Elias-Fano form.

    The low ``width`` bits of each value are packed; the high parts are a
    bitmap with value i's bit at (value >> width) + i. ``select`` finds that
    bit from a sample of every 256th position.
    """

    def __init__(self, n: int, base: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.base, self.width, self.low, self.high = n, base, width, low, high
        self._samples: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> RisingSequence:
        if not len(values):
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        base = int(values[0])
        rest = values.astype(np.int64).view(np.uint64) - np.uint64(base & 0xFFFFFFFFFFFFFFFF)
        width = max(0, (int(rest[-1]) // len(values)).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        places = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(int(places[-1]) + 1, np.uint8)
        bits[places] = 1
        return cls(len(values), base, width, low, np.packbits(bits))

    def values(self) -> np.ndarray:
        """All values as 64-bit integers."""
        places = np.flatnonzero(np.unpackbits(self.high))[: self.n]
        high = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.width)
        bits = np.unpackbits(self.low, count=self.n * self.width).reshape(self.n, self.width).astype(np.uint64)
        low = (bits << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high + low + np.uint64(self.base & 0xFFFFFFFFFFFFFFFF)).view(np.int64)

    def select(self, i: int) -> int:
        """Value i alone, reading the bitmap from the nearest sampled position."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        if self._samples is None:
            self._samples = np.flatnonzero(np.unpackbits(self.high))[::_SAMPLE].copy()
        at, left = int(self._samples[i // _SAMPLE]), i % _SAMPLE
        byte = at // 8
        left += int(np.unpackbits(self.high[byte : byte + 1])[: at % 8].sum())
        while (ones := int(self.high[byte]).bit_count()) <= left:
            left, byte = left - ones, byte + 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1]))[left])
        first = i * self.width
        bits = np.unpackbits(self.low[first // 8 : (first + self.width + 7) // 8])[first % 8 : first % 8 + self.width]
        return self.base + ((place - i) << self.width) + sum(int(b) << k for k, b in enumerate(bits))

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.base, self.width, len(self.low)], "<i8").tobytes()
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> RisingSequence:
        n, base, width, cut = np.frombuffer(data, "<i8", 4).tolist()
        body = np.frombuffer(data, np.uint8, offset=32)
        return cls(n, base, width, body[:cut], body[cut:])


class TextEncoder:
    """Encodes whole texts with a tokenizer that drops white space and keeps letters and punctuation apart.

    Distinct segments go in many to a text, parted by a control character
    between spaces, whose id stems from nothing else. A segment that holds it,
    or the opening of a special token, goes in alone.
    """

    def __init__(self, config: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(config)
        (self.part_id,) = self.tokenizer.encode(_PARTING, add_special_tokens=False).ids
        self.openings = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()}
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.known = SegmentIds(self._segment_ids)

    def _segment_ids(self, segments: pa.Array) -> pa.ListArray:
        alone = np.zeros(len(segments), bool)
        for mark in (_PARTING, *self.openings):
            alone |= pc.match_substring(segments, mark).to_numpy(zero_copy_only=False)
        words = segments.to_pylist()
        plain = [w for w, a in zip(words, alone) if not a]
        rows = [f" {_PARTING} ".join(["", *plain[i : i + 100]]) for i in range(0, len(plain), 100)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)), np.int64)
        parts = ids == self.part_id
        single = [self.tokenizer.encode(w, add_special_tokens=False).ids for w, a in zip(words, alone) if a]
        counts = np.zeros(len(words), np.int64)
        counts[~alone] = np.diff(np.append(np.flatnonzero(parts), len(ids))) - 1
        counts[alone] = [len(x) for x in single]
        every, in_alone = np.empty(counts.sum(), np.int64), np.repeat(alone, counts)
        every[~in_alone] = ids[~parts]
        every[in_alone] = list(chain.from_iterable(single))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(every))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and n + 1 offsets into them."""
        special = any(pc.any(pc.match_substring(texts, mark)).as_py() for mark in self.openings)
        segments, places, bounds = distinct_segments(texts, lower=self.lower and not special, punctuation=not special)
        if not len(segments):
            return np.zeros(0, np.int64), bounds
        ids, slots = self.known.of(segments)
        return put_together(ids, slots[places], bounds)


@lru_cache(maxsize=2)
def _encoder(config: str) -> TextEncoder:
    return TextEncoder(config)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write blocks in ascending order of ``id_col`` (a whole number).

    Null and empty texts have the end id alone. Rows with a null id come
    first; rows with equal ids follow one another. Other columns are not kept.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, before = _encoder(config), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            names, counts, ids = (np.concatenate([h[k] for h in held]) for k in range(3))
            known = names[~np.isnan(names)] if names.dtype == float else names
            row = {
                "block": [number], "before": [before], "ids_total": [len(ids)], "unnamed": [len(names) - len(known)],
                "documents": [RisingSequence.of(known.astype(np.int64)).to_bytes()],
                "starts": [RisingSequence.of(np.cumsum(counts) - counts).to_bytes()], "ids": [ids.astype("<u4").tobytes()],
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in slices(batches):
            names = batch.column(0)
            missing = names.null_count
            ids, bounds = encoder.encode(batch.column(1))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            first = 0
            while first < batch.num_rows:
                room = BLOCK_IDS - sum(len(h[2]) for h in held)
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + room, side="right")) - 1)
                if first < missing:
                    last = min(last, missing)
                part = names.slice(first, last - first)
                values = np.full(last - first, np.nan) if first < missing else part.to_numpy(zero_copy_only=False).astype(np.int64)
                if held and held[-1][0].dtype != values.dtype:
                    yield block()
                    before, number, held = before + sum(len(h[2]) for h in held), number + 1, []
                held.append((values, np.diff(bounds[first : last + 1]), ids[bounds[first] : bounds[last]]))
                first = last
                if sum(len(h[2]) for h in held) >= BLOCK_IDS or first < batch.num_rows:
                    yield block()
                    before, number, held = before + sum(len(h[2]) for h in held), number + 1, []
        if held:
            yield block()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(id_col).asc_nulls_first()
    placed = docs.select(F.col(id_col).cast("bigint").alias(id_col), text).repartitionByRange(parts, order).sortWithinPartitions(order)
    schema = "block bigint, before bigint, ids_total bigint, unnamed bigint, documents binary, starts binary, ids binary"
    placed.mapInArrow(blocks, schema).withColumn("part", F.spark_partition_id()).write.parquet(path)


def _with_offsets(blocks: DataFrame) -> DataFrame:
    """The blocks, each with ``offset``: how many ids the partitions before its own hold."""
    totals = blocks.groupBy("part").agg(F.sum("ids_total").alias("total"))
    other = totals.select(F.col("part").alias("earlier"), F.col("total").alias("ids_earlier"))
    # One row for each written partition, whatever the number of documents.
    offsets = totals.join(F.broadcast(other), F.col("earlier") < F.col("part"), "left").groupBy("part").agg(F.coalesce(F.sum("ids_earlier"), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "part")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the blocks: doc_id, start (ids of all documents before it) and its ids as binary."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(row["ids"])
                starts = RisingSequence.from_bytes(row["starts"]).values()
                names = [None] * row["unnamed"] + RisingSequence.from_bytes(row["documents"]).values().tolist()
                ends = np.append(starts[1:], row["ids_total"])
                for i in range(0, len(names), 5000):
                    cut = slice(i, i + 5000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[cut], pa.int64()), pa.array(starts[cut] + row["offset"] + row["before"]), pa.array([bytes(ids[4 * a : 4 * b]) for a, b in zip(starts[cut], ends[cut])], pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    return _with_offsets(read_table(spark, path)).mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """The rows of :func:`read_token_blocks` for the given ids, looked up in the compact boundaries without expanding them."""
    wanted = sorted(set(doc_ids))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(row["ids"])
                names, starts = RisingSequence.from_bytes(row["documents"]), RisingSequence.from_bytes(row["starts"])
                if not names.n:
                    continue
                low, high = bisect_left(wanted, names.select(0)), bisect_right(wanted, names.select(names.n - 1))
                for name in wanted[low:high]:
                    place = bisect_left(range(names.n), name, key=names.select)
                    while place < names.n and names.select(place) == name:
                        at = place + row["unnamed"]
                        start, end = starts.select(at), starts.select(at + 1) if at + 1 < starts.n else row["ids_total"]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name], pa.int64()), pa.array([start + row["offset"] + row["before"]], pa.int64()), pa.array([bytes(ids[4 * start : 4 * end])], pa.binary())],
                            ["doc_id", "start", "ids"],
                        )
                        place += 1

    return _with_offsets(read_table(spark, path)).mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def token_blocks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token blocks, read them back: start, length and checksum of each document's ids."""
    docs = read_table(spark, f"{folder}/documents.parquet")
    path = new_run_folder(spark, "token-blocks")
    write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    found = read_token_blocks(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
