"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours
whose joined text is in the vocabulary, ordered by score; the best pair
(leftmost among equals) is joined and its new neighbours enter the agenda,
until no pair is left. Characters outside the vocabulary become byte pieces.
No piece has a space after another character and none holds a line feed, so
segments between those places are encoded independently, each distinct segment
once per task. The agendas of all short segments advance together as
arrays; a long segment has a heap. Every distinct segment is checked against
the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.llm.segments import SegmentIds, distinct_segments, put_together
from reelstar.llm.words import slices
from reelstar.sources.tables import read_table

SPACE = "▁"
#: Longer segments use a heap of their own.
_LONG = 64
_NONE = np.int64(1) << 40


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece model of type BPE."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        texts = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.symbols = {texts[i]: i for i in plain}
        self.pieces = size
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for c in sorted({c for i in plain for c in texts[i]} - self.symbols.keys()):
            self.symbols[c] = len(self.symbols) + size
        order = {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: -lib.get_score(i)))}
        joins = {}
        for i in plain:
            for cut in range(1, len(texts[i])):
                left, right = self.symbols.get(texts[i][:cut]), self.symbols.get(texts[i][cut:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = (order[i], i)
        self.joins = joins
        keys = np.array(sorted(joins), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.array([*(joins[k][0] for k in keys.tolist()), _NONE], np.int64)
        self.made = np.array([*(joins[k][1] for k in keys.tolist()), -1], np.int64)
        self.letters = np.arange(0x110000, dtype=np.int64) + (1 << 31)  # a character outside the vocabulary joins nothing
        for text, i in self.symbols.items():
            if len(text) == 1:
                self.letters[ord(text)] = i
        as_bytes = [b"" if lib.is_control(i) or lib.is_unknown(i) else texts[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            as_bytes[i] = bytes([b])
        self.bytes_of = pa.array(as_bytes, pa.large_binary())
        self.known = SegmentIds(self._segment_ids)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], _NONE), np.where(found, self.made[at], -1)

    def _long(self, symbols: list[int]) -> list[int]:
        """One segment's agenda as a heap over a linked list of symbols."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def enter(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (found := self.joins.get(symbols[i] << 32 | symbols[j])):
                heapq.heappush(agenda, (found[0], i, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            enter(i, i + 1)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = self.joins[left << 32 | right][1], -1
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            enter(before[i], i)
            enter(i, after[i])
        return [s for s in symbols if s >= 0]

    def _short(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All agendas at once: every round joins the best pair of every segment that has one."""
        rank, made = np.full(len(symbols), _NONE), np.full(len(symbols), -1, np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], made[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank * len(symbols) + np.arange(len(symbols)), starts)
            more = best < _NONE * len(symbols)
            if not more.all():
                ended = np.repeat(~more, np.diff(np.append(starts, len(symbols))))
                done.append((symbols[ended], word[ended]))
            at = best[more] % len(symbols)
            symbols[at] = made[at]
            keep = np.repeat(more, np.diff(np.append(starts, len(symbols))))
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            if not len(symbols):
                break
            rank[at], made[at] = _NONE, -1
            for i in (at[at > 0] - 1, at[at < len(symbols) - 1]):
                i = i[word[i] == word[i + 1]]
                rank[i], made[i] = self._pairs(symbols[i], symbols[i + 1])
        symbols, word = (np.concatenate([x[k] for x in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _segment_ids(self, segments: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(segments).to_numpy(zero_copy_only=False).astype(np.int64)
        chars = np.frombuffer("".join(segments.to_pylist()).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols, word = self.letters[chars], np.repeat(np.arange(len(segments)), lengths)
        long = lengths > _LONG
        in_long = long[word]
        parts = [self._short(symbols[~in_long], word[~in_long])]
        ends = np.cumsum(lengths)
        for k in np.flatnonzero(long):
            ids = np.array(self._long(symbols[ends[k] - lengths[k] : ends[k]].tolist()), np.int64)
            parts.append((ids, np.full(len(ids), k)))
        symbols, word = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        outside = symbols >= self.pieces
        if outside.any():
            letter = {i: c for c, i in self.symbols.items() if i >= self.pieces}
            encoded = [(letter.get(s) or chr(s - (1 << 31))).encode() for s in symbols[outside].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[outside] = [len(b) for b in encoded]
            symbols, word, outside = np.repeat(symbols, counts), np.repeat(word, counts), np.repeat(outside, counts)
            symbols[outside] = np.array(self.byte_ids)[np.frombuffer(b"".join(encoded), np.uint8)]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(segments)))])
        return self._checked(segments, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(symbols, pa.int32())))

    def _checked(self, segments: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """The ids after comparison with the library; if a segment differs, the library's ids.

        The library gets segments behind line feeds, many to a text: behind a
        line feed a segment is encoded as within its own text.
        """
        line, space = self.library.encode("\n")[1], self.library.encode("\n")[0]
        texts = segments.to_pylist()
        rows = range(0, len(texts), 500)
        theirs = self.library.encode(["\n" + "\n".join(texts[i : i + 500]) for i in rows], num_threads=1)
        starts = ids.offsets.to_numpy()[:-1]
        ours = np.insert(ids.values.to_numpy(), starts, line)
        ours = np.insert(ours, starts[::500] + np.arange(0, len(texts), 500), space)
        if np.array_equal(ours, np.fromiter(chain.from_iterable(theirs), np.int32)):
            return ids
        return pa.array([x[2:] for x in self.library.encode(["\n" + t for t in texts], num_threads=1)], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and n + 1 offsets into them. Null and empty texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        segments, places, bounds = distinct_segments(texts)
        if not len(segments):
            return np.zeros(0, np.int32), bounds
        ids, slots = self.known.of(segments)
        return put_together(ids, slots[places], bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids; a leading space is the encoder's and goes. Invalid bytes become U+FFFD."""
        pieces = self.bytes_of.take(pa.array(ids))
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(ids) + 1]
        starts = ends[bounds]
        data = pieces.buffers()[2]
        data = data.to_pybytes() if data is not None else b""
        texts = [data[a + (data[a : a + 1] == b" ") : b] if b > a else b"" for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        return pa.array([t.decode("utf-8", "replace") for t in texts], pa.large_string())


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """All columns but the text, then ``ids`` (array of piece ids) and ``decoded`` (their text).

    Null and empty texts have no ids and decode to ''. Columns of ``docs``
    named ids or decoded, in any case, are replaced. ``model_path`` is read once, where the
    job is started, and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.select(*(c for c in docs.columns if c.lower() not in ("ids", "decoded") or c == text))
    kept = [c for c in docs.columns if c != text]
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        codec.known = SegmentIds(codec._segment_ids, most=200_000)  # an idle worker keeps no texts
        for batch in slices(batches, rows=200):
            ids, bounds = codec.encode(batch.column(at))
            decoded = codec.decode(ids, bounds)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(batch.columns) if k != at), lists, decoded.cast(pa.string())], [*kept, "ids", "decoded"])
        codec.known = SegmentIds(codec._segment_ids)

    schema = StructType(docs.select(*kept).schema.fields + StructType.fromDDL("ids array<int>, decoded string").fields)
    return docs.mapInArrow(run, schema)


def piece_digests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of ids, and digests of its ids and of the text they decode to."""
    docs = read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text")
    found = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
