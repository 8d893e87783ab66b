"""Vectorized word and shingle hashes of whole Arrow batches of text.

Words are runs of bytes other than space and the control characters tab to
carriage return; A-Z count as lower case. A word's 64-bit hash depends on its
bytes alone, so it is the same in every document, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes hashed at a time; a longer document is hashed alone.
_BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((lower + np.uint64(1)) * _BASE)


_CODES = _byte_codes()
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_POWERS["up"]):
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, _BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound what a worker holds at a time.

    After each slice Arrow returns its unused memory, which a worker would
    otherwise keep through the stages that follow.
    """
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
            pa.default_memory_pool().release_unused()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about _BLOCK_BYTES together."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; bytes in ``gaps`` and document offsets (``bounds``) separate words."""
    wordy = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = wordy[1:] != wordy[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    cuts = cuts[cuts < len(data)]
    ends = np.append(cuts[1:], len(data))
    keep = wordy[cuts] if len(cuts) else np.zeros(0, bool)
    return cuts[keep], ends[keep]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of documents: first, last, the hashes of their words, and n + 1 offsets into those."""
    data, offsets = text_buffer(texts)
    for first, last in blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(part, bounds)
        yield first, last, span_hashes(part, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each document's sorted distinct hashes of runs of ``words`` words.

    A document with fewer words has its whole sequence as its one shingle; a
    document without words has none.
    """
    factor = np.uint64(0xD6E8FEB86659FD93)
    for first, last, hashes, bounds in word_hashes(texts):
        joined = hashes.copy()
        for k in range(1, words):
            whole = max(0, len(hashes) - k)
            joined[:whole] = joined[:whole] * factor + hashes[k:]
        joined = mix(joined)
        for i in range(last - first):
            lo, hi = bounds[i], bounds[i + 1]
            if hi - lo >= words:
                found = np.sort(joined[lo : hi - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif hi > lo:
                every = hi - lo
                for h in hashes[lo:hi].tolist():
                    every = (int(every) * int(factor) + h) & 0xFFFFFFFFFFFFFFFF
                yield mix(np.array([every], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
