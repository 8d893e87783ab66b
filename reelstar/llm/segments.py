"""Cut texts into segments that a tokenizer may encode one by one.

Real text repeats its words, so encoding each distinct segment of an Arrow
batch once and putting the ids together again is several times cheaper than
encoding every text, with the same ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelstar.llm.words import text_buffer


def distinct_segments(texts: pa.Array, lower: bool = False, punctuation: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct segments, the segment number at every place, and n + 1 offsets of texts into those.

    Texts are cut before every run of spaces and on both sides of every line
    feed; joined together, a text's segments are the whole text. With
    ``lower``, A-Z become lower case; with ``punctuation``, texts are also cut
    between a letter a-z and a full stop or comma.
    """
    data, offsets = text_buffer(texts)
    first, last = int(offsets[0]), int(offsets[-1])
    data, bounds = data[first:last], offsets - first
    if lower:
        data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    space, line = data == 0x20, data == 0x0A
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = line | space
    cut[1:-1] &= ~(space[1:] & space[:-1])
    cut[1:] |= line
    if punctuation:
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
        cut[1:-1] |= letter[:-1] & ((data[1:] == 0x2E) | (data[1:] == 0x2C))
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    if len(data) == 0:
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, bounds)


class SegmentIds:
    """Ids of segments, remembered from batch to batch, so that a common word is encoded once."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], most: int = 500_000):
        self.encode, self.most = encode, most
        self.places: dict[str, int] = {}
        self.ids: pa.ListArray | None = None

    def of(self, segments: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """A list of id lists, and where in it each segment's ids are. Past ``most`` segments it starts afresh."""
        if len(self.places) > self.most:
            self.places, self.ids = {}, None
        texts = segments.to_pylist()
        new = [k for k, t in enumerate(texts) if t not in self.places]
        if new:
            encoded = self.encode(segments.take(pa.array(new)))
            for k in new:
                self.places[texts[k]] = len(self.places)
            self.ids = encoded if self.ids is None else pa.concat_arrays([self.ids, encoded])
        return self.ids, np.fromiter((self.places[t] for t in texts), np.int64, len(texts))


def put_together(ids: pa.ListArray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and n + 1 offsets of texts into them."""
    counts = np.diff(ids.offsets.to_numpy())[places] if len(places) else np.zeros(0, np.int64)
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return ids.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False), total[bounds]
