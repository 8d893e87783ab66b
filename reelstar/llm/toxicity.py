"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences. Each sentence has a score of its own, and the
document is toxic unless every sentence is clean: noisy-or. Training fits the
sentence scores so that this combination matches the labels; afterwards the
sentence scores say where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.llm.words import blocks, slices, span_hashes, text_buffer, word_spans
from reelstar.sources.tables import read_table

#: Words are runs of letters and digits; every byte beyond ASCII counts as a letter.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
_OFFENDING = 0.3


@dataclass(frozen=True)
class SentenceModel:
    """A sentence's log-odds of being toxic: ``bias`` plus the weights of its distinct known words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(texts: pa.Array, known: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of texts: bytes, sentence ends, n + 1 offsets of texts into sentences, and words with their sentence.

    With ``known`` (sorted hashes) only those words come, as their places in it.
    """
    data, offsets = text_buffer(texts)
    for first, last in blocks(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        stop = np.zeros(len(part) + 1, bool)
        stop[1:] = _SENTENCE_ENDS[part]
        stop[bounds[1:]] = True
        stop[0] = False
        ends = np.flatnonzero(stop)
        starts, word_ends = word_spans(part, bounds, _GAPS)
        words = span_hashes(part, starts, word_ends)
        if known is not None:
            place = np.searchsorted(known, words)
            hit = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == words) if len(known) else np.zeros(0, np.int64)
            words, starts = place[hit], starts[hit]
        yield part, ends, np.searchsorted(ends, bounds, side="right"), words, np.searchsorted(ends, starts, side="right")


def _telling_words(texts: pa.Array, toxic: np.ndarray, most: int) -> np.ndarray:
    """Words that occur in toxic documents more often than chance explains, at most ``most`` of them."""
    parts, at = [], 0
    for _, _, bounds, words, sentence in _sentences(texts, None):
        names, of = np.unique(words, return_inverse=True)
        docs = np.searchsorted(bounds, sentence, side="right") - 1
        seen = np.unique(docs * len(names) + of)
        docs, of = seen // max(1, len(names)) + at, seen % max(1, len(names))
        parts.append((names, np.bincount(of, minlength=len(names)), np.bincount(of, weights=toxic[docs], minlength=len(names))))
        at += len(bounds) - 1
    names, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    n, bad = (np.bincount(of, weights=np.concatenate([p[k] for p in parts]), minlength=len(names)) for k in (1, 2))
    rate = toxic.mean()
    surprise = (bad - n * rate) / np.sqrt(n * rate * (1 - rate) + 1e-9)
    order = np.argsort(-surprise)[:most]
    return np.sort(names[order[(surprise[order] > 3) & (bad[order] >= 2)]])


def fit_sentence_model(texts: pa.Array, toxic: np.ndarray, most_words: int = 2000, steps: int = 400, penalty: float = 0.02) -> SentenceModel:
    """Fit by gradient descent on the noisy-or likelihood of the document labels (0 or 1).

    Without any toxic example every sentence counts as clean.
    """
    if not toxic.any():
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    toxic = toxic.astype(float)
    known = _telling_words(texts, toxic, most_words)
    word, sentence_of, doc_of, plain, at, sentences = [], [], [], [], 0, 0
    for _, _, bounds, found, sentence in _sentences(texts, known):
        pairs = np.unique(np.stack([sentence, found]), axis=1) if len(found) else np.zeros((2, 0), np.int64)
        ours, place = np.unique(pairs[0], return_inverse=True)
        word.append(pairs[1])
        sentence_of.append(place + sentences)
        of = np.searchsorted(bounds, ours, side="right") - 1
        doc_of.append(of + at)
        plain.append(np.diff(bounds) - np.bincount(of, minlength=len(bounds) - 1))
        at, sentences = at + len(bounds) - 1, sentences + len(ours)
    word, sentence_of, doc_of, plain = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (word, sentence_of, doc_of, plain))

    soft = lambda x: np.logaddexp(0, x)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    values = np.append(np.zeros(len(known)), -6.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, bias = values[:-1], values[-1]
        score = bias + np.bincount(sentence_of, weights=weights[word], minlength=sentences)
        clean = plain * soft(bias) + np.bincount(doc_of, weights=soft(score), minlength=len(toxic))
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-4, 50)), 1.0)
        by_sentence = slope[doc_of] * sigmoid(score)
        gradient = np.append(np.bincount(word, weights=by_sentence[sentence_of], minlength=len(known)) + penalty * weights, by_sentence.sum() + (slope * plain).sum() * sigmoid(bias))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(known, values[:-1], float(values[-1]))


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 15_000) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels (0 or 1) of about ``most`` labelled documents with distinct texts, chosen by a hash of the text. Of different labels of equal texts, the larger counts."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").where(usable)
    share = min(1.0, most / max(1, known.count()))
    chosen = docs.select("doc_id", "text").where(F.col("text").isNotNull() & usable & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000))
    rows = chosen.join(known, "doc_id").groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")).orderBy("text").toArrow()
    return rows["text"].combine_chunks(), rows["toxic"].to_numpy()


def with_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """All columns but the text, then ``score`` (0 to 1) and ``offending``: (start, end, score) of toxic sentences.

    Positions are characters, end exclusive. A null or empty text, or one
    without sentences, scores 0. Columns named score or offending, in any case,
    are replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() not in ("score", "offending") or c == text))
    at, kept = docs.columns.index(text), [c for c in docs.columns if c != text]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
        for part, ends, bounds, found, sentence in _sentences(texts, model.words):
            pairs = np.unique(np.stack([sentence, found]), axis=1) if len(found) else np.zeros((2, 0), np.int64)
            odds = model.bias + np.bincount(pairs[0], weights=model.weights[pairs[1]], minlength=len(ends))
            clean = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, odds))])
            chance = 1 / (1 + np.exp(-odds))
            bad, chars = np.flatnonzero(chance >= _OFFENDING), None
            for first, last in zip(bounds[:-1], bounds[1:]):
                spans = []
                for k in bad[np.searchsorted(bad, first) : np.searchsorted(bad, last)]:
                    if chars is None:
                        chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                    zero = chars[ends[first - 1]] if first else 0
                    begin = chars[ends[k - 1]] if k else 0
                    spans.append({"start": int(begin - zero), "end": int(chars[ends[k]] - zero), "score": float(chance[k])})
                yield float(-np.expm1(clean[first] - clean[last])), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, spans = zip(*score(batch.column(at))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(batch.columns) if k != at), pa.array(scores, pa.float64()), pa.array(spans, kind)], [*kept, "score", "offending"])

    added = StructType.fromDDL("score double, offending array<struct<start:int,end:int,score:double>>")
    return docs.mapInArrow(run, StructType(docs.select(*kept).schema.fields + added.fields))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids is held out of training."""
    docs = read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_sentence_model(*training_sample(docs, read_table(spark, f"{folder}/labels.parquet"), ~held_out))
    found = with_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")
