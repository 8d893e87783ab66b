"""Language identification by fusing evidence with Bayes' rule.

Three kinds of evidence speak for a language: the text (letter trigrams under
a model per language), the language the document declares, and where it comes
from. The last two are learned from the corpus itself by grouped sums of what
the texts say: how often each declared value goes with each language, and a
prior per host, smoothed towards its site, that towards its address suffix,
and that towards the whole corpus, so that a host with few pages borrows from
its parents.

A text may also be in none of the languages: ``other`` is one more outcome.
Its evidence is how far the text's trigrams fall short of what any mixture of
the known languages would give them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.llm.words import blocks, slices, text_buffer
from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read

_BITS = 15
#: Neighbouring trigrams repeat each other's evidence; each counts as this part of one.
_WEIGHT = 0.25
#: A parent's prior weighs as much as this many documents.
_PARENT_WEIGHT = 5.0
#: The outcome for texts that fit no known language.
OTHER = "other"


def _letters() -> np.ndarray:
    """Bytes as trigrams see them: a-z in lower case, bytes of other letters as they are, all else one gap."""
    seen = np.zeros(256, np.uint32)
    seen[128:] = np.arange(128, 256)
    for upper, lower in zip(range(65, 91), range(97, 123)):
        seen[upper] = seen[lower] = lower
    return seen


_SEEN = _letters()


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of texts: hashed trigrams around a letter, n + 1 offsets of texts into those, and bytes of letters per text."""
    data, offsets = text_buffer(texts)
    for first, last in blocks(offsets):
        part = _SEEN[data[offsets[first] : offsets[last]]]
        bounds = offsets[first : last + 1] - offsets[first]
        code = np.zeros(len(part), np.uint32)
        if len(part) > 2:
            code[:-2] = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1]) * np.uint32(0x85EBCA77) + part[2:]
        use = np.zeros(len(part), bool)
        use[: max(0, len(part) - 2)] = (part[1:-1] > 0) if len(part) > 2 else False
        for back in (1, 2):
            ends = bounds[1:] - back
            use[ends[ends >= 0]] = False
        kept = np.flatnonzero(use)
        letters = np.concatenate([[0], np.cumsum(part > 0)])[bounds]
        yield (code[kept] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - _BITS), np.searchsorted(kept, bounds), np.diff(letters)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of hashed trigrams per language.

    The last column of ``weights`` is for OTHER: its lead over the language
    that likes the trigram best.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def _lead_of_other(chances: np.ndarray) -> np.ndarray:
    """Per trigram, the lead of OTHER over the best language, from trigram chances per language.

    OTHER gives every trigram the same log-likelihood. It lies midway between
    what texts of the known languages reach and what unknown ones do: each
    language in turn as the others see it, and trigrams at random.
    """
    logs = np.log(chances)
    best = logs.max(axis=0)
    unknown = [best.mean(), *(own @ np.delete(logs, k, axis=0).max(axis=0) for k, own in enumerate(chances) if len(chances) > 1)]
    return (np.mean(chances @ best) + np.mean(unknown)) / 2 - best


def fit_text_model(labelled: DataFrame, label: str = "lang", text: str = "text", per_language: int = 3000) -> TextModel:
    """Count trigrams per label on about ``per_language`` rows of each, chosen by a hash of their text.

    Rows with a null label or text are not used. Without any label no language
    is known, and every text is in OTHER.
    """
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where("label is not null and text is not null")
    sizes = {r["label"]: r["count"] for r in labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).count().collect()}
    if not sizes:
        return TextModel((), np.zeros((1 << _BITS, 1), np.float32))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)
    languages = tuple(sorted(sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BITS), np.int64)
        for batch in slices(batches):
            of = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
            at = 0
            for codes, bounds, _ in _trigrams(batch.column(1)):
                n = len(bounds) - 1
                np.add.at(counts, (np.repeat(of[at : at + n], np.diff(bounds)), codes), 1)
                at += n
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(len(languages))), pa.array([c.tobytes() for c in counts])], ["language", "counts"])

    totals = np.ones((len(languages), 1 << _BITS))
    for row in sample.mapInArrow(count, "language bigint, counts binary").toLocalIterator():
        totals[row["language"]] += np.frombuffer(row["counts"], np.int64)
    chances = totals / totals.sum(axis=1, keepdims=True)
    return TextModel(languages, np.vstack([np.log(chances), _lead_of_other(chances)]).T.astype(np.float32))


def _with_text_evidence(docs: DataFrame, model: TextModel, text: str) -> DataFrame:
    """All columns but the text, then ``evidence`` (log-likelihood per language, best 0, and of OTHER) and ``letters`` (their bytes in the text)."""
    at, kept, size = docs.columns.index(text), [c for c in docs.columns if c != text], len(model.languages) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, read = [], []
            for codes, bounds, letters in _trigrams(batch.column(at)):
                total = np.zeros((len(codes) + 1, size))
                np.cumsum(model.weights[codes], axis=0, dtype=np.float64, out=total[1:])
                scores.append(total[bounds[1:]] - total[bounds[:-1]])
                read.append(letters)
            found = np.concatenate(scores) * _WEIGHT if scores else np.zeros((0, size))
            found[:, :-1] -= found[:, :-1].max(axis=1, keepdims=True, initial=-np.inf) if len(found) else 0
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), size).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(batch.columns) if k != at), lists, pa.array(np.concatenate(read) if read else [], pa.int64())], [*kept, "evidence", "letters"])

    return docs.mapInArrow(run, StructType(docs.select(*kept).schema.fields + StructType.fromDDL("evidence array<double>, letters bigint").fields))


def _normal(values: Column) -> Column:
    """Log weights per language as probabilities."""
    weights = F.transform(values, lambda x: F.exp(x - F.array_max(values)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda s, x: s + x))


def identify_languages(docs: DataFrame, model: TextModel, text: str, declared: Column, places: Sequence[Column], id_col: str) -> DataFrame:
    """Per row: id, language, probability, text_language (by text alone, null without letters).

    ``declared`` is the language a document claims; ``places`` says where it
    comes from, from narrow to wide. Null counts as a value of its own in
    both. A text that fits none of the model's languages has the language
    OTHER. A text without letters gives no evidence: its language and
    probability are null.
    """
    spark, size = docs.sparkSession, len(model.languages) + 1
    levels = [f"place{k}" for k in range(len(places))]
    named = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), declared.alias("declared"), *(p.alias(n) for p, n in zip(places, levels)))
    named = named.fillna("", subset=["declared", *levels])
    scored = write_and_read(_with_text_evidence(named, model, "text"), new_run_folder(spark, "language-evidence"))

    soft = scored.where("letters > 0").withColumn("share", _normal(F.col("evidence")))
    sums = [F.sum(F.col("share")[k]).alias(f"s{k}") for k in range(size)]
    counts = F.array(*(F.coalesce(f"s{k}", F.lit(0.0)) for k in range(size)))
    everywhere = soft.agg(*sums).select(counts.alias("s")).first()["s"]
    whole = F.array(*(F.lit((s + 1) / (sum(everywhere) + size)) for s in everywhere))

    claims = soft.groupBy("declared").agg(*sums)
    kinds = claims.count()
    claim = F.array(*(F.log((F.coalesce(f"s{k}", F.lit(0.0)) + 1) / (everywhere[k] + kinds)) for k in range(size)))
    prior = None
    for k in reversed(range(len(levels))):
        own = soft.groupBy(*levels[k:]).agg(*sums).select(*levels[k:], counts.alias("own"))
        parent = own.withColumn("parent", whole) if prior is None else own.join(prior, levels[k + 1 :])
        among = F.aggregate("own", F.lit(0.0), lambda s, x: s + x) + _PARENT_WEIGHT
        smooth = F.transform(F.arrays_zip("own", "parent"), lambda z: (z["own"] + _PARENT_WEIGHT * z["parent"]) / among)
        prior = write_and_read(parent.select(*levels[k:], smooth.alias("parent")), new_run_folder(spark, "language-priors"))

    claims = write_and_read(claims.select("declared", claim.alias("claim")), new_run_folder(spark, "language-claims"))
    joined = scored.join(claims, "declared", "left")
    joined = joined.join(prior, levels, "left") if prior is not None else joined.withColumn("parent", whole)
    fused = F.transform(F.arrays_zip("evidence", "claim", "parent"), lambda z: z["evidence"] + z["claim"] + F.log(z["parent"]))
    names = F.array(*map(F.lit, (*model.languages, OTHER)))
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    known = joined.withColumn("chance", F.when(F.col("letters") > 0, _normal(fused)))
    return known.select(
        F.col("id").alias(id_col),
        best(F.col("chance")).alias("language"),
        F.array_max("chance").alias("probability"),
        F.when(F.col("letters") > 0, best(F.col("evidence"))).alias("text_language"),
    )


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Languages of web pages (page_id, url, html), from visible text, the declared markup language and the address."""
    # What is never closed runs to the end of the page, so that a page is read once.
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*+(?:>.*?(?:</\1\s*>|\z)|\z)|<!--.*?(?:-->|\z)|<[/!?a-z][^>]*+(?:>|\z)|&(?:amp|lt|gt|quot|apos|nbsp|copy|middot);", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    site, suffix = F.substring_index(host, ".", -3), F.substring_index(host, ".", -1)
    return identify_languages(pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("__visible", visible), model, "__visible", declared, [host, site, suffix], "page_id")


def without_unknown_language(docs: DataFrame, model: TextModel | None = None, least: float = 0.5) -> DataFrame:
    """Documents (doc_id, text, lang, source) whose language is identified with probability ``least`` or more.

    Leaves out texts without letters, texts in none of the model's languages
    and texts that fit no language better than the others together. ``lang`` is the declared language and ``source``
    the host. Without a model one is fitted on the documents themselves. All
    columns stay; so do rows with a null id.
    """
    found = identify_languages(docs, model or fit_text_model(docs), "text", F.col("lang"), [F.col("source")], "doc_id")
    rejected = found.where((F.coalesce("probability", F.lit(0.0)) < least) | (F.col("language") == OTHER)).select("doc_id").distinct()
    rejected = write_and_read(rejected, new_run_folder(docs.sparkSession, "language-rejected"))
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def page_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page; the text model is learned from the labelled documents."""
    model = fit_text_model(read_table(spark, f"{folder}/documents.parquet"))
    return identify_pages(read_table(spark, f"{folder}/pages.parquet"), model)
