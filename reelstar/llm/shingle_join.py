"""Exact Jaccard self-join of documents on word shingles, and near-duplicate removal.

Two documents are linked when their sets of word shingles are at least
``percent`` % alike (intersection over union). The join is a prefix filter:
each set is ordered from rare to frequent shingles, and two linked sets must
share part of a short prefix. Shingles of the rare class are indexed alone.
Shingles of the frequent class (a common line or passage) would put unrelated
documents together, so they are indexed only in combinations of two, and the
prefix is extended until a linked partner must share a whole combination.
Candidates then pass a bound on the sets' difference and are verified on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.words import mix, shingle_sets, slices
from reelstar.operators.components import connected_components
from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read

#: Sub-classes of frequent shingles; a combination holds two shingles of one sub-class.
_SUBCLASSES = 16
#: Words of 64 bits in a set's parity sketch.
_PARITY_WORDS = 16
#: Up to this size the sketches of unlike sets differ in clearly more bits than those of linked ones may.
_SHORT_SKETCH = 1500
_COUNT_CHUNKS = 64
#: Documents of one index entry that one task compares with each other.
_TOGETHER = 1024


@dataclass(frozen=True)
class ShingleJoin:
    """What counts as linked, and how finely shingle frequencies are counted.

    ``frequency_bits``: frequencies are counted in 2**frequency_bits hash
    buckets, a fixed size whatever the corpus. They only choose the order and
    the class of shingles, so two shingles in one bucket cost time, not links.
    """

    words: int = 5
    percent: int = 80
    frequency_bits: int = 20

    def may_miss(self, size: int) -> int:
        """Most shingles of a set of this size that a linked partner can lack."""
        return size + (-self.percent * size) // 100

    @property
    def small(self) -> int:
        """Up to this size a set may be too small to hold enough combinations."""
        return 100 * (_SUBCLASSES + 1) // self.percent + 1


def _frequency_levels(docs: DataFrame, join: ShingleJoin, text: str) -> np.ndarray:
    """Per hash bucket: the binary logarithm of how many documents have a shingle there.

    Tasks send fixed-size count arrays, added up in chunks; the driver gets one
    byte per bucket.
    """
    buckets, shift = 1 << join.frequency_bits, np.uint64(64 - join.frequency_bits)
    chunk = buckets // _COUNT_CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for found in shingle_sets(batch.column(0), join.words):
                np.add.at(counts, (found >> shift).astype(np.int64), 1)
        if counts.any():
            parts = [counts[k * chunk : (k + 1) * chunk].tobytes() for k in range(_COUNT_CHUNKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_COUNT_CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(chunk, np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, np.int64)
        levels = np.ceil(np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pd.DataFrame({"chunk": [key[0]], "levels": [levels.tobytes()]})

    rows = docs.select(text).mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInPandas(add, "chunk int, levels binary").collect()
    levels = np.zeros(buckets, np.uint8)
    for row in rows:
        levels[row["chunk"] * chunk : (row["chunk"] + 1) * chunk] = np.frombuffer(row["levels"], np.uint8)
    return levels


def signatures(found: np.ndarray, level: np.ndarray, rare: int, join: ShingleJoin) -> np.ndarray:
    """Index keys of one set: two linked sets share at least one.

    ``level`` holds each shingle's frequency level; those above ``rare`` form
    the frequent class. A partner can lack ``may_miss`` shingles. It cannot
    lack more, so it has one of that many plus one rare shingles; a sub-class
    with n frequent shingles in the prefix withstands n - 1 losses before it
    holds no common pair.
    """
    need = join.may_miss(len(found)) + 1
    order = np.lexsort((found, np.maximum(level, rare)))
    n_rare = int((level <= rare).sum())
    if n_rare >= need:
        return found[order[:need]]
    keys = []
    if len(found) * join.percent <= 100 * join.small:
        keys.append(found[order[:need]])
    if len(found) > join.small:
        frequent = found[order[n_rare:]]
        kind = (frequent & np.uint64(_SUBCLASSES - 1)).astype(np.int64)
        seen = np.ones(len(frequent), bool)
        seen[np.unique(kind, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(seen), need - n_rare)) + 1
        keys.append(found[order[:n_rare]])
        for k in range(_SUBCLASSES):
            same = np.sort(frequent[:end][kind[:end] == k])
            i, j = np.triu_indices(len(same), 1)
            keys.append(mix(same[i] * np.uint64(0xD6E8FEB86659FD93) + same[j]))
    return np.unique(np.concatenate(keys))


def _parity(found: np.ndarray, words: int) -> np.ndarray:
    """A bit for each of 64 * words hash cells: whether it holds an odd number of shingles.

    Shingles that two sets share cancel out, so two sketches differ in at most
    as many bits as the sets differ in shingles.
    """
    cells = np.bincount((found >> np.uint64(8)).astype(np.int64) & (64 * words - 1), minlength=64 * words)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _wide_parity(found: np.ndarray) -> np.ndarray:
    """For a set too large for the short sketch to tell apart: two to four bits a shingle, a power of two of words."""
    return _parity(found, 1 << (len(found) // 32).bit_length()) if len(found) > _SHORT_SKETCH else np.zeros(0, np.int64)


def _list_column(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *(p.view(np.int64) for p in parts)])))


def _indexed(docs: DataFrame, join: ShingleJoin, id_col: str, text: str) -> DataFrame:
    """Per document: its set's size, fingerprint, parity sketch and signatures."""
    levels = _frequency_levels(docs, join, text)
    shift, rare = np.uint64(64 - join.frequency_bits), int(np.median(levels)) + 3
    parity = [f"p{k}" for k in range(_PARITY_WORDS)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, prints, sketches, wide, keys = [], [], [], [], []
            for found in shingle_sets(batch.column(1), join.words):
                sizes.append(len(found))
                prints.append((int(np.bitwise_xor.reduce(mix(found + np.uint64(1)))), int(mix(found).sum(dtype=np.uint64))))
                sketches.append(_parity(found, _PARITY_WORDS))
                wide.append(_wide_parity(found))
                keys.append(signatures(found, levels[(found >> shift).astype(np.int64)], rare, join) if len(found) else found)
            pairs = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            sketch = np.array(sketches, np.int64).reshape(-1, _PARITY_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), *(pa.array(sketch[:, k]) for k in range(_PARITY_WORDS)), _list_column(wide), _list_column(keys)],
                ["id", "n", "set_a", "set_b", *parity, "wide", "keys"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"id {kind}, n bigint, set_a bigint, set_b bigint, {', '.join(f'{p} bigint' for p in parity)}, wide array<bigint>, keys array<bigint>"
    return docs.select(id_col, text).mapInArrow(index, columns)


def _alike(join: ShingleJoin, common: Column, a: Column, b: Column) -> Column:
    """Whether ``common`` shingles make two sets of sizes a and b linked, in whole numbers."""
    return 100 * common >= join.percent * (a + b - common)


def _possible(join: ShingleJoin) -> Column:
    """A necessary condition on rows a and b: sizes close enough, sketches close enough."""
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    apart = sum((F.bit_count(a(f"p{k}").bitwiseXOR(b(f"p{k}"))) for k in range(_PARITY_WORDS)), F.lit(0))
    sizes = (100 * F.least(a("n"), b("n")) >= join.percent * F.greatest(a("n"), b("n")))
    return sizes & (apart * (100 + join.percent) <= (100 - join.percent) * (a("n") + b("n")))


def _close(join: ShingleJoin) -> Column:
    """The necessary condition again on rows a and b with wide sketches; the longer is folded to the shorter's size. Pairs without them pass."""
    a, b = F.col("a.wide"), F.col("b.wide")
    short = F.least(F.size(a), F.size(b))
    word = lambda sketch, k: F.aggregate(F.sequence(k, F.size(sketch) - 1, short), F.lit(0).cast("bigint"), lambda x, i: x.bitwiseXOR(F.get(sketch, i)))
    apart = F.aggregate(F.sequence(F.lit(0), short - 1), F.lit(0), lambda n, k: n + F.bit_count(word(a, k).bitwiseXOR(word(b, k))))
    return F.when(short == 0, True).otherwise(apart * (100 + join.percent) <= (100 - join.percent) * (F.col("a.n") + F.col("b.n")))


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, join: ShingleJoin, id_col: str, text: str, folder: str) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are linked."""
    pairs = write_and_read(pairs.distinct(), f"{folder}/candidates")
    sketches = sketches.select("id", "n", "wide")
    near = pairs.join(sketches.alias("b"), F.col("b") == F.col("b.id")).join(sketches.alias("a"), F.col("a") == F.col("a.id"))
    pairs = write_and_read(near.where(_close(join)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), f"{folder}/pairs")
    involved = write_and_read(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), f"{folder}/involved")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), _list_column(list(shingle_sets(batch.column(1), join.words)))], ["id", "shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), text).join(involved, "id", "left_semi").mapInArrow(sets, f"id {kind}, shingles array<bigint>")
    found = write_and_read(found, f"{folder}/sets")
    both = pairs.join(found.toDF("b", "b_set"), "b").join(found.toDF("a", "a_set"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    linked = both.where(_alike(join, common, F.size("a_set"), F.size("b_set"))).select("a", "b").distinct()
    return write_and_read(linked, f"{folder}/linked")


def _meeting(rows: DataFrame) -> DataFrame:
    """Rows (key, id, component, members) as (meeting, side, id, component): any two of a key meet once, on different sides or both on side -1.

    The documents of a large entry are dealt in chunks, and every two chunks meet at a place of their own.
    """
    chunks = F.ceil(F.col("members") / _TOGETHER).cast("int")
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    place = F.when(F.col("members") > _TOGETHER, F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other"))).otherwise(F.col("key"))
    return dealt.select(place.alias("meeting"), F.when(F.col("chunk") == F.col("other"), -1).otherwise(F.col("chunk")).alias("side"), "id", "component")


def near_duplicate_groups(docs: DataFrame, join: ShingleJoin = ShingleJoin(), id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_shingles (set size) and component_id, the smallest id reachable by links.

    Equal sets are joined once, through their smallest id. Links are searched
    twice: first from each index entry's smallest document to the others, then
    between documents of one entry that are still in different components, so
    a large group of near copies never becomes all its pairs.

    Rows without text or words have no shingles and stand alone; so do rows
    with a null id unless an equal row has an id. An id that occurs in several
    rows counts as one document. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "shingle-join")
    indexed = write_and_read(_indexed(docs, join, id_col, text), f"{folder}/indexed")
    same_set = ["set_a", "set_b", "n"]
    firsts = write_and_read(indexed.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("first")), f"{folder}/sets")
    parity = [f"p{k}" for k in range(_PARITY_WORDS)]

    one_each = write_and_read(indexed.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi"), f"{folder}/one-each")
    entries = one_each.select("id", F.explode("keys").alias("key"))
    shared = write_and_read(entries.groupBy("key").count().where("count > 1").select("key"), f"{folder}/shared")
    entries = write_and_read(entries.join(shared, "key"), f"{folder}/shared-entries")
    # Near copies share many keys with the same members; one of those keys is enough.
    members = entries.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("centre"))
    distinct = write_and_read(members.groupBy("members", "who", "centre").agg(F.min("key").alias("key")).select("key", "centre"), f"{folder}/distinct")
    entries = write_and_read(entries.join(distinct, "key"), f"{folder}/entries")

    sketch = one_each.select("id", "n", *parity)
    spokes = entries.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    spokes = spokes.join(sketch.alias("b"), F.col("b") == F.col("b.id")).join(sketch.alias("a"), F.col("a") == F.col("a.id"))
    linked = _verified(spokes.where(_possible(join)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), one_each, docs, join, id_col, text, f"{folder}/spokes")

    groups = connected_components(linked)
    rows = entries.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where("low <> high").select("key", "members")
    rows = write_and_read(_meeting(rows.join(open_keys, "key")).join(sketch, "id"), f"{folder}/open")
    across = (F.col("a.meeting") == F.col("b.meeting")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    across &= (F.col("a.side") != F.col("b.side")) | (F.col("a.side") < 0)
    rest = rows.alias("a").join(rows.alias("b"), across & _possible(join)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    linked = linked.union(_verified(rest, one_each, docs, join, id_col, text, f"{folder}/rest"))

    groups = connected_components(linked).withColumnRenamed("id", "first")
    by_set = firsts.join(groups, "first", "left").select(*same_set, F.coalesce("component", "first").alias("component"))
    by_set = write_and_read(by_set, f"{folder}/components")
    found = indexed.select("id", *same_set).join(by_set, same_set, "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, join: ShingleJoin = ShingleJoin(), id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    All columns stay. Rows with a null id stay as they are. Of an id that
    occurs in several rows, one row stays. The ids that go are fewer than
    those that stay, so the texts are joined with the former.
    """
    folder = new_run_folder(docs.sparkSession, "one-of-each")
    groups = near_duplicate_groups(docs, join, id_col, text).where(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.count("*").alias("rows"), F.max(F.col(id_col) == F.col("component_id")).alias("stays"))
    special = write_and_read(ids.where("rows > 1 or not stays"), folder)
    single = docs.join(special.select(id_col), id_col, "left_anti")
    repeated = docs.join(special.where("stays").select(id_col), id_col, "left_semi").dropDuplicates([id_col])
    return single.unionByName(repeated).select(*docs.columns)


def shingle_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % alike."""
    docs = read_table(spark, f"{folder}/documents.parquet")
    return near_duplicate_groups(docs, ShingleJoin(words=3, percent=90))
