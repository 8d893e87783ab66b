"""Spelling variants: rare words grouped under the frequent word they differ from by one letter.

Letters are dealt into groups, and a word is described by how many letters of
each group it has. A trie arranges the words by these counts, one group after
another. An inserted letter leaves a surplus of one in one group, a deleted
letter a deficit of one, a replaced letter at most one of each. So a
depth-first search that may spend one surplus and one deficit reaches every
word one letter away; the words in its leaves are then compared letter by letter.

Above these levels the trie has a few that count larger groups, which together
hold all letters and so spread the words evenly. They say which task holds
which part of the trie. Their number follows the number of words, so the parts
stay of one size; a part that is still too large is dealt in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources.tables import write_and_read

#: Letters of the words: ASCII letters and the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_GROUPS = 12
#: About how many words one task's part of the trie holds.
_PART_WORDS = 1 << 15
#: Nodes with this many words or fewer are compared at once.
_FEW_WORDS = 4
#: Partial matches, candidates or letters that are handled together.
_BLOCK = 1 << 20


def word_runs(docs: DataFrame, least_letters: int = 1, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run of at least ``least_letters`` letters in a text: id and ``word``, A-Z in lower case.

    Repeats stay. A null or empty text has no runs. Other columns are left out.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words one after another, and n + 1 offsets of words into them."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(), dtype=np.int64)])


def _group_counts(codes: np.ndarray, offsets: np.ndarray, groups: int = _GROUPS) -> np.ndarray:
    n = len(offsets) - 1
    word = np.repeat(np.arange(n), np.diff(offsets))
    return np.bincount(word * groups + codes % groups, minlength=n * groups).reshape(n, groups)


class CountTrie:
    """Words by their letter-group counts; a node is a range of words whose first counts are equal."""

    def __init__(self, counts: np.ndarray):
        #: Places of the words in the order of the trie; nodes are ranges of it.
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.base = int(counts.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for level in range(_GROUPS):
            children, first, node = np.unique(node * self.base + counts[:, level] + 1, return_index=True, return_inverse=True)
            self.levels.append((children, np.append(first, len(counts))))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of queries and, for each, the first and last place in ``order`` of words within one surplus and one deficit."""
        counts = np.minimum(counts, self.base - 2)
        n = len(counts)
        step = _BLOCK // 64
        stack = [(0, np.arange(a, min(a + step, n)), np.zeros(min(step, n - a), np.int64), np.ones(min(step, n - a), np.int8), np.ones(min(step, n - a), np.int8)) for a in range(0, n, step)]
        while stack:
            level, query, node, surplus, deficit = stack.pop()
            children, first = self.levels[level]
            more, less = np.flatnonzero(surplus), np.flatnonzero(deficit)
            came = np.concatenate([np.arange(len(query)), more, less])
            change = np.repeat(np.array([0, 1, -1], np.int8), [len(query), len(more), len(less)])
            key = node[came] * self.base + counts[query[came], level] + 1 + change
            child = np.minimum(np.searchsorted(children, key), len(children) - 1)
            found = np.flatnonzero(children[child] == key)
            came, change, child = came[found], change[found], child[found]
            done = (first[child + 1] - first[child] <= _FEW_WORDS) | (level == _GROUPS - 1)
            yield query[came[done]], first[child[done]], first[child[done] + 1]
            came, change, child = came[~done], change[~done], child[~done]
            for a in range(0, len(came), _BLOCK):
                part = slice(a, a + _BLOCK)
                stack.append((level + 1, query[came[part]], child[part], surplus[came[part]] - (change[part] == 1), deficit[came[part]] - (change[part] == -1)))


def _spread(query: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ranges as pairs (query, place), a block at a time."""
    ends = np.cumsum(last - first)
    for a in range(0, int(ends[-1]) if len(ends) else 0, _BLOCK):
        pair = np.arange(a, min(a + _BLOCK, ends[-1]))
        of = np.searchsorted(ends, pair, side="right")
        yield query[of], last[of] - (ends[of] - pair)


def _one_letter_apart(codes: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a[i] and b[i] differ by exactly one inserted, deleted or replaced letter."""
    lengths = np.diff(offsets)
    a, b = np.where(lengths[a] >= lengths[b], a, b), np.where(lengths[a] >= lengths[b], b, a)
    near = np.zeros(len(a), bool)
    width = np.ceil(np.log2(np.maximum(lengths[a], 8))).astype(int)
    for bits in np.unique(width[lengths[a] - lengths[b] <= 1]):
        same_width = np.flatnonzero((width == bits) & (lengths[a] - lengths[b] <= 1))
        place, step = np.arange(1 << bits), max(1, _BLOCK >> bits)
        for k in range(0, len(same_width), step):
            rows = same_width[k : k + step]
            long, short = lengths[a[rows], None], lengths[b[rows], None]
            letter = lambda word, at, length: np.where(at < length, codes[np.minimum(offsets[word][:, None] + at, len(codes) - 1)], 0)
            other = letter(b[rows], place, short)
            differ = letter(a[rows], place, long) != other
            # Without the first letter that differs, the longer word has to equal the shorter one.
            left_out = letter(a[rows], place + (place >= differ.argmax(axis=1)[:, None]), long) != other
            near[rows] = np.where((long == short)[:, 0], differ.sum(axis=1) == 1, ~left_out.any(axis=1))
    return near


def _ends(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the first and the last letters of each word, half as many as the shortest word has.

    One changed letter leaves at least one of the two ends as it was.
    """
    half = int(np.diff(offsets).min(initial=1 << 30)) // 2
    head, tail = np.zeros((2, len(offsets) - 1), np.uint64)
    for k in range(min(half, 8)):
        head = head * np.uint64(0x9E3779B97F4A7C15) + codes[offsets[:-1] + k]
        tail = tail * np.uint64(0x9E3779B97F4A7C15) + codes[offsets[1:] - 1 - k]
    return head, tail


def near_words(queries: pa.Array, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places (query, word) that are exactly one inserted, deleted or replaced letter apart, each once."""
    codes, offsets = _code_points(pa.concat_arrays([queries, words]))
    counts, (head, tail), n = _group_counts(codes, offsets), _ends(codes, offsets), len(queries)
    if n == 0 or len(words) == 0:
        return
    trie = CountTrie(counts[n:])
    for leaves in trie.search(counts[:n]):
        for query, place in _spread(*leaves):
            word = trie.order[place]
            alike = np.flatnonzero((head[query] == head[word + n]) | (tail[query] == tail[word + n]))
            query, word = query[alike], word[alike]
            near = _one_letter_apart(codes, offsets, query, word + n)
            yield query[near], word[near]


def _near_counts(words: DataFrame, total: int, folder: str) -> DataFrame:
    """Per word with a near one: how many there are, and n and text of the most frequent one (ties: the first in code-point order)."""
    # Each level above multiplies the parts by about six.
    depth = max(2, math.ceil(math.log(max(1, total) / _PART_WORDS, 6)))
    changes = [np.zeros(depth, int)]
    changes += [np.eye(depth, dtype=int)[k] * sign for k in range(depth) for sign in (1, -1)]
    changes += [np.eye(depth, dtype=int)[j] - np.eye(depth, dtype=int)[k] for j in range(depth) for k in range(depth) if j != k]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _group_counts(*_code_points(batch.column(0)), depth)
            for k, change in enumerate([changes[0], *changes]):
                part = counts + change
                rows = pa.array((part >= 0).all(axis=1))
                part = pa.FixedSizeListArray.from_arrays(pa.array(part.ravel().astype(np.int32)), depth).cast(pa.list_(pa.int32()))
                asks = pa.array(np.full(len(counts), k > 0))
                yield pa.RecordBatch.from_arrays([part, asks, batch.column(0), batch.column(1)], ["part", "asks", "word", "n"]).filter(rows)

    placed = words.select("word", "n").mapInArrow(place, "part array<int>, asks boolean, word string, n bigint")
    large = placed.where("not asks").groupBy("part").count().where(F.col("count") > 4 * _PART_WORDS)
    large = write_and_read(large.select("part", F.ceil(F.col("count") / _PART_WORDS).cast("int").alias("chunks")), f"{folder}/large-parts")
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), chunks).cast("int")
    # In a large part every chunk of asking words meets every chunk of the trie.
    dealt = placed.join(large, "part", "left").select("part", "asks", "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    dealt = dealt.withColumn("query_chunk", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other"))).withColumn("word_chunk", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("word")
        asking, held = group.filter(group["asks"]), group.filter(pc.invert(group["asks"]))
        pairs = list(near_words(asking["word"].combine_chunks(), held["word"].combine_chunks())) or [(np.zeros(0, int), np.zeros(0, int))]
        query, word = (np.concatenate(side) for side in zip(*pairs))
        n = held["n"].to_numpy()
        order = np.lexsort((word, -n[word], query))
        query, first, near = np.unique(query[order], return_index=True, return_counts=True)
        best = held.take(pa.array(word[order][first]))
        return pa.table({"word": asking["word"].take(pa.array(query)), "near": near.astype(np.int64), "best_n": best["n"], "best": best["word"]})

    found = dealt.select("part", "query_chunk", "word_chunk", "asks", "word", "n").groupBy("part", "query_chunk", "word_chunk").applyInArrow(search, "word string, near bigint, best_n bigint, best string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best"))


def spelling_variants(runs: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10, word: str = "word") -> DataFrame:
    """Words with the more frequent word that each is a variant of: word, form, root, n, n_near and form_n.

    ``runs`` has one row per use of a word. Words of at least ``least_letters``
    code points and ``least_uses`` uses count; n is a word's uses, n_near the
    number of words exactly one inserted, deleted or replaced code point away.
    Of those, the most frequent one (ties: the first in code-point order) is the
    word's form if it is at least ``times`` as frequent; else form and form_n are
    null. ``root`` follows the forms to the last one and is the word itself if
    it has none. Null words are left out; other columns are not read.
    """
    if times < 2:
        raise ValueError("a form has to be at least twice as frequent as its variant")
    folder = new_run_folder(runs.sparkSession, "spelling")
    counted = runs.where(F.char_length(word) >= least_letters).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    words = write_and_read(counted.where(F.col("n") >= least_uses), f"{folder}/words")
    total, most = words.agg(F.count("*"), F.max("n")).first()
    near = words.join(_near_counts(words, total, folder), "word", "left")
    is_form = -F.col("best.n") >= times * F.col("n")
    known = write_and_read(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), f"{folder}/near")
    # Each form is several times as frequent as the word before it, so chains are short; every round doubles the steps taken.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    chain = math.ceil(math.log(max(times, most or 0), times))
    for _ in range(math.ceil(math.log2(chain)) if chain > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
