"""Movies with similar keyword sets, found by MinHash locality-sensitive hashing.

Each movie's distinct keywords are hashed; ``bands * rows`` min-hashes are
taken with one aggregate, and two movies become a candidate pair when all
``rows`` min-hashes of some band agree. The probability of that is
1 - (1 - J^rows)^bands for Jaccard J: with 20 bands of 3 it is above 0.99 at
J = 0.6 and about 0.02 at J = 0.1. Where most movies share a few common
keywords, that still leaves far more chance meetings than similar pairs. So
every movie brings a small bitmap of its keywords: the bits in which two
movies differ are a lower bound of the keywords they don't share, and pairs
that differ in too many are dropped where they meet. The others get their exact
Jaccard from the keyword arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.staging import Staged
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_and_read

MIN_KEYWORDS = 3
BANDS, ROWS = 20, 3
THRESHOLD = 0.5
MARKS = 2  # bitmaps of 64 bits for each movie
BUCKET_ROWS = 4096  # larger buckets are compared in parts
_PRIME = 2147483647  # 2^31 - 1, modulus of the universal hash family


def _coefficients(n: int, seed: int = 17) -> list[tuple[int, int]]:
    """Deterministic (a, b) pairs for h(x) = (a * x + b) mod p."""
    out, state = [], seed
    for _ in range(n):
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        a = 1 + (state >> 33) % (_PRIME - 1)
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        b = (state >> 33) % _PRIME
        out.append((a, b))
    return out


def keyword_sets(staged_movies: DataFrame, min_keywords: int = MIN_KEYWORDS) -> DataFrame:
    """Distinct keyword set per movie, for movies with at least ``min_keywords`` of them."""
    return staged_movies.select(F.col("tmdb_id").alias("movie"), F.array_distinct("keywords").alias("kw")).where(
        F.size("kw") >= min_keywords
    )


def minhash_signatures(sets: DataFrame, n: int) -> DataFrame:
    """``n`` min-hashes, the number of keywords and their bitmaps per movie, in one aggregate over its exploded keywords."""
    x = F.pmod(F.xxhash64("k"), F.lit(_PRIME))
    mins = [
        F.min(F.pmod(x * F.lit(a) + F.lit(b), F.lit(_PRIME))).alias(f"h{i}")
        for i, (a, b) in enumerate(_coefficients(n))
    ]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (x % 64).cast("int"))
    marks = [F.bit_or(F.when(F.floor(x / 64) % MARKS == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"m{i}") for i in range(MARKS)]
    return sets.select("movie", F.explode("kw").alias("k")).groupBy("movie").agg(*mins, F.count(F.lit(1)).alias("size"), *marks)


def _band_key(i: int, rows: int) -> Column:
    return F.xxhash64(*[F.col(f"h{i * rows + j}") for j in range(rows)])


def _in_parts(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the comparison within buckets: a large bucket's rows are dealt to parts, and each part meets the whole bucket."""
    large = buckets.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("parts")).where(F.col("parts") > 1)
    placed = buckets.join(large, ["band", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("movie"), F.col("parts")))
    whole = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    # The work is in the pairs, so that the rows are spread over all tasks however few they are.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(side.drop("parts").repartition(tasks, "band", "key", "part") for side in (dealt, whole))


def similar_movies(
    staged_movies: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Pairs (movie_a < movie_b) of movies whose keyword sets have Jaccard >= threshold."""
    sets = keyword_sets(staged_movies)
    sig = minhash_signatures(sets, bands * rows)
    marks = [f"m{i}" for i in range(MARKS)]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), _band_key(i, rows).alias("key")) for i in range(bands)])
    buckets = sig.select("movie", "size", *marks, F.inline(keys))
    a, b = _in_parts(write_and_read(buckets, f"{new_run_folder(staged_movies.sparkSession, 'similar')}/buckets"))
    a, b = a.alias("a"), b.alias("b")
    # Sets of s keywords in all that differ in d have Jaccard (s - d) / (s + d).
    differ = sum(F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in marks)
    near = differ * (1 + threshold) <= (F.col("a.size") + F.col("b.size")) * (1 - threshold) + 1e-6
    same_bucket = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("band", "key", "part")]
    candidates = (
        a.join(b, [*same_bucket, F.col("a.movie") < F.col("b.movie"), near])
        .select(F.col("a.movie").alias("movie_a"), F.col("b.movie").alias("movie_b"))
        .distinct()
    )
    sa = sets.select(F.col("movie").alias("movie_a"), F.col("kw").alias("ka"))
    sb = sets.select(F.col("movie").alias("movie_b"), F.col("kw").alias("kb"))
    jaccard = F.size(F.array_intersect("ka", "kb")) / F.size(F.array_union("ka", "kb"))
    return (
        candidates.join(sa, "movie_a").join(sb, "movie_b")
        .select("movie_a", "movie_b", jaccard.cast("double").alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )


def similar_movies_by_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies(Staged(RawInputs(spark, folder)).movies)
