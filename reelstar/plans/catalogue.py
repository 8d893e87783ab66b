"""Analytics over the rating-list catalogue: flat movies, links and ratings.

Also builds rating documents from the flat files, the inverse of parsing,
so the two can be checked against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions import derive
from reelstar.operators.keys import latest_per_key
from reelstar.plans import ingest
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, read_table, write_table

NO_GENRES = "(no genres listed)"
# First epoch second of 2015-01-01 UTC: ratings before it form the stored table,
# later ones the batch merged into it.
BATCH_START = 1420070400

# DuckDB: document-form genre text and genre count of each catalogue movie.
GENRE_REDELIMIT_SQL = """
SELECT movieId, 'Genres: ' || COALESCE(replace(genres, '|', ', '), 'N/A') AS details,
       CAST(CASE WHEN genres IS NULL THEN 0 ELSE len(string_split(genres, '|')) END AS INTEGER) AS genre_count
FROM lens_movies
"""

# DuckDB: one rating document per linked catalogue movie.
BUILD_RATING_DOCS_SQL = """
SELECT m.title AS movie, 'Genres: ' || COALESCE(replace(m.genres, '|', ', '), 'N/A') AS details,
       COALESCE(r.lines, []) AS ratings,
       'IMDB ID: ' || l.imdbId || ', TMDB ID: ' || COALESCE(CAST(l.tmdbId AS VARCHAR) || '.0', 'nan') AS external_links
FROM lens_movies m JOIN lens_links l ON l.movieId = m.movieId
LEFT JOIN (SELECT movieId,
                  list_sort(list('Rated ' || CAST(rating AS VARCHAR) || ' by user ' || CAST(userId AS VARCHAR)
                                 || '.0 at ' || CAST("timestamp" AS VARCHAR) || '.0')) AS lines
           FROM lens_ratings GROUP BY movieId) r ON r.movieId = m.movieId
"""

# DuckDB: parsing built documents gives back the linked catalogue ratings.
RATING_DOCS_ROUNDTRIP_SQL = """
SELECT l.tmdbId AS tmdb_id, r.userId AS user_id, r.rating AS rating,
       make_timestamp(r."timestamp" * 1000000) AS rated_at
FROM lens_ratings r JOIN lens_movies m ON m.movieId = r.movieId JOIN lens_links l ON l.movieId = r.movieId
"""

# DuckDB: current rating per (user, movie) and the number of rows of the pair.
LATEST_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp", times_rated FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS times_rated
  FROM lens_ratings)
WHERE rn = 1
"""

# DuckDB: the current-ratings table after merging the later batch (equals the latest ratings).
MERGE_RATING_BATCH_SQL = f'SELECT userId, movieId, rating, "timestamp" FROM ({LATEST_RATINGS_SQL})'

# DuckDB: counts of ratings and links pointing at missing rows.
ORPHAN_REFERENCES_SQL = """
SELECT 'rating_unknown_movie' AS "check", count(*) AS rows, count(DISTINCT movieId) AS distinct_keys
FROM lens_ratings WHERE movieId NOT IN (SELECT movieId FROM lens_movies)
UNION ALL
SELECT 'rating_unknown_user', count(*), count(DISTINCT userId)
FROM lens_ratings WHERE userId NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'link_unknown_tmdb', count(*), count(DISTINCT tmdbId)
FROM lens_links WHERE tmdbId IS NOT NULL AND tmdbId NOT IN (SELECT id FROM movies WHERE id IS NOT NULL)
UNION ALL
SELECT 'link_null_tmdb', count(*), CAST(0 AS BIGINT) FROM lens_links WHERE tmdbId IS NULL
UNION ALL
SELECT 'movie_without_link', count(*), count(DISTINCT movieId)
FROM lens_movies WHERE movieId NOT IN (SELECT movieId FROM lens_links)
"""

# DuckDB: rating activity per user with user attributes.
USER_RATING_PROFILE_SQL = """
SELECT a.*, u.nationality, u.gender, u.age FROM (
  SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS distinct_movies, avg(rating) AS avg_rating,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM lens_ratings GROUP BY userId) a
LEFT JOIN users u ON u.user_id = a.userId
"""

# DuckDB: rating counts, raters, mean and share of 5.0 per catalogue movie.
MOVIE_RATING_STATS_SQL = """
SELECT m.movieId, m.title, COALESCE(s.ratings, 0) AS ratings, COALESCE(s.raters, 0) AS raters,
       s.avg_rating, s.share_5
FROM lens_movies m LEFT JOIN (
  SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS avg_rating,
         avg(CASE WHEN rating = 5.0 THEN 1.0 ELSE 0.0 END) AS share_5
  FROM lens_ratings GROUP BY movieId) s ON s.movieId = m.movieId
"""

# DuckDB: mean rating by user nationality and catalogue genre.
NATIONALITY_GENRE_MEANS_SQL = """
SELECT u.nationality, g.genre, count(*) AS ratings, avg(r.rating) AS avg_rating
FROM lens_ratings r
JOIN users u ON u.user_id = r.userId
JOIN (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM lens_movies) g ON g.movieId = r.movieId
WHERE g.genre <> '(no genres listed)'
GROUP BY u.nationality, g.genre
"""

# DuckDB: mean rating by user age band and gender.
AGE_BAND_MEANS_SQL = """
SELECT CASE WHEN u.age IS NULL THEN 'unknown' WHEN u.age BETWEEN 15 AND 24 THEN '15-24'
            WHEN u.age BETWEEN 25 AND 34 THEN '25-34' WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN u.age BETWEEN 45 AND 54 THEN '45-54' WHEN u.age >= 55 THEN '55+' END AS age_band,
       u.gender, count(*) AS ratings, count(DISTINCT r.userId) AS users, avg(r.rating) AS avg_rating
FROM lens_ratings r JOIN users u ON u.user_id = r.userId
GROUP BY 1, 2
"""


def genre_list(genres) -> Column:
    """Genres of a '|'-separated text as an array (NULL text gives NULL)."""
    return F.split(F.col(genres) if isinstance(genres, str) else genres, r"\|", -1)


def genre_redelimit(lens_movies: DataFrame) -> DataFrame:
    """Document-form genre text and the number of genre parts of each catalogue movie."""
    return lens_movies.select(
        "movieId",
        derive.genre_details("genres").alias("details"),
        F.when(F.col("genres").isNull(), 0).otherwise(F.size(genre_list("genres"))).cast("int").alias("genre_count"),
    )


def _decimal_text(x) -> Column:
    """A whole number printed with one fractional digit ('12' -> '12.0')."""
    return F.concat(F.col(x).cast("bigint").cast("string"), F.lit(".0"))


def rating_line_text(rating="rating", user="userId", ts="timestamp") -> Column:
    """'Rated R by user U at T' with numbers printed as decimals."""
    return F.concat(
        F.lit("Rated "), F.col(rating).cast("double").cast("string"),
        F.lit(" by user "), _decimal_text(user),
        F.lit(" at "), _decimal_text(ts),
    )


def links_text(imdb="imdbId", tmdb="tmdbId") -> Column:
    """'IMDB ID: a, TMDB ID: b' with b printed as a decimal, or 'nan' when missing."""
    return F.concat(
        F.lit("IMDB ID: "), F.col(imdb).cast("string"),
        F.lit(", TMDB ID: "), F.coalesce(_decimal_text(tmdb), F.lit("nan")),
    )


def build_rating_docs(lens_movies: DataFrame, lens_ratings: DataFrame, lens_links: DataFrame) -> DataFrame:
    """One rating document per linked catalogue movie.

    Lines are grouped per movie with a map-side partial collect and sorted as
    text; a movie without ratings gets an empty array. A document holds all
    lines of its movie, so its size follows the movie's rating count.
    """
    lines = lens_ratings.select("movieId", rating_line_text().alias("line")).groupBy("movieId").agg(
        F.array_sort(F.collect_list("line")).alias("ratings")
    )
    movies = lens_movies.join(lens_links.select("movieId", "imdbId", "tmdbId"), "movieId", "inner")
    return movies.join(lines, "movieId", "left").select(
        F.col("title").alias("movie"),
        derive.genre_details("genres").alias("details"),
        F.coalesce("ratings", F.array().cast("array<string>")).alias("ratings"),
        links_text().alias("external_links"),
    )


def latest_ratings(lens_ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): the latest timestamp wins, ties by the larger rating."""
    return latest_per_key(
        lens_ratings, ["userId", "movieId"], ["timestamp", "rating"], [], count_col="times_rated"
    ).select("userId", "movieId", "rating", "timestamp", "times_rated")


def merge_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw ratings into a current-ratings table.

    The batch is first reduced to its latest row per pair; a pair replaces the
    stored row when newer (timestamp, then rating), new pairs are inserted and
    no pair is deleted. Merging the same batch again changes nothing.
    """
    cols = ["userId", "movieId", "rating", "timestamp"]
    incoming = latest_per_key(batch, ["userId", "movieId"], ["timestamp", "rating"], [])
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, ["userId", "movieId"], ["timestamp", "rating"], []).select(*cols)


def merge_rating_batch(spark: SparkSession, lens_ratings: DataFrame, folder: str) -> DataFrame:
    """Store ratings before 2015 as the current table, merge the later batch twice, return the result.

    Each merge writes a new table version next to the previous one, so a
    reader of the old version is never disturbed and a failed merge leaves the
    stored table as it was.
    """
    out = folder.rstrip("/")
    early = lens_ratings.where(F.col("timestamp") < BATCH_START)
    batch = lens_ratings.where(F.col("timestamp") >= BATCH_START)
    write_table(latest_ratings(early).drop("times_rated"), f"{out}/v0")
    for version in (1, 2):
        current = read_table(spark, f"{out}/v{version - 1}")
        write_table(merge_ratings(current, batch), f"{out}/v{version}")
    return read_table(spark, f"{out}/v2")


def orphan_references(
    lens_ratings: DataFrame, lens_movies: DataFrame, lens_links: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Counts of ratings and links pointing at rows that do not exist."""
    def check(name: str, rows: DataFrame, key: str | None) -> DataFrame:
        distinct = F.countDistinct(key) if key else F.lit(0).cast("bigint")
        return rows.agg(F.count(F.lit(1)).alias("rows"), distinct.alias("distinct_keys")).select(
            F.lit(name).alias("check"), "rows", "distinct_keys"
        )

    movie_ids = lens_movies.select("movieId")
    user_ids = users.select(F.col("user_id").alias("userId"))
    tmdb_ids = movies.select(F.col("id").alias("tmdbId"))
    frames = [
        check("rating_unknown_movie", lens_ratings.join(movie_ids, "movieId", "left_anti"), "movieId"),
        check("rating_unknown_user", lens_ratings.join(user_ids, "userId", "left_anti"), "userId"),
        check(
            "link_unknown_tmdb",
            lens_links.where(F.col("tmdbId").isNotNull()).join(tmdb_ids, "tmdbId", "left_anti"),
            "tmdbId",
        ),
        check("link_null_tmdb", lens_links.where(F.col("tmdbId").isNull()), None),
        check("movie_without_link", lens_movies.join(lens_links.select("movieId"), "movieId", "left_anti"), "movieId"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def user_rating_profile(lens_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per rating user: activity (counts, mean, first and last time) and user attributes."""
    activity = lens_ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movieId").alias("distinct_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    attrs = users.select(F.col("user_id").alias("userId"), "nationality", "gender", "age")
    return activity.join(attrs, "userId", "left")


def movie_rating_stats(lens_ratings: DataFrame, lens_movies: DataFrame) -> DataFrame:
    """Per catalogue movie: ratings, distinct raters, mean and share of 5.0 ratings."""
    stats = lens_ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("userId").alias("raters"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.when(F.col("rating") == 5.0, 1.0).otherwise(0.0)).alias("share_5"),
    )
    return lens_movies.select("movieId", "title").join(stats, "movieId", "left").select(
        "movieId", "title",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("raters", F.lit(0)).alias("raters"),
        "avg_rating", "share_5",
    )


def rating_genres(lens_ratings: DataFrame, lens_movies: DataFrame) -> DataFrame:
    """One row per rating and genre of its movie ('(no genres listed)' and NULL give none)."""
    g = lens_movies.select("movieId", F.explode(genre_list("genres")).alias("genre")).where(
        F.col("genre") != NO_GENRES
    )
    return lens_ratings.join(g, "movieId")


def nationality_genre_means(lens_ratings: DataFrame, lens_movies: DataFrame, users: DataFrame) -> DataFrame:
    """Mean rating by user nationality and catalogue genre."""
    u = users.select(F.col("user_id").alias("userId"), "nationality")
    return rating_genres(lens_ratings.join(u, "userId"), lens_movies).groupBy("nationality", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )


# Age bands as (label, lowest age, highest age); a NULL age is 'unknown'.
AGE_BANDS = (("15-24", 15, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54))
OLDEST_BAND = ("55+", 55)


def age_band(age) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), "unknown")
    for label, lo, hi in AGE_BANDS:
        expr = expr.when(a.between(lo, hi), label)
    return expr.when(a >= OLDEST_BAND[1], OLDEST_BAND[0])


def age_band_means(lens_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean rating by user age band and gender."""
    u = users.select(F.col("user_id").alias("userId"), age_band("age").alias("age_band"), "gender")
    return lens_ratings.join(u, "userId").groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("userId").alias("users"),
        F.avg("rating").alias("avg_rating"),
    )


# ---- queries over an input folder ------------------------------------------------


def genre_redelimit_query(spark: SparkSession, folder: str) -> DataFrame:
    return genre_redelimit(RawInputs(spark, folder).lens_movies)


def build_rating_docs_query(spark: SparkSession, folder: str) -> DataFrame:
    from reelstar.sources import read_docs_jsonl, write_docs_jsonl

    raw = RawInputs(spark, folder)
    out = new_run_folder(spark, "rating_docs")
    write_docs_jsonl(build_rating_docs(raw.lens_movies, raw.lens_ratings, raw.lens_links), out)
    return read_docs_jsonl(spark, out)


def rating_docs_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return ingest.parse_rating_lines(build_rating_docs(raw.lens_movies, raw.lens_ratings, raw.lens_links))


def latest_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ratings(RawInputs(spark, folder).lens_ratings)


def merge_rating_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return merge_rating_batch(spark, RawInputs(spark, folder).lens_ratings, new_run_folder(spark, "current_ratings"))


def orphan_references_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return orphan_references(raw.lens_ratings, raw.lens_movies, raw.lens_links, raw.users, raw.movies)


def user_rating_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return user_rating_profile(raw.lens_ratings, raw.users)


def movie_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return movie_rating_stats(raw.lens_ratings, raw.lens_movies)


def nationality_genre_means_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return nationality_genre_means(raw.lens_ratings, raw.lens_movies, raw.users)


def age_band_means_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return age_band_means(raw.lens_ratings, raw.users)
