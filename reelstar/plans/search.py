"""Full-text search of movies in a stored inverted index.

The index has one row per word and movie, sorted by word, so that a search
reads only the parts of its files that can hold the words of the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.plans import staging
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, read_table, write_table

_WORD = r"[\p{L}\p{Nd}]+"
PHRASE = "lost ISLAND, treasure"

# DuckDB: the fifty movies that match PHRASE best.
SEARCH_MOVIES_SQL = f"""
WITH movies_ AS ({staging.STAGE_MOVIES_SQL}),
     texts AS (SELECT tmdb_id, unnest(list_concat([title, overview], keywords)) AS text FROM movies_),
     words AS (SELECT tmdb_id, lower(unnest(regexp_extract_all(text, '{_WORD}'))) AS word FROM texts WHERE text IS NOT NULL),
     uses AS (SELECT word, tmdb_id, count(*) AS c FROM words
              WHERE word IN (SELECT lower(unnest(regexp_extract_all('{PHRASE}', '{_WORD}')))) GROUP BY word, tmdb_id),
     held AS (SELECT word, count(*) AS d FROM uses GROUP BY word),
     scored AS (SELECT tmdb_id, CAST(count(*) AS INTEGER) AS matched,
                       round(sum(ln(1 + (SELECT count(*) FROM movies_) / d) * (1 + ln(c))), 9) AS score
                FROM uses JOIN held USING (word) GROUP BY tmdb_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, tmdb_id) AS INTEGER) AS rank, tmdb_id AS movie_id, title, matched, score
FROM scored JOIN movies_ USING (tmdb_id) ORDER BY rank LIMIT 50
"""


def _words(text: Column | str) -> Column:
    """Runs of letters and digits in any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)


def write_index(staged_movies: DataFrame, folder: str) -> None:
    """Write the index of titles, overviews and keywords: (word, movie_id, uses), and movie titles with the number of movies."""
    texts = staged_movies.select("tmdb_id", F.explode(F.concat(F.array("title", "overview"), F.coalesce("keywords", F.array().cast("array<string>")))).alias("text"))
    words = texts.select(F.col("tmdb_id").alias("movie_id"), F.explode(_words("text")).alias("word"))
    uses = words.groupBy("word", "movie_id").agg(F.count("*").alias("uses"))
    write_table(uses.repartitionByRange("word").sortWithinPartitions("word"), f"{folder}/words")
    write_table(staged_movies.select(F.col("tmdb_id").alias("movie_id"), "title"), f"{folder}/titles")


def search_movies(spark: SparkSession, folder: str, phrase: str, k: int = 50) -> DataFrame:
    """The k movies of an index that match a phrase best: rank, movie_id, title, matched words and score.

    A rare word weighs more than a common one, and a word's further uses in a
    movie count less and less. Case, order, repeats and punctuation of the
    phrase don't matter. Movies without any of its words never appear.
    """
    asked = spark.range(1).select(F.array_distinct(_words(F.lit(phrase)))).first()[0]
    found = read_table(spark, f"{folder}/words").where(F.col("word").isin(asked))
    titles = read_table(spark, f"{folder}/titles")
    total = titles.agg(F.count("*")).scalar()
    held = found.groupBy("word").agg(F.count("*").alias("movies"))
    weight = F.log(1 + total / F.col("movies")) * (1 + F.log("uses"))
    scored = found.join(held, "word").groupBy("movie_id").agg(F.count("*").cast("int").alias("matched"), F.round(F.sum(weight), 9).alias("score"))
    order = [F.col("score").desc(), F.col("movie_id")]
    best = scored.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return best.join(titles, "movie_id").select("rank", "movie_id", "title", "matched", "score")


def search_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Index the staged movies, then search them for PHRASE."""
    index = new_run_folder(spark, "search-index")
    write_index(staging.Staged(RawInputs(spark, folder)).movies, index)
    return search_movies(spark, index, PHRASE)
