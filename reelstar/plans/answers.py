"""Answers as JSON text, and stored answers reused until the star tables change.

An answer is stored under its question name together with a fingerprint of
the star tables it was computed from. A stored answer is returned only while
the fingerprint is unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.plans import questions
from reelstar.plans.star import Star, WrittenStar, star_fingerprint, write_star
from reelstar.session import new_run_folder
from reelstar.sources import read_table, write_table

ANSWER_ROWS = "array<struct<rank:int,cast_member_name:string,high_rated_movie_count:bigint>>"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def rows_to_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text (column ``json``)."""
    return df.select(F.to_json(F.struct(*df.columns), _KEEP_NULLS).alias("json"))


def json_to_rows(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """JSON object texts back to rows with a declared schema."""
    return texts.select(F.from_json("json", schema).alias("r")).select("r.*")


def answer_json_roundtrip(answer: DataFrame) -> DataFrame:
    """Answer rows to JSON text and back; the result equals the input."""
    return json_to_rows(rows_to_json(answer), answer.schema)


def answer_as_json_array(answer: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """An answer's rows as one JSON array text, in the answer's order."""
    rows = F.struct(*answer.columns)
    if order_by:
        packed = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_by], rows.alias("__r"))))
        arr = F.transform(packed, lambda x: x["__r"])
    else:
        arr = F.collect_list(rows)
    return answer.agg(F.to_json(arr, _KEEP_NULLS).alias("answer"))


QUESTION_ORDER = {
    "q1_high_budget_rates_higher": None,
    "q2_actor_high_rated_movies": ["rank"],
    "q3_best_director": None,
    "q4_best_season": None,
}


def find_answers(spark: SparkSession, star_folder: str, store_folder: str) -> tuple[DataFrame, bool]:
    """Answers of the four questions, and whether all were stored ones, which are reused while the star tables are unchanged.

    The store holds (question, fingerprint, answer) rows. Questions whose stored
    fingerprint differs from the current one are recomputed and the store is
    rewritten as a new version beside the old one.
    """
    fp = star_fingerprint(spark, star_folder)
    store_schema = "question string, fingerprint string, answer string"
    try:
        stored = read_table(spark, f"{store_folder}/current").where(F.col("fingerprint") == fp)
        have = {r.question for r in stored.select("question").collect()}
    except AnalysisException:  # no answers stored yet
        stored, have = spark.createDataFrame([], store_schema), set()
    star = WrittenStar(spark, star_folder)
    fresh = []
    for name, build in questions.QUESTIONS.items():
        if name in have:
            continue
        fresh.append(
            answer_as_json_array(build(star), QUESTION_ORDER[name]).select(
                F.lit(name).alias("question"), F.lit(fp).alias("fingerprint"), "answer"
            )
        )
    if fresh:
        merged = stored
        for f in fresh:
            merged = merged.unionByName(f)
        version = f"{store_folder}/v-{fp[:16]}"
        write_table(merged, version)
        write_table(read_table(spark, version), f"{store_folder}/current")
    return read_table(spark, f"{store_folder}/current").select("question", "answer"), not fresh


def stored_question_answers(spark: SparkSession, star_folder: str, store_folder: str) -> DataFrame:
    """Answers of the four questions, as :func:`find_answers` gives them."""
    return find_answers(spark, star_folder, store_folder)[0]


# ---- queries over an input folder ------------------------------------------------


def answer_json_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    return answer_json_roundtrip(questions.actors_in_high_rated_movies(Star.from_folder(spark, folder)))


def stored_question_answers_query(spark: SparkSession, folder: str) -> DataFrame:
    star_folder = new_run_folder(spark, "star")
    write_star(Star.from_folder(spark, folder), star_folder)
    store = new_run_folder(spark, "answers")
    stored_question_answers(spark, star_folder, store)
    return stored_question_answers(spark, star_folder, store)
