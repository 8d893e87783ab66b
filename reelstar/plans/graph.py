"""The who-works-with-whom graph of credits.

Two people are linked when they appear in the same credits row. Rather than
emitting every pair of people of a movie (a cast of 150 gives 11,175 pairs),
each person is linked with one person of the movie, which gives the same
connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions import parse
from reelstar.operators.components import connected_components
from reelstar.operators.linear import conjugate_gradients
from reelstar.plans import _sql
from reelstar.plans.credits import distinct_credits
from reelstar.schemas import CAST_LIST, CREW_LIST
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_and_read

_DISTINCT_CREDITS = "(SELECT DISTINCT * FROM credits)"
_IDS = "'[{\"id\":\"BIGINT\"}]'"

# DuckDB: components by a recursive closure over person pairs (fine as a check on small tables).
PERSON_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT movie_id, person_id FROM (
    SELECT movie_id, p.id AS person_id FROM (
      SELECT movie_id, unnest(from_json("cast", {_IDS})) AS p FROM {_DISTINCT_CREDITS} WHERE {_sql.valid_list('"cast"')}
      UNION ALL
      SELECT movie_id, unnest(from_json(crew, {_IDS})) AS p FROM {_DISTINCT_CREDITS} WHERE {_sql.valid_list('crew')}))
  WHERE person_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.person_id AS src, b.person_id AS dst FROM edges a JOIN edges b ON a.movie_id = b.movie_id),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src)
SELECT src AS person_id, min(dst) AS component FROM reach GROUP BY src
"""


def person_movie_edges(credits: DataFrame) -> DataFrame:
    """Distinct (movie_id, person_id) from valid cast and crew lists (all jobs)."""
    c = distinct_credits(credits).select(
        "movie_id",
        parse.parse_json_list("cast", CAST_LIST).alias("cast"),
        parse.parse_json_list("crew", CREW_LIST).alias("crew"),
    )
    ids = F.concat(
        F.coalesce(F.transform("cast", lambda m: m["id"]), F.array().cast("array<bigint>")),
        F.coalesce(F.transform("crew", lambda m: m["id"]), F.array().cast("array<bigint>")),
    )
    return (
        c.select("movie_id", F.explode(ids).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )


def collaboration_components(edges: DataFrame) -> DataFrame:
    """Per person: the smallest person id reachable through shared movies, over any number of movies.

    Each person of a movie is linked with the movie's smallest person id,
    which connects the same people as all pairs of the cast would.
    """
    lowest = edges.groupBy("movie_id").agg(F.min("person_id").alias("lowest"))
    linked = connected_components(edges.join(lowest, "movie_id").select("person_id", "lowest"), "person_id", "lowest")
    people = edges.select("person_id").distinct()
    return people.join(linked.toDF("person_id", "component"), "person_id", "left").select("person_id", F.coalesce("component", "person_id").alias("component"))


def person_collaboration_components(credits: DataFrame) -> DataFrame:
    return collaboration_components(person_movie_edges(credits))


def person_pagerank(edges: DataFrame, damping: float = 0.85, error: float = 1e-20) -> DataFrame:
    """Per person: influence in the graph of shared movies; the scores sum to 1.

    Two people are linked as strongly as they have movies in common. No pair of
    people is made: what a person gets through a movie is the sum over its
    people less their own share. The scores solve a symmetric system of linear
    equations, after dividing by the roots of the link strengths. Conjugate
    gradients solve it in few rounds, until the squared remainder is below
    ``error`` times its start.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "pagerank")
    size = edges.groupBy("movie_id").agg((F.count("*") - 1).alias("others"))
    strength = write_and_read(edges.join(size, "movie_id").groupBy("person_id").agg(F.sum("others").cast("double").alias("w")), f"{folder}/people")
    people, alone = strength.agg(F.count("*"), F.count(F.when(F.col("w") == 0, 1))).first()
    if people == 0:
        return strength.select("person_id", F.lit(0.0).alias("score"))
    # What everybody gets from chance, people without links included.
    base = (1 - damping) / people / (1 - damping * alone / people)
    links = write_and_read(edges.join(strength.where("w > 0"), "person_id"), f"{folder}/links")

    def times(state: DataFrame) -> DataFrame:
        shares = links.select("movie_id", "person_id").join(state.select("person_id", (F.col("p") / F.sqrt("w")).alias("share")), "person_id")
        movies = shares.groupBy("movie_id").agg(F.sum("share").alias("total"))
        got = shares.join(movies, "movie_id").groupBy("person_id").agg(F.sum(F.col("total") - F.col("share")).alias("got"))
        return state.join(got, "person_id").withColumn("ap", F.col("p") - damping * F.col("got") / F.sqrt("w")).drop("got")

    start = strength.where("w > 0").select("person_id", "w", (base / F.sqrt("w")).alias("b"))
    solved = conjugate_gradients(start, times, error).select("person_id", (F.col("x") * F.sqrt("w")).alias("score"))
    return strength.join(solved, "person_id", "left").select("person_id", F.coalesce("score", F.lit(base)).alias("score"))


def person_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    return person_pagerank(person_movie_edges(RawInputs(spark, folder).credits))


def person_collaboration_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return person_collaboration_components(RawInputs(spark, folder).credits)
