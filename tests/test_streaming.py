"""Stream tables after stops, replays and folds, and documents that reach a loaded warehouse."""

import os

from pyspark.sql import functions as F
from reelstar.plans import questions, star
from reelstar.sources import RawInputs
from reelstar.streaming import docs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_documents_join_a_loaded_warehouse(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    star.build_star_schema(spark, folder, scratch)
    loaded = star.WrittenStar(spark, scratch).fact.count()
    RawInputs(spark, folder).rating_docs.coalesce(1).write.parquet(f"{scratch}/arriving")
    fact = docs.append_fact_stream(spark, f"{scratch}/arriving", scratch, f"{scratch}/checkpoint")
    assert fact.count() == 2 * loaded
    assert fact.agg(F.countDistinct("id")).first()[0] == 2 * loaded
    assert questions.QUESTIONS["q4_best_season"](star.WrittenStar(spark, scratch)).count() == 1


def test_documents_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    links = "For more details, visit the IMDB page: http://www.imdb.com/title/tt0000001/ or the TMDB page: https://www.themoviedb.org/movie/1/."
    rows = [(f"Movie {i}", "Genres: Drama", [f"Rated 3.0 by user {i}.0 at 840971283.0"], links) for i in range(64)]
    arriving = spark.createDataFrame(rows, "movie string, details string, ratings array<string>, external_links string")
    arriving.coalesce(1).write.parquet(f"{scratch}/arriving")
    parsed = docs.ingest_rating_docs(spark, f"{scratch}/arriving", f"{scratch}/ratings", f"{scratch}/checkpoint")
    assert sorted(r.user_id for r in parsed.collect()) == list(range(64))
    assert len(parsed.inputFiles()) == spark.sparkContext.defaultParallelism
