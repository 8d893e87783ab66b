"""Features of overview texts."""

from pyspark.sql import functions as F

from reelstar.plans import text


def test_only_terms_that_tell_training_movies_apart_are_kept(spark):
    rows = [(1, "storm river", "train"), (2, "storm castle", "train"), (3, "storm river dragon", "test")]
    movies = spark.createDataFrame(rows, "tmdb_id bigint, overview string, split string")
    kept = text.varying_features(text.overview_features(movies))
    assert {r.features.size for r in kept.collect()} == {2}  # river and castle
    same = text.varying_features(text.overview_features(movies.where(F.col("tmdb_id") == 1)))
    assert same.first().features.size == text.NUM_FEATURES
