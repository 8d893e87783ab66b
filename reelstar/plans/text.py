"""Genres predicted from a movie's overview text.

Overviews become TF-IDF vectors (tokenize, drop stop words, hash terms); one
logistic model per genre decides whether the genre applies (binary
relevance), trained on a fixed share of the staged movies chosen by a hash of
the movie id. Hashed terms that tell no training movie from another are left out
first: their weights would be zero, yet every step of every model would send
them to the driver. Every movie gets its predicted genres and its split, so the
held-out share measures quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.staging import Staged
from reelstar.sources import RawInputs

NUM_FEATURES = 1 << 18
TEST_SHARE_MOD = 5  # movies whose id hash falls in bucket 0 of 5 are held out


def overview_features(movies: DataFrame) -> DataFrame:
    """TF-IDF vector of each movie's overview (an empty text gives an empty vector)."""
    text = movies.withColumn("__text", F.coalesce("overview", F.lit("")))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=r"\W+", minTokenLength=2),
        StopWordsRemover(inputCol="__tokens", outputCol="__terms"),
        HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="__tf", outputCol="features"),
    ])
    return pipe.fit(text).transform(text).drop("__text", "__tokens", "__terms", "__tf")


def varying_features(feats: DataFrame) -> DataFrame:
    """Keep the features that differ among the training movies; all of them if none does."""
    train = feats.where(F.col("split") == "train")
    if not train.limit(1).count():
        return feats
    model = VarianceThresholdSelector(featuresCol="features", outputCol="__varying", varianceThreshold=0.0).fit(train)
    if not model.selectedFeatures:
        return feats
    return model.transform(feats).drop("features").withColumnRenamed("__varying", "features")


def genre_from_overview(staged_movies: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per staged movie: its split, actual genres and the genres predicted from its overview."""
    is_test = F.pmod(F.xxhash64("tmdb_id"), F.lit(TEST_SHARE_MOD)) == 0
    base = staged_movies.select("tmdb_id", "overview", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
    feats = varying_features(overview_features(base).withColumn("split", F.when(is_test, "test").otherwise("train"))).cache()
    train = feats.where(F.col("split") == "train")
    labels = sorted(r.g for r in train.select(F.explode("genres").alias("g")).where("g is not null").distinct().collect())
    hits = []
    scored = feats
    for i, genre in enumerate(labels):
        lr = LogisticRegression(
            featuresCol="features", labelCol="__y", probabilityCol=f"__p{i}", rawPredictionCol=f"__r{i}",
            predictionCol=f"__c{i}", maxIter=15, regParam=0.01,
        )
        model = lr.fit(train.withColumn("__y", F.array_contains("genres", genre).cast("double")))
        scored = model.transform(scored).drop(f"__r{i}", f"__c{i}")
        prob = vector_to_array(F.col(f"__p{i}"))[1]
        hits.append(F.when(prob >= threshold, F.lit(genre)))
    predicted = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
    return scored.select("tmdb_id", "split", "genres", predicted.alias("predicted_genres"))


def genre_prediction_quality(predictions: DataFrame) -> DataFrame:
    """Micro precision, recall and F1 of predicted genres on the held-out movies."""
    test = predictions.where(F.col("split") == "test").select(
        F.size(F.array_intersect("genres", "predicted_genres")).alias("tp"),
        F.size("predicted_genres").alias("p"),
        F.size(F.array_distinct("genres")).alias("a"),
    )
    s = test.agg(F.sum("tp").alias("tp"), F.sum("p").alias("p"), F.sum("a").alias("a"), F.count(F.lit(1)).alias("movies"))
    precision = F.try_divide(F.col("tp"), F.col("p"))
    recall = F.try_divide(F.col("tp"), F.col("a"))
    return s.select("movies", precision.alias("precision"), recall.alias("recall"),
                    F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def genre_from_overview_query(spark: SparkSession, folder: str) -> DataFrame:
    return genre_from_overview(Staged(RawInputs(spark, folder)).movies)
