"""After an erasure nothing is left of a user, and the warehouse is what a load without the user gives."""

from pyspark.sql import functions as F

from reelstar.plans import deliveries, erasure, ingest
from reelstar.sources import RawInputs, write_table
from tests.compare import warehouse_content


def test_lines_that_name_a_user(spark):
    # Made-up lines.
    named = ["Rated 4.0 by user 1.0 at 5.0", "Viewed by User 1", "rated x by USER  1.0", "user 2 and user 1."]
    others = ["Rated 4.0 by user 12.0 at 1.0", "user 1.5", "superuser 1", "user one", "user -1", "", None]
    docs = spark.createDataFrame([("m", "d", [*named, *others], "l"), ("m", "d", None, "l"), ("m", "d", named, "l")], "movie string, details string, ratings array<string>, external_links string")
    assert [r.ratings for r in erasure.documents_without(docs, [1]).collect()] == [others, None, []]


def test_erasure_equals_a_load_without_the_users(spark, data_root, scratch):
    raw = RawInputs(spark, f"{data_root}/odd")
    # Users of the least-rated movies, so that some movies leave with them; and a line without a readable rating.
    rated = ingest.parse_rating_lines(raw.rating_docs).where("user_id is not null and tmdb_id is not null")
    rare = [r.tmdb_id for r in rated.join(raw.movies.select(F.col("id").alias("tmdb_id")), "tmdb_id", "left_semi").groupBy("tmdb_id").count().orderBy("count", "tmdb_id").limit(2).collect()]
    users = sorted({r.user_id for r in rated.where(F.col("tmdb_id").isin(rare)).collect()} | {1, 2, 3})
    odd_line = F.array(F.lit(f"Rated 3.0 by  user {users[0]}.0 at 1.0"))
    docs = raw.rating_docs.withColumn("ratings", F.when(F.xxhash64("movie") % 7 == 0, F.concat("ratings", odd_line)).otherwise(F.col("ratings")))
    for name in ("movies", "credits", "users"):
        write_table(getattr(raw, name), f"{scratch}/raw/{name}.parquet")
        write_table(getattr(raw, name).where(~F.col("user_id").isin(users)) if name == "users" else getattr(raw, name), f"{scratch}/less/{name}.parquet")
    write_table(docs, f"{scratch}/raw/rating_docs.parquet")
    write_table(erasure.documents_without(docs, users), f"{scratch}/less/rating_docs.parquet")

    deliveries.first_delivery(spark, f"{scratch}/raw", f"{scratch}/warehouse")
    before = warehouse_content(spark, f"{scratch}/warehouse")
    erasure.erase_users(spark, users, f"{scratch}/warehouse")
    found = warehouse_content(spark, f"{scratch}/warehouse")
    deliveries.first_delivery(spark, f"{scratch}/less", f"{scratch}/expected")
    expected = warehouse_content(spark, f"{scratch}/expected")
    assert {t: len(rows) for t, rows in found.items()} == {t: len(rows) for t, rows in expected.items()}
    assert found == expected
    assert len(found["dim_movie"]) < len(before["dim_movie"]) and len(found["dim_cast"]) < len(before["dim_cast"])
