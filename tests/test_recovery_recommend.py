"""A load after a stopped one equals a clean load; recommendations are new to the user and the best of those."""

from pyspark.sql import functions as F

from reelstar.plans import recommend, star
from tests.compare import normalized


def _content(spark, folder):
    """The ten tables without generated ids."""
    written, found = star.WrittenStar(spark, folder), {}
    generated = {"dim_cast", "dim_crew", "star_fact"}
    for name in star.STAR_TABLES:
        drop = ["id", "actor_id", "crewmate_id"] if name.startswith("bridge") else ["id"] if name in generated else []
        found[name] = normalized(written.table(name).drop(*drop).collect())
    for role in star.PERSON_ROLES:
        found[role] = normalized(written.person_movies(role).collect())
    return found


def test_load_after_a_stop_equals_a_clean_load(spark, data_root, scratch):
    inputs = f"{data_root}/odd"
    star.build_star_schema(spark, inputs, f"{scratch}/clean")
    star.write_part_of_star(star.Star.from_folder(spark, inputs), f"{scratch}/stopped")
    clean = _content(spark, f"{scratch}/clean")
    assert 0 < star.WrittenStar(spark, f"{scratch}/stopped").fact.count() < len(clean["star_fact"])
    star.build_star_schema(spark, inputs, f"{scratch}/stopped")
    assert _content(spark, f"{scratch}/stopped") == clean


def test_recommended_movies_are_the_best_unrated_ones(spark):
    # User 1 has rated 40 of 60 movies, the others few.
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 9) for m in range(60) if (m % 3 if u == 1 else (u + m) % 7 == 0)]
    current = spark.createDataFrame(rows + [(9, m, 3.0) for m in range(60)], "userId bigint, movieId bigint, rating double")
    model = recommend.als_model(current, rank=3, max_iter=3)
    users = {r.id: r.features for r in model.userFactors.collect()}
    movies = {r.id: r.features for r in model.itemFactors.collect()}
    seen = {(r.userId, r.movieId) for r in current.collect()}
    found = {}
    for r in recommend.new_movies(model, current, 5).orderBy("userId", "rank").collect():
        found.setdefault(r.userId, []).append((r.movieId, r.score))
    assert set(found) == set(range(1, 9))  # user 9 has rated every movie
    for user, recommended in found.items():
        score = lambda m: sum(a * b for a, b in zip(users[user], movies[m]))
        best = sorted((score(m) for m in movies if (user, m) not in seen), reverse=True)[:5]
        assert not {(user, m) for m, _ in recommended} & seen
        assert all(abs(s - b) < 1e-4 for (_, s), b in zip(recommended, best, strict=True))


def test_no_ratings_give_no_recommendations_for_rated_out_users(spark):
    current = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0)], "userId bigint, movieId bigint, rating double")
    assert recommend.new_movies(recommend.als_model(current, rank=2, max_iter=2), current, 3).where(F.col("rank") > 0).count() == 0
