"""A corrected warehouse equals a load of the corrected records, and keeps the ids of what remains."""

import pytest
from pyspark.sql import functions as F

from reelstar.plans import browse, corrections, deliveries, star
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_table
from tests.compare import normalized, warehouse_content

# Made-up people and a deliberately broken list for the test.
_CREW = '[{"name": "Ada Novak", "gender": 1, "job": "Director", "department": "Directing"}]'
_BROKEN = '[{"name": "Horror"'


def _ids(spark, warehouse):
    w = star.WrittenStar(spark, warehouse)
    people = {(t, r.name, r.gender): r.id for t in ("dim_cast", "dim_crew") for r in w.table(t).collect()}
    return people, {r.id: (r.user_id, r.movie_id, r.rating_value) for r in w.table("star_fact").collect()}


def test_corrections_equal_a_load_of_corrected_records(spark, data_root, scratch, monkeypatch):
    raw = RawInputs(spark, f"{data_root}/odd")
    new_list = F.when(F.col("id") % 4 == 0, _BROKEN).otherwise('[{"name": "Horror"}]')  # some records get worse
    movies = raw.movies.where("id % 2 = 0 and id % 3 <> 0").withColumns({"title": F.lit("Retitled"), "runtime": F.lit(1e12), "genres": new_list})
    credits = raw.credits.where("movie_id % 2 = 0 and movie_id % 3 <> 0").withColumn("crew", F.lit(_CREW))
    withdrawn = raw.movies.select("id").where("id % 3 = 0")

    # The tables before: a record that only its correction makes valid.
    broken = raw.movies.withColumn("genres", F.when(F.col("id") % 4 == 2, _BROKEN).otherwise(F.col("genres")))
    others = "{0} % 2 <> 0 and {0} % 3 <> 0"
    for name, before, after in (
        ("movies", broken, broken.where(others.format("id")).unionByName(movies)),
        ("credits", raw.credits, raw.credits.where(others.format("movie_id")).unionByName(credits)),
        ("users", raw.users, raw.users),
        ("rating_docs", raw.rating_docs, raw.rating_docs),
    ):
        write_table(before, f"{scratch}/before/{name}.parquet")
        write_table(after, f"{scratch}/after/{name}.parquet")
    withdrawn = withdrawn.union(raw.credits.select("movie_id").where("movie_id % 3 = 0"))

    warehouse, expected = f"{scratch}/warehouse", new_run_folder(spark, "expected")
    deliveries.first_delivery(spark, f"{scratch}/before", warehouse)
    people, facts = _ids(spark, warehouse)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(star, "keyed_crew", stop)
        corrections.apply_corrections(movies, credits, withdrawn, warehouse)
    corrections.apply_corrections(movies, credits, withdrawn, warehouse)

    deliveries.first_delivery(spark, f"{scratch}/after", expected)
    found, wanted = warehouse_content(spark, warehouse), warehouse_content(spark, expected)
    for table, rows in wanted.items():
        assert found[table] == rows, table
    new_people, new_facts = _ids(spark, warehouse)
    assert all(people[k] == i for k, i in new_people.items() if k in people)
    assert len(set(new_people.values())) > 1 and len(new_facts) == len(wanted["star_fact"])
    rated_before = {movie for _, movie, _ in facts.values()}
    assert all(facts[i] == row for i, row in new_facts.items() if row[1] in rated_before)
    assert {movie for _, movie, _ in new_facts.values()} - rated_before  # ratings released from quarantine

    # The same corrections again change nothing, generated ids included.
    bridge = normalized(star.WrittenStar(spark, warehouse).table("bridge_crew").collect())
    corrections.apply_corrections(movies, credits, withdrawn, warehouse)
    assert normalized(star.WrittenStar(spark, warehouse).table("bridge_crew").collect()) == bridge
    assert browse.read_overview(spark, warehouse).count() == len(wanted["overview"])
