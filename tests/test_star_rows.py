"""The fact and the crew bridge hold the right rows, whether built alone or by the whole load."""

import pytest

from reelstar.plans import credits, star
from tests.compare import duckdb_rows, normalized

# DuckDB: crew of staged movies with the person's name and gender in place of the id.
CREW_ROWS_SQL = f"""
SELECT tmdb_id AS movie_id, job, department, name, gender
FROM ({credits.DIRECTORS_SQL}) WHERE tmdb_id IN (SELECT id FROM ({star.DIM_MOVIE_SQL}))
"""


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_fact_and_crew_rows(spark, data_root, scratch, folder_name):
    folder = f"{data_root}/{folder_name}"
    star.build_star_schema(spark, folder, scratch)
    written = star.WrittenStar(spark, scratch)
    expected = normalized(duckdb_rows(star.FACT_ROWS_SQL, folder)[1])
    for fact in (written.table("star_fact"), star.star_fact_query(spark, folder)):
        assert normalized(fact.drop("id").collect()) == expected
        assert sorted(r.id for r in fact.select("id").collect()) == list(range(1, len(expected) + 1))
    people = written.table("dim_crew").withColumnRenamed("id", "crewmate_id")
    crew = written.table("bridge_crew").join(people, "crewmate_id").select("movie_id", "job", "department", "name", "gender")
    assert normalized(crew.collect()) == normalized(duckdb_rows(CREW_ROWS_SQL, folder)[1])
