"""One stored warehouse behind separate commands, each of which sees its current state.

Nothing is kept between commands but the tables in the warehouse's folder.
Stored answers and the stored overview carry the version of the star tables
they were made from, and are made anew once that has changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans import answers, browse, questions, star
from reelstar.session import new_run_folder

# DuckDB: rows that each command of a whole session gives, from load to the questions over emptied tables.
WAREHOUSE_SESSION_SQL = f"""
WITH asked AS (SELECT (SELECT count(*) FROM ({questions.HIGH_BUDGET_COMPARISON_SQL})) + (SELECT count(*) FROM ({questions.ACTORS_IN_HIGH_RATED_MOVIES_SQL}))
                    + (SELECT count(*) FROM ({questions.BEST_DIRECTOR_SQL})) + (SELECT count(*) FROM ({questions.BEST_SEASON_SQL})) AS n)
SELECT 1 AS step, 'load' AS command, CAST((SELECT sum(rows) FROM ({star.BUILD_STAR_SCHEMA_SQL})) AS BIGINT) AS rows, false AS reused
UNION ALL SELECT 2, 'audit', (SELECT count(*) FROM ({star.STAR_KEY_AUDIT_SQL}) WHERE violations > 0), false
UNION ALL SELECT 3, 'options', (SELECT count(*) FROM ({browse.OPTION_DIRECTORS_SQL})) + (SELECT count(*) FROM ({browse.OPTION_GENRES_SQL}))
                             + (SELECT count(*) FROM ({browse.OPTION_KEYWORDS_SQL})) + (SELECT count(*) FROM ({browse.OPTION_AGE_LIMITS_YEARS_SQL})), false
UNION ALL SELECT 4, 'ask', n, false FROM asked
UNION ALL SELECT 5, 'ask', n, true FROM asked
UNION ALL SELECT 6, 'browse', (SELECT count(*) FROM ({browse.BROWSE_DEFAULT_SQL})), false
UNION ALL SELECT 7, 'truncate', 0, false
UNION ALL SELECT 8, 'browse', 0, false
UNION ALL SELECT 9, 'ask', 1, false
"""


@dataclass(frozen=True)
class Warehouse:
    """The warehouse stored in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def tables(self) -> star.WrittenStar:
        return star.WrittenStar(self.spark, self.folder)

    def load(self, inputs: str) -> DataFrame:
        """Load the raw inputs anew and store the overview; one row per table with its row count."""
        rows = star.build_star_schema(self.spark, inputs, self.folder)
        browse.store_overview(self.tables, self.folder)
        return rows

    def audit(self) -> DataFrame:
        """Key violations by table and column, zeros included."""
        return star.star_key_audit(self.tables)

    def options(self) -> list[DataFrame]:
        """The values that browse filters can take: directors, genres, keywords, age limits with the range of years."""
        overview = browse.read_overview(self.spark, self.folder)
        lists = (browse.option_directors, browse.option_genres, browse.option_keywords, browse.option_age_limits_years)
        return [values(overview) for values in lists]

    def ask(self) -> tuple[DataFrame, bool]:
        """Answers of the four questions as JSON arrays, and whether all of them were stored ones."""
        return answers.find_answers(self.spark, self.folder, f"{self.folder}/answers")

    def browse(self, spec: browse.BrowseSpec = browse.DEFAULT) -> DataFrame:
        """Overview rows that a browse request asks for."""
        return browse.browse(browse.read_overview(self.spark, self.folder), spec)

    def truncate(self) -> DataFrame:
        """Empty the star tables; one row per table with the rows left in it."""
        return star.truncate_star_tables(self.spark, self.folder)


def warehouse_session(spark: SparkSession, inputs: str, folder: str) -> DataFrame:
    """Work through a whole session on one warehouse: rows that each command gave, and whether it reused stored answers."""

    def run(command: str) -> tuple[int, bool]:
        warehouse = Warehouse(spark, folder)  # knows only what earlier commands stored
        if command == "ask":
            found, reused = warehouse.ask()
            return found.agg(F.sum(F.json_array_length("answer"))).first()[0], reused
        if command == "options":
            return sum(values.count() for values in warehouse.options()), False
        if command == "audit":
            return warehouse.audit().where("violations > 0").count(), False
        if command == "browse":
            return warehouse.browse().count(), False
        counts = warehouse.load(inputs) if command == "load" else warehouse.truncate()
        return counts.agg(F.sum("rows")).first()[0], False

    commands = ("load", "audit", "options", "ask", "ask", "browse", "truncate", "browse", "ask")
    rows = [(step, command, *run(command)) for step, command in enumerate(commands, 1)]
    return spark.createDataFrame(rows, "step int, command string, rows bigint, reused boolean")


def warehouse_session_query(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_session(spark, folder, new_run_folder(spark, "warehouse"))
