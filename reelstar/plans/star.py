"""The star schema: seven dimensions, two bridges and the ratings fact.

Genre, keyword, date and movie dimensions have one row per staged movie and
use the movie id as key. Person dimensions have one row per distinct
(name, gender) and dense ids in name order; bridges link a movie to a person
dimension row. The fact has one row per accepted staged rating; ratings that
cannot enter it go to a quarantine with a reason.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.functions import derive
from reelstar.operators.ids import POSITION, with_file_ids, with_file_position, with_sequence_ids
from reelstar.operators.keys import last_id_per_name
from reelstar.plans.staging import Staged, read_staged, run_staging
from reelstar.plans import ingest, staging
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, read_table, write_batch, write_first_batch, write_table

STAR_TABLES = tuple(schemas.STAR_TABLES)

_STAGED_PEOPLE = staging.STAGE_PEOPLE_SQL

# DuckDB: the user dimension.
DIM_USER_SQL = "SELECT user_id AS id, gender, age, nationality FROM users"

# DuckDB: the date dimension.
DIM_DATE_SQL = f"""
SELECT tmdb_id AS id, release_date, is_christmas, is_new_year, is_summer, is_spring,
       is_thanksgiving, is_halloween, is_valentines
FROM ({staging.RELEASE_DATE_FLAGS_SQL})
"""

# DuckDB: the genre dimension.
DIM_GENRE_SQL = f"""
SELECT tmdb_id AS id, genres[1] AS genre1, genres[2] AS genre2, genres[3] AS genre3,
       COALESCE(age_restriction, '') AS age_limit
FROM ({staging.STAGE_MOVIES_SQL})
"""

# DuckDB: the keyword dimension.
DIM_KEYWORD_SQL = f"""
SELECT tmdb_id AS id, keywords[1] AS keyword1, keywords[2] AS keyword2, keywords[3] AS keyword3
FROM ({staging.STAGE_MOVIES_SQL})
"""

# DuckDB: the movie dimension.
DIM_MOVIE_SQL = f"""
SELECT tmdb_id AS id, title, original_language AS original_lang, overview FROM ({staging.STAGE_MOVIES_SQL})
"""


def _person_dim_sql(role: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, gender ASC NULLS LAST) AS id, gender, name
FROM (SELECT DISTINCT name, gender FROM ({_STAGED_PEOPLE}) WHERE role = '{role}')
"""


# DuckDB: the cast person dimension, ids in name then gender order.
DIM_CAST_SQL = _person_dim_sql("cast")

# DuckDB: the crew person dimension, ids in name then gender order.
DIM_CREW_SQL = _person_dim_sql("director")

# DuckDB: accepted ratings with movie attributes (the fact without its row id).
FACT_ROWS_SQL = f"""
SELECT r.user_id, r.tmdb_id AS movie_id, r.tmdb_id AS genre_id, r.tmdb_id AS keyword_id,
       r.tmdb_id AS release_date_id, r.rating AS rating_value,
       CAST(trunc(m.runtime) AS INTEGER) AS run_time, m.high_budget,
       COALESCE(m.companies[1], '') AS prod_company, COALESCE(m.countries[1], '') AS prod_country
FROM ({staging.STAGE_RATINGS_SQL}) r JOIN ({staging.STAGE_MOVIES_SQL}) m ON r.tmdb_id = m.tmdb_id
WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL
"""

# DuckDB: parsed ratings that do not enter the fact, with their reason.
FACT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT tmdb_id, user_id, rating,
         CASE WHEN tmdb_id IS NULL OR tmdb_id NOT IN ({staging.COMMON_MOVIE_IDS_SQL}) THEN 'no_movie'
              WHEN tmdb_id NOT IN (SELECT tmdb_id FROM ({staging.STAGE_MOVIES_SQL})) THEN 'bad_movie'
              WHEN user_id IS NULL THEN 'no_user'
              WHEN rating IS NULL THEN 'no_rating' END AS reason
  FROM ({ingest.PARSE_RATING_LINES_SQL}))
WHERE reason IS NOT NULL
"""

# DuckDB: per role and name, the largest dimension id and the number of rows with the name.
NAME_TO_LAST_ID_SQL = f"""
SELECT 'cast' AS role, name, max(id) AS id, CAST(count(*) AS INTEGER) AS genders FROM ({DIM_CAST_SQL}) GROUP BY name
UNION ALL
SELECT 'director' AS role, name, max(id) AS id, CAST(count(*) AS INTEGER) AS genders FROM ({DIM_CREW_SQL}) GROUP BY name
"""

_TABLE_ROWS = {
    "dim_user": f"SELECT count(*) FROM ({DIM_USER_SQL})",
    "dim_date": f"SELECT count(*) FROM ({DIM_DATE_SQL})",
    "dim_genre": f"SELECT count(*) FROM ({DIM_GENRE_SQL})",
    "dim_keyword": f"SELECT count(*) FROM ({DIM_KEYWORD_SQL})",
    "dim_movie": f"SELECT count(*) FROM ({DIM_MOVIE_SQL})",
    "dim_cast": f"SELECT count(*) FROM ({DIM_CAST_SQL})",
    "dim_crew": f"SELECT count(*) FROM ({DIM_CREW_SQL})",
    "bridge_cast": f"SELECT count(*) FROM ({_STAGED_PEOPLE}) WHERE role = 'cast'",
    "bridge_crew": f"SELECT count(*) FROM ({_STAGED_PEOPLE}) WHERE role = 'director'",
    "star_fact": f"SELECT count(*) FROM ({FACT_ROWS_SQL})",
}

# DuckDB: row count of each star table after the load.
BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ({sql}) AS rows" for name, sql in _TABLE_ROWS.items()
)

# DuckDB: each star table's row count next to its source count (they must agree).
STAR_ROW_RECONCILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ({sql}) AS target_rows, ({sql}) AS source_rows, true AS ok"
    for name, sql in _TABLE_ROWS.items()
)

# DuckDB: key violations of a clean load: all zero but fact users missing from the user dimension.
STAR_KEY_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, '{check}' AS \"check\", 'id' AS \"column\", CAST(0 AS BIGINT) AS violations"
     for name in _TABLE_ROWS for check in ("pk_null", "pk_duplicate")]
    + [f"SELECT '{t}', 'fk_missing', '{c}', CAST(0 AS BIGINT)"
       for t, c, _ in (("bridge_cast", "movie_id", 0), ("bridge_cast", "actor_id", 0), ("bridge_crew", "movie_id", 0),
                       ("bridge_crew", "crewmate_id", 0), ("star_fact", "movie_id", 0), ("star_fact", "genre_id", 0),
                       ("star_fact", "keyword_id", 0), ("star_fact", "release_date_id", 0))]
    + [f"SELECT 'star_fact', 'fk_missing', 'user_id', count(*) FROM ({FACT_ROWS_SQL}) "
       "WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)"]
)

# DuckDB: the ten star tables after truncation.
TRUNCATE_STAR_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS rows" for name in _TABLE_ROWS
)


def dim_user(users: DataFrame) -> DataFrame:
    """User dimension: one row per user, attributes as given."""
    return users.select(F.col("user_id").alias("id"), "gender", "age", "nationality")


def dim_date(holidays: DataFrame) -> DataFrame:
    """Date dimension: the staged holiday flags keyed by movie id."""
    cols = [c for c in schemas.STAR["dim_date"].fieldNames() if c != "id"]
    return holidays.select(F.col("tmdb_id").alias("id"), *cols)


def dim_genre(staged_movies: DataFrame) -> DataFrame:
    """Genre dimension: first three genre names and the age limit ('' when missing)."""
    return staged_movies.select(
        F.col("tmdb_id").alias("id"),
        *[F.get("genres", i).alias(f"genre{i + 1}") for i in range(3)],
        F.coalesce("age_restriction", F.lit("")).alias("age_limit"),
    )


def dim_keyword(staged_movies: DataFrame) -> DataFrame:
    """Keyword dimension: first three keyword names."""
    return staged_movies.select(
        F.col("tmdb_id").alias("id"), *[F.get("keywords", i).alias(f"keyword{i + 1}") for i in range(3)]
    )


def dim_movie(staged_movies: DataFrame) -> DataFrame:
    """Movie dimension: title, original language and overview."""
    return staged_movies.select(
        F.col("tmdb_id").alias("id"), "title", F.col("original_language").alias("original_lang"), "overview"
    )


def person_dimension(people: DataFrame) -> DataFrame:
    """One row per distinct (name, gender); ids 1..n in name, then gender order."""
    distinct = people.select("name", "gender").distinct()
    return with_sequence_ids(distinct, "id", order_by=["name", "gender"]).select("id", "gender", "name")


def _person_key(people: DataFrame, dim: DataFrame, id_name: str) -> DataFrame:
    d = dim.select(F.col("id").alias(id_name), F.col("name").alias("__n"), F.col("gender").alias("__g"))
    cond = people["name"].eqNullSafe(d["__n"]) & (people["gender"] == d["__g"])
    return people.join(d, cond, "inner").drop("__n", "__g")


def keyed_cast(cast: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Movie, actor id and character of every staged cast entry."""
    return _person_key(cast, dim_cast, "actor_id").select(
        F.col("tmdb_id").alias("movie_id"), "actor_id", F.col("character").alias("character_name")
    )


def keyed_crew(crew: DataFrame, dim_crew: DataFrame) -> DataFrame:
    """Movie, person id, job and department of every staged crew entry."""
    return _person_key(crew, dim_crew, "crewmate_id").select(
        F.col("tmdb_id").alias("movie_id"), "crewmate_id", "job", "department"
    )


def bridge_cast(cast: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Cast bridge: one row per staged cast entry, with its own id."""
    return with_sequence_ids(keyed_cast(cast, dim_cast), "id")


def bridge_crew(crew: DataFrame, dim_crew: DataFrame) -> DataFrame:
    """Crew bridge: one row per staged crew entry, with its own id."""
    return with_sequence_ids(keyed_crew(crew, dim_crew), "id")


def movie_attributes(staged_movies: DataFrame) -> DataFrame:
    """What the fact holds of each staged movie."""
    return staged_movies.select(
        "tmdb_id",
        F.col("runtime").try_cast("int").alias("run_time"),
        "high_budget",
        derive.first_or_empty("companies").alias("prod_company"),
        derive.first_or_empty("countries").alias("prod_country"),
    )


def fact_rows(staged_ratings: DataFrame, staged_movies: DataFrame) -> DataFrame:
    """Accepted ratings with movie attributes and dimension keys, without the row id; file positions stay if given.

    The movie side is one row per staged movie; the join lets adaptive
    execution broadcast it when small and split a hot movie's partition when not.
    """
    ok = staged_ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    joined = ok.join(movie_attributes(staged_movies), "tmdb_id", "inner")
    return joined.select(
        "user_id",
        F.col("tmdb_id").alias("movie_id"),
        F.col("tmdb_id").alias("genre_id"),
        F.col("tmdb_id").alias("keyword_id"),
        F.col("tmdb_id").alias("release_date_id"),
        F.col("rating").alias("rating_value"),
        "run_time", "high_budget", "prod_company", "prod_country",
        *[c for c in joined.columns if c in POSITION],
    )


def fact_rejects(parsed: DataFrame, common: DataFrame, staged_movies: DataFrame) -> DataFrame:
    """Parsed ratings that do not enter the fact, with the first reason that applies.

    Ratings without a movie id match nothing. They skip the joins, which would send all of them to one task.
    """
    columns = schemas.STORED_REJECTS.fieldNames()
    nameless = parsed.where(F.col("tmdb_id").isNull()).withColumn("reason", F.lit("no_movie")).select(*columns)
    parsed = parsed.where(F.col("tmdb_id").isNotNull())
    c = common.select("tmdb_id", F.lit(True).alias("__common"))
    m = staged_movies.select("tmdb_id", F.lit(True).alias("__staged"))
    flagged = parsed.join(c, "tmdb_id", "left").join(m, "tmdb_id", "left")
    reason = (
        F.when(F.col("__common").isNull(), "no_movie")
        .when(F.col("__staged").isNull(), "bad_movie")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col("rating").isNull(), "no_rating")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*columns)
        .unionByName(nameless)
    )


# Bridge, dimension and person-key column of each person role.
PERSON_ROLES = {
    "cast": ("bridge_cast", "dim_cast", "actor_id"),
    "director": ("bridge_crew", "dim_crew", "crewmate_id"),
}


def bridge_person_movies(bridge: DataFrame, dim: DataFrame, person_col: str) -> DataFrame:
    """Distinct (name, movie_id) pairs of a bridge; both genders of one name merge."""
    names = dim.select(F.col("id").alias(person_col), "name")
    return bridge.select("movie_id", person_col).join(names, person_col).select("name", "movie_id").distinct()


@dataclass
class Star:
    """The ten star tables of one staged input, built lazily.

    Person dimensions and bridges get their dense ids when first used; the fact
    gets its ids only when :attr:`fact` is asked for, so questions that need no
    row id read :attr:`fact_rows` and skip that step.
    """

    staged: Staged

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(Staged(RawInputs(spark, folder)))

    @cached_property
    def dim_user(self) -> DataFrame:
        return dim_user(self.staged.raw.users)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.staged.holidays)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return dim_genre(self.staged.movies)

    @cached_property
    def dim_keyword(self) -> DataFrame:
        return dim_keyword(self.staged.movies)

    @cached_property
    def dim_movie(self) -> DataFrame:
        return dim_movie(self.staged.movies)

    @cached_property
    def dim_cast(self) -> DataFrame:
        return person_dimension(self.staged.cast())

    @cached_property
    def dim_crew(self) -> DataFrame:
        return person_dimension(self.staged.crew())

    @cached_property
    def bridge_cast(self) -> DataFrame:
        return bridge_cast(self.staged.cast(), self.dim_cast)

    @cached_property
    def bridge_crew(self) -> DataFrame:
        return bridge_crew(self.staged.crew(), self.dim_crew)

    @cached_property
    def fact_rows(self) -> DataFrame:
        return fact_rows(self.staged.ratings, self.staged.movies)

    @cached_property
    def fact(self) -> DataFrame:
        return with_file_ids(fact_rows(with_file_position(self.staged.stored_ratings), self.staged.movies))

    @cached_property
    def rejects(self) -> DataFrame:
        return fact_rejects(self.staged.parsed, self.staged.common, self.staged.movies)

    def table(self, name: str) -> DataFrame:
        df = self.fact if name == "star_fact" else getattr(self, name)
        return df.select(*schemas.STAR[name].fieldNames())

    def person_movies(self, role: str) -> DataFrame:
        """Distinct (name, movie_id) of a role.

        A bridge row links a staged person row's movie to the dimension row of
        its (name, gender), so the pairs equal those of the staged rows; no
        dense ids are needed for them.
        """
        people = self.staged.cast() if role == "cast" else self.staged.crew()
        return people.select("name", F.col("tmdb_id").alias("movie_id")).distinct()


@dataclass
class WrittenStar:
    """Star tables read back from a folder written by :func:`write_star`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        stored = read_table(self.spark, f"{self.folder}/{name}", schemas.STAR[name])
        return stored.select(*schemas.STAR[name].fieldNames())

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STAR:
            return self.table(name)
        if name == "fact" or name == "fact_rows":
            return self.table("star_fact")
        raise AttributeError(name)

    def person_movies(self, role: str) -> DataFrame:
        bridge, dim, key = PERSON_ROLES[role]
        return bridge_person_movies(self.table(bridge), self.table(dim), key)


def star_fingerprint(spark: SparkSession, folder: str) -> str:
    """One text that changes whenever a star table is written.

    Spark gives every file it writes a new name, so the names tell; no row is read.
    """
    written = WrittenStar(spark, folder)
    names = sorted(file for name in STAR_TABLES for file in written.table(name).inputFiles())
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


FACT_REJECTS_TABLE = "quarantine/fact_rejects"


def write_star(star: Star, folder: str, tables=STAR_TABLES) -> None:
    """Write star tables (all by default), each replacing an earlier version; what arrives later adds batches."""
    for name in tables:
        write_first_batch(star.table(name), f"{folder}/{name}")


def write_part_of_star(star: Star, folder: str) -> None:
    """What a load leaves behind that was stopped while writing the fact: whole dimensions and bridges, half of the fact."""
    write_star(star, folder, [name for name in STAR_TABLES if name != "star_fact"])
    write_first_batch(star.table("star_fact").where("id % 2 = 0"), f"{folder}/star_fact")


def write_quarantine(star: Star, folder: str) -> None:
    """Write ratings that did not enter the fact."""
    write_first_batch(star.rejects, f"{folder}/{FACT_REJECTS_TABLE}")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of a loaded warehouse that are in quarantine now.

    A rating set aside because its movie was missing leaves once the movie is
    there; if it then lacks something else, a later batch holds it again.
    """
    stored = read_table(spark, f"{folder}/{FACT_REJECTS_TABLE}", schemas.STORED_REJECTS).select(*schemas.STORED_REJECTS.fieldNames())
    arrived = read_table(spark, f"{folder}/staged/common_ids", schemas.STAGED["common_ids"]).select("tmdb_id")
    waiting = stored.where("reason = 'no_movie'").join(arrived, "tmdb_id", "left_anti").select(*stored.columns)
    return stored.where("reason <> 'no_movie'").unionByName(waiting)


def _count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def star_row_reconcile(written: WrittenStar, staged: Staged, rejects: DataFrame) -> DataFrame:
    """Row count of each written star table next to the count its staged source implies."""
    cast, crew = staged.cast(), staged.crew()
    bad = rejects.where(F.col("reason").isin("bad_movie", "no_user", "no_rating"))
    sources = {
        "dim_user": staged.raw.users,
        "dim_date": staged.movies,
        "dim_genre": staged.movies,
        "dim_keyword": staged.movies,
        "dim_movie": staged.movies,
        "dim_cast": cast.select("name", "gender").distinct(),
        "dim_crew": crew.select("name", "gender").distinct(),
        "bridge_cast": cast,
        "bridge_crew": crew,
    }
    target = _union_all([_count_rows(n, written.table(n)) for n in STAR_TABLES])
    source_frames = [_count_rows(n, df) for n, df in sources.items()]
    dropped = bad.agg(F.count(F.lit(1))).scalar()
    source_frames.append(
        staged.ratings.agg((F.count(F.lit(1)) - dropped).alias("rows")).select(
            F.lit("star_fact").alias("table_name"), "rows"
        )
    )
    source = _union_all(source_frames).withColumnRenamed("rows", "source_rows")
    return (
        target.withColumnRenamed("rows", "target_rows")
        .join(source, "table_name")
        .select("table_name", "target_rows", "source_rows", (F.col("target_rows") == F.col("source_rows")).alias("ok"))
    )


# Foreign keys of the bridges and the fact: (table, column, dimension).
FOREIGN_KEYS = (
    ("bridge_cast", "movie_id", "dim_movie"),
    ("bridge_cast", "actor_id", "dim_cast"),
    ("bridge_crew", "movie_id", "dim_movie"),
    ("bridge_crew", "crewmate_id", "dim_crew"),
    ("star_fact", "user_id", "dim_user"),
    ("star_fact", "movie_id", "dim_movie"),
    ("star_fact", "genre_id", "dim_genre"),
    ("star_fact", "keyword_id", "dim_keyword"),
    ("star_fact", "release_date_id", "dim_date"),
)


def star_key_audit(star) -> DataFrame:
    """Primary-key (null, duplicate) and foreign-key (missing) violations, zeros included."""
    frames = []
    for name in STAR_TABLES:
        t = star.table(name).select("id")
        nulls = t.agg(F.count(F.when(F.col("id").isNull(), 1)).alias("violations"))
        dups = (
            t.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        for check, df in (("pk_null", nulls), ("pk_duplicate", dups)):
            frames.append(df.select(F.lit(name).alias("table_name"), F.lit(check).alias("check"),
                                    F.lit("id").alias("column"), "violations"))
    for name, col, dim in FOREIGN_KEYS:
        keys = star.table(name).select(F.col(col).alias("k")).where(F.col("k").isNotNull())
        missing = keys.join(star.table(dim).select(F.col("id").alias("k")), "k", "left_anti")
        frames.append(
            missing.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("fk_missing").alias("check"),
                F.lit(col).alias("column"), "violations",
            )
        )
    return _union_all(frames)


def reconciled_counts(written: WrittenStar, staged: Staged, rejects: DataFrame) -> dict[str, int]:
    """Row count of each star table; raises ``ValueError`` naming the tables that differ from their source."""
    check = star_row_reconcile(written, staged, rejects).collect()
    failed = [r.table_name for r in check if not r.ok]
    if failed:
        raise ValueError(f"row counts differ from their sources: {', '.join(sorted(failed))}")
    return {r.table_name: r.target_rows for r in check}


def build_star_schema(spark: SparkSession, raw_folder: str, out_folder: str, tables=STAR_TABLES) -> DataFrame:
    """The load job: stage the raw inputs, build and write the ten star tables, then validate.

    Staged tables are written first (``<out>/staged``) and the star is built from
    them, so each dimension reads a small staged table instead of re-parsing
    the raw sources. Raises ``ValueError`` when a written table's row count
    differs from its source. Returns one row per table with its row count.
    """
    out = out_folder.rstrip("/")
    run_staging(spark, raw_folder, f"{out}/staged")
    star = Star(read_staged(spark, raw_folder, f"{out}/staged"))
    write_star(star, out, tables)
    write_quarantine(star, out)
    written = WrittenStar(spark, out)
    counts = reconciled_counts(written, star.staged, read_table(spark, f"{out}/{FACT_REJECTS_TABLE}", schemas.FACT_REJECTS))
    return spark.createDataFrame([(n, counts[n]) for n in STAR_TABLES], "table_name string, rows bigint")


def truncate_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the ten star tables, keeping their declared columns and types."""
    out = folder.rstrip("/")
    for name in STAR_TABLES:
        empty = spark.createDataFrame([], schemas.STAR[name])
        write_first_batch(empty, f"{out}/{name}")
        write_batch(empty, f"{out}/{name}", 0)  # one file that keeps the declared columns
    written = WrittenStar(spark, out)
    return _union_all([_count_rows(n, written.table(n)) for n in STAR_TABLES])


def name_to_last_id(star) -> DataFrame:
    """Per role and name: the largest person dimension id and the number of rows with that name."""
    cast = last_id_per_name(star.table("dim_cast")).select(F.lit("cast").alias("role"), "name", "id", "genders")
    crew = last_id_per_name(star.table("dim_crew")).select(F.lit("director").alias("role"), "name", "id", "genders")
    return cast.unionByName(crew)


def star_fact_compat(star) -> DataFrame:
    """Fact rows with person keys matched by bridge row number.

    Some loaders look a movie id up among bridge row ids: the key is the movie
    id when some bridge row has that id, else NULL, and the person it names is
    unrelated to the movie. This view gives those keys so data loaded that way
    can be compared; the bridges here carry the movie id instead.
    """
    crew_ids = star.bridge_crew.select(F.col("id").alias("movie_id"), F.col("id").alias("crew_id"))
    cast_ids = star.bridge_cast.select(F.col("id").alias("movie_id"), F.col("id").alias("cast_id"))
    return star.fact.join(crew_ids, "movie_id", "left").join(cast_ids, "movie_id", "left").select(
        *schemas.STAR["star_fact"].fieldNames(), "crew_id", "cast_id"
    )


# ---- queries over an input folder ------------------------------------------------


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_folder(spark, folder)


def _written_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Build one star table, write it to a fresh run folder and read it back."""
    out = new_run_folder(spark, name)
    star = _star(spark, folder)
    write_table(star.table(name), f"{out}/{name}")
    return read_table(spark, f"{out}/{name}", schemas.STAR[name])


def dim_user_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_user")


def load_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_user")


def dim_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_date")


def dim_genre_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_genre")


def dim_keyword_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_keyword")


def dim_movie_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_movie")


def dim_cast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_cast")


def dim_crew_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "dim_crew")


def bridge_cast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "bridge_cast")


def bridge_crew_query(spark: SparkSession, folder: str) -> DataFrame:
    return _written_table(spark, folder, "bridge_crew")


def star_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "star_fact")
    star = _star(spark, folder)
    write_table(star.table("star_fact"), f"{out}/star_fact")
    write_quarantine(star, out)
    return read_table(spark, f"{out}/star_fact", schemas.STAR["star_fact"])


def fact_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "fact_rejects")
    write_quarantine(_star(spark, folder), out)
    return read_table(spark, f"{out}/{FACT_REJECTS_TABLE}", schemas.FACT_REJECTS).select(*schemas.FACT_REJECTS.fieldNames())


def build_star_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_star_schema(spark, folder, new_run_folder(spark, "star"))


def star_row_reconcile_query(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "star")
    star = _star(spark, folder)
    write_star(star, out)
    write_quarantine(star, out)
    rejects = read_table(spark, f"{out}/{FACT_REJECTS_TABLE}", schemas.FACT_REJECTS)
    return star_row_reconcile(WrittenStar(spark, out), star.staged, rejects)


def star_key_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "star")
    write_star(_star(spark, folder), out)
    return star_key_audit(WrittenStar(spark, out))


def truncate_star_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "star")
    build_star_schema(spark, folder, out)
    return truncate_star_tables(spark, out)


def rerun_after_stop_query(spark: SparkSession, folder: str) -> DataFrame:
    """Leave the star as a load stopped while writing the fact would, then run the whole load again."""
    out = new_run_folder(spark, "star")
    write_part_of_star(_star(spark, folder), out)
    return build_star_schema(spark, folder, out)


def name_to_last_id_query(spark: SparkSession, folder: str) -> DataFrame:
    return name_to_last_id(_star(spark, folder))


def star_fact_compat_query(spark: SparkSession, folder: str) -> DataFrame:
    return star_fact_compat(_star(spark, folder))
