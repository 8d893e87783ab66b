"""Movie overview and the browse request over it.

The overview has one row per rated movie and director with the movie's
attributes and mean rating. It is built by aggregating the fact per movie
first and joining the per-movie dimensions afterwards, instead of grouping
the joined fact by two dozen attribute columns. Browse applies optional
filters (combined with AND), a sort and a top-N with display formatting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.functions import derive
from reelstar.plans.star import Star, WrittenStar, star_fingerprint
from reelstar.sources import read_table, write_and_read, write_table
from reelstar.plans import staging
from reelstar.plans import star as star_plan

OVERVIEW_COLUMNS = (
    "movie_id", "title", "original_lang", "overview", "release_date",
    "is_christmas", "is_new_year", "is_summer", "is_spring", "is_thanksgiving",
    "is_halloween", "is_valentines", "age_limit", "genre1", "genre2", "genre3",
    "keyword1", "keyword2", "keyword3", "director_name", "avg_rating",
    "run_time", "high_budget", "prod_company", "prod_country",
)

# DuckDB: one row per rated movie and director name with attributes and mean rating.
MOVIE_OVERVIEW_SQL = f"""
SELECT f.movie_id, m.title, m.original_lang, m.overview, d.release_date,
       d.is_christmas, d.is_new_year, d.is_summer, d.is_spring, d.is_thanksgiving,
       d.is_halloween, d.is_valentines, g.age_limit, g.genre1, g.genre2, g.genre3,
       k.keyword1, k.keyword2, k.keyword3, p.name AS director_name, f.avg_rating,
       f.run_time, f.high_budget, f.prod_company, f.prod_country
FROM (SELECT movie_id, avg(rating_value) AS avg_rating, max(run_time) AS run_time,
             bool_or(high_budget) AS high_budget, max(prod_company) AS prod_company,
             max(prod_country) AS prod_country
      FROM ({star_plan.FACT_ROWS_SQL}) GROUP BY movie_id) f
LEFT JOIN ({star_plan.DIM_MOVIE_SQL}) m ON m.id = f.movie_id
LEFT JOIN ({star_plan.DIM_DATE_SQL}) d ON d.id = f.movie_id
LEFT JOIN ({star_plan.DIM_GENRE_SQL}) g ON g.id = f.movie_id
LEFT JOIN ({star_plan.DIM_KEYWORD_SQL}) k ON k.id = f.movie_id
LEFT JOIN (SELECT DISTINCT tmdb_id, name FROM ({staging.STAGE_PEOPLE_SQL}) WHERE role = 'director') p
       ON p.tmdb_id = f.movie_id
"""

_RELEASED = (
    "NULLIF(concat_ws(', ', CASE WHEN is_christmas THEN 'christmas' END, "
    "CASE WHEN is_new_year THEN 'new_year' END, CASE WHEN is_summer THEN 'summer' END, "
    "CASE WHEN is_thanksgiving THEN 'thanksgiving' END, CASE WHEN is_halloween THEN 'halloween' END, "
    "CASE WHEN is_valentines THEN 'valentines' END, CASE WHEN is_spring THEN 'spring' END), '')"
)
_SHOWN = {
    "title": "title", "overview": "overview", "release_date": "release_date", "age_limit": "age_limit",
    "director": "director_name", "rating": "printf('%.1f', avg_rating)",
    "genre": "CASE WHEN COALESCE(genre1, genre2, genre3) IS NOT NULL THEN concat_ws(', ', genre1, genre2, genre3) END",
    "keywords": "CASE WHEN COALESCE(keyword1, keyword2, keyword3) IS NOT NULL THEN concat_ws(', ', keyword1, keyword2, keyword3) END",
    "released": _RELEASED,
}


def _browse_sql(order: str, columns, where: str = "true") -> str:
    shown = ", ".join("pos" if c == "pos" else f"{_SHOWN[c]} AS {c}" for c in columns)
    return f"""
SELECT {shown} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {order}, movie_id, director_name NULLS LAST) AS INTEGER) AS pos
  FROM ({MOVIE_OVERVIEW_SQL}) WHERE {where})
WHERE pos <= 50 ORDER BY pos
"""


_ALL = ("pos", "title", "overview", "release_date", "age_limit", "director", "rating", "genre", "keywords", "released")
_SHORT = ("pos", "title", "director", "rating", "release_date")

# DuckDB: the first 50 overview rows by mean rating, in display form.
BROWSE_DEFAULT_SQL = _browse_sql("avg_rating DESC NULLS LAST", _ALL)

# DuckDB: browse with the year, rating, age-limit and genre filters on.
BROWSE_FILTERED_SQL = _browse_sql(
    "avg_rating DESC NULLS LAST", _ALL,
    "year(release_date) BETWEEN 1990 AND 2010 AND avg_rating BETWEEN 3.0 AND 4.5 "
    "AND age_limit IN ('PG', 'PG-13') AND list_has_all([genre1, genre2, genre3], ['Drama'])",
)

# DuckDB: browse sorted by title.
BROWSE_BY_TITLE_SQL = _browse_sql("title ASC NULLS LAST", _SHORT)

# DuckDB: browse sorted by release date, newest first.
BROWSE_NEWEST_SQL = _browse_sql("release_date DESC NULLS LAST", _SHORT)

# DuckDB: browse sorted by mean rating, lowest first.
BROWSE_LOWEST_RATED_SQL = _browse_sql("avg_rating ASC NULLS LAST", _SHORT)

# DuckDB: distinct director names of the overview.
OPTION_DIRECTORS_SQL = f"SELECT DISTINCT director_name FROM ({MOVIE_OVERVIEW_SQL}) WHERE director_name IS NOT NULL"


def _label_sql(prefix: str, name: str) -> str:
    return f"""
SELECT {name}, count(DISTINCT movie_id) AS movies FROM (
  SELECT movie_id, unnest([{prefix}1, {prefix}2, {prefix}3]) AS {name} FROM ({MOVIE_OVERVIEW_SQL}))
WHERE {name} IS NOT NULL GROUP BY {name}
"""


# DuckDB: distinct genres with their movie counts.
OPTION_GENRES_SQL = _label_sql("genre", "genre")

# DuckDB: distinct keywords with their movie counts.
OPTION_KEYWORDS_SQL = _label_sql("keyword", "keyword")

# DuckDB: distinct age limits with the overview's release-year range.
OPTION_AGE_LIMITS_YEARS_SQL = f"""
SELECT DISTINCT age_limit,
       (SELECT CAST(year(min(release_date)) AS INTEGER) FROM ({MOVIE_OVERVIEW_SQL})) AS min_year,
       (SELECT CAST(year(max(release_date)) AS INTEGER) FROM ({MOVIE_OVERVIEW_SQL})) AS max_year
FROM ({MOVIE_OVERVIEW_SQL})
"""

# DuckDB: released and season labels of the date dimension.
RELEASED_LABELS_SQL = f"""
SELECT id, {_RELEASED} AS released,
       CASE WHEN is_christmas THEN 'Christmas' WHEN is_new_year THEN 'New Year'
            WHEN is_summer THEN 'Summer' WHEN is_spring THEN 'Spring'
            WHEN is_thanksgiving THEN 'Thanksgiving' WHEN is_halloween THEN 'Halloween'
            WHEN is_valentines THEN 'Valentines' ELSE 'Other' END AS season
FROM ({star_plan.DIM_DATE_SQL})
"""

_PIECES = f"""
SELECT tmdb_id AS id,
       string_split(replace(replace('[' || array_to_string(list_transform(genres, lambda g: chr(39) || g || chr(39)), ', ') || ']',
                                    '[', ''), ']', ''), ',') AS p
FROM ({staging.STAGE_MOVIES_SQL})
"""

# DuckDB: first three pieces of the printed genre list split at commas.
TEXT_LIST_SPLIT_SQL = f"""
SELECT id, p[1] AS genre1, p[2] AS genre2,
       CASE WHEN (SELECT max(len(p)) FROM ({_PIECES})) >= 3 THEN p[3] ELSE COALESCE(p[3], '') END AS genre3
FROM ({_PIECES})
"""

# DuckDB: first production company and country of each staged movie.
FIRST_COMPANY_COUNTRY_SQL = f"""
SELECT tmdb_id AS id, COALESCE(companies[1], '') AS prod_company, COALESCE(countries[1], '') AS prod_country
FROM ({staging.STAGE_MOVIES_SQL})
"""


def movie_directors(star) -> DataFrame:
    """Distinct (movie_id, director_name) pairs of the crew bridge."""
    return star.person_movies("director").select("movie_id", F.col("name").alias("director_name"))


def movie_overview(star) -> DataFrame:
    """One row per rated movie and director name (NULL name when it has none)."""
    # The movie-level fact values depend on the movie id alone, so grouping by
    # them gives one group per movie and keeps a hash aggregate with a numeric
    # buffer (a string max would force a sort of every fact row).
    per_movie = star.fact_rows.groupBy(
        "movie_id", "run_time", "high_budget", "prod_company", "prod_country"
    ).agg(F.avg("rating_value").alias("avg_rating"))

    def by_movie(dim: DataFrame) -> DataFrame:
        return dim.withColumnRenamed("id", "movie_id")

    joined = (
        per_movie.join(by_movie(star.dim_movie), "movie_id", "left")
        .join(by_movie(star.dim_date), "movie_id", "left")
        .join(by_movie(star.dim_genre), "movie_id", "left")
        .join(by_movie(star.dim_keyword), "movie_id", "left")
        .join(movie_directors(star), "movie_id", "left")
    )
    return joined.select(*OVERVIEW_COLUMNS)


def overview_order(by: str = "rating", ascending: bool = False) -> list[Column]:
    """Sort keys: rating, title or release_date, NULLs last either way, then movie and director."""
    key = {"rating": "avg_rating", "title": "title", "release_date": "release_date"}[by]
    first = F.col(key).asc_nulls_last() if ascending else F.col(key).desc_nulls_last()
    return [first, F.col("movie_id").asc(), F.col("director_name").asc_nulls_last()]


OVERVIEW_TABLE = "movie_overview"


def store_overview(star: WrittenStar, folder: str) -> DataFrame:
    """Write the overview next to the star tables and return it as stored.

    The overview is small (one row per movie and director) but costs a pass
    over the whole fact; storing it once per load lets every browse request
    read it instead. The fingerprint of the star tables is stored with it.
    """
    folder = folder.rstrip("/")
    made_from = star.spark.createDataFrame([(star_fingerprint(star.spark, folder),)], "fingerprint string")
    stored = write_and_read(movie_overview(star), f"{folder}/{OVERVIEW_TABLE}")
    write_table(made_from, f"{folder}/{OVERVIEW_TABLE}_fingerprint")
    return stored


def read_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The stored overview of a warehouse, made anew first if the star tables have changed since.

    An overview kept without its star tables is read as it is.
    """
    folder = folder.rstrip("/")
    try:
        current = star_fingerprint(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_table(spark, f"{folder}/{OVERVIEW_TABLE}")
    try:
        made_from = read_table(spark, f"{folder}/{OVERVIEW_TABLE}_fingerprint").first()
    except AnalysisException:  # no overview stored yet
        made_from = None
    if made_from is None or made_from.fingerprint != current:
        return store_overview(WrittenStar(spark, folder), folder)
    return read_table(spark, f"{folder}/{OVERVIEW_TABLE}")


def sorted_overview(star) -> DataFrame:
    """The overview, best mean rating first."""
    return movie_overview(star).orderBy(*overview_order())


@dataclass(frozen=True)
class BrowseSpec:
    """A browse request. Every filter is optional; an empty choice applies no filter."""

    years: tuple[int, int] | None = None
    rating: tuple[float, float] | None = None
    age_limits: Sequence[str] = ()
    directors: Sequence[str] = ()
    genres: Sequence[str] = ()
    keywords: Sequence[str] = ()
    sort_by: str = "rating"
    ascending: bool = False
    limit: int = 50
    columns: Sequence[str] = field(default=(
        "pos", "title", "overview", "release_date", "age_limit", "director",
        "rating", "genre", "keywords", "released",
    ))


def browse_filter(spec: BrowseSpec) -> Column:
    """The AND of the filters the request turns on (TRUE when none)."""
    preds: list[Column] = []
    if spec.years is not None:
        preds.append(F.year("release_date").between(*spec.years))
    if spec.rating is not None:
        preds.append(F.col("avg_rating").between(*spec.rating))
    if spec.age_limits:
        preds.append(F.col("age_limit").isin(*spec.age_limits))
    if spec.directors:
        preds.append(F.col("director_name").isin(*spec.directors))
    if spec.genres:
        preds.append(derive.contains_all(F.array("genre1", "genre2", "genre3"), spec.genres))
    if spec.keywords:
        preds.append(derive.contains_all(F.array("keyword1", "keyword2", "keyword3"), spec.keywords))
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


def display_columns() -> dict[str, Column]:
    """Display form of overview columns."""
    return {
        "title": F.col("title"),
        "overview": F.col("overview"),
        "release_date": F.col("release_date"),
        "age_limit": F.col("age_limit"),
        "director": F.col("director_name"),
        "rating": derive.one_decimal_text("avg_rating"),
        "genre": derive.join_present(["genre1", "genre2", "genre3"]),
        "keywords": derive.join_present(["keyword1", "keyword2", "keyword3"]),
        "released": derive.released_label(),
    }


def browse(overview: DataFrame, spec: BrowseSpec = BrowseSpec()) -> DataFrame:
    """Filter, sort and take the first ``spec.limit`` overview rows in display form."""
    order = overview_order(spec.sort_by, spec.ascending)
    top = overview.where(browse_filter(spec)).orderBy(*order).limit(spec.limit)
    shown = display_columns()
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(*[F.col("pos") if c == "pos" else shown[c].alias(c) for c in spec.columns]).orderBy("pos")


SHORT_COLUMNS = ("pos", "title", "director", "rating", "release_date")

DEFAULT = BrowseSpec()
FILTERED = BrowseSpec(
    years=(1990, 2010), rating=(3.0, 4.5), age_limits=("PG", "PG-13"), genres=("Drama",),
)
BY_TITLE = BrowseSpec(sort_by="title", ascending=True, columns=SHORT_COLUMNS)
NEWEST = BrowseSpec(sort_by="release_date", ascending=False, columns=SHORT_COLUMNS)
LOWEST_RATED = BrowseSpec(sort_by="rating", ascending=True, columns=SHORT_COLUMNS)


# ---- filter option lists ------------------------------------------------------------


def option_directors(overview: DataFrame) -> DataFrame:
    """Distinct non-null director names."""
    return overview.select("director_name").where(F.col("director_name").isNotNull()).distinct()


def _label_counts(overview: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    values = overview.select("movie_id", F.explode(F.array(*cols)).alias(name)).where(F.col(name).isNotNull())
    return values.groupBy(name).agg(F.countDistinct("movie_id").alias("movies"))


def option_genres(overview: DataFrame) -> DataFrame:
    """Distinct genre names with the number of movies having each."""
    return _label_counts(overview, ["genre1", "genre2", "genre3"], "genre")


def option_keywords(overview: DataFrame) -> DataFrame:
    """Distinct keywords with the number of movies having each."""
    return _label_counts(overview, ["keyword1", "keyword2", "keyword3"], "keyword")


def option_age_limits_years(overview: DataFrame) -> DataFrame:
    """Distinct age limits, each with the release-year range of the whole overview."""
    years = overview.agg(F.min("release_date").alias("lo"), F.max("release_date").alias("hi"))
    return overview.select("age_limit").distinct().select(
        "age_limit",
        F.year(years.select("lo").scalar()).alias("min_year"),
        F.year(years.select("hi").scalar()).alias("max_year"),
    )


def released_labels(star) -> DataFrame:
    """Per date dimension row: the released label and the season label."""
    return star.dim_date.select("id", derive.released_label().alias("released"), derive.season_label().alias("season"))


def text_list_split(staged_movies: DataFrame) -> DataFrame:
    """First three pieces of a printed genre list text split at every comma.

    The list text is "['A', 'B']"; brackets are removed and the text is split
    at each ',', keeping quotes and leading spaces, as a text-based splitter
    does. When no row has a third piece, missing third pieces are ''.
    """
    quoted = F.transform("genres", lambda g: F.concat(F.lit("'"), g, F.lit("'")))
    text = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    pieces = F.split(F.regexp_replace(text, r"[\[\]]", ""), ",", -1)
    p = staged_movies.select(F.col("tmdb_id").alias("id"), pieces.alias("p"))
    any_three = p.agg(F.max(F.size("p")) >= 3).scalar()
    return p.select(
        "id",
        F.get("p", 0).alias("genre1"),
        F.get("p", 1).alias("genre2"),
        F.when(any_three, F.get("p", 2)).otherwise(F.coalesce(F.get("p", 2), F.lit(""))).alias("genre3"),
    )


def first_company_country(staged_movies: DataFrame) -> DataFrame:
    """First production company and country of each movie ('' when the list is empty)."""
    return staged_movies.select(
        F.col("tmdb_id").alias("id"),
        derive.first_or_empty("companies").alias("prod_company"),
        derive.first_or_empty("countries").alias("prod_country"),
    )


# ---- queries over an input folder ------------------------------------------------


def movie_overview_query(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_overview(Star.from_folder(spark, folder))


def _browse(spark: SparkSession, folder: str, spec: BrowseSpec) -> DataFrame:
    return browse(movie_overview(Star.from_folder(spark, folder)), spec)


def browse_default_query(spark: SparkSession, folder: str) -> DataFrame:
    return _browse(spark, folder, DEFAULT)


def browse_filtered_query(spark: SparkSession, folder: str) -> DataFrame:
    return _browse(spark, folder, FILTERED)


def browse_by_title_query(spark: SparkSession, folder: str) -> DataFrame:
    return _browse(spark, folder, BY_TITLE)


def browse_newest_query(spark: SparkSession, folder: str) -> DataFrame:
    return _browse(spark, folder, NEWEST)


def browse_lowest_rated_query(spark: SparkSession, folder: str) -> DataFrame:
    return _browse(spark, folder, LOWEST_RATED)


def option_directors_query(spark: SparkSession, folder: str) -> DataFrame:
    return option_directors(movie_overview(Star.from_folder(spark, folder)))


def option_genres_query(spark: SparkSession, folder: str) -> DataFrame:
    return option_genres(movie_overview(Star.from_folder(spark, folder)))


def option_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    return option_keywords(movie_overview(Star.from_folder(spark, folder)))


def option_age_limits_years_query(spark: SparkSession, folder: str) -> DataFrame:
    return option_age_limits_years(movie_overview(Star.from_folder(spark, folder)))


def released_label_query(spark: SparkSession, folder: str) -> DataFrame:
    return released_labels(Star.from_folder(spark, folder))


def text_list_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return text_list_split(Star.from_folder(spark, folder).staged.movies)


def first_company_country_query(spark: SparkSession, folder: str) -> DataFrame:
    return first_company_country(Star.from_folder(spark, folder).staged.movies)
