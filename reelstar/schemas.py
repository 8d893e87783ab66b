"""Declared schemas of raw inputs, staged tables and the star schema.

Every read goes through one of these, so no job depends on schema inference.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw inputs -----------------------------------------------------------

RATING_DOCS = _struct(
    ("movie", S), ("details", S), ("ratings", T.ArrayType(S, True)), ("external_links", S)
)

MOVIES = _struct(
    ("id", L), ("budget", S), ("genres", S), ("homepage", S), ("keywords", S),
    ("original_language", S), ("original_title", S), ("overview", S), ("popularity", D),
    ("production_companies", S), ("production_countries", S), ("release_date", S),
    ("revenue", L), ("runtime", D), ("spoken_languages", S), ("status", S), ("tagline", S),
    ("title", S), ("vote_average", D), ("vote_count", L),
)

CREDITS = _struct(("movie_id", L), ("title", S), ("cast", S), ("crew", S))

USERS = _struct(("user_id", L), ("nationality", S), ("gender", S), ("age", I))

LENS_MOVIES = _struct(("movieId", L), ("title", S), ("genres", S))
LENS_LINKS = _struct(("movieId", L), ("imdbId", L), ("tmdbId", L))
LENS_RATINGS = _struct(("userId", L), ("movieId", L), ("rating", D), ("timestamp", L))

RAW = {
    "rating_docs": RATING_DOCS,
    "movies": MOVIES,
    "credits": CREDITS,
    "users": USERS,
    "lens_movies": LENS_MOVIES,
    "lens_links": LENS_LINKS,
    "lens_ratings": LENS_RATINGS,
}

# ---- JSON cell element types ----------------------------------------------

NAMED_LIST = "array<struct<name:string>>"
CAST_LIST = (
    "array<struct<cast_id:bigint,character:string,credit_id:string,gender:int,"
    "id:bigint,name:string,order:int>>"
)
CREW_LIST = (
    "array<struct<credit_id:string,department:string,gender:int,id:bigint,"
    "job:string,name:string>>"
)

# ---- staged tables ----------------------------------------------------------

STAGED_RATINGS = _struct(("user_id", L), ("rating", D), ("tmdb_id", L), ("rated_at", T.TimestampType()))

STAGED_MOVIES = _struct(
    ("tmdb_id", L), ("title", S), ("original_language", S), ("overview", S),
    ("genres", T.ArrayType(S, True)), ("keywords", T.ArrayType(S, True)),
    ("companies", T.ArrayType(S, True)), ("countries", T.ArrayType(S, True)),
    ("release_date", T.DateType()), ("runtime", D), ("high_budget", B), ("age_restriction", S),
)

STAGED_PEOPLE = _struct(
    ("tmdb_id", L), ("role", S), ("name", S), ("gender", S), ("character", S), ("job", S),
    ("department", S),
)

HOLIDAYS = _struct(
    ("tmdb_id", L), ("release_date", T.DateType()), ("is_christmas", B), ("is_new_year", B),
    ("is_thanksgiving", B), ("is_halloween", B), ("is_valentines", B), ("is_summer", B),
    ("is_spring", B),
)

PARSED_LINES = _struct(("tmdb_id", L), ("line", S), ("user_id", L), ("rating", D), ("rated_at", T.TimestampType()))

STAGED = {
    "parsed_lines": PARSED_LINES,
    "common_ids": _struct(("tmdb_id", L)),
    "ratings": STAGED_RATINGS,
    "movies": STAGED_MOVIES,
    "cast": STAGED_PEOPLE,
    "crew": STAGED_PEOPLE,
    "holidays": HOLIDAYS,
}

# ---- star schema -------------------------------------------------------------

STAR = {
    "dim_user": _struct(("id", L), ("gender", S), ("age", I), ("nationality", S)),
    "dim_date": _struct(
        ("id", L), ("release_date", T.DateType()), ("is_christmas", B), ("is_new_year", B),
        ("is_summer", B), ("is_spring", B), ("is_thanksgiving", B), ("is_halloween", B),
        ("is_valentines", B),
    ),
    "dim_genre": _struct(("id", L), ("genre1", S), ("genre2", S), ("genre3", S), ("age_limit", S)),
    "dim_keyword": _struct(("id", L), ("keyword1", S), ("keyword2", S), ("keyword3", S)),
    "dim_movie": _struct(("id", L), ("title", S), ("original_lang", S), ("overview", S)),
    "dim_cast": _struct(("id", L), ("gender", S), ("name", S)),
    "dim_crew": _struct(("id", L), ("gender", S), ("name", S)),
    "bridge_cast": _struct(("id", L), ("movie_id", L), ("actor_id", L), ("character_name", S)),
    "bridge_crew": _struct(
        ("id", L), ("movie_id", L), ("crewmate_id", L), ("job", S), ("department", S)
    ),
    "star_fact": _struct(
        ("id", L), ("user_id", L), ("movie_id", L), ("genre_id", L), ("keyword_id", L),
        ("release_date_id", L), ("rating_value", D), ("run_time", I), ("high_budget", B),
        ("prod_company", S), ("prod_country", S),
    ),
}

STAR_TABLES = list(STAR)

FACT_REJECTS = _struct(("tmdb_id", L), ("user_id", L), ("rating", D), ("reason", S))
#: As stored: with the time, so that a rating can enter the fact once its movie arrives.
STORED_REJECTS = _struct(*[(f.name, f.dataType) for f in FACT_REJECTS.fields], ("rated_at", T.TimestampType()))
