"""Parsing of the semi-structured text the sources hold.

All functions return Spark ``Column`` expressions, so parsing runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating log line reads 'Rated <rating> by user <user> at <epoch seconds>'.
RATING_LINE_PATTERN = r"Rated (\S*) by user (\S*) at (\S*)"
# The link text reads 'IMDB ID: <imdb>, TMDB ID: <tmdb>'.
IMDB_PATTERN = r"IMDB ID: ([^,\s]*)"
TMDB_PATTERN = r"TMDB ID: ([^,\s]*)"

COUNTING_WORD = "Rated"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Epoch seconds of the years 1 to 9999, the timestamps Spark can hold.
TIMESTAMP_SECONDS = (-62135596800, 253402300799)


def finite_double(c) -> Column:
    """Text to DOUBLE; NULL when it is not a number or not finite ('nan', 'inf')."""
    x = _col(c).try_cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def lenient_bigint(c) -> Column:
    """Number text to BIGINT through DOUBLE, so '862.0' gives 862; NULL when not a number or out of range."""
    return finite_double(c).try_cast("bigint")


def counts_as_rating(line) -> Column:
    """A log line counts as a rating when it holds the word 'Rated' (case matters)."""
    return _col(line).contains(COUNTING_WORD)


def rating_line_fields(line) -> dict[str, Column]:
    """Fields of a trimmed rating line: rating DOUBLE, user_id BIGINT, rated_at TIMESTAMP."""
    t = F.trim(_col(line))
    rating = F.regexp_extract(t, RATING_LINE_PATTERN, 1)
    user = F.regexp_extract(t, RATING_LINE_PATTERN, 2)
    at = finite_double(F.regexp_extract(t, RATING_LINE_PATTERN, 3))
    return {
        "rating": finite_double(rating),
        "user_id": lenient_bigint(user),
        "rated_at": F.timestamp_seconds(F.when(at.between(*TIMESTAMP_SECONDS), at).try_cast("bigint")),
    }


def tmdb_id_from_links(links) -> Column:
    """The TMDB id of an 'IMDB ID: a, TMDB ID: b' text; NULL for 'nan'."""
    return lenient_bigint(F.regexp_extract(_col(links), TMDB_PATTERN, 1))


def imdb_id_from_links(links) -> Column:
    """The IMDB id of an 'IMDB ID: a, TMDB ID: b' text."""
    return lenient_bigint(F.regexp_extract(_col(links), IMDB_PATTERN, 1))


def strict_date(c) -> Column:
    """'YYYY-MM-DD' text that names a real calendar day to DATE; anything else NULL."""
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )


def parse_json_list(c, element_schema: str) -> Column:
    """Parse a JSON list-of-objects cell; NULL unless the text is a valid JSON array of objects.

    ``from_json`` alone turns a single object into a one-element list, lets null
    elements through and stops reading at the closing bracket. So the text must
    be an array by itself, and also count as one element between two others,
    which fails when anything follows the bracket.
    """
    s = _col(c)
    parsed = F.from_json(s, element_schema)
    is_array = F.json_array_length(s).isNotNull()
    is_alone = F.json_array_length(F.concat(F.lit("[0,"), s, F.lit(",0]"))) == 3
    return F.when(is_array & is_alone & ~F.exists(parsed, lambda element: element.isNull()), parsed)


def names_of(parsed_list) -> Column:
    """The 'name' values of a parsed list of objects, in list order."""
    return F.transform(_col(parsed_list), lambda e: e["name"])
