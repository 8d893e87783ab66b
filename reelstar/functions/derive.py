"""Derived attributes: budget flag, age restriction, holiday and season flags, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstar.functions.parse import finite_double

BUDGET_THRESHOLD = 1_000_000

# Age restriction rules, checked in this order; the first rule whose genres
# overlap the movie's genres wins, and a movie matching none is rated 'G'.
AGE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("R", ("Horror",)),
    ("PG-13", ("Action", "Thriller", "Crime", "Science Fiction", "War", "Western")),
    ("PG", ("Romance", "Drama", "Comedy")),
)
DEFAULT_AGE_LIMIT = "G"

# Holiday and season windows as (flag, (start month, start day), (end month, end day)),
# inclusive, within the release year. New year covers all of December only.
DATE_WINDOWS: tuple[tuple[str, tuple[int, int], tuple[int, int]], ...] = (
    ("is_christmas", (12, 1), (12, 25)),
    ("is_new_year", (12, 1), (12, 31)),
    ("is_thanksgiving", (11, 1), (11, 30)),
    ("is_halloween", (10, 1), (10, 31)),
    ("is_valentines", (2, 1), (2, 14)),
    ("is_summer", (6, 1), (8, 31)),
    ("is_spring", (3, 1), (5, 31)),
)
FLAG_NAMES = tuple(w[0] for w in DATE_WINDOWS)

# Season label of a release date: the first true flag in this order, else 'Other'.
SEASON_ORDER = (
    ("is_christmas", "Christmas"),
    ("is_new_year", "New Year"),
    ("is_summer", "Summer"),
    ("is_spring", "Spring"),
    ("is_thanksgiving", "Thanksgiving"),
    ("is_halloween", "Halloween"),
    ("is_valentines", "Valentines"),
)
OTHER_SEASON = "Other"

# Order of flag names in the 'released' display label.
RELEASED_ORDER = (
    "is_christmas", "is_new_year", "is_summer", "is_thanksgiving",
    "is_halloween", "is_valentines", "is_spring",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def high_budget(budget, threshold: float = BUDGET_THRESHOLD) -> Column:
    """TRUE when the trimmed budget text is a finite number above the threshold, else FALSE."""
    amount = finite_double(F.trim(_col(budget)))
    return F.coalesce(amount > F.lit(float(threshold)), F.lit(False))


def budget_class(budget, threshold: float = BUDGET_THRESHOLD) -> Column:
    """'missing', 'unparseable', 'zero', 'low' or 'high' for a budget text."""
    text = F.trim(_col(budget))
    amount = finite_double(text)
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(amount.isNull(), "unparseable")
        .when(amount == 0, "zero")
        .when(amount > F.lit(float(threshold)), "high")
        .when(amount > 0, "low")
        .otherwise("unparseable")
    )


def age_restriction(genres, rules=AGE_RULES, default: str = DEFAULT_AGE_LIMIT) -> Column:
    """Age restriction from a genre list: the first rule whose genres overlap wins."""
    g = _col(genres)
    expr = None
    for label, names in rules:
        hit = F.coalesce(F.arrays_overlap(g, F.array(*[F.lit(n) for n in names])), F.lit(False))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(default)


def date_flags(date) -> dict[str, Column]:
    """Holiday and season flags of a DATE; all NULL when the date is NULL."""
    d = _col(date)
    md = F.month(d) * 100 + F.dayofmonth(d)
    return {
        name: md.between(sm * 100 + sd, em * 100 + ed)
        for name, (sm, sd), (em, ed) in DATE_WINDOWS
    }


def season_label(flags: dict[str, Column] | None = None) -> Column:
    """First true flag in season order as a label; 'Other' when none is true or flags are NULL."""
    flags = flags or {n: F.col(n) for n in FLAG_NAMES}
    expr = None
    for name, label in SEASON_ORDER:
        hit = F.coalesce(flags[name], F.lit(False))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(OTHER_SEASON)


def released_label(flags: dict[str, Column] | None = None) -> Column:
    """Names of the true flags without 'is_', joined by ', '; NULL when none is true."""
    flags = flags or {n: F.col(n) for n in FLAG_NAMES}
    parts = [F.when(flags[n], F.lit(n[len("is_"):])) for n in RELEASED_ORDER]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", joined)


def gender_letter(code) -> Column:
    """Gender code to a letter: 1 is 'F', every other code (0, 2, NULL) is 'M'."""
    return F.when(_col(code) == 1, "F").otherwise("M")


def one_decimal_text(x) -> Column:
    """A number as text with one decimal, rounding the binary value half to even."""
    return F.format_number(_col(x).cast("double"), 1)


def join_present(cols: Sequence) -> Column:
    """Non-null values joined by ', '; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    return F.when(F.coalesce(*cs).isNotNull(), F.concat_ws(", ", *cs))


def genre_details(genres) -> Column:
    """Document form of a '|'-separated genre text: 'Genres: A, B', or 'Genres: N/A' when NULL."""
    return F.concat(F.lit("Genres: "), F.coalesce(F.replace(_col(genres), F.lit("|"), F.lit(", ")), F.lit("N/A")))


def first_or_empty(arr) -> Column:
    """First element of a list, '' when the list is empty or NULL."""
    return F.coalesce(F.get(_col(arr), 0), F.lit(""))


def contains_all(values: Column, wanted: Sequence[str]) -> Column:
    """TRUE when every wanted value is among ``values`` (an empty choice is always TRUE)."""
    if not wanted:
        return F.lit(True)
    want = F.array(*[F.lit(w) for w in wanted])
    return F.size(F.array_except(want, F.coalesce(values, F.array().cast("array<string>")))) == 0
