"""Monthly documents replace only their month; monthly charts follow a window of twelve months."""

import calendar
import datetime as dt

from pyspark.sql import functions as F

from reelstar.plans import catalogue, monthly
from reelstar.sources import RawInputs
from tests.compare import normalized


def _at(year, month, day=15):
    return calendar.timegm((year, month, day, 12, 0, 0))


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


def test_monthly_documents_hold_the_lines_of_whole_ones(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/odd")
    tables = raw.lens_movies, raw.lens_ratings, raw.lens_links
    lines = lambda docs: normalized(docs.select("movie", "external_links", F.explode("ratings")).collect())
    assert lines(monthly.monthly_rating_docs(*tables)) == lines(catalogue.build_rating_docs(*tables)) != []


def test_an_exported_month_replaces_that_month_alone(spark, scratch):
    movies = spark.createDataFrame([(1, "Heat (1995)", "Crime|Drama"), (2, "Unrated", None)], "movieId bigint, title string, genres string")
    links = spark.createDataFrame([(1, 113277, 949), (2, 5, None)], "movieId bigint, imdbId bigint, tmdbId bigint")
    docs = lambda rows: monthly.monthly_rating_docs(movies, _ratings(spark, rows), links)
    export = lambda *args: monthly.export_monthly_docs(*args)
    # The last second of January and the first of February, in UTC.
    january, february = calendar.timegm((2020, 1, 31, 23, 59, 59)), calendar.timegm((2020, 2, 1, 0, 0, 0))
    export(docs([(7, 1, 4.0, january), (7, 1, 4.0, january), (8, 1, 2.5, february)]), scratch)
    stored = lambda: {r.month: r.ratings for r in monthly.read_monthly_docs(spark, scratch).collect()}
    first, second = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    before = stored()
    assert before == {first: [f"Rated 4.0 by user 7.0 at {january}.0"] * 2, second: [f"Rated 2.5 by user 8.0 at {february}.0"]}

    export(docs([(9, 1, 1.0, february)]), scratch)
    assert stored() == {first: before[first], second: [f"Rated 1.0 by user 9.0 at {february}.0"]}
    export(docs([(9, 1, 1.0, february), (9, 1, 5.0, january)]), scratch, "2020-01-01")
    assert stored() == {first: [f"Rated 5.0 by user 9.0 at {january}.0"], second: [f"Rated 1.0 by user 9.0 at {february}.0"]}
    export(docs([]), scratch, "2020-01-01")
    assert set(stored()) == {second}


def test_charts_count_each_rater_for_a_year(spark):
    movies = spark.createDataFrame([(1, "One")], "movieId bigint, title string")
    rows = [(7, 1, 4.0, _at(2019, 1)), (7, 1, 3.0, _at(2019, 6)), (8, 1, 3.0, _at(2019, 6)), (7, 2, 3.0, _at(2019, 6)), (9, 2, 1.0, _at(2021, 1))]
    chart = monthly.monthly_movie_charts(_ratings(spark, rows + rows), movies, places=1)
    found = {r.month: (r.movieId, r.title, r.raters, r.previous_rank) for r in chart.collect()}
    assert found[dt.date(2019, 1, 1)] == (1, "One", 1, None)
    assert found[dt.date(2019, 6, 1)] == (1, "One", 2, 1)
    assert found[dt.date(2020, 5, 1)] == (1, "One", 2, 1)
    assert dt.date(2020, 6, 1) not in found and len(found) == 18
    assert found[dt.date(2021, 1, 1)] == (2, None, 1, None)
    assert monthly.monthly_movie_charts(_ratings(spark, []), movies).count() == 0
