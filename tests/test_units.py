"""Operators on small hand-built rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.functions import derive, parse
from reelstar.operators.ids import chosen_first, with_file_ids, with_file_position, with_sequence_ids
from reelstar.plans import approx, browse, catalogue, credits, ingest, movies, staging, star
from reelstar.sources import (
    write_and_read,
)


def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.RATING_DOCS)


def test_rating_lines_parse_dirty_text(spark):
    # Made-up documents with deliberately malformed log lines for the test.
    d = docs(spark, [
        ("A (1999)", "Genres: A", [
            "Rated 4.0 by user 1.0 at 964982703.0",
            "  Rated 5.0 by user 12.0 at 964982704.0 ",
            "Viewed by user 3.0 at 964982705.0",
            "rated 2.0 by User 244.0 at 971466519.0",
            "Rated 3.5 by user  at 941323879.0",
            "Rated nan by user 351.0 at 1160317137.0",
            "Rated 4.0 by user 1.0 at 964982703.0",
        ], "IMDB ID: 114709, TMDB ID: 862.0"),
        ("B", "Genres: N/A", [], "IMDB ID: 1, TMDB ID: nan"),
        ("C", "Genres: N/A", None, "IMDB ID: 2, TMDB ID: 5.0"),
        ("D", "Genres: N/A", ["Rated 1.0 by user 2.0 at 3.0"], "IMDB ID: 3, TMDB ID: nan"),
    ])
    rows = ingest.parse_rating_lines(d).collect()
    got = sorted((r.tmdb_id, r.user_id, r.rating, r.rated_at) for r in rows
                 if r.tmdb_id is not None and r.user_id is not None and r.rating is not None)
    assert len(rows) == 6  # lower-case and 'Viewed' lines do not count
    assert got == [
        (862, 1, 4.0, dt.datetime(2000, 7, 30, 18, 45, 3)),
        (862, 1, 4.0, dt.datetime(2000, 7, 30, 18, 45, 3)),
        (862, 12, 5.0, dt.datetime(2000, 7, 30, 18, 45, 4)),
    ]
    rejects = sorted((r.reason, r.line) for r in ingest.rating_line_rejects(d).collect())
    assert rejects == [
        ("movie", "Rated 1.0 by user 2.0 at 3.0"),
        ("rating", "Rated nan by user 351.0 at 1160317137.0"),
        ("user", "Rated 3.5 by user  at 941323879.0"),
    ]
    links = {r.movie: (r.imdb_id, r.tmdb_id, r.n_lines) for r in ingest.parse_external_links(d).collect()}
    assert links == {"A (1999)": (114709, 862, 7), "B": (1, None, 0), "C": (2, 5, 0), "D": (3, None, 1)}


def test_line_kind_counts(spark):
    # Made-up documents for the test.
    d = docs(spark, [
        ("A", "x", ["Rated 4.0 by user 1.0 at 1.0", "Viewed by user 3", "Rated nan by user 1.0 at 2.0"], "IMDB ID: 1, TMDB ID: 2.0"),
        ("B", "x", [], "IMDB ID: 1, TMDB ID: 2.0"),
        ("C", "x", None, "IMDB ID: 1, TMDB ID: 2.0"),
    ])
    got = {r.kind: r["count"] for r in ingest.line_kind_counts(d).collect()}
    assert got == {"rating": 1, "ignored": 1, "rejected": 1, "empty_document": 2}


def test_dedupe_counts_whole_documents(spark):
    row = ("A", "x", ["l1", "l2"], "IMDB ID: 1, TMDB ID: 2.0")
    d = docs(spark, [row, row, ("A", "x", ["l2", "l1"], row[3]), ("A", "x", None, row[3]), ("A", "x", None, row[3])])
    got = sorted((tuple(r.ratings or ()), r.copies) for r in ingest.dedupe_rating_docs(d).collect())
    assert got == [((), 2), (("l1", "l2"), 2), (("l2", "l1"), 1)]


def movie_rows(spark, rows):
    base = {c: None for c in schemas.MOVIES.fieldNames()}
    full = []
    for r in rows:
        x = dict(base, genres="[]", keywords="[]", production_companies="[]",
                 production_countries="[]", spoken_languages="[]")
        x.update(r)
        full.append(tuple(x[c] for c in schemas.MOVIES.fieldNames()))
    return spark.createDataFrame(full, schemas.MOVIES)


def g(*names):
    return "[" + ", ".join('{"id": 1, "name": "%s"}' % n for n in names) + "]"


def test_movies_clean_rules(spark):
    # Made-up movie records, some with deliberately cut-off JSON, for the test.
    m = movie_rows(spark, [
        dict(id=1, genres=g("Comedy", "Horror"), budget="1000000", release_date="2011-02-30"),
        dict(id=2, genres=g("Drama", "War"), budget="1000001", release_date="1999-12-10"),
        dict(id=3, genres=g("Romance"), budget=None, release_date="12/24/1999"),
        dict(id=4, genres="[]", budget="abc", release_date="TBA"),
        dict(id=5, genres=g("Animation"), budget=" 2500000 ", release_date="1999"),
        dict(id=6, genres=g("horror"), budget="1.5e7", release_date="2001-01-01"),
        dict(id=7, genres='[{"id": 1, "name": "Dra', budget="nan"),
        dict(id=7, genres='[{"id": 1, "name": "Dra', budget="nan"),
        dict(id=8, genres='{"id": 1, "name": "Drama"}'),
        dict(id=9, genres="[1, 2]"),
        dict(id=10, genres=g("Drama"), keywords=g("a, b", "a, b", "c")),
    ])
    out = {r.tmdb_id: r for r in movies.clean_movies(m).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 10]
    assert [out[i].age_restriction for i in (1, 2, 3, 4, 5, 6)] == ["R", "PG-13", "PG", "G", "G", "G"]
    assert [out[i].high_budget for i in (1, 2, 3, 4, 5, 6)] == [False, True, False, False, True, True]
    assert out[1].release_date is None and out[2].release_date == dt.date(1999, 12, 10)
    assert out[3].release_date is None and out[5].release_date is None
    assert out[10].keywords == ["a, b", "a, b", "c"]
    rejects = sorted((r.tmdb_id, r.column) for r in movies.movie_json_rejects(m).collect())
    assert rejects == [(7, "genres"), (8, "genres"), (9, "genres")]
    classes = {r.budget_class: (r.movies, r.high_budget) for r in movies.budget_flag_audit(m).collect()}
    assert classes["unparseable"][0] == 2 and classes["missing"][0] == 4 and classes["high"] == (3, True)


def test_date_flags_boundaries(spark):
    days = [(12, 10), (12, 26), (1, 1), (2, 14), (2, 15), (3, 1), (5, 31), (6, 1), (8, 31), (9, 1), (10, 31), (11, 30)]
    df = spark.createDataFrame([(dt.date(2001, m, d),) for m, d in days] + [(None,)], "d date")
    flags = derive.date_flags("d")
    rows = df.select("d", *[flags[n].alias(n) for n in derive.FLAG_NAMES]).collect()
    names = {r.d: sorted(n[3:] for n in derive.FLAG_NAMES if r[n]) for r in rows}
    assert names[dt.date(2001, 12, 10)] == ["christmas", "new_year"]
    assert names[dt.date(2001, 12, 26)] == ["new_year"]
    assert names[dt.date(2001, 1, 1)] == []
    assert names[dt.date(2001, 2, 14)] == ["valentines"] and names[dt.date(2001, 2, 15)] == []
    assert names[dt.date(2001, 3, 1)] == ["spring"] and names[dt.date(2001, 5, 31)] == ["spring"]
    assert names[dt.date(2001, 6, 1)] == ["summer"] and names[dt.date(2001, 8, 31)] == ["summer"]
    assert names[dt.date(2001, 9, 1)] == [] and names[dt.date(2001, 10, 31)] == ["halloween"]
    assert names[dt.date(2001, 11, 30)] == ["thanksgiving"]
    null_row = [r for r in rows if r.d is None][0]
    assert all(null_row[n] is None for n in derive.FLAG_NAMES)
    labels = df.select(derive.season_label(flags).alias("s"), derive.released_label(flags).alias("r")).collect()
    assert labels[0].s == "Christmas" and labels[0].r == "christmas, new_year"
    assert labels[-1].s == "Other" and labels[-1].r is None


def test_display_helpers(spark):
    df = spark.createDataFrame([(0.25, "a", None, None), (0.35, None, None, None), (4.0, None, "b", "c"), (None, None, None, None)],
                               "x double, g1 string, g2 string, g3 string")
    rows = df.select(derive.one_decimal_text("x").alias("t"), derive.join_present(["g1", "g2", "g3"]).alias("j")).collect()
    assert [r.t for r in rows] == ["0.2", "0.3", "4.0", None]
    assert [r.j for r in rows] == ["a", None, "b, c", None]


def credit_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.CREDITS)


def person(name, gender, **extra):
    import json
    return json.dumps(dict(name=name, gender=gender, **extra))


def test_cast_and_directors(spark):
    # Made-up people and credits, including a cut-off JSON cell, for the test.
    cast = "[" + ",".join([
        person("Ann", 1, character="X", order=0), person("Ann", 1, character="Y", order=1),
        person("Bo", 0, character="", order=2), person("Cy", 2, character="Z (voice)", order=3),
    ]) + "]"
    crew = "[" + ",".join([
        person("Dee", 1, job="Director", department="Directing"),
        person("Eve", 2, job="Assistant Director", department="Directing"),
        person("Ann", 2, job="Director", department="Directing"),
    ]) + "]"
    c = credit_rows(spark, [(1, "t", cast, crew), (1, "t", cast, crew), (2, "t", "[]", None), (3, "t", '[{"name": "x"', "[]")])
    got = sorted((r.tmdb_id, r.name, r.character, r.gender, r.order_no) for r in credits.cast_members(c).collect())
    assert got == [(1, "Ann", "X", "F", 0), (1, "Ann", "Y", "F", 1), (1, "Bo", "", "M", 2), (1, "Cy", "Z (voice)", "M", 3)]
    d = sorted((r.tmdb_id, r.name, r.gender) for r in credits.directors(c).collect())
    assert d == [(1, "Ann", "M"), (1, "Dee", "F")]


def test_sequence_ids_are_dense_and_ordered(spark):
    rows = [(f"n{i % 37:03d}", "M" if i % 2 else "F") for i in range(500)]
    df = spark.createDataFrame(rows, "name string, gender string").distinct()
    out = with_sequence_ids(df, "id", order_by=["name", "gender"], partitions=5).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(out) + 1))
    by_id = [(r.name, r.gender) for r in sorted(out, key=lambda r: r.id)]
    assert by_id == sorted(by_id)
    plain = with_sequence_ids(spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v"), "id").collect()
    assert sorted(r.id for r in plain) == list(range(1, 1001))


@pytest.mark.parametrize("in_order", [True, False])
def test_file_ids_are_dense(spark, scratch, in_order):
    rows = spark.range(0, 1000, 1, 7).select(F.col("id").alias("v"))
    chosen = F.col("v") % 3 != 0
    stored = write_and_read(chosen_first(rows, chosen) if in_order else rows, f"{scratch}/rows")
    out = with_file_ids(with_file_position(stored).where(chosen)).collect()
    assert sorted(r.id for r in out) == list(range(1, len(out) + 1))
    assert sorted(r.v for r in out) == [v for v in range(1000) if v % 3]
    assert with_file_ids(with_file_position(stored).where("v < 0")).count() == 0


def test_person_dimension_and_bridge(spark):
    people = spark.createDataFrame(
        [(1, "A", "F", "x"), (1, "A", "F", "y"), (2, "A", "M", "z"), (2, "B", "M", "w")],
        "tmdb_id bigint, name string, gender string, character string",
    )
    dim = star.person_dimension(people)
    assert [(r.id, r.name, r.gender) for r in dim.orderBy("id").collect()] == [(1, "A", "F"), (2, "A", "M"), (3, "B", "M")]
    bridge = star.bridge_cast(people, dim).collect()
    assert sorted((r.movie_id, r.actor_id, r.character_name) for r in bridge) == [(1, 1, "x"), (1, 1, "y"), (2, 2, "z"), (2, 3, "w")]
    assert sorted(r.id for r in bridge) == [1, 2, 3, 4]


def test_browse_sorts_nulls_last_and_filters(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("movie_id", "bigint"), ("title", "string"), ("overview", "string"), ("release_date", "date"),
        ("age_limit", "string"), ("genre1", "string"), ("genre2", "string"), ("genre3", "string"),
        ("keyword1", "string"), ("keyword2", "string"), ("keyword3", "string"), ("director_name", "string"),
        ("avg_rating", "double"), ("is_christmas", "boolean"), ("is_new_year", "boolean"), ("is_summer", "boolean"),
        ("is_spring", "boolean"), ("is_thanksgiving", "boolean"), ("is_halloween", "boolean"), ("is_valentines", "boolean"),
    ])
    f = [False] * 7
    ov = spark.createDataFrame([
        (1, "b", None, dt.date(2000, 1, 1), "PG", "Drama", None, None, None, None, None, "X", 4.0, *f),
        (2, None, None, None, "G", None, None, None, None, None, None, None, None, *f),
        (3, "a", None, dt.date(1995, 1, 1), "PG-13", "War", "Drama", None, None, None, None, "Y", 3.25, *f),
        (3, "a", None, dt.date(1995, 1, 1), "PG-13", "War", "Drama", None, None, None, None, "Z", 3.25, *f),
    ], cols)
    by_title = [r.title for r in browse.browse(ov, browse.BY_TITLE).collect()]
    assert by_title == ["a", "a", "b", None]
    lowest = [(r.title, r.director, r.rating) for r in browse.browse(ov, browse.LOWEST_RATED).collect()]
    assert lowest == [("a", "Y", "3.2"), ("a", "Z", "3.2"), ("b", "X", "4.0"), (None, None, None)]
    spec = browse.BrowseSpec(years=(1990, 2010), rating=(3.0, 4.5), genres=("Drama",), directors=("Z", "X"))
    assert [r.director for r in browse.browse(ov, spec).collect()] == ["X", "Z"]
    assert browse.browse(ov, browse.BrowseSpec(keywords=())).count() == 4


def test_latest_and_merge_are_idempotent(spark, scratch):
    r = spark.createDataFrame([
        (1, 10, 3.0, 100), (1, 10, 4.0, 300), (1, 10, 2.0, 300), (1, 10, 4.0, 300),
        (2, 10, 5.0, 1420070400), (2, 10, 1.0, 5), (3, 11, 2.5, 1500000000),
    ], schemas.LENS_RATINGS)
    latest = {(x.userId, x.movieId): (x.rating, x.timestamp, x.times_rated) for x in catalogue.latest_ratings(r).collect()}
    assert latest == {(1, 10): (4.0, 300, 4), (2, 10): (5.0, 1420070400, 2), (3, 11): (2.5, 1500000000, 1)}
    merged = catalogue.merge_rating_batch(spark, r, scratch)
    assert sorted(tuple(x) for x in merged.collect()) == sorted((k[0], k[1], v[0], v[1]) for k, v in latest.items())


def test_most_rated_movies_have_exact_counts_while_all_are_tracked(spark):
    rows = [(1,)] * 300 + [(2,)] * 200 + [(i,) for i in range(3, 600)] + [(7,)] * 50 + [(None,)] * 400
    top = approx.approx_top_rated_movies(spark.createDataFrame(rows, "movieId bigint").repartition(4), 3)
    assert [tuple(r) for r in top.collect()] == [(1, 300), (2, 200), (7, 51)]


def test_approx_distinct_and_quantiles_within_bounds(spark):
    rows = [(u, m, float((u * 7 + m) % 10 + 1) / 2, 0) for m in range(3) for u in range(m * 500 + 5)]
    r = spark.createDataFrame(rows, schemas.LENS_RATINGS)
    est = {x.movieId: x.raters_estimate for x in approx.approx_distinct_raters(r).collect()}
    for m in range(3):
        n = m * 500 + 5
        assert abs(est[m] - n) <= max(0.05 * n, 2) and est[m] <= n
    lm = spark.createDataFrame([(0, "a", "X|Y"), (1, "b", "Y"), (2, "c", None)], schemas.LENS_MOVIES)
    q = {x.genre: x for x in approx.approx_rating_quantiles(r, lm).collect()}
    import statistics
    vals = sorted(v[2] for v in rows if v[1] in (0, 1))
    assert q["Y"].n == len(vals)
    assert q["Y"].p50 in vals and abs(q["Y"].p50 - statistics.median_low(vals)) <= 0.5


def test_rating_docs_build_and_parse_round_trip(spark):
    lm = spark.createDataFrame([(1, "Title (1999) ", "A|B"), (2, "Other", None), (3, "NoLink", "C")], schemas.LENS_MOVIES)
    ll = spark.createDataFrame([(1, 114709, 862), (2, 5, None)], schemas.LENS_LINKS)
    lr = spark.createDataFrame([(12, 1, 4.0, 964982703), (12, 1, 4.0, 964982703), (3, 1, 0.5, 1), (4, 3, 1.0, 2), (5, 9, 1.0, 2)], schemas.LENS_RATINGS)
    built = {r.movie: r for r in catalogue.build_rating_docs(lm, lr, ll).collect()}
    assert set(built) == {"Title (1999) ", "Other"}
    assert built["Title (1999) "].details == "Genres: A, B" and built["Other"].details == "Genres: N/A"
    assert built["Title (1999) "].ratings == ["Rated 0.5 by user 3.0 at 1.0", "Rated 4.0 by user 12.0 at 964982703.0",
                                              "Rated 4.0 by user 12.0 at 964982703.0"]
    assert built["Title (1999) "].external_links == "IMDB ID: 114709, TMDB ID: 862.0"
    assert built["Other"].ratings == [] and built["Other"].external_links == "IMDB ID: 5, TMDB ID: nan"
    parsed = ingest.parse_rating_lines(catalogue.build_rating_docs(lm, lr, ll)).collect()
    assert sorted((p.tmdb_id, p.user_id, p.rating) for p in parsed) == [(862, 3, 0.5), (862, 12, 4.0), (862, 12, 4.0)]


def test_common_ids_compare_as_numbers(spark):
    m = movie_rows(spark, [dict(id=862), dict(id=5), dict(id=7)])
    d = docs(spark, [("A", "x", ["Rated 4.0 by user 1.0 at 1.0"], "IMDB ID: 1, TMDB ID: 862.0"),
                     ("B", "x", ["Viewed by user 1.0"], "IMDB ID: 1, TMDB ID: 5.0"),
                     ("C", "x", ["Rated 4.0 by user 1.0 at 1.0"], "IMDB ID: 1, TMDB ID: nan")])
    assert [r.tmdb_id for r in staging.common_movie_ids(m, d).collect()] == [862]


def test_plans_stay_in_the_jvm(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.001")
    s = star.Star.from_folder(spark, folder)
    plan = browse.movie_overview(s)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    parsed = ingest.parse_rating_lines_query(spark, folder)
    text = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text  # parsing is a narrow scan-explode-project


def test_questions_agree_on_written_and_lazy_star(spark, data_root, scratch):
    import os

    from reelstar.plans import questions
    from tests.compare import normalized

    folder = os.path.join(data_root, "odd")
    star.build_star_schema(spark, folder, scratch)
    written = star.WrittenStar(spark, scratch)
    lazy = star.Star.from_folder(spark, folder)
    for name, build in questions.QUESTIONS.items():
        assert normalized(build(written).collect()) == normalized(build(lazy).collect()), name
    assert normalized(browse.movie_overview(written).collect()) == normalized(browse.movie_overview(lazy).collect())
    audit = {(r.table_name, r.check, r.column): r.violations for r in star.star_key_audit(written).collect()}
    assert all(v == 0 for k, v in audit.items() if k != ("star_fact", "fk_missing", "user_id"))


def test_command_line_load_answer_browse(spark, data_root, scratch, capsys):
    import os

    from reelstar.__main__ import main

    folder = os.path.join(data_root, "sf0.001")
    assert main(["load", "--inputs", folder, "--out", scratch]) == 0
    assert main(["answer", "--warehouse", scratch, "--question", "q4_best_season"]) == 0
    assert main(["browse", "--warehouse", scratch, "--sort", "title", "--ascending", "--limit", "5"]) == 0
    assert main(["options", "--warehouse", scratch]) == 0
    assert main(["audit", "--warehouse", scratch]) == 0
    out = capsys.readouterr().out
    assert "star_fact" in out and "season" in out and "pos" in out and "Drama" in out and "fk_missing" in out
    stored = browse.read_overview(spark, scratch)
    rows = stored.count()
    assert rows == browse.movie_overview(star.WrittenStar(spark, scratch)).count() > 0
    assert main(["truncate", "--warehouse", scratch]) == 0
    assert browse.read_overview(spark, scratch).count() == 0


def test_stored_answers_follow_table_changes(spark, data_root, scratch):
    import json
    import os

    from reelstar.plans import answers, questions

    folder = os.path.join(data_root, "sf0.001")
    wh, store = scratch + "/wh", scratch + "/answers"
    star.write_star(star.Star.from_folder(spark, folder), wh)
    first = {r.question: r.answer for r in answers.stored_question_answers(spark, wh, store).collect()}
    again = {r.question: r.answer for r in answers.stored_question_answers(spark, wh, store).collect()}
    assert first == again and set(first) == set(questions.QUESTIONS)
    q4 = json.loads(first["q4_best_season"])
    fresh = questions.best_season(star.WrittenStar(spark, wh)).first()
    assert q4 == [{"season": fresh.season, "avg_rating": fresh.avg_rating}]
    # Change the fact: keep only ratings below 3, then the answers must be recomputed.
    kept = spark.read.parquet(wh + "/star_fact").where(F.col("rating_value") < 3)
    kept.write.mode("overwrite").parquet(wh + "/star_fact_low")
    spark.read.parquet(wh + "/star_fact_low").write.mode("overwrite").parquet(wh + "/star_fact")
    changed = {r.question: r.answer for r in answers.stored_question_answers(spark, wh, store).collect()}
    q1 = json.loads(changed["q1_high_budget_rates_higher"])[0]
    fresh_q1 = questions.high_budget_comparison(star.WrittenStar(spark, wh).fact_rows).first()
    assert q1["high_mean"] == fresh_q1.high_mean and q1["other_mean"] == fresh_q1.other_mean
    assert q1["high_mean"] is None or q1["high_mean"] < 3


def test_row_number_person_keys(spark, data_root):
    import os

    folder = os.path.join(data_root, "odd")
    s = star.Star.from_folder(spark, folder)
    compat = star.star_fact_compat(s).select("movie_id", "crew_id", "cast_id").distinct().collect()
    crew_ids = {r.id for r in s.bridge_crew.select("id").collect()}
    cast_ids = {r.id for r in s.bridge_cast.select("id").collect()}
    for r in compat:
        assert r.crew_id == (r.movie_id if r.movie_id in crew_ids else None)
        assert r.cast_id == (r.movie_id if r.movie_id in cast_ids else None)


def test_out_of_range_numbers_in_rating_lines_give_null(spark):
    # Made-up lines with numbers no id or time can have.
    lines = ["Rated 4.0 by user 1e30 at 964982703.0", "Rated 4.0 by user 12.0 at 99999999999999999.0", "Rated 4.0 by user 99999999999999999999999 at 5.0"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(*(c.alias(n) for n, c in parse.rating_line_fields("line").items())).collect()
    assert rows[1].user_id == 12 and rows[1].rated_at is None and rows[2].user_id is None


def test_json_lists_hold_objects_alone(spark):
    # Deliberately malformed lists for the test, after two sound ones.
    sound = ['[{"name":"a"}]', " [ ] "]
    bad = ['[{"name":"a"}] xyz', '[{"name":"a"}, null]', "[null]", '{"name":"a"}', '[{"name":"a"}],[]', '[{"name":"a"}]] [[1]', '[{"name":"a"}', "", None]
    df = spark.createDataFrame([(x,) for x in sound + bad], "cell string").coalesce(1)
    got = [r[0] for r in df.select(parse.parse_json_list("cell", "array<struct<name:string>>")).collect()]
    assert [[e.name for e in x] for x in got[:2]] == [["a"], []]
    assert got[2:] == [None] * len(bad)


def test_key_audit_counts_planted_faults(spark, scratch):
    # Made-up tables: user 1 twice, a user without id, and a fact row of a user and a movie that are missing.
    def rows(name, *given):
        fields = schemas.STAR[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in given], schemas.STAR[name])

    given = {"dim_user": [{"id": 1}, {"id": 1}, {"id": None}], "star_fact": [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 9, "movie_id": 5}]}
    for name in star.STAR_TABLES:
        rows(name, *given.get(name, [])).write.parquet(f"{scratch}/{name}")
    audit = star.star_key_audit(star.WrittenStar(spark, scratch)).where("violations > 0").collect()
    assert {(r.table_name, r.check, r.column): r.violations for r in audit} == {
        ("dim_user", "pk_null", "id"): 1, ("dim_user", "pk_duplicate", "id"): 1,
        ("star_fact", "fk_missing", "user_id"): 1, ("star_fact", "fk_missing", "movie_id"): 1,
    }


def test_options_lists_every_value(spark, scratch, capsys):
    from reelstar.__main__ import main
    from reelstar.plans import browse

    labels = [f"'{n}' {n}" for n in ("genre1", "genre2", "genre3", "keyword2", "keyword3")]
    overview = spark.range(1500).selectExpr("id movie_id", "concat('director ', id) director_name", "concat('keyword ', id) keyword1", *labels, "'G' age_limit", "date'2000-01-01' release_date")
    overview.write.parquet(f"{scratch}/{browse.OVERVIEW_TABLE}")
    assert main(["options", "--warehouse", scratch]) == 0
    lines = set(capsys.readouterr().out.splitlines())
    assert {f"director {k}" for k in range(1500)} | {f"keyword {k}\t1" for k in range(1500)} <= lines
