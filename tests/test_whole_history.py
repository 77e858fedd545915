"""Jobs over the whole history: renames, reposts, lost words, volume levels, markup, and
the report as known on a date."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from functools import cache

import pytest

from revtrail import schemas
from revtrail.operators import review_texts, schools
from revtrail.operators.volume_levels import cheapest_cuts
from revtrail.plans import drop_folder, history_sql, report_sql, reports
from tests.conftest import assert_same, duck, rows_of, tables_dir
from tests.helpers import T0, page, review_div, snapshot, write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["renamed_schools", "lost_review_words", "reposted_reviews"])
def test_job_matches_expected_sql(spark, name, folder):
    d = tables_dir(folder)
    assert_same(getattr(reports, name)(spark, d), d, getattr(history_sql, f"{name.upper()}_SQL"))


def test_renamed_schools_by_relation(spark):
    shown = {1: ([1], range(4)), 2: ([2, 3], range(1, 5)), 3: ([3], [9, 10, 11, 1]), 4: ([2], [1, 2, 3, 4]), 5: ([1], [77])}
    rows = [(school, file, review) for school, (files, ids) in shown.items() for file in files for review in ids]
    found = schools.renamed_schools(spark.createDataFrame(rows, "school_id long, file_log_id long, review_id long")).collect()
    assert {(r.school_id, r.other_school_id): (r.shared_reviews, r.relation) for r in found} == {
        (1, 2): (3, "renamed"), (1, 4): (3, "renamed"), (2, 4): (4, "duplicate"), (1, 3): (1, "cross_listed"), (2, 3): (1, "cross_listed"), (4, 3): (1, "cross_listed")}


def test_reposted_reviews_are_found(spark):
    """Made-up reviews: reposted whole, reposted with an edit, gone for good, and without text."""
    text = "We built five projects in ten weeks and the mentors answered every question on the same day"
    # file 1 has all; file 2 lacks reviews 1 to 4 and shows new ones
    first = {1: text, 2: text.upper() + " Thanks!", 3: "Too short", 4: None, 5: "still here"}
    second = {5: "still here", 11: text.replace("five", "six"), 12: text, 13: text, 14: None, 15: "Too short"}
    rows = [{"file_log_id": f, "stage_id": 1, "school_id": 1, "review_id": i, "review": t} for f, shown in ((1, first), (2, second)) for i, t in shown.items()]
    history = spark.createDataFrame([tuple(r.get(c) for c in schemas.REVIEWS_LOG_COLUMNS) for r in rows], schemas.REVIEWS_LOG)
    ledger = spark.createDataFrame([(f, f"{f}.json", T0, T0, 1, 1) for f in (1, 2)], schemas.FILE_LOG)
    found = {r.review_id: (r.last_file_log_id, r.reposted_as, r.similarity and round(r.similarity, 3)) for r in review_texts.reposted_reviews(ledger, history).collect()}
    assert found == {1: (1, 12, 1.0), 2: (1, 12, round(15 / 16, 3)), 3: (1, None, None), 4: (1, None, None)}


def test_cheapest_cuts_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        values = [math.log(rng.choice([50, 52, 100, 101, 400])) if rng.random() < 0.9 else 0.0 for _ in range(rng.randint(1, 12))]

        @cache
        def best(start):
            """Cost, stretches and lengths (longest first) of the best division from ``start``."""
            if start == len(values):
                return 0.0, 0, ()
            options = []
            for end in range(start + 1, len(values) + 1):
                middle = statistics.median(values[start:end])
                cost, stretches, lengths = best(end)
                cost += 0.5 + sum(abs(v - middle) for v in values[start:end])
                options.append((round(cost, 9), 1 + stretches, (start - end, *lengths)))
            return min(options)

        assert cheapest_cuts(values) == [-n for n in best(0)[2]]
    assert cheapest_cuts([math.log(5000)] * 5 + [math.log(2000)] * 3 + [math.log(5000)] * 5) == [5, 3, 5]


def test_volume_levels_show_partial_scrapes_in_a_row(spark):
    volumes = [20, 21, 20, 8, 9, 8, 20, 0, 22]
    files = [(k, f"{k}.json", T0, T0, int(k != 6), 0) for k in range(1, 10)]
    reviews = [(k, 1, 1, r, *[None] * 13) for k, n in enumerate(volumes, 1) if k != 6 for r in range(n)]
    got = reports.volume_levels(spark, write_tables(spark, [], files, [], reviews))
    assert sorted(map(tuple, got.collect())) == [(1, 3, 3, 20.0, None), (4, 5, 2, 8.5, 0.425), (7, 7, 1, 20.0, 20 / 8.5), (8, 8, 1, 0.0, 0.0), (9, 9, 1, 22.0, None)]


def test_report_is_as_each_run_saw_it(spark):
    d = tables_dir("sf0.01")
    con, want = duck(d), []
    for known_at in reports.REPORT_DATES:
        repaired = known_at >= dt.datetime(2026, 7, 2)
        con.execute(f"""CREATE OR REPLACE VIEW file_log AS SELECT * REPLACE (CASE WHEN {repaired} AND status = 1 THEN 1 ELSE enabled END AS enabled)
                    FROM read_parquet('{d}/file_log.parquet') WHERE processed_date <= TIMESTAMP '{known_at}'""")
        want += [(known_at, *r) for r in con.execute(report_sql.DIFFERENCES_REPORT_SQL.replace("2026-07-01 00:00:00", str(known_at))).fetchall()]
    assert rows_of(reports.report_as_known(spark, d)) == sorted(want, key=repr)


def test_markup_drift_names_what_vanished(spark):
    """Made-up pages; the third file has lost its ratings."""
    old, new = review_div(1), review_div(1).replace("rate-overall", "stars big")
    pages = lambda *html: snapshot([["x", "A", None, None, None, None, h, None, None] for h in html])
    files = [("/d/a.json", 0, pages(old + old, "<p class=x>outside</p>")), ("/d/b.json", 1, pages(old, old + "<script><i></i></script>")),
             ("/d/c.json", 2, pages(new)), ("/d/none.json", 3, snapshot([page("A", None)])), ("/d/d.json", 4, pages(old))]
    got = {(r.file_name[3], r.marker): (r.records, r.share, r.prev_share) for r in drop_folder.markup_drift(spark, write_tables(spark, files)).collect()}
    assert got["a", "span.rate-overall"] == (2, 1.0, None) and got["b", "time"] == (2, 1.0, 1.0)
    assert got["c", "span.rate-overall"] == (0, 0.0, 1.0) and got["c", "span.stars"] == got["c", "span.big"] == (1, 1.0, 0.0)
    assert got["d", "span.rate-overall"] == (1, 1.0, 0.0) and got["d", "span.big"] == (0, 0.0, 1.0)
    assert {m for _, m in got} == {"h4.title", "time", "div.body", "span.rate-overall", "span.stars", "span.big"}
