"""Stated error bounds of the sketches, stage-id ordering, sampling, and the law that
a file's page counts add up to its loaded reviews."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import duckdb
import pytest

from revtrail.operators import sketches
from revtrail.plans import drop_folder, load, report_sql, reports
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = dict(duck(d).execute(
        "SELECT school_id, count(DISTINCT review_id) FROM (" + report_sql.REVIEWS_IN_SCOPE_SQL + ") GROUP BY 1"
    ).fetchall())
    got = {r.school_id: r.approx_distinct_reviews for r in reports.approx_distinct_reviews(spark, d).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rating_quantiles_within_rank_error(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    last = con.execute(report_sql.SNAPSHOT_PRELUDE + """
        SELECT r.school_id, r.rate_overall_experience FROM scoped r
        JOIN seq s ON s.school_id = r.school_id AND s.file_log_id = r.file_log_id
        WHERE s.idx = s.n_snapshots AND r.rate_overall_experience IS NOT NULL""").fetchall()
    values: dict[int, list[float]] = {}
    for s, v in last:
        values.setdefault(s, []).append(v)
    got = {r.school_id: (r.median_overall, r.p90_overall) for r in reports.approx_rating_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for s, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[s]):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            # some position holding this value lies within the tolerance of the target
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_stage_ids_order_and_range(spark):
    d = tables_dir("sf0.01")
    rows = drop_folder.stage_snapshots(spark, d).collect()
    before = duckdb.connect().execute(f"SELECT max(stage_id) FROM '{d}/reviews_log.parquet'").fetchall()[0][0]
    ids = [r.stage_id for r in sorted(rows, key=lambda r: (r.file_log_id, r.position))]
    assert ids and len(set(ids)) == len(ids) and ids == sorted(ids) and ids[0] > before
    assert all(r.loaded_reviews == 0 for r in rows)


def test_sample_rows_are_distinct_history_rows(spark):
    d = tables_dir("sf0.01")
    got = [tuple(r) for r in reports.sample_stage(spark, d).collect()]
    allrows = {tuple(r) for r in reports.scan_table(spark, d, "reviews_log").collect()}
    assert len(got) == min(100, len(allrows)) and len(set(got)) == len(got) and set(got) <= allrows


def test_page_counts_add_up_to_loaded_reviews(spark):
    d = tables_dir("sf0.01")
    pages = drop_folder.stage_loaded_counts(spark, d).collect()
    per_file: dict[str, int] = {}
    for r in pages:
        per_file[r.file_name] = per_file.get(r.file_name, 0) + r.loaded_reviews
    loaded = {r.file_name: r.loaded_reviews for r in load.load_snapshots(spark, d).collect() if r.outcome == "loaded"}
    assert {f: n for f, n in per_file.items()} == {f: n for f, n in loaded.items() if f in per_file}
    assert all(n == 0 for f, n in loaded.items() if f not in per_file)


def test_distinct_sketch_is_close_for_thousands_of_small_schools(spark):
    rows = spark.range(45_000).selectExpr("id % 3000 as school_id", "id * 7919 as review_id")
    found = sketches.approx_distinct_reviews(SimpleNamespace(history=rows)).collect()
    assert len(found) == 3000 and all(abs(r.approx_distinct_reviews - 15) <= 0.75 for r in found)
