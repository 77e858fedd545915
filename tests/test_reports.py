"""Report, ledger and monitoring jobs against their expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from revtrail.plans import report_sql, reports
from tests.conftest import assert_same, tables_dir

CHECKED = {
    "eligible_snapshots": report_sql.ELIGIBLE_SNAPSHOTS_SQL,
    "reviews_in_scope": report_sql.REVIEWS_IN_SCOPE_SQL,
    "snapshot_counts": report_sql.SNAPSHOT_COUNTS_SQL,
    "snapshot_pairs": report_sql.SNAPSHOT_PAIRS_SQL,
    "label_report": report_sql.LABEL_REPORT_SQL,
    "differences": report_sql.DIFFERENCES_REPORT_SQL,
    "full_differences": report_sql.FULL_DIFFERENCES_SQL,
    "school_report": report_sql.SCHOOL_REPORT_SQL,
    "ordered_report": report_sql.ORDERED_REPORT_SQL,
    "added_reviews": report_sql.ADDED_REVIEWS_SQL,
    "deleted_reviews": report_sql.DELETED_REVIEWS_SQL,
    "baseline_snapshots": report_sql.BASELINE_SNAPSHOTS_SQL,
    "count_drops": report_sql.COUNT_DROPS_SQL,
    "missing_reviews": report_sql.MISSING_REVIEWS_SQL,
    "review_changes": report_sql.REVIEW_CHANGES_SQL,
    "gated_changes_audit": report_sql.GATED_CHANGES_AUDIT_SQL,
    "returning_reviews": report_sql.RETURNING_REVIEWS_SQL,
    "review_presence_spans": report_sql.REVIEW_PRESENCE_SPANS_SQL,
    "review_edits": report_sql.REVIEW_EDITS_SQL,
    "school_activity_summary": report_sql.SCHOOL_ACTIVITY_SUMMARY_SQL,
    "school_snapshot_gaps": report_sql.SCHOOL_SNAPSHOT_GAPS_SQL,
    "rating_drift": report_sql.RATING_DRIFT_SQL,
    "deleted_rating_profile": report_sql.DELETED_RATING_PROFILE_SQL,
    "file_loaded_totals": report_sql.FILE_LOADED_TOTALS_SQL,
    "volume_gate": report_sql.VOLUME_GATE_SQL,
    "enable_completed": report_sql.ENABLE_COMPLETED_SQL,
    "disable_low_volume": report_sql.DISABLE_LOW_VOLUME_SQL,
    "repair_ledger_flags": report_sql.REPAIR_LEDGER_FLAGS_SQL,
    "duplicate_ledger_names": report_sql.DUPLICATE_LEDGER_NAMES_SQL,
    "snapshot_volume_trend": report_sql.SNAPSHOT_VOLUME_TREND_SQL,
    "calibrate_min_reviews": report_sql.CALIBRATE_MIN_REVIEWS_SQL,
    "latest_loads": report_sql.LATEST_LOADS_SQL,
    "pending_files": report_sql.PENDING_FILES_SQL,
    "already_registered": report_sql.ALREADY_REGISTERED_SQL,
    "arrival_order": report_sql.ARRIVAL_ORDER_SQL,
    "assign_keys": report_sql.ASSIGN_KEYS_SQL,
    "table_row_counts": report_sql.TABLE_ROW_COUNTS_SQL,
    "name_length_profile": report_sql.NAME_LENGTH_PROFILE_SQL,
    "stage_id_range": report_sql.STAGE_ID_RANGE_SQL,
    "review_id_list": report_sql.REVIEW_ID_LIST_SQL,
    "lookup_reviews": report_sql.LOOKUP_REVIEWS_SQL,
    "scan_table": report_sql.SCAN_TABLE_SQL,
    "review_survival": report_sql.REVIEW_SURVIVAL_SQL,
    "school_response_times": report_sql.SCHOOL_RESPONSE_TIMES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_expected_sql(spark, name, folder):
    d = tables_dir(folder)
    assert_same(getattr(reports, name)(spark, d), d, CHECKED[name])


def test_late_files_days(spark):
    d = tables_dir("sf0.01")
    for r in reports.late_files(spark, d).collect():
        delta = r.newest_earlier_received - r.received_time
        assert r.days_late == delta.days


def test_report_first_row_lists_all_ids(spark):
    d = tables_dir("sf0.01")
    rep = reports.differences(spark, d).collect()
    base = {(r.school_id, r.file_log_id): r.added_review_ids for r in reports.baseline_snapshots(spark, d).collect()}
    firsts = {}
    for r in rep:
        if r.school_id not in firsts or r.file_log_id < firsts[r.school_id].file_log_id:
            firsts[r.school_id] = r
    for sid, r in firsts.items():
        assert r.deleted_review_ids is None
        assert r.added_review_ids == base[(sid, r.file_log_id)]


def test_full_mode_balances(spark):
    """Previous size + added - deleted = current size for every later row."""
    d = tables_dir("sf0.01")
    rows = sorted(reports.full_differences(spark, d).collect(), key=lambda r: (r.school_id, r.file_log_id))
    n = lambda s: 0 if s is None else len(s.split(", "))
    prev = {}
    for r in rows:
        if r.school_id in prev:
            assert prev[r.school_id] + n(r.added_review_ids) - n(r.deleted_review_ids) == r.total_reviews
        prev[r.school_id] = r.total_reviews


def test_flag_repairs_are_written_back(spark):
    """The repaired ledger returned is the ledger as stored, and only flags change."""
    d = tables_dir("sf0.01")
    for job, sql in [(reports.enable_completed, report_sql.ENABLE_COMPLETED_SQL),
                     (reports.disable_low_volume, report_sql.DISABLE_LOW_VOLUME_SQL),
                     (reports.repair_ledger_flags, report_sql.REPAIR_LEDGER_FLAGS_SQL)]:
        assert_same(job(spark, d), d, sql)
