"""Plan guards: the diff jobs read only id columns of the history, and the ledger
filter reaches the ledger scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from revtrail.operators.snapshots import Scope
from revtrail.plans import reports
from revtrail.settings import DEFAULT
from revtrail.sources.tables import SourceTables
from tests.conftest import tables_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    """The text of each scan node of ``table`` in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet" in b]


@pytest.mark.parametrize("job", ["differences", "full_differences", "review_changes", "count_drops",
                                 "returning_reviews", "review_presence_spans", "snapshot_counts"])
def test_history_read_with_id_columns_only(spark, job):
    plan = _plan(getattr(reports, job)(spark, tables_dir("sf0.01")))
    scans = _scans(plan, "reviews_log")
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
        assert set(re.findall(r"(\w+):", schema)) <= {"file_log_id", "school_id", "review_id", "stage_id"}
        assert "GreaterThanOrEqual(file_log_id," in scan and "LessThanOrEqual(file_log_id," in scan
    for scan in _scans(plan, "file_log"):
        assert "EqualTo(enabled,1)" in scan


@pytest.mark.parametrize("job", ["differences", "full_differences", "review_changes", "deleted_reviews", "returning_reviews"])
def test_history_is_read_once_beside_the_index(spark, job):
    """The snapshot index is stored, so a plan reads the history for its reviews only."""
    assert len(_scans(_plan(getattr(reports, job)(spark, tables_dir("sf0.01"))), "reviews_log")) == 1


def test_kept_scope_reads_no_history_and_no_cache(spark):
    """Shuffles of a cached table keep their full number of partitions, however few rows they hold."""
    tables = SourceTables(spark, tables_dir("sf0.01"))
    scope = Scope(tables.file_log(), tables.reviews_log(), DEFAULT.as_of, DEFAULT.window_months, persist=True)
    for kept in (scope.present, scope.index):
        plan = _plan(kept)
        assert "InMemoryTableScan" not in plan and not _scans(plan, "reviews_log")
