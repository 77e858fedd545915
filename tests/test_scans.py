"""Compacted history, quarantine over nightly scans, rewritten files and page conflicts."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from revtrail import schemas
from revtrail.plans import reports, scans
from revtrail.session import fresh_run_dir
from revtrail.sources.tables import SourceTables, Warehouse
from tests.conftest import tables_dir
from tests.helpers import page, snapshot, write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_history_gives_the_history_back(spark, folder):
    d = tables_dir(folder)
    columns = ["file_log_id", "school_id", *schemas.REVIEW_FIELD_NAMES]
    want = {tuple(r) for r in SourceTables(spark, d).reviews_log().select(*columns).collect()}
    files = defaultdict(set)
    for r in want:
        files[r[1]].add(r[0])
    got, ends = [], {}
    for r in sorted(reports.compact_history(spark, d).collect(), key=lambda r: (r.school_id, r.review_id, r.first_file_log_id)):
        span = sorted(f for f in files[r.school_id] if r.first_file_log_id <= f <= r.last_file_log_id)
        fields = tuple(r[c] for c in schemas.REVIEW_FIELD_NAMES)
        assert len(span) == r.files
        got += [(f, r.school_id, *fields) for f in span]
        before = ends.get((r.school_id, r.review_id))
        assert before is None or before[1] != fields or any(before[0] < f < span[0] for f in files[r.school_id])
        ends[r.school_id, r.review_id] = (span[-1], fields)
    assert len(got) == len(want) and set(got) == want


def readable(content: bytes) -> bool:
    try:
        return isinstance(json.loads(content.decode()), dict)
    except (ValueError, RecursionError):
        return False


def test_quarantine_is_the_same_scan_by_scan_and_at_once(spark):
    table = SourceTables(spark, tables_dir("sf0.001")).table("folder_scans")
    seen = defaultdict(dict)
    for r in table.collect():
        if ".json" in r.file_name.lower():
            seen[r.file_name][r.scan_time] = None if readable(bytes(r.content)) else "invalid" if bytes(r.content).strip() else "empty"
    want = []
    for name, found in seen.items():
        bad = sorted(t for t, reason in found.items() if reason)
        if bad:
            want.append((name, bad[0], bad[-1], len(bad), found[bad[-1]], min((t for t in found if t > bad[-1]), default=None)))
    assert want and sorted(map(tuple, scans.quarantine_history(spark, tables_dir("sf0.001")).collect())) == sorted(want)
    wh = Warehouse(spark, fresh_run_dir(spark, "nights"))
    nights = sorted({t for found in seen.values() for t in found})
    for low, high in ((nights[0], nights[7]), (nights[7], nights[-1])):  # one night is taken twice
        scans.update_quarantine(wh, table.filter(table.scan_time.between(low, high)))
    assert sorted(map(tuple, scans.quarantined_files(wh.rows("sightings")).collect())) == sorted(want)
    kept = [(r.file_name, r.digest) for r in wh.rows("quarantined_bytes").collect()]
    assert kept and len(kept) == len(set(kept))


def test_rewritten_files(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2027, 1, 1)
    loads = [(1, "/drop/a.json", early, early, 1, 1), (2, "/drop/b.json", early, late, 1, 1), (3, "/drop/c.json", early, early, 0, 0)]
    new = snapshot([page("alpha ", [1, 2]), page("Beta", [7]), page("Alpha", [2, 5])])
    rows = [{"file_log_id": 1, "school_id": 1, "review_id": k, "review_title": f"T{k}", "review": text, "rate_overall_experience": 4.0}
            for k, text in ((1, "Good"), (2, "Bad"), (3, "Good"))]
    folder = write_tables(spark, [(f"/drop/{x}.json", 0, new) for x in "abc"], loads, [(1, "Alpha")],
                          [tuple(r.get(c) for c in schemas.REVIEWS_LOG_COLUMNS) for r in rows])
    assert sorted(map(tuple, scans.rewritten_file_changes(spark, folder).collect())) == [
        (1, "ALPHA", 2, "edited", ["review"]), (1, "ALPHA", 3, "removed", None), (1, "BETA", 7, "added", None)]
