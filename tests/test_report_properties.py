"""The differences report against a direct, pure-Python statement of count gating,
on small random histories built by the test (gaps, returns, shared ids, copies)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from revtrail import schemas
from revtrail.operators import changes
from revtrail.operators.snapshots import Scope

AS_OF = dt.datetime(2026, 7, 1)
FILES = [1, 2, 3, 4, 5]
RECEIVED = {1: dt.datetime(2025, 6, 30), 2: dt.datetime(2025, 8, 1), 3: dt.datetime(2025, 9, 1),
            4: dt.datetime(2025, 10, 1), 5: dt.datetime(2026, 1, 1)}

histories = st.dictionaries(
    keys=st.tuples(st.sampled_from([10, 20, 30]), st.sampled_from(FILES)),
    values=st.frozensets(st.integers(min_value=1, max_value=8), max_size=6),
    max_size=12,
)
flags = st.dictionaries(keys=st.sampled_from(FILES), values=st.sampled_from([0, 1]))


def expected(hist, enabled, full):
    """Per school: eligible non-empty snapshots in file order, compared pairwise."""
    eligible = [f for f in FILES if enabled.get(f, 1) == 1 and f != 1]  # file 1 lies before the window
    out = set()
    for school in {s for s, _ in hist}:
        snaps = [(f, hist[(school, f)]) for f in eligible if hist.get((school, f))]
        prev = None
        for f, ids in snaps:
            if prev is None:
                added, deleted = ids, set()
            else:
                added, deleted = ids - prev, prev - ids
                if not full:
                    if len(ids) >= len(prev):
                        deleted = set()
                    else:
                        added = set()
            fmt = lambda xs: ", ".join(str(x) for x in sorted(xs)) or None
            out.add((school, f, fmt(added), fmt(deleted)))
            prev = ids
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hist=histories, enabled=flags, copies=st.booleans())
def test_report_matches_direct_rule(spark, hist, enabled, copies):
    log = [(f, "f%d" % f, RECEIVED[f], RECEIVED[f], 1, enabled.get(f, 1)) for f in FILES]
    rows = []
    for (school, f), ids in hist.items():
        for r in ids:
            rec = (f, 1, school, r) + (None,) * 13
            rows.append(rec)
            if copies and r % 3 == 0:
                rows.append(rec)  # a stored copy of the same review
    file_log = spark.createDataFrame(log, schemas.FILE_LOG)
    reviews = spark.createDataFrame(rows, schemas.REVIEWS_LOG)
    schools = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C")], schemas.SCHOOLS)
    for full in (False, True):
        scope = Scope(file_log, reviews, AS_OF, 12)
        rep = changes.differences_report(scope, schools, gated=not full)
        got = {(r.school_id, r.file_log_id, r.added_review_ids, r.deleted_review_ids) for r in rep.collect()}
        assert got == expected(hist, enabled, full)
