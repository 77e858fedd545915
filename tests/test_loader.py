"""The snapshot loader and the daily ingest on small made-up drop folders."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

import pytest

from revtrail.functions.review_html import parse_reviews
from revtrail.operators import ledger
from revtrail.plans.load import run_ingest, run_retry
from revtrail.settings import DEFAULT
from revtrail.sources import landing as drop
from revtrail.sources.tables import SourceTables, Warehouse
from tests.helpers import T0, page, review_div, snapshot, write_tables

SMALL = dataclasses.replace(DEFAULT, min_reviews=3)


def _wh(spark, folder):
    return Warehouse(spark, tempfile.mkdtemp(prefix="revtrail-wh-"), SourceTables(spark, folder))


def _by_name(df):
    return {r.file_name: r for r in df.collect()}


def test_example_snapshot(spark):
    doc = snapshot([
        ["x", "Alpha", "https://example.com/s/1", "1", 4.50, "4.5 of 5",
         '<div class="review" data-id="9"><div class="body">Good</div></div>', "https://example.com/s/1", None],
        ["x", "Beta"],
        ["x", None, "https://example.com/s/3", None, None, None, None, None, "timeout"],
    ]).replace("4.5,", "4.50,")
    folder = write_tables(spark, [("/drop/a.json", 0, doc)])
    wh = _wh(spark, folder)
    out = _by_name(run_ingest(wh, wh.landing_files()))
    r = out["/drop/a.json"]
    assert (r.outcome, r.status, r.enabled, r.stage_rows, r.loaded_reviews) == ("loaded", 1, 0, 3, 1)
    stage = sorted(wh.stage().collect(), key=lambda x: x.position)
    assert [s.loaded_reviews for s in stage] == [1, 0, 0]
    assert stage[0].rating == "4.50"
    assert stage[2].error == "timeout"
    assert sorted(x.school_name for x in wh.schools().collect()) == ["Alpha", "Beta"]
    assert wh.reviews_log().count() == 1
    led = wh.file_log().collect()
    assert [(x.status, x.enabled) for x in led] == [(1, 0)]


def test_pending_names_and_skips(spark):
    ok = snapshot([page("Alpha", [1, 2, 3])])
    files = [("/drop/a.json", 0, ok), ("/drop/b.JSON.bak", 1, ok), ("/drop/c.txt", 2, ok),
             ("/drop/d.json", 3, ok), ("/drop/e.json", 4, ok)]
    led = [(10, "/drop/d.json", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1), 1, 1),
           (11, "/drop/e.json", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1), 0, 0)]
    folder = write_tables(spark, files, file_log=led)
    t = SourceTables(spark, folder)
    pending = sorted(r.file_name for r in ledger.pending_files(t.landing_files(), t.file_log()).collect())
    assert pending == ["/drop/a.json", "/drop/b.JSON.bak", "/drop/e.json"]
    wh = _wh(spark, folder)
    out = _by_name(run_ingest(wh, wh.landing_files(), SMALL))
    assert out["/drop/e.json"].outcome == "skipped" and out["/drop/e.json"].file_log_id is None
    assert (out["/drop/a.json"].file_log_id, out["/drop/b.JSON.bak"].file_log_id) == (12, 13)
    assert out["/drop/a.json"].enabled == 1
    # a second run adds nothing and reports only skipped files
    before = sorted(map(tuple, wh.file_log().collect()))
    again = run_ingest(wh, wh.landing_files(), SMALL).collect()
    assert {r.outcome for r in again} == {"skipped"}
    assert sorted(map(tuple, wh.file_log().collect())) == before
    # the stuck file is reloaded by a retry under its own id
    retried = _by_name(run_retry(wh, wh.landing_files(), SMALL))
    assert retried["/drop/e.json"].file_log_id == 11 and retried["/drop/e.json"].status == 1
    assert retried["/drop/e.json"].loaded_reviews == 3


def test_names_case_blanks_and_length(spark):
    long_name = "N" * 101
    doc = snapshot([page("Alpha", [1]), page("ALPHA", [2]), page("Alpha ", [3]),
                    page(None, [4]), page("Gamma", [5], error="late"), page(long_name, [6]), page("", [7])])
    folder = write_tables(spark, [("/drop/a.json", 0, doc)])
    wh = _wh(spark, folder)
    run_ingest(wh, wh.landing_files(), SMALL).collect()
    names = sorted(r.school_name for r in wh.schools().collect())
    assert names == ["", "Alpha", "Gamma"]
    counts = {r.position: r.loaded_reviews for r in wh.stage().collect()}
    assert counts == {0: 1, 1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 1}
    rejects = {r.position: r.reason for r in wh.rejects().collect()}
    assert rejects == {5: "name_too_long"}


def test_review_key_rules(spark):
    pages = [
        ["x", "Alpha", None, None, None, None, review_div(1) + review_div(1) + review_div(2)],
        ["x", "Beta", None, None, None, None, review_div(1) + review_div(None)],
        ["x", "Gamma", None, None, None, None, review_div(1) + review_div(2)],
        ["x", "Gamma", None, None, None, None, review_div(2) + review_div(3)],
        ["x", "gamma", None, None, None, None, review_div(3) + review_div(4)],
    ]
    folder = write_tables(spark, [("/drop/a.json", 0, snapshot(pages))])
    wh = _wh(spark, folder)
    out = _by_name(run_ingest(wh, wh.landing_files(), SMALL))
    assert out["/drop/a.json"].status == 1 and out["/drop/a.json"].loaded_reviews == 4
    counts = {r.position: r.loaded_reviews for r in wh.stage().collect()}
    assert counts == {0: 0, 1: 0, 2: 2, 3: 0, 4: 2}
    reasons = {r.position: r.reason for r in wh.rejects().collect()}
    assert reasons == {0: "repeated_id", 1: "null_id", 3: "conflict"}


def test_volume_gate_boundary_and_empty_files(spark):
    files = [("/drop/a.json", 0, snapshot([page("A", [1, 2])])),
             ("/drop/b.json", 1, snapshot([page("A", [1, 2, 3])])),
             ("/drop/c.json", 2, '{"rows": []}'),
             ("/drop/d.json", 3, '{"status": "blocked"}'),
             ("/drop/e.json", 4, '{"rows": [["x", "A"'),  # truncated JSON, made up for the test
             ("/drop/f.json", 5, "")]
    folder = write_tables(spark, files)
    wh = _wh(spark, folder)
    out = _by_name(run_ingest(wh, wh.landing_files(), SMALL))
    assert (out["/drop/a.json"].enabled, out["/drop/b.json"].enabled) == (0, 1)
    for n in ["/drop/c.json", "/drop/d.json"]:
        assert (out[n].outcome, out[n].status, out[n].enabled, out[n].stage_rows) == ("loaded", 1, 1, 0)
    for n in ["/drop/e.json", "/drop/f.json"]:
        assert (out[n].outcome, out[n].status, out[n].enabled) == ("failed", 0, 0)
    ids = [out[n].file_log_id for n in sorted(out)]
    assert ids == [1, 2, 3, 4, 5, 6]
    # failed files are settled: a second run skips them instead of retrying
    again = run_ingest(wh, wh.landing_files(), SMALL).collect()
    assert sorted((r.file_name, r.outcome) for r in again) == [("/drop/e.json", "skipped"),
                                                                ("/drop/f.json", "skipped")]


def test_rerun_after_stop_matches_clean_run(spark):
    files = [("/drop/a.json", 0, snapshot([page("Alpha", [1, 2, 3]), page("Beta", [4])])),
             ("/drop/b.json", 5, snapshot([page("Alpha", [1, 3]), page("Gamma", [7, 8])]))]
    folder = write_tables(spark, files)
    clean = _wh(spark, folder)
    run_ingest(clean, clean.landing_files(), SMALL).collect()

    stopped = _wh(spark, folder)
    # stop after registration and the school insert, before anything else
    cur = stopped.file_log()
    new = ledger.unregistered(stopped.landing_files(), cur)
    keyed = new.join(ledger.assign_keys(new, cur).select("file_name", "file_log_id"), "file_name")
    stopped.append_file_log(ledger.register_files(keyed, SMALL.run_time), settled=False)
    run_ingest(stopped, stopped.landing_files(), SMALL).collect()

    def snap(wh):
        return (sorted(map(tuple, wh.file_log().collect())), sorted(map(tuple, wh.schools().collect())),
                sorted(map(tuple, wh.reviews_log().collect())), sorted(map(tuple, wh.stage().collect())))
    assert snap(clean) == snap(stopped)


def test_ids_continue_after_existing(spark):
    led = [(100, "/drop/old.json", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1), 1, 1)]
    sch = [(7, "Alpha")]
    files = [("/drop/a.json", 0, snapshot([page("alpha ", [1]), page("Delta", [2])]))]
    folder = write_tables(spark, files, file_log=led, schools=sch)
    wh = _wh(spark, folder)
    run_ingest(wh, wh.landing_files(), SMALL).collect()
    assert sorted(map(tuple, wh.schools().collect())) == [(7, "Alpha"), (8, "Delta")]
    hist = {r.review_id: (r.file_log_id, r.school_id) for r in wh.reviews_log().collect()}
    assert hist == {1: (101, 7), 2: (101, 8)}
    stage_ids = sorted(r.stage_id for r in wh.stage().collect())
    assert stage_ids == [1, 2]


def test_retry_of_an_unreadable_file_keeps_its_partial_history(spark):
    """The file, made up for the test, was half loaded once and is still broken."""
    led = [(5, "/drop/a.json", T0, T0, 0, 0)]
    rows = [(5, 1, 1, review, *[None] * 13) for review in (1, 2)]
    wh = _wh(spark, write_tables(spark, [("/drop/a.json", 0, '{"rows": [["x"')], led, [(1, "Alpha")], rows))
    (got,) = run_retry(wh, wh.landing_files(), SMALL).collect()
    assert tuple(got) == ("/drop/a.json", 5, "failed", 0, 0, 2)
    assert sorted(r.review_id for r in wh.reviews_log().collect()) == [1, 2]


WRITES = ["append_file_log", "append_schools", "write_reviews", "write_stage", "write_rejects", "commit_attempt"]


class _Stop(Exception):
    pass


def _stopping_after(wh, k):
    """Make the warehouse raise right after its k-th write (1-based)."""
    done = {"n": 0}
    for name in WRITES:
        orig = getattr(wh, name)

        def wrapped(*a, _orig=orig, **kw):
            _orig(*a, **kw)
            done["n"] += 1
            if done["n"] == k:
                raise _Stop()
        setattr(wh, name, wrapped)


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4, 5, 6, 7])
def test_stop_after_any_write_then_rerun(spark, stop_after):
    files = [("/drop/a.json", 0, snapshot([page("Alpha", [1, 2, 3]), page("Beta", [4]), page(None, [9])])),
             ("/drop/b.json", 5, snapshot([page("alpha", [1, 3]), page("Gamma", [7, 8]), page("Gamma", [8])])),
             ("/drop/c.json", 9, '{"rows": [')]  # truncated JSON, made up for the test
    folder = write_tables(spark, files)
    clean = _wh(spark, folder)
    run_ingest(clean, clean.landing_files(), SMALL).collect()

    broken = _wh(spark, folder)
    _stopping_after(broken, stop_after)
    with pytest.raises(_Stop):
        run_ingest(broken, broken.landing_files(), SMALL).collect()
    rerun = Warehouse(spark, broken.root, broken.base)
    later = dataclasses.replace(SMALL, run_time=SMALL.run_time + dt.timedelta(hours=1))
    run_ingest(rerun, rerun.landing_files(), later).collect()

    def snap(wh):
        return (sorted(map(tuple, wh.file_log().drop("processed_date").collect())), sorted(map(tuple, wh.schools().collect())),
                sorted(map(tuple, wh.reviews_log().collect())), sorted(map(tuple, wh.stage().collect())),
                sorted(map(tuple, wh.rejects().collect())))
    assert snap(rerun) == snap(clean)


# Pages and documents with broken content, made up for the test.
@pytest.mark.parametrize("bad", [
    '{"rows": [["x", "Alpha", null, null, null, "\\ud83d", "<p>"]]}',
    '{"rows": ' + "[" * 200_000,
    snapshot([["x", "Alpha", None, None, None, None, review_div(5).replace("2025-05-01T10:00:29", "9999-12-31T23:59:45")]]),
    snapshot([["x", "Alpha", None, None, None, None, review_div("9" * 5000) + review_div(6)]]),
    snapshot([["x", "Alpha", None, None, None, None, "<![foo[ >" + review_div(7)]]),
])
def test_one_bad_value_leaves_other_files_alone(spark, bad):
    folder = write_tables(spark, [("/drop/a.json", 0, bad), ("/drop/b.json", 1, snapshot([page("Alpha", [1, 2, 3])]))])
    wh = _wh(spark, folder)
    out = _by_name(run_ingest(wh, wh.landing_files(), SMALL))
    assert (out["/drop/b.json"].outcome, out["/drop/b.json"].loaded_reviews) == ("loaded", 3)
    assert out["/drop/a.json"].outcome == ("failed" if bad.startswith('{"rows": [[[') else "loaded")


def test_reviews_after_a_declaration_are_kept():
    assert [r[0] for r in parse_reviews(review_div(1) + "<![foo[ >" + review_div(2) + "<![")] == [1, 2]


def test_bytes_that_are_not_utf8_are_invalid(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b'{"rows": ["\xff"]}')  # made up for the test
    (tmp_path / "b.json").write_text('{"rows": []}')
    parsed = drop.parse_documents(drop.read_drop_folder(spark, str(tmp_path)))
    assert [r.reason for r in drop.corrupt_files(parsed).collect()] == ["invalid"]
    assert parsed.filter("parse_ok").count() == 1
