"""Drop-folder reading and review extraction, checked against plain-Python readings
of the same files."""

from __future__ import annotations

import json

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from revtrail.functions.review_html import _parse_any, _parse_plain, extract_review_batches, parse_reviews
from revtrail.functions.snapshot_json import parse_snapshot, parse_snapshot_batches
from revtrail.plans import drop_folder, report_sql
from revtrail.sources import landing as drop
from tests.conftest import assert_same, tables_dir
from tests.helpers import page, review_div, snapshot


def _landing(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT file_name, size_bytes, content, last_write_time FROM "
                       f"read_parquet('{tables_dir(folder)}/landing_files.parquet')").fetchall()


def _json_named(name):
    return ".json" in name.lower()


def _brute_rows(folder):
    """(file_name, position, cells) of every element of rows, read with plain json."""
    out = []
    for name, _, content, _ in _landing(folder):
        if not _json_named(name):
            continue
        try:
            doc = json.loads(content, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("rows"), list):
            continue
        for i, r in enumerate(doc["rows"]):
            cells = None
            if isinstance(r, list):
                cells = tuple(c if isinstance(c, str) else ({True: "true", False: "false"}.get(c)
                                                            if isinstance(c, bool) else None) for c in r)
            out.append((name, i, cells))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explode_matches_plain_json(spark, folder):
    got = sorted(((r.file_name, r.position, None if r.cells is None else tuple(r.cells))
                  for r in drop_folder.explode_snapshot_rows(spark, tables_dir(folder)).collect()), key=repr)
    assert got == _brute_rows(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_cells(spark, folder):
    want = {}
    for name, pos, cells in _brute_rows(folder):
        c = list(cells or ())
        vals = [c[i] if i < len(c) else None for i in range(1, 9)]
        if vals[4] is not None:
            vals[4] = vals[4][:200]
        want[(name, pos)] = tuple(vals)
    got = {(r.file_name, r.position): tuple(r[2:]) for r in drop_folder.project_cells(spark, tables_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_snapshots_and_corrupt_files(spark, folder):
    want, bad = {}, {}
    for name, size, content, _ in _landing(folder):
        if not _json_named(name):
            continue
        ok, blank, n, _ = parse_snapshot(content)
        want[name] = (ok, n if ok else None)
        if not ok:
            bad[name] = (size, "empty" if content.strip() == "" else "invalid")
    got = {r.file_name: (r.parse_ok, r.row_count) for r in drop_folder.read_snapshots(spark, tables_dir(folder)).collect()}
    assert got == want
    got_bad = {r.file_name: (r.size_bytes, r.reason) for r in drop_folder.corrupt_files(spark, tables_dir(folder)).collect()}
    assert got_bad == bad


def test_parse_snapshot_cases():
    assert parse_snapshot("") == (False, True, None, None)
    assert parse_snapshot("  \n") == (False, True, None, None)
    assert parse_snapshot('{"rows": [')[0] is False  # truncated JSON, made up for the test
    assert parse_snapshot("[1]")[0] is False
    assert parse_snapshot('{"x": 1}') == (True, False, 0, [])
    assert parse_snapshot('{"rows": null}') == (True, False, 0, [])
    ok, _, n, rows = parse_snapshot('{"rows": [["a", 4.50, 7, true, null, {"o": 1}, [1]], {"k": 1}, "s"]}')
    assert (ok, n) == (True, 3)
    assert rows == [["a", "4.50", "7", "true", None, None, None], None, None]


@pytest.mark.parametrize("piece", [1, 2, 5, 1000])
def test_documents_are_read_in_pieces(piece):
    # made-up documents: numbers and characters that are cut by the pieces, names that are repeated
    good = '{"a": {"rows": [1]}, "rows": [["x"]], "rows" : [["é…😀", -12.50e+1, true], null, [10]] , "b": 1}\n'
    assert parse_snapshot(good, piece) == (True, False, 3, [["é…😀", "-12.50e+1", "true"], None, ["10"]])
    assert parse_snapshot('{"rows": [["x"]], "rows": null}', piece) == (True, False, 0, [])
    for bad in ('{"rows": [["x"],]}', '{"rows": [["x"]]} x', '{"rows": [["x"]]', '{"rows": [NaN]}', "{rows: 1}"):
        assert parse_snapshot(bad, piece) == (False, False, None, None)


def test_rows_of_a_large_file_leave_in_small_batches():
    text = snapshot([page("Alpha", []) + ["x" * 1_000_000]] * 20)
    batch = pa.RecordBatch.from_pydict({"file_name": ["a.json", "b.json"], "content": [text, ""]})
    out = list(parse_snapshot_batches([batch], with_rows=True))
    assert max(b.nbytes for b in out) < len(text) / 3
    table = pa.Table.from_batches(out)
    assert table.column("position").to_pylist() == [None, *range(20), None]
    assert table.filter(pc.is_null(table["position"])).select(["file_name", "parse_ok", "row_count"]).to_pylist() == [
        {"file_name": "a.json", "parse_ok": True, "row_count": 20}, {"file_name": "b.json", "parse_ok": False, "row_count": None}]


def test_large_files_reach_python_in_pieces(spark):
    text = snapshot([page("Älpha", []) + ["é" * 700]] * 3)
    files = spark.createDataFrame([("a", text), ("b", ""), ("c", None), ("d", "x" * 200)], "file_name string, content string")
    cut = drop.in_pieces(files.coalesce(1), size=100).toArrow()
    assert max(len(c or b"") for c in cut["content"].to_pylist()) == 100
    out = pa.Table.from_batches(parse_snapshot_batches(iter(cut.to_batches(max_chunksize=7)), with_rows=True))
    whole = pa.Table.from_batches(parse_snapshot_batches(iter(files.coalesce(1).toArrow().to_batches()), with_rows=True))
    assert out.equals(whole) and out.filter(pc.is_null(out["position"]))["parse_ok"].to_pylist() == [True, False, False, False]


def test_records_of_many_pages_leave_in_small_batches():
    html = review_div(1, body="x" * 1_000_000) + review_div(2)
    batch = pa.RecordBatch.from_pydict({"position": list(range(20)), "html": [html] * 20})
    out = list(extract_review_batches([batch], "html"))
    assert max(b.nbytes for b in out) < 20 * len(html) / 3
    table = pa.Table.from_batches(out)
    assert table.select(["position", "ordinal", "review_id"]).to_pylist() == [
        {"position": p, "ordinal": k, "review_id": k} for p in range(20) for k in (1, 2)]


def test_parse_reviews_cases():
    assert parse_reviews("") == [] and parse_reviews(None) == []
    html = (  # made-up page markup for the test
        '<section><script>var t = \'<div class="review" data-id="1"></div>\';</script>'
        '<!-- <div class="review" data-id="2"></div> -->'
        '<div class="review" data-id="3"><h4 class="title">Caf&eacute; &amp; co</h4>'
        '<time datetime="2025-01-01T10:00:29">x</time><div class="body"><p>Line one<br>two</div>'
        '<span class="rate-overall">N/A</span><span class="rate-curriculum">4.5</span>'
        '<a class="permalink" href="/r/3" data-target="review-3">link</a></div>'
        '<div class="review" data-id="x4"><time datetime="2025-01-01T10:00:30"></time></div>'
        '<div class="review"><time datetime=""></time><span class="reviewer"> Ana </span></div></section>')
    recs = parse_reviews(html)
    assert [r[0] for r in recs] == [3, None, None]
    r = recs[0]
    assert r[1].isoformat() == "2025-01-01T10:00:00"
    assert r[2] == "Café & co" and r[4] == "Line onetwo"
    assert (r[8], r[9]) == ("/r/3", "review-3")
    assert r[10] == 4.5 and r[13] is None
    assert recs[1][1].isoformat() == "2025-01-01T10:01:00"
    assert recs[2][1] is None and recs[2][3] == "Ana"


def test_plain_markup_gives_the_same_elements_as_the_standard_parser():
    def outline(node):
        texts = "".join(c if isinstance(c, str) else "<>" for c in node.children)
        return node.tag, node.attrs, node.classes, texts, [outline(c) for c in node.children if not isinstance(c, str)]

    # made-up page markup for the test
    start = '<div class="review new" data-id="1"><h4 class="title">Caf&eacute; &amp; co</h4><br/><p>one<br>two</div>'
    plain = [start, start + '<!-- <p> --><a href="?a=1&amp;copy=2&lt" href="b">x</a></b> &amp', '<script>a &amp; b</script>&lt;<img src="">']
    assert all(outline(_parse_plain(html)) == outline(_parse_any(html)) for html in plain)
    others = ["<P>", "a < b", "<a b=c>", "<!-->", "<!DOCTYPE html>", '<script>"<p>"</script>', "<title><b></title>", "<div", "</p x>"]
    assert not any(_parse_plain(start + html) for html in others)


def test_extract_reviews_sql_equals_dataframe(spark):
    d = tables_dir("sf0.01")
    a = sorted(map(tuple, drop_folder.extract_reviews(spark, d).collect()), key=repr)
    b = sorted(map(tuple, drop_folder.extract_reviews_sql(spark, d).collect()), key=repr)
    assert a == b and len(a) > 0


def test_extract_reviews_matches_plain_parser(spark):
    d = tables_dir("odd")
    pages = {(r.file_name, r.position): r.reviews_html for r in drop_folder.project_cells(spark, d).collect()}
    want = sorted(((f, p, k, *rec) for (f, p), h in pages.items() if h for k, rec in enumerate(parse_reviews(h), 1)),
                  key=repr)
    got = sorted(map(tuple, drop_folder.extract_reviews(spark, d).collect()), key=repr)
    assert got == want


def test_preview_snapshot(spark):
    d = tables_dir("sf0.01")
    rows = drop_folder.preview_snapshot(spark, d).collect()
    assert rows and all(r.school_name.upper().rstrip(" ") == rows[0].school_name.upper().rstrip(" ") for r in rows)
    assert all(r.url is None or len(r.url) <= 200 for r in rows)


LANDING_CHECKED = {
    "read_snapshots": "READ_SNAPSHOTS_SQL",
    "corrupt_files": "CORRUPT_FILES_SQL",
    "named_stage_rows": "NAMED_STAGE_ROWS_SQL",
    "resolve_school_ids": "RESOLVE_SCHOOL_IDS_SQL",
    "school_name_variants": "SCHOOL_NAME_VARIANTS_SQL",
    "conform_table": "CONFORM_TABLE_SQL",
    "upsert_schools": "UPSERT_SCHOOLS_SQL",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LANDING_CHECKED))
def test_drop_folder_job_matches_expected_sql(spark, name, folder):
    from revtrail.sources import landing_sql
    d = tables_dir(folder)
    assert_same(getattr(drop_folder, name)(spark, d), d, getattr(landing_sql, LANDING_CHECKED[name]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_filtered_and_registered_files(spark, folder):
    d = tables_dir(folder)
    assert_same(drop_folder.list_files(spark, d), d, report_sql.LIST_FILES_SQL)
    assert_same(drop_folder.filter_files(spark, d), d, report_sql.FILTER_FILES_SQL)
    assert_same(drop_folder.register_files(spark, d), d, """
        SELECT (SELECT coalesce(max(file_log_id), 0) FROM file_log) + row_number() OVER (ORDER BY last_write_time, file_name),
               file_name, TIMESTAMP '2026-07-01 06:00:00', last_write_time, 0, 0
        FROM landing_files WHERE lower(file_name) LIKE '%.json%' AND file_name NOT IN (SELECT file_name FROM file_log)""")


def test_preview_of_an_unknown_school_is_empty(spark):
    d = tables_dir("sf0.001")
    assert drop_folder.preview_snapshot(spark, d, school_id=-5).count() == 0
    assert drop_folder.preview_snapshot(spark, d).count() > 0
