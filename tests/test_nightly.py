"""Every file of a real folder, and the nightly run over a changing one.

All files are made up for the tests, broken ones included.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pyarrow as pa
import pytest

from revtrail.plans.nightly import run_nights
from revtrail.settings import DEFAULT
from revtrail.sources.folder_source import file_bytes, listed_files, with_content
from revtrail.sources.tables import Warehouse
from tests.helpers import page, snapshot

SMALL = replace(DEFAULT, min_reviews=3)
NIGHTS = [dt.datetime(2026, 3, day, 5) for day in (1, 2, 3)]
ALPHA = snapshot([page("Alpha", [1, 2, 3])]).encode()
BROKEN = b'{"rows": [["x", "Be'


def put(folder, name: str, content: bytes, minute: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "wb") as file:
        file.write(content)
    written = dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (written, written))


def test_listing_holds_every_file(spark, tmp_path):
    for minute, (name, content) in enumerate([("a b#%20.json", ALPHA), ("_hidden.json", b"{}"), (".dot.json", b""), ("empty.json", b""), ("latin.json", b"\xe9")]):
        put(tmp_path, name, content, minute)
    found = {os.path.basename(r.file_name): r for r in with_content(listed_files(spark, str(tmp_path))).collect()}
    assert {n: (r.last_write_time.minute, r.size_bytes, r.content) for n, r in found.items()} == {
        "a b#%20.json": (0, len(ALPHA), ALPHA.decode()), "_hidden.json": (1, 2, "{}"), ".dot.json": (2, 0, ""), "empty.json": (3, 0, ""), "latin.json": (4, 1, "�")}


def test_bytes_leave_file_by_file(tmp_path):
    put(tmp_path, "a.json", ALPHA, 1)
    put(tmp_path, "b.json", b"", 2)
    paths = pa.array([str(tmp_path / name) for name in ("a.json", "gone.json", "b.json")])
    assert [part.to_pylist() for part in file_bytes.func(iter([paths]))] == [[ALPHA], [None], [b""]]


def scans(spark):
    written = dt.datetime(2026, 2, 1)
    rows = [("/v/a.json", NIGHTS[0], written, ALPHA), ("/v/b.json", NIGHTS[0], written, BROKEN),
            ("/v/a.json", NIGHTS[1], written, b"{}"), ("/v/b.json", NIGHTS[1], written, BROKEN), ("/v/c.JSON", NIGHTS[1], written, ALPHA), ("/v/d.txt", NIGHTS[1], written, b""),
            ("/v/b.json", NIGHTS[2], dt.datetime(2026, 3, 2), snapshot([page("Beta", [7])]).encode())]
    return spark.createDataFrame(rows, "file_name string, scan_time timestamp_ntz, last_write_time timestamp_ntz, content binary")


EXPECTED = [(NIGHTS[0], "/v/a.json", 1, False, "loaded", 1, 1, 3), (NIGHTS[0], "/v/b.json", 2, False, "failed", 0, 0, 0),
            (NIGHTS[1], "/v/b.json", 2, True, "failed", 0, 0, 0), (NIGHTS[1], "/v/c.JSON", 3, False, "loaded", 1, 1, 3),
            (NIGHTS[2], "/v/b.json", 2, True, "loaded", 1, 0, 1)]


def test_nights_load_new_files_and_retry_failed_ones(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert sorted(map(tuple, run_nights(wh, scans(spark), SMALL).collect())) == EXPECTED
    assert wh.rows("results").filter("name = 'review_differences'").count() == 3


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [4, 8, 11])
def test_stopped_night_ends_as_if_it_had_not(spark, tmp_path, stop_after):
    """Stop after one of the writes of the second night, then start the runs again."""
    made_up = scans(spark)
    wh = Warehouse(spark, str(tmp_path))
    run_nights(wh, made_up.filter(made_up.scan_time == NIGHTS[0]), SMALL)
    stopping, writes = Warehouse(spark, str(tmp_path)), 0
    for name in ("_append", "_write_attempt", "write_run", "append_rows"):
        def write(*args, write=getattr(stopping, name), **kwargs):
            nonlocal writes
            done = write(*args, **kwargs)
            writes += 1
            if writes == stop_after:
                raise Stop
            return done
        setattr(stopping, name, write)
    with pytest.raises(Stop):
        run_nights(stopping, made_up.filter(made_up.scan_time <= NIGHTS[1]), SMALL)
    assert sorted(map(tuple, run_nights(wh, made_up, SMALL).collect())) == EXPECTED
    assert sorted((r.file_log_id, r.review_id) for r in wh.reviews_log().collect()) == [(1, 1), (1, 2), (1, 3), (2, 7), (3, 1), (3, 2), (3, 3)]
    assert sorted(map(tuple, wh.schools().collect())) == [(1, "Alpha"), (2, "Beta")]
