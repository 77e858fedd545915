"""Builders for small made-up drop folders and ledgers used by the loader tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from revtrail import schemas

T0 = dt.datetime(2026, 1, 1, 4, 0, 0)


def review_div(rid, body="Good", overall="4.0", extra=""):
    """One review record in the page markup (made up for the tests)."""
    rid_attr = "" if rid is None else f' data-id="{rid}"'
    return (f'<div class="review"{rid_attr}><h4 class="title">T{rid}</h4>'
            f'<time datetime="2025-05-01T10:00:29"></time><div class="body">{body}</div>'
            f'<span class="rate-overall">{overall}</span>{extra}</div>')


def page(name, ids, error=None, rating="4.50"):
    html = None if ids is None else "".join(review_div(i) for i in ids)
    return ["x", name, "https://example.com/s", "1", rating, "blurb", html, "https://example.com/s", error]


def snapshot(rows) -> str:
    return json.dumps({"scraper": "test", "rows": rows})


def write_tables(spark, files, file_log=(), schools=(), reviews=()) -> str:
    """Write a table folder: ``files`` are (name, minutes after T0, content)."""
    folder = tempfile.mkdtemp(prefix="revtrail-fixture-")
    landing = [(n, None, T0 + dt.timedelta(minutes=m), len(c.encode()), c) for n, m, c in files]
    spark.createDataFrame(landing, schemas.LANDING).write.parquet(os.path.join(folder, "landing_files.parquet"))
    spark.createDataFrame(list(file_log), schemas.FILE_LOG).write.parquet(os.path.join(folder, "file_log.parquet"))
    spark.createDataFrame(list(schools), schemas.SCHOOLS).write.parquet(os.path.join(folder, "schools.parquet"))
    spark.createDataFrame(list(reviews), schemas.REVIEWS_LOG).write.parquet(
        os.path.join(folder, "reviews_log.parquet"))
    return folder
