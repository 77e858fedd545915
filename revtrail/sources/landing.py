"""The drop folder: listing, snapshot documents, their rows and cells, previews.

A drop folder is represented as a *landing* DataFrame with one row per file:
``file_name, creation_time, last_write_time, size_bytes, content``. It comes either
from a real folder (``read_drop_folder``, Spark's ``binaryFile`` source) or from a
stored landing table. Snapshot documents are parsed in Arrow-batched tasks, which turn each
file into its verdict and its pages; naming cells happens in Spark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revtrail import schemas
from revtrail.functions.columns import json_named, name_key, utf8_text
from revtrail.functions.snapshot_json import PIECE, parse_snapshot_batches


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A real drop folder as a landing DataFrame (not recursive; creation time null).

    Spark's file listing skips zero-byte files and names starting with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.col("path").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("creation_time"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_write_time"),
        F.col("length").cast("bigint").alias("size_bytes"),
        utf8_text("content").alias("content"),
    )


def list_files(landing: DataFrame) -> DataFrame:
    """The drop folder as a table of names and times; content is not read."""
    return landing.select("file_name", "creation_time", "last_write_time")


def json_files(landing: DataFrame, needle: str = ".json") -> DataFrame:
    return landing.filter(json_named("file_name", needle))


def in_pieces(landing: DataFrame, size: int = PIECE) -> DataFrame:
    """``landing`` with the content of a large file cut into several rows, one after the
    other, as bytes; ``more`` is true in all but a file's last row."""
    last = F.floor(F.coalesce(F.octet_length("content"), F.lit(0)) / size).cast("int")
    cut = landing.withColumn("content", F.col("content").cast("binary")).withColumn("_piece", F.explode(F.sequence(F.lit(0), last)))
    return cut.withColumns({"content": F.substring("content", F.col("_piece") * size + 1, F.lit(size)), "more": F.col("_piece") < last}).drop("_piece")


def parse_documents(landing: DataFrame, partitions: int | None = None, with_rows: bool = False) -> DataFrame:
    """Parse each file's content as one snapshot document.

    Output: the landing columns without ``content`` plus ``parse_ok`` (content is one
    JSON object), ``blank`` (content empty or white space) and ``row_count``. With
    ``with_rows`` every element of a readable file's rows follows as a row of its own, with
    its 0-based ``position`` and its ``cells`` as text; a file's own row has no position.
    Files are spread over ``partitions`` tasks by name first, since a stored landing table
    may hold many files in one split. They reach the tasks' Python in pieces.
    """
    if partitions:
        landing = landing.repartition(partitions, "file_name")
    out_schema = StructType([f for f in landing.schema.fields if f.name != "content"]
                            + schemas.PARSED_DOCUMENT.fields)
    return in_pieces(landing).mapInArrow(partial(parse_snapshot_batches, content_col="content", with_rows=with_rows), out_schema)


def parsed_files(parsed: DataFrame) -> DataFrame:
    """The rows of ``parsed`` that stand for files, without those of their elements."""
    return parsed.filter(F.col("position").isNull()).drop("position", "cells")


def read_snapshots(parsed: DataFrame) -> DataFrame:
    """Whether each json-named file parses as one object, and how many rows it holds."""
    return parsed_files(parsed).select("file_name", "parse_ok", "row_count")


def corrupt_files(parsed: DataFrame) -> DataFrame:
    """Json-named files that cannot be read as a snapshot document, with a reason."""
    bad = parsed_files(parsed).filter(~F.col("parse_ok"))
    return bad.select("file_name", "size_bytes",
                      F.when(F.col("blank"), F.lit("empty")).otherwise(F.lit("invalid")).alias("reason"))


def explode_snapshot_rows(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per element of ``rows`` with its 0-based position and cells, from documents
    that were parsed with their rows."""
    keys = keys or ["file_name"]
    return parsed.filter(F.col("position").isNotNull()).select(*keys, "position", "cells")


def project_cells(rows: DataFrame, keys: list[str] | None = None, blurb_length: int = 200) -> DataFrame:
    """Name cells 1 to 8; a cell past the element's end is null; the rating blurb
    (cell 5) keeps its first ``blurb_length`` characters."""
    keys = keys or ["file_name"]
    cells = []
    for i, name in enumerate(schemas.CELL_NAMES, start=1):
        c = F.get(F.col("cells"), i)
        if name == "rating_content":
            c = F.substring(c, 1, blurb_length)
        cells.append(c.alias(name))
    return rows.select(*keys, "position", *cells)


def named_stage_rows(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Pages that carry a school name (an empty name passes; errors are not consulted)."""
    keys = keys or ["file_name"]
    return pages.filter(F.col("school_name").isNotNull()).select(*keys, "position", "school_name", "reviews_html")


def preview_snapshot(parsed: DataFrame, school_name: str | None, cut: int = 200,
                     file_name: str | None = None) -> DataFrame:
    """One raw snapshot's pages without loading it, optionally for one school.

    ``parsed`` has the documents with their rows. The file defaults to the latest readable one with rows (by write time, ties to the
    larger name). Every cell but the HTML is cut to ``cut`` characters.
    """
    if file_name is None:
        pick = (parsed.filter(F.col("parse_ok") & (F.col("row_count") > 0))
                .orderBy(F.col("last_write_time").desc(), F.col("file_name").desc())
                .select("file_name").limit(1).collect())
        file_name = pick[0][0] if pick else None
    one = parsed.filter(F.col("file_name") == F.lit(file_name))
    pages = project_cells(explode_snapshot_rows(one), blurb_length=1 << 30)
    if school_name is not None:
        pages = pages.filter(name_key("school_name") == name_key(F.lit(school_name)))
    cols = [F.col(c) if c == "reviews_html" else F.substring(F.col(c), 1, cut).alias(c) for c in schemas.CELL_NAMES]
    return pages.select("position", *cols)
