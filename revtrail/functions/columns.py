"""Built-in column expressions shared by the operators (all JVM-side)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.session import join_small


def utf8_text(name: str) -> Column:
    """Bytes as text; bytes that are not UTF-8 give U+FFFD alone, which no document is."""
    return F.coalesce(F.try_validate_utf8(F.col(name).cast("string")), F.when(F.col(name).isNotNull(), F.lit("\ufffd")))


def ts_ntz(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def name_key(col: Column | str) -> Column:
    """Matching key of a school name: upper case, trailing blanks removed.

    Leading blanks and accents still count; the key treats names as equal the way
    the dimension's uniqueness rule does.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def json_named(col: Column | str, needle: str = ".json") -> Column:
    """True when a file name contains ``needle`` anywhere, ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.instr(F.lower(c), needle.lower()) > 0


def id_list(ids: Column) -> Column:
    """Join an array of ids ascending by number with ', '; an empty list is null."""
    return F.nullif(F.array_join(F.sort_array(F.array_distinct(ids)), ", "), F.lit(""))


def number_rows(df: DataFrame, bucket: str, order: list[str], name: str) -> DataFrame:
    """Number rows 1, 2, ... in order of (``bucket``, *``order``) without funnelling the
    table through one task: rows are numbered within their bucket, then shifted by the
    running total of earlier buckets, computed on the small per-bucket count table."""
    per = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per.select(
        bucket,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    w = Window.partitionBy(bucket).orderBy(*order)
    return (
        join_small(df, offsets, bucket)
        .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("bigint"))
        .drop("_offset")
    )
