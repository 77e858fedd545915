"""Monitoring views used to follow loads: row counts, widths, lineage, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import id_list


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def name_length_profile(columns: dict[str, DataFrame]) -> DataFrame:
    """Longest value per ``table.column`` in code points, trailing blanks not counted.

    ``columns`` maps a profile label to a one-column frame.
    """
    parts = []
    for label, df in columns.items():
        c = df.columns[0]
        parts.append(df.agg(F.max(F.char_length(F.rtrim(F.col(c)))).cast("bigint").alias("max_length"))
                     .select(F.lit(label).alias("column_name"), "max_length"))
    return reduce(DataFrame.unionByName, parts)


def stage_id_range(reviews_log: DataFrame) -> DataFrame:
    """First and last stage id per loaded file, and how many distinct stage ids."""
    return reviews_log.groupBy("file_log_id").agg(
        F.min("stage_id").alias("first_stage_id"),
        F.max("stage_id").alias("last_stage_id"),
        F.count_distinct("stage_id").cast("bigint").alias("stage_ids"),
    )


def review_id_list(reviews_log: DataFrame) -> DataFrame:
    """A school's distinct review ids in one file as one ascending, comma-separated text."""
    return reviews_log.groupBy("school_id", "file_log_id").agg(
        id_list(F.collect_set("review_id")).alias("review_ids"))


def lookup_reviews(reviews_log: DataFrame, school_id: int, file_log_id: int | None = None) -> DataFrame:
    """History rows of one school in one file (the school's latest file by default)."""
    rows = reviews_log.filter(F.col("school_id") == school_id)
    if file_log_id is None:
        top = rows.agg(F.max("file_log_id")).collect()[0][0]
        file_log_id = -1 if top is None else int(top)
    return rows.filter(F.col("file_log_id") == file_log_id)


def sample_stage(table: DataFrame, k: int = 100) -> DataFrame:
    """Any ``k`` rows of a stored table, for a quick look."""
    return table.limit(k)
