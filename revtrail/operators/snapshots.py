"""Eligible snapshots, the history in scope, and the per-school snapshot index.

A *snapshot* of a school is an eligible ledger file in which the school has at least
one history row. Eligible files are enabled and were received within the report
window (``window_months`` calendar months up to ``as_of``, both bounds inclusive); the
load status is not consulted. A school's snapshots are ordered by file id - the load
order - not by received time.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import ts_ntz
from revtrail.session import cut_lineage, join_small, stored


def eligible_snapshots(file_log: DataFrame, as_of: dt.datetime, window_months: int = 12) -> DataFrame:
    """Enabled ledger files received in the window ending at ``as_of``."""
    upper = ts_ntz(as_of)
    lower = F.timestamp_add("MONTH", F.lit(-window_months), upper)
    return file_log.filter((F.col("enabled") == 1) & F.col("received_time").between(lower, upper))


def reviews_in_scope(reviews_log: DataFrame, eligible: DataFrame) -> DataFrame:
    """History rows that belong to eligible files (a semi-join on the small ledger).

    The range of their ids is looked up first, so that the scan skips older files.
    """
    first, last = eligible.agg(F.min("file_log_id"), F.max("file_log_id")).first()
    reviews_log = reviews_log.filter(F.col("file_log_id").between(F.lit(first), F.lit(last)))
    return join_small(reviews_log, eligible.select("file_log_id"), "file_log_id", "left_semi")


def enabled_history(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """History rows of all enabled files, whenever they were received."""
    return join_small(reviews_log, file_log.filter("enabled = 1").select("file_log_id").distinct(), "file_log_id", "left_semi")


def presence(scoped: DataFrame) -> DataFrame:
    """One row per (school, file, review) present, with the number of stored copies.

    The aggregation is keyed on the review id too, so a school holding a large share
    of the history is spread over many tasks; map-side partial aggregation applies.
    """
    return scoped.groupBy("school_id", "file_log_id", "review_id").agg(F.count(F.lit(1)).alias("copies"))


def snapshot_index(present: DataFrame) -> DataFrame:
    """One row per school snapshot: totals, position and the previous snapshot.

    Columns: school_id, file_log_id, total_reviews (history rows), n_ids (distinct
    review ids), idx (1-based position in file-id order), n_snapshots,
    prev_file_log_id, prev_total_reviews, prev_n_ids. The window runs over this small
    table, whose size is bounded by schools x files, not by the number of reviews.
    """
    counts = present.groupBy("school_id", "file_log_id").agg(
        F.sum("copies").cast("bigint").alias("total_reviews"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
    )
    w = Window.partitionBy("school_id").orderBy("file_log_id")
    return (
        counts.withColumn("idx", F.row_number().over(w).cast("bigint"))
        .withColumn("n_snapshots", F.count(F.lit(1)).over(Window.partitionBy("school_id")).cast("bigint"))
        .withColumn("prev_file_log_id", F.lag("file_log_id").over(w))
        .withColumn("prev_total_reviews", F.lag("total_reviews").over(w))
        .withColumn("prev_n_ids", F.lag("n_ids").over(w))
    )


def snapshot_counts(index: DataFrame) -> DataFrame:
    return index.select("school_id", "file_log_id", "total_reviews")


def snapshot_pairs(index: DataFrame) -> DataFrame:
    return index.select("school_id", "file_log_id", "total_reviews", "prev_file_log_id", "prev_total_reviews")


def label_report(index: DataFrame, schools: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per-school snapshot counts with school name and received time (inner joins)."""
    out = join_small(index, eligible.select("file_log_id", "received_time"), "file_log_id")
    out = join_small(out, schools.select("school_id", "school_name"), "school_id")
    return out.select("school_id", "school_name", "file_log_id", "received_time", "total_reviews")


class Scope:
    """The history in the report window, with its presence table and snapshot index.

    With ``persist`` the presence table is written to the shared folder first, so that the
    history is scanned and shuffled once for several results. Unlike a cached table, its
    later shuffles are sized by what they hold.
    """

    def __init__(self, file_log: DataFrame, reviews_log: DataFrame, as_of: dt.datetime,
                 window_months: int = 12, persist: bool = False):
        self.eligible = eligible_snapshots(file_log, as_of, window_months)
        self.history = reviews_in_scope(reviews_log, self.eligible)
        self.present = presence(self.history.select("school_id", "file_log_id", "review_id"))
        if persist:
            self.present = stored(self.present, "presence")
        self.index = snapshot_index(self.present)

    @cached_property
    def stored_index(self) -> DataFrame:
        """The index, written once to the shared folder. Counting it and joining it
        several times then costs no further pass over the history."""
        return cut_lineage(self.index)
