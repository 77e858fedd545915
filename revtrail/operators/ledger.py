"""The load ledger: pending files, key assignment, registration, flags and repairs.

The ledger holds one row per registration of a file (a name can be registered more
than once). It is small - one row per snapshot file - so windows over it without a
partition key run on a bounded table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail import schemas
from revtrail.functions.columns import json_named, ts_ntz
from revtrail.session import join_small

LEDGER = schemas.FILE_LOG_COLUMNS


def filter_files(files: DataFrame, needle: str = ".json", after: dt.datetime | None = None) -> DataFrame:
    """Listed files whose name contains ``needle`` (ignoring case), written after ``after``."""
    out = files.filter(json_named("file_name", needle))
    if after is not None:
        out = out.filter(F.col("last_write_time") > ts_ntz(after))
    return out


def pending_files(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Json-named listed files with no completed ledger row of exactly the same name."""
    done = file_log.filter(F.col("status") == 1).select("file_name")
    return join_small(filter_files(files), done, "file_name", "left_anti")


def already_registered(pending: DataFrame, file_log: DataFrame) -> DataFrame:
    """Pending files whose exact name has any ledger row; the loader skips them."""
    return pending.select("file_name").join(
        file_log.select("file_name", "file_log_id", "status", "enabled"), "file_name")


def arrival_order(files: DataFrame) -> DataFrame:
    """Files oldest first (ties by name), with their 1-based position."""
    w = Window.orderBy("last_write_time", "file_name")
    return files.select("file_name", "last_write_time", F.row_number().over(w).cast("bigint").alias("position"))


def unregistered(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Json-named files with no ledger row of the same name in any status."""
    return join_small(filter_files(files), file_log.select("file_name"), "file_name", "left_anti")


def assign_keys(new_files: DataFrame, file_log: DataFrame) -> DataFrame:
    """New ledger ids after the current largest, in arrival order."""
    top = largest_file_id(file_log)
    return arrival_order(new_files).select(
        "file_name", "last_write_time", (F.lit(top) + F.col("position")).cast("bigint").alias("file_log_id"))


def largest_file_id(file_log: DataFrame) -> int:
    """The largest ledger id so far (0 for an empty ledger); a single scalar."""
    return int(file_log.agg(F.max("file_log_id")).collect()[0][0] or 0)


def register_files(keyed: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows for newly found files: status 0, enabled 0, processed now."""
    return keyed.select(
        F.col("file_log_id").cast("bigint"),
        "file_name",
        ts_ntz(now).alias("processed_date"),
        F.col("last_write_time").alias("received_time"),
        F.lit(0).cast("int").alias("status"),
        F.lit(0).cast("int").alias("enabled"),
    )


def file_loaded_totals(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """History rows per ledger row (0 when none)."""
    per = reviews_log.groupBy("file_log_id").agg(F.count(F.lit(1)).cast("bigint").alias("loaded_reviews"))
    return (file_log.select("file_log_id", "file_name").join(per, "file_log_id", "left")
            .select("file_log_id", "file_name", F.coalesce("loaded_reviews", F.lit(0)).cast("bigint").alias(
                "loaded_reviews")))


def volume_gate(file_log: DataFrame, reviews_log: DataFrame, min_reviews: int) -> DataFrame:
    """Enabled flag of each completed file from its loaded history rows.

    A completed file without history rows is taken as one without stage rows and is
    enabled; otherwise it is enabled unless it loaded fewer than ``min_reviews``.
    """
    totals = file_loaded_totals(file_log.filter(F.col("status") == 1), reviews_log)
    n = F.col("loaded_reviews")
    return totals.select("file_log_id", "loaded_reviews",
                         F.when((n > 0) & (n < min_reviews), 0).otherwise(1).cast("int").alias("enabled"))


def enable_completed(file_log: DataFrame) -> DataFrame:
    """Every completed file is enabled; other rows keep their flag."""
    return file_log.withColumn(
        "enabled", F.when(F.col("status") == 1, F.lit(1)).otherwise(F.col("enabled")).cast("int")).select(*LEDGER)


def disable_low_volume(file_log: DataFrame, reviews_log: DataFrame, min_reviews: int) -> DataFrame:
    """Files with history rows but fewer than ``min_reviews`` are disabled."""
    per = reviews_log.groupBy("file_log_id").agg(F.count(F.lit(1)).alias("_n"))
    out = file_log.join(per, "file_log_id", "left")
    low = F.col("_n").isNotNull() & (F.col("_n") < min_reviews)
    return out.withColumn("enabled", F.when(low, F.lit(0)).otherwise(F.col("enabled")).cast("int")).select(*LEDGER)


def repair_ledger_flags(file_log: DataFrame, reviews_log: DataFrame, min_reviews: int) -> DataFrame:
    """Enable completed files, then disable low-volume ones."""
    return disable_low_volume(enable_completed(file_log), reviews_log, min_reviews)


def late_files(file_log: DataFrame) -> DataFrame:
    """Ledger files received before a file that was loaded ahead of them."""
    w = Window.orderBy("file_log_id").rowsBetween(Window.unboundedPreceding, -1)
    out = file_log.withColumn("newest_earlier_received", F.max("received_time").over(w))
    out = out.filter(F.col("received_time") < F.col("newest_earlier_received"))
    return out.select("file_log_id", "file_name", "received_time", "newest_earlier_received",
                      F.timestamp_diff("DAY", F.col("received_time"), F.col("newest_earlier_received"))
                      .cast("bigint").alias("days_late"))


def duplicate_ledger_names(file_log: DataFrame) -> DataFrame:
    """File names registered more than once."""
    return (file_log.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("registrations"),
        F.sort_array(F.collect_list("file_log_id")).alias("file_log_ids"),
        F.sum(F.when(F.col("status") == 1, 1).otherwise(0)).cast("bigint").alias("completed"),
    ).filter(F.col("registrations") >= 2))


def snapshot_volume_trend(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """Loaded totals of completed files against the previous completed file."""
    done = file_log.filter(F.col("status") == 1)
    totals = file_loaded_totals(done, reviews_log)
    out = done.select("file_log_id", "received_time", "enabled").join(totals.drop("file_name"), "file_log_id")
    w = Window.orderBy("file_log_id")
    out = out.withColumn("prev_loaded_reviews", F.lag("loaded_reviews").over(w))
    prev = F.col("prev_loaded_reviews")
    return out.select("file_log_id", "received_time", "enabled", "loaded_reviews", "prev_loaded_reviews",
                      F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
                      .otherwise(F.col("loaded_reviews").cast("double") / prev).alias("ratio"))


def calibrate_min_reviews(file_log: DataFrame, reviews_log: DataFrame, share: float = 0.97) -> DataFrame:
    """Gate threshold as ``share`` of the first completed file that holds history."""
    per = reviews_log.groupBy("file_log_id").agg(F.count(F.lit(1)).cast("bigint").alias("reference_total"))
    ref = file_log.filter(F.col("status") == 1).select("file_log_id").join(per, "file_log_id")
    first = ref.orderBy("file_log_id").limit(1)
    # ceil of share x total, computed on integers so that 97% of 5282 gives 5124 exactly
    pct = int(round(share * 100))
    return first.select(
        F.col("file_log_id").alias("reference_file_log_id"), "reference_total",
        ((F.col("reference_total") * pct + 99) / 100).cast("bigint").alias("min_reviews"),
    )


def latest_loads(file_log: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most recent loads, newest processing time first, with position."""
    top = file_log.orderBy(F.col("processed_date").desc(), F.col("file_log_id").desc()).limit(k)
    w = Window.orderBy(F.col("processed_date").desc(), F.col("file_log_id").desc())
    return top.select("file_log_id", "file_name", "processed_date", "status", "enabled",
                      F.row_number().over(w).cast("bigint").alias("position"))


def ledger_versions(file_log: DataFrame, repaired_at: dt.datetime) -> DataFrame:
    """The ledger as versions that hold from a time on, after a repair of its flags.

    A row holds from its processing time. The repair enables completed files; each row that
    it changes gets one more version, and none is overwritten.
    """
    given = file_log.select(*LEDGER, F.col("processed_date").alias("holds_from"))
    before = given.filter(F.col("holds_from") <= ts_ntz(repaired_at))
    changed = enable_completed(before.filter("not (enabled <=> 1)")).filter("enabled = 1")
    return given.unionByName(changed.withColumn("holds_from", ts_ntz(repaired_at)))


def ledger_as_known(versions: DataFrame, known_at: dt.datetime) -> DataFrame:
    """The latest version of each file id that held at a time."""
    held = versions.filter(F.col("holds_from") <= ts_ntz(known_at))
    return held.groupBy("file_log_id").agg(F.max_by(F.struct(*LEDGER), "holds_from").alias("row")).select("row.*")
