"""The daily job, night after night, over a folder that changes between the runs.

Each run loads new files, tries those again whose load never finished, and refreshes the
report tables. A run first stores which files it tries, and under which ledger ids. A run
that stops anywhere is started again from that plan, whose every step can be repeated, so
the tables and the log of attempts end up as if it had never stopped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.columns import ts_ntz, utf8_text
from revtrail.operators import ledger
from revtrail.plans.load import _warehouse, load_files, with_stored_reviews
from revtrail.plans.report import build_report
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources.tables import SourceTables, Warehouse

PLANS = "run_time timestamp_ntz, file_name string, last_write_time timestamp_ntz, size_bytes bigint, file_log_id bigint, retried boolean"
# A finished run has one more row, without a file.
ATTEMPTS_LOG = "run_time timestamp_ntz, file_name string, file_log_id bigint, retried boolean, outcome string, status int, enabled int, loaded_reviews bigint"


def files_to_try(file_log: DataFrame, landing: DataFrame) -> DataFrame:
    """Json-named files without a completed ledger row, with the id to load them under.

    A name that has ledger rows is tried again under its largest id; others take new ids in
    arrival order.
    """
    known = file_log.groupBy("file_name").agg(F.max("file_log_id").alias("file_log_id"), F.max("status").alias("best"))
    files = ledger.filter_files(landing).select("file_name", "last_write_time", "size_bytes").join(known, "file_name", "left")
    again = files.filter("best = 0").drop("best").withColumn("retried", F.lit(True))
    new = files.filter("file_log_id is null").select("file_name", "last_write_time", "size_bytes")
    keyed = ledger.assign_keys(new, file_log).select("file_name", "file_log_id")
    return again.unionByName(new.join(keyed, "file_name").withColumn("retried", F.lit(False)))


def run_night(warehouse: Warehouse, landing: DataFrame, s: RunSettings) -> None:
    """One run at ``s.run_time`` over the folder as it is now; nothing if it has finished."""
    now = F.col("run_time") == ts_ntz(s.run_time)
    if not warehouse.rows("run_log", ATTEMPTS_LOG).filter(now).isEmpty():
        return
    planned = warehouse.rows("run_plans", PLANS).filter(now)
    if planned.isEmpty():
        tried = files_to_try(warehouse.file_log(), landing).withColumn("run_time", ts_ntz(s.run_time))
        warehouse.append_rows(tried.coalesce(1), "run_plans")
        planned = warehouse.rows("run_plans", PLANS).filter(now)
    outcome = with_stored_reviews(warehouse, load_files(warehouse, planned, s, landing=landing))
    build_report(warehouse, s)
    log = outcome.join(planned.select("file_log_id", "retried", "run_time"), "file_log_id")
    end = warehouse.spark.range(1).select(ts_ntz(s.run_time).alias("run_time"))
    warehouse.append_rows(log.unionByName(end, allowMissingColumns=True).coalesce(1), "run_log")


def attempts(warehouse: Warehouse) -> DataFrame:
    """One row per run and file that it tried."""
    return warehouse.rows("run_log", ATTEMPTS_LOG).filter("file_name is not null")


def run_nights(warehouse: Warehouse, scans: DataFrame, s: RunSettings = DEFAULT) -> DataFrame:
    """A run for every scan of the folder, in order; ``scans`` has one row per file and scan.

    Returns the log of attempts. Nights that have been run before are passed over.
    """
    nights: list[dt.datetime] = [r[0] for r in scans.select("scan_time").distinct().orderBy("scan_time").collect()]
    for night in nights:
        found = scans.filter(F.col("scan_time") == ts_ntz(night)).select(
            "file_name", "last_write_time", F.octet_length("content").cast("bigint").alias("size_bytes"), utf8_text("content").alias("content"))
        run_night(warehouse, found, replace(s, run_time=night, as_of=night))
    return attempts(warehouse)


def nightly_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job over a vendor's folder as the nightly scans found it."""
    return run_nights(_warehouse(spark, tables_dir, "nightly"), SourceTables(spark, tables_dir).table("folder_scans"))
