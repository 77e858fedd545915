"""The daily run: ingest pending snapshot files, then recompute the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.plans.load import _warehouse, run_ingest
from revtrail.plans.report import build_report
from revtrail.session import cut_lineage
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources.tables import Warehouse


def run_daily(warehouse: Warehouse, s: RunSettings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Ingest the drop folder into ``warehouse``, then rewrite the report tables.

    Returns (ingest outcome, report). New files take ids above all existing ones, so a
    school's new snapshots follow its earlier ones even when received earlier.
    """
    outcome = run_ingest(warehouse, warehouse.landing_files(), s)
    report, _, _ = build_report(warehouse, s)
    return outcome, cut_lineage(report)


def ingest_then_report(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """The daily ingest followed by the differences report over the updated tables."""
    _, report = run_daily(_warehouse(spark, tables_dir, "daily"), s)
    return report
