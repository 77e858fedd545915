"""Packaged jobs over the drop folder and the steps of a load.

Each takes a SparkSession and a folder of tables (``landing_files`` is the drop
folder). Jobs that write (registration, schools, stage, rejects, quarantine, history)
write to a fresh run folder under the session's shared checkpoint folder, layered over
the given tables, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail import schemas
from revtrail.functions.columns import ts_ntz
from revtrail.operators import ledger, markup, schools as school_ops
from revtrail.operators.extraction import extract_reviews as _extract, extract_reviews_sql as _extract_sql
from revtrail.operators.review_keys import enforce_review_keys as _enforce
from revtrail.plans.load import _ordered_pages, _warehouse, load_files
from revtrail.session import cut_lineage, join_small
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources import landing as drop
from revtrail.sources.tables import SourceTables, new_token


def _parsed(spark: SparkSession, tables_dir: str, with_rows: bool = False) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return drop.parse_documents(drop.json_files(t.landing_files()), spark.sparkContext.defaultParallelism, with_rows)


def _pages(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    rows = drop.explode_snapshot_rows(_parsed(spark, tables_dir, with_rows=True))
    return drop.project_cells(rows, blurb_length=s.blurb_length)


def _new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Json-named files with no ledger row of their name, with their new ids."""
    t = SourceTables(spark, tables_dir)
    new = ledger.unregistered(t.landing_files(), t.file_log())
    return new.join(ledger.assign_keys(new, t.file_log()).select("file_name", "file_log_id"), "file_name")


def _new_pages(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Pages of readable new files, with file name, id and first-appearance order."""
    keyed = _new_files(spark, tables_dir)
    parsed = drop.parse_documents(keyed, spark.sparkContext.defaultParallelism, with_rows=True)
    rows = drop.explode_snapshot_rows(parsed, keys=["file_name", "file_log_id"])
    pages = drop.project_cells(rows, keys=["file_name", "file_log_id"], blurb_length=s.blurb_length)
    return pages.withColumn("order", F.struct("file_log_id", "position"))


# -- the drop folder ------------------------------------------------------------------

def list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop folder as names and times."""
    return drop.list_files(SourceTables(spark, tables_dir).landing_files())


def filter_files(spark: SparkSession, tables_dir: str, needle: str = ".json",
                 after: str = "2026-05-06 05:00:00") -> DataFrame:
    """Listed files by name text and write time."""
    files = drop.list_files(SourceTables(spark, tables_dir).landing_files())
    return ledger.filter_files(files, needle, dt.datetime.fromisoformat(after)).select("file_name", "last_write_time")


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each json-named file parses, and its row count."""
    return drop.read_snapshots(_parsed(spark, tables_dir))


def corrupt_files(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Quarantine unreadable json-named files; the names are kept in the warehouse's
    quarantine table so that later runs can report them."""
    wh = _warehouse(spark, tables_dir, "quarantine")
    bad = cut_lineage(drop.corrupt_files(_parsed(spark, tables_dir)))
    wh.append_quarantine(bad.withColumn("found_at", ts_ntz(s.run_time)))
    return wh.quarantine().select("file_name", "size_bytes", "reason")


def explode_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each readable file's rows."""
    return drop.explode_snapshot_rows(_parsed(spark, tables_dir, with_rows=True))


def project_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named cells 1 to 8 of every snapshot row."""
    return _pages(spark, tables_dir)


def named_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that carry a school name."""
    return drop.named_stage_rows(_pages(spark, tables_dir))


def preview_snapshot(spark: SparkSession, tables_dir: str, school_id: int = 1, s: RunSettings = DEFAULT) -> DataFrame:
    """Preview the latest readable snapshot for the school with ``school_id``."""
    t = SourceTables(spark, tables_dir)
    name = t.schools().filter(F.col("school_id") == school_id).select("school_name").collect()
    school = name[0][0] if name else None
    pages = drop.preview_snapshot(_parsed(spark, tables_dir, with_rows=True), school, s.preview_length)
    return pages if school is not None else pages.limit(0)


def extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews from every page's HTML."""
    return _extract(_pages(spark, tables_dir), keys=["file_name", "position"])


def extract_reviews_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same extraction through the SQL table function."""
    view = "snapshot_pages"
    _pages(spark, tables_dir).select("file_name", "position", "reviews_html").createOrReplaceTempView(view)
    return _extract_sql(spark, view, keys=["file_name", "position"])


def markup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which markup of review records appears or vanishes from file to file."""
    files = SourceTables(spark, tables_dir).landing_files().select("file_name", "last_write_time")
    return markup.markup_drift(_pages(spark, tables_dir), files)


# -- schools ---------------------------------------------------------------------------

def resolve_school_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School id of each named page, by name key."""
    t = SourceTables(spark, tables_dir)
    out = school_ops.resolve_school_ids(_pages(spark, tables_dir), t.schools())
    return out.select("file_name", "position", "school_name", "school_id")


def school_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each school on the pages, with ids and counts."""
    t = SourceTables(spark, tables_dir)
    return school_ops.school_name_variants(_pages(spark, tables_dir), t.schools())


def conform_table(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Candidate school names from new files with a verdict."""
    t = SourceTables(spark, tables_dir)
    return school_ops.conform_table(_new_pages(spark, tables_dir, s), t.schools(), s.max_name_length)


def upsert_schools(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Insert unseen names from new files' pages and return the inserted rows."""
    wh = _warehouse(spark, tables_dir, "schools")
    fresh = cut_lineage(school_ops.new_schools(_new_pages(spark, tables_dir, s), wh.schools(), s.max_name_length))
    wh.append_schools(fresh.select("school_id", "school_name"))
    return fresh.select("school_id", "school_name")


# -- steps of a load ---------------------------------------------------------------------

def enforce_review_keys(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Page verdicts for new files; rejected pages are kept in a rejects table."""
    wh = _warehouse(spark, tables_dir, "keys")
    pages = _new_pages(spark, tables_dir, s)
    fit = pages.filter(F.col("school_name").isNotNull() & (F.char_length("school_name") <= s.max_name_length))
    fit = fit.withColumn("name_key", F.upper(F.rtrim("school_name")))
    records = _extract(fit, keys=["file_name", "file_log_id", "position", "name_key"])
    verdicts = cut_lineage(_enforce(records, ["file_name", "file_log_id", "name_key"]))
    rejects = verdicts.filter(~F.col("accepted")).select(
        "file_log_id", F.lit(None).cast("bigint").alias("stage_id"), "position", "reason")
    ids = [int(r[0]) for r in verdicts.select("file_log_id").distinct().collect()]
    attempt = new_token()
    wh.write_rejects(rejects, attempt)
    wh.commit_attempt(ids, attempt)
    return verdicts.select("file_name", "position", "records", "accepted", "reason")


def register_files(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Register new files in the ledger (status 0, enabled 0) and return those rows."""
    wh = _warehouse(spark, tables_dir, "register")
    rows = cut_lineage(ledger.register_files(
        _new_files(spark, tables_dir).select("file_name", "last_write_time", "file_log_id"), s.run_time))
    wh.append_file_log(rows)
    return rows


def stage_snapshots(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Stage rows of new files, written to the stage table (replacing the same ids)."""
    wh = _warehouse(spark, tables_dir, "stage")
    keyed = _new_files(spark, tables_dir)
    ids = [int(r[0]) for r in keyed.select("file_log_id").collect()]
    parsed = drop.parse_documents(keyed, spark.sparkContext.defaultParallelism, with_rows=True)
    pages = cut_lineage(_ordered_pages(parsed, wh.last_stage_id(excluding=ids), s.blurb_length)
                        .withColumn("loaded_reviews", F.lit(0).cast("bigint")))
    attempt = new_token()
    wh.write_stage(pages, attempt)
    wh.commit_attempt(ids, attempt)
    return wh.stage().select(*[f.name for f in schemas.STAGE.fields])


def _loaded(spark: SparkSession, tables_dir: str, purpose: str, s: RunSettings):
    wh = _warehouse(spark, tables_dir, purpose)
    outcome = load_files(wh, _new_files(spark, tables_dir).drop("content"), s, landing=wh.landing_files())
    return wh, outcome


def stage_loaded_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews loaded from each page of newly loaded files."""
    wh, outcome = _loaded(spark, tables_dir, "load", s)
    names = outcome.select("file_log_id", "file_name")
    return join_small(wh.stage(), names, "file_log_id").select("file_name", "position", "loaded_reviews")


def complete_files(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Load new files; each readable one is completed as its load's last write."""
    wh, outcome = _loaded(spark, tables_dir, "load", s)
    ids = outcome.select("file_log_id")
    return join_small(wh.file_log(), ids, "file_log_id", "left_semi").select("file_log_id", "file_name", "status")


def append_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Load new files and return the history rows appended for them."""
    wh, outcome = _loaded(spark, tables_dir, "load", s)
    ids = outcome.select("file_log_id")
    return join_small(wh.reviews_log(), ids, "file_log_id", "left_semi")
