"""Packaged report and monitoring jobs over a folder of tables.

Each function takes a SparkSession and the folder holding ``landing_files``,
``file_log``, ``schools`` and ``reviews_log`` as ``<name>.parquet``, and returns a
DataFrame. Settings (report window, threshold) come from ``revtrail.settings``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.columns import ts_ntz
from revtrail.operators import changes, history, ledger, lifetimes, monitor, review_texts, schools, sketches, snapshots, volume_levels as levels
from revtrail.session import fresh_run_dir
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources.tables import SourceTables, Warehouse, scan_table as _scan


def _scope(t: SourceTables, s: RunSettings, reviews_log: DataFrame | None = None) -> snapshots.Scope:
    return snapshots.Scope(t.file_log(), t.reviews_log() if reviews_log is None else reviews_log,
                           s.as_of, s.window_months)


# -- window and counts ---------------------------------------------------------------

def eligible_snapshots(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Enabled ledger files received within the report window."""
    return snapshots.eligible_snapshots(SourceTables(spark, tables_dir).file_log(), s.as_of, s.window_months)


def reviews_in_scope(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """History rows of eligible files (ids only)."""
    sc = _scope(SourceTables(spark, tables_dir), s)
    return sc.history.select("file_log_id", "stage_id", "school_id", "review_id")


def snapshot_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """History rows per school and eligible file that holds any."""
    return snapshots.snapshot_counts(_scope(SourceTables(spark, tables_dir), s).index)


def snapshot_pairs(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Each school snapshot with the previous one and its count."""
    return snapshots.snapshot_pairs(_scope(SourceTables(spark, tables_dir), s).index)


def label_report(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Snapshot counts with school name and received time."""
    t = SourceTables(spark, tables_dir)
    sc = _scope(t, s)
    return snapshots.label_report(sc.index, t.schools(), sc.eligible)


# -- differences ---------------------------------------------------------------------

def differences(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """The count-gated differences report (read-only; see ``plans.report`` for writes)."""
    t = SourceTables(spark, tables_dir)
    return changes.differences_report(_scope(t, s), t.schools())


def full_differences(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """The differences report listing both additions and deletions."""
    t = SourceTables(spark, tables_dir)
    return changes.differences_report(_scope(t, s), t.schools(), gated=False)


def school_report(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT,
                  school_id: int = 1) -> DataFrame:
    """The report for one school; the filter reaches the history scan, and since each
    school's diff depends only on its own rows the result equals the full report's."""
    t = SourceTables(spark, tables_dir)
    hist = t.reviews_log().filter(F.col("school_id") == school_id)
    schools = t.schools().filter(F.col("school_id") == school_id)
    return changes.differences_report(_scope(t, s, hist), schools)


def ordered_report(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """The differences report with its position in (school, file) order."""
    return changes.ordered_report(differences(spark, tables_dir, s))


def added_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews that appeared where the school's count held or rose."""
    return changes.added_reviews(_scope(SourceTables(spark, tables_dir), s))


def deleted_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews that vanished where the school's count fell, on the later file."""
    return changes.deleted_reviews(_scope(SourceTables(spark, tables_dir), s))


def baseline_snapshots(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Each school's first snapshot in the window with all its ids."""
    return changes.baseline_snapshots(_scope(SourceTables(spark, tables_dir), s))


def count_drops(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Numbered falls in a school's review count between snapshots."""
    return changes.count_drops(_scope(SourceTables(spark, tables_dir), s).index)


def missing_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews lost in each count fall, with text and ratings."""
    return changes.missing_reviews(_scope(SourceTables(spark, tables_dir), s))


def review_changes(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Row-level additions and deletions between snapshots, ungated."""
    return changes.review_changes(_scope(SourceTables(spark, tables_dir), s))


def gated_changes_audit(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Per snapshot pair, the additions and deletions gating hides."""
    return changes.gated_changes_audit(_scope(SourceTables(spark, tables_dir), s))


# -- history beyond the report -------------------------------------------------------

def returning_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews that came back after being absent."""
    return history.returning_reviews(_scope(SourceTables(spark, tables_dir), s))


def review_presence_spans(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Runs of consecutive snapshots that hold each review."""
    return history.review_presence_spans(_scope(SourceTables(spark, tables_dir), s))


def review_edits(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reviews whose text or ratings changed between snapshots."""
    return history.review_edits(_scope(SourceTables(spark, tables_dir), s))


def school_snapshot_gaps(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Snapshots a school is missing from between two it appears in."""
    return history.school_snapshot_gaps(_scope(SourceTables(spark, tables_dir), s))


def rating_drift(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Mean overall rating of each school snapshot against the previous one."""
    return history.rating_drift(_scope(SourceTables(spark, tables_dir), s))


def school_activity_summary(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Each school's presence and size over the window."""
    t = SourceTables(spark, tables_dir)
    return history.school_activity_summary(_scope(t, s), t.schools())


def deleted_rating_profile(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Rating of reviews lost in falls against those still shown."""
    sc = _scope(SourceTables(spark, tables_dir), s)
    return history.deleted_rating_profile(changes.missing_reviews(sc), sc)


def approx_distinct_reviews(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Estimated distinct reviews per school over the window."""
    return sketches.approx_distinct_reviews(_scope(SourceTables(spark, tables_dir), s))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Estimated median and 90th percentile rating per school."""
    return sketches.approx_rating_quantiles(_scope(SourceTables(spark, tables_dir), s))


# -- ledger views ----------------------------------------------------------------------

def file_loaded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per ledger row."""
    t = SourceTables(spark, tables_dir)
    return ledger.file_loaded_totals(t.file_log(), t.reviews_log())


def volume_gate(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Enabled flag of each completed file from its loaded volume."""
    t = SourceTables(spark, tables_dir)
    return ledger.volume_gate(t.file_log(), t.reviews_log(), s.min_reviews)


def _write_flags(spark: SparkSession, tables_dir: str, repair) -> DataFrame:
    """Apply a ledger repair and write the flags back as a new ledger version.

    The repaired rows are checkpointed before the ledger they derive from is appended
    to; the returned frame is the ledger as now stored."""
    from revtrail.plans.load import _warehouse
    from revtrail.session import cut_lineage

    wh = _warehouse(spark, tables_dir, "flags")
    fixed = cut_lineage(repair(wh.file_log(), wh.reviews_log()))
    wh.append_file_log(fixed)
    return wh.file_log()


def enable_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enable every completed file and store the flags."""
    return _write_flags(spark, tables_dir, lambda fl, rl: ledger.enable_completed(fl))


def disable_low_volume(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Disable files below the threshold and store the flags."""
    return _write_flags(spark, tables_dir, lambda fl, rl: ledger.disable_low_volume(fl, rl, s.min_reviews))


def repair_ledger_flags(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Enable completed files, then disable low-volume ones; store the flags."""
    return _write_flags(spark, tables_dir, lambda fl, rl: ledger.repair_ledger_flags(fl, rl, s.min_reviews))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger files received before a file loaded ahead of them."""
    return ledger.late_files(SourceTables(spark, tables_dir).file_log())


def duplicate_ledger_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names registered more than once."""
    return ledger.duplicate_ledger_names(SourceTables(spark, tables_dir).file_log())


def snapshot_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded totals of completed files against the previous one."""
    t = SourceTables(spark, tables_dir)
    return ledger.snapshot_volume_trend(t.file_log(), t.reviews_log())


def calibrate_min_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-gate threshold from the first complete snapshot."""
    t = SourceTables(spark, tables_dir)
    return ledger.calibrate_min_reviews(t.file_log(), t.reviews_log())


def latest_loads(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The most recent loads, newest first."""
    return ledger.latest_loads(SourceTables(spark, tables_dir).file_log(), k)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Json-named drop-folder files with no completed load."""
    t = SourceTables(spark, tables_dir)
    return ledger.pending_files(t.landing_files(), t.file_log()).select("file_name", "last_write_time")


def already_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files whose name the ledger already holds."""
    t = SourceTables(spark, tables_dir)
    return ledger.already_registered(ledger.pending_files(t.landing_files(), t.file_log()), t.file_log())


def arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files oldest first, with position."""
    t = SourceTables(spark, tables_dir)
    return ledger.arrival_order(ledger.pending_files(t.landing_files(), t.file_log()))


def assign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger ids for files new to the ledger, in arrival order."""
    t = SourceTables(spark, tables_dir)
    new = ledger.unregistered(t.landing_files(), t.file_log())
    return ledger.assign_keys(new, t.file_log()).select("file_name", "file_log_id")


# -- monitoring ------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the history, ledger, school and drop-folder tables."""
    t = SourceTables(spark, tables_dir)
    return monitor.table_row_counts({
        "reviews_log": t.reviews_log(), "file_log": t.file_log(),
        "schools": t.schools(), "landing_files": t.landing_files().select("file_name"),
    })


def name_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest school and file names, trailing blanks not counted."""
    t = SourceTables(spark, tables_dir)
    return monitor.name_length_profile({
        "schools.school_name": t.schools().select("school_name"),
        "landing_files.file_name": t.landing_files().select("file_name"),
        "file_log.file_name": t.file_log().select("file_name"),
    })


def stage_id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stage id per loaded file."""
    return monitor.stage_id_range(SourceTables(spark, tables_dir).reviews_log())


def review_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's ids in one file as one ascending text."""
    return monitor.review_id_list(SourceTables(spark, tables_dir).reviews_log())


def lookup_reviews(spark: SparkSession, tables_dir: str, school_id: int = 1) -> DataFrame:
    """History rows of one school in its latest file."""
    return monitor.lookup_reviews(SourceTables(spark, tables_dir).reviews_log(), school_id)


def sample_stage(spark: SparkSession, tables_dir: str, table: str = "reviews_log", k: int = 100) -> DataFrame:
    """Any k rows of a stored table."""
    return monitor.sample_stage(SourceTables(spark, tables_dir).table(table), k)


def scan_table(spark: SparkSession, tables_dir: str, name: str = "file_log") -> DataFrame:
    """A stored table chosen by name."""
    return _scan(SourceTables(spark, tables_dir), name)


def partial_scrape_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated partial-scrape predictions per completed file."""
    from revtrail.operators.scrape_quality import partial_scrape_classifier as _classify

    t = SourceTables(spark, tables_dir)
    return _classify(t.file_log(), t.reviews_log())


# -- lifetimes of reviews --------------------------------------------------------------

def review_survival(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """How long reviews stay listed, by the overall rating they first showed."""
    return lifetimes.review_survival(_scope(SourceTables(spark, tables_dir), s))


def school_response_times(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """How many new reviews each school answers, and how soon."""
    return lifetimes.school_response_times(_scope(SourceTables(spark, tables_dir), s))


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history stored anew with one row per version of a review."""
    wh = Warehouse(spark, fresh_run_dir(spark, "compact"), SourceTables(spark, tables_dir))
    wh.append_rows(lifetimes.compact_history(wh.reviews_log()), "compact_history")
    return wh.rows("compact_history")


# -- the whole history ------------------------------------------------------------------

def renamed_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools that go on under a new name or are listed under two."""
    t = SourceTables(spark, tables_dir)
    return schools.renamed_schools(snapshots.enabled_history(t.file_log(), t.reviews_log()).select("school_id", "file_log_id", "review_id"))


def reposted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost reviews, and under which id their text was posted again."""
    t = SourceTables(spark, tables_dir)
    return review_texts.reposted_reviews(t.file_log(), t.reviews_log())


def lost_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words typical of reviews that vanished, against those still listed."""
    t = SourceTables(spark, tables_dir)
    return review_texts.lost_review_words(t.file_log(), t.reviews_log())


def volume_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of completed files with a steady number of reviews."""
    t = SourceTables(spark, tables_dir)
    return levels.volume_levels(t.file_log(), t.reviews_log())


REPORT_DATES = tuple(dt.datetime(*day) for day in ((2025, 10, 1), (2026, 1, 1), (2026, 4, 1), (2026, 7, 1), (2026, 7, 3)))


def report_as_known(spark: SparkSession, tables_dir: str, dates: tuple[dt.datetime, ...] = REPORT_DATES,
                    repaired_at: dt.datetime = dt.datetime(2026, 7, 2), s: RunSettings = DEFAULT) -> DataFrame:
    """The differences report as a run on each date saw it, though flags were repaired since."""
    t = SourceTables(spark, tables_dir)
    versions = ledger.ledger_versions(t.file_log(), repaired_at)

    def report(known_at: dt.datetime) -> DataFrame:
        scope = snapshots.Scope(ledger.ledger_as_known(versions, known_at), t.reviews_log(), known_at, s.window_months)
        return changes.differences_report(scope, t.schools()).select(ts_ntz(known_at).alias("known_at"), "*")

    return reduce(DataFrame.unionByName, map(report, dates))
