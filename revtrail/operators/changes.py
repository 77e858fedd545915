"""Count-gated differences between consecutive snapshots of each school.

Per school, with ``C`` the review ids of a snapshot and ``P`` those of the previous
one (in file-id order):

* the first snapshot lists every id as added;
* when ``|C| >= |P|`` the report lists ``C - P`` as added and hides deletions;
* when ``|C| < |P|`` it lists ``P - C`` as deleted (a *count drop*) and hides additions.

Changes are found row by row rather than by comparing id arrays: each present review
is placed at its school's snapshot position ``idx``, and ``lag``/``lead`` over the
review's own positions tell whether it was absent just before (added) or just after
(deleted). The window is partitioned by (school, review), so the work spreads evenly
even when one school holds a large share of the rows, and no list of ids is built
until the report's text cells are formatted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import id_list, number_rows
from revtrail.operators.snapshots import Scope
from revtrail.session import BROADCAST_ROW_LIMIT, join_small

_ADDED, _DELETED, _BASE = "added", "deleted", "baseline"


def positioned(scope: Scope) -> DataFrame:
    """Present reviews with their snapshot position and neighbouring positions."""
    idx = scope.stored_index.select("school_id", "file_log_id", "idx", "n_snapshots")
    p = join_small(scope.present.select("school_id", "file_log_id", "review_id"), idx,
                   ["school_id", "file_log_id"], limit=BROADCAST_ROW_LIMIT)
    w = Window.partitionBy("school_id", "review_id").orderBy("idx")
    return (p.withColumn("prev_idx", F.lag("idx").over(w))
             .withColumn("next_idx", F.lead("idx").over(w)))


def change_events(scope: Scope, pos: DataFrame | None = None) -> DataFrame:
    """Every change between adjacent snapshots, ungated, plus the baselines.

    Columns: school_id, idx (position of the later snapshot), review_id, kind
    ('baseline', 'added' or 'deleted'). One pass: each present review emits up to
    three events - baseline at the first snapshot, added when absent just before,
    deleted (at the next snapshot) when absent just after.
    """
    pos = positioned(scope) if pos is None else pos
    idx, prev, nxt, n = F.col("idx"), F.col("prev_idx"), F.col("next_idx"), F.col("n_snapshots")

    def event(at, kind):
        return F.struct(at.alias("idx"), F.lit(kind).alias("kind"))

    events = F.array_compact(F.array(
        F.when(idx == 1, event(idx, _BASE)),
        F.when((idx > 1) & (prev.isNull() | (prev < idx - 1)), event(idx, _ADDED)),
        F.when((idx < n) & (nxt.isNull() | (nxt > idx + 1)), event(idx + 1, _DELETED)),
    ))
    return (pos.select("school_id", "review_id", F.explode(events).alias("e"))
               .select("school_id", F.col("e.idx").alias("idx"), "review_id", F.col("e.kind").alias("kind")))


def with_pairs(events: DataFrame, scope: Scope) -> DataFrame:
    """Attach the later and earlier file ids and the two id counts to events."""
    idx = scope.stored_index.select("school_id", "idx", "file_log_id", "prev_file_log_id", "n_ids", "prev_n_ids")
    return join_small(events, idx, ["school_id", "idx"], limit=BROADCAST_ROW_LIMIT)


def gate(events: DataFrame) -> DataFrame:
    """Keep what the count-gated report shows: baselines, additions where the count
    held or rose, deletions where it fell."""
    fell = F.col("n_ids") < F.col("prev_n_ids")
    kind = F.col("kind")
    return events.filter((kind == _BASE) | ((kind == _ADDED) & ~fell) | ((kind == _DELETED) & fell))


def review_changes(scope: Scope) -> DataFrame:
    """Row-level changes between consecutive snapshots, ungated."""
    ev = with_pairs(change_events(scope).filter(F.col("kind") != _BASE), scope)
    return ev.select("school_id", "file_log_id", "prev_file_log_id", "review_id", F.col("kind").alias("change"))


def _gated_rows(scope: Scope, kind: str) -> DataFrame:
    ev = gate(with_pairs(change_events(scope), scope)).filter(F.col("kind") == kind)
    return ev.select("school_id", "file_log_id", "review_id", "prev_file_log_id")


def added_reviews(scope: Scope) -> DataFrame:
    """Ids that appeared since the previous snapshot, where the count held or rose."""
    return _gated_rows(scope, _ADDED)


def deleted_reviews(scope: Scope) -> DataFrame:
    """Ids that vanished since the previous snapshot, where the count fell."""
    return _gated_rows(scope, _DELETED)


def baseline_snapshots(scope: Scope) -> DataFrame:
    """Each school's first snapshot in the window with all its ids listed as added."""
    first = scope.index.filter(F.col("idx") == 1).select("school_id", "file_log_id")
    ids = join_small(scope.present.select("school_id", "file_log_id", "review_id"), first,
                     ["school_id", "file_log_id"], "left_semi")
    return (ids.groupBy("school_id", "file_log_id")
               .agg(id_list(F.collect_list("review_id")).alias("added_review_ids")))


def gated_changes_audit(scope: Scope) -> DataFrame:
    """Per adjacent pair, how many additions and deletions the gating hides."""
    ev = change_events(scope).filter(F.col("kind") != _BASE)
    counts = ev.groupBy("school_id", "idx").agg(
        F.sum(F.when(F.col("kind") == _ADDED, 1).otherwise(0)).alias("n_added"),
        F.sum(F.when(F.col("kind") == _DELETED, 1).otherwise(0)).alias("n_deleted"),
    )
    pairs = scope.stored_index.filter(F.col("idx") > 1)
    out = pairs.join(counts, ["school_id", "idx"], "left")
    fell = F.col("n_ids") < F.col("prev_n_ids")
    return out.select(
        "school_id", "file_log_id", "prev_file_log_id",
        F.when(fell, F.coalesce("n_added", F.lit(0))).otherwise(0).cast("bigint").alias("hidden_added"),
        F.when(~fell, F.coalesce("n_deleted", F.lit(0))).otherwise(0).cast("bigint").alias("hidden_deleted"),
    )


def count_drops(index: DataFrame) -> DataFrame:
    """One numbered row per strict fall in a school's id count between snapshots."""
    drops = index.filter(F.col("n_ids") < F.col("prev_n_ids")).select(
        "school_id",
        F.col("prev_file_log_id").alias("first_file_log_id"),
        F.col("file_log_id").alias("second_file_log_id"),
        F.col("prev_n_ids").alias("count_first_file"),
        F.col("n_ids").alias("count_second_file"),
    )
    numbered = number_rows(drops, "school_id", ["second_file_log_id"], "difference_id")
    return numbered.select("difference_id", "school_id", "first_file_log_id", "second_file_log_id",
                           "count_first_file", "count_second_file")


def missing_reviews(scope: Scope, drops: DataFrame | None = None) -> DataFrame:
    """For each count drop, the lost reviews with text and ratings from the earlier file."""
    drops = count_drops(scope.stored_index) if drops is None else drops
    lost = deleted_reviews(scope)
    lost = join_small(
        lost,
        drops.select("difference_id", "school_id", F.col("second_file_log_id").alias("file_log_id")),
        ["school_id", "file_log_id"],
    ).select("difference_id", "school_id", F.col("prev_file_log_id").alias("file_log_id"), "review_id")
    # Only the earlier files of drops are needed from the wide history.
    firsts = drops.select("school_id", F.col("first_file_log_id").alias("file_log_id")).distinct()
    text = join_small(
        scope.history.select("school_id", "file_log_id", "review_id", "stage_id", "review",
                             "rate_curriculum", "rate_instructors", "rate_job_assistance",
                             "rate_overall_experience"),
        firsts, ["school_id", "file_log_id"], "left_semi",
    )
    joined = lost.join(text, ["school_id", "file_log_id", "review_id"])
    # Stored copies of a review within one file are identical; keep one. A file is the
    # earlier side of at most one drop per school, so the join key identifies the row
    # and the dedup reuses the join's partitioning.
    w = Window.partitionBy("school_id", "file_log_id", "review_id").orderBy("stage_id")
    return (joined.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("difference_id", "school_id", "review_id", "review", "rate_curriculum",
                    "rate_instructors", "rate_job_assistance", "rate_overall_experience"))


def report_lists(scope: Scope, gated: bool = True) -> DataFrame:
    """Per (school, file): the added and deleted id lists as report text cells."""
    ev = with_pairs(change_events(scope), scope)
    if gated:
        ev = gate(ev)
    kind = F.col("kind")
    return ev.groupBy("school_id", "file_log_id").agg(
        id_list(F.collect_list(F.when(kind != _DELETED, F.col("review_id")))).alias("added_review_ids"),
        id_list(F.collect_list(F.when(kind == _DELETED, F.col("review_id")))).alias("deleted_review_ids"),
    )


REPORT_COLUMNS = ["school_id", "school_name", "file_log_id", "received_time", "total_reviews",
                  "added_review_ids", "deleted_review_ids"]


def differences_report(scope: Scope, schools: DataFrame, gated: bool = True) -> DataFrame:
    """The differences report: one row per school snapshot with its id lists.

    ``gated=False`` gives the full variant, listing both additions and deletions.
    """
    lists = report_lists(scope, gated)
    out = scope.stored_index.select("school_id", "file_log_id", "total_reviews").join(
        lists, ["school_id", "file_log_id"], "left")
    out = join_small(out, scope.eligible.select("file_log_id", "received_time"), "file_log_id")
    out = join_small(out, schools.select("school_id", "school_name"), "school_id")
    return out.select(*REPORT_COLUMNS)


def ordered_report(report: DataFrame) -> DataFrame:
    """The report with its 1-based position in (school id, file id) order."""
    return number_rows(report, "school_id", ["file_log_id"], "position").select(*REPORT_COLUMNS, "position")
