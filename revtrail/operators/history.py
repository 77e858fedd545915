"""What the count-gated report does not show: returns, presence runs, edits, and
per-school summaries over the report window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.operators.changes import positioned
from revtrail.operators.snapshots import Scope
from revtrail.session import BROADCAST_ROW_LIMIT, join_small

# Review columns compared between snapshots, in the order changes are named.
EDITABLE_COLUMNS = ["review_title", "reviewer_name", "review", "response", "rate_curriculum",
                    "rate_instructors", "rate_job_assistance", "rate_overall_experience"]


def returning_reviews(scope: Scope) -> DataFrame:
    """Reviews present again after being absent from the snapshot just before."""
    pos = positioned(scope)
    back = pos.filter(F.col("prev_idx").isNotNull() & (F.col("prev_idx") < F.col("idx") - 1))
    return back.select("school_id", "review_id", "file_log_id",
                       (F.col("idx") - F.col("prev_idx") - 1).cast("bigint").alias("absent_snapshots"))


def review_presence_spans(scope: Scope) -> DataFrame:
    """Maximal runs of consecutive school snapshots that all hold a review."""
    pos = positioned(scope)
    w = Window.partitionBy("school_id", "review_id").orderBy("idx")
    runs = pos.withColumn("_run", F.col("idx") - F.row_number().over(w))
    return runs.groupBy("school_id", "review_id", "_run").agg(
        F.min("file_log_id").alias("first_file_log_id"),
        F.max("file_log_id").alias("last_file_log_id"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
    ).drop("_run")


def review_edits(scope: Scope) -> DataFrame:
    """Reviews whose text or ratings changed between adjacent snapshots of a school.

    One shuffle: rows are partitioned by (school, review) and ordered by snapshot
    position; stored copies within a file are dropped in the same window.
    """
    idx = scope.stored_index.select("school_id", "file_log_id", "idx")
    rows = scope.history.select("school_id", "file_log_id", "review_id", "stage_id", *EDITABLE_COLUMNS)
    rows = join_small(rows, idx, ["school_id", "file_log_id"], limit=BROADCAST_ROW_LIMIT)
    w = Window.partitionBy("school_id", "review_id").orderBy("idx", "stage_id")
    rows = rows.withColumn("_copy", F.coalesce(F.lag("idx").over(w) == F.col("idx"), F.lit(False)))
    rows = rows.filter(~F.col("_copy")).drop("_copy")
    for c in ["idx", "file_log_id", *EDITABLE_COLUMNS]:
        rows = rows.withColumn(f"_prev_{c}", F.lag(c).over(w))
    rows = rows.filter(F.col("_prev_idx") == F.col("idx") - 1)
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in EDITABLE_COLUMNS]
    rows = rows.withColumn("changed", F.array_compact(F.array(*flags)))
    return rows.filter(F.size("changed") > 0).select(
        "school_id", "review_id", "file_log_id", F.col("_prev_file_log_id").alias("prev_file_log_id"), "changed")


def school_activity_summary(scope: Scope, schools: DataFrame) -> DataFrame:
    """Each school's presence and size over the eligible snapshots."""
    idx = scope.index
    per = idx.groupBy("school_id").agg(
        F.min("file_log_id").alias("first_file_log_id"),
        F.max("file_log_id").alias("last_file_log_id"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.max("total_reviews").alias("max_total"),
        F.max_by("total_reviews", "idx").alias("last_total"),
    )
    # Distinct ids per school in two steps, so a large school is split by review id.
    distinct = (scope.present.select("school_id", "review_id").distinct()
                .groupBy("school_id").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_reviews")))
    out = per.join(distinct, "school_id")
    out = join_small(out, schools.select("school_id", "school_name"), "school_id", "left")
    return out.select("school_id", "school_name", "first_file_log_id", "last_file_log_id", "snapshots",
                      "distinct_reviews", "max_total", "last_total")


def last_snapshot_rows(scope: Scope) -> DataFrame:
    """History rows of each school's last snapshot in the window."""
    last = scope.stored_index.filter(F.col("idx") == F.col("n_snapshots")).select("school_id", "file_log_id")
    return join_small(scope.history, last, ["school_id", "file_log_id"], "left_semi", limit=BROADCAST_ROW_LIMIT)


def deleted_rating_profile(missing: DataFrame, scope: Scope) -> DataFrame:
    """Mean overall rating of reviews lost in count drops against those still shown."""
    lost = missing.groupBy("school_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lost_reviews"),
        F.avg("rate_overall_experience").alias("lost_avg_overall"),
    )
    kept = last_snapshot_rows(scope).groupBy("school_id").agg(
        F.avg("rate_overall_experience").alias("kept_avg_overall"))
    return lost.join(kept, "school_id", "left").select(
        "school_id", "lost_reviews", "lost_avg_overall", "kept_avg_overall")


def school_snapshot_gaps(scope: Scope) -> DataFrame:
    """Eligible files that fall between two consecutive snapshots of a school but hold
    none of its rows (a rejected or missing page). The report compares the two
    snapshots around such a gap directly, so these are worth knowing.

    Files are ranked once (a ledger-sized window); each pair of consecutive snapshots
    expands to the ranks strictly between its two files and joins back on rank, so
    no range join is needed.
    """
    ranked = scope.eligible.select("file_log_id").withColumn(
        "rank", F.row_number().over(Window.orderBy("file_log_id")))
    pairs = scope.index.filter(F.col("idx") > 1).select("school_id", "prev_file_log_id", "file_log_id")
    prev_rank = ranked.select(F.col("file_log_id").alias("prev_file_log_id"), F.col("rank").alias("_rp"))
    this_rank = ranked.select("file_log_id", F.col("rank").alias("_rc"))
    pairs = join_small(join_small(pairs, prev_rank, "prev_file_log_id"), this_rank, "file_log_id")
    gaps = pairs.filter(F.col("_rc") - F.col("_rp") > 1).select(
        "school_id", "prev_file_log_id", F.col("file_log_id").alias("next_file_log_id"),
        F.explode(F.sequence(F.col("_rp") + 1, F.col("_rc") - 1)).alias("rank"))
    return join_small(gaps, ranked, "rank").select("school_id", "file_log_id", "prev_file_log_id",
                                                   "next_file_log_id")


def rating_drift(scope: Scope) -> DataFrame:
    """Mean overall rating of each school snapshot against the previous one.

    Ratings can change while ids stay, so the id-based report cannot show this. The
    mean is over distinct reviews (stored copies count once; null ratings are
    skipped), computed in two aggregation steps keyed by review first, so a large
    school is spread over tasks.
    """
    per_review = scope.history.groupBy("school_id", "file_log_id", "review_id").agg(
        F.min("rate_overall_experience").alias("_rate"))
    means = per_review.groupBy("school_id", "file_log_id").agg(F.avg("_rate").alias("avg_overall"))
    idx = scope.stored_index.select("school_id", "file_log_id", "idx")
    snaps = idx.join(means, ["school_id", "file_log_id"], "left")
    # one row per school snapshot: a small table, windowed per school
    w = Window.partitionBy("school_id").orderBy("idx")
    snaps = (snaps.withColumn("prev_file_log_id", F.lag("file_log_id").over(w))
                  .withColumn("prev_avg_overall", F.lag("avg_overall").over(w)))
    return snaps.filter(F.col("idx") > 1).select(
        "school_id", "file_log_id", "prev_file_log_id", "avg_overall", "prev_avg_overall",
        (F.col("avg_overall") - F.col("prev_avg_overall")).alias("change"))
