"""How long reviews stay listed, how soon schools answer, and the history by version.

Reviews are followed over a school's snapshots. Every step is keyed by school and review,
so a school that holds a large share of the history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail import schemas
from revtrail.operators.snapshots import Scope
from revtrail.session import join_small


def timed_snapshots(scope: Scope) -> DataFrame:
    """Each school's snapshots in the order they were received, with the next one's time."""
    w = Window.partitionBy("school_id").orderBy("received_time", "file_log_id")
    received = scope.eligible.select("file_log_id", "received_time")
    return (join_small(scope.index.select("school_id", "file_log_id"), received, "file_log_id")
            .withColumn("idx", F.row_number().over(w)).withColumn("next_time", F.lead("received_time").over(w)))


def review_survival(scope: Scope) -> DataFrame:
    """Survival of reviews by the rating they first showed (Kaplan and Meier's estimate).

    A review is removed at the school's next snapshot after the last that holds it; one
    that the school's last snapshot holds was only followed until then. Gaps do not end a
    review. One row per rating and number of whole days at which reviews were removed.
    """
    rows = join_small(scope.history.select("school_id", "file_log_id", "review_id", "rate_overall_experience"),
                      timed_snapshots(scope), ["school_id", "file_log_id"])
    spans = rows.groupBy("school_id", "review_id").agg(
        F.min(F.struct("idx", "received_time", F.col("rate_overall_experience").alias("rating"))).alias("first"),
        F.max(F.struct("idx", "received_time", "next_time")).alias("last"))
    end = F.coalesce("last.next_time", "last.received_time")
    per_day = spans.select(
        F.col("first.rating").alias("rating"), F.timestamp_diff("DAY", F.col("first.received_time"), end).alias("days"),
        F.col("last.next_time").isNotNull().cast("bigint").alias("gone"),
    ).groupBy("rating", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("gone").alias("removed"))
    by_days = Window.partitionBy("rating").orderBy("days")
    left = per_day.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    return left.filter("removed > 0").select(
        "rating", "days", "at_risk", "removed", F.product(1 - F.col("removed") / F.col("at_risk")).over(by_days).alias("survival"))


def school_response_times(scope: Scope) -> DataFrame:
    """Per school, the reviews that appeared after its first snapshot, how many of them it
    answers, and the median of the whole days from appearance to answer."""
    rows = join_small(scope.history.select("school_id", "file_log_id", "review_id", F.col("response").isNotNull().alias("answered")),
                      timed_snapshots(scope), ["school_id", "file_log_id"])
    seen = F.struct("idx", "received_time")
    reviews = rows.groupBy("school_id", "review_id").agg(
        F.min(seen).alias("first"), F.min(F.when(F.col("answered"), seen)).alias("answer")).filter("first.idx > 1")
    days = F.timestamp_diff("DAY", F.col("first.received_time"), F.col("answer.received_time"))
    return reviews.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("new_reviews"), F.count("answer").alias("answered"), F.median(days).alias("median_days"))


def compact_history(reviews_log: DataFrame) -> DataFrame:
    """The history as one row per version of a review.

    A version lasts over adjacent files of its school, in id order, for as long as no field
    changes. Repeating each row for every file of its school from the first to the last
    gives the history back, without stage ids and stored copies.
    """
    fields = schemas.REVIEW_FIELD_NAMES[1:]
    files = reviews_log.select("school_id", "file_log_id").distinct().withColumn(
        "idx", F.row_number().over(Window.partitionBy("school_id").orderBy("file_log_id")))
    w = Window.partitionBy("school_id", "review_id").orderBy("idx")
    rows = join_small(reviews_log.drop("stage_id"), files, ["school_id", "file_log_id"])
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("school_id", "review_id", "idx").orderBy("file_log_id")))
    rows = rows.filter("copy = 1")
    same = F.lag("idx").over(w) == F.col("idx") - 1
    for c in fields:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    rows = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(w))
    return rows.groupBy("school_id", "review_id", "version").agg(
        F.min("file_log_id").alias("first_file_log_id"), F.max("file_log_id").alias("last_file_log_id"),
        F.count(F.lit(1)).alias("files"), *[F.first(c).alias(c) for c in fields]).drop("version")
