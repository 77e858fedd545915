"""Approximate per-school statistics with mergeable sketches (partial aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.operators.history import last_snapshot_rows
from revtrail.operators.snapshots import Scope

# Base-2 logarithm of the distinct sketch's size; small schools are counted exactly.
DISTINCT_SKETCH_BITS = 14
# Quantile sketch accuracy; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviews(scope: Scope, bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct review ids each school showed over the window."""
    return scope.history.groupBy("school_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("review_id", bits)).cast("double").alias("approx_distinct_reviews"))


def approx_rating_quantiles(scope: Scope, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile overall rating in each school's last snapshot."""
    rows = last_snapshot_rows(scope).filter(F.col("rate_overall_experience").isNotNull())
    q = rows.groupBy("school_id").agg(
        F.percentile_approx("rate_overall_experience", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("school_id", F.col("_q")[0].alias("median_overall"), F.col("_q")[1].alias("p90_overall"))
