"""Rows dealt to tasks in ranges of an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.storage import stored


def range_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """Up to ``parts - 1`` ids that cut ``key`` into ranges of about equal row counts."""
    if parts < 2:
        return []
    cuts = df.select(F.percentile_approx(key, [k / parts for k in range(1, parts)], 100 * parts)).first()[0]
    return sorted(set(cuts or []))


def in_order(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add ``name``: the place of each row in the order of the whole table, from 1.

    Rows are dealt to tasks in ranges of the order; a row's place is that within its range
    plus the number of rows in earlier ranges, one number for each range.
    """
    local = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_range", F.shiftright(local, 33)).withColumn(
        name, local.bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    ranges = stored(ranges, "in-order")
    ends = ranges.groupBy("_range").agg(F.max(name).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_range", F.coalesce(F.sum("_end").over(earlier), F.lit(0)).alias("_start"))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")
