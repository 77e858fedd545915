"""Stretches of steady volume in the series of loaded files.

The series is cut where that lowers the total cost: half a point for every stretch, plus the
distances of the files' log volumes from their stretch's median. A cut pays off once a new
level lasts, so several partial scrapes in a row stand out as a stretch of their own.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.operators.ledger import file_loaded_totals

STRETCH_COST = 0.5
# Costs that differ by less are equal but for rounding.
ROUNDING = 1e-9


def distances(values: list[float]) -> Iterator[float]:
    """Sum of distances from the median, of the first value, the first two, and so on."""
    low, high, low_sum, high_sum = [], [], 0.0, 0.0  # halves below (negated) and above the median
    for value in values:
        moved = -heapq.heappushpop(low, -value)
        low_sum += value - moved
        heapq.heappush(high, moved)
        high_sum += moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            low_sum, high_sum = low_sum + moved, high_sum - moved
        middle = -low[0]
        yield middle * (len(low) - len(high)) - low_sum + high_sum


def cheapest_cuts(values: list[float]) -> list[int]:
    """The number of files in each stretch of the cheapest division.

    Of equally cheap ones, that with the fewest stretches, then with the longest first ones.
    """
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]  # cost, stretches, length of the first; from the end
    for start in range(len(values) - 1, -1, -1):
        found = (math.inf, 0, 0)
        for length, distance in enumerate(distances(values[start:]), 1):
            if distance + STRETCH_COST > found[0] + ROUNDING:
                break  # longer stretches only cost more
            rest = best[len(values) - start - length]
            cost, stretches = STRETCH_COST + distance + rest[0], 1 + rest[1]
            if cost < found[0] - ROUNDING or (cost <= found[0] + ROUNDING and stretches <= found[1]):
                found = (cost, stretches, length)
        best.append(found)
    left, lengths = len(values), []
    while left:
        lengths.append(best[left][2])
        left -= lengths[-1]
    return lengths


def cut_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    files = pd.concat(batches, ignore_index=True)
    if len(files):
        lengths = cheapest_cuts([math.log(n) if n else 0.0 for n in files["loaded_reviews"]])
        files["stretch"] = [k for k, length in enumerate(lengths) for _ in range(length)]
        yield files


def volume_levels(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """One row per stretch of completed files, with its median volume and the change.

    The series holds one number for every file ever loaded; one task cuts it.
    """
    series = file_loaded_totals(file_log.filter("status = 1"), reviews_log).select("file_log_id", "loaded_reviews")
    cut = series.coalesce(1).sortWithinPartitions("file_log_id").mapInPandas(cut_series, "file_log_id long, loaded_reviews long, stretch long")
    levels = cut.groupBy("stretch").agg(F.min("file_log_id").alias("first_file_log_id"), F.max("file_log_id").alias("last_file_log_id"),
                                        F.count("*").alias("files"), F.median("loaded_reviews").alias("median_reviews"))
    before = F.lag("median_reviews").over(Window.orderBy("stretch"))
    return levels.select("first_file_log_id", "last_file_log_id", "files", "median_reviews",
                         F.when(before != 0, F.col("median_reviews") / before).alias("change"))
