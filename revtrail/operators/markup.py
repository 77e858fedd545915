"""Page markup that appears or vanishes from one snapshot file to the next."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.review_html import count_markers_in_batches


def markup_drift(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Shares of records that hold each marker, file by file.

    ``pages`` has file_name, position and reviews_html; ``files`` has file_name and
    last_write_time, which orders the files that hold records. A marker is an element's tag
    and class. Each file is held against the one before it, so a field's markup that is gone
    shows as a share of 0.
    """
    spread = pages.filter("reviews_html != ''").select("file_name", "reviews_html").repartition("file_name", F.xxhash64("reviews_html"))
    counted = spread.mapInArrow(partial(count_markers_in_batches, html_col="reviews_html"), "file_name string, marker string, records long")
    counts = counted.groupBy("file_name", "marker").agg(F.sum("records").alias("records"))
    in_order = Window.orderBy("last_write_time", "file_name")  # one row per file
    totals = (counts.filter("marker is null").select("file_name", F.col("records").alias("total")).join(files, "file_name")
              .withColumns({"before": F.lag("file_name").over(in_order), "next": F.lead("file_name").over(in_order)}))
    held = counts.filter("marker is not null").join(totals, "file_name").withColumn("share", F.col("records") / F.col("total"))
    now = held.select("file_name", "marker", "records", "share", F.lit(None).cast("double").alias("prev_share"))
    earlier = held.filter("next is not null").select(F.col("next").alias("file_name"), "marker", F.lit(0).cast("long").alias("records"),
                                                     F.lit(0.0).alias("share"), F.col("share").alias("prev_share"))
    both = now.union(earlier).groupBy("file_name", "marker").agg(F.max("records").alias("records"), F.max("share").alias("share"), F.max("prev_share").alias("prev_share"))
    return both.join(totals.select("file_name", "before"), "file_name").select(
        "file_name", "marker", "records", "share", F.when(F.col("before").isNotNull(), F.coalesce("prev_share", F.lit(0.0))).alias("prev_share"))
