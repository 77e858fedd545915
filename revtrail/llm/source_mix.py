"""Mix the documents of several sources to target shares by weighted fair queueing.

Every source sends its documents in a shuffled order, over and over. A document's virtual
time is the number of words its source has sent by its middle, divided by the source's
target; sorted by virtual time, the queues of all sources advance in step with their
targets, and the mix is the queue up to the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
# Running sums are taken within so many slices of an order, then over the slices.
SLICES = 4096


def running_sum(df: DataFrame, value: str, order: str, slice_of: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that come earlier in ``order``.

    ``slice_of`` numbers consecutive ranges of the order. Only one number per slice is
    summed up over all slices, so no task sees all rows of one group.
    """
    cut = df.withColumn("slice", slice_of)
    keys = [*by, "slice"]
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_{k}") for k in keys],
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(*keys).orderBy(order, "item").rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (cut.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, same).withColumn("before", F.col("before") + F.col("start"))
            .drop("slice", "start", *[f"_{k}" for k in keys]))


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, size) -> source, source_size, target.

    Sources in code point order, null last, take the weights in turn. Targets share the
    sum of all sizes by weight; one that would pass three times its source's size stops
    there, and the others share the rest.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(place) - 1) % len(weights) + 1)
    per = per.withColumn("weight", weight.cast("double")).withColumn("cap", MOST_REPEATS * F.col("source_size").cast("double"))
    # those that reach their cap come first when sorted by cap per weight
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = per.withColumn("level", (F.sum(F.col("source_size").cast("double")).over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                         / F.sum("weight").over(onward))
    free = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(whole)
    return per.withColumn("level", free["level"]).select(
        "source", "source_size",
        F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How often each document is taken: one row per row of ``docs`` with doc_id, source,
    text_hash, size (words), source_size, target (of its source), copies and taken.

    A null or blank text has size 0 and is never taken. Rows that agree in doc_id, source
    and text are told apart by number only. The same rows give the same mix whatever
    their order and partitioning. Sources differ by null or value; an empty table gives
    an empty result.
    """
    identity = F.xxhash64("doc_id", "source", "text")
    narrow = docs.select("doc_id", "source", identity.alias("text_hash"),
                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    twin = Window.partitionBy("text_hash", "doc_id").orderBy("size")
    sizes = stored(narrow.withColumn("twin", F.row_number().over(twin))
                   .withColumn("item", F.xxhash64("text_hash", "twin")), "mix-sizes")
    targets = source_targets(sizes, weights)
    joined = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    sent = (joined.where("size > 0 and target > 0")
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.least(F.lit(MOST_REPEATS - 1), F.floor(F.col("target") / F.col("source_size"))).cast("int"))))
            .select("item", "source", "size", "target", "turn", F.xxhash64(F.lit(seed), "item", "turn").alias("shuffled")))
    queued = running_sum(sent, "size", "shuffled", F.col("turn") * SLICES + F.pmod(F.shiftrightunsigned("shuffled", 52), F.lit(SLICES)), ("source",))
    timed = stored(queued.select("item", "size", ((F.col("before") + F.col("size") / 2) / F.col("target")).alias("time")), "mix-times")
    budget = sizes.agg(F.sum("size").alias("budget"))
    # virtual times of up to about 1 are taken, so equal steps of time hold like numbers of words
    mixed = running_sum(timed, "size", "time", F.floor(F.col("time") * SLICES))
    copies = (mixed.crossJoin(F.broadcast(budget)).where(F.col("before") + F.col("size") / 2 <= F.col("budget"))
              .groupBy("item").agg(F.count("*").alias("copies")))
    return (joined.join(copies, "item", "left")
            .withColumn("copies", F.coalesce("copies", F.lit(0)))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
