"""What happened to reviews that vanished, told from their texts.

Both results look at the whole history of enabled files. A school's snapshots are the files
that hold rows of it, and a review is lost if its school's last snapshot lacks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.operators.snapshots import enabled_history

# Least share of common word triples for two texts to count as the same review, in percent.
LEAST_ALIKE = 70


def spans(history: DataFrame, text: str = "review") -> DataFrame:
    """One row per school and review: its first and last snapshot, the text shown in each,
    and whether it is lost."""
    last = history.groupBy("school_id").agg(F.max("file_log_id").alias("school_last"))
    shown = F.struct(F.col(text).alias("text"))  # a struct, so that a null text is kept as the one shown
    each = history.groupBy("school_id", "review_id").agg(
        F.min("file_log_id").alias("first"), F.max("file_log_id").alias("last"),
        F.min_by(shown, "file_log_id")["text"].alias("first_text"), F.max_by(shown, "file_log_id")["text"].alias("last_text"))
    return each.join(last, "school_id").withColumn("lost", F.col("last") < F.col("school_last")).drop("school_last")


def triples(text: Column) -> Column:
    """Hashes of a text's distinct triples of neighbouring words, ascending."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), lambda w: F.lower(w))
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(1), F.size(words) - 2))
    return F.sort_array(F.array_distinct(F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, 3)))))


def reposted_reviews(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """Each lost review with the later review of its school that repeats its text, if any.

    Two texts that share most of their triples also share one of the few smallest ones of
    each, so only reviews with such a triple in common are compared. Of equally similar
    ones the smallest review id counts.
    """
    found = spans(enabled_history(file_log, reviews_log).select("school_id", "review_id", "file_log_id", "review"))
    enough = F.floor((F.size("triples") * LEAST_ALIKE + 99) / 100).cast("int")
    few = F.explode(F.slice("triples", 1, F.size("triples") - enough + 1)).alias("triple")
    # ids only, with the texts' triples beside them: texts are not shuffled again
    lost = found.filter("lost").select("school_id", "review_id", "last", triples(F.col("last_text")).alias("triples"))
    later = found.select("school_id", F.col("review_id").alias("reposted_as"), "first", triples(F.col("first_text")).alias("triples"))
    keyed = lambda df: df.filter(F.size("triples") > 0).select("*", few)
    pairs = keyed(lost).withColumnRenamed("triples", "old").join(keyed(later).withColumnRenamed("triples", "new"), ["school_id", "triple"]).filter("first > last")
    common = F.size(F.array_intersect("old", "new"))
    pairs = pairs.withColumn("similarity", common / (F.size("old") + F.size("new") - common)).filter(F.col("similarity") >= LEAST_ALIKE / 100)
    best = pairs.groupBy("school_id", "review_id").agg(F.min(F.struct((-F.col("similarity")).alias("minus"), "reposted_as")).alias("best"))
    return lost.select("school_id", "review_id", F.col("last").alias("last_file_log_id")).join(best, ["school_id", "review_id"], "left").select(
        "school_id", "review_id", "last_file_log_id", F.col("best.reposted_as").alias("reposted_as"), (-F.col("best.minus")).alias("similarity"))


def lost_review_words(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """Words of lost and of listed reviews, with the log odds of a review being lost."""
    found = spans(enabled_history(file_log, reviews_log).select("school_id", "review_id", "file_log_id", "review")).filter("last_text is not null")
    found = found.select("lost", "last_text")
    totals = found.agg(F.count_if("lost").alias("all_lost"), F.count_if(~F.col("lost")).alias("all_listed"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("last_text", F.lit(r"(\p{L}+)")), lambda w: F.lower(w)))
    counts = found.select("lost", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("lost").alias("lost_reviews"), F.count_if(~F.col("lost")).alias("listed_reviews"))
    odds = lambda part, whole: F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))
    return counts.crossJoin(F.broadcast(totals)).select(  # one row of totals
        "word", "lost_reviews", "listed_reviews", (odds("lost_reviews", "all_lost") - odds("listed_reviews", "all_listed")).alias("log_odds"))
