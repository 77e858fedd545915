"""The school dimension: resolving page names to ids, inserting unseen names,
checking candidate rows, and reporting spellings.

Names match on their key - upper case with trailing blanks removed. Pages carry an
``order`` struct (file rank, position) so that "first appearance" is well defined
across a batch of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import name_key
from revtrail.session import join_small


def school_keys(schools: DataFrame) -> DataFrame:
    """Each name key with the smallest school id carrying it."""
    return (schools.filter(F.col("school_name").isNotNull())
            .groupBy(name_key("school_name").alias("name_key"))
            .agg(F.min("school_id").alias("school_id")))


def resolve_school_ids(pages: DataFrame, schools: DataFrame) -> DataFrame:
    """Pages with a name, with the id of the school sharing its key (null if none)."""
    named = pages.filter(F.col("school_name").isNotNull()).withColumn("name_key", name_key("school_name"))
    return join_small(named, school_keys(schools), "name_key", "left")


def first_spellings(pages: DataFrame) -> DataFrame:
    """Per name key of named pages: the first spelling and where it first appears."""
    named = pages.filter(F.col("school_name").isNotNull())
    return named.groupBy(name_key("school_name").alias("name_key")).agg(
        F.min_by("school_name", "order").alias("school_name"),
        F.min("order").alias("first_seen"),
    )


def new_schools(pages: DataFrame, schools: DataFrame, max_name_length: int = 100) -> DataFrame:
    """Unseen name keys with their first spelling and new ids in order of appearance.

    A page with no reviews still counts, and so does an empty name; names longer than
    ``max_name_length`` are not inserted. Ids continue after the largest existing one.
    """
    fit = pages.filter(F.col("school_name").isNotNull() & (F.char_length("school_name") <= max_name_length))
    firsts = join_small(first_spellings(fit), school_keys(schools).select("name_key"), "name_key", "left_anti")
    top = schools.agg(F.max("school_id")).collect()[0][0] or 0
    # One row per new school; the window runs over that small table.
    w = Window.orderBy("first_seen")
    return firsts.select((F.lit(int(top)) + F.row_number().over(w)).cast("bigint").alias("school_id"),
                         "school_name", "name_key")


def conform_table(pages: DataFrame, schools: DataFrame, max_name_length: int = 100) -> DataFrame:
    """Candidate school rows with a verdict: 'too_long', 'exists' or 'new'."""
    firsts = first_spellings(pages)
    known = school_keys(schools).select("name_key", F.lit(True).alias("_known"))
    out = join_small(firsts, known, "name_key", "left")
    return out.select(
        "school_name",
        F.when(F.char_length("school_name") > max_name_length, F.lit("too_long"))
        .when(F.col("_known").isNotNull(), F.lit("exists"))
        .otherwise(F.lit("new")).alias("verdict"),
    )


def school_name_variants(pages: DataFrame, schools: DataFrame) -> DataFrame:
    """Every exact spelling on the pages with its key, school id and counts."""
    named = pages.filter(F.col("school_name").isNotNull())
    per = named.groupBy("school_name").agg(F.count(F.lit(1)).cast("bigint").alias("pages"))
    per = per.withColumn("name_key", name_key("school_name"))
    per = per.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("name_key")).cast("bigint"))
    out = join_small(per, school_keys(schools), "name_key", "left")
    return out.select("school_name", "name_key", "school_id", "pages", "spellings")


def renamed_schools(history: DataFrame) -> DataFrame:
    """Pairs of schools that share review ids: renamed, duplicate or cross-listed.

    ``history`` has school_id, file_log_id and review_id. The school that shows up first
    comes first. Schools meet on the review ids they share, each counted once per school.
    """
    span = history.groupBy("school_id").agg(F.min("file_log_id").alias("first"), F.max("file_log_id").alias("last"))
    ids = history.select("school_id", "review_id").filter("review_id is not null").distinct()
    sizes = ids.groupBy("school_id").agg(F.count(F.lit(1)).alias("reviews"))
    # most ids belong to one school and leave here
    of_id = ids.groupBy("review_id").agg(F.sort_array(F.collect_list("school_id")).alias("schools")).filter(F.size("schools") > 1)
    met = of_id.select(F.posexplode("schools").alias("at", "a"), "schools").select("a", F.explode(F.slice("schools", F.col("at") + 2, F.size("schools"))).alias("b"))
    shared = met.groupBy("a", "b").agg(F.count(F.lit(1)).cast("bigint").alias("shared_reviews"))
    known = span.join(sizes, "school_id")
    side = lambda name: known.select(F.col("school_id").alias(name), F.struct("first", "school_id", "last", "reviews").alias(f"{name}_school"))
    pairs = join_small(join_small(shared, side("a"), "a"), side("b"), "b")
    pairs = pairs.select("shared_reviews", F.least("a_school", "b_school").alias("one"), F.greatest("a_school", "b_school").alias("two"))
    pairs = pairs.withColumns({"share": F.col("shared_reviews") / F.col("one.reviews"), "other_share": F.col("shared_reviews") / F.col("two.reviews")})
    relation = (F.when((F.col("share") < 0.5) & (F.col("other_share") < 0.5), "cross_listed")
                .when(F.col("one.last") < F.col("two.first"), "renamed").otherwise("duplicate"))
    return pairs.select(F.col("one.school_id").alias("school_id"), F.col("two.school_id").alias("other_school_id"), "shared_reviews",
                        "share", "other_share", relation.alias("relation"))
