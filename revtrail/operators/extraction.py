"""Review extraction: HTML pages in, typed review records out, lineage kept.

Pages are hash-partitioned on their key columns before extraction, so one file's
pages are parsed by many tasks. Only the key columns and the HTML cross into Python;
filters on pages (for example skipping pages with a null school name) are applied
before, on the JVM side.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import LongType, StructField, StructType

from revtrail import schemas
from revtrail.functions.review_html import DEFAULT_MARKUP, ReviewMarkup, ReviewsTableFunction, \
    extract_review_batches

RECORD_FIELDS = [StructField("ordinal", LongType(), True)] + schemas.REVIEW_FIELDS.fields
TABLE_FUNCTION_NAME = "get_reviews"


def extract_reviews(pages: DataFrame, keys: list[str], html_col: str = "reviews_html",
                    markup: ReviewMarkup = DEFAULT_MARKUP, partitions: int | None = None) -> DataFrame:
    """One row per review record of each page: ``keys``, ``ordinal`` and 14 fields."""
    src = pages.select(*keys, html_col).filter(pages[html_col].isNotNull() & (pages[html_col] != ""))
    n = partitions or pages.sparkSession.sparkContext.defaultParallelism
    src = src.repartition(n, *keys)
    out_schema = StructType([src.schema[k] for k in keys] + RECORD_FIELDS)
    return src.mapInArrow(partial(extract_review_batches, html_col=html_col, markup=markup), out_schema)


def register_review_table_function(spark: SparkSession, name: str = TABLE_FUNCTION_NAME) -> str:
    """Register the extraction as a SQL table function, ``LATERAL name(html)``."""
    fn = udtf(ReviewsTableFunction, returnType=StructType(RECORD_FIELDS), useArrow=False)
    spark.udtf.register(name, fn)
    return name


def extract_reviews_sql(spark: SparkSession, pages_view: str, keys: list[str],
                        html_col: str = "reviews_html") -> DataFrame:
    """The same extraction from SQL over any table's HTML column."""
    name = register_review_table_function(spark)
    key_list = ", ".join(f"p.{k}" for k in keys)
    return spark.sql(f"SELECT {key_list}, r.* FROM {pages_view} p, LATERAL {name}(p.{html_col}) r")
