"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revtrail.session import checkpoint_root


def new_folder(df_or_spark, purpose: str) -> str:
    """Address of a new folder under ``spark.checkpoint.dir``, scheme included."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that a lost executor
    costs no recomputation and every later use sees the same rows."""
    path = new_folder(df, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
