"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Every batch of changes is turned into entries: a new or revised count adds its tokens,
and the count that it replaces or deletes is taken off again. Totals are sums over the
entries, so a batch costs work for its own documents only. A batch is written first and
named in the commit table last; a batch id that is committed already changes nothing, and
what a broken-off attempt has written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.storage import stored

KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int"
TOTAL = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenRollup:
    """A rollup stored in ``folder``, which all machines of the cluster can reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._write(spark.createDataFrame([], "batch string, attempt string"), "commits")

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(f"{self.folder}/{table}")

    def _committed(self, table: str, schema: str) -> DataFrame:
        commits = self.spark.read.schema("batch string, attempt string").parquet(f"{self.folder}/commits")
        attempts = [r[0] for r in commits.groupBy("batch").agg(F.min("attempt")).select("min(attempt)").collect()]
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{table}/{a}" for a in attempts])

    def counts(self) -> DataFrame:
        """The count that holds now for each document and tokenizer."""
        return (self._committed("entries", ENTRY).groupBy("doc_id", *KEYS, "n_tokens")
                .agg(F.sum("sign").alias("copies")).where("copies > 0"))

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens; groups without documents are left out."""
        return (self._committed("totals", TOTAL).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit ``changes`` (doc_id, source, lang, tokenizer, n_tokens) as ``batch``.

        A document's counts of earlier batches are replaced by those in ``changes``; a row
        with a null n_tokens only deletes them. Repeated rows of one batch each count. A
        row without doc_id cannot be replaced or deleted later. Returns False, and changes
        nothing, where the batch is committed already.
        """
        commits = self.spark.read.schema("batch string, attempt string").parquet(f"{self.folder}/commits")
        if commits.where(F.col("batch") == batch).head(1):
            return False
        attempt = uuid.uuid4().hex
        changes = stored(changes.select("doc_id", *KEYS, "n_tokens"), "token-changes")  # counting tokens once
        new = changes.where("n_tokens is not null").select("doc_id", *KEYS, F.col("n_tokens").cast("long"), F.lit(1).alias("sign"))
        old = self.counts().join(changes.select("doc_id").distinct(), "doc_id", "left_semi").select(
            "doc_id", *KEYS, "n_tokens", (-F.col("copies")).cast("int").alias("sign"))
        self._write(new.unionByName(old), f"entries/{attempt}")
        entries = self.spark.read.schema(ENTRY).parquet(f"{self.folder}/entries/{attempt}")
        self._write(entries.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")),
                    f"totals/{attempt}")
        self._write(self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string"), "commits")
        return True
