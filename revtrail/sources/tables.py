"""Stored tables: read-only table folders and the writable warehouse.

``SourceTables`` reads a folder holding ``<name>.parquet`` tables (ledger, schools,
history, drop-folder listing). ``Warehouse`` is where loads write. It can sit on top of
a read-only base ``SourceTables`` so that a large existing history is never copied:
the warehouse's own rows are unioned with the base, and base history rows of any file
id the warehouse has (re)loaded are shadowed by the warehouse's rows.

Write discipline (one writer at a time). Nothing is ever deleted or overwritten:

* ``file_log`` is append-only; each write adds a new ``version`` per file id and
  readers take the highest version, so a ledger update is a small append.
* ``schools`` is append-only; inserts are anti-joined against existing names, so a
  repeated insert adds nothing.
* ``reviews_log``, ``stage`` and ``rejects`` are partitioned by ``file_log_id`` and a
  load ``attempt`` token. A load writes its rows under a new attempt and then commits
  it by appending (file id, attempt) to the small ``attempts`` table; readers keep
  each file id's latest committed attempt. A rerun or retry therefore replaces a
  file's rows, and rows of an interrupted attempt are never read.
* ``review_differences`` and ``missing_reviews`` are written per run into a new
  folder and registered in the ``results`` manifest; readers take the latest run.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revtrail import schemas
from revtrail.session import join_small

TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING,
    "file_log": schemas.FILE_LOG,
    "schools": schemas.SCHOOLS,
    "reviews_log": schemas.REVIEWS_LOG,
}
ATTEMPTS = "file_log_id bigint, attempt bigint"
RESULTS = "name string, run bigint, row_count bigint"


def new_token() -> int:
    """A fresh, increasing token for a load attempt or a result run (microseconds)."""
    return time.time_ns() // 1000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class SourceTables:
    """A read-only folder of ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    def file_log(self) -> DataFrame:
        return self.table("file_log")

    def schools(self) -> DataFrame:
        return self.table("schools")

    def reviews_log(self) -> DataFrame:
        return self.table("reviews_log")


def scan_table(tables: SourceTables, name: str) -> DataFrame:
    """Read a stored table chosen by name at run time, rows and columns unchanged."""
    return tables.table(name)


class Warehouse:
    """Writable, append-only table store under ``root``, optionally over a read-only base."""

    def __init__(self, spark: SparkSession, root: str, base: SourceTables | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    # -- helpers -------------------------------------------------------------------
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read_own(self, name: str, schema) -> DataFrame | None:
        p = self.path(name)
        if not _exists(self.spark, p):
            return None
        return self.spark.read.schema(schema).parquet(p)

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _append(self, df: DataFrame, name: str) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path(name))

    # -- ledger --------------------------------------------------------------------
    def file_log_versions(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.base.file_log().withColumn("version", F.lit(0).cast("bigint"))
                         .withColumn("settled", F.lit(1)))
        own = self._read_own("file_log", schemas.FILE_LOG_VERSIONED)
        if own is not None:
            parts.append(own)
        return _union(parts) if parts else self._empty(schemas.FILE_LOG_VERSIONED)

    def file_log_current(self) -> DataFrame:
        """The highest version of each file id, with its ``settled`` flag."""
        w = Window.partitionBy("file_log_id").orderBy(F.col("version").desc())
        return (self.file_log_versions().withColumn("_rn", F.row_number().over(w))
                .filter("_rn = 1").select(*schemas.FILE_LOG_COLUMNS, "settled"))

    def file_log(self) -> DataFrame:
        """The current ledger: the highest version of each file id."""
        return self.file_log_current().select(*schemas.FILE_LOG_COLUMNS)

    def append_file_log(self, rows: DataFrame, settled: bool = True) -> None:
        """Append ledger versions; ``rows`` carries the six ledger columns."""
        current = self.file_log_versions().agg(F.max("version")).collect()[0][0]
        version = (current or 0) + 1
        self._append(rows.select(*schemas.FILE_LOG_COLUMNS)
                     .withColumn("version", F.lit(version).cast("bigint"))
                     .withColumn("settled", F.lit(1 if settled else 0)), "file_log")

    # -- load attempts ---------------------------------------------------------------
    def attempts(self) -> DataFrame:
        """The latest committed attempt of each file id the warehouse has loaded."""
        own = self._read_own("attempts", ATTEMPTS)
        if own is None:
            return self._empty(ATTEMPTS)
        return own.groupBy("file_log_id").agg(F.max("attempt").alias("attempt"))

    def owned_file_ids(self) -> DataFrame:
        return self.attempts().select("file_log_id")

    def commit_attempt(self, file_ids: list[int], attempt: int) -> None:
        """Make ``attempt`` the current rows of ``file_ids`` (one small append)."""
        rows = [(int(f), int(attempt)) for f in file_ids]
        self._append(self.spark.createDataFrame(rows, ATTEMPTS), "attempts")

    def _write_attempt(self, df: DataFrame, name: str, attempt: int, spread: list[str] | None = None) -> None:
        """Append rows under ``attempt``, spread over write tasks by ``spread`` as well
        as the file id, so that one large snapshot is written by many tasks."""
        (df.withColumn("attempt", F.lit(attempt).cast("bigint"))
         .repartition("file_log_id", *(spread or []))
         .write.mode("append").partitionBy("file_log_id", "attempt")
         .parquet(self.path(name)))

    def _current(self, name: str, schema: StructType) -> DataFrame | None:
        """Rows of the latest committed attempt of each file id."""
        full = StructType(schema.fields + [StructField("attempt", LongType(), True)])
        own = self._read_own(name, full)
        if own is None:
            return None
        return (join_small(own, self.attempts(), ["file_log_id", "attempt"], "left_semi")
                .select(*[f.name for f in schema.fields]))

    # -- schools -------------------------------------------------------------------
    def schools(self) -> DataFrame:
        parts = [] if self.base is None else [self.base.schools()]
        own = self._read_own("schools", schemas.SCHOOLS)
        if own is not None:
            parts.append(own)
        return _union(parts) if parts else self._empty(schemas.SCHOOLS)

    def append_schools(self, rows: DataFrame) -> None:
        self._append(rows.select("school_id", "school_name"), "schools")

    # -- history, stage, rejects -----------------------------------------------------
    def reviews_log(self) -> DataFrame:
        own = self._current("reviews_log", schemas.REVIEWS_LOG)
        parts = []
        if self.base is not None:
            base = self.base.reviews_log().select(*schemas.REVIEWS_LOG_COLUMNS)
            if _exists(self.spark, self.path("attempts")):
                base = join_small(base, self.owned_file_ids(), "file_log_id", "left_anti")
            parts.append(base)
        if own is not None:
            parts.append(own)
        return _union(parts) if parts else self._empty(schemas.REVIEWS_LOG)

    def write_reviews(self, df: DataFrame, attempt: int) -> None:
        self._write_attempt(df.select(*schemas.REVIEWS_LOG_COLUMNS), "reviews_log", attempt, spread=["stage_id"])

    def stage(self) -> DataFrame:
        own = self._current("stage", schemas.STAGE)
        return own if own is not None else self._empty(schemas.STAGE)

    def write_stage(self, df: DataFrame, attempt: int) -> None:
        self._write_attempt(df.select(*[f.name for f in schemas.STAGE.fields]), "stage", attempt,
                            spread=["stage_id"])

    def rejects(self) -> DataFrame:
        own = self._current("rejects", schemas.REJECTS)
        return own if own is not None else self._empty(schemas.REJECTS)

    def write_rejects(self, df: DataFrame, attempt: int) -> None:
        self._write_attempt(df.select(*[f.name for f in schemas.REJECTS.fields]), "rejects", attempt)

    def base_stage_max(self) -> int:
        """Largest stage id in the base history, read once and kept in a tiny table."""
        p = self.path("base_stage_max")
        if _exists(self.spark, p):
            return int(self.spark.read.parquet(p).collect()[0][0])
        top = 0
        if self.base is not None:
            top = int(self.base.reviews_log().agg(F.max("stage_id")).collect()[0][0] or 0)
        self._append(self.spark.createDataFrame([(top,)], "stage_id bigint"), "base_stage_max")
        return top

    def last_stage_id(self, excluding: list[int]) -> int:
        """Largest stage id outside the files in ``excluding`` (base history and the
        warehouse's current stage rows), so a rerun of a batch numbers it the same way."""
        own = self.stage().select("file_log_id", "stage_id")
        if excluding:
            own = own.filter(~F.col("file_log_id").isin(excluding))
        top = own.agg(F.max("stage_id")).collect()[0][0]
        return max(int(top or 0), self.base_stage_max())

    # -- quarantine and report tables -------------------------------------------------
    def quarantine(self) -> DataFrame:
        own = self._read_own("quarantine", schemas.QUARANTINE)
        return own if own is not None else self._empty(schemas.QUARANTINE)

    def append_quarantine(self, df: DataFrame) -> None:
        """Keep newly found unreadable files; a file already kept is not added again.
        ``df`` must not derive from the quarantine table itself."""
        new = df.join(self.quarantine().select("file_name", "size_bytes"), ["file_name", "size_bytes"], "left_anti")
        self._append(new.select(*[f.name for f in schemas.QUARANTINE.fields]), "quarantine")

    def write_run(self, df: DataFrame, name: str) -> tuple[str, int, int]:
        """Write ``df`` as a new run of a result table. Readers see it once it is registered
        with ``register_runs``. Returns the table's name, the run and its row count."""
        run = new_token()
        df.write.mode("errorifexists").parquet(self.run_folder(name, run))
        return name, run, self.spark.read.schema(df.schema).parquet(self.run_folder(name, run)).count()

    def run_folder(self, name: str, run: int) -> str:
        return os.path.join(self.path(name), f"run={run}")

    def register_runs(self, runs: list[tuple[str, int, int]]) -> None:
        """Make these runs the current contents of their tables, all at once."""
        self._append(self.spark.createDataFrame(runs, RESULTS), "results")

    def append_rows(self, df: DataFrame, name: str) -> None:
        """Add rows to a table that is read back as it was written."""
        df.write.mode("append").parquet(self.path(name))

    def rows(self, name: str, schema: str | None = None) -> DataFrame:
        """Such a table; with a schema, one that was never written is empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        own = self._read_own(name, schema)
        return self._empty(schema) if own is None else own

    def read_result(self, name: str, schema) -> DataFrame:
        """The latest registered run of a result table."""
        manifest = self._read_own("results", RESULTS)
        top = None if manifest is None else manifest.filter(F.col("name") == name).agg(F.max("run")).collect()[0][0]
        if top is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.run_folder(name, top))

    def landing_files(self) -> DataFrame:
        if self.base is None:
            return self._empty(schemas.LANDING)
        return self.base.landing_files()
