"""Session-level helpers: the shared scratch folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast. Sides such
# as the ledger (one row per snapshot file) or the per-school snapshot index (one row
# per school and file) stay far below this; above it the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder is created and set,
    as tests do; on a cluster the setting is required, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="revtrail-ckpt-")
    sc.setCheckpointDir(root)
    return root


def local_path(path: str) -> str:
    """A mounted folder's path without the scheme ``file:``; other addresses unchanged."""
    return path.removeprefix("file:")


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run's tables."""
    return os.path.join(local_path(checkpoint_root(spark)), "revtrail", f"{purpose}-{uuid.uuid4().hex[:12]}")


def has_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` holds at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int | None = None) -> DataFrame:
    """Join ``big`` to a dimension-like ``small`` side (ledger, school dimension, the
    per-school snapshot index).

    By default the side is sized at run time: with adaptive execution on, Spark
    broadcasts it only when its materialised size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a sort-merge
    join (splitting skewed partitions). When ``limit`` is given - for sides that are
    already materialised, so counting is cheap - the row count is checked here and the
    side is broadcast explicitly when within the limit.
    """
    if limit is not None and has_at_most(small, limit):
        small = F.broadcast(small)
    return big.join(small, on, how)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage, so a
    lost executor does not force re-reading and re-parsing the sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read back. Cuts the lineage as
    ``cut_lineage`` does, for wide rows of which later steps read only some columns."""
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
