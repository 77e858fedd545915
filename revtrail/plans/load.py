"""Loading snapshot files into the ledger, the school dimension and the history.

One set-based pass loads a whole batch of files. Write order, so that a stop at any
point followed by a rerun leaves the same tables as a clean run:

1. append ledger rows with status 0 (the registration);
2. append unseen schools (anti-joined, so a repeat inserts nothing);
3. append the batch's history, stage and rejects rows under a new load attempt, then
   commit the attempt, which makes them the current rows of those file ids;
4. append ledger rows with status 1 and the volume-gate flag (the completion).

Every frame derived from a table is stored in the shared checkpoint folder
before that table is written, which also cuts lineage so a lost executor does not
re-read and re-parse the snapshot files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail import schemas
from revtrail.functions.columns import ts_ntz
from revtrail.operators import ledger, schools as school_ops
from revtrail.operators.extraction import extract_reviews
from revtrail.operators.review_keys import enforce_review_keys
from revtrail.session import cut_lineage, fresh_run_dir, join_small, stored
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources import landing as drop
from revtrail.sources.tables import SourceTables, Warehouse, new_token


def _ordered_pages(parsed: DataFrame, last_stage_id: int, blurb_length: int) -> DataFrame:
    """Stage rows of readable files: file id, position, stage id and the 8 cells.

    Stage ids continue after ``last_stage_id`` and increase with (file id, position):
    each file's offset is the running total of earlier files' row counts, computed on
    the small per-file table.
    """
    files = drop.parsed_files(parsed).filter(F.col("parse_ok")).select("file_log_id", "row_count")
    w = Window.orderBy("file_log_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_log_id", F.coalesce(F.sum("row_count").over(w), F.lit(0)).alias("_offset"))
    rows = drop.explode_snapshot_rows(parsed, keys=["file_log_id"])
    pages = drop.project_cells(rows, keys=["file_log_id"], blurb_length=blurb_length)
    # stored, since the pages are read in several steps of a load
    pages = join_small(pages, cut_lineage(offsets), "file_log_id", limit=100_000)
    return pages.withColumn("stage_id", (F.lit(last_stage_id) + F.col("_offset") + F.col("position") + 1)
                            .cast("bigint")).drop("_offset")


def load_files(warehouse: Warehouse, keyed: DataFrame, s: RunSettings = DEFAULT,
               landing: DataFrame | None = None) -> DataFrame:
    """Load landing rows that already carry their ``file_log_id``.

    ``keyed`` names the files and their ids; their content is read from ``landing``
    (by default from ``keyed`` itself). Only the keys are checkpointed - they derive
    from the ledger this load appends to - so file contents are not copied.

    Returns one outcome row per file: file_name, file_log_id, outcome ('loaded' or
    'failed'), status, enabled, stage_rows and loaded_reviews.
    """
    spark = warehouse.spark
    source = keyed if landing is None else landing
    keyed = cut_lineage(keyed.select("file_name", "last_write_time", "size_bytes", "file_log_id"))
    ids = [int(r[0]) for r in keyed.select("file_log_id").collect()]  # one id per file in the batch
    if not ids:
        return spark.createDataFrame([], schemas.LOAD_OUTCOME)

    # 1. registration
    warehouse.append_file_log(ledger.register_files(keyed, s.run_time), settled=False)

    # 2. parse, and store what it gives once: it feeds the stage rows and the per-file outcome
    # about one file per task: a task then holds one document, not a batch of them
    files = join_small(source.select("file_name", "content"), keyed, "file_name", "inner", limit=100_000)
    documents = stored(drop.parse_documents(files, partitions=len(ids), with_rows=True), "documents")
    parsed = cut_lineage(drop.parsed_files(documents))
    pages = _ordered_pages(documents, warehouse.last_stage_id(excluding=ids), s.blurb_length)

    # 3. schools: insert unseen names (first spelling in file-id then position order)
    named = pages.filter(F.col("school_name").isNotNull()).withColumn(
        "order", F.struct("file_log_id", "position"))
    fresh = cut_lineage(school_ops.new_schools(named, warehouse.schools(), s.max_name_length))
    warehouse.append_schools(fresh.select("school_id", "school_name"))

    # 4. resolve ids; too-long names reject the page; extract the rest
    fit = named.filter(F.char_length("school_name") <= s.max_name_length)
    resolved = school_ops.resolve_school_ids(fit, warehouse.schools())
    records = stored(
        extract_reviews(resolved.filter(F.col("school_id").isNotNull()),
                        keys=["file_log_id", "stage_id", "position", "school_id"]), "records")

    # 5. key checks per page; accepted records become history rows
    verdicts = cut_lineage(enforce_review_keys(records, ["file_log_id", "school_id"]))
    accepted = verdicts.filter("accepted").select("file_log_id", "position")
    history = join_small(records, accepted, ["file_log_id", "position"], "left_semi")
    attempt = new_token()
    warehouse.write_reviews(history.select(*schemas.REVIEWS_LOG_COLUMNS), attempt)

    loaded = (verdicts.filter("accepted").select("file_log_id", "position", F.col("records").alias("loaded_reviews")))
    stage = pages.join(loaded, ["file_log_id", "position"], "left").withColumn(
        "loaded_reviews", F.coalesce("loaded_reviews", F.lit(0)).cast("bigint"))
    warehouse.write_stage(stage, attempt)

    too_long = named.filter(F.char_length("school_name") > s.max_name_length).select(
        "file_log_id", "stage_id", "position", F.lit("name_too_long").alias("reason"))
    key_rejects = verdicts.filter(~F.col("accepted")).join(
        pages.select("file_log_id", "position", "stage_id"), ["file_log_id", "position"]).select(
        "file_log_id", "stage_id", "position", "reason")
    warehouse.write_rejects(too_long.unionByName(key_rejects), attempt)
    # the batch's rows become current for its file ids only now; an unreadable file keeps
    # what an earlier load stored for it
    readable = [int(r[0]) for r in parsed.filter("parse_ok").select("file_log_id").collect()]
    warehouse.commit_attempt(readable, attempt)

    # 6. completion and volume gate (the commit)
    per_file = stage.groupBy("file_log_id").agg(F.sum("loaded_reviews").alias("_loaded"))
    files = parsed.select("file_log_id", "file_name", "parse_ok", "row_count").join(per_file, "file_log_id", "left")
    loaded_n = F.coalesce("_loaded", F.lit(0)).cast("bigint")
    stage_rows = F.coalesce("row_count", F.lit(0)).cast("bigint")
    enabled = F.when(stage_rows == 0, 1).when(loaded_n < s.min_reviews, 0).otherwise(1)
    outcome = cut_lineage(files.select(
        "file_name", "file_log_id",
        F.when(F.col("parse_ok"), F.lit("loaded")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(F.col("parse_ok"), 1).otherwise(0).cast("int").alias("status"),
        F.when(F.col("parse_ok"), enabled).otherwise(0).cast("int").alias("enabled"),
        F.when(F.col("parse_ok"), stage_rows).alias("stage_rows"),
        F.when(F.col("parse_ok"), loaded_n).alias("loaded_reviews"),
    ))
    done = outcome.join(keyed.select("file_log_id", "last_write_time"), "file_log_id").select(
        "file_log_id", "file_name", ts_ntz(s.run_time).alias("processed_date"),
        F.col("last_write_time").alias("received_time"), "status", "enabled")
    warehouse.append_file_log(done, settled=True)
    return outcome


def _candidates(warehouse: Warehouse, landing: DataFrame):
    """Split json-named files with no completed ledger row into new, resumed and
    skipped ones. A file whose only ledger rows are unsettled registrations, left by a
    run that stopped, is resumed under its id; any other ledger row skips it."""
    current = warehouse.file_log()
    pending = ledger.pending_files(landing, current)
    rows = warehouse.file_log_current().select("file_name", "file_log_id", "settled")
    by_name = rows.groupBy("file_name").agg(
        F.max("file_log_id").alias("file_log_id"),
        F.min(F.when(F.col("settled") == 0, 1).otherwise(0)).alias("_unsettled"),
    )
    tagged = pending.join(by_name, "file_name", "left")
    new = tagged.filter(F.col("file_log_id").isNull()).drop("file_log_id", "_unsettled")
    resumed = tagged.filter(F.col("_unsettled") == 1).drop("_unsettled")
    skipped = tagged.filter(F.col("_unsettled") == 0).select("file_name")
    keyed_new = ledger.assign_keys(new, current).select("file_name", "file_log_id")
    keyed = (new.join(keyed_new, "file_name")
             .unionByName(resumed.select(*new.columns, "file_log_id")))
    return keyed, skipped


def run_ingest(warehouse: Warehouse, landing: DataFrame, s: RunSettings = DEFAULT) -> DataFrame:
    """The daily job: find pending snapshot files and load them, oldest first.

    Returns one row per candidate with its outcome ('loaded', 'failed' or 'skipped').
    """
    keyed, skipped = _candidates(warehouse, landing)
    keyed = cut_lineage(keyed.select("file_name", "last_write_time", "size_bytes", "file_log_id"))
    skipped = cut_lineage(skipped)
    outcome = load_files(warehouse, keyed, s, landing=landing)
    skipped_rows = skipped.select(
        "file_name", F.lit(None).cast("bigint").alias("file_log_id"), F.lit("skipped").alias("outcome"),
        F.lit(None).cast("int").alias("status"), F.lit(None).cast("int").alias("enabled"),
        F.lit(None).cast("bigint").alias("stage_rows"), F.lit(None).cast("bigint").alias("loaded_reviews"))
    return outcome.unionByName(skipped_rows)


def run_retry(warehouse: Warehouse, landing: DataFrame, s: RunSettings = DEFAULT) -> DataFrame:
    """Reload files whose load started but never finished, under their largest id,
    replacing their partial history. Returns one row per retried file."""
    current = warehouse.file_log()
    by_name = current.groupBy("file_name").agg(
        F.max("file_log_id").alias("file_log_id"),
        F.max("status").alias("_best"))
    stuck = by_name.filter(F.col("_best") == 0).drop("_best")
    keyed = cut_lineage(landing.drop("content").join(stuck, "file_name"))
    return with_stored_reviews(warehouse, load_files(warehouse, keyed, s, landing=landing))


def with_stored_reviews(warehouse: Warehouse, outcome: DataFrame) -> DataFrame:
    """Outcomes of loads with the number of history rows that each file has now."""
    ids = [int(r[0]) for r in outcome.select("file_log_id").collect()]  # one per tried file
    # the literal id list reaches the scans: partitions and row groups are pruned
    after = (warehouse.reviews_log().filter(F.col("file_log_id").isin(ids))
             .groupBy("file_log_id").agg(F.count(F.lit(1)).cast("bigint").alias("_n")))
    res = outcome.join(after, "file_log_id", "left")
    return cut_lineage(res.select("file_name", "file_log_id", "outcome", "status", "enabled",
                                  F.coalesce("_n", F.lit(0)).cast("bigint").alias("loaded_reviews")))


# -- packaged jobs over a table folder ---------------------------------------------------

def _warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    return Warehouse(spark, fresh_run_dir(spark, purpose), SourceTables(spark, tables_dir))


def ingest_pending(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """The daily ingest over the folder's drop folder; one outcome row per candidate."""
    wh = _warehouse(spark, tables_dir, "ingest")
    return run_ingest(wh, wh.landing_files(), s)


def load_snapshots(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Load every json-named file with no ledger row of its name."""
    wh = _warehouse(spark, tables_dir, "load")
    current = wh.file_log()
    new = ledger.unregistered(wh.landing_files(), current)
    keyed = new.drop("content").join(ledger.assign_keys(new, current).select("file_name", "file_log_id"),
                                     "file_name")
    return load_files(wh, keyed, s, landing=wh.landing_files())


def retry_failed_loads(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """Reload files whose load never finished, under their existing ids."""
    wh = _warehouse(spark, tables_dir, "retry")
    return run_retry(wh, wh.landing_files(), s)
