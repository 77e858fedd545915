"""Jobs over a folder as nightly scans found it, and over files written anew.

``folder_scans`` has one row per file and scan: file_name, scan_time, last_write_time and
content as bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import name_key, utf8_text
from revtrail.operators.extraction import extract_reviews
from revtrail.operators.history import EDITABLE_COLUMNS
from revtrail.operators.review_keys import enforce_review_keys
from revtrail.plans.load import _warehouse
from revtrail.session import cut_lineage, join_small
from revtrail.settings import DEFAULT, RunSettings
from revtrail.sources import landing as drop
from revtrail.sources.tables import SourceTables, Warehouse


QUARANTINED_BYTES = "file_name string, scan_time timestamp_ntz, content binary, digest string"


def judged_sightings(scans: DataFrame) -> DataFrame:
    """file_name, scan_time and reason of every json-named file in ``scans``; the reason is
    null for a readable one. Equal content is parsed once, however many scans found it."""
    files = drop.json_files(scans).select("file_name", "scan_time", F.sha2("content", 256).alias("digest"), "content")
    versions = files.select("digest", utf8_text("content").alias("content")).dropDuplicates(["digest"])
    parsed = drop.parse_documents(versions).select(
        "digest", F.when(~F.col("parse_ok"), F.when(F.col("blank"), "empty").otherwise("invalid")).alias("reason"))
    return files.drop("content").join(parsed, "digest").select("file_name", "scan_time", "digest", "reason").distinct()


def update_quarantine(warehouse: Warehouse, scans: DataFrame) -> None:
    """Add what ``scans`` shows to the warehouse's sightings, and keep the bytes of each
    file's latest unreadable version, once for as long as it stays unchanged. A scan that was
    added before changes nothing."""
    seen = cut_lineage(judged_sightings(scans))
    latest = seen.filter("reason is not null").groupBy("file_name").agg(
        F.max("scan_time").alias("scan_time"), F.max_by("digest", "scan_time").alias("digest"))
    new = cut_lineage(latest.join(warehouse.rows("quarantined_bytes", QUARANTINED_BYTES), ["file_name", "digest"], "left_anti"))
    bad = scans.select("file_name", "scan_time", "content").join(new, ["file_name", "scan_time"])
    warehouse.append_rows(bad.dropDuplicates(["file_name", "scan_time"]), "quarantined_bytes")
    warehouse.append_rows(seen, "sightings")


def quarantined_files(sightings: DataFrame) -> DataFrame:
    """One row per file that was unreadable in a scan: first and last such scan, their
    number, the last reason, and the first scan after them that found it readable."""
    bad = F.col("reason").isNotNull()
    marked = sightings.distinct().withColumn(
        "last_bad", F.max(F.when(bad, F.col("scan_time"))).over(Window.partitionBy("file_name")))
    return marked.filter("last_bad is not null").groupBy("file_name").agg(
        F.min(F.when(bad, F.col("scan_time"))).alias("first_seen"), F.max("last_bad").alias("last_seen"),
        F.count(F.when(bad, 1)).alias("sightings"), F.max(F.when(F.col("scan_time") == F.col("last_bad"), F.col("reason"))).alias("reason"),
        F.min(F.when(F.col("scan_time") > F.col("last_bad"), F.col("scan_time"))).alias("readable_since"))


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable files of all scans, kept in the quarantine tables of a new warehouse."""
    wh = _warehouse(spark, tables_dir, "quarantine")
    update_quarantine(wh, SourceTables(spark, tables_dir).table("folder_scans"))
    return quarantined_files(wh.rows("sightings"))


def rewritten_file_changes(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULT) -> DataFrame:
    """What the history misses of files that were written anew after they were loaded.

    The reviews that a load would accept from the file now are held against those stored
    for it: added, removed, or edited, with the columns that differ.
    """
    t = SourceTables(spark, tables_dir)
    loads = t.file_log().filter("status = 1").groupBy("file_name").agg(
        F.max(F.struct("file_log_id", "received_time")).alias("load")).select("file_name", "load.*")
    anew = cut_lineage(join_small(drop.json_files(t.landing_files()).select("file_name", "last_write_time"), loads, "file_name")
                       .filter("last_write_time > received_time").select("file_name", "file_log_id"))
    parsed = drop.parse_documents(join_small(t.landing_files().select("file_name", "content"), anew, "file_name"),
                                  spark.sparkContext.defaultParallelism, with_rows=True)
    parsed = cut_lineage(parsed.filter("parse_ok"))
    pages = drop.project_cells(drop.explode_snapshot_rows(parsed, keys=["file_log_id"]), keys=["file_log_id"])
    fit = pages.filter(F.char_length("school_name") <= s.max_name_length).withColumn("school_key", name_key("school_name"))
    records = cut_lineage(extract_reviews(fit, keys=["file_log_id", "position", "school_key"]))
    accepted = enforce_review_keys(records, ["file_log_id", "school_key"]).filter("accepted")
    key = ["file_log_id", "school_key", "review_id"]
    new = records.join(accepted, ["file_log_id", "school_key", "position"], "left_semi").select(*key, F.struct(*EDITABLE_COLUMNS).alias("new"))
    stored = join_small(t.reviews_log(), drop.parsed_files(parsed).select("file_log_id"), "file_log_id", "left_semi")
    names = t.schools().select("school_id", name_key("school_name").alias("school_key"))
    old = join_small(stored, names, "school_id", "left").select(*key, F.struct(*EDITABLE_COLUMNS).alias("old")).dropDuplicates(key)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in EDITABLE_COLUMNS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "edited")
    return (new.join(old, key, "full").withColumn("change", change).filter("change is not null")
            .select(*key, "change", F.when(F.col("change") == "edited", differing).alias("changed")))
