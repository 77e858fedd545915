"""Explicit schemas of every stored table and of the parsed review record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LANDING = _s(
    ("file_name", StringType()),
    ("creation_time", TimestampNTZType()),
    ("last_write_time", TimestampNTZType()),
    ("size_bytes", LongType()),
    ("content", StringType()),
)

FILE_LOG_COLUMNS = ["file_log_id", "file_name", "processed_date", "received_time", "status", "enabled"]
FILE_LOG = _s(
    ("file_log_id", LongType()),
    ("file_name", StringType()),
    ("processed_date", TimestampNTZType()),
    ("received_time", TimestampNTZType()),
    ("status", IntegerType()),
    ("enabled", IntegerType()),
)
# The stored ledger is append-only; the row with the highest version of an id is current.
# ``settled`` is 0 on a registration and 1 once the load of that id finished (loaded or
# failed), so a rerun can tell an interrupted load from a finished one.
FILE_LOG_VERSIONED = StructType(FILE_LOG.fields + [StructField("version", LongType(), True),
                                                   StructField("settled", IntegerType(), True)])

SCHOOLS = _s(("school_id", LongType()), ("school_name", StringType()))

# The 14 fields extracted from one review record, in their stored order.
REVIEW_FIELDS = _s(
    ("review_id", LongType()),
    ("review_date", TimestampNTZType()),
    ("review_title", StringType()),
    ("reviewer_name", StringType()),
    ("review", StringType()),
    ("response", StringType()),
    ("campus", StringType()),
    ("course", StringType()),
    ("deep_link_path", StringType()),
    ("deep_link_target", StringType()),
    ("rate_curriculum", DoubleType()),
    ("rate_instructors", DoubleType()),
    ("rate_job_assistance", DoubleType()),
    ("rate_overall_experience", DoubleType()),
)
REVIEW_FIELD_NAMES = [f.name for f in REVIEW_FIELDS.fields]
RATING_COLUMNS = ["rate_curriculum", "rate_instructors", "rate_job_assistance", "rate_overall_experience"]

REVIEWS_LOG = StructType(
    [
        StructField("file_log_id", LongType(), True),
        StructField("stage_id", LongType(), True),
        StructField("school_id", LongType(), True),
    ]
    + REVIEW_FIELDS.fields
)
REVIEWS_LOG_COLUMNS = [f.name for f in REVIEWS_LOG.fields]

# Positional cells 1..8 of a snapshot row, by name.
CELL_NAMES = [
    "school_name",
    "url",
    "rating_count",
    "rating",
    "rating_content",
    "reviews_html",
    "current_url",
    "error",
]

STAGE = StructType(
    [
        StructField("file_log_id", LongType(), True),
        StructField("position", LongType(), True),
        StructField("stage_id", LongType(), True),
    ]
    + [StructField(c, StringType(), True) for c in CELL_NAMES]
    + [StructField("loaded_reviews", LongType(), True)]
)

REJECTS = _s(
    ("file_log_id", LongType()),
    ("stage_id", LongType()),
    ("position", LongType()),
    ("reason", StringType()),
)

PARSED_DOCUMENT = _s(
    ("parse_ok", BooleanType()),
    ("blank", BooleanType()),
    ("row_count", LongType()),
    ("position", LongType()),
    ("cells", ArrayType(StringType())),
)

REVIEW_DIFFERENCES = _s(
    ("difference_id", LongType()),
    ("school_id", LongType()),
    ("first_file_log_id", LongType()),
    ("second_file_log_id", LongType()),
    ("count_first_file", LongType()),
    ("count_second_file", LongType()),
)

MISSING_REVIEWS = _s(
    ("difference_id", LongType()),
    ("school_id", LongType()),
    ("review_id", LongType()),
    ("review", StringType()),
    ("rate_curriculum", DoubleType()),
    ("rate_instructors", DoubleType()),
    ("rate_job_assistance", DoubleType()),
    ("rate_overall_experience", DoubleType()),
)

QUARANTINE = _s(
    ("file_name", StringType()),
    ("size_bytes", LongType()),
    ("reason", StringType()),
    ("found_at", TimestampNTZType()),
)

LOAD_OUTCOME = _s(
    ("file_name", StringType()),
    ("file_log_id", LongType()),
    ("outcome", StringType()),
    ("status", IntegerType()),
    ("enabled", IntegerType()),
    ("stage_rows", LongType()),
    ("loaded_reviews", LongType()),
)
