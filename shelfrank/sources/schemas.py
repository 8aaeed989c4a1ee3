"""Declared schemas of the tables the jobs read.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SHELF_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date_added", T.TimestampType()),
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SHELF_LINES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

READER_IDS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_idx", T.LongType()),
    ]
)

USER_VECTORS = T.StructType(
    [
        T.StructField("user_idx", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

ITEM_VECTORS = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

REQUEST_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Accepted interaction rows produced by ingestion of landed lines.
INTERACTIONS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One current row per shelf entry, with the line that it comes from.
SHELF_ENTRIES = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("date_updated", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

# The stored user map as written to CSV.
USER_MAP = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_idx", T.LongType()),
    ]
)

HISTORY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
        ]
    )
)

TABLES = {
    "shelf_events": SHELF_EVENTS,
    "shelf_lines": SHELF_LINES,
    "shelf_changes": SHELF_LINES,
    "reader_ids": READER_IDS,
    "user_vectors": USER_VECTORS,
    "item_vectors": ITEM_VECTORS,
    "request_records": REQUEST_RECORDS,
}
