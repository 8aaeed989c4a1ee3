"""Parsing and validation of landed JSON lines of the interaction log.

Each landed line should be one JSON object with ``user_id``, ``book_id``,
``review_id``, ``is_read`` and ``rating``.  Parsing keeps every line with its
origin and an ``ok`` flag; validation accepts the lines fit for training or
for the user map and gives every other line exactly one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import json_fields as J
from shelfrank.functions.ids import book_item_id
from shelfrank.functions.rows import rows_where

# Quarantine reasons, in the order they are tested.
NOT_JSON_OBJECT = "not_json_object"
MISSING_USER_ID = "missing_user_id"
BAD_BOOK_ID = "bad_book_id"
MISSING_RATING = "missing_rating"

PARSED_COLUMNS = ["src_file", "line_no", "ok", "user_id", "book_id", "review_id", "is_read", "rating"]
ACCEPTED_COLUMNS = ["src_file", "line_no", "user_id", "book_id", "item_id", "is_read", "rating"]
QUARANTINE_COLUMNS = ["src_file", "line_no", "reason", "value"]


_FIELDS = ["user_id", "book_id", "review_id", "is_read", "rating"]


def parse_lines(lines: DataFrame, value_col: str = "value", integers: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per landed line; unparseable lines have ``ok`` false and null fields.

    ``book_id`` keeps its text whether the JSON held a string or a bare
    integer; ``is_read`` is true only for the JSON literal true; ``rating`` is
    a JSON number or null.  ``integers`` names further fields to read, each
    null unless it is a JSON integer that fits 64 bits.
    """
    staged = lines.select("src_file", "line_no", F.col(value_col).alias("value")).withColumn(
        "_text", J.strip_line(F.col("value"))
    )
    staged = J.with_fields(J.with_object(staged, F.col("_text"), "_obj"), "_obj", [*_FIELDS, *integers])

    def f(name):
        return F.col(f"_f_{name}"), F.col(f"_f_{name}_kind")

    ok = F.col("_obj").isNotNull()
    return staged.select(
        "src_file",
        "line_no",
        ok.alias("ok"),
        J.as_string(*f("user_id")).alias("user_id"),
        J.scalar_text(*f("book_id"), F.col("_text"), "book_id").alias("book_id"),
        J.as_string(*f("review_id")).alias("review_id"),
        F.when(ok, J.is_true(*f("is_read"))).alias("is_read"),
        J.as_number(*f("rating")).alias("rating"),
        *[J.as_integer(*f(name)).alias(name) for name in integers],
        "value",
    )


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``reason`` (null for accepted lines) to parsed lines.

    Unread lines are accepted whatever their book id and rating: they only
    feed the user map.  Read lines also need a valid book id and a numeric
    rating.
    """
    item_id = book_item_id(F.col("book_id"))
    reason = (
        F.when(~F.col("ok"), F.lit(NOT_JSON_OBJECT))
        .when(F.col("user_id").isNull(), F.lit(MISSING_USER_ID))
        .when(F.col("is_read") & item_id.isNull(), F.lit(BAD_BOOK_ID))
        .when(F.col("is_read") & F.col("rating").isNull(), F.lit(MISSING_RATING))
    )
    return parsed.withColumn("item_id", F.when(F.col("is_read"), item_id)).withColumn("reason", reason)


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted lines (each line parsed once, not again inside a pushed-down filter)."""
    return rows_where(
        classified.withColumn("_ok", F.col("reason").isNull()), lambda s: s["_ok"], ACCEPTED_COLUMNS + ["_ok"]
    ).drop("_ok")


def rejected(classified: DataFrame) -> DataFrame:
    return rows_where(classified, lambda s: s["reason"].isNotNull(), QUARANTINE_COLUMNS)


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (accepted interactions, quarantined lines)."""
    classified = classify_lines(parse_lines(lines))
    return accepted(classified), rejected(classified)


# Outcome partitions of an ingestion write: one dataset, two tables.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def outcome_rows(classified: DataFrame) -> DataFrame:
    """Classified lines with the columns of both tables and an ``outcome`` column.

    Written with ``partitionBy("outcome")``, one pass produces the
    interactions table (``outcome=accepted``) and the quarantine
    (``outcome=quarantined``); Parquet column pruning reads each back with
    only its own columns.  Only quarantined rows keep the line as received.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    return classified.select(
        "src_file", "line_no", "user_id", "book_id", "item_id", "is_read", "rating", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        outcome.alias("outcome"),
    )

