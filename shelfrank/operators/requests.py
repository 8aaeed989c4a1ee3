"""Decoding and routing of candidate-selection request records.

A record carries an optional UTF-8 key and a UTF-8 JSON value
``{"userId": <dense user id>, "history": [{"id": <book id>, "rating": <number>}, ...]}``.
Redelivered copies share (topic, partition, offset) and are answered once.
Every record either decodes into a request or is rejected with one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import NO_KEY
from shelfrank.functions import json_fields as J
from shelfrank.functions.rows import rows_where
from shelfrank.functions.text import is_utf8, utf8_or_null
from shelfrank.functions.timeutil import utc_hour
from shelfrank.operators.skew import join_dimension

# Reject reasons, in the order they are tested.
BAD_KEY = "bad_key"
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
BAD_USER_ID = "bad_user_id"

ROUTE_WARM = "warm"
ROUTE_COLD = "cold"

RECORD_ID = ["topic", "partition", "offset"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies are identical in every column, so whole-row
    de-duplication is a hash aggregate that combines copies map-side.
    """
    return records.distinct()


def request_id_of(records: DataFrame):
    return F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))


def decode_keys(records: DataFrame) -> DataFrame:
    """``key_text``: the key as UTF-8 text, NO_KEY for a null key, null for invalid bytes."""
    key_text = F.when(F.col("key").isNull(), F.lit(NO_KEY)).otherwise(utf8_or_null(F.col("key")))
    return records.select(
        request_id_of(records).alias("request_id"),
        key_text.alias("key_text"),
        (F.col("key").isNull() | is_utf8(F.col("key"))).alias("key_ok"),
    )


def _history(obj: F.Column) -> F.Column:
    """History elements in order; elements without an integer id and a numeric rating drop out."""
    elements = F.try_variant_get(obj, "$.history", "array<variant>")
    as_structs = F.transform(
        elements,
        lambda e: F.struct(J.element_id(e).alias("id"), J.element_number(e, "rating").alias("rating")),
    )
    kept = F.filter(as_structs, lambda x: x["id"].isNotNull() & x["rating"].isNotNull())
    return F.coalesce(kept, F.array().cast("array<struct<id:bigint,rating:double>>"))


def classify_records(records: DataFrame) -> DataFrame:
    """Decode every (deduplicated) record and attach ``reason`` (null when valid).

    Output columns: request_id, key, user_idx, history, reason, value, timestamp.
    """
    staged = records.select(
        request_id_of(records).alias("request_id"),
        "key",
        "value",
        "timestamp",
        is_utf8(F.col("key")).alias("_key_ok"),
        is_utf8(F.col("value")).alias("_value_ok"),
    ).withColumn("_text", F.when(F.col("_value_ok"), F.col("value").cast("string")))
    staged = J.with_fields(J.with_object(staged, F.col("_text"), "_obj"), "_obj", ["userId"])
    user_idx = J.digits_id(F.col("_f_userId"), F.col("_f_userId_kind"))
    decoded = staged.select("*", user_idx.alias("user_idx"))
    reason = (
        F.when(F.col("key").isNotNull() & ~F.col("_key_ok"), F.lit(BAD_KEY))
        .when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~F.col("_value_ok"), F.lit(BAD_UTF8))
        .when(F.col("_obj").isNull(), F.lit(BAD_JSON))
        .when(F.col("user_idx").isNull(), F.lit(BAD_USER_ID))
    )
    return decoded.select(
        "request_id",
        F.coalesce(F.col("key").cast("string"), F.lit(NO_KEY)).alias("key"),
        "user_idx",
        F.when(reason.isNull(), _history(F.col("_obj"))).alias("history"),
        reason.alias("reason"),
        "value",
        "timestamp",
    )


VALID_COLUMNS = ["request_id", "key", "user_idx", "history"]
REJECT_COLUMNS = ["request_id", "reason", "value", "timestamp"]


def valid_of(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Decoded requests of classified records (each record parsed once)."""
    cols = VALID_COLUMNS + list(extra or []) + ["_valid"]
    return rows_where(
        classified.withColumn("_valid", F.col("reason").isNull()), lambda s: s["_valid"], cols
    ).drop("_valid")


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected records of classified records, with reason and raw bytes."""
    return rows_where(classified, lambda s: s["reason"].isNotNull(), REJECT_COLUMNS)


def decode_requests(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid requests: request_id, key, user_idx, history (ordered list)."""
    base = dedupe_records(records) if deduplicate else records
    return valid_of(classify_records(base))


def reject_requests(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Records that do not decode, with the first reason that applies and the raw value."""
    base = dedupe_records(records) if deduplicate else records
    return rejects_of(classify_records(base))


def rejects_by_hour(rejects: DataFrame) -> DataFrame:
    return (
        rejects.groupBy("reason", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def explode_history(requests: DataFrame) -> DataFrame:
    """One row per history element with its 0-based position."""
    return requests.select(
        "request_id", F.posexplode("history").alias("pos", "h")
    ).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("h.id").alias("item_id"),
        F.col("h.rating").alias("rating"),
    )


def history_vector(history_rows: DataFrame) -> DataFrame:
    """One rating per (request, book): the element at the largest position wins."""
    return history_rows.groupBy("request_id", "item_id").agg(
        F.max_by("rating", "pos").alias("rating")
    )


def match_history(history: DataFrame, items: DataFrame, broadcast: bool = False) -> DataFrame:
    """History rows whose book is in the catalogue (``items.book_id``).

    ``broadcast`` says that the catalogue's ids fit a broadcast; otherwise a
    book that is in very many histories is spread over several tasks.
    """
    known = items.select(F.col("book_id").alias("item_id"))
    return join_dimension(history, known, "item_id", "request_id", broadcast, "inner").select("request_id", "item_id", "rating")


def route_requests(requests: DataFrame, user_vectors: DataFrame, broadcast: bool = False) -> DataFrame:
    """Attach ``route``: warm when the model holds a vector for the user, else cold.

    ``broadcast`` says that the known users' ids fit a broadcast; otherwise a
    user with very many requests is spread over several tasks.
    """
    known = user_vectors.select(F.col("user_idx"), F.lit(True).alias("_known"))
    return (
        join_dimension(requests, known, "user_idx", "request_id", broadcast, "left")
        .withColumn("route", F.when(F.col("_known"), F.lit(ROUTE_WARM)).otherwise(F.lit(ROUTE_COLD)))
        .drop("_known")
    )


def history_class(routed: DataFrame, history: DataFrame, matched: DataFrame) -> DataFrame:
    """Per routed request: 'ignored' (warm), or for cold ones 'empty', 'unmatched' or 'matched'."""
    has_rows = history.select("request_id").distinct().withColumn("_has", F.lit(True))
    has_match = matched.select("request_id").distinct().withColumn("_match", F.lit(True))
    joined = routed.join(has_rows, "request_id", "left").join(has_match, "request_id", "left")
    klass = (
        F.when(F.col("route") == ROUTE_WARM, F.lit("ignored"))
        .when(F.col("_has").isNull(), F.lit("empty"))
        .when(F.col("_match").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("matched"))
    )
    return joined.withColumn("history_class", klass).drop("_has", "_match")
