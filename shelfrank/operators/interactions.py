"""Operators over the parsed interaction log (``shelf_events``).

Training uses only *valid read rows*: ``is_read`` true, a reader id, a rating
and a book id that parses to a 32-bit integer.  Unread rows are never
checked; they only contribute readers to the user map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import book_item_id
from shelfrank.functions.timeutil import MICROS_PER_HOUR, utc_date

# Validity classes of a log row, in the order they are tested.
STATUS_UNREAD = "unread"
STATUS_NULL_USER = "null_user"
STATUS_NULL_RATING = "null_rating"
STATUS_BAD_BOOK_ID = "bad_book_id"
STATUS_VALID = "valid"


def filter_read(events: DataFrame) -> DataFrame:
    """Rows whose ``is_read`` is true; false and null are dropped, repeats kept."""
    return events.where(F.col("is_read"))


def valid_read_rows(events: DataFrame) -> DataFrame:
    """Read rows fit for training, with the parsed integer ``item_id`` added."""
    return (
        filter_read(events)
        .where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
        .withColumn("item_id", book_item_id(F.col("book_id")))
        .where(F.col("item_id").isNotNull())
    )


def project_ratings(events: DataFrame) -> DataFrame:
    """(user_id, item_id, rating) training triples; ratings are copied as they are."""
    return valid_read_rows(events).select("user_id", "item_id", "rating")


def validation_status(events: DataFrame) -> DataFrame:
    """Each row with one ``status``: unread, null_user, null_rating, bad_book_id or valid."""
    status = (
        F.when(~F.coalesce(F.col("is_read"), F.lit(False)), F.lit(STATUS_UNREAD))
        .when(F.col("user_id").isNull(), F.lit(STATUS_NULL_USER))
        .when(F.col("rating").isNull(), F.lit(STATUS_NULL_RATING))
        .when(book_item_id(F.col("book_id")).isNull(), F.lit(STATUS_BAD_BOOK_ID))
        .otherwise(F.lit(STATUS_VALID))
    )
    return events.withColumn("status", status)


def validation_summary(events: DataFrame) -> DataFrame:
    """Rows and distinct readers per validity status."""
    return (
        validation_status(events)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"))
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """Every non-null reader id of the log, read rows or not."""
    return events.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def distinct_items(ratings: DataFrame) -> DataFrame:
    """Every item id of the training triples."""
    return ratings.select("item_id").distinct()


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(reader, book) pairs with two or more training rows."""
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("rating").alias("ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("rows") >= 2)
    )


def item_share(ratings: DataFrame) -> DataFrame:
    """Rows, distinct readers and share of all rows per book, ranked by rows.

    The per-book aggregate is one row per book, so the global ranking sorts
    a table the size of the catalogue, not of the log.
    """
    from shelfrank.operators.numbering import number_rows

    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("readers")
    )
    total = ratings.select(F.count(F.lit(1)).alias("t"))
    with_share = per_item.withColumn("share", F.col("rows") / total.scalar())
    ranked = number_rows(with_share, [F.col("rows").desc(), F.col("item_id").asc()], "rank", start=1)
    return ranked.select("item_id", "rows", "readers", "share", F.col("rank").cast("int").alias("rank"))


def late_rows_by_day(events: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per UTC arrival day: rows, rows that arrived over a day after their last update,
    and the largest such delay in hours."""
    delay_micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("date_updated"))
    late = delay_micros > F.lit(max_delay_hours * MICROS_PER_HOUR)
    return (
        events.select(
            utc_date(F.col("ingested_at")).alias("ingest_date"),
            (delay_micros / F.lit(float(MICROS_PER_HOUR))).alias("delay"),
            late.alias("late"),
        )
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("late"), 1)).alias("late_rows"),
            F.max(F.when(F.col("late"), F.col("delay"))).alias("max_delay_hours"),
        )
    )
