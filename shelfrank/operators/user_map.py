"""The dictionary from reader id to dense integer id.

ALS needs 32-bit integer ids, so reader ids are numbered 0..n-1.  Numbering
follows the byte order of ``user_id`` (or another total order), which makes
the map independent of partitioning and reruns.  An existing map is only ever
extended: known readers keep their ids and new readers continue after the
largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.interactions import distinct_users
from shelfrank.operators.numbering import number_rows


class UserMapError(ValueError):
    """The stored map repeats a reader id or a dense id."""


def assign_user_ids(users: DataFrame) -> DataFrame:
    """Number distinct reader ids 0..n-1 in ascending byte order of ``user_id``."""
    numbered = number_rows(users.select("user_id"), [F.col("user_id").asc()], "user_idx")
    return numbered.select("user_id", F.col("user_idx").cast("int").alias("user_idx"))


def build_user_map(events: DataFrame) -> DataFrame:
    """Gap-free map over every non-null reader of the log, read rows or not."""
    return assign_user_ids(distinct_users(events))


def assign_user_ids_first_seen(read_lines: DataFrame) -> DataFrame:
    """Number readers by their first read line, comparing (src_file, line_no).

    One line belongs to one reader, so first positions never tie.
    """
    first = read_lines.groupBy("user_id").agg(
        F.min(F.struct("src_file", "line_no")).alias("first")
    )
    numbered = number_rows(
        first.select("user_id", F.col("first.src_file").alias("f_file"), F.col("first.line_no").alias("f_line")),
        [F.col("f_file").asc(), F.col("f_line").asc()],
        "user_idx",
    )
    return numbered.select("user_id", F.col("user_idx").cast("int").alias("user_idx"))


def check_user_map(user_map: DataFrame) -> None:
    """Raise when a reader id or a dense id occurs twice (one aggregation job)."""
    stats = user_map.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("ids"),
        F.countDistinct("user_idx").alias("idxs"),
        F.count("user_id").alias("non_null_ids"),
    ).first()
    if stats["ids"] != stats["non_null_ids"] or stats["rows"] != stats["non_null_ids"]:
        raise UserMapError("stored user map has a null or repeated user_id")
    if stats["idxs"] != stats["rows"]:
        raise UserMapError("stored user map has a null or repeated user_idx")


def extend_user_map(user_map: DataFrame, new_readers: DataFrame, validate: bool = True) -> DataFrame:
    """Keep every stored row and give unseen readers ids after the largest one.

    ``new_readers`` holds candidate reader ids (repeats and nulls allowed).
    New ids follow the byte order of ``user_id``.  Running the result through
    again adds nothing.
    """
    if validate:
        check_user_map(user_map)
    stored = user_map.select("user_id", F.col("user_idx").cast("bigint").alias("user_idx"))
    candidates = new_readers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    unseen = candidates.join(stored.select("user_id"), "user_id", "left_anti")
    next_id = stored.select(F.coalesce(F.max("user_idx") + 1, F.lit(0)).alias("m")).scalar()
    numbered = number_rows(unseen, [F.col("user_id").asc()], "user_idx", offset=next_id)
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        numbered.select("user_id", "user_idx", F.lit(True).alias("is_new"))
    )


def encode_ratings(ratings: DataFrame, user_map: DataFrame) -> DataFrame:
    """Swap reader ids for dense ids; readers missing from the map drop out.

    A plain equi-join: adaptive execution turns it into a broadcast when the
    map turns out small and splits skewed readers otherwise.
    """
    mapped = user_map.select("user_id", F.col("user_idx").cast("int").alias("user_idx"))
    return ratings.join(mapped, "user_id", "inner")


def unmapped_readers(valid_rows: DataFrame, user_map: DataFrame) -> DataFrame:
    """Per reader missing from the map: lost rows, distinct books, first shelving time."""
    lost = valid_rows.join(user_map.select("user_id"), "user_id", "left_anti")
    return lost.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("items"),
        F.min("date_added").alias("first_added"),
    )
