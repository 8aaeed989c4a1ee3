"""Id parsing and the seeded hash used for splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid book id: 1 to 10 ASCII digits, optionally surrounded by ASCII white
# space, with a value below 2^31 so that it fits ALS's 32-bit item ids.
_BOOK_ID = r"^[ \t\n\r\f\u000B]*([0-9]{1,10})[ \t\n\r\f\u000B]*\z"
_INT_LIMIT = 2**31


def book_item_id(book_id: Column) -> Column:
    """Integer value of a textual book id, or null when it is not a valid id.

    ``'00123'`` and ``' 123 '`` both give 123; ``'12.0'``, ``'-5'``, ``''`` and
    full-width digits give null.
    """
    digits = F.regexp_extract(book_id, _BOOK_ID, 1)
    value = F.when(book_id.rlike(_BOOK_ID), digits.try_cast("bigint"))
    return F.when(value < F.lit(_INT_LIMIT), value.cast("int"))


def seeded_bucket(user_id: Column, book_id: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<user_id>:<book_id>') as an unsigned integer.

    Depends only on the row's own values, so repeats of a (reader, book) pair
    share a bucket whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), user_id, F.lit(":"), book_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_label(bucket: Column, train_percent: int = 80) -> Column:
    return F.when(F.pmod(bucket, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(bucket: Column, folds: int = 3) -> Column:
    return F.pmod(bucket, F.lit(folds)).cast("int")
