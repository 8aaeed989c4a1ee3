"""Joins against a large dimension table when a few keys carry much of the data.

A shuffle join sends every row of one key to one task, so a key holding a
third of the rows makes one task do a third of the work.  ``salted_join``
finds the hot keys first (a per-key count, combined map-side), spreads each
hot key's rows over ``salts`` tasks, and replicates only the matching
dimension rows ``salts`` times.  Cold keys join as usual.  The hot-key set
has at most ``1 / hot_share`` members, so it is broadcast with a proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
DEFAULT_HOT_SHARE = 0.01


def hot_keys(rows: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows (at most 1 / hot_share keys)."""
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > total * F.lit(hot_share)).select(key, F.lit(True).alias("_hot"))


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """``rows.join(dimension, key, how)`` with hot keys spread over ``salts`` tasks.

    ``spread_by`` is a column of ``rows`` whose hash picks a row's salt (for
    example a request id).  ``dimension`` must hold each key at most once.
    Rows without a key match nothing and are spread like those of a hot key.
    """
    hot = F.broadcast(hot_keys(rows, key, hot_share))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt",
        F.when(
            F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))
        ).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    salted_dim = dimension.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_rows.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_catalogue(rows: DataFrame, vectors: DataFrame, spread_by: str, broadcast: bool, how: str = "inner") -> DataFrame:
    """Join rows to catalogue vectors on ``item_id``.

    ``broadcast`` says the catalogue's counted size fits a broadcast: then no
    shuffle is needed.  A larger catalogue is joined with hot books salted,
    because one book can carry a large share of all rows.
    """
    return join_dimension(rows, vectors, "item_id", spread_by, broadcast, how)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    broadcast: bool,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a keyed dimension table (each key at most once).

    ``broadcast`` says the dimension's counted size fits a broadcast; a larger
    dimension is joined with hot keys salted, because one key (a very busy
    reader, a very popular book) can carry a large share of the rows.
    """
    if broadcast:
        return rows.join(F.broadcast(dimension), key, how)
    return salted_join(rows, dimension, key, spread_by, how)
