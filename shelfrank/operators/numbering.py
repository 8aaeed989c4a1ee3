"""Gap-free row numbering that scales past one task.

A window without ``partitionBy`` sorts every row in one task, and
``monotonically_increasing_id`` leaves gaps.  Instead the rows are range
partitioned on the ordering key and sorted within each partition;
``monotonically_increasing_id`` then yields (partition, position) pairs, the
sizes of the partitions give running offsets (one small row per partition),
and offset plus position is the global number.  The numbered table is
checkpointed once so that the numbers cannot change when a stage is
recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(
    df: DataFrame,
    order: list[Column],
    out_col: str,
    start: int = 0,
    offset: Column | int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... in ``order``; the order must be total.

    ``offset`` (a number or a scalar column) is added to every number, which is
    how new ids continue after the largest existing one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or _partitions(df)
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a tiny single-task window.
    starts = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    base = F.lit(start) if offset is None else (F.lit(start) + (offset if isinstance(offset, Column) else F.lit(offset)))
    numbered = tagged.join(F.broadcast(starts), pid == F.col("_pid")).withColumn(
        out_col, (F.col("_start") + local + base).cast("bigint")
    )
    return numbered.drop("_mono", "_pid", "_start")
