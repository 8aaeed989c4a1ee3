"""File-stream ingestion of landed JSON-line files.

The landing folder is read as a text stream (each file once, tracked by the
checkpoint).  Line numbers are restored exactly inside each micro-batch:
rows of one file split arrive contiguous and in order, so a split's first
``monotonically_increasing_id`` and the row counts of the file's earlier
splits give every line its 1-based number, however large the file and
however many tasks read it.  The parsed lines then go through the same
validation as batch ingestion; accepted rows and the quarantine are written
per batch.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import landing as L
from shelfrank.sources.schemas import INTERACTIONS, QUARANTINE
from shelfrank.streaming.sinks import BATCH_PREFIX, read_batches, write_batch


def read_landing(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw lines with their file path and split start.

    Every micro-batch has its own fixed cost, so many small files are best
    limited by bytes: the number of batches then follows the data,
    not the number of files.  Only one of the two limits may be given.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(landing_dir).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
    )


def _relative(path_col, landing_dir: str):
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", landing_dir.rstrip("/"))
    return F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?" + re.escape(root) + "/", "")


def number_lines(batch: DataFrame, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """(src_file, line_no, value) for one micro-batch of raw lines.

    Also returns the persisted tagged batch, which the caller unpersists.
    """
    tagged = batch.withColumn("_mono", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    splits = tagged.groupBy("_path", "_start").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = F.sum("_n").over(
        Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("_path", "_start", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = tagged.join(offsets, ["_path", "_start"]).select(
        _relative(F.col("_path"), landing_dir).alias("src_file"),
        (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )
    return numbered, tagged


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    interactions_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingestion stream; each landed file is processed once."""

    def process(batch: DataFrame, batch_id: int) -> None:
        numbered, tagged = number_lines(batch, landing_dir)
        classified = L.classify_lines(L.parse_lines(numbered)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(L.accepted(classified), interactions_dir, batch_id)
            write_batch(L.rejected(classified), quarantine_dir, batch_id)
        finally:
            classified.unpersist()
            tagged.unpersist()

    writer = (
        read_landing(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_interactions(spark: SparkSession, interactions_dir: str) -> DataFrame:
    return read_batches(spark, interactions_dir, INTERACTIONS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_batches(spark, quarantine_dir, QUARANTINE)


QUARANTINE_COUNTS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def start_quarantine_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of quarantined lines per landing file and reason.

    Rejection does not depend on line numbers, so this is a plain streaming
    aggregation with checkpointed state (one small row per file and reason);
    each batch writes the complete table to its own folder.
    """
    raw = read_landing(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger).select(
        _relative(F.col("_path"), landing_dir).alias("src_file"), F.lit(0).cast("bigint").alias("line_no"), "value"
    )
    rejected = L.rejected(L.classify_lines(L.parse_lines(raw)))
    counts = rejected.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("lines"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_quarantine_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The complete counts table of the newest committed batch."""
    schema = T.StructType(QUARANTINE_COUNTS.fields + [T.StructField("batch_id", T.LongType())])
    frame = spark.read.schema(schema).option("basePath", out_dir).parquet(f"{out_dir.rstrip('/')}/{BATCH_PREFIX}*")
    latest = frame.select(F.max("batch_id")).scalar()
    return frame.where(F.col("batch_id") == latest).select("src_file", "reason", "lines")
