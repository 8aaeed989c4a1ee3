"""A table of current shelf entries, kept up to date while change files land.

Each micro-batch adds the newest change of every entry it holds; readers of the
table take the newest over all batches.  So no batch rewrites the table, and a
change that lands late, or a file that is sent again, can't replace a newer one.
Every few batches everything so far is folded into one set of files, which
bounds what a reader has to merge.  Batches and folds are folders named by the
batch id: a batch that is repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import changes as C
from shelfrank.operators import landing as L
from shelfrank.sources.schemas import SHELF_ENTRIES
from shelfrank.streaming.landing import number_lines, read_landing
from shelfrank.streaming.sinks import committed_batches, write_batch

FOLD_EVERY = 20


def _folders(table_dir: str) -> tuple[str, str]:
    return f"{table_dir.rstrip('/')}/changes", f"{table_dir.rstrip('/')}/folded"


def read_entries(spark: SparkSession, table_dir: str, upto: int = 2**63 - 1) -> DataFrame:
    """One current row per shelf entry, as of batch ``upto`` or the latest one."""
    changes, folded = _folders(table_dir)
    # A fold never reads itself, so that it can be repeated.
    folds = {n: path for n, path in committed_batches(spark, folded).items() if n < upto}
    last = max(folds, default=-1)
    paths = [path for n, path in committed_batches(spark, changes).items() if last < n <= upto] + [folds[n] for n in folds if n == last]
    if not paths:
        return spark.createDataFrame([], SHELF_ENTRIES)
    return C.newest_changes(spark.read.schema(SHELF_ENTRIES).parquet(*paths))


def start_merge(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start merging landed change files into the table of current entries.

    Rejected lines go to the quarantine with a reason.  A restart on the same
    checkpoint goes on with the files that were not yet merged.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        changes, folded = _folders(table_dir)
        numbered, tagged = number_lines(batch, landing_dir)
        classified = C.classify_changes(numbered).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(C.newest_changes(C.accepted_changes(classified)), changes, batch_id)
            write_batch(L.rejected(classified), quarantine_dir, batch_id)
        finally:
            classified.unpersist()
            tagged.unpersist()
        if (batch_id + 1) % fold_every == 0:
            write_batch(read_entries(spark, table_dir, upto=batch_id), folded, batch_id)

    stream = read_landing(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
