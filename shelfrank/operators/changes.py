"""Changed shelf entries: which landed lines count, and which of them is current.

A change is a landed line that also names its entry (``review_id``) and the
second of the change (``date_updated``).  The newest change of an entry wins,
whatever the order in which lines arrive: ties go to the greatest file name,
then to the greatest line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.rows import rows_where
from shelfrank.operators import landing as L
from shelfrank.sources.schemas import SHELF_ENTRIES

MISSING_REVIEW_ID = "missing_review_id"
BAD_DATE_UPDATED = "bad_date_updated"


def classify_changes(lines: DataFrame) -> DataFrame:
    """Typed change lines with one ``reason`` for each that can't be used, null for the others."""
    classified = L.classify_lines(L.parse_lines(lines, integers=("date_updated",)))
    more = F.when(F.col("review_id").isNull(), MISSING_REVIEW_ID).when(F.col("date_updated").isNull(), BAD_DATE_UPDATED)
    return classified.withColumn("reason", F.coalesce("reason", more))


def accepted_changes(classified: DataFrame) -> DataFrame:
    return rows_where(classified, lambda s: s["reason"].isNull(), [*SHELF_ENTRIES.names, "reason"]).drop("reason")


def newest_changes(changes: DataFrame) -> DataFrame:
    """One row per entry: its newest change.

    A plain aggregation, combined before the shuffle, so an entry that changed
    very often costs no single task more than others.
    """
    newest = F.max_by(F.struct(*SHELF_ENTRIES.names), F.struct("date_updated", "src_file", "line_no"))
    return changes.groupBy("review_id").agg(newest.alias("_newest")).select("_newest.*")
