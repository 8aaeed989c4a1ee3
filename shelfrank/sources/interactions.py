"""Reader for interaction-log files stored as JSON lines.

Only the four fields training needs are read, with a declared schema.
Book ids are read as text, because a bare JSON number parses into a string
field while a quoted number would not parse into an integer field; they are
validated and cast later (``project_ratings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERACTION_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def read_interaction_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per JSON line; a malformed line stops the job.

    For landing files that may hold junk, use the landed-line ingestion,
    which quarantines bad lines with a reason instead.
    """
    return (
        spark.read.schema(INTERACTION_FIELDS)
        .option("mode", "FAILFAST")
        .json(path)
    )
