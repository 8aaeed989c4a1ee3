"""Jobs over the landed JSON lines and the parsed interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators import interactions as I
from shelfrank.operators import landing as L
from shelfrank.operators.user_map import assign_user_ids_first_seen as number_first_seen
from shelfrank.session import fresh_work_dir
from shelfrank.sources import tables
from shelfrank.sources.schemas import INTERACTIONS, QUARANTINE


class IngestBalanceError(RuntimeError):
    """Accepted plus quarantined lines do not add up to the landed lines."""


def parse_shelf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line as typed fields with its origin and a parse status."""
    return L.parse_lines(tables.shelf_lines(spark, data_dir)).select(*L.PARSED_COLUMNS)


def write_ingest(lines: DataFrame, root: str) -> tuple[int, int]:
    """Parse and classify landed lines once and write both outcomes under ``root``.

    ``<root>/outcome=accepted`` is the interactions table and
    ``<root>/outcome=quarantined`` the quarantine.  The written row counts
    must add up to the input's, otherwise the run fails.
    Returns (accepted, quarantined) counts.
    """
    spark = lines.sparkSession
    L.outcome_rows(L.classify_lines(L.parse_lines(lines))).write.mode("overwrite").partitionBy("outcome").parquet(root)
    n_accepted = read_accepted(spark, root).count()
    n_rejected = read_quarantine(spark, root).count()
    n_input = lines.count()
    if n_accepted + n_rejected != n_input:
        raise IngestBalanceError(f"{n_accepted} accepted + {n_rejected} quarantined != {n_input} landed lines")
    return n_accepted, n_rejected


def _read_outcome(spark: SparkSession, root: str, outcome: str, schema: T.StructType) -> DataFrame:
    """Rows of one outcome; none if no line had it, since then its folder doesn't exist."""
    whole = T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(whole).parquet(root).where(F.col("outcome") == outcome).drop("outcome")


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """The interactions table written by ``write_ingest``."""
    return _read_outcome(spark, root, L.ACCEPTED, INTERACTIONS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by ``write_ingest``."""
    return _read_outcome(spark, root, L.QUARANTINED, QUARANTINE)


def ingest_shelf_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load landed lines into the interactions table (and the quarantine); return the table."""
    work = work_dir or fresh_work_dir(spark, "ingest")
    write_ingest(tables.shelf_lines(spark, data_dir), work)
    return read_accepted(spark, work)


def quarantine_shelf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that ingestion rejects, each with the first reason that applies."""
    _, rejected = L.ingest(tables.shelf_lines(spark, data_dir))
    return rejected


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file and reason: quarantined lines and the first and last such line.

    A file whose lines are suddenly all rejected points at a broken producer.
    """
    return quarantine_shelf_lines(spark, data_dir).groupBy("src_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def accepted_shelf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines fit for training or the user map, typed (nothing is written)."""
    accepted, _ = L.ingest(tables.shelf_lines(spark, data_dir))
    return accepted


def assign_user_ids_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers numbered from 0 by their first accepted read line in the landed files."""
    read_lines = accepted_shelf_lines(spark, data_dir).where(F.col("is_read"))
    return number_first_seen(read_lines)


def shelf_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and readers per validity class of the log, to gate a training run."""
    return I.validation_summary(tables.shelf_events(spark, data_dir))


def late_shelf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, rows over a day late, and the largest delay in hours."""
    return I.late_rows_by_day(tables.shelf_events(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the tables registered as views; each
# statement returns what the job of the same subject returns.

_VALID_BOOK_ID = r"""(regexp_matches(book_id, '^[ \t\n\r\f\x0B]*[0-9]{1,10}[ \t\n\r\f\x0B]*$')
    AND TRY_CAST(regexp_extract(book_id, '^[ \t\n\r\f\x0B]*([0-9]{1,10})[ \t\n\r\f\x0B]*$', 1) AS BIGINT) < 2147483648)"""

VALIDATION_SUMMARY_SQL = f"""SELECT status, count(*) AS rows, count(DISTINCT user_id) AS users FROM (
  SELECT user_id, CASE
    WHEN NOT coalesce(is_read, false) THEN 'unread'
    WHEN user_id IS NULL THEN 'null_user'
    WHEN rating IS NULL THEN 'null_rating'
    WHEN NOT coalesce({_VALID_BOOK_ID}, false) THEN 'bad_book_id'
    ELSE 'valid' END AS status
  FROM shelf_events) GROUP BY status"""

LATE_ROWS_BY_DAY_SQL = """SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
  count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(date_updated) > 86400000000) AS late_rows,
  max((epoch_us(ingested_at) - epoch_us(date_updated)) / 3600000000.0)
    FILTER (WHERE epoch_us(ingested_at) - epoch_us(date_updated) > 86400000000) AS max_delay_hours
FROM shelf_events GROUP BY 1"""

# Landed lines: one leading byte-order mark and surrounding ASCII white space
# removed, then parsed only when the rest is exactly one JSON object.
LANDED_LINES_CTE = r"""
stripped AS (
  SELECT src_file, line_no, value,
         regexp_replace(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
                        '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS text
  FROM shelf_lines),
objects AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j FROM stripped),
parsed AS (
  SELECT src_file, line_no, value, j IS NOT NULL AS ok,
         CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
         CASE WHEN json_type(j, '$.book_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.book_id')
              WHEN json_type(j, '$.book_id') = 'DOUBLE' THEN CAST(json_extract(j, '$.book_id') AS VARCHAR) END AS book_id,
         CASE WHEN json_type(j, '$.review_id') = 'VARCHAR' THEN json_extract_string(j, '$.review_id') END AS review_id,
         CASE WHEN j IS NOT NULL THEN coalesce(json_type(j, '$.is_read') = 'BOOLEAN'
                                               AND json_extract_string(j, '$.is_read') = 'true', false) END AS is_read,
         CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(j, '$.rating') AS DOUBLE) END AS rating
  FROM objects),
classified AS (
  SELECT *,
         CASE WHEN is_read THEN CAST(TRY_CAST(regexp_extract(book_id, '^[ \t\n\r\f\x0B]*([0-9]{1,10})[ \t\n\r\f\x0B]*$', 1) AS BIGINT) AS INTEGER) END AS item_id,
         CASE WHEN NOT ok THEN 'not_json_object'
              WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN is_read AND NOT coalesce(regexp_matches(book_id, '^[ \t\n\r\f\x0B]*[0-9]{1,10}[ \t\n\r\f\x0B]*$')
                   AND TRY_CAST(regexp_extract(book_id, '^[ \t\n\r\f\x0B]*([0-9]{1,10})[ \t\n\r\f\x0B]*$', 1) AS BIGINT) < 2147483648, false)
                   THEN 'bad_book_id'
              WHEN is_read AND rating IS NULL THEN 'missing_rating' END AS reason
  FROM parsed)"""

PARSED_LINES_SQL = f"""WITH {LANDED_LINES_CTE}
SELECT src_file, line_no, ok, user_id, book_id, review_id, is_read, rating FROM parsed"""

ACCEPTED_LINES_SQL = f"""WITH {LANDED_LINES_CTE}
SELECT src_file, line_no, user_id, book_id, item_id, is_read, rating FROM classified WHERE reason IS NULL"""

QUARANTINED_LINES_SQL = f"""WITH {LANDED_LINES_CTE}
SELECT src_file, line_no, reason, value FROM classified WHERE reason IS NOT NULL"""

QUARANTINE_BY_FILE_SQL = f"""WITH {LANDED_LINES_CTE}
SELECT src_file, reason, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM classified WHERE reason IS NOT NULL GROUP BY src_file, reason"""

FIRST_SEEN_READERS_SQL = f"""WITH {LANDED_LINES_CTE},
firsts AS (SELECT user_id, min(struct_pack(f := src_file::BLOB, l := line_no)) AS first
           FROM classified WHERE reason IS NULL AND is_read GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS user_idx FROM firsts"""

QUARANTINE_COUNTS_BY_FILE_SQL = f"""WITH {LANDED_LINES_CTE}
SELECT src_file, reason, count(*) AS lines FROM classified WHERE reason IS NOT NULL GROUP BY src_file, reason"""
