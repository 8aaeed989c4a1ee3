"""Jobs that prepare training ratings from the interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import interactions as I
from shelfrank.operators import user_map as U
from shelfrank.operators.evaluation import with_fold, with_split
from shelfrank.sources import tables


def filter_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows marked as read, all columns, repeats kept."""
    return I.filter_read(tables.shelf_events(spark, data_dir))


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item_id, rating) triples of the valid read rows."""
    return I.project_ratings(tables.shelf_events(spark, data_dir))


def encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid read rows with their dense ``user_idx``, keeping the original id texts."""
    valid = I.valid_read_rows(tables.shelf_events(spark, data_dir)).select(
        "user_id", "book_id", "item_id", "rating"
    )
    return U.encode_ratings(valid, tables.reader_ids(spark, data_dir))


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training triples with stored dense reader ids; unmapped readers drop out."""
    return encoded_rows(spark, data_dir).select("user_idx", "item_id", "rating")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader id of the log, read rows or not."""
    return I.distinct_users(tables.shelf_events(spark, data_dir))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book id that some valid read row mentions."""
    return I.distinct_items(project_ratings(spark, data_dir))


def unmapped_read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader missing from the stored map: valid read rows lost in encoding."""
    valid = I.valid_read_rows(tables.shelf_events(spark, data_dir))
    return U.unmapped_readers(valid, tables.reader_ids(spark, data_dir))


def repeated_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-book pairs with two or more valid read rows, which training counts each time."""
    return I.repeated_pairs(project_ratings(spark, data_dir))


def users_without_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped readers with no stored vector: their requests fall back to fold-in."""
    return tables.reader_ids(spark, data_dir).join(
        tables.user_vectors(spark, data_dir).select("user_idx"), "user_idx", "left_anti"
    ).select("user_id", "user_idx")


def hot_item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: rows, readers, share of all valid read rows and rank by rows."""
    return I.item_share(project_ratings(spark, data_dir))


def approx_distinct_readers(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct readers per book with HyperLogLog sketches.

    Sketches merge map-side, so a book holding a large share of the log costs
    one sketch per partition instead of a distinct-set shuffle.  A sketch lists
    its first readers exactly and only grows with them, so the many rarely read
    books stay cheap.
    """
    sketch = F.hll_sketch_agg("user_id", F.lit(lg_k))
    return project_ratings(spark, data_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("readers")
    )


def reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader with valid read rows: volume, distinct books, mean rating, first and
    last shelving, and whether the stored map and the stored model know them.

    Sizes ALS blocks for heavy-tailed readers and shows who falls back to fold-in.
    """
    valid = I.valid_read_rows(tables.shelf_events(spark, data_dir))
    per_reader = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("books"),
        F.avg("rating").alias("mean_rating"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )
    mapped = tables.reader_ids(spark, data_dir).join(
        tables.user_vectors(spark, data_dir).select("user_idx", F.lit(True).alias("_vec")), "user_idx", "left"
    ).select("user_id", F.lit(True).alias("_map"), "_vec")
    return per_reader.join(mapped, "user_id", "left").select(
        "user_id", "rows", "books", "mean_rating", "first_added", "last_added",
        F.coalesce("_map", F.lit(False)).alias("mapped"),
        F.coalesce("_vec", F.lit(False)).alias("has_vector"),
    )


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded ratings with a seeded 80/20 hash split."""
    return with_split(encoded_rows(spark, data_dir)).select("user_idx", "item_id", "rating", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded ratings with one of three seeded hash folds."""
    return with_fold(encoded_rows(spark, data_dir)).select("user_idx", "item_id", "rating", "fold")


# Equivalent SQL (DuckDB dialect) over the tables registered as views under
# their own names.  Each states what the job of the same subject returns.

# Valid read rows with their integer book id, as a common table expression.
VALID_READ_ROWS_CTE = r"""
valid AS (
  SELECT user_id, book_id, rating, date_added, date_updated,
         CAST(TRY_CAST(regexp_extract(book_id, '^[ \t\n\r\f\x0B]*([0-9]{1,10})[ \t\n\r\f\x0B]*$', 1) AS BIGINT) AS INTEGER) AS item_id
  FROM shelf_events
  WHERE is_read AND user_id IS NOT NULL AND rating IS NOT NULL
    AND regexp_matches(book_id, '^[ \t\n\r\f\x0B]*[0-9]{1,10}[ \t\n\r\f\x0B]*$')
    AND TRY_CAST(regexp_extract(book_id, '^[ \t\n\r\f\x0B]*([0-9]{1,10})[ \t\n\r\f\x0B]*$', 1) AS BIGINT) < 2147483648
)"""

ENCODED_ROWS_CTE = VALID_READ_ROWS_CTE + r""",
encoded AS (
  SELECT CAST(r.user_idx AS INTEGER) AS user_idx, v.item_id, v.rating, v.user_id, v.book_id
  FROM valid v JOIN reader_ids r ON r.user_id = v.user_id
)"""

READ_ROWS_SQL = "SELECT * FROM shelf_events WHERE is_read"

TRAINING_TRIPLES_SQL = f"WITH {VALID_READ_ROWS_CTE} SELECT user_id, item_id, rating FROM valid"

ENCODED_TRIPLES_SQL = f"WITH {ENCODED_ROWS_CTE} SELECT user_idx, item_id, rating FROM encoded"

LOG_READERS_SQL = "SELECT DISTINCT user_id FROM shelf_events WHERE user_id IS NOT NULL"

TRAINED_ITEMS_SQL = f"WITH {VALID_READ_ROWS_CTE} SELECT DISTINCT item_id FROM valid"

UNMAPPED_READERS_SQL = f"""WITH {VALID_READ_ROWS_CTE}
SELECT user_id, count(*) AS rows, count(DISTINCT item_id) AS items, min(date_added) AS first_added
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM reader_ids r WHERE r.user_id = v.user_id)
GROUP BY user_id"""

REPEATED_PAIRS_SQL = f"""WITH {VALID_READ_ROWS_CTE}
SELECT user_id, item_id, count(*) AS rows, count(DISTINCT rating) AS ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid GROUP BY user_id, item_id HAVING count(*) >= 2"""

READERS_WITHOUT_VECTORS_SQL = """SELECT user_id, user_idx FROM reader_ids r
WHERE NOT EXISTS (SELECT 1 FROM user_vectors u WHERE u.user_idx = r.user_idx)"""

ITEM_SHARE_SQL = f"""WITH {VALID_READ_ROWS_CTE},
per_item AS (SELECT item_id, count(*) AS rows, count(DISTINCT user_id) AS readers FROM valid GROUP BY item_id)
SELECT item_id, rows, readers, rows / (SELECT count(*) FROM valid) AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, item_id) AS INTEGER) AS rank
FROM per_item"""

_BUCKET = "CAST('0x' || substr(md5('42:' || user_id || ':' || book_id), 1, 8) AS BIGINT)"

HASH_SPLIT_SQL = f"""WITH {ENCODED_ROWS_CTE}
SELECT user_idx, item_id, rating, CASE WHEN {_BUCKET} % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM encoded"""

HASH_FOLDS_SQL = f"""WITH {ENCODED_ROWS_CTE}
SELECT user_idx, item_id, rating, CAST({_BUCKET} % 3 AS INTEGER) AS fold FROM encoded"""

READER_ACTIVITY_SQL = f"""WITH {VALID_READ_ROWS_CTE},
per_reader AS (SELECT user_id, count(*) AS rows, count(DISTINCT item_id) AS books, avg(rating) AS mean_rating,
                      min(date_added) AS first_added, max(date_added) AS last_added
               FROM valid GROUP BY user_id)
SELECT p.*, r.user_id IS NOT NULL AS mapped, coalesce(u.user_idx IS NOT NULL, false) AS has_vector
FROM per_reader p LEFT JOIN reader_ids r ON r.user_id = p.user_id
LEFT JOIN user_vectors u ON u.user_idx = r.user_idx"""
