"""Predictions from stored factor tables, RMSE, and hash-based splits.

Predictions are exact dot products in double precision of the stored user
and item vectors, joined by id.  Splits and folds use a seeded hash of the
row's reader and book text, so they do not depend on partitioning and keep
repeats of a pair on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_RANK, DEFAULT_SEED, N_FOLDS, TRAIN_PERCENT
from shelfrank.functions.ids import fold_of, seeded_bucket, split_label
from shelfrank.functions.vectors import dot
from shelfrank.operators.skew import join_catalogue


def predict_from_vectors(
    ratings: DataFrame,
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    cold_start: str = "drop",
    rank: int = DEFAULT_RANK,
    broadcast_items: bool = True,
) -> DataFrame:
    """Add ``prediction`` = user vector . item vector to (user_idx, item_id, rating) rows.

    ``cold_start='drop'`` removes rows whose user or book has no vector;
    ``'nan'`` keeps them with NaN.  ``broadcast_items`` says the catalogue's
    counted size fits a broadcast; otherwise hot books are salted.
    """
    how = "inner" if cold_start == "drop" else "left"
    users = user_vectors.select("user_idx", F.col("features").alias("_u"))
    items = item_vectors.select(F.col("book_id").alias("item_id"), F.col("features").alias("_i"))
    joined = join_catalogue(ratings.join(users, "user_idx", how), items, "user_idx", broadcast_items, how)
    prediction = dot(F.col("_u"), F.col("_i"), rank)
    if cold_start != "drop":
        prediction = F.coalesce(prediction, F.lit(float("nan")))
    return joined.withColumn("prediction", prediction).drop("_u", "_i")


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: n and the root-mean-square error (NaN when any prediction is NaN)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
    )


def with_split(
    ratings: DataFrame,
    seed: int = DEFAULT_SEED,
    train_percent: int = TRAIN_PERCENT,
    user_col: str = "user_id",
    book_col: str = "book_id",
) -> DataFrame:
    """Add ``split`` ('train'/'test') from the seeded hash of reader and book text."""
    bucket = seeded_bucket(F.col(user_col), F.col(book_col), seed)
    return ratings.withColumn("split", split_label(bucket, train_percent))


def with_fold(
    ratings: DataFrame,
    seed: int = DEFAULT_SEED,
    folds: int = N_FOLDS,
    user_col: str = "user_id",
    book_col: str = "book_id",
) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from the seeded hash of reader and book text."""
    bucket = seeded_bucket(F.col(user_col), F.col(book_col), seed)
    return ratings.withColumn("fold", fold_of(bucket, folds))


def scored_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user and book both occur in ``train``: the rows a model fitted
    on ``train`` can score."""
    users = train.select("user_idx").distinct()
    items = train.select("item_id").distinct()
    return test.join(users, "user_idx", "left_semi").join(items, "item_id", "left_semi")
