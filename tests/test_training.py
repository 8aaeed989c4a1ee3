"""ALS training, evaluation and model storage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.operators.evaluation import predict_from_vectors, rmse, with_fold, with_split


def _planted(spark, users=60, items=40, rank=3, seed=3):
    rng = np.random.default_rng(seed)
    u = rng.normal(size=(users, rank))
    v = rng.normal(size=(items, rank))
    full = u @ v.T
    rows = [(i, j, float(full[i, j])) for i in range(users) for j in range(items) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "user_idx int, item_id int, rating double")


def test_metric_compares_rating_with_prediction(spark):
    # (user, item, rating): predictions 2, 3 and none with the factors below.
    users = spark.createDataFrame([(0, [2.0, 1.0])], "user_idx bigint, features array<float>")
    items = spark.createDataFrame([(10, [1.0, 0.0]), (30, [1.0, 1.0])], "book_id bigint, features array<float>")
    pairs = spark.createDataFrame([(0, 10, 3.0), (0, 30, 2.0), (7, 10, 4.0)], "user_idx int, item_id int, rating double")
    drop = rmse(predict_from_vectors(pairs, users, items, "drop", rank=2)).first()
    assert (drop["n"], drop["rmse"]) == (2, 1.0)
    nan = rmse(predict_from_vectors(pairs, users, items, "nan", rank=2)).first()
    assert nan["n"] == 3 and math.isnan(nan["rmse"])


def test_split_and_folds_keep_pairs_together(spark):
    df = spark.createDataFrame([("u", "10", 1.0), ("u", "10", 2.0), ("v", "10", 3.0)], "user_id string, book_id string, rating double")
    splits = with_split(df).groupBy("user_id", "book_id").agg(F.countDistinct("split").alias("n")).collect()
    folds = with_fold(df).groupBy("user_id", "book_id").agg(F.countDistinct("fold").alias("n")).collect()
    assert all(r["n"] == 1 for r in splits + folds)


def test_read_interaction_json(spark, scratch):
    from shelfrank.sources.interactions import read_interaction_json

    path = f"{scratch}/log"
    # Made-up log lines: quoted and bare book ids, a missing is_read, an extra field.
    lines = [
        '{"user_id": "u-a", "book_id": "10", "is_read": true, "rating": 4, "extra": 1}',
        '{"user_id": "u-b", "book_id": 20, "is_read": false, "rating": 0}',
        '{"user_id": "u-c", "book_id": "030", "rating": 5}',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = sorted(tuple(r) for r in read_interaction_json(spark, path).collect())
    assert rows == [("u-a", "10", True, 4.0), ("u-b", "20", False, 0.0), ("u-c", "030", None, 5.0)]


def test_predictions_same_with_salted_catalogue(spark, sf001):
    from shelfrank.plans.ratings import encode_ratings

    users = spark.read.parquet(f"{sf001}/user_vectors.parquet")
    items = spark.read.parquet(f"{sf001}/item_vectors.parquet")
    ratings = encode_ratings(spark, sf001)
    for strategy in ("drop", "nan"):
        a = predict_from_vectors(ratings, users, items, strategy, broadcast_items=True)
        b = predict_from_vectors(ratings, users, items, strategy, broadcast_items=False)
        norm = lambda df: sorted((r["user_idx"], r["item_id"], r["rating"], str(r["prediction"])) for r in df.collect())
        assert norm(a) == norm(b)


def test_books_with_wide_ids_do_no_harm(spark):
    ratings = spark.createDataFrame([(1, 7, 4.0)], "user_idx int, item_id int, rating double")
    users = spark.createDataFrame([(1, [2.0]), (2**40, [1.0])], "user_idx bigint, features array<float>")
    books = spark.createDataFrame([(7, [1.5]), (3_000_000_000, [9.0])], "book_id bigint, features array<float>")
    for broadcast in (True, False):
        found = predict_from_vectors(ratings, users, books, rank=1, broadcast_items=broadcast)
        assert [r["prediction"] for r in found.collect()] == [3.0]
        assert dict(found.dtypes)["item_id"] == "int"
