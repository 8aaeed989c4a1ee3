"""Extending a stored model and judging a new one against it."""

from __future__ import annotations

import numpy as np
import pytest

from shelfrank.plans import renewal


def test_fitted_readers_minimise_the_regularised_error(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 10)).astype("float32").astype(float)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "book_id bigint, features array<float>")
    # Made-up ratings: reader 1 repeats a pair, reader 2 gave only 0, reader 3 rated no known book.
    rows = [(1, 0, 5.0), (1, 0, 3.0), (1, 7, 4.0), (2, 3, 0.0), (3, 99, 5.0), *((4, i, float(i % 6)) for i in range(12))]
    got = {r["user_idx"]: r for r in renewal.fit_readers(spark.createDataFrame(rows, "user_idx bigint, item_id int, rating double"), items).collect()}
    assert set(got) == {1, 2, 4} and got[2]["features"] == [0.0] * 10
    for reader in (1, 4):
        own = [(i, r) for u, i, r in rows if u == reader]
        stacked = np.vstack([vectors[[i for i, _ in own]], np.sqrt(len(own)) * np.eye(10)])
        want = np.linalg.lstsq(stacked, np.array([r for _, r in own] + [0.0] * 10), rcond=None)[0]
        assert got[reader]["ratings"] == len(own)
        assert np.allclose(got[reader]["features"], want, atol=1e-10)


def test_recall_of_held_out_books(spark, sf001):
    whole = renewal.holdout_recall_by_route(spark, sf001, n=100_000).collect()
    assert {r["route"] for r in whole} == {"warm", "cold"}
    assert all(r["hits"] == r["hidden"] > 0 and r["recall"] == r["chance"] == 1 for r in whole)
    few = renewal.holdout_recall_by_route(spark, sf001, n=10).collect()
    assert all(0 < r["hits"] < r["hidden"] and r["hidden"] == whole[0]["hidden"] and r["chance"] < 1 for r in few)
