"""Dense numbering, map extension and CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import user_map as U
from shelfrank.operators.numbering import number_rows

# Made-up reader ids that are easy to corrupt: leading zeros, case, white
# space, separators, quotes and non-ASCII text.
ODD_IDS = ["007", "7", "Abc", "abc", " abc", "abc ", 'say "hi"', "a,b", "ü", "line\nbreak", "123456789012345678901234"]


def test_numbering_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    got = number_rows(df, [F.col("v").asc()], "idx", partitions=7).collect()
    assert sorted((r["idx"], r["v"]) for r in got) == [(i, i) for i in range(5000)]


def test_build_user_map_byte_order(spark):
    events = spark.createDataFrame([(u,) for u in ODD_IDS + ODD_IDS[:3] + [None]], "user_id string")
    got = {r["user_id"]: r["user_idx"] for r in U.build_user_map(events).collect()}
    expected = sorted(ODD_IDS, key=lambda s: s.encode("utf-8"))
    assert got == {u: i for i, u in enumerate(expected)}


def test_extend_keeps_ids_and_is_idempotent(spark):
    stored = spark.createDataFrame([("b", 5), ("x", 0)], "user_id string, user_idx bigint")
    log = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("a",)], "user_id string")
    merged = U.extend_user_map(stored, log)
    got = {r["user_id"]: (r["user_idx"], r["is_new"]) for r in merged.collect()}
    assert got == {"b": (5, False), "x": (0, False), "a": (6, True), "c": (7, True)}
    again = U.extend_user_map(merged.select("user_id", "user_idx"), log)
    assert again.where("is_new").count() == 0


def test_extend_refuses_broken_map(spark):
    stored = spark.createDataFrame([("b", 5), ("c", 5)], "user_id string, user_idx bigint")
    log = spark.createDataFrame([("a",)], "user_id string")
    with pytest.raises(U.UserMapError):
        U.extend_user_map(stored, log)


def test_encode_drops_unmapped(spark):
    ratings = spark.createDataFrame([("a", 1, 2.0), ("A", 1, 3.0), ("a", 2, 0.0)], "user_id string, item_id int, rating double")
    stored = spark.createDataFrame([("a", 3)], "user_id string, user_idx bigint")
    got = sorted(tuple(r) for r in U.encode_ratings(ratings, stored).select("user_idx", "item_id", "rating").collect())
    assert got == [(3, 1, 2.0), (3, 2, 0.0)]


def test_command_line_runs_a_job(spark, sf001, scratch):
    from shelfrank.__main__ import jobs, main

    assert {"select_candidates", "build_user_map", "ingest_shelf_lines"} <= set(jobs())
    assert main(["distinct_users", sf001, f"{scratch}/users"]) == 0
    assert spark.read.parquet(f"{scratch}/users").count() == spark.read.parquet(f"{sf001}/shelf_events.parquet").where(
        "user_id is not null"
    ).select("user_id").distinct().count()
