"""Inputs at the edge of what the jobs accept, and jobs that hand results to each other.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from shelfrank.functions.ids import book_item_id
from shelfrank.operators import landing as L
from shelfrank.operators.topn import top_n_scores
from shelfrank.plans import ingest, models

GOOD = '{"user_id": "a", "book_id": "1", "review_id": "r", "is_read": true, "rating": 4}'


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "src_file string, line_no bigint, value string")


@pytest.mark.parametrize("values, counts", [([GOOD, GOOD], (2, 0)), (["junk"], (0, 1)), ([], (0, 0))])
def test_ingest_with_one_outcome_or_none(spark, scratch, values, counts):
    assert ingest.write_ingest(_lines(spark, values), scratch) == counts
    assert ingest.read_accepted(spark, scratch).count() == counts[0]
    assert ingest.read_quarantine(spark, scratch).count() == counts[1]


def test_object_with_a_repeated_key_is_an_object(spark):
    row = L.parse_lines(_lines(spark, ['{"user_id": "a", "user_id": "b", "is_read": false}'])).first()
    assert (row["ok"], row["user_id"]) == (True, "b")


@pytest.mark.parametrize("text, item", [("123", 123), (" 123\n", 123), ("123 ", None), ("123\u0085", None), ("123 ", None)])
def test_book_id_is_only_trimmed_of_ascii_white_space(spark, text, item):
    assert spark.createDataFrame([(text,)], "b string").select(book_item_id(F.col("b"))).first()[0] == item


def test_request_id_with_a_line_break_is_no_id(spark):
    from shelfrank.operators.requests import classify_records, valid_of
    from shelfrank.sources.schemas import REQUEST_RECORDS

    values = [json.dumps({"userId": u, "history": []}).encode() for u in ("123\n", "123")]
    rows = [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    valid = valid_of(classify_records(spark.createDataFrame(rows, REQUEST_RECORDS))).collect()
    assert [r["user_idx"] for r in valid] == [123]


def _vectors(spark, name, n):
    parts = [((F.xxhash64("id", F.lit(d)) % 64) / 64).cast("float") for d in range(3)]
    return spark.range(n).select(F.col("id").alias(name), F.array(*parts).alias("features"))


def test_scoring_spreads_over_the_tasks_without_a_broadcast(spark):
    queries, items = _vectors(spark, "q", 4000), _vectors(spark, "book_id", 40)
    options = dict(query_id="q", rank=3, item_block_rows=10, query_block_rows=20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        spread = top_n_scores(queries, items, 40, ranked=False, broadcast_bytes=0, **options)
        assert spread.select(F.spark_partition_id()).distinct().count() >= 32
        shuffled = top_n_scores(queries, items, 5, broadcast_bytes=0, **options)
        assert shuffled.exceptAll(top_n_scores(queries, items, 5, **options)).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_long_request_keys_leave_in_several_batches(spark):
    queries = _vectors(spark, "q", 600).withColumn("key", F.repeat(F.lit("k"), 1000))
    found = top_n_scores(queries, _vectors(spark, "book_id", 300), 300, query_id="q", rank=3, carry=["key"], query_block_rows=600)
    assert found.where("length(key) = 1000").count() == 600 * 300


def test_fold_in_finds_planted_tastes_but_not_random_ones(spark, sf001):
    from shelfrank.sources import tables

    tastes, items = tables.user_vectors(spark, sf001), tables.item_vectors(spark, sf001)
    planted = models.planted_recall(tastes, items, 30, 20).agg(F.avg("recall_at_n"), F.avg("chance_level")).first()
    random = models.planted_recall(tastes, items, 30, 20, random_history=True).agg(F.avg("recall_at_n")).first()
    assert planted[0] > 3 * planted[1]
    assert random[0] < planted[0] / 2
