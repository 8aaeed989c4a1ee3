"""Request decoding, rejects and routing against a brute-force decoder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from shelfrank.operators import requests as R
from tests import brute_force as ref

TS = dt.datetime(2024, 6, 1, 10, 30)

# Made-up request records: valid, dirty and redelivered.
RECORDS = [
    (b"k1", b'{"userId": 7, "history": [{"id": 10, "rating": 5}]}', 0, 1),
    (None, b'{"userId":"8","history":[{"id":"20","rating":4.5},{"id":20,"rating":"x"},{"id":1.5,"rating":1}]}', 0, 2),
    (b"", b'{"userId": 9}', 0, 3),
    (b"\xc3(", b'{"userId": 9}', 0, 4),
    (b"k5", None, 0, 5),
    (b"k6", b'{"userId": 9, "history": [\xff]}', 0, 6),
    (b"k7", b'{"userId": 9', 0, 7),
    (b"k8", b'[{"userId": 9}]', 0, 8),
    (b"k9", b'{"userId": "nine"}', 0, 9),
    (b"k10", b'{"userId": 99999999999999999999}', 0, 10),
    (b"k11", b'{"history": []}', 0, 11),
    (b"k12", b'  {"userId": 4294967296, "history": null}  ', 1, 1),
    (b"k13", b'{"userId": 12.0}', 1, 2),
    (b"k14", b'{"userId": 3, "history": {"id": 1}}', 1, 3),
    (b"k15", b'{"userId": 3} {"userId": 4}', 1, 4),
    (b"k1", b'{"userId": 7, "history": [{"id": 10, "rating": 5}]}', 0, 1),
    (b"k16", b'{"userId": true}', 1, 5),
    (b"k17", b'{"userId": "00012", "history": [{"id": 5, "rating": 1}, {"id": 5, "rating": 2}]}', 1, 6),
]


def _records(spark):
    rows = [(k, v, "t", p, o, TS, 0) for k, v, p, o in RECORDS]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_decode_and_reject_match_brute_force(spark):
    records = _records(spark)
    decoded = {r["request_id"]: r for r in R.decode_requests(records).collect()}
    rejected = {r["request_id"]: r["reason"] for r in R.reject_requests(records).collect()}
    seen = set()
    for k, v, p, o in RECORDS:
        rid = f"{p}-{o}"
        if rid in seen:
            continue
        seen.add(rid)
        reason, fields = ref.decode_record(k, v)
        if reason:
            assert rejected.get(rid) == reason, (v, rejected.get(rid), reason)
            assert rid not in decoded
        else:
            row = decoded[rid]
            assert row["key"] == fields["key"]
            assert row["user_idx"] == fields["user_idx"]
            assert [(h["id"], h["rating"]) for h in row["history"]] == fields["history"], v
    assert len(decoded) + len(rejected) == len(seen)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_topic_matches_brute_force(spark, data_root, folder):
    records = spark.read.parquet(os.path.join(data_root, folder, "request_records.parquet"))
    decoded = {r["request_id"]: r for r in R.decode_requests(records).collect()}
    rejected = {r["request_id"]: r["reason"] for r in R.reject_requests(records).collect()}
    for r in records.dropDuplicates(["topic", "partition", "offset"]).collect():
        rid = f"{r['partition']}-{r['offset']}"
        key = bytes(r["key"]) if r["key"] is not None else None
        value = bytes(r["value"]) if r["value"] is not None else None
        reason, fields = ref.decode_record(key, value)
        if reason:
            assert rejected[rid] == reason
        else:
            got = decoded[rid]
            assert (got["key"], got["user_idx"]) == (fields["key"], fields["user_idx"])
            assert [(h["id"], h["rating"]) for h in got["history"]] == fields["history"]


def test_key_decoding(spark):
    keys = {r["request_id"]: (r["key_text"], r["key_ok"]) for r in R.decode_keys(R.dedupe_records(_records(spark))).collect()}
    assert keys["0-2"] == ("NO_KEY", True)
    assert keys["0-3"] == ("", True)
    assert keys["0-4"] == (None, False)


def test_history_last_position_wins(spark):
    decoded = R.decode_requests(_records(spark))
    vector = {(r["request_id"], r["item_id"]): r["rating"] for r in R.history_vector(R.explode_history(decoded)).collect()}
    assert vector[("1-6", 5)] == 2.0
    assert ("1-6", 5) in vector and len([k for k in vector if k[0] == "1-6"]) == 1


def test_routing_keeps_repeated_users_apart(spark):
    requests = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 2)], "request_id string, user_idx bigint"
    )
    vectors = spark.createDataFrame([(1, [0.5])], "user_idx bigint, features array<float>")
    routed = {r["request_id"]: r["route"] for r in R.route_requests(requests, vectors).collect()}
    assert routed == {"a": "warm", "b": "warm", "c": "cold"}


def test_rejects_by_hour(spark):
    summary = R.rejects_by_hour(R.reject_requests(_records(spark)))
    assert summary.select(F.sum("rejects")).first()[0] == R.reject_requests(_records(spark)).count()


def test_busy_users_and_common_books_join_the_same_way_when_spread(spark):
    requests = spark.createDataFrame([(f"q{i}", 7 if i % 3 else i) for i in range(60)], "request_id string, user_idx bigint")
    users = spark.createDataFrame([(7,), (9,), (12,)], "user_idx bigint")
    history = spark.createDataFrame([(f"q{i}", 1 if i % 2 else i, 4.0) for i in range(60)], "request_id string, item_id bigint, rating double")
    books = spark.createDataFrame([(1,), (4,), (99,)], "book_id bigint")
    for broadcast in (True, False):
        routes = {r["request_id"]: r["route"] for r in R.route_requests(requests, users, broadcast).collect()}
        assert routes == {f"q{i}": "warm" if i % 3 or i in (9, 12) else "cold" for i in range(60)}
        matched = R.match_history(history, books, broadcast).collect()
        assert sorted(r["request_id"] for r in matched) == sorted(f"q{i}" for i in range(60) if i % 2 or i == 4)
