"""Parsing and validation of landed lines against a brute-force parser."""

from __future__ import annotations

import math
import os

import pytest

from shelfrank.operators import landing as L
from shelfrank.plans import ingest
from tests import brute_force as ref

# Made-up landed lines covering the dirty shapes the landing files contain.
LINES = [
    '﻿{"user_id": "u1", "book_id": "10", "review_id": "r1", "is_read": true, "rating": 4}',
    '{"user_id": "u2", "book_id": 123, "is_read": true, "rating": 3.5}',
    '  {"user_id": "u3", "book_id": " 00042 ", "is_read": true, "rating": 0}\t',
    '{"user_id": "u4", "book_id": "n/a", "is_read": true, "rating": 2}',
    '{"user_id": "u5", "book_id": "12.0", "is_read": false, "rating": "4"}',
    '{"user_id": "u6", "book_id": "77", "is_read": true, "rating": "4"}',
    '{"user_id": "u7", "book_id": "77", "is_read": true}',
    '{"user_id": null, "book_id": "77", "is_read": true, "rating": 1}',
    '{"book_id": "77", "is_read": true, "rating": 1}',
    '{"user_id": 99, "book_id": "77", "is_read": true, "rating": 1}',
    '{"user_id": "u8", "book_id": "77", "is_read": true, "rating": 1} trailing',
    '[{"user_id": "u9", "book_id": "77", "is_read": true, "rating": 1}]',
    '{"user_id": "u10", "book_id": "7',
    "",
    "   ",
    '{"user_id": "u11", "book_id": "2147483648", "is_read": true, "rating": 5}',
    '{"user_id": "u12", "book_id": "2147483647", "is_read": true, "rating": 5, "extra": [1, {"a": 2}]}',
    '{"user_id": "u13", "book_id": "１２３", "is_read": true, "rating": 5}',
    '{"user_id": "u14", "book_id": "-5", "is_read": null, "rating": null}',
    '{"user_id": "ü-\\u00e9", "book_id": "5", "is_read": true, "rating": 1e0}',
    '{"user_id": "u15", "book_id": "5", "is_read": "true", "rating": 1}',
    '{"user_id": "u16", "book_id": "5", "is_read": true, "rating": -1}',
    '{"a": 1}{"b": 2}',
]


def _frame(spark, values):
    rows = [("landing/f.jsonl", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, value string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b)
    return a == b


def test_parse_matches_brute_force(spark):
    got = {r["line_no"]: r.asDict() for r in L.parse_lines(_frame(spark, LINES)).collect()}
    for i, value in enumerate(LINES):
        want = ref.parse_line(value)
        row = got[i + 1]
        for k in ("ok", "user_id", "book_id", "review_id", "rating"):
            assert _same(row[k], want[k]), (value, k, row[k], want[k])
        if want["ok"]:
            assert row["is_read"] == want["is_read"], value


def test_classification_matches_brute_force(spark):
    classified = L.classify_lines(L.parse_lines(_frame(spark, LINES)))
    got = {r["line_no"]: (r["reason"], r["item_id"]) for r in classified.collect()}
    for i, value in enumerate(LINES):
        p, reason = ref.classify_line(value)
        assert got[i + 1][0] == reason, (value, got[i + 1], reason)
        if reason is None:
            item = ref.book_item_id(p["book_id"]) if p["is_read"] else None
            assert got[i + 1][1] == item, (value, got[i + 1], item)


def test_accepted_plus_rejected_is_input(spark):
    accepted, rejected = L.ingest(_frame(spark, LINES))
    assert accepted.count() + rejected.count() == len(LINES)
    keys = {r["line_no"] for r in accepted.collect()} | {r["line_no"] for r in rejected.collect()}
    assert keys == set(range(1, len(LINES) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "shelf_lines.parquet")
    lines = spark.read.parquet(path).collect()
    got = {(r["src_file"], r["line_no"]): r["reason"] for r in L.classify_lines(
        L.parse_lines(spark.read.parquet(path))).collect()}
    for r in lines:
        _, reason = ref.classify_line(r["value"])
        assert got[(r["src_file"], r["line_no"])] == reason, r["value"]


def test_ingest_writes_both_outputs(spark, sf001, scratch):
    accepted = ingest.ingest_shelf_lines(spark, sf001, work_dir=scratch)
    quarantine = ingest.read_quarantine(spark, scratch)
    total = spark.read.parquet(f"{sf001}/shelf_lines.parquet").count()
    assert accepted.count() + quarantine.count() == total
    assert accepted.where("is_read and item_id is null").count() == 0
    assert quarantine.where("reason is null").count() == 0
    assert sorted(tuple(r) for r in quarantine.collect()) == sorted(
        tuple(r) for r in ingest.quarantine_shelf_lines(spark, sf001).collect()
    )


def test_first_seen_numbering(spark):
    values = [
        '{"user_id": "b", "book_id": "1", "is_read": true, "rating": 1}',
        '{"user_id": "a", "book_id": "1", "is_read": false, "rating": 1}',
        '{"user_id": "a", "book_id": "2", "is_read": true, "rating": 1}',
        '{"user_id": "b", "book_id": "3", "is_read": true, "rating": 1}',
        '{"user_id": "c", "book_id": "3", "is_read": false, "rating": 1}',
    ]
    rows = [("f2", 1, values[0]), ("f1", 9, values[1]), ("f1", 10, values[2]), ("f0", 5, values[3]), ("f0", 1, values[4])]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, value string")
    accepted, _ = L.ingest(df)
    from shelfrank.operators.user_map import assign_user_ids_first_seen

    got = {r["user_id"]: r["user_idx"] for r in assign_user_ids_first_seen(accepted.where("is_read")).collect()}
    assert got == {"b": 0, "a": 1}


def test_quarantine_by_file_matches_brute_force(spark, sf01):
    counts = {}
    for r in spark.read.parquet(f"{sf01}/shelf_lines.parquet").collect():
        _, reason = ref.classify_line(r["value"])
        if reason:
            lines = counts.setdefault((r["src_file"], reason), [])
            lines.append(r["line_no"])
    got = {(r["src_file"], r["reason"]): (r["lines"], r["first_line"], r["last_line"])
           for r in ingest.quarantine_by_file(spark, sf01).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in counts.items()}


def test_large_and_deep_lines_are_read(spark):
    """Made-up lines of unusual size, and literals that JSON doesn't have."""
    good = ['{"a": "' + "x" * 25_000_000 + '"}', '{"a": ' + "[" * 1100 + "]" * 1100 + "}", '{"user_id": ' + '{"b":' * 1100 + "1" + "}" * 1100 + "}", '{"book_id": ' + "1" * 1100 + "}"]
    bad = ["{'a': 1}", '{"rating": NaN}', '{"a": ' + "[" * 100_000 + "]" * 100_000 + "}"]
    rows = [("f", i, line) for i, line in enumerate(good + bad)]
    found = L.parse_lines(spark.createDataFrame(rows, "src_file string, line_no bigint, value string")).select("line_no", "ok").collect()
    assert {r["line_no"]: r["ok"] for r in found} == {i: i < len(good) for i in range(len(rows))}


def test_last_value_of_a_repeated_book_id_counts(spark):
    lines = ['{"book_id":1.5,"book_id":2.5}', '{"book_id":1.5,"book_id":"x"}', '{"book_id":"x","book_id":12.0}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "src_file string, line_no bigint, value string")
    assert [r["book_id"] for r in L.parse_lines(df).orderBy("line_no").collect()] == ["2.5", "x", "12.0"]
