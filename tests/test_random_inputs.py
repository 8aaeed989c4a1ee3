"""Randomised landed lines and request records against the brute-force decoders.

All generated content is made up for the test: random field types, white
space, byte-order marks, trailing junk, truncation and invalid bytes.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from shelfrank.operators import landing as L
from shelfrank.operators import requests as R
from tests import brute_force as ref

SCALARS = [
    lambda r: r.choice(["u1", "", " x ", "ü", "007", "12.0", "n/a", "-5", "１２"]),
    lambda r: r.randint(-10, 10**12),
    lambda r: r.choice([0.5, 3.0, 12.0, -1.25, 1e3]),
    lambda r: r.choice([True, False]),
    lambda r: None,
    lambda r: [1, 2],
    lambda r: {"a": 1},
    lambda r: str(r.randint(0, 2**31 + 5)),
    lambda r: " " + str(r.randint(0, 999)) + "\t",
    lambda r: str(2**63 + r.randint(0, 9)),
]


def _value(r):
    return r.choice(SCALARS)(r)


def _line(r) -> str:
    obj = {}
    for field in ("user_id", "book_id", "review_id", "is_read", "rating", "extra"):
        if r.random() < 0.85:
            obj[field] = _value(r)
    if r.random() < 0.3:
        obj["is_read"] = True
    text = json.dumps(obj, separators=r.choice([(",", ":"), (", ", ": ")]), ensure_ascii=r.random() < 0.5)
    roll = r.random()
    if roll < 0.05:
        text = text[: r.randint(0, len(text) - 1)]
    elif roll < 0.1:
        text = text + r.choice([" x", "]", "{}", ","])
    elif roll < 0.13:
        text = "[" + text + "]"
    if r.random() < 0.1:
        text = r.choice([" ", "\t", "  \t"]) + text + r.choice(["", " ", "\t"])
    if r.random() < 0.05:
        text = "﻿" + text
    return text


def test_random_landed_lines(spark):
    r = random.Random(11)
    values = [_line(r) for _ in range(600)]
    frame = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "src_file string, line_no bigint, value string")
    got = {row["line_no"]: row for row in L.classify_lines(L.parse_lines(frame)).collect()}
    for i, value in enumerate(values):
        parsed, reason = ref.classify_line(value)
        row = got[i + 1]
        assert row["reason"] == reason, (value, row["reason"], reason)
        assert row["ok"] == parsed["ok"], value
        if parsed["ok"]:
            for k in ("user_id", "book_id", "review_id", "is_read"):
                assert row[k] == parsed[k], (value, k)
            if isinstance(parsed["rating"], float):
                assert math.isclose(row["rating"], parsed["rating"]), value
            else:
                assert row["rating"] is None, value
            if reason is None and parsed["is_read"]:
                assert row["item_id"] == ref.book_item_id(parsed["book_id"]), value


def _record(r, i):
    obj = {}
    if r.random() < 0.9:
        obj["userId"] = _value(r) if r.random() < 0.4 else r.randint(0, 5000)
    if r.random() < 0.8:
        history = []
        for _ in range(r.randint(0, 6)):
            e = {}
            if r.random() < 0.9:
                e["id"] = _value(r) if r.random() < 0.3 else r.randint(0, 10**8)
            if r.random() < 0.9:
                e["rating"] = _value(r) if r.random() < 0.3 else r.choice([1, 2.0, 4.5])
            history.append(e if r.random() < 0.95 else r.choice([5, "x", None]))
        obj["history"] = history if r.random() < 0.9 else r.choice([None, "h", {"id": 1}])
    value = json.dumps(obj).encode()
    roll = r.random()
    if roll < 0.04:
        value = None
    elif roll < 0.08:
        value = value[:-2]
    elif roll < 0.11:
        value = value + b"\xff"
    elif roll < 0.14:
        value = b" " + value + b" x"
    key = r.choice([None, b"", b"k-" + str(i).encode(), b"\xc3("])
    return key, value


def test_random_request_records(spark):
    r = random.Random(5)
    ts = dt.datetime(2024, 6, 1)
    raw = [_record(r, i) for i in range(600)]
    records = spark.createDataFrame(
        [(k, v, "t", i % 3, i, ts, 0) for i, (k, v) in enumerate(raw)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    decoded = {row["request_id"]: row for row in R.decode_requests(records).collect()}
    rejected = {row["request_id"]: row["reason"] for row in R.reject_requests(records).collect()}
    for i, (k, v) in enumerate(raw):
        rid = f"{i % 3}-{i}"
        reason, fields = ref.decode_record(k, v)
        if reason:
            assert rejected.get(rid) == reason, (k, v, rejected.get(rid), reason)
        else:
            row = decoded[rid]
            assert (row["key"], row["user_idx"]) == (fields["key"], fields["user_idx"]), (k, v)
            assert [(h["id"], h["rating"]) for h in row["history"]] == fields["history"], v
