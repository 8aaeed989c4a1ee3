"""Streaming ingestion and serving: same rows as the batch jobs, exactly once across restarts."""

from __future__ import annotations

import os
from shelfrank.operators import landing as L
from shelfrank.streaming import landing as SL

# Made-up landed lines, split over two files that arrive one after the other.
FILE_A = [
    '﻿{"user_id": "u1", "book_id": "10", "is_read": true, "rating": 4}',
    '{"user_id": "u2", "book_id": "x", "is_read": true, "rating": 4}',
    "",
    '  {"user_id": "u3", "book_id": 11, "is_read": false}  ',
]
FILE_B = ['{"user_id": "u4", "book_id": "12", "is_read": true, "rating": 1}', "[1, 2]"]


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_stream_restart(spark, scratch):
    root = _local(scratch)
    landing, out, quarantine, ck = (f"{root}/{x}" for x in ("landing", "out", "quarantine", "ck"))
    _write(landing, "day1/a.jsonl", FILE_A)
    _run(SL.start_ingest(spark, landing, out, quarantine, ck, max_files_per_trigger=1))
    _write(landing, "day2/b.jsonl", FILE_B)
    _run(SL.start_ingest(spark, landing, out, quarantine, ck, max_files_per_trigger=1))
    _run(SL.start_ingest(spark, landing, out, quarantine, ck, max_files_per_trigger=1))
    rows = [("day1/a.jsonl", i + 1, v) for i, v in enumerate(FILE_A)] + [("day2/b.jsonl", i + 1, v) for i, v in enumerate(FILE_B)]
    batch_acc, batch_rej = L.ingest(spark.createDataFrame(rows, "src_file string, line_no bigint, value string"))
    got = sorted(tuple(r) for r in SL.read_interactions(spark, out).collect())
    assert got == sorted(tuple(r) for r in batch_acc.collect())
    rejected = sorted((r["src_file"], r["line_no"], r["reason"]) for r in SL.read_quarantine(spark, quarantine).collect())
    assert rejected == sorted((r["src_file"], r["line_no"], r["reason"]) for r in batch_rej.collect())


def test_small_files_share_a_batch(spark, scratch):
    root = _local(scratch)
    for i in range(3):
        _write(f"{root}/landing", f"a{i}.jsonl", FILE_A)
    dirs = [f"{root}/{x}" for x in ("landing", "out", "quarantine", "ck")]
    _run(SL.start_ingest(spark, *dirs, max_bytes_per_trigger=1 << 20))
    assert [name for name in os.listdir(f"{root}/out") if name.startswith("batch_id=")] == ["batch_id=0"]
    rows = [(f"a{i}.jsonl", n + 1, v) for i in range(3) for n, v in enumerate(FILE_A)]
    accepted, _ = L.ingest(spark.createDataFrame(rows, "src_file string, line_no bigint, value string"))
    assert sorted(tuple(r) for r in SL.read_interactions(spark, f"{root}/out").collect()) == sorted(tuple(r) for r in accepted.collect())
    _run(SL.start_quarantine_counts(spark, f"{root}/landing", f"{root}/counts", f"{root}/ck2", max_bytes_per_trigger=1 << 20))
    assert os.path.isdir(f"{root}/counts/batch_id=0") and not os.path.isdir(f"{root}/counts/batch_id=1")


def test_quarantine_counts_stream_restart(spark, scratch):
    root = _local(scratch)
    landing, out, ck = (f"{root}/{x}" for x in ("landing", "out", "ck"))
    _write(landing, "day1/a.jsonl", FILE_A)
    _run(SL.start_quarantine_counts(spark, landing, out, ck))
    _write(landing, "day2/b.jsonl", FILE_B + FILE_A[1:3])
    _run(SL.start_quarantine_counts(spark, landing, out, ck))
    got = sorted(tuple(r) for r in SL.read_latest_quarantine_counts(spark, out).collect())
    assert got == [
        ("day1/a.jsonl", "bad_book_id", 1),
        ("day1/a.jsonl", "not_json_object", 1),
        ("day2/b.jsonl", "bad_book_id", 1),
        ("day2/b.jsonl", "not_json_object", 2),
    ]
