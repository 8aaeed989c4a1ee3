"""The table of current shelf entries, kept by a stream, against a plain last-change-wins rule."""

from __future__ import annotations

import json
import os
import random

import pytest

from shelfrank.streaming import changes as SC


def made_up_files():
    """Made-up change files: late, tied and repeated changes, and lines that can't be used."""
    rng = random.Random(8)
    files = {}
    for day in range(3):
        for part in range(2):
            files[f"day{day}/part{part}.jsonl"] = [
                json.dumps({
                    "user_id": "u1", "book_id": str(rng.randrange(3)), "is_read": rng.random() < 0.7, "rating": rng.randrange(6),
                    "review_id": rng.choice(["r1", "r2", "r3", "R3", None, 7]), "date_updated": rng.choice([100, 101, 102, 103, 2.5, "104", None, 2**63]),
                }) for _ in range(25)
            ]
    files["day2/sent_again.jsonl"] = files["day0/part0.jsonl"]
    files["day1/part1.jsonl"] += ["{", "", '{"review_id": "r1", "date_updated": 999, "is_read": true, "rating": 1, "book_id": "1"}']
    return files


def plain(files):
    best = {}
    for name, lines in files.items():
        for number, line in enumerate(lines, 1):
            try:
                change = json.loads(line)
            except ValueError:
                continue
            when, entry = change["date_updated"], change["review_id"]
            if isinstance(change.get("user_id"), str) and isinstance(entry, str) and isinstance(when, int) and when < 2**63:
                item = int(change["book_id"]) if change["is_read"] else None
                best[entry] = max(best.get(entry, ()), (when, name.encode(), number, item, float(change["rating"])))
    return {entry: (when, name.decode(), number, item, rating) for entry, (when, name, number, item, rating) in best.items()}


@pytest.mark.parametrize("backwards", [False, True])
def test_newest_change_wins_in_any_order_and_after_restarts(spark, scratch, backwards):
    root, files = scratch.removeprefix("file:"), made_up_files()
    names = sorted(files, reverse=backwards)

    def merge_some(some):
        for name in some:
            os.makedirs(os.path.dirname(f"{root}/landing/{name}"), exist_ok=True)
            with open(f"{root}/landing/{name}", "w", encoding="utf-8") as file:
                file.write("\n".join(files[name]) + "\n")
        query = SC.start_merge(spark, f"{root}/landing", f"{root}/table", f"{root}/bad", f"{root}/state", max_files_per_trigger=1, fold_every=3)
        query.awaitTermination()
        assert query.exception() is None

    merge_some(names[:4])
    merge_some(names[4:])
    merge_some([])
    rows = SC.read_entries(spark, f"{root}/table").collect()
    assert {r["review_id"]: (r["date_updated"], r["src_file"], r["line_no"], r["item_id"], r["rating"]) for r in rows} == plain(files)
    assert len(rows) == len(plain(files))
    # Only the last fold and the batches after it are read.
    assert len({os.path.dirname(f) for f in SC.read_entries(spark, f"{root}/table").inputFiles()}) <= 3
    reasons = {r["reason"] for r in spark.read.parquet(f"{root}/bad").select("reason").distinct().collect()}
    assert reasons == {"not_json_object", "missing_user_id", "missing_review_id", "bad_date_updated"}


def test_no_changes_give_an_empty_table(spark, scratch):
    assert SC.read_entries(spark, scratch).count() == 0
