"""Candidate selection: hand-computed cases, brute force and the block paths."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from shelfrank.operators import candidates as C
from shelfrank.operators import requests as R
from shelfrank.operators import topn
from shelfrank.operators.topn import top_n_scores
from shelfrank.plans import candidates
from tests import brute_force as ref

TS = dt.datetime(2024, 6, 1)

# Made-up catalogue: 10 = [1, 0], 20 = [0, 1], 30 = [1, 1], 40 = [-1, 0.5]; known user 0 = [2, 1].
ITEMS = [(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [1.0, 1.0]), (40, [-1.0, 0.5])]
USERS = [(0, [2.0, 1.0])]
CASES = [
    ("warm", 0, [(40, 5)], [30, 10, 20]),
    ("cold-unknown-item-tie", 7, [(10, 1), (20, 4), (99, 5)], [30, 20, 10]),
    ("cold-last-repeat-wins", 7, [(10, 5), (40, 4), (10, 1)], [40, 20, 30]),
    ("cold-nothing-matches", 8, [(99, 5)], [10, 20, 30]),
    ("cold-empty-history", 9, [], [10, 20, 30]),
]


def _tables(spark):
    items = spark.createDataFrame(ITEMS, "book_id bigint, features array<float>")
    users = spark.createDataFrame(USERS, "user_idx bigint, features array<float>")
    rows = []
    for i, (_, user, history, _) in enumerate(CASES):
        value = json.dumps({"userId": user, "history": [{"id": b, "rating": r} for b, r in history]})
        rows.append((None, value.encode(), "t", 0, i, TS, 0))
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    return records, users, items


def test_hand_computed_cases(spark):
    records, users, items = _tables(spark)
    got = C.select_candidates(R.decode_requests(records), users, items, n=3, rank=2).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r["request_id"], r["rank"])):
        lists.setdefault(r["request_id"], []).append(r["book_id"])
    for i, (name, _, _, expected) in enumerate(CASES):
        assert lists[f"0-{i}"] == expected, name
    routes = {r["request_id"]: r["route"] for r in got}
    assert routes["0-0"] == "warm" and routes["0-1"] == "cold"


def test_zero_vector_ranks_by_book_id(spark):
    records, users, items = _tables(spark)
    got = C.select_candidates(R.decode_requests(records), users, items, n=10, rank=2)
    empty = sorted((r["rank"], r["book_id"], r["score"]) for r in got.where("request_id = '0-4'").collect())
    assert empty == [(1, 10, 0.0), (2, 20, 0.0), (3, 30, 0.0), (4, 40, 0.0)]


@pytest.mark.parametrize(
    "item_block_rows,query_block_rows,broadcast_bytes",
    [(32768, 256, 1 << 28), (7, 3, 1 << 28), (1, 1, 1 << 28), (7, 3, 0), (5, 100, 0)],
)
def test_block_sizes_give_same_result(spark, item_block_rows, query_block_rows, broadcast_bytes):
    rng = np.random.default_rng(7)
    n_items, n_users, k = 40, 9, 3
    # Small integer factors give many exact ties.
    items = [(int(b), [float(x) for x in rng.integers(-2, 3, k)]) for b in rng.permutation(1000)[:n_items]]
    users = [(u, [float(x) for x in rng.integers(-2, 3, k)]) for u in range(n_users)]
    idf = spark.createDataFrame(items, "book_id bigint, features array<float>")
    udf = spark.createDataFrame(users, "user_idx bigint, features array<float>")
    got = top_n_scores(udf, idf, 12, query_id="user_idx", rank=k,
                       item_block_rows=item_block_rows, query_block_rows=query_block_rows,
                       broadcast_bytes=broadcast_bytes).collect()
    book_ids = np.array([b for b, _ in items])
    matrix = np.array([f for _, f in items])
    for u, f in users:
        want = ref.top_n(np.array(f), book_ids, matrix, 12)
        mine = sorted((r["rank"], r["book_id"], r["score"]) for r in got if r["user_idx"] == u)
        assert [(b, s) for _, b, s in mine] == want
        assert [r for r, _, _ in mine] == list(range(1, 13))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_select_candidates_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    records = spark.read.parquet(f"{base}/request_records.parquet")
    users = spark.read.parquet(f"{base}/user_vectors.parquet")
    items = spark.read.parquet(f"{base}/item_vectors.parquet")
    got = C.select_candidates(R.decode_requests(records), users, items, n=1000, rank=10).collect()
    item_rows = items.collect()
    book_ids = np.array([r["book_id"] for r in item_rows])
    matrix = np.array([r["features"] for r in item_rows], dtype=np.float64)
    index = {b: i for i, b in enumerate(book_ids)}
    stored = {r["user_idx"]: np.array(r["features"], dtype=np.float64) for r in users.collect()}
    by_request = {}
    for r in got:
        by_request.setdefault(r["request_id"], []).append(r)
    decoded = R.decode_requests(records).collect()
    assert set(by_request) == {r["request_id"] for r in decoded}
    for req in decoded:
        if req["user_idx"] in stored:
            vector, route = stored[req["user_idx"]], "warm"
        else:
            last = {}
            for h in req["history"]:
                last[h["id"]] = h["rating"]
            vector = np.zeros(10)
            for b, rating in last.items():
                if b in index:
                    vector += rating * matrix[index[b]]
            route = "cold"
        want = ref.top_n(vector, book_ids, matrix, 1000)
        mine = sorted(by_request[req["request_id"]], key=lambda r: r["rank"])
        assert {r["route"] for r in mine} == {route}
        assert [(r["book_id"], r["score"]) for r in mine] == want, req["request_id"]


@pytest.mark.parametrize("item_block_rows,broadcast_bytes", [(32768, 1 << 28), (1, 1 << 28), (1, 0)])
def test_id_lists_and_messages(spark, item_block_rows, broadcast_bytes):
    records, users, items = _tables(spark)
    decoded = R.decode_requests(records)
    cands = C.select_candidates(decoded, users, items, n=3, rank=2)
    direct = C.select_candidates(decoded, users, items, n=3, rank=2, lists=True,
                                 item_block_rows=item_block_rows, broadcast_bytes=broadcast_bytes)
    lists = {r["request_id"]: r["book_ids"] for r in direct.collect()}
    assert lists == {r["request_id"]: r["book_ids"] for r in C.candidate_id_lists(cands).collect()}
    assert lists["0-2"] == [40, 20, 30]
    assert {r["request_id"]: r["scores"] for r in direct.collect()}["0-0"] == [3.0, 2.0, 1.0]
    messages = {r["request_id"]: (r["key"], json.loads(r["value"])) for r in C.candidate_messages(direct).collect()}
    key, value = messages["0-0"]
    assert key == "NO_KEY"
    assert value == {"request_id": "0-0", "user_idx": 0, "route": "warm", "book_ids": [30, 10, 20]}


def test_fold_in_scores_cover_every_pair(spark):
    _, _, items = _tables(spark)
    vectors = spark.createDataFrame([("a", [1.0, 4.0]), ("b", [0.0, 0.0])], "request_id string, features array<double>")
    scores = {(r["request_id"], r["book_id"]): r["score"] for r in C.fold_in_scores(vectors, items, rank=2).collect()}
    assert len(scores) == 8
    assert scores[("a", 30)] == 5.0 and scores[("b", 40)] == 0.0


def test_salted_catalogue_path_gives_same_candidates(spark, sf001):
    records = spark.read.parquet(f"{sf001}/request_records.parquet")
    users = spark.read.parquet(f"{sf001}/user_vectors.parquet")
    items = spark.read.parquet(f"{sf001}/item_vectors.parquet")
    decoded = R.decode_requests(records)
    broadcast = C.select_candidates(decoded, users, items, n=20, rank=10)
    salted = C.select_candidates(decoded, users, items, n=20, rank=10, broadcast_bytes=0)
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in broadcast.collect())


def test_salted_join_spreads_hot_keys(spark):
    from shelfrank.operators.skew import hot_keys, salted_join

    # Made-up rows: key 1 holds 90 % of them.
    rows = spark.createDataFrame([(i, 1 if i % 10 else i) for i in range(1000)], "rid long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 1000, 10)] + [(1, "hot")], "k long, v string")
    assert [r["k"] for r in hot_keys(rows, "k", 0.05).collect()] == [1]
    joined = salted_join(rows, dim, "k", "rid", salts=8)
    plain = rows.join(dim, "k")
    assert sorted(tuple(r) for r in joined.select("rid", "k", "v").collect()) == sorted(
        tuple(r) for r in plain.select("rid", "k", "v").collect()
    )


def test_positions_become_ranked_books(spark):
    scores = spark.createDataFrame([(0, 1.5), (1, 2.5), (2, 2.5), (3, 0.5), (8, 9.0)], "item_pos bigint, score double")
    index = spark.createDataFrame([(30, 0), (20, 1), (10, 2), (40, 3)], "book_id bigint, item_pos bigint")
    found = candidates.resolve_item_ids(scores, index, n=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 10, 2.5), (2, 20, 2.5), (3, 30, 1.5)]


@pytest.mark.parametrize("single", [False, True])
def test_search_skips_short_books_but_keeps_ties_in_order(single):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-8, 9, (9000, 4)) / 8.0  # few different vectors, so many equal scores
    ids = rng.permutation(len(vectors)).astype(np.int64)
    queries = np.vstack([rng.integers(-8, 9, (20, 4)) / 8.0, np.zeros((1, 4))])
    for n in (1, 30, 8000, 10000):
        best = None
        for block in np.array_split(np.argsort(-np.linalg.norm(vectors, axis=1)), 3):
            block = block[np.argsort(-np.linalg.norm(vectors[block], axis=1))]
            best = topn._search(queries, ids[block], vectors[block], n, best, single)
        found, scores = topn._ranked(*best)
        exact = queries @ vectors.T
        want = np.lexsort((np.broadcast_to(ids, exact.shape), -exact))[:, :n]
        assert np.array_equal(found, ids[want])
        assert np.array_equal(scores, np.take_along_axis(exact, want, axis=1))


def test_zero_vectors_gather_no_books(monkeypatch):
    """All books score 0 for a zero vector; gathering them slowed every query scored beside it."""
    gathered = []
    merge = topn._with_found
    monkeypatch.setattr(topn, "_with_found", lambda best, found, n: gathered.append(sum(len(f[0]) for f in found)) or merge(best, found, n))
    vectors = np.random.default_rng(3).normal(size=(20000, 4))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids = np.random.default_rng(4).permutation(20000).astype(np.int64)
    queries = np.vstack([np.zeros((3, 4)), [[1.0, 0.5, 0.0, 0.0]]])
    found, scores = topn._ranked(*topn._search(queries, ids, vectors, 10, None))
    assert sum(gathered) < 1000
    assert np.array_equal(found[:3], np.tile(np.arange(10), (3, 1))) and not scores[:3].any()
    assert np.array_equal(found[3], ids[np.argsort(-(vectors @ queries[3]))[:10]])
