"""Nearest neighbours by graph search against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import vector_graph

SCHEMA = "id bigint, v array<double>, score string"


def brute_force(rows, k=5):
    """(query, rank, id, score) over all usable rows."""
    usable = {}
    for i, v, _ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = np.array(v) / np.linalg.norm(v)
    out = []
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-round(float(v @ usable[q]), 12), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(df):
    rows = vector_graph.nearest_neighbours(df, "id", "v", F.col("id") % 50 == 0).collect()
    return sorted((r["query_id"], r["rank"], r["neighbour_id"], round(r["score"], 12)) for r in rows)


def test_equals_brute_force_on_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8).tolist(), None) for i in range(120)]
    copy = rng.standard_normal(8).tolist()
    rows += [(200 + i, copy, "own") for i in range(101)]  # copies, queries among them
    rows += [(400, [2 * x for x in copy], None), (450, None, None), (500, [], None), (550, [0.0] * 8, None), (None, copy, None)]
    rows += [(600, [1.0, None] * 4, None), (601, [float("nan")] * 8, None), (650, [1.0, 2.0, 3.0], None), (651, [3.0, 2.0, 1.0], None), rows[50], rows[7]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(df) == [(q, r, i, round(s, 12)) for q, r, i, s in brute_force(rows)]
    assert found(df.limit(0)) == []


def test_recall_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 1500)
    monkeypatch.setattr(vector_graph, "QUERY_BLOCK", 20)
    rows = [(i, v, None) for i, v in enumerate(np.random.default_rng(5).standard_normal((4000, 32)).tolist())]
    got, want = found(spark.createDataFrame(rows, SCHEMA)), brute_force(rows)
    assert len(got) == len(want)
    assert len({(r[0], r[2]) for r in got} & {(r[0], r[2]) for r in want}) >= 0.9 * len(want)


@pytest.mark.parametrize("n", [1, 2, 300, 2000])
def test_graph_leads_to_every_vector(n):
    vectors = np.random.default_rng(6).standard_normal((n, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = vector_graph.build_graph(vectors, neighbours=8, beam=32)
    nodes, _ = vector_graph.beam_search(vectors, graph, 0, vectors, beam=32)
    assert (nodes[:, 0] == np.arange(n)).mean() >= 0.98
