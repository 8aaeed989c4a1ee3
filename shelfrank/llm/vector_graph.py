"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph of its
own.  Vectors enter it in batches: a greedy search for each new vector proposes
neighbours, and pruning keeps the near ones that point in different directions.
An edge to c is dropped if a chosen neighbour lies closer to c, by the factor
SLACK, than the vector itself does.  The slack keeps some longer edges, which
searches need to cross the graph in few steps.

A query runs a beam search in every shard: it follows the edges of the best
vectors found until none of the best ``beam`` is left to follow.  What it finds
is scored again in double precision, and the shards' answers are merged.

Equal vectors are one node with the smallest ids among them, so that large
groups of copies neither fill a shard nor hide behind each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table
from shelfrank.session import ensure_checkpoint_dir

SHARD_VECTORS = 16384
QUERY_BLOCK = 1024
NEIGHBOURS = 32
SLACK = 1.2
BUILD_BEAM, SEARCH_BEAM = 64, 128
# Vectors whose edges are followed in one step, and vectors or queries handled at a time.
STRIDE, BATCH = 4, 256


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes found nearest, best first, and their similarities; missing ones are len(vectors).

    ``graph`` has a row of neighbours for each node, unused places holding len(vectors).
    """
    n, places = len(vectors), STRIDE * graph.shape[1]
    nodes = np.full((len(queries), beam), n)
    near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    followed = np.ones((len(queries), beam), dtype=bool)
    nodes[:, 0], near[:, 0], followed[:, 0] = start, queries @ vectors[start], False
    seen = np.zeros((len(queries), n + 1), dtype=np.uint16)
    seen[:, [start, n]] = places + 1
    place = np.arange(1, places + 1, dtype=np.uint16)[None, :]
    while True:
        active = np.flatnonzero(~followed.all(axis=1))
        if not len(active):
            return nodes, near
        nexts = np.argsort(followed[active], axis=1, kind="stable")[:, :STRIDE]
        reached = np.where(followed[active[:, None], nexts][:, :, None], n, graph[np.minimum(nodes[active[:, None], nexts], n - 1)]).reshape(len(active), -1)
        followed[active[:, None], nexts] = True
        fresh = seen[active[:, None], reached] == 0
        row, column = np.nonzero(fresh)
        seen[active[row], reached[row, column]] = place[0, column]
        once = seen[active[row], reached[row, column]] == place[0, column]  # two followed nodes may lead to the same one
        row, column = row[once], column[once]
        found = np.full(reached.shape, -np.inf, dtype=np.float32)
        found[row, column] = np.einsum("ij,ij->i", vectors[reached[row, column]], queries[active[row]])
        all_near = np.concatenate([near[active], found], axis=1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(all_near, best, 1), axis=1, kind="stable"), 1)
        near[active] = np.take_along_axis(all_near, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], reached], axis=1), best, 1)
        followed[active] = np.take_along_axis(np.concatenate([followed[active], np.isneginf(found)], axis=1), best, 1)


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
    """The at most ``keep`` candidates of each node that become its neighbours, nearest first.

    Candidates may repeat or name the node itself; len(vectors) marks an empty place.
    """
    n = len(vectors)
    out = np.full((len(own), keep), n)
    step = max(1, (1 << 22) // candidates.shape[1] ** 2)
    for at in range(0, len(own), step):
        node, near = own[at : at + step], np.sort(candidates[at : at + step], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[near == node[:, None]] = n
        points = vectors[np.minimum(near, n - 1)]
        apart = np.where(near < n, 2 - 2 * np.einsum("ijk,ik->ij", points, vectors[node]), np.inf)
        order = np.argsort(apart, axis=1, kind="stable")
        near, apart = np.take_along_axis(near, order, 1), np.take_along_axis(apart, order, 1)
        points = np.take_along_axis(points, order[:, :, None], 1)
        between = 2 - 2 * points @ points.transpose(0, 2, 1)
        left, rows = np.isfinite(apart), np.arange(len(node))
        for place in range(keep):
            first = left.argmax(axis=1)
            some = left[rows, first]
            if not some.any():
                break
            out[at : at + step][some, place] = near[rows, first][some]
            left &= SLACK**2 * between[rows, first] > apart
            left[rows, first] = False
    return out


def build_graph(vectors: np.ndarray, neighbours: int = NEIGHBOURS, beam: int = BUILD_BEAM) -> np.ndarray:
    """A row of up to twice ``neighbours`` neighbours for each unit vector; searches start at node 0.

    The second half of a row takes edges back from later vectors; a full row is pruned again.
    """
    n, at = len(vectors), 0
    graph = np.full((n, 2 * neighbours), n)
    while at < n:
        new = np.arange(at, min(n, at + BATCH))
        alike = vectors[new] @ vectors[new].T
        together = new[np.argsort(-alike, axis=1)[:, : neighbours + 1]]
        earlier = beam_search(vectors[: new[0]], np.minimum(graph[: new[0]], new[0]), 0, vectors[new], beam)[0] if at else np.empty((len(new), 0), dtype=int)
        candidates = np.concatenate([np.where(earlier < at, earlier, n), together], axis=1)
        graph[new, :neighbours] = chosen = prune(vectors, new, candidates, neighbours)
        row, column = np.nonzero(chosen < n)
        _link_back(vectors, graph, chosen[row, column], new[row], neighbours)
        at = new[-1] + 1
    return graph


def _link_back(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, others: np.ndarray, keep: int) -> None:
    """Add an edge from each node to the other; nodes without room choose their neighbours anew."""
    n = len(vectors)
    order = np.argsort(nodes, kind="stable")
    nodes, others = nodes[order], others[order]
    touched, first, count = np.unique(nodes, return_index=True, return_counts=True)
    place = np.arange(len(nodes)) - np.repeat(first, count)
    more = np.full((len(touched), count.max(initial=0)), n)
    more[np.repeat(np.arange(len(touched)), count), place] = others
    used = (graph[touched] < n).sum(axis=1)
    full = used + count > graph.shape[1]
    roomy = ~np.repeat(full, count)
    graph[nodes[roomy], np.repeat(used, count)[roomy] + place[roomy]] = others[roomy]
    if full.any():
        own = touched[full]
        graph[own, :keep] = prune(vectors, own, np.concatenate([graph[own], more[full]], axis=1), keep)
        graph[own, keep:] = n


def _keyed(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, dims, item, values) of usable vectors, scaled so that multiples of a vector are one item."""
    values = F.col("values")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("values")).where(F.col("id").isNotNull() & sound)
    largest = F.array_max(F.transform(values, F.abs))
    scaled = rows.withColumn("largest", largest).withColumn("values", F.transform(values, lambda x: x / F.col("largest") + 0.0))
    return scaled.select("id", F.size("values").alias("dims"), F.xxhash64("values").alias("item"), "values")


def _items(keyed: DataFrame, most: int) -> DataFrame:
    """(dims, item, ids, vector): each distinct vector once, packed, with the smallest ``most`` ids that have it."""

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.asarray(v, dtype="<f8").tobytes() for v in batch], dtype=object)

    by_id = Window.partitionBy("dims", "item").orderBy("id")
    first = keyed.withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= most)
    items = first.groupBy("dims", "item").agg(F.sort_array(F.collect_set("id")).alias("ids"), F.first("values").alias("values"))
    return items.select("dims", "item", "ids", pack("values").alias("vector"))


def _units(packed: bytes, dimensions: int) -> np.ndarray:
    rows = np.frombuffer(packed, dtype="<f8").reshape(-1, dimensions)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _dealt(items: DataFrame, size: int, name: str) -> DataFrame:
    """Add a number to each item so that about ``size`` items share it, and the count of numbers for its length."""
    counts = items.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / size).alias(f"{name}s"))
    return items.join(F.broadcast(counts), "dims").withColumn(name, F.pmod(F.xxhash64("item"), f"{name}s"))


def _each(rows: DataFrame, others: DataFrame, number: str) -> DataFrame:
    """Repeat each row for every number that the other side has for its vector length."""
    numbers = others.groupBy("dims").agg(F.max(number).alias("_last"))
    return rows.join(F.broadcast(numbers), "dims").withColumn(number, F.explode(F.sequence(F.lit(0), "_last"))).drop("_last")


def _graphs(items: DataFrame) -> DataFrame:
    """One row for each shard: the ids of its nodes, their packed vectors and the packed graph."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, vectors = rows.sort_values("item"), b"".join(rows.sort_values("item")["vector"])
        graph = build_graph(_units(vectors, key[0]).astype(np.float32)).astype("<i4")
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "ids": [list(rows["ids"])], "vectors": [vectors], "graph": [graph.tobytes()]})

    kinds = "dims int, shard bigint, ids array<array<bigint>>, vectors binary, graph binary"
    return _dealt(items, SHARD_VECTORS, "shard").groupBy("dims", "shard").applyInPandas(build, kinds)


def _search(pairs: DataFrame, most: int, beam: int) -> DataFrame:
    """(item, neighbour_id, score): the ``most`` best ids that each query vector of a block finds in a shard."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        exact = _units(row["vectors"], key[0])
        graph = np.frombuffer(row["graph"], dtype="<i4").reshape(len(exact), -1)
        vectors, queries = exact.astype(np.float32), _units(b"".join(q["vector"] for q in row["queries"]), key[0])
        out = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH]
            found, _ = beam_search(vectors, graph, 0, part.astype(np.float32), beam)
            for query, asked, nodes in zip(part, row["queries"][at : at + BATCH], found):
                nodes = nodes[nodes < len(exact)]
                scores = (exact[nodes] * query).sum(axis=1)
                ranked = sorted((-score, i) for node, score in zip(nodes, scores.tolist()) for i in row["ids"][node])
                out += [(asked["item"], i, -score) for score, i in ranked[:most]]
        return pd.DataFrame(out, columns=["item", "neighbour_id", "score"])

    return pairs.groupBy("dims", "shard", "block").applyInPandas(run, "item bigint, neighbour_id bigint, score double")


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The k rows nearest to each query row by cosine, as (query_id, rank, neighbour_id, score), nearest first.

    ``is_query`` tells query rows from their columns; every row but those with
    the query's own id is a candidate.  Ids are integers.  Equal scores are
    ordered by id, and a query with fewer than k candidates gets them all.  Rows
    with a null id, and vectors that are null, empty, zero, or hold null or
    non-finite components, take no part.  Vectors are compared with those of
    their own length.  Equal rows count once; an id with several vectors is a
    candidate, and a query, once for each of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    items = _items(_keyed(df, id_col, vector_col), k + 1).checkpoint()
    graphs = _graphs(items).checkpoint()
    asked = _keyed(df.where(is_query), id_col, vector_col).select("id", "dims", "item").distinct()
    blocks = (
        _dealt(items.join(asked.select("dims", "item").distinct(), ["dims", "item"], "left_semi"), QUERY_BLOCK, "block")
        .groupBy("dims", "block").agg(F.collect_list(F.struct("item", "vector")).alias("queries")).checkpoint()
    )
    pairs = _each(graphs, blocks, "block").join(_each(blocks, graphs, "shard"), ["dims", "shard", "block"])
    best = Window.partitionBy("item").orderBy(F.desc("score"), "neighbour_id")
    found = _search(pairs, k + 1, beam).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = found.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "neighbour_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    return (
        asked.join(lists, "item").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "one"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.neighbour_id", "one.score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every embedding whose id is divisible by 50."""
    found = nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("neighbour_id", "vec_id")
