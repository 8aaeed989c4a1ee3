"""Candidate selection: stored vectors for known users, fold-in for the rest.

A *warm* request uses its user's stored vector.  A *cold* request builds
``p = sum_j r_j * V[j]`` from the catalogue books of its history (one rating
per book, the last one given) with no normalisation or regularisation; a
history that matches nothing gives the zero vector, which ranks books by id.
Both routes then go through the same exact top-n scorer in double precision.
Warm and cold scores are on different scales and are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_N_CANDIDATES, DEFAULT_RANK
from shelfrank.functions.vectors import element, zeros
from shelfrank.operators import requests as R
from shelfrank.operators.skew import join_catalogue, join_dimension
from shelfrank.operators.topn import DEFAULT_BROADCAST_BYTES, top_n_scores
from shelfrank.session import ensure_checkpoint_dir

_ROW_BYTES = 48


def catalogue_fits(n_items: int, rank: int, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return n_items * (rank * 4 + _ROW_BYTES) <= broadcast_bytes


def weighted_sum_vectors(
    weights: DataFrame,
    items: DataFrame,
    key: str,
    rank: int,
    broadcast: bool = True,
    weight: str = "rating",
) -> DataFrame:
    """``key, features``: the sum over (key, item_id, weight) rows of weight x the
    book's vector, in doubles.

    Rows whose book is not in ``items`` contribute nothing.  The aggregate is
    a plain per-key sum, so it is pre-aggregated before the shuffle.
    """
    joined = join_catalogue(
        weights, items.select(F.col("book_id").alias("item_id"), F.col("features").alias("_v")), key, broadcast
    )
    parts = [F.sum(F.col(weight).cast("double") * element(F.col("_v"), d)).alias(f"_d{d}") for d in range(rank)]
    summed = joined.groupBy(key).agg(*parts)
    return summed.select(key, F.array(*[F.col(f"_d{d}") for d in range(rank)]).alias("features"))


def fold_in_vectors(
    cold: DataFrame,
    history: DataFrame,
    items: DataFrame,
    rank: int = DEFAULT_RANK,
    key: str = "request_id",
    broadcast: bool = True,
) -> DataFrame:
    """One vector per cold row of ``cold`` (keyed by ``key``); zeros when nothing matches.

    ``history`` holds one (key, item_id, rating) row per distinct book.
    """
    sums = weighted_sum_vectors(history, items, key, rank, broadcast)
    return cold.select(key).join(sums, key, "left").select(
        key, F.coalesce(F.col("features"), zeros(rank)).alias("features")
    )


def fold_in_scores(vectors: DataFrame, items: DataFrame, rank: int = DEFAULT_RANK, key: str = "request_id") -> DataFrame:
    """Every (vector, book) score, computed block by block like candidate selection.

    The output is the full product by definition, so it is meant for
    inspecting request sets; candidate selection keeps only the top n.
    """
    n_items = items.count()
    return top_n_scores(
        vectors, items, max(n_items, 1), query_id=key, rank=rank, n_items=n_items, ranked=False
    )


def request_vectors(
    requests: DataFrame,
    user_vectors: DataFrame,
    items: DataFrame,
    rank: int = DEFAULT_RANK,
    broadcast: bool = True,
    broadcast_users: bool | None = None,
) -> DataFrame:
    """Query vector per decoded request: request_id, key, user_idx, route, features.

    One pass over the requests: after the stored-vector lookup they are
    partitioned by request id once; cold histories are exploded, reduced to
    one rating per book (last position wins), weighted by the catalogue
    vectors and summed per request.  Both aggregations group by keys that
    start with the request id (the key, user id and stored vector depend on
    it), so they reuse that partitioning and no join back to the requests
    is needed.  A request without matched books keeps one row and gets zeros.
    """
    stored = user_vectors.select("user_idx", F.col("features").cast("array<double>").alias("_uv"))
    if broadcast_users is None:
        broadcast_users = catalogue_fits(user_vectors.count(), 2 * rank)  # sent as doubles
    meta = ["request_id", "key", "user_idx", "_uv"]
    routed = join_dimension(requests, stored, "user_idx", "request_id", broadcast_users, "left").repartition("request_id")
    history = F.when(F.col("_uv").isNull(), F.col("history"))
    rows = routed.select(*meta, F.posexplode_outer(history).alias("_pos", "_h"))
    per_book = rows.groupBy(*meta, F.col("_h.id").alias("item_id")).agg(
        F.max_by(F.col("_h.rating"), F.col("_pos")).alias("rating")
    )
    vectors = items.select(F.col("book_id").alias("item_id"), F.col("features").alias("_v"))
    weighted = join_catalogue(per_book, vectors, "request_id", broadcast, how="left")
    sums = [
        F.sum(F.col("rating").cast("double") * element(F.col("_v"), d)).alias(f"_d{d}") for d in range(rank)
    ]
    folded = weighted.groupBy(*meta).agg(*sums)
    fold_in = F.array(*[F.coalesce(F.col(f"_d{d}"), F.lit(0.0)) for d in range(rank)])
    return folded.select(
        "request_id",
        "key",
        "user_idx",
        F.when(F.col("_uv").isNotNull(), F.lit(R.ROUTE_WARM)).otherwise(F.lit(R.ROUTE_COLD)).alias("route"),
        F.coalesce(F.col("_uv"), fold_in).alias("features"),
    )


def select_candidates(
    requests: DataFrame,
    user_vectors: DataFrame,
    items: DataFrame,
    n: int = DEFAULT_N_CANDIDATES,
    rank: int = DEFAULT_RANK,
    n_items: int | None = None,
    n_queries: int | None = None,
    lists: bool = False,
    **topn_options,
) -> DataFrame:
    """Top-n books for every decoded request by its route.

    The request vectors (one small row per request) are checkpointed to the
    shared folder first: decoding and fold-in run once, the request count is
    read from the checkpoint, and a lost executor recomputes only scoring.

    Output: request_id, key, user_idx, route, rank, book_id, score; with
    ``lists=True`` one row per request: request_id, key, user_idx, route,
    book_ids, scores (rank order).
    """
    if n_items is None:
        n_items = items.count()
    ensure_checkpoint_dir(requests.sparkSession)
    limit = topn_options.get("broadcast_bytes", DEFAULT_BROADCAST_BYTES)
    broadcast = catalogue_fits(n_items, rank, limit)
    broadcast_users = catalogue_fits(user_vectors.count(), 2 * rank, limit)  # sent as doubles
    vectors = request_vectors(requests, user_vectors, items, rank, broadcast, broadcast_users).checkpoint(eager=True)
    if n_queries is None:
        n_queries = vectors.count()
    return top_n_scores(
        vectors,
        items,
        n,
        query_id="request_id",
        rank=rank,
        carry=["key", "user_idx", "route"],
        n_items=n_items,
        n_queries=n_queries,
        lists=lists,
        **topn_options,
    )


def candidate_id_lists(candidates: DataFrame) -> DataFrame:
    """Per request: the book ids in rank order, from ranked candidate rows.

    ``select_candidates(..., lists=True)`` produces the lists directly from
    the scoring tasks; this regrouping serves ranked rows from elsewhere.
    """
    return candidates.groupBy("request_id", "key", "user_idx", "route").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "book_id"))), lambda s: s["book_id"]
        ).alias("book_ids")
    )


def candidate_messages(lists: DataFrame) -> DataFrame:
    """Output-topic records from per-request lists (request_id, key, user_idx, route,
    book_ids): key = request key, value = JSON with the ordered ids."""
    value = F.to_json(F.struct("request_id", "user_idx", "route", "book_ids"))
    return lists.select("request_id", "key", value.alias("value"))
