"""Exact top-n scoring of query vectors against the whole catalogue.

Every request scores every catalogue book, so the work is a dense
(queries x rank) by (rank x books) matrix product.  Emitting one row per
(query, book) pair would shuffle the full product; instead the product is
computed block by block on the executors and pruned to the best ``n`` per
query inside the task:

1. Books are hashed into ``B`` item blocks of about ``item_block_rows`` rows;
   queries into blocks of at most a few thousand rows (``query_block_rows_for``).
   Both sizes are bounded, so no group grows with the data.
2. Each query block is paired with every item block by an equi-join on the
   item-block number.  The item blocks are broadcast only when the whole
   catalogue, whose row count is measured first, fits ``broadcast_bytes``;
   otherwise the join shuffles on the block number and a salt.  Each item block
   is copied to every salt and a query block goes to one, so scoring uses all
   tasks however few item blocks there are.
3. ``mapInArrow`` multiplies each pair with NumPy in double precision and
   keeps the best ``n`` books per query (score descending, book id
   ascending), so at most ``n`` rows per query and item block leave a task.
4. With a broadcast catalogue, all item blocks of a query block reach the
   same task one after the other, so the kernel merges their candidates in
   memory and emits final ranks (or one list per query).  Without broadcast,
   a ``row_number`` window per query keeps the final ``n``; Spark plans it as
   a window-group limit that also trims before the shuffle.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The scoring kernels below run in Python workers.  Ship them with the task by
# value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ITEM_BLOCK_ROWS = 32768
# Query blocks: about four per task, at least 64 queries, and small enough that
# the in-task merge state (n candidates per query) stays near 64 MB.
MIN_QUERY_BLOCK_ROWS = 64
MERGE_BUDGET_BYTES = 64 * 1024 * 1024
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Bytes per catalogue row in a broadcast block: id, array header, float factors.
_ROW_OVERHEAD_BYTES = 48
# Bytes of carried text (request ids and keys) in one output batch; Arrow's
# string offsets end at 2 GB, and a batch is held in memory as a whole.
_MAX_TEXT_BYTES = 64 * 1024 * 1024
# Largest score matrix (elements) held at once inside a task when every score is wanted.
_MAX_SCORE_CELLS = 4 * 1024 * 1024
# Queries and books whose scores are looked through at once; the scores stay in the processor's cache.
_QUERY_STEP, _ITEM_STEP = 128, 4096


def _cut(ids: np.ndarray, vals: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``n`` entries of each row in no order; equal scores go to the smaller book id."""
    q, m = vals.shape
    if m <= n:
        return ids, vals
    kth = np.partition(vals, m - n, axis=1)[:, m - n]
    keep = vals >= kth[:, None]
    spare = keep.sum(axis=1) - n
    for row in np.flatnonzero(spare):
        equal = np.flatnonzero(vals[row] == kth[row])
        keep[row, equal[np.argsort(ids[row, equal])[len(equal) - spare[row] :]]] = False
    return ids[keep].reshape(q, n), vals[keep].reshape(q, n)


def _ranked(ids: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row by score descending, then book id ascending."""
    order = np.lexsort((ids, -vals))
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(vals, order, axis=1)


def _matrix(list_array: pa.Array, rank: int, what: str) -> np.ndarray:
    flat = list_array.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if flat.size != len(list_array) * rank:
        raise ValueError(f"{what} vectors must all have length {rank}")
    return flat.reshape(len(list_array), rank)


def _with_found(best: tuple, found: list[tuple], n: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` after (row, book id, score) finds have taken the places of worse entries."""
    row, book, score = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(row, kind="stable")
    counts = np.bincount(row, minlength=len(best[0]))
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    shape = (len(counts), counts.max())
    ids, vals = np.zeros(shape, dtype=np.int64), np.full(shape, -np.inf)
    ids[row[order], place], vals[row[order], place] = book[order], score[order]
    return _cut(np.concatenate([best[0], ids], axis=1), np.concatenate([best[1], vals], axis=1), n)


def _search(query_mat: np.ndarray, book_ids: np.ndarray, item_mat: np.ndarray, n: int, best: tuple | None, single: bool = False):
    """The best ``n`` books per query, in no order, of ``best`` and a block of books sorted by falling length.

    The worst of a query's ``n`` books so far is a floor for all others.  Books
    whose length times the query's stays below it are not multiplied, and of
    the rest only those that reach it are looked at again.  With ``single``,
    single-precision products choose them; their scores are still exact.
    """
    lengths, norms = np.linalg.norm(query_mat, axis=1), np.linalg.norm(item_mat, axis=1)
    blank = lengths == 0
    if blank.any():
        return _search_with_blanks(blank, query_mat, book_ids, item_mat, n, best, single)
    screen = (query_mat.astype(np.float32), item_mat.astype(np.float32)) if single else (query_mat, item_mat)
    found, waiting = [], 0
    for at in range(0, len(book_ids), _ITEM_STEP):
        books, items = book_ids[at : at + _ITEM_STEP], item_mat[at : at + _ITEM_STEP]
        if best is None or best[0].shape[1] < n:
            scores = query_mat @ items.T
            ids = np.broadcast_to(books, scores.shape)
            if best is not None:
                ids, scores = np.concatenate([best[0], ids], axis=1), np.concatenate([best[1], scores], axis=1)
            best = _cut(ids, scores, n)
            floor = best[1].min(axis=1)
            continue
        if at == 0:
            floor = best[1].min(axis=1)
        live = np.flatnonzero(lengths * norms[at] * (1 + 1e-9) >= floor)
        if not len(live):
            break
        scores = screen[0][live] @ screen[1][at : at + _ITEM_STEP].T
        row, column = np.divmod(np.flatnonzero(scores >= floor[live, None]), len(books))
        score = np.einsum("ij,ij->i", query_mat[live[row]], items[column]) if single else scores[row, column]
        found.append((live[row], books[column], score))
        waiting += len(row)
        if waiting > n * len(query_mat) // 2:
            best, found, waiting = _with_found(best, found, n), [], 0
            floor = best[1].min(axis=1)
    return _with_found(best, found, n) if waiting else best


def _search_with_blanks(blank: np.ndarray, query_mat: np.ndarray, book_ids: np.ndarray, item_mat: np.ndarray, n: int, best: tuple | None, single: bool):
    """As ``_search``; ``blank`` marks zero vectors, for which all books score 0, so that the smallest ids are the best."""
    seen = book_ids if best is None else np.concatenate([best[0][blank][0], book_ids])
    first = np.partition(seen, n)[:n] if len(seen) > n else seen
    ids, vals = np.empty((len(blank), len(first)), dtype=np.int64), np.zeros((len(blank), len(first)))
    ids[blank] = first
    if not blank.all():
        others = None if best is None else (best[0][~blank], best[1][~blank])
        ids[~blank], vals[~blank] = _search(query_mat[~blank], book_ids, item_mat, n, others, single)
    return ids, vals


def _score_pairs(
    n: int, rank: int, carry: list[str], out_schema: pa.Schema, single: bool = False, merge: bool = False,
    lists: bool = False, ordered: bool = True,
):
    """Arrow kernel over (query block, item block) rows.

    With ``merge``, all item blocks of a query block arrive one after the
    other in the same task (broadcast catalogue); their candidates are merged
    in memory and only the final ``n`` per query are emitted, already ranked.
    With ``lists``, each query's ranked candidates leave as one row of two
    arrays (book ids, scores) instead of one row per candidate.
    """

    def emit(q, ids, vals):
        """One or more batches, cut so that the text repeated for each candidate stays bounded."""
        copies = 1 if lists else ids.shape[1]
        text = np.full(len(q), 64, dtype=np.int64)
        for name in ["qid", *carry]:
            if pa.types.is_string(q.field(name).type):
                text += pc.binary_length(q.field(name)).fill_null(0).to_numpy(zero_copy_only=False)
        batch_of = np.cumsum(text * copies) // _MAX_TEXT_BYTES
        edges = [0, *(np.flatnonzero(np.diff(batch_of)) + 1).tolist(), len(q)]
        for low, high in zip(edges[:-1], edges[1:]):
            yield emit_slice(q.slice(low, high - low), ids[low:high], vals[low:high])

    def emit_slice(q, ids, vals):
        if lists:
            k = ids.shape[1]
            offsets = pa.array(np.arange(0, len(q) * k + 1, k, dtype=np.int32))
            arrays = [q.field("qid")] + [q.field(c) for c in carry]
            arrays += [
                pa.ListArray.from_arrays(offsets, pa.array(ids.ravel(), pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(vals.ravel(), pa.float64())),
            ]
            return pa.RecordBatch.from_arrays(arrays, schema=out_schema)
        k = ids.shape[1]
        owner = pa.array(np.repeat(np.arange(len(q)), k))
        arrays = [q.field("qid").take(owner)] + [q.field(c).take(owner) for c in carry]
        arrays += [
            pa.array(ids.ravel(), pa.int64()),
            pa.array(vals.ravel(), pa.float64()),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(q)), pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    def every_score(q, query_mat, book_ids, item_mat):
        step = max(1, _MAX_SCORE_CELLS // max(1, len(book_ids)))
        for s in range(0, len(q), step):
            scores = query_mat[s : s + step] @ item_mat.T
            yield from emit(q.slice(s, step), np.broadcast_to(book_ids, scores.shape), scores)

    def finished(q, best):
        for s, found in best.items():
            yield from emit(q.slice(s, _QUERY_STEP), *_ranked(*found))

    def run(batches):
        current, queries_of, best, done = None, None, {}, set()
        for batch in batches:
            qb_col = batch.column("_qb").to_numpy(zero_copy_only=False)
            queries = batch.column("queries")
            items = batch.column("items")
            for r in range(batch.num_rows):
                q = queries[r].values
                it = items[r].values
                if merge and qb_col[r] != current:
                    if current is not None:
                        done.add(current)
                        yield from finished(queries_of, best)
                    if qb_col[r] in done:
                        raise RuntimeError("item blocks of a query block did not arrive together")
                    current, queries_of, best = qb_col[r], q, {}
                if len(q) == 0 or len(it) == 0:
                    continue
                book_ids = it.field("id").to_numpy(zero_copy_only=False)
                item_mat = _matrix(it.field("f"), rank, "item")
                query_mat = _matrix(q.field("f"), rank, "query")
                if not ordered:  # every score is wanted, so there is nothing to select
                    yield from every_score(q, query_mat, book_ids, item_mat)
                    continue
                order = np.argsort(-np.linalg.norm(item_mat, axis=1), kind="stable")
                book_ids, item_mat = book_ids[order], item_mat[order]
                for s in range(0, len(q), _QUERY_STEP):
                    best[s] = _search(query_mat[s : s + _QUERY_STEP], book_ids, item_mat, n, best.get(s), single)
                if not merge:
                    yield from finished(q, best)
                    best = {}
        if merge and current is not None:
            yield from finished(queries_of, best)

    return run


def query_block_rows_for(n_queries: int, n: int, rank: int, tasks: int) -> int:
    """Queries per block.

    Every query block receives every item block, so the catalogue crosses
    into Python once per query block: larger blocks mean less transfer,
    bounded by the memory of the per-block candidate merge and by the need
    for several blocks per task to even out the load.
    """
    per_query = n * 16 + rank * 8 + 64
    cap = max(MIN_QUERY_BLOCK_ROWS, MERGE_BUDGET_BYTES // per_query)
    target = math.ceil(n_queries / (4 * max(1, tasks)))
    return max(MIN_QUERY_BLOCK_ROWS, min(cap, target))


def top_n_scores(
    queries: DataFrame,
    items: DataFrame,
    n: int,
    query_id: str,
    rank: int,
    carry: list[str] | None = None,
    query_features: str = "features",
    item_id: str = "book_id",
    item_features: str = "features",
    item_block_rows: int = DEFAULT_ITEM_BLOCK_ROWS,
    query_block_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    n_items: int | None = None,
    n_queries: int | None = None,
    ranked: bool = True,
    precision: str = "double",
    lists: bool = False,
) -> DataFrame:
    """Best ``n`` books per query by dot product, ranked 1..min(n, books).

    With ``ranked=False`` and ``n`` at least the catalogue size, every
    (query, book) score is returned without a rank and without the final
    per-query window.  ``precision='single'`` picks candidates with float32
    products and rescores them exactly, trading a small chance of missing a
    near-tie at the cut-off for speed; returned scores are always exact.

    ``queries`` has a unique ``query_id``, a ``query_features`` array of
    length ``rank`` and optional ``carry`` columns copied to every output row.
    Output: query_id, carry..., rank INT, book_id BIGINT, score DOUBLE.
    Ranks order by score descending, then book id ascending.  With
    ``lists=True`` the output is one row per query instead: query_id,
    carry..., book_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>, in rank order,
    so list consumers need no regrouping shuffle.
    """
    carry = list(carry or [])
    spark = queries.sparkSession
    if n_items is None:
        n_items = items.count()
    if n_queries is None:
        n_queries = queries.count()
    qfields = [queries.schema[query_id]] + [queries.schema[c] for c in carry]
    out_struct = T.StructType(
        [T.StructField(query_id, qfields[0].dataType)]
        + [T.StructField(c, queries.schema[c].dataType) for c in carry]
        + [
            T.StructField(item_id, T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    list_struct = T.StructType(
        [T.StructField(query_id, qfields[0].dataType)]
        + [T.StructField(c, queries.schema[c].dataType) for c in carry]
        + [
            T.StructField("book_ids", T.ArrayType(T.LongType())),
            T.StructField("scores", T.ArrayType(T.DoubleType())),
        ]
    )
    final_cols = [query_id, *carry, "rank", item_id, "score"]
    if n_items == 0 or n_queries == 0 or n <= 0:
        if lists:
            return spark.createDataFrame([], list_struct)
        return spark.createDataFrame([], out_struct).select(*final_cols)

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if query_block_rows is None:
        query_block_rows = query_block_rows_for(n_queries, min(n, n_items), rank, shuffle_partitions)
    n_item_blocks = max(1, math.ceil(n_items / item_block_rows))
    n_query_blocks = max(1, math.ceil(n_queries / query_block_rows))

    item_blocks = (
        items.select(
            F.pmod(F.xxhash64(F.col(item_id)), F.lit(n_item_blocks)).cast("int").alias("_ib"),
            F.struct(F.col(item_id).cast("bigint").alias("id"), F.col(item_features).alias("f")).alias("_it"),
        )
        .groupBy("_ib")
        .agg(F.collect_list("_it").alias("items"))
    )
    query_struct = F.struct(
        F.col(query_id).alias("qid"),
        *[F.col(c) for c in carry],
        F.col(query_features).cast("array<double>").alias("f"),
    )
    # The blocks are small on the wire but carry all the compute, so their
    # partition count is fixed here: adaptive execution would otherwise merge
    # them into a few tasks by byte size.  Blocks are dealt out by number, as
    # hashing so few of them would give some tasks twice as many as others.
    tasks = max(1, min(n_query_blocks, shuffle_partitions))
    query_blocks = (
        queries.select(
            F.pmod(F.xxhash64(F.col(query_id)), F.lit(n_query_blocks)).cast("int").alias("_qb"),
            query_struct.alias("_q"),
        )
        .repartitionById(tasks, F.col("_qb"))
        .groupBy("_qb")
        .agg(F.collect_list("_q").alias("queries"))
    )
    catalogue_bytes = n_items * (rank * 4 + _ROW_OVERHEAD_BYTES)
    broadcast = catalogue_bytes <= broadcast_bytes
    pairs = query_blocks.select(
        "_qb", "queries", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))).alias("_ib")
    )
    if broadcast:
        pairs = pairs.join(F.broadcast(item_blocks), "_ib")
    else:
        salts = max(1, min(n_query_blocks, math.ceil(2 * shuffle_partitions / n_item_blocks)))
        copied = item_blocks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        salted = pairs.withColumn("_salt", F.pmod(F.col("_qb"), F.lit(salts)))
        pairs = salted.repartition(shuffle_partitions, "_ib", "_salt").join(copied, ["_ib", "_salt"])
    # With a broadcast catalogue every item block of a query block is joined
    # in the same task, one after the other, so the kernel merges them and
    # emits final ranks; otherwise a per-query window finishes the ranking.
    merge = broadcast and n_item_blocks > 1 and ranked

    # The kernel's ranks are final with one item block or when it merges.
    final_in_task = n_item_blocks == 1 or merge
    emit_lists = lists and final_in_task and ranked
    key_fields = [pa.field(query_id, _arrow_type(qfields[0].dataType))] + [
        pa.field(c, _arrow_type(queries.schema[c].dataType)) for c in carry
    ]
    if emit_lists:
        arrow_schema = pa.schema(
            key_fields + [pa.field("book_ids", pa.list_(pa.int64())), pa.field("scores", pa.list_(pa.float64()))]
        )
    else:
        arrow_schema = pa.schema(
            key_fields + [pa.field(item_id, pa.int64()), pa.field("score", pa.float64()), pa.field("rank", pa.int32())]
        )
    scored = pairs.select("_qb", "queries", "items").mapInArrow(
        _score_pairs(n, rank, carry, arrow_schema, single=(precision == "single"), merge=merge, lists=emit_lists, ordered=ranked),
        list_struct if emit_lists else out_struct,
    )
    if emit_lists:
        return scored
    if not ranked:
        if n < n_items:
            raise ValueError("unranked output needs n >= the number of books")
        return scored.select(query_id, *carry, item_id, "score")
    if final_in_task:
        ranked_rows = scored.select(*final_cols)
    else:
        w = Window.partitionBy(query_id).orderBy(F.col("score").desc(), F.col(item_id).asc())
        ranked_rows = (
            scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(*final_cols)
        )
    if not lists:
        return ranked_rows
    # Window path: the rows are already partitioned by query, so grouping
    # them back into lists needs no further shuffle.
    ordered = F.array_sort(F.collect_list(F.struct("rank", item_id, "score")))
    return ranked_rows.groupBy(query_id, *carry).agg(ordered.alias("_c")).select(
        query_id, *carry,
        F.transform("_c", lambda c: c[item_id]).alias("book_ids"),
        F.transform("_c", lambda c: c["score"]).alias("scores"),
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }
    for cls, arrow in mapping.items():
        if isinstance(dt, cls):
            return arrow
    raise TypeError(f"unsupported carried column type {dt}")
