"""Candidate-selection jobs: fold-in, top-n per request, per-user precomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_N_CANDIDATES, DEFAULT_RANK, PROBE_MODULUS, PROBE_RATING, SAMPLE_USER_IDX
from shelfrank.operators import candidates as C
from shelfrank.operators import interactions as I
from shelfrank.operators import requests as R
from shelfrank.operators import similar_readers as S
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.topn import top_n_scores
from shelfrank.plans.ratings import VALID_READ_ROWS_CTE
from shelfrank.plans.requests import DECODED_RECORDS_CTE, cold_history, decoded_once
from shelfrank.session import ensure_checkpoint_dir, fresh_work_dir
from shelfrank.sources import tables

N = DEFAULT_N_CANDIDATES
K = DEFAULT_RANK


def _request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    items = tables.item_vectors(spark, data_dir)
    return C.request_vectors(
        R.decode_requests(tables.request_records(spark, data_dir)),
        tables.user_vectors(spark, data_dir),
        items,
        K,
        C.catalogue_fits(items.count(), K),
    )


def fold_in_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-in vector of every cold request (ten zeros when nothing matches)."""
    return _request_vectors(spark, data_dir).where(F.col("route") == R.ROUTE_COLD).select("request_id", "features")


def fold_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every catalogue book for every cold request."""
    ensure_checkpoint_dir(spark)
    return C.fold_in_scores(fold_in_vectors(spark, data_dir).checkpoint(), tables.item_vectors(spark, data_dir), K)


def _candidates_for(spark: SparkSession, data_dir: str, route: str | None, n: int = N) -> DataFrame:
    ensure_checkpoint_dir(spark)
    vectors = _request_vectors(spark, data_dir)
    if route is not None:
        vectors = vectors.where(F.col("route") == route)
    vectors = vectors.checkpoint(eager=True)
    return top_n_scores(
        vectors, tables.item_vectors(spark, data_dir), n, query_id="request_id", rank=K,
        carry=["key", "user_idx", "route"],
    )


def similar_reader_candidates(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    """The 1,000 best books per cold request by readers with similar ratings, an alternative to fold-in."""
    return S.similar_reader_candidates(cold_history(spark, data_dir), tables.shelf_events(spark, data_dir), n)


def cold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 best books per cold request from its fold-in vector."""
    return _candidates_for(spark, data_dir, R.ROUTE_COLD).select("request_id", "rank", "book_id", "score")


def warm_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 best books per warm request from its reader's stored vector."""
    return _candidates_for(spark, data_dir, R.ROUTE_WARM).select("request_id", "rank", "book_id", "score")


def select_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch candidate selection: 1,000 books per valid request by its route."""
    return C.select_candidates(
        R.decode_requests(tables.request_records(spark, data_dir)),
        tables.user_vectors(spark, data_dir),
        tables.item_vectors(spark, data_dir),
        N,
        K,
    ).select("request_id", "key", "user_idx", "route", "rank", "book_id", "score")


def _candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request with its ranked book ids, straight from the scoring tasks."""
    return C.select_candidates(
        R.decode_requests(tables.request_records(spark, data_dir)),
        tables.user_vectors(spark, data_dir),
        tables.item_vectors(spark, data_dir),
        N,
        K,
        lists=True,
    )


def candidate_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the candidate book ids in rank order."""
    return _candidate_lists(spark, data_dir).select("request_id", "key", "route", "book_ids")


def candidate_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one output record per request (key, JSON value) and return what was written."""
    out = out_dir or fresh_work_dir(spark, "candidate-messages")
    C.candidate_messages(_candidate_lists(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def candidate_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue book and route: requests whose list holds it and the best rank reached."""
    listed = _candidate_lists(spark, data_dir).select("route", F.posexplode("book_ids").alias("place", "book_id"))
    reach = listed.groupBy("book_id", "route").agg(
        F.count(F.lit(1)).alias("requests"), (F.min("place") + 1).alias("best_rank")
    )
    routes = F.array(F.lit(R.ROUTE_WARM), F.lit(R.ROUTE_COLD))
    grid = tables.item_vectors(spark, data_dir).select("book_id", F.explode(routes).alias("route"))
    return grid.join(reach, ["book_id", "route"], "left").select(
        "book_id", "route", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "best_rank"
    )


def candidate_spread_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the lists of readers with several requests differ, to watch fold-in drift of repeat cold readers.

    Equal vectors have equal lists, so each reader's distinct vectors are scored once.
    """
    ensure_checkpoint_dir(spark)
    items = tables.item_vectors(spark, data_dir)
    n_items = items.count()
    vectors = _request_vectors(spark, data_dir).checkpoint()
    repeated = vectors.groupBy("user_idx", "route").agg(F.count(F.lit(1)).alias("requests")).where("requests > 1")
    queries = (
        vectors.groupBy("user_idx", "route", "features").agg(F.min("request_id").alias("request_id"))
        .join(repeated, ["user_idx", "route"], "left_semi").checkpoint()
    )
    lists = top_n_scores(queries, items, N, query_id="request_id", rank=K, carry=["user_idx", "route"], n_items=n_items)
    books = lists.select("user_idx", "route", "book_id").distinct().groupBy("user_idx", "route").agg(F.count(F.lit(1)).alias("books"))
    length = F.lit(min(N, n_items)).cast("bigint")
    return repeated.join(books, ["user_idx", "route"], "left").select(
        "user_idx", "route", "requests", length.alias("list_length"), F.coalesce("books", F.lit(0)).alias("books"),
        F.when(length > 0, F.col("books") / length).alias("spread"),
    )


def _user_queries(user_vectors: DataFrame) -> DataFrame:
    return user_vectors.select("user_idx", "features")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 best books for every user the stored model knows."""
    return top_n_scores(
        _user_queries(tables.user_vectors(spark, data_dir)), tables.item_vectors(spark, data_dir), N,
        query_id="user_idx", rank=K,
    ).select("user_idx", "rank", "book_id", "score")


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``recommend_all_users`` but ranking in single precision first.

    Candidates are chosen with float32 products, which halve the bytes of the
    score matrix; a margin of extra candidates is rescored exactly in double
    precision, so returned scores are exact and only near-ties at the cut-off
    can differ.  The saving grows with the factor rank; at rank 10 the per-row
    selection dominates and both paths take about the same time.
    """
    return top_n_scores(
        _user_queries(tables.user_vectors(spark, data_dir)), tables.item_vectors(spark, data_dir), N,
        query_id="user_idx", rank=K, precision="single",
    ).select("user_idx", "rank", "book_id", "score")


def recommend_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top books for the distinct users named in valid requests, stored vectors only."""
    users = decoded_once(spark, data_dir).select("user_idx").distinct()
    queries = tables.user_vectors(spark, data_dir).join(users, "user_idx", "left_semi").checkpoint()
    return top_n_scores(
        _user_queries(queries), tables.item_vectors(spark, data_dir), N, query_id="user_idx", rank=K
    ).select("user_idx", "rank", "book_id", "score")


def recommend_sample_user(spark: SparkSession, data_dir: str, user_idx: int = SAMPLE_USER_IDX) -> DataFrame:
    """The 1,000 best books of the stored model for one reader (empty when unknown)."""
    queries = tables.user_vectors(spark, data_dir).where(F.col("user_idx") == user_idx)
    return top_n_scores(
        _user_queries(queries), tables.item_vectors(spark, data_dir), N, query_id="user_idx", rank=K
    ).select("user_idx", "rank", "book_id", "score")


def recommend_unfactored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-in candidates for mapped readers without stored vectors, from their own log.

    Per (reader, book) the rating of the latest update wins (ties: higher rating).
    """
    ensure_checkpoint_dir(spark)
    readers = tables.reader_ids(spark, data_dir).join(
        tables.user_vectors(spark, data_dir).select("user_idx"), "user_idx", "left_anti"
    )
    rows = I.valid_read_rows(tables.shelf_events(spark, data_dir)).join(
        readers.select("user_id", "user_idx"), "user_id", "inner"
    )
    history = rows.groupBy("user_idx", "item_id").agg(
        F.max_by("rating", F.struct("date_updated", "rating")).alias("rating")
    )
    items = tables.item_vectors(spark, data_dir)
    n_items = items.count()
    vectors = C.fold_in_vectors(
        readers.select("user_idx"), history, items, K, key="user_idx", broadcast=C.catalogue_fits(n_items, K)
    ).checkpoint()
    return top_n_scores(vectors, items, N, query_id="user_idx", rank=K, n_items=n_items).select(
        "user_idx", "rank", "book_id", "score"
    )


def index_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue book's 0-based row in the item matrix, by ascending book id."""
    items = tables.item_vectors(spark, data_dir).select("book_id")
    return number_rows(items, [F.col("book_id").asc()], "item_pos").select("book_id", "item_pos")


def resolve_item_ids(position_scores: DataFrame, item_index: DataFrame, n: int = N) -> DataFrame:
    """Scores indexed by matrix position back to book ids, best ``n`` ranked.

    Unmatched positions drop out.  The global top ``n`` is a bounded
    take-ordered, so no task holds more than ``n`` rows per input partition.
    """
    joined = position_scores.join(item_index, "item_pos", "inner")
    top = joined.orderBy(F.col("score").desc(), F.col("book_id").asc()).limit(n)
    return number_rows(top, [F.col("score").desc(), F.col("book_id").asc()], "rank", start=1, partitions=1).select(
        F.col("rank").cast("int").alias("rank"), "book_id", "score"
    )


def count_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of books in the stored model's catalogue."""
    return tables.item_vectors(spark, data_dir).agg(F.count(F.lit(1)).alias("n_items"))


def item_factor_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item matrix in long form: one row per book and 1-based dimension."""
    return tables.item_vectors(spark, data_dir).select("book_id", F.posexplode("features").alias("p", "v")).select(
        "book_id", (F.col("p") + 1).cast("int").alias("dim"), F.col("v").cast("double").alias("value")
    )


def probe_history_of(items: DataFrame, modulus: int = PROBE_MODULUS, rating: float = PROBE_RATING) -> DataFrame:
    return items.where(F.pmod(F.col("book_id"), F.lit(modulus)) == 0).select(
        "book_id", F.lit(float(rating)).alias("rating")
    )


def probe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial history: 5.0 for every catalogue book whose id is a multiple of 500."""
    return probe_history_of(tables.item_vectors(spark, data_dir))


def probe_fold_in_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue for the trial history's fold-in vector.

    The single fold-in vector is a scalar subquery, so scoring is a plain
    projection over the catalogue and the ranking is a distributed numbering.
    """
    items = tables.item_vectors(spark, data_dir)
    probe = probe_history_of(items).join(items, "book_id")
    sums = probe.agg(*[F.sum(F.col("rating") * F.col("features")[d].cast("double")).alias(f"p{d}") for d in range(K)])
    p = [F.coalesce(sums.select(f"p{d}").scalar(), F.lit(0.0)) for d in range(K)]
    score = p[0] * F.col("features")[0].cast("double")
    for d in range(1, K):
        score = score + p[d] * F.col("features")[d].cast("double")
    scored = items.select("book_id", score.alias("score"))
    ranked = number_rows(scored, [F.col("score").desc(), F.col("book_id").asc()], "rank", start=1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "book_id", "score")


# Equivalent SQL (DuckDB dialect) over the tables registered as views; each
# statement returns what the job of the same subject returns.

_DOT = "list_inner_product(u.features::DOUBLE[], i.features::DOUBLE[])"

STORED_USER_TOP_BOOKS_SQL = f"""SELECT user_idx, CAST(rank AS INTEGER) AS rank, book_id, score FROM (
  SELECT u.user_idx, i.book_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY u.user_idx ORDER BY {_DOT} DESC, i.book_id) AS rank
  FROM user_vectors u CROSS JOIN item_vectors i) WHERE rank <= 1000"""

SAMPLE_USER_TOP_BOOKS_SQL = f"""SELECT user_idx, CAST(rank AS INTEGER) AS rank, book_id, score FROM (
  SELECT u.user_idx, i.book_id, {_DOT} AS score,
         row_number() OVER (ORDER BY {_DOT} DESC, i.book_id) AS rank
  FROM user_vectors u CROSS JOIN item_vectors i WHERE u.user_idx = 2123) WHERE rank <= 1000"""

ITEM_POSITIONS_SQL = "SELECT book_id, row_number() OVER (ORDER BY book_id) - 1 AS item_pos FROM item_vectors"

CATALOGUE_SIZE_SQL = "SELECT count(*) AS n_items FROM item_vectors"

ITEM_MATRIX_LONG_SQL = """SELECT book_id, CAST(generate_subscripts(features, 1) AS INTEGER) AS dim,
       CAST(unnest(features) AS DOUBLE) AS value FROM item_vectors"""

PROBE_HISTORY_SQL = "SELECT book_id, 5.0::DOUBLE AS rating FROM item_vectors WHERE book_id % 500 = 0"

_PROBE_SUMS = ", ".join(
    f"coalesce(sum(5.0 * features[{d + 1}]::DOUBLE), 0) AS p{d}" for d in range(10)
)
_PROBE_SCORE = " + ".join(f"p.p{d} * i.features[{d + 1}]::DOUBLE" for d in range(10))

PROBE_RANKING_SQL = f"""WITH p AS (SELECT {_PROBE_SUMS} FROM item_vectors WHERE book_id % 500 = 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, book_id) AS INTEGER) AS rank, book_id, score
FROM (SELECT i.book_id, {_PROBE_SCORE} AS score FROM item_vectors i, p)"""

_FOLD_SUMS = ", ".join(f"sum(h.rating * i.features[{d + 1}]::DOUBLE) AS p{d}" for d in range(10))
_FOLD_SCORE = " + ".join(f"coalesce(v.p{d}, 0) * i.features[{d + 1}]::DOUBLE" for d in range(10))

UNFACTORED_READER_TOP_BOOKS_SQL = f"""WITH {VALID_READ_ROWS_CTE},
readers AS (SELECT user_id, user_idx FROM reader_ids r
            WHERE NOT EXISTS (SELECT 1 FROM user_vectors u WHERE u.user_idx = r.user_idx)),
rows AS (SELECT r.user_idx, v.item_id, v.rating, v.date_updated FROM valid v JOIN readers r USING (user_id)),
h AS (SELECT user_idx, item_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY user_idx, item_id ORDER BY date_updated DESC, rating DESC) AS k
        FROM rows) WHERE k = 1),
v AS (SELECT h.user_idx, {_FOLD_SUMS} FROM h JOIN item_vectors i ON i.book_id = h.item_id GROUP BY h.user_idx),
s AS (SELECT r.user_idx, i.book_id, {_FOLD_SCORE} AS score
      FROM readers r LEFT JOIN v ON v.user_idx = r.user_idx CROSS JOIN item_vectors i)
SELECT user_idx, CAST(rank AS INTEGER) AS rank, book_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, book_id) AS rank FROM s)
WHERE rank <= 1000"""

_FOLD_IN_SUMS = ", ".join(f"sum(h.rating * i.features[{d + 1}]::DOUBLE) AS p{d}" for d in range(10))
_FOLD_IN_ARRAY = "[" + ", ".join(f"coalesce(f.p{d}, 0.0)" for d in range(10)) + "]"

# Query vector of every decoded request: the stored vector (warm) or the fold-in sum (cold).
REQUEST_VECTORS_CTE = DECODED_RECORDS_CTE + f""",
fold AS (SELECT h.request_id, {_FOLD_IN_SUMS}
         FROM history_vec h JOIN item_vectors i ON i.book_id = h.item_id GROUP BY h.request_id),
qvec AS (SELECT r.request_id, r.key, r.user_idx, r.route,
                CASE WHEN r.route = 'warm'
                     THEN (SELECT u.features::DOUBLE[] FROM user_vectors u WHERE u.user_idx = r.user_idx)
                     ELSE {_FOLD_IN_ARRAY} END AS features
         FROM routed r LEFT JOIN fold f ON f.request_id = r.request_id),
ranked AS (SELECT q.request_id, q.key, q.user_idx, q.route, i.book_id,
                  list_inner_product(q.features, i.features::DOUBLE[]) AS score,
                  row_number() OVER (PARTITION BY q.request_id
                                     ORDER BY list_inner_product(q.features, i.features::DOUBLE[]) DESC, i.book_id) AS rank
           FROM qvec q CROSS JOIN item_vectors i),
top AS (SELECT request_id, key, user_idx, route, CAST(rank AS INTEGER) AS rank, book_id, score FROM ranked WHERE rank <= 1000)"""

COLD_VECTORS_SQL = f"WITH {REQUEST_VECTORS_CTE} SELECT request_id, features FROM qvec WHERE route = 'cold'"

COLD_SCORES_SQL = f"""WITH {REQUEST_VECTORS_CTE}
SELECT q.request_id, i.book_id, list_inner_product(q.features, i.features::DOUBLE[]) AS score
FROM qvec q CROSS JOIN item_vectors i WHERE q.route = 'cold'"""

# Cosine of every cold request with every reader who shares a book, then the readers' ratings weighted by it.
SIMILAR_READER_BOOKS_SQL = f"""WITH {DECODED_RECORDS_CTE}, {VALID_READ_ROWS_CTE.strip().replace("valid AS", "read_rows AS", 1)},
latest AS (SELECT user_id, item_id, arg_max(rating, struct_pack(d := date_updated, r := rating)) AS rating
           FROM read_rows GROUP BY user_id, item_id),
ratings AS (SELECT * FROM latest WHERE rating > 0 AND isfinite(rating)),
asked AS (SELECT h.* FROM history_vec h JOIN routed USING (request_id) WHERE route = 'cold' AND rating > 0 AND isfinite(rating)),
reader_lengths AS (SELECT user_id, sqrt(sum(rating * rating)) AS length FROM ratings GROUP BY user_id),
request_lengths AS (SELECT request_id, sqrt(sum(rating * rating)) AS length FROM asked GROUP BY request_id),
alike AS (SELECT request_id, user_id, sum(a.rating * r.rating) / any_value(q.length) / any_value(u.length) AS similarity
            FROM asked a JOIN ratings r USING (item_id) JOIN request_lengths q USING (request_id) JOIN reader_lengths u USING (user_id)
            GROUP BY request_id, user_id),
scored AS (SELECT request_id, CAST(item_id AS BIGINT) AS book_id, round(sum(similarity * rating), 4) AS score
           FROM alike JOIN ratings USING (user_id) GROUP BY request_id, item_id)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, book_id) AS INTEGER) AS rank, book_id, score
FROM scored QUALIFY rank <= 1000"""

COLD_TOP_BOOKS_SQL = f"WITH {REQUEST_VECTORS_CTE} SELECT request_id, rank, book_id, score FROM top WHERE route = 'cold'"

WARM_TOP_BOOKS_SQL = f"WITH {REQUEST_VECTORS_CTE} SELECT request_id, rank, book_id, score FROM top WHERE route = 'warm'"

REQUEST_TOP_BOOKS_SQL = f"WITH {REQUEST_VECTORS_CTE} SELECT * FROM top"

REQUEST_BOOK_LISTS_SQL = f"""WITH {REQUEST_VECTORS_CTE}
SELECT request_id, key, route, list(book_id ORDER BY rank) AS book_ids FROM top GROUP BY request_id, key, route"""

BOOK_REACH_SQL = f"""WITH {REQUEST_VECTORS_CTE},
reach AS (SELECT book_id, route, count(*) AS requests, min(rank) AS best_rank FROM top GROUP BY book_id, route)
SELECT i.book_id, g.route, coalesce(r.requests, 0) AS requests, r.best_rank
FROM item_vectors i CROSS JOIN (VALUES ('warm'), ('cold')) g(route)
LEFT JOIN reach r ON r.book_id = i.book_id AND r.route = g.route"""

LIST_SPREAD_SQL = f"""WITH {REQUEST_VECTORS_CTE}
SELECT user_idx, route, count(DISTINCT request_id) AS requests, n AS list_length, count(DISTINCT book_id) AS books,
       count(DISTINCT book_id) / n AS spread
FROM top, (SELECT least(1000, count(*)) AS n FROM item_vectors)
GROUP BY user_idx, route, n HAVING count(DISTINCT request_id) > 1"""

REQUESTED_USER_TOP_BOOKS_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT user_idx, CAST(rank AS INTEGER) AS rank, book_id, score FROM (
  SELECT u.user_idx, i.book_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY u.user_idx ORDER BY {_DOT} DESC, i.book_id) AS rank
  FROM user_vectors u CROSS JOIN item_vectors i
  WHERE u.user_idx IN (SELECT user_idx FROM valid)) WHERE rank <= 1000"""
