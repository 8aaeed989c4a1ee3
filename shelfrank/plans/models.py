"""Jobs that evaluate the stored model, manage the user map, and train, tune and
retrain ALS candidate models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_RANK, AlsParams
from shelfrank.operators import candidates as C
from shelfrank.operators import interactions as I
from shelfrank.operators import user_map as U
from shelfrank.operators.evaluation import predict_from_vectors, rmse, with_fold, with_split
from shelfrank.operators.topn import top_n_scores
from shelfrank.operators.training import (
    cross_validate,
    best_params,
    factor_rows,
    holdout_metrics,
    summarise_grid,
    train_als,
)
from shelfrank.plans.ratings import ENCODED_ROWS_CTE as _ENC
from shelfrank.plans.ratings import encode_ratings, encoded_rows
from shelfrank.session import fresh_work_dir
from shelfrank.sources import tables
from shelfrank.sources.models import ModelExistsError, load_model, path_exists, save_model, write_factor_model
from shelfrank.sources.user_map import read_user_map, write_user_map

K = DEFAULT_RANK


def _stored_predictions(spark: SparkSession, data_dir: str, cold_start: str, ratings: DataFrame | None = None) -> DataFrame:
    items = tables.item_vectors(spark, data_dir)
    return predict_from_vectors(
        ratings if ratings is not None else encode_ratings(spark, data_dir),
        tables.user_vectors(spark, data_dir),
        items,
        cold_start=cold_start,
        rank=K,
        broadcast_items=C.catalogue_fits(items.count(), K),
    )


def predict_ratings_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model prediction for every encoded triple; unscorable pairs dropped."""
    return _stored_predictions(spark, data_dir, "drop").select("user_idx", "item_id", "rating", "prediction")


def predict_ratings_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model prediction for every encoded triple; unscorable pairs get NaN."""
    return _stored_predictions(spark, data_dir, "nan").select("user_idx", "item_id", "rating", "prediction")


def rmse_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stored model under both cold-start strategies."""
    drop = rmse(predict_ratings_drop(spark, data_dir)).select(F.lit("drop").alias("strategy"), "n", "rmse")
    nan = rmse(predict_ratings_nan(spark, data_dir)).select(F.lit("nan").alias("strategy"), "n", "rmse")
    return drop.unionByName(nan)


def stored_model_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model RMSE on the train and test sides of the seeded 80/20 split."""
    split = with_split(encoded_rows(spark, data_dir)).select("user_idx", "item_id", "rating", "split")
    predicted = _stored_predictions(spark, data_dir, "nan", ratings=split)
    ok = ~F.isnan("prediction")
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.sqrt(F.avg(F.when(ok, F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Publish the stored vectors as a loadable ALS model, load it, read the factors back."""
    path = model_dir or fresh_work_dir(spark, "model")
    users = tables.user_vectors(spark, data_dir).select(F.col("user_idx").alias("id"), "features")
    items = tables.item_vectors(spark, data_dir).select(F.col("book_id").alias("id"), "features")
    write_factor_model(spark, users, items, path, rank=K, overwrite=True)
    model = load_model(path)
    return factor_rows(model).select("kind", F.col("id").cast("bigint").alias("id"), "features")


def read_user_map_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the stored map as header CSV and read it back with the declared schema."""
    target = path or fresh_work_dir(spark, "user-map")
    write_user_map(tables.reader_ids(spark, data_dir), target)
    return read_user_map(spark, target)


def build_user_map(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number every reader of the log 0..n-1 by byte order, store it as CSV, return it."""
    target = path or fresh_work_dir(spark, "user-map")
    write_user_map(U.build_user_map(tables.shelf_events(spark, data_dir)), target)
    stored = read_user_map(spark, target)
    return stored.select("user_id", F.col("user_idx").cast("int").alias("user_idx"))


def extend_user_map(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Add readers first seen in the log after the largest stored id; store the merged map."""
    target = path or fresh_work_dir(spark, "user-map")
    merged = U.extend_user_map(tables.reader_ids(spark, data_dir), tables.shelf_events(spark, data_dir))
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    write_user_map(merged.select("user_id", "user_idx"), target)
    return merged


def train_candidate_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Fit the default rank-10 model on encoded valid read rows and save it with its map.

    Returns the saved factor tables as (kind, id, features) rows.
    """
    path = model_dir or fresh_work_dir(spark, "model")
    if not overwrite and path_exists(spark, path):
        raise ModelExistsError(path)
    ratings = encode_ratings(spark, data_dir)
    model = train_als(ratings, AlsParams())
    save_model(model, path, overwrite=overwrite)
    write_user_map(tables.reader_ids(spark, data_dir), f"{path}/user_map")
    saved = load_model(path)
    return factor_rows(saved)


def holdout_rmse_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on the 80 % hash split and report RMSE on the other 20 %."""
    split = with_split(encoded_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train").select("user_idx", "item_id", "rating")
    test = split.where(F.col("split") == "test").select("user_idx", "item_id", "rating")
    model = train_als(train, AlsParams())
    return holdout_metrics(model, train, test)


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation results of the 8-configuration grid per hashed fold."""
    return cross_validate(with_fold(encoded_rows(spark, data_dir)))


def _tune_and_refit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Cross-validate, refit the winner on all ratings and replace the stored model.

    The results of all configurations are kept as a table beside the model.
    Returns (per-configuration summary, report of the saved model).
    """
    path = model_dir or fresh_work_dir(spark, "model")
    ratings = encode_ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    per_fold = cross_validate(with_fold(encoded_rows(spark, data_dir)))
    summary = summarise_grid(per_fold).checkpoint()
    params = best_params(summary)
    model = train_als(ratings, params)
    save_model(model, path, overwrite=True)
    summary.write.parquet(f"{path}/tuning")
    write_user_map(tables.reader_ids(spark, data_dir), f"{path}/user_map")
    saved = load_model(path)
    fit = rmse(saved.transform(ratings.select("user_idx", "item_id", "rating")).where(~F.isnan("prediction")))
    report = fit.select(
        F.lit(float(params.reg_param)).alias("reg_param"),
        F.lit(int(params.rank)).alias("rank"),
        F.lit(int(params.max_iter)).alias("max_iter"),
        saved.userFactors.select(F.count(F.lit(1))).scalar().alias("n_users"),
        saved.itemFactors.select(F.count(F.lit(1))).scalar().alias("n_items"),
        F.col("rmse").alias("train_rmse"),
    )
    return summary, report


def tune_candidate_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per-configuration mean validation RMSE with the winner flagged; the winner is refit and saved."""
    summary, _ = _tune_and_refit(spark, data_dir, model_dir)
    return summary


def refit_best_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Report of the model refit with the best configuration and saved over the stored one."""
    _, report = _tune_and_refit(spark, data_dir, model_dir)
    return report


def nightly_retrain(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest landed lines, extend the user map, retrain the default model, save both.

    The model directory is replaced only after the fit succeeds; the extended
    map is written beside it.  Returns the saved factor ids.
    """
    from shelfrank.plans.ingest import read_accepted, write_ingest

    work = work_dir or fresh_work_dir(spark, "nightly")
    write_ingest(tables.shelf_lines(spark, data_dir), f"{work}/landed")
    landed = read_accepted(spark, f"{work}/landed")
    events = tables.shelf_events(spark, data_dir)
    new_readers = events.select("user_id").unionByName(landed.select("user_id"))
    user_map = U.extend_user_map(tables.reader_ids(spark, data_dir), new_readers)
    write_user_map(user_map.select("user_id", "user_idx"), f"{work}/staged_user_map")
    stored_map = read_user_map(spark, f"{work}/staged_user_map")
    ratings = I.project_ratings(events).unionByName(
        landed.where(F.col("is_read")).select("user_id", "item_id", "rating")
    )
    encoded = U.encode_ratings(ratings, stored_map)
    model = train_als(encoded, AlsParams())
    save_model(model, f"{work}/model", overwrite=True)
    write_user_map(stored_map, f"{work}/model/user_map")
    saved = load_model(f"{work}/model")
    return factor_rows(saved).select("kind", F.col("id").cast("bigint").alias("id"))


def fold_in_quality_on_planted(spark: SparkSession, data_dir: str, n: int = 100, liked: int = 40) -> DataFrame:
    """How well fold-in finds what unseen readers with a known taste would like.

    Each stored user vector serves as the taste of a made-up reader, whose
    ``liked`` best books are known.  Half of them, drawn by hash, become the
    reader's history with five stars each; the others are hidden.  Fold-in sees
    only the history.  One row per reader: history and hidden books, hidden
    books among the top ``n`` besides the history, their share, and the share
    that ``n`` books picked at random would hold.
    """
    tastes, items = tables.user_vectors(spark, data_dir), tables.item_vectors(spark, data_dir)
    return planted_recall(tastes, items, n, liked)


def planted_recall(tastes: DataFrame, items: DataFrame, n: int, liked: int, random_history: bool = False) -> DataFrame:
    """Recall of hidden liked books; with ``random_history`` the history says nothing about the taste."""
    n_items = items.count()
    best = top_n_scores(tastes.select("user_idx", "features"), items, liked, query_id="user_idx", rank=K, n_items=n_items)
    shown = F.pmod(F.xxhash64("user_idx", "book_id"), F.lit(2)) == 0
    known = best.select("user_idx", "book_id", shown.alias("shown")).checkpoint()
    history = known.where("shown").select("user_idx", F.col("book_id").alias("item_id"), F.lit(5.0).alias("rating"))
    if random_history:
        numbered = items.select(F.col("book_id").alias("item_id"), F.pmod(F.xxhash64("book_id"), F.lit(50)).alias("shelf"))
        history = (
            tastes.select("user_idx", F.pmod(F.xxhash64("user_idx"), F.lit(50)).alias("shelf")).join(numbered, "shelf")
            .select("user_idx", "item_id", F.lit(5.0).alias("rating"))
        )
    folded = C.fold_in_vectors(tastes.select("user_idx"), history, items, K, key="user_idx", broadcast=C.catalogue_fits(n_items, K))
    found = top_n_scores(folded, items, n + liked, query_id="user_idx", rank=K, n_items=n_items)
    own = history.select("user_idx", F.col("item_id").alias("book_id"), F.lit(1).alias("own"))
    fresh = (
        found.join(own, ["user_idx", "book_id"], "left").where("own IS NULL")
        .withColumn("place", F.row_number().over(Window.partitionBy("user_idx").orderBy("rank"))).where(F.col("place") <= n)
        .select("user_idx", "book_id", F.lit(1).alias("hit"))
    )
    hidden = known.where("NOT shown").join(fresh, ["user_idx", "book_id"], "left")
    sizes = known.groupBy("user_idx").agg(F.count_if("shown").alias("history_books"))
    return (
        hidden.groupBy("user_idx").agg(F.count(F.lit(1)).alias("hidden_books"), F.count("hit").alias("hits"))
        .join(sizes, "user_idx")
        .select(
            "user_idx", "history_books", "hidden_books", "hits", (F.col("hits") / F.col("hidden_books")).alias("recall_at_n"),
            (F.least(F.lit(1.0), F.lit(float(n)) / (F.lit(float(max(n_items, 1))) - F.col("history_books")))).alias("chance_level"),
        )
    )


# Equivalent SQL (DuckDB dialect) over the tables registered as views; each
# statement returns what the job of the same subject returns.

_DOT = "list_inner_product(u.features::DOUBLE[], i.features::DOUBLE[])"

STORED_PREDICTIONS_DROP_SQL = f"""WITH {_ENC}
SELECT e.user_idx, e.item_id, e.rating, {_DOT} AS prediction
FROM encoded e JOIN user_vectors u ON u.user_idx = e.user_idx JOIN item_vectors i ON i.book_id = e.item_id"""

STORED_PREDICTIONS_NAN_SQL = f"""WITH {_ENC}
SELECT e.user_idx, e.item_id, e.rating, coalesce({_DOT}, 'NaN'::DOUBLE) AS prediction
FROM encoded e LEFT JOIN user_vectors u ON u.user_idx = e.user_idx LEFT JOIN item_vectors i ON i.book_id = e.item_id"""

STORED_MODEL_RMSE_SQL = f"""SELECT 'drop' AS strategy, count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM ({STORED_PREDICTIONS_DROP_SQL})
UNION ALL
SELECT 'nan', count(*), sqrt(avg((rating - prediction) ^ 2)) FROM ({STORED_PREDICTIONS_NAN_SQL})"""

_BUCKET = "CAST('0x' || substr(md5('42:' || e.user_id || ':' || e.book_id), 1, 8) AS BIGINT)"

STORED_MODEL_SPLIT_RMSE_SQL = f"""WITH {_ENC},
p AS (SELECT CASE WHEN {_BUCKET} % 100 < 80 THEN 'train' ELSE 'test' END AS split, e.rating,
             {_DOT} AS prediction
      FROM encoded e LEFT JOIN user_vectors u ON u.user_idx = e.user_idx LEFT JOIN item_vectors i ON i.book_id = e.item_id)
SELECT split, count(*) AS n, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM p GROUP BY split"""

STORED_FACTORS_SQL = """SELECT 'user' AS kind, user_idx AS id, features FROM user_vectors
UNION ALL SELECT 'item', book_id, features FROM item_vectors"""

STORED_USER_MAP_SQL = "SELECT user_id, user_idx FROM reader_ids"

DENSE_USER_MAP_SQL = """SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
FROM (SELECT DISTINCT user_id FROM shelf_events WHERE user_id IS NOT NULL)"""

EXTENDED_USER_MAP_SQL = """WITH new AS (
  SELECT DISTINCT user_id FROM shelf_events s
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reader_ids r WHERE r.user_id = s.user_id))
SELECT user_id, user_idx, false AS is_new FROM reader_ids
UNION ALL
SELECT user_id, (SELECT max(user_idx) + 1 FROM reader_ids) + row_number() OVER (ORDER BY user_id) - 1, true FROM new"""
