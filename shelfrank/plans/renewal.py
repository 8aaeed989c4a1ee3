"""Jobs around a model's renewal: extend it between trainings, and judge a new one before it serves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_N_CANDIDATES, DEFAULT_RANK, AlsParams
from shelfrank.operators import candidates as C
from shelfrank.operators import interactions as I
from shelfrank.operators import requests as R
from shelfrank.operators import user_map as U
from shelfrank.operators.bootstrap import rmse_error_bars
from shelfrank.operators.evaluation import predict_from_vectors, scored_rows, with_split
from shelfrank.operators.skew import join_catalogue
from shelfrank.operators.topn import top_n_scores
from shelfrank.operators.training import train_als
from shelfrank.plans.ratings import encode_ratings, encoded_rows
from shelfrank.session import ensure_checkpoint_dir, fresh_work_dir
from shelfrank.sources import tables
from shelfrank.sources.models import save_model, write_factor_model
from shelfrank.sources.user_map import write_user_map

K = DEFAULT_RANK


def fit_readers(ratings: DataFrame, items: DataFrame, rank: int = K, reg_param: float = 1.0) -> DataFrame:
    """Vectors of readers for fixed book vectors, as one half-step of ALS would fit them.

    ``ratings`` has (user_idx, item_id, rating); books without a vector are
    ignored.  Each reader's normal equations are plain sums, combined before
    the shuffle, so a very busy reader costs no more than others.
    Output: user_idx, ratings, features.
    """
    vectors = items.select(F.col("book_id").alias("item_id"), F.col("features").cast("array<double>").alias("v"))
    known = join_catalogue(ratings, vectors, "user_idx", C.catalogue_fits(items.count(), 2 * rank))
    v, upper = F.col("v"), list(zip(*np.triu_indices(rank)))
    squares = [F.sum(v[int(i)] * v[int(j)]) for i, j in upper]
    targets = [F.sum(F.col("rating").cast("double") * v[i]) for i in range(rank)]
    sums = known.groupBy("user_idx").agg(F.count(F.lit(1)).alias("ratings"), F.array(*squares, *targets).alias("sums"))

    @F.pandas_udf("array<double>")
    def solve(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rows, columns = np.triu_indices(rank)
        for n, packed in batches:
            if not len(n):
                yield pd.Series([], dtype=object)
                continue
            flat = np.stack(packed.to_list())
            left = np.zeros((len(flat), rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = flat[:, : len(rows)]
            left += reg_param * n.to_numpy(dtype=float)[:, None, None] * np.eye(rank)
            yield pd.Series(list(np.linalg.solve(left, flat[:, len(rows) :, None])[:, :, 0]))

    return sums.select("user_idx", "ratings", solve("ratings", "sums").alias("features"))


def extend_stored_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Give readers without a stored vector one from their own ratings, so that their requests become warm.

    Saves the stored model with the new vectors, and the extended reader map
    beside it.  Readers who rated no book of the catalogue get no vector.
    """
    ensure_checkpoint_dir(spark)
    path = model_dir or fresh_work_dir(spark, "extended-model")
    events, items = tables.shelf_events(spark, data_dir), tables.item_vectors(spark, data_dir)
    stored = tables.user_vectors(spark, data_dir)
    readers = U.extend_user_map(tables.reader_ids(spark, data_dir), events).select("user_id", "user_idx")
    new = readers.join(stored.select("user_idx"), "user_idx", "left_anti")
    ratings = I.project_ratings(events).join(new, "user_id").select("user_idx", "item_id", "rating")
    fitted = fit_readers(ratings, items).join(new, "user_idx").select("user_id", "user_idx", "ratings", "features").checkpoint()
    users = stored.select(F.col("user_idx").alias("id"), F.col("features").cast("array<float>").alias("features"))
    added = fitted.select(F.col("user_idx").alias("id"), F.col("features").cast("array<float>").alias("features"))
    write_factor_model(spark, users.unionByName(added), items.select(F.col("book_id").alias("id"), "features"), path, rank=K)
    write_user_map(readers, f"{path}/user_map")
    return fitted


def _vectors(factors: DataFrame, name: str) -> DataFrame:
    return factors.select(F.col("id").cast("bigint").alias(name), "features")


def judged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings with the predictions of a newly trained and of the stored model, where both can score."""
    ensure_checkpoint_dir(spark)
    split = with_split(encoded_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    model = train_als(split.where("split = 'train'"), AlsParams())
    judged = split.where("split = 'test'").select("user_idx", "item_id", "rating")
    for name, users, items in (
        ("new", _vectors(model.userFactors, "user_idx"), _vectors(model.itemFactors, "book_id")),
        ("stored", tables.user_vectors(spark, data_dir), tables.item_vectors(spark, data_dir)),
    ):
        fits = C.catalogue_fits(items.count(), K)
        judged = predict_from_vectors(judged, users, items, "drop", K, fits).withColumnRenamed("prediction", name)
    judged = judged.checkpoint()
    split.unpersist()
    return judged


def promote_retrained_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, clear_win: bool = False
) -> DataFrame:
    """Compare a newly trained model with the stored one and put it into service only if it is better.

    Both are judged on the held-out ratings that both can score.  If the new
    model has the lower error, it is refitted on all ratings and replaces the
    model in ``model_dir``; otherwise nothing there changes.  With ``clear_win``,
    its error must also be lower in 97.5 % of the draws of ``model_error_bars``.
    """
    judged = judged_ratings(spark, data_dir)
    errors = [F.sqrt(F.avg(F.pow(F.col("rating") - F.col(name), 2))).alias(name) for name in ("new", "stored")]
    result = judged.agg(F.count(F.lit(1)).alias("n"), *errors).first()
    better = result["n"] > 0 and result["new"] < result["stored"]
    if better and clear_win:
        better = rmse_error_bars(judged).where("measure = 'difference'").first()["high"] < 0
    if better:
        path = model_dir or fresh_work_dir(spark, "model")
        save_model(train_als(encode_ratings(spark, data_dir), AlsParams()), path, overwrite=True)
        write_user_map(tables.reader_ids(spark, data_dir), f"{path}/user_map")
    rows = [("new", result["n"], result["new"], better), ("stored", result["n"], result["stored"], not better)]
    return spark.createDataFrame(rows, "model string, n_scored bigint, rmse double, serving boolean")


def model_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a new and of the stored model and their difference, with the range that chance allows."""
    return rmse_error_bars(judged_ratings(spark, data_dir))


def holdout_recall_by_route(spark: SparkSession, data_dir: str, n: int = DEFAULT_N_CANDIDATES) -> DataFrame:
    """How many held-out books the ``n`` candidates recover, by trained vector and by fold-in, next to chance.

    Both routes serve the same readers: those with a held-out book that the
    model knows and that they have not rated in the training part.
    """
    ensure_checkpoint_dir(spark)
    valid = I.valid_read_rows(tables.shelf_events(spark, data_dir)).select("user_id", "book_id", "item_id", "rating", "date_updated")
    split = with_split(U.encode_ratings(valid, tables.reader_ids(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = train_als(train, AlsParams())
    hidden = (
        scored_rows(train, test).select("user_idx", "item_id").distinct()
        .join(train.select("user_idx", "item_id"), ["user_idx", "item_id"], "left_anti").checkpoint()
    )
    readers, items = hidden.select("user_idx").distinct(), _vectors(model.itemFactors, "book_id")
    n_items = items.count()
    history = train.join(readers, "user_idx", "left_semi").groupBy("user_idx", "item_id").agg(
        F.max_by("rating", F.struct("date_updated", "rating")).alias("rating")
    )
    queries = {
        R.ROUTE_WARM: _vectors(model.userFactors, "user_idx").join(readers, "user_idx", "left_semi"),
        R.ROUTE_COLD: C.fold_in_vectors(readers, history, items, K, key="user_idx", broadcast=C.catalogue_fits(n_items, K)),
    }
    hits = {}
    for route, vectors in queries.items():
        best = top_n_scores(vectors.checkpoint(), items, n, query_id="user_idx", rank=K, n_items=n_items)
        hits[route] = hidden.join(best.select("user_idx", F.col("book_id").alias("item_id")), ["user_idx", "item_id"]).count()
    split.unpersist()
    found = F.explode(F.create_map(*[F.lit(x) for pair in hits.items() for x in pair])).alias("route", "hits")
    totals = hidden.agg(F.countDistinct("user_idx").alias("readers"), F.count(F.lit(1)).alias("hidden"))
    return totals.select("readers", "hidden", found).select(
        "route", "readers", "hidden", F.col("hits").cast("bigint").alias("hits"),
        F.when(F.col("hidden") > 0, F.col("hits") / F.col("hidden")).alias("recall"),
        F.lit(min(n, n_items) / n_items).alias("chance"),
    )
