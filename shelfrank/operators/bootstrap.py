"""Error bars for a comparison of two models, by drawing readers anew.

A reader's ratings are judged together or not at all, so readers are drawn, not
rows.  Each reader counts in each draw as often as a Poisson variable of mean 1
says, which is what drawing with replacement comes to among many readers, but
needs no knowledge of the others.  The variable follows from a hash of reader
and draw: one pass over the readers serves all draws, every task works on its
own readers, and a repeated task draws the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
LOW, HIGH = 0.025, 0.975
# Readers whose counts for all draws are held at a time.
_READERS = 512
# Chance that a Poisson variable of mean 1 is at most 0, 1, 2, ...
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def times_drawn(readers: np.ndarray, draws: int) -> np.ndarray:
    """How often each reader (a 64-bit hash) counts in each draw."""
    x = readers.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (x >> np.uint64(11)) / 2.0**53, side="right")


def rmse_error_bars(judged: DataFrame, draws: int = DRAWS) -> DataFrame:
    """RMSE of two models and their difference, each with the range that holds 95 % of the draws.

    ``judged`` has (user_idx, rating, new, stored), the last two being the
    models' predictions.  Output: measure ('new', 'stored', 'difference'),
    readers, n_scored, value, low, high; the last three are null without rows.
    """
    errors = {name: F.sum(F.pow(F.col("rating") - F.col(name), F.lit(2))) for name in ("new", "stored")}
    readers = judged.groupBy("user_idx").agg(F.count(F.lit(1)).cast("double").alias("n"), *(e.alias(name) for name, e in errors.items()))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, draws))
        for batch in batches:
            for at in range(0, len(batch), _READERS):
                part = batch.iloc[at : at + _READERS]
                total += part[["n", "new", "stored"]].to_numpy().T @ times_drawn(part["reader"].to_numpy(), draws)
        yield pd.DataFrame({"draw": np.arange(draws), "n": total[0], "new": total[1], "stored": total[2]})

    drawn = readers.withColumn("reader", F.xxhash64("user_idx")).mapInPandas(sums, "draw int, n double, new double, stored double")
    drawn = drawn.groupBy("draw").agg(*(F.sum(c).alias(c) for c in ("n", "new", "stored"))).where("n > 0")
    whole = readers.agg(F.count(F.lit(1)).alias("readers"), *(F.sum(c).alias(c) for c in ("n", "new", "stored")))

    def measures(df: DataFrame, *keep) -> DataFrame:
        new, stored = F.sqrt(F.col("new") / F.col("n")), F.sqrt(F.col("stored") / F.col("n"))
        rows = [F.struct(F.lit(name).alias("measure"), m.alias("value")) for name, m in (("new", new), ("stored", stored), ("difference", new - stored))]
        return df.select(*keep, F.inline(F.array(*rows)))

    bars = measures(drawn).groupBy("measure").agg(F.percentile("value", F.lit(LOW)).alias("low"), F.percentile("value", F.lit(HIGH)).alias("high"))
    scored = F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_scored")
    return measures(whole, "readers", scored).join(bars, "measure", "left").select("measure", "readers", "n_scored", "value", "low", "high")
