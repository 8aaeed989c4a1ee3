"""Error bars of a model comparison against readers drawn with replacement, on made-up predictions."""

from __future__ import annotations

import numpy as np

from shelfrank.operators import bootstrap as B

SCHEMA = "user_idx bigint, item_id int, rating double, new double, stored double"


def test_bars_equal_those_of_drawn_readers_and_hold_the_known_error(spark):
    rng = np.random.default_rng(3)
    reader = np.repeat(np.arange(400), rng.integers(1, 12, 400))
    habit = rng.normal(size=400)[reader]  # errors of one reader are alike
    new, stored = 0.6 * habit + 0.8 * rng.normal(size=len(reader)), 1.5 * (0.6 * habit + 0.8 * rng.normal(size=len(reader)))
    rows = [(int(u), i, 3.0, 3.0 + float(a), 3.0 + float(b)) for i, (u, a, b) in enumerate(zip(reader, new, stored))]
    found = {r["measure"]: r for r in B.rmse_error_bars(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}

    n, squares = np.bincount(reader), [np.bincount(reader, e**2) for e in (new, stored)]
    times = rng.multinomial(400, np.full(400, 1 / 400), size=4000)
    a, b = (np.sqrt(times @ s / (times @ n)) for s in squares)
    for name, drawn, known in (("new", a, 1.0), ("stored", b, 1.5), ("difference", a - b, -0.5)):
        row, (low, high) = found[name], np.percentile(drawn, [2.5, 97.5])
        assert abs(row["low"] - low) < 0.15 * (high - low) and abs(row["high"] - high) < 0.15 * (high - low)
        assert row["low"] < known < row["high"] and row["low"] <= row["value"] <= row["high"]
        assert (row["readers"], row["n_scored"]) == (400, len(rows))
    assert np.isclose(found["new"]["value"], np.sqrt((new**2).mean()))


def test_no_judged_rows_give_nulls(spark):
    found = B.rmse_error_bars(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted((r["measure"], r["readers"], r["n_scored"], r["value"], r["low"], r["high"]) for r in found) == [
        (name, 0, 0, None, None, None) for name in ("difference", "new", "stored")
    ]


def test_readers_are_drawn_once_on_average():
    times = B.times_drawn(np.arange(2000), 500)
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
