"""Each job with an equivalent SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from shelfrank.plans import candidates, ingest

TABLES = ["shelf_events", "shelf_lines", "reader_ids", "user_vectors", "item_vectors", "request_records"]

# Jobs whose output is (requests x 1,000) rows: compared on the smallest tables.
LARGE_CASES = {
    "fold_in_scores": (candidates.fold_in_scores, candidates.COLD_SCORES_SQL),
    "cold_candidates": (candidates.cold_candidates, candidates.COLD_TOP_BOOKS_SQL),
    "warm_candidates": (candidates.warm_candidates, candidates.WARM_TOP_BOOKS_SQL),
    "select_candidates": (candidates.select_candidates, candidates.REQUEST_TOP_BOOKS_SQL),
    "candidate_id_lists": (candidates.candidate_id_lists, candidates.REQUEST_BOOK_LISTS_SQL),
    "recommend_user_subset": (candidates.recommend_user_subset, candidates.REQUESTED_USER_TOP_BOOKS_SQL),
}


def _duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return v


def _rows(records) -> list:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def _check(spark, path, job, sql):
    mine = job(spark, path)
    columns, records = _duck(path, sql)
    assert mine.columns == columns
    a = _rows(mine.collect())
    b = _rows(records)
    assert len(a) == len(b)
    assert a == b


@pytest.mark.parametrize("name", sorted(LARGE_CASES))
def test_large_output_matches_equivalent_sql(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), *LARGE_CASES[name])
