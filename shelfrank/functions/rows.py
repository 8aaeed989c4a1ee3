"""Row selection that keeps an expensive projection evaluated once.

A ``where`` on a computed column is pushed below the projection that computes
it, which re-evaluates the computation inside the filter (for example a JSON
parse per row, twice).  Selecting through a one-element array that is
filtered inside the expression and then ``inline``d produces the same rows
without a Filter the optimizer could push down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Callable[[Column], Column], columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose struct of ``columns`` satisfies ``condition(struct)``."""
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in columns])), condition)
    return df.select(F.inline(packed))
