"""Fixed-length vector arithmetic written out per dimension.

Unrolled expressions stay inside whole-stage code generation, unlike the
interpreted higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(vec: Column, d: int) -> Column:
    """Element ``d`` (0-based) as DOUBLE."""
    return vec.getItem(d).cast("double")


def dot(a: Column, b: Column, rank: int) -> Column:
    """Double-precision dot product of two arrays of length ``rank``."""
    total = element(a, 0) * element(b, 0)
    for d in range(1, rank):
        total = total + element(a, d) * element(b, d)
    return total


def zeros(rank: int) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(rank)])
