"""Joins on keys that may be NULL, and joins with a side that is expected to be small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 100_000


def broadcast_if_small(df: DataFrame, most_rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``most_rows`` rows, else as it is, for an ordinary join.

    For narrow tables whose size Spark can't estimate, such as the header lines of many files.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
