"""Column helpers and table access shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``; the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], width: int = 200) -> Column:
    """For each of the integers its predecessors, and 0, folded by ``combine``.

    Arrays only grow by copying, so the values are folded ``width`` at a time.
    """
    def folded(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0)), lambda done, x: F.concat(
            done, F.array(combine(F.element_at(done, -1), x))))

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(width))).otherwise(
        F.array().cast("array<int>"))
    parts = let(values, lambda v: F.transform(starts, lambda k: folded(F.slice(v, k, width))))
    return let(parts, lambda p: F.flatten(F.zip_with(
        p, F.slice(folded(F.transform(p, lambda part: F.element_at(part, -1))), F.lit(1), F.size(p)),
        lambda part, before: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda x: combine(before, x)))))


def windows(items: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive items, in order; empty for shorter arrays."""
    starts = F.when(F.size(items) >= width, F.sequence(F.lit(0), F.size(items) - width)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(width)]))


def uniform(*keys: Column) -> Column:
    """A repeatable number strictly between 0 and 1 drawn from a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") + 0.5) / float(2 ** 53)
