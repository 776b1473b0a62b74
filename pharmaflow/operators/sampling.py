"""Seeded sampling that does not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_key(df: DataFrame, seed: int) -> F.Column:
    """md5 of the whole row's JSON text and the seed: a uniform, partition-independent sort key."""
    return F.md5(F.concat(F.to_json(F.struct(*[F.col(c) for c in df.columns])), F.lit(f"#{seed}")))


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every subset of that size equally likely.

    Rows should be distinct. Each row gets a pseudo-random key from its own content and the
    seed, and the ``n`` smallest keys are kept: rows are counted per 16-bit key prefix (at most
    65,536 small counts), whole prefixes below the cut stay, and only the remainder is taken
    from the one prefix that straddles it. So no task has to hold the sample, whatever its size.
    """
    key = "_sample_key"
    keyed = df.withColumn(key, row_key(df, seed))
    keyed = keyed.withColumn("_prefix", F.substring(key, 1, 4))
    counts = sorted((r["_prefix"], r["c"]) for r in keyed.groupBy("_prefix").agg(F.count("*").alias("c")).collect())
    below, cut = 0, None
    for prefix, c in counts:
        if below + c >= n:
            cut = prefix
            break
        below += c
    if cut is None:
        return df
    whole = keyed.where(F.col("_prefix") < cut)
    part = keyed.where(F.col("_prefix") == cut).orderBy(key).limit(n - below)
    return whole.unionByName(part).drop(key, "_prefix")
