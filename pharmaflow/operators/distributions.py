"""Distribution summaries: histograms, kernel densities, box-plot statistics, profiles, moments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaflow.operators.joins import broadcast_if_small, join_null_safe
from pharmaflow.operators.prefix import running_sum
from pharmaflow.session import ensure_checkpoint_dir


def equal_width_histogram(values: DataFrame, col: str, bins: int = 10, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``col``, optionally per group.

    With min ``m``, max ``M`` and width ``w = (M - m) / bins``, bin ``i`` covers
    ``[m + (i-1)w, m + iw)`` and the last bin also holds ``M``. Empty bins are kept; equal values
    only give one bin with ``lower = upper = m``; no values give no rows. Values are first
    reduced to counts per distinct value, so each later pass reads the smaller table.
    """
    keys = ["_group", *(by or [])]
    counts = count_values(values.withColumn("_group", F.lit(0)), keys, col)
    ranges = counts.groupBy(*keys).agg(F.min("x").alias("m"), F.max("x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("m")) / bins)
    x, m, w = F.col("x"), F.col("m"), F.col("w")
    guess = F.floor((x - m) / F.nullif(w, F.lit(0.0))).cast("int") + 1
    # Nudge the arithmetic guess so membership follows the bin edges exactly as defined.
    fixed = F.when(x < m + (guess - 1) * w, guess - 1).when(x >= m + guess * w, guess + 1).otherwise(guess)
    place = F.when(w == 0, 1).otherwise(F.greatest(F.lit(1), F.least(F.lit(bins), fixed)))
    per_bin = _join_groups(counts, ranges, keys).groupBy(*keys, place.alias("bin")).agg(F.sum("c").alias("n"))
    every = ranges.select(*keys, "m", "w", F.explode(F.sequence(F.lit(1), F.when(w == 0, 1).otherwise(bins))).alias("bin"))
    return join_null_safe(every, per_bin, [*keys, "bin"]).select(
        *(by or []), "bin", (m + (F.col("bin") - 1) * w).alias("lower"), (m + F.col("bin") * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def count_values(values: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``keys, x, c``: how often each non-NULL value of ``col`` occurs, as a stored table.

    Whatever is computed from it in several passes reads ``values`` only once.
    """
    ensure_checkpoint_dir(values.sparkSession)
    return (values.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).cast("double").alias("x"))
            .agg(F.count("*").alias("c")).checkpoint())


def _join_groups(counts: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``groups``, which has one row per value of ``keys``."""
    return join_null_safe(counts, broadcast_if_small(groups), keys)


def counted_moments(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n, mean, sd, lo, hi`` of counted values; the sample SD is NULL below two values."""
    means = counts.groupBy(*keys).agg(F.sum("c").alias("n"), (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("mean"),
                                      F.min("x").alias("lo"), F.max("x").alias("hi"))
    squares = F.sum(F.col("c") * F.pow(F.col("x") - F.col("mean"), 2))
    return _join_groups(counts, means, keys).groupBy(*keys, "n", "mean", "lo", "hi").agg(
        F.when(F.col("n") >= 2, F.sqrt(squares / (F.col("n") - 1))).alias("sd")).select(*keys, "n", "mean", "sd", "lo", "hi")


def gaussian_kde(values: DataFrame, col: str, points: int = 200, by: list[str] | None = None,
                 grid_from: float | None = None, bin_width: float | None = None,
                 bandwidth_factor: float | None = None) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid, optionally per group.

    The kernel's width is ``bandwidth_factor`` times the group's SD; by default the factor is
    ``n^(-1/5)``, Scott's rule.
    The grid has ``points`` points from the minimum (or ``grid_from``) to the maximum, both
    included. Groups with fewer than two values or zero SD give no rows, as does a grid that starts
    above the maximum. Values are reduced to counts per distinct value; each distinct value emits
    its contribution to every grid point inside its partition and partial aggregation folds them,
    so only ``groups x points`` rows shuffle. The work is distinct values x points; for continuous
    data with very many distinct values, ``bin_width`` moves each value to the nearest multiple
    before (an approximation whose error is small when the width is well under the bandwidth). The
    SD, the range and the count always come from the values themselves.
    """
    keys = ["_group", *(by or [])]
    distinct = count_values(values.withColumn("_group", F.lit(0)), keys, col)
    lo = F.lit(float(grid_from)) if grid_from is not None else F.col("lo")
    factor = F.lit(float(bandwidth_factor)) if bandwidth_factor else F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = (counted_moments(distinct, keys).where((F.col("n") >= 2) & (F.col("sd") > 0) & (lo <= F.col("hi")))
             .select(*keys, "n", "hi", (F.col("sd") * factor).alias("h"), lo.alias("g0")))
    if bin_width:
        snapped = F.rint(F.col("x") / F.lit(float(bin_width))) * F.lit(float(bin_width))
        distinct = distinct.groupBy(*keys, snapped.alias("x")).agg(F.sum("c").alias("c"))
    joined = _join_groups(distinct, stats, keys).where(F.col("h").isNotNull()).withColumnRenamed("x", "xi")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    step = (F.col("hi") - F.col("g0")) / F.lit(float(points - 1))
    at = joined.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"), "xi", "c", "h", "g0", "hi",
                       step.alias("step"), norm.alias("norm"))
    at = at.withColumn("x", F.when(F.col("i") == points - 1, F.col("hi")).otherwise(F.col("g0") + F.col("i") * F.col("step")))
    term = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("xi"), 2) / (F.lit(2.0) * F.pow(F.col("h"), 2)))
    return (at.groupBy(*keys, "i", "x", "norm").agg(F.sum(term).alias("total"))
            .select(*(by or []), (F.col("i") + 1).cast("int").alias("point_no"), "x", (F.col("total") / F.col("norm")).alias("density")))


def counted_box_stats(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Moments and box-plot statistics of counted values: ``keys, n, mean, sd, q1, median, q3, whisker_low, whisker_high, n_outliers``.

    Quartiles interpolate linearly between the values at positions around ``(n - 1) * p``. Those
    are found by running counts over the distinct values, cut into ranges, so no task sorts a whole
    group. Whiskers are the extreme values within 1.5 IQR of the quartiles; outliers lie beyond them.
    """
    upto = running_sum(counts, "x", ["c"], partition_by=keys, suffix="_upto")
    n = F.col("_group_total_c")

    def value_at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("c_upto") > place, F.col("x")))

    names = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ends = [e for q, p in names.items() for e in (value_at(F.floor((n - 1) * p)).alias(f"{q}_low"),
                                                  value_at(F.ceil((n - 1) * p)).alias(f"{q}_high"))]
    found = upto.groupBy(*keys, n.alias("total")).agg(*ends)
    place = {q: (F.col("total") - 1) * p for q, p in names.items()}
    quartiles = found.select(*keys, *[
        F.when(F.floor(at) == F.ceil(at), F.col(f"{q}_low")).otherwise(
            (F.ceil(at) - at) * F.col(f"{q}_low") + (at - F.floor(at)) * F.col(f"{q}_high")).alias(q) for q, at in place.items()])
    groups = join_null_safe(counted_moments(counts, keys), quartiles, keys).drop("lo", "hi")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("x").between(F.col("q1") - reach, F.col("q3") + reach)
    summary = [*keys, *[c for c in groups.columns if c not in keys]]
    return _join_groups(counts, groups, keys).groupBy(*summary).agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"), F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("n_outliers"))


def box_stats(long_values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Box-plot statistics of ``value`` per ``keys``, NULLs dropped; see ``counted_box_stats``."""
    return counted_box_stats(count_values(long_values, keys, value), keys).select(
        *keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint").alias("n_outliers"))


def melt(df: DataFrame, ids: list[str], variables: list[str], value: str = "value") -> DataFrame:
    """Wide to long: one row per id and variable, values cast to double."""
    wide = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in variables])
    return wide.unpivot(ids, variables, "variable", value)


def moments(long_values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Count of non-NULL values, mean and sample SD (NULL below two values) per group."""
    return long_values.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("sd"))
