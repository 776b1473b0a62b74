"""Running sums and positions in an order without pulling a whole group into one task.

Spark's window functions send every row of a window partition to one task, so a running total
over a whole table, or over one very large group, would not spread. ``running_sum`` does a
two-level scan instead: rows are cut into range buckets of the order key by approximate
quantiles, the totals of each (group, bucket) are computed in parallel, the few bucket totals
per group are scanned in a small window, and the offsets are added back inside each
(group, bucket) with an ordinary partitioned window. A hot group is thus split over all buckets.
``previous_in_group`` splits groups in the same way. Neither writes a copy of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmaflow.operators.joins import join_null_safe


def _bucketed(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order_col), probs, 10000).alias("cuts")).first()
    cuts = sorted(set(c for c in (row["cuts"] or []) if c is not None))
    # The split points are small metadata: at most ``buckets - 1`` values.
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast(f"array<{df.schema[order_col].dataType.simpleString()}>")
    # Bucket = number of split points strictly below the key; equal keys share a bucket.
    return df.withColumn("_bucket", F.size(F.filter(cut_arr, lambda c: c < F.col(order_col))))


def running_sum(df: DataFrame, order_col: str, value_cols: list[str], buckets: int = 64,
                suffix: str = "_cum", inclusive: bool = True, partition_by: list[str] | None = None,
                tiebreak: list[str] | None = None, bucket_col: str | None = None) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows before (and with ``inclusive``, at) each row.

    Rows are ordered by ``order_col`` then ``tiebreak`` within each ``partition_by`` group (the
    whole table when empty). The order must be total for a repeatable answer. With
    ``inclusive=False`` the current row is left out. Also adds ``_group_total_<value>``.
    ``bucket_col`` may name a column that is non-decreasing in the order (such as the day of a
    dated log) to use as the buckets; otherwise they come from approximate quantiles of
    ``order_col``, which costs one extra pass over that column. The totals read only the
    columns they need.
    """
    keys = list(partition_by or [])
    order = [order_col, *(tiebreak or [])]
    b = df.withColumn("_bucket", F.col(bucket_col)) if bucket_col else _bucketed(df, order_col, buckets)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    scan = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    # One row per bucket of a group reaches these windows.
    offsets = totals.select(*keys, "_bucket",
                            *[F.coalesce(F.sum(f"_tot_{v}").over(scan), F.lit(0)).alias(f"_off_{v}")
                              for v in value_cols],
                            *[F.sum(f"_tot_{v}").over(whole).alias(f"_group_total_{v}") for v in value_cols])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = join_null_safe(b, offsets, [*keys, "_bucket"])
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(frame), F.lit(0)))
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def position_in_group(df: DataFrame, partition_by: list[str], order_col: str, tiebreak: list[str] | None = None,
                      buckets: int = 64, bucket_col: str | None = None) -> DataFrame:
    """Add ``position`` (1-based, in order) and ``group_rows`` within each group, hot groups split as by ``running_sum``."""
    out = running_sum(df.withColumn("_one", F.lit(1)), order_col, ["_one"], buckets, suffix="_pos",
                      partition_by=partition_by, tiebreak=tiebreak, bucket_col=bucket_col)
    return (out.withColumnRenamed("_one_pos", "position").withColumnRenamed("_group_total__one", "group_rows")
            .drop("_one"))


def previous_in_group(df: DataFrame, partition_by: list[str], bucket_col: str, order_cols: list[str],
                      value_cols: list[str], prefix: str = "prev_", backwards: bool = False) -> DataFrame:
    """Add ``<prefix><value>``: the value of the row just before, in order, within each group.

    ``bucket_col`` must be the leading part of the order (such as the day of a dated log); it
    splits each group, so a drawer with a third of all rows is spread over its days. Only the
    first row of a bucket looks further back, to the last row of the group's preceding bucket;
    those rows, one per (group, bucket), get a window of their own. NULL for the first row of a group. With ``backwards`` the order is reversed,
    which gives the row just after.
    """
    turn = F.desc if backwards else F.asc
    within = Window.partitionBy(*partition_by, bucket_col).orderBy(*[turn(c) for c in [bucket_col, *order_cols]])
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*value_cols)
    placed = df.select("*", F.row_number().over(within).alias("_place"), F.lag(values).over(within).alias("_before"),
                       F.last(values).over(whole).alias("_last"))
    first = placed.where(F.col("_place") == 1).withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*partition_by).orderBy(turn(bucket_col))))
    return placed.where(F.col("_place") > 1).unionByName(first).select(
        *df.columns, *[F.col("_before")[v].alias(f"{prefix}{v}") for v in value_cols])
