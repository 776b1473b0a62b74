"""Reconciliation of one table against another, and whole-table checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _multiset_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count("*").alias("_n"))


def reconcile_tables(spark: SparkSession, a: DataFrame, b: DataFrame, group_col: str, groups: list[str],
                     id_col: str | None = None) -> DataFrame:
    """Compare two tables per group with one verdict per group.

    Rows with a NULL ``id_col`` are dropped first. Rows are compared whole, as multisets, with
    NULL equal to NULL: ``only_a`` counts rows of ``a`` missing from ``b`` and ``only_b`` the
    reverse. Verdicts: ``match`` when both are 0, else ``row_count`` when the row counts differ,
    else ``column_count`` when the column sets differ, else ``values``. Each side is reduced to
    counts per distinct row before one full outer join, so duplicates never multiply.
    """
    if id_col:
        a = a.where(F.col(id_col).isNotNull())
        b = b.where(F.col(id_col).isNotNull())
    same_columns = sorted(a.columns) == sorted(b.columns)
    cols = [c for c in a.columns if c in b.columns]
    ca = _multiset_counts(a.select(*cols), cols).withColumnRenamed("_n", "_na")
    cb = _multiset_counts(b.select(*cols), cols).withColumnRenamed("_n", "_nb")
    cond = reduce(lambda x, y: x & y, [ca[c].eqNullSafe(cb[c]) for c in cols])
    j = ca.join(cb, cond, "full").select(
        F.coalesce(ca[group_col], cb[group_col]).alias(group_col),
        F.coalesce(F.col("_na"), F.lit(0)).alias("na"), F.coalesce(F.col("_nb"), F.lit(0)).alias("nb"))
    per_group = j.groupBy(group_col).agg(
        F.sum("na").alias("rows_a"), F.sum("nb").alias("rows_b"),
        F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))).alias("only_a"),
        F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))).alias("only_b"))
    names = spark.createDataFrame([(g,) for g in groups], f"{group_col} string")
    out = names.join(per_group, group_col, "left").select(
        group_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ["rows_a", "rows_b", "only_a", "only_b"]])
    verdict = (F.when((F.col("only_a") == 0) & (F.col("only_b") == 0), "match")
               .when(F.col("rows_a") != F.col("rows_b"), "row_count")
               .when(F.lit(not same_columns), "column_count").otherwise("values"))
    return out.select(group_col, verdict.alias("verdict"), "rows_a", "rows_b", "only_a", "only_b")


def compare_sets(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Compare the value sets of ``col``: sizes, common count and a verdict.

    Verdict ``equal``, ``larger`` (a strictly contains b), ``smaller`` (b strictly contains a)
    or ``different``. Both sides are reduced to distinct values and joined once.
    """
    da = a.select(F.col(col).alias("v")).distinct().withColumn("in_a", F.lit(1))
    db = b.select(F.col(col).alias("v")).distinct().withColumn("in_b", F.lit(1))
    s = da.join(db, "v", "full").agg(F.count("in_a").alias("n_a"), F.count("in_b").alias("n_b"),
                                     F.count_if(F.col("in_a").isNotNull() & F.col("in_b").isNotNull()).alias("n_common"))
    verdict = (F.when((F.col("n_common") == F.col("n_a")) & (F.col("n_common") == F.col("n_b")), "equal")
               .when(F.col("n_common") == F.col("n_b"), "larger")
               .when(F.col("n_common") == F.col("n_a"), "smaller").otherwise("different"))
    return s.select(*[F.col(c).cast("bigint").alias(c) for c in ["n_a", "n_b", "n_common"]], verdict.alias("verdict"))


def tables_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whole-table equality ignoring row order, duplicates counted (``exceptAll`` both ways)."""
    if a.columns != b.columns:
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def check_columns(dfs: list[DataFrame]) -> bool:
    """True when every DataFrame has the same ordered column names, required before stacking by position."""
    return all(d.columns == dfs[0].columns for d in dfs)


def check_keys(df: DataFrame, key: str) -> DataFrame:
    """Per column: rows, NULLs, distinct keys and keys found on more than one row.

    Two-level aggregation: counts per key with partial aggregation, then one small final pass.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("_c"),
                                  *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns])
    totals = per_key.agg(F.sum("_c").alias("n_rows"), F.count(key).alias("n_keys"),
                         F.count_if(F.col("_c") > 1).alias("n_repeated_keys"),
                         *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("n_null")) for c in df.columns])
    return totals.select(F.explode(pairs).alias("kv"), "n_rows", "n_keys", "n_repeated_keys").select(
        "kv.column_name", F.col("n_rows").cast("bigint"), F.col("kv.n_null").cast("bigint").alias("n_null"),
        F.col("n_keys").cast("bigint"), F.col("n_repeated_keys").cast("bigint"))
