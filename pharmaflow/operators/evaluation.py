"""Classifier evaluation: concordance AUC, ROC points and accuracy, without forming pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaflow.operators.prefix import running_sum
from pharmaflow.session import ensure_checkpoint_dir


def score_counts(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (and group), stored: the only input AUC and ROC need."""
    keys = list(by or [])
    ensure_checkpoint_dir(df.sparkSession)
    return (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*keys, F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
            .checkpoint())


def concordance_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Share of (negative, positive) pairs where the positive scores higher, ties worth one half.

    One row ``n_pos, n_neg, auc``; ``auc`` is NULL when either class is empty. Computed as
    ``sum(pos * (neg_below + neg / 2)) / (P * N)`` over distinct scores, so the cost grows with
    the rows, not with the pairs.
    """
    counts = running_sum(score_counts(df, score, label), "score", ["neg"], inclusive=False, suffix="_below")
    return (counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                       F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("W"))
            .select(F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("n_pos"),
                    F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n_neg"),
                    F.when((F.col("P") > 0) & (F.col("N") > 0),
                           F.col("W") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc")))


def roc_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """One ROC point per distinct score ``t`` (rates of scores >= t) plus the origin.

    No rows when either class is empty. Every point is kept, collinear ones included.
    """
    counts = running_sum(score_counts(df, score, label), "score", ["pos", "neg"], inclusive=False,
                         suffix="_below")
    p_tot, n_tot = F.col("_group_total_pos"), F.col("_group_total_neg")
    pts = counts.where((p_tot > 0) & (n_tot > 0)).select(
        F.col("score").alias("threshold"),
        ((p_tot - F.col("pos_below")) / p_tot).alias("tpr"), ((n_tot - F.col("neg_below")) / n_tot).alias("fpr"))
    origin = (counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where((F.col("P") > 0) & (F.col("N") > 0))
              .select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr")))
    return pts.unionByName(origin).select("threshold", F.col("fpr").cast("double").alias("fpr"),
                                          F.col("tpr").cast("double").alias("tpr"))
