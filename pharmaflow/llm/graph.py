"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that ``links`` (columns ``a`` and ``b``) connect each id to.

    Ids without a link to another one are left out. Every round points the neighbours of a node to the smallest
    of them, first those above the node and then those below, until each component is one star. The number of
    rounds grows with the logarithm of the longest chain, and no round has more rows than there are links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    while True:
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("high").alias("id"), F.lit(1).alias("up")),
            F.struct(F.col("low").alias("id"), F.lit(0).alias("up"))))).select("col.*")
        loose = ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where(
            "up > 1 OR up = 1 AND least = 0")
        if loose.isEmpty():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        edges = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = (edges.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("least").alias("low")))))
                 .select("col.*").where("high <> low").distinct().checkpoint())
