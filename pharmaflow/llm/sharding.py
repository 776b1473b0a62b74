"""Weighted rendezvous hashing: records choose shards by their key, and keep them when shards are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.llm.common import read, uniform
from pharmaflow.session import ensure_checkpoint_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose draw for ``key`` is highest.

    Every (key, shard) pair has its own fixed draw, scaled so that shard ``s`` wins a share
    ``weights[s] / sum(weights)`` of the keys. A further shard therefore only takes keys to itself,
    and a removed one only gives its own away. Null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    draws = [F.struct((-w / F.log(uniform(key, F.lit(s)))).alias("draw"), F.lit(s).alias("shard"))
             for s, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: positions from 0 without gaps within each value of ``group``.

    Rows are ordered inside the partition of the checkpointed input that holds them, and partitions
    follow each other, so a group of any size is numbered by many tasks, even if all its keys are equal.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint().withColumn("_block", F.spark_partition_id())
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_block").alias("_at"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (rows.withColumn("_place", place)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_block", "_place", "_group", "_at", "_start"))


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Each document's shard and its slot there, plus the shard it would have with one more of average weight.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``, one row per input row. ``size`` is the
    text's length in UTF-8 bytes plus one; a null text counts as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"))
    return (number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"), "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards; the key alone decides."""
    return (shard_documents(read(spark, data_dir, "documents"), [1.0] * 16)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
