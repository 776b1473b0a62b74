"""Tables that a stream keeps current by appending, one folder of changed rows per micro-batch.

The changed rows hold the full current value of their keys, and the latest one counts. Every ``FULL_EVERY``-th batch
writes the rows of all keys instead, so readers never go back further than that. A batch only ever writes its own
folder and only reads those of earlier batches. After a crash the stream replays the batch, which replaces what the
first attempt left, and nothing written before is at risk. Folders before the last two full ones are no longer read.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_EVERY = 50


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key; null keys are keys, too."""
    columns = [c for c in changes.columns if c != "batch_id"]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select("row.*")


def _since_full(changes: DataFrame, batch_id: int, full_every: int) -> DataFrame:
    """Changes from the last full batch before ``batch_id`` on, which is complete as a later one has begun."""
    return changes.where(F.col("batch_id") >= batch_id // full_every * full_every - 1)


def write_changes(batch: DataFrame, batch_id: int, path: str, keys: list[str], full_every: int = FULL_EVERY) -> None:
    """Store the changed rows of one micro-batch; each key may occur once in it."""
    rows = batch
    if batch_id % full_every == full_every - 1:
        numbered = batch.withColumn("batch_id", F.lit(batch_id))
        try:
            earlier = batch.sparkSession.read.schema(numbered.schema).parquet(path)
        except AnalysisException:  # this is the first batch
            earlier = None
        if earlier is not None:
            earlier = _since_full(earlier.where(F.col("batch_id") < batch_id), batch_id, full_every)
            rows = _latest(earlier.unionByName(numbered), keys)
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_current(spark: SparkSession, path: str, keys: list[str], full_every: int = FULL_EVERY) -> DataFrame:
    """The current table: one row per key. ``full_every`` must be that of the writer."""
    changes = spark.read.parquet(path)
    last = changes.agg(F.max("batch_id")).first()[0]
    return _latest(changes if last is None else _since_full(changes, last, full_every), keys)
