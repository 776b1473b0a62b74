"""Stock-out counts kept current as transactions stream in, late and re-sent rows included."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.plans.stockouts import DRAWER, count_stockouts, in_period, normalize_name, txn_kind
from pharmaflow.sources.schemas import DISPENSE_LOG
from pharmaflow.streaming.changelog import read_current, write_changes


def stockout_updates(log_stream: DataFrame, formulary: DataFrame) -> DataFrame:
    """Streaming aggregate of 2020 stock-outs per drawer.

    Rows outside 2020 are dropped first, so they never count and never enter the state.
    Re-sent transactions are dropped by transaction id across batches; the state holds the
    ids of the closed period, kept in the RocksDB state store. The formulary is a static
    dimension joined to each batch.
    """
    names = formulary.select(F.lower(F.col("med_name")).alias("_key"), F.col("med_name").alias("_formulary_name"))
    rows = (log_stream.where(in_period(F.col("day"))).dropDuplicates(["transaction_id"])
            .withColumn("_norm", normalize_name(F.col("medication"))))
    t = rows.join(names, F.lower(rows["_norm"]) == names["_key"], "left").select(
        "machine", F.coalesce(F.col("_formulary_name"), F.col("_norm")).alias("medication"),
        txn_kind(F.col("txn_type")).alias("kind"), "amt_remaining")
    return count_stockouts(t)


def run_stockout_stream(spark: SparkSession, source_dir: str, formulary: DataFrame, state_dir: str,
                        files_per_batch: int = 1) -> str:
    """Process every file now in ``source_dir`` and stop; rerun to pick up files that arrived since.

    Returns the path of the table's changes, for ``current_stockouts``. Progress and state live under ``state_dir``.
    """
    table = os.path.join(state_dir, "table")
    stream = (spark.readStream.schema(DISPENSE_LOG).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stockout_updates(stream, formulary).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, table, DRAWER))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def current_stockouts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, DRAWER).select(
        *DRAWER, *[F.col(c).cast("bigint").alias(c) for c in ["n_transactions", "refills", "zero_balances"]])
