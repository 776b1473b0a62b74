"""The linked patient table maintained as prescription rows arrive on both feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.functions.prescriptions import (dose_mg, duration_days, ingredient, mme, normalize_claims_id,
                                                opioid_flag)
from pharmaflow.plans.prescriptions import LINK_COLUMNS, link_patients
from pharmaflow.sources.schemas import CMS_RX, VA_RX
from pharmaflow.streaming.changelog import read_current, write_changes


def _harmonized_stream(rx: DataFrame, feed: str, patient_id: F.Column) -> DataFrame:
    """Per-row harmonization plus a SHA-256 of the source row, the identity of an exact repeat."""
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in rx.columns])), 256)
    ing = ingredient(F.col("medication"))
    dmg = dose_mg(F.col("dose"), F.col("dose_unit"))
    return rx.select(F.lit(feed).alias("feed"), row_hash.alias("row_hash"), patient_id.alias("patient_id"),
                     ing.alias("ingredient"), dmg.alias("dose_mg"),
                     duration_days(F.col("duration"), F.col("duration_unit")).alias("duration_days")).select(
        "feed", "row_hash", "patient_id", opioid_flag(F.col("ingredient")).alias("opioid"),
        mme(F.col("ingredient"), F.col("dose_mg")).alias("mme"))


def link_updates(va_stream: DataFrame, cms_stream: DataFrame) -> DataFrame:
    """Streaming per-patient link over both feeds; exact repeats count once across batches.

    The dedup state holds one 32-byte hash per distinct source row (RocksDB state store) rather
    than the rows themselves; the aggregate state holds one row per patient.
    """
    va = _harmonized_stream(va_stream, "va", F.col("patient_id"))
    cms = _harmonized_stream(cms_stream, "cms", normalize_claims_id(F.col("patient_id")))
    rows = va.unionByName(cms).dropDuplicates(["feed", "row_hash"])
    return link_patients(rows)


def run_link_stream(spark: SparkSession, va_dir: str, cms_dir: str, state_dir: str, files_per_batch: int = 1) -> str:
    """Process every file now in both source folders and stop; returns the path of the table's changes."""
    table = os.path.join(state_dir, "table")
    va = spark.readStream.schema(VA_RX).option("maxFilesPerTrigger", files_per_batch).parquet(va_dir)
    cms = spark.readStream.schema(CMS_RX).option("maxFilesPerTrigger", files_per_batch).parquet(cms_dir)
    query = (link_updates(va, cms).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, table, ["patient_id"]))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def current_links(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["patient_id"]).select(*LINK_COLUMNS)
