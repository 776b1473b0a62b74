"""Load each quarterly archive once, as it arrives, and append its ingredient rows to the extract.

Archives are delivered as files of their text lines, in any order; one archive may come in several
files and batches. Each micro-batch keeps the drug lines not loaded before, of archives with exactly
one drug member and the expected header, parses and filters them, and writes the rows and the ranges
of the loaded lines under the batch id. The registry of loaded ranges is what makes a second delivery a
no-op; archives without a drug member are recorded as rejected and change nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.plans.adverse_events import (DEFAULT_TERM, DRUG_FILE_COLUMNS, is_drug_member, matches_term,
                                             member_headers, parse_rows)
from pharmaflow.sources.schemas import AE_ARCHIVE_LINES

BLOCK_LINES = 100_000
RANGES = "archive string, member string, block bigint, first bigint, last bigint"


def _earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id``; empty before the first batch has written."""
    try:
        df = spark.read.schema(schema + ", batch_id int").parquet(path)
        df.schema  # resolves the path
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") < batch_id).drop("batch_id")


def line_ranges(lines: DataFrame) -> DataFrame:
    """Unbroken ranges ``archive, member, block, first, last`` of distinct ``archive, member, line_no``.

    Ranges end at the borders of blocks, so that no task has to order the lines of a whole member.
    """
    place = ["archive", "member", "block"]
    order = F.row_number().over(Window.partitionBy(*place).orderBy("line_no"))
    return (lines.select("archive", "member", _block(), "line_no").withColumn("gap", F.col("line_no") - order)
            .groupBy(*place, "gap").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).drop("gap"))


def _block() -> Column:
    return F.floor(F.col("line_no") / BLOCK_LINES).alias("block")


def not_loaded(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``lines`` outside of all ``ranges``."""
    loaded = ranges.alias("loaded")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in ("archive", "member", "block")]
    return (lines.select("*", _block()).alias("new")
            .join(loaded, [*same, F.col("line_no").between(F.col("first"), F.col("last"))], "left_anti").drop("block"))


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, header: list[str], term: str) -> None:
    """Load the new, valid archives of one micro-batch; replaying the batch rewrites the same outputs."""
    spark = batch.sparkSession
    registry = os.path.join(out_dir, "loaded")
    # Only earlier batches count as loaded, so a replay of this batch loads its lines again.
    place = ["archive", "member", "line_no"]
    loaded = _earlier_batches(spark, registry, RANGES, batch_id)
    lines = not_loaded(batch.dropDuplicates(place), loaded)
    members = lines.select("archive", "member").distinct().groupBy("archive").agg(
        F.count_if(is_drug_member(F.col("member"))).alias("n_drug"))
    heads = member_headers(lines).select("archive", "header")
    known = loaded.select("archive").distinct().withColumn("known", F.lit(True))
    verdict = members.join(heads, "archive", "left").join(known, "archive", "left").select(
        "archive", F.when((F.col("n_drug") != 1) & F.col("known").isNull(), "drug_member_count")
        .when(F.col("header") != F.lit("$".join(header)), "header").alias("problem")).persist()
    accepted = verdict.where(F.col("problem").isNull()).select("archive")
    taken = lines.join(accepted, "archive", "left_semi")
    # A later file of an archive has no header line of its own, so the expected one stands in.
    headless = (taken.groupBy("archive", "member").agg(F.min("line_no").alias("line_no")).where("line_no > 1")
                .select("archive", "member", F.lit(1).cast("bigint").alias("line_no"), F.lit("$".join(header)).alias("line")))
    rows = parse_rows(taken.unionByName(headless), header).where(matches_term(F.col("prod_ai"), term))
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "extract", f"batch_id={batch_id}"))
    verdict.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected", f"batch_id={batch_id}"))
    # The registry is written last: a batch that fails before this point is replayed whole.
    line_ranges(taken).write.mode("overwrite").parquet(os.path.join(registry, f"batch_id={batch_id}"))
    verdict.unpersist()


def run_archive_stream(spark: SparkSession, source_dir: str, out_dir: str, header: list[str] = DRUG_FILE_COLUMNS,
                       term: str = DEFAULT_TERM, files_per_batch: int = 1) -> str:
    """Ingest every archive file now in ``source_dir`` and stop; rerun for later arrivals."""
    stream = spark.readStream.schema(AE_ARCHIVE_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, out_dir, header, term))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def current_extract(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows appended so far."""
    return spark.read.parquet(os.path.join(out_dir, "extract")).drop("batch_id")
