"""Lines that many documents share, found with levelled runs of line hashes and removed everywhere.

A run is a Parquet folder of line keys, sorted, with the number of documents that hold each one. Every batch of
documents adds one run of level 0, and when a level has ``FAN_IN`` runs, they are merged into one of the next level.
A key is therefore rewritten once a level, whatever the number of batches. Keys that a run already shows to be
repeated often enough are settled: a new batch is anti-joined with them, so they are never counted or stored again.

Runs are never changed. A list of runs is the whole state: keep it, and later batches can go on from there.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import let, read
from pharmaflow.session import ensure_checkpoint_dir, work_dir

FAN_IN = 3
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Run(NamedTuple):
    level: int
    path: str


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are. ``lower`` is faster and does the same to plain ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))


def line_keys(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """``doc_id, text_hash, keys``: 128 bits for every line of each text, null for lines that don't count.

    Lines are compared without white space at their ends and with A-Z in lower case. Those of fewer than
    ``least_chars`` characters don't count. A null text is one empty line.
    """
    def key(line: Column) -> Column:
        return F.when(F.char_length(line) >= least_chars,
                      F.struct(F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")))

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.transform(
        F.split(_lower(text), "\n"), lambda line: let(F.btrim(line, F.lit(BLANKS)), key)).alias("keys"))


def _stored(spark: SparkSession, runs: list[Run]) -> DataFrame:
    return spark.read.schema("high bigint, low bigint, n_docs bigint").parquet(*[run.path for run in runs])


def _write(counts: DataFrame, level: int) -> Run:
    path = work_dir(counts.sparkSession, f"line-run-{level}")
    counts.select("high", "low", "n_docs").sortWithinPartitions("high", "low").write.parquet(path)
    return Run(level, path)


def add_batch(keys: DataFrame, runs: list[Run], least_docs: int) -> list[Run]:
    """The runs after a further batch, given as ``line_keys`` returns it. Each of its rows is one more document."""
    spark = keys.sparkSession
    lines = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    counts = lines.groupBy("key.high", "key.low").agg(F.count("*").alias("n_docs"))
    if runs:
        settled = _stored(spark, runs).where(F.col("n_docs") >= least_docs)
        counts = counts.join(settled, ["high", "low"], "left_anti")
    runs, level = [*runs, _write(counts, 0)], 0
    while len(full := [run for run in runs if run.level == level]) >= FAN_IN:
        merged = _stored(spark, full).groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"))
        level += 1
        runs = [*(run for run in runs if run not in full), _write(merged, level)]
    return runs


def repeated_keys(spark: SparkSession, runs: list[Run], least_docs: int) -> DataFrame:
    """``high, low`` of the lines that at least ``least_docs`` documents of all batches together hold."""
    return (_stored(spark, runs).groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"))
            .where(F.col("n_docs") >= least_docs).select("high", "low"))


def drop_lines(docs: DataFrame, keys: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``doc, n_lines, n_dropped``: each document with the rest of its text, and its lines before and dropped.

    ``keys`` are those of ``docs``, ``unwanted`` has distinct ``high, low``. Documents meet their lines by id and
    text, so repeated and null ids are no matter. A text that loses all lines becomes empty; one that loses none stays
    as it is, null included.
    """
    lines = keys.select("doc_id", "text_hash", F.posexplode("keys").alias("at", "key")).where("key IS NOT NULL")
    lines = lines.select("doc_id", "text_hash", "at", "key.high", "key.low")
    dropped = (lines.join(unwanted, ["high", "low"], "left_semi").groupBy("doc_id", "text_hash")
               .agg(F.collect_set("at").alias("dropped")))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    whole = docs.select(F.struct("*").alias("doc")).withColumn("hash", F.xxhash64(text))
    joined = whole.join(dropped, F.col("doc.doc_id").eqNullSafe(dropped["doc_id"])
                        & (F.col("hash") == dropped["text_hash"]), "left")
    rest = let(F.split(text, "\n"), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")),
        lambda at: F.get(all_lines, at)), "\n"))
    return joined.select(
        F.col("doc").withField("text", F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(rest)).alias("doc"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def dedup_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, batches: int = 4) -> DataFrame:
    """All documents without the lines that at least ``least_docs`` of them share; columns as of ``drop_lines``.

    The documents enter the runs in ``batches`` parts. The result doesn't depend on their number. An empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    keys = line_keys(docs, least_chars).checkpoint()
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches))
    runs = reduce(lambda done, k: add_batch(keys.where(part == k), done, least_docs), range(batches), [])
    # Written first, so that the join is free to split a line that very many documents hold.
    return drop_lines(docs, keys, repeated_keys(spark, runs, least_docs).checkpoint())


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after the repeated ones go, with a digest of the text that stays."""
    return dedup_lines(read(spark, data_dir, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256"))
