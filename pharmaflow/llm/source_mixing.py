"""Mixing sources to target weights by repeating or leaving out whole documents.

A source that should supply ``target`` words out of ``source_size`` gives every document
``target / source_size`` expected copies. The whole part is taken as it is. The fractions are settled by
pivotal rounding: two documents pass mass between them, in a random direction that keeps each one's expected
share, until one of them is in or out. The words taken stay the same in every such duel, so a source misses
its target by less than one document. Blocks of documents are settled side by side, long documents first so
that short ones even them out, and the one open document that each block leaves goes on to the next level, up
to one per source, which is rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.llm.common import read, uniform, words
from pharmaflow.session import ensure_checkpoint_dir

BLOCK = 400


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source: ``source, n_units, source_size, target``.

    Sources by code point, null last, take ``weights`` in turn and divide ``share`` times all words in
    proportion. None gives more than ``most`` times its own size; what that leaves over is divided again
    among the others, which comes to one common level of words per unit of weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_units"))
              .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), rank % len(weights)))
              .withColumn("cap", most * F.col("source_size")))
    everything = Window.partitionBy()
    filled = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    over = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    return (totals.withColumn("level", left / over)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "n_units", "source_size",
                    F.least(F.col("cap"), F.col("weight") * F.col("level")).alias("target")))


def _duel(state: Column, other: Column, seed: int) -> Column:
    """Settle one of two open documents: ``state.open`` against ``other``."""
    own = state["open"]
    up = F.least(own["size"] * (1 - own["part"]), other["size"] * other["part"])
    down = F.least(own["size"] * own["part"], other["size"] * (1 - other["part"]))
    rises = uniform(own["doc_id"], other["doc_id"], F.lit(seed)) * (up + down) < down
    moved = F.when(rises, up).otherwise(-down)
    own_settles = F.when(rises, own["size"] * (1 - own["part"]) <= other["size"] * other["part"]).otherwise(
        own["size"] * own["part"] <= other["size"] * (1 - other["part"]))

    def entry(doc: Column, part: Column) -> Column:
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), part.alias("part"))

    settled = F.when(own_settles, F.struct(own["doc_id"].alias("doc_id"), rises.cast("int").alias("extra"))).otherwise(
        F.struct(other["doc_id"].alias("doc_id"), (~rises).cast("int").alias("extra")))
    still_open = F.when(own_settles, entry(other, other["part"] - moved / other["size"])).otherwise(
        entry(own, own["part"] + moved / own["size"]))
    return F.struct(still_open.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: per (source, block), the settled documents and the one still open."""
    key_type = dict(units.dtypes)["doc_id"]
    members = F.sort_array(F.collect_list(F.struct(
        (-F.col("size")).alias("at"), F.xxhash64("doc_id", F.lit(seed)).alias("then"), "doc_id", "size", "part")))
    start = F.struct(
        F.struct(*[F.get("members", F.lit(0))[c].alias(c) for c in ("doc_id", "size", "part")]).alias("open"),
        F.array().cast(f"array<struct<doc_id:{key_type},extra:int>>").alias("settled"))
    rest = F.slice("members", F.lit(2), F.greatest(F.size("members") - 1, F.lit(0)))
    return (units.groupBy("source", "block").agg(members.alias("members"))
            .select("source", "block", F.aggregate(rest, start, lambda s, x: _duel(s, x, seed)).alias("state")))


def mix_sources(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often to take each document: ``source, doc_id, source_size, target, copies``.

    ``sizes`` has ``doc_id, source, size``. Rows that repeat a document of one source are taken together and
    come back as one row. Documents without words get no fractional copy. The same rows and seed give the
    same result in any order and partitioning. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    units = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(units, weights, share, most).checkpoint()
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
             .select("u.source", "u.doc_id", "u.size", "t.source_size", "t.target", "t.n_units",
                     F.floor(wanted).cast("int").alias("whole"), (wanted - F.floor(wanted)).alias("part")))
    blocks = F.ceil(F.col("n_units") / BLOCK)
    level = (units.where("size > 0 AND part > 0")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), blocks))
             .select("source", "block", "doc_id", F.col("size").cast("double").alias("size"), "part"))
    largest = targets.agg(F.max("n_units")).first()[0] or 0
    n_blocks, settled = -(-largest // BLOCK), []
    while True:
        state = _settle(level, seed).checkpoint()
        settled.append(state.select("source", F.explode("state.settled").alias("s")).select("source", "s.*"))
        level = state.select("source", F.floor(F.col("block") / BLOCK).alias("block"), "state.open.*")
        if n_blocks <= 1:
            break
        n_blocks = -(-n_blocks // BLOCK)
    settled.append(level.select("source", "doc_id", (F.col("part") >= 0.5).cast("int").alias("extra")))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    return (units.alias("u").join(extra.alias("e"), F.col("u.source").eqNullSafe(F.col("e.source"))
                                  & F.col("u.doc_id").eqNullSafe(F.col("e.doc_id")), "left")
            .select("u.source", "u.doc_id", "u.source_size", "u.target",
                    (F.col("u.whole") + F.coalesce("e.extra", F.lit(0))).alias("copies")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words of each text, 0 for a null one."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    ensure_checkpoint_dir(spark)
    sizes = document_sizes(read(spark, data_dir, "documents")).checkpoint()
    taken = mix_sources(sizes)
    return (sizes.alias("d").join(taken.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source"))
                                  & F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
            .select("d.doc_id", "d.size", "m.source_size", "m.target",
                    (F.col("d.size") * F.col("m.copies")).alias("taken")))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with all their own columns."""
    copies = mix_sources(document_sizes(docs)).where("copies > 0")
    whole = docs.select(F.struct("*").alias("row"))
    return (whole.join(copies, F.col("row.source").eqNullSafe(copies["source"])
                       & F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
