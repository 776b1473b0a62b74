"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a condition that rejects a document. Before the run, each rule is timed on a sample, which also
shows how much it rejects. Rules then follow each other by rejections per second, and a document that one of
them rejects is spared the rest. The order changes the cost only: which documents are kept is the same.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import let, read, windows, words
from pharmaflow.session import ensure_checkpoint_dir

SAMPLE_ROWS = 2000
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    name: str
    rejects: Column


def _words_in_repeats(items: Column, width: int = 3) -> Column:
    """Number of items that lie in a run of ``width`` items which occurs twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(p, lambda x, k: F.coalesce(
            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]),
            F.get(p, k - 1)["h"] == x["h"], F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda s, at: F.struct(
            (s["total"] + at + width - F.greatest(at, s["end"])).alias("total"), (at + width).alias("end")))["total"]

    return let(windows(items, width), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with counts of words, their characters, symbols, repeated lines and repeated phrases.

    A null text has no words. Line and phrase counts compare exact text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines"))
            .select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _words_in_repeats(F.col("words")).cast("long").alias("n_repeat_words")))


def standard_rules() -> list[Rule]:
    """Rules over the columns of ``measure``."""
    text, n_words = F.col("text"), F.col("n_words")
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    n_lines = F.size(F.split(text, "\n"))
    return [
        Rule("short", n_words < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * n_words),
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * n_lines),
        Rule("word_length", ~F.col("word_chars").between(2 * n_words, 20 * n_words)),
        Rule("few_letters", 2 * letters < F.col("word_chars")),
        Rule("capitals", 2 * capitals > letters),
    ]


def cheapest_first(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Rules by rejections per second on ``sample``, highest first."""
    def timed(column: Column) -> tuple[float, float]:
        started = time.perf_counter()
        value = sample.agg(F.avg(column.cast("double"))).first()[0]
        return value or 0.0, time.perf_counter() - started

    idle = min(timed(F.lit(False))[1] for _ in range(2))
    gains = {}
    for rule in rules:
        rate, seconds = min((timed(F.coalesce(rule.rejects, F.lit(False))) for _ in range(2)), key=lambda x: x[1])
        gains[rule.name] = rate / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def apply_cascade(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The columns of ``measure`` and ``rejected_by``: the first rule that rejects the row, null for rows to keep.

    ``sample_rows`` is about the number of rows used to order the rules. A condition that is null doesn't
    reject. An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    ordered = cheapest_first(measure(docs.sample(fraction, seed=11)).checkpoint(), rules)
    verdict = F.when(ordered[0].rejects, ordered[0].name)
    for rule in ordered[1:]:
        verdict = verdict.when(rule.rejects, rule.name)
    return measure(docs).withColumn("rejected_by", verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document. ``base_failed``: too short or mostly repeated phrases."""
    judged = apply_cascade(read(spark, data_dir, "documents"), standard_rules())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"))
