"""Importance resampling: draw the documents of a corpus that read most like a target collection.

Runs of one to three words are hashed into buckets. A bucket's gain is the logarithm of how much more often the
target uses it than the corpus does, and a document weighs as much as the gains of all its runs together, looked up
in one array. Adding Gumbel noise to the weights and taking the highest sums is a draw without replacement in
proportion to the likelihood ratio.

The cut is found by distributed quickselect. A few random rows serve as pivots, one pass counts the rows before, at
and after each of them, and the search goes on between the two pivots around the wanted place. Only the documents
drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import read, uniform
from pharmaflow.llm.sharding import number_within
from pharmaflow.session import ensure_checkpoint_dir

BUCKETS = 10_000
PIVOTS = 15
BYTES_AT_ONCE = 1_000_000
#: Letters and digits stay, A-Z in lower case, as does every byte of other alphabets; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def hashed_runs(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each part of a text, and the buckets of the runs of one to three words ending there."""
    text, start, before = text.translate(_LETTERS), 0, []
    while start < len(text):
        end = text.find(b" ", start + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        # crc32 goes on from the checksum of the words before, so no run is put together.
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        old = len(before)
        found = one[old:] + two[max(old - 1, 0):] + three[max(old - 2, 0):]
        yield len(words) - old, np.array(found, dtype=np.int64) % buckets
        start, before = end, words[-2:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. At most ``buckets`` rows come back, whatever the table's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in hashed_runs(text.as_py() or b"", buckets):
                    np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    partial = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts once more than it was seen, so both shares are above zero.
    """
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: words, runs and the sum of the runs' gains for every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                parts = [(n, len(found), int(gains[found].sum())) for n, found in hashed_runs(text.as_py() or b"", len(gains))]
                rows.append([sum(values) for values in zip(*parts)] or [0, 0, 0])
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, drawn from a hash of the seed and the id; null is an empty id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2 ** 32)
    return F.floor(-1000 * F.log(-F.log(draw)))


def nth_key(rows: DataFrame, key: list[str], place: int) -> tuple[Any, ...] | None:
    """The key at ``place`` (from 1) when ``rows`` are ordered by the columns ``key``, null first; None beyond the end.

    No sort takes place: each round narrows the range by about ``PIVOTS`` times with one count over all rows, and
    brings only the pivots and their counts to the driver.
    """
    types = dict(rows.dtypes)
    whole = F.struct(*key)

    def fixed(values: tuple[Any, ...]) -> Column:
        return F.struct(*[F.lit(v).cast(types[c]).alias(c) for v, c in zip(values, key)])

    within, turn = F.lit(True), 0
    while True:
        draw = uniform(*[F.col(c) for c in key], F.lit(turn))
        pivots = {tuple(row) for row in rows.where(within).select(*key).orderBy(draw).limit(PIVOTS).collect()}
        if not pivots:
            return None
        pivots = list(pivots)
        counts = rows.agg(*[F.count_if(whole < fixed(p)) for p in pivots],
                          *[F.count_if(whole == fixed(p)) for p in pivots]).first()
        low, high = None, None
        for k, pivot in enumerate(pivots):
            before, equal = counts[k], counts[len(pivots) + k]
            if before < place <= before + equal:
                return pivot
            if before >= place:
                high = min(high or (before, k), (before, k))
            else:
                low = max(low or (before, k), (before, k))
        within = F.lit(True) if low is None else whole > fixed(pivots[low[1]])
        within = within if high is None else within & (whole < fixed(pivots[high[1]]))
        turn += 1


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents towards the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``. ``rank`` runs from 1 over the drawn
    rows by falling score, then by id; the others have none. Documents of fewer than ``least_words`` words are never
    drawn and don't count for the percentage. A null text has no words; null ids come first among equal scores, and
    rows alike in all of it take the last places in any order. Other columns are ignored. Empty tables are fine.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = (weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
              .withColumn("order", -F.col("score")).checkpoint())
    able = scored.where(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    cut = nth_key(able, ["order", "doc_id"], wanted) if wanted else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if cut is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.struct("order", "doc_id") <= F.struct(
        F.lit(cut[0]).cast("long").alias("order"), F.lit(cut[1]).cast(dict(scored.dtypes)["doc_id"]).alias("doc_id")))
    ordered = scored.where(drawn).orderBy("order", "doc_id").withColumn("all", F.lit(0))
    place = F.col("place") + 1
    ranked = number_within(ordered, "all", ["order", "doc_id"], "place").select(
        *columns, F.when(place <= wanted, place).cast("long").alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, and the rank of the twentieth of them that reads most like the benchmark."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=5)
