"""Near-duplicate documents: all pairs whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

The sets form a sparse matrix of documents by n-grams, and its product with itself counts the n-grams that two
documents share. Only a part of the matrix is needed. With all sets in one common order, two similar documents must
share n-grams among the first fifth of both, and at least as many as their sizes demand, so pairs below that bound
are discarded early. N-grams that many documents share come last in that order, so that a common passage doesn't
bring all its documents together. The remaining pairs are compared in full.

Groups of copies are joined to one neighbour each first. The product then only runs between documents that
are not connected yet, so a group of any size costs about one row per member and n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.llm.common import read
from pharmaflow.llm.graph import connected_components
from pharmaflow.session import ensure_checkpoint_dir

WIDTH = 5
#: N-grams with more documents than this come last; marks are kept in a table of 2 ** MARK_BITS bits.
COMMON = 30
MARK_BITS = 23
BYTES_AT_ONCE = 500_000
#: Documents of other parts of its group that each one is compared with before the exact product.
TRIED = 3

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.random.default_rng(20).integers(0, 2 ** 63, 256 + WIDTH + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _ODD[-1]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[-2]
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of five words, A-Z in lower case.

    A text of fewer words is one run; one without words, or a null one, has none. A word's hash is a polynomial over
    its bytes, taken from running sums, so all texts are hashed together.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    inside = np.append(~_SPACE[data], False)
    before = np.append(False, inside[:-1])
    before[limits[:-1]] = False  # a text's first byte starts a word, whatever stands before it
    after = inside[1:].copy()
    after[limits[limits > 0] - 1] = False  # and its last byte ends one
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside[:-1] & ~after) + 1
    powers = np.cumprod(np.full(len(data) + 1, _BASE), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(_ODD[_SMALL[data]] * powers[:-1], dtype=np.uint64))
    inverse = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(_BASE), -1, 2 ** 64))), dtype=np.uint64)
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])
    first = np.searchsorted(starts, limits)  # number of each text's first word
    runs = sum((words[k:len(words) - WIDTH + 1 + k] * _ODD[256 + k] for k in range(WIDTH)),
               np.zeros(max(0, len(words) - WIDTH + 1), dtype=np.uint64))
    runs = _mix(runs).view(np.int64)
    found = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= WIDTH:
            values = np.sort(runs[start:end - WIDTH + 1])
            found.append(values[np.append(True, values[1:] != values[:-1])])
        else:
            found.append(_mix(np.sum(words[start:end] * _ODD[256:256 + end - start], keepdims=True, dtype=np.uint64))
                         .view(np.int64)[:end - start])
    return found


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BYTES_AT_ONCE`` bytes of text, which every second column holds."""
    sizes = np.cumsum(sum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                          for texts in batch.columns[1::2]))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _shingled(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """``doc_id, n, key, shingles``: the size of each set, a hash of all of it, and a part of it.

    The part is the one in which similar sets must meet: the first fifth and one more, unmarked n-grams first.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _portions(batch)):
            sets = shingle_sets(batch.column(1))
            sizes = np.array([len(values) for values in sets])
            keys = np.array([int(_mix(values.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for values in sets])
            common = [_is_marked(marks, values) for values in sets]
            sets = [np.concatenate([values[~c], values[c]])[:len(values) // 5 + 1] for values, c in zip(sets, common)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["doc_id", "n", "key", "shingles"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        shingled, f"doc_id {id_type}, n int, key bigint, shingles array<bigint>")


def _frequent(docs: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """``slot``: the last 32 bits of n-grams that more than ``COMMON`` documents share.

    Without ``marks``, the first fifth of each set is counted. With them, the sets whose first fifth has a tenth or
    more of marked n-grams are counted as a whole, which finds the rest of common passages and of large groups.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _portions(batch)):
            sets = [values for values in shingle_sets(batch.column(1)) if len(values)]
            firsts = [values[:len(values) // 5 + 1] for values in sets]
            if marks is not None:
                firsts = [values for values, first in zip(sets, firsts) if _is_marked(marks, first).mean() >= 0.1]
            # Half of the bits tell n-grams apart well enough for an order.
            found, docs_of = np.unique(np.concatenate([np.empty(0, np.int64), *firsts]).astype(np.int32),
                                       return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(docs_of, pa.int32())], names=["slot", "docs"])

    return (docs.select("doc_id", "text").mapInArrow(counted, "slot int, docs int")
            .groupBy("slot").agg(F.sum("docs").alias("docs")).where(F.col("docs") > COMMON)
            .select(F.col("slot").cast("long").alias("slot")))


def _marks(values: DataFrame, name: str) -> np.ndarray:
    """A table of fixed size with a bit for each value; other values may share the bit."""
    bit = F.pmod(F.col(name), F.lit(2 ** MARK_BITS)) + 1  # Spark numbers the bits of a bitmap from 1
    rows = (values.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    table = np.zeros(2 ** MARK_BITS, dtype=bool)
    for row in rows:
        start = (row["bucket"] - 1) * 32768
        table[start:start + 32768] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    return np.packbits(table)


def _is_marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & (2 ** MARK_BITS - 1)
    return (marks[at >> 3] >> (7 - (at & 7))) & 1 == 1


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (columns ``a``, ``b``) that have a similarity of 0.8 or more."""
    pairs = pairs.checkpoint()
    marks = _marks(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("id")), "id")

    @F.pandas_udf("boolean")
    def wanted(ids: pd.Series) -> pd.Series:
        return pd.Series(_is_marked(marks, ids.to_numpy()))

    texts = docs.where(wanted(F.xxhash64("doc_id")))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("of_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("of_b")), "b"))
    id_type = dict(pairs.dtypes)["a"]
    return both.select("a", "of_a", "b", "of_b").mapInArrow(_alike, f"a {id_type}, b {id_type}")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the pairs in ``a, of_a, b, of_b`` whose texts are similar. A text that many pairs share is hashed once."""
    for batch in (part for batch in batches for part in _portions(batch)):
        texts = pa.chunked_array([batch.column(k).cast(pa.large_string()).fill_null("") for k in (1, 3)])
        texts = texts.combine_chunks().dictionary_encode()
        sets = shingle_sets(texts.dictionary)
        firsts, seconds = np.split(texts.indices.to_numpy(), 2)
        similar = []
        for x, y in zip((sets[i] for i in firsts), (sets[i] for i in seconds)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(shared > 0 and 100 * shared >= 80 * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], names=["a", "b"]).filter(pa.array(similar))


def _enough(pairs: DataFrame) -> DataFrame:
    """Pairs that may have a similarity of 0.8: |a & b| must reach 4/9 (|a| + |b|).

    ``shared`` n-grams are known, the last of them at ``at_a`` and ``at_b`` of the common order; others can only follow.
    """
    possible = F.col("shared") + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return pairs.where(9 * possible >= 4 * (F.col("n_a") + F.col("n_b")))


def _between_groups(entries: DataFrame, known: DataFrame) -> DataFrame:
    """The entries of n-grams whose documents aren't all connected, with the ``component`` of each document."""
    apart = (entries.drop("component").join(known, F.col("doc_id") == F.col("id"), "left")
             .select("shingle", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("component")))
    mixed = (apart.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    return apart.join(mixed, "shingle").checkpoint()


def _neighbours(apart: DataFrame) -> DataFrame:
    """For each document some of other components, ``a, b``, that share most of its columns.

    They are those that follow it in a random order, which all columns have in common, and the centres of its columns:
    documents of about its size with the fewest n-grams before the column's own. A copy that was changed in few places
    has few n-grams of its own, so it is similar to most others, even where these aren't similar to each other.
    """
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("doc_id"), "doc_id")
    doc = F.struct("at", "doc_id", "n", "component")
    # Sizes that differ by a tenth or less are together in one of two rows of classes, each a fourth wide.
    centres = [F.min(doc).over(Window.partitionBy("shingle", F.floor(F.log("n") / math.log(1.25) + shift)))
               for shift in (0, 0.5)]
    others = F.array_distinct(F.array(*[F.lag(doc, k).over(order) for k in range(1, TRIED + 1)], *centres))
    met = (apart.select(doc.alias("doc"), others.alias("others")).select("doc", F.explode("others").alias("other"))
           .where("doc.component <> other.component AND 5 * least(doc.n, other.n) >= 4 * greatest(doc.n, other.n)")
           .groupBy(F.col("other.doc_id").alias("a"), F.col("doc.doc_id").alias("b"))
           .agg(F.count("*").alias("shared"), (-F.sum("other.at")).alias("early")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("shared", "early", "a")), asc=False), 1, TRIED)
    return met.groupBy("b").agg(best.alias("best")).select(F.explode("best.a").alias("a"), "b")


def _meetings(apart: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, at_a, at_b`` for each n-gram that two documents of different components share early enough.

    A similar pair shares 4/9 (|a| + |b|) n-grams or more, so each of both sets has at most the rest of its own
    before the first shared one. For sets of equal size that is a ninth.
    """
    x, y = apart.where("9 * (at - 1) <= n").alias("x"), apart.alias("y")
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                  & (F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id"))
                  & (9 * (F.col("x.at") - 1) <= 5 * F.col("x.n") - 4 * F.col("y.n"))
                  & (9 * (F.col("y.at") - 1) <= 5 * F.col("y.n") - 4 * F.col("x.n"))).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.n").alias("n_a"),
        F.col("y.n").alias("n_b"), F.col("x.at").alias("at_a"), F.col("y.at").alias("at_b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that similar pairs connect the document to, itself included. Texts without
    words are similar to none. Rows that repeat an id count as one document; rows without an id get no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = _marks(_frequent(docs), "slot")
    first = _shingled(docs, marks | _marks(_frequent(docs, marks), "slot"))

    # Equal sets: the document of the smallest id stands for all.
    alike = ["n", "key", "start"]
    sizes = first.select("doc_id", "n", "key", F.get("shingles", F.lit(0)).alias("start")).checkpoint()
    every = sizes.where("doc_id IS NOT NULL AND n > 0")
    copies = (every.join(every.groupBy(alike).agg(F.min("doc_id").alias("a")), alike).where("a <> doc_id")
              .select("a", F.col("doc_id").alias("b"), "n", "key").distinct().checkpoint())
    different = first.where("doc_id IS NOT NULL").join(
        copies.select(F.col("b").alias("doc_id"), "n", "key"), ["doc_id", "n", "key"], "left_anti")

    # Entries of n-grams that several documents share. Of the first and the previous documents in the columns that a
    # document is in, the one met most often is compared with it.
    along = Window.partitionBy("shingle").orderBy("n", "doc_id")
    entries = (different.select("doc_id", "n", F.posexplode("shingles").alias("at", "shingle"))
               .select("shingle", "doc_id", "n", (F.col("at") + 1).alias("at"), F.lag("n").over(along).alias("before"),
                       F.lead("n").over(along).alias("after"))
               .where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after").checkpoint())
    doc = F.struct("doc_id", "n", "at")
    near = (entries.select(doc.alias("doc"), F.array_distinct(F.array(F.first(doc).over(along), F.lag(doc).over(along))).alias("others"))
            .select("doc", F.explode("others").alias("other")).where("doc.doc_id <> other.doc_id")
            .groupBy(F.col("other.doc_id").alias("a"), F.col("doc.doc_id").alias("b"), F.col("other.n").alias("n_a"),
                     F.col("doc.n").alias("n_b"))
            .agg(F.count("*").alias("shared"), F.max("other.at").alias("at_a"), F.max("doc.at").alias("at_b")))
    near = _enough(near).groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select("best.a", "b")
    linked = copies.select("a", "b").union(_similar(docs, near)).checkpoint()

    # Large groups may still be in parts, as not every two members are similar: try a few others for each.
    known = connected_components(linked)
    apart = _between_groups(entries, known)
    known = connected_components(known.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                .union(_similar(docs, _neighbours(apart))))
    apart = _between_groups(apart, known)

    # The product proper, between documents that aren't connected yet.
    rest = (_meetings(apart).groupBy("a", "b", "n_a", "n_b")
            .agg(F.count("*").alias("shared"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b")))
    found = connected_components(known.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                 .union(_similar(docs, _enough(rest).select("a", "b"))))
    return (sizes.select("doc_id", F.col("n").cast("long").alias("n_shingles"))
            .join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of an earlier one, with all their own columns.

    The document of the smallest id stays, those without an id come last. Rows of equal id and text are one document
    and one of them stays; different texts that share an id, or have none, are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64("doc_id", "text")
    if not docs.groupBy(key.alias("key")).count().where("count > 1").isEmpty():
        docs = (docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(["key"]).select("row.*")
                .checkpoint())
    found = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id"))
    first = (found.join(ids, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("first")).select("first.key"))
    gone = found.join(first, "key", "left_anti").select(F.col("key").alias("gone_key"))
    return docs.join(gone, key == F.col("gone_key"), "left_anti").select(docs.columns)
