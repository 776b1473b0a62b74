"""Hard negatives for contrastive training: rows of another label that score close to, but below, a positive.

Each positive of an anchor accepts negatives up to a limit of its own. An anchor's limits cut the scores into
disjoint slots, from the limit of the best positive downwards. Whatever the number of positives, a row falls into one
slot, and only the best rows of each slot are kept, first within every block of rows and then over all blocks. Read
in falling order from a positive's own slot on, they hold that positive's best negatives, so windows that overlap
share all of the work.

Anchors meet all rows in blocks of bounded size: the table is cut into parts of rows and parts of anchors, and each
pair of parts is one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaflow.session import ensure_checkpoint_dir

#: The largest blocks, and how many blocks of rows there are at least when each has ``FEW_ROWS`` of them.
ROWS, ANCHORS, FEW_ROWS, LEAST_BLOCKS = 16_384, 16_384, 1_024, 64
AT_ONCE = 128
#: Scores beyond this, which only vectors of enormous values reach, count as this.
LARGEST = 2.0 ** 55


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding, width``, one row for each id that has all of them and finite values only.

    Of rows with the same id the one with the smallest label and embedding stays.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("width")))


def _scores(anchors: pd.DataFrame, rows: np.ndarray) -> np.ndarray:
    found = np.stack(anchors["embedding"].to_numpy()).astype(np.float64) if len(anchors) else np.zeros((0, rows.shape[1]))
    return np.clip(np.nan_to_num(np.floor(256 * found) @ rows.T), -LARGEST, LARGEST).astype(np.int64)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        at = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((at, -scores[at]))]


def _meet(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], choose, schema: str) -> DataFrame:
    """``choose(anchor, scores, rows)`` for every anchor and block of rows; it returns places in the block and a slot each."""
    n_rows, n_anchors = sizes
    row_blocks = max(-(-n_rows // ROWS), min(LEAST_BLOCKS, -(-n_rows // FEW_ROWS)), 1)
    anchor_blocks = max(-(-n_anchors // ANCHORS), 1)

    def in_blocks(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Both sides come from one table, so each gets columns of its own.
        df = df.select(*[F.col(c).alias(c) for c in df.columns])
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def compare(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(group):
            block = block.sort_values("vec_id", ignore_index=True)
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            scaled = np.nan_to_num(np.floor(256 * np.stack(block["embedding"].to_numpy()).astype(np.float64)))
            for k in range(0, len(group), AT_ONCE):
                part = group.iloc[k:k + AT_ONCE]
                for anchor, scores in zip(part.itertuples(), _scores(part, scaled)):
                    at, slots = choose(anchor, scores, ids, labels)
                    found.append(pd.DataFrame({"anchor_id": anchor.vec_id, "slot": slots, "other_id": ids[at],
                                               "score": scores[at]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "slot", "other_id", "score")})

    cell = ["width", "row_block", "anchor_block"]
    return (in_blocks(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*cell)
            .cogroup(in_blocks(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*cell))
            .applyInPandas(compare, schema))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and slot, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Up to ``n_negatives`` rows of other labels for each anchor and each of its ``n_positives`` best positives.

    ``vectors`` has ``vec_id`` (a number), ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. A score is
    the inner product of both vectors, each value first becoming ``floor(256 * value)``. It is exact up to 2 ** 53.
    Positives are the best other rows of the anchor's label. A negative counts for a positive if its score is between
    ``least`` and ``most`` percent of the positive's. Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows without an id, label or
    complete finite vector take no part, vectors of different lengths never meet, and other columns are ignored.
    Anchors without positives or negatives have no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors).checkpoint()
    anchors = rows.where(is_anchor)
    sizes = rows.count(), anchors.count()
    id_type = dict(rows.dtypes)["vec_id"]
    schema = f"anchor_id {id_type}, slot int, other_id {id_type}, score bigint"

    def positives_of(anchor, scores, ids, labels):
        alike = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        at = alike[_first(scores[alike], n_positives)]
        return at, np.zeros(len(at), dtype=np.int32)

    # A window below a negative score is empty.
    positives = _best(_meet(rows, anchors, sizes, positives_of, schema), n_positives).where("score >= 0").checkpoint()
    limits = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score")).alias("limits"))
    anchors = anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

    def negatives_of(anchor, scores, ids, labels):
        limits = np.asarray(anchor.limits)
        other = np.flatnonzero((labels != anchor.label) & (100 * scores >= least * limits[0]))
        # Slot s holds what s + 1 of the positives accept, counted from the best one.
        slots = len(limits) - np.searchsorted(most * limits, 100 * scores[other], side="left") - 1
        kept = [np.flatnonzero(slots == s) for s in range(len(limits))]
        kept = [inside[_first(scores[other[inside]], n_negatives)] for inside in kept]
        at = np.concatenate(kept)
        return other[at], slots[at].astype(np.int32)

    slots = _best(_meet(rows, anchors, sizes, negatives_of, schema), n_negatives)
    falling = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("other_id").alias("negative_id")))).alias("found"))
    window = F.filter(F.slice(F.filter("found", lambda x: -100 * x["below"] <= most * F.col("score")), 1, n_negatives),
                      lambda x: -100 * x["below"] >= least * F.col("score"))
    return (positives.join(falling, "anchor_id")
            .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.posexplode(window).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id",
                    "positive_score", (-F.col("negative.below")).alias("negative_score")))
