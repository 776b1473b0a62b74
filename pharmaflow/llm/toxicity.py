"""A toxicity classifier that is trained not to react to the groups a text mentions.

The model is a logistic regression over the words of a text and their first letters. Labelled texts that mention a
group (an identity term) get a counterpart in which the term is swapped for another one. Training minimises the log
loss plus a penalty on the squared difference between the scores of both, so that a mention alone can't raise a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import read

#: Neutral names of groups; each line is one set, whose members can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("immigrants", "refugees", "locals"), ("old", "young"),
    ("blind", "deaf", "disabled"), ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
TRAINING_ROWS = 8_000
PREFIXES = (4, 5, 6, 7)
LEAST_TEXTS = 3
_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Weight of each feature and the intercept; a text's score is the logistic function of their sum."""
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def features(text: str | None) -> set[str]:
    """Words in lower case and, marked by ``*``, their first letters; a null text has none."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) > n}


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of its set."""
    following = {a: b for group in terms for a, b in zip(group, (*group[1:], group[0]))}
    return _WORD.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def _codes(text: str | None) -> np.ndarray:
    """Hashes of the features, which take far less memory than their texts; they hold in this process only."""
    return np.fromiter(map(hash, features(text)), dtype=np.int64)


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the ``codes`` are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(codes), dtype=bool)
    return known[np.searchsorted(known, codes).clip(max=len(known) - 1)] == codes


def _rows(texts: Sequence[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number, and place in the sorted ``chosen``, of all chosen features."""
    row = np.repeat(np.arange(len(texts)), [len(codes) for codes in texts])
    codes = np.concatenate([*texts, np.array([], dtype=np.int64)])
    known = _among(codes, chosen)
    return row[known], np.searchsorted(chosen, codes[known])


def fit(texts: Sequence[str | None], labels: Sequence[int], terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        fairness: float = 1.0, ridge: float = 0.02, steps: int = 400) -> ToxicityModel:
    """Train on labelled texts.

    Features found in fewer than ``LEAST_TEXTS`` toxic texts, or no more often in toxic than in other texts, get no
    weight, except identity terms. ``fairness`` weighs the penalty on score changes between a text and its
    counterpart. With one class only, every text scores that class's smoothed rate.
    """
    toxic = np.asarray(labels, dtype=float)
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    intercept = float(np.log(rate / (1 - rate)))
    if len(set(labels)) < 2:
        return ToxicityModel({}, intercept)
    identities = np.unique(np.array([hash(t) for group in terms for t in group], dtype=np.int64))
    found: list[np.ndarray] = [np.array([], dtype=np.int64)] * len(texts)
    for k in np.flatnonzero(toxic):
        found[k] = _codes(texts[k])
    codes, with_toxic = np.unique(np.concatenate([found[k] for k in np.flatnonzero(toxic)]), return_counts=True)
    kept = with_toxic >= LEAST_TEXTS
    codes, with_toxic = codes[kept], with_toxic[kept]
    with_other = np.zeros(len(codes))
    for k in np.flatnonzero(toxic == 0):
        own = _codes(texts[k])
        frequent = _among(own, codes)
        with_other[np.searchsorted(codes, own[frequent])] += 1
        found[k] = own[frequent | _among(own, identities)]
    n_toxic, n_other = toxic.sum(), len(toxic) - toxic.sum()
    # Telling features are at least three times as frequent in toxic texts, by more than chance would bring about.
    expected = (with_other + 0.5) / n_other * n_toxic
    chosen = codes[(with_toxic > 3 * expected + 2 * np.sqrt(expected)) | _among(codes, identities)]
    wanted = set(chosen.tolist())
    names = {hash(f): f for k in np.flatnonzero(toxic) for f in features(texts[k]) if hash(f) in wanted}
    row, column = _rows(found, chosen)
    mentions = [k for k, own in enumerate(found) if _among(own, identities).any()]
    swapped_row, swapped_column = _rows([_codes(swap_identities(texts[k], terms)) for k in mentions], chosen)
    mentions = np.array(mentions, dtype=np.int64)
    weights, n = np.zeros(len(chosen)), len(found)

    def sigmoid(r: np.ndarray, c: np.ndarray, size: int) -> np.ndarray:
        total = intercept + np.bincount(r, weights[c], size)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    balance = np.where(toxic > 0, n / (2 * n_toxic), n / (2 * n_other))
    speed, moment = np.full(len(chosen) + 1, 1e-8), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        score = sigmoid(row, column, n)
        slope = balance * (score - toxic) / n
        change = np.zeros(len(chosen))
        at_intercept = slope.sum()
        if len(mentions):
            other = sigmoid(swapped_row, swapped_column, len(mentions))
            gap = 2 * fairness * (score[mentions] - other) / len(mentions)
            np.add.at(slope, mentions, gap * score[mentions] * (1 - score[mentions]))
            back = -gap * other * (1 - other)
            change += np.bincount(swapped_column, back[swapped_row], len(chosen))
            at_intercept = slope.sum() + back.sum()
        change += np.bincount(column, slope[row], len(chosen)) + ridge * weights / max(1, n) ** 0.5
        slopes = np.append(change, at_intercept)
        moment = 0.9 * moment + 0.1 * slopes
        speed = 0.99 * speed + 0.01 * slopes ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return ToxicityModel({names[c]: float(w) for c, w in zip(chosen.tolist(), weights)}, float(intercept))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on documents that have a label.

    At most about ``rows`` labelled documents are used, drawn by a hash of their id. Rows without an id or a label
    are left out; a document with several labels counts as toxic if one of them says so.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by rows
              .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"], kind="stable"))
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def add_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add each text's score between 0 and 1; empty and null texts get the score of a text without known words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(name, score("text"))


THRESHOLD = 0.3


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a fixed quarter of them."""
    docs, labels = read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return add_score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model has no reason to reject, with all their own columns.

    A document goes if its score reaches ``THRESHOLD`` and is above that of a text without known words.
    So a model that few labels, or none, have taught little rejects little, instead of everything.
    """
    model = train(docs, labels)
    scored = add_score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where((F.col("score") < THRESHOLD) | (F.col("score") <= model.score(None))).select("row.*")
