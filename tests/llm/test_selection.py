"""Line dedup, importance resampling and hard negatives against plain Python, on made-up rows with odd ones among them."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from pharmaflow.llm import hard_negatives, importance_resampling, line_dedup

DRAW = random.Random(8)
LOWER = {c: c + 32 for c in range(65, 91)}
LINES = ["Share this page", " share THIS page\t", "É é", "é É", "", "  ", "one", "one two", "\x0bone\r", "unique 1", "ÀB", "Àb"]
TEXTS = ["\n".join(DRAW.choices(LINES, k=DRAW.randrange(0, 9))) for _ in range(60)]
TEXTS += [None, "", "\n", "\n\n", "Share this page\n" * 3000, "x" * 200_000, *TEXTS[:3], *TEXTS[:3]]


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


@pytest.mark.parametrize("least_docs, least_chars, batches", [(10, 1, 4), (10, 1, 1), (3, 4, 7)])
def test_repeated_lines_go_everywhere(documents, least_docs, least_chars, batches):
    counts = collections.Counter(k for t in TEXTS for k in {key(line) for line in (t or "").split("\n")})
    found = {r.doc.doc_id: r for r in line_dedup.dedup_lines(documents(TEXTS), least_docs, least_chars, batches).collect()}
    assert len(found) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or counts[key(x)] < least_docs]
        assert (found[k].n_lines, found[k].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (found[k].doc.text or "") == "\n".join(kept)
        assert found[k].doc.words == "x"


def test_lines_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "a\nc"), (1, "a"), (1, "a")], "doc_id long, text string")
    rows = line_dedup.dedup_lines(docs, least_docs=5).collect()
    assert sorted((r.doc.doc_id or 0, r.doc.text, r.n_dropped) for r in rows) == [
        (0, "b", 1), (0, "b", 1), (1, "", 1), (1, "", 1), (1, "c", 1)]


def test_runs_are_merged_by_level_and_count_across_batches(spark, documents):
    keys = line_dedup.line_keys(documents(["a\nb", "a\nc", "a"])).checkpoint()
    runs = []
    for _ in range(9):
        runs = line_dedup.add_batch(keys, runs, least_docs=5)
    assert [run.level for run in runs] == [2]
    # "a" is in three documents of each batch. It is settled after the first merge and isn't counted again.
    assert [r.n_docs for r in spark.read.parquet(runs[0].path).collect()] == [9, 9, 9]
    assert line_dedup.repeated_keys(spark, runs, 5).count() == 3
    assert line_dedup.repeated_keys(spark, runs, 10 ** 6).count() == 0


def test_empty_tables(documents, spark):
    empty = documents(["x"]).where("doc_id < 0")
    assert line_dedup.dedup_lines(empty).count() == 0
    assert importance_resampling.resample(empty, documents(["a b"]), 5).count() == 0
    assert importance_resampling.resample(documents(["a b"]), empty, 5).count() == 1
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors, vectors.vec_id > 0).count() == 0


VOCABULARY = "Apple 4pple pear-tree é É ~ | the of and zebra".split() + ["\x85", "a_b"]
PROSE = [" ".join(DRAW.choices(VOCABULARY, k=DRAW.randrange(0, 70))) for _ in range(150)]
PROSE += [None, "", "| |", "ab " * 700_000, *PROSE[:5]]


def runs_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_equals_plain_python(documents):
    target = PROSE[:7] + ["zebra crossing", None]
    corpus, wanted = [runs_of(t) for t in PROSE], collections.Counter(b for t in target for b in runs_of(t)[1])
    used = collections.Counter(b for _, buckets in corpus for b in buckets)
    n_corpus, n_target = used.total() + 10_000, wanted.total() + 10_000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_corpus / ((used[b] + 1) * n_target))) for b in range(10_000)]
    expected = {}
    for k, (_, buckets) in enumerate(corpus):
        draw = (int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gains[b] for b in buckets)
        expected[k] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None]
    able = sorted((-expected[k][2], k) for k in expected if corpus[k][0] >= 20)
    for place, (_, k) in enumerate(able[:30 * len(able) // 100]):
        expected[k][3] = place + 1
    found = importance_resampling.resample(documents(PROSE), documents(target), percent=30).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected


def test_nth_key_among_ties_and_nulls(spark):
    keys = [(DRAW.randrange(6), DRAW.choice([None, 1, 2])) for _ in range(300)]
    rows = spark.createDataFrame(keys, "a long, b long")
    ordered = sorted(keys, key=lambda k: (k[0], k[1] or 0))
    assert [importance_resampling.nth_key(rows, ["a", "b"], n) for n in (1, 77, 300, 301)] == [
        ordered[0], ordered[76], ordered[299], None]


def test_repeated_rows_share_the_draw(spark):
    docs = spark.createDataFrame([(1, "a " * 30)] * 40 + [(None, "b " * 30)] * 40, "doc_id long, text string")
    rows = importance_resampling.resample(docs, docs.where("doc_id = 1"), percent=50)
    assert sorted(r["rank"] for r in rows.where("rank IS NOT NULL").collect()) == list(range(1, 41))


def test_hard_negatives_equal_brute_force(spark):
    random_values = np.random.default_rng(3)
    middles = random_values.normal(size=(3, 6))
    vectors = [(k, k % 3, [float(x) for x in middles[(k % 3 + (k % 5 == 0)) % 3] + random_values.normal(size=6) * 0.3])
               for k in range(900)]
    vectors += [(1000 + k, k % 2, vectors[10][2]) for k in range(60)]  # ties
    usable = list(vectors)
    vectors += vectors[:20] + [(2000, None, vectors[0][2]), (2001, 1, None), (2002, 1, [1.0, None] * 3), (None, 1, vectors[0][2]),
                               (2003, 1, [float("nan")] * 6), (2010, 1, [1.0, 2.0]), (2020, 1, []), (2030, 1, [0.0] * 6)]
    usable.append(vectors[-1])
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.mine_hard_negatives(table.repartition(5), table.vec_id % 10 == 0)
    scaled = np.floor(256 * np.array([v[2] for v in usable])).astype(np.int64)
    expected = set()
    for k, (anchor, label, _) in enumerate(usable):
        if anchor % 10:
            continue
        scores = (scaled @ scaled[k]).tolist()
        order = sorted(range(len(usable)), key=lambda j: (-scores[j], usable[j][0]))
        for p in [j for j in order if j != k and usable[j][1] == label][:5]:
            fits = [j for j in order if usable[j][1] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            expected |= {(anchor, usable[p][0], n + 1, usable[j][0], scores[p], scores[j]) for n, j in enumerate(fits[:10])}
    assert len(expected) > 1000 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert dict(found.dtypes)["rank"] == "int"
