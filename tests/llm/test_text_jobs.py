"""Text operators against plain Python, on made-up rows with odd ones among them."""

import base64
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pharmaflow.llm import byte_bpe, license_scan, ngram_join, quality_rules, secret_scan, sharding, source_mixing

DRAW = random.Random(4)
VOCABULARY = "one two three four five six seven eight nine ten Éa éa ~ | # the of".split()
PROSE = [" ".join(DRAW.choices(VOCABULARY, k=DRAW.randrange(1, 160))) for _ in range(60)]
ODD = [None, "", "   \n\t", "x", "a " * 4000, "\n".join(["same line of text"] * 30), "y" * 30_000, *PROSE[:5], *PROSE[:5]]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_quality_measures_and_verdict(documents):
    texts = PROSE + ODD
    found = collect(quality_rules.apply_cascade(documents(texts), quality_rules.standard_rules()))
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        w = words(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
        if len(w) < 50 or 2 * len(repeated) > len(w):
            assert row.rejected_by is not None


def test_quality_of_an_empty_table(documents):
    empty = documents(["x"]).where("doc_id < 0")
    assert quality_rules.apply_cascade(empty, quality_rules.standard_rules()).count() == 0


# Made-up credentials.
SECRETS = ["é password = 'abcdef123' and token:x", "AKIA" + "B2" * 10 + " " + "0a" * 15, "api_key=token:abcdefgh",
           'SECRET="Zz9+/=aa" secret: short', "https://user:hunter22@host.example/x"]


def test_secret_spans_and_masks(documents):
    docs = documents(SECRETS + ODD + SECRETS[:1])
    found = {r["file"]["doc_id"]: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secret_scan.join_findings(docs, secret_scan.scan_new_blobs(docs)).collect()}
    assert found[0] == [("assign", 2, 23)] == found[len(SECRETS + ODD)]
    assert found[1] == [("access", 0, 24), ("hex", 25, 55)]
    assert found[2] == []  # "token" is too short, and what it consumed isn't searched again
    assert found[3] == [("assign", 0, 16)]
    assert found[4] == [("url_login", 0, 22)]
    assert all(found[k] == [] for k in range(len(SECRETS), len(SECRETS + ODD)))
    masked = collect(secret_scan.mask_secrets(docs))
    assert masked[0].text == "é [secret]' and token:x" and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text == "[secret] [secret]" and masked[5].text is None
    assert secret_scan.mask_secrets(docs).columns == docs.columns


def test_ledger_scans_only_what_is_new(documents):
    old, rules = documents(SECRETS[:2]), secret_scan.BASE_RULES
    ledger = secret_scan.scan_new_blobs(old, rules=rules).checkpoint()
    both = documents(SECRETS[:3])
    assert secret_scan.scan_new_blobs(both, ledger, rules).count() == 1
    newer = (rules[0]._replace(version=2), *rules[1:])
    again = secret_scan.scan_new_blobs(old, ledger, newer).collect()
    assert len(again) == 2 and all(r.scanned == ["assign@2"] for r in again)


def test_license_notices(documents):
    texts = ["Released under the MIT License. Under the MIT license", "CC BY-NC cc by nc", "under the mit licenses",
             "x " * 50 + license_scan.NOTICES[2][1].replace("binary", "binary and other"), *ODD]
    rows = license_scan.find_notices(documents(texts)).collect()
    places = sorted((r.doc_id, r.label, r.start) for r in rows)
    assert places == [(0, "mit", 1), (0, "mit", 5), (1, "cc-by-nc", 0), (1, "cc-by-nc", 3), (3, "bsd", 50)]


def test_tokens_equal_those_of_the_library(documents):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_vocabulary().splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "it's  we'LL 　 日本語 😀😀 <|endoftext|>\x00", " " * 5000 + "x", "aab" * 3000,
             *["".join(DRAW.choices("aab \n=-e1", k=300)) for _ in range(50)]]
    vocabulary = byte_bpe.read_vocabulary()
    found = collect(byte_bpe.decode_documents(byte_bpe.encode_documents(documents(texts), vocabulary), vocabulary))
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k].tokens, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[k].decoded) == (text or "").encode()


def test_encoding_many_pieces_takes_little_memory():
    """In a process of its own, as a worker that keeps this memory keeps it for all later tasks."""
    code = """if True:
        import re
        import numpy as np, pyarrow as pa
        from pharmaflow.llm import byte_bpe
        def used():
            return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) // 1024
        coder = byte_bpe.Coder(byte_bpe.read_vocabulary())
        before = used()
        for k in range(10):
            pieces = pa.array([b" piece%d" % (n * 7919) for n in range(k * 30_000, (k + 1) * 30_000)])
            tokens, ends = coder.encode(pieces, np.arange(30_000))
            assert len(ends) == 30_000 and ends[-1] == len(tokens)
        print(len(coder.known), used() - before)
    """
    run = subprocess.run([sys.executable, "-c", code], check=True, stdout=subprocess.PIPE,
                         cwd=Path(byte_bpe.__file__).parents[2])
    known, grown = map(int, run.stdout.split())
    assert known > 300_000 and grown < 80, grown


def test_near_duplicates_equal_brute_force(documents):
    base = [[DRAW.choice(VOCABULARY) + str(DRAW.randrange(40)) for _ in range(n)] for n in (4, 30, 80, 200, 200)]
    common = " ".join(f"shared{k}" for k in range(30))
    texts = []
    for w in base:
        for edits in (0, 0, 1, 1, 2, 3, 4):
            copy = list(w)
            for _ in range(edits):
                copy[DRAW.randrange(len(copy))] = "edit" + str(DRAW.random())
            texts.append(" ".join(copy))
    texts += [f"{common} {' '.join(DRAW.choices(base[3], k=12))}" for _ in range(60)] + ODD
    small = str.maketrans(dict(zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    sets = []
    for text in texts:
        w = words((text or "").translate(small))
        sets.append(set(zip(*[w[k:] for k in range(5)])) if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = collect(ngram_join.near_duplicates(documents(texts)))
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(texts))] == [
        (len(s), r) for s, r in zip(sets, root)]
    kept = ngram_join.keep_one_of_each(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == documents(["x"]).columns


def test_one_of_each_with_repeated_and_missing_ids(documents):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    a, b, c, d = texts
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (3, c), (None, c), (None, d), (None, d), (None, d + " end"), (4, None)]
    docs = documents([text for _, text in rows])
    ids = docs.sparkSession.createDataFrame([(k, new) for k, (new, _) in enumerate(rows)], "doc_id long, new long")
    docs = docs.join(ids, "doc_id").withColumn("doc_id", F.col("new")).drop("new")
    kept = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in ngram_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, "")], key=str)


def test_shards_keep_their_records(documents):
    texts = PROSE * 20 + ODD
    found = collect(sharding.shard_documents(documents(texts), [1.0] * 4))
    assert all(r.grown_shard in (r.shard, 4) for r in found.values())
    assert 0 < sum(r.grown_shard == 4 for r in found.values()) < len(texts) / 3
    for shard in range(4):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > len(texts) / 8
    assert all(found[k].text_crc32 == zlib.crc32((t or "").encode()) for k, t in enumerate(texts))


@pytest.mark.parametrize("source", [lambda k: f"s{k % 5}", lambda k: None if k % 3 else "b"])
def test_mix_meets_its_targets(documents, source):
    docs = documents(PROSE * 20 + ODD, source)
    sizes = source_mixing.document_sizes(docs).checkpoint()
    size = collect(sizes)
    rows = source_mixing.mix_sources(sizes).collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sources(sizes.repartition(7)).collect()))
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * size[r.doc_id]["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.target <= 2 * r.source_size + 1e-6
    longest = max(r["size"] for r in size.values())
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in size.values()))
    assert source_mixing.repeat_to_mix(docs).count() == sum(r.copies for r in rows)


def test_group_of_copies_near_the_limit_equals_brute_force(documents):
    draw = random.Random(9)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(80):  # two such copies have a similarity around 0.8
        copy = list(base)
        for at in draw.sample(range(150), draw.randrange(1, 5)):
            copy[at] = f"x{draw.random()}"
        texts.append(" ".join(copy[:draw.randrange(130, 151)]))
    sets = [{tuple(words(text)[k:k + 5]) for k in range(len(words(text)) - 4)} for text in texts]
    component = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = collect(ngram_join.near_duplicates(documents(texts)))
    assert [found[k].component_id for k in range(len(texts))] == component


def test_documents_only_meet_at_ngrams_early_in_both(spark):
    rows = [(1, 1, 90, 2, 1), (1, 2, 90, 15, 2), (1, 3, 100, 15, 3), (2, 1, 90, 11, 1), (2, 2, 90, 11, 2)]
    apart = spark.createDataFrame(rows, "shingle long, doc_id long, n int, at int, component long")
    # Document 2 has 14 n-grams before the first one: too many for a set as large as its own, or larger.
    assert sorted(map(tuple, ngram_join._meetings(apart).collect())) == [(1, 2, 90, 90, 11, 11), (1, 3, 90, 100, 2, 15)]


def test_documents_are_compared_with_the_centre_of_their_ngrams(spark):
    # Each of 40 copies has n-grams of its own before the shared ones, except document 0.
    rows = [(shingle, k, 100 - k % 5, shingle + 5 * (k > 0), k) for shingle in (1, 2, 3) for k in range(40)]
    apart = spark.createDataFrame(rows, "shingle long, doc_id long, n int, at int, component long")
    assert {(0, k) for k in range(1, 40)} <= set(map(tuple, ngram_join._neighbours(apart).collect()))
