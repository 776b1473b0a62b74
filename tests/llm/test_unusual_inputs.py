"""Deep pages, shared headings, many secrets in one text, vectors of several lengths. All texts and keys are made up."""

import random
import re

import numpy as np

from pharmaflow.llm import embedding_dedup, html_extraction, secret_scan


def test_deeply_nested_pages_keep_their_texts():
    for tag in ("div", "ul><li", "blockquote", "span", "table><tr><td", "article", "main"):
        close = "".join(f"</{t}>" for t in reversed(tag.split("><")))
        pages = [f"<p>above</p><article>{f'<{tag}>' * 10_000}<p>deep {k}</p> inside {k} {close * 10_000}<p>end {k}</p></article>"
                 for k in range(6)]
        assert html_extraction.extract(pages) == [f"deep {k}\ninside {k}\nend {k}" for k in range(6)], tag
    assert html_extraction.extract(["<div>" * 5_000 + "menu<article>a<p>b"]) == ["a\nb"]


def test_shared_headings_and_equal_paragraphs_stay():
    pages = [f"<div>Call us</div><article><h1>Title {k}</h1><h2>Summary</h2><p>Story {k}</p><p>Call us</p><h2>Sources</h2>"
             f"<ul><li>Book {k}</ul></article>" if k == 3 else
             f"<div>Call us</div><article><h1>Title {k}</h1><h2>Summary</h2><p>Story {k}</p><h2>Sources</h2>"
             f"<ul><li>Book {k}</ul></article>" for k in range(8)]
    want = [f"Title {k}\nSummary\nStory {k}\n{'Call us' + chr(10) if k == 3 else ''}Sources\nBook {k}" for k in range(8)]
    assert html_extraction.extract(pages) == want


def base_spans(text):
    """Start, kind and end of the basic kinds of secret, in plain Python."""
    assign = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_equal_plain_python_in_random_texts(spark):
    draw = random.Random(4)
    parts = ["password", "TOKEN", "api_key", "apikey", ":", "=", " ", "'", '"', "abc123", "x", "é😀", "\n", "AKIA",
             "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "secret=", "hunter22"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)] + ["".join(draw.choices(parts, k=5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = secret_scan.BASE_RULES
    found = secret_scan.join_findings(docs, secret_scan.scan_new_blobs(docs, rules=rules), rules).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.start, s.rank, s.end, s.kind) for s in row.spans] == base_spans(row.file.text)


def test_very_many_secrets_in_one_text(spark):
    text = "é token=abcdef1 " * 32_000
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    spans = secret_scan.join_findings(docs, secret_scan.scan_new_blobs(docs)).first().spans
    assert [s.start for s in spans] == [2 + 16 * k for k in range(32_000)]
    fewer = docs.withColumn("text", docs.text.substr(1, 16 * 4_000))
    assert secret_scan.mask_secrets(fewer).first().text == "é [secret] " * 4_000


def test_private_keys_end_at_their_last_line(spark):
    head, tail = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["Ab1+" * 16] * 20 + ["Zz9="])
    texts = [f"a {head}\n{body}\n{tail}\nPlain words follow", f"a {head} is the first line of a key",
             f"a {head}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{tail} and more",
             f"a {head}\n{'Ab1+' * 16}\nThe rest is missing"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert [masked[k] for k in range(4)] == ["a [secret]\nPlain words follow", "a [secret] is the first line of a key",
                                             "a [secret] and more", "a [secret]\nThe rest is missing"]


def test_vectors_of_each_length_link_among_themselves(spark):
    draw = np.random.default_rng(6)
    vectors = [c + draw.normal(size=n) * s for n, groups in ((16, 30), (3, 12), (40, 5))
               for c in draw.normal(size=(groups, n)) for s in (0, 0.1, 0.3, 0.35)]
    order = draw.permutation(len(vectors))
    vectors = [vectors[k] / np.linalg.norm(vectors[k]) for k in order]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = [[j for j, w in enumerate(vectors) if j != k and len(v) == len(w) and v @ w >= 0.9] for k, v in enumerate(vectors)]
    first = list(range(len(vectors)))
    for _ in vectors:
        first = [min([first[k], *(first[j] for j in near)]) for k, near in enumerate(links)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert [found[k] for k in range(len(vectors))] == [(len(near), first[k]) for k, near in enumerate(links)]
