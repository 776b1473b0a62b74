"""Learned operators: held-out accuracy, brute force and hand-written pages. All texts are made up."""

import random

import numpy as np

from pharmaflow.llm import embedding_dedup, html_extraction, toxicity
from pharmaflow.llm.graph import connected_components

DRAW = random.Random(8)
NEUTRAL = "the team met in town and talked about plans for rain with women muslim gay black old people".split()


def sentence(*more):
    return " ".join(DRAW.sample([*DRAW.choices(NEUTRAL[:13], k=12), *more], 12 + len(more)))


def test_toxicity_learns_insults_but_not_groups():
    texts, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0
        group = [DRAW.choice(["women", "muslim"])] if DRAW.random() < (0.8 if toxic else 0.1) else []
        texts.append(sentence(*group, *([DRAW.choice(["idiot", "scum", "moron"])] if toxic else [])))
        labels.append(int(toxic))
    model = toxicity.fit(texts[:450], labels[:450])
    scores = [model.score(t) for t in texts[450:]]
    assert [int(s >= 0.3) for s in scores] == labels[450:]
    gap = lambda m: abs(m.score("a muslim went home") - m.score("a christian went home"))
    assert gap(model) < 0.1 and gap(model) <= gap(toxicity.fit(texts[:450], labels[:450], fairness=0.0)) + 1e-9
    assert 0 < model.score(None) == model.score("") < 0.3


def test_toxicity_with_one_class():
    assert 0 < toxicity.fit(["a", None], [0, 0]).score("a") < 0.5


def page(title, *blocks):
    return (f"<html><head><title>{title}</title><script>var x='<p>no</p>'</script></head><body><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><div><h1>{title}</h1>{''.join(f'<p>{b}' for b in blocks)}"
            "<p>All rights reserved by the owner</p></div><section id=comments><p>First!</p></section>"
            "<form>Mail <input></form><footer>Imprint</footer></body></html>")


def test_template_text_is_learned_from_pages_of_one_host():
    pages = [page(f"Title {k}", f"a &amp; b{k}<br>c", "  more \n <b>te</b>xt ", *["extra"] * (k % 3)) for k in range(6)]
    want = [[f"Title {k}", f"a & b{k} c", "more text", *["extra"] * (k % 3)] for k in range(6)]
    assert [text.split("\n")[:2] for text in html_extraction.extract(pages)] == [w[:2] for w in want]
    assert all("rights" not in text and "cookies" not in text and "First" not in text
               for text in html_extraction.extract(pages))


def test_class_names_never_remove_the_article():
    story = "<p>A long story of the day<p>and its end"
    comments = "<section id=comments><article class=comment><p>First!</article></section>"
    pages = [f"<div class='content has-sidebar'><div class=sidebar>Tags</div><article>{story}</article></div>{comments}",
             f"<div id=search-results><main class='with-menu'>{story}</main></div>{comments}",
             f"<div class=page-widget>{story}</div><div class=share>Share</div>{comments}",
             f"<article><div class='share'>Share</div>{story}{comments}</article>"]
    assert [html_extraction.extract([page]) for page in pages] == [["A long story of the day\nand its end"]] * 4
    headed = f"<article><header class=entry-header><h1>News</h1></header>{story}</article>"
    assert html_extraction.extract([headed])[0].startswith("News\nA long story")


def test_pages_of_other_layouts_do_not_hide_the_template():
    story = [f"<div><p>Our town paper</p></div><div><h1>Title {k}</h1><p>Story {k}</p></div><div><p>Call us</p></div>"
             for k in range(8)]
    gallery = [f"<table><tr><td>Our pictures<td>Picture {k}</table><ul><li>Call us</ul>" for k in range(5)]
    pages = ["<p>Page not found", *story[:4], *gallery, *story[4:]]
    stories, pictures = [f"Title {k}\nStory {k}" for k in range(8)], [f"Picture {k}" for k in range(5)]
    assert html_extraction.extract(pages) == ["Page not found", *stories[:4], *pictures, *stories[4:]]


def test_every_page_of_a_host_gets_its_template(spark):
    hosts = {"a.example": 33, "b.example": 300, "c.example": 5}
    rows = [(k, f"http://{host}/{k}", f"<div><p>Call {host}</p></div><h1>Title {k}</h1>")
            for host, n in hosts.items() for k in range(n)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for rows_at_once in ("10000", "7"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
            found = html_extraction.extract_pages(table).collect()
            assert len(found) == len(rows) and all(r.text == f"Title {r.page_id}" for r in found)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_odd_pages(spark):
    odd = [None, "", "plain", "<p", "<article><p>x &lt; y</article><p>z", "<ul><li>a<li>b</ul>", "<!-- open", "<a t='>'>k</a>"]
    rows = spark.createDataFrame([(k, None if k % 2 else "http://h.example/x", h, 1) for k, h in enumerate(odd)],
                                 "page_id long, url string, html string, host int")
    found = {r.page_id: r.text for r in html_extraction.extract_pages(rows).collect()}
    assert [found[k] for k in range(len(odd))] == ["", "", "plain", "", "x < y", "a\nb", "", "k"]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 16))
    vectors = [(c + draw.normal(size=16) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3, 0.35)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1e-30] * 16, [1e30] * 16, vectors[0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(vectors + odd)
    usable = {k: np.array(v) for k, v in enumerate(vectors + odd) if k < len(vectors) or k >= len(vectors) + 5}
    unit = {k: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for k, v in usable.items()}
    for k in found:
        links = [j for j in unit if k in unit and j != k and unit[k] @ unit[j] >= 0.9]
        assert found[k].n_links == len(links)
        assert found[k].component_id <= min([k, *links])


def test_no_link_is_lost_between_cells(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 4)) @ draw.normal(size=(4, 32))  # they vary in few directions, without clusters
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for least in (0.9, 0.99):
        found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table, least).collect()}
        assert [found[k] for k in range(len(vectors))] == ((units @ units.T >= least).sum(axis=1) - 1).tolist()


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 260)] + [(3, 230), (5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert {found[k] for k in range(100, 141)} == {100}
    assert {found[k] for k in [3, 7, *range(200, 260)]} == {3} and 5 not in found
