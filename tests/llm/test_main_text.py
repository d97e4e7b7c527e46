"""Accuracy on layouts that training hasn't seen, hand-written pages, and odd rows."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from tidewater.llm.main_text import _chances, article_model, extract_main_text, page_blocks, page_texts
from tidewater.llm.page_layouts import labelled_pages

# Made up for the test.
PAGES = {
    """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body><nav><ul><li><a href="/a">Home</a>
    </li></ul></nav><div class="ad">Buy this great thing now, it is the best of all.</div><article><h1>A title</h1><p><b>One &amp; two,
    three&#33;<br>four.<br><p>Short.</p><div class="comments"><p>I like this very much, thank you.</p></div></article><footer>&copy; Site</footer>""":
        "A title\n\nOne & two, three! four.\n\nShort.",
    "<body><main><p>First <i>and</i> only one, long enough to read.</p></main><aside><p>Other things to read here.</p></aside>": "First and only one, long enough to read.",
    "": "", None: "", "<p": "", "<nav><a href='x'>Menu</a></nav>": "",
}


@pytest.fixture(scope="module")
def model():
    return article_model()


def test_unseen_layouts(model):
    right = total = 0
    for html, labels in labelled_pages(200, seed=99):
        kept = set(model.article_blocks(page_blocks(html)))
        right += sum((k in kept) == bool(label) for k, label in enumerate(labels))
        total += len(labels)
    assert right / total > 0.97


def test_pages(spark, model):
    rows = [(k, None, html, "x") for k, html in enumerate(PAGES)] * 2
    got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"), model).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == dict(enumerate(PAGES.values()))
    assert all(r.n_chars == len(r.text) for r in got)


MARKS = ["", ' class="page"', ' class="container"', ' class="prose"', ' class="col2"', ' class="td-wrap"', ' class="mw-parser-output"', ' id="primary"',
         ' class="article"', ' class="text"']


@pytest.mark.parametrize("frame", ["{}", "<div><div class='inner'>{}</div></div>", "<div class='row'>{}<div class='sidebar'><p>Read this one too.</p></div></div>"])
def test_articles_in_plain_containers(model, frame):
    """Pages made up for the test, in the style of common site software."""
    paragraphs = ["The river rose for three days before the bridge was closed to all traffic.", "Nobody was hurt, the council said.",
                  "Repairs will take until spring, and a ferry runs every hour until then, free of charge for people who live nearby."]
    for mark in MARKS:
        article = f"<div{mark}><h1>High water</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>"
        page = ("<html><head><title>T</title></head><body><ul class='menu'><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
                + frame.format(article) + "<div class='footer'><p>All rights reserved.</p></div></body></html>")
        blocks = page_blocks(page)
        assert [blocks[k].text for k in model.article_blocks(blocks)] == ["High water", *paragraphs], mark


def test_empty_table_and_long_page(spark, model):
    schema = "page_id bigint, url string, html string"
    assert extract_main_text(spark.createDataFrame([], schema), model).collect() == []
    long = "A long text goes on and on. " * 20_000
    got = extract_main_text(spark.createDataFrame([(1, "u", f"<article><p>{long}</p></article>")], schema), model).first()
    assert got.text == long.strip() and got.n_chars == len(long) - 1


def test_head_without_end_tag():
    # Made up for the test.
    head = "<html><head><meta charset='utf-8'><title>T</title><style>p{}</style>\n<noscript><div>No script</div></noscript>"
    texts = lambda html: [b.text for b in page_blocks(html)]
    for first in ("<p>One", "<div><p>One</div>", "<header><h1>One</h1></header>", "<span>One</span>", "One", "</head><p>One", "<body><p>One"):
        assert texts(f"{head}{first}<p>Two</p><ul><li>Three</ul></html>") == ["One", "Two", "Three"], first


def test_table(spark, sf_small):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    for r in page_texts(spark, sf_small).collect():
        inside = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1]
        assert r.text == "\n\n".join(b.text for b in page_blocks(inside))


def test_viterbi_and_chances_equal_all_paths(model):
    rng = np.random.default_rng(4)
    scores, start, pairs = rng.normal(size=5), 0.3, rng.normal(size=(2, 2))
    paths = list(itertools.product((0, 1), repeat=5))
    value = lambda p: start * p[0] + sum(s for s, y in zip(scores, p) if y) + sum(pairs[a, b] for a, b in zip(p, p[1:]))
    odds = np.exp([value(p) for p in paths])
    chance, both = _chances(scores, start, pairs)
    assert chance == pytest.approx(odds @ np.array(paths) / odds.sum()) and both.sum() == pytest.approx(4)
