"""Main text of web pages; all pages here are made up for the tests."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest

from trackwise.llm import pages

TRAINING = [f"""<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="ad">Buy {i}
now</div><article><h1>News</h1><p>{'word ' * (5 + i)}</p><p>Short.</p></article><div>Thanks to all our
readers</div></body></html>""" for i in range(12)]

PAGES = {
    # Boxes by class, id and element around blocks of a page without marks.
    """<html><body class="has-sidebar"><header><h1>My site</h1></header><div id="topMenu">Home News
    </div><div class="cookie-notice">We use cookies to make this work.</div><div class="wrap">
    <h1>Heading</h1><div>First part &amp; more &lt;b&gt;, with <em>em</em>phasis.</div>
    <div class="ad box">Buy now!</div><ul><li>One item of the list<li>Two items of it</ul></div>
    <div id="comments"><p>A long reader comment with very many words that goes on and on.</p></div>
    <form><label>Your name</label></form></body></html>""":
        "Heading\nFirst part & more <b>, with emphasis.\nOne item of the list\nTwo items of it",
    "<article><header><h1>T</h1></header><p>Body<script>var x = '<p>';</script>text<br>two</p>"
    "<section class=comments><article><p>one two three four</p></article></section></article>":
        "T\nBodytext two",
    "<p class='ad'>buy<p>Real text": "Real text",
    "<div class='ad'>never closed<p>Real text": "Real text",
    "only text &eacute;&nbsp; here": "only text é here",
    "a <a title='x>y' href=z>link</a> < b <!-- c <p> --> d": "a link < b d",
    "<p>kept <!-- never closed <p>hidden": "kept",
    "<nav>menu</nav>": "",
    "": "",
}


@pytest.fixture(scope="module")
def costs():
    return pages.learn_costs(TRAINING)


@pytest.mark.parametrize("html", PAGES)
def test_made_up_pages(html, costs):
    assert pages.article_text(html, costs) == PAGES[html]


def test_costs_are_learned(costs):
    assert costs["p"] < 0.1 and costs["h1"] < 0.1 and costs["div"] > 0.5
    # The marked article wins although more words stand beside it.
    assert pages.article_text(TRAINING[0], costs).endswith("Short.")
    assert pages.learn_costs([]) == {} and pages.learn_costs(["<p>x"]) == {}


@pytest.mark.parametrize("cost, words, found", [
    ([0, 9, 1], [3, 2, 2], (0, 0)), ([0, 1, 9], [3, 2, 20], (2, 2)), ([5, 1, 1], [3, 2, 2], (0, 2)),
    ([1, 1], [0, 0], (0, -1)), ([], [], (0, -1))])
def test_best_stretch(cost, words, found):
    assert pages.best_stretch(cost, words) == found


def test_best_stretch_against_all_stretches():
    import random
    r = random.Random(5)
    for _ in range(200):
        n = r.randint(1, 9)
        cost, words = [r.randint(0, 4) for _ in range(n)], [r.randint(0, 5) for _ in range(n)]
        every = {(i, j): sum(words[i:j + 1]) - sum(cost[i + 1:j + 1])
                 for i in range(n) for j in range(i, n)}
        low, high = pages.best_stretch(cost, words)
        assert (every[low, high] if high >= low else 0) == max(every.values())


@pytest.mark.parametrize("piece", ['<a "', "<i>", "<!--", "<p x='", "<script>", "<i class=ad>", '="<p'])
def test_broken_markup_takes_linear_time(piece):
    started = time.monotonic()
    pages.article_text(piece * 100_000 + "</div>" * 1000, {})
    assert time.monotonic() - started < 20


def test_registered_pages(spark, sf0001):
    found = {r.page_id: r for r in pages.page_texts(spark, sf0001).collect()}
    rows = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    assert len(found) == len(rows)
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " ")))
        text = "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))
        r = found[row.page_id]
        assert (r.url, r.text, r.n_chars) == (row.url, text, len(text))


def test_rows_and_columns_are_kept(spark, costs):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "<p>x y</p>", None)],
                               "page_id long, html string, text string")
    found = pages.with_main_text(df, costs, "text_")
    assert found.columns == ["page_id", "html", "text", "text_"]
    assert sorted(r.text_ for r in found.collect()) == ["", "", "x y"]
    assert pages.with_main_text(df.where("false"), costs, "t").count() == 0
    assert pages.page_costs(df) == {}
