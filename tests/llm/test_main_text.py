"""Extraction of main texts from small made-up pages, and the minimum cut behind it."""

from __future__ import annotations

import random

import numpy as np

from payscreen.llm import main_text

ARTICLE = "<article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b>\n words.<br>Next line.<p>Second &eacute;&#8364; one.<p>Oh.</article>"
PAGE = (
    '<!DOCTYPE html><html><head><title>Not me</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>'
    '<header>Site name</header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>'
    f'<!-- <article>no</article> --><div class="ad">Buy this now.</div>{ARTICLE}<aside>See also</aside><form>Name <input> <button>Go</button></form>'
    '<section id="comments"><p>I am a reader and I like this article a lot.</p></section><footer>&copy; us</footer></body></html>'
)
TEXT = "A title & more\nFirst bold words. Next line.\nSecond é€ one.\nOh."


def plain_page(i):
    """A page whose markup names none of its parts."""
    body = "".join(f"<p>Here is sentence {n} of text {i}, which goes on, as prose does.</p>" for n in range(4))
    links = "".join(f'<li><a href="/{n}">Part {n}</a></li>' for n in range(6))
    return f"<html><body><div><ul>{links}</ul></div><div>{body}</div><div><ul>{links}</ul></div></body></html>"


def test_pages_give_their_articles(spark):
    odd = [None, "", "   ", "<p", "no markup at all", "<script>never closed", PAGE[: PAGE.index("<footer>") + 12], "<div>" * 3000 + "deep"]
    rows = [(i, p, "x") for i, p in enumerate([PAGE, *odd, PAGE, *(plain_page(i) for i in range(5)), *(PAGE.replace("First", f"Number {i}") for i in range(20))])]
    pages = spark.createDataFrame(rows, "page_id int, html string, main_text string")
    weights = main_text.train(pages)
    out = {r.page.page_id: r.main_text for r in main_text.main_text(pages, weights).collect()}
    assert len(out) == len(rows) and out[0] == out[len(odd) + 1] == out[7] == TEXT
    assert [out[i] for i in (1, 2, 3)] == ["", "", ""] and out[6] == ""
    for i in range(5):
        text = out[len(odd) + 2 + i]
        assert text.count("\n") == 3 and "Part" not in text and f"text {i}," in text


def test_without_pages_nothing_is_learned(spark):
    none = spark.createDataFrame([], "page_id int, html string")
    assert not main_text.train(none).any()
    assert main_text.main_text(none, main_text.train(none)).count() == 0


def test_the_cut_is_the_cheapest_labelling():
    draw = random.Random(1)
    for _ in range(400):
        n = draw.randint(1, 7)
        costs = [draw.choice([-3, -1, 0, 1, 2, 4.5]) for _ in range(n)]
        edges = {(a, b): draw.choice([0.5, 1, 2]) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.5}
        price = lambda own: sum(-c for c, x in zip(costs, own, strict=True) if x) + sum(w for (a, b), w in edges.items() if own[a] != own[b])
        best = min(price([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert np.isclose(price(main_text.minimum_cut(costs, edges)), best)
