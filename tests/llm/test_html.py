"""Main texts of pages made up for the test, with and without markup that names the content."""

from __future__ import annotations

import random
import time

from ratingflow.llm.html import best_region, extract_text, labelled_pages, learn_weights, main_text

WORDS = "It was a calm day, and the river ran slowly past the old mill. "
MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(9)) + "</ul></nav>"
FOOTER = "<footer>&copy; 2024 All rights reserved</footer></body></html>"
LABELLED = [
    f"<html><head><title>T</title></head><body>{MENU}<div class=top>Top of page</div><article><h1>Title {i}</h1>"
    + f"<p>{WORDS * 4}</p><p>{WORDS}</p>" * 5 + f"</article><div>Contact us</div>{FOOTER}"
    for i in range(30)
]
WEIGHTS = learn_weights(LABELLED)


def test_weights():
    assert WEIGHTS[""] > 0
    assert all(weight < 0 for tag, weight in WEIGHTS.items() if tag)
    assert WEIGHTS["li"] < WEIGHTS["p"]


def test_article_alone():
    page = (
        f"<!DOCTYPE html><html><head><style>p{{}}</style><script>var t='</p>';</script></head><body>{MENU}<!-- ad <p>x</p> -->"
        f"<div class='ad'>{WORDS * 3}</div><article><h1>Caf&eacute; &amp; bar</h1><p>One\n  <b>bo</b>ld<br>line &lt;p&gt;"
        f"<p>{WORDS}</p><aside>{WORDS}</aside><form>Your name</form><p>End.</p></article>"
        f"<section id='comments'><p>{WORDS * 9}</p></section>{FOOTER}"
    )
    assert main_text(page, WEIGHTS) == f"Café & bar One bold line <p> {WORDS}End."


def test_content_without_markup():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(20))
    page = f"<body><ul>{links}</ul><div><h1>A title here</h1><p>{WORDS * 5}</p><p>{WORDS * 5}</p></div><ul>{links}</ul></body>"
    assert main_text(page, WEIGHTS) == f"A title here {WORDS * 10}".strip()


def test_head_without_end_tag():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>Not this</title><style>p{}</style><link rel=icon href=x>"
    for start in ("<body>", "", "</head><body>"):
        assert main_text(f"{head}{start}<article><p>{WORDS}</p></article>", WEIGHTS) == WORDS.strip()


def test_self_closed_drawing():
    for drawing in ("<svg class='i'/>", "<svg><text>no</text></svg>", "<svg-icon name=i></svg-icon>"):
        page = f"<article><p>One {drawing} two</p><p>{WORDS}</p><svg><path/></svg><p>End.</p></article>"
        assert main_text(page, WEIGHTS) == f"One two {WORDS}End."


def test_names_within_the_article():
    parts = [
        "<h2 id='related-work' class='share'>Related work</h2>", f"<section id='social-history'><p>{WORDS}</p></section>",
        f"<p class='share-price' id='notice'>{WORDS}</p><section class='share-price' id='search'><p>{WORDS}</p></section>", "<figure><img src=x><figcaption>A caption</figcaption></figure>",
        "<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds.</p>",
    ]
    page = f"<body>{MENU}<article><p>{WORDS}</p>{''.join(parts)}<div class='big share'>Share</div><p>{WORDS}</p></article>{FOOTER}"
    assert main_text(page, WEIGHTS) == f"{WORDS}Related work {WORDS * 3}A caption So x = 2 holds. {WORDS}".strip()
    page = page.replace("article>", "div>")
    assert f"Related work {WORDS}" in main_text(page, WEIGHTS)


def test_odd_pages_in_spark(spark):
    html = [None, "", "   ", "<", "<<<>>>", "plain text alone", "<p>a &nbsp; b", "<nav>menu", "<article>x <b", "<!-- open", "<script>x"]
    pages = spark.createDataFrame([(i, "u", h, "old") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages, WEIGHTS).collect()}
    assert found == dict(enumerate(["", "", "", "<", "<<<>>>", "plain text alone", "a b", "", "x <b", "", ""]))
    assert labelled_pages(pages) == ["<article>x <b"]
    assert extract_text(pages.where("false"), WEIGHTS).count() == 0


def test_time_is_linear():
    start = time.perf_counter()
    for part in ("<", "<a '", "<!--", "<script>", "<div>", "</p>", '<a b="<'):
        main_text(part * 100_000, WEIGHTS)
    assert time.perf_counter() - start < 20


def test_best_region_against_all_regions():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.5, 0, 1, 2]) for _ in range(rng.randrange(12))]
        sums = {(i, j): sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)} | {(0, 0): 0}
        assert sums[best_region(scores)] == max(sums.values())


def test_short_blocks_at_either_end():
    items = "<ul><li>Two eggs</li><li>Milk</li></ul>"
    table = "<table><tr><th>Day<th>Rain</tr><tr><td>Monday<td>3 mm</tr></table>"
    short = "<p>One.</p><p>Two.</p><p>Three.</p>"
    texts = {items: "Two eggs Milk", table: "Day Rain Monday 3 mm", short: "One. Two. Three."}
    for element in ("article", "main", "div"):
        for start, first in texts.items():
            for end, last in texts.items():
                page = (
                    f"<body>{MENU}<{element}>{start}<p>{WORDS * 5}</p><aside>{WORDS}</aside><p>{WORDS * 5}</p>{end}</{element}>"
                    f"<div id='comments'><p>{WORDS * 3}</p></div>{FOOTER}"
                )
                assert main_text(page, WEIGHTS) == f"{first} {WORDS * 10}{last}"
