"""Test article extraction from a page's highest-scoring region. Inline pages are synthetic."""

import html
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from staycast.llm.tables import read_corpus

PROSE = (
    "The river rose by two metres overnight and closed the old bridge to all traffic."
)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
PAGES = [
    (None, ""),
    ("", ""),
    ("just  words", "just words"),
    (f"<nav>{MENU}</nav><footer>{PROSE}</footer>", ""),
    ("<p>1 < 2 &amp; 3&nbsp;&gt; 2 &#x1F600;&lt;b&gt;", "1 < 2 & 3 > 2 😀<b>"),
    (
        "<p>one\n wo<b>r</b>d <a href='a>b'>link</a><br>next<P>last",
        "one word link\nnext\nlast",
    ),
    (f"<p>{PROSE}<script>if (a<b) x='</p>'</script><!-- <p>no --><style>p{{}}", PROSE),
    (f"<p>{PROSE}<a href='cut off", PROSE),
    (
        f"<header>Site</header><article><header><h1>Flood</h1></header><p>{PROSE}</p>"
        f"<aside>{MENU}</aside><div class='ad-slot'>Buy</div><p>More soon.</p></article>"
        f"<section id='comments'><article><p>{PROSE * 9}</p></article></section>",
        f"Flood\n{PROSE}\nMore soon.",
    ),
    (
        f"<div class='cookie'>{PROSE}</div><div class='has-sidebar'><div><p>{PROSE}<p>{PROSE}</div>"
        f"<div class='sidebar'>{MENU}</div><form><label>Your name</label></form><p hidden>No</div>",
        f"{PROSE}\n{PROSE}",
    ),
    (f"<form><nav>{MENU}</nav><main><p>{PROSE}</main></form>", PROSE),
    (
        f"<div class='x1'><p>{PROSE}</p></div><div class='x2'><h1>Flood</h1><p>{PROSE} {PROSE}</p>"
        f"{MENU}</div><div class='x3'><h3>Replies</h3><div><p>{PROSE}</p></div></div>",
        f"Flood\n{PROSE} {PROSE}",
    ),
    (
        f"<div class='content-sidebar-wrap'><div><h1>Flood</h1><p>{PROSE}</div>"
        f"<div class='sidebar'><p>{PROSE}</div></div>",
        f"Flood\n{PROSE}",
    ),
    ("<p>&#" + "9" * 5000 + "; </i>stray</p>", "\N{REPLACEMENT CHARACTER} stray"),
    (
        "<article><p>same size</p></article><article><p>also two</p></article>",
        "same size",
    ),
    (
        "<div>" * 30_000 + f"<p>{PROSE}</p>" * 5000 + "</b><!--" * 30_000,
        "\n".join([PROSE] * 5000),
    ),
]


def extract_article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
    )
    lines = [
        " ".join(html.unescape(re.sub("</?b>", "", block)).split()) for block in blocks
    ]
    return "\n".join(filter(None, lines))


@pytest.fixture(scope="module")
def pages(spark, medium_dir):
    return read_corpus(spark, medium_dir, "pages")


@pytest.fixture(scope="module")
def weights(pages):
    return fit_token_weights(label_by_markup(pages.filter("page_id % 2 = 0")))


def test_max_subarray_matches_brute_force():
    for seed in range(300):
        scores = random.Random(seed).choices(range(-3, 4), k=seed % 15)
        sums = [
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ]
        assert sum(scores[slice(*find_max_subarray(scores))]) == max([0, *sums])


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (weights.weight(name) > 0) == name.startswith("word") for name in weights.counts
    )
    assert weights.weight("tag article") < -5 < -0.1 < weights.weight("tag p")


def test_handles_edge_case_pages(documents, weights):
    rows = extract_main_text(
        documents([page for page, _ in PAGES * 2]), weights, "text"
    ).collect()
    assert [row.text for row in sorted(rows)] == [expected for _, expected in PAGES * 2]


def test_fitted_weights_remove_boilerplate_without_markup_hints(table):
    boilerplate = f"<table><tr><td>{PROSE}</td></tr></table>"
    content = f"<p>{PROSE}</p>"
    row = (
        boilerplate + content + boilerplate,
        len(boilerplate),
        len(boilerplate + content),
    )
    labelled = table(
        "html string, content_start int, content_end int", [row] * 20 + [(None,) * 3]
    )
    assert extract_main_text(labelled, TokenWeights()).first().text != PROSE
    assert (
        extract_main_text(labelled, fit_token_weights(labelled)).first().text == PROSE
    )
    assert fit_token_weights(labelled.limit(0)) == TokenWeights()


def test_extracts_held_out_pages_without_article_tags(pages, weights):
    unmarked = pages.withColumn(
        "unmarked", F.regexp_replace("html", "article>", "div>")
    )
    rows = extract_main_text(
        unmarked.filter("page_id % 2 = 1"), weights, "unmarked"
    ).collect()
    assert rows and all(row.text == extract_article(row.html) for row in rows)


def test_query_extracts_every_article(spark, medium_dir, pages):
    articles = [
        (row.page_id, row.url, extract_article(row.html))
        for row in sorted(pages.collect())
    ]
    expected = [(*row, len(row[2])) for row in articles]
    assert sorted(queries.page_main_texts(spark, medium_dir).collect()) == expected
