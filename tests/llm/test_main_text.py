"""Tests for main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm.corpus import read_pages
from clicksieve.llm.dom import parse
from clicksieve.llm.main_text import Forest, extract_main_text, fit_content_model
from clicksieve.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_sample_rows,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose overnight and by morning the lower meadows lay under a foot of brown water."
LAST_PARAGRAPH = "Nobody was hurt, though the ferry will not run again until the landing stage has been repaired."
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{LAST_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{LAST_PARAGRAPH}</p>"
COMMENT_TEXT = (
    "I have lived here for forty years and have never seen anything like it, and somebody ought to act. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'

LAYOUTS = [
    f"""<header><h1>The Gazette</h1><nav>{MENU}</nav></header><main><article><h1>Flood</h1>{BODY}<footer>Filed under
    weather</footer></article><section id="comments"><h2>2 replies</h2><article><p>{COMMENT_TEXT}</p></article>
    <article><p>{COMMENT_TEXT}</p></article></section></main><aside><p>{COMMENT_TEXT}</p></aside><footer><p>{COMMENT_TEXT}</p></footer>""",
    f"""<body class="single has-sidebar"><div id="cookieBanner"><p>{COMMENT_TEXT}</p><button>OK</button></div>
    <div class="content-sidebar-wrap"><div class="post tag-social"><h1 class="entry-title">Flood</h1>
    <div class="entry-content"><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy boots today</div><p>Yes.</p><p>{LAST_PARAGRAPH}</p></div>
    <div class="share"><a href="#">Share</a></div></div><div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    f"""<div class="x1">{MENU}</div><div class="x2"><div class="x3"><h1>Flood</h1>{BODY}</div><div class="x4">
    <div class="x5"><div class="x6">Ann</div><p>{COMMENT_TEXT}</p></div><div class="x5"><div class="x6">Bo</div><p>{COMMENT_TEXT}</p>
    </div></div></div><div class="x7">All rights reserved. <a href="/terms">Terms</a></div>""",
    f"""<table><tr><td colspan=2><b>The Gazette</b><tr><td>{MENU}<td><h2>Flood</h2>{BODY}
    <tr><td colspan=2>Copyright The Gazette</table>""",
    f"""<form id="page"><div role="navigation">{MENU}</div><div role="main"><h1>Flood</h1>{BODY}
    <p hidden>{COMMENT_TEXT}</p><div style="display: none">{COMMENT_TEXT}</div></div><div role="contentinfo">Imprint</div></form>""",
    f"<h1>Flood</h1>{BODY}",
    f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><aside>{COMMENT_TEXT}</aside><p>Yes.</p><p>{LAST_PARAGRAPH}</p>
    <form><p>Get our letter every morning</p><input></form></article><div><p>{COMMENT_TEXT}</p></div>""",
    f"""<div>{MENU}</div><div><div><h3>About</h3><p>{COMMENT_TEXT}</p>{MENU}</div>
    <div><h1>Flood</h1><div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{LAST_PARAGRAPH}</div></div></div></div>""",
    f"""<main><h1>Flood</h1><section>{BODY}</section><section><h2>Comments (1)</h2><p>{COMMENT_TEXT}</p></section></main>""",
    f"""<article><h1>Flood</h1>{BODY}</article><article><h2><a href="/x">Drought</a></h2><p>{COMMENT_TEXT}</p></article>""",
    f"""<article><h2><a href="/x">Drought</a></h2><p>{COMMENT_TEXT}</p></article>""" * 3
    + f"<div><h1>Flood</h1>{BODY}</div>",
    f"""<div class="layout-sidebar"><div><h1>Flood</h1>{BODY}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>
    <div id="comments"><p>{COMMENT_TEXT * 9}</p></div>""",
    f"""<article><h1>Flood</h1>{BODY}<div><p>Get our letter every morning</p><input type="email"></div></article>""",
    f"""<div><h1>Flood</h1>{BODY}<div class="werbung">Buy boots</div><div id="commentaires">{COMMENT_TEXT}</div></div>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, model, html_pages: list[str | None]) -> list[str]:
    rows = [(page_id, None, html) for page_id, html in enumerate(html_pages)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return [
        text
        for _, text in sorted(
            collect_by_id(extract_main_text(pages, model), "text").items()
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</B> c<p>d<br>e\n\tf", ["ab c", "d e f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy 1 < 2 &nope;",
            ["<p> &amp; é🙂 © 1 < 2 &nope;"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        ("<div>a<div>b</div>c</span></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<svg><title>no</title><path/></svg><select><option>no</select><span hidden>no</span>b",
            ["ab"],
        ),
        ("<p>cut off <a href='", ["cut off"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse(html).nodes if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [0, 0, 1, 1, 0, 4, 5]
    edge_kinds = [0, 1, 2, 3, 0, 1, 2]
    trees = pa.table(
        {
            "parents": [[0], parents],
            "depths": [[0], [0, 1, 2, 2, 1, 2, 3]],
            "edge_kinds": [[0], edge_kinds],
        }
    )
    unary_scores = rng.normal(size=7)
    pairwise_scores = rng.normal(size=(4, 2, 2))
    assignments = np.array(list(product((0, 1), repeat=7)))
    edge_score_sums = sum(
        pairwise_scores[
            edge_kinds[node], assignments[:, parents[node]], assignments[:, node]
        ]
        for node in range(1, 7)
    )
    weights = np.exp(assignments @ unary_scores + edge_score_sums)
    actual = Forest.of(trees).marginals(np.append(0, unary_scores), pairwise_scores)
    assert actual.nodes[:, 1] == pytest.approx(
        [0.5, *(weights @ assignments / weights.sum())]
    )
    assert actual.edges[7, 1, 1] == pytest.approx(
        weights @ (assignments[:, 5] * assignments[:, 6]) / weights.sum()
    )
    assert actual.log_partition == pytest.approx(np.log(2 * weights.sum()))


def test_extracts_article_from_handwritten_layouts(spark, model):
    pages = [
        f"<html><head><title>Flood - The Gazette</title></head>{layout}"
        for layout in LAYOUTS
    ]
    assert extract_texts(spark, model, pages) == [ARTICLE] * len(pages)


def test_extracts_single_short_line_as_main_text(spark, model):
    templates = [
        "{}",
        "<p>{}",
        "<div>{}</div>",
        "<article><h1>{}</h1></article>",
        "<nav>Home</nav><main>{}</main>",
    ]
    assert (
        extract_texts(
            spark, model, [template.format("Closed today") for template in templates]
        )
        == ["Closed today"] * 5
    )


def test_held_out_accuracy(spark, model):
    pages = generate_synthetic_pages(spark, 300, seed=1).collect()
    texts = extract_texts(spark, model, [page["html"] for page in pages])
    actual = set("\n".join(texts).split("\n"))
    expected = {line for page in pages for line in page["text"].split("\n")}
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_handles_malformed_deeply_nested_and_long_pages(spark, model):
    edge_case_pages = [
        "<a " * 50_000,
        "<!--" * 50_000,
        "</b>" * 50_000,
        "<![x",
        f"<nav>&#{'9' * 5000};",
        "<nav>Home</nav>",
    ]
    nested_page = "<div>" * 5000 + f"<h1>Flood</h1>{BODY}"
    long_page = f"<article>{BODY * 4000}</article>"
    texts = extract_texts(
        spark, model, [*EDGE_CASE_TEXTS[:4], *edge_case_pages, nested_page, long_page]
    )
    assert texts == [""] * 10 + [
        ARTICLE,
        "\n".join([FIRST_PARAGRAPH, "Yes.", LAST_PARAGRAPH] * 4000),
    ]


def test_handles_duplicate_rows_and_empty_input(spark, model):
    pages = spark.createDataFrame(
        [(None, "u", LAYOUTS[0])] * 2, "page_id long, url string, html string"
    )
    assert [row["text"] for row in extract_main_text(pages, model).collect()] == [
        ARTICLE
    ] * 2
    assert extract_texts(spark, model, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, samples, model):
    expected = {}
    for page in read_sample_rows(samples / "sf0.1", "pages"):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    assert (
        collect_by_id(
            extract_main_text(read_pages(spark, str(samples / "sf0.1")), model), "text"
        )
        == expected
    )
