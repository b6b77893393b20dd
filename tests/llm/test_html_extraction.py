"""Test sum-product against brute-force enumeration, and extraction on held-out synthetic pages."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    main_texts,
)
from ledgermill.llm.html_tree import parse_page
from ledgermill.llm.page_features import CONTENT, PageNodes
from ledgermill.llm.page_layouts import generate_layout_examples
from ledgermill.llm.tree_model import Forest, compute_edge_marginals
from tests.llm.corpus import TextGenerator, frame
from tests.support import collect_sorted_rows

TEXT_GENERATOR = TextGenerator(1)
TITLE, FIRST, SECOND, BLURB, RANT = (
    TEXT_GENERATOR.words(count) for count in (6, 70, 45, 20, 400)
)
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li></ul>'
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id=comments><article><p>{RANT}</article></section></main><aside><p>{RANT}</aside>
        <footer>{BLURB}</footer>""",
    "insets": f"""<article><header><h1>{TITLE}</h1><div class=byline>By Someone</div></header>
        <p>{FIRST}<div class="ad-slot">{BLURB}</div><p>Yes.<aside>{BLURB}</aside><p>{SECOND}
        <form><label>Mail</label><input></form><div class=share>{LINKS}</div>
        <footer>{BLURB}</footer><div class="comments"><p>{RANT}</div></article>""",
    "named": f"""<div id=cookie-bar><p>{BLURB}</div><div id=page><div id=top>{LINKS}</div>
        <div id=content><div class="post-body">{STORY}</div><div class=commentList>
        {f'<div class=content><p>{RANT}</div>' * 200}</div></div>
        <div class="sidebar"><p>{RANT}</div></div><div id=foot>{BLURB}</div>""",
    "anonymous": f"""<div class=x1>{LINKS}</div><div class=x2>We use cookies. {BLURB}</div>
        <div class=x3><div class=x4>{STORY}</div><div class=x5><h3>More</h3>{LINKS}</div></div>
        <div class=x6><div><b>Kim</b><p>{BLURB}</div><div><b>Al</b><p>{BLURB}</div></div>
        <div class=x7>{BLURB}</div>""",
    "table": f"""<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{STORY}<td>{BLURB}
        <tr><td>&copy; {BLURB}</table>""",
    "main only": f"<div>{BLURB}</div><main>{STORY}</main><div><p>{RANT}</div>",
    "split body": f"""<nav>{LINKS}</nav><div><h1>{TITLE}</h1><div>{BODY}</div></div>
        <div>{BLURB}</div>""",
    "divs as paragraphs": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{FIRST}</div>
        <div>Yes.</div><div>{SECOND}</div></div><div>&copy; {BLURB}</div>""",
    "sections": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><section><p>{FIRST}</section>
        <section><h2>Yes.</h2><ul><li>{SECOND}</ul></section></article><div>{BLURB}</div>""",
    "misleading wrappers": f"""<form><div class="page with-sidebar"><nav>{LINKS}</nav>
        <article class="post tag-news has-comments">{STORY}</article><div>{BLURB}</div>
        </div></form>""",
    "flat": f"<body><nav>{LINKS}</nav>{STORY}<div class=ad>{BLURB}</div><footer>{BLURB}</footer>",
    "bare": STORY,
    "camel case": f"""<div class=siteHeader>{BLURB}</div><div class=mainContent><h1>{TITLE}</h1>
        <p>{FIRST}<div class=adSlot>{BLURB}</div><p>Yes.<div ID=cookieBanner><p>{BLURB}</div>
        <p>{SECOND}<div class=userComments><p>{RANT}</div></div><div class=FOOTER>{BLURB}</div>""",
    "captioned comments": f"""<nav>{LINKS}</nav><main><article>{STORY}</article>
        <section><h2>Comments</h2><div><p>{RANT}</div><div><p>{BLURB}</div></section></main>""",
    "comments inside": f"""<nav>{LINKS}</nav><article>{STORY}<section><h3>3 Kommentare</h3>
        <div><p>{BLURB}</div><div><p>{BLURB}</div></section></article>""",
    "comments longer than the story": f"""<div>{LINKS}</div><div>{STORY}</div>
        <div><h3>Comments (2)</h3>{f'<div><b>Kim</b><p>{RANT}</div>' * 2}</div>""",
    "accessible names": f"""<article><h1>{TITLE}</h1><p>{FIRST}
        <div aria-label=Advertisement>{BLURB}</div><p>Yes.<p>{SECOND}
        <section aria-label="Reader comments"><p>{BLURB}</section></article>""",
    "headline outside": f"""<nav>{LINKS}</nav><main><h1>{TITLE}</h1><article>{BODY}</article></main>
        <footer>{BLURB}</footer>""",
    "site name": f"<div id=header><h1>Site</h1></div><div id=content><h2>{TITLE}</h2>{BODY}</div>",
    "custom elements": f"""<site-header>{BLURB}</site-header><div><h1>{TITLE}</h1><p>{FIRST}
        <p>Y<x-mark>es</x-mark>.<p>{SECOND}</p><comment-list><p>{RANT}</p></comment-list></div>
        <app-footer>{BLURB}</app-footer>""",
}


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (
            f"<p>{TEXT_GENERATOR.words(9)}<article><h1>A</h1><p>{TEXT_GENERATOR.words(n)}",
        )
        for n in range(1, 40)
    ]
    return fit_content_model(
        frame(spark, [*training_rows, (None,), ("<article>",)], "html string")
    )


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    pairwise = rng.random((7, 3, 3))
    log_unary = rng.normal(size=(7, 3))
    nodes = np.arange(7)
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edges = nodes, states[parent] * (depth > 0), states
        expected[edges] += pairwise[edges].prod() * np.exp(
            log_unary[nodes, states].sum()
        )
    actual = compute_edge_marginals(Forest(parent, depth), pairwise, log_unary)
    assert actual == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;lt;&#x41;", ["a bc d &lt;A"]),
        ("<p>d<p>e<br>f<br> <br>g", ["d", "e f", "g"]),
        (
            "<script>'</p><!--'</SCRIPT >a<!-- <p>b --><style>p{}</style>c<title>d",
            ["ac"],
        ),
        (
            "<a title='>' href=x/>1 < 2</a><hr>3 <4<?php x ?><![CDATA[y]]><p",
            ["1 < 2", "3 <4"],
        ),
        ("<p hidden>a<p>b<span style='DISPLAY: none'><span>c</span>d</span>e", ["be"]),
        (
            "</div></b>a<svg/><svg><text>b</text></svg><button>c</button><li>d<li>e",
            ["a", "d", "e"],
        ),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parse_page_extracts_text_runs(html, runs):
    assert [node.text for node in parse_page(html) if node.text] == runs


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(model, layout):
    [[text]] = main_texts(model, 0.5, pa.array([LAYOUTS[layout]]))
    assert text.split("\n") == [TITLE, FIRST, "Yes.", SECOND]


def test_accuracy_on_held_out_layouts(model):
    pages = PageNodes(generate_layout_examples(1200)[600:])
    content_probs = model.marginals(pages.forest, pages.features(), pages.say)[
        :, CONTENT
    ]
    is_correct = (content_probs >= 0.5) == pages.allowed_states()[:, CONTENT]
    assert is_correct[pages.tagged["text"]].mean() > 0.98


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, f"<nav>{LINKS}</nav>", 0),
        *[(None, FIRST, None)] * 2,
    ]
    rows += [(4, "<div>" * 3000 + FIRST, 0), (5, "<article>" + f"<p>{FIRST}" * 5000, 0)]
    pages = frame(spark, rows, "page_id bigint, html string, text int")
    assert collect_sorted_rows(extract_main_text(pages, model), "page_id", "text") == [
        *[(None, FIRST), (None, FIRST), (1, ""), (2, ""), (3, "")],
        *[(4, FIRST), (5, "\n".join([FIRST] * 5000))],
    ]


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], "html string")
    assert collect_sorted_rows(extract_main_text(pages, fit_content_model(pages))) == []
