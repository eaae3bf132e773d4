"""Tests for main-text extraction on synthetic held-out and hand-written pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.dom import Forest
from tallyhouse.llm.dom_features import NodeTable
from tallyhouse.llm.extraction import (
    extract_main_text,
    general_extractor,
    extract_page_texts,
    train_extractor,
)
from tallyhouse.llm.layouts import ARTICLE_MARK, compose_page
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

TITLE, FIRST, SECOND, THIRD = (
    " ".join(generate_text(n, n).split()) for n in (6, 70, 45, 90)
)
NOISE = generate_text(1, 14)
REMARK = generate_text(2, 80)
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x">Section name</a></li>' * 5 + "</ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner"><p>{NOISE}</p><button>Accept</button></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div>
        <p>{SECOND}<aside>{NOISE}</aside><p>{THIRD}<footer>{NOISE}</footer></article>
        <section id="comments"><h2>Replies</h2>{f"<article><p>{REMARK}</p></article>" * 6}
        <form><p>{NOISE}</p><textarea>Say it</textarea></form></section></main>
        <aside><p>{REMARK}</p></aside><footer><p>{NOISE}</p></footer>""",
    "named": f"""<div id="page" class="site has-sidebar"><div id="topNav">{NAV_LINKS_HTML}</div>
        <div id="content"><div class="post hentry">{ARTICLE_HTML}<div class="share-bar">{NAV_LINKS_HTML}</div></div>
        <ol class="comment-list">{f'<li><div class="comment-body"><p>{REMARK}</p></div>' * 3}</ol>
        </div><div id="sidebar"><div class="widget"><h3>About</h3><p>{REMARK}</p></div></div>
        <div class="site-footer">{NOISE}</div></div>""",
    "unmarked": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class="x5">{NOISE}</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br> <br>{THIRD}
        <tr><td colspan=2>{NOISE}</table>""",
    "one form": f"<form id=f><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{NOISE}</footer></form>",
    "bare": ARTICLE_HTML,
}


def extract_text_blocks(page: str) -> list[str]:
    forest = Forest()
    forest.add_page(page)
    return list(forest.texts.values())


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#x1F600;&eacute;<br>d", ["a bc &lt; 😀é d"]),
        ("<P>a<p><i>b<ul><li>c<li>d</ul>e", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<a title='x>y' href=z>1 < 2</a> <3", ["1 < 2 <3"]),
        (
            '<div hidden>a</div><p style="display: none">b</p><select><option>c</select>d',
            ["d"],
        ),
        ("<svg/>a<svg><text>b</text></svg></div></b>c<script>never closed", ["ac"]),
        ("<b><p>a</b> b</p><font><div>c</font> d</div>", ["a b", "c d"]),
        ("<i hidden>a<i>b</i>c</i>d", ["d"]),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


def test_character_references_allow_any_number_of_digits():
    zeros, nines = "0" * 5000, "9" * 5000
    assert extract_text_blocks(f"&#{zeros}65; &#{nines}; &#{zeros}; &#1{zeros}") == [
        "A \ufffd \ufffd \ufffd"
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(layout):
    [text] = extract_page_texts([LAYOUTS[layout]], general_extractor())
    assert text.split("\n\n") == [TITLE, FIRST, SECOND, THIRD]


def test_precision_and_recall_on_held_out_layouts():
    held_out = [compose_page(seed) for seed in range(50_000, 50_300)]
    extracted = [
        b
        for text in extract_page_texts(held_out, general_extractor())
        for b in text.split("\n\n")
    ]
    correct_chars = sum(len(block) for block in extracted if ARTICLE_MARK in block)
    article_chars = sum(
        len(block)
        for page in held_out
        for block in extract_text_blocks(page)
        if ARTICLE_MARK in block
    )
    assert correct_chars > 0.98 * article_chars and correct_chars > 0.98 * sum(
        map(len, extracted)
    )


def test_decoding_finds_highest_scoring_consistent_selection():
    forest = Forest()
    forest.add_page("<div>a<div><p>b<p>c</div></div><p>d")
    table = NodeTable(forest)
    rng = np.random.default_rng(0)
    valid_masks = [
        mask
        for mask in map(
            np.array, product([True], *[[False, True]] * (len(forest.nodes) - 1))
        )
        if set(table.parent[mask]) == set(np.flatnonzero(mask)) - set(forest.texts)
    ]
    for scores in rng.normal(size=(200, len(forest.nodes))):
        assert (
            table.decode(scores).tolist() == max(valid_masks, key=scores.dot).tolist()
        )


def test_edge_case_rows(spark):
    paragraphs = [" ".join(generate_text(n, 30).split()) for n in range(3000)]
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}</footer>": "",
        "just 😀 text": "just 😀 text",
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
        "<div>" * 3000 + f"<article><p>{FIRST}": FIRST,
    }
    rows = [(page_id, None, page) for page in text_by_html for page_id in (1, 1, None)]
    actual = extract_main_text(make_pages_df(spark, rows))
    assert to_multiset(actual) == to_multiset(
        (page_id, None, t, len(t))
        for t in text_by_html.values()
        for page_id in (1, 1, None)
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_trained_extractor_learns_site_specific_main_text(spark):
    def make_example(seed: int) -> tuple[str, str]:
        aside_text = " ".join(generate_text(seed, 5 + seed % 30).split())
        return (
            f"<article><p>{generate_text(-seed, 20)}</p></article><aside>{aside_text}</aside>",
            aside_text,
        )

    training_df = spark.createDataFrame(
        list(map(make_example, range(60))), "html string, text string"
    )
    page, aside_text = make_example(100)
    actual = extract_main_text(
        make_pages_df(spark, [(1, "u", page)]), train_extractor(training_df)
    )
    assert actual.first().text == aside_text


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, parts))
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, data_dir)) == to_multiset(expected)
