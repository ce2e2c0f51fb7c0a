"""Test main text extraction from semantic, non-semantic and malformed HTML (all synthetic)."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import random_text, read_rows
from touchline.llm.main_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)

ARTICLE_BLOCKS = [random_text(1, 60), "Short.", random_text(2, 90), random_text(3, 40)]
ARTICLE_HTML = "".join(f"<p>{block}</p>" for block in ARTICLE_BLOCKS)
TEXT_WITH_TITLE = "\n".join(["Title", *ARTICLE_BLOCKS])
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
COMMENTS_HTML = "".join(
    f"<div><p>{random_text(n, 150)}</p></div>" for n in range(10, 16)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1>{ARTICLE_HTML}</article>"
        f"<aside>{random_text(7, 300)}</aside><footer>{random_text(8)}</footer>",
        f'<div id="top-menu">{NAV_LINKS_HTML}</div><div class="cookieNotice">{random_text(7)}</div>'
        f'<div><h1>Title</h1><div>{ARTICLE_HTML}</div></div><div class="comments">{COMMENTS_HTML}</div>',
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Title</h1>{ARTICLE_HTML}</div>"
        f'<div><ul>{NAV_LINKS_HTML}</ul><div>Legal words, <a href="/">terms</a></div></div>',
        f"<div>Sale today</div><div><h1>Title</h1>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></div><div>(c) Us</div>",
        f"<article><header><h1>Title</h1></header><section>{ARTICLE_HTML}</section>"
        f"<form><p>{random_text(7)}</p></form></article><section>{COMMENTS_HTML}</section>",
        f'<form><div class="with-sidebar"><main><h1>Title</h1>{ARTICLE_HTML}</main>'
        f'<div class="sidebar">{random_text(7)}</div></div></form>',
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Title</h1>"
        f"{'<br><br>'.join(ARTICLE_BLOCKS)}<td>Buy</table>",
        f"<title>Tab</title><h1>Title</h1>{''.join(f'<P><b>{block}<br>' for block in ARTICLE_BLOCKS)}",
        f'<article class="post has-comments tag-social"><h2>Title</h2>{ARTICLE_HTML}</article>',
        f"<ul>{NAV_LINKS_HTML * 3}</ul><div>{random_text(7, 30)}</div><div><h1>Title</h1>{ARTICLE_HTML}</div>"
        f"<div>{random_text(8, 30)}</div>",
    ],
    ids="elements classes links density talk wrapper table unclosed states notices".split(),
)
def test_extracts_only_the_article(page):
    assert main_text(page) == TEXT_WITH_TITLE


BYLINED_COMMENTS_HTML = "".join(
    f"<div><div>reader {n} says</div><p>{random_text(n, 150)}</p></div>"
    for n in range(6)
)
TEASERS_HTML = "".join(
    f'<div><a href="/{n}">Read on</a><p>{random_text(n, 40)}</p></div>'
    for n in range(6)
)
NOTICE_HTML = f"<div><p>{random_text(7, 20)}</p><p>{random_text(8, 20)}</p></div>"
ARTICLE_HALVES_HTML = [
    "".join(f"<p>{block}</p>" for block in half)
    for half in (ARTICLE_BLOCKS[:2], ARTICLE_BLOCKS[2:])
]


@pytest.mark.parametrize(
    "body",
    [
        f"<div><div><h1>Title</h1>{ARTICLE_HTML}</div><div>{BYLINED_COMMENTS_HTML}</div></div>",
        f"<div><h1>Title</h1>{ARTICLE_HTML}<div><h3>More</h3>{TEASERS_HTML}</div></div>",
        f"<article><h1>Title</h1>{ARTICLE_HTML}<div><h3>6 comments</h3>{COMMENTS_HTML}</div></article>",
        f"<div><h1>Site</h1><ul>{NAV_LINKS_HTML}</ul></div>{NOTICE_HTML}<div><h2>Title</h2>{ARTICLE_HTML}</div>{NOTICE_HTML}",
        f'<ul>{NAV_LINKS_HTML}</ul><div class="a"><h1>Title</h1>{ARTICLE_HALVES_HTML[0]}</div><div class="b">Buy</div>'
        f'<div class="a">{ARTICLE_HALVES_HTML[1]}</div>{NOTICE_HTML}',
        f"<div><h1>Title</h1>{''.join(f'<div><p>{block}</p></div>' for block in ARTICLE_BLOCKS)}</div>",
    ],
    ids="comments teasers inside masthead split wrapped".split(),
)
def test_excludes_non_semantic_boilerplate_regardless_of_density(body):
    assert main_text(f"<title>Title - Site</title>{body}") == TEXT_WITH_TITLE


def test_keeps_lead_paragraph_between_headline_and_densest_block():
    page = f"<ul>{NAV_LINKS_HTML}</ul><h1>Title</h1><p>{random_text(9, 50)}</p><div>{ARTICLE_HTML}</div>"
    assert main_text(page) == "\n".join(["Title", random_text(9, 50), *ARTICLE_BLOCKS])


def test_extracts_sample_articles_by_text_density_alone(small_sample_dir):
    pages = [row["html"] for row in read_rows(small_sample_dir, "pages")]
    exact_matches = 0
    for page in pages:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        article = "\n".join(filter(None, texts))
        assert main_text(page) == article
        non_semantic_page = re.sub(
            r'(?:nav|article|footer|div class="\w+")>', "div>", page
        )
        exact_matches += main_text(non_semantic_page) == article
    assert exact_matches >= 0.9 * len(pages)


def test_includes_second_block_that_meets_density_threshold():
    extra_blocks = [random_text(20, 80), random_text(21, 70)]
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div>"
    page += f"<div><p>{extra_blocks[0]}<p>{extra_blocks[1]}</div><div>Hi</div>"
    assert main_text(page) == "\n".join([*ARTICLE_BLOCKS, *extra_blocks])


@pytest.mark.parametrize(
    "inside, text",
    [
        ("a &amp;amp; b&nbsp;&lt;p&gt; &#233;&#xE9; &copy", "a &amp; b <p> éé ©"),
        (" one\n\t<i>tw</i>o <a href='x>y'>three</a> ", "one two three"),
        (
            'a<script>if (1<2) x="</p>"</script>b<style>p{}</style><!-- <p>no</p> -->c',
            "abc",
        ),
        (
            "a <span hidden>no <span>no</span> no</span><button>no</button><svg/>b",
            "a b",
        ),
        ("1 < 2 and <3", "1 < 2 and <3"),
        (f"a &#{'9' * 5_000}; &#{'0' * 5_000}65;", "a \ufffd A"),
    ],
    ids="references space code hidden brackets numbers".split(),
)
def test_extracts_normalized_visible_text_from_block(inside, text):
    assert main_text(f"<article><p>{inside}</p></article>") == text


def test_composite_density_matches_formula():
    node_stats = SubtreeStats(chars=200, link_chars=20, tags=4, links=1)
    body_stats = SubtreeStats(chars=1_000, link_chars=300)
    log_base = math.log(200 / 180 * 20 + 300 / 1_000 * 200 + math.e)
    assert composite_density(node_stats, body_stats) == pytest.approx(
        50 * math.log(200 / 20 * 4, log_base)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<a href=x>", "</span>", "<article>"]
)
def test_parses_deeply_nested_and_unbalanced_html(opening):
    assert main_text(opening * 20_000 + "deep down") == "deep down"


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> </a> <li> <nav> <h1> <article> </b> <!-- < x &".split()
)
HTML_FRAGMENTS += ["<a href>", "<b hidden>"]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_output_lines_are_non_empty_and_trimmed_for_any_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "<p>é🙂"),
        (None, "<p>é🙂"),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    actual = sorted(
        (row.text, row.n_chars) for row in extract_main_text(pages_df).collect()
    )
    assert actual == [("", 0)] * 3 + [("é🙂", 2)] * 2
