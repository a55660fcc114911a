"""Tests for main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirefunnel.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import sort_rows, prose

ONE, TWO, THREE, NOISE = (" ".join(prose(seed, 40).split()) for seed in range(4))
MENU = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
PARAGRAPHS = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
COMMENT_THREAD = f"<p>{NOISE}</p>" * 40
ARTICLE = f"Title {ONE} Yes. {TWO}"
TAGS = "a article div form h1 h2 h3 header li main nav p pre section span td".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} id=ad href=x>", "Comments", " words ")
]

PAGES = {
    "semantic tags": f"""<html><head><title>{NOISE}</title><style>p {{ }}</style>
        <script>a = "</p>{NOISE}"</script></head>
        <body><header><h1>Site</h1>{NOISE}</header><nav><ul>{MENU}</ul></nav><!-- <p>{NOISE}</p> -->
        <main><article>{BODY}<footer>{NOISE}</footer></article><aside><p>{NOISE}</p></aside></main>
        <form><p>{NOISE}<textarea>{NOISE}</textarea></form><footer><p>{NOISE}</p></footer>""",
    "named containers": f"""<div id=cookieNotice>{NOISE}</div><div class="content">{BODY}</div>
        <div class="side-bar"><p>{NOISE}</div><div id="comments">{f"<div><p>{NOISE}</p></div>" * 9}</div>""",
    "nameless containers": f"""<body><div><ul>{MENU}</ul></div><div>We use biscuits.</div><div><div>{BODY}</div>
        <div><h3>More</h3><p>{NOISE}</p></div></div><div><div><b>Kim</b><p>{NOISE}</p></div></div>
        <div>(c) 2026</div>""",
    "layout table": f"<table><tr><td><ul>{MENU}</ul><td><h1>Title</h1>{ONE}<br>Yes.<br><br>{TWO}<td>Buy now</table>",
    "interruptions": f"""<div class=x><h1>Title</h1><p>{ONE}</p><div class="ad-slot">{NOISE}</div><ul>{MENU}</ul>
        <p>Yes.<p hidden>{NOISE}<p>{TWO}</div>""",
    "headline apart": f"""<div class=a><h1>Title</h1></div><div class=b><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div class=c>Bye</div>""",
    "twin sections": f"""<div><div class=s><h1>Title</h1><p>{ONE}</div><div class=s>Yes.</div>
        <div class=s>{TWO}</div></div>""",
    "bare paragraphs": f"""<div id=x><h1>Title</h1><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>
        <div id=y>Bye</div>""",
    "generated names": f"<div class=f3ad9><h1>Title</h1><div class=k>{ONE}</div><div class=m>Yes.</div>{TWO}</div>Bye",
    "inner comments": f"<article>{BODY}<div><h3>2 Comments</h3>{NOISE}</div><article>{NOISE}</article></article>",
    "misleading wrappers": f'<body class="has-sidebar"><form><div class="with-ads">{BODY}</div></form>',
    "topics as classes": f'<article class="tag-social category-search"><h2>Title</h2>{PARAGRAPHS}</article>',
    "state as a class": f'<div class="page has-sidebar"><div><h2>Title</h2>{PARAGRAPHS}</div><aside>{NOISE}</div>',
    "wrapper named for its columns": f"""<div class="content-sidebar-wrap"><div><h2>Title</h2>{PARAGRAPHS}</div>
        <div class=sidebar>{COMMENT_THREAD}</div></div>""",
    "wrapper shorter than the comments": f"""<div class=menu-open><main><h2>Title</h2>{PARAGRAPHS}</main></div>
        <section class=comments>{COMMENT_THREAD}</section>""",
    "long comments within main": f"<main><div><h2>Title</h2>{PARAGRAPHS}</div><div id=comments>{COMMENT_THREAD}</div></main>",
    "comments with a headline": f"<div>{BODY}</div><div id=comments><h1>Comments</h1>{COMMENT_THREAD}</div>",
    "form around the page": f"<form><ul>{MENU}</ul><article><h2>Title</h2>{PARAGRAPHS}</article></form>",
    "the same without landmarks": f"""<form><ul>{MENU}</ul><div><h2>Title</h2>{PARAGRAPHS}</div>
        <div id=footer>{NOISE}</div></form>""",
    "form with a link above the page": f"<form><p>{NOISE}<p><a href=x>Help</a></form><h2>Title</h2>{PARAGRAPHS}",
    "comments under a heading": f"<div>{BODY}<h2>Comments</h2><h3>Kim</h3>{COMMENT_THREAD}</div>",
    "comments between sections": f"<h1>Title</h1><p>{ONE}<h2>3 Responses</h2>{COMMENT_THREAD}<h2>Yes.</h2><p>{TWO}",
    "comment count above the text": f"<article><h1>Title</h1><h4>12 comments</h4>{PARAGRAPHS}</article>",
    "advert label": f"<article><h1>Title</h1><p>{ONE}<h6>Advertisement</h6><p>Yes.<p>{TWO}</article>",
    "long nameless comments": f"<article>{BODY}</article><div>{COMMENT_THREAD}</div>",
    "the same without a headline": f"<article><h2>Title</h2>{PARAGRAPHS}</article><div>{COMMENT_THREAD}</div>",
    "names run together": f"<div>{BODY}<div class=commentlist>{COMMENT_THREAD}</div><p class=sharebar>{NOISE}</div>",
    "teasers first": f"{f'<article><p>{NOISE}</article>' * 3}<div><h2>Title</h2>{PARAGRAPHS}</div>",
    "one teaser first": f"<article><p>{NOISE}</article><div>{BODY}</div>",
    "anchor on a heading": f'<article><h1>Title</h1><p>{ONE}<h2 id="social-life">Yes.</h2><p>{TWO}</article>',
    "coloured code": f'<h1>Title</h1><p>{ONE}<pre><span class="token comment">Yes.</span></pre><p>{TWO}',
    "table with named cells": f"<div><h1>Title</h1><p>{ONE}<table><tr><td class=n>Yes.</table><p>{TWO}</div>",
    "menu left open": f"<body><nav><ul>{MENU}</ul>{NOISE}<article>{BODY}</article><footer>{NOISE}</body>",
    "header left open": f"<header>{NOISE}<main>{BODY}</main>",
    "teaser within a menu": f"<nav><article>{COMMENT_THREAD}</article></nav><div>{BODY}</div>",
    "links left open": f"<a href=x>Top<a href=y>End</a><a name=start><div>{BODY}</div>",
    "article within an article": f"<article><h1>Title</h1><article>{PARAGRAPHS}</article></article>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == ARTICLE


def test_heading_slug_id_does_not_mark_section_as_boilerplate():
    def make_page(anchor: str, heading: str) -> str:
        return f"<article>{BODY}<section id={anchor}><h2>{heading}</h2><p>{THREE}</section></article>"

    assert (
        main_text(make_page("side-effects", "Side effects"))
        == f"{ARTICLE} Side effects {THREE}"
    )
    assert (
        main_text(make_page("newsletter", "Newsletter"))
        == main_text(make_page("sidebar", "About us"))
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>caf&eacute; &amp;amp; &#x1F642;&nbsp;\n\t&lt;b&gt;</P>",
            "café &amp; 🙂 <b>",
        ),
        (
            '<p>un<b>bro</b>ken <a title="a > b" href=x/>link</a>, and 1 < 2',
            "unbroken link, and 1 < 2",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<p>kept<!-- never closed <p>lost", "kept"),
        ("no markup", "no markup"),
        ("<div id=a>same</div><div id=b>size</div>", "same"),
        (f"<nav>{NOISE}</nav><ul>{MENU}</ul>", ""),
        (f"<form><p>{NOISE}<input></form>", ""),
    ],
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert main_text(html) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_html_yields_plain_text(html):
    text = main_text(html)
    assert "<" not in text and text == " ".join(text.split())


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_page = (
        "<div>" * 20_000 + "<article>" + f"<p><b>{THREE}<br>" * 5_000 + "<" * 50_000
    )
    long_text = " ".join([THREE] * 5_000 + ["<" * 50_000])
    rows = [
        (1, "u", None, ""),
        (None, None, "", ""),
        *[(2, "v", BODY, ARTICLE)] * 2,
        (3, "w", long_page, long_text),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(
        (*row[:2], row[3]) for row in rows
    )
    assert extract_main_text(pages.limit(0)).collect() == []
