"""Tests for main text extraction. All pages, including the malformed markup, are synthetic."""

import random

import pytest

from filmstrata.llm.html_extraction import extract_main_text, main_text
from filmstrata.session import create_metadata_df
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import sort_rows, collect_sorted

ONE, TWO, THREE, OTHER = (
    " ".join(generate_text(seed, 50).split()) for seed in range(4)
)
ARTICLE_TEXT = f"Fog lifts {ONE} {TWO} {THREE}"
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Read more about topic {n}, now</a>' for n in range(9)
    )
    + "</ul>"
)
COMMENTS = f'<div class="x7"><p>{OTHER}</p></div>' * 5
HEADLINE = "<h1>Fog lifts</h1>"
SUBHEAD = "<h2>Fog lifts</h2>"


def make_comment_thread(tag, count):
    return "".join(
        f'<{tag}><b>reader {n}</b><p>{OTHER}</p><a href="#r">Reply</a></{tag}>'
        for n in range(count)
    )


LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title></head><body><header><h1>Site name</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>Fog lifts</h1><p>By someone</p></header><p>{ONE}<aside>{OTHER}</aside>
        <div class="ad-slot">{OTHER}</div><section><p>{TWO}</p></section><p>{THREE}</p>{LINKS}
        <form><p>{OTHER}</p></form><article><p>{OTHER}</p></article></article>
        <section id="comments">{COMMENTS}</section></main><footer>{OTHER}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookie-notice">{OTHER}</div><div class="page sidebar-left">
        <div class="post tag-social"><h1>Fog lifts</h1><div class="entry">{PARAGRAPHS}</div></div>
        <div id="sideBar"><p>{OTHER}</p></div><div class="readerComments">{COMMENTS}</div></div>""",
    "nameless boxes": f"""<div>{LINKS}</div><div><p>We use cookies, as all do.</p></div>
        <div><div><h1>Fog lifts</h1>{PARAGRAPHS}</div><div><p>{OTHER}</p>{LINKS}</div></div>
        <div><h3>Replies</h3>{COMMENTS}</div><div><p>All rights reserved.</p></div>""",
    "no headline tag": f"""<div class="a">{LINKS}</div><div class="b"><h2>Fog lifts</h2>{PARAGRAPHS}</div>
        <div class="c"><p>{OTHER}</p></div><div class="d">Made in a shed.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>Fog lifts</b><br>{ONE}<br><br>{TWO}<br>{THREE}<td>Buy now
        <tr><td colspan=3>All rights reserved.</table>""",
    "inside a form": f"""<form><div class="menu">{LINKS}</div><div><h1>Fog lifts</h1>{PARAGRAPHS}</div></form>""",
    "boxes as paragraphs": f"""<div>{LINKS}</div><div><h1>Fog lifts</h1><div class="t">{ONE}</div>
        <div class="t">{TWO}</div><div class="t">{THREE}</div></div><div>All rights reserved.</div>""",
    "lead and body": f"""<div class="ad3f9"><h1>Fog</h1><p class="lead">lifts</p><div class="x9ad">{PARAGRAPHS}
        <div class="ad2">{OTHER}</div></div></div><div><p>{OTHER}</p></div>""",
    "sections": f"""<main><section><h2>Fog</h2><ul><li>lifts</ul></section><section>{PARAGRAPHS}</section></main>
        <section><p>{OTHER}</p></section>""",
    "two parts": f"""<div class="w"><div class="t"><h1>Fog lifts</h1><p>{ONE}<p>{TWO}</div><div class="z">Buy now</div>
        <div class="t"><p>{THREE}</div></div><div class="e">All rights reserved.</div>""",
    "header of a post": f"""<div>{LINKS}</div><div><header class="entry-header">{HEADLINE}<p>By someone</p></header>
        <div>{PARAGRAPHS}</div></div>""",
    "header in the main part": f"<header>{LINKS}</header><main><header>{HEADLINE}</header>{PARAGRAPHS}</main>",
    "linked headline": f'<nav>{LINKS}</nav><article><h1><a href="/fog">Fog lifts</a></h1>{PARAGRAPHS}</article>',
    "site name as headline": f"""<div><h1>The Daily Paper</h1>{LINKS}</div><div>{SUBHEAD}{PARAGRAPHS}</div>
        <div>{make_comment_thread("div", 4)}</div><div>All rights reserved.</div>""",
    "form without a headline": f'<form><div class="menu">{LINKS}</div><div>{SUBHEAD}{PARAGRAPHS}</div></form>',
    "wrapper named after its sidebar": f"""<nav>{LINKS}</nav><div class="layout sidebar-right">
        <article>{SUBHEAD}{PARAGRAPHS}</article><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "wrapper named after its header": f'<div class="header-fixed">{LINKS}<main>{HEADLINE}{PARAGRAPHS}</main></div>',
    "comments as articles": f"<article>{SUBHEAD}{PARAGRAPHS}</article><div>{make_comment_thread('article', 12)}</div>",
    "comments as a list": f"<div>{LINKS}</div><div>{SUBHEAD}{PARAGRAPHS}</div><ol>{make_comment_thread('li', 30)}</ol>",
    "comments in the article": f"<article>{HEADLINE}{PARAGRAPHS}<div><h3>Views</h3>{make_comment_thread('div', 4)}</div></article>",
    "links and a field in the article": f"""<article>{HEADLINE}{PARAGRAPHS}<div><h3>Read also</h3>{LINKS}</div>
        <div><p>Get our letter.</p><input name="address"></div></article>""",
    "headline above columns": f"<div>{HEADLINE}<div>{PARAGRAPHS}</div><div><p>{OTHER}</p>{LINKS}</div></div>",
    "straight in the body": f"""<body><div><p>We use cookies, as all do.</p></div><div>{LINKS}</div>
        {HEADLINE}{PARAGRAPHS}<div><p>All rights reserved.</p></div>""",
    "uneven boxes as paragraphs": f"""<div>{LINKS}</div><div><h1>Fog</h1><div><p>lifts</p></div>
        <div><p>{ONE} {TWO}</p></div><div>{THREE}</div></div><div>All rights reserved.</div>""",
    "nested list in the text": f"""<div>{LINKS}</div><div><h1>Fog lifts</h1><p>{ONE}</p>
        <ul><li>{TWO.replace(" ", "<p>", 1)}<li>{THREE.replace(" ", "<p>", 1)}</ul></div>""",
    "heading above its box": f"<div>{LINKS}</div><div>{SUBHEAD}<div>{PARAGRAPHS}</div></div>",
    "heading with an anchor": f'<article><h1>Fog</h1><h2 id="search-and-rescue">lifts</h2>{PARAGRAPHS}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a&amp;lt;b &#233;&#x1F3EE; &nosuch; 1 < 2</p>",
            "a&lt;b é🏮 &nosuch; 1 < 2",
        ),
        ("<p> un<b>bro</b>ken \n\t word<br>next<p>last", "unbroken word next last"),
        (
            '<script>x = "</p><p>no"</script><STYLE>p {}</STYLE><!-- <p>no --><p title="a>b">yes</p>',
            "yes",
        ),
        (
            '<p>yes<span hidden>no</span><span style="display: none">no</span><button>no</button></p>',
            "yes",
        ),
        (
            '<p>see <a href="/">this</a> for all the rest</p>',
            "see this for all the rest",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>",
            "one two 3 4",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("</div></p>no markup &#" + "9" * 5000 + ";", "no markup \ufffd"),
        (f"<nav>{LINKS}</nav><footer>Only furniture.</footer>", ""),
        (
            f"<div>{OTHER}</div><article><h1>Fog.</h1><p>It lifts, at last.</article>",
            "Fog. It lifts, at last.",
        ),
        ("<div>" * 20_000 + "deep" + "<a" * 20_000, "deep"),
    ],
    ids=range(12),
)
def test_extracted_text_follows_browser_rendering(html, expected):
    assert main_text(html) == expected


def test_fuzzed_markup_preserves_word_order_without_duplicates():
    tags = "a article body div form h1 h2 header li main nav ol p section table td tr".split()
    markup = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    markup += [
        '<a href="/">',
        "<input>",
        '<div class="ad">',
        '<div class="post">',
        "<div hidden>",
    ]
    rng = random.Random(0)
    for _ in range(5000):
        texts = (
            f" {number}{rng.choice(['', '.'])} " for number in range(rng.randrange(60))
        )
        html = "".join(
            text if rng.random() < 0.35 else rng.choice(markup) for text in texts
        )
        numbers = [int(word.rstrip(".")) for word in main_text(html).split()]
        assert numbers == sorted(set(numbers))


def test_handles_edge_cases_and_column_name_collisions(spark):
    cases = [
        (1, None, ""),
        (None, "", ""),
        *[(3, "<p>🏮</p>", "🏮")] * 2,
        (4, PARAGRAPHS * 3000, ARTICLE_TEXT[9:] * 3000),
    ]
    rows = [(page_id, html, "old") for page_id, html, _ in cases]
    pages = create_metadata_df(spark, rows, "id int, html string, text string")
    extracted = extract_main_text(with_clashing_columns(pages))
    expected = sort_rows(
        (page_id, text.strip(), len(text.strip()), "extra")
        for page_id, _, text in cases
    )
    assert collect_sorted(extracted.select("id", "text", "n_chars", "row")) == expected
    assert extract_main_text(pages.limit(0)).isEmpty()
