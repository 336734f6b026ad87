"""All pages built here are made up for the tests."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import queries
from civiclake.llm.html_extraction import extract_main_text, main_text
from civiclake.session import create_local_df
from tests.llm.corpus import generate_prose, read_sample_rows, with_conflicting_columns

A = generate_prose("a", 60)
B = generate_prose("b", 45)
C = generate_prose("c", 12)
CHATTER = generate_prose("chatter", 400)
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 8)}</a>' for n in range(9))
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <tr> <td> <br> <nav> <svg> </svg> <![x <!-- < > & a, \0".split()
BOILERPLATE_HTML = f"""
    <header><h1>The Site</h1></header><nav><ul>{LINKS}</ul></nav><div><ul>{LINKS}</ul></div>
    <div class="cookie-notice"><p>{CHATTER}</p></div><aside><p>{CHATTER}</p></aside><div id="adSlot">{C}</div>
    <section id="comments"><article class="comment-content"><p>{CHATTER}</p></article></section>
    <form><p>{C}</p><input><button>Send</button></form><script>x = "<p>{C}</p>"</script><footer>{C}</footer>
"""

LAYOUTS = {
    "article": f"<article><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></article>",
    "plain divs": f"<div><div><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div></div><div>Open daily, 9 to 5.</div>",
    "no container": f"<h1>Title</h1><p>{A}<p>{B}<p>{C}",
    "unclosed tags": f"<main><h1>Title</h1><p><b>{A}<br><p><i>{B}</span></div><ul><li>{C}</main>",
    "sections": f"<article><h1>Title</h1><section><p>{A}</p></section><section><p>{B}</p></section>{C}</article>",
    "siblings": f"<div><h1>Title</h1><div><p>{A}</p></div><div class=ad>{C}</div><div><p>{B}</p><p>{C}</p></div></div>",
    "divs as paragraphs": f"<div class=story><h1>Title</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>",
    "line breaks": f"<div><h1>Title</h1>{A}<br><br>{B}<br/>\n<br/><br>{C}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{A}<p>{B}<p>{C}</table>",
    "described wrapper": f"<div class='page has-sidebar'><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{A}</p>
        <div class="share-bar">Share, like, follow</div><ul>{LINKS}</ul><p hidden>{C}</p>
        <p>{B}<span class="ad">Buy</span><style>p {{}}</style></p><blockquote>{C}</blockquote>
        <div class="comments"><p>{CHATTER}</p></div><footer>{C}</footer></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_surrounded_by_longer_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><body class=sidebar>{BOILERPLATE_HTML}{LAYOUTS[layout]}{BOILERPLATE_HTML}"
    assert main_text(page) == f"Title\n\n{A}\n\n{B}\n\n{C}"


def test_penalizes_longer_container_with_high_link_density():
    teasers = f'<p><a href="/x">{A}</a> Now.</p>' * 5
    assert (
        main_text(
            f"<div><div>{teasers}</div><hr></div><div><div><p>{B}</p></div><hr></div>"
        )
        == B
    )


def test_extracts_text_from_page_wrapped_in_form():
    assert (
        main_text(f"<form><nav>{C}</nav><div><p>{A}</p><p>{B}</p></div></form>")
        == f"{A}\n\n{B}"
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p>\n Fish&nbsp;&amp;\t<em>chi</em>ps<br>&#233;&#x1F600; &lt;p&gt; &amp;amp; <!-- no --></p><p> </p><p>End"
    assert main_text(page) == "Fish & chips é😀 <p> &amp;\n\nEnd"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(f"<nav>{C}</nav><ul>{LINKS}</ul><form>{C}</form><footer>{A}</footer>")
        == ""
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "just 😀 text", "just 😀 text"),
        (2, "u", "just 😀 text", "just 😀 text"),
        (3, "deep", "<div>" * 20_000 + A, A),
        (4, "long", f"<p><b>{C}" * 20_000, "\n\n".join([C] * 20_000)),
    ]
    pages_df = create_local_df(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    actual = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", pages_df.url)
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article_html))
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_sample_rows(sample_dir, "pages", ("page_id", "html"))
    }
    assert (
        dict(queries.page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
