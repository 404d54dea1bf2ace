"""All pages in these tests are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from signalcast.llm import queries, site_templates
from signalcast.llm.html_blocks import extract_content_blocks
from tests.building import create_df, collect_sorted
from tests.llm.corpus import (
    PAGES_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        ("bare \n text", ["bare text"]),
        (
            "<p>a<b>b</b> &amp;lt; &#233;&#x4e8c;&nbsp; c<p><i>open<br>on<p>last",
            ["ab &lt; é二 c", "open", "on", "last"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>no"</script><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><form>f</form><p>yes<footer>f",
            ["yes"],
        ),
        (
            '<div class="x cookieNotice">c</div><div role=navigation>n</div><div class="shadow">yes</div>',
            ["yes"],
        ),
        (
            '<p>y<span hidden>no</span>e<span style="display: none">no</span><span class=ad>no</span>s',
            ["yes"],
        ),
        (
            "<div><a href=a>Home</a> | <a href=b>News</a></div><p>see <a href=c>this</a>",
            ["see this"],
        ),
        (
            "out<main>around<article><header><h1>Title</h1></header><a href=a>link</a></article>",
            ["Title", "link"],
        ),
        (
            "<article class=tag-social>yes<section id=comments><article>reader</article></section>too",
            ["yes", "too"],
        ),
        ("<p>yes</p><div class=comments><article>reader</article></div>", ["yes"]),
        (
            "<body class=has-sidebar><form><div class=with-sidebar><article>yes</article></div></form>",
            ["yes"],
        ),
        (
            "<ul><li class=ad>no<li>a<ul><li>b</ul></ul><table><tr><td class=menu>no<td>c<tr><td>d",
            ["a", "b", "c", "d"],
        ),
        ("</div></b>1 < 2 <![odd]> and <?x?>more", ["1 < 2 and more"]),
        pytest.param("<div><b>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_content_blocks_from_markup(markup, blocks):
    assert extract_content_blocks(markup)[0] == blocks


def test_subtree_hash_includes_tags_and_text_but_ignores_attributes():
    pages = [
        "<div id=a>x <p>y</div>",
        "<div id=b>x\n<p>y</p></div>",
        "<div>x<p>z</div>",
        "<div>x<h1>y</div>",
    ]
    outer_hashes = [extract_content_blocks(page)[1][0] for page in pages]
    assert outer_hashes[0] == outer_hashes[1] and len(set(outer_hashes)) == 3


def test_removes_unlabelled_templates_per_host(spark, nothing_broadcast):
    def render_page(*paragraphs: str) -> str:
        return f"<div>Daily Example<div>Since 1901</div></div><div><p>{'<p>'.join(paragraphs)}<p>Follow us!</div>"

    paragraphs_by_page = {
        page_id: [f"Story {page_id}.", *["A saying."] * (page_id < 5)]
        for page_id in range(11)
    }
    rows = [
        (page_id, f"HTTP://me@News.example:{page_id}/x", render_page(*paragraphs))
        for page_id, paragraphs in paragraphs_by_page.items()
    ]
    rows += [
        (page_id, "https://news.example/popular", render_page("Crawled often."))
        for page_id in range(100, 140)
    ]
    rows += [
        (200, "https://other.example/", render_page("Quoted.")),
        (201, "https://news.example/", render_page()),
    ]
    text_by_page = dict(
        collect_sorted(
            site_templates.extract_main_text(create_df(spark, PAGES_SCHEMA, rows)),
            "page_id",
            "text",
        )
    )
    assert text_by_page == {
        **{
            page_id: "\n".join(paragraphs)
            for page_id, paragraphs in paragraphs_by_page.items()
        },
        **dict.fromkeys(range(100, 140), "Crawled often."),
        200: "Daily Example\nSince 1901\nQuoted.\nFollow us!",
        201: "",
    }


def test_handles_edge_case_pages_and_subtree_at_template_thresholds(spark):
    long_text = generate_random_text(1, 60_000)
    cases = [
        (1, "https://example.org/", None, ""),
        (2, "https://example.org/", "", ""),
        (None, "no url", "<p>\U0001f30a", "\U0001f30a"),
        *[
            (
                3,
                "https://example.org/",
                "<p>" + long_text.replace("\n", "<p>"),
                long_text,
            )
        ]
        * 2,
        *(
            (page_id, None, f"<p>same<p>{page_id}", f"same\n{page_id}")
            for page_id in range(10, 20)
        ),
        *(
            (
                page_id,
                "//half.example",
                "<p>same" * (page_id % 2) + f"<p>{page_id}",
                f"{page_id}",
            )
            for page_id in range(20, 30)
        ),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted(
        collect_sorted(site_templates.extract_main_text(pages_df)), key=repr
    ) == sorted(expected, key=repr)
    assert (
        collect_sorted(
            site_templates.extract_main_text(create_df(spark, PAGES_SCHEMA, []))
        )
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article_text(markup: str) -> str:
        parts = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = collect_sorted(queries.load(spark, medium_dir, "pages"), "page_id", "html")
    assert collect_sorted(queries.main_texts(spark, medium_dir), "page_id", "text") == [
        (page_id, extract_article_text(markup)) for page_id, markup in pages
    ]
