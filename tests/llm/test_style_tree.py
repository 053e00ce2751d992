"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pytest

from legwork.llm.dom import extract_text_blocks
from legwork.llm.queries import main_texts, table
from legwork.llm.style_tree import extract_main_text, parse_pages, build_site_style_tree
from tests.llm.corpus import documents, prose
from tests.support import get_data_dir, rows

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_content_texts(page):
    return [text for node, text in extract_text_blocks(page) if node.weight > 0.3]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p><b>one<br><p>t<i>w</i>o\n &amp;&#233;&nbsp;3<br>4", ["one", "two &é 3 4"]),
        (
            "<script>a='</p>'</script><style>p{}</style><!-- x --><![if y]>a < b",
            ["a < b"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a <span class='ad'>buy</span><span hidden>x</span>b</p>", ["a b"]),
        (
            "<header>site</header><article><header><h1>a</h1></header>b</article>c",
            ["a", "b"],
        ),
        (
            "<article><p>a<section id='comments-3'><article>b</article></section></article>",
            ["a"],
        ),
        (
            "<form><div class='sidebar-left'><main>a</main><aside>b</aside></div></form>",
            ["a"],
        ),
        ("<div class='has-sidebar'>a<form>b<button>c</button></form></div>", ["a"]),
        (
            "<div><a href=x>home</a> <a>about</a></div><p>see <a>this</a> here",
            ["see this here"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_content_texts(page) == expected


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    rng = random.Random(0)
    header, footer = prose(rng, 60), prose(rng, 30)
    pages, expected = [], []
    for page_id in range(30):
        blocks = [prose(rng, 40) for _ in range(rng.randint(1, 4))]
        article = "".join(f"<p>{block}</p>" for block in blocks)
        page = f"<div><p>{header}</p></div><div>{article}</div><div>{footer}</div>"
        pages.append((page_id, f"https://A.test:8080/{page_id}", page))
        expected.append((page_id, "\n\n".join(blocks), 2))
    pages.append((30, "https://elsewhere.test/", pages[0][2]))
    expected.append((30, f"{header}\n\n{expected[0][1]}\n\n{footer}", 0))
    extracted_df = extract_main_text(documents(spark, pages, PAGES_SCHEMA))
    assert rows(extracted_df, "page_id", "text", "removed_blocks") == expected


def test_style_tree_computes_layout_and_content_entropy(spark):
    layouts = ["<div>same<hr>same<p>a</div>"] * 2 + [
        f"<div>same<h2>{x}</h2></div>" for x in "bc"
    ]
    pages_df = documents(
        spark,
        [(n, "http://a.test", page) for n, page in enumerate(layouts)],
        PAGES_SCHEMA,
    )
    tree = rows(
        build_site_style_tree(parse_pages(pages_df)).drop("host", "node", "importance")
    )
    assert tree == [
        ("div[1]", 4, 2, 0.5, 0),
        ("div[1]/h2", 2, 1, 0, 1),
        ("div[1]/p", 2, 1, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 200_000)
    duplicate_page = "<nav>menu</nav><div><h1>Same</h1><p>on every page</div>"
    edge_cases = [
        (1, None, "<p>no url"),
        (2, "x", None),
        (3, "", ""),
        (None, "//b.test", f"<p>{long_text}"),
    ]
    edge_cases += [
        (4, "http://c.test/", "<nav>only a menu</nav>"),
        *[(5, "http://d.test/", duplicate_page)] * 20,
    ]
    assert rows(
        extract_main_text(documents(spark, edge_cases, PAGES_SCHEMA)), "page_id", "text"
    ) == [
        (None, long_text),
        (1, "no url"),
        (2, ""),
        (3, ""),
        (4, ""),
        *[(5, "Same\n\non every page")] * 20,
    ]
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_dataset_pages(spark):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = rows(table(spark, get_data_dir("sf0.1"), "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(main_texts(spark, get_data_dir("sf0.1"))) == expected
