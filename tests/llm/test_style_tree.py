import html
import re
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.frames import create_local_dataframe
from daybook.llm import queries
from daybook.llm.dom import Page
from daybook.llm.style_tree import extract_main_text, merge_styles
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def normalize_whitespace(text):
    return " ".join(text.split())


def make_unlabelled_page(menu, paragraphs):
    """Build a synthetic page with no semantic markup to distinguish content from boilerplate."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    sections = (f"<ul><li>{menu}<li>Help</ul>", f"{article}<div>Like it?</div>", "Bye")
    return "".join(f"<div>{section}</div>" for section in sections)


def test_extracts_article_text_from_corpus_pages(spark, corpus_dir):
    expected = []
    for page in queries.read_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = normalize_whitespace(html.unescape(re.sub("<[^>]*>", " ", article)))
        expected.append((page.page_id, page.url, text, len(text)))
    result_df = queries.page_texts(spark, corpus_dir)
    assert collect_rows(result_df, "page_id", "url", "text", "n_chars") == to_multiset(
        expected
    )


def test_style_tree_detects_host_templates_without_semantic_markup(spark):
    articles = [
        ["Dear reader.", *(generate_text(10 * n + k) for k in range(1 + n % 3))]
        for n in range(24)
    ]
    # A third of the pages share the same article, which must not be removed as boilerplate.
    articles[::3] = [articles[2]] * 8
    rows = [
        (
            n,
            f"http://{'ab'[n % 2]}.example/{n}",
            make_unlabelled_page(f"Menu {n % 2}", article),
        )
        for n, article in enumerate(articles)
    ]
    single_page_host_row = (
        24,
        "http://c.example/",
        make_unlabelled_page("Menu 0", ["Only."]),
    )
    result_df = extract_main_text(
        create_local_dataframe(spark, [*rows, single_page_host_row], PAGE_SCHEMA),
        trust_labels=False,
    )
    expected = [
        (n, normalize_whitespace(" ".join(article)), 4)
        for n, article in enumerate(articles)
    ]
    expected.append((24, "Menu 0 Help Only. Like it? Bye", 0))
    assert collect_rows(
        result_df, "page_id", "text", "n_template_blocks"
    ) == to_multiset(expected)


def test_removes_templates_from_host_with_many_layouts(spark):
    rows, expected = [], []
    for n in range(25 * 6):
        layout = ascii_lowercase[n % 25]
        article = f"Story {n}."
        page = f"<body class='{layout}'>{make_unlabelled_page(f'Menu {layout}', [article])}"
        rows.append((n, f"http://a.example/{n}", page))
        expected.append((n, article, 4))
    result_df = extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    assert collect_rows(
        result_df, "page_id", "text", "n_template_blocks"
    ) == to_multiset(expected)


def test_preserves_ancestors_of_deeply_nested_content(spark):
    rows = [
        (n, "http://a.example/", f"<ul><li>Menu</ul><div>Read{'<div>' * 70}story {n}")
        for n in range(6)
    ]
    result_df = extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    assert collect_rows(result_df, "page_id", "text") == to_multiset(
        (n, f"Read story {n}") for n in range(6)
    )


def test_computes_presentation_and_content_entropy(spark):
    bodies = ["<p>a<p>b", "<p>a<p>c", "<p>d", "<p>e"]
    rows = [(n, "http://a.example/", body) for n, body in enumerate(bodies * 2)]
    tree_df = merge_styles(create_local_dataframe(spark, rows, PAGE_SCHEMA))
    expected = [(4, 2, 0.5, None), (4, 1, 0.0, 0.9)]
    assert collect_rows(
        tree_df, "pages", "styles", "presentation", "content"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            "ab c d <e> &amp; é f",
        ),
        (
            "<head><title>t</title><script>'</p>'</script><body>a<!-- c --><style>p{}</style>b",
            "ab",
        ),
        (
            "<header>site</header><article><header>title</header>a<footer>f</footer>",
            "title a",
        ),
        ("<div class='post has-comments'>a<div id='comments'><p>c</div>b</div>", "a b"),
        (
            "<p>a <span class='ad-slot'>x</span> b<form><p>f</form><aside>s</aside>c",
            "a b c",
        ),
        ("<div hidden><p>x</div><div class=shadow>a<button>x</button></div>", "a"),
        ("<p>a<noscript><div>x</div></noscript> b", "a b"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a b c d e f",
        ),
        ("<b><p>a</b>b</p></div><![odd]>c", "ab c"),
        ("<div>" * 5000 + "a" + "</i>" * 5000, "a"),
    ],
    ids=range(10),
)
def test_parser_extracts_non_boilerplate_text(source, expected):
    assert (
        " ".join(b.text for b in Page(source).blocks if not b.is_furniture) == expected
    )


@given(
    st.lists(
        st.sampled_from(
            "<,>,</,<!,<![,]]>,<?,--,&,#,;,',=,/,p,li,b,nav,x,0, ".split(",")
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert all(block.node in page.nodes and block.text for block in page.blocks)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None, None),
        (2, "http://a.example/", ""),
        (None, "no host", "plain"),
        (3, "http://a.example/", None),
        (4, "http://a.example/", f"<p>{long_text}"),
        (6, None, "<form>Search<article><p>story<footer>end</footer></article></form>"),
        *[(5, "http://b.example/", "<div>same</div><nav>menu</nav>")] * 9,
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), "text", "host"
    )
    expected_texts = [
        "",
        "",
        "plain",
        "",
        normalize_whitespace(long_text),
        "story",
        *["same"] * 9,
    ]
    expected = [(row[0], text, "extra") for row, text in zip(rows, expected_texts)]
    assert collect_rows(
        extract_main_text(pages), "page_id", "text", "host"
    ) == to_multiset(expected)
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGE_SCHEMA)).collect()
        == []
    )
