import html
import re

import pytest

from postlens.llm.jobs import page_texts
from postlens.llm.markup import outline
from postlens.llm.templates import extract_main_text, site_templates
from tests.llm.support import random_text, with_clashing_columns
from tests.support.rows import create_df, read_rows, collect_sorted_rows

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style>
<script>let a = "</p><p>script";</script><body class="has-sidebar menu-open">
<header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav>
<div id="cookie-notice">We use cookies</div><div role=navigation>Jump</div>
<main><article class="post tag-social"><header><h1>Fish &amp; chips</h1><p>By Ann</header>
<p title="a > b"><b>One\n  line,<br>un<i>broken</i><button>Like</button>.<p>1 < 2&nbsp;&#x263A;
<div class="ad-slot">Buy</div><!-- <p>comment --><p hidden>Hidden</p></span>
<ul><li><a href=/x>First</a><li>Second</ul><table><tr><td>A<td>B</table>Tail
<form><p>Subscribe</form><section class="comments"><article><p>Nice!</article></section>
</article><aside>More</aside></main><div>Imprint</div><footer>Footer"""


def extract(spark, rows):
    pages_df = with_clashing_columns(
        create_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )
    return collect_sorted_rows(
        extract_main_text(pages_df, site_templates(pages_df)), "page_id", "text"
    )


def plain_page(page_id: int, *paragraphs: str) -> str:
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = (
        f'<div class="c{page_id}"><div>Daily News</div><div>All the news</div></div>'
    )
    return (
        f"<body>{header}<div>{body}</div><div><p>All rights reserved</p></div></body>"
    )


def test_removes_tagged_boilerplate_and_preserves_article(spark):
    blocks = [
        "Fish & chips",
        "One line, unbroken.",
        "1 < 2 ☺",
        "First",
        "Second",
        "A",
        "B",
        "Tail",
    ]
    assert extract(spark, [(1, "http://a.example/", BOILERPLATE_HTML)]) == [
        (1, "\n\n".join(blocks))
    ]


def test_removes_frequent_subtrees_only_within_their_host(spark, plan):
    articles = [
        [random_text(n, 20), *["A popular quote"] * (n % 3 == 0)] for n in range(60)
    ]
    articles[1].append("Daily News")
    rows = [
        (n, f"https://NEWS.example/{n}", plain_page(n, *a))
        for n, a in enumerate(articles)
    ]
    other_host_row = (60, "https://other.example/", plain_page(0, "Text"))
    assert extract(spark, [*rows, other_host_row]) == [
        *((n, "\n\n".join(article)) for n, article in enumerate(articles)),
        (60, "Daily News\n\nAll the news\n\nText\n\nAll rights reserved"),
    ]


def test_article_duplicated_across_urls_is_not_treated_as_template(spark):
    articles = 30 * ["The same story"] + [random_text(n, 9) for n in range(4)]
    rows = [
        (n, f"http://a.example/?p={n}", plain_page(n, a))
        for n, a in enumerate(articles)
    ]
    assert extract(spark, rows) == list(enumerate(articles))


def test_removes_template_for_each_host_layout_and_edition(spark, plan):
    layouts = [f"<{tag}><p>Our {tag}</p></{tag}>" for tag in ("section", "center")]
    editions = [f"<div><p>Edition {name}</p></div>" for name in "ABC"]
    headers = 5 * layouts + 110 * editions
    articles = [random_text(n, 20) for n in range(len(headers))]
    rows = [
        (n, f"http://a.example/{n}", f"{headers[n]}<div><p>{a}")
        for n, a in enumerate(articles)
    ]
    assert extract(spark, rows) == list(enumerate(articles))


def test_near_duplicates_and_article_quotes_are_not_treated_as_edition_templates(spark):
    near_duplicates = [[random_text(0, 20), f"Read {n} times"] for n in range(110)]
    articles_with_quote = [
        [random_text(n, 20), "A popular quote"] for n in range(1, 111)
    ]
    pages = [f"<div><p>{a}<p>{b}" for a, b in near_duplicates]
    pages += [f"<article><p>{a}<blockquote>{b}" for a, b in articles_with_quote]
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    assert extract(spark, rows) == list(
        enumerate(map("\n\n".join, near_duplicates + articles_with_quote))
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(n, 50) for n in range(3_000)]
    rows = [
        (1, None, None),
        (2, "no host", ""),
        (None, None, "bare text"),
        (3, "", "<nav>x</nav>"),
    ]
    rows += 2 * [(4, "http://a.example/", "<p>" + "<p>".join(paragraphs))]
    expected = [
        (None, "bare text"),
        (1, ""),
        (2, ""),
        (3, ""),
        *2 * [(4, "\n\n".join(paragraphs))],
    ]
    assert extract(spark, rows) == expected
    assert extract(spark, []) == []


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a ", '<a x="', "<!--", "<script>", "9"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert outline("<p>start</p>&#" + unit * 100_000).blocks[0].text == "start"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == sorted(expected)
