"""Tests for main text extraction via markup and cross-page boilerplate detection. All pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm.alignment import longest_common_subsequence
from buyerlens.llm.jobs import page_texts
from buyerlens.llm.page_differencing import extract_main_text
from buyerlens.llm.page_layout import Page
from tests.llm.corpus import index_by_id, generate_prose
from tests.support import column, query, to_records

STORY = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second one.</p>"
STORY_TEXT = "Title\nFirst paragraph of the story.\nSecond one."
LINKS = '<a href="/">Home</a> | <a href="/news">News</a>'
TAGS = "p div a b li td h1 article main nav script title br svg !-- body".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<",
    ">",
    "='",
    "&#",
    "text",
    " ",
]

short_lists = st.lists(st.integers(0, 3), max_size=14)


def run_extraction(spark, pages) -> list[str]:
    rows = [
        page if len(page) == 3 else (page_id, *page)
        for page_id, page in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    conflicting_cols = [
        f"0 AS {name}" for name in ("key", "range", "own", "host", "text")
    ]
    records = to_records(extract_main_text(pages_df.selectExpr("*", *conflicting_cols)))
    return column(sorted(records, key=lambda row: row["page_id"] or 0), "text")


def make_plain_page(*lines: str) -> str:
    """Build a page with one div per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


@given(short_lists, short_lists)
def test_lcs_returns_common_subsequence_of_maximum_length(first, second):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not (i and j):
            return 0
        diagonal = lcs_length(i - 1, j - 1) + (first[i - 1] == second[j - 1])
        return max(diagonal, lcs_length(i - 1, j), lcs_length(i, j - 1))

    indices = longest_common_subsequence(first, second)
    remaining = iter(second)
    assert indices == sorted(set(indices)) and all(
        first[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(len(first), len(second))


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>Site</h1></header><nav>Menu</nav><article>{STORY}</article><footer>Legal",
        f'<main>{STORY}<aside>More</aside><form>Join</form><div id="comments"><p>Hi</div></main>',
        f'<article>{STORY}<div class="ad-slot">Buy</div><p hidden>No</p><footer>Tags</footer>',
        f"<article>{STORY}</article><section><article><p>{generate_prose(0, 50)}</p></article></section>",
        f'<body class="menu"><div class="page has-sidebar"><div>{LINKS}</div><div>{STORY}</div>',
        f"<div><div>{STORY}</div><div><div><b>Reader</b><p>A comment.</p></div></div></div>",
        f"<div>{STORY}<div><h3>2 Comments</h3><p>{generate_prose(0, 90)}<p>Thanks</div></div>",
        f'<div><div class="post-header"><h1>Title</h1>By us</div>{STORY[14:]}</div>',
        f'<article class="comments-open">{STORY}</article><div>{generate_prose(0, 90)}</div>',
        f'<a name=top><b><article>{STORY.replace("of the", "of</b> <a href=/>the</a>")}</article>x',
        f"<table><tr><td>{LINKS}<td>{STORY}<td>Weather: fine</table>",
        f'<form id="page"><div role="navigation">Menu</div>{STORY}</form>',
        f'<title>T</title><script>a = "</p><p>b";</script><STYLE>p{{}}</Style><!-- <p>c -->{STORY}',
        "<article><header><h1>Title</h1><p>By us</p></header>"
        + STORY[14:]
        + "</article>",
    ],
)
def test_removes_boilerplate_identified_by_markup(markup):
    assert Page(markup).main_text() == STORY_TEXT


@pytest.mark.parametrize("n_paragraphs", [2, 60])
@pytest.mark.parametrize("n_lead_words", [5, 110, 3000])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><div>{lead}</div><div>{body}{end}</div></div>",
        "<div><div><div>{lead}</div><div>{body}</div></div></div>{advert}<div>{end}</div>",
        "<div>{lead}</div><article>{body}</article><div>{end}</div>",
        "<article>{lead}</article>{advert}<article>{body}</article><article>{end}</article>",
        "<section><article>{lead}</article></section><section><article>{body}{end}</article>",
        "<article>{lead}</article><section><article>{body}{end}</article></section>",
        "<article>{lead}</article><div>{body}{end}</div>",
        "<article>{lead}</article>{bare}",
        "<main>{lead}</main><div>{body}{end}</div>",
        "<table><tr><td>{lead}<td>{body}<tr><td>{end}</table>",
    ],
)
def test_extracts_full_article_split_across_containers(
    layout, n_lead_words, n_paragraphs
):
    lead = generate_prose(0, n_lead_words)
    paragraphs = [generate_prose(seed + 1, 60) for seed in range(n_paragraphs)]
    article = layout.format(
        lead=f"<h1>Title</h1><p>{lead}</p>",
        body="".join(f"<p>{line}</p>" for line in paragraphs[:-1]),
        end=f"<p>{paragraphs[-1]}</p>",
        bare=make_plain_page(*paragraphs),
        advert='<div class="ad"><p>Buy</p></div>',
    )
    markup = f"<div>{LINKS}</div>{article}<div><h3>1 comment</h3><p>Thanks</p></div>"
    assert Page(markup).main_text().split("\n") == ["Title", lead, *paragraphs]


def test_keeps_smaller_containers_when_article_has_no_headline():
    lines = [generate_prose(0, 200), generate_prose(1, 20), "The end."]
    markup = f"<div>{make_plain_page(*lines[:2])}</div>{make_plain_page(lines[2])}"
    assert Page(markup).main_text().split("\n") == lines


def test_short_article_element_does_not_override_plain_content():
    content = generate_prose(0, 200)
    assert (
        Page(f"{make_plain_page(content)}<article>A note</article>").main_text()
        == f"{content}\nA note"
    )


def test_keeps_bold_labels_and_tables_after_article_lead():
    turns = (
        "<div><b>Reader</b><p>Why?</p></div><div><b>Editor</b><p>See below.</p></div>"
    )
    markup = f"<div>{STORY}</div><div>{turns}</div><table><tr><td>Rain<td>3 mm</table>"
    assert (
        Page(markup).main_text()
        == f"{STORY_TEXT}\nReader\nWhy?\nEditor\nSee below.\nRain\n3 mm"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    markup = (
        '<p title="a>b">\n 1 < 2 &amp;amp; caf&eacute;&nbsp; <b>b</b>old&#x21; '
        "<a href=/x/>see</a> it"
        "<br>&lt;p&gt;<ul><li>one<li>two</ul>"
    )
    assert Page(markup).main_text() == "1 < 2 &amp; café bold! see it\n<p>\none\ntwo"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_lines(markup):
    text = Page(markup).main_text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_deep_nesting_and_oversized_character_references():
    assert (
        Page("<div><b>" * 50_000 + "deep&#" + "9" * 9000 + ";").main_text() == "deep�"
    )


def test_infers_template_from_nearest_paths_on_same_host(spark):
    pages = []
    articles = [
        f"{generate_prose(seed, 8)}\n{generate_prose(-seed, 9)}"
        for seed in range(1, 121)
    ]
    for page_id, article in enumerate(articles):
        host = ["https://www.a.test", "HTTP://A.test:80", "//b.test"][page_id % 3]
        section, lines = page_id % 4, article.split("\n")
        header = f"Welcome to section {section} of {'b' if page_id % 3 == 2 else 'a'}"
        pages.append(
            (f"{host}/{section}/{page_id}#top", make_plain_page(header, *lines, "Bye"))
        )
    pages.append(("https://c.test/0/1", make_plain_page("Alone", "Bye")))
    assert run_extraction(spark, pages) == [*articles, "Alone\nBye"]


@pytest.mark.parametrize(
    "start", ["a.test/" + "x" * 300 + "/", "x" * 300], ids=["path", "host"]
)
def test_finds_nearest_pages_for_urls_with_long_common_prefix(spark, start):
    articles = [generate_prose(seed, 12) for seed in range(60)]
    pages = [
        (
            f"http://{start}{page_id % 4}/{page_id}",
            make_plain_page(f"Section {page_id % 4}", article),
        )
        for page_id, article in enumerate(articles)
    ]
    assert run_extraction(spark, pages) == articles


def test_removes_shared_line_only_at_aligned_position(spark):
    page_lines = [
        ("Menu", "Top", "One", "Menu", "End"),
        ("Menu", "Top", "Another", "End"),
    ]
    pages = [
        (f"http://a.test/{page_id}", make_plain_page(*lines))
        for page_id, lines in enumerate(page_lines)
    ]
    assert run_extraction(spark, pages) == ["One\nMenu", "Another"]


def test_article_element_drops_only_lines_shared_by_all_neighbours(spark):
    page_lines = [
        (f"Story {n}", *["A quotation"] * (n < 2), "Like us") for n in range(5)
    ]
    pages = [
        (f"http://a.test/{n}", f"<article>{make_plain_page(*lines)}")
        for n, lines in enumerate(page_lines)
    ]
    assert run_extraction(spark, pages) == [
        "\n".join(lines[:-1]) for lines in page_lines
    ]


def test_duplicates_and_revisions_are_not_treated_as_boilerplate(spark):
    pages = [(1, "http://a.test/x", make_plain_page("Same", "Again"))] * 3
    revised = STORY.replace("one", "try")
    pages += [(2, "http://b.test/x", STORY), (3, "http://b.test/x?v=2", revised)]
    expected = [STORY_TEXT, STORY_TEXT.replace("one", "try")]
    assert run_extraction(spark, pages) == ["Same\nAgain"] * 3 + expected


def test_handles_nulls_long_pages_and_empty_input(spark):
    lines = [generate_prose(seed, 10) for seed in range(20_000)]
    pages = [
        (None, None, make_plain_page("Same", "One")),
        (1, None, make_plain_page("Same", "Other")),
    ]
    pages += [(2, "", None), (3, "not a url", "")]
    pages += [(4, "http://a.test/" + "x" * 9999, make_plain_page(*lines))]
    assert run_extraction(spark, pages) == [
        "Same\nOne",
        "Same\nOther",
        "",
        "",
        "\n".join(lines),
    ]
    assert run_extraction(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, large_dir):
    rows_by_id = index_by_id(page_texts(spark, large_dir), "page_id")
    for page in query(large_dir, "FROM pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        ]
        row = rows_by_id.pop(page["page_id"])
        assert row["text"] == "\n".join(filter(None, blocks)) and row["n_chars"] == len(
            row["text"]
        )
    assert not rows_by_id
