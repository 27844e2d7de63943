import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm import page_differencing
from loanmart.llm.html_lines import extract_page_lines
from loanmart.llm.page_differencing import lcs_indices, extract_main_text
from loanmart.llm.queries import main_text
from loanmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

STORY = "<h1>Title</h1><p>First part of the story, told at some length.<p>Second part."
LINES = ["Title", "First part of the story, told at some length.", "Second part."]


def extract_lines(page):
    return [line.text for line in extract_page_lines(page)[1]]


def make_plain_page(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def assert_extracts(spark, cases):
    rows = [(None, url, page) for url, page, _ in cases]
    pages_df = table(spark, rows, "page_id long, url string, html string")
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "lines", "shared", "page")
    )
    assert_same_rows(
        result_df.select("url", "text").collect(),
        [(url, text) for url, _, text in cases],
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a\n <B>b</b>c &amp;lt; &#233;&nbsp;d<br>e < f",
            ["a bc &lt; é d", "e < f"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x -->y',
            ["y"],
        ),
        (
            '<p title="a>b">c<span class="ad">buy</span><button>ok</button>d</p></div></p>',
            ["cd"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p class='not hidden at-all'>c<script>d",
            ["c"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul>See <a>it</a>.",
            ["See it."],
        ),
        (f"a &#{'9' * 5000}; <p", ["a �"]),
        (
            f"<header><h1>Site</h1></header><nav>n</nav><article>{STORY}</article>x",
            LINES,
        ),
        (
            f"<main>{STORY}<div id='readerComments'><article>Nice</article></div></main>",
            LINES,
        ),
        (
            f"<form><div class='with-sidebar'><div>{STORY}</div><div>Sale</div></div></form>",
            LINES,
        ),
        (f"<div class='post'>{STORY}</div><div>{'Chatter. ' * 30}</div>", LINES),
        (
            f"<article class='has-comments'>{STORY}</article><p>{'Chatter. ' * 30}",
            LINES,
        ),
        ("<div class='ad-free'><p>One part<p>and more</div>", ["One part", "and more"]),
        (
            f"<div>{STORY}</div><article>Rather good, I must say</article><article>No",
            LINES,
        ),
        ("<header><h1>Site</h1><p>Motto</header><p class='notice'>a<br>b</p>", []),
        (
            "<article><header><h1>T</h1></header>a<aside>b</aside><form>c</form>d",
            ["T", "a", "d"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(16),
)
def test_extracts_text_lines_from_html(page, expected):
    assert extract_lines(page) == expected


def test_inferred_article_marks_only_body_lines_as_in_article():
    page = f"<div><div>Sale</div><div><h1>T</h1></div><div>{'<p>Story' * 9}</div></div><p>End"
    assert {
        line.text for line in extract_page_lines(page)[1] if not line.in_article
    } == {"Sale", "T"}


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_lcs_indices_form_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        length_if_skipped = max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        return (
            1 + lcs_length(i + 1, j + 1) if left[i] == right[j] else length_if_skipped
        )

    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)


def test_removes_boilerplate_per_section_of_large_host(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "_PAGES_PER_RUN", 1)
    cases = []
    for section in ("blog", "shop"):
        for page_num in range(30):
            story = f"A story from the {section}, number {page_num}"
            page = make_plain_page("Welcome", f"Our {section}", story, "Goodbye")
            # At a section boundary, only half of the comparison pages share the page's heading.
            at_boundary = (section, page_num) in (("blog", 29), ("shop", 0))
            expected_text = f"Our {section} {story}" if at_boundary else story
            cases.append(
                (f"http://a.example/{section}/{page_num:02}", page, expected_text)
            )
    assert_extracts(
        spark, [*cases, ("http://b.example/", make_plain_page("Welcome"), "Welcome")]
    )


def test_removes_only_aligned_lines_and_does_not_compare_duplicate_pages(spark):
    story = "A long story that two addresses share, " * 5 + "to the end"
    assert_extracts(
        spark,
        [
            (
                "http://a.example/1",
                make_plain_page("Top", "One", "End", "Top"),
                "One Top",
            ),
            (
                "http://a.example/2",
                make_plain_page("Top", "Two and more", "End"),
                "Two and more",
            ),
            *[
                (
                    "http://b.example/1",
                    make_plain_page(story, "Monday"),
                    f"{story} Monday",
                )
            ]
            * 3,
            (
                "http://b.example/1?print",
                make_plain_page(story, "Friday"),
                f"{story} Friday",
            ),
            (None, make_plain_page("Top", "No address"), "Top No address"),
            ("nowhere", make_plain_page("Top", "No host"), "Top No host"),
            ("http://a.example/3", None, ""),
            ("http://a.example/4", "", ""),
            (
                "http://c.example/",
                make_plain_page(*range(40_000)),
                " ".join(map(str, range(40_000))),
            ),
        ],
    )


def test_article_keeps_common_sentence_but_drops_site_wide_boilerplate(spark):
    cases = []
    for page_num in range(12):
        lines = [
            f"Story {page_num} has a text of its own.",
            "Often quoted." if page_num % 3 else "Rare.",
        ]
        page = f"<article>{make_plain_page(*lines, 'Follow us!')}</article>"
        cases.append((f"http://a.example/{page_num:02}", page, " ".join(lines)))
    assert_extracts(spark, cases)


def test_empty_input_returns_no_rows(spark):
    assert_extracts(spark, [])


def test_main_text_query_returns_article_text_for_each_page(spark, medium_tables):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, medium_tables, "pages").collect()
    expected = [
        (
            row.page_id,
            extract_article_text(row.html),
            len(extract_article_text(row.html)),
        )
        for row in pages
    ]
    assert_same_rows(
        main_text(spark, medium_tables).select("page_id", "text", "n_chars").collect(),
        expected,
    )
