"""Tests for diff-based boilerplate removal and HTML parsing. All pages except the samples are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_text, collect_sorted, table, with_colliding_columns
from tillworks.llm import page_diff, queries
from tillworks.llm.html_lines import extract_text_lines
from tillworks.llm.page_diff import extract_main_text, lcs_positions

MARKUP_CASES = [
    (
        "<p>a&nbsp;&amp;\n b<br>c</p><p> </p><p>&#x1F600;&lt;p&gt;",
        "a & b c\n\n\U0001f600<p>",
    ),
    (
        "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>x --><p>in<b>li</b>ne",
        "inline",
    ),
    (
        "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
        "text",
    ),
    (
        "<div class='cookie-banner'>c</div><p class=ad>a<p>text<div id=comments><p>c</p></div>",
        "text",
    ),
    (
        "<p>out</p><article><header><h1>T</h1>by me</header><ul><li>a<li><a href=x>b</a></ul></article>",
        "T\n\na\n\nb",
    ),
    (
        "<article><p>text</p><section class=comments><article>reply</article></section></article>",
        "text",
    ),
    (
        "<body class=sidebar><div class=has-sidebar><p>text <span class=ad>buy</span></p><p hidden>h</div>",
        "text",
    ),
    (
        "<form>login<main><h2 id=search>Search</h2><pre><i class=comment># x</i></pre></main>",
        "Search\n\n# x",
    ),
    (
        "<div><a href=a>Home</a> | <a href=b>News</a></div><p>See <a href=c>this</a>.",
        "See this.",
    ),
    ("</div></p><![odd]><p>text &#" + "9" * 5000 + ";", "text �"),
    ("<div>" * 20_000 + "deep", "deep"),
    (None, ""),
    ("", ""),
]


def pages(spark, rows):
    return table(spark, list(rows), "page_id long, url string, html string").coalesce(2)


def make_templated_page(*paragraphs: str) -> str:
    """Build a page whose boilerplate can only be detected by diffing it against another page."""
    return "".join(
        f"<div>{line}</div>"
        for line in ["Welcome", *paragraphs[:1], "Advert", *paragraphs[1:], "Imprint"]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in sample("pages", "html").items()
    ]
    assert (
        collect_sorted(
            queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize("pages_per_run", [1, 1000])
def test_removes_unmarked_boilerplate_regardless_of_run_boundaries(
    spark, monkeypatch, pages_per_run
):
    monkeypatch.setattr(page_diff, "MIN_PAGES_PER_RUN", pages_per_run)
    bodies = [
        (random_text(20, i), "Welcome", random_text(20, 500 + i)[::-1])[:: 1 + i % 2]
        for i in range(120)
    ]
    rows = [
        (
            i,
            f"https://Site.example:80/{i // 2:03}/story-{i}",
            make_templated_page(*body),
        )
        for i, body in enumerate(bodies)
    ]
    actual = collect_sorted(
        extract_main_text(pages(spark, rows)),
        "page_id",
        "text",
        "paired_with",
        "n_shared_lines",
    )
    assert actual == [(i, "\n\n".join(body), i ^ 1, 3) for i, body in enumerate(bodies)]


def test_preserves_text_shared_by_duplicates_other_hosts_and_quotes(spark):
    story = random_text(30, 1)
    other_story = random_text(30, 2)
    rows = [
        (1, "http://a.example/news/1", make_templated_page(other_story)),
        (2, "http://a.example/news/2", make_templated_page(story)),
        (3, "http://a.example/news/2?print", make_templated_page(story)),
        (4, "http://b.example/news/2", make_templated_page(other_story)),
        (
            5,
            "http://c.example/1",
            f"<article><p>Quoted</p><p>{story}</p><div>Pass it on</div></article>",
        ),
        (
            6,
            "http://c.example/2",
            f"<article><p>Quoted</p><p>{other_story}</p><div>Pass it on</div></article>",
        ),
    ]
    texts = dict(
        collect_sorted(extract_main_text(pages(spark, rows)), "page_id", "text")
    )
    assert (texts[1], texts[2], texts[3], texts[5]) == (
        other_story,
        story,
        story,
        f"Quoted\n\n{story}",
    )
    assert texts[4] == f"Welcome\n\n{other_story}\n\nAdvert\n\nImprint"


def test_pairing_skips_duplicates_across_run_boundaries(spark, monkeypatch):
    monkeypatch.setattr(page_diff, "MIN_PAGES_PER_RUN", 1)
    stories = [
        random_text(30, i // page_diff.REACH) for i in range(20 * page_diff.REACH)
    ]
    rows = [
        (i, f"http://a.example/{i:03}", make_templated_page(story))
        for i, story in enumerate(stories)
    ]
    assert collect_sorted(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(stories))


@pytest.mark.parametrize("stamped", [False, True])
def test_removes_boilerplate_from_long_sequences_of_duplicates(spark, stamped):
    def make_duplicates(seed, count):
        return [
            (random_text(60, seed), f"Visit {seed}-{i}")[: 1 + stamped]
            for i in range(count)
        ]

    bodies = [
        *make_duplicates(1, 40),
        *make_duplicates(2, 1000),
        *make_duplicates(3, 1),
        *make_duplicates(4, 40),
    ]
    rows = [
        (i, f"http://a.example/story?session={i:04}", make_templated_page(*body))
        for i, body in enumerate(bodies)
    ]
    unpaired_rows = [
        (-1, f"http://b.example/story?session={i:04}", make_templated_page(*body))
        for i, body in enumerate(make_duplicates(5, 20))
    ]
    actual = collect_sorted(
        extract_main_text(pages(spark, rows + unpaired_rows)),
        "page_id",
        "text",
        "n_shared_lines",
    )
    assert actual[20:] == [(i, "\n\n".join(body), 3) for i, body in enumerate(bodies)]
    assert all(
        text.startswith(f"Welcome\n\n{random_text(60, 5)}") and n_shared == 0
        for _, text, n_shared in actual[:20]
    )


def test_pairing_skips_any_number_of_superset_pages(spark):
    story = random_text(30, 0)
    bodies = [
        (story,),
        *((story, random_text(30, seed)) for seed in range(1, 40)),
        (random_text(30, 40),),
    ]
    rows = [
        (i, f"http://a.example/{i:03}", make_templated_page(*body))
        for i, body in enumerate(bodies)
    ]
    assert collect_sorted(
        extract_main_text(pages(spark, rows)), "page_id", "text", "paired_with"
    )[0] == (0, story, 40)


def test_removes_long_boilerplate_and_preserves_short_near_duplicate_articles(spark):
    boilerplate = "".join(f"<div>{random_text(30, 100 + i)}</div>" for i in range(20))
    story = random_text(25, 1)
    bodies = [
        (story, "Seen on Monday at 09:15:02 from a newsletter"),
        (story, "Seen on Friday at 17:40:31 from a search"),
        (random_text(25, 2),),
        ("The library stays closed until Thursday.",),
        ("图书馆因为屋顶维修将一直关闭到星期四，借出的图书可以晚些归还。",),
    ]
    rows = [
        (i, f"http://a.example/{i}", make_templated_page(*body) + boilerplate)
        for i, body in enumerate(bodies)
    ]
    actual = collect_sorted(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(i, "\n\n".join(body)) for i, body in enumerate(bodies)]


def test_unpaired_pages_fall_back_to_markup_heuristics(spark):
    rows = [(i, None, page) for i, (page, _) in enumerate(MARKUP_CASES)]
    actual = collect_sorted(
        extract_main_text(with_colliding_columns(pages(spark, rows))),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [(i, text, len(text)) for i, (_, text) in enumerate(MARKUP_CASES)]


def test_handles_duplicate_rows_long_pages_and_empty_input(spark):
    lines_by_page = [[f"{prefix} {i}" for i in range(30_000)] for prefix in "ab"]
    rows = [(None, "//x.example/a", make_templated_page(*lines_by_page[0]))] * 2 + [
        (1, "x.example/b", make_templated_page(*lines_by_page[1]))
    ]
    texts = ["\n\n".join(lines) for lines in lines_by_page]
    assert collect_sorted(extract_main_text(pages(spark, rows)), "text") == [
        (texts[0],),
        (texts[0],),
        (texts[1],),
    ]
    assert extract_main_text(pages(spark, [])).count() == 0


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abcde", max_size=25), st.text("abcdf", max_size=25))
def test_lcs_positions_form_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? <!-- --> p li a script &# & ; = " class x'.split() + [" "]
        )
    )
)
def test_arbitrary_markup_parses_to_normalized_non_empty_lines(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in extract_text_lines("".join(fragments))
    )
