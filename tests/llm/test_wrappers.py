"""Tests for main text extraction on generated sites. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs, tree_matching
from panelcast.llm.dom import parse_html
from panelcast.llm.wrappers import (
    AlignedPage,
    Slot,
    extract_main_text,
    extract_cohort_texts,
    simple_tree_matching,
)
from tests.llm.corpus import to_sorted_tuples, random_text, add_conflicting_columns
from tests.support import read_rows, get_test_data_dir


def make_article(number):
    return [
        random_text(5, number),
        *(random_text(40, 100 * number + i) for i in range(1, 3 + number % 3)),
    ]


def render_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def anonymous_page(number):
    """Build a page with no semantic markup and more boilerplate than article text."""
    title, first_paragraph, *other_paragraphs = make_article(number)
    teaser = f"<div>{random_text(9, -number)}</div>" if number % 2 else ""
    body = f"<h2>{title}</h2><p>{first_paragraph}</p><div>Please support our work</div>{render_paragraphs(other_paragraphs)}"
    return f"<div>{random_text(400, 999)}</div>{teaser}<div><div>{body}</div><div>{number} views</div></div><div>Bye</div>"


def marked_page(number):
    title, *paragraphs = make_article(number)
    comments = "".join(
        f"<article><p>{random_text(90, -number - i)}</p></article>" for i in range(1, 6)
    )
    return f"""<html><head><title>Site</title><style>p {{}}</style></head><body><form><div class="page has-sidebar">
    <header><h1>Site</h1></header><div id="cookieNotice">{random_text(9, -number)}</div>
    <div class="story"><h1>{title}</h1><div class="body">{render_paragraphs(paragraphs[:1])}<span class="ad">Buy {number}</span>
    <ul><li><a href="/a">More {number}</a><li><a href="/b">Other</a></ul>{render_paragraphs(paragraphs[1:])}</div></div>
    <section id="comments">{comments}</section><aside>{random_text(200, -number)}</aside></div></form></body></html>"""


def table_page(number):
    """Build a table-layout page whose comments have no semantic markup and more total text than the article."""
    comments = "".join(
        f"<div><b>u{i}</b><p>{random_text(18, -number * i)}</p></div>"
        for i in range(1, 9)
    )
    main = f"<div class=x1>{render_paragraphs(make_article(number))}</div><div class=y1>{comments}</div>"
    return f"<table><tr><td><a href=/>Home</a><td>{main}<td>{random_text(15, -number)}<tr><td>Bye</table>"


@pytest.mark.parametrize(
    "page, count",
    [
        (anonymous_page, 2),
        (anonymous_page, 9),
        (marked_page, 1),
        (marked_page, 5),
        (table_page, 3),
    ],
)
def test_extracts_only_article_text(page, count):
    page_numbers = range(1, count + 1)
    assert extract_cohort_texts([page(number) for number in page_numbers]) == [
        "\n\n".join(make_article(n)) for n in page_numbers
    ]


def test_locates_short_article_using_other_cohort_pages():
    short_page = table_page(9).replace(
        render_paragraphs(make_article(9)), render_paragraphs(["Soon", "More"])
    )
    assert (
        extract_cohort_texts([short_page, *map(table_page, range(1, 5))])[0]
        == "Soon\n\nMore"
    )


def test_single_page_retains_unmarked_boilerplate():
    assert random_text(400, 999) in extract_cohort_texts([anonymous_page(1)])[0]


def test_removes_line_within_article_only_if_repeated_on_many_pages():
    pages = [
        f"<article>{render_paragraphs([*make_article(number), 'Follow us'])}</article>"
        for number in range(1, 7)
    ]
    assert all("Follow us" in text for text in extract_cohort_texts(pages[:2]))
    assert extract_cohort_texts(pages) == [
        "\n\n".join(make_article(number)) for number in range(1, 7)
    ]


@pytest.mark.parametrize("paragraph", ['<p class="text">{}</p>', "<div>{}</div>"])
@pytest.mark.parametrize(
    "lengths", [(5, 20, 33, 64, 100), (100, 64, 33, 20, 5), (31, 100, 5, 32, 70, 12)]
)
def test_removes_trailing_boilerplate_regardless_of_paragraph_count(paragraph, lengths):
    articles = [
        [random_text(20, 1000 * length + i) for i in range(length)]
        for length in lengths
    ]
    bodies = ["".join(map(paragraph.format, blocks)) for blocks in articles]
    pages = [
        f"<article>{body}<div>Please support our work</div></article>"
        for body in bodies
    ]
    assert [text.split("\n\n") for text in extract_cohort_texts(pages)] == articles


def random_markup(rng, width):
    parts = []
    for _ in range(rng.randint(width // 3, width)):
        inner_html = (
            random_markup(rng, 3)
            if rng.random() < 0.3
            else f"t{int(rng.paretovariate(0.4))}"
        )
        parts.append(f"<div class={rng.choice('aab')}>{inner_html}</div>")
    return "".join(parts)


def reference_weight(slot, node):
    if slot.label != node.label:
        return 0
    dp_row = [0] * (len(node.children) + 1)
    for child_slot in slot.children:
        prev_row, dp_row = dp_row, [0]
        for column, child in enumerate(node.children):
            dp_row.append(
                max(
                    prev_row[column + 1],
                    dp_row[column],
                    prev_row[column] + reference_weight(child_slot, child),
                )
            )
    return 1 + (slot.example in node.blocks[:1]) + dp_row[-1]


@pytest.mark.parametrize(
    "kept_cells", [0, 2**22], ids=["rows computed again", "whole table"]
)
@pytest.mark.parametrize("seed", range(5))
def test_tree_matching_preserves_order_and_matches_reference_weight(
    monkeypatch, seed, kept_cells
):
    monkeypatch.setattr(tree_matching, "_KEPT_CELLS", kept_cells)
    rng = random.Random(seed)
    wrapper = Slot(parse_html("").label)
    for root in (parse_html(random_markup(rng, 100)) for _ in range(5)):
        slots = simple_tree_matching(wrapper, root)
        weight = sum(
            1 + (slot.example in node.blocks[:1]) for node, slot in slots.items()
        )
        assert weight == reference_weight(wrapper, root)
        for node, slot in slots.items():
            positions = [
                slot.children.index(slots[child])
                for child in node.children
                if child in slots
            ]
            assert slot.label == node.label and positions == sorted(set(positions))
        AlignedPage.of(root, wrapper)


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    versions = [[*make_article(1), f"Edit {number % 5}"] for number in range(20)]
    pages = [
        f"<nav>{number}</nav><article>{render_paragraphs(blocks)}</article>"
        for number, blocks in enumerate(versions)
    ]
    assert extract_cohort_texts(pages) == ["\n\n".join(blocks) for blocks in versions]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;\n\t c&nbsp;<b>d</b>e<br>f</p>",
            "a & b! <p> c de f",
        ),
        (
            "<p><b>one<p>two</i></div><ul><li>three<li>four",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (
            "<p>a<script>x = '</p>';</script> b<!-- c --><span hidden>d</span></p>",
            "a b",
        ),
        (
            "<main><section>one</section><section>two two two two</section></main>",
            "one\n\ntwo two two two",
        ),
        ("<nav>Home</nav><footer>Bye</footer>", ""),
        (
            "<p>a<table><tr><th>b<th>c<tr><td>d<td>e e e e e e</table>",
            "a\n\nb\n\nc\n\nd\n\ne e e e e e",
        ),
        ("<div>one</div><div>two two two two</div>", "one\n\ntwo two two two"),
        ("bare text", "bare text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![odd]>a&#" + "9" * 5000 + ";", "a�"),
    ],
    ids=[
        "references",
        "end tags",
        "unseen",
        "sections",
        "no article",
        "data",
        "divs",
        "no markup",
        "deep",
        "broken",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_cohort_texts([page]) == [text]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("< </ > <![ & p div h1 a article script li x".split())
        ).map("".join)
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(pages):
    assert all(
        block == block.strip()
        for text in extract_cohort_texts(pages)
        for block in text.split("\n\n")
    )


def test_handles_host_skew_and_edge_case_rows(spark):
    hot_host_rows = [
        (
            n,
            f"https://HOT.example:80/{n}",
            anonymous_page(n),
            "\n\n".join(make_article(n)),
        )
        for n in range(1, 90)
    ]
    long_page_blocks = [random_text(30, seed) for seed in range(3000)]
    edge_case_rows = [
        (100, None, "<p>no address</p>", "no address"),
        (101, "https://other.example", None, ""),
        (None, "", "", ""),
        (
            102,
            "https://long.example",
            "".join(f"<div>{block}</div>" for block in long_page_blocks),
            "\n\n".join(long_page_blocks),
        ),
        *[(103, "https://same.example", "<p>again</p>", "again")] * 70,
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(
            [*hot_host_rows, *edge_case_rows],
            "page_id long, url string, html string, text string",
        )
    )
    expected = to_sorted_tuples(pages_df.select("page_id", "url", "text"))
    assert to_sorted_tuples(extract_main_text(pages_df, cohort_pages=30)) == expected
    assert extract_main_text(pages_df.filter("page_id < 0")).collect() == []


def test_extraction_job_returns_article_element_text_on_sample_data(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    texts = {
        (row["page_id"], row["url"]): extract_article_text(row["html"])
        for row in read_rows(get_test_data_dir("sf0.01"), "pages")
    }
    expected = [(*page_key, text, len(text)) for page_key, text in texts.items()]
    assert sorted(
        jobs.extract_articles(spark, get_test_data_dir("sf0.01")).collect()
    ) == sorted(expected)
