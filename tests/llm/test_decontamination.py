"""Test that injected benchmark items are detected and clean texts are not flagged. All questions are synthetic."""

import pytest

from panelcast.llm import jobs
from panelcast.llm.decontamination import TemplateMatcher
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    to_sorted_tuples,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir

WORD_PROBLEM_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. Then {5} walks {3} {6} back home with a basket of plums. "
    "How far has {7} walked when {8} calls?"
)
ORIGINAL = WORD_PROBLEM_TEMPLATE.format(
    "Alice", "Bruno", 3, "1,200", "km", "Alice", "km", "Alice", "Bruno"
)
BENCHMARK_ITEMS = [
    ORIGINAL,
    "Who first mapped the große river?",
    "17 + 25 = 42, 8 * 9 = 72, 6 - 1 = 5",
    "Why not?",
    None,
    "",
]

# Each case is (text, expected item IDs, whether the match is reparameterised).
CASES = {
    "verbatim": (ORIGINAL, [0], False),
    "upper case": (ORIGINAL.upper(), [0], False),
    "lower case without punctuation": (
        ORIGINAL.lower().replace(". ", "\n"),
        [0],
        False,
    ),
    "other values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Chen", "Dara", "seven", 2.5, "miles", "Chen", "miles", "Chen", "Dara"
        ),
        [0],
        True,
    ),
    "inconsistent values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Chen", "Dara", 7, 7, "miles", "Emil", "hours", "Fay", "Gus"
        ),
        [],
        False,
    ),
    "a word inserted": (
        ORIGINAL.replace("back home", "all the way back home"),
        [0],
        False,
    ),
    "first half": (" ".join(ORIGINAL.split()[:16]), [0], False),
    "a common phrase": ("back home with a basket of plums. How far", [], False),
    "short item": ("WHO FIRST MAPPED THE GROSSE RIVER", [1], False),
    "mostly numbers": (BENCHMARK_ITEMS[2], [2], False),
    "only other numbers": ("1 2 3 4 5 6 7 8 9 10 11", [], False),
    "too short to tell": (BENCHMARK_ITEMS[3], [], False),
    "two items": (f"{BENCHMARK_ITEMS[1]} {ORIGINAL}", [0, 1], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return add_conflicting_columns(
        make_documents_df(
            spark,
            [*BENCHMARK_ITEMS, (0, ORIGINAL), (None, random_text(20, 5))],
            "item_id",
        )
    )


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    texts = [
        f"{random_text(30, 20)} {text} {random_text(30, 21)}"
        for text, _, _ in CASES.values()
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts, case=list(CASES)))
    return {
        row["case"]: row for row in TemplateMatcher().flag(docs_df, benchmark).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_injected_cases_get_expected_flags(flagged, case):
    _, item_ids, is_reparameterised = CASES[case]
    row = flagged[case]
    assert (row["contaminated"], row["item_ids"], row["reparameterised"]) == (
        bool(item_ids),
        item_ids,
        is_reparameterised,
    )


def test_drops_only_contaminated_rows_without_matching_across_rows(spark, benchmark):
    split_item_rows = [(30, "who first mapped"), (31, "the große river")]
    contaminated_rows = [
        (8, ORIGINAL),
        (None, ORIGINAL),
        (None, ORIGINAL),
        (32, f"{random_text(50_000, 30)} {ORIGINAL}"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), *split_item_rows, *contaminated_rows]
        )
    ).coalesce(1)
    clean_df = TemplateMatcher().drop_contaminated(docs_df, benchmark)
    expected = [
        row
        for row in [*make_edge_case_rows(), *split_item_rows]
        if row != (None, random_text(60, 5))
    ]
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_flags_item_quoted_by_half_of_corpus(spark, benchmark):
    docs_df = make_documents_df(
        spark,
        [
            BENCHMARK_ITEMS[1] if i % 2 else random_text(9, i)
            for i in range(100, 10_100)
        ],
    )
    flags_df = (
        TemplateMatcher()
        .flag(docs_df, benchmark)
        .selectExpr("doc_id % 2 AS is_odd", "item_ids")
    )
    assert sorted(flags_df.groupBy(flags_df.columns).count().collect()) == [
        (0, [], 5_000),
        (1, [1], 5_000),
    ]


def test_empty_corpus_or_benchmark_flags_nothing(spark, benchmark):
    assert (
        TemplateMatcher().flag(make_documents_df(spark, []), benchmark).collect() == []
    )
    result_df = TemplateMatcher().flag(
        make_documents_df(spark, [ORIGINAL, None]),
        make_documents_df(spark, [], "item_id"),
    )
    assert [row[2:] for row in result_df.collect()] == [(False, [], 0, False)] * 2


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(spark):
    docs, items = (
        read_rows(get_test_data_dir("sf0.01"), table)
        for table in ("documents", "benchmark")
    )
    expected = [
        (
            d["doc_id"],
            [i["item_id"] for i in items if i["text"].upper() in d["text"].upper()],
        )
        for d in docs
    ]
    result_df = jobs.flag_benchmark_leaks(spark, get_test_data_dir("sf0.01")).select(
        "doc_id", "item_ids"
    )
    assert sorted(result_df.collect()) == sorted(expected) and any(
        ids for _, ids in expected
    )
