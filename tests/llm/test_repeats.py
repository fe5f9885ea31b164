"""Tests for BWT merging against sorted suffixes, and for repeat removal against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import bwt, jobs
from panelcast.llm.arrays import utf8_bytes, valid_window_mask
from panelcast.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir


def windows(content, width):
    return [content[start : start + width] for start in range(len(content) - width + 1)]


def brute_force_remove_repeats(texts, width):
    """Yield the removed byte ranges and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        window for content in contents for window in windows(content, width)
    )
    for content in contents:
        repeat_mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows(content, width)):
            if counts[window] > 1:
                repeat_mask[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            content, np.uint8
        )[~repeat_mask].tobytes()


def assert_matches_brute_force(spark, rows, width, **options):
    result_rows = find_repeats(
        add_conflicting_columns(make_documents_df(spark, rows)), width, **options
    ).collect()
    expected = [
        (*row, *result)
        for row, result in zip(
            rows, brute_force_remove_repeats([text for _, text in rows], width)
        )
    ]
    actual = [
        (
            row["doc_id"],
            row["text"],
            list(map(tuple, row["removed"])),
            bytes(row["kept"]),
        )
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4),
    st.integers(2, 13),
)
def test_bwt_merge_sorts_all_rotations_and_preserves_order_within_shards(texts, depth):
    shards = [np.array([*text, 0], np.uint16) for text in texts]
    suffix_arrays = [bwt.build_suffix_array(shard) for shard in shards]
    prefixes = [
        np.resize(np.roll(s, -offset), depth).tolist()
        for s, suffix_array in zip(shards, suffix_arrays)
        for offset in suffix_array
    ]
    merged = bwt.merge_transforms(
        [shard[suffix_array - 1] for shard, suffix_array in zip(shards, suffix_arrays)],
        depth,
    )
    assert merged.rows.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    for prev_row, row, lower_bound in zip(
        merged.rows, merged.rows[1:], merged.common_prefix[1:]
    ):
        lcp_length = len(os.path.commonprefix([prefixes[prev_row], prefixes[row]]))
        assert lower_bound <= lcp_length and (lower_bound == depth) == (
            lcp_length == depth
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=30), st.integers(1, 3)), min_size=1),
    st.integers(2, 9),
)
def test_counts_window_occurrences_across_shards(weighted_texts, width):
    texts, copy_counts = zip(*weighted_texts)
    encoded_texts = utf8_bytes(pa.array(texts))
    counts = Counter(
        window
        for text, n_copies in weighted_texts
        for window in windows(text, width) * n_copies
    )
    actual = bwt.count_window_occurrences(
        encoded_texts, np.array(copy_counts), width, shard_symbols=20
    )[valid_window_mask(encoded_texts, width)]
    assert actual.tolist() == [
        counts[window] for text in texts for window in windows(text, width)
    ]


def test_handles_edge_case_rows_and_boundary_conditions(spark):
    at_threshold, below_threshold, split_text = (
        random_text(99, seed, "abcdefgh")[:size]
        for seed, size in [(20, 200), (21, 199), (22, 300)]
    )
    base_text = random_text(600, 23)
    texts = [
        f"1{at_threshold}2",
        at_threshold,
        f"3{below_threshold}4",
        f"5{below_threshold}6",
        split_text[:150],
        split_text[150:],
        split_text,
        f"{base_text}|{base_text[:900]}",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*texts, apply_random_edits(base_text, 9, 1), "ab" * 100, "cd" * 101],
            start=20,
        ),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splitting_skewed_anchor_groups_preserves_result(spark):
    rng = random.Random(1)
    passage = random_text(8, 24)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(240)]
    assert_matches_brute_force(
        spark,
        list(enumerate(map(passage.join, zip(noise[::2], noise[1::2])))),
        30,
        group_limit=3,
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_only_emptied_rows(spark):
    passage = random_text(60, 25)
    rows = [
        (1, f"aé{passage}éz"),
        (2, f"bũ{passage}èy"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
        (6, random_text(99, 26)),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "az"),
        (2, "by"),
        *rows[3:],
    ]


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(make_documents_df(spark, []), min_bytes=1)


def test_repeat_removal_job_matches_brute_force_on_sample_data(spark):
    docs = read_rows(get_test_data_dir("sf0.001"), "documents")
    sizes = [len(doc["text"].encode()) for doc in docs]
    results = brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc, size, (spans, remaining_bytes) in zip(docs, sizes, results)
    ]
    assert sorted(
        jobs.cut_repeated_passages(spark, get_test_data_dir("sf0.001")).collect()
    ) == sorted(expected)
