"""Test the similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest

from panelcast.llm import chosen_path, jobs
from panelcast.llm.chosen_path import ChosenPathJoin
from panelcast.llm.components import connected_components
from panelcast.llm.salting import MAX_UNSALTED_ROWS
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, settings, get_test_data_dir


def shingles(text):
    words = tuple((text or "").lower().encode().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    """Return each row's ID, cluster ID and number of near-duplicate links."""
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (doc_id, cluster_id, n_links)
        for (doc_id, _), cluster_id, n_links in zip(rows, cluster_ids, link_counts)
    ]


def make_threshold_pair(seed):
    """Return two texts that share 40 of their 50 distinct shingles, a Jaccard similarity of 0.8."""
    words = random_text(54, seed).split()
    return " ".join(words[:49]), " ".join(words[5:])


@pytest.fixture
def salting_early(spark):
    with settings(spark, {MAX_UNSALTED_ROWS.setting: 20}):
        yield


@pytest.fixture(scope="module")
def rows():
    chain = [random_text(300, 20)]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], 5, step))
    left, right = make_threshold_pair(22)
    extra_texts = [
        *make_threshold_pair(21),
        left,
        f"{right} more",
        "X",
        "two words",
        "TWO\nwords",
        "two",
        chain[3],
        chain[3],
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(
            [
                *chain,
                *extra_texts,
                apply_random_edits(random_text(60_000, 1), 200, 1),
                random_text(60, 5),
            ],
            start=20,
        ),
    ]


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark, rows):
    result_df = ChosenPathJoin().classes(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = ChosenPathJoin().keep_one_per_class(docs_df)
    expected = {
        row
        for row, (doc_id, cluster_id, _) in zip(rows, brute_force_clusters(rows))
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_skewed_buckets_are_split_or_tiled_and_links_counted_once(spark, salting_early):
    base = random_text(150, 30)
    passage = random_text(12, 31)
    near_duplicates = [apply_random_edits(base, 1 + i % 2, i) for i in range(70)]
    prefixed_texts = [f"{passage} {random_text(50, 100 + i)}" for i in range(120)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *prefixed_texts,
                *(f"{text} end" for text in prefixed_texts[:30]),
                *[base] * 100,
            ]
        )
    )
    result_df = ChosenPathJoin(recall=0.99999, bucket_limit=24, block_nodes=10).classes(
        make_documents_df(spark, rows)
    )
    assert sorted(result_df.collect()) == brute_force_clusters(rows)


def test_large_near_duplicate_clique_is_linked_without_pairwise_verification(
    spark, salting_early, monkeypatch
):
    def fail_if_called(*_, **__):
        raise AssertionError("A tile of a clique was verified")

    monkeypatch.setattr(chosen_path, "verify", fail_if_called)
    page = random_text(150, 40)
    docs_df = make_documents_df(
        spark, [f"{page} visit {i // 2}" for i in range(20_000)]
    )
    assert ChosenPathJoin().classes(docs_df).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]


def test_links_within_between_and_outside_cliques_are_counted_once(
    spark, salting_early
):
    first_base = random_text(300, 41)
    bases = first_base, apply_random_edits(first_base, 5, 42), random_text(200, 43)
    texts = [apply_random_edits(base, i % 6, i) for base in bases for i in range(60)]
    rows = list(enumerate([*texts, *texts[::7]]))
    join = ChosenPathJoin(
        recall=0.999999, bucket_limit=24, block_nodes=10, clique_limit=60
    )
    assert sorted(
        join.classes(make_documents_df(spark, rows)).collect()
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("recall", [0.5, 0.99])
def test_threshold_pairs_meet_target_recall(spark, recall):
    docs_df = make_documents_df(
        spark, [text for seed in range(500) for text in make_threshold_pair(seed)]
    )
    assert (
        ChosenPathJoin(recall=recall)
        .classes(docs_df)
        .selectExpr("avg(n_links)")
        .first()[0]
        >= recall
    )


def test_runs_needed_increases_with_path_depth_and_target_recall():
    assert (
        ChosenPathJoin(recall=0.9).runs_needed(1)
        < ChosenPathJoin().runs_needed(1)
        < ChosenPathJoin().runs_needed(9)
    )
    assert ChosenPathJoin(threshold=1).runs_needed(9) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


def test_connected_components_of_chain_and_star_graphs(spark, salting_early):
    chain = random.Random(0).sample(range(24), 24)
    edges_df = spark.createDataFrame(
        [
            *pairwise(chain),
            *((200, leaf) for leaf in range(100, 130)),
            (7, 7),
            (300, 300),
        ]
    )
    expected = {
        **dict.fromkeys(range(1, 24), 0),
        **dict.fromkeys([*range(101, 130), 200], 100),
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_empty_input_returns_no_clusters(spark):
    assert ChosenPathJoin().classes(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(get_test_data_dir("sf0.01"), "documents")
    ]
    assert sorted(
        jobs.group_near_duplicates(spark, get_test_data_dir("sf0.01")).collect()
    ) == sorted(brute_force_clusters(rows))
