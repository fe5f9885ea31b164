"""Tests that rendezvous hashing respects shard weights and minimizes row reassignment."""

import re
import zlib

import pytest

from panelcast.llm import jobs
from panelcast.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir


def compute_shard_assignments(spark, **weights):
    return (
        spark.range(20_000)
        .withColumns({name: rendezvous_shard("id", w) for name, w in weights.items()})
        .toPandas()
    )


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard")["slot"]
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = compute_shard_assignments(spark, shard=[1, 0, 2, 5])[
        "shard"
    ].value_counts(normalize=True)
    assert fractions.to_dict() == pytest.approx(
        {0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.012
    )


def test_rebalancing_moves_rows_only_to_or_from_changed_shard(spark):
    assignments_pdf = compute_shard_assignments(
        spark,
        before=[1, 1, 2],
        grown=[1, 1, 2, 1],
        heavier=[3, 1, 2],
        drained=[1, 0, 2],
    )
    reassigned = {
        name: assignments_pdf[assignments_pdf[name] != assignments_pdf["before"]]
        for name in ("grown", "heavier", "drained")
    }
    assert set(reassigned["grown"]["grown"]) == {3} and len(
        reassigned["grown"]
    ) == pytest.approx(len(assignments_pdf) / 5, rel=0.05)
    assert set(reassigned["heavier"]["heavier"]) == {0}
    assert set(reassigned["drained"]["before"]) == {1}


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark, capsys):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), *((None, str(i)) for i in range(200))]
        )
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, [1, 2], tie_breakers=["text"])
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_contiguous_slots(sharded_df.toPandas())
    assert to_sorted_tuples(sharded_df) == to_sorted_tuples(repartitioned_df)
    assert (
        sorted(sharded_df.columns) == sorted(docs_df.columns)
        and sharded_df.count() == docs_df.count()
    )
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)
    assert assign_shards(docs_df.limit(0), [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard("doc_id", weights)


def test_builds_shard_manifest_for_sample_data(spark):
    manifest_pdf = jobs.shard_documents(spark, get_test_data_dir("sf0.01")).toPandas()
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(get_test_data_dir("sf0.01"), "documents")
    }
    expected = [
        [doc_id, len(content) + 1, zlib.crc32(content)]
        for doc_id, content in contents.items()
    ]
    assert sorted(
        manifest_pdf[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    ) == sorted(expected)
    assert_contiguous_slots(manifest_pdf)
    assert set(manifest_pdf["shard"]) == set(range(8))
    assert set(manifest_pdf.query("grown_shard != shard")["grown_shard"]) == {8}
