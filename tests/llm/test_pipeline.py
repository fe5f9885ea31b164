"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from panelcast.llm.frames import stored
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    random_text,
    add_conflicting_columns,
)

ORIGINAL = random_text(200, 20)
PASSAGE = random_text(60, 21)
ITEM = random_text(20, 22)
INJECTED_ROWS = [
    (20, ORIGINAL),
    (21, ORIGINAL),
    (22, apply_random_edits(ORIGINAL, 2, 0)),
    (23, f"{random_text(99, 23)}[{PASSAGE}]"),
    (24, f"({PASSAGE}){random_text(99, 24)}"),
    (25, f"{random_text(99, 25)} {ITEM}"),
]


def write_corpus(spark, data_dir, rows):
    docs_df = add_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {
            "lang": when(col("doc_id") != 20, "en"),
            "source": lit(None).cast("string"),
            "n_chars": length("text"),
        }
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(spark, [ITEM], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return the input DataFrame of each stage, followed by the final output."""
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*make_edge_case_rows(), *INJECTED_ROWS],
    )
    stage_outputs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "stored",
            lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
        )
        corpus_pipeline.run(spark, data_dir)
    return [spark.read.parquet(f"{data_dir}/documents.parquet"), *stage_outputs]


@pytest.mark.parametrize(
    "stage, dropped", list(enumerate([[1, 2, 3, 4, None], [7, 21, 22], [10], [25], []]))
)
def test_each_stage_drops_only_expected_documents(tables, stage, dropped):
    before_df, after_df = (df.select("doc_id") for df in tables[stage : stage + 2])
    assert to_sorted_tuples(before_df.exceptAll(after_df)) == to_sorted_tuples(
        [(doc_id,) for doc_id in dropped]
    )
    assert after_df.exceptAll(before_df).isEmpty()


def test_removes_only_duplicate_passage_and_preserves_other_columns(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    changed_df = tables[-2].exceptAll(tables[0]).select("doc_id", "text", "n_chars")
    expected_texts = {23: f"{random_text(99, 23)}[]", 24: f"(){random_text(99, 24)}"}
    assert sorted(changed_df.collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert tables[-1].filter("n_tokens = 0 OR n_tokens <> size(ids)").isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
