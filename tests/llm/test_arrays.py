"""Test the flat-array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.arrays import (
    blocks,
    code_points,
    argsort_hashes,
    ngram_hashes,
    word_hashes,
)
from panelcast.llm.frames import map_groups
from tests.support import settings as spark_settings

texts = st.lists(st.none() | st.text("ab \n\0é😀", max_size=12), max_size=6)


@settings(deadline=None, database=None)
@given(texts)
def test_word_and_bigram_hashes_match_iff_inputs_match(rows):
    words = [(text or "").encode().split() for text in rows]
    hashes = word_hashes(pa.array(["sliced off", *rows])[1:])
    for hashed, items in [
        (hashes, words),
        (ngram_hashes(hashes, 2), [list(zip(row, row[1:])) for row in words]),
    ]:
        flat_items = [item for row in items for item in row]
        assert hashed.lengths.tolist() == list(map(len, items))
        assert (
            len(set(zip(flat_items, hashed.values)))
            == len(set(flat_items))
            == len(set(hashed.values))
        )


@settings(deadline=None, database=None)
@given(texts)
def test_blocks_contain_each_code_point_exactly_once(rows):
    actual = [
        row.tolist()
        for block in blocks(pa.array(rows, pa.string()), 70)
        for row in code_points(block)
    ]
    assert actual == [list(map(ord, text or "")) for text in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)))
def test_argsort_hashes_is_stable(values):
    assert argsort_hashes(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    def count_by_key(groups):
        yield pa.RecordBatch.from_struct_array(groups["key"].value_counts())

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
        result_df = map_groups(df, "key", count_by_key, "values long, counts long")
        assert sorted(result_df.collect()) == [(key, 2 * key + 1) for key in range(10)]
