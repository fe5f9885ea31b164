"""Tests for language identification using held-out accuracy. The languages generated here are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelcast.llm import jobs
from panelcast.llm.language import fit_language_filters, filter_by_language_score
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir

ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzαβγδ"[2 * i : 2 * i + 4] for i in range(11)
}


@pytest.fixture(scope="module")
def training(spark):
    texts = [random_text(1500, 0, alphabet) for alphabet in ALPHABETS.values()]
    return add_conflicting_columns(
        make_documents_df(
            spark,
            [*texts, None, random_text(99, 0, "жзи")],
            lang=[*ALPHABETS, "l0", None],
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_filters(training, slot_bits=16)


def test_identifies_language_of_held_out_documents(spark):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"]
        for row in read_rows(get_test_data_dir("sf0.01"), "documents")
    }
    rows = jobs.identify_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id in sorted(lang_by_doc_id)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == lang_by_doc_id[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_supports_more_languages_than_fit_in_one_byte(spark, model):
    unseen_df = make_documents_df(
        spark,
        [random_text(30, 1, alphabet).upper() for alphabet in ALPHABETS.values()],
        lang=list(ALPHABETS),
    )
    assert model.identify(unseen_df).filter(
        "lang_pred = lang AND score > 0.8"
    ).count() == len(ALPHABETS)


def test_corrects_for_false_positives_in_undersized_filter(training):
    undersized_model = fit_language_filters(training, slot_bits=11)
    hit_rates, _ = undersized_model.shares(
        pa.array([random_text(3000, 2, "абвгдеклмнопрст")])
    )
    assert undersized_model.false_positive_rates.min() > 0.4
    assert np.abs(hit_rates).max() < 0.1


def test_handles_edge_case_rows(spark, model):
    rows = model.identify(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter and row["row_id"] == "clash"


def test_filter_drops_only_texts_without_known_language(spark, model):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [random_text(20, 3, "abcd"), random_text(20, 3, "жзи"), "42", None]
        )
    )
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, []).withColumn("lang", lit("en"))
    assert model.identify(empty_df).collect() == []
    assert fit_language_filters(empty_df).identify(
        make_documents_df(spark, ["text"])
    ).first()[2:] == ("und", 0)
