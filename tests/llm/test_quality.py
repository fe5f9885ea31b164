"""Tests for the quality classifier using held-out accuracy and reference formulas. Low-quality texts are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.llm import jobs
from panelcast.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic
from panelcast.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir

TEXTS = [
    random_text(30 + n, n) if n % 2 else random_text(30 + n, n).replace(" ", "### ")
    for n in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (1, None),
        (None, 0),
        (60, None),
        (999, 0),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*TEXTS, None, (None, "no id")])
    )
    labels = add_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, quality int")
    )
    return fit_quality_model(docs_df, labels, n_features=64)


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    scores_pdf = jobs.score_quality(spark, get_test_data_dir("sf0.01")).toPandas()
    held_out_pdf = scores_pdf.query("held_out").merge(
        pd.DataFrame(read_rows(get_test_data_dir("sf0.01"), "labels"))
    )
    assert (
        len(scores_pdf) == 1000
        and (scores_pdf["predicted"] == (scores_pdf["score"] >= 0.3)).all()
    )
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.85
    assert ((held_out_pdf["score"] - held_out_pdf["quality"]) ** 2).mean() < 0.03


def test_text_statistics_match_known_values():
    stats = text_statistics(pa.array(["", "Go go go | 42.\nend\nend", None]))
    assert not any(values[0] or values[2] for values in stats.values())
    expected = {
        "upper_case_share": 1 / 22,
        "digit_share": 2 / 22,
        "symbol_word_share": 1 / 7,
        "stutter_share": 2 / 7,
    }
    assert {name: stats[name][1] for name in expected} == expected
    assert stats["repeated_line_share"][1] == 1 / 3


def test_fourier_features_approximate_gaussian_kernel():
    x = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    z = FourierFeatures.draw(scales, 20_000, seed=1)(x)
    np.testing.assert_allclose(
        z @ z.T, np.exp(-(((x[:, None] - x) / scales) ** 2).sum(axis=2) / 2), atol=0.03
    )


def test_distributed_fit_matches_closed_form_ridge_solution(model):
    z = model.features(np.column_stack(list(text_statistics(pa.array(TEXTS)).values())))
    y = np.arange(60) % 2
    np.testing.assert_allclose(
        model.weights,
        np.linalg.solve(z.T @ z + np.eye(64), z.T @ (y - y.mean())),
        atol=1e-9,
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, labels = fit_isotonic([(1, 0, 0), (1, 1, 1), (3, 6, 1), (2, 6, 2)])
    assert (scores.tolist(), labels.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_handles_edge_case_rows(spark, model):
    rows = model.score(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    ).collect()
    scores = {row["text"]: row["score"] for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and scores[None] == pytest.approx(
        scores[""]
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert scores[random_text(60, 2)] > 0.9


def test_handles_empty_input(spark, model):
    assert model.score(make_documents_df(spark, [])).collect() == []
    untrained_model = fit_quality_model(
        make_documents_df(spark, TEXTS),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert (
        untrained_model.score(make_documents_df(spark, ["text"])).first()["score"]
        == 0.5
    )
