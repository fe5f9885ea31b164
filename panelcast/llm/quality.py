"""Text quality classification using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the regression is fitted in a single
pass that accumulates fixed-size normal equations over all labelled rows. The equations are accumulated per fold, which
provides out-of-fold scores for calibration at no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, pmod

from panelcast.llm.arrays import RaggedArray
from panelcast.llm.frames import stored, make_text_udf
from panelcast.llm.text_statistics import text_statistics
from panelcast.models.arrays import to_matrix

_FOLDS = 4
_ROWS_PER_BATCH = 2048
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            x @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model fitted on mean-centred labels, with a monotonic curve that maps its scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

        Scores depend only on the text. Null texts are scored as empty strings.
        """
        scored = docs.withColumn(
            "score", make_text_udf(self._score_block, "double")("text")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _score_block(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                self.features(_statistics_matrix(texts)) @ self.weights, *self.curve
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 512,
    bandwidth: float = 5.0,
    penalty: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier for the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Null ids and labels are ignored, and multiple labels for the same id are averaged. If no documents are labelled,
    every score is 0.5. ``bandwidth`` is the kernel width in standard deviations of the text statistics.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        x = _statistics_matrix(texts)
        return RaggedArray(x.ravel(), x.shape[1] * np.arange(len(x) + 1)).to_arrow()

    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("y"))
        .dropna()
    )
    stats = docs.select(
        "doc_id", make_text_udf(compute_statistics, "array<double>")("text").alias("x")
    )
    # Assign folds by hashing the statistics so that duplicate texts cannot leak across folds.
    examples = stored(
        stats.join(targets, "doc_id").select(
            "x", "y", pmod(F.hash("x"), lit(_FOLDS)).alias("fold")
        )
    )
    if examples.isEmpty():
        features = FourierFeatures.draw(
            np.ones(_statistics_matrix(pa.array([""])).size), n_features, seed
        )
        return QualityModel(
            features, np.zeros(n_features), (np.zeros(1), np.full(1, 0.5))
        )

    prior, stddevs = examples.select(
        avg("y"), Summarizer.std(array_to_vector("x"))
    ).first()
    # The lower bound prevents a statistic with near-zero training variance from dominating the kernel.
    features = FourierFeatures.draw(
        bandwidth * np.maximum(stddevs.toArray(), 0.02), n_features, seed
    )
    fold_equations = _normal_equations(examples, features, prior)
    total = fold_equations.sum(axis=0)
    oof_weights = np.stack(
        [_solve_ridge(total - held_out, penalty) for held_out in fold_equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, penalty),
        fit_isotonic(_aggregate_score_bins(examples, features, oof_weights)),
    )


def fit_isotonic(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    ``bins`` holds (row count, score sum, label sum) tuples in ascending score order. Return the mean score and the
    mean label of each pool, both increasing.
    """
    pools: list[np.ndarray] = []
    for score_bin in bins:
        pool = np.array(score_bin, float)
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _featurise_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for chunk in (
            batch[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            yield features(to_matrix(chunk["x"])), chunk["y"].to_numpy(), chunk[
                "fold"
            ].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'(y - prior)] for each fold, aggregated from per-partition partial sums."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, n_features, n_features + 1))
        for z, y, folds in _featurise_batches(batches, features):
            for fold in range(_FOLDS):
                sums[fold] += (
                    z[folds == fold].T @ np.column_stack([z, y - prior])[folds == fold]
                )
        if sums.any():
            rows = RaggedArray(
                sums.ravel(), (n_features + 1) * np.arange(_FOLDS * n_features + 1)
            )
            yield pa.record_batch(
                {"row": np.arange(len(rows)), "cells": rows.to_arrow()}
            )

    partial_sums = examples.mapInArrow(sum_partition, "row long, cells array<double>")
    rows = sorted(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("cells")))
        .collect()
    )
    return np.array([vector.toArray() for _, vector in rows]).reshape(
        _FOLDS, n_features, n_features + 1
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _aggregate_score_bins(
    examples: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> list[tuple]:
    """Return (row count, score sum, label sum) per fixed-width bin of out-of-fold scores, in ascending order."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for z, y, folds in _featurise_batches(batches, features):
            yield pa.record_batch(
                {"score": (z * oof_weights[folds]).sum(axis=1).clip(-1, 1), "y": y}
            )

    scored = examples.mapInArrow(score_partition, "score double, y double")
    bins = scored.groupBy(floor(col("score") * _CALIBRATION_STEPS)).agg(
        count("*"), F.sum("score"), F.sum("y")
    )
    return [row[1:] for row in sorted(bins.collect())]
