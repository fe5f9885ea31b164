"""Fit and apply the preprocessing that turns curated features into model input."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from panelcast.columns import (
    CATEGORICAL_COLUMNS,
    CURATED_FEATURES,
    MODEL_FEATURES,
    ROW_ID,
    SCREENED_COLUMNS,
    START_DATE,
    TARGET,
)
from panelcast.folders import Location
from panelcast.functions.literals import double
from panelcast.functions.numeric import clip, finite
from panelcast.operators.encoding import LabelCodes
from panelcast.operators.feature_tables import filter_trainable
from panelcast.operators.frames import aggregate, require_columns, with_columns
from panelcast.operators.outliers import Bounds, percentile_bounds, tail_bounds
from panelcast.operators.quantiles import Distributions
from panelcast.operators.splits import SplitSizes, ChronologicalIndex
from panelcast.session import ThreadSafeCache, run_concurrently
from panelcast.workspace import checkpoint

log = logging.getLogger(__name__)

# If any feature exceeds the threshold in absolute value, all features are clipped to these training set quantiles.
CAP_THRESHOLD = 1e10
CAP_QUANTILES = (0.001, 0.999)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble an MLlib vector without categorical metadata, so trees treat label-encoded features as numeric."""
    return array_to_vector(F.expr(f"array({', '.join(features)})"))


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing parameters. Applying them is stateless, so it also works on streaming DataFrames."""

    bounds: Bounds
    codes: Sequence[LabelCodes]
    caps: Bounds = field(default_factory=dict)
    means_and_scales: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    features: tuple[str, ...] = MODEL_FEATURES

    def winsorized(self, column: str) -> str:
        return (
            clip(column, *map(double, self.bounds[column]))
            if column in self.bounds
            else column
        )

    def add_codes(self, df: DataFrame) -> DataFrame:
        require_columns(
            df, (*CATEGORICAL_COLUMNS, *CURATED_FEATURES), "The feature table"
        )
        for encoder in self.codes:
            df = encoder.encode(df)
        return df

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode, winsorize, replace non-finite values with 0, cap and scale. Steps not yet fitted are skipped."""
        return with_columns(
            self.add_codes(df), {name: self._formula(name) for name in self.features}
        )

    def save(self, folder: Location) -> None:
        for encoder in self.codes:
            encoder.save(folder / "codes")
        state = {
            name: getattr(self, name)
            for name in ("features", "bounds", "caps", "means_and_scales")
        }
        (folder / "preprocessing.json").write_json(
            {**state, "categories": [encoder.column for encoder in self.codes]}
        )

    @classmethod
    def load(cls, folder: Location) -> Preprocessing:
        state = (folder / "preprocessing.json").read_json()
        encoders = [
            LabelCodes.load(folder / "codes", column) for column in state["categories"]
        ]
        return cls(
            state["bounds"],
            encoders,
            state["caps"],
            state["means_and_scales"],
            tuple(state["features"]),
        )

    def _formula(self, feature: str) -> str:
        expr = finite(self.winsorized(feature), otherwise="0D")
        if feature in self.caps:
            lower, upper = map(double, self.caps[feature])
            expr = f"least(greatest({expr}, {lower}), {upper})"
        if feature in self.means_and_scales:
            mean, scale = map(double, self.means_and_scales[feature])
            expr = f"({expr} - {mean}) / {scale}"
        return expr


@dataclass(frozen=True)
class TrainingData:
    """The trainable rows of a curated table, with their ``split``, and the preprocessing fitted to them.

    ``fingerprint`` is a hash of the model input, used to match a saved model to its data.
    ``derived`` caches intermediate tables shared by several models.
    """

    table: DataFrame
    timeline: ChronologicalIndex
    preprocessing: Preprocessing
    fingerprint: str | None = None
    derived: ThreadSafeCache = field(
        default_factory=ThreadSafeCache, init=False, repr=False, compare=False
    )

    @property
    def features(self) -> tuple[str, ...]:
        return self.preprocessing.features

    @property
    def sizes(self) -> SplitSizes:
        return self.timeline.sizes

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with preprocessed features and the winsorized, unscaled label ``y``. Requires no shuffle."""
        return self._preprocessed(self.table)

    @cached_property
    def ordered_rows(self) -> DataFrame:
        """The preprocessed rows plus ``ord``, their chronological row number. Requires a shuffle."""
        return self._preprocessed(self.timeline.number(self.table))

    def _preprocessed(self, df: DataFrame) -> DataFrame:
        return self.preprocessing.apply(df).selectExpr(
            "*", f"{self.preprocessing.winsorized(TARGET)} AS y"
        )


def winsor_bounds(distributions: Distributions) -> Bounds:
    """Return the 1st and 99th percentile bounds. The target is clipped twice, which narrows its bounds slightly."""
    return percentile_bounds(distributions, twice=[TARGET])


def split_and_encode(features_df: DataFrame) -> TrainingData:
    """Split the trainable rows, fit label encoders on them and clip bounds on all rows. Does not fit caps or scaling."""
    trainable_df = filter_trainable(features_df)

    def assign_splits(counts_df: DataFrame) -> tuple[DataFrame, ChronologicalIndex]:
        time_index = ChronologicalIndex.of(counts_df, weight="n")
        return time_index.add_split(trainable_df), time_index

    def split_and_fit_encoders() -> list:
        # Count rows per day and category in one scan, then reuse the counts for the time index and all encoders.
        counts_df = checkpoint(
            aggregate(
                trainable_df, (START_DATE, *CATEGORICAL_COLUMNS), {"n": "count(*)"}
            )
        )
        encoder_jobs = (
            partial(LabelCodes.fit, counts_df, column) for column in CATEGORICAL_COLUMNS
        )
        return run_concurrently(
            features_df.sparkSession, [partial(assign_splits, counts_df), *encoder_jobs]
        )

    ((split_df, time_index), *encoders), bounds = run_concurrently(
        features_df.sparkSession,
        [
            split_and_fit_encoders,
            lambda: winsor_bounds(Distributions.of(features_df, SCREENED_COLUMNS)),
        ],
    )
    return TrainingData(split_df, time_index, Preprocessing(bounds, encoders))


def prepare_training_data(features_df: DataFrame) -> TrainingData:
    """Fit all preprocessing on a materialized curated table. Caps, means and scales use only the training split.

    Each step scans only the columns it needs and shuffles only aggregates.
    """
    data = split_and_encode(features_df)
    split_stats = _summarise_splits(data)
    if np.any(_max_abs_values(split_stats) > CAP_THRESHOLD):
        log.warning(
            "A feature exceeds %g; capping all features to their train percentiles",
            CAP_THRESHOLD,
        )
        data = replace(
            data, preprocessing=replace(data.preprocessing, caps=fit_caps(data))
        )
        split_stats = _summarise_splits(data)

    scaling = {}
    if "train" in split_stats:
        means, scales = _means_and_scales(split_stats["train"]["figures"])
        _check_finite(data.features, split_stats, means, scales)
        scaling = dict(zip(data.features, zip(means.tolist(), scales.tolist())))
    split_digests = sorted(
        (split, row["figures"]["count"], row["digest"])
        for split, row in split_stats.items()
    )
    fingerprint = hashlib.sha256(repr(split_digests).encode()).hexdigest()[:16]
    return replace(
        data,
        preprocessing=replace(data.preprocessing, means_and_scales=scaling),
        fingerprint=fingerprint,
    )


def fit_caps(unscaled: TrainingData) -> Bounds:
    return tail_bounds(
        unscaled.rows.filter("split = 'train'"),
        unscaled.sizes.train,
        unscaled.features,
        CAP_QUANTILES,
    )


def _summarise_splits(data: TrainingData) -> dict[str, Row]:
    stats = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col("vector")
    )
    row_hash = F.expr(
        f"xxhash64({ROW_ID}, {START_DATE}, y, {', '.join(data.features)})"
    )
    vectors_df = data.rows.select(
        "split", feature_vector(data.features).alias("vector"), row_hash.alias("digest")
    )
    summary_df = vectors_df.groupBy("split").agg(
        stats.alias("figures"), bit_xor("digest").alias("digest")
    )
    return {row["split"]: row for row in summary_df.collect()}


def _max_abs_values(split_stats: Mapping[str, Row]) -> np.ndarray:
    """Return each feature's maximum absolute value across splits. The mean is included so that NaNs propagate."""
    extremes = [
        row["figures"][name].toArray()
        for row in split_stats.values()
        for name in ("min", "max", "mean")
    ]
    return np.abs(extremes).max(axis=0, initial=0.0)


def _means_and_scales(train_stats: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return feature means and population standard deviations. Constant features centre to exactly 0, with scale 1."""
    minimum, maximum, mean, variance = (
        train_stats[name].toArray() for name in ("min", "max", "mean", "variance")
    )
    stddev = np.sqrt(variance * (train_stats["count"] - 1) / train_stats["count"])
    is_constant = (minimum == maximum) | (stddev == 0)
    return np.where(is_constant, minimum, mean), np.where(is_constant, 1.0, stddev)


def _check_finite(
    features: Sequence[str],
    split_stats: Mapping[str, Row],
    means: np.ndarray,
    scales: np.ndarray,
) -> None:
    """Raise if scaling would produce non-finite values. Checking each feature's most extreme value is sufficient."""
    is_finite = np.isfinite((_max_abs_values(split_stats) + np.abs(means)) / scales)
    if not is_finite.all():
        raise ValueError(
            f"Not finite after preprocessing: {', '.join(np.array(features)[~is_finite])}"
        )
