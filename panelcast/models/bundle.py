"""Bundles a model with its preprocessing, so everything needed for scoring is saved together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from panelcast.columns import (
    CATEGORICAL_COLUMNS,
    COUNTRY,
    CURATED_FEATURES,
    ROW_ID,
    START_DATE,
    TARGET,
)
from panelcast.folders import Location
from panelcast.models.preprocessing import (
    Preprocessing,
    TrainingData,
    prepare_training_data,
)
from panelcast.models.regressor import Recipe, Regressor
from panelcast.operators.frames import require_columns, with_columns
from panelcast.sources.commits import CommitLog

SCORING_KEY_COLUMNS = (ROW_ID, COUNTRY, START_DATE)


@dataclass(frozen=True)
class Bundle:
    preprocessing: Preprocessing
    model: Regressor
    metadata: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, data: TrainingData, fitted: Regressor, /, **metadata: Any) -> Bundle:
        provenance = {
            "target": TARGET,
            "features": data.features,
            "training_data": data.fingerprint,
        }
        return cls(
            data.preprocessing,
            fitted,
            {**metadata, **provenance, "settings": fitted.details["settings"]},
        )

    @classmethod
    def train(cls, features: DataFrame, config: Recipe) -> Bundle:
        """Fit the preprocessing and a single model on a stored curated table."""
        data = prepare_training_data(features)
        return cls.of(data, config.fit(data))

    def score(
        self,
        features: DataFrame,
        history: DataFrame | None = None,
        keep: Sequence[str] = SCORING_KEY_COLUMNS,
    ) -> DataFrame:
        """Score rows of the curated table, returning the ``keep`` columns unchanged and a non-negative ``prediction``.

        A prediction never depends on which other rows are scored. Sequence models read each row's preceding rows from
        ``history``, the full feature table. A missing feature column or prediction raises an error.
        """
        require_columns(
            features, (*CATEGORICAL_COLUMNS, *CURATED_FEATURES), "The feature table"
        )
        if not self.model.looks_back or features is history:
            scored = self._predict(features, keep)
        elif history is None or features.isStreaming:
            raise ValueError(
                "A sequence model needs the whole feature table as its history, and cannot score a stream"
            )
        else:
            scored = features.join(self._predict(history, (ROW_ID,)), ROW_ID, "left")
        error_expr = "raise_error('The model has no prediction for a row; its history is missing or too short')"
        return scored.selectExpr(
            *keep, f"greatest(coalesce(pred, {error_expr}), 0D) AS prediction"
        )

    def _predict(self, features: DataFrame, keep: Sequence[str]) -> DataFrame:
        df = with_columns(
            features, {"split": "'all'", "_given": f"struct({', '.join(keep)})"}
        )
        return self.model.predict(self.preprocessing.apply(df)).select(
            "_given.*", "pred"
        )

    def save(self, folder: Location) -> None:
        """Save as the folder's current bundle. Readers see the previous version until the new one is committed."""
        with CommitLog(folder).new_folder(replace=True) as version:
            self.preprocessing.save(version / "preprocessing")
            self.model.save(version / "model")
            (version / "metadata.json").write_json(self.metadata)

    @classmethod
    def load(cls, folder: Location) -> Bundle:
        versions = CommitLog(folder).folders()
        if not versions:
            raise FileNotFoundError(f"{folder.path} holds no finished model")
        (version,) = versions
        metadata = (version / "metadata.json").read_json()
        return cls(
            Preprocessing.load(version / "preprocessing"),
            Regressor.load(version / "model"),
            metadata,
        )
