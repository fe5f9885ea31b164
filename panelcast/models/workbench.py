"""Registry of named models for a training table. Each model is fitted once and saved with its predictions."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from panelcast import __version__
from panelcast.columns import ROW_ID, START_DATE
from panelcast.folders import Location
from panelcast.functions.literals import text
from panelcast.models.bundle import Bundle
from panelcast.models.ensemble import Ensemble
from panelcast.models.linear import Ridge
from panelcast.models.preprocessing import TrainingData
from panelcast.models.regressor import MODEL_FILE, Recipe, Regressor
from panelcast.models.search import ForestSearch
from panelcast.models.sequence import SequenceRegression
from panelcast.models.trees import BoostedTrees, Forest
from panelcast.operators import blending
from panelcast.operators.frames import select_existing_columns, union_by_name
from panelcast.operators.metrics import RUN_ID
from panelcast.session import ThreadSafeCache, run_concurrently
from panelcast.sources.commits import CommitLog
from panelcast.workspace import store

log = logging.getLogger(__name__)

# Hyperparameter grids for the two random searches.
TUNING_GRID = {
    "max_depth": (8, 10, 12, 15),
    "min_samples_split": (10, 20, 30, 50),
    "min_samples_leaf": (5, 10, 15, 20),
    "max_features": ("sqrt", "log2", "0.5"),
    "n_estimators": (50, 100, 150),
}
AGGRESSIVE_GRID = {
    "max_depth": (6, 8, 10),
    "min_samples_split": (30, 50, 100),
    "min_samples_leaf": (15, 20, 30),
    "max_features": ("sqrt", "0.3", "0.2"),
    "n_estimators": (50, 100),
}

MODEL_CONFIGS: Mapping[str, Recipe] = {
    "linear": Ridge(alpha=0.0),
    "ridge": Ridge(),
    "random_forest": Forest(),
    "boosted_trees": BoostedTrees(),
    "sequence": SequenceRegression(),
    "extra_trees": Forest(
        max_depth=12,
        min_samples_split=20,
        min_samples_leaf=10,
        max_features="sqrt",
        bootstrap=False,
    ),
    "forest_tuned": ForestSearch(TUNING_GRID, draws=50),
    "forest_aggressive": ForestSearch(AGGRESSIVE_GRID, draws=30),
}

WEIGHTED_MEMBERS = ("random_forest", "forest_tuned")
VOTING_WEIGHTS = {"forest_tuned": 0.7, "extra_trees": 0.3}
ENSEMBLE_MEMBERS = {
    "weighted_ensemble": WEIGHTED_MEMBERS,
    "voting_ensemble": tuple(VOTING_WEIGHTS),
}


class ModelRegistry:
    """Look up models by name, fitting any that are not yet saved in ``folder``.

    A saved model is reused only if the table content, model config and library version match. Ensembles are not
    persisted here; they are built from their members on demand.
    """

    def __init__(
        self,
        data: TrainingData,
        folder: Location,
        configs: Mapping[str, Recipe] = MODEL_CONFIGS,
    ) -> None:
        self.data = data
        self.folder = folder
        self.recipes = configs
        self._in_memory: dict[str, Regressor] = {}
        self._provided = ThreadSafeCache()

    def fit(self, names: Iterable[str]) -> None:
        """Fit and save the given models concurrently, overwriting any saved versions."""
        run_concurrently(
            self.folder.spark, [partial(self._fit_one, name) for name in names]
        )

    def provide(self, names: Iterable[str]) -> None:
        """Fit any of the given models, or their ensemble members, that are not saved yet. Thread-safe."""
        required = dict.fromkeys(
            member for name in names for member in ENSEMBLE_MEMBERS.get(name, (name,))
        )
        run_concurrently(
            self.folder.spark, [partial(self._saved, name) for name in required]
        )

    def model(self, name: str) -> Regressor:
        if name in ENSEMBLE_MEMBERS:
            weights = self.weights(name)
            members = {member: self.model(member) for member in weights}
            settings = {
                member: model.details["settings"] for member, model in members.items()
            }
            return Ensemble(
                members,
                weights,
                details={"settings": {"weights": weights, "members": settings}},
            )
        commit_dir = self._saved(name)
        if name not in self._in_memory:
            self._in_memory[name] = Regressor.load(commit_dir / "model")
        return self._in_memory[name]

    def bundle(self, name: str, **metadata: Any) -> Bundle:
        """Bundle a model with its preprocessing, ready to be saved for scoring."""
        return Bundle.of(self.data, self.model(name), model=name, **metadata)

    def details(self, name: str) -> dict[str, Any]:
        """Read a model's settings, importances or search results without loading its trees."""
        return (self._saved(name) / "model" / MODEL_FILE).read_json()["details"]

    def weights(self, ensemble: str) -> dict[str, float]:
        return (
            self._searched_weights
            if ensemble == "weighted_ensemble"
            else VOTING_WEIGHTS
        )

    def predicted_rows(self, name: str) -> DataFrame:
        """Read the label and the model's saved prediction for every trainable row."""
        return self.folder.spark.read.parquet((self._saved(name) / "predictions").path)

    def predictions(self, names: Iterable[str]) -> DataFrame:
        """Union the models' predictions into a single run, in the long format used to compute metrics."""
        return union_by_name(map(self._logged, names))

    @cached_property
    def _searched_weights(self) -> dict[str, float]:
        pairs_df = blending.pair_predictions(
            self.predictions(WEIGHTED_MEMBERS), *WEIGHTED_MEMBERS
        )
        best_row = blending.search_weights(pairs_df).filter("is_best").first()
        base_pct = best_row["base_pct"] if best_row else blending.BASE_PERCENTAGES[0]
        return dict(zip(WEIGHTED_MEMBERS, (base_pct / 100, (100 - base_pct) / 100)))

    def _logged(self, name: str) -> DataFrame:
        if name in ENSEMBLE_MEMBERS:
            return blending.weighted_sum(
                self.predictions(ENSEMBLE_MEMBERS[name]), self.weights(name), name
            )
        return self.predicted_rows(name).selectExpr(
            f"0L AS {RUN_ID}",
            f"{text(name)} AS model",
            "split",
            ROW_ID,
            f"{START_DATE} AS report_date",
            "y",
            "pred",
        )

    def _commits(self, name: str) -> CommitLog:
        config_hash = hashlib.sha256(
            f"{__version__} {self.recipes[name]!r}".encode()
        ).hexdigest()[:12]
        return CommitLog(self.folder / self.data.fingerprint / f"{name}-{config_hash}")

    def _saved(self, name: str) -> Location:
        commits = self._commits(name)
        self._provided.get(name, lambda: commits.folders() or self._fit_one(name))
        return commits.folders()[0]

    def _fit_one(self, name: str) -> None:
        log.info("Fitting %s on %d rows", name, self.data.sizes.train)
        model = self.recipes[name].fit(self.data)
        passthrough_cols = (ROW_ID, START_DATE, "split", "y")
        df = self.data.rows.select(*passthrough_cols, *self.data.features)
        predictions_df = select_existing_columns(
            model.predict(df), (*passthrough_cols, "pred", "padded")
        )
        with self._commits(name).new_folder(replace=True) as commit_dir:
            write_tasks = [
                partial(model.save, commit_dir / "model"),
                partial(store, predictions_df, commit_dir / "predictions"),
            ]
            run_concurrently(self.folder.spark, write_tasks)
        self._in_memory[name] = model
