"""Base interfaces for fitted models and the configs that fit them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame

from panelcast.folders import Location
from panelcast.models.preprocessing import TrainingData

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Regressor(ABC):
    """A fitted model. ``details`` holds training metadata such as hyperparameters, search results or the loss curve."""

    details: dict[str, Any] = field(default_factory=dict, kw_only=True)

    # Whether a prediction depends on earlier rows in the same ``split``.
    looks_back: ClassVar[bool] = False

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = "pred") -> DataFrame:
        """Add the model's raw prediction to a preprocessed DataFrame."""

    def save(self, folder: Location) -> None:
        payload = {
            "kind": type(self).__name__,
            "state": self._write_state(folder),
            "details": self.details,
        }
        (folder / MODEL_FILE).write_json(payload)

    @staticmethod
    def load(folder: Location) -> Regressor:
        payload = (folder / MODEL_FILE).read_json()
        model_cls = {
            subclass.__name__: subclass for subclass in Regressor.__subclasses__()
        }[payload["kind"]]
        return model_cls(
            **model_cls._read_state(folder, payload["state"]),
            details=payload["details"],
        )

    def _write_state(self, folder: Location) -> dict[str, Any]:
        """Return the fields as JSON-serializable values, writing any that need separate files to ``folder``."""
        return {
            name: value for name, value in asdict(self).items() if name != "details"
        }

    @classmethod
    def _read_state(cls, folder: Location, state: dict[str, Any]) -> dict[str, Any]:
        return state


class Recipe(Protocol):
    """A model's hyperparameters. Configs are frozen dataclasses, so their ``repr`` identifies them."""

    def fit(self, data: TrainingData) -> Regressor:
        """Fit a model that predicts ``y``, using the training split."""
