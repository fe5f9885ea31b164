"""Preprocessing, regressors, hyperparameter tuning, time series forecasters and model persistence."""

from panelcast.models.linear import LinearModel, Ridge
from panelcast.models.regressor import Regressor
from panelcast.models.sequence import SequenceModel, SequenceRegression
from panelcast.models.trees import BoostedTrees, Forest, TreeModel

__all__ = [
    "BoostedTrees",
    "Forest",
    "LinearModel",
    "Regressor",
    "Ridge",
    "SequenceModel",
    "SequenceRegression",
    "TreeModel",
]
