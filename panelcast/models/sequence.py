"""A sequence model that predicts each label from the features of the preceding rows, trained with early stopping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from panelcast.columns import ROW_ID, START_DATE
from panelcast.functions.calendar import date_sort_key_nulls_last
from panelcast.functions.literals import double
from panelcast.models.linear import centre_cross_products, collect_cross_products, dot
from panelcast.models.preprocessing import TrainingData
from panelcast.models.regressor import Regressor
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    break_codegen_stage,
    with_columns,
)
from panelcast.operators.lookup import left_join
from panelcast.operators.sequences import SEQUENCE_LENGTH, sequence_examples
from panelcast.operators.series import add_window_columns
from panelcast.operators.slices import Ordering
from panelcast.workspace import checkpoint


def squash_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Map scaled features into (-1, 1) with softsign, so an outlier in one row cannot dominate later predictions."""
    return with_columns(df, {name: f"{name} / (1 + abs({name}))" for name in features})


@dataclass(frozen=True)
class SequenceModel(Regressor):
    """A linear filter over lagged softsign features. ``steps`` holds the weights for each time step, oldest first."""

    intercept: float
    steps: list[dict[str, float]]

    looks_back = True

    def predict(self, df: DataFrame, output_col: str = "pred") -> DataFrame:
        """Replace the feature columns with the prediction and a ``padded`` flag.

        The first rows of a split lack a full lookback window. They are flagged as ``padded`` and backfilled with the
        split's first prediction, or null if it has none. Null dates sort last. Each row is reduced to one value per
        time step before the shuffle.
        """
        length = len(self.steps)
        contributions = {
            f"_share_{length - step}": dot(weights)
            for step, weights in enumerate(self.steps)
        }

        def sum_lagged_contributions(window: str) -> dict[str, str]:
            lag_exprs = (
                f"lag(_share_{offset}, {offset}) OVER ({window})"
                for offset in range(1, length + 1)
            )
            return {"_own": " + ".join((double(self.intercept), *lag_exprs))}

        ordering = Ordering(("split",), ("_day", ROW_ID))
        date_key = {"_day": date_sort_key_nulls_last(START_DATE)}
        contributions_df = add_columns(
            squash_features(df, self.steps[0]), {**contributions, **date_key}
        ).drop(*self.steps[0])
        preds_df = checkpoint(
            add_window_columns(
                break_codegen_stage(contributions_df),
                ordering,
                (sum_lagged_contributions,),
                reach=length,
            ).drop(*contributions)
        )
        first_pred_expr = f"min_by(_own, {ordering.position})"
        first_preds_df = aggregate(
            preds_df.filter("_own IS NOT NULL"), ("split",), {"_first": first_pred_expr}
        )
        joined_df = left_join(
            preds_df, first_preds_df, ("split",), broadcast=True
        ).drop("_day")
        return add_columns(
            joined_df, {output_col: "coalesce(_own, _first)", "padded": "_own IS NULL"}
        ).drop("_own", "_first")


@dataclass(frozen=True)
class SequenceRegression:
    """Minimises squared error by conjugate gradients and keeps the epoch with the lowest validation loss.

    Early stopping provides the regularisation. Every epoch uses all training examples, but the data is read only once:
    gradients and losses are computed exactly from the cross products of the training and validation splits.
    """

    length: int = SEQUENCE_LENGTH
    max_epochs: int = 50
    patience: int = 10

    def fit(self, data: TrainingData) -> SequenceModel:
        train_val_df = squash_features(
            data.rows.filter("split <> 'test'"), data.features
        )
        examples_df = sequence_examples(train_val_df, data.features, length=self.length)
        history_exprs = [f"history[{step}]" for step in range(self.length)]
        train_gram, val_gram = collect_cross_products(
            examples_df,
            history_exprs,
            self.length * len(data.features),
            ("train", "val"),
        )
        stopping_metric = "val_loss" if val_gram[0, 0] else "train_loss"

        losses, best_metrics, best_coefs = [], None, None
        for epoch, coefs in enumerate(
            islice(_descend(train_gram), self.max_epochs), start=1
        ):
            losses.append(
                {
                    "epoch": epoch,
                    "train_loss": _mean_squared_error(train_gram, coefs),
                    "val_loss": _mean_squared_error(val_gram, coefs),
                }
            )
            if (
                best_metrics is None
                or losses[-1][stopping_metric] < best_metrics[stopping_metric]
            ):
                best_metrics, best_coefs = losses[-1], coefs
            elif epoch - best_metrics["epoch"] >= self.patience:
                break

        steps = [
            dict(zip(data.features, weights))
            for weights in best_coefs[1:].reshape(self.length, -1).tolist()
        ]
        details = {
            "settings": asdict(self),
            "best_epoch": best_metrics["epoch"],
            "losses": losses,
        }
        return SequenceModel(float(best_coefs[0]), steps, details=details)


def _descend(gram: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the intercept and weights after each conjugate-gradient step until convergence. Yields at least once."""
    means, centred_gram = centre_cross_products(gram)
    xtx = centred_gram[:-1, :-1]
    residual = centred_gram[:-1, -1]
    weights = np.zeros(len(xtx))
    direction = residual
    tolerance = 1e-24 * (residual @ residual)
    while True:
        xtx_direction = xtx @ direction
        residual_norm_sq = residual @ residual
        step_size = (
            residual_norm_sq / (direction @ xtx_direction)
            if direction @ xtx_direction > 0
            else 0.0
        )
        weights = weights + step_size * direction
        residual = residual - step_size * xtx_direction
        yield np.concatenate([[means[-1] - means[:-1] @ weights], weights])
        if not step_size or residual @ residual <= tolerance:
            return
        direction = residual + (residual @ residual) / residual_norm_sq * direction


def _mean_squared_error(gram: np.ndarray, coefs: np.ndarray) -> float | None:
    """Compute the mean squared error of ``coefs`` from a split's Gram matrix, or return None if the split is empty."""
    residual_coefs = np.append(coefs, -1.0)
    return (
        float(residual_coefs @ gram @ residual_coefs / gram[0, 0])
        if gram[0, 0]
        else None
    )
