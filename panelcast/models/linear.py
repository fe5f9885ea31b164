"""Least squares and ridge regression, fitted in a single distributed pass."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from panelcast.functions.literals import double, texts
from panelcast.models.arrays import to_matrix
from panelcast.models.preprocessing import TrainingData
from panelcast.models.regressor import Regressor
from panelcast.operators.frames import add_columns, alias_exprs
from panelcast.sources.tables import to_ddl

# A task flushes its partial aggregates once it holds more than this many groups.
_GROUPS_PER_TASK = 2048


def dot(weights: dict[str, float]) -> str:
    """Return a SQL expression for the weighted sum of the given columns."""
    return (
        " + ".join(
            f"{double(weight)} * {name}" for name, weight in weights.items() if weight
        )
        or "0D"
    )


def grouped_cross_products(
    df: DataFrame, group_expr: str, array_exprs: Sequence[str], weight: str = "1D"
) -> DataFrame:
    """Compute the weighted sum of ``z z'``, where ``z = (1, x, y)``, per non-null string value of ``group_expr``.

    ``x`` is the concatenation of ``array_exprs``. The sums are sufficient statistics for squared loss. Each task
    pre-aggregates its batches and Spark merges the results, so a group of any size shuffles one flattened matrix,
    ``products``, per task.
    """
    feature_exprs = {f"x{i}": expr for i, expr in enumerate(array_exprs)}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            if len(sums) > _GROUPS_PER_TASK:
                yield pa.record_batch(
                    {"group": list(sums), "products": list(sums.values())}
                )
                sums.clear()
            z = np.column_stack(
                [
                    np.ones(len(batch)),
                    *(to_matrix(batch[name]) for name in feature_exprs),
                    batch["y"].to_numpy(),
                ]
            )
            z *= batch["scale"].to_numpy()[:, None]
            groups = batch["group"].dictionary_encode()
            codes = groups.indices.to_numpy()
            by_group = np.split(
                z[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes))
            )
            for group_key, group_rows in zip(groups.dictionary.to_pylist(), by_group):
                sums[group_key] += (group_rows.T @ group_rows).ravel()
        if sums:
            yield pa.record_batch(
                {"group": list(sums), "products": list(sums.values())}
            )

    vectors_df = df.selectExpr(
        "y",
        *alias_exprs(
            {**feature_exprs, "group": group_expr, "scale": f"sqrt({weight})"}
        ),
    ).dropna(subset="group")
    return _sum_products_by_group(
        vectors_df.mapInArrow(
            compute_partial_sums, "group string, products array<double>"
        )
    )


def _sum_products_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(
        vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products")
    )


def collect_cross_products(
    df: DataFrame,
    array_exprs: Sequence[str],
    width: int,
    splits: Sequence[str] = ("train",),
    weight: str = "1D",
) -> list[np.ndarray]:
    """Collect :func:`grouped_cross_products` per split. Matrix size depends only on ``width``, the feature count."""
    by_split = dict(
        grouped_cross_products(
            df.filter(f"split IN ({texts(splits)})"), "split", array_exprs, weight
        ).collect()
    )
    return [
        to_square_matrix(by_split.get(split, np.zeros((width + 2) ** 2)))
        for split in splits
    ]


def to_square_matrix(flat: Sequence[float]) -> np.ndarray:
    return np.reshape(flat, (math.isqrt(len(flat)), -1))


def centre_cross_products(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the means of ``(x, y)`` and their mean-centred cross products."""
    n_rows = products[0, 0] or 1.0
    means = products[0, 1:] / n_rows
    return means, products[1:, 1:] - n_rows * np.outer(means, means)


@dataclass(frozen=True)
class LinearModel(Regressor):
    intercept: float
    weights: dict[str, float]

    def predict(self, df: DataFrame, output: str = "pred") -> DataFrame:
        return add_columns(
            df, {output: f"{double(self.intercept)} + {dot(self.weights)}"}
        )


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``alpha`` times the squared weights; 0 gives ordinary least squares.

    The intercept is not penalised. Constant and collinear features are handled by choosing the minimum-norm
    solution.
    """

    alpha: float = 1.0

    def fit(self, data: TrainingData) -> LinearModel:
        return self.fit_each(data.rows, [data.features])[0]

    def fit_each(
        self, df: DataFrame, feature_sets: Sequence[Sequence[str]], weight: str = "1D"
    ) -> list[LinearModel]:
        """Fit one model per feature set in a single pass over the training rows. ``weight`` is the sample weight."""
        all_features = list(
            dict.fromkeys(name for features in feature_sets for name in features)
        )
        (products,) = collect_cross_products(
            df, [f"array({', '.join(all_features)})"], len(all_features), weight=weight
        )
        index_sets = (
            [0, *(1 + all_features.index(name) for name in features), -1]
            for features in feature_sets
        )
        return [
            self.solve(products[np.ix_(indices, indices)], features)
            for indices, features in zip(index_sets, feature_sets)
        ]

    def fit_groups(
        self, df: DataFrame, group_col: str, features: Sequence[str]
    ) -> DataFrame:
        """Fit one model per value of the string column ``group_col`` in a single pass, regardless of cardinality.

        Return ``group_col``, the row count ``n_train`` and the :func:`coefficient_names` columns. ``group_col`` may
        also be an array of the groups a row belongs to. Each row's cross products are still computed only once, as
        they are aggregated per distinct array before being summed per group.
        """
        alpha = self.alpha
        output_cols = [group_col, "n_train", *coefficient_names(features)]

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                products = to_matrix(batch["products"])
                coefficients = np.column_stack(
                    [
                        ridge_coefficients(to_square_matrix(flat), alpha)
                        for flat in products
                    ]
                )
                yield pa.record_batch(
                    [
                        batch["group"],
                        products[:, 0].round().astype(np.int64),
                        *coefficients,
                    ],
                    output_cols,
                )

        train_df = df.filter("split = 'train'")
        array_exprs = [f"array({', '.join(features)})"]
        if isinstance(df.select(group_col).schema[0].dataType, ArrayType):
            explode_expr = "explode(array_compact(array_distinct(from_json(group, 'array<string>')))) AS group"
            products_df = _sum_products_by_group(
                grouped_cross_products(
                    train_df, f"to_json({group_col})", array_exprs
                ).selectExpr(explode_expr, "products")
            )
        else:
            products_df = grouped_cross_products(train_df, group_col, array_exprs)
        return products_df.mapInArrow(
            solve,
            to_ddl(
                {
                    **dict.fromkeys(output_cols, "double"),
                    group_col: "string",
                    "n_train": "long",
                }
            ),
        )

    def solve(self, products: np.ndarray, features: Sequence[str]) -> LinearModel:
        intercept, *weights = ridge_coefficients(products, self.alpha).tolist()
        return LinearModel(
            intercept, dict(zip(features, weights)), details={"settings": asdict(self)}
        )


def ridge_coefficients(
    products: np.ndarray, alpha: float, scales: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the intercept and weights. The penalty applies as if the features had been multiplied by ``scales``."""
    means, centred_products = centre_cross_products(products)
    xx = centred_products[:-1, :-1] * np.outer(scales, scales)
    xy = centred_products[:-1, -1] * scales
    eigenvalues, eigenvectors = np.linalg.eigh(xx)
    above_tolerance = eigenvalues > eigenvalues.max() * len(xy) * np.finfo(float).eps
    eigenvectors = eigenvectors[:, above_tolerance]
    weights = scales * (
        eigenvectors @ (eigenvectors.T @ xy / (eigenvalues[above_tolerance] + alpha))
    )
    return np.concatenate([[means[-1] - means[:-1] @ weights], weights])


def coefficient_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns that hold a row's model intercept and weights."""
    return ["_intercept", *(f"_weight_{name}" for name in features)]


def prediction_sql(features: Sequence[str]) -> str:
    """Return a SQL expression that computes each row's prediction from its :func:`coefficient_names` columns."""
    return " + ".join(
        map(" * ".join, zip(coefficient_names(features), ("1", *features)))
    )


def array_prediction_sql(coefficients_col: str, features_col: str, width: int) -> str:
    """Return a SQL expression that computes a prediction from coefficient and feature arrays.

    Spark disables whole-stage codegen above 100 columns, so rows are joined to models in array form.
    """
    return " + ".join(
        [
            f"{coefficients_col}[0]",
            *(
                f"{coefficients_col}[{i + 1}] * {features_col}[{i}]"
                for i in range(width)
            ),
        ]
    )
