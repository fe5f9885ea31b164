"""One JSON record per training run, with its final model's metrics nested by split."""

from pyspark.sql import DataFrame

from panelcast.folders import Location
from panelcast.sources.tables import to_ddl

SPLIT_METRICS = {
    "train": ("mae", "rmse", "r2"),
    "val": ("mae", "rmse", "r2"),
    "test": ("mae", "rmse", "r2", "directional_accuracy", "bias", "mase"),
}

_BASE_FIELDS = {"run_id": "bigint", "model": "string", "target_col": "string"}
_SCHEMA = {
    **_BASE_FIELDS,
    **{
        split: f"struct<{', '.join(f'{name}: double' for name in names)}>"
        for split, names in SPLIT_METRICS.items()
    },
    "overfitting": "struct<r2_gap: double, original_r2_gap: double, target_met: boolean>",
}


def write_run_records(runs: DataFrame, folder: Location) -> None:
    """Nest flat metric columns such as ``val_mae`` by split and overwrite ``folder`` with JSON Lines."""
    split_structs = (
        f"struct({', '.join(f'{split}_{name} AS {name}' for name in names)}) AS {split}"
        for split, names in SPLIT_METRICS.items()
    )
    records = runs.selectExpr(
        *_BASE_FIELDS,
        *split_structs,
        "struct(r2_gap, original_r2_gap, target_met) AS overfitting",
    )
    records.write.mode("overwrite").json(folder.path, ignoreNullFields=False)


def read_run_records(folder: Location) -> DataFrame:
    """Read run records and flatten their nested metrics."""
    metrics = (
        f"{split}.{name} AS {split}_{name}"
        for split, names in SPLIT_METRICS.items()
        for name in names
    )
    records = folder.spark.read.json(
        folder.path, schema=to_ddl(_SCHEMA), mode="FAILFAST"
    )
    return records.selectExpr(*_BASE_FIELDS, *metrics, "overfitting.*")
