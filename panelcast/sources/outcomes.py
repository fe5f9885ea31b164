"""Write validated rows to separate accepted and rejected partitions in a single pass."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.folders import Location
from panelcast.functions.literals import text
from panelcast.operators.frames import add_columns
from panelcast.workspace import observe

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"


def write_by_outcome(
    validated_df: DataFrame, folder: Location, reasons: Sequence[str]
) -> dict[str, int]:
    """Write rows whose ``reason`` is null to ``outcome=accepted`` and the others to ``outcome=rejected``.

    Row counts per reason are logged, saved to ``_counts.json`` and returned.
    """
    count_exprs = {reason: f"count_if(reason = {text(reason)})" for reason in reasons}
    observed_df, observation = observe(
        validated_df, accepted="count_if(reason IS NULL)", **count_exprs
    )
    writer = add_columns(
        observed_df, {"outcome": f"nvl2(reason, '{REJECTED}', '{ACCEPTED}')"}
    ).write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "outcome"
    ).parquet(folder.path)
    counts = observation.get
    (folder / "_counts.json").write_json(counts)
    log.info("Wrote %s to %s", counts, folder.path)
    return counts


def read_outcome(
    spark: SparkSession,
    folders: Iterable[Location],
    outcome: str,
    schema: StructType | str,
) -> DataFrame:
    """Read the given ``outcome`` partition from folders written by :func:`write_by_outcome`."""
    partitions = (folder / f"outcome={outcome}" for folder in folders)
    return spark.read.schema(schema).parquet(
        *(partition.path for partition in partitions if partition.exists())
    )
