"""Shared scratch space. Intermediate results are written to reliable storage so that they survive executor loss."""

import tempfile
import threading
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from panelcast.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_paths: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> Location:
    """Return this application's own folder inside ``spark.checkpoint.dir``.

    Only a local master may leave the setting out; it then gets a folder in the machine's temporary directory.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        if sc not in _scratch_paths:
            shared_dir = (
                spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
            )
            if not shared_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            scratch_dir = Location(
                spark, shared_dir or f"file://{tempfile.gettempdir()}"
            ).temporary_child("panelcast")
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir((scratch_dir / "checkpoints").path)
            _scratch_paths[sc] = scratch_dir.path
        return Location(spark, _scratch_paths[sc])


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return a job's output directory: ``output_dir`` if given, otherwise a new one in scratch space."""
    return (
        Location(spark, str(output_dir))
        if output_dir
        else get_scratch_dir(spark).unique(job_name)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow or small DataFrame and truncate its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def observe(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action, avoiding an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def checkpoint_with_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def store(rows: DataFrame, table: Location | None = None) -> DataFrame:
    """Write a wide DataFrame as Parquet and read it back, so that later scans benefit from column pruning.

    Overwrites any existing table at the same location. If no location is given, writes to scratch space.
    """
    table = table or get_scratch_dir(rows.sparkSession).unique("table")
    rows.write.mode("overwrite").parquet(table.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)
