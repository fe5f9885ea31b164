"""Run streaming queries over all available input, into sinks that neither lose nor duplicate rows on restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.folders import Location
from panelcast.sources.commits import LoadId
from panelcast.sources.keyed_table import KeyedTable

# With a trigger interval such as "5 minutes", a query keeps polling for new files instead of stopping once caught up.
INTERVAL_SETTING = "spark.panelcast.stream.interval"


def append_to_table(stream_df: DataFrame, sink_dir: Location) -> DataFrame:
    """Append to ``<sink_dir>/table`` using Spark's file sink, whose metadata log hides uncommitted files."""
    table_path = (sink_dir / "table").path
    _run_query(
        stream_df.writeStream.format("parquet").option("path", table_path), sink_dir
    )
    return sink_dir.spark.read.schema(stream_df.schema).parquet(table_path)


def for_each_batch(
    stream_df: DataFrame,
    sink_dir: Location,
    handler: Callable[[DataFrame, LoadId], None],
    mode: str = "append",
) -> None:
    """Call ``handler`` per micro-batch. After a restart the last batch may be replayed with the same ``LoadId``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch IDs from a new checkpoint are not mistaken for old ones.
        query_id = (sink_dir / "checkpoint" / "metadata").read_json()["id"]
        handler(batch_df, LoadId(f"stream {query_id}", batch_id))

    _run_query(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), sink_dir
    )


def upsert_aggregate(
    aggregated_df: DataFrame, sink_dir: Location, keys: tuple[str, ...]
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into ``<sink_dir>/table`` and return that table."""
    table = KeyedTable(sink_dir / "table", dict(aggregated_df.dtypes), keys)

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.commits.has_applied(load_id):
            # A replayed batch must still be computed in full, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, load_id)

    for_each_batch(aggregated_df, sink_dir, upsert_batch, mode="update")
    return table.read()


def _run_query(writer: DataStreamWriter, sink_dir: Location) -> None:
    interval = sink_dir.spark.conf.get(INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", (sink_dir / "checkpoint").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
