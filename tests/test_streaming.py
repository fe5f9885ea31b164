"""Streaming jobs reach the same final state regardless of micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.models.bundle import Bundle
from panelcast.sources.feature_files import read_feature_table
from panelcast.streaming import jobs, jobs_sql
from panelcast.streaming.sinks import INTERVAL_SETTING
from tests.support import (
    assert_same_rows,
    column,
    read_rows,
    run_sql,
    settings,
    stopped_at_commit,
    make_weekly_reports,
    write_tables,
)

STREAMS = {
    jobs.stream_ingest_case_files: ("case_files", jobs_sql.FILE_AUDIT_SQL),
    jobs.stream_enrich_reports: ("case_reports", jobs_sql.ENRICHED_REPORTS_SQL),
    jobs.stream_country_date_totals: ("case_reports", jobs_sql.COUNTRY_DATE_TOTALS_SQL),
    jobs.stream_place_state: ("case_reports", jobs_sql.LOCATION_STATE_SQL),
    jobs.stream_latest_weather: ("weather_current", jobs_sql.LATEST_WEATHER_SQL),
}


def simulate_uncommitted_batch(folder, batch_id):
    """Delete a batch's checkpoint commit file to simulate a crash after the sink write."""
    (commit_file,) = Path(folder.path).glob(f"*/checkpoint/commits/{batch_id}")
    commit_file.unlink()
    commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_incremental_runs_with_replayed_batch_match_reference_sql(
    spark, awkward_dir, tmp_path, folder, job
):
    source_table, reference_sql = STREAMS[job]
    static_tables = {
        name: read_rows(awkward_dir, name)
        for name in ("country_coords", "climate_normals")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    rows = read_rows(awkward_dir, source_table)
    for batch_id in range(3):
        write_tables(tmp_path / "data", **{source_table: rows[batch_id::3]})
        actual_df = job(spark, data_dir, folder.path)
        if batch_id == 1:
            simulate_uncommitted_batch(folder, 1)
    assert_same_rows(actual_df, run_sql(data_dir, reference_sql))


@pytest.mark.parametrize(
    "job",
    [jobs.stream_country_date_totals, jobs.stream_place_state],
    ids=["totals", "state"],
)
def test_crash_before_table_commit_loses_no_data(spark, awkward_dir, folder, job):
    with pytest.raises(StreamingQueryException), stopped_at_commit(1):
        job(spark, awkward_dir, folder.path)
    assert_same_rows(
        job(spark, awkward_dir, folder.path), run_sql(awkward_dir, STREAMS[job][1])
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, tmp_path, folder
):
    data_dir = write_tables(tmp_path / "data", case_reports=make_weekly_reports([1, 2]))
    staging_dir = write_tables(
        tmp_path / "later", case_reports=make_weekly_reports([3], first_id=9)
    )
    with settings(spark, {INTERVAL_SETTING: "200 milliseconds"}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(jobs.stream_enrich_reports, spark, data_dir, folder.path)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(staging_dir, "case_reports.parquet/part-0.parquet").rename(
                Path(data_dir, "case_reports.parquet/b.parquet")
            )
            # The first call may return after a poll that started before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert column(future.result(), "row_id") == [1, 2, 9]


def test_stream_scores_match_batch_scores_and_new_files_are_scored_once(
    spark, awkward_dir, folder
):
    jobs.stream_score_features(spark, awkward_dir, folder.path)
    initial_df = read_feature_table(folder / "arriving_features/curated")
    new_df = initial_df.filter("row_id < 0").selectExpr(
        "row_id - 1000 AS row_id", "* EXCEPT (row_id)"
    )
    new_df.write.parquet((folder / "arriving_features/later").path)
    stream_scores_df = jobs.stream_score_features(spark, awkward_dir, folder.path)
    batch_scores_df = Bundle.load(folder / "model").score(initial_df.union(new_df))
    assert_same_rows(stream_scores_df, batch_scores_df.select("row_id", "prediction"))
