"""Tests for repeated, out-of-order and interrupted loads. The malformed CSV lines are synthetic."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from panelcast.operators import upserts
from panelcast.plans import ingest, ingest_sql
from panelcast.sources import case_files
from panelcast.sources.case_files import CaseFileStore
from panelcast.sources.commits import CommitLog
from tests.awkward import HEADER
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    read_rows,
    make_report,
    run_sql,
    stopped_at_commit,
    make_table_df,
    make_weekly_reports,
    write_tables,
)


def make_case_file(file_id, day, *counts):
    lines = [f"AAA,,2020-01-06,2020-01-12,2020,{count}," for count in counts]
    content = "\n".join([HEADER, *lines])
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "received_at": datetime(2023, 1, day),
        "content": content,
    }


def test_lines_are_parsed_or_quarantined_with_first_failure_reason(
    spark, awkward_dir, folder
):
    accepted_df = ingest.ingest_case_files(spark, awkward_dir, folder.path).filter(
        "file_id = 1"
    )
    assert column(accepted_df, "line_no", "line_no") == [2, 4, 6, 7]
    assert column(accepted_df, "dengue_total", "line_no") == [12, 13.5, None, 100]
    assert column(accepted_df, "location_id", "line_no")[2:] == [
        'AAA_a "quoted", name_',
        " AAA _ NA _",
    ]
    rejected_df = (
        CaseFileStore(folder / "case_files").quarantine().filter("file_id = 1")
    )
    assert (
        column(rejected_df, "reason", "line_no")
        == ["bad_date"] * 3 + ["bad_number"] * 3 + ["bad_shape"] * 4
    )
    assert column(rejected_df, "raw_line", "line_no")[0] == HEADER


@pytest.mark.parametrize(
    "task_bytes", [10_000, 10**9], ids=["large delivery", "small delivery"]
)
def test_large_file_lines_are_rebalanced_across_partitions(
    spark, monkeypatch, task_bytes
):
    monkeypatch.setattr(case_files, "_TASK_BYTES", task_bytes)
    files_df = make_table_df(
        spark,
        "case_files",
        [make_case_file(1, 1, *range(3000)), make_case_file(2, 1, 5, 6)],
    )
    counts_df = (
        case_files.split_and_rebalance_lines(files_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = column(counts_df, "count", order="task")
    assert sum(partition_sizes) == 3002
    assert max(partition_sizes) < 1000


def test_files_are_ingested_exactly_once(spark, awkward_dir, tmp_path, folder):
    files = read_rows(awkward_dir, "case_files")
    data_dir = write_tables(tmp_path / "data", case_files=files[:1])
    ingest.ingest_case_files(spark, data_dir, folder.path)
    write_tables(tmp_path / "data", case_files=files[1:])
    with pytest.raises(SimulatedCrash), stopped_at_commit(1):
        ingest.ingest_case_files(spark, data_dir, folder.path)
    for _ in range(2):
        loaded_df = ingest.ingest_case_files(spark, data_dir, folder.path)
    assert_same_rows(loaded_df, run_sql(data_dir, ingest_sql.ACCEPTED_LINES_SQL))
    assert len(CommitLog(folder / "case_files").folders()) == 2


def test_out_of_order_correction_does_not_overwrite_newer_record(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path / "data",
        case_reports=make_weekly_reports([5, 6]),
        case_files=[make_case_file(1, 9, 7, "NA")],
    )
    ingest.merge_case_files(spark, data_dir, folder.path)
    write_tables(tmp_path / "data", case_files=[make_case_file(2, 3, 8)])
    merged_df = ingest.merge_case_files(spark, data_dir, folder.path)
    assert column(merged_df, "dengue_total", "calendar_start_date") == [None, 6]
    assert column(merged_df, "origin", "calendar_start_date") == ["file", "report"]


def test_late_report_rewrites_only_subsequent_rows_for_its_location(
    spark, tmp_path, folder
):
    late_report = make_report(
        50, date(2020, 1, 15), 9.0, received_at=datetime(2024, 6, 1)
    )
    reports = [
        *make_weekly_reports([1, 2, 3, 4]),
        *make_weekly_reports([5, 6], first_id=10, country="BBB"),
        late_report,
    ]
    refreshed_df = ingest.refresh_place_features(
        spark, write_tables(tmp_path / "data", case_reports=reports), folder.path
    )
    assert column(refreshed_df, "cases_lag_1d") == [0, 1, 9, 3, 0, 5, 2]
    _, changes_dir = CommitLog(folder / "place_features").folders()
    assert column(spark.read.parquet(changes_dir.path), "row_id") == [3, 4, 50]


def test_refresh_reads_from_watermark_inclusively(spark, tmp_path, folder):
    watermark = datetime(2025, 3, 1, microsecond=7)
    data_dir = write_tables(
        tmp_path / "data",
        case_reports=make_weekly_reports([1, 2], received_at=watermark),
    )
    ingest.refresh_place_features(spark, data_dir, folder.path)
    write_tables(
        tmp_path / "data",
        case_reports=[make_report(9, date(2020, 1, 7), 5.0, received_at=watermark)],
    )
    with patch.object(
        upserts, "received_between", wraps=upserts.received_between
    ) as received_between_spy:
        refreshed_df = ingest.refresh_place_features(spark, data_dir, folder.path)
    assert [call.args[1:] for call in received_between_spy.call_args_list] == [
        (watermark, None)
    ]
    assert column(refreshed_df, "cases_lag_1d") == [0, 5, 1]


def test_small_batches_are_compacted_without_data_loss(spark, folder):
    file_store = CaseFileStore(folder, max_batches=2)
    for file_id in (1, 2, 3):
        file_store.load(
            make_table_df(
                spark, "case_files", [make_case_file(file_id, 1, file_id, "many")]
            )
        )
    assert len(CommitLog(folder).folders()) == 1
    assert column(file_store.accepted(), "dengue_total", "file_id") == [1, 2, 3]
    assert column(file_store.quarantine(), "reason", "file_id") == ["bad_number"] * 3
    assert column(file_store.audit(), "n_accepted", "file_id") == [1, 1, 1]


def test_interrupted_refresh_resumes_from_next_batch(spark, awkward_dir, folder):
    with pytest.raises(SimulatedCrash), stopped_at_commit(2):
        ingest.refresh_place_features(spark, awkward_dir, folder.path)
    (first_batch_dir,) = CommitLog(folder / "place_features").folders()
    for _ in range(2):
        refreshed_df = ingest.refresh_place_features(spark, awkward_dir, folder.path)
    batch_dirs = CommitLog(folder / "place_features").folders()
    assert (batch_dirs[0], len(batch_dirs)) == (first_batch_dir, 3)
    assert_same_rows(
        refreshed_df, run_sql(awkward_dir, ingest_sql.REFRESHED_LOCATION_FEATURES_SQL)
    )
