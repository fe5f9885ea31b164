"""Tests for the side outputs that jobs write in addition to the DataFrame they return."""

import csv
import json
from datetime import date, datetime
from math import inf
from pathlib import Path

import pytest
from panelcast.plans import evaluation, requests, weather
from panelcast.sources.feature_files import read_feature_csv, write_csv
from tests.support import collect_by_key, make_df, read_rows, make_report, write_tables


def read_csv_parts(folder):
    part_files = sorted(Path(folder.path).glob("*.csv"))
    return [
        list(csv.DictReader(part_file.read_text().splitlines(keepends=True)))
        for part_file in part_files
    ]


def test_csv_round_trips_special_characters_and_extreme_numbers(spark, folder):
    texts = [
        " padded ",
        "#first",
        'say "hi", bye',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
        "back\\",
        '"',
        "NA",
        "é\t",
        "",
    ]
    numbers = [inf, -inf, None, 1e-320, 0.1 + 0.2, -1e300] * 2
    df = make_df(spark, text=texts, row_id=range(len(texts)), number=numbers)
    write_csv(df, folder)
    rows_by_id = collect_by_key(read_feature_csv(folder, dict(df.dtypes)))
    assert [rows_by_id[row_id]["text"] for row_id in range(len(texts))] == [
        *texts[:-1],
        None,
    ]
    assert [rows_by_id[row_id]["number"] for row_id in range(len(texts))] == numbers


def test_weather_enrichment_writes_row_counts_by_source(spark, awkward_dir, folder):
    source_counts = (
        weather.enrich_weather(spark, awkward_dir, folder.path)
        .groupBy("weather_source")
        .count()
        .collect()
    )
    assert (folder / "weather_sources.json").read_json() == {
        source or "none": count for source, count in source_counts
    }
    assert sum(map(len, read_csv_parts(folder / "reports_with_weather.csv"))) == sum(
        count for _, count in source_counts
    )


def test_every_response_is_either_parsed_or_rejected(spark, awkward_dir, folder):
    parsed_ids = set(
        collect_by_key(
            weather.parse_current_weather(spark, awkward_dir, folder.path),
            "response_id",
        )
    )
    rejected_ids = set(
        collect_by_key(
            spark.read.parquet((folder / "current_readings/outcome=rejected").path),
            "response_id",
        )
    )
    assert not parsed_ids & rejected_ids
    assert parsed_ids | rejected_ids == {
        row["response_id"] for row in read_rows(awkward_dir, "weather_current")
    }


def test_requests_use_only_earlier_reports_and_unanswerable_ones_are_rejected(
    spark, tmp_path, folder
):
    midnight = datetime(2024, 1, 1)
    request_params = [
        ("AAA", midnight),
        ("AAA", midnight.replace(microsecond=1)),
        ("AAA", None),
        ("ZZZ", midnight),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        case_reports=[
            make_report(1, date(2023, 12, 25), 5),
            make_report(2, date(2024, 1, 1), 9),
        ],
        forecast_requests=[
            {"request_id": i, "iso_a0": code, "predict_at": ts}
            for i, (code, ts) in enumerate(request_params)
        ],
    )
    features_by_id = collect_by_key(
        requests.request_features_short(spark, data_dir, folder.path), "request_id"
    )
    feature_cols = ("cases_last_7d", "recent_trend", "historical_monthly_avg")
    assert {
        key: [row[name] for name in feature_cols] for key, row in features_by_id.items()
    } == {0: [5, 0, 9], 1: [9, 0.8, 9]}
    assert (folder / "short_features/_counts.json").read_json() == {
        "accepted": 2,
        "no_time": 1,
        "no_data": 1,
    }


def test_run_metadata_is_nested_by_split_and_overwritten_on_rerun(
    spark, awkward_dir, folder
):
    for _ in range(2):
        runs_df = evaluation.write_run_metadata(spark, awkward_dir, folder.path)
    part_files = Path(folder.path, "run_metadata").glob("*.json")
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(records) == runs_df.count()
    assert all(set(record["val"]) == {"mae", "rmse", "r2"} for record in records)
