"""Small tables of edge cases. All data, including the corrupted text, is synthetic.

The data is skewed: one location has half of the reports, a third of them on one date, and one run has half of the predictions.
"""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import make_report

COUNTRIES = (
    "AAA",
    "aaa",
    "AAA ",
    "",
    "nan",
    "B_B",
    "Ünï",
    "C'${env:HOME}\\",
    "\U0001f600",
    "�",
    None,
)
REGIONS = ("North", ' "Far", South ', "two\nlines", "#hash", "", None)
HEADER = "ISO_A0,adm_1_name,calendar_start_date,calendar_end_date,Year,dengue_total,FAO_GAUL_code"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reports = _make_reports(rng)
    return {
        "case_reports": reports,
        "case_files": _make_case_files(),
        "forecast_requests": _make_requests(rng),
        "country_coords": [
            {"iso_a0": code, "lat": 0.0, "lon": 9.5}
            for code in ("AAA", "Ünï", "", "ZZZ")
        ],
        "climate_normals": [
            {
                "month_no": month,
                "temperature": 17.0 + 1.5 * month,
                "precipitation": 20.0 * month - 21,
            }
            for month in (1, 2, 3, 5, 6, 7, 8, 9, 10, 12, 13)
        ],
        "weather_current": _make_current_responses(rng),
        "weather_history": _make_history_responses(rng),
        "station_responses": _make_station_responses(rng),
        "model_predictions": _make_predictions(rng, [row["row_id"] for row in reports]),
    }


def _random_date(rng: random.Random) -> date:
    return date(2019, 12, 2) + timedelta(days=rng.randrange(0, 500, 3))


def _make_reports(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-500, 5000), 2400):
        if rng.random() < 0.5:
            country = "AAA"
            province = None
            start = rng.choice([date(2020, 6, 1), _random_date(rng), _random_date(rng)])
        else:
            country = rng.choice(COUNTRIES)
            province = rng.choice(["P", "", "B_P", None])
            start = _random_date(rng)
        start = None if rng.random() < 0.03 else start
        typical_counts = [0.0, float(rng.randrange(20)), rng.randrange(4000) / 4]
        cases = rng.choice(
            [None, nan, inf, -inf, -1.0, -7.0, 90_000.0]
            if rng.random() < 0.1
            else typical_counts
        )
        end = (
            None
            if rng.random() < 0.03
            else start and start + timedelta(days=rng.choice([6, 6, 29, 0, -1, -2]))
        )
        overrides = {
            "adm_1_name": province,
            "region": rng.choice(REGIONS),
            "calendar_end_date": end,
            "received_at": datetime(rng.choice([2023, 2023, 2024, 2025]), 1, 1),
        }
        rows.append(
            make_report(
                row_id, start, None if country == "aaa" else cases, country, **overrides
            )
        )
    return [*rows, make_report(2**62, None, 3.0, "UNDATED")]


def _make_case_files() -> list[dict]:
    valid_line = "AAA,,2020-06-01,2020-06-07,2020,12,900"
    lines = [
        valid_line,
        "",
        valid_line.replace(",12,", ",13.5,"),
        HEADER,
        '"AAA","a ""quoted"", name","2020-06-08","2020-06-14","NA","NaN",""',
        " AAA , NA ,2020-06-08,,+2020,1e2,-1",
        valid_line.replace("06-01", "02-30"),
        valid_line.replace("06-01", "6-1"),
        valid_line.replace(",12,", ",<5,"),
        valid_line.replace(",12,", ",1e999,"),
        valid_line.replace(",2020,", ",3000000000,"),
        valid_line + ",extra",
        "AAA,short",
        valid_line.replace("AAA", '"AAA'),
        valid_line.replace("AAA", '"A"A'),
    ]
    contents = [
        "\n".join([HEADER, *lines]),
        "\N{BYTE ORDER MARK}" + "\r\n".join([HEADER, *lines, ""]),
        "dengue_total,notes,DENGUE_TOTAL,iso_a0\n4,x,oops,BBB\n",
        HEADER,
        "",
        None,
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "cases.csv",
            "received_at": datetime(2025, 1, 1),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime | None:
        midnight = datetime.fromordinal(
            _random_date(rng).toordinal() + rng.randrange(-20, 20)
        )
        return (
            None
            if rng.random() < 0.03
            else midnight + timedelta(microseconds=rng.choice([0, 0, 1, 86_399e6]))
        )

    codes = [*COUNTRIES, "UNDATED", "UNKNOWN", *["AAA"] * 8]
    return [
        {"request_id": i, "iso_a0": rng.choice(codes), "predict_at": random_timestamp()}
        for i in range(300)
    ]


def _random_json_value(rng: random.Random) -> object:
    return rng.choice(
        [None, "21.5", True, [1]]
        if rng.random() < 0.04
        else [0, 20, 30, rng.randrange(400) / 10]
    )


def _make_responses(
    rng: random.Random, api_calls: list[tuple[dict, object]]
) -> list[dict]:
    rows = []
    for response_id, (request, payload) in enumerate(api_calls):
        body = json.dumps(payload, indent=rng.choice([None, 1]))
        failures = [
            (500, body),
            (None, None),
            *((200, bad) for bad in (body[:-3], body + "]", body * 2, "<p>", "7")),
        ]
        status, body = rng.choice(failures) if rng.random() < 0.25 else (200, body)
        fetched_at = datetime(2024, 1, rng.randrange(1, 4))
        rows.append(
            {
                "response_id": response_id,
                **request,
                "fetched_at": fetched_at,
                "status": status,
                "body": body,
            }
        )
    return rows + rows[::5] + [rows[1]] * 40


def _make_current_responses(rng: random.Random) -> list[dict]:
    def make_payload() -> dict:
        main = {
            name: _random_json_value(rng)
            for name in ("temp", "temp_min", "temp_max", "humidity", "pressure")
        }
        extras = [
            {},
            {
                "wind": {"speed": _random_json_value(rng)},
                "rain": {"1h": _random_json_value(rng)},
            },
            {"wind": 3, "rain": {"3h": 1}},
        ]
        return {rng.choice(["Main", *["main"] * 12]): main, **rng.choice(extras)}

    return _make_responses(
        rng,
        [({"iso_a0": rng.choice(COUNTRIES[:7])}, make_payload()) for _ in range(90)],
    )


def _make_history_responses(rng: random.Random) -> list[dict]:
    def make_day() -> dict:
        names = ("avgtemp_c", "mintemp_c", "maxtemp_c", "totalprecip_mm", "maxwind_kph")
        hours = [{"humidity": _random_json_value(rng)} for _ in range(rng.randrange(3))]
        return {
            "day": {name: _random_json_value(rng) for name in names},
            "hour": rng.choice([None, {}, [1], *[hours] * 12]),
        }

    def make_request() -> dict:
        request_date = date(2020, rng.randrange(1, 7), rng.choice([15, 15, 15, 14]))
        return {
            "iso_a0": rng.choice(["AAA", "Ünï", "B_B"]),
            "request_date": request_date,
        }

    payloads = [
        {
            "forecast": {
                "forecastday": [make_day() for _ in range(rng.choice([0, 1, 1, 2]))]
            }
        }
        for _ in range(120)
    ]
    return _make_responses(rng, [(make_request(), payload) for payload in payloads])


def _make_station_responses(rng: random.Random) -> list[dict]:
    def make_record() -> dict | None:
        values = {
            name: rng.choice([" 71.5 ", "9999.9", "T", "", None, "NaN", 3.5])
            for name in ("TEMP", "PRCP")
        }
        day = rng.choice(
            ["2020-02-30", "2020-2-3", *(f"2020-02-0{i}" for i in range(1, 8))]
        )
        return (
            None
            if rng.random() < 0.02
            else {"STATION": rng.choice(["007", "007", "7"]), "DATE": day, **values}
        )

    request = {
        "station_id": "007",
        "start_date": date(2020, 2, 2),
        "end_date": date(2020, 2, 6),
    }
    return _make_responses(
        rng,
        [
            (request, [make_record() for _ in range(rng.randrange(8))])
            for _ in range(40)
        ],
    )


def _make_predictions(rng: random.Random, row_ids: list[int]) -> list[dict]:
    models = (
        "linear",
        "random_forest",
        "forest_tuned",
        "extra_trees",
        "sequence",
        "voting_ensemble",
        "other",
    )
    split_sizes = {
        1: (90, 60, 40),
        2: (20, 12, 0),
        3: (3, 1, 1),
        4: (15, 10, 10),
        5: (0, 9, 2),
        6: (12, 9, 9),
    }
    rows = []
    for run_id, counts in split_sizes.items():
        splits = [
            split
            for split, count in zip(("train", "val", "test"), counts)
            for _ in range(count)
        ]
        for split, row_id in zip(
            splits, rng.sample([*row_ids[:400], *range(9000, 9020)], len(splits))
        ):
            y = (
                5.0
                if run_id == 4
                else rng.choice([None, nan, -1.0] if rng.random() < 0.06 else range(80))
            )
            base_row = {
                "run_id": run_id,
                "split": split,
                "row_id": row_id,
                "report_date": _random_date(rng),
                "y": y,
            }
            for noise_std, model in enumerate(
                models[:4] if run_id == 2 else models, start=1
            ):
                is_exact = run_id == 6 and split == "train"
                pred = (y or 0) + (0 if is_exact else rng.gauss(0, noise_std))
                if model != "sequence" or rng.random() < 0.6:
                    pred = rng.choice([None, nan, inf]) if rng.random() < 0.04 else pred
                    rows.append({**base_row, "model": model, "pred": pred})
    return rows + rows[::9] + [rows[1]] * 300
