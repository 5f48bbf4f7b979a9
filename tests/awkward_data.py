"""Generate a small synthetic test dataset with many edge cases."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq

from skyledger.schemas import MEASURES, METRICS
from skyledger.sources.datasets import TABLES, table_path
from tests import builders as b

_CITY_IDS = ["LON", "NYC", "TYO", "HOWE", "KTM", "A", "A ", "a", "É北"]
_TIMEZONES = {
    "HOWE": "Australia/Lord_Howe",
    "KTM": "Asia/Kathmandu",
    "A": "America/St_Johns",
}
_CITY_NAMES = ["Same", "Same", "Same ", "same", "Café", "Café", 'It\'s "here", 北']
_COUNTRIES = ["Avrenland", "Avrenland", "Brelmark", "avrenland", "Other"]
_EDGE_CASE_VALUES = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    1.005,
    -2.675,
    60.0,
    999.9,
]
# Month ends, a leap day, a year end, DST transitions, and the dates that the reports query.
_DAYS = """2024-01-31 2024-02-29 2024-03-10 2024-03-30 2024-03-31 2024-04-30 2024-11-03 2024-12-15
2024-12-31 2025-01-01 2025-06-30 2025-07-01 2025-09-15 2025-09-24 2025-09-25 2025-10-01 2025-10-16
2025-10-17 2025-10-21 2025-10-23 2025-10-24 2025-10-25""".split()
_DST_TRANSITION_DAYS = [
    "2024-03-10",
    "2024-11-03",
    "2025-04-06",
    "2025-10-05",
    "2025-10-24",
    "2025-10-26",
]
_FAILURE_STATUSES = [None, None, 429, 503, 500, 501, 404]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2025-10-24T24:00",
    "2025-02-30T01:00",
    "2025-10-24T1:00",
    "2025-10-24",
]


def write_edge_case_dataset(data_dir: str, seed: int = 7) -> None:
    rng = Random(seed)
    cities = _generate_cities(rng)
    facts = _generate_facts(rng)
    tables = {
        "city_registry": cities,
        "dim_city": [
            *(
                c | {"country": rng.choice([c["country"]] * 3 + [None])}
                for c in cities[1:]
            ),
            *(b.city(name) for name in ("FLAT", "TIE", "ZERO", "NULLS", "UNUSED")),
        ],
        "dim_date": [
            b.calendar_row(date.fromisoformat(day))
            for day in [*_DAYS[1:], "2023-05-05"]
        ],
        "fact_weather_metrics": facts,
        "staged_observations": _generate_staged_rows(rng, facts),
        "forecast_payloads": _generate_payloads(rng, cities),
        "forecast_responses": _generate_responses(rng),
        "archive_files": _generate_dumps(rng, cities),
    }
    for name, rows in tables.items():
        pq.write_table(b.to_arrow_table(rows, TABLES[name]), table_path(data_dir, name))


def write_empty_dataset(data_dir: str) -> None:
    for name, schema in TABLES.items():
        pq.write_table(b.to_arrow_table([], schema), table_path(data_dir, name))


def _maybe_replace(rng: Random, probability: float, default, *replacements):
    return rng.choice(replacements) if rng.random() < probability else default


def _value(rng: Random, edge_case_rate: float) -> float | None:
    base_value = _maybe_replace(
        rng, 0.1, rng.randrange(0, 40) / 10, 45.5, 45.5, 33.333333
    )
    return _maybe_replace(rng, edge_case_rate, base_value, -45.0, *_EDGE_CASE_VALUES)


def _random_measures(rng: Random, edge_case_rate: float) -> dict:
    return {name: _value(rng, edge_case_rate) for name in MEASURES}


def _random_timestamp(rng: Random):
    offset_seconds = _maybe_replace(rng, 0.15, 0, 900, 1800, 1, 3599)
    return b.utc(rng.choice(_DAYS)) + timedelta(
        hours=rng.randrange(5), seconds=offset_seconds
    )


def _generate_cities(rng: Random) -> list[dict]:
    rows = [
        b.city(
            city_id, city_name=rng.choice(_CITY_NAMES), country=rng.choice(_COUNTRIES)
        )
        for city_id in _CITY_IDS
    ]
    return [
        row | {"timezone": _TIMEZONES.get(row["city_id"], row["timezone"])}
        for row in rows
    ]


def _generate_facts(rng: Random) -> list[dict]:
    rows = {}
    for index in range(900):
        city_id = _maybe_replace(rng, 0.65, "NYC", *_CITY_IDS, "GONE")
        row = b.make_fact(city_id, _random_timestamp(rng), **_random_measures(rng, 0.1))
        if row["metric_id"] in rows:
            row["metric_id"] = f"old-{index}"
        row["date_key"] = _maybe_replace(rng, 0.03, row["date_key"], 20251024, 20240131)
        local_ts = row["timestamp_local"]
        malformed = (
            None,
            local_ts[:19],
            f"{local_ts} ",
            f"{local_ts}\n",
            f"2025-02-30{local_ts[10:]}",
        )
        row["timestamp_local"] = _maybe_replace(rng, 0.1, local_ts, *malformed)
        rows[row["metric_id"]] = row
    series = {
        "FLAT": [0.1] * 7,
        "TIE": [0.1, 0.1, 0.1, 0.1, 0.7],
        "ZERO": [0.1, 0.2, -0.3, 5.0, 5.5],
        "NULLS": [None, math.nan, None, None, None, None, None],
    }
    return [
        *rows.values(),
        *(
            b.make_fact(
                city_id, day, value, relative_humidity=value, precipitation_mm=value
            )
            for city_id, values in series.items()
            for day, value in zip(_DAYS[12:], values)
        ),
    ]


def _generate_staged_rows(rng: Random, facts: list[dict]) -> list[dict]:
    rows = []
    for run_id in range(90):
        error_rate = 0.15 if run_id % 3 == 0 else 0.01
        for _ in range(rng.randrange(1, 9) if run_id else 150):
            fact = rng.choice(facts[:40] + facts[-24:])
            timestamp = _maybe_replace(
                rng, 0.3, fact["timestamp_utc"], _random_timestamp(rng)
            )
            row = b.make_staged_row(
                len(rows),
                fact["city_id"],
                timestamp,
                **_random_measures(rng, error_rate),
            )
            lead_hours = _maybe_replace(
                rng, error_rate, rng.choice([-5, 0, 0, 0.5, 7, 72]), 72.001
            )
            fetched_at = timestamp - timedelta(hours=lead_hours)
            utc_str = row["timestamp_utc"]
            edge_cases = {
                "metric_id": (None, "", " ", "  ", facts[0]["metric_id"]),
                "city_id": (None, "lon", "LON "),
                "city_name": (None, None, "Renamed"),
                "date_key": (None, 0, -3, 20250230, 20191231, 20360101),
                "timestamp_utc": (
                    None,
                    "NaT",
                    utc_str[:-1],
                    f" {utc_str}",
                    f"{utc_str}\n",
                    utc_str.lower(),
                ),
                "timestamp_local": (None,),
            }
            for name, replacements in edge_cases.items():
                row[name] = _maybe_replace(rng, error_rate, row[name], *replacements)
            received_at = fetched_at + timedelta(hours=rng.choice([0, 2, 2.001, 300]))
            rows.append(
                row
                | dict(run_id=run_id, fetched_at=fetched_at, received_at=received_at)
            )
    return rows + rng.sample(rows[:200], 30) + [rows[3]] * 20


def _generate_hourly_arrays(
    rng: Random, day: str, error_rate: float, *edge_cases
) -> dict:
    times = b.local_time_range(day, rng.randrange(1, 8), rng.choice([30, 60, 60, 120]))
    times += _maybe_replace(
        rng, error_rate, [], [times[0]], *([bad] for bad in _MALFORMED_TIMESTAMPS)
    )
    hourly = {"time": _maybe_replace(rng, error_rate, times, None, [])}
    for source in [*(metric.source for metric in METRICS), "uv_index"]:
        count = _maybe_replace(rng, 0.2, len(times), 0, 1, len(times) + 2)
        values = [
            _maybe_replace(rng, error_rate / 4, _value(rng, 0), *edge_cases)
            for _ in range(count)
        ]
        hourly[source] = _maybe_replace(rng, 0.1, values, None)
    return hourly


def _generate_untyped_hourly_arrays(rng: Random, day: str):
    parseable = [
        None,
        True,
        False,
        "2.5",
        " 7 ",
        "-.5",
        "NaN",
        [1],
        {"value": "x"},
        12,
        1e-3,
    ]
    return _maybe_replace(
        rng,
        0.05,
        _generate_hourly_arrays(
            rng, day, 0.12, *parseable * 4, "n/a", "", "12,5", "true", "1d", 99.0, -1
        ),
        *([], "none", {"time": "soon"}, {"Time": ["2025-10-24T00:00"]}),
    )


def _generate_payloads(rng: Random, cities: list[dict]) -> list[dict]:
    rows = []
    for payload_id in rng.sample(range(1000), 150):
        day = rng.choice(_DST_TRANSITION_DAYS)
        row = rng.choice(cities[:6] + cities[1:2] * 3) | {
            "fetched_at": b.utc(day) + timedelta(hours=rng.randrange(3)),
            "hourly": _maybe_replace(
                rng,
                0.05,
                _generate_hourly_arrays(rng, day, 0.15, *_EDGE_CASE_VALUES),
                None,
            ),
            "hourly_units": rng.choice(
                [None, {"wind_speed_10m": "mph", "precipitation": "mm"}]
            ),
        }
        invalid_fields = [
            {"timezone": zone}
            for zone in (None, "", "+01:00", "asia/tokyo", "Asia/Tokyo ")
        ]
        row |= _maybe_replace(
            rng, 0.12, {}, *invalid_fields, {"city_id": None}, {"country": ""}
        )
        rows.append(
            _maybe_replace(rng, 0.2, row, *rows[-1:], row) | {"payload_id": payload_id}
        )
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for run_id in range(70):
        day = rng.choice(_DST_TRANSITION_DAYS)
        run_at = b.utc(day) + timedelta(
            hours=_maybe_replace(rng, 0.1, rng.randrange(3), -90)
        )
        for city_id in rng.sample([*_CITY_IDS[:6], "GONE"], rng.randrange(1, 3)):
            first_attempt = _maybe_replace(rng, 0.1, 1, 4, 5)
            for attempt in range(
                first_attempt, first_attempt + rng.choice([1, 2, 2, 5])
            ):
                row = b.make_response(
                    len(rows),
                    run_id,
                    city_id,
                    _generate_untyped_hourly_arrays(rng, day),
                )
                body = row["body"]
                # Deliberately malformed bodies, such as truncated JSON or trailing content.
                malformed_bodies = (
                    None,
                    body[:-1],
                    f"{body} x",
                    f"{body}]}}",
                    body * 2,
                    f"[{body}]",
                    "null",
                )
                row |= {
                    "run_at": run_at,
                    "attempt": attempt,
                    "http_status": _maybe_replace(rng, 0.3, 200, *_FAILURE_STATUSES),
                    "elapsed_ms": _maybe_replace(rng, 0.2, rng.randrange(50), None),
                    "body": _maybe_replace(rng, 0.1, f" {body}\n", *malformed_bodies),
                }
                rows.append(row)
    return rows + rng.sample(rows, 20)


def _generate_dumps(rng: Random, cities: list[dict]) -> list[dict]:
    rows = []
    invalid_fields = [{"country": None}, {"city_id": "GONE"}, {"timezone": "X"}]
    for minute in range(60):
        day = rng.choice(_DST_TRANSITION_DAYS)
        documents = [
            row
            | {"hourly": _generate_untyped_hourly_arrays(rng, day)}
            | _maybe_replace(rng, 0.08, {}, *invalid_fields)
            for row in rng.sample(cities[:6], rng.choice([0, 1, 1, 1, 2, 2]))
        ]
        row = b.make_dump(f"{day}T01:{minute:02d}", *documents)
        name, content = row["file_name"], row["content"]
        # Deliberately misnamed or corrupt files.
        invalid_names = (
            f"{name}.tmp",
            name.upper(),
            name.replace("_01", "_24"),
            f"x{name}",
            f"{name}\n",
        )
        content_with_null = json.dumps([*documents, None])
        corrupt_contents = (
            None,
            "",
            content[:-2],
            f"{content}]",
            "{}",
            content_with_null,
            "[1]",
        )
        cutoff_offset = timedelta(microseconds=rng.choice([-1e12, -1, 0, 1, 1e12]))
        rows.append(
            {
                "file_name": _maybe_replace(rng, 0.1, name, *invalid_names),
                "modified_at": b.utc("2025-10-05") + cutoff_offset,
                "content": _maybe_replace(rng, 0.15, content, *corrupt_contents),
            }
        )
    return rows
