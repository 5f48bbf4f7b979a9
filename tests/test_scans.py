"""Tests for how many times a load scans its input. All dumps and readings are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import audits, dumps, quality, revisions
from skyledger.plans import staging
from skyledger.plans.replay import load_dumps
from skyledger.plans.vetting import LoadRules, validate_batches
from skyledger.schemas import RAW_FILES, STAGED
from skyledger.storage.scratch import ScratchDir
from tests.builders import (
    make_document,
    make_dump,
    make_fact,
    create_df,
    make_hourly,
    make_metric_id,
    registry,
    make_staged_row,
    star,
    collect_tuples,
    local_time_range,
)
from tests.faults import Stopped, stopped_at_commit

NOON = "2024-06-15T12:00"
TWO_DAY_HOURLY_DATA = make_hourly(local_time_range("2024-06-15T00:00", 48))


def count_rows_in_input_files(df: DataFrame) -> int:
    return sum(pq.read_metadata(urlparse(uri).path).num_rows for uri in df.inputFiles())


@pytest.fixture
def staged_file(spark, tmp_path) -> Callable[[list[dict]], DataFrame]:
    """Return a function that writes staged rows to Parquet under tmp_path and reads them back."""

    def write_and_read(rows: list[dict]) -> DataFrame:
        path = str(tmp_path / "staged_observations.parquet")
        create_df(spark, rows, STAGED).write.parquet(path)
        return spark.read.parquet(path)

    return write_and_read


@pytest.fixture
def rows_handed_to(monkeypatch) -> Callable[[object, str], list[int]]:
    """Return a spy factory that records, per call, the first argument's input-file row count."""

    def spy_on(target: object, name: str) -> list[int]:
        row_counts, method = [], getattr(target, name)

        def wrapper(df, *args):
            row_counts.append(count_rows_in_input_files(df))
            return method(df, *args)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy_on


def test_load_dumps_builds_dimensions_without_rescanning_hourly_rows(
    spark, warehouse, as_if_huge, rows_handed_to, monkeypatch
):
    valid_dump = make_dump(
        "2024-06-15T00:00",
        make_document("LON", TWO_DAY_HOURLY_DATA),
        make_document("NYC", TWO_DAY_HOURLY_DATA),
    )
    files_df = create_df(spark, [valid_dump], RAW_FILES)
    date_input_counts = rows_handed_to(warehouse, "insert_dates")
    city_input_counts = rows_handed_to(warehouse, "insert_cities")
    monkeypatch.setattr(
        type(files_df), "count", lambda _: pytest.fail("the offers were recounted")
    )
    load_dumps(files_df, registry(spark), warehouse)
    assert (date_input_counts, city_input_counts) == ([0], [2])
    assert [
        len(collect_tuples(table.read())) for table in warehouse.tables.values()
    ] == [4, 2, 96]


@pytest.mark.parametrize("merging", [False, True])
def test_only_payloads_with_loaded_hourly_rows_populate_dimensions(
    spark, warehouse, merging
):
    noon_data = make_hourly(["2024-06-15T12:00"])
    historical_data = make_hourly(["1939-01-10T12:00"])
    files = [
        make_dump(
            "2024-06-15T00:00",
            make_document("LON", None, city_name="Hourless"),
            make_document("DXB", {}),
        ),
        make_dump(
            "2024-06-15T01:00",
            make_document("LON", noon_data),
            make_document("NYC", historical_data),
        ),
        make_dump(
            "2024-06-15T02:00", make_document("LON", noon_data, city_name="Renamed")
        ),
        make_dump(
            "2024-06-15T03:00",
            make_document("TYO", TWO_DAY_HOURLY_DATA),
            make_document("DXB", noon_data, city_id=None),
        ),
        make_dump("2024-06-15T04:00", content=None),
        make_dump("2024-06-15T05:00"),
    ]
    rules = LoadRules(merge_colliding_hours=merging)
    rejected_df = load_dumps(
        create_df(spark, files, RAW_FILES), registry(spark), warehouse, rules
    )
    assert collect_tuples(rejected_df, "error") == [
        ("missing_field",),
        ("unreadable_content",),
    ]
    assert collect_tuples(warehouse.dim_city.read(), "city_name") == [
        ("London",),
        ("New York",),
    ]
    assert collect_tuples(warehouse.dim_date.read(), "date_key") == [
        (19390110,),
        (20240615,),
    ]


def test_failed_dim_date_commit_leaves_no_orphan_facts(spark, warehouse):
    files_df = create_df(
        spark,
        [make_dump("2024-06-15T00:00", make_document("LON", TWO_DAY_HOURLY_DATA))],
        RAW_FILES,
    )
    with stopped_at_commit("dim_date"), pytest.raises(Stopped):
        load_dumps(files_df, registry(spark), warehouse)
    assert audits.orphan_facts(warehouse.star()).isEmpty()


@pytest.mark.parametrize(("size", "expected"), [(0, []), (2, []), (4, [(2,)])])
def test_materializing_with_subset_preserves_all_rows(spark, size, expected):
    with ScratchDir(spark) as scratch:
        full_df, subset_df = scratch.hold_with_excerpt(
            spark.range(size), F.expr("nullif(id, 0) = 2")
        )
        assert collect_tuples(full_df) == list(zip(range(size)))
        assert collect_tuples(subset_df) == expected


def test_load_validated_runs_finds_dates_and_invalid_rows_in_one_scan(
    spark, warehouse, staged_file, rows_handed_to, monkeypatch
):
    invalid_fields = [
        {"timestamp_utc": "noon"},
        {"city_name": None},
        {"date_key": None},
        {"date_key": 1},
    ]
    invalid_rows = [
        make_staged_row(n, "NYC", f"2024-07-01T0{n}:00", **overrides)
        for n, overrides in enumerate(invalid_fields)
    ]
    changed_date_row = make_staged_row(5, "LON", NOON, 2.0, run_id=2, date_key=20240616)
    null_key_row = make_staged_row(
        6, "TYO", "2024-08-01T00:00", run_id=3, metric_id=None
    )
    batch_df = staged_file(
        [
            *invalid_rows,
            make_staged_row(4, "LON", NOON),
            changed_date_row,
            null_key_row,
            null_key_row,
        ]
    )
    date_input_counts = rows_handed_to(warehouse, "insert_dates")
    quarantine_input_counts = rows_handed_to(staging, "_set_aside")
    monkeypatch.setattr(
        staging, "row_counts", lambda _: pytest.fail("the tables were counted")
    )
    staging.load_validated_runs(batch_df, registry(spark), warehouse, with_report=False)
    assert (date_input_counts, quarantine_input_counts) == ([0], [4])
    quarantine_df = spark.read.parquet(f"{warehouse.path}/set_aside").drop("day")
    assert collect_tuples(quarantine_df) == collect_tuples(
        create_df(spark, invalid_rows, STAGED)
    )
    assert collect_tuples(warehouse.dim_date.read(), "date_key") == [
        (20240615,),
        (20240616,),
    ]
    assert collect_tuples(warehouse.dim_city.read(), "city_id") == [("LON",)]
    assert collect_tuples(warehouse.facts.read(), "date_key", "temperature_c") == [
        (20240615, 2.0)
    ]


@pytest.mark.parametrize("moments", [[], ["1939-01-10T12:00"]])
def test_load_validated_runs_handles_empty_input_or_no_date_partition(
    spark, warehouse, moments
):
    batch_df = create_df(
        spark, [make_staged_row(1, "LON", timestamp) for timestamp in moments], STAGED
    )
    report_df = staging.load_validated_runs(batch_df, registry(spark), warehouse)
    assert (
        collect_tuples(report_df, "rows_before", "rows_after")
        == [(0, len(moments))] * 3
    )


def test_merge_scans_each_date_partition_once_for_mismatched_key(
    spark, warehouse, rows_handed_to
):
    earlier_timestamp = "2024-06-01T00:00"
    warehouse.fill(
        star(
            spark,
            [
                make_fact("LON", earlier_timestamp),
                make_fact("NYC", NOON),
                make_fact("TYO", NOON),
            ],
        )
    )
    scanned_row_counts = rows_handed_to(warehouse, "_days_with_keys")
    mismatched_key_df = create_df(
        spark,
        [
            make_staged_row(
                1, "LON", NOON, 2.0, metric_id=make_metric_id("LON", earlier_timestamp)
            )
        ],
        STAGED,
    )
    assert warehouse.merge_facts(
        revisions.get_loadable_observations(mismatched_key_df)
    ) == [20240601, 20240615]
    assert scanned_row_counts == [1]
    london_df = warehouse.facts.read().filter("city_id = 'LON'")
    assert collect_tuples(london_df, "date_key", "temperature_c") == [(20240601, 2.0)]


def test_dump_validation_scans_hourly_rows_once(
    spark, change_setting, monkeypatch, capsys
):
    times = TWO_DAY_HOURLY_DATA["time"]
    documents_per_dump = [
        [
            make_document("LON", TWO_DAY_HOURLY_DATA),
            make_document("XXX", make_hourly([])),
        ],
        [
            make_document("LON", TWO_DAY_HOURLY_DATA),
            make_document("LON", TWO_DAY_HOURLY_DATA),
        ],
        [make_document("LON", make_hourly([NOON, NOON]))],
        [
            make_document("XXX", TWO_DAY_HOURLY_DATA),
            make_document("YYY", TWO_DAY_HOURLY_DATA),
        ],
        [
            make_document(
                "LON", make_hourly(times, temperature_2m=[99.0, None, 10.0, -99.0])
            )
        ],
        [make_document("LON", make_hourly([NOON, "2024-07-01T00:00"]))],
        [make_document("LON", make_hourly(times, precipitation=[0.0, -1.0]))],
        [
            make_document("LON", TWO_DAY_HOURLY_DATA),
            make_document("NYC", TWO_DAY_HOURLY_DATA, city_id=None),
        ],
        [],
    ]
    files = [
        make_dump(f"2024-06-15T0{n}:00", *documents)
        for n, documents in enumerate(documents_per_dump)
    ]
    change_setting("spark.sql.maxMetadataStringLength", "1000")
    original_run_checks = quality.run_checks

    def run_and_compare_checks(*args, **kwargs):
        results_df = original_run_checks(*args, **kwargs)
        results_df.explain()
        assert collect_tuples(results_df) == collect_tuples(original_run_checks(*args))
        return results_df

    monkeypatch.setattr(quality, "run_checks", run_and_compare_checks)
    with ScratchDir(spark) as scratch:
        payloads_df = dumps.parse_dumps(create_df(spark, files, RAW_FILES))
        validation_result = validate_batches(
            payloads_df, "file_name", registry(spark), scratch
        )
        assert [
            error
            for _, error in collect_tuples(
                validation_result.failures, "file_name", "error"
            )
        ] == [
            "check key_unique failed: duplicate_keys=48",
            "check key_unique failed: duplicate_keys=1",
            "check known_cities failed: unknown_cities=2",
            "check temperature_range failed: bad_temperatures=2",
            "check forecast_horizon failed: beyond_horizon=1",
            "check precipitation failed: negative_precipitation=1",
            "missing_field",
        ]
    assert capsys.readouterr().out.count("copy=all") == 1
