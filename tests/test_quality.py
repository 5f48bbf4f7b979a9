"""Tests for the data quality gate, schema validation and quarantining of invalid rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.operators.quality import QualityThresholds, QualityGateError, SchemaError
from skyledger.plans.staging import quarantine_invalid_rows
from skyledger.schemas import STAGED
from tests.builders import (
    create_df,
    make_metric_id,
    registry,
    make_staged_row,
    collect_tuples,
    utc,
)

NOON = "2024-06-15T12:00"


def make_staged_batch(spark, **overrides):
    return create_df(
        spark,
        [make_staged_row(1, "LON", NOON), make_staged_row(2, "NYC", NOON, **overrides)],
        STAGED,
    )


@pytest.mark.parametrize(
    "change",
    [
        {},
        {"metric_id": " "},
        {"temperature_c": None, "precipitation_mm": None},
        {"temperature_c": math.nan, "precipitation_mm": math.nan},
        {"temperature_c": -60.0, "precipitation_mm": -0.0},
        {"fetched_at": utc("2024-06-12T12:00")},
        {"timestamp_utc": "2099-01-01 00:00:00"},
    ],
)
def test_quality_gate_returns_valid_batch_unchanged(spark, change):
    df = make_staged_batch(spark, **change)
    assert quality.enforce_quality_gate(df, registry(spark)) is df


@pytest.mark.parametrize(
    ("change", "check", "detail"),
    [
        ({"metric_id": None}, "key_present", "null_keys=1"),
        ({"metric_id": ""}, "key_present", "empty_keys=1"),
        ({"metric_id": make_metric_id("LON", NOON)}, "key_unique", "duplicate_keys=1"),
        ({"city_id": "nyc"}, "known_cities", "unknown_cities=1.*nyc"),
        ({"city_id": None}, "known_cities", "unknown_cities=1"),
        ({"temperature_c": 60.1}, "temperature_range", "bad_temperatures=1.*60.1"),
        ({"temperature_c": -math.inf}, "temperature_range", "bad_temperatures=1"),
        (
            {"fetched_at": utc("2024-06-12T11:59:59.999")},
            "forecast_horizon",
            "beyond_horizon=1",
        ),
        ({"precipitation_mm": -0.1}, "precipitation", "negative_precipitation=1"),
        (
            {"precipitation_mm": -1.0, "temperature_c": 99.0, "city_id": "?"},
            "known_cities",
            "",
        ),
    ],
)
def test_quality_gate_reports_first_failed_check(spark, change, check, detail):
    with pytest.raises(QualityGateError, match=f"{check}.*{detail}") as exc_info:
        quality.enforce_quality_gate(
            make_staged_batch(spark, **change), registry(spark)
        )
    assert exc_info.value.check == check


def test_thresholds_and_reference_time_are_configurable(spark):
    with pytest.raises(QualityGateError, match="temperature_range"):
        quality.enforce_quality_gate(
            make_staged_batch(spark),
            registry(spark),
            limits=QualityThresholds(max_temp_c=5),
        )
    with pytest.raises(QualityGateError, match="forecast_horizon"):
        quality.enforce_quality_gate(
            make_staged_batch(spark), registry(spark), now=utc("2024-06-01")
        )


def test_quality_gate_enforces_only_selected_checks(spark):
    df = make_staged_batch(spark, metric_id=None, precipitation_mm=-1.0)
    assert (
        quality.enforce_quality_gate(df, registry(spark), checks=["known_cities"]) is df
    )
    with pytest.raises(QualityGateError, match="precipitation"):
        quality.enforce_quality_gate(df, registry(spark), checks=["precipitation"])


def test_horizon_check_uses_current_time_without_fetched_at(spark):
    df = make_staged_batch(spark, timestamp_utc="2999-01-01T00:00:00Z").drop(
        "fetched_at"
    )
    with pytest.raises(QualityGateError, match="beyond_horizon=1"):
        quality.enforce_quality_gate(df, registry(spark))


def test_schema_requires_all_fact_columns_with_castable_values(spark):
    df = make_staged_batch(spark)
    with pytest.raises(SchemaError, match="missing.*wind_speed_kmh"):
        quality.schema_report(df.drop("wind_speed_kmh"))
    with pytest.raises(SchemaError, match="temperature_c"):
        quality.schema_report(df.withColumn("temperature_c", F.lit("warm")))
    with pytest.raises(SchemaError, match="city_id"):
        quality.schema_report(df.withColumn("city_id", F.array("city_id")))
    report_df = quality.schema_report(df.withColumn("temperature_c", F.lit("61.5")))
    assert collect_tuples(report_df.filter("NOT passed")) == [
        ("temperature_c", "range", 2, False)
    ]


def test_each_distinct_row_is_accepted_or_quarantined_exactly_once(spark, tmp_path):
    invalid_row = make_staged_row(2, "NYC", NOON, 99.0, metric_id="", date_key=20240616)
    df = create_df(spark, [make_staged_row(1, "LON", NOON), invalid_row] * 2, STAGED)
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    for _ in range(2):
        accepted, quarantine = quarantine_invalid_rows(df, registry(spark), *paths)
        assert collect_tuples(accepted.read(), "row_id") == [(1,)]
        assert collect_tuples(quarantine.read(), "row_id", "reasons") == [
            (2, "key,date,temperature")
        ]
    assert quarantine.read().columns == [*STAGED.names, "reasons"]
