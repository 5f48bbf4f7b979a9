"""Tests for parsing JSON dumps and rebuilding the warehouse from them."""

from __future__ import annotations

from skyledger.plans.replay import load_dumps, read_dumps
from skyledger.schemas import RAW_FILES
from tests.builders import (
    make_document,
    make_dump,
    create_df,
    make_hourly,
    registry,
    collect_tuples,
    local_time_range,
)


def make_temperature_dump(minute: int, values: list, hours: int | None = None) -> dict:
    times = local_time_range("2024-06-15T10:00", hours or len(values))
    hourly = make_hourly(times, temperature_2m=values)
    return make_dump(f"2024-06-15T00:{minute:02d}", make_document("LON", hourly))


def read(spark, tmp_path, *files):
    unreadable_path = str(tmp_path / "unreadable")
    return read_dumps(
        create_df(spark, files, RAW_FILES), unreadable_path
    ), spark.read.parquet(unreadable_path)


def test_coerces_mixed_type_values(spark, tmp_path):
    values = [1, "2.5", " -3 ", "1e2", True, False, None, "NaN", [1], {"value": "x"}]
    hourly_df, unreadable_df = read(spark, tmp_path, make_temperature_dump(0, values))
    actual = [
        value for _, value in collect_tuples(hourly_df, "hour_index", "temperature_c")
    ]
    assert actual == [1.0, 2.5, -3.0, 100.0, 1.0, 0.0, None, None, None, None]
    assert unreadable_df.isEmpty()


def test_non_numeric_string_rejects_dump_unless_beyond_time_array(spark, tmp_path):
    invalid_values = ["n/a", "", "12,5", "true", "[1]", "Infinity", "1f", "0x10", "1\t"]
    files = [
        make_temperature_dump(minute, [1.0, text])
        for minute, text in enumerate(invalid_values)
    ]
    hourly_df, unreadable_df = read(
        spark, tmp_path, *files, make_temperature_dump(59, [7.0, "n/a"], hours=1)
    )
    assert collect_tuples(hourly_df, "temperature_c") == [(7.0,)]
    assert collect_tuples(unreadable_df, "read_error") == [("unreadable_value",)] * len(
        invalid_values
    )


def test_dump_must_be_single_valid_json_array_of_objects(spark, tmp_path):
    valid_json = make_temperature_dump(0, [1.0])["content"]
    # Deliberately malformed file contents.
    contents = [
        None,
        "",
        valid_json[:-1],
        valid_json[1:-1],
        valid_json * 2,
        f"{valid_json} x",
        f"{valid_json}]}}",
        "[null]",
    ]
    contents += ["[1]", f"{valid_json},[]", valid_json.replace('"', "'")]
    contents += [
        valid_json.replace("60.0", token) for token in ("NaN", "+INF", "-Infinity")
    ]
    files = [
        make_dump(f"2024-06-15T00:{n:02d}", content=text)
        for n, text in enumerate(contents)
    ]
    hourly_df, unreadable_df = read(spark, tmp_path, *files, make_dump("2024-06-16"))
    assert hourly_df.isEmpty()
    assert collect_tuples(unreadable_df, "read_error") == [
        ("unreadable_content",)
    ] * len(contents)


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    file = make_temperature_dump(0, [1.0, "2"])
    duplicate_keys = (
        '"hourly": {"unused": 1, "unused": 2, "temperature_2m": [9, "n/a"],'
    )
    file["content"] = file["content"].replace('"hourly": {', duplicate_keys)
    hourly_df, unreadable_df = read(spark, tmp_path, file)
    assert collect_tuples(hourly_df, "city_id", "temperature_c") == [
        ("LON", 1.0),
        ("LON", 2.0),
    ]
    assert unreadable_df.isEmpty()


def test_ignores_files_with_invalid_dump_names(spark, tmp_path):
    valid_dump = make_temperature_dump(0, [1.0])
    name = valid_dump["file_name"]
    invalid_names = [
        f"{name}.tmp",
        name.upper(),
        name.replace("06-15", "06-31"),
        "2024-06-15T00:00:00Z",
    ]
    hourly_df, unreadable_df = read(
        spark,
        tmp_path,
        *(valid_dump | {"file_name": file_name} for file_name in invalid_names),
    )
    assert hourly_df.isEmpty() and unreadable_df.isEmpty()


def test_replay_tracks_file_lineage_and_reports_rejected_dumps_once(spark, warehouse):
    first = make_temperature_dump(1, [18.5])
    last = make_temperature_dump(2, [None])
    out_of_range = make_temperature_dump(3, [20.0, 99.0])
    unreadable = make_temperature_dump(4, [99.0, "n/a"])
    files_df = create_df(spark, [last, out_of_range, first, unreadable], RAW_FILES)
    for _ in range(2):
        rejected_df = load_dumps(files_df, registry(spark), warehouse)
        (fact,) = warehouse.facts.read().collect()
        assert fact.temperature_c is None
        assert fact.first_origin.file_name == first["file_name"]
        assert fact.last_origin.file_name == last["file_name"]
        assert collect_tuples(rejected_df, "file_name", "outcome", "failed_check") == [
            (out_of_range["file_name"], "check_failed", "temperature_range"),
            (unreadable["file_name"], "clean_failed", None),
        ]
    assert collect_tuples(warehouse.dim_city.read(), "city_name") == [("London",)]
    assert collect_tuples(warehouse.dim_date.read(), "date_key") == [(20240615,)]
