"""Integration tests for the CLI, using real files on disk."""

from __future__ import annotations

import json
import os
from functools import partial

import pytest

from skyledger import cli
from skyledger.operators.revisions import get_loadable_observations
from skyledger.schemas import STAGED
from skyledger.sources.service import Service
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    make_document,
    make_dump,
    create_df,
    make_hourly,
    make_staged_row,
    collect_tuples,
    utc,
)

HOURS = ["2024-06-15T10:00", "2024-06-15T11:00"]


@pytest.fixture
def places(spark, tmp_path) -> list[str]:
    registry = tmp_path / "cities.csv"
    registry.write_text(
        "city_id,city_name,country,latitude,longitude,timezone\n"
        'LON,"London, City",United Kingdom,51.5,-0.1,Europe/London\n'
    )
    return ["--registry", str(registry), "--warehouse", str(tmp_path / "warehouse")]


def write_dump_file(
    base_dir, timestamp: str, temperature: float, dated: float | None = None
) -> list[str]:
    dump = make_dump(timestamp, make_document("LON", make_hourly(HOURS, temperature)))
    (base_dir / "dumps").mkdir(exist_ok=True)
    path = base_dir / "dumps" / dump["file_name"]
    path.write_text(dump["content"])
    os.utime(path, (dated, dated) if dated else None)
    return ["--dumps", str(base_dir / "dumps")]


def test_rebuild_from_directory_and_query_with_sql(spark, tmp_path, places, capsys):
    assert (
        cli.main(
            ["rebuild", *places, *write_dump_file(tmp_path, "2024-06-15T01:00", 18.25)]
        )
        == 0
    )
    query = "SELECT avg_temp_c FROM vw_daily_city_summary"
    output_path = str(tmp_path / "answer")
    assert cli.main(["sql", query, *places[2:], "--output", output_path]) == 0
    assert collect_tuples(spark.read.parquet(output_path)) == [(18.25,)]
    assert cli.main(["verify", *places[2:]]) == 0
    assert "|fact_weather_metrics|2 " in capsys.readouterr().out


def test_ingest_loads_new_files_regardless_of_mtime(tmp_path, places, warehouse):
    cli.main(["ingest", *places, *write_dump_file(tmp_path, "2024-06-15T01:00", 1.0)])
    old_mtime = utc("2020-01-01").timestamp()
    cli.main(
        [
            "ingest",
            *places,
            *write_dump_file(tmp_path, "2024-06-15T02:00", 2.0, dated=old_mtime),
        ]
    )
    assert collect_tuples(warehouse.facts.read(), "temperature_c") == [(2.0,), (2.0,)]


@pytest.mark.parametrize("command", ["rebuild", "ingest"])
def test_empty_dump_is_recorded_as_voided(spark, tmp_path, places, command):
    dump_args = write_dump_file(tmp_path, "2024-06-15T01:00", 1.0)
    empty_dump_name = make_dump("2024-06-15T02:00")["file_name"]
    for file_name in (empty_dump_name, "notes.txt"):
        (tmp_path / "dumps" / file_name).touch()
    cli.main([command, *places, *dump_args])
    voided_df = spark.read.parquet(str(tmp_path / "warehouse" / "voided_dumps"))
    assert collect_tuples(voided_df, "file_name", "outcome", "error") == [
        (empty_dump_name, "clean_failed", "unreadable_content")
    ]


@pytest.mark.parametrize(("status", "exit_status", "facts"), [(200, 0, 2), (404, 1, 0)])
def test_run_sets_exit_status_and_reload_reproduces_facts(
    tmp_path, places, warehouse, monkeypatch, status, exit_status, facts
):
    body = json.dumps({"hourly": make_hourly(HOURS)})
    fake_service = partial(Service, transport=lambda url, timeout: (status, body))
    fake_service.url = "https://forecast.invalid"
    monkeypatch.setattr(cli, "Service", fake_service)
    archive_args = ["--archive", str(tmp_path / "archive")]
    assert cli.main(["run", *places, *archive_args]) == exit_status
    assert warehouse.facts.read().count() == facts

    reloaded_warehouse = Warehouse(warehouse.spark, str(tmp_path / "again"))
    assert (
        cli.main(
            [
                "reload",
                *places[:2],
                *archive_args,
                "--warehouse",
                reloaded_warehouse.path,
            ]
        )
        == 0
    )
    assert collect_tuples(reloaded_warehouse.facts.read()) == collect_tuples(
        warehouse.facts.read()
    )


def test_missing_warehouse_exits_with_error(places):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["verify", *places[2:]])


def test_runs_query_by_name(spark, sample_dir, capsys):
    assert (
        cli.main(["query", "latest_records", "--data", sample_dir, "--rows", "1"]) == 0
    )
    assert "row_no" in capsys.readouterr().out
