"""The command line: ``python -m skyledger <command>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import as_utc
from skyledger.operators.audits import verify_tables
from skyledger.operators.star import Slicers
from skyledger.plans import etl, replay, stored_views
from skyledger.plans.vetting import LoadRules
from skyledger.queries.catalog import all_queries
from skyledger.session import JDBC_URL_CONF, build_session
from skyledger.sources.archive import RETENTION_DAYS, payload_archive
from skyledger.sources.database import SqlWarehouse
from skyledger.sources.datasets import read_empty_files, read_raw_folder, read_registry
from skyledger.sources.service import Service, fetch_responses
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import run_available_now, read_raw_folder_stream
from skyledger.streaming.ingest import ingest_dumps

_PATH_OPTION_HELP = {
    "registry": "the configured cities, as Parquet or a .csv file",
    "archive": "the folder in which runs archive their payloads",
    "dumps": "a folder of weather_raw_<time>.json files",
    "warehouse": "the folder of the warehouse",
    "data": "a folder of the Parquet tables that the queries read",
}


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch all cities now, and archive, check and load the run. Fails if the run is voided."""
    registry = read_registry(spark, options.registry)
    now = as_utc()
    responses = fetch_responses(registry, Service(url=options.service_url), now)
    places = options.archive, options.warehouse
    result = etl.load_responses(
        responses,
        registry,
        *places,
        now,
        options.retention_days,
        _build_load_rules(options),
    )
    this_run = result.run_log.filter(F.col("run_at") == now)
    this_run.show(truncate=False, vertical=True)
    return this_run.filter(F.col("outcome") != "loaded").count()


def rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of JSON dumps into the warehouse, and show the dumps that were voided."""
    files = read_raw_folder(spark, options.dumps)
    registry = read_registry(spark, options.registry)
    voided = replay.load_dumps(
        files, registry, _build_warehouse(spark, options), _build_load_rules(options)
    )
    return _output_report(voided, options)


def reload(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the runs of the archive again without fetching, and show those that were voided."""
    archive = payload_archive(spark, options.archive)
    if not archive.exists():
        raise SystemExit(f"there is no archive at {options.archive}")
    warehouse = _build_warehouse(spark, options)
    registry = read_registry(spark, options.registry)
    voided = replay.load_archived_runs(
        archive.read(), registry, warehouse, _build_load_rules(options)
    )
    return _output_report(voided, options)


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the JSON dumps that have landed in a folder since the last call."""
    warehouse = _build_warehouse(spark, options)
    registry = read_registry(spark, options.registry)
    job = ingest_dumps(
        read_raw_folder_stream(spark, options.dumps),
        registry,
        warehouse,
        _build_load_rules(options),
    )
    run_available_now(job, f"{warehouse.path}/ingest_progress")
    replay.record_empty_dumps(read_empty_files(spark, options.dumps), warehouse)
    return 0


def verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the row counts, duplicate keys and unmatched rows of the warehouse's tables."""
    return _output_report(
        verify_tables(_open_existing_warehouse(spark, options).star()), options
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a SQL statement over the warehouse's tables and views."""
    stored_views.publish_views(_open_existing_warehouse(spark, options))
    stored_views.attach_warehouse(spark, options.warehouse)
    stored_views.set_today(spark, options.today)
    return _output_report(spark.sql(options.statement), options)


def publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring a SQL database up to date with the warehouse."""
    star = (
        _open_existing_warehouse(spark, options)
        .star()
        .sliced(Slicers(start=options.since))
    )
    SqlWarehouse(spark, options.url or spark.conf.get(JDBC_URL_CONF)).publish(
        star, revise_facts=True
    )
    return 0


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the ready-made queries on a data folder."""
    return _output_report(all_queries()[options.name](spark, options.data), options)


def _build_load_rules(options: argparse.Namespace) -> LoadRules:
    return LoadRules(merge_colliding_hours=options.merge_colliding_hours)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = _build_warehouse(spark, options)
    if not warehouse.facts.exists():
        raise SystemExit(f"there is no warehouse at {options.warehouse}")
    return warehouse


def _output_report(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="An hourly weather warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        action: Callable, *locations: str, has_rows: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__, help=action.__doc__)
        command.set_defaults(action=action)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_PATH_OPTION_HELP[location]
            )
        if "registry" in locations:
            command.add_argument(
                "--merge-colliding-hours",
                action="store_true",
                help="keep the later of two hours that a clock change gives the same key",
            )
        if has_rows:
            command.add_argument(
                "--rows", type=int, default=20, help="how many rows to show"
            )
            command.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
        return command

    fetching = add(run, "registry", "archive", "warehouse")
    fetching.add_argument("--service-url", default=Service.url)
    fetching.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    add(rebuild, "registry", "dumps", "warehouse", has_rows=True)
    add(reload, "registry", "archive", "warehouse", has_rows=True)
    add(ingest, "registry", "dumps", "warehouse")
    add(verify, "warehouse", has_rows=True)
    asking = add(sql, "warehouse", has_rows=True)
    asking.add_argument("statement")
    asking.add_argument(
        "--today", type=date.fromisoformat, help="the date that the views assume"
    )
    publishing = add(publish, "warehouse")
    publishing.add_argument(
        "--url", help=f"a JDBC URL, in place of the setting {JDBC_URL_CONF}"
    )
    publishing.add_argument(
        "--since", type=date.fromisoformat, help="leave earlier dates out"
    )
    add(query, "data", has_rows=True).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    return options.action(SparkSession.getActiveSession() or build_session(), options)
