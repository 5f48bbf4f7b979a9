"""Jobs that replay archived data into the warehouse without refetching it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import build_origin
from skyledger.operators import dumps
from skyledger.operators.extract import parse_archived
from skyledger.plans.vetting import LoadRules, validate_batches
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.scratch import ScratchDir, materialize
from skyledger.storage.table import Table, append_deduplicated


def read_dumps(files: DataFrame, unreadable_path: str) -> DataFrame:
    """Parse the dumps in ``files`` into hourly rows; log unreadable ones to ``unreadable_path``."""
    payloads = materialize(dumps.parse_dumps(files))
    unreadable = materialize(dumps.find_unreadable_dumps(payloads))
    append_deduplicated(unreadable, unreadable_path, ["file_name"])
    return dumps.explode_readable_dumps(payloads, unreadable)


def load_dumps(
    files: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Load the valid dumps in ``files`` and return the warehouse's ``voided_dumps`` table.

    A fact's origin columns record its lineage: the file that first contained its key and the file
    that supplied its measures.
    """
    with ScratchDir(warehouse.spark) as scratch:
        payloads = dumps.parse_dumps(files, rules.metrics)
        validation = validate_batches(payloads, "file_name", registry, scratch, rules)
        origin = build_origin(file_name="file_name")
        warehouse.load(
            validation.observations.withColumn("origin", origin),
            by_fetch_time=True,
            city_rows=validation.city_rows.withColumn("origin", origin),
            one_date_per_key=True,
        )
        rejected = validation.failures.withColumn(
            "fetched_at", dumps.parse_dump_time(F.col("file_name"))
        )
        return append_deduplicated(
            rejected, f"{warehouse.path}/voided_dumps", ["file_name"]
        ).read()


def record_empty_dumps(empty_files: DataFrame, warehouse: Warehouse) -> None:
    """Record the dumps in ``empty_files`` in ``voided_dumps``, as file streams skip empty files."""
    rejected = dumps.find_unreadable_dumps(dumps.parse_dumps(empty_files)).select(
        "file_name",
        F.lit(None).cast("string").alias("failed_check"),
        F.lit("clean_failed").alias("outcome"),
        F.col("read_error").alias("error"),
        "fetched_at",
    )
    append_deduplicated(rejected, f"{warehouse.path}/voided_dumps", ["file_name"])


def load_archived_runs(
    archived: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Reload the valid runs from the ETL job's archive and return the ``voided_runs`` table."""
    with ScratchDir(warehouse.spark) as scratch:
        payloads = parse_archived(archived, rules.metrics)
        validation = validate_batches(payloads, "run_id", registry, scratch, rules)
        observations = validation.observations.withColumn(
            "origin", build_origin("run_id")
        )
        warehouse.load(observations, by_fetch_time=True)
        rejected_table = Table(
            warehouse.spark, f"{warehouse.path}/voided_runs", validation.failures.schema
        )
        rejected_table.insert_absent(validation.failures, ["run_id"])
        return rejected_table.read()
