"""Jobs that validate and load staged observations (flattened rows not yet in the warehouse)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.clock import parse_date_key
from skyledger.operators import quality, revisions
from skyledger.operators.audits import row_counts, totals_by_table
from skyledger.operators.dimensions import count_source_rows
from skyledger.operators.quality import QualityThresholds
from skyledger.operators.skew import lookup_join
from skyledger.session import meanwhile
from skyledger.sources.warehouse import DATE_PARTITIONING, Warehouse
from skyledger.storage.scratch import ScratchDir, materialize
from skyledger.storage.table import Table, append_deduplicated

_TARGET_TABLE_BY_COUNT = {
    "date_rows": "dim_date",
    "city_rows": "dim_city",
    "fact_rows": "fact_weather_metrics",
}


def _set_aside(rows: DataFrame, warehouse: Warehouse) -> None:
    append_deduplicated(rows.distinct(), f"{warehouse.path}/set_aside", ["row_id"])


def merge_staged(staged: DataFrame, warehouse: Warehouse) -> list[int]:
    """Merge loadable rows into the facts without quality checks; return the rewritten dates.

    Unloadable rows are written to the warehouse's ``set_aside`` table.
    """
    unloadable = staged.filter(~revisions.is_loadable(staged))
    with meanwhile(warehouse.spark, _set_aside, unloadable, warehouse):
        return warehouse.merge_facts(revisions.get_loadable_observations(staged))


def _split_loadable_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
    """Split staged rows in one pass by whether they can be loaded into all three tables.

    Return the loadable rows, the unloadable rows with their original values, and the day
    partitions of the loadable rows.
    """
    parsed = quality.with_instant(
        staged.withColumn("staged_time", F.col("timestamp_utc"))
    )
    is_loadable, stats = F.col("fits"), Observation()
    flagged = parsed.withColumn(
        "fits",
        revisions.is_loadable(parsed)
        & F.col("city_name").isNotNull()
        & parse_date_key(F.col("date_key")).isNotNull(),
    ).observe(
        stats,
        F.collect_set(F.when(is_loadable, F.expr(DATE_PARTITIONING["day"]))).alias(
            "days"
        ),
    )
    all_rows, unloadable = ScratchDir(staged.sparkSession).hold_with_excerpt(
        flagged, ~is_loadable
    )
    return (
        all_rows.filter(is_loadable).select(*staged.columns),
        unloadable.withColumn("timestamp_utc", F.col("staged_time")).select(
            *staged.columns
        ),
        stats.get["days"],
    )


def load_validated_runs(
    staged: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    limits: QualityThresholds = QualityThresholds(),
    with_report: bool = True,
) -> DataFrame | None:
    """Load the runs that pass the mandatory checks into all three tables.

    Unloadable rows from those runs are written to ``set_aside``. Return a report with one row per
    table: ``tbl, rows_before, rows_offered, rows_inserted, rows_after``. The report requires
    counting the tables before the load, so disable ``with_report`` if it is not needed.
    """
    check_results = quality.run_checks(staged, registry, ["run_id"], limits=limits)
    failed_runs = materialize(check_results.filter(~F.col("passed")).select("run_id"))
    passed_rows = lookup_join(staged, failed_runs, "run_id", "left_anti").select(
        *staged.columns
    )
    loadable, unloadable, days = _split_loadable_rows(passed_rows)
    with meanwhile(warehouse.spark, _set_aside, unloadable, warehouse):
        counts_before = (
            materialize(row_counts(warehouse.create().star())) if with_report else None
        )

    observations = revisions.get_loadable_observations(loadable)
    # City rows skip the fact key check, which avoids reading the keys (most of the bytes).
    warehouse.load(observations, city_rows=revisions.with_origin(loadable), days=days)
    if counts_before is None:
        return None
    counts_after = row_counts(warehouse.star()).toDF("tbl", "rows_after")
    run_counts = count_source_rows(observations, ["run_id"]).withColumnsRenamed(
        _TARGET_TABLE_BY_COUNT
    )
    source_counts = run_counts.unpivot(
        [], list(_TARGET_TABLE_BY_COUNT.values()), "tbl", "rows_offered"
    )
    rows_inserted = (F.col("rows_after") - F.col("rows_before")).alias("rows_inserted")
    totals = totals_by_table(
        [counts_before.toDF("tbl", "rows_before"), source_counts, counts_after]
    )
    return totals.select(
        "tbl", "rows_before", "rows_offered", rows_inserted, "rows_after"
    )


def quarantine_invalid_rows(
    staged: DataFrame,
    registry: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    limits: QualityThresholds = QualityThresholds(),
) -> tuple[Table, Table]:
    """Write each distinct row to the accepted table, or quarantine it with its ``reasons``."""
    flagged = quality.with_violation_reasons(staged, registry, limits)
    valid_df = flagged.filter(F.col("reasons").isNull()).drop("reasons")
    invalid_df = flagged.filter(F.col("reasons").isNotNull())
    return (
        append_deduplicated(
            valid_df.distinct(), accepted_path, ["row_id"], sized_like=staged
        ),
        append_deduplicated(invalid_df.distinct(), quarantine_path, ["row_id"]),
    )
