"""Jobs that repair the integrity issues found by warehouse audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_key
from skyledger.functions.keys import has_key_or_date_mismatch, metric_id
from skyledger.operators.skew import lookup_join
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import Table


def backfill_dimensions(warehouse: Warehouse, registry: DataFrame) -> None:
    """Insert missing dimension rows so that orphaned facts appear in reports again.

    Date rows are derived from their keys. A city can only be added if it is still in the registry.
    """
    facts = warehouse.create().facts.read()
    warehouse.insert_dates(facts)
    referenced_cities = registry.join(
        facts.select("city_id").distinct(), "city_id", "left_semi"
    )
    warehouse.dim_city.insert_absent(referenced_cities, ["city_id"])


def rekey_facts(warehouse: Warehouse) -> list[int]:
    """Recompute mismatched ``metric_id`` and ``date_key`` values; return the rewritten dates.

    Facts for the same city and hour are deduplicated, preferring the one that already had the
    correct key, then the most recently fetched, then the greatest old key. The other duplicates
    are saved unchanged to the warehouse's ``displaced_facts`` table.
    """
    facts = warehouse.create().facts
    expected_key = metric_id("city_id", "timestamp_utc")
    corrections = {"metric_id": expected_key, "date_key": date_key("timestamp_utc")}
    priority = F.struct(F.col("metric_id") == expected_key, "last_origin", "metric_id")
    with ScratchDir(warehouse.spark) as scratch:
        mismatched = scratch.hold(facts.read().filter(has_key_or_date_mismatch()))
        dates = facts.partitions_of(
            mismatched.union(mismatched.withColumns(corrections))
        )
        if not dates:
            return []
        valid_df = facts.read(dates).filter(~has_key_or_date_mismatch())
        retained = scratch.hold(
            mismatched.groupBy(expected_key.alias("right_key"))
            .agg(F.max_by(F.struct(*mismatched.columns), priority).alias("fact"))
            .join(
                valid_df.select(F.col("metric_id").alias("right_key")),
                "right_key",
                "left_anti",
            )
            .select("fact.*")
        )
        duplicates = lookup_join(
            mismatched, retained.select("metric_id"), "metric_id", "left_anti"
        )
        audit_table = Table(
            warehouse.spark, f"{warehouse.path}/displaced_facts", mismatched.schema
        )
        audit_table.append(duplicates.subtract(audit_table.prepare().read()))
        facts.replace(valid_df.unionByName(retained.withColumns(corrections)), dates)
    return dates
