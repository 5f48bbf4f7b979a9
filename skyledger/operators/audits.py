"""Warehouse audits: key integrity, referential integrity, coverage gaps and stale city rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.functions.keys import metric_id
from skyledger.operators.skew import lookup_join, with_presence
from skyledger.operators.spans import find_gaps
from skyledger.operators.star import StarSchema
from skyledger.schemas import CITY_ATTRIBUTES, TABLE_KEYS
from skyledger.storage.scratch import materialize


def _with_orphan_flags(df: DataFrame, star: StarSchema) -> DataFrame:
    return (
        df.transform(with_presence, star.dim_date, "date_key", "has_date")
        .transform(with_presence, star.dim_city, "city_id", "has_city")
        .withColumns(
            {"missing_city": ~F.col("has_city"), "missing_date": ~F.col("has_date")}
        )
        .filter(F.col("missing_city") | F.col("missing_date"))
        .drop("has_city", "has_date")
    )


def orphan_facts(star: StarSchema) -> DataFrame:
    """Return facts with no matching city row (``missing_city``) or date row (``missing_date``)."""
    return _with_orphan_flags(
        star.facts.select("metric_id", "city_id", "date_key"), star
    )


def find_duplicate_keys(table: DataFrame, key: str = "metric_id") -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their count ``cnt``."""
    return table.groupBy(key).agg(F.count("*").alias("cnt")).filter(F.col("cnt") > 1)


def row_counts(star: StarSchema) -> DataFrame:
    """Return the ``row_count`` of each table ``tbl``, read from Parquet footers without a scan."""
    counts = (
        table.agg(F.lit(name).alias("tbl"), F.count("*").alias("row_count"))
        for name, table in star.tables().items()
    )
    return reduce(DataFrame.union, counts)


def verify_tables(star: StarSchema) -> DataFrame:
    """Report ``row_count``, ``duplicate_keys`` and ``unmatched_rows`` (no join match) per table."""
    city_day_counts = materialize(star.facts.groupBy("city_id", "date_key").count())

    def find_unreferenced(dimension: DataFrame, key: str) -> DataFrame:
        return dimension.join(
            city_day_counts.select(key).distinct(), key, "left_anti"
        ).select(F.lit(1))

    unmatched = {
        "dim_date": find_unreferenced(star.dim_date, "date_key"),
        "dim_city": find_unreferenced(star.dim_city, "city_id"),
        "fact_weather_metrics": _with_orphan_flags(city_day_counts, star).select(
            "count"
        ),
    }
    count_dfs = [row_counts(star)]
    for name, table in star.tables().items():
        duplicates = find_duplicate_keys(table, TABLE_KEYS[name])
        count_dfs.append(
            duplicates.select(F.lit(name), F.lit(1)).toDF("tbl", "duplicate_keys")
        )
        count_dfs.append(
            unmatched[name].select(F.lit(name), "*").toDF("tbl", "unmatched_rows")
        )
    return totals_by_table(count_dfs)


def totals_by_table(count_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames and sum their count columns, returning one row per ``tbl``."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    count_cols = (name for name in combined.columns if name != "tbl")
    return (
        combined.groupBy("tbl")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0)
    )


def audit_fact_keys(facts: DataFrame) -> DataFrame:
    """Return facts whose keys do not match their city and timestamp, or whose hour is duplicated.

    ``metric_id`` is unique, so an hour can only be duplicated if one of its facts has a wrong
    key. Only those hours are counted, which avoids grouping the valid majority of the table.
    """
    natural_key = ["city_id", "timestamp_utc"]
    audited = facts.select(
        "metric_id",
        *natural_key,
        "date_key",
        metric_id(*natural_key).alias("expected_metric_id"),
        clock.date_key("timestamp_utc").alias("expected_date_key"),
    )
    mismatched = audited.filter(F.col("metric_id") != F.col("expected_metric_id"))
    suspect_hours = materialize(
        mismatched.select(*natural_key, F.lit(True).alias("suspect")).distinct()
    )
    findings = materialize(
        lookup_join(audited, suspect_hours, natural_key, "left").filter(
            F.col("suspect") | (F.col("date_key") != F.col("expected_date_key"))
        )
    )
    counts = findings.groupBy(*natural_key).agg(F.count("*").alias("same_hour_rows"))
    return lookup_join(findings, counts, natural_key).select(
        *audited.columns, "same_hour_rows"
    )


def coverage_gaps(facts: DataFrame) -> DataFrame:
    """Return the gaps in each city's hourly series, with the number of ``missing_hours``."""
    spans = facts.withColumns(
        {"start": F.col("timestamp_utc"), "end": F.col("timestamp_utc")}
    )
    gap_micros = clock.micros_between("last_before", "first_after") - 1
    return find_gaps(spans, ["city_id"], timedelta(hours=1)).withColumn(
        "missing_hours",
        F.call_function("div", gap_micros, F.lit(clock.MICROS_PER_HOUR)),
    )


def summarize_date_keys(facts: DataFrame) -> DataFrame:
    """Return the row count, city count, and first and last timestamp for each ``date_key``."""
    return facts.groupBy("date_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city_id").alias("city_count"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
    )


def registry_drift(registry: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Return the differences between the insert-only city dimension and the registry.

    A ``finding`` is ``not_loaded``, ``retired``, or the name of an attribute that differs.
    """
    configured = F.col("configured")
    stored = F.col("stored")
    in_both = configured.isNotNull() & stored.isNotNull()
    checks = {
        "not_loaded": ("city_name", stored.isNull()),
        "retired": ("city_name", configured.isNull()),
        **{
            name: (name, in_both & ~configured[name].eqNullSafe(stored[name]))
            for name in CITY_ATTRIBUTES
        },
    }
    finding_structs = (
        F.struct(
            F.when(condition, finding).alias("finding"),
            configured[attribute].alias("registry_value"),
            stored[attribute].alias("stored_value"),
        )
        for finding, (attribute, condition) in checks.items()
    )
    attributes = F.struct(*CITY_ATTRIBUTES)
    return (
        registry.select("city_id", attributes.alias("configured"))
        .join(dim_city.select("city_id", attributes.alias("stored")), "city_id", "full")
        .select("city_id", F.inline(F.array(*finding_structs)))
        .filter(F.col("finding").isNotNull())
    )
