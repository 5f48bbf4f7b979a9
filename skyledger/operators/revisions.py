"""Deduplication and upsert logic for hours that are fetched more than once.

A fact keeps the city, date and timestamps of its first fetch, and takes all its measures,
including nulls, from its latest fetch. Within a batch, rows are ordered by ``origin``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.keys import has_key, has_mismatched_key, build_origin
from skyledger.functions.values import nan_to_null
from skyledger.operators.ordered import with_lag
from skyledger.operators.quality import parse_timestamp_utc, with_instant
from skyledger.operators.skew import with_presence
from skyledger.schemas import FACT_ATTRIBUTES, MEASURES
from skyledger.storage.scratch import materialize


def with_origin(staged: DataFrame) -> DataFrame:
    """Add the ``origin`` column to staged rows and replace NaN measures with null."""
    measures = {name: nan_to_null(name) for name in MEASURES}
    return staged.withColumns({"origin": build_origin("row_id"), **measures})


def is_loadable(staged: DataFrame) -> Column:
    """Return whether a staged row has the keys and valid timestamp the fact table requires."""
    has_dimension_keys = F.col("city_id").isNotNull() & F.col("date_key").isNotNull()
    return has_key() & has_dimension_keys & parse_timestamp_utc(staged).isNotNull()


def get_loadable_observations(staged: DataFrame) -> DataFrame:
    """Return the loadable staged rows with ``origin`` added and ``timestamp_utc`` parsed."""
    parsed = with_instant(staged)
    return with_origin(parsed.filter(is_loadable(parsed)))


def collapse(observations: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Deduplicate observations to one fact per key, with ``first_origin`` and ``last_origin``.

    Uses an aggregation so that the revisions of a hot key are combined before the shuffle.
    """
    first = F.struct(F.col("origin").alias("first_origin"), *FACT_ATTRIBUTES)
    last = F.struct(F.col("origin").alias("last_origin"), *measures)
    return (
        observations.groupBy("metric_id")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
        .select("metric_id", "first.*", "last.*")
    )


def get_latest_records(
    observations: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``origin`` and ``columns`` from the latest record in each ``keys`` group."""
    latest = F.max(F.struct("origin", *columns)).alias("last")
    return observations.groupBy(*keys).agg(latest).select(*keys, "last.*")


def count_versions(staged: DataFrame) -> DataFrame:
    """Count the ``versions`` of each key. Rows with the same ``row_id`` count once."""
    return staged.groupBy("metric_id").agg(F.count_distinct("row_id").alias("versions"))


def merge(
    target: DataFrame, source: DataFrame, by_fetch_time: bool = False
) -> DataFrame:
    """Upsert the deduplicated ``source`` facts into ``target`` and return the result.

    On a key match, only the measures are overwritten. With ``by_fetch_time``, conflicts are
    resolved by origin instead, so late or replayed batches produce the same table; a target row
    without origins is then treated as older than any source row. Columns missing from ``source``
    keep their existing values.
    """

    def target_col(name: str) -> Column:
        return F.col(f"stored.{name}")

    def source_col(name: str) -> Column:
        return F.col(f"offered.{name}")

    is_earliest, is_latest = (
        target_col("is_stored").isNull(),
        source_col("last_origin").isNotNull(),
    )
    if by_fetch_time:
        is_earliest |= source_col("first_origin") < target_col("first_origin")
        is_latest &= target_col("last_origin").isNull() | (
            source_col("last_origin") >= target_col("last_origin")
        )

    def merge_column(name: str) -> Column:
        if name not in source.columns:
            return target_col(name)
        use_source = (
            is_earliest if name in (*FACT_ATTRIBUTES, "first_origin") else is_latest
        )
        return (
            F.when(use_source, source_col(name)).otherwise(target_col(name)).alias(name)
        )

    return (
        target.withColumn("is_stored", F.lit(True))
        .alias("stored")
        .join(source.alias("offered"), "metric_id", "full")
        .select(
            "metric_id",
            *(merge_column(name) for name in target.columns if name != "metric_id"),
        )
    )


def _measures_struct() -> Column:
    return F.struct(*(nan_to_null(name).alias(name) for name in MEASURES))


def _count_changed_measures(left: str, right: str) -> Column:
    return sum(
        (~F.col(left)[name].eqNullSafe(F.col(right)[name])).cast("int")
        for name in MEASURES
    )


def _filter_by_batch_keys(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the facts whose keys occur in ``batch``.

    Correctly derived keys can only match on the same date, so facts from other dates are pruned
    before the join unless either side has a mismatched key.
    """
    day = utc_date("timestamp_utc").alias("day")
    batch_days = materialize(batch.select(day).distinct())
    mismatched_keys = materialize(
        batch.filter(has_mismatched_key()).select("metric_id").distinct()
    )
    return (
        with_presence(facts.select("*", day), batch_days, "day", "is_near")
        .transform(with_presence, mismatched_keys, "metric_id", "is_named")
        .filter(F.col("is_near") | F.col("is_named") | has_mismatched_key())
        .join(batch.select("metric_id").distinct(), "metric_id", "left_semi")
    )


def build_change_feed(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staged rows that would insert a key or update a measure if loaded in order."""
    columns = ("row_id", "metric_id", "fetched_at", _measures_struct().alias("new"))
    batch = materialize(
        get_loadable_observations(staged)
        .select(*columns, "city_id", "timestamp_utc")
        .distinct()
    )
    incoming = batch.drop("city_id", "timestamp_utc")
    stored = _filter_by_batch_keys(facts, batch).select(
        "metric_id", _measures_struct().alias("new")
    )
    # A stored fact has a null fetch time, so it sorts before the incoming rows for its key.
    history = incoming.unionByName(stored, allowMissingColumns=True)
    is_insert = F.col("old").isNull()
    return (
        with_lag(history, ["metric_id"], ["fetched_at", "row_id"], "new", "old")
        .filter(
            F.col("row_id").isNotNull()
            & (is_insert | (_count_changed_measures("old", "new") > 0))
        )
        .select(
            "row_id",
            "metric_id",
            "fetched_at",
            F.when(is_insert, "insert").otherwise("update").alias("change_type"),
            F.when(~is_insert, _count_changed_measures("old", "new")).alias(
                "changed_measures"
            ),
            F.col("old.temperature_c").alias("old_temperature_c"),
            F.col("new.temperature_c").alias("new_temperature_c"),
        )
    )


def reconcile(observations: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each hour's latest observation with its stored fact, summarized by city and date."""
    latest = get_latest_records(
        observations, ["metric_id"], ["city_id", "date_key", *MEASURES]
    )
    stored = facts.select("metric_id", _measures_struct().alias("stored"))
    is_stored = F.col("stored").isNotNull()
    has_changes = _count_changed_measures("raw", "stored") > 0
    return (
        latest.withColumn("raw", _measures_struct())
        .join(stored, "metric_id", "left")
        .groupBy("city_id", "date_key")
        .agg(
            F.count("*").alias("raw_hours"),
            F.count_if(~is_stored).alias("not_stored"),
            F.count_if(is_stored & ~has_changes).alias("matching"),
            F.count_if(is_stored & has_changes).alias("differing"),
        )
    )
