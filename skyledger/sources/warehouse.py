"""Star schema storage with idempotent loads."""

from __future__ import annotations

from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import date_key
from skyledger.functions.keys import has_mismatched_key, has_key_or_date_mismatch
from skyledger.operators import dimensions, revisions
from skyledger.operators.sieve import split_by_bloom_filter
from skyledger.operators.skew import (
    estimate_size_bytes,
    lookup_join,
    max_partition_bytes,
)
from skyledger.operators.star import StarSchema
from skyledger.schemas import (
    DIM_CITY,
    DIM_DATE,
    DOUBLE,
    LONG,
    STORED_FACTS,
    STRING,
    struct,
)
from skyledger.session import changed_settings, get_hot_key_threshold, meanwhile
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import COMPRESSION_OPTIONS, Table

# Each valid date_key from 1940 to 2099 gets its own partition; all other values share this one.
INVALID_DATE_PARTITION = 0
DATE_PARTITIONING = {
    "day": "if(date_key BETWEEN 19400101 AND 20991231"
    f" AND try_to_date(string(date_key), 'yyyyMMdd') IS NOT NULL, date_key, {INVALID_DATE_PARTITION})"
}
# Each task sorts the facts it copies, and they are over ten times larger in memory than on disk.
_MAX_COPY_BYTES = 32 << 20


class Warehouse:
    """Two dimension tables and a fact table under ``path``. Facts use ``DATE_PARTITIONING``.

    Loads take observations: rows with the fact columns, the city columns and an ``origin``.

    A fact's key is normally derived from its hour, which also determines its date partition. An
    index table tracks facts with a key or date mismatch, so a load can locate existing keys without
    a full table scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dim_date = Table(spark, f"{path}/dim_date", DIM_DATE)
        self.dim_city = Table(spark, f"{path}/dim_city", DIM_CITY)
        sort_cols = ("city_id", "timestamp_utc")
        self.facts = Table(
            spark,
            f"{path}/fact_weather_metrics",
            STORED_FACTS,
            DATE_PARTITIONING,
            sort_cols,
        )
        self.tables = {
            "dim_date": self.dim_date,
            "dim_city": self.dim_city,
            "fact_weather_metrics": self.facts,
        }
        index_schema = struct(metric_id=STRING, date_key=LONG)
        self._misfiled = Table(spark, f"{path}/misfiled_facts", index_schema)

    def create(self) -> Warehouse:
        """Create any missing tables and recover interrupted commits."""
        for table in (*self.tables.values(), self._misfiled):
            table.prepare()
        return self

    def fill(self, star: StarSchema, *table_names: str) -> Warehouse:
        """Seed empty tables from ``star``, limited to ``table_names`` if any are given."""
        self.create()
        for name in table_names or self.tables:
            table, df = self.tables[name], star.tables()[name]
            if not table.is_empty():
                continue
            if table is self.facts:
                self._misfiled.insert_absent(
                    df.filter(has_key_or_date_mismatch()), ["metric_id", "date_key"]
                )
            table.append(
                table.read().unionByName(df, allowMissingColumns=True), sized_like=df
            )
        return self

    def star(self) -> StarSchema:
        """Return the current tables as a ``StarSchema`` for analytics."""
        facts = self.facts.read([INVALID_DATE_PARTITION])
        if not self.facts.is_empty():
            # Derive date_key from the partition column so that filters on it prune partitions.
            stored_df = self.spark.read.schema(struct(facts.schema, day=LONG)).parquet(
                self.facts.path
            )
            valid_df = stored_df.filter(
                F.col("day") != INVALID_DATE_PARTITION
            ).withColumn("date_key", F.col("day"))
            facts = valid_df.drop("day").union(facts)
        facts = facts.drop("first_origin", "last_origin")
        return StarSchema(facts, self.dim_city.read(), self.dim_date.read())

    def load(
        self,
        observations: DataFrame,
        by_fetch_time: bool = False,
        city_rows: DataFrame | None = None,
        one_date_per_key: bool = False,
        days: Collection[int] | None = None,
    ) -> None:
        """Load all three tables, dimensions first so that a failure never leaves orphan facts.

        Two optional hints each save a scan: ``city_rows``, a small subset of the observations that
        includes each city's first row, and ``one_date_per_key``, which holds for cleaned data.
        As an alternative to the latter, ``days`` may list the date partitions of all observations.
        """
        city_rows = observations if city_rows is None else city_rows
        if one_date_per_key:
            self.insert_cities(city_rows)
        else:
            date_keys_df = (
                observations if days is None else self._date_keys(observations, days)
            )
            with meanwhile(self.spark, self.insert_dates, date_keys_df):
                self.insert_cities(city_rows)
        self.merge_facts(observations, by_fetch_time, with_dates=one_date_per_key)

    def insert_dates(self, observations: DataFrame) -> None:
        """Insert new dates into the date dimension."""
        self.dim_date.insert_absent(
            dimensions.build_date_dimension(observations), ["date_key"]
        )

    def insert_cities(self, observations: DataFrame) -> None:
        """Insert new cities that have a non-null name. Existing rows are never updated."""
        named_df = observations.filter(F.col("city_name").isNotNull())
        existing_ids_df = self.dim_city.prepare().read().select("city_id")
        new_df = lookup_join(named_df, existing_ids_df, "city_id", "left_anti")
        self.dim_city.append(dimensions.build_city_dimension(new_df))

    def merge_facts(
        self,
        observations: DataFrame,
        by_fetch_time: bool = False,
        with_dates: bool = False,
        on_merged: Callable[[DataFrame, list[int]], None] | None = None,
    ) -> list[int]:
        """Upsert observations into the fact table using ``revisions.merge``.

        ``with_dates`` first inserts the deduplicated observations' dates into the date dimension.
        ``on_merged`` is called last with the deduplicated observations and rewritten partitions, so
        a derived table can be updated without rereading the batch. It is skipped for empty batches.

        Returns the rewritten partitions. In a large merge, unaffected facts in those partitions are
        copied without a shuffle, so shuffle size scales with the batch rather than the table.
        """
        measures = [
            column.name
            for column in self.create().facts.schema
            if column.dataType == DOUBLE and column.name in observations.columns
        ]
        stats = Observation()
        deduped_df = revisions.collapse(observations, measures)
        flagged_df = deduped_df.withColumn(
            "is_misfiled", has_key_or_date_mismatch()
        ).observe(
            stats,
            F.count("*").alias("rows"),
            F.count_if("is_misfiled").alias("misfiled"),
            F.collect_set(F.expr(DATE_PARTITIONING["day"])).alias("days"),
        )
        with ScratchDir(self.spark) as scratch:
            updates_df, mismatched_df = scratch.hold_with_excerpt(
                flagged_df, F.col("is_misfiled"), **COMPRESSION_OPTIONS
            )
            if not stats.get["rows"]:
                return []
            days = set(stats.get["days"])
            if with_dates:
                self.insert_dates(self._date_keys(updates_df, days))
            if not self._misfiled.is_empty():
                days.update(self._days_with_keys(self._misfiled.read(), updates_df))
            if stats.get["misfiled"]:
                days.update(self._days_of_misfiled(mismatched_df, scratch))
                self._misfiled.insert_absent(mismatched_df, ["metric_id", "date_key"])
            existing_df, unchanged_df = self.facts.read(days), None
            is_large = stats.get["rows"] > get_hot_key_threshold(self.spark)
            if is_large or estimate_size_bytes(existing_df) > _MAX_COPY_BYTES:
                existing_df, unchanged_df = split_by_bloom_filter(
                    existing_df, updates_df, "metric_id", scratch, stats.get["rows"]
                )
            merged_df = revisions.merge(existing_df, updates_df, by_fetch_time)
            split_bytes = min(max_partition_bytes(existing_df), _MAX_COPY_BYTES)
            with changed_settings(
                self.spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
            ):
                self.facts.replace(
                    merged_df, days, updates_df if is_large else None, unchanged_df
                )
            if on_merged:
                on_merged(updates_df.drop("is_misfiled"), sorted(days))
        return sorted(days)

    def backfill(self, column: str, observations: DataFrame) -> None:
        """Add a measure column and backfill each fact's latest value. No facts are inserted."""
        self.facts.add_column(column, DOUBLE)
        with ScratchDir(self.spark) as scratch:
            latest_df = revisions.get_latest_records(
                observations, ["metric_id"], [column]
            )
            updates_df = scratch.hold(
                latest_df.select("metric_id", F.struct(column).alias("new"))
            )
            days = self._days_with_keys(self.facts.read(), updates_df)
            value = F.when(F.col("new").isNull(), F.col(column)).otherwise(
                F.col("new")[column]
            )
            existing_df = self.facts.read(days)
            backfilled_df = existing_df.join(
                updates_df, "metric_id", "left"
            ).withColumn(column, value)
            self.facts.replace(backfilled_df, days, sized_like=existing_df)

    def _date_keys(self, df: DataFrame, days: Collection[int]) -> DataFrame:
        """Return a DataFrame with the date keys of ``df``, given its partitions ``days``."""
        if INVALID_DATE_PARTITION in days:
            return df
        # For valid dates the partition value equals the date key, so no scan is needed.
        date_keys = pa.table({"date_key": pa.array(sorted(days), "int64")})
        return self.spark.createDataFrame(date_keys).coalesce(1)

    def _days_with_keys(self, facts: DataFrame, keys_df: DataFrame) -> list[int]:
        # Unlike a semi join, an inner join can broadcast whichever side is small.
        return self.facts.partitions_of(
            facts.join(keys_df.select("metric_id"), "metric_id")
        )

    def _days_of_misfiled(
        self, mismatched_df: DataFrame, scratch: ScratchDir
    ) -> list[int]:
        """Find the partitions of regular facts that share a key with ``mismatched_df``.

        The partitions implied by the incoming timestamps are searched first. A key that is not
        found there and does not match its timestamp could be in any partition, and triggers one
        key scan of the remaining partitions.
        """
        expected_dates_df = mismatched_df.select(
            date_key("timestamp_utc").alias("date_key")
        )
        expected_days = self.facts.partitions_of(expected_dates_df)
        candidates_df = self.facts.read(expected_days).select("metric_id", "date_key")
        is_unresolved = F.col("is_wrong") & F.col("date_key").isNull()
        stats = Observation()
        day = F.when(F.col("date_key").isNotNull(), F.expr(DATE_PARTITIONING["day"]))
        lookup_df = scratch.hold(
            mismatched_df.select("metric_id", has_mismatched_key().alias("is_wrong"))
            .join(
                candidates_df.join(mismatched_df, "metric_id", "left_semi"),
                "metric_id",
                "left",
            )
            .observe(
                stats,
                F.collect_set(day).alias("days"),
                F.count_if(is_unresolved).alias("sought"),
            )
        )
        if not stats.get["sought"]:
            return stats.get["days"]
        remaining_df = self.facts.read(
            set(self.facts.partitions()).difference(expected_days)
        )
        other_days = self._days_with_keys(remaining_df, lookup_df.filter(is_unresolved))
        return [*stats.get["days"], *other_days]
