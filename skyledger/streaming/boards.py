"""Streaming sinks that maintain tables from staged observations or service responses.

Bounded state (one row per city) lives in Spark's state store. State that grows with history lives
in tables partitioned by day, so each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions import clock
from skyledger.functions.keys import has_key
from skyledger.functions.sums import to_decimal6
from skyledger.functions.values import nan_to_null, valid_or_null
from skyledger.operators import anomalies, revisions
from skyledger.operators.quality import (
    QualityThresholds,
    is_negative_precipitation,
    with_instant,
)
from skyledger.operators.skew import lookup_join
from skyledger.operators.spans import merge_spans
from skyledger.plans.marts import summarize_days, daily_summary_table
from skyledger.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    MEASURES,
    ORIGIN,
    TEMPERATURE,
    STRING,
    struct,
)
from skyledger.sources.warehouse import DATE_PARTITIONING
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import Table, daily_table

_MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)


class DailySummarySink:
    """Maintain a summary per city and date, using the latest fetched values for each hour."""

    _KEYS = ("city_id", "date_key", "metric_id")

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(
            city_id=STRING,
            date_key=LONG,
            metric_id=STRING,
            origin=ORIGIN,
            **_MEASURE_TYPES,
        )
        self._hours = Table(spark, f"{path}/hours", schema, DATE_PARTITIONING)
        self.table = daily_summary_table(
            summarize_days(self._hours.read([])), f"{path}/summary"
        )

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps ``table`` up to date."""
        return revisions.get_loadable_observations(staged_df).writeStream.foreachBatch(
            self._take_in
        )

    def _take_in(self, batch_df: DataFrame, _: int) -> None:
        with ScratchDir(self.table.spark) as scratch:
            updates_df = scratch.hold(
                revisions.get_latest_records(batch_df, self._KEYS, MEASURES)
            )
            if dates := self._hours.partitions_of(updates_df):
                combined_df = self._hours.prepare().read(dates).unionByName(updates_df)
                self._hours.replace(
                    revisions.get_latest_records(combined_df, self._KEYS, MEASURES),
                    dates,
                )
                self.table.replace(summarize_days(self._hours.read(dates)), dates)


class LatestSnapshotSink:
    """Maintain each registered city's furthest forecast hour, using that hour's latest fetch."""

    def __init__(
        self,
        registry: DataFrame,
        path: str,
        limits: QualityThresholds = QualityThresholds(),
    ):
        self._names = registry.select("city_id", "city_name")
        self._limits = limits
        schema = struct(
            city_id=STRING,
            city_name=STRING,
            timestamp_utc=TIMESTAMP,
            fetched_at=TIMESTAMP,
            **_MEASURE_TYPES,
        )
        self.table = Table(registry.sparkSession, path, schema)

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps ``table`` up to date."""
        measures = (nan_to_null(name).alias(name) for name in MEASURES)
        reading = F.struct("timestamp_utc", "fetched_at", "row_id", *measures)
        latest_df = (
            with_instant(staged_df)
            .filter(
                ~self._limits.is_beyond_horizon(
                    F.col("timestamp_utc"), F.col("fetched_at")
                )
            )
            .groupBy("city_id")
            .agg(F.max(reading).alias("reading"))
            .select("city_id", "reading.*")
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self._take_in)

    def _take_in(self, updates_df: DataFrame, _: int) -> None:
        with ScratchDir(self.table.spark) as scratch:
            self.table.upsert(
                scratch.hold(updates_df).join(self._names, "city_id"), ["city_id"]
            )


class QualityMonitor:
    """Count invalid and late rows per UTC hour of arrival.

    Each hour records the ID of the last batch counted in ``last_batch``, so a table must only be
    used with one checkpoint.
    """

    def __init__(
        self,
        registry: DataFrame,
        path: str,
        late_after_hours: int = 2,
        limits: QualityThresholds = QualityThresholds(),
    ):
        self._known = registry.select("city_id", F.lit(True).alias("is_known"))
        delay = clock.micros_between("fetched_at", "received_at")
        self._tests = {
            "row_count": F.lit(True),
            "missing_keys": ~has_key(),
            "unknown_city_rows": F.lit(True),
            "bad_temperatures": limits.is_bad_temperature(),
            "negative_precipitation": is_negative_precipitation(),
            "late_rows": delay > late_after_hours * clock.MICROS_PER_HOUR,
        }
        schema = struct(
            hour_utc=TIMESTAMP, **dict.fromkeys(self._tests, LONG), last_batch=LONG
        )
        self.table = daily_table(registry.sparkSession, path, schema, "hour_utc")

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps ``table`` up to date."""
        return staged_df.writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by hour and city to avoid hot keys in the join with the registry.
        unknown_count = F.when(F.col("is_known"), 0).otherwise(
            F.col("unknown_city_rows")
        )
        counts_df = (
            batch_df.groupBy(clock.utc_hour("received_at").alias("hour_utc"), "city_id")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in self._tests.items()
                )
            )
            .join(self._known, "city_id", "left")
            .withColumns(
                {
                    "unknown_city_rows": unknown_count,
                    "last_batch": F.lit(batch_id).cast("long"),
                }
            )
        )
        with ScratchDir(self.table.spark) as scratch:
            hourly_df = scratch.hold(self._by_hour(counts_df))
            days = self.table.partitions_of(hourly_df)
            existing_df = self.table.prepare().read(days)
            new_df = hourly_df.join(
                existing_df, ["hour_utc", "last_batch"], "left_anti"
            )
            self.table.replace(self._by_hour(existing_df.unionByName(new_df)), days)

    def _by_hour(self, counts_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._tests)
        return counts_df.groupBy("hour_utc").agg(
            *totals, F.max("last_batch").alias("last_batch")
        )


class AnomalyAlerts:
    """Emit one alert per city, hour and direction for temperatures outside the baseline band.

    The bands are computed from ``facts`` once and persisted, so they are stable across restarts.
    """

    _KEYS = ("city_id", "timestamp_utc", "direction")
    _SCHEMA = struct(
        city_id=STRING,
        timestamp_utc=TIMESTAMP,
        direction=STRING,
        baseline_avg=DOUBLE,
        baseline_stddev=DOUBLE,
    )

    def __init__(self, facts: DataFrame, path: str):
        spark = facts.sparkSession
        bands_df = anomalies.compute_city_bands(facts)
        self._bands = Table(spark, f"{path}/bands", bands_df.schema)
        if self._bands.prepare().is_empty():
            self._bands.append(bands_df)
        self.table = daily_table(spark, f"{path}/alerts", self._SCHEMA, "timestamp_utc")

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends new alerts to ``table``."""
        readings_df = staged_df.select(
            "city_id", "timestamp_utc", valid_or_null(TEMPERATURE).alias("value")
        )
        return readings_df.writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, _: int) -> None:
        side = anomalies.outlier_side(to_decimal6(F.col("value")))
        alerts_df = (
            lookup_join(batch_df, self._bands.read(), "city_id")
            .withColumn("direction", anomalies.label(side, anomalies.DIRECTION_LABELS))
            .filter(F.col("direction").isNotNull())
            .transform(with_instant)
            .filter(F.col("timestamp_utc").isNotNull())
            .select(*self._SCHEMA.names)
            .distinct()
        )
        with ScratchDir(self.table.spark) as scratch:
            self.table.insert_absent(scratch.hold(alerts_df), self._KEYS)


class FetchSessions:
    """Sessionize each city's fetches, starting a new session after a gap longer than ``max_gap``.

    Spark's session windows need a watermark, but here an arbitrarily late fetch may merge two
    sessions.
    """

    _FETCH = ("city_id", "run_at")
    _SCHEMA = struct(
        city_id=STRING,
        first_run_at=TIMESTAMP,
        last_run_at=TIMESTAMP,
        fetches=LONG,
        last_intake=LONG,
    )

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = timedelta(hours=2)
    ):
        self._pause = max_gap
        fetch_schema = struct(city_id=STRING, run_at=TIMESTAMP)
        self._seen = daily_table(spark, f"{path}/fetches", fetch_schema, "run_at")
        self.table = daily_table(spark, f"{path}/sessions", self._SCHEMA, "last_run_at")

    def follow(self, responses_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps ``table`` up to date."""
        fetches_df = responses_df.filter(F.col("http_status") == 200).select(
            *self._FETCH
        )
        return fetches_df.writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, _: int) -> None:
        with ScratchDir(self.table.spark) as scratch:
            new_df = scratch.hold(self._seen.absent(batch_df.distinct(), self._FETCH))
            lookback_start = (
                F.unix_seconds(F.min("run_at")) - self._pause.total_seconds()
            )
            first_day, batch_hash = new_df.agg(
                clock.date_key(F.timestamp_seconds(lookback_start)),
                F.bit_xor(F.xxhash64(*self._FETCH)),
            ).first()
            if first_day is not None:
                self._extend_sessions(new_df, first_day, batch_hash)
                self._seen.append(new_df)

    def _extend_sessions(
        self, new_df: DataFrame, first_day: int, batch_hash: int
    ) -> None:
        """Merge new fetches with the stored sessions that end on or after ``first_day``."""
        days = [day for day in self.table.prepare().partitions() if day >= first_day]
        existing_df = self.table.read(days)
        # Sessions store a hash of the last fetches merged, which makes retries idempotent. If the
        # job stopped before marking those fetches as seen, the replay does not double-count them.
        if not existing_df.filter(F.col("last_intake") == batch_hash).isEmpty():
            return
        spans_df = existing_df.drop("last_intake").union(
            new_df.select(*self._FETCH, "run_at", F.lit(1))
        )
        spans_df = spans_df.toDF("city_id", "start", "end", "fetches")
        sessions_df = merge_spans(
            spans_df, ["city_id"], self._pause, {"fetches": F.sum}
        )
        output_df = sessions_df.select("*", F.lit(batch_hash).cast("long")).toDF(
            *self._SCHEMA.names
        )
        self.table.replace(output_df, [*days, *self._seen.partitions_of(new_df)])
