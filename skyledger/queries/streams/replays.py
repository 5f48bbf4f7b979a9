"""Replays of stored tables through the streaming jobs, with out-of-order input and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dimensions import select_fact_columns
from skyledger.queries.common import (
    create_empty_warehouse,
    temp_output_path,
    copy_warehouse,
)
from skyledger.sources.datasets import read_table
from skyledger.streaming import boards
from skyledger.streaming.feeds import replay_table
from skyledger.streaming.ingest import ingest_dumps, ingest_payloads


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge a stream of dumps into the warehouse and return the fact table."""
    warehouse = copy_warehouse(spark, data_dir)
    registry_df = read_table(spark, data_dir, "city_registry")
    files_df = read_table(spark, data_dir, "archive_files")
    replay_table(
        files_df,
        lambda stream_df: ingest_dumps(stream_df, registry_df, warehouse),
        "file_name",
    )
    return select_fact_columns(warehouse.facts.read(), "last_origin.fetched_at")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed payloads into a new fact table; the latest fetch wins in any arrival order."""
    warehouse = create_empty_warehouse(spark)
    payloads_df = read_table(spark, data_dir, "forecast_payloads")
    replay_table(
        payloads_df,
        lambda stream_df: ingest_payloads(stream_df, warehouse),
        "payload_id",
    )
    payload_id = F.col("last_origin.sequence").alias("payload_id")
    return select_fact_columns(
        warehouse.facts.read(), "last_origin.fetched_at", payload_id
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily city summaries over a stream in which later fetches replace earlier values."""
    sink = boards.DailySummarySink(spark, temp_output_path(spark, "daily_summary"))
    replay_table(
        read_table(spark, data_dir, "staged_observations"), sink.follow, "row_id"
    )
    return sink.table.read()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's latest forecast hour over a stream, for a live comparison dashboard."""
    registry_df = read_table(spark, data_dir, "city_registry")
    sink = boards.LatestSnapshotSink(registry_df, temp_output_path(spark, "snapshot"))
    replay_table(
        read_table(spark, data_dir, "staged_observations"), sink.follow, "row_id"
    )
    return sink.table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows in the stream per arrival hour."""
    registry_df = read_table(spark, data_dir, "city_registry")
    monitor = boards.QualityMonitor(registry_df, temp_output_path(spark, "quality"))
    replay_table(
        read_table(spark, data_dir, "staged_observations"), monitor.follow, "row_id"
    )
    return monitor.table.read().drop("last_batch")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per city, hour and direction for temperatures outside the baseline range."""
    facts_df = read_table(spark, data_dir, "fact_weather_metrics")
    alerts = boards.AnomalyAlerts(facts_df, temp_output_path(spark, "anomalies"))
    replay_table(
        read_table(spark, data_dir, "staged_observations"), alerts.follow, "row_id"
    )
    return alerts.table.read()


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's fetches with a two-hour gap; longer gaps indicate outages."""
    sessions = boards.FetchSessions(spark, temp_output_path(spark, "fetch_sessions"))
    replay_table(
        read_table(spark, data_dir, "forecast_responses"),
        sessions.follow,
        "response_id",
    )
    return sessions.table.read().drop("last_intake")
