"""Schema evolution: add and backfill a metric in an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.clean import clean_payloads, with_payload_origin
from skyledger.schemas import Metric
from skyledger.sources.warehouse import Warehouse


def add_metric(warehouse: Warehouse, metric: Metric, payloads: DataFrame) -> None:
    """Add the metric's column to the facts and backfill it from payloads that contain its array."""
    source_df = payloads.filter(F.col(f"hourly.{metric.source}").isNotNull())
    warehouse.backfill(
        metric.column, with_payload_origin(clean_payloads(source_df, [metric]))
    )
