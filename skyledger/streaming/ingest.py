"""Streaming ingestion into the warehouse.

Merges are ordered by fetch time rather than arrival time, so late, duplicate or retried batches
are safe, and the only state is the tables themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators import clean
from skyledger.operators.skew import spread_documents
from skyledger.plans.replay import load_dumps
from skyledger.plans.vetting import LoadRules
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import append_deduplicated


def ingest_dumps(
    files_df: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules = LoadRules(),
) -> DataStreamWriter:
    """Clean and validate each dump, then load it in full or record it in ``voided_dumps``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_dumps(batch_df, registry, warehouse, rules)

    return files_df.writeStream.foreachBatch(process_batch)


def ingest_payloads(payloads_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge single-city payloads into the fact table without running quality checks.

    Rejected payloads are quarantined in ``rejected_payloads``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            flagged_df = scratch.hold(
                clean.with_rejection_reason(spread_documents(batch_df, "payload_id"))
            )
            is_rejected = F.col("reason").isNotNull()
            quarantine_path = f"{warehouse.path}/rejected_payloads"
            append_deduplicated(
                flagged_df.filter(is_rejected), quarantine_path, ["payload_id"]
            )
            observations_df = clean.flatten_payloads(flagged_df.filter(~is_rejected))
            warehouse.merge_facts(
                clean.with_payload_origin(observations_df), by_fetch_time=True
            )

    return payloads_df.writeStream.foreachBatch(process_batch)
