"""Extraction jobs: resolve each request's outcome from a response log and archive the payloads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import extract
from skyledger.operators.extract import REQUEST_KEY
from skyledger.sources.archive import archive_payloads
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import Table, append_deduplicated


class ExtractionResult(NamedTuple):
    """One row per run, with its ``extract_error`` if any, and the payloads of the complete runs."""

    runs: DataFrame
    payloads: DataFrame


def extract_complete_runs(
    responses: DataFrame,
    registry: DataFrame,
    scratch: ScratchDir,
    archive: Table | None = None,
) -> ExtractionResult:
    """Extract runs all-or-nothing: if any request fails, nothing from its run is archived."""
    requests = scratch.hold(extract.resolve_request_outcomes(responses, registry))
    runs = scratch.hold(extract.summarize_runs(requests))
    payloads = extract.filter_complete_runs(
        extract.build_archive_records(requests), runs
    )
    if archive:
        archive_payloads(archive, payloads)
    return ExtractionResult(runs, payloads)


def extract_per_city(
    responses: DataFrame,
    registry: DataFrame,
    scratch: ScratchDir,
    archive: Table,
    refetch_path: str,
) -> DataFrame:
    """Archive received payloads, write failed requests to ``refetch_path``, return all requests.

    Cities missing from the registry have no location to request, so they are not listed for retry.
    """
    requests = scratch.hold(extract.resolve_request_outcomes(responses, registry))
    archive_payloads(archive, extract.build_archive_records(requests))
    failed = requests.filter(~F.col("outcome").isin("ok", "unknown_city"))
    refetch_df = failed.select(*REQUEST_KEY, "run_at", "outcome", "http_status")
    append_deduplicated(refetch_df, refetch_path, REQUEST_KEY, "run_at")
    return requests
