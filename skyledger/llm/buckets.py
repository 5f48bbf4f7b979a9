"""Bucketed shuffle for per-word corpus data that avoids the overhead of one Spark row per entry.

Entries are stored as parallel NumPy columns. Each task packs the entries for a bucket into a single
row, Spark shuffles the rows by bucket, and each bucket is unpacked and processed as one batch. The
bucket count scales with the number of entries, so a bucket always fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import ColumnCodec, runs, stable_argsort

Entries = dict[str, np.ndarray]

# Parquet write options for tables with large binary values. They keep row groups small enough to read.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_MOST_ENTRIES = 800_000
_MIN_BUCKET_ENTRIES = 50_000
# Each bucket gets its own task up to this limit. Beyond it, buckets are spread evenly across tasks.
_MAX_TASKS = 200_000


def choose_bucket_count(spark: SparkSession, entries: int) -> int:
    """Return a bucket count that bounds bucket size and uses all cores if there is enough data."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, entries // _MIN_BUCKET_ENTRIES
    )
    return max(math.ceil(entries / _MOST_ENTRIES), parallelism, 1)


def select(entries: Entries, indices: np.ndarray) -> Entries:
    """Return the entries at the given indices."""
    return {name: column[indices] for name, column in entries.items()}


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions entries with the given ``columns`` into ``count`` buckets.

    ``route`` returns a 64-bit hash per entry that determines its bucket. It may also update the
    entries in place, like a combiner, in which case it must be safe to apply more than once.

    A task writes to at most ``fan_out`` buckets to avoid producing many tiny rows. With more buckets
    than that, the shuffle runs in multiple stages, each of which narrows the bucket range.
    """

    count: int
    columns: Mapping[str, type[np.integer]]
    route: Callable[[Entries], np.ndarray]
    fan_out: int = 1024

    @property
    def schema(self) -> str:
        """The DDL schema of packed rows."""
        return ", ".join(
            ["bucket long, n_entries long", *(f"{c} binary" for c in self.columns)]
        )

    def pack(self, entries: Entries) -> pa.Table:
        """Serialize ``entries`` into packed rows for ``apply``."""
        return self._pack(self._widths()[0], entries)

    def apply(
        self, rows: DataFrame, func: Callable[[Entries], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle packed ``rows`` and call ``func`` once per bucket with all of its entries."""
        for width in self._widths()[1:]:
            rows = self._per_bucket(rows, partial(self._pack, width), self.schema)
        return self._per_bucket(rows, func, schema)

    def _widths(self) -> list[int]:
        """Return the width of the bucket range that each shuffle stage narrows an entry down to."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _pack(self, width: int, entries: Entries) -> pa.Table:
        hashes = self.route(entries)
        # The offset within a range depends only on the entries, so task retries are deterministic.
        buckets = (hashes % self.count).view(np.int64) // width * width + int(
            hashes.sum()
        ) % width
        order = stable_argsort(buckets)
        starts, sizes = runs(buckets[order])
        rows = {"bucket": buckets[order[starts]], "n_entries": sizes}
        codec = ColumnCodec()
        for name, dtype in self.columns.items():
            chunks = np.split(entries[name].astype(dtype, copy=False)[order], starts)[
                1:
            ]
            rows[name] = pa.array(map(codec.pack, chunks), pa.binary())
        return pa.table(rows)

    def _per_bucket(
        self, rows: DataFrame, func: Callable[[Entries], pa.Table], schema: str
    ) -> DataFrame:
        def process_bucket(bucket: pa.Table) -> pa.Table:
            codec, entries = ColumnCodec(), {}
            for name, dtype in self.columns.items():
                chunks = [
                    codec.unpack(packed, dtype) for packed in bucket[name].to_pylist()
                ]
                entries[name] = np.concatenate(chunks)
            return func(entries)

        partitioned = rows.select(F.col("bucket").cast("int"), *self.columns)
        partitioned = partitioned.repartitionById(min(self.count, _MAX_TASKS), "bucket")
        return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)
