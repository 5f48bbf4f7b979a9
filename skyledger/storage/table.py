"""Tables stored as plain Parquet or JSON directories, readable with ``spark.read``.

Overwriting partitions in place would lose data if the job failed midway. Instead, rows are fully
written under ``_staged`` and then committed by renaming them into place. If a job fails during the
commit, the next writer completes it from the staged data. Concurrent writers to the same table are
not supported.

Replaced data is deleted only if the current run wrote it. Data from earlier runs is archived under
``_superseded`` and never deleted. Spark's readers ignore both directories.
"""

from __future__ import annotations

import io
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.session import get_hot_key_threshold
from skyledger.storage.files import Folder

Partition = int | tuple[int, ...]

# Parquet's default codec cannot compress hexadecimal keys, which make up most of a fact row.
COMPRESSION_OPTIONS = {"compression": "zstd"}

SUPERSEDED_DIR = "_superseded"
_STAGING_DIR = "_staged"
# Staging subdirectory that marks the partitions to truncate on commit.
_EMPTIED_MARKER = "_emptied"
# Parquet's standard schema summary file. Spark prefers its schema to that of any data file.
_SCHEMA_FILE = "_common_metadata"
_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Salt buckets are hashed to tasks. Many small buckets spread evenly, whereas a few might collide.
_TASKS_PER_CORE = 4
_FORMAT_OPTIONS = {
    "parquet": COMPRESSION_OPTIONS,
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}

# Spark includes the write job's UUID in the name of every file it outputs.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_writes_of_this_run: set[str] = set()


class Table:
    """A file-based table at ``path``.

    ``partition_by`` maps partition column names to non-null integer SQL expressions over the
    table's columns. Use calendar values to keep the number of partitions small.

    Large writes can pass ``sized_like``, a DataFrame that is cheap to count and has roughly the
    same row count per partition. Skewed partitions are then salted across several write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._declared_schema = schema
        self._levels = {name: F.expr(sql) for name, sql in (partition_by or {}).items()}
        self._sort_by = sort_by
        self._format = file_format

    @property
    def schema(self) -> StructType:
        """The current schema: the declared columns plus any added later."""
        if not self._folder.has(_SCHEMA_FILE):
            return self._declared_schema
        arrow_schema = pq.read_schema(io.BytesIO(self._folder.read(_SCHEMA_FILE)))
        return StructType.fromJson(json.loads(arrow_schema.metadata[_SCHEMA_KEY]))

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return self._folder.has("")

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not any(self._visible(""))

    def partitions(self) -> list[Partition]:
        """List the table's partitions in sorted order."""
        return sorted(
            _to_partition(int(segment.partition("=")[2]) for segment in name.split("/"))
            for name in self._units("")
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that ``rows`` belong to."""
        values = rows.select(*self._levels.values()).distinct().collect()
        return sorted(_to_partition(row) for row in values)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is valid until they are replaced."""
        schema = self.schema
        if partitions is None:
            paths = [] if self.is_empty() else [self.path]
        else:
            partition_dirs = filter(
                self._folder.has, map(self._folder_name, sorted(set(partitions)))
            )
            paths = [f"{self.path}/{name}" for name in partition_dirs]
        if not paths:
            null_struct = F.lit(None).cast(schema).alias("row")
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.range(0).select(null_struct).select("row.*").limit(0)
        options = {"basePath": self.path, **_FORMAT_OPTIONS[self._format]}
        return self.spark.read.load(paths, self._format, schema, **options).select(
            *schema.names
        )

    def prepare(self) -> Table:
        """Create the table if it does not exist and recover any interrupted commits."""
        self._folder.make(_STAGING_DIR)
        for name in self._folder.names(_STAGING_DIR):
            self._move_in(*name.split("-"))
        if self._format == "parquet" and not self._folder.has(_SCHEMA_FILE):
            self._folder.write(_SCHEMA_FILE, _serialize_schema(self._declared_schema))
        return self

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a nullable column if it does not exist. It reads as null for existing files."""
        schema = self.prepare().schema
        write_id = uuid.uuid4().hex
        if name not in schema.names:
            staged_file = f"{_STAGING_DIR}/writing-{write_id}/{_SCHEMA_FILE}"
            self._folder.write(
                staged_file, _serialize_schema(schema.add(name, data_type))
            )
            self._publish(write_id, "replacing")

    def append(self, rows: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Append ``rows`` to the table."""
        self._publish(self._stage(rows, sized_like), "adding")

    def overwrite(self, rows: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        write_id = self._stage(rows, sized_like)
        self._swap(write_id, set(self._units("")) if self._levels else set())

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        sized_like: DataFrame | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` and ``kept``, leaving other partitions unchanged.

        ``kept`` holds rows read from those partitions. Being already grouped, they skip the shuffle.
        """
        write_id = self._stage(rows, sized_like, kept)
        staging_dir = f"{_STAGING_DIR}/writing-{write_id}"
        target_dirs = set(map(self._folder_name, partitions))
        if unexpected_dirs := sorted(set(self._units(staging_dir)) - target_dirs):
            self._folder.remove_own(staging_dir)
            raise ValueError(
                f"rows lie outside the partitions to replace: {unexpected_dirs}"
            )
        self._swap(write_id, target_dirs)

    def absent(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose ``keys`` do not already exist in the target partitions."""
        if self.prepare().is_empty():
            return rows
        existing_df = self.read(self.partitions_of(rows) if self._levels else None)
        return rows.join(existing_df, list(keys), "left_anti")

    def insert_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows with new ``keys``. ``rows`` must be unique on ``keys``."""
        self.append(self.absent(rows, keys))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, matching on ``keys`` within the target partitions."""
        if self.prepare().is_empty():
            return self.append(rows)
        partitions = self.partitions_of(rows) if self._levels else None
        unchanged_df = self.read(partitions).join(rows, list(keys), "left_anti")
        merged_df = unchanged_df.unionByName(rows.select(*unchanged_df.columns))
        return (
            self.replace(merged_df, partitions)
            if self._levels
            else self.overwrite(merged_df)
        )

    def is_of_this_run(self, partition: Partition) -> bool:
        """Return whether this run wrote all of a partition's files, so replacing it deletes them."""
        return self._is_own(self._folder_name(partition))

    def _stage(
        self,
        rows: DataFrame,
        sized_like: DataFrame | None,
        kept: DataFrame | None = None,
    ) -> str:
        """Write ``rows`` to a new staging directory and return the write ID."""
        write_id = uuid.uuid4().hex
        partition_cols = list(self._levels)
        stats = Observation()
        rows = rows.select(*self.prepare().schema.names).withColumns(self._levels)
        if partition_cols:
            # Rebalancing writes one file per small partition and splits large ones into several.
            rows = (
                rows.withColumn("_share", self._share(rows, sized_like))
                .hint("rebalance", *partition_cols, "_share")
                .drop("_share")
            )
            if kept is not None:
                rows = rows.unionByName(kept.withColumns(self._levels))
            rows = rows.sortWithinPartitions(*partition_cols, *self._sort_by)
        else:
            rows = rows.observe(stats, F.count("*").alias("rows"))
        staging_dir = f"{_STAGING_DIR}/writing-{write_id}"
        options = _FORMAT_OPTIONS[self._format]
        try:
            rows.write.save(
                f"{self.path}/{staging_dir}",
                self._format,
                partitionBy=partition_cols,
                **options,
            )
        except Exception:
            self._folder.remove_own(staging_dir)
            raise
        if not partition_cols and not stats.get["rows"]:
            # Spark writes a file even with no rows. Discard it so empty files do not accumulate.
            self._folder.remove_own(staging_dir)
            self._folder.make(staging_dir)
        return write_id

    def _share(self, rows: DataFrame, sized_like: DataFrame | None) -> Column:
        """Build a salt column that splits partitions exceeding the target row count per core."""
        if sized_like is None:
            return F.lit(0)
        partition_hash = F.xxhash64(*self._levels.values())
        num_cores = self.spark.sparkContext.defaultParallelism
        top_counts = dict(
            sized_like.groupBy(partition_hash)
            .count()
            .orderBy(F.desc("count"))
            .take(num_cores)
        )
        rows_per_core = max(
            sum(top_counts.values()) / num_cores, get_hot_key_threshold(self.spark)
        )
        bucket_counts = [
            F.when(
                partition_hash == key,
                math.ceil(_TASKS_PER_CORE * row_count / rows_per_core),
            )
            for key, row_count in top_counts.items()
            if row_count > rows_per_core
        ]
        return (
            F.pmod(F.hash(*rows.columns), F.coalesce(*bucket_counts, F.lit(1)))
            if bucket_counts
            else F.lit(0)
        )

    def _swap(self, write_id: str, target_dirs: set[str]) -> None:
        staging_dir = f"{_STAGING_DIR}/writing-{write_id}"
        for truncated_dir in target_dirs.difference(self._units(staging_dir)):
            self._folder.make(f"{staging_dir}/{_EMPTIED_MARKER}/{truncated_dir}")
        self._publish(write_id, "replacing")

    def _publish(self, write_id: str, phase: str) -> None:
        self._folder.rename(
            f"{_STAGING_DIR}/writing-{write_id}", f"{_STAGING_DIR}/{phase}-{write_id}"
        )
        self._move_in(phase, write_id, is_own=True)

    def _move_in(self, phase: str, write_id: str, is_own: bool = False) -> None:
        """Commit a fully staged write, starting at ``phase``. Each phase is safe to retry."""
        replacing_dir = f"{_STAGING_DIR}/replacing-{write_id}"
        adding_dir = f"{_STAGING_DIR}/adding-{write_id}"
        if phase == "replacing":
            is_schema_change = self._folder.has(f"{replacing_dir}/{_SCHEMA_FILE}")
            replaced_entries = self._units(replacing_dir if self._levels else "")
            replaced_entries += self._units(f"{replacing_dir}/{_EMPTIED_MARKER}")
            for entry in filter(
                self._folder.has,
                [_SCHEMA_FILE] if is_schema_change else replaced_entries,
            ):
                self._retire(entry, write_id)
            self._folder.rename(replacing_dir, adding_dir)
        elif phase != "adding":
            return

        if self._folder.has(f"{adding_dir}/{_SCHEMA_FILE}"):
            self._folder.rename(f"{adding_dir}/{_SCHEMA_FILE}", _SCHEMA_FILE)
        staged_entries = self._units(adding_dir)
        existing_entries = set(self._units(""))
        if is_own and staged_entries:
            _writes_of_this_run.update(
                _WRITE_ID_PATTERN.findall(self._files(staged_entries[0], adding_dir)[0])
            )
        for entry in staged_entries:
            for name in (
                self._files(entry, adding_dir) if entry in existing_entries else [entry]
            ):
                self._folder.rename(f"{adding_dir}/{name}", name)
        if is_own:
            self._folder.remove_own(adding_dir)
        else:
            self._folder.rename(adding_dir, f"{_STAGING_DIR}/finished-{write_id}")

    def _retire(self, entry: str, write_id: str) -> None:
        if self._is_own(entry):
            self._folder.remove_own(entry)
        else:
            self._folder.rename(entry, f"{SUPERSEDED_DIR}/{write_id}/{entry}")

    def _is_own(self, entry: str) -> bool:
        matches = [_WRITE_ID_PATTERN.search(name) for name in self._files(entry)]
        return bool(matches) and all(
            match and match[0] in _writes_of_this_run for match in matches
        )

    def _visible(self, directory: str) -> Iterator[str]:
        return (
            name
            for name in self._folder.names(directory)
            if not name.startswith(("_", "."))
        )

    def _units(self, directory: str) -> list[str]:
        """List the partition directories under ``directory``, or data files if unpartitioned."""
        entries = sorted(self._visible(directory))
        for _ in range(len(self._levels) - 1):
            entries = [
                f"{parent}/{name}"
                for parent in entries
                for name in self._visible(f"{directory}/{parent}")
            ]
        return entries

    def _files(self, entry: str, directory: str = "") -> list[str]:
        """List the files of an entry returned by ``_units``, relative to ``directory``."""
        if not self._levels:
            return [entry]
        return [
            f"{entry}/{name}" for name in self._folder.names(f"{directory}/{entry}")
        ]

    def _folder_name(self, partition: Partition) -> str:
        values = partition if isinstance(partition, tuple) else (partition,)
        partition_spec = zip(self._levels, values, strict=True)
        return "/".join(f"{column}={value}" for column, value in partition_spec)


def daily_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    instant: str,
    file_format: str = "parquet",
) -> Table:
    """Return a table partitioned by the UTC date of the timestamp column ``instant``."""
    date_expr = f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"
    partition_by = {
        "day": f"year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr})"
    }
    return Table(spark, path, schema, partition_by, file_format=file_format)


def append_deduplicated(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    instant: str = "fetched_at",
    sized_like: DataFrame | None = None,
) -> Table:
    """Append ``rows`` to the daily table at ``path``, skipping those whose ``keys`` exist."""
    table = daily_table(rows.sparkSession, path, rows.schema, instant)
    table.append(table.absent(rows, keys), sized_like)
    return table


def _serialize_schema(schema: StructType) -> bytes:
    buffer = io.BytesIO()
    nullable_schema = schema.toNullable()
    arrow_schema = to_arrow_schema(nullable_schema).with_metadata(
        {_SCHEMA_KEY: nullable_schema.json()}
    )
    pq.write_metadata(arrow_schema, buffer)
    return buffer.getvalue()


def _to_partition(values: Iterable[int]) -> Partition:
    partition_values = tuple(values)
    return partition_values if len(partition_values) > 1 else partition_values[0]
