"""Result folders: plain Parquet tables that each run commits atomically.

    <folder>/<table>/piece=<id>/...    a segment: one write to a table, never modified or deleted
    <folder>/_published/<number>.json  a manifest: the segments of each table as of that run

A run writes its segments first and its manifest last. Readers use the latest manifest, so output
from an interrupted run is never visible. A folder supports only one writing job at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.operators.joins import lookup_join, prefilter_by_keys
from ledgermill.sources.filesystem import SharedPath
from ledgermill.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

CONCURRENT_WRITES = 6
# Tiered compaction: this many segments of one tier are merged into one segment of the next. This
# keeps both the segment count and write amplification low for long-running streams.
PIECES_PER_MERGE = 16
# For unkeyed tables, compaction only reduces small files, so it is skipped above this total size.
LARGEST_MERGE_BYTES = 64 * 1024**3

# CSV follows RFC 4180: all values are quoted, and whitespace and line breaks are preserved.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass
class TableMetadata:
    """A table's manifest entry. If `key` is set, later segments supersede earlier ones per key."""

    schema: dict
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    file_format: str = "parquet"
    pieces: Sequence[str] = ()
    writes: int = 0


@dataclass
class Manifest:
    """A folder's tables as of run `number`, and the last committed batch id of each stream."""

    number: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    tables: dict[str, TableMetadata] = field(default_factory=dict)


class ResultFolder:
    """The published tables of a job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._runs_seen = 0

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "ResultFolder":
        """Return the folder at `path`, defaulting to a new one in the shared directory."""
        return cls(spark, path or new_scratch_path(spark, "results"))

    def listing(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been published."""
        # Streams write a manifest per batch, so list the directory once, then probe for newer ones.
        if not self._runs_seen:
            latest_file = self._published("").last_child("*.json")
            if latest_file is None:
                return Manifest()
            self._runs_seen = int(latest_file.removesuffix(".json"))
        while self._listing_file(self._runs_seen + 1).exists():
            self._runs_seen += 1
        content = json.loads(self._listing_file(self._runs_seen).read_bytes())
        tables = {
            name: TableMetadata(**table)
            for name, table in content.pop("tables").items()
        }
        return Manifest(**content, tables=tables)

    def has(self, name: str) -> bool:
        return name in self.listing().tables

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read the table's latest snapshot, optionally semi-joined to `only` on all its columns.

        For a keyed table, the columns of `only` must be a subset of the key.
        """
        table = self._table(name)
        rows = self.scan(name, table, table.pieces)
        if only is not None:
            rows = lookup_join(
                prefilter_by_keys(rows, only, only.columns),
                only,
                only.columns,
                "left_semi",
            )
        return _drop_tombstones(_newest(rows, table.key, table.pieces), table)

    def locations(self, name: str) -> list[str]:
        """Return the table's active segment paths, oldest first. Any others are obsolete."""
        return [self.location(name, segment) for segment in self._table(name).pieces]

    def location(self, name: str, segment: str) -> str:
        return f"{self.path}/{name}/piece={segment}"

    def scan(
        self, name: str, table: TableMetadata, segments: Sequence[str]
    ) -> DataFrame:
        """Read the given segments, including superseded rows, with the segment id in `piece`."""
        return self.spark.read.load(
            [self.location(name, segment) for segment in segments],
            format=table.file_format,
            schema=StructType.fromJson(table.schema).add("piece", "string"),
            basePath=f"{self.path}/{name}",
            **FORMAT_OPTIONS[table.file_format],
        )

    @contextmanager
    def publish(self, batch_ids: dict[str, int] | None = None) -> Iterator["Run"]:
        """Start a run and commit its writes atomically if the block exits without an error."""
        manifest = self.listing()
        manifest.number += 1
        manifest.last_batches |= batch_ids or {}
        with scratch_scope(), ThreadPoolExecutor(CONCURRENT_WRITES) as write_pool:
            run = Run(self, manifest, write_pool)
            yield run
            run.finish()
        staging_file = self._published(f"{run.id}.draft")
        staging_file.create(json.dumps(asdict(manifest)).encode())
        staging_file.rename(self._listing_file(manifest.number))
        logger.info(
            "run %d published in %s: %s",
            manifest.number,
            self.path,
            sorted(manifest.tables),
        )

    def _table(self, name: str) -> TableMetadata:
        tables = self.listing().tables
        if name not in tables:
            raise FileNotFoundError(
                f"{self.path} has no table {name}, only {sorted(tables)}"
            )
        return tables[name]

    def _listing_file(self, run_number: int) -> SharedPath:
        return self._published(f"{run_number:010d}.json")

    def _published(self, file_name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_published/{file_name}")


class Run:
    """The table writes of one run, executed concurrently in background threads."""

    def __init__(
        self, folder: ResultFolder, manifest: Manifest, write_pool: ThreadPoolExecutor
    ):
        self.folder = folder
        self.id = f"{manifest.number:010d}-{uuid.uuid4().hex[:8]}"
        self._tables = manifest.tables
        self._writers = write_pool
        self._writes: dict[str, Future] = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with `rows`."""
        self._tables.pop(name, None)
        self._add(
            name,
            rows,
            TableMetadata(rows.schema.jsonValue(), partition_by, (), file_format),
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `rows` to the table."""
        self._add(name, rows, TableMetadata(rows.schema.jsonValue(), partition_by))

    def update(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        touched: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Upsert by `key`, replacing all stored rows for each key in `rows` or `touched`.

        Keys that appear only in `touched` are deleted. Key columns must not be null.
        """
        tombstone_keys = (rows.limit(0) if touched is None else touched).select(*key)
        changes = rows.unionByName(
            tombstone_keys.withColumn("_cleared", F.lit(True)), allowMissingColumns=True
        )
        self._add(
            name, changes, TableMetadata(changes.schema.jsonValue(), partition_by, key)
        )

    def written(self, name: str) -> DataFrame:
        """Wait for this run's latest write to a table and read back only that segment."""
        table = self._tables[name]
        self._writes[table.pieces[-1]].result()
        return _drop_tombstones(self.folder.scan(name, table, table.pieces[-1:]), table)

    def location(self, name: str) -> str:
        """Return the path of this run's latest write to a table."""
        return self.folder.location(name, self._tables[name].pieces[-1])

    def finish(self) -> None:
        """Wait for all writes, raising the first failure."""
        for future in self._writes.values():
            future.result()

    def _add(self, name: str, rows: DataFrame, metadata: TableMetadata) -> None:
        table = self._tables.setdefault(name, metadata)
        if _table_signature(table) != _table_signature(metadata):
            raise ValueError(f"{self.folder.path} holds another job's table {name}")
        segments = list(table.pieces)
        num_to_compact = _count_segments_to_compact(table.writes)
        if num_to_compact > 1:
            segments[-num_to_compact:] = self._merge(
                name, table, segments[-num_to_compact:]
            )
        table.pieces = [*segments, self._write(name, rows, table)]
        table.writes += 1

    def _merge(self, name: str, table: TableMetadata, segments: list[str]) -> list[str]:
        for segment in self._writes.keys() & segments:
            self._writes[segment].result()
        paths = (
            SharedPath(self.folder.spark, self.folder.location(name, seg))
            for seg in segments
        )
        if not table.key and sum(path.size() for path in paths) > LARGEST_MERGE_BYTES:
            return segments
        compacted = _newest(
            self.folder.scan(name, table, segments), table.key, segments
        )
        if table.key:
            compacted = compacted.sortWithinPartitions(*table.partition_by, *table.key)
        return [self._write(name, compacted.drop("piece"), table)]

    def _write(self, name: str, rows: DataFrame, table: TableMetadata) -> str:
        segment = f"{self.id}-{len(self._writes):03d}"
        writer = rows.write.format(table.file_format).options(
            **FORMAT_OPTIONS[table.file_format]
        )
        save = writer.partitionBy(*table.partition_by).save
        self._writes[segment] = self._writers.submit(
            inheritable_thread_target(self.folder.spark)(save),
            self.folder.location(name, segment),
        )
        return segment


def _newest(rows: DataFrame, key: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """For each key, keep only the rows from the latest segment that contains it."""
    if not key or len(segments) == 1:
        return rows
    updates = rows.where(F.col("piece") != segments[0])
    latest = updates.groupBy(*key).agg(F.max("piece").alias("_newest"))
    return (
        lookup_join(rows, latest, key)
        .where("_newest is null or piece = _newest")
        .drop("_newest")
    )


def _drop_tombstones(rows: DataFrame, table: TableMetadata) -> DataFrame:
    rows = rows.select(*StructType.fromJson(table.schema).names)
    return rows.where("_cleared is null").drop("_cleared") if table.key else rows


def _table_signature(table: TableMetadata) -> tuple:
    schema = StructType.fromJson(table.schema)
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    return column_types, list(table.partition_by), list(table.key), table.file_format


def _count_segments_to_compact(num_writes: int) -> int:
    """Return how many trailing segments to compact into one, cascading through each full tier."""
    num_segments = 1
    while num_writes and num_writes % PIECES_PER_MERGE == 0:
        num_segments += PIECES_PER_MERGE - 1
        num_writes //= PIECES_PER_MERGE
    return num_segments
