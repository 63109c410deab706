"""Versioned output tables on plain Parquet, with atomic, idempotent writes.

Every write goes to a new version folder and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is renamed, overwritten or deleted, so this is also safe on object stores. A write
whose version is already committed is skipped, which makes reruns and replayed batches idempotent.
Only one job at a time may write to a table.

Tables that grow over time are written with ``partitionBy`` on the day or hour. Batches filter on
that column so that partition pruning skips all other files.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from itertools import takewhile
from operator import attrgetter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnull, lit, substring_index
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from candlemill.execution import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    parquet_writer,
    new_scratch_path,
)
from candlemill.operators.keyed import get_latest_per_key
from candlemill.sources.files import few_listing_tasks, list_folder
from candlemill.sources.partitions import (
    EPOCH_HOUR,
    UTC_DAY,
    DailyPartitioning,
    Partitioning,
)

MOST_UNMERGED = 8

_WRITE, _DELETED = "write", "_deleted"
_METADATA_COLUMNS = (_WRITE, _DELETED, UTC_DAY, EPOCH_HOUR)
_VERSION_FOLDER_PATTERN = re.compile(
    rf"{_WRITE}=(\d+)-(added|changed|full|merged|tidied)-[0-9a-f]+"
)
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Version(NamedTuple):
    """A table version, stored in its own folder.

    ``kind`` is ``added`` (append), ``changed`` (upsert) or ``full`` (snapshot). A compaction covers
    all writes up to its number, and is ``merged`` (whole table) or ``tidied`` (some partitions).
    """

    number: int
    kind: str
    path: str

    @property
    def is_increment(self) -> bool:
        """Whether this version is an incremental write: an append or an upsert."""
        return self.kind in ("added", "changed")

    @property
    def is_compaction(self) -> bool:
        """Whether this version is a compaction of earlier writes."""
        return self.kind in ("merged", "tidied")


class ListingCache:
    """Caches version folder listings across the micro-batches of a stream.

    Each table has a single writer, so listings of tables that the stream writes to stay valid for
    its lifetime. All other tables are listed again in each batch.
    """

    def __init__(self):
        self._folders: dict[str, list[Version]] = {}
        self._own: set[str] = set()
        self._lock = Lock()

    @contextmanager
    def for_batch(self) -> Iterator[None]:
        """Activate the cache for one batch, evicting tables that the stream hasn't written to."""
        self._folders = {
            path: self._folders[path] for path in self._own & self._folders.keys()
        }
        token = _LISTING_CACHE.set(self)
        try:
            yield
        finally:
            _LISTING_CACHE.reset(token)

    def folders(self, spark: SparkSession, path: str) -> list[Version]:
        """Return all versions of the table at ``path``, committed or not, oldest first."""
        with self._lock:
            if path not in self._folders:
                matches = filter(
                    None,
                    map(_VERSION_FOLDER_PATTERN.fullmatch, list_folder(spark, path)),
                )
                versions = (
                    Version(int(match[1]), match[2], f"{path}/{match[0]}")
                    for match in matches
                )
                self._folders[path] = sorted(versions)
            return self._folders[path]

    def add(self, path: str, version: Version) -> None:
        """Register a newly written version of the table at ``path``."""
        with self._lock:
            self._own.add(path)
            if path in self._folders and version not in self._folders[path]:
                self._folders[path] = sorted([*self._folders[path], version])


_LISTING_CACHE: ContextVar[ListingCache | None] = ContextVar("listings", default=None)


class VersionedFolder:
    """A folder of versioned writes, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Committed versions are immutable, so their partitions are listed once and cached.
        self._partitions: dict[Version, list[str]] = {}

    def versions(self, since: int = 0) -> list[Version]:
        """Return committed writes from version ``since`` on, oldest first, without compactions."""
        return list(self._finished_writes(since))[::-1]

    def current(self, before: int | None = None) -> list[Version]:
        """Return the active versions, oldest first; optionally as of ``before`` (exclusive)."""
        active, has_partial_compaction = [], False
        for version in self._newest_first(before):
            if (
                has_partial_compaction and version.is_increment
            ) or not self._is_finished(version):
                continue
            active.append(version)
            has_partial_compaction |= version.kind == "tidied"
            if version.kind in ("full", "merged"):
                break
        return active[::-1]

    def is_begun(self, before: int | None = None) -> bool:
        """Check whether a committed version exists, optionally numbered below ``before``."""
        return any(map(self._is_finished, self._newest_first(before)))

    def has_version(self, number: int) -> bool:
        """Check whether version ``number`` is committed."""
        return self._version(number) is not None

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        committed = filter(self._is_finished, self._newest_first())
        return next((version.number + 1 for version in committed), 0)

    def write(
        self, writer: DataFrameWriter, kind: str, number: int | None = None
    ) -> Version:
        """Write version ``number``, by default the next one, unless it is already committed."""
        if number is None:
            return self._save(writer, kind, self.next_number())
        return self._version(number) or self._save(writer, kind, number)

    def _save(self, writer: DataFrameWriter, kind: str, number: int) -> Version:
        path = f"{self.path}/{_WRITE}={number:06d}-{kind}-{uuid.uuid4().hex}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        version = Version(number, kind, path)
        _get_listing_cache().add(self.path, version)
        return version

    def _version(self, number: int) -> Version | None:
        return next(self._finished_writes(number, before=number + 1), None)

    def _finished_writes(
        self, since: int, before: int | None = None
    ) -> Iterator[Version]:
        recent = takewhile(lambda v: v.number >= since, self._newest_first(before))
        return (v for v in recent if not v.is_compaction and self._is_finished(v))

    def _newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Iterate over versions, committed or not, newest first."""
        versions = _get_listing_cache().folders(self.spark, self.path)
        end = (
            None
            if before is None
            else bisect_left(versions, before, key=attrgetter("number"))
        )
        return reversed(versions[:end])

    def _is_finished(self, version: Version) -> bool:
        if version not in self._partitions:
            entries = list_folder(self.spark, version.path)
            if "_SUCCESS" in entries:
                self._partitions[version] = [name for name in entries if "=" in name]
        return version in self._partitions


class Table(VersionedFolder):
    """A Parquet table that supports full replacement, appends or, given a ``key``, upserts.

    Appends and upserts write only the changed rows, which :meth:`read` merges (merge-on-read). A
    table with a declared ``schema`` reads as empty before its first write instead of raising.
    Writers must specify the ``partitioning``, whose timestamp must be determined by the key;
    readers need it only for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.partitioning = partitioning
        self.schema = StructType.fromDDL(schema) if schema else None
        # Cache written schemas to avoid a schema inference job. Upserts may have extra columns.
        self._schemas = {False: self.schema, True: self.schema}
        self._last_base: tuple[list[Version], DataFrame | None] = [], None

    def start_as(self, load_initial_rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot as version 0, unless the table is already initialized."""
        if not self.is_begun():
            self._write_rows(load_initial_rows(), "full", 0)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``, and read them back from storage."""
        return self._rows_of([self._write_rows(rows, "full", version)])

    def replace_partitioned(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Like :meth:`replace`, but partition by ``partition_column`` in a single pass."""
        version = self.write(parquet_writer(rows).partitionBy(partition_column), "full")
        return (
            self.spark.read.schema(rows.schema)
            .parquet(version.path)
            .select(*rows.columns)
        )

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` to a table without a key, and read them back from storage."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        return self._rows_of([self._write_rows(rows, "added", version)])

    def append_unseen(
        self, rows: DataFrame, key_columns: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Append only the :meth:`unseen` rows, and read them back from storage."""
        return self.append(self.unseen(rows, key_columns, version), version)

    def upsert(
        self, rows: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> DataFrame:
        """Insert or update ``rows`` by key, deleting those that match the ``deleted`` condition.

        Returns ``rows`` read back from storage, including the deleted ones.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        changes = rows.withColumn(_DELETED, lit(False) if deleted is None else deleted)
        return self._rows_of([self._write_rows(changes, "changed", version)])

    def update_state(self, rows: DataFrame, version: int) -> None:
        """Upsert into a bounded state table, compacting it when it becomes fragmented."""
        self.upsert(rows, version)
        if self.is_fragmented():
            self.compact()

    def read(
        self, before: int | None = None, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a version.

        ``partition_filter`` is a predicate on the partition column, as built by ``partitioning``.
        """
        versions = self.current(before)
        if versions:
            return _drop_deleted(self._content(versions, partition_filter)).drop(
                *_METADATA_COLUMNS
            )
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def at_times_of(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions that ``rows`` fall into."""
        return self.read(before, self.partitioning.holding(rows))

    def unseen(
        self, rows: DataFrame, key_columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the ``rows`` that have no match in the table on ``key_columns``.

        Rows with the same key must have the same partitioning timestamp.
        """
        if not self.is_begun(before):
            return rows
        rows = checkpoint(rows)
        existing = self.at_times_of(rows, before)
        return rows.join(existing, list(key_columns), "left_anti").select(*rows.columns)

    def matching(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``key_columns``."""
        return self.at_times_of(rows).join(rows, list(key_columns), "left_semi")

    def read_version(self, number: int) -> DataFrame:
        """Read the rows written by a single committed version."""
        return self._rows_of([self._version(number)])

    def added_since(self, number: int) -> DataFrame:
        """Read the rows appended in version ``number`` or later."""
        versions = self.versions(since=number)
        return (
            self._rows_of(versions)
            if versions
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def is_fragmented(self) -> bool:
        """Check whether the number of incremental writes exceeds the compaction threshold."""
        return sum(version.is_increment for version in self.current()) > MOST_UNMERGED

    def compact(
        self, apply_retention: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the rows kept by ``apply_retention`` into one base snapshot for later reads.

        Reuses the latest version number, so it doesn't conflict with a stream's version numbering.
        """
        number = self.next_number()
        self._save(
            self._writer(apply_retention(self.read(number))), "merged", number - 1
        )

    def tidy(self) -> None:
        """Compact only the partitions with new writes; automatic for tables partitioned by day.

        Tombstones are written too, so that a fully deleted partition is still replaced.
        Rows with a null timestamp are append-only, so each is compacted only once.
        """
        versions = self.current()
        increments = [version for version in versions if version.is_increment]
        if not increments:
            return
        new_rows = self._rows_of(increments)
        partition_rows = self._content(versions, self.partitioning.holding(new_rows))
        null_timestamp_rows = new_rows.where(isnull(self.partitioning.time))
        rows = partition_rows.unionByName(null_timestamp_rows, allowMissingColumns=True)
        self._save(self._writer(rows), "tidied", versions[-1].number)

    def _write_rows(self, rows: DataFrame, kind: str, number: int | None) -> Version:
        version = self.write(self._writer(rows), kind, number)
        self._schemas[kind == "changed"] = rows.drop(_DELETED).schema
        if self.partitioning and self._is_finished(version):
            if not self._partitions[version]:
                # An empty partitioned write produces no files, but schema inference needs one.
                null_partition = f"{self.partitioning.field.name}={_NULL_PARTITION}"
                rows.limit(0).write.parquet(f"{version.path}/{null_partition}")
                self._partitions[version].append(null_partition)
            if (
                isinstance(self.partitioning, DailyPartitioning)
                and self.is_fragmented()
            ):
                self.tidy()
        return version

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.partitioning:
            return parquet_writer(rows)
        column = self.partitioning.field.name
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced = rows.withColumn(column, self.partitioning.value()).hint(
            "rebalance", column
        )
        return parquet_writer(
            rebalanced.sortWithinPartitions(column, *self.key)
        ).partitionBy(column)

    def _content(
        self, versions: list[Version], partition_filter: Column | None
    ) -> DataFrame:
        """Merge the rows of ``versions``, keeping tombstones from uncompacted upserts."""
        base_versions = [version for version in versions if not version.is_increment]
        increments = versions[len(base_versions) :]
        parts = (
            [_drop_deleted(self._pruned(self._base(base_versions), partition_filter))]
            if base_versions
            else []
        )
        if increments:
            parts.append(self._pruned(self._scan(increments), partition_filter))
        if versions[-1].kind == "changed":
            if not self.key:
                raise ValueError(
                    f"{self.path} has been upserted into; open it with its key"
                )
            changes = parts.pop()
            if len(increments) > 1:
                version_number = substring_index(_WRITE, "-", 1).cast("long")
                changes = get_latest_per_key(changes, self.key, version_number)
            parts = [
                *(base.join(changes, self.key, "left_anti") for base in parts),
                changes,
            ]
        columns = parts[0].drop(_WRITE, UTC_DAY, EPOCH_HOUR).columns
        first = parts[0].select(*columns)
        last = parts[-1].select(*columns)
        return first.union(last) if len(parts) > 1 else first

    def _base(self, versions: list[Version]) -> DataFrame:
        """Scan the base snapshot, reusing the scan across batches to avoid relisting its files."""
        cached_versions, scan = self._last_base
        if cached_versions != versions:
            latest_paths = {
                (
                    version if name.endswith(_NULL_PARTITION) else name
                ): f"{version.path}/{name}"
                for version in versions
                for name in self._partitions[version]
            }
            scan = self._scan(
                versions, list(latest_paths.values()) if len(versions) > 1 else ()
            )
            self._last_base = versions, scan
        return scan

    def _pruned(self, scan: DataFrame, partition_filter: Column | None) -> DataFrame:
        return scan if partition_filter is None else scan.where(partition_filter)

    def _rows_of(self, versions: list[Version]) -> DataFrame:
        return self._scan(versions).drop(*_METADATA_COLUMNS)

    def _scan(self, versions: list[Version], paths: Sequence[str] = ()) -> DataFrame:
        paths = paths or [version.path for version in versions]
        reader = self.spark.read.option("basePath", self.path)
        cached_schema = self._schemas[versions[-1].kind == "changed"]
        metadata_fields = [
            StructField(_DELETED, BooleanType()),
            StructField(_WRITE, StringType()),
        ]
        metadata_fields += [self.partitioning.field] if self.partitioning else []
        with few_listing_tasks(self.spark) if self.partitioning else nullcontext():
            schema = (
                cached_schema or reader.parquet(*paths).drop(*_METADATA_COLUMNS).schema
            )
            return reader.schema(StructType([*schema, *metadata_fields])).parquet(
                *paths
            )


class OutputFolder:
    """The root folder of a job's tables; defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the root folder."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Open the table called ``name``."""
        return Table(self.spark, self.path(name), key, schema, partitioning)

    def replace_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently, and read each back from storage."""
        writes = (
            lambda name=name: self.table(name).replace(tables[name]) for name in tables
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def _get_listing_cache() -> ListingCache:
    """Return the active stream's listing cache, or a new, empty cache outside a stream."""
    return _LISTING_CACHE.get() or ListingCache()


def _drop_deleted(rows: DataFrame) -> DataFrame:
    return rows.where(~col(_DELETED).eqNullSafe(True))
