"""Idempotent Parquet sinks.

Spark retries a micro-batch after a failure, and schedulers rerun loads. The classes here give every
write its own id and directory, committed with an atomic rename. An id is never written twice, and
the previous version is retained for in-flight readers.
Batch ids restart with a new checkpoint, so each output must be used with only one checkpoint.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleet_alarms.sources.folders import Folder
from fleet_alarms.sources.tables import to_struct_type, create_local_df

_MANIFEST = "_manifest.json"


def drain_batch(df: DataFrame) -> None:
    """Evaluate `df` and discard the output. A stateful query commits state only for fully consumed micro-batches."""
    df.write.format("noop").mode("append").save()


def _write(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    static_partition_columns: Sequence[str] = (),
) -> None:
    partition_columns = [*static_partition_columns]
    if partition_by:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
        df = df.hint("rebalance", partition_by)
        partition_columns.append(partition_by)
    df.write.partitionBy(partition_columns).parquet(path)


class BatchLog:
    """An append-only table with one `batch_id=N` directory per micro-batch, readable as plain Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = to_struct_type(schema)
        self._partition_by = partition_by

    def __contains__(self, batch_id: int) -> bool:
        return f"batch_id={batch_id}" in self._folder

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is empty or already committed. Can be passed to `foreachBatch`."""
        if batch_id in self:
            drain_batch(df)
            return
        batch_dir = f"batch_id={batch_id}"
        batch_df = df.select(*self._schema.names, F.lit(batch_id).alias("batch_id"))
        with self._folder.draft() as staging_dir:
            _write(
                batch_df, self._folder / staging_dir, self._partition_by, ["batch_id"]
            )
            if f"{staging_dir}/{batch_dir}" in self._folder:
                self._folder.rename(f"{staging_dir}/{batch_dir}", batch_dir)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not self._folder.numbers("batch_id"):
            return create_local_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .select(*self._schema.names)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder / f"batch_id={batch_id}"
        )

    def next_batch_id(self) -> int:
        """Return the highest committed batch id plus one, or 0 if the log is empty."""
        return max(self._folder.numbers("batch_id"), default=-1) + 1


class BatchQueue(BatchLog):
    """A log that one query appends to and another consumes and empties, keeping directory listings small."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._own_batches: deque[str] = deque()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """See `BatchLog.append`."""
        is_new = batch_id not in self
        super().append(df, batch_id)
        if is_new and batch_id in self:
            self._own_batches.append(f"batch_id={batch_id}")

    def read_stream(self, archive_dir: str) -> DataFrame:
        """Stream all existing and future batches. Spark moves each file to `archive_dir` once it is processed."""
        self._folder.create()
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.options(
            cleanSource="archive", sourceArchiveDir=archive_dir
        ).parquet(self._folder.path)

    def sweeping(
        self, sink: Callable[[DataFrame, int], object]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap the consumer's sink to delete emptied batch directories written by this instance, except the latest.

        The producer must not do this cleanup: the consumer fails if a directory is deleted while it is being listed.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            sink(df, batch_id)
            while len(self._own_batches) > 1 and not self._folder.names(
                f"{self._own_batches[0]}/part-*"
            ):
                self._folder.remove(self._own_batches.popleft())

        return process_batch


@dataclass
class _Manifest:
    version: int | None
    folders: list[str]
    notes: dict[str, Any]


class VersionedTable:
    """A single-writer table that supports full and per-partition overwrites.

    Each write creates a `version=N` directory with the new files and a manifest listing the data
    directories that make up that version. Callers use a batch id or a load's cutoff as the version, so
    that `has_version` tells them whether a merge has already been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = to_struct_type(schema)
        self._partition_by = partition_by
        self._own_versions: list[str] = []
        versions = self._folder.numbers("version")
        self._current = (
            self._read_manifest(max(versions)) if versions else _Manifest(None, [], {})
        )

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table has never been written."""
        return self._current.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata stored with the latest version."""
        return self._current.notes

    def has_version(self, version: int) -> bool:
        """Return whether this version, or a later one, has been committed."""
        return self.version is not None and self.version >= version

    def read(self) -> DataFrame:
        """Read the current version. Filters on the partition column use partition pruning."""
        return self._scan().select(*self._schema.names)

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Collection[object] | None = None,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`.

        Args:
            df: The new rows, which may be derived from `read()`.
            partitions: Date or integer values of the partitions to overwrite. They must cover every row
                in `df`; a listed partition with no rows is emptied. Defaults to the whole table.
            version: The version to commit, greater than all earlier ones. Defaults to the next version.
            notes: Metadata to store in the manifest.
        """
        if version is None:
            version = 0 if self.version is None else self.version + 1
        replaced = (
            None
            if partitions is None
            else {f"{self._partition_by}={value}" for value in partitions}
        )
        retained = (
            []
            if replaced is None
            else [
                f for f in self._current.folders if f.partition("/")[2] not in replaced
            ]
        )
        self._publish(df, _Manifest(version, retained, dict(notes or {})), replaced)

    def _scan(self) -> DataFrame:
        """Read the directories in the current manifest, including the `version` that wrote each row."""
        schema = StructType(list(self._schema)).add("version", "long")
        if not self._current.folders:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*(self._folder / name for name in self._current.folders))

    def _publish(
        self,
        df: DataFrame,
        manifest: _Manifest,
        allowed_partitions: set[str] | None = None,
    ) -> None:
        """Commit `df` as a new version, adding the written directories to those already in `manifest`."""
        if self.has_version(manifest.version):
            raise ValueError(
                f"{self._folder.path} is at version {self.version}; cannot write {manifest.version}"
            )
        version_dir = f"version={manifest.version}"
        with self._folder.draft() as staging_dir:
            _write(
                df.select(*self._schema.names),
                self._folder / staging_dir,
                self._partition_by,
            )
            if self._partition_by:
                written_partitions = self._folder.names(
                    f"{staging_dir}/{self._partition_by}=*"
                )
                if allowed_partitions is not None and (
                    unexpected := set(written_partitions) - allowed_partitions
                ):
                    raise ValueError(
                        f"rows lie outside the partitions to replace: {sorted(unexpected)}"
                    )
                manifest.folders.extend(
                    f"{version_dir}/{partition}" for partition in written_partitions
                )
            else:
                manifest.folders.append(version_dir)
            self._folder.write_text(
                f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(manifest))
            )
            self._folder.rename(staging_dir, version_dir)
        previous, self._current = self._current, manifest
        self._remove_own_versions_outside(previous.folders + manifest.folders)
        self._own_versions.append(version_dir)

    def _read_manifest(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(self._folder.read_text(f"version={version}/{_MANIFEST}"))
        )

    def _remove_own_versions_outside(self, retained_dirs: Collection[str]) -> None:
        """Delete unreferenced versions written by this instance, so a long-running stream does not accumulate them."""
        referenced_versions = {
            directory.partition("/")[0] for directory in retained_dirs
        }
        for version_dir in set(self._own_versions) - referenced_versions:
            self._folder.remove(version_dir)
            self._own_versions.remove(version_dir)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, suited to frequent small upserts.

    An upsert writes only the changed rows as a new layer, and readers take the latest row per key. Once
    there are `max_layers` layers, the next upsert compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = key
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest(self._scan())

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Insert or replace rows unless this version is already committed. Can be passed to `foreachBatch`."""
        layers = self._current.folders
        if self.has_version(version):
            drain_batch(updates)
        elif len(layers) < self._max_layers:
            self._publish(updates, _Manifest(version, list(layers), {}))
        else:
            combined = updates.withColumn("version", F.lit(version)).unionByName(
                self._scan()
            )
            self.replace(self._newest(combined), version=version)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._schema.names), "version")
        return df.groupBy(self._key).agg(latest_row.alias("row")).select("row.*")


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None, keep_others: bool = False
) -> DataFrame:
    """Overwrite the plain Parquet table at `path` with `df` and read it back.

    The new data is fully staged before the table is modified. Replaced files are then moved to `_superseded`,
    which Parquet readers skip. Nothing is deleted, and files that do not belong to the table are left in place.

    Args:
        keep_others: Overwrite only the partitions present in `df` (dynamic partition overwrite).
    """
    folder = Folder(df.sparkSession, path)
    pattern = f"{partition_by}=*" if partition_by else "part-*.parquet"
    with folder.draft() as staging_dir:
        _write(df, folder / staging_dir, partition_by)
        staged_names = folder.names(f"{staging_dir}/{pattern}")
        archive_dir = f"_superseded/{time.time_ns()}"
        for name in folder.names(pattern):
            if name in staged_names or not keep_others:
                Folder(df.sparkSession, folder / archive_dir).create()
                folder.rename(name, f"{archive_dir}/{name}")
        for name in staged_names:
            folder.rename(f"{staging_dir}/{name}", name)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
