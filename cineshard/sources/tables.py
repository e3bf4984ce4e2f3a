"""Output tables with atomic commits, so a job can safely be interrupted during a write.

Plain Parquet folders support neither atomic overwrites nor idempotent appends. Here Spark writes
every change to a new folder, and a small versioned manifest then lists the folders that make up
the table. A failed write commits no manifest, so the previous version stays current.
A table supports one writer at a time and any number of readers.

Replaced folders are cleared from the table path right after a commit, so reading the path directly
returns the same rows. Folders written by this process are deleted. Folders from earlier runs are
never deleted: they are moved under ``_retired``, which Spark's readers skip.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineshard.errors import NotATableError, TableExistsError, TableNotFoundError
from cineshard.functions.columns import named
from cineshard.functions.places import (
    pending_arrival,
    encode_row_position,
    with_write_number,
)
from cineshard.sources import files
from cineshard.sources.literals import empty_frame

# Data folders are named like partitions of this column, which lets one scan cover all of them.
_WRITE = "_write"
_DATA_FOLDER = re.compile(rf"{_WRITE}=v\d+-[0-9a-f]{{32}}(/[^/=]+=[^/]*)?")
_TOMBSTONE = "_retired"
MANIFESTS = "_manifests"
# Number of batches between compactions, for writers that number their batches.
_COMPACTION_INTERVAL = 32

# Internal columns that ``read`` omits by default: a row's hash bucket and its arrival order.
BUCKET = "_bucket"
ARRIVAL_ORDER = "_arrival"
_HIDDEN_COLUMNS = (BUCKET, ARRIVAL_ORDER)


class Batch(NamedTuple):
    """Idempotency key for a write, which lets a table skip retries.

    A writer that sends many batches, such as a stream, reuses its name and increments the number.
    """

    name: str
    number: int = 0


@dataclasses.dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    # The version at which the table was created or last overwritten.
    origin: int = 0
    folders: list[str] = dataclasses.field(default_factory=list)
    displaced: list[str] = dataclasses.field(default_factory=list)
    batches: dict[str, int] = dataclasses.field(default_factory=dict)
    properties: dict[str, Any] = dataclasses.field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.name, -1) >= batch.number


class Table:
    """A table at ``path``, optionally partitioned by a column of numbers or simple strings."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._known = _Manifest()

    def exists(self) -> bool:
        return self._latest().schema is not None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has been committed since the table was last overwritten."""
        return self._latest().holds(batch)

    def batch_names(self) -> list[str]:
        return list(self._latest().batches)

    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def properties(self) -> dict[str, Any]:
        """Return the metadata that was committed with the data."""
        return dict(self._current().properties)

    def folders(self) -> list[str]:
        """Return the active data folders, oldest first, relative to the table path."""
        return list(self._current().folders)

    def folder_columns(self) -> list[str]:
        """Return the partition columns encoded in data folder paths, outermost first."""
        return [name for name in (_WRITE, self._current().partition_by) if name]

    def folder_sizes(self, folders: Iterable[str] | None = None) -> dict[str, int]:
        """Return the size in bytes of each given data folder (all by default)."""
        names = self.folders() if folders is None else folders
        return {
            name: files.size_in_bytes(self.spark, f"{self.path}/{name}")
            for name in names
        }

    def initial_folders(self) -> list[str]:
        """Return the active data folders written when the table was created or last overwritten."""
        manifest = self._current()
        return [
            name
            for name in manifest.folders
            if name.startswith(_version_prefix(manifest.origin))
        ]

    def partition_folders(self, values: Iterable[int | str]) -> list[str]:
        """Return the data folders for the given partition values."""
        manifest = self._current()
        partitions = {f"{manifest.partition_by}={value}" for value in values}
        return [
            folder
            for folder in manifest.folders
            if folder.partition("/")[2] in partitions
        ]

    def read(
        self, folders: Collection[str] | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given folders, valid until they are replaced."""
        manifest = self._current()
        columns = StructType.fromJson(manifest.schema).names
        df = self._scan(manifest, manifest.folders if folders is None else folders)
        return df.select(
            *(named(name) for name in columns if hidden or name not in _HIDDEN_COLUMNS)
        )

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self.read(self.partition_folders(values))

    def folders_holding(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        folders: Collection[str] | None = None,
    ) -> list[str]:
        """Return the ``folders`` (all by default) that contain a row passing ``filter_fn``."""
        manifest = self._current()
        partition_cols = self.folder_columns()
        folder_expr = F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_cols)
        )
        df = self._scan(manifest, manifest.folders if folders is None else folders)
        return [
            row[0] for row in filter_fn(df).select(folder_expr).distinct().collect()
        ]

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as a new table; fail and change nothing if the table exists."""
        if self.exists():
            raise TableExistsError(self.path)
        self.replace(df)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partition_by: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        latest = self._latest()
        if not latest.holds(batch):
            schema = df.schema.jsonValue()
            empty_manifest = _Manifest(
                latest.version, schema, partition_by, origin=latest.version + 1
            )
            self._add(empty_manifest, df, batch, properties)

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partition_by: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df``, creating the table if needed. ``partition_by`` applies only on creation."""
        if not self.exists():
            self.require_appendable()
            self.replace(df, batch, partition_by, properties)
            return
        if (
            batch is not None
            and batch.number % _COMPACTION_INTERVAL == _COMPACTION_INTERVAL - 1
        ):
            self.compact()
        self.rewrite(df, (), batch, properties)

    def require_appendable(self) -> None:
        """Raise if the path contains plain files but no table, since an append would hide them."""
        if not self.exists() and any(
            name[0] not in "_." for name in files.list_names(self.spark, self.path)
        ):
            raise NotATableError(
                f"{self.path} holds plain files; store them as a table first"
            )

    def rewrite(
        self,
        df: DataFrame,
        folders: Collection[str],
        batch: Batch | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the given data folders with ``df``, leaving the others unchanged."""
        current = self._current()
        if current.holds(batch):
            return
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in current.folders if folder not in replaced_folders
        ]
        df = _align_to_schema(df, StructType.fromJson(current.schema))
        self._add(
            dataclasses.replace(current, folders=retained_folders),
            df,
            batch,
            properties,
        )

    def compact(self, threshold_bytes: int = 128 << 20) -> None:
        """Compact the small folders produced by repeated appends without changing the rows."""
        small_folders = [
            name for name, size in self.folder_sizes().items() if size < threshold_bytes
        ]
        if len({name.partition("/")[0] for name in small_folders}) > 1:
            self.rewrite(self.read(small_folders, hidden=True), small_folders)

    def drop(self) -> None:
        """Drop the table and delete the data that this run wrote to it."""
        self._publish(_Manifest(self._latest().version + 1))

    def finish_last_change(self) -> None:
        """Clean up the folders replaced by the last commit, in case its writer was interrupted."""
        self._clear(self._latest())

    def unused_folders(self) -> list[str]:
        """Return the paths of retired folders: data from earlier runs that is no longer used."""
        retired_dir = f"{self.path}/{_TOMBSTONE}"
        return [
            f"{retired_dir}/{name}"
            for name in files.list_names(self.spark, retired_dir)
        ]

    def _scan(self, manifest: _Manifest, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_WRITE, "string")
        if not folders:
            return empty_frame(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(paths, self.file_format, schema, basePath=self.path)

    def _add(
        self,
        base: _Manifest,
        df: DataFrame,
        batch: Batch | None,
        properties: Mapping[str, Any] | None,
    ) -> None:
        target_path = files.new_folder_path(
            self.path, _version_prefix(base.version + 1)
        )
        if ARRIVAL_ORDER in df.columns:
            df = df.withColumn(
                ARRIVAL_ORDER, with_write_number(F.col(ARRIVAL_ORDER), base.version + 1)
            )
        df.write.save(target_path, self.file_format, partitionBy=base.partition_by)
        write_folder = target_path.rpartition("/")[2]
        added_folders = (
            self._partitions_of(write_folder) if base.partition_by else [write_folder]
        )
        self._publish(
            dataclasses.replace(
                base,
                version=base.version + 1,
                folders=base.folders + added_folders,
                batches=base.batches | ({batch.name: batch.number} if batch else {}),
                properties=base.properties | dict(properties or {}),
            )
        )

    def _partitions_of(self, write_folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{write_folder}")
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _publish(self, manifest: _Manifest) -> None:
        """Commit a manifest, recording obsolete folders so an interrupted cleanup can resume."""
        previous = self._known
        active_folders = set(manifest.folders)
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        write_attempts = files.list_matching_names(
            self.spark, self.path, f"{_version_prefix(manifest.version)}*"
        )
        obsolete_folders = {
            (
                folder
                if folder.partition("/")[0] in active_writes
                else folder.partition("/")[0]
            )
            for folder in {*previous.folders, *write_attempts}
            - active_folders
            - active_writes
        }
        self._clear(previous)
        manifest = dataclasses.replace(manifest, displaced=sorted(obsolete_folders))
        manifest_json = json.dumps(dataclasses.asdict(manifest))
        files.publish_text(
            self.spark, self._manifest_file(manifest.version), manifest_json
        )
        self._known = manifest
        self._clear(manifest)
        files.remove_if_owned(self.spark, self._manifest_file(manifest.version - 2))

    def _clear(self, manifest: _Manifest) -> None:
        for folder in filter(_DATA_FOLDER.fullmatch, manifest.displaced):
            path = f"{self.path}/{folder}"
            if files.exists(self.spark, path) and not files.remove_if_owned(
                self.spark, path
            ):
                files.move(
                    self.spark,
                    path,
                    f"{self.path}/{_TOMBSTONE}/{folder.replace('/', '.')}",
                )

    def _current(self) -> _Manifest:
        manifest = self._latest()
        if manifest.schema is None:
            raise TableNotFoundError(self.path)
        return manifest

    def _latest(self) -> _Manifest:
        names = files.list_matching_names(
            self.spark, f"{self.path}/{MANIFESTS}", "*.json", last=1
        )
        version = int(names[0].removesuffix(".json")) if names else self._known.version
        if version != self._known.version:
            manifest_json = files.read_text(self.spark, self._manifest_file(version))
            self._known = _Manifest(**json.loads(manifest_json))
        return self._known

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/{MANIFESTS}/{version:010d}.json"


def _version_prefix(version: int) -> str:
    return f"{_WRITE}=v{version}-"


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``; raise if names or types differ."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if ARRIVAL_ORDER in expected_types and ARRIVAL_ORDER not in df.columns:
        df = df.withColumn(
            ARRIVAL_ORDER,
            pending_arrival(encode_row_position(F.monotonically_increasing_id())),
        )
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"the table has the columns {expected_types}, not {dict(df.dtypes)}"
        )
    return df.select(*map(named, expected_types))
