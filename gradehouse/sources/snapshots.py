"""Versioned Parquet tables with atomic multi-table commits.

A store is a folder on any Hadoop file system::

    data/<random>/<table>/...   immutable Parquet files
    versions/00000007.json      manifest listing each table's folders in version 7

A writer writes to new folders and then commits by publishing a manifest. Until then readers see the
previous version, so a run that fails at any point leaves the store unchanged. Nothing is deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradehouse.concurrency import map_concurrently
from gradehouse.sources.places import REPLACED, StoragePath, escape_glob
from gradehouse.sources.scratch import scratch_folder

# Checkpoint subfolder for the offsets and state of a streaming query that writes to the store.
STREAM_CHECKPOINT = "checkpoint"

_MANIFEST = re.compile(r"[0-9]{8}\.json")
_DATA_FOLDER = re.compile(r"[0-9a-f]{32}")


class ConcurrentPublishError(RuntimeError):
    """Another writer published this version first. Rerun the job against the latest version."""


@dataclass
class Snapshot:
    """A single version of a store. Version 0 is the empty store before the first publish.

    ``notes`` holds small JSON metadata published with the tables, such as the batches they contain.
    """

    store: SnapshotStore
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's folders, for use with any Parquet reader."""
        return [f"{self.store.root}/{path}" for path in self._entry(name)["paths"]]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with ``schema``, defaulting to the schema it was written with."""
        return self.read_folders(name, self._entry(name)["paths"], schema)

    def read_folders(
        self, name: str, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read a subset of a table's folders."""
        schema = schema or StructType.fromJson(self._entry(name)["schema"])
        paths = [f"{self.store.root}/{folder}" for folder in folders]
        return self.store.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self.read_folders(
            name, self.tables.get(name, {}).get("paths", []), schema
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self.tables:
            raise KeyError(
                f"Version {self.version} of {self.store.root} has no table {name}"
            )
        return self.tables[name]


class Draft(Snapshot):
    """The uncommitted next version of a store, based on the current one and hidden from readers."""

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its rows, read back from the new files."""
        folder = f"data/{uuid.uuid4().hex}/{name}"
        df.write.partitionBy(*partition_by).parquet(f"{self.store.root}/{folder}")
        self.tables[name] = {"paths": [folder], "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return map_concurrently(self.write, tables)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned table and return only the new rows, read from their files."""
        existing_paths = self.tables.get(name, {}).get("paths", [])
        appended_df = self.write(name, df)
        self.tables[name]["paths"][:0] = existing_paths
        return appended_df

    def drop_all(self) -> None:
        """Drop all tables and clear ``notes``."""
        self.tables.clear()
        self.notes.clear()

    def publish(self, **notes: Any) -> Snapshot:
        """Commit this draft as the current version, merging ``notes`` into its existing notes."""
        manifest = {"tables": self.tables, "notes": {**self.notes, **notes}}
        self.store.add_version(self.version, manifest)
        return self.store.snapshot(self.version)


class SnapshotStore(StoragePath):
    """A versioned set of tables under one root folder."""

    def latest_version(self) -> int:
        """Return the highest version number, even if earlier versions have expired."""
        pattern = f"{escape_glob(self.root)}/versions/{'[0-9]' * 8}.json"
        manifests = self.files.globStatus(
            self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        )
        return (
            int(manifests[-1].getPath().getName().removesuffix(".json"))
            if manifests
            else 0
        )

    def snapshot(self, version: int) -> Snapshot:
        """Load a published version. All versions remain readable until the store is reset."""
        if version == 0:
            return Snapshot(self)
        return Snapshot(
            self, version, **json.loads(self.read_bytes(_manifest_path(version)))
        )

    def current(self) -> Snapshot:
        """Load the latest published version."""
        return self.snapshot(self.latest_version())

    def draft(self) -> Draft:
        """Create a draft of the next version."""
        base = self.current()
        return Draft(self, base.version + 1, base.tables, base.notes)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite the given tables in a single new version."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.publish()

    def add_version(self, version: int, manifest: Mapping[str, Any]) -> None:
        """Write a manifest to a temporary file and rename it, so no reader sees a partial write."""
        temp_path = f"versions/_{uuid.uuid4().hex}.pending"
        self.create(temp_path, json.dumps(manifest, indent=1).encode())
        try:
            self.move(temp_path, _manifest_path(version))
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.root} already has version {version}"
            ) from error

    def superseded(self) -> list[str]:
        """Return relative paths of the manifests and data folders unused by the current version.

        This includes the folders of uncommitted writes, so call it only when no job is writing.
        """
        current = self.current()
        in_use = {
            path.split("/")[1]
            for table in current.tables.values()
            for path in table["paths"]
        }
        manifests = sorted(filter(_MANIFEST.fullmatch, self.names("versions")))
        folders = (
            set(filter(_DATA_FOLDER.fullmatch, self.names("data")))
            if manifests
            else set()
        )
        return [
            *(f"versions/{name}" for name in manifests[:-1]),
            *(f"data/{name}" for name in sorted(folders - in_use)),
        ]

    def archive_history(self) -> None:
        """Archive all previous versions under ``_replaced``, where they can be read as a store."""
        archive = f"{REPLACED}/before-version-{self.latest_version()}"
        for name in [*self.superseded(), *filter(self.exists, [STREAM_CHECKPOINT])]:
            self.move(name, f"{archive}/{name}")


def open_store(spark: SparkSession, root: str | None = None) -> SnapshotStore:
    """Open the store at ``root``, or a new one in the shared scratch folder for a dry run."""
    return SnapshotStore(spark, root or scratch_folder(spark, "store"))


def _manifest_path(version: int) -> str:
    return f"versions/{version:08d}.json"
