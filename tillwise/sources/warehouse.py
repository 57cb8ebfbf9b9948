"""Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A change becomes visible when a versioned manifest, which
lists the folders of every table, is moved into ``_manifests``. A job that fails midway therefore
leaves readers on the previous version, and a rerun creates no duplicates. Only one application may
write to a warehouse at a time. Old versions stay on disk until the user deletes the folders
returned by :meth:`Warehouse.superseded_folders`.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from typing import NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.sources.filesystem import Location, OwnedLocation
from tillwise.sources.scratch import as_struct, create_literal_df, allocate_scratch_dir

# Tables with more folders than this are compacted to keep reads cheap.
MAX_FOLDERS = 16

_LAYER_COLUMN = "_layer"
_VERSION_FOLDER_PATTERN = "v[0-9]+-[0-9a-f]{32}"
_COMMIT_LOCK = threading.Lock()

# Cache of the last version seen per root, so that lookups only need to probe for newer manifests.
_seen_versions: dict[str, int] = {}


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer modified the same table while a transaction was open."""


class _TableMetadata(TypedDict):
    """Manifest entry: base data in ``folders``, merged on ``key`` with ``upserts``, oldest first."""

    schema: dict
    folders: list[str]
    upserts: list[str]
    key: list[str]
    partitioned_by: NotRequired[list[str]]


class Snapshot:
    """A consistent view of all tables at one version, with the writers' metadata in ``notes``."""

    def __init__(self, root: Location):
        self._root = root
        self.version = _get_latest_version(root)
        self._manifest = {"tables": {}, "notes": {}}
        if self.version:
            self._manifest = json.loads(
                _get_manifest_location(root, self.version).read_text()
            )
        self._tables: dict[str, _TableMetadata] = self._manifest["tables"]
        self.notes: dict = self._manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def revision(self, name: str) -> list[str]:
        """Return a token that changes on every write to the table."""
        return self._tables[name]["folders"] + self._tables[name]["upserts"]

    def read(self, name: str) -> DataFrame:
        table = self._tables[name]
        schema = self.schema(name)
        base_df = self._appended(name, table["folders"])
        if not table["upserts"]:
            return base_df
        unchanged_df = base_df.join(
            self._scan(table["upserts"], schema), table["key"], "left_anti"
        )
        return unchanged_df.select(*schema.names).union(self._latest_upserts(name))

    def _partitioning(self, name: str) -> list[str]:
        return self._tables[name].get("partitioned_by", [])

    def _appended(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self.schema(name)
        if not folders or not self._partitioning(name):
            return self._scan(folders, schema)
        # Spark's partition discovery supports only one base path per scan.
        scans = (self._scan([folder], schema) for folder in folders)
        return reduce(DataFrame.union, scans).select(*schema.names)

    def _latest_upserts(self, name: str) -> DataFrame:
        table = self._tables[name]
        df = self._scan(
            table["upserts"], self.schema(name).add(_LAYER_COLUMN, "integer")
        )
        if len(table["upserts"]) > 1:
            latest_layer = F.max(_LAYER_COLUMN).over(Window.partitionBy(*table["key"]))
            df = df.withColumn("_newest", latest_layer).where(
                f"{_LAYER_COLUMN} = _newest"
            )
        return df.drop(_LAYER_COLUMN, "_newest")

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self._root.spark
        if not folders:
            return create_literal_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *((self._root / name).pattern for name in folders)
        )


class Transaction(Snapshot):
    """Changes staged on top of a snapshot, visible only to this transaction until it commits."""

    def __init__(self, root: Location):
        super().__init__(root)
        self._opened = deepcopy(self._manifest)
        self._staged: list[OwnedLocation] = []

    def create(self, name: str, schema: StructType | str, *partitioned_by: str) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[name] = _TableMetadata(
            schema=as_struct(schema).jsonValue(),
            folders=[],
            upserts=[],
            key=[],
            partitioned_by=list(partitioned_by),
        )

    def replace(self, name: str, df: DataFrame, *partitioned_by: str) -> None:
        self.create(name, df.schema, *partitioned_by)
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        self._add(name, "folders", df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or update rows by ``key``, writing only ``df``, which must be unique on ``key``."""
        table = self._tables.get(name)
        if table and table["folders"]:
            table["key"] = list(key)
            self._add(
                name,
                "upserts",
                df.withColumn(_LAYER_COLUMN, lit(len(table["upserts"]))),
            )
        else:
            self.replace(name, df)

    def _add(self, name: str, manifest_field: str, df: DataFrame) -> None:
        folder = (self._root / name).fresh_child(f"v{self.version + 1}")
        self._staged.append(folder)
        df.write.parquet(folder.path, partitionBy=self._partitioning(name) or None)
        table = self._tables[name]
        table[manifest_field].append(f"{name}/{folder.name}")
        if len(table["folders"]) + len(table["upserts"]) > MAX_FOLDERS:
            self._compact(name)

    def _compact(self, name: str) -> None:
        """Compact incremental folders; rewrite the table only if they exceed the base in size."""
        table = self._tables[name]
        (base_folder, *appends), upserts = table["folders"], table["upserts"]
        sizes = [
            (self._root / folder).size() for folder in [base_folder, *appends, *upserts]
        ]
        if sum(sizes[1:]) > sizes[0]:
            df = self.read(name)
            table.update(folders=[], upserts=[])
            self.append(name, df)
        elif len(appends) > len(upserts):
            table["folders"] = [base_folder]
            self.append(name, self._appended(name, appends))
        else:
            merged_df, table["upserts"] = self._latest_upserts(name), []
            self.upsert(name, merged_df, table["key"])

    def _commit(self) -> None:
        changes = [
            (section, name, value)
            for section, entries in self._manifest.items()
            for name, value in entries.items()
            if value != self._opened[section].get(name)
        ]
        if not changes:
            return
        with _COMMIT_LOCK:
            latest = Snapshot(self._root)
            for section, name, value in changes:
                if latest._manifest[section].get(name) != self._opened[section].get(
                    name
                ):
                    raise ConcurrentModificationError(f"{name} in {self._root}")
                latest._manifest[section][name] = value
            temp_manifest = (self._root / "_manifests").fresh_child("draft")
            temp_manifest.write_text(json.dumps(latest._manifest))
            temp_manifest.move_to(
                _get_manifest_location(self._root, latest.version + 1)
            )

    def _abandon(self) -> None:
        for folder in self._staged:
            folder.remove()


class Warehouse:
    """A collection of tables stored under ``root``, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else allocate_scratch_dir(spark, "warehouse")
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.root)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        transaction = Transaction(self.root)
        try:
            yield transaction
        except Exception:
            transaction._abandon()
            raise
        transaction._commit()

    def ensure(
        self, schemas: Mapping[str, StructType | str], *partitioned_by: str
    ) -> None:
        """Create each of the given tables if it does not exist."""
        with self.transaction() as transaction:
            for name, schema in schemas.items():
                if name not in transaction:
                    transaction.create(name, schema, *partitioned_by)

    def publish(self, name: str, df: DataFrame, *partitioned_by: str) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the committed data."""
        with self.transaction() as transaction:
            transaction.replace(name, df, *partitioned_by)
        return transaction.read(name)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. Delete them only while no reader or writer is active."""
        unreferenced = []
        for name, table in self.snapshot()._tables.items():
            entries = (
                (self.root / name).entries() if (self.root / name).exists() else []
            )
            on_disk = {
                f"{name}/{e.name}"
                for e in entries
                if re.fullmatch(_VERSION_FOLDER_PATTERN, e.name)
            }
            unreferenced += sorted(on_disk - {*table["folders"], *table["upserts"]})
        return [(self.root / folder).path for folder in unreferenced]


def _get_manifest_location(root: Location, version: int) -> Location:
    return root / f"_manifests/{version:012d}.json"


def _get_latest_version(root: Location) -> int:
    version = _seen_versions.get(root.path, 0)
    if not version or not _get_manifest_location(root, version).exists():
        latest_manifest = (root / "_manifests").last_match("*.json")
        version = (
            int(latest_manifest.name.removesuffix(".json")) if latest_manifest else 0
        )
    while _get_manifest_location(root, version + 1).exists():
        version += 1
    _seen_versions[root.path] = version
    return version
