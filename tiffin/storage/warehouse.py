"""Parquet tables with atomic multi-table commits.

A load writes its rows to new Parquet directories, called parts, and then commits a small versioned
manifest that lists the parts of every table. Readers use the latest manifest, so a partial load is
never visible, and an order that moves from the orphan store to the fact table is always in exactly
one of them. Files are never overwritten, and are deleted only to erase personal data.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.model.tables import Table
from tiffin.operators.frames import empty_frame, union_all
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.session import map_concurrently, make_scratch_path
from tiffin.storage.buckets import KEY_HASH, BucketedFolder
from tiffin.storage.files import Folder

SITE_PARTITION_COLUMNS = ("site",)


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced the same parts first. Nothing was committed, so the load can be retried."""


class Progress(NamedTuple):
    """A stream's position. It is committed with the data, so replayed batches can be detected."""

    stream: str
    batch_id: int

    def of(self, step: str) -> "Progress":
        """Return the progress marker for one step of a batch whose steps are committed separately."""
        return Progress(f"{self.stream}/{step}", self.batch_id)

    def up_to(self, folder_hour: datetime) -> "Progress":
        """Return the progress marker at `folder_hour` within a batch that is loaded in folder order."""
        microseconds = (folder_hour - datetime.min) // datetime.resolution
        return Progress(f"{self.stream}/folders", (self.batch_id << 64) + microseconds)


class TableChange(NamedTuple):
    """Rows to add to a table, replacing the listed parts. `label` is the prefix of the new part's name."""

    table: Table
    rows: DataFrame
    replaces: tuple[str, ...] = ()
    label: str = "load"


class StagedChange(NamedTuple):
    """A change that has been written but not committed, so it is not yet visible to readers."""

    table: Table
    adds: tuple[str, ...]
    replaces: tuple[str, ...]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of all tables, isolated from later commits."""

    warehouse: "Warehouse"
    scope: Sequence[str]
    version: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)

    def parts_of(self, table: Table) -> tuple[str, ...]:
        return tuple(self.parts.get(table.name, ()))

    def is_empty(self, *tables: Table) -> bool:
        return not any(map(self.parts_of, tables))

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the given batch has already been committed."""
        return (
            progress is not None
            and self.progress.get(progress.stream, -1) >= progress.batch_id
        )

    def read(self, *tables: Table) -> DataFrame:
        """Read one table, or the union of several by column name."""
        return union_all(
            self._read(table, self.parts_of(table)).drop("part") for table in tables
        )

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Filter a bucketed table to the keys in `keys_df`. Hash collisions may return additional keys.

        Only the key hashes of `keys_df` are shuffled. They are co-partitioned with the buckets for a semi join.
        """
        if self.is_empty(table):
            return self.read(table)
        folder = BucketedFolder(self.warehouse.spark, self.warehouse.location(table))
        history_df = folder.read(table.schema_in(self.scope), self.parts_of(table))
        hashes_df = (
            keys_df.select(_key_hash(table, self.scope))
            .distinct()
            .repartition(folder.buckets, KEY_HASH)
        )
        return history_df.join(hashes_df.hint("shuffle_hash"), KEY_HASH, "semi").drop(
            KEY_HASH
        )

    def replacing(self, table: Table, df: DataFrame) -> TableChange:
        """Build a change that replaces the table's rows in this snapshot with `df`, preserving later appends."""
        return TableChange(table, df, self.parts_of(table))

    def exchanging(
        self, table: Table, keys_df: DataFrame, df: DataFrame | None = None
    ) -> TableChange:
        """Build a change that deletes rows matching `keys_df` and inserts `df`, rewriting only affected parts.

        If the keys are small enough to broadcast, the table is scanned but not shuffled.
        """
        keys_df = broadcast_if_small(keys_df)
        matched_df = lookup(
            self._read(table, self.parts_of(table)), keys_df, keys_df.columns, "semi"
        )
        parts = tuple(
            row.part for row in matched_df.select("part").distinct().collect()
        )
        retained_df = lookup(
            self._read(table, parts), keys_df, keys_df.columns, "anti"
        ).drop("part")
        return TableChange(
            table,
            (
                retained_df
                if df is None
                else retained_df.union(df.select(*retained_df.columns))
            ),
            parts,
        )

    def _read(self, table: Table, parts: Sequence[str]) -> DataFrame:
        spark = self.warehouse.spark
        location = self.warehouse.location(table)
        schema = f"{table.schema_in(self.scope)}, part string"
        if not parts:
            return empty_frame(spark, schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", location)
            .parquet(*(f"{location}/part={p}" for p in parts))
        )
        return df.selectExpr(*table.columns_in(self.scope), "part")


class Warehouse:
    """The tables under one root directory.

    Args:
        root: The root directory. If omitted, an empty warehouse is created in the session's shared directory.
        scope: Columns prepended to every table's schema. With SITE_PARTITION_COLUMNS, each site has its own
            dimension members, facts and ledger, while all sites are loaded by the same Spark jobs. The scope
            is fixed by the first load and can be omitted afterwards.
        locations: Path overrides for storage areas outside the root, such as the vault. These are also
            fixed by the first load and persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        scope: Sequence[str] | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = (root or make_scratch_path(spark, "warehouse")).rstrip("/")
        self._written: set[str] = set()
        self._superseded: set[tuple[Table, str]] = set()
        self._versions = Folder(spark, f"{self.root}/_versions")
        area_uris = {
            area: Folder(spark, path).uri() for area, path in (locations or {}).items()
        }
        manifest = self._versions.last_match("*.json")
        self._last_seen = (
            self._snapshot_in(manifest)
            if manifest
            else Snapshot(self, scope or (), locations=area_uris)
        )
        self.scope, self._locations = (
            tuple(self._last_seen.scope),
            self._last_seen.locations,
        )
        if scope is not None and tuple(scope) != self.scope:
            raise ValueError(
                f"The warehouse in {self.root} has the scope {self.scope}, not {tuple(scope)}"
            )
        if not area_uris.items() <= self._locations.items():
            raise ValueError(
                f"The warehouse in {self.root} has the locations {self._locations}, not {area_uris}"
            )

    def location(self, table: Table) -> str:
        area_path = self._locations.get(table.area, f"{self.root}/{table.area}")
        return f"{area_path}/{table.name}"

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/_streams/{stream_name}"

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        snapshot = self._last_seen
        while self._versions.has(manifest := _version_filename(snapshot.version + 1)):
            snapshot = self._last_seen = self._snapshot_in(manifest)
        return snapshot

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def publish(
        self, *changes: TableChange, progress: Progress | None = None
    ) -> Snapshot:
        """Stage the changes, then commit them atomically."""
        return self.commit(self.write(*changes), progress)

    def write(self, *changes: TableChange) -> list[StagedChange]:
        """Stage the changes concurrently, without making them visible to readers."""
        return map_concurrently(self.spark, self._write, changes)

    def commit(
        self, staged: Sequence[StagedChange], progress: Progress | None = None
    ) -> Snapshot:
        """Commit staged changes on top of the latest snapshot, using optimistic concurrency control."""
        while True:
            latest = self.snapshot()
            parts = dict(latest.parts)
            for table, added, replaced in staged:
                current_parts = parts.get(table.name, [])
                if not set(replaced) <= set(current_parts):
                    raise ConcurrentWriteError(
                        f"{table.name} was replaced by another writer"
                    )
                parts[table.name] = [
                    part for part in current_parts if part not in replaced
                ] + list(added)
            batch_ids = (
                {**latest.progress, progress.stream: progress.batch_id}
                if progress
                else latest.progress
            )
            state = {
                "scope": self.scope,
                "version": latest.version + 1,
                "parts": parts,
                "progress": batch_ids,
            }
            state["locations"] = self._locations
            if self._versions.create_text(
                _version_filename(state["version"]), json.dumps(state)
            ):
                self._superseded.update(
                    (table, part) for table, _, replaced in staged for part in replaced
                )
                return Snapshot(self, **state)

    def discard_superseded(self, table: Table) -> list[str]:
        """Delete the parts of a table that this instance wrote and later replaced.

        Unreferenced parts written by other runs are not deleted; their paths are returned.
        """
        folder = Folder(self.spark, self.location(table))
        for part in [
            part
            for owner, part in list(self._superseded)
            if owner == table and part in self._written
        ]:
            folder.remove(f"part={part}")
            self._written.remove(part)
        current_parts = self.snapshot().parts_of(table)
        return [
            path
            for path in folder.matches("part=*")
            if path.rpartition("=")[2] not in current_parts
        ]

    def _snapshot_in(self, manifest: str) -> Snapshot:
        return Snapshot(self, **json.loads(self._versions.read_text(manifest)))

    def _write(self, change: TableChange) -> StagedChange:
        table = change.table
        part = f"{change.label}-{uuid.uuid4().hex}"
        observation = Observation()
        columns = table.columns_in(self.scope)
        df = change.rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
        if table.bucket_by:
            folder = BucketedFolder(self.spark, self.location(table))
            df = df.select("*", _key_hash(table, self.scope)).repartition(
                folder.buckets, KEY_HASH
            )
            folder.write(df.observe(observation, F.count("*").alias("rows")), part)
        else:
            if table.partition_by:
                # Rebalance to avoid small files while splitting partitions that are too large for one task.
                df = df.hint("rebalance", *table.partition_by)
            writer = df.observe(observation, F.count("*").alias("rows")).write
            writer.partitionBy(*table.partition_by).parquet(
                f"{self.location(table)}/part={part}"
            )
        if not observation.get["rows"]:
            Folder(self.spark, self.location(table)).remove(f"part={part}")
            return StagedChange(table, (), change.replaces)
        self._written.add(part)
        return StagedChange(table, (part,), change.replaces)


def _key_hash(table: Table, scope: Sequence[str]) -> Column:
    return F.xxhash64(*(scope if table.scoped else ()), table.bucket_by).alias(KEY_HASH)


def _version_filename(version: int) -> str:
    return f"{version:012d}.json"
