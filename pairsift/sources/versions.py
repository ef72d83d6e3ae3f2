"""Versioned Parquet tables with atomic multi-table commits."""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairsift.filesystem import Location
from pairsift.plans.joins import null_safe_join, union_all
from pairsift.plans.limits import broadcast_bytes
from pairsift.plans.staging import Staged, measure
from pairsift.sources.text import literal_path, overwrite_writer

# Compact a table once it has more parts than this.
MAX_PARTS = 8


@dataclass
class _TableMetadata:
    """Manifest entry for one table.

    `parts` lists the data directories, oldest first. `key_bytes` holds the size of the key columns
    in each part after the first.
    """

    schema: dict
    key: list[str]
    partition_by: list[str]
    parts: list[str] = field(default_factory=list)
    key_bytes: list[int] = field(default_factory=list)


class VersionedTables:
    """A single-writer store of versioned tables under one root directory.

    Writes go to numbered directories that the current version does not reference, and become
    visible to other readers when :meth:`commit` records them in a manifest. If a job fails before
    committing, the last version remains readable. Unreferenced directories are reused, so old
    versions do not accumulate: version N stays readable until writes for version N + 2 begin.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        manifest = self._latest_manifest()
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        self._reserved = self._parts_in_use()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        return self._combine(self._table(name), first=0)

    def read_keys(self, name: str, keys: Staged) -> DataFrame:
        """Return the rows of a keyed table that match `keys`, without shuffling other rows."""
        table = self._table(name)
        part_dfs = [
            null_safe_join(
                self._read_part(table, part), keys.join_side(), table.key, "semi"
            )
            for part in table.parts
        ]
        return _drop_superseded_rows(
            part_dfs, table.key, [keys.n_bytes] * len(part_dfs)
        )

    def start_over(self) -> None:
        """Reset the tables and notes so that the next version starts empty."""
        self._tables, self.notes = {}, {}

    def next_part(self, name: str) -> str:
        """Return the directory for the table's next write, relative to the root."""
        part_dirs = (f"{name}/{index}" for index in count())
        return next(
            part_dir for part_dir in part_dirs if part_dir not in self._reserved
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or overwrite a table."""
        table = _TableMetadata(rows.schema.jsonValue(), list(key), list(partition_by))
        self._add_part(table, rows, name)
        self._tables[name] = table

    def merge(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> None:
        """Upsert `rows`, replacing all stored rows with the same `key`, or append if unkeyed.

        This is merge-on-read: only the new rows are written, and readers combine the parts.
        """
        if name not in self:
            self.replace(name, rows, key)
            return
        table = self._tables[name]
        self._add_part(table, rows, name)
        if len(table.parts) > MAX_PARTS:
            self._compact(table, name)

    def set_aside(self, name: str, origin: str) -> None:
        """Write a completion marker for an uncommitted table built from `origin`."""
        table = self._tables[name]
        self._receipt(table.parts[0], origin).publish_text(json.dumps(asdict(table)))

    def take_over(self, name: str, origin: str) -> bool:
        """Recover a table that an interrupted job built from the same `origin`, if one exists."""
        marker = self._receipt(self.next_part(name), origin)
        if marker.exists():
            self._tables[name] = _TableMetadata(**json.loads(marker.read_text()))
            self._reserved.update(self._tables[name].parts)
        return name in self

    def commit(self, **notes: Any) -> None:
        """Publish all writes since the last commit, with `notes` as commit metadata."""
        self._require_latest()
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": self.version + 1, "notes": self.notes, "tables": tables}
        self._manifest(self.version + 1).write_text(json.dumps(manifest))
        self.version += 1
        self._reserved = self._parts_in_use()

    def obsolete(self) -> list[str]:
        """List the directories unreferenced by the current version. Later writes reuse them."""
        parts = {
            f"{name}/{part}"
            for name in self._tables
            for part in (self.root / name).names()
        }
        return [f"{self.root.path}/{part}" for part in sorted(parts - self._reserved)]

    def _manifest(self, version: int) -> Location:
        """Return the manifest location. Two files alternate so one stays valid during a write."""
        return self.root / f"_manifest-{version % 2}.json"

    def _latest_manifest(self) -> dict:
        manifests = [{"version": -1, "notes": {}, "tables": {}}]
        for file in filter(Location.exists, map(self._manifest, range(2))):
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(file.read_text()))
        return max(manifests, key=lambda manifest: manifest["version"])

    def _require_latest(self) -> None:
        if self._latest_manifest()["version"] != self.version:
            raise FileExistsError(f"{self.root.path} has been changed by another job")

    def _parts_in_use(self) -> set[str]:
        return {part for table in self._tables.values() for part in table.parts}

    def _receipt(self, part: str, origin: str) -> Location:
        return self.root / part / f"_for-{self.version + 1}-from-{origin}"

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise FileNotFoundError(
                f"{self.root.path} holds no finished table {name!r}"
            )
        return self._tables[name]

    def _add_part(self, table: _TableMetadata, rows: DataFrame, name: str) -> None:
        self._require_latest()
        part = self.next_part(name)
        schema = StructType.fromJson(table.schema)
        conformed_df = rows.selectExpr(
            *(f"cast(`{f.name}` AS {f.dataType.simpleString()})" for f in schema)
        )
        path = f"{self.root.path}/{part}"
        overwrite_writer(conformed_df, path).partitionBy(*table.partition_by).parquet(
            path
        )
        self._reserved.add(part)
        if table.key and table.parts:
            table.key_bytes.append(
                measure(self._read_part(table, part).select(*table.key)).n_bytes
            )
        table.parts.append(part)

    def _read_part(self, table: _TableMetadata, part: str) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        path = literal_path(f"{self.root.path}/{part}")
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _combine(self, table: _TableMetadata, first: int) -> DataFrame:
        part_dfs = [self._read_part(table, part) for part in table.parts[first:]]
        if not table.key:
            return union_all(part_dfs)
        return _drop_superseded_rows(part_dfs, table.key, table.key_bytes[first:])

    def _compact(self, table: _TableMetadata, name: str) -> None:
        """Compact the newest parts, adding an older one only once they total at least its size."""
        part_sizes = [(self.root / part).n_bytes() for part in table.parts]
        first = len(part_sizes) - 2
        while first > 0 and part_sizes[first - 1] <= sum(part_sizes[first:]):
            first -= 1
        compacted_df = self._combine(table, first)
        del table.parts[first:], table.key_bytes[max(first - 1, 0) :]
        self._add_part(table, compacted_df, name)


def _drop_superseded_rows(
    parts: list[DataFrame], key: list[str], key_bytes: list[int]
) -> DataFrame:
    """Union the parts, dropping rows whose key appears in a later part.

    `key_bytes` gives an upper bound on the size of the keys in each part after the first.
    """
    current_dfs = []
    for index, part_df in enumerate(parts[:-1]):
        newer_keys = union_all(
            [newer_df.select(*key) for newer_df in parts[index + 1 :]]
        )
        can_broadcast = sum(key_bytes[index:]) <= broadcast_bytes(part_df.sparkSession)
        newer_keys = newer_keys.hint("broadcast" if can_broadcast else "merge")
        current_dfs.append(null_safe_join(part_df, newer_keys, key, "anti"))
    return union_all([*current_dfs, parts[-1]])
