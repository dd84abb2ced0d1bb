"""Writable tables stored as plain Parquet directories, with atomic multi-table commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.filesystem import (
    to_absolute_path,
    count_files,
    escape_glob,
    move_folder,
    publish_text,
    read_text,
)
from motorpool.operators.joins import in_list, union_by_name
from motorpool.schema import DECLARED_COLUMNS, TABLES, ddl
from motorpool.session import run_concurrently
from motorpool.sources.database import DATABASE_PREFIX, Database
from motorpool.sources.months import MONTH_COLUMNS, with_unbounded_months, with_months
from motorpool.sources.tables import Export, Tables

# Tiered compaction: when this many trailing parts each contain the same number of appends, they
# are merged into one. This keeps a stream's part count logarithmic and write amplification low.
_PARTS_PER_MERGE = 16

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Patch(NamedTuple):
    """A copy-on-write change to a few rows of a table that rewrites only the affected files.

    Attributes:
        keys: Distinct primary keys of the stored rows to update or delete.
        apply: Takes a superset of the affected rows and returns the replacement for all of them.
        into: Optional table to append the deleted rows to.
    """

    keys: DataFrame
    apply: Callable[[DataFrame], DataFrame]
    into: str | None = None

    @classmethod
    def removing(cls, keys: DataFrame, *inserts: DataFrame) -> Patch:
        """Build a patch that deletes the rows matching ``keys`` and optionally inserts new rows."""

        def apply(df: DataFrame) -> DataFrame:
            return union_by_name(
                [df.join(keys, keys.columns, "left_anti"), *inserts]
            ).select(df.columns)

        return cls(keys, apply)

    @classmethod
    def moving(cls, keys: DataFrame, target_table: str) -> Patch:
        """Build a patch that moves rows from a rental table to ``target_table``.

        The target must be partitioned by the last column of ``keys``, which must not be null.
        """
        return cls(keys, cls.removing(keys.drop(keys.columns[-1])).apply, target_table)


def open_source(spark: SparkSession, address: str) -> Tables:
    """Open the database, store or export at ``address``."""
    if address.startswith(DATABASE_PREFIX):
        return Database(spark, address.removeprefix(DATABASE_PREFIX))
    return (
        Store(spark, address)
        if _count_commits(spark, address)
        else Export(spark, address)
    )


def _count_commits(spark: SparkSession, folder: str) -> int:
    return count_files(spark, f"{folder}/commits", "*.json")


class Store(Tables):
    """A directory of writable tables backed by a commit log.

    Every write creates a new *part*, the directory ``tables/<name>/<id>``. A part becomes visible
    only when a numbered manifest in ``commits`` lists it, so an interrupted job changes nothing,
    and a DataFrame always reads the snapshot it was created from. Files are never deleted; a commit
    only marks those replaced by a patch as retired. A store supports one writer at a time; a
    concurrent writer fails on commit.

    A table that has never been written is read from ``base``, and is copied from there on the first
    append. ``base`` is never modified, and its address is saved in the commit log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: Tables | None = None
    ) -> None:
        self.address = to_absolute_path(spark, folder)
        self.version = _count_commits(spark, folder)
        self._state = {"base": None, "reset_at": 0, "tables": {}, "progress": {}}
        if self.version:
            self._state = json.loads(read_text(spark, self._commit_file(self.version)))
        if base is None and self._state["base"]:
            base = open_source(spark, self._state["base"])
        elif base is not None and base.address not in (None, self.address):
            self._state["base"] = base.address
        super().__init__(spark, base=base)

    def holds(self, name: str) -> bool:
        """Return whether the table has been written to this store."""
        return name in self._state["tables"]

    def has_done(self, job: str, batch: int = 0) -> bool:
        """Return whether ``job`` has committed this batch or a later one."""
        return self._state["progress"].get(job, -1) >= batch

    def is_current(self, name: str) -> bool:
        sources = self._state["tables"].get(name, {}).get("sources")
        return bool(sources) and sources == {
            source: self.revision(source) for source in sources
        }

    def revision(self, name: str) -> str | None:
        if not self.holds(name):
            return super().revision(name)
        return self._state["tables"][name]["parts"][-1]["id"]

    def by_month(self, name: str) -> DataFrame:
        if not self.holds(name):
            return super().by_month(name)
        if self._folder_columns(name) != MONTH_COLUMNS:
            return with_unbounded_months(self[name])
        return self._scan(name, self._state["tables"][name]["parts"])

    def checkpoint_folder(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this store."""
        return f"{self.address}/checkpoints/{self._state['reset_at']}/{job}"

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        job: str | None = None,
        batch: int = 0,
        split_by: Mapping[str, str] | None = None,
        patch: Mapping[str, Patch] | None = None,
        by_month: Collection[str] = (),
        derived: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        """Append to, replace and patch tables in one atomic commit.

        Args:
            job: Job name to record with the commit, for :meth:`has_done`.
            batch: Batch ID to record for ``job``, if it commits more than once.
            split_by: Partition column for each new table.
            by_month: Replaced tables to partition by month from this commit onward.
            derived: Maps written tables to their source tables, for :meth:`is_current`.
        """
        old_state = self._state
        self._state = old_state | {
            "split_by": old_state.get("split_by", {}) | dict(split_by or {}),
            "by_month": sorted({*old_state.get("by_month", ()), *by_month}),
        }
        writes = {
            name: partial(self._append, name, rows)
            for name, rows in (append or {}).items()
        }
        writes |= {
            name: partial(self._write, name, rows)
            for name, rows in (replace or {}).items()
        }
        patch_writes = [
            partial(self._patch, name, change) for name, change in (patch or {}).items()
        ]
        try:
            results = run_concurrently(self.spark, [*writes.values(), *patch_writes])
            new_entries = dict(zip(writes, results))
            for entries in results[len(writes) :]:
                new_entries |= entries
            self._state["tables"] = old_state["tables"] | new_entries
            for name, sources in (derived or {}).items():
                new_entries[name]["sources"] = {
                    source: self.revision(source) for source in sources
                }
            self._publish(
                progress=old_state["progress"] | ({job: batch} if job else {})
            )
        except BaseException:
            self._state = old_state
            raise

    def reset(self, tables: Mapping[str, DataFrame]) -> None:
        """Drop all tables and job progress, and reinitialize the store from ``tables``."""
        writes = [partial(self._write, name, rows) for name, rows in tables.items()]
        new_entries = dict(zip(tables, run_concurrently(self.spark, writes)))
        self._publish(
            tables=new_entries, progress={}, split_by={}, reset_at=self.version + 1
        )

    def _append(self, name: str, rows: DataFrame, gather: bool = True) -> dict:
        if self.holds(name):
            return self._extend(
                name, self._state["tables"][name]["parts"], rows, gather
            )
        if name in DECLARED_COLUMNS:
            rows = self[name].unionByName(rows, allowMissingColumns=True)
        return self._write(name, rows, gather=gather)

    def _patch(self, name: str, patch: Patch) -> dict[str, dict]:
        """Rewrite the files containing the keys, or the whole table if most would be retired."""
        key = list(TABLES[name].key) if name in TABLES else patch.keys.columns
        if not self.holds(name):
            return self._rewrite(name, patch, key)
        parts = self._state["tables"][name]["parts"]
        stored = self._scan(name, parts, with_file=True)
        affected = stored.join(patch.keys, key, "left_semi")
        files = sorted(file for [file] in affected.select("_file").distinct().collect())
        if 2 * len([*files, *_get_retired_files(parts)]) > len(stored.inputFiles()):
            return self._rewrite(name, patch, key)
        old_rows = stored.where(in_list("_file", files) if files else "false").select(
            self[name].columns
        )
        updated_parts = [
            part
            | {
                "retired": _get_retired_files([part])
                + [f for f in files if f.startswith(part["id"])]
            }
            for part in parts
        ]
        entry = self._extend(
            name, updated_parts, patch.apply(old_rows).sortWithinPartitions(*key)
        )
        return {name: entry} | self._take_in(old_rows, patch, key)

    def _take_in(
        self, rows: DataFrame, patch: Patch, key: list[str]
    ) -> dict[str, dict]:
        if not patch.into:
            return {}
        return {patch.into: self._append(patch.into, rows.join(patch.keys, key))}

    def _rewrite(self, name: str, patch: Patch, key: list[str]) -> dict[str, dict]:
        """Apply a patch by rewriting the whole table.

        Moved and retained rows share one join and one write. The retained rows land in the null
        partition, whose directory becomes the new part of the source table.
        """
        rows = self[name]
        if not patch.into or self._folder_columns(name):
            return {name: self._write(name, patch.apply(rows))} | self._take_in(
                rows, patch, key
            )
        target_entry = self._append(
            patch.into, rows.join(patch.keys, key, "left"), gather=False
        )
        folder = self._part_folder(patch.into, target_entry["parts"][-1])
        null_partition = f"{self._folder_columns(patch.into)[0]}={_NULL_PARTITION}"
        if not count_files(self.spark, folder, null_partition):
            return {name: self._write(name, rows.limit(0)), patch.into: target_entry}
        part = {"id": uuid.uuid4().hex, "appends": 0}
        move_folder(
            self.spark, f"{folder}/{null_partition}", self._part_folder(name, part)
        )
        return {name: {"schema": ddl(name), "parts": [part]}, patch.into: target_entry}

    def _extend(
        self, name: str, parts: list[dict], rows: DataFrame, gather: bool = True
    ) -> dict:
        retained_parts, n_appends, tail_size = parts, 1, _PARTS_PER_MERGE - 1
        while [part["appends"] for part in retained_parts[-tail_size:]] == [
            n_appends
        ] * tail_size:
            retained_parts, n_appends = (
                retained_parts[:-tail_size],
                n_appends * _PARTS_PER_MERGE,
            )
        if parts_to_compact := parts[len(retained_parts) :]:
            existing_rows = self._read_parts(name, parts_to_compact)
            rows = existing_rows.unionByName(rows, allowMissingColumns=True).hint(
                "rebalance"
            )
        entry = self._write(name, rows, n_appends, gather or bool(parts_to_compact))
        return entry | {"parts": retained_parts + entry["parts"]}

    def _write(
        self, name: str, rows: DataFrame, n_appends: int = 0, gather: bool = True
    ) -> dict:
        """Write a new part and return a manifest entry that lists only that part.

        Args:
            gather: Rebalance by the partition columns to avoid writing many small files.
        """
        part = {"id": uuid.uuid4().hex, "appends": n_appends}
        schema = ddl(name) if name in DECLARED_COLUMNS else rows.schema.toDDL()
        if partition_cols := self._folder_columns(name):
            if partition_cols == MONTH_COLUMNS:
                rows = with_months(rows, name)
            if gather:
                rows = rows.hint("rebalance", *partition_cols)
            rows = rows.sortWithinPartitions(*partition_cols, rows.columns[0])
        rows.write.partitionBy(*partition_cols).parquet(self._part_folder(name, part))
        return {"schema": schema, "parts": [part]}

    def _publish(self, **changes: object) -> None:
        state = self._state | changes
        publish_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(state, indent=1)
        )
        self._state = state
        self.version += 1
        self._frames.clear()

    def _read(self, name: str) -> DataFrame:
        if not self.holds(name):
            return super()._read(name)
        return self._read_parts(name, self._state["tables"][name]["parts"])

    def _read_parts(self, name: str, parts: list[dict]) -> DataFrame:
        hidden_cols = (
            MONTH_COLUMNS if self._folder_columns(name) == MONTH_COLUMNS else []
        )
        return self._scan(name, parts).drop(*hidden_cols)

    def _scan(self, name: str, parts: list[dict], with_file: bool = False) -> DataFrame:
        """Read parts with their partition columns and, optionally, ``_file`` for file pruning.

        Spark spreads a table's estimated size across its metadata columns too, even unused ones.
        A narrow table is then underestimated several times over and gets broadcast, so metadata
        columns are read only when needed.
        """
        folders = [escape_glob(self._part_folder(name, part)) for part in parts]
        schema = self._state["tables"][name]["schema"]
        partition_cols = self._folder_columns(name)
        if partition_cols == MONTH_COLUMNS:
            schema += "".join(f", {column} int" for column in partition_cols)
        reader = self.spark.read.schema(schema)
        scans = (
            map(reader.parquet, folders)
            if partition_cols
            else [reader.parquet(*folders)]
        )
        retired_files = _get_retired_files(parts)
        if not (with_file or retired_files):
            return union_by_name(scans)
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 - len(partition_cols)
        )
        rows = union_by_name(scan.withColumn("_file", relative_path) for scan in scans)
        rows = rows.where(~in_list("_file", retired_files)) if retired_files else rows
        return rows if with_file else rows.drop("_file")

    def _folder_columns(self, name: str) -> list[str]:
        if name in self._state.get("by_month", ()):
            return MONTH_COLUMNS
        return [column] if (column := self._state.get("split_by", {}).get(name)) else []

    def _part_folder(self, name: str, part: dict) -> str:
        return f"{self.address}/tables/{name}/{part['id']}"

    def _commit_file(self, version: int) -> str:
        return f"{self.address}/commits/{version:010d}.json"


def _get_retired_files(parts: list[dict]) -> list[str]:
    return [file for part in parts for file in part.get("retired", ())]
