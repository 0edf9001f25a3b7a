"""Versioned output tables with atomic writes, readable by any Parquet reader.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode can leave
partial output behind. Here a job writes to a staging folder that readers ignore. A numbered JSON commit then
records what the write replaces, and only after that are old files retired and new files moved into place::

    table/part-*.parquet                    current data, optionally in partition folders
    table/_commits/0000000002.json
    table/_staged/0000000003-b27d4410/      an in-progress or abandoned write
    table/_retired/0000000002-5f0c9a1e/     files replaced by the named write

An interrupted job leaves the previous version intact, and a job can read the table it is overwriting. If a job
is interrupted during the renames, ``open_table`` returns the new version and the next write completes them.
Nothing is deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainline.functions.vectors import quoted
from grainline.sources import files
from grainline.sources.tables import create_local_df

logger = logging.getLogger(__name__)


class MicroBatch(NamedTuple):
    """Identifier of a stream's micro-batch. Tables use it to make replayed writes idempotent."""

    stream_id: str
    number: int


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by one column.

    Supports a single writer at a time: if two writers start from the same version, the second commit fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.file_format = file_format

    def exists(self) -> bool:
        return self._head()["version"] > 0

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        head = self._head()
        if not head["version"]:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(head["schema"])
        dfs = []
        for base_path, names in self._current(
            head, _partitions_to_strings(partitions)
        ).items():
            reader = (
                self.spark.read.format(head["format"])
                .schema(schema)
                .option("pathGlobFilter", "part-*")
            )
            if names and head["partition_by"]:
                dfs.append(
                    reader.option("basePath", base_path).load(
                        [f"{base_path}/{name}" for name in names]
                    )
                )
            elif names:
                dfs.append(reader.load(base_path))
        df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], schema)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def read_or(
        self, fallback_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table, or return ``fallback_df`` if it does not exist."""
        return self.read(partitions) if self.exists() else fallback_df

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        names = (
            name
            for entries in self._current(self._head(), None).values()
            for name in entries
        )
        return {name.partition("=")[2] for name in names if "=" in name}

    def is_partitioned_so(self) -> bool:
        """Return whether the stored table's partition column matches ``partition_by``."""
        return self._head()["partition_by"] == self.partition_by

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, None, None)

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        self._write(rows, [], batch)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, batch: MicroBatch | None = None
    ) -> None:
        """Remove the given partitions and add ``rows``. Existing files in other partitions are left untouched."""
        self._write(rows, _partitions_to_strings(partitions), batch)

    def compact(self) -> None:
        """Compact the small files written by a stream into fewer, larger files. Stop the stream first."""
        self._require_same_partitioning(self._head())
        self.replace(self.read().hint("rebalance", *filter(None, [self.partition_by])))

    def unused_folders(self) -> list[str]:
        """List the folders of replaced or abandoned writes, for cleanup by the owner's retention policy."""
        version = self._head()["version"]
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir, min_retained_version in (
                ("_retired", version + 1),
                ("_staged", version),
            )
            for name in files.list_names(self.spark, f"{self.path}/{subdir}")
            if name < f"{min_retained_version:010d}"
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _head(self) -> dict:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing the commit log."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if not version:
            return {
                "version": 0,
                "partition_by": self.partition_by,
                "write": "none",
                "batches": {},
            }
        return files.read_json(self.spark, self._commit_path(version))

    def _require_same_partitioning(self, head: dict) -> None:
        if head["partition_by"] != self.partition_by:
            raise ValueError(
                f"the table at {self.path} is partitioned by {head['partition_by']}"
            )

    def _staging(self, commit: dict) -> tuple[str, str, str]:
        """Return a write's staging path in each phase: initial, old files retired, and new files moved."""
        return tuple(
            f"{self.path}/_staged/{commit['write']}{suffix}"
            for suffix in ("", "-moving", "-done")
        )

    def _data_in(self, folder: str, partitions: list[str] | None = None) -> list[str]:
        """List the data files and partition folders in ``folder``, optionally restricted to the given partitions."""
        names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith("part-") or "=" in name
        ]
        partition_values = set(partitions or ())
        return [
            name
            for name in names
            if partitions is None or name.partition("=")[2] in partition_values
        ]

    def _current(
        self, head: dict, partitions: list[str] | None
    ) -> dict[str, list[str]]:
        """List committed data by folder, including any still in staging because the last write's renames are pending."""
        staged_dir, moving_dir, _ = self._staging(head)
        entries_by_dir = {
            folder: self._data_in(folder, partitions)
            for folder in (self.path, staged_dir, moving_dir)
        }
        if files.exists(self.spark, staged_dir):
            entries_by_dir[self.path] = sorted(
                set(entries_by_dir[self.path])
                - set(self._data_in(self.path, head["replaces"]))
            )
        return entries_by_dir

    def _settle(self, commit: dict) -> None:
        """Finalise a commit by applying its pending renames. Idempotent, so it can resume after an interruption."""
        staged_dir, moving_dir, done_dir = self._staging(commit)
        if files.exists(self.spark, staged_dir):
            for name in (
                self._data_in(self.path, commit["replaces"])
                if commit["replaces"] != []
                else []
            ):
                files.move(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self.path}/_retired/{commit['write']}/{name}",
                )
            files.move(self.spark, staged_dir, moving_dir)
        if files.exists(self.spark, moving_dir):
            for name in self._data_in(moving_dir):
                partition_exists = "=" in name and files.exists(
                    self.spark, f"{self.path}/{name}"
                )
                for rel_path in (
                    [f"{name}/{x}" for x in self._data_in(f"{moving_dir}/{name}")]
                    if partition_exists
                    else [name]
                ):
                    files.move(
                        self.spark,
                        f"{moving_dir}/{rel_path}",
                        f"{self.path}/{rel_path}",
                    )
            files.move(self.spark, moving_dir, done_dir)

    def _write(
        self,
        rows: DataFrame,
        replaced_partitions: list[str] | None,
        batch: MicroBatch | None,
    ) -> None:
        """Commit ``rows``, overwriting ``replaced_partitions``, or the whole table if that is None."""
        head = self._head()
        self._settle(head)
        if batch and head["batches"].get(batch.stream_id, -1) >= batch.number:
            return
        if not head["version"] and files.matches_any_glob(
            self.spark, self.path, ["*.parquet", "part-*", "*=*"]
        ):
            raise ValueError(
                f"{self.path} holds plain Parquet files, which a table there would hide"
            )
        if replaced_partitions is not None:
            self._require_same_partitioning(head)
        version = head["version"] + 1
        commit = {
            "version": version,
            "format": self.file_format,
            "partition_by": self.partition_by,
            "write": f"{version:010d}-{uuid.uuid4().hex[:8]}",
            "replaces": replaced_partitions,
            "batches": head["batches"] | dict([batch] if batch else []),
            "schema": rows.schema.jsonValue(),
        }
        rows.write.save(
            self._staging(commit)[0],
            format=self.file_format,
            partitionBy=self.partition_by,
        )
        files.write_json(self.spark, self._commit_path(version), commit, replace=False)
        self._settle(commit)
        logger.info("wrote version %d of %s", version, self.path)


def _partitions_to_strings(partitions: Iterable | None) -> list[str] | None:
    return None if partitions is None else sorted(map(str, partitions))


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def _is_versioned(spark: SparkSession, path: str) -> bool:
    """Detect a versioned table even before its first commit, so a partial write is never read as plain Parquet."""
    return files.matches_any_glob(spark, path, ("_commits", "_staged"))


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a versioned table, a Parquet file, or a flat or partitioned Parquet folder."""
    if files.is_file(spark, path):
        return path.endswith(".parquet")
    return _is_versioned(spark, path) or files.matches_any_glob(
        spark, path, ("*.parquet", "*=*/*.parquet")
    )


def open_table(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read an input given as a DataFrame, a versioned table, a Parquet file or a folder of Parquet files.

    Schemas within a folder are merged by column name, with nulls for missing columns. Non-Parquet files are ignored.
    """
    if isinstance(source, DataFrame):
        return source
    if not files.exists(spark, source):
        raise FileNotFoundError(source)
    if not is_table(spark, source):
        raise ValueError(
            f"{source} is neither a Parquet file nor a folder with Parquet files"
        )
    if _is_versioned(spark, source):
        return VersionedTable(spark, source).read()
    return spark.read.parquet(source, mergeSchema=True, pathGlobFilter="*.parquet")
