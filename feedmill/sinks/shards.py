"""Sharded datasets, with files named ``<dataset>-NNNNN-of-MMMMM.<format>`` so a listing reveals missing shards.

New rows are written to a hidden staging directory and committed by writing a marker file. Only then
are the old shards backed up and the new files renamed. Readers that find the marker use the new files,
whether staged or renamed, so an interrupted write exposes either all old rows or all new rows.

Appended data, such as streaming micro-batches or replayed lines, is stored as separate datasets under
the ``<dataset>`` directory, so files already announced to consumers are never renamed.
"""

from __future__ import annotations

import json
import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedmill.file_tasks import for_each_file
from feedmill.formats import Target
from feedmill.schemas import Schema
from feedmill.sinks.datasets import dataset_writer
from feedmill.sources.datasets import read_dataset
from feedmill.storage import (
    FileOperations,
    Storage,
    escape_glob,
    require_named_path,
    new_superseded_path,
)

# Limited by the five-digit shard number. This also bounds the size of every file list in this module.
MAX_SHARDS = 99_999

_SHARD_NUMBER_PATTERN = "[0-9]" * 5


class ShardedDataset:
    """A dataset whose shards share the prefix ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, target: Target, schema: Schema):
        self._spark = spark
        self._target = target
        self._schema = schema
        self._storage = Storage(spark)
        self.path = self._storage.qualified(require_named_path(path))
        self._folder, self._name = posixpath.split(self.path)
        self._commit = f"{self._folder}/_{self._name}.commit"

    def addition(self, label: str | None) -> ShardedDataset:
        """Return the sub-dataset for data appended under ``label``, or this dataset if ``label`` is None."""
        if label is None:
            return self
        return ShardedDataset(
            self._spark, f"{self.path}/{label}/{self._name}", self._target, self._schema
        )

    def write(self, rows: DataFrame, keep_earlier: bool = False) -> None:
        """Overwrite the dataset and any appended data with ``rows``, writing at least one shard.

        If ``keep_earlier`` is set, skip the write when the dataset has already been committed.
        """
        self._finish_commit()
        if keep_earlier and self._shards():
            return
        staging_dir = self._storage.make_new_folder(self._folder, "_staging")
        try:
            dataset_writer(rows.coalesce(MAX_SHARDS), self._target, self._schema).save(
                f"{staging_dir}/rows"
            )
            parts = self._storage.matches(f"{escape_glob(staging_dir)}/rows/part-*")
            self._storage.write_marker(
                self._commit, json.dumps({"staging": staging_dir, "parts": parts})
            )
        except BaseException:
            self._storage.remove_own_folders([staging_dir])
            raise
        self._finish_commit()

    def files(self) -> list[str]:
        """List the dataset's data files, excluding appended data."""
        commit = self._open_commit()
        if commit is None:
            return self._shards()
        pending_parts = self._waiting(commit)
        return (
            pending_parts
            if pending_parts == commit["parts"]
            else self._shards() + pending_parts
        )

    def read(self) -> DataFrame:
        """Read the dataset, including appended data."""
        commit = self._open_commit()
        has_appended_data = commit is None and self._storage.exists(self.path)
        paths = self.files() + [self.path] * has_appended_data
        return read_dataset(self._spark, paths, self._schema, self._target.file_format)

    def _shards(self) -> list[str]:
        return self._storage.matches(
            f"{escape_glob(self.path)}-{_SHARD_NUMBER_PATTERN}-of-{_SHARD_NUMBER_PATTERN}.{self._target.file_format}"
        )

    def _open_commit(self) -> dict | None:
        return (
            json.loads(self._storage.read_marker(self._commit))
            if self._storage.exists(self._commit)
            else None
        )

    def _waiting(self, commit: dict) -> list[str]:
        return self._storage.matches(f"{escape_glob(commit['staging'])}/rows/part-*")

    def _finish_commit(self) -> None:
        """Complete any pending commit. Until its first file is renamed, all shards belong to the previous version."""
        if (commit := self._open_commit()) is None:
            return
        parts = commit["parts"]
        pending_parts = self._waiting(commit)
        if pending_parts == parts and (
            old_paths := self._shards() + self._storage.matches(escape_glob(self.path))
        ):
            backup_dir = new_superseded_path(self._folder)
            self._storage.make_folder(backup_dir)
            self._rename_all(
                {path: f"{backup_dir}/{posixpath.basename(path)}" for path in old_paths}
            )
        suffix = f"-of-{len(parts):05d}.{self._target.file_format}"
        shard_paths = {
            part: f"{self.path}-{index:05d}{suffix}" for index, part in enumerate(parts)
        }
        self._rename_all({part: shard_paths[part] for part in pending_parts})
        self._storage.rename(self._commit, f"{commit['staging']}/finished")
        self._storage.remove_own_folders([commit["staging"]])

    def _rename_all(self, path_map: dict[str, str]) -> None:
        if path_map:
            renames = self._spark.createDataFrame(
                pa.table({"source": list(path_map), "target": list(path_map.values())})
            )
            for_each_file(renames, [self.path], _rename_if_exists, is_light=True)


def _rename_if_exists(files: FileOperations, source: str, target: str) -> None:
    if files.exists(source):
        files.rename(source, target)
