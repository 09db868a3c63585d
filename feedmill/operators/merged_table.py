"""A Parquet table with one row per key, maintained incrementally by batch upserts."""

from __future__ import annotations

import bisect
import json
import posixpath
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from feedmill.sources.datasets import read_parquet
from feedmill.storage import Storage, require_path


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per key. ``rules`` maps each non-key column to ``sum``, ``min`` or ``max``."""
    return df.groupBy(*keys).agg(
        *(expr(f"{agg_func}({name}) AS {name}") for name, agg_func in rules.items())
    )


class MergedTable:
    """A single-writer table that supports upserts on plain Parquet.

    The table is the result of :func:`aggregate_by_key` over all batches. The aggregates are associative, so
    batch order and boundaries don't matter, and partial aggregation reduces a hot key to one row per task
    before the shuffle. For last-write-wins, use ``max`` of a struct whose first field is a timestamp.

    An upsert does not read existing rows. It appends the aggregated batch as a *segment* and commits it
    with a small marker file; a merge that fails before writing the marker has no effect. Whenever
    ``fan_in`` segments accumulate at one level, they are compacted into one segment at the next, so
    both read and write amplification grow only logarithmically with the number of batches.

    A writer deletes its own obsolete segments. Those from earlier writers are left in place and
    listed by :meth:`outdated_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rules: Mapping[str, str],
        fan_in: int = 16,
    ):
        if fan_in < 2:
            raise ValueError("A compaction needs two segments at least.")
        self._spark, self._storage = spark, Storage(spark)
        self._path = require_path(path, "table path")
        self._keys = list(keys)
        self._rules = dict(rules)
        self._fan_in = fan_in
        self._retired: list[str] = []

    def merge(self, batch_id: str | int, batch_df: DataFrame) -> None:
        """Upsert ``batch_df`` into the table. Does nothing if ``batch_id`` has already been merged."""
        version, last_commit = self._last_commit()
        if str(batch_id) == last_commit.get("batch") or self._storage.exists(
            self._batch_marker(batch_id)
        ):
            return
        updates_df = aggregate_by_key(batch_df, self._keys, self._rules)
        segments, retired = {
            **last_commit.get("segments", {}),
            self._new_segment(updates_df): 0,
        }, []
        level = 0
        while (
            len(
                level_segments := [name for name in segments if segments[name] == level]
            )
            >= self._fan_in
        ):
            level, retired = level + 1, retired + level_segments
            segments[
                self._new_segment(self._combined(level_segments, updates_df.schema))
            ] = level
        segments = {name: segments[name] for name in segments if name not in retired}

        if last_commit:
            self._storage.write_bytes(self._batch_marker(last_commit["batch"]), [])
        commit = {
            "batch": str(batch_id),
            "schema": updates_df.schema.jsonValue(),
            "segments": segments,
        }
        self._storage.write_marker(self._commit_path(version + 1), json.dumps(commit))
        self._storage.remove_own_folders(map(self._segment_path, self._retired))
        self._retired = retired

    def read(self) -> DataFrame:
        """Return the current snapshot, which remains readable through one more merge."""
        _, last_commit = self._last_commit()
        if not last_commit:
            raise FileNotFoundError(f"No batch has been merged into {self._path}.")
        return self._combined(
            list(last_commit["segments"]), StructType.fromJson(last_commit["schema"])
        )

    def outdated_folders(self) -> list[str]:
        """Return the paths of segments not referenced by the latest commit."""
        live_segments = self._last_commit()[1].get("segments", {})
        stored_segments = self._storage.names(f"{self._path}/segments")
        return [
            self._segment_path(name)
            for name in stored_segments
            if name not in live_segments
        ]

    def _last_commit(self) -> tuple[int, dict]:
        """Return the version and metadata of the latest commit.

        Versions are contiguous from 1, so a binary search finds it without a directory listing.
        """

        def is_unused(version: int) -> bool:
            return not self._storage.exists(self._commit_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(range(1, upper_bound), True, key=is_unused)
        return version, (
            json.loads(self._storage.read_marker(self._commit_path(version)))
            if version
            else {}
        )

    def _new_segment(self, df: DataFrame) -> str:
        folder = self._storage.make_new_folder(f"{self._path}/segments", "segment")
        df.write.parquet(f"{folder}/rows")
        return posixpath.basename(folder)

    def _combined(self, segments: Sequence[str], schema: StructType) -> DataFrame:
        df = read_parquet(
            self._spark,
            [f"{self._segment_path(name)}/rows" for name in segments],
            schema,
        )
        return (
            df if len(segments) == 1 else aggregate_by_key(df, self._keys, self._rules)
        )

    def _segment_path(self, name: str) -> str:
        return f"{self._path}/segments/{name}"

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:010d}"

    def _batch_marker(self, batch_id: str | int) -> str:
        return f"{self._path}/batches/batch-{quote(str(batch_id), safe='')}"
