"""Storage for intermediate results that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedmill.session import preferred_setting
from feedmill.sinks.datasets import store_table
from feedmill.storage import Storage

Stage = Callable[[DataFrame], DataFrame]

_MIN_ROWS_PER_TASK = 500
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions fall back to a session-scoped temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc._jsc.isLocal():
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = Storage(spark).make_scratch_folder(
            tempfile.gettempdir(), "feedmill"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory for one run, kept until the application ends."""
    shared_dir = get_shared_folder(spark)
    return Storage(spark).make_scratch_folder(shared_dir, f"feedmill-{label}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint, computing it once.

    Spark still uses the original plan's size estimate, which can be far too low. To avoid an
    unintended broadcast, join the result through ``lookup_join`` or with a ``merge`` hint.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` to Parquet, which suits wide rows better than a checkpoint."""
    return _stage(df, f"{create_run_folder(df.sparkSession, label)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like :func:`stage_table` whose tables are deleted when the context exits."""
    shared_dir = get_shared_folder(spark)
    table_ids = itertools.count()
    with Storage(spark).staging_folder(shared_dir, f"feedmill-{label}") as staging_dir:
        yield lambda df: _stage(df, f"{staging_dir}/{next(table_ids)}")


def _stage(df: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not needed once the table is written, but would otherwise remain until garbage collection.
    with preferred_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store_table(df, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it when the context exits."""
    # Without this, a small shuffled DataFrame keeps all its shuffle partitions and writes one file for each.
    with preferred_setting(
        df.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int = 2_000_000
) -> int:
    """Return the task count: one per core given enough rows, and more if needed to respect ``max_rows_per_task``."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(usable_cores, row_count // max_rows_per_task + 1)
