"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import itertools
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_tables_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=_row_sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a small tolerance."""
    assert actual.columns == (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def evaluate_column(
    spark: SparkSession, column: Column, inputs: Iterable[str | None]
) -> dict:
    """Map each input string to the result of evaluating ``column``, an expression over the ``text`` column."""
    return dict(
        spark.createDataFrame([(text,) for text in inputs], "text string")
        .select("text", column)
        .collect()
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield row counts for the block's jobs, populated on exit: ``read`` (from files or caches) and ``shuffled``."""
    metrics = Counter()
    tag = uuid.uuid4().hex
    scala_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    scala_context.listenerBus().waitUntilEmpty()
    tracker = scala_context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage for job in jobs for stage in job.stageIds()}:
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, including those of any streaming query it starts."""
    tag = uuid.uuid4().hex
    scala_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    scala_context.listenerBus().waitUntilEmpty()
    return len(scala_context.statusTracker().getJobIdsForTag(tag))


@contextmanager
def failing_once(
    target: object, attribute: str, after_calls: int = 0
) -> Iterator[None]:
    """Patch a function to raise once, after ``after_calls`` calls, to simulate an interrupted job."""
    original, calls = getattr(target, attribute), []

    def fail_or_delegate(*args: object, **kwargs: object) -> object:
        calls.append(attribute)
        if len(calls) == after_calls + 1:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(target, attribute, fail_or_delegate):
        yield
    assert len(calls) > after_calls


def read_avro_header(dataset_path: str | Path) -> tuple[str, dict]:
    """Read the codec and the field types, keyed by name, from the header of one of the dataset's Avro files."""
    shards = Path(dataset_path).parent.glob(f"{Path(dataset_path).name}-*.avro")
    stream = io.BytesIO(
        next(
            itertools.chain(shards, Path(dataset_path).rglob("[!._]*.avro"))
        ).read_bytes()
    )
    assert stream.read(4) == b"Obj\x01"

    def read_varint() -> int:
        value = shift = 0
        while (byte := stream.read(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return (value | byte << shift) >> 1

    metadata = {
        stream.read(read_varint()).decode(): stream.read(read_varint()).decode()
        for _ in range(read_varint())
    }
    fields = json.loads(metadata["avro.schema"])["fields"]
    return metadata.get("avro.codec", "null"), {
        field["name"]: field["type"] for field in fields
    }


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    ranks = scores.rank(na_option="top")[is_positive]
    num_positives = is_positive.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, k: int = 4
) -> None:
    """Assert that ``distances`` are to the assigned centroids and inertia is at most 10% above baseline k-means."""

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_baseline_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), k, replace=False
        )
        for _ in range(40):
            assignments = compute_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
        return (compute_distances(centroids).min(axis=1) ** 2).sum()

    assert set(labels) == set(range(k))
    centroid_distances = compute_distances(
        np.array([points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)])
    )
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), labels], atol=1e-8
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (distances**2).sum() <= 1.1 * min(map(compute_baseline_inertia, range(10)))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (v is not None, repr(v) if isinstance(v, (list, dict)) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return [
        (is_not_null, type(value).__name__, value)
        for is_not_null, value in non_float_keys
    ], repr(row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
