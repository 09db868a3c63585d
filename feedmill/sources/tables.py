"""Read the landing tables, each a Parquet file or folder named ``<table>.parquet`` under a common folder."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession

from feedmill.schemas import Field
from feedmill.schemas.telemetry import DIAGNOSTICS, FLAT_READINGS, IMPLEMENT, VEHICLE
from feedmill.storage import Storage, escape_glob

# Spark's minimum split size for a scan, although this much compressed text takes seconds to parse.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def _record_column_ddl(field: Field) -> str:
    """Return a field's DDL in ``telemetry_records``, with lowercase names and floats widened to doubles."""
    if field.kind == "record":
        return f"{field.name.lower()} struct<{', '.join(map(_record_column_ddl, field.members))}>"
    return f"{field.name.lower()} {'double' if field.kind == 'float' else field.spark_type()}"


_RECORD_FIELDS = (
    VEHICLE.member("GPS_Coordinates"),
    *FLAT_READINGS,
    DIAGNOSTICS.without("Component_Wear_Indicators"),
    IMPLEMENT,
)
_MESSAGES_SCHEMA = "msg_offset bigint, topic string, partition_no int, sent_at timestamp, msg_key string, msg_value string"

TABLE_SCHEMAS = {
    "telemetry_lines": (
        "line_id bigint, file_name string, line_no bigint, received_at timestamp, sender_id string, line string"
    ),
    "engagement_lines": "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string",
    "quake_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "telemetry_records": (
        f"record_id bigint, vehicle_id string, recorded_at timestamp, {', '.join(map(_record_column_ddl, _RECORD_FIELDS))}"
    ),
    "quake_reports": (
        "report_id bigint, issued_at timestamp, utc_date string, profundity string, magnitude string, "
        "local_date string, local_hour string, place string, latitude string, longitude string"
    ),
    "output_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "notifications": _MESSAGES_SCHEMA,
    "notification_archive": _MESSAGES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(escape_glob(_path(tables_dir, name)))


def read_repartitioned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small to use every core."""
    return _repartition_if_small(read_table(spark, tables_dir, name), tables_dir, name)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream a table's files, oldest first, repartitioning as in :func:`read_repartitioned`."""
    # The streaming source rejects a single file path, but accepts a glob that matches only that file.
    pattern = f"{escape_glob(tables_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return _repartition_if_small(reader.parquet(pattern), tables_dir, name)


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def _repartition_if_small(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    path = _path(tables_dir, name)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = list(itertools.islice(Storage(df.sparkSession).file_sizes(path), num_cores))
    num_splits = sum(math.ceil(size / _MIN_SPLIT_BYTES) for size in sizes)
    num_tasks = min(num_cores, math.ceil(sum(sizes) / _MIN_BYTES_PER_TASK))
    return (
        df.repartition(num_tasks, df.columns[0])
        if len(sizes) < num_cores and 0 < 2 * num_splits <= num_tasks
        else df
    )
