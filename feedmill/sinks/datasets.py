"""Writers for Avro, Parquet and JSON Lines datasets, producing one file per task.

Each write overwrites its path, so rerunning a job never duplicates rows. Spark's overwrite mode
would delete the path before writing any data. Instead, these writers stage the new dataset next to
the existing one, then swap it in and back up the previous contents under ``_superseded``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from feedmill.formats import AVRO_SOURCE, Target
from feedmill.functions.sql_text import quote_name
from feedmill.schemas import Schema, to_avro
from feedmill.session import preferred_setting
from feedmill.storage import (
    Storage,
    escape_glob,
    replace_with_backup,
    require_named_path,
    new_superseded_path,
)

# Resumed jobs detect completed writes by the _SUCCESS marker, which may be disabled in the cluster config.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def dataset_writer(
    rows: DataFrame, target: Target, schema: Schema | None = None
) -> DataFrameWriter:
    """Return a writer for the ``target`` format. Avro files embed ``schema`` with its logical types and nullability."""
    writer = rows.write.option("compression", target.spark_codec).option(
        _SUCCESS_MARKER_CONF, True
    )
    if target.file_format == "parquet":
        return writer.format("parquet")
    writer = writer.format(AVRO_SOURCE)
    return writer.option("avroSchema", to_avro(schema)) if schema else writer


def write_dataset(
    rows: DataFrame,
    path: str,
    target: Target,
    schema: Schema | None = None,
    partition_by: str | None = None,
) -> None:
    writer = dataset_writer(rows, target, schema)
    _overwrite_dataset(
        rows.sparkSession,
        writer.partitionBy(partition_by) if partition_by else writer,
        path,
    )


def write_avro(
    rows: DataFrame,
    path: str,
    schema: Schema,
    codec: str,
    partition_by: str | None = None,
) -> None:
    write_dataset(rows, path, Target("avro", codec), schema, partition_by)


def write_parquet(
    rows: DataFrame, path: str, codec: str = "SNAPPY", partition_by: str | None = None
) -> None:
    write_dataset(rows, path, Target("parquet", codec), partition_by=partition_by)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and return a DataFrame that reads them back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text files."""
    _overwrite_dataset(
        lines.sparkSession, lines.select("line").write.format("text"), path
    )


@contextmanager
def with_times_of_day(rows: DataFrame, schema: Schema) -> Iterator[DataFrame]:
    """Yield ``rows`` with the time fields of ``schema`` converted from integers to ``TIME``.

    The Parquet write must run inside the context, where the ``TIME`` type is enabled.
    """
    time_columns = {
        field.name: expr(
            f"TIME '00:00:00' + INTERVAL 1 MILLISECOND * {quote_name(field.name)}"
        )
        for field in schema.members
        if field.kind == "time"
    }
    with preferred_setting(rows.sparkSession, "spark.sql.timeType.enabled", "true"):
        yield rows.withColumns(time_columns)


def replace_folder(storage: Storage, source_dir: str, path: str) -> None:
    """Move ``source_dir`` to ``path``, backing up any existing contents to a sibling ``_superseded`` directory."""
    parent, name = posixpath.split(storage.qualified(path))
    replace_with_backup(
        storage, source_dir, path, f"{new_superseded_path(parent)}/{name}"
    )


def _overwrite_dataset(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    path = require_named_path(path)
    storage = Storage(spark)
    if not storage.exists(path):
        writer.save(path)
        return
    with storage.staging_folder(
        posixpath.dirname(storage.qualified(path))
    ) as staging_dir:
        writer.save(f"{staging_dir}/rows")
        replace_folder(storage, f"{staging_dir}/rows", path)
