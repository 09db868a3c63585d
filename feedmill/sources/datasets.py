"""Read stored Avro, Parquet and text datasets and list their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from feedmill.formats import AVRO_SOURCE
from feedmill.functions.sql_text import percent_decode
from feedmill.schemas import Schema, to_avro
from feedmill.session import preferred_setting
from feedmill.storage import escape_glob

# SQL expression for a row's source file path, decoded because Spark returns it percent-encoded.
SOURCE_PATH = percent_decode("_metadata.file_path")

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": True}


class PathPattern(str):
    """A glob pattern. The readers in this module treat all other paths as literals."""


def read_avro(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    partitions: str = "",
) -> DataFrame:
    """Read Avro datasets with ``schema`` as the reader schema, resolving older writer schemas against it.

    ``partitions`` declares the partition columns as DDL, e.g. ``"day date"``. If it is empty, all
    subdirectories are read recursively, without partition discovery.
    """
    reader = spark.read.format(AVRO_SOURCE).schema(
        ", ".join(filter(None, [schema.spark_columns(), partitions]))
    )
    return _load(
        spark,
        reader.options(avroSchema=to_avro(schema), recursiveFileLookup=not partitions),
        paths,
    )


def read_parquet(
    spark: SparkSession, paths: str | Sequence[str], schema: Schema | StructType | str
) -> DataFrame:
    """Read Parquet datasets with an explicit schema, so datasets with no files can still be loaded."""
    spark_schema = schema.spark_columns() if isinstance(schema, Schema) else schema
    return _load(spark, spark.read.format("parquet").schema(spark_schema), paths)


def read_dataset(
    spark: SparkSession, paths: str | Sequence[str], schema: Schema, file_format: str
) -> DataFrame:
    """Recursively read all files at or under ``paths`` as ``file_format``, without partition discovery."""
    if file_format == "avro":
        return read_avro(spark, paths, schema)
    return _load(
        spark,
        spark.read.format("parquet")
        .schema(schema.spark_columns())
        .options(**_RECURSIVE_LOOKUP_OPTIONS),
        paths,
    )


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text datasets into a single ``line`` column, using LF as the only line separator."""
    return _load(
        spark,
        spark.read.format("text").schema("line string").option("lineSep", "\n"),
        paths,
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for data files under ``paths`` without opening them."""
    files = _load(
        spark,
        spark.read.format("binaryFile").options(**_RECURSIVE_LOOKUP_OPTIONS),
        paths,
    )
    return files.selectExpr(
        "path AS file_path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def _load(
    spark: SparkSession, reader: DataFrameReader, paths: str | Sequence[str]
) -> DataFrame:
    """Load ``paths`` with one file listing task per core.

    Spark defaults to one task per directory, whose overhead exceeds the cost of the listing itself.
    """
    paths = [paths] if isinstance(paths, str) else paths
    with preferred_setting(
        spark, _LISTING_PARALLELISM_CONF, str(spark.sparkContext.defaultParallelism)
    ):
        return reader.load(
            [
                str(path) if isinstance(path, PathPattern) else escape_glob(path)
                for path in paths
            ]
        )
