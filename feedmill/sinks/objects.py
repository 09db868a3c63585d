"""Upload files byte for byte to an object store bucket.

An object written by multiple tasks is stored as a directory of numbered part files. Objects are
staged before publishing, so a failed upload raises without leaving a partial object. Both upload
functions read the output back and return each ``object_name`` with its ``line_count`` and ``size_bytes``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from feedmill.file_tasks import for_each_file, map_files
from feedmill.sinks.named import (
    SLOT_COLUMN,
    NamedDatasets,
    entry_name,
    single_file_or_folder,
    slot,
    staged_path,
)
from feedmill.sources.listing import (
    Paths,
    resolve_input_roots,
    list_inputs,
    require_unique_names,
)
from feedmill.storage import (
    FileOperations,
    Storage,
    replace_with_backup,
    require_path,
    new_superseded_path,
)
from feedmill.workspace import cut_lineage

_FILE_PARTS_SCHEMA = pa.schema(
    {"name": pa.string(), "path": pa.string(), "size_bytes": pa.int64()}
)
_COUNTS_SCHEMA = pa.schema(
    {"name": pa.string(), "line_count": pa.int64(), "size_bytes": pa.int64()}
)


def resolve_bucket_path(spark: SparkSession, address: str, bucket: str) -> str:
    """Return the path of ``bucket`` in the object store at ``address``.

    An ``http`` or ``https`` address is configured as the bucket's S3-compatible endpoint and accessed
    with the session's Hadoop S3A settings. Any other address is treated as a directory that emulates
    an object store, with one subdirectory per bucket.
    """
    address = require_path(address, "store address")
    bucket = require_path(bucket, "bucket name")
    if not address.startswith(("http://", "https://")):
        return f"{address}/{bucket}"
    spark.conf.set(f"fs.s3a.bucket.{bucket}.endpoint", address)
    spark.conf.set(f"fs.s3a.bucket.{bucket}.path.style.access", "true")
    return f"s3a://{bucket}"


def upload_files(
    spark: SparkSession,
    paths: Paths,
    address: str,
    bucket: str,
    piece_bytes: int = 4 << 30,
) -> DataFrame:
    """Upload each file using its relative path as the object key, overwriting any existing object.

    Executors copy the raw bytes regardless of file name or content, and only names are shuffled.
    Files larger than ``piece_bytes`` are split into parts of that size.
    """
    bucket_path = NamedDatasets(
        spark, resolve_bucket_path(spark, address, bucket)
    ).folder
    inputs = list_inputs(spark, paths)
    backup_dir = new_superseded_path(bucket_path)
    require_unique_names(inputs, "relative_path")

    def copy_part(
        files: FileOperations, source: str, size: int, staged: str, part: int
    ) -> None:
        start = part * piece_bytes
        end = min((part + 1) * piece_bytes, size)
        part_path = f"{staged}/part-{part:05d}"
        files.write_bytes(part_path, files.read_bytes(source, start, end))
        if next(files.entries(part_path)).size_bytes != end - start:
            raise OSError(f"{source} was not stored in full.")

    def publish_object(files: FileOperations, name: str, staged: str) -> None:
        if any(files.entries(staged)):
            files.make_folder(posixpath.dirname(f"{bucket_path}/{name}"))
            replace_with_backup(
                files,
                single_file_or_folder(files, staged),
                f"{bucket_path}/{name}",
                f"{backup_dir}/{name}",
            )

    with Storage(spark).staging_folder(bucket_path) as staging_dir:
        staged = staged_path(lit(staging_dir), col("relative_path"))
        part = expr(
            f"explode(sequence(0L, greatest(size_bytes - 1, 0) DIV {int(piece_bytes)}))"
        )
        file_parts = inputs.select("file_path", "size_bytes", staged, part)
        for_each_file(
            file_parts, [bucket_path, *resolve_input_roots(spark, paths)], copy_part
        )
        for_each_file(
            inputs.select("relative_path", staged), [bucket_path], publish_object
        )
    return _read_object_stats(inputs.select("relative_path"), bucket, bucket_path, str)


def upload_lines(lines: DataFrame, address: str, bucket: str) -> DataFrame:
    """Upload a landing table's raw lines as one object per source file name, preserving line order."""
    objects = NamedDatasets(
        lines.sparkSession, resolve_bucket_path(lines.sparkSession, address, bucket)
    )
    names = cut_lineage(lines.select("file_name").distinct())
    sort_keys = (SLOT_COLUMN, "line_no", "line_id")
    sorted_lines = (
        lines.select("*", slot(col("file_name")))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    objects.write_texts(sorted_lines.select(SLOT_COLUMN, "line").write, names)
    return _read_object_stats(names, bucket, objects.folder, entry_name)


def _read_object_stats(
    names: DataFrame, bucket: str, bucket_path: str, to_key: Callable[[str], str]
) -> DataFrame:
    def list_parts(files: FileOperations, name: str) -> Iterator[tuple]:
        return (
            (name, entry.path, entry.size_bytes)
            for entry in files.entries(f"{bucket_path}/{to_key(name)}")
        )

    def count_lines(
        files: FileOperations, name: str, path: str, size: int
    ) -> Iterator[tuple]:
        yield name, sum(
            chunk.count(b"\n") for chunk in files.read_bytes(path, 0, size)
        ), size

    counts = map_files(
        map_files(names, [bucket_path], list_parts, _FILE_PARTS_SCHEMA, is_light=True),
        [bucket_path],
        count_lines,
        _COUNTS_SCHEMA,
    )
    return counts.groupBy(concat(lit(f"{bucket}/"), "name").alias("object_name")).agg(
        F.sum("line_count").alias("line_count"), F.sum("size_bytes").alias("size_bytes")
    )
