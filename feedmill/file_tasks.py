"""List, copy and move files on the executors, driven by a DataFrame of task arguments.

Spark has no operator for this, so tasks access the file system through PyArrow. Small workloads,
and those on file systems that only the Hadoop client supports, run on the driver instead.
In either case a task may run twice, so all operations must be idempotent.
"""

from __future__ import annotations

import itertools
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill.storage import CHUNK_BYTES, FileEntry, Storage

FileTask = Callable[..., Iterable[tuple] | None]

# Starting Python workers on the executors takes longer than this many renames.
FEW_FILES = 256
_PARALLEL_CALLS = 16
_ROWS_PER_BATCH = 10_000
_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_NO_RESULT = pa.schema({"nothing": pa.bool_()})
# Maps PyArrow S3 options to the equivalent Hadoop S3A config keys.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


def map_files(
    items: DataFrame,
    roots: Iterable[str],
    task: FileTask,
    result_schema: pa.Schema,
    is_light: bool = False,
) -> DataFrame:
    """Call ``task(file_ops, *item)`` for each row of ``items`` and return the resulting rows.

    ``file_ops`` is a :class:`FileOperations`. All paths must be fully qualified and on the file systems of ``roots``.
    Set ``is_light`` for cheap operations, such as renames, to run up to ``FEW_FILES`` items on the driver.
    """
    spark = items.sparkSession
    if is_light and len(first_items := items.take(FEW_FILES + 1)) <= FEW_FILES:
        return _run_on_driver(spark, first_items, task, result_schema)
    if (file_ops := ArrowFiles.reaching(spark, roots)) is None:
        return _run_on_driver(spark, items.toLocalIterator(), task, result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for item in batch.to_pylist()
            for row in task(file_ops, *item.values()) or ()
        )
        return (
            _to_record_batch(row_batch, result_schema)
            for row_batch in itertools.batched(rows, _ROWS_PER_BATCH)
        )

    return items.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        process_partition, from_arrow_schema(result_schema)
    )


def for_each_file(
    items: DataFrame, roots: Iterable[str], task: FileTask, is_light: bool = False
) -> None:
    """Eagerly run :func:`map_files` for a task that returns no rows."""
    result_df = map_files(items, roots, task, _NO_RESULT, is_light)
    if not result_df.isLocal():
        result_df.write.save(format="noop", mode="append")


class ArrowFiles:
    """Executor-side :class:`FileOperations` for local disks, HDFS and S3-compatible stores, backed by PyArrow."""

    def __init__(self, filesystems: Mapping[tuple[str, str], fs.FileSystem]):
        self._systems = filesystems

    @classmethod
    def reaching(cls, spark: SparkSession, roots: Iterable[str]) -> ArrowFiles | None:
        """Open the file systems of the fully qualified ``roots``, or return None if PyArrow can't open them all."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        filesystems = {}
        for scheme, host in {_URI.fullmatch(root).groups("")[:2] for root in roots}:
            if scheme == "file":
                filesystems[scheme, host] = fs.LocalFileSystem()
            elif scheme == "s3a":
                options = {
                    option: hadoop_conf.get(f"fs.s3a.bucket.{host}.{key}")
                    or hadoop_conf.get(f"fs.s3a.{key}")
                    or None
                    for option, key in _S3_SETTINGS.items()
                }
                filesystems[scheme, host] = fs.S3FileSystem(**options)
            else:
                try:
                    filesystems[scheme, host] = fs.HadoopFileSystem(
                        f"{scheme}://{host}", port=0
                    )
                except OSError:
                    return None
        return cls(filesystems)

    def exists(self, path: str) -> bool:
        filesystem, fs_path = self._locate(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound

    def is_file(self, path: str) -> bool:
        filesystem, fs_path = self._locate(path)
        return filesystem.get_file_info(fs_path).is_file

    def entries(self, path: str) -> Iterator[FileEntry]:
        filesystem, fs_path = self._locate(path)
        if (info := filesystem.get_file_info(fs_path)).is_file:
            yield FileEntry(path, False, info.size, info.mtime)
            return
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if not (info.base_name.startswith(".") and info.extension == "crc"):
                yield FileEntry(
                    f"{path}/{info.base_name}", not info.is_file, info.size, info.mtime
                )

    def make_folder(self, path: str) -> None:
        filesystem, fs_path = self._locate(path)
        filesystem.create_dir(fs_path)

    def rename(self, source: str, target: str) -> None:
        (filesystem, source_path), (_, target_path) = self._locate(
            source
        ), self._locate(target)
        if (
            filesystem.type_name == "s3"
            and not filesystem.get_file_info(source_path).is_file
        ):
            for entry in list(self.entries(source)):
                self.rename(entry.path, f"{target}/{posixpath.basename(entry.path)}")
            return
        filesystem.move(source_path, target_path)
        # On local disks, move the .crc sidecar too: Hadoop rejects a file whose checksum doesn't match.
        if (
            filesystem.type_name == "local"
            and filesystem.get_file_info(_checksum_path(source_path)).is_file
        ):
            filesystem.move(_checksum_path(source_path), _checksum_path(target_path))

    def read_bytes(self, path: str, start: int, end: int) -> Iterator[bytes]:
        filesystem, fs_path = self._locate(path)
        with filesystem.open_input_file(fs_path) as file:
            for offset in range(start, end, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, end - offset), offset)

    def write_bytes(self, path: str, chunks: Iterable[bytes]) -> None:
        self.make_folder(posixpath.dirname(path))
        filesystem, fs_path = self._locate(path)
        with filesystem.open_output_stream(fs_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, uri_path = _URI.fullmatch(path).groups("")
        return self._systems[scheme, host], (
            host + uri_path if scheme == "s3a" else uri_path
        )


def _checksum_path(path: str) -> str:
    directory, file_name = posixpath.split(path)
    return f"{directory}/.{file_name}.crc"


def _run_on_driver(
    spark: SparkSession,
    items: Iterable[tuple],
    task: FileTask,
    result_schema: pa.Schema,
) -> DataFrame:
    file_ops, rows = Storage(spark), []
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        for batch in itertools.batched(items, FEW_FILES):
            rows.extend(
                itertools.chain.from_iterable(
                    pool.map(lambda item: list(task(file_ops, *item) or ()), batch)
                )
            )
    return spark.createDataFrame(pa.table(_to_record_batch(rows, result_schema)))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
