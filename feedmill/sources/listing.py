"""List input files, so that jobs can account for those that Spark's readers silently skip."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.file_tasks import map_files
from feedmill.storage import FileOperations, Storage
from feedmill.workspace import cut_lineage

Paths = str | Sequence[str]

# Internal files and folders that Spark, Hadoop and this library write alongside the data.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_checkpoint|_superseded|_staging-\w+|_.*\.(commit|draft)|.*\._COPYING_"
)
_LISTING_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def resolve_input_roots(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve paths or glob patterns to qualified file and folder paths. Each must have at least one match."""
    storage, roots = Storage(spark), set()
    for pattern in as_list(paths):
        if not (matches := storage.matches(pattern)):
            raise FileNotFoundError(f"There is no input at {pattern}.")
        roots.update(matches)
    return sorted(roots)


def list_inputs(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively list the files at or under ``paths``, including empty files but excluding markers and checksums.

    The columns are ``file_path``, ``size_bytes``, ``modified_at``, ``relative_path`` (from the input folder)
    and ``is_hidden``, which is true if Spark's readers skip the path because a name starts with ``_`` or a dot.
    """
    roots = resolve_input_roots(spark, paths)
    roots_df = spark.createDataFrame(pa.table({"root": pa.array(roots, pa.string())}))
    files = map_files(
        map_files(roots_df, roots, _list_children, _LISTING_SCHEMA),
        roots,
        _walk_files,
        _LISTING_SCHEMA,
    )
    return cut_lineage(
        files.drop("is_folder").withColumn(
            "is_hidden", col("relative_path").rlike("(^|/)[._]")
        )
    )


def require_unique_names(files: DataFrame, name_col: str) -> None:
    """Raise if input files have duplicate values in ``name_col``, which is used to name their outputs."""
    if duplicate := files.groupBy(name_col).count().filter("count > 1").first():
        raise ValueError(
            f"Several input files are named {duplicate[name_col]!r}, and their outputs would collide."
        )


def _list_children(
    files: FileOperations, path: str, prefix: str = ""
) -> Iterator[tuple]:
    for entry in files.entries(path):
        if not _INTERNAL_FILE_PATTERN.fullmatch(name := posixpath.basename(entry.path)):
            yield prefix + name, *entry


def _walk_files(
    files: FileOperations,
    relative_path: str,
    path: str,
    is_folder: bool,
    *metadata: object,
) -> Iterator[tuple]:
    if not is_folder:
        yield relative_path, path, is_folder, *metadata
        return
    for child in _list_children(files, path, f"{relative_path}/"):
        yield from _walk_files(files, *child)
