"""Write multiple individually named datasets in a single Spark write.

Writing each dataset separately would launch one job per input file. Instead, a single partitioned
write goes to a hidden staging directory, and tasks then rename each completed partition to its final
path. Dataset names stay in a DataFrame throughout. Readers never see a partial dataset, and a failed
publish leaves the previous version in place.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, md5

from feedmill.file_tasks import for_each_file
from feedmill.functions.sql_text import percent_decode
from feedmill.sources.datasets import SOURCE_PATH
from feedmill.storage import (
    FileOperations,
    Storage,
    replace_with_backup,
    require_path,
    new_superseded_path,
)

SLOT_COLUMN = "dataset_slot"

# Characters that are unsafe in a directory name, plus a leading "." or "_", which Spark treats as hidden.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[%/\\:*?\[\]{}\x00-\x1f]")
# Readers would try to decompress an uncompressed file with one of these extensions.
_COMPRESSION_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def slot(name: Column) -> Column:
    """Return a dataset's staging partition key: a hash of its name, so it needs no escaping."""
    return md5(name).alias(SLOT_COLUMN)


def staged_path(staging_dir: Column, name: Column) -> Column:
    """Return the partition path of dataset ``name`` for a write to ``staging_dir`` partitioned by :func:`slot`."""
    return concat(staging_dir, lit(f"/{SLOT_COLUMN}="), slot(name))


def entry_name(name: str) -> str:
    """Escape ``name`` for use as a path segment. Names come from data, so this must prevent path traversal."""
    if not name:
        raise ValueError("A dataset needs a name.")
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def single_file_or_folder(files: FileOperations, directory: str) -> str:
    """Return the path of the only file in ``directory``, or ``directory`` itself if it contains several."""
    first, *others = files.entries(directory)
    return directory if others else first.path


class NamedDatasets:
    """Manages the named datasets in an output directory.

    Replaced or removed datasets are backed up under ``_superseded``, where they are hidden from
    readers of the directory and can be restored.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._storage = Storage(spark)
        self.folder = self._storage.qualified(
            require_path(output_dir, "output folder")
        ).rstrip("/")

    def name_of(self, path_expr: str = SOURCE_PATH) -> Column:
        """Extract the dataset name from a file path SQL expression, which defaults to the row's source file."""
        depth = len(re.split("/+", self.folder))
        return expr(
            percent_decode(
                f"regexp_extract({path_expr}, '^(?:[^/]+/+){{{depth}}}([^/]+)')"
            )
        )

    def write_texts(self, writer: DataFrameWriter, names: DataFrame) -> None:
        """Write lines with a :func:`slot` column to the datasets listed in the single column of ``names``.

        A dataset written by a single task is published as a file instead of a single-file directory.
        """
        names, name = names.toDF("name"), col("name")
        with self._storage.staging_folder(self.folder) as staging_dir:
            writer.partitionBy(SLOT_COLUMN).text(f"{staging_dir}/rows")
            self.publish(
                names.select(name, staged_path(lit(f"{staging_dir}/rows"), name)),
                plain_files=True,
            )

    def publish(self, datasets: DataFrame, plain_files: bool = False) -> None:
        """Move staged datasets to their final paths. The columns of ``datasets`` are, in order:

        1. The dataset name.
        2. The staged directory, or null to remove the dataset.
        3. Optionally, a template directory copied into it first, so an empty dataset still has a schema.
        """
        output_dir = self.folder
        backup_dir = new_superseded_path(self.folder)

        def publish_dataset(
            files: FileOperations,
            name: str,
            staged: str | None,
            template: str | None = None,
        ) -> None:
            for entry in files.entries(template) if template else ():
                target_path = f"{staged}/{posixpath.basename(entry.path)}"
                files.write_bytes(
                    target_path, files.read_bytes(entry.path, 0, entry.size_bytes)
                )
            if staged and not any(files.entries(staged)):
                return
            if plain_files and not name.lower().endswith(_COMPRESSION_SUFFIXES):
                staged = single_file_or_folder(files, staged)
            replace_with_backup(
                files,
                staged,
                f"{output_dir}/{entry_name(name)}",
                f"{backup_dir}/{entry_name(name)}",
            )

        for_each_file(datasets, [output_dir], publish_dataset, is_light=True)
