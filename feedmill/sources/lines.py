"""Read text files with one row per line, the raw input format of every job.

Folders are read recursively. Spark's readers skip names that start with ``_`` or a dot, and empty
files produce no rows; :func:`feedmill.sources.listing.list_inputs` lists both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from feedmill.operators.lookup import lookup_join
from feedmill.session import preferred_setting
from feedmill.sources.datasets import SOURCE_PATH
from feedmill.sources.listing import Paths, as_list, require_unique_names
from feedmill.workspace import cut_lineage, stage_table

_LINE_COLUMNS = (
    f"{SOURCE_PATH} AS file_name",
    "_metadata.file_modification_time AS received_at",
    "value AS line",
)
# The default depends on the number of executors, so file split boundaries do too.
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class NumberedLines(NamedTuple):
    """All ``lines`` of the input files, and their ``first_lines`` only, both with the landing table schema."""

    lines: DataFrame
    first_lines: DataFrame


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``file_name`` (the full path), ``received_at`` and ``line`` for each line of the UTF-8 files."""
    return spark.read.text(as_list(paths), recursiveFileLookup=True).selectExpr(
        *_LINE_COLUMNS
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the lines of files arriving in ``folder``, with the same schema as :func:`read_lines`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def short_name(path: Column) -> Column:
    """Return a file's base name. Spark part files keep their parent folder, which is needed to distinguish them."""
    base_name = substring_index(path, "/", -1)
    return when(
        base_name.rlike(r"\Apart-[0-9]"), substring_index(path, "/", -2)
    ).otherwise(base_name)


@contextmanager
def numbered_lines(
    spark: SparkSession,
    paths: Paths,
    short_names: bool = False,
    line_separator: str | None = None,
) -> Iterator[NumberedLines]:
    """Yield numbered lines for order-sensitive jobs, read directly from the files inside the ``with`` block.

    The columns are ``line_id``, ``file_name``, ``line_no`` (1-based), ``received_at`` and ``line``. The name is
    the full path or, with ``short_names``, the :func:`short_name`, which must then be unique. Each ID is
    a hash of the file name plus the line number, so it is stable regardless of which other files are read.

    Large files are read in parallel splits. A first pass counts the lines per split; a line's number is its
    position in its split plus the line count of all preceding splits. This avoids shuffling or materializing lines.
    """
    raw_df = spark.read.text(
        as_list(paths), lineSep=line_separator, recursiveFileLookup=True
    ).selectExpr(
        "monotonically_increasing_id() AS serial",
        "_metadata.file_block_start AS split_start",
        *_LINE_COLUMNS,
    )
    file_name = short_name(col("file_name")) if short_names else col("file_name")
    split_key = xxhash64("file_name", "split_start").alias("split")

    def select_landing_columns(df: DataFrame) -> DataFrame:
        line_id = shiftrightunsigned(xxhash64(file_name), 2) + col("line_no")
        return df.select(
            line_id.alias("line_id"),
            file_name.alias("file_name"),
            "line_no",
            "received_at",
            "line",
        )

    with preferred_setting(
        spark, _MIN_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)
    ):
        splits_df = raw_df.groupBy("file_name", "split_start", "received_at").agg(
            F.min("serial").alias("first_serial"),
            count("*").alias("lines"),
            expr("min_by(if(split_start = 0, line, NULL), serial) AS line"),
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        splits_df = cut_lineage(
            splits_df.withColumn("line_no", cumulative_lines - col("lines") + 1)
        )
        first_lines = select_landing_columns(splits_df.filter("line_no = 1"))
        if short_names:
            require_unique_names(first_lines, "file_name")
        offsets_df = splits_df.select(
            split_key, expr("line_no - first_serial AS shift")
        )
        lines = lookup_join(
            raw_df.select("*", split_key), offsets_df, ["split"], spread_by="serial"
        )
        yield NumberedLines(
            select_landing_columns(lines.withColumn("line_no", expr("serial + shift"))),
            first_lines,
        )


def create_landing_table(
    spark: SparkSession, paths: Paths, short_names: bool = False
) -> DataFrame:
    """Materialize the files' :func:`numbered_lines` as a table that lasts for the lifetime of the application."""
    with numbered_lines(spark, paths, short_names) as numbered:
        return stage_table(numbered.lines, "landing")
