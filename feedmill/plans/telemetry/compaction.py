"""Compact the small vehicle Avro files from previous runs into Parquet partitioned by day."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    countDistinct,
    expr,
    lit,
    monotonically_increasing_id,
)

from feedmill.formats import Target
from feedmill.functions.times import parse_feed_timestamp, utc_date
from feedmill.operators.lookup import lookup_join
from feedmill.schemas import Field, Schema
from feedmill.schemas.telemetry import VEHICLE
from feedmill.sinks.datasets import dataset_writer, replace_folder
from feedmill.sources.datasets import read_avro, read_parquet
from feedmill.sources.listing import Paths, as_list
from feedmill.storage import Storage, require_named_path
from feedmill.workspace import cut_lineage

UNKNOWN_DAY = "unknown"


def compact_vehicle_files(
    spark: SparkSession,
    avro_datasets: Paths,
    output: str,
    target_file_bytes: int = 256 << 20,
    schema: Schema = VEHICLE,
) -> None:
    """Compact the files or folders in ``avro_datasets`` into ``output``, partitioned by UTC ``event_day``.

    Each day is split into enough files to stay within ``target_file_bytes``, estimated from the average
    source record size, with one task per file. The source is not modified. The result is written to a
    hidden staging folder and replaces ``output`` only once its daily row counts are verified
    against the source.
    """
    storage = Storage(spark)
    output = storage.qualified(require_named_path(output))
    event_day = coalesce(
        utc_date(parse_feed_timestamp(col("Timestamp"))).cast("string"),
        lit(UNKNOWN_DAY),
    )
    records = read_avro(spark, avro_datasets, schema).select(
        *(f.name for f in schema.members), event_day.alias("event_day")
    )

    day_stats_df = cut_lineage(
        records.groupBy("event_day").agg(count("*").alias("day_rows"))
    )
    row_count = day_stats_df.selectExpr("coalesce(sum(day_rows), 0)").first()[0]
    source_bytes = sum(map(storage.size, as_list(avro_datasets)))
    rows_per_file = max(1, target_file_bytes * row_count // max(source_bytes, 1))
    # The unpartitioned window is safe here: there is only one row per calendar day.
    day_stats_df = day_stats_df.withColumn(
        "files", ceil(col("day_rows") / rows_per_file)
    )
    day_stats_df = cut_lineage(
        day_stats_df.withColumn(
            "files_so_far", F.sum("files").over(Window.orderBy("event_day"))
        )
    )
    num_partitions = day_stats_df.selectExpr("coalesce(sum(files), 1)").first()[0]

    # Row IDs from a scan are stable across retries, and hashing them distributes identical records evenly too.
    indexed_df = records.withColumn("serial", monotonically_increasing_id())
    partition_id = expr("int(files_so_far - files + pmod(xxhash64(serial), files))")
    partitioned_df = lookup_join(
        indexed_df, day_stats_df, ["event_day"], spread_by="serial"
    ).repartitionById(num_partitions, partition_id)

    with storage.staging_folder(posixpath.dirname(output)) as staging:
        writer = dataset_writer(
            partitioned_df.select(*records.columns), Target("parquet", "SNAPPY")
        )
        writer.option("maxRecordsPerFile", rows_per_file).save(
            f"{staging}/rows", partitionBy="event_day"
        )
        written_counts_df = (
            read_compacted(spark, f"{staging}/rows", schema)
            .groupBy("event_day")
            .count()
        )
        if (
            mismatch := day_stats_df.join(written_counts_df, "event_day", "full")
            .filter("day_rows IS DISTINCT FROM count")
            .first()
        ):
            raise RuntimeError(
                f"The compacted rows of {mismatch.event_day} don't add up; nothing was published."
            )
        replace_folder(storage, f"{staging}/rows", output)


def read_compacted(
    spark: SparkSession, path: str, schema: Schema = VEHICLE
) -> DataFrame:
    return read_parquet(spark, path, schema.with_members(Field("event_day", "string")))


def summarise_days(compacted_df: DataFrame) -> DataFrame:
    """Return daily row, vehicle and file counts for a compacted dataset, with checksums over its nested fields."""
    vehicle_file_stats_df = compacted_df.groupBy(
        "event_day", "Vehicle_ID", expr("_metadata.file_name AS file")
    ).agg(
        count("*").alias("records"),
        F.sum("Engine_RPM").alias("rpm"),
        count("Diagnostic_Data.Component_Wear_Indicators").alias("diagnosed"),
        expr(
            "sum(coalesce(array_size(map_keys(Diagnostic_Data.Component_Wear_Indicators)), 0)) AS wear"
        ),
    )
    return vehicle_file_stats_df.groupBy("event_day").agg(
        F.sum("records").alias("row_count"),
        countDistinct("Vehicle_ID").alias("vehicle_count"),
        F.sum("rpm").alias("rpm_sum"),
        F.sum("diagnosed").alias("diagnostic_rows"),
        F.sum("wear").alias("wear_entries"),
        countDistinct("file").alias("file_count"),
    )
