"""Consume file notifications and load each referenced telemetry file into downstream tables exactly once."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from feedmill import file_tasks
from feedmill.file_tasks import for_each_file, map_files
from feedmill.messages import IMPLEMENT_TOPIC, VEHICLE_TOPIC, read_messages
from feedmill.operators.lookup import lookup_join
from feedmill.schemas import Schema
from feedmill.schemas.telemetry import IMPLEMENT, TELEMETRY_LINE, VEHICLE
from feedmill.sinks.datasets import replace_folder, write_parquet
from feedmill.sources.datasets import read_dataset, read_parquet
from feedmill.storage import FileOperations, Storage, require_path
from feedmill.streaming.batches import for_each_batch
from feedmill.workspace import Stage, scratch_tables, compute_task_count

# Spark's readers take their paths as a list, so a batch's files are loaded in chunks of this size.
_FILES_PER_LOAD = 10_000
_FILE_VALIDATION_SCHEMA = pa.schema(
    {"topic": pa.string(), "file_path": pa.string(), "problem": pa.string()}
)
_QUARANTINE_SCHEMA = "topic string, msg_key string, msg_value string, reason string"


@dataclass(frozen=True)
class TopicRoute:
    """Maps the files announced on a topic to the target table ``name``."""

    name: str
    topic: str
    file_format: str
    schema: Schema


VEHICLE_ROUTE = TopicRoute("vehicle", VEHICLE_TOPIC, "avro", VEHICLE)
IMPLEMENT_ROUTE = TopicRoute(
    "implement", IMPLEMENT_TOPIC, "parquet", TELEMETRY_LINE.pick(IMPLEMENT.name)
)


def start_file_loader(
    messages: DataFrame,
    source: str,
    folder: str,
    routes: Sequence[TopicRoute] = (VEHICLE_ROUTE, IMPLEMENT_ROUTE),
    every: str | None = None,
) -> StreamingQuery:
    """Append the records of each announced file to the Parquet table that its topic is routed to.

    Messages contain full paths, and only files under the ``source`` folder are loaded. Each path is loaded once,
    even with duplicate notifications. A message is quarantined if it is ``invalid``, or if its file is
    ``missing`` from that folder or ``unreadable``. Such a file is never partially loaded, and can be announced
    again once it is fixed. Messages on other topics are ignored.
    """
    storage = Storage(messages.sparkSession)
    source = storage.qualified(require_path(source, "source folder")).rstrip("/")
    folder = storage.qualified(require_path(folder, "stream folder"))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ledger = _LoadedFileLedger(source, f"{folder}/_loaded", batch_id)
        with scratch_tables(spark, "announced-files") as stage:
            batch_df = stage(batch_df)
            files_df = (
                batch_df.filter("kind = 'file'")
                .groupBy("file_path")
                .agg(F.max("topic").alias("topic"))
            )
            validation_df = _materialize_validation_results(
                map_files(
                    files_df,
                    [source, folder],
                    ledger.judge,
                    _FILE_VALIDATION_SCHEMA,
                    is_light=True,
                ),
                stage,
            )
            for route in routes:
                validation_df = _load_route_files(
                    validation_df, route, f"{folder}/{route.name}/batch={batch_id}"
                )
            for_each_file(
                validation_df.filter("problem IS NULL").select("file_path"),
                [folder],
                ledger.record,
                is_light=True,
            )

            joined_df = lookup_join(
                batch_df,
                validation_df.drop("topic"),
                ["file_path"],
                spread_by="msg_key",
                how="left",
            )
            reason_expr = "if(kind = 'file', problem, 'invalid') AS reason"
            rejected_df = joined_df.selectExpr(
                "topic", "msg_key", "msg_value", reason_expr
            ).filter("reason IS NOT NULL")
            write_parquet(rejected_df, f"{folder}/quarantine/batch={batch_id}")

    parsed_df = read_messages(
        messages.filter(col("topic").isin(*(route.topic for route in routes)))
    )
    parsed_df = parsed_df.select("topic", "msg_key", "msg_value", "kind", "file_path")
    return for_each_batch(parsed_df, folder, load_batch, every)


def read_loaded(spark: SparkSession, folder: str, route: TopicRoute) -> DataFrame:
    """Read the table that :func:`start_file_loader` writes for ``route``."""
    table_path = f"{folder}/{route.name}"
    return read_dataset(
        spark,
        [table_path] if Storage(spark).exists(table_path) else [],
        route.schema,
        "parquet",
    )


def read_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA).drop("batch")


def summarise_units(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each loaded vehicle and implement: row count, rows with diagnostics or nutrients, and maximum reading."""
    vehicles = read_loaded(spark, folder, VEHICLE_ROUTE).selectExpr(
        f"'{VEHICLE_ROUTE.name}' AS branch",
        "Vehicle_ID AS unit_id",
        "Diagnostic_Data IS NOT NULL AS has_detail",
        "bigint(Engine_RPM) AS reading",
    )
    nutrients_col = "Implement.Soil_Sensor_Data.Soil_Nutrient_Levels"
    implements = read_loaded(spark, folder, IMPLEMENT_ROUTE).selectExpr(
        f"'{IMPLEMENT_ROUTE.name}'",
        "Implement.Implement_ID",
        f"{nutrients_col} IS NOT NULL",
        f"{nutrients_col}.Nitrogen_ppm",
    )
    return (
        vehicles.union(implements)
        .groupBy("branch", "unit_id")
        .agg(
            count("*").alias("row_count"),
            count_if("has_detail").alias("detail_rows"),
            F.max("reading").alias("max_reading"),
        )
    )


@dataclass(frozen=True)
class _LoadedFileLedger:
    """Tracks each loaded path with a marker file named after its batch ID. A batch looks up only its own paths."""

    source: str
    folder: str
    batch_id: int

    def judge(self, files: FileOperations, path: str, topic: str) -> Iterator[tuple]:
        """Yield the validation result for ``path``, or nothing if another batch has already loaded it."""
        if files.exists(self._markers(path)) and not files.exists(
            f"{self._markers(path)}/{self.batch_id}"
        ):
            return
        is_in_source = path.startswith(f"{self.source}/") and ".." not in path.split(
            "/"
        )
        yield topic, path, None if is_in_source and files.is_file(path) else "missing"

    def record(self, files: FileOperations, path: str) -> None:
        files.write_bytes(f"{self._markers(path)}/{self.batch_id}", [])

    def _markers(self, path: str) -> str:
        digest = hashlib.sha256(path.encode()).hexdigest()
        return f"{self.folder}/{digest[:2]}/{digest}"


def _materialize_validation_results(
    validation_df: DataFrame, stage: Stage
) -> DataFrame:
    """Materialize the results so that reusing them doesn't revalidate files. Small local results stay on the driver.

    Other results are staged. Staging writes one file per core, so they are coalesced based on their row count.
    """
    if (
        validation_df.isLocal()
        and len(validation_df.take(file_tasks.FEW_FILES + 1)) <= file_tasks.FEW_FILES
    ):
        return validation_df
    staged_df = stage(validation_df)
    return staged_df.coalesce(
        compute_task_count(staged_df.sparkSession, staged_df.count(), _FILES_PER_LOAD)
    )


def _load_route_files(
    validation_df: DataFrame, route: TopicRoute, output: str
) -> DataFrame:
    """Overwrite ``output`` with the route's records and return ``validation_df`` with unreadable files flagged."""
    spark = validation_df.sparkSession
    storage = Storage(validation_df.sparkSession)
    valid_df = validation_df.filter(
        (col("topic") == route.topic) & col("problem").isNull()
    )
    # toLocalIterator starts one job per partition, even for rows that are already on the driver.
    valid_files = (
        valid_df.collect() if validation_df.isLocal() else valid_df.toLocalIterator()
    )
    load_ids, unreadable_paths = itertools.count(), []

    def load_or_bisect(paths: Sequence[str], staging_dir: str) -> None:
        try:
            read_dataset(spark, paths, route.schema, route.file_format).write.parquet(
                f"{staging_dir}/{next(load_ids)}"
            )
        except (Py4JJavaError, PySparkException) as exc:
            if "FAILED_READ_FILE" not in str(exc):
                raise
            if len(paths) == 1:
                unreadable_paths.extend(paths)
            else:
                load_or_bisect(paths[::2], staging_dir)
                load_or_bisect(paths[1::2], staging_dir)

    with storage.staging_folder(output.rpartition("/")[0]) as staging_dir:
        storage.make_folder(f"{staging_dir}/rows")
        for chunk in itertools.batched(valid_files, _FILES_PER_LOAD):
            load_or_bisect([row.file_path for row in chunk], f"{staging_dir}/rows")
        replace_folder(storage, f"{staging_dir}/rows", output)
    if not unreadable_paths:
        return validation_df
    is_unreadable = col("file_path").isin(unreadable_paths)
    return validation_df.withColumn(
        "problem", when(is_unreadable, "unreadable").otherwise(col("problem"))
    )
