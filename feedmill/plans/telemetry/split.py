"""Split telemetry lines into vehicle records (Avro) and implement records (Parquet)."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, collect_set, count, expr

from feedmill.formats import Target
from feedmill.functions.times import as_utc
from feedmill.messages import IMPLEMENT_TOPIC, VEHICLE_TOPIC, build_file_messages
from feedmill.operators.lookup import lookup_join
from feedmill.plans.telemetry.lines import KEY_FIELDS, judge_lines
from feedmill.schemas import Schema
from feedmill.schemas.telemetry import IMPLEMENT, TELEMETRY_LINE, VEHICLE
from feedmill.sinks.datasets import write_parquet
from feedmill.sinks.shards import ShardedDataset
from feedmill.sinks.topics import TopicSink
from feedmill.sources.datasets import read_parquet
from feedmill.sources.lines import read_lines
from feedmill.sources.listing import Paths
from feedmill.storage import escape_glob, require_path
from feedmill.workspace import cached, cut_lineage, run_concurrently

VEHICLE_CODEC = "snappy"
IMPLEMENT_CODEC = "NONE"


def run_stamp(clock: datetime | None = None) -> str:
    """Return the timestamp suffix shared by a run's outputs, such as ``20240429T000000``."""
    return f"{as_utc(clock):%Y%m%dT%H%M%S}"


@dataclass(frozen=True)
class TelemetrySplit:
    """A single run of the split job, with its write settings and its outputs under ``folder``.

    Both outputs are written as numbered shards, ``<path>-NNNNN-of-MMMMM``, as the storage listing audits expect.

    stamp:            suffix for all three output names; defaults to the current time.
    vehicle_schema:   the vehicle output schema. Fields that match built-in fields by name inherit their
                      defaults and coercion rules, which an Avro schema can't express.
    keyed_implements: whether implement rows also include ``Vehicle_ID`` and ``Timestamp``.
    batch:            optional label under which this run is idempotently appended to the outputs.
    """

    folder: str
    stamp: str = field(default_factory=run_stamp)
    vehicle_schema: Schema = VEHICLE
    keyed_implements: bool = False
    batch: str | None = None
    vehicle_topic: str = VEHICLE_TOPIC
    implement_topic: str = IMPLEMENT_TOPIC

    def __post_init__(self) -> None:
        require_path(self.folder, "output folder")

    @property
    def vehicle_path(self) -> str:
        return f"{self.folder}/streaming/vehicletelemetry_{self.stamp}"

    @property
    def implement_path(self) -> str:
        return f"{self.folder}/batch/sensors_{self.stamp}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine/telemetry_{self.stamp}" + (
            f"/{self.batch}" if self.batch else ""
        )

    @property
    def stored_vehicle(self) -> Schema:
        return self.vehicle_schema.without(IMPLEMENT.name).with_rules_of(VEHICLE)

    def vehicle_dataset(self, spark: SparkSession) -> ShardedDataset:
        output_format = Target("avro", VEHICLE_CODEC)
        return ShardedDataset(
            spark, self.vehicle_path, output_format, self.stored_vehicle
        ).addition(self.batch)

    def implement_dataset(self, spark: SparkSession) -> ShardedDataset:
        output_format = Target("parquet", IMPLEMENT_CODEC)
        schema = TELEMETRY_LINE.pick(*self._implement_columns())
        return ShardedDataset(
            spark, self.implement_path, output_format, schema
        ).addition(self.batch)

    def run_on_files(
        self,
        spark: SparkSession,
        json_files: Paths,
        topic_sink: TopicSink,
        whole_files: bool = True,
    ) -> None:
        self.run(read_lines(spark, json_files), topic_sink, whole_files)

    def run(
        self, lines: DataFrame, topic_sink: TopicSink, whole_files: bool = True
    ) -> None:
        """Write both outputs, then publish file notifications. See :meth:`failed_files` for rejected input."""
        self.write(lines, whole_files)
        self.announce(lines.sparkSession, topic_sink)

    def write(self, lines: DataFrame, whole_files: bool = True) -> None:
        """Parse each line once, write both outputs and quarantine invalid lines.

        With ``whole_files``, a file with any invalid line is excluded from both outputs, so it can be
        resent in full. Otherwise only the invalid lines are excluded.
        """
        validated = judge_lines(lines, vehicle_schema=self.stored_vehicle)
        # Keep the raw text only for invalid lines, which makes the cache several times smaller.
        with cached(
            validated.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        ) as validated:
            invalid, valid = validated.filter("reason IS NOT NULL").drop(
                "record"
            ), validated.filter("reason IS NULL")
            write_parquet(invalid, self.quarantine_path)
            if whole_files:
                # Read file names from the quarantine, which holds only invalid lines, to avoid a full cache scan.
                file_names = read_parquet(
                    lines.sparkSession,
                    self.quarantine_path,
                    invalid.select("file_name").schema,
                )
                invalid_files = cut_lineage(file_names.distinct())
                valid = lookup_join(
                    valid,
                    invalid_files,
                    ["file_name"],
                    spread_by="record.Timestamp",
                    how="left_anti",
                )
            self.store(valid.select("record.*"))

    def store(self, records: DataFrame, addition: str | None = None) -> None:
        """Write typed records to both outputs, or idempotently append them under the label ``addition``.

        Appended data is never rewritten, because its file notifications may already have been published.
        """
        spark = records.sparkSession
        is_append = bool(addition or self.batch)
        implements = records.filter("Implement IS NOT NULL").select(
            *self._implement_columns()
        )
        run_concurrently(
            spark,
            lambda: self.vehicle_dataset(spark)
            .addition(addition)
            .write(records.drop(IMPLEMENT.name), is_append),
            lambda: self.implement_dataset(spark)
            .addition(addition)
            .write(implements, is_append),
        )

    def announce(self, spark: SparkSession, topic_sink: TopicSink) -> None:
        """Publish one ``file_generated`` message per shard to its output's topic."""
        vehicles = self.vehicle_dataset(spark)
        implements = self.implement_dataset(spark)
        outputs = ((vehicles, self.vehicle_topic), (implements, self.implement_topic))
        files = [
            {"file_path": path, "topic": topic}
            for dataset, topic in outputs
            for path in dataset.files()
        ]
        messages = build_file_messages(
            spark.createDataFrame(pa.Table.from_pylist(files)).coalesce(1)
        )
        topic_sink.send(messages, delivery=vehicles.path)

    def vehicles(self, spark: SparkSession) -> DataFrame:
        return self.vehicle_dataset(spark).read()

    def implements(self, spark: SparkSession) -> DataFrame:
        return self.implement_dataset(spark).read()

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(escape_glob(self.quarantine_path))

    def failed_files(self, spark: SparkSession) -> DataFrame:
        """Return the invalid line count and rejection ``reasons`` for each input file with invalid lines."""
        return (
            self.quarantined(spark)
            .groupBy("file_name")
            .agg(
                count("*").alias("bad_lines"),
                array_sort(collect_set("reason")).alias("reasons"),
            )
        )

    def overview(self, spark: SparkSession) -> DataFrame:
        """Union the main fields of both outputs, with ``branch`` identifying the source of each row."""
        vehicles = self.vehicles(spark).selectExpr(
            "'vehicle' AS branch",
            "Vehicle_ID AS vehicle_id",
            "Timestamp AS timestamp_text",
            "GPS_Coordinates.Latitude AS latitude",
            "Engine_RPM AS engine_rpm",
            "Odometer_km AS odometer_km",
            "Diagnostic_Data.Error_Code AS error_code",
            "Diagnostic_Data.Component_Temperatures_C.Engine AS engine_temp_c",
        )
        implements = self.implements(spark).selectExpr(
            "'implement' AS branch",
            "Implement.Implement_ID AS implement_id",
            "Implement.Flow_Rate_L_min AS flow_rate_l_min",
            "Implement.Soil_Sensor_Data.Soil_Nutrient_Levels.Nitrogen_ppm AS nitrogen_ppm",
        )
        return vehicles.unionByName(implements, allowMissingColumns=True)

    def _implement_columns(self) -> tuple[str, ...]:
        return (
            (*KEY_FIELDS, IMPLEMENT.name)
            if self.keyed_implements
            else (IMPLEMENT.name,)
        )
