"""Run the custom-schema load on the ``events`` table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.custom.json_load import load_json
from feedmill.schemas import Field, from_avro
from feedmill.sources.datasets import read_avro
from feedmill.sources.tables import read_repartitioned
from feedmill.workspace import create_run_folder

_PASSTHROUGH_FIELDS = (
    Field("event_id", "long", nullable=True),
    Field("event_type", "string", nullable=True),
)


def custom_schema_json_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load each event's JSON properties to Avro using ``event_properties.avsc``, and return the stored rows."""
    schema = from_avro(
        resources.files(__package__)
        .joinpath("event_properties.avsc")
        .read_text("utf-8")
    )
    events = read_repartitioned(spark, tables, "events").select(
        "event_id", "event_type", "props"
    )
    folder = create_run_folder(spark, "event-properties")
    output_schema = load_json(
        events,
        schema,
        f"{folder}/events",
        f"{folder}/quarantine",
        column="props",
        carried=_PASSTHROUGH_FIELDS,
    )
    return read_avro(spark, f"{folder}/events", output_schema)
