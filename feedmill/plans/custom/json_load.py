"""Load arbitrary JSON records to Avro with a user-supplied schema, applying defaults, coercion and quarantining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedmill.operators.json_decode import decode_json
from feedmill.schemas import Field, Schema, read_avro_schema
from feedmill.sinks.datasets import write_avro, write_parquet
from feedmill.sources.lines import read_lines
from feedmill.sources.listing import Paths
from feedmill.storage import require_disjoint_paths
from feedmill.workspace import cached


def load_json_files(
    spark: SparkSession,
    json_files: Paths,
    schema_file: str,
    output: str,
    quarantine: str,
    codec: str = "deflate",
) -> Schema:
    """Load JSON Lines files using the Avro schema in ``schema_file``. See :func:`load_json`."""
    return load_json(
        read_lines(spark, json_files),
        read_avro_schema(spark, schema_file),
        output,
        quarantine,
        codec,
    )


def load_json(
    df: DataFrame,
    schema: Schema,
    output: str,
    quarantine: str,
    codec: str = "deflate",
    column: str = "line",
    carried: Sequence[Field] = (),
) -> Schema:
    """Write the JSON records in ``column`` that conform to ``schema`` to ``output``, and return the output schema.

    Defaults apply only to missing keys. Numeric fields accept strings and booleans, and integer fields
    truncate fractions. ``carried`` declares passthrough columns of ``df`` to store before the record's
    fields. Invalid rows are written to ``quarantine`` in full, with their ``problem`` and ``bad_fields``.
    """
    require_disjoint_paths(output, quarantine)
    output_schema = replace(schema, members=(*carried, *schema.members))
    decoded_df = decode_json(df, schema.everywhere(lenient=True), column=column)
    with cached(
        decoded_df.withColumn(column, when(col("problem").isNotNull(), col(column)))
    ) as validated_df:
        valid_df = validated_df.filter("problem IS NULL").select(
            *(field.name for field in carried), "record.*"
        )
        write_avro(valid_df, output, output_schema, codec)
        write_parquet(
            validated_df.filter("problem IS NOT NULL").drop("record"), quarantine
        )
    return output_schema
