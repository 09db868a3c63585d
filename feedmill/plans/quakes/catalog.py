"""The earthquake catalogue, with one current row per quake, and the summaries derived from it.

Reports are deduplicated by event time and rounded position. The most recently issued report is kept,
regardless of arrival order, with ties broken by the highest report id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, year

from feedmill.functions.times import utc_date
from feedmill.operators.lookup import lookup_join
from feedmill.operators.merged_table import MergedTable, aggregate_by_key
from feedmill.operators.proximity import cluster_nearby_points
from feedmill.plans.quakes.reports import get_valid_reports
from feedmill.workspace import cut_lineage

_QUAKE_KEY_COLUMNS = ("event_time", "latitude", "longitude")
_MERGE_RULES = {"winner": "max", "report_count": "sum"}


class QuakeCatalog:
    """The persisted earthquake catalogue. The cost of a merge depends only on the batch size."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, _QUAKE_KEY_COLUMNS, _MERGE_RULES)

    def merge(self, batch_id: str | int, reports_df: DataFrame) -> None:
        """Upsert a batch of reports into the catalogue. Merging the same batch again has no effect."""
        self._table.merge(batch_id, _build_merge_candidates(reports_df))

    def read(self) -> DataFrame:
        return _flatten_quakes(self._table.read())


def get_latest_quakes(reports_df: DataFrame) -> DataFrame:
    """Build the catalogue from ``reports_df`` without persisting it."""
    return _flatten_quakes(
        aggregate_by_key(
            _build_merge_candidates(reports_df), _QUAKE_KEY_COLUMNS, _MERGE_RULES
        )
    )


def build_magnitude_grid(quakes_df: DataFrame) -> DataFrame:
    """Aggregate quakes by UTC year and one-degree grid cell. Ties for the strongest quake go to the earliest."""
    strongest_sort_key = "if(magnitude_value IS NULL, NULL, struct(-magnitude_value, event_time, report_id))"
    return quakes_df.groupBy(
        year(utc_date(col("event_time"))).alias("utc_year"),
        expr("int(floor(latitude)) AS lat_cell"),
        expr("int(floor(longitude)) AS lon_cell"),
    ).agg(
        count("*").alias("quake_count"),
        F.max("magnitude_value").alias("max_magnitude"),
        expr(f"min({strongest_sort_key}).report_id AS strongest_report_id"),
        avg("depth_km").alias("mean_depth_km"),
    )


def assign_aftershock_sequences(
    quakes_df: DataFrame,
    within_seconds: int = 3 * 3600,
    within_degrees: Decimal = Decimal("0.100"),
) -> DataFrame:
    """Assign each quake to an aftershock sequence, identified by the report id of its earliest quake.

    Two quakes are linked if they are at most ``within_seconds`` apart in time and ``within_degrees`` apart
    in both latitude and longitude. A sequence is a connected component of the resulting graph.
    """
    points_df = quakes_df.selectExpr(
        "report_id",
        "magnitude_value",
        "unix_seconds(event_time) AS t",
        "bigint(latitude * 1000) AS x",
        "bigint(longitude * 1000) AS y",
    )
    clustered_df = cut_lineage(
        cluster_nearby_points(
            cut_lineage(points_df), within_seconds, int(within_degrees * 1000)
        ).drop("x", "y")
    )
    sequences_df = clustered_df.groupBy("chain").agg(
        expr("min(struct(t, report_id)).report_id AS sequence_id"),
        count("*").alias("sequence_size"),
        F.max("magnitude_value").alias("sequence_max_magnitude"),
    )
    # Most quakes form single-quake sequences, which can be left out of the lookup table.
    multi_quake_sequences_df = cut_lineage(sequences_df.filter("sequence_size > 1"))
    return lookup_join(
        clustered_df,
        multi_quake_sequences_df,
        ["chain"],
        spread_by="report_id",
        how="left",
    ).selectExpr(
        "report_id",
        "coalesce(sequence_id, report_id) AS sequence_id",
        "coalesce(sequence_size, 1) AS sequence_size",
        "coalesce(sequence_max_magnitude, magnitude_value) AS sequence_max_magnitude",
    )


def _build_merge_candidates(reports_df: DataFrame) -> DataFrame:
    return get_valid_reports(reports_df).selectExpr(
        *_QUAKE_KEY_COLUMNS,
        "struct(issued_at, report_id, depth_km, magnitude_value, place) AS winner",
        "1 AS report_count",
    )


def _flatten_quakes(quakes_df: DataFrame) -> DataFrame:
    report_columns = (
        f"winner.{name}"
        for name in ("report_id", "issued_at", "depth_km", "magnitude_value", "place")
    )
    return quakes_df.select(*_QUAKE_KEY_COLUMNS, *report_columns, "report_count")
