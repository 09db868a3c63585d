"""Lifetime totals per fan, persisted in an incrementally merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.merged_table import MergedTable, aggregate_by_key

_MERGE_RULES = {
    "record_count": "sum",
    "race_count": "sum",
    "seconds_watched": "sum",
    "prediction_clicks": "sum",
    "merchandising_clicks": "sum",
    "first_seen": "min",
    "latest": "max",
}


class FanTotals:
    """Lifetime engagement totals for each fan.

    Totals are stored per fan and race, then aggregated on read. This keeps ``race_count`` exact even
    though a merge never reads data from earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = MergedTable(
            spark,
            f"{folder}/totals",
            ["fan_id", "race_id"],
            {**_MERGE_RULES, "race_count": "max"},
        )

    def merge(self, batch_id: str | int, records_df: DataFrame) -> None:
        """Upsert a batch into the fan totals. Merging the same batch again does not double count."""
        updates_df = records_df.selectExpr(
            "fan_id",
            "race_id",
            "1 AS record_count",
            "1 AS race_count",
            "seconds_watched",
            "int(prediction_clicked) AS prediction_clicks",
            "int(merchandising_clicked) AS merchandising_clicks",
            "event_time AS first_seen",
            "struct(event_time, line_id, country) AS latest",
        )
        self._totals.merge(batch_id, updates_df)

    def read(self) -> DataFrame:
        return aggregate_by_key(
            self._totals.read(), ["fan_id"], _MERGE_RULES
        ).selectExpr(
            "* EXCEPT (latest)",
            "latest.event_time AS last_seen",
            "latest.country AS last_country",
        )
