"""Run the file delivery checks on the line tables of all three feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.deliveries.ledger import (
    summarise_validation_errors,
    summarise_file_quality,
)
from feedmill.plans.deliveries.resent import find_duplicate_files
from feedmill.sources.tables import read_repartitioned, read_table

_FEEDS = ("quake", "engagement", "telemetry")


def feed_file_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records received, invalid lines and rows loaded for every input file."""
    return summarise_file_quality(
        *(read_repartitioned(spark, tables, f"{feed}_lines") for feed in _FEEDS)
    )


def feed_fault_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid lines by feed, reason and field, to identify issues to raise with data providers."""
    return summarise_validation_errors(
        *(read_repartitioned(spark, tables, f"{feed}_lines") for feed in _FEEDS)
    )


def resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the input files that duplicate another file in the same feed under a different name."""
    return find_duplicate_files(
        {feed: read_table(spark, tables, f"{feed}_lines") for feed in _FEEDS}
    )
