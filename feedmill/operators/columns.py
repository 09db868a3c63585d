"""Add expensive columns without evaluating them repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst inlines a projected column's expression into every filter on it, so filtering on a parsed
    value would parse it again. Wrapping the expressions in a single-row generator prevents this.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
