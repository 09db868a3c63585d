"""Audience reports over valid engagement records.

The data is heavily skewed towards the guest account and the final race, so no window runs over raw
records. They are pre-aggregated into time buckets, which bounds the rows per key by the time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    unix_seconds,
)

from feedmill.functions.times import period_number
from feedmill.operators.ordering import assign_range_slices
from feedmill.workspace import cut_lineage

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14


def engagement_rollup(records: DataFrame) -> DataFrame:
    """Roll up audience, watch time and click rates by race, country and device. ``depth`` 0 is the grand total."""
    dimensions = ("race_id", "country", "device_type")
    fan_totals = records.groupBy(*dimensions, "fan_id").agg(
        count("*").alias("records"),
        F.sum("seconds_watched").alias("seconds"),
        count_if("prediction_clicked").alias("predictions"),
        count_if("merchandising_clicked").alias("purchases"),
    )
    totals = fan_totals.rollup(*dimensions).agg(
        expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
        F.sum("records").alias("record_count"),
        countDistinct("fan_id").alias("fan_count"),
        F.sum("seconds").alias("seconds_watched"),
        expr("sum(predictions) / sum(records) AS prediction_rate"),
        expr("sum(purchases) / sum(records) AS merchandising_rate"),
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def viewing_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionise records by fan and race, starting a new session after a gap longer than ``gap_seconds``.

    Records are pre-aggregated into time buckets too short to contain such a gap, and sessions are
    built from whole buckets.
    """
    buckets = records.groupBy(
        "fan_id", "race_id", period_number(col("event_time"), gap_seconds + 1)
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("records"),
        F.sum("seconds_watched").alias("seconds"),
        expr("min(if(prediction_clicked, event_time, NULL)) AS first_prediction"),
        expr("max(if(merchandising_clicked, event_time, NULL)) AS last_purchase"),
    )
    fan_race_window = Window.partitionBy("fan_id", "race_id").orderBy("first")
    idle_seconds = unix_seconds("first") - unix_seconds(
        lag("last").over(fan_race_window)
    )
    return (
        buckets.withColumn("starts", idle_seconds > gap_seconds)
        .withColumn("session", count_if("starts").over(fan_race_window))
        .groupBy("fan_id", "race_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("records").alias("record_count"),
            F.sum("seconds").alias("seconds_watched"),
            expr(
                "(max(last_purchase) > min(first_prediction)) IS TRUE AS prediction_then_merchandise"
            ),
        )
        .drop("session")
    )


def peak_audience(records: DataFrame) -> DataFrame:
    """Return each race's peak concurrent distinct fans, when the peak was first reached, and total watch time.

    Each viewing interval is trimmed to remove overlap with the fan's earlier intervals, then emits
    +1 at its start and -1 at its end. Overlaps and running sums are computed within each hour, then
    carried across hours using one aggregate row per hour.
    """
    intervals = (
        records.filter("seconds_watched > 0")
        .groupBy("race_id", "fan_id", unix_seconds("event_time").alias("starts"))
        .agg(expr("max(unix_seconds(event_time) + seconds_watched) AS ends"))
        .withColumn("hour", expr("floor(starts / 3600)"))
    )
    fan_hour_keys = ["race_id", "fan_id", "hour"]
    preceding_rows = (Window.unboundedPreceding, -1)
    prior_hours_window = (
        Window.partitionBy("race_id", "fan_id")
        .orderBy("hour")
        .rowsBetween(*preceding_rows)
    )
    prior_ends = intervals.groupBy(*fan_hour_keys).agg(
        F.max(F.max("ends")).over(prior_hours_window).alias("covered")
    )
    within_hour_window = (
        Window.partitionBy(*fan_hour_keys)
        .orderBy("starts")
        .rowsBetween(*preceding_rows)
    )
    audience_deltas = (
        intervals.join(prior_ends.hint("merge"), fan_hour_keys)
        .withColumn(
            "starts",
            greatest("starts", "covered", F.max("ends").over(within_hour_window)),
        )
        .filter("starts < ends")
        .selectExpr(
            "race_id",
            "stack(2, starts, 1, ends - starts, ends, -1, 0L) AS (instant, step, seconds)",
        )
        .groupBy("race_id", "instant")
        .agg(F.sum("step").alias("step"), F.sum("seconds").alias("seconds"))
        .withColumn("hour", expr("floor(instant / 3600)"))
    )
    hourly_stats = (
        audience_deltas.withColumn(
            "rise", expr("sum(step) OVER (PARTITION BY race_id, hour ORDER BY instant)")
        )
        .groupBy("race_id", "hour")
        .agg(
            F.sum("step").alias("step"),
            F.sum("seconds").alias("seconds"),
            F.max("rise").alias("rise"),
            expr("min_by(instant, struct(-rise, instant)) AS instant"),
        )
    )
    return (
        hourly_stats.withColumn(
            "fans",
            expr("sum(step) OVER (PARTITION BY race_id ORDER BY hour) - step + rise"),
        )
        .groupBy("race_id")
        .agg(
            F.max("fans").alias("peak_fans"),
            expr(
                "timestamp_seconds(min_by(instant, struct(-fans, instant))) AS peak_at"
            ),
            F.sum("seconds").alias("fan_seconds"),
        )
    )


def estimate_reach(records: DataFrame) -> DataFrame:
    """Return each race's record count and approximate distinct fans, both per race and cumulative by race id.

    Only one HyperLogLog sketch per race and task is shuffled, rather than individual fan ids.
    """
    race_sketches = records.groupBy("race_id").agg(
        count("*").alias("record_count"),
        # Prefix the id because sketches ignore the empty string, which is a valid id.
        expr(f"hll_sketch_agg(concat('fan:', fan_id), {_HLL_PRECISION_BITS}) AS fans"),
    )
    sliced_df = cut_lineage(assign_range_slices(race_sketches, "race_id"))
    # This unpartitioned window processes only one row per slice, regardless of the number of races.
    prior_slices_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_sketches = (
        sliced_df.groupBy("slice")
        .agg(hll_union_agg("fans").alias("fans"))
        .select("slice", hll_union_agg("fans").over(prior_slices_window).alias("fans"))
    )
    cumulative_window = Window.partitionBy("slice").orderBy(asc_nulls_first("race_id"))
    return (
        sliced_df.unionByName(
            prior_sketches.filter("hll_sketch_estimate(fans) > 0"),
            allowMissingColumns=True,
        )
        .select(
            "race_id",
            "record_count",
            hll_sketch_estimate("fans").alias("race_fans"),
            hll_sketch_estimate(hll_union_agg("fans").over(cumulative_window)).alias(
                "season_fans"
            ),
        )
        .filter("race_id IS NOT NULL")
    )
