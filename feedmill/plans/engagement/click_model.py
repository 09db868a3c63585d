"""Predict merchandise clicks from engagement records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from feedmill.functions.times import SECONDS_PER_DAY, timestamp_literal
from feedmill.operators.learning import score_probability
from feedmill.operators.lookup import lookup_join
from feedmill.workspace import cut_lineage

# Smoothing weight: at this many records, a category's click rate and the global rate are weighted equally.
_PRIOR_RECORDS = 15
_CATEGORICAL_COLUMNS = ("fan_id", "device", "country")


def score_merchandise_clicks(
    records: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Return ``line_id``, ``label`` and click ``probability`` for each record at or after ``training_cutoff``.

    A logistic regression is trained on the earlier records, using watch time, the prediction click, and
    historical click rates by fan, device and country. Each category is target-encoded with its own exact rate.
    To avoid leakage, training records use leave-one-out rates, and labels from the cutoff on are never used.
    """
    is_plausible = f"seconds_watched BETWEEN 1 AND {SECONDS_PER_DAY}"
    examples = cut_lineage(
        records.withColumn(
            "is_training", col("event_time") < timestamp_literal(training_cutoff)
        ).selectExpr(
            "line_id",
            "fan_id",
            "is_training",
            "merchandising_clicked AS label",
            f"if({is_plausible}, ln(seconds_watched), 0) AS log_seconds",
            f"double(NOT {is_plausible}) AS odd_seconds",
            "double(prediction_clicked) AS predicted",
            "lower(trim(device_type)) AS device",
            "lower(trim(country)) AS country",
        )
    )
    prior_rate = (
        examples.filter("is_training")
        .selectExpr("(count_if(label) + 1) / (count(*) + 2)")
        .first()[0]
    )
    features_df = examples
    for category in _CATEGORICAL_COLUMNS:
        features_df = _with_click_log_odds(
            features_df, examples.filter("is_training"), category, prior_rate
        )
    features = [
        "log_seconds",
        "odd_seconds",
        "predicted",
        *(f"{category}_odds" for category in _CATEGORICAL_COLUMNS),
    ]
    scored_df = score_probability(
        features_df.filter("is_training"),
        features_df.filter("NOT is_training"),
        features,
    )
    return scored_df.select("line_id", "label", "probability")


def _with_click_log_odds(
    examples: DataFrame, train_df: DataFrame, category: str, prior_rate: float
) -> DataFrame:
    """Add ``<category>_odds``, the smoothed click log odds from ``train_df``. Unseen categories use the prior."""
    counts_df = train_df.groupBy(category).agg(
        count("*").alias("seen"), count_if("label").alias("clicks")
    )
    clicks = f"coalesce(clicks, 0) - int(is_training AND label) + {prior_rate * _PRIOR_RECORDS!r}D"
    non_clicks = f"coalesce(seen - clicks, 0) - int(is_training AND NOT label) + {(1 - prior_rate) * _PRIOR_RECORDS!r}D"
    return lookup_join(
        examples, cut_lineage(counts_df), [category], spread_by="line_id", how="left"
    ).selectExpr(
        "* EXCEPT (seen, clicks)", f"ln(({clicks}) / ({non_clicks})) AS {category}_odds"
    )
