"""Agronomy analytics from implement sensor data: yield maps, soil zone clustering and yield imputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, countDistinct, lit

from feedmill.functions.sql_text import finite_or_null
from feedmill.functions.times import timestamp_literal
from feedmill.operators.kmeans import cluster
from feedmill.operators.learning import score_linear
from feedmill.plans.telemetry.fleet import deduplicate_records
from feedmill.plans.telemetry.lines import parse_valid_records
from feedmill.schemas.telemetry import VEHICLE
from feedmill.workspace import cut_lineage

_SOIL_FIELDS = {
    "moisture": "implement.soil_sensor_data.soil_moisture_percentage",
    "temperature": "implement.soil_sensor_data.soil_temperature_c",
    "nitrogen": "implement.soil_sensor_data.soil_nutrient_levels.nitrogen_ppm",
    "phosphorus": "implement.soil_sensor_data.soil_nutrient_levels.phosphorus_ppm",
    "potassium": "implement.soil_sensor_data.soil_nutrient_levels.potassium_ppm",
}
_SOWING_FIELDS = {
    "flow_rate": "implement.flow_rate_l_min",
    "seed_rate": "implement.seed_rate_seeds_per_sq_m",
}
_YIELD_FIELDS = {
    "observed_yield": "implement.yield_monitor_data.yield_rate_per_hectare_kg_ha"
}


def build_yield_grid(lines: DataFrame) -> DataFrame:
    """Average yield, soil moisture and nitrogen per 0.001-degree grid cell within the nominal GPS bounds."""
    metric_paths = {
        "mean_yield": "Implement.Yield_Monitor_Data.Yield_Rate_Per_Hectare_kg_ha",
        "mean_soil_moisture": "Implement.Soil_Sensor_Data.Soil_Moisture_Percentage",
        "mean_nitrogen": "Implement.Soil_Sensor_Data.Soil_Nutrient_Levels.Nitrogen_ppm",
    }
    in_bounds = " AND ".join(
        f"GPS_Coordinates.{axis.name} BETWEEN {axis.nominal.low}D AND {axis.nominal.high}D"
        for axis in VEHICLE.member("GPS_Coordinates").members
    )
    # Coordinates have four decimals. Scale them to integers first so boundary points land in the correct cell.
    cell_template = "int(floor(round(GPS_Coordinates.{} * 10000) / 10))"
    return (
        parse_valid_records(
            lines, "GPS_Coordinates", "Implement.Implement_ID", *metric_paths.values()
        )
        .filter(f"Implement IS NOT NULL AND {in_bounds}")
        .groupBy(
            F.expr(f"{cell_template.format('Latitude')} AS lat_cell"),
            F.expr(f"{cell_template.format('Longitude')} AS lon_cell"),
        )
        .agg(
            count("*").alias("reading_count"),
            countDistinct("Implement.Implement_ID").alias("implement_count"),
            *(avg(path).alias(name) for name, path in metric_paths.items()),
        )
    )


def cluster_soil_zones(records: DataFrame, num_zones: int = 4) -> DataFrame:
    """Cluster the records that have all five soil readings into soil zones using k-means.

    ``distance`` is the distance from a record to its zone's centroid, in standard deviations of each reading.
    """
    readings_df = cut_lineage(
        deduplicate_records(records, *_finite_column_exprs(_SOIL_FIELDS)).dropna()
    )
    feature_stats = readings_df.selectExpr(
        *(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in _SOIL_FIELDS
        )
    ).first()
    # Round to 12 significant digits so floating-point summation order doesn't change the points between runs.
    z_score_exprs = (
        (
            f"({name} - {mean:.12g}D) / {stddev:.12g}D AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for name, (mean, stddev) in zip(_SOIL_FIELDS, feature_stats)
    )
    clustered_df = cluster(
        readings_df.selectExpr("record_id", *z_score_exprs),
        list(_SOIL_FIELDS),
        num_zones,
    )
    return clustered_df.selectExpr("record_id", "cluster AS zone", "distance")


def fill_yield_gaps(records: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return each implement record's observed and predicted yield, coalesced in that order into ``filled_yield``.

    A linear model is trained on the complete records before ``training_cutoff``; later ones are
    ``held_out``. Missing features are imputed with their mean over the labeled records before the cutoff.
    """
    features = {**_SOIL_FIELDS, **_SOWING_FIELDS}
    valid_df = records.filter("implement IS NOT NULL AND recorded_at IS NOT NULL")
    split_df = valid_df.withColumn(
        "held_out", col("recorded_at") >= timestamp_literal(training_cutoff)
    )
    examples_df = cut_lineage(
        deduplicate_records(
            split_df, "held_out", *_finite_column_exprs({**features, **_YIELD_FIELDS})
        )
    )

    train_df = examples_df.filter("NOT held_out AND observed_yield IS NOT NULL")
    mean_exprs = {
        name: finite_or_null(f"avg({name})") for name in (*features, *_YIELD_FIELDS)
    }
    means = train_df.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in mean_exprs.items())
    ).first()
    imputed_df = examples_df.fillna({name: means[name] for name in features})
    return (
        score_linear(train_df.dropna(), imputed_df, list(features), "observed_yield")
        .withColumn(
            "predicted_yield",
            coalesce(F.expr(finite_or_null("prediction")), lit(means.observed_yield)),
        )
        .selectExpr(
            "record_id",
            "held_out",
            "observed_yield",
            "predicted_yield",
            "coalesce(observed_yield, predicted_yield) AS filled_yield",
        )
    )


def _finite_column_exprs(paths: dict[str, str]) -> list[str]:
    return [
        f"{finite_or_null(f'double({path})')} AS {name}" for name, path in paths.items()
    ]
