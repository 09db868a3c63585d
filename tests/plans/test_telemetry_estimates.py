"""Test approximate statistics and ML models against exact values and held-out records."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feedmill.functions.times import timestamp_literal
from feedmill.plans.telemetry import agronomy, queries
from feedmill.plans.telemetry.engine_model import score_check_engine
from feedmill.sources.tables import read_table
from tests.samples import make_telemetry_df, typed_record
from tests.support import (
    compute_roc_auc,
    assert_good_clustering,
    to_sorted_rows,
    run_sql,
)

CUTOFF = datetime(2024, 4, 22)
SOIL_COLUMNS = [
    "soil_moisture_percentage",
    "soil_temperature_c",
    "nitrogen_ppm",
    "phosphorus_ppm",
    "potassium_ppm",
]
FEATURE_COLUMNS = [*SOIL_COLUMNS, "flow_rate_l_min", "seed_rate_seeds_per_sq_m"]
YIELD_COLUMN = "yield_rate_per_hectare_kg_ha"


@pytest.fixture(scope="module")
def flat(tables):
    """Return deduplicated records with the implement struct flattened and infinities replaced by NaN."""
    query = """
        SELECT * EXCLUDE (implement, diagnostic_data), recorded_at::DATE AS day,
               recorded_at >= TIMESTAMPTZ '2024-04-22 00:00:00+00' AS is_later,
               unnest(implement, recursive := true), implement IS NOT NULL AS has_implement
        FROM (SELECT DISTINCT ON (record_id) * FROM telemetry_records)"""
    return (
        run_sql(tables, query)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
        .replace([np.inf, -np.inf], np.nan)
    )


def collect_by_record_id(df):
    return df.toPandas().set_index("record_id").sort_index()


def modify_records_after_cutoff(spark, tables, column, field_path, value):
    is_holdout = col("recorded_at") >= timestamp_literal(CUTOFF)
    updated_col = when(
        is_holdout, col(column).withField(field_path, lit(value))
    ).otherwise(col(column))
    return read_table(spark, tables, "telemetry_records").withColumn(
        column, updated_col
    )


def test_approximate_quantiles_are_within_rank_error_tolerance(spark, tables, flat):
    rows = queries.sensor_quantiles_approx(spark, tables).collect()
    assert len(rows) == 6 * flat.day.nunique()
    for row in rows:
        values = np.sort(
            flat.loc[flat.day == row.reading_date, row.sensor].dropna().to_numpy(float)
        )
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_soil_zone_clusters_are_compact_and_deterministic(spark, tables, flat):
    readings = flat[SOIL_COLUMNS].dropna().astype(float)
    zones = collect_by_record_id(queries.soil_zone_clusters(spark, tables))
    assert zones.index.equals(readings.index)
    scaled_features = ((readings - readings.mean()) / readings.std(ddof=0)).to_numpy()
    assert_good_clustering(
        scaled_features, zones.zone.to_numpy(), zones.distance.to_numpy()
    )
    repartitioned_zones = collect_by_record_id(
        agronomy.cluster_soil_zones(
            read_table(spark, tables, "telemetry_records").repartition(5)
        )
    )
    assert repartitioned_zones.zone.equals(zones.zone)


def test_engine_model_beats_coolant_baseline_without_label_leakage(spark, tables, flat):
    scored = collect_by_record_id(queries.check_engine_model(spark, tables))
    assert (
        scored.index.equals(flat.index[flat.is_later.eq(True)])
        and scored.probability.between(0, 1).all()
    )
    labelled = scored.dropna()
    coolant_temp = flat.engine_coolant_temp_c[labelled.index]
    assert compute_roc_auc(labelled.label, labelled.probability) > compute_roc_auc(
        labelled.label, coolant_temp
    )

    relabelled_df = modify_records_after_cutoff(
        spark, tables, "diagnostic_data", "warning_lights.checkenginelight", "On"
    )
    np.testing.assert_allclose(
        collect_by_record_id(score_check_engine(relabelled_df, CUTOFF)).probability,
        scored.probability,
        atol=1e-6,
    )


def test_yield_model_matches_least_squares_without_label_leakage(spark, tables, flat):
    imputed = collect_by_record_id(queries.yield_gap_fill_model(spark, tables))
    assert imputed.index.equals(flat.index[flat.has_implement & flat.day.notna()])
    assert np.isfinite(imputed.predicted_yield).all()
    assert imputed.filled_yield.equals(
        flat[YIELD_COLUMN][imputed.index].fillna(imputed.predicted_yield)
    )

    complete_cases = (
        flat[[*FEATURE_COLUMNS, YIELD_COLUMN, "is_later"]]
        .dropna()
        .astype(float)
        .assign(constant=1.0)
    )
    train = complete_cases[complete_cases.is_later == 0]
    holdout = complete_cases[complete_cases.is_later == 1]
    weights = np.linalg.lstsq(
        train[[*FEATURE_COLUMNS, "constant"]], train[YIELD_COLUMN]
    )[0]
    np.testing.assert_allclose(
        imputed.predicted_yield[holdout.index],
        holdout[[*FEATURE_COLUMNS, "constant"]] @ weights,
        rtol=1e-6,
    )

    zeroed_yield_df = modify_records_after_cutoff(
        spark, tables, "implement", f"yield_monitor_data.{YIELD_COLUMN}", 0.0
    )
    np.testing.assert_allclose(
        collect_by_record_id(
            agronomy.fill_yield_gaps(zeroed_yield_df, CUTOFF)
        ).predicted_yield,
        imputed.predicted_yield,
    )


@pytest.mark.parametrize("earlier_records", [0, 1, 5])
def test_models_score_every_record_with_little_or_no_training_data(
    spark, earlier_records
):
    holdout_record = typed_record(
        99, 5 * 86_400, engine_rpm=None, speed_km_h=float("nan")
    )
    records_df = make_telemetry_df(
        spark, [*map(typed_record, range(earlier_records)), holdout_record]
    )
    ((_, _, probability),) = to_sorted_rows(score_check_engine(records_df, CUTOFF))
    assert 0 <= probability <= 1
    assert np.isfinite(
        collect_by_record_id(
            agronomy.fill_yield_gaps(records_df, CUTOFF)
        ).predicted_yield
    ).all()
    assert to_sorted_rows(
        agronomy.cluster_soil_zones(records_df).drop("record_id").distinct()
    ) == [(0, 0.0)]
