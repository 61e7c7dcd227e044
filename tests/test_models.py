"""Check models against NumPy references, evaluate them on holdout data and test for data leakage."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from airtally.analytics.anomalies import SPIKE_METRICS
from airtally.functions.clock import HOUR
from airtally.models.baselines import ClippingConfig, compute_baselines
from airtally.models.climate import CLIMATE_METRICS, cluster_climate_profiles
from airtally.models.early_warning import backtest_anomaly_risk
from airtally.models.faults import FAULT_LABELS, classify_faults
from airtally.models.forecast import (
    forecast_upcoming_temperatures,
    backtest_temperature_forecast,
)
from airtally.models.imputation import impute_fine_particulates
from airtally.models.level_shifts import MIN_SHIFTS, detect_level_shifts
from airtally.plans import models
from airtally.plans.common_sql import ANOMALY_FLAG, READINGS_CTE
from airtally.plans.moments import INSPECTIONS_HOLDOUT, READINGS_HOLDOUT
from airtally.schemas import MEASURED_METRICS
from airtally.sources.dataset import read_archive, read_table
from tests.support import (
    make_archive_df,
    to_pandas,
    assert_same_rows,
    at,
    query_current_readings,
    query,
    reading,
    values,
)

HOLDOUT = READINGS_HOLDOUT.replace(tzinfo=None)
BUSY_HOUR = READINGS_HOLDOUT + 20 * HOUR


@pytest.fixture(params=["awkward_dir", "fleet_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def modify_readings_since(df, since, **overrides):
    in_range = col("event_time") >= since
    return df.withColumns(
        {
            name: when(in_range, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def assert_predictions_match(
    live_df, backtest_df, join_keys: list[str], prediction_col: str
) -> None:
    joined = to_pandas(live_df).merge(
        to_pandas(backtest_df), on=join_keys, suffixes=("", "_later"), validate="1:1"
    )
    assert len(joined) > 0
    assert list(joined[prediction_col]) == pytest.approx(
        list(joined[f"{prediction_col}_later"])
    )


def clip_values(samples: list[float]) -> list[float]:
    for _ in range(20):
        mean, max_deviation = np.mean(samples), 3 * np.std(samples) + 1e-6
        samples = [sample for sample in samples if abs(sample - mean) <= max_deviation]
    return samples


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.usefixtures("either_plan")
def test_baselines_match_reference_sigma_clipping(spark, awkward_dir):
    measurements = (
        query_current_readings(awkward_dir)
        .melt("sensor_id", list(SPIKE_METRICS), "field")
        .dropna()
    )
    expected = []
    for key, group in measurements.groupby(["sensor_id", "field"]):
        inliers = clip_values(list(group.value))
        expected.append(
            (
                *key,
                len(group),
                len(inliers),
                pytest.approx(np.mean(inliers)),
                pytest.approx(np.std(inliers)),
            )
        )
    assert values(models.clipped_baselines(spark, awkward_dir)) == expected


@pytest.mark.usefixtures("either_plan")
def test_clipping_stops_at_max_iterations(spark):
    rows = [
        reading(i, i, pm10=value)
        for i, value in enumerate([1.0] * 30 + [1e2, 1e4, 1e6])
    ]
    assert values(
        compute_baselines(
            make_archive_df(spark, rows), ["pm10"], ClippingConfig(most_passes=2)
        ),
        "kept_count",
    ) == [31]


@pytest.mark.parametrize("count", [600, 60_000], ids=["quiet sensor", "busy sensor"])
def test_extreme_outlier_does_not_affect_baseline(spark, count):
    samples = np.random.default_rng(1).normal(30, 2, count).tolist()
    spikes = dict(zip(SPIKE_METRICS, (1e15, 3.4e38, -1.7e308), strict=True))
    rows = [
        reading(i, i, **dict.fromkeys(SPIKE_METRICS, value))
        for i, value in enumerate(samples)
    ]
    baselines_df = compute_baselines(
        make_archive_df(spark, [*rows, reading(count, count, **spikes)])
    )
    inliers = clip_values(samples)
    expected = (
        len(inliers),
        pytest.approx(np.mean(inliers), rel=1e-9),
        pytest.approx(np.std(inliers), rel=1e-9),
    )
    assert values(baselines_df, "kept_count", "baseline", "spread") == [expected] * 3


def test_daily_cycle_fit_matches_least_squares(spark, data_dir):
    expected = []
    for sensor, group in (
        query_current_readings(data_dir)
        .dropna(subset="temperature")
        .groupby("sensor_id")
    ):
        if group.event_time.dt.hour.nunique() >= 12:
            angle = (
                2
                * np.pi
                * (group.event_time - group.event_time.dt.floor("D")).dt.total_seconds()
                / 86_400
            )
            design_matrix = np.column_stack(
                [np.ones(len(group)), np.sin(angle), np.cos(angle)]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, group.temperature, rcond=None
            )
            fitted = [
                pytest.approx(value, abs=1e-6)
                for value in (*coefficients, math.sqrt(rss / len(group)))
            ]
            expected.append((sensor, len(group), *fitted))
    assert expected and values(models.daily_cycle_fit(spark, data_dir)) == expected


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir):
    metrics = list(MEASURED_METRICS)
    key_cols = ["sensor_id", "event_time"]
    location_scores = []
    for _, group in (
        query_current_readings(data_dir)
        .dropna(subset=metrics)
        .set_index(key_cols)
        .groupby("location")
    ):
        centred = group[metrics] - group[metrics].mean()
        if (
            len(centred) >= 30
            and centred.nunique().min() > 1
            and np.linalg.det(centred.corr()) > 1e-6
        ):
            location_scores.append(
                (centred * (centred.to_numpy() @ np.linalg.inv(centred.cov()))).sum(
                    axis=1
                )
            )
    expected = pd.concat(location_scores).sort_index()
    result = (
        to_pandas(models.multivariate_outliers(spark, data_dir))
        .set_index(key_cols)
        .sort_index()
    )
    pd.testing.assert_series_equal(result.score, expected, check_names=False, rtol=1e-8)
    assert result.is_outlier.equals(expected > 25)


def test_clusters_have_lower_inertia_than_temperature_quantiles(spark, fleet_dir):
    result = to_pandas(models.sensor_climate_clusters(spark, fleet_dir))
    means = result.filter(like="avg_")
    by_sensor = query_current_readings(fleet_dir).groupby("sensor_id")[
        list(CLIMATE_METRICS)
    ]
    expected_means = by_sensor.mean()[by_sensor.count().min(axis=1) >= 24]
    assert sorted(result.sensor_id) == list(expected_means.index)
    assert means.to_numpy() == pytest.approx(
        expected_means.loc[result.sensor_id].to_numpy()
    )
    scaled = (means - means.mean()) / means.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(result.cluster).mean().to_numpy()
    nearest_cluster = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(result.cluster) == set(range(5))
    assert (nearest_cluster == result.cluster).mean() >= 0.95
    assert compute_inertia(result.cluster) < compute_inertia(
        pd.qcut(result.avg_temperature, 5, labels=False)
    )


def test_identical_sensors_share_a_cluster(spark):
    rows = [reading(i, i, sensor_id=f"s{i % 2}") for i in range(48)]
    clusters_df = cluster_climate_profiles(
        make_archive_df(spark, [*rows, reading(99, 0, sensor_id="brief")])
    )
    assert values(clusters_df, "sensor_id", "cluster") == [("s0", 0), ("s1", 0)]


def test_forecast_beats_naive_baseline_on_holdout(spark, fleet_dir):
    readings = query_current_readings(fleet_dir).query("location != 'unknown'")
    means = (
        readings.groupby(["location", readings.event_time.dt.floor("h")])
        .temperature.mean()
        .dropna()
        .to_dict()
    )
    expected = {
        (location, hour): pytest.approx((mean, means[location, hour - 3 * HOUR]))
        for (location, hour), mean in means.items()
        if hour >= HOLDOUT and (location, hour - 3 * HOUR) in means
    }
    result = to_pandas(models.temperature_forecast(spark, fleet_dir))
    assert {
        (row.location, row.hour_start): (row.actual, row.naive)
        for row in result.itertuples()
    } == expected
    assert (result.forecast - result.actual).abs().mean() <= 0.8 * (
        result.naive - result.actual
    ).abs().mean()


def test_forecast_has_no_leakage_from_last_two_hours(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    original_df, perturbed_df = (
        backtest_temperature_forecast(df, READINGS_HOLDOUT).where(
            col("hour_start") <= BUSY_HOUR + 2 * HOUR
        )
        for df in (
            archive_df,
            modify_readings_since(
                archive_df, BUSY_HOUR, temperature=col("temperature") + 9
            ),
        )
    )
    assert np.isfinite(values(original_df, "forecast")).all()
    assert_same_rows(
        perturbed_df.drop("actual"), original_df.drop("actual"), absolute=1e-6
    )


def test_outlook_final_hour_matches_backtest(spark, awkward_dir):
    outlook_df = models.temperature_outlook(
        spark, awkward_dir, now=BUSY_HOUR + HOUR / 2
    )
    backtest_df = models.temperature_forecast(
        spark, awkward_dir, learn_before=BUSY_HOUR
    )
    assert set(values(outlook_df, "hour_start")) == {
        BUSY_HOUR + offset * HOUR for offset in range(3)
    }
    last_hour_df = outlook_df.where(col("hour_start") == BUSY_HOUR + 2 * HOUR)
    assert_predictions_match(
        last_hour_df, backtest_df, ["location", "hour_start"], "forecast"
    )


def test_outlook_handles_missing_hours_and_uses_latest_readings(spark):
    def simulate_temperature(hour: int) -> float:
        return 20 + 8 * math.sin(hour * math.pi / 12)

    gaps_by_location = {
        "whole": (),
        "gap": (69,),
        "paused": range(62, 72),
        "gone": range(40, 72),
        "warming": (),
    }
    rows = []
    for location, missing_hours in gaps_by_location.items():
        for hour in set(range(72)) - set(missing_hours):
            temperature = simulate_temperature(hour) + 2.0 * (
                location == "warming" and hour >= 69
            )
            rows.append(
                reading(
                    len(rows),
                    hour * 3600,
                    sensor_id=location,
                    location=location,
                    temperature=temperature,
                )
            )
    outlook_df = forecast_upcoming_temperatures(
        make_archive_df(spark, rows), at(72.5 * 3600)
    )
    assert values(outlook_df.where("location != 'warming'")) == [
        (location, at(hour * 3600), pytest.approx(simulate_temperature(hour), abs=0.7))
        for location in ("gap", "paused", "whole")
        for hour in (72, 73, 74)
    ]
    (_, current_forecast), *later_rows = values(
        outlook_df.where("location = 'warming'"), "hour_start", "forecast"
    )
    assert len(later_rows) == 2 and current_forecast == pytest.approx(
        simulate_temperature(72) + 2, abs=0.7
    )


def test_watchlist_matches_backtest(spark, awkward_dir):
    watchlist_df = models.anomaly_watchlist(
        spark, awkward_dir, now=BUSY_HOUR + HOUR / 2
    )
    backtest_df = models.anomaly_early_warning(
        spark, awkward_dir, learn_before=BUSY_HOUR
    )
    assert set(values(watchlist_df, "hour_start")) == {BUSY_HOUR}
    assert_predictions_match(
        watchlist_df, backtest_df, ["sensor_id", "hour_start"], "probability"
    )


def test_early_warning_auc_beats_previous_hour_baseline(spark, fleet_dir):
    result = to_pandas(models.anomaly_early_warning(spark, fleet_dir))
    hourly_flags = query(
        fleet_dir,
        f"""WITH {READINGS_CTE}
        SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, max({ANOMALY_FLAG}) AS flag
        FROM readings GROUP BY ALL""",
    )
    flags = {
        (row["sensor_id"], row["hour_start"]): row["flag"]
        for row in hourly_flags.to_pylist()
    }
    assert {
        (row.sensor_id, row.hour_start): (row.actual, row.previous)
        for row in result.itertuples()
    } == {
        (sensor, hour): (flag, flags[sensor, hour - HOUR])
        for (sensor, hour), flag in flags.items()
        if hour >= HOLDOUT and (sensor, hour - HOUR) in flags
    }
    assert result.probability.between(0, 1).all()
    assert (
        compute_roc_auc(result.probability, result.actual)
        >= compute_roc_auc(result.previous, result.actual) + 0.03
    )


def test_early_warning_has_no_leakage_from_target_hour(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    original_df, perturbed_df = (
        backtest_anomaly_risk(df, READINGS_HOLDOUT)
        .where(col("hour_start") <= BUSY_HOUR)
        .drop("actual")
        for df in (archive_df, modify_readings_since(archive_df, BUSY_HOUR, aqi=400.0))
    )
    assert_same_rows(perturbed_df, original_df, absolute=1e-6)


def test_early_warning_requires_consecutive_hours_and_handles_no_training_anomalies(
    spark,
):
    rows = [
        reading(hour, hour * 3600, aqi=200.0 if hour == 5 else 75.0)
        for hour in (0, 1, 2, 3, 4, 5, 6, 8)
    ]
    backtest_df = backtest_anomaly_risk(make_archive_df(spark, rows), at(5 * 3600))
    assert values(backtest_df, "hour_start", "actual", "previous") == [
        (at(5 * 3600), 1, 0),
        (at(6 * 3600), 0, 1),
    ]
    assert all(
        0 <= probability <= 1 for probability in values(backtest_df, "probability")
    )


def test_imputation_halves_mae_of_median_baseline(spark, fleet_dir):
    readings = query_current_readings(fleet_dir).dropna(subset="pm10")
    median = readings[readings.event_time < HOLDOUT].pm2_5.median()
    result = to_pandas(models.impute_pm25(spark, fleet_dir))
    assert len(result) == (readings.event_time >= HOLDOUT).sum()
    assert result.filled.equals(result.observed.fillna(result.estimate))
    assert (result.estimate - result.observed).abs().mean() <= 0.5 * (
        median - result.observed
    ).abs().mean()


def test_imputation_has_no_leakage_from_pm25_or_aqi(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    original_df, perturbed_df = (
        impute_fine_particulates(df, READINGS_HOLDOUT).select(
            "sensor_id", "event_time", "estimate"
        )
        for df in (
            archive_df,
            modify_readings_since(archive_df, READINGS_HOLDOUT, pm2_5=1.0, aqi=1.0),
        )
    )
    assert all(0 <= estimate < math.inf for estimate in values(original_df, "estimate"))
    assert_same_rows(perturbed_df, original_df)


def test_imputation_returns_no_rows_without_training_data(spark):
    archive_df = make_archive_df(spark, [reading(0, 0, pm2_5=None), reading(1, 20)])
    assert impute_fine_particulates(archive_df, at(10)).isEmpty()


def test_fault_classifier_meets_macro_recall_threshold_on_holdout(
    spark, large_fleet_dir
):
    result = to_pandas(models.sensor_fault_classifier(spark, large_fleet_dir))
    recalls = [
        (result[result.verdict == label].predicted == label).mean()
        for label in FAULT_LABELS
    ]
    assert np.mean(recalls) >= 0.7


def test_fault_classifier_has_no_leakage_from_holdout_labels(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    inspections_df = read_table(spark, awkward_dir, "sensor_inspections")
    masked_label = when(col("inspected_on") < INSPECTIONS_HOLDOUT, col("verdict"))
    original_df, masked_df = (
        classify_faults(archive_df, labels_df, INSPECTIONS_HOLDOUT).drop("verdict")
        for labels_df in (
            inspections_df,
            inspections_df.withColumn("verdict", masked_label),
        )
    )
    holdout_df = inspections_df.where(
        col("sensor_id").isNotNull() & (col("inspected_on") >= INSPECTIONS_HOLDOUT)
    )
    assert values(original_df, "inspection_id") == values(holdout_df, "inspection_id")
    assert set(values(original_df, "predicted")) <= set(FAULT_LABELS)
    assert_same_rows(masked_df, original_df)


@pytest.mark.parametrize("field", MEASURED_METRICS)
def test_detects_sustained_level_shift_and_ignores_weather_spikes_and_transient_faults(
    spark, field
):
    scale = MIN_SHIFTS[field] / MIN_SHIFTS["temperature"]
    fault_offsets = {
        "damaged": lambda hour: 7.0 * (hour >= 60),
        "glitchy": lambda hour: 9.0 * (50 <= hour < 55) + 40.0 * (hour == 90),
        **{f"sound {i}": lambda hour: 0.0 for i in range(3)},
    }
    rng, rows = Random(8), []
    for sensor, offset_fn in fault_offsets.items():
        for hour in range(144):
            weather = 20 + 8 * math.sin(hour * math.pi / 12) - 6.0 * (hour >= 100)
            value = (
                None
                if hour % 17 == 0
                else scale * (weather + offset_fn(hour) + rng.gauss(0, 0.3))
            )
            rows.append(
                reading(len(rows), hour * 3600, sensor_id=sensor, **{field: value})
            )
    shifts = values(
        detect_level_shifts(make_archive_df(spark, rows)),
        "sensor_id",
        "field",
        "shift_time",
        "shift",
    )
    assert shifts == [
        ("damaged", field, at(60 * 3600), pytest.approx(7 * scale, abs=0.5 * scale))
    ]
