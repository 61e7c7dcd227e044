"""Jobs that fit statistical and machine learning models on the archive."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.models.baselines import compute_baselines
from airtally.models.climate import cluster_climate_profiles
from airtally.models.daily_wave import fit_sensor_cycles
from airtally.models.early_warning import backtest_anomaly_risk, predict_current_risk
from airtally.models.faults import classify_faults
from airtally.models.forecast import (
    forecast_upcoming_temperatures,
    backtest_temperature_forecast,
)
from airtally.models.imputation import impute_fine_particulates
from airtally.models.level_shifts import detect_level_shifts
from airtally.models.outliers import score_outliers
from airtally.plans.moments import INSPECTIONS_HOLDOUT, NOW, READINGS_HOLDOUT
from airtally.sources.dataset import read_archive, read_table


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread, excluding spikes."""
    return compute_baselines(read_archive(spark, data_dir))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours at which a sensor's temperature, humidity or CO2 had a persistent level shift."""
    return detect_level_shifts(read_archive(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 24-hour cycle to estimate each sensor's base temperature and daily amplitude."""
    return fit_sensor_cycles(read_archive(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's multivariate outlier score relative to its location."""
    return score_outliers(read_archive(spark, data_dir))


def sensor_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sensors into five climate profiles."""
    return cluster_climate_profiles(read_archive(spark, data_dir))


def temperature_forecast(
    spark: SparkSession, data_dir: str, learn_before: datetime = READINGS_HOLDOUT
) -> DataFrame:
    """Backtest three-hour-ahead forecasts of each location's hourly temperature against actual values."""
    return backtest_temperature_forecast(read_archive(spark, data_dir), learn_before)


def temperature_outlook(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Forecast each location's temperature for the current hour and the next two."""
    return forecast_upcoming_temperatures(read_archive(spark, data_dir), now)


def anomaly_early_warning(
    spark: SparkSession, data_dir: str, learn_before: datetime = READINGS_HOLDOUT
) -> DataFrame:
    """Backtest each sensor's next-hour anomaly probability against actual outcomes."""
    return backtest_anomaly_risk(read_archive(spark, data_dir), learn_before)


def anomaly_watchlist(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Predict each active sensor's anomaly probability for the current hour."""
    return predict_current_risk(read_archive(spark, data_dir), now)


def impute_pm25(
    spark: SparkSession, data_dir: str, learn_before: datetime = READINGS_HOLDOUT
) -> DataFrame:
    """Estimate PM2.5 for every recent reading so missing values can be imputed instead of stored as zero."""
    return impute_fine_particulates(read_archive(spark, data_dir), learn_before)


def sensor_fault_classifier(
    spark: SparkSession, data_dir: str, learn_before: date = INSPECTIONS_HOLDOUT
) -> DataFrame:
    """Predict each recent inspection's fault type from the readings and return it with the technician's verdict."""
    return classify_faults(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "sensor_inspections"),
        learn_before,
    )
