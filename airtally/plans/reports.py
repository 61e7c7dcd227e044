"""Air-quality and anomaly reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import anomalies, places, reports
from airtally.functions.rules import DEFAULT_RULES, Rules
from airtally.operators.readings import points
from airtally.sources.dataset import read_archive, read_catalog


def threshold_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values in each colour band, per location and metric."""
    return reports.count_by_band(points(read_archive(spark, data_dir)))


def aqi_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each AQI category's daily share per location."""
    return reports.compute_label_shares(points(read_archive(spark, data_dir)))


def daily_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics and anomalies by location, with totals per location, per day and overall."""
    return reports.build_daily_report(read_archive(spark, data_dir))


def worst_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest mean AQI for each day."""
    return reports.rank_locations_by_aqi(read_archive(spark, data_dir))


def daily_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily mean PM2.5 and PM10 with the health guideline limits."""
    return reports.compute_limit_exceedances(read_archive(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's mean, median and standard deviation per location and hour of day."""
    return reports.compute_diurnal_profile(read_archive(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six metrics for each location."""
    return reports.compute_correlations(read_archive(spark, data_dir))


def aqi_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily AQI on a quarter-degree grid."""
    return reports.aggregate_aqi_by_grid_cell(read_archive(spark, data_dir))


def exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each AQI band per sensor and day, regardless of reporting frequency."""
    return reports.compute_exposure(read_archive(spark, data_dir))


def pollution_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring high-AQI sensors into daily pollution zones."""
    return places.cluster_pollution_zones(
        read_archive(spark, data_dir), read_catalog(spark, data_dir)
    )


def flag_anomalies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each reading's anomaly flag and the threshold rules it violates."""
    return anomalies.evaluate_rules(read_archive(spark, data_dir), rules)


def anomaly_rule_breakdown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count violations per location and rule to show which rules cause anomalies and which are redundant."""
    return anomalies.summarize_rule_violations(read_archive(spark, data_dir), rules)


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the readings and sensors each rule would flag at stricter and looser thresholds."""
    return anomalies.compute_threshold_sensitivity(read_archive(spark, data_dir), rules)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each sensor's runs of consecutive anomalous readings, with start, end and recovery times."""
    return anomalies.find_anomaly_episodes(read_archive(spark, data_dir), rules)


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values above twice the median of the sensor's previous five, whether or not they violate a rule."""
    return anomalies.detect_spikes(read_archive(spark, data_dir))
