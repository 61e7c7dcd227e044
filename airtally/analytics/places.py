"""Geospatial analytics: nearest neighbours and pollution zone clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from airtally.functions.bands import settled
from airtally.functions.clock import utc_day
from airtally.functions.values import finite
from airtally.operators.neighbours import nearest
from airtally.operators.readings import get_current_readings
from airtally.operators.zones import zones


def find_nearest_neighbours(
    catalog: DataFrame, k: int = 3, radius_km: float = 5.0
) -> DataFrame:
    """Find each sensor's `k` nearest neighbours within `radius_km`, for use as cross-checks or fallbacks."""
    return nearest(catalog, "sensor_id", k, radius_km)


def cluster_pollution_zones(
    archive: DataFrame,
    catalog: DataFrame,
    min_aqi: float = 100.0,
    radius_km: float = 2.0,
) -> DataFrame:
    """Cluster each day's sensors with a mean AQI of at least `min_aqi`, connecting those within `radius_km`."""
    affected_sensors = (
        get_current_readings(archive)
        .groupBy(utc_day("event_time").alias("day"), "sensor_id")
        .agg(avg(finite("aqi")).alias("mean_aqi"))
        .filter(settled("mean_aqi") >= min_aqi)
    )
    return zones(
        affected_sensors.join(catalog, "sensor_id"), "day", "sensor_id", radius_km
    )
