"""Null handling, defaults, physical limits and the air quality index (AQI)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    when,
)

UNKNOWN_LOCATION = "unknown"


@dataclass(frozen=True)
class Limits:
    """A metric's inclusive valid range and its number of decimal places in the wire format."""

    low: float = -math.inf
    high: float = math.inf
    decimals: int = 2


# Expected range and precision of each sensor metric.
WIRE_LIMITS = {
    "temperature": Limits(),
    "humidity": Limits(low=0.0, high=100.0),
    "co2_ppm": Limits(low=300.0, decimals=1),
    "pm2_5": Limits(low=0.0),
    "pm10": Limits(low=0.0),
    "aqi": Limits(low=0.0, high=500.0, decimals=1),
}

# AQI is linear in PM2.5: 35.4 micrograms per cubic metre maps to an AQI of 150.
AQI_ANCHOR_PM2_5 = 35.4
AQI_ANCHOR_INDEX = 150.0


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero. Unlike `fillna`, this preserves NaN."""
    return coalesce(value, lit(0))


def array_median(values: Column | str) -> Column:
    """Return the median of a short array without nulls, or null if the array is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def flag_to_int(flag: Column) -> Column:
    """Return 1 for true and 0 for false or null."""
    return null_to_zero(flag.cast("int"))


def location_or_unknown() -> Column:
    """Return the `location` column, replacing null and empty strings with `unknown`."""
    return when(col("location") != "", col("location")).otherwise(UNKNOWN_LOCATION)


def has_known_location() -> Column:
    return ~col("location").isin("", UNKNOWN_LOCATION)


def clamp_and_round(name: str, limits: Limits) -> Column:
    """Clamp a column to its limits and round half away from zero. Non-finite values become null."""
    clamped = least(greatest(col(name), lit(limits.low)), lit(limits.high))
    return when(is_finite(name), F.round(clamped, limits.decimals))


def aqi_from_pm25(pm2_5: Column) -> Column:
    """Compute the fleet's linear AQI, applying only the upper bound. Return null unless `pm2_5` is finite."""
    limits = WIRE_LIMITS["aqi"]
    capped = least(pm2_5 / AQI_ANCHOR_PM2_5 * AQI_ANCHOR_INDEX, lit(limits.high))
    return when(is_finite(pm2_5), F.round(capped, limits.decimals))
