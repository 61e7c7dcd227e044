"""Colour bands and air-quality labels used by the dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when


@dataclass(frozen=True)
class Bands:
    """A base colour and a mapping of other colours to their inclusive lower thresholds."""

    base: str
    steps: Mapping[str, float]

    def of(self, value: Column) -> Column:
        """Return the colour of the highest threshold `value` meets, or the base colour; null for null and NaN."""
        band = when(value.isNull() | isnan(value), lit(None))
        for colour in sorted(self.steps, key=self.steps.get, reverse=True):
            band = band.when(value >= self.steps[colour], colour)
        return band.otherwise(self.base)


# The dashboard's colour thresholds.
READING_TOTAL_BANDS = Bands("blue", {})
ANOMALY_TOTAL_BANDS = Bands("green", {"orange": 5, "red": 20})
MEAN_TEMPERATURE_BANDS = Bands("blue", {"green": 10, "orange": 30, "red": 38})
WINDOW_ANOMALY_BANDS = Bands("green", {"red": 1})
METRIC_BANDS = {
    "temperature": Bands("green", {"red": 38}),
    "humidity": Bands("green", {"red": 92}),
    "co2_ppm": Bands("green", {"orange": 700, "red": 1000}),
    "pm2_5": Bands("green", {"orange": 35, "red": 50}),
    "pm10": Bands("green", {"orange": 35, "red": 50}),
    "aqi": Bands("green", {"yellow": 50, "orange": 100, "red": 150}),
}

# Air-quality labels (Romanian for good, moderate and unhealthy) with their inclusive ranges.
AQI_LABELS = {"Bun": (0, 50), "Moderat": (51, 100), "Nesănătos": (101, 500)}


def aqi_label(aqi: Column) -> Column:
    """Return the label for an AQI value; null for NaN and for values outside or between the ranges."""
    return coalesce(
        *(
            when(aqi.between(low, high), label)
            for label, (low, high) in AQI_LABELS.items()
        )
    )


def settled(mean: Column | str) -> Column:
    """Round a mean to six decimals so that floating-point summation order cannot push it across a threshold."""
    return F.round(mean, 6)
