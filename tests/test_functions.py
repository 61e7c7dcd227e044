"""Edge cases for anomaly rules, bands, default values and time arithmetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from airtally.functions import clock
from airtally.functions.bands import MEAN_TEMPERATURE_BANDS, aqi_label
from airtally.functions.clock import EPOCH, SECOND, Span
from airtally.functions.rules import (
    anomaly_flag,
    violated_rule_names,
    is_anomalous,
    parse_bounds,
)
from airtally.functions.values import aqi_from_pm25
from airtally.operators.readings import to_points
from tests.support import NAN, make_archive_df, at, make_df, reading, values


def evaluate(spark, column_fn, inputs) -> list:
    df = make_df(spark, [{"value": value} for value in inputs], "value double")
    return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()


def test_anomaly_thresholds_are_exclusive_and_use_sql_null_semantics(spark):
    cases = [
        (
            {
                "temperature": 38.0,
                "humidity": 92.0,
                "co2_ppm": 1000.0,
                "pm2_5": 50.0,
                "aqi": 150.0,
            },
            (False, 0, ""),
        ),
        ({"temperature": -5.0, "pm10": 9999.0}, (False, 0, "")),
        (
            {"temperature": 38.01, "humidity": 92.01, "aqi": 150.1},
            (True, 1, "hot,humidity,aqi"),
        ),
        (
            {"temperature": -5.01, "co2_ppm": 1000.1, "pm2_5": 50.01},
            (True, 1, "cold,co2,pm2_5"),
        ),
        ({"temperature": NAN}, (True, 1, "hot")),
        ({"temperature": None}, (None, 0, "")),
        ({"temperature": None, "aqi": 151.0}, (True, 1, "aqi")),
        ({"pm10": None}, (False, 0, "")),
    ]
    archive_df = make_archive_df(
        spark, [reading(0, 0, **overrides) for overrides, _ in cases]
    )
    actual = archive_df.select(
        is_anomalous(), anomaly_flag(), violated_rule_names()
    ).collect()
    assert actual == [expected for _, expected in cases]


def test_custom_thresholds_apply_before_nulls_are_filled(spark):
    df = make_archive_df(
        spark,
        [
            reading(i, 0, temperature=value)
            for i, value in enumerate((31.0, 4.0, 20.0, None))
        ],
    )
    points_df = to_points(df, parse_bounds("hot=30, cold=5"))
    assert values(points_df, "temperature", "is_anomaly") == [
        (0.0, 0),
        (4.0, 1),
        (20.0, 0),
        (31.0, 1),
    ]


def test_parse_bounds_rejects_unknown_rule():
    with pytest.raises(ValueError, match="pm10"):
        parse_bounds("pm10=80")


def test_defaults_fill_missing_values_but_preserve_nan(spark):
    rows = [
        reading(0, 0, location=location, humidity=None, aqi=NAN)
        for location in (None, "", " ")
    ]
    points = to_points(make_archive_df(spark, rows)).collect()
    assert [row.location for row in points] == ["unknown", "unknown", " "]
    assert all(row.humidity == 0 and math.isnan(row.aqi) for row in points)


def test_aqi_is_linear_with_upper_cap(spark):
    expected = {
        0.0: 0.0,
        17.7: 75.0,
        35.41: 150.0,
        35.42: 150.1,
        200.0: 500.0,
        -1.0: -4.2,
        None: None,
        NAN: None,
    }
    assert evaluate(spark, aqi_from_pm25, expected) == list(expected.values())


def test_band_lower_bound_is_inclusive(spark):
    expected = {
        9.99: "blue",
        10.0: "green",
        30.0: "orange",
        38.0: "red",
        None: None,
        NAN: None,
    }
    assert evaluate(spark, MEAN_TEMPERATURE_BANDS.of, expected) == list(
        expected.values()
    )


def test_aqi_label_is_null_outside_defined_ranges(spark):
    assert evaluate(spark, aqi_label, [50.0, 51.0, 100.0, 500.0]) == [
        "Bun",
        "Moderat",
        "Moderat",
        "Nesănătos",
    ]
    assert evaluate(spark, aqi_label, [-1.0, 50.5, 100.5, 501.0, NAN]) == [None] * 5


def test_buckets_and_days_before_epoch(spark):
    result_df = make_df(spark, [{"time": EPOCH - SECOND}], "time timestamp").select(
        clock.bucket_start("time", 30 * SECOND).alias("start"),
        clock.bucket_end("time", 30 * SECOND).alias("end"),
        clock.utc_day("time").alias("day"),
        clock.utc_hour("time").alias("hour"),
    )
    assert values(result_df) == [(EPOCH - 30 * SECOND, EPOCH, date(1969, 12, 31), 23)]


def test_span_rejects_naive_datetimes():
    with pytest.raises(ValueError, match="time zone"):
        Span(datetime(2024, 1, 1), at(1))
