"""Tests comparing sketch estimates and samples with exact results."""

import math

import numpy as np
import pytest

from airtally.analytics.estimates import (
    QUANTILES,
    active_sensors,
    build_hourly_sensor_sketches,
    sample_by_location,
)
from airtally.plans import estimates
from airtally.sources.dataset import read_archive
from tests.support import (
    make_archive_df,
    to_pandas,
    assert_same_rows,
    at,
    query_current_readings,
    reading,
    values,
)


@pytest.mark.parametrize("folder", ["awkward_dir", "fleet_dir", "large_fleet_dir"])
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    by_location = query_current_readings(data_dir).groupby("location")
    actual = estimates.approx_metric_percentiles(spark, data_dir).collect()
    assert {row.location for row in actual} == set(by_location.groups)
    for row in actual:
        sorted_values = np.sort(by_location.get_group(row.location)[row.field].dropna())
        assert row.value_count == len(sorted_values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.005 * len(sorted_values) + 1
            )


def test_approx_active_sensors_match_exact_counts_within_tolerance(
    spark, large_fleet_dir
):
    readings = query_current_readings(large_fleet_dir)
    expected = {("all", None): readings.sensor_id.nunique()}
    for level, freq in (("hour", "h"), ("day", "D")):
        exact_counts = readings.groupby(
            readings.event_time.dt.tz_localize("UTC").dt.floor(freq)
        ).sensor_id.nunique()
        expected |= {
            (level, start.to_pydatetime()): count
            for start, count in exact_counts.items()
        }
    actual = values(estimates.approx_active_sensors(spark, large_fleet_dir))
    assert {(level, start): count for level, start, count in actual} == pytest.approx(
        expected, rel=0.03
    )


def test_merges_sketches_from_separate_batches(spark):
    first_batch = [reading(n, 0, sensor_id=f"s{n}") for n in range(5000)]
    second_batch = [reading(n, 3600, sensor_id=f"s{n}") for n in range(2500, 9000)] + [
        reading(0, 86_400, sensor_id="")
    ]
    sketches = [
        build_hourly_sensor_sketches(make_archive_df(spark, rows))
        for rows in (first_batch, second_batch + first_batch[:100])
    ]
    assert values(active_sensors(sketches[0].union(sketches[1]))) == [
        ("all", None, pytest.approx(9001, rel=0.03)),
        ("day", at(0), pytest.approx(9000, rel=0.03)),
        ("day", at(86_400), 1),
        ("hour", at(0), pytest.approx(5000, rel=0.03)),
        ("hour", at(3600), pytest.approx(6500, rel=0.03)),
        ("hour", at(86_400), 1),
    ]


def test_stratified_sample_has_expected_size_and_is_unbiased(spark, fleet_dir):
    readings = query_current_readings(fleet_dir)
    readings["is_early"] = readings.groupby("location").reading_id.rank(pct=True) <= 0.5
    sample = to_pandas(estimates.sample_per_location(spark, fleet_dir))
    sampled_readings = sample.merge(
        readings,
        on=["location", "reading_id", "sensor_id", "event_time"],
        validate="1:1",
    )
    for location, population in readings.location.value_counts().items():
        location_sample = sampled_readings[sampled_readings.location == location]
        assert sorted(location_sample.slot) == list(range(1, min(population, 100) + 1))
        assert set(location_sample.population) == {population}
    downsampled = sampled_readings[sampled_readings.population > 100]
    assert abs(downsampled.is_early.mean() - 0.5) < 2 / math.sqrt(len(downsampled))


def test_sample_is_unaffected_by_row_order_and_duplicates(spark, awkward_dir):
    archive = read_archive(spark, awkward_dir)
    assert_same_rows(
        sample_by_location(archive.union(archive).repartition(5), size=10),
        sample_by_location(archive, size=10),
    )
