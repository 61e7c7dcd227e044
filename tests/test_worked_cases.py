"""Test reports on small inputs against manually calculated expected results."""

import pytest

from airtally.functions.clock import MINUTE
from airtally.plans import health, history, reports, storage
from airtally.plans.moments import NOW
from tests.support import (
    NAN,
    START,
    at,
    make_raw_message,
    reading,
    values,
    write_data_folder,
)

HOURS, DAYS = 3600, 86_400
FIRST_DAY = START.date()
SECOND_DAY = at(DAYS).date()


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, readings=(), **other_tables):
        return job(
            spark,
            write_data_folder(
                tmp_path, {"sensor_readings": list(readings), **other_tables}
            ),
        )

    return run_job


def make_timed_readings(field: str, points: dict[float, object]) -> list[dict]:
    return [
        reading(reading_id, seconds, **{field: value})
        for reading_id, (seconds, value) in enumerate(points.items())
    ]


def make_sequential_readings(field: str, *series: float | None) -> list[dict]:
    """Build one reading per value, spaced one second apart."""
    return make_timed_readings(field, dict(enumerate(series)))


def test_daily_exceedance_weights_hours_equally_and_requires_eighteen_hours(run):
    first_day_points = {hour * HOURS: 14.0 for hour in range(17)} | {
        17 * HOURS + second: 50.0 for second in range(9)
    }
    second_day_points = {DAYS + hour * HOURS: 99.0 for hour in range(17)}
    daily_df = run(
        reports.daily_limit_exceedances,
        make_timed_readings("pm2_5", first_day_points | second_day_points),
    ).filter("field = 'pm2_5'")
    expected = [(FIRST_DAY, 18, 16.0, True), (SECOND_DAY, 17, 99.0, None)]
    assert values(daily_df, "day", "hour_count", "daily_mean", "exceeded") == expected


def test_threshold_sweep_scales_thresholds_by_percentage(run):
    rows = [
        *make_timed_readings("co2_ppm", {0: 800.0, 1: 801.0, 2: 1001.0}),
        reading(9, 0, sensor_id="s2", co2_ppm=1251.0),
    ]
    sweep_df = run(reports.threshold_sweep, rows).filter(
        "rule = 'co2' AND percent IN (80, 100, 125)"
    )
    assert values(sweep_df, "bound", "breach_count", "sensor_count") == [
        (800.0, 3, 2),
        (1000.0, 2, 2),
        (1250.0, 1, 1),
    ]


def test_clock_health_distinguishes_clock_skew_from_late_arrivals(run):
    late_reading = reading(1, 0, arrived_at=at(121))
    rows = [
        reading(0, 0, arrived_at=at(120)),
        late_reading,
        late_reading,
        reading(2, 0, event_time=None),
    ]
    rows += [reading(3, 61, arrived_at=at(0)), reading(4, -31 * DAYS, arrived_at=at(0))]
    assert values(run(health.sensor_clock_health, rows)) == [
        ("s1", 5, 1, 1, 1, 1, 120.5, 121.0)
    ]


def test_partition_load_reports_largest_batch(run):
    messages = [
        make_raw_message(offset, b"abc", arrival_seconds)
        for offset, arrival_seconds in enumerate([4, 5, 9])
    ]
    load_df = run(
        health.topic_partition_load,
        sensor_messages=[*messages, make_raw_message(0, None) | {"msg_partition": 1}],
    )
    assert values(load_df) == [(0, 3, 9, 2, at(5), 0.75), (1, 1, 0, 1, at(0), 0.25)]


def test_smoothing_uses_ten_minute_half_life(run):
    smoothed_df = run(
        history.smoothed_pm25,
        make_timed_readings("pm2_5", {0: 8.0, 300: NAN, 600: 16.0, 1800: 4.0}),
    )
    assert dict(values(smoothed_df, "event_time", "smoothed")) == pytest.approx(
        {at(0): 8, at(600): 12, at(1800): 6}
    )


def test_resampling_interpolates_only_across_short_gaps(run):
    resampled_df = run(
        history.resample_to_grid,
        make_timed_readings("temperature", {600: 10.0, 1800: 14.0, 9001: 0.0}),
    )
    assert values(resampled_df, "time", "temperature", "interpolated") == [
        (at(900), 11.0, True),
        (at(1800), 14.0, False),
    ]


def test_six_consecutive_equal_values_are_stuck_ignoring_null_and_nan(run):
    series = [1.0] * 5 + [2.0] * 3 + [None, NAN] + [2.0] * 3 + [1.0]
    stuck_df = run(
        health.stuck_values, make_sequential_readings("humidity", *series)
    ).filter("field = 'humidity'")
    assert values(stuck_df, "start_time", "end_time", "value", "value_count") == [
        (at(5), at(12), 2.0, 6)
    ]


def test_exposure_is_capped_at_an_hour_and_split_at_midnight(run):
    exposure_df = run(
        reports.exposure_by_band,
        make_timed_readings("aqi", {0: 10.0, DAYS - 600: 150.0, DAYS + 60: 60.0}),
    )
    expected = [
        (FIRST_DAY, "green", 3600.0),
        (FIRST_DAY, "red", 600.0),
        (SECOND_DAY, "red", 60.0),
    ]
    assert values(exposure_df, "day", "band", "seconds") == expected


def test_anomaly_episode_ends_only_on_normal_reading(run):
    episodes_df = run(
        reports.anomaly_episodes,
        make_timed_readings(
            "aqi", {0: 160.0, DAYS: NAN, DAYS + 1: 150.0, DAYS + 2: 170.0}
        ),
    )
    assert values(episodes_df) == [
        ("s1", at(0), at(DAYS), 2, 160.0, at(DAYS + 1)),
        ("s1", at(DAYS + 2), at(DAYS + 2), 1, 170.0, None),
    ]


def test_spike_exceeds_twice_the_median_of_previous_five_values(run):
    series = [10.0, 90.0, 11.0, 12.0, 9.0, 22.0, None, 25.0]
    spikes_df = run(reports.spike_readings, make_sequential_readings("pm10", *series))
    assert values(spikes_df) == [("s1", "pm10", at(7), 25.0, 12.0)]


def test_returning_to_previous_location_starts_new_validity_interval(run):
    rows = make_timed_readings(
        "location", {0: "north", 1: None, 2: "north", 3: "south", 4: "north"}
    )
    location_history_df = run(
        health.sensor_location_history,
        rows,
        sensor_catalog=[{"sensor_id": "s1", "location": "south"}],
    )
    assert values(
        location_history_df, "valid_from", "valid_to", "reading_count", "in_catalog"
    ) == [
        (at(0), at(3), 2, False),
        (at(3), at(4), 1, True),
        (at(4), None, 1, False),
    ]


def test_lost_offsets_are_gaps_between_consecutive_messages(run):
    lost_offsets_df = run(
        health.lost_offsets,
        sensor_messages=[
            make_raw_message(offset, None, offset) for offset in (5, 6, 10)
        ],
    )
    assert values(lost_offsets_df) == [(0, 7, 9, 3, at(6), at(10))]


def test_outage_requires_gap_longer_than_three_hours(run):
    outages_df = run(
        health.sensor_outages,
        make_timed_readings("aqi", dict.fromkeys([0, 3 * HOURS, 6 * HOURS + 1])),
    )
    assert values(outages_df) == [("s1", at(3 * HOURS), at(6 * HOURS + 1), 10_801.0)]


def test_peer_deviation_is_relative_to_location_median_temperature(run):
    rows = [
        reading(n, 0, sensor_id=f"s{n}", temperature=value)
        for n, value in enumerate([19.0, 20.0, 22.0, 30.0])
    ]
    assert values(run(health.peer_deviation, rows), "mean_deviation") == [
        -2.0,
        -1.0,
        1.0,
        9.0,
    ]


def test_replays_resends_and_conflicts_are_counted_separately(run):
    rows = [
        reading(0, 0),
        reading(0, 0),
        reading(1, 0),
        reading(2, 5),
        reading(3, 5, aqi=None),
        reading(4, 9),
    ]
    assert values(run(health.store_reconciliation, rows)) == [
        ("north", FIRST_DAY, 6, 5, 3, 2, 1)
    ]


def test_chart_envelope_breaks_ties_by_earliest_timestamp(run):
    envelope_df = run(
        history.chart_envelope,
        make_timed_readings("pm2_5", {1: 5.0, 2: 9.0, 3: 2.0, 4: 9.0, 5: NAN}),
    )
    assert values(envelope_df) == [
        ("s1", at(0), at(1), 5.0, at(4), 9.0, at(3), 2.0, at(2), 9.0)
    ]


def test_band_lower_bounds_are_inclusive_and_aqi_categories_have_gaps(run):
    rows = make_sequential_readings("aqi", None, 50.0, 50.5, 150.0, NAN)
    bands_df = run(reports.threshold_band_counts, rows).filter("field = 'aqi'")
    assert values(bands_df, "band", "share") == [
        ("green", 0.25),
        ("red", 0.25),
        ("yellow", 0.5),
    ]
    categories_df = run(reports.aqi_category_shares, rows)
    assert values(categories_df, "label", "share") == [
        ("Bun", 0.4),
        ("Nesănătos", 0.2),
        (None, 0.4),
    ]


def test_relocated_sensor_is_counted_once_in_totals(run):
    report_df = run(
        reports.daily_location_report,
        [reading(0, 0), reading(1, 1, location="south", temperature=40.0)],
    )
    totals_df = report_df.filter("location IS NULL")
    assert values(
        totals_df, "level", "sensor_count", "anomaly_count", "avg_temperature"
    ) == [
        ("all", 1, 1, 30.0),
        ("day", 1, 1, 30.0),
    ]


def test_worst_locations_ranking_breaks_ties_by_name(run):
    rows = [
        reading(n, n, location=location, aqi=aqi)
        for n, (location, aqi) in enumerate({"b": 9, "C": 9, "a": 1}.items())
    ]
    assert values(run(reports.worst_locations_daily, rows), "position", "location") == [
        (1, "C"),
        (2, "b"),
        (3, "a"),
    ]


def test_hour_of_day_profile_aggregates_across_days(run):
    profile_df = run(
        reports.hour_of_day_profile,
        make_timed_readings("pm10", {0: 1.0, 9: 1.0, DAYS: 1.0, 2 * DAYS: 9.0}),
    )
    assert values(profile_df.filter("field = 'pm10'")) == [
        ("north", "pm10", 0, 4, 3.0, 1.0, 4.0)
    ]


def test_correlation_requires_nonzero_variance_in_both_metrics(run):
    rows = [
        reading(n, n, temperature=a, humidity=b)
        for n, (a, b) in enumerate([(1, 1), (2, 3), (3, 2), (9, None)])
    ]
    correlations_df = run(reports.metric_correlations, rows).filter(
        "field_a = 'temperature' AND field_b IN ('aqi', 'humidity')"
    )
    assert values(correlations_df, "pair_count", "correlation") == [
        (3, pytest.approx(0.5)),
        (4, None),
    ]


def test_grid_map_floors_cell_indices_and_skips_readings_without_gps_fix(run):
    rows = [
        reading(0, 0, latitude=-0.1, longitude=0.25),
        reading(1, 1, latitude=0.0, longitude=0.0),
    ]
    assert values(run(reports.aqi_grid_map, rows), "cell_row", "cell_col") == [(-1, 1)]


def test_anomaly_rules_use_strict_inequality_and_ignore_nulls(run):
    rows = [
        *make_sequential_readings("temperature", 38.0, None, NAN),
        reading(3, 3, temperature=39.0, aqi=151.0),
    ]
    flags = values(
        run(reports.flag_anomalies, rows), "reading_id", "is_anomaly", "breaches"
    )
    assert flags == [
        (0, False, ""),
        (1, None, ""),
        (2, True, "hot"),
        (3, True, "hot,aqi"),
    ]
    breached_rules_df = run(reports.anomaly_rule_breakdown, rows).filter(
        "breach_count > 0"
    )
    assert values(
        breached_rules_df, "rule", "tested_count", "breach_count", "sole_count"
    ) == [("aqi", 4, 1, 0), ("hot", 3, 2, 1)]


def test_nulls_stored_as_zero_lower_the_mean(run):
    quality_df = run(
        health.sensor_data_quality,
        make_sequential_readings("humidity", 40.0, 110.0, None, NAN),
    ).filter("field = 'humidity'")
    assert values(quality_df) == [("s1", "humidity", 4, 1, 1, 1, 75.0, 50.0)]


def test_aqi_is_audited_against_value_derived_from_particulates(run):
    audit_df = run(health.aqi_audit, make_sequential_readings("aqi", 75.04, 75.1, None))
    assert values(audit_df, "aqi", "expected_aqi", "problem") == [
        (75.1, 75.0, "differs"),
        (None, 75.0, "missing"),
    ]


def test_longer_watermark_delay_misses_fewer_windows(run):
    sweep_df = run(
        health.watermark_delay_sweep,
        [reading(0, 160), reading(1, 10, arrived_at=at(200))],
    )
    missed_counts = values(sweep_df, "delay_seconds", "missed_one", "missed_both")
    assert missed_counts == [
        (0, 0, 1),
        (30, 0, 1),
        (120, 1, 0),
        (600, 0, 0),
        (3600, 0, 0),
    ]


def test_fleet_status_reconciles_reporting_sensors_with_catalog(run):
    rows = [
        reading(0, 0),
        reading(1, 0, sensor_id="s2", arrived_at=NOW - 5 * MINUTE),
        reading(2, 0, sensor_id="s4"),
    ]
    fleet_df = run(
        health.fleet_status,
        rows,
        sensor_catalog=[{"sensor_id": f"s{n}"} for n in (1, 2, 3)],
    )
    statuses = [status for _, status in values(fleet_df, "sensor_id", "status")]
    assert statuses == ["silent", "active", "never_seen", "unlisted"]


def test_series_counts_exclude_duplicate_points(run):
    counts_df = run(
        history.series_counts,
        [reading(0, 0), reading(1, 0), reading(2, 5), reading(3, 5, location="")],
    )
    assert values(counts_df) == [
        ("s1", "north", 2, at(0), at(5), 3),
        ("s1", "unknown", 1, at(5), at(5), 3),
    ]


def test_value_overwritten_by_null_is_excluded_from_last_known_and_mean(run):
    rows = [*make_sequential_readings("pm10", 4.0, 8.0), reading(2, 1, pm10=None)]
    assert values(
        run(history.last_known_values, rows).filter("field = 'pm10'"), "time", "value"
    ) == [(at(0), 4.0)]
    assert values(
        run(history.location_series, rows), "time", "pm10", "reading_count"
    ) == [(at(30), 4.0, 2)]


def test_hourly_means_include_stored_zeros(run):
    hourly_df = run(
        storage.downsample_history, make_sequential_readings("pm10", 4.0, None)
    )
    assert values(hourly_df, "time", "pm10", "point_count") == [(at(HOURS), 2.0, 2)]


def test_rolling_24h_window_excludes_lower_bound(run):
    rolling_df = run(
        history.rolling_day_particulates,
        make_timed_readings("pm2_5", {0: 9.0, 1: 3.0, DAYS: 1.0}),
    )
    assert values(rolling_df, "event_time", "mean_24h", "max_24h") == [
        (at(0), 9, 9),
        (at(1), 6, 9),
        (at(DAYS), 2, 3),
    ]
