"""DuckDB SQL reference queries for the jobs in `history`."""

from airtally.plans.common_sql import (
    METRICS,
    POINTS_CTE,
    READINGS_CTE,
    bucket,
    unpivot_fields,
    expand_template,
)

FIELD_SERIES = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, field, event_time AS time, value,
           row_number() OVER (PARTITION BY sensor_id, location, field ORDER BY event_time) AS position
    FROM {unpivot_fields("points", "sensor_id, location, event_time", (*METRICS, "is_anomaly"))}"""

SERIES_COUNTS = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, count(*) AS point_count, min(event_time) AS first_time, max(event_time) AS last_time,
           (SELECT count(*) FROM points) AS total_points
    FROM points GROUP BY sensor_id, location"""

LAST_KNOWN_VALUES = f"""
    WITH {READINGS_CTE}
    SELECT sensor_id, field, max(event_time) FILTER (value IS NOT NULL) AS time,
           arg_max(value, event_time) FILTER (value IS NOT NULL) AS value
    FROM {unpivot_fields("readings", "sensor_id, event_time")} GROUP BY ALL"""

LOCATION_SERIES = f"""
    WITH {READINGS_CTE}
    SELECT location, {bucket("event_time", 30)} + INTERVAL 30 SECOND AS time,
           {expand_template("avg(@) FILTER (isfinite(@)) AS @")},
           count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count
    FROM readings GROUP BY ALL"""

CHART_ENVELOPE = f"""
    WITH {READINGS_CTE}
    SELECT sensor_id, date_trunc('hour', event_time) AS hour_start,
           min(event_time) AS first_time, arg_min(pm2_5, event_time) AS first_pm,
           max(event_time) AS last_time, arg_max(pm2_5, event_time) AS last_pm,
           first(event_time ORDER BY pm2_5, event_time) AS min_time, min(pm2_5) AS min_pm,
           first(event_time ORDER BY pm2_5 DESC, event_time) AS max_time, max(pm2_5) AS max_pm
    FROM readings WHERE isfinite(pm2_5) GROUP BY ALL"""

RESAMPLE_TO_GRID = f"""
    WITH {READINGS_CTE},
    neighbours AS (
        SELECT sensor_id, event_time, temperature, {bucket("event_time", 900)} AS quarter,
               lead(event_time) OVER along AS next_time, lead(temperature) OVER along AS next_temperature
        FROM readings WHERE isfinite(temperature) WINDOW along AS (PARTITION BY sensor_id ORDER BY event_time)
    )
    SELECT sensor_id, event_time AS time, temperature, false AS interpolated FROM neighbours WHERE event_time = quarter
    UNION ALL
    SELECT sensor_id, time,
           temperature + (next_temperature - temperature)
               * (epoch_us(time) - epoch_us(event_time)) / (epoch_us(next_time) - epoch_us(event_time)),
           true
    FROM (SELECT *, quarter + to_minutes(15 * unnest(range(1, 10))) AS time FROM neighbours)
    WHERE next_time <= event_time + INTERVAL 2 HOUR AND time < next_time"""

ROLLING_DAY_PARTICULATES = f"""
    WITH {READINGS_CTE}
    SELECT sensor_id, event_time, count(*) OVER span AS value_count,
           avg(pm2_5) OVER span AS mean_24h, max(pm2_5) OVER span AS max_24h
    FROM readings WHERE isfinite(pm2_5)
    WINDOW span AS (
        PARTITION BY sensor_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )"""

SMOOTHED_PM25 = f"""
    WITH RECURSIVE {READINGS_CTE},
    steps AS MATERIALIZED (
        SELECT sensor_id, event_time, pm2_5, row_number() OVER along AS step,
               pow(0.5, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER along) / 600e6) AS weight
        FROM readings WHERE isfinite(pm2_5) WINDOW along AS (PARTITION BY sensor_id ORDER BY event_time)
    ),
    walked AS (
        SELECT sensor_id, event_time, pm2_5, pm2_5 AS smoothed, step FROM steps WHERE step = 1
        UNION ALL
        SELECT s.sensor_id, s.event_time, s.pm2_5, s.weight * w.smoothed + (1 - s.weight) * s.pm2_5, s.step
        FROM walked AS w JOIN steps AS s ON s.sensor_id = w.sensor_id AND s.step = w.step + 1
    )
    SELECT * EXCLUDE (step) FROM walked"""
