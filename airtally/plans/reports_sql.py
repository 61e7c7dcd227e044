"""DuckDB SQL equivalents of the jobs in `reports`."""

import itertools

from airtally.plans.common_sql import (
    ARCHIVE_CTE,
    BAND_THRESHOLDS,
    ANOMALY_CONDITION,
    ANOMALY_FLAG,
    HAVERSINE_KM,
    METRICS,
    GEOLOCATED_SENSORS_CTE,
    POINTS_CTE,
    READINGS_CTE,
    band,
    unpivot_fields,
    expand_template,
)
from airtally.plans.dashboard_sql import aqi_label

_RULES = {
    "hot": ("temperature", "> 38"),
    "cold": ("temperature", "< -5"),
    "humidity": ("humidity", "> 92"),
    "co2": ("co2_ppm", "> 1000"),
    "pm2_5": ("pm2_5", "> 50"),
    "aqi": ("aqi", "> 150"),
}
_VIOLATED_RULES = ", ".join(
    f"CASE WHEN {metric} {condition} THEN '{rule}' END"
    for rule, (metric, condition) in _RULES.items()
)
_READINGS_BY_RULE = " UNION ALL ".join(
    f"SELECT *, '{rule}' AS rule, {metric} {condition} AS broken FROM readings"
    for rule, (metric, condition) in _RULES.items()
)
_POINT_BANDS = " UNION ALL ".join(
    f"SELECT location, '{field}' AS field, {band(field, thresholds)} AS band FROM points"
    for field, thresholds in BAND_THRESHOLDS.items()
)
_METRIC_PAIRS = " UNION ALL ".join(
    f"SELECT location, '{a}' AS field_a, '{b}' AS field_b, {a} AS a, {b} AS b FROM readings"
    for a, b in itertools.combinations(METRICS, 2)
)

THRESHOLD_BAND_COUNTS = f"""
    WITH {POINTS_CTE}
    SELECT location, field, band, count(*) AS point_count,
           count(*) / sum(count(*)) OVER (PARTITION BY location, field) AS share
    FROM ({_POINT_BANDS}) WHERE band IS NOT NULL GROUP BY location, field, band"""

AQI_CATEGORY_SHARES = f"""
    WITH {POINTS_CTE}
    SELECT *, count(*) AS point_count, count(*) / sum(count(*)) OVER (PARTITION BY location, day) AS share
    FROM (SELECT location, event_time::DATE AS day, {aqi_label("aqi")} AS label FROM points)
    GROUP BY location, day, label"""

DAILY_LOCATION_REPORT = f"""
    WITH {READINGS_CTE}
    SELECT ['location_day', 'location', 'day', 'all'][grouping(location, day) + 1] AS level, location, day,
           count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count, sum({ANOMALY_FLAG})::BIGINT AS anomaly_count,
           {expand_template("@(temperature) FILTER (isfinite(temperature)) AS @_temperature", ("avg", "min", "max"))},
           {expand_template("avg(@) FILTER (isfinite(@)) AS avg_@", ("humidity", "co2_ppm", "aqi"))}
    FROM (SELECT *, event_time::DATE AS day FROM readings)
    GROUP BY CUBE (location, day) HAVING count(*) > 0"""

WORST_LOCATIONS_DAILY = f"""
    WITH {READINGS_CTE},
    days AS (
        SELECT event_time::DATE AS day, location, avg(aqi) AS avg_aqi, count(*) AS reading_count
        FROM readings WHERE isfinite(aqi) GROUP BY ALL
    )
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(avg_aqi, 9) DESC, location)::INT AS position,
           location, avg_aqi, reading_count
    FROM days QUALIFY position <= 10"""

DAILY_LIMIT_EXCEEDANCES = f"""
    WITH {READINGS_CTE},
    hours AS (
        SELECT location, date_trunc('hour', event_time) AS hour_start, field, avg(value) AS mean
        FROM {unpivot_fields("readings", "location, event_time", ("pm2_5", "pm10"))} WHERE isfinite(value) GROUP BY ALL
    )
    SELECT location, hour_start::DATE AS day, field, count(*) AS hour_count, avg(mean) AS daily_mean,
           if(field = 'pm2_5', 15, 45)::DOUBLE AS daily_limit,
           CASE WHEN hour_count >= 18 THEN round(daily_mean, 6) > daily_limit END AS exceeded
    FROM hours GROUP BY location, day, field"""

HOUR_OF_DAY_PROFILE = f"""
    WITH {READINGS_CTE}
    SELECT location, field, hour(event_time)::INT AS hour_of_day, count(*) AS value_count,
           avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS stddev_value
    FROM {unpivot_fields("readings", "location, event_time")} WHERE isfinite(value) GROUP BY ALL"""

METRIC_CORRELATIONS = f"""
    WITH {READINGS_CTE},
    pairs AS (
        SELECT * REPLACE ({expand_template("CASE WHEN isfinite(a) AND isfinite(b) THEN @ END AS @", ("a", "b"))}) FROM ({_METRIC_PAIRS})
    )
    SELECT location, field_a, field_b, count(a) AS pair_count,
           CASE WHEN count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM pairs GROUP BY location, field_a, field_b"""

AQI_GRID_MAP = f"""
    WITH {READINGS_CTE}
    SELECT event_time::DATE AS day, floor(latitude * 4)::INT AS cell_row, floor(longitude * 4)::INT AS cell_col,
           count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
           avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
    FROM readings
    WHERE isfinite(aqi) AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL"""

EXPOSURE_BY_BAND = f"""
    WITH {READINGS_CTE},
    followed AS (
        SELECT sensor_id, event_time, {band("aqi", BAND_THRESHOLDS["aqi"])} AS band,
               lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS next_time
        FROM readings WHERE isfinite(aqi) QUALIFY next_time IS NOT NULL
    ),
    parts AS (
        SELECT sensor_id, day, band,
               epoch_us(least(next_time, event_time + INTERVAL 1 HOUR, day + INTERVAL 1 DAY))
               - epoch_us(greatest(event_time, day::TIMESTAMP)) AS held
        FROM (SELECT *, event_time::DATE + unnest([0, 1]) AS day FROM followed)
    )
    SELECT sensor_id, day, band, sum(held) / 1e6 AS seconds FROM parts WHERE held > 0 GROUP BY ALL"""

POLLUTION_ZONES = f"""
    WITH RECURSIVE {READINGS_CTE}, {GEOLOCATED_SENSORS_CTE},
    affected AS MATERIALIZED (
        SELECT event_time::DATE AS day, sensor_id, placed.latitude, placed.longitude
        FROM readings JOIN placed USING (sensor_id) WHERE isfinite(aqi) GROUP BY ALL HAVING round(avg(aqi), 6) >= 100
    ),
    links AS MATERIALIZED (
        SELECT day, a.sensor_id AS member, b.sensor_id AS other
        FROM affected AS a JOIN affected AS b USING (day) WHERE {HAVERSINE_KM} <= 2
    ),
    reached AS (
        SELECT day, sensor_id, sensor_id AS member FROM affected
        UNION SELECT day, sensor_id, other FROM reached JOIN links USING (day, member)
    )
    SELECT day, sensor_id, min(member) AS zone_id, count(*) AS zone_size FROM reached GROUP BY ALL"""

FLAG_ANOMALIES = f"""
    WITH {ARCHIVE_CTE}
    SELECT DISTINCT reading_id, sensor_id, {ANOMALY_CONDITION} AS is_anomaly, {ANOMALY_FLAG} AS stored_flag,
           concat_ws(',', {_VIOLATED_RULES}) AS breaches
    FROM archive WHERE sensor_id IS NOT NULL"""

ANOMALY_RULE_BREAKDOWN = f"""
    WITH {READINGS_CTE}
    SELECT location, rule, count(broken) AS tested_count, count(*) FILTER (broken) AS breach_count,
           count(*) FILTER (concat_ws(',', {_VIOLATED_RULES}) = rule) AS sole_count,
           count(DISTINCT sensor_id) FILTER (broken) AS sensor_count
    FROM ({_READINGS_BY_RULE}) GROUP BY location, rule"""

THRESHOLD_SWEEP = f"""
    WITH {READINGS_CTE},
    rules (rule, field, usual) AS (
        VALUES ('hot', 'temperature', 38), ('cold', 'temperature', -5), ('humidity', 'humidity', 92),
               ('co2', 'co2_ppm', 1000), ('pm2_5', 'pm2_5', 50), ('aqi', 'aqi', 150)
    ),
    tried AS (
        SELECT rule, "percent", sensor_id, usual * "percent" / 100 AS bound,
               if(rule = 'cold', value < bound, value > bound) AS broken
        FROM (SELECT *, unnest([80, 90, 100, 110, 125]) AS "percent" FROM rules)
        JOIN {unpivot_fields("readings", "sensor_id")} USING (field)
    )
    SELECT rule, "percent", bound, count(*) FILTER (broken) AS breach_count,
           count(DISTINCT sensor_id) FILTER (broken) AS sensor_count
    FROM tried GROUP BY ALL"""

ANOMALY_EPISODES = f"""
    WITH {READINGS_CTE},
    numbered AS (
        SELECT *, {ANOMALY_FLAG} AS flag, sum(1 - {ANOMALY_FLAG}) OVER along AS normal_so_far, lead(event_time) OVER along AS next_time
        FROM readings WINDOW along AS (PARTITION BY sensor_id ORDER BY event_time)
    )
    SELECT sensor_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reading_count,
           max(aqi) FILTER (isfinite(aqi)) AS peak_aqi, last(next_time ORDER BY event_time) AS recovered_at
    FROM numbered WHERE flag = 1 GROUP BY sensor_id, normal_so_far"""

SPIKE_READINGS = f"""
    WITH {READINGS_CTE}
    SELECT sensor_id, field, event_time, value, median(value) OVER five AS baseline
    FROM {unpivot_fields("readings", "sensor_id, event_time", ("temperature", "pm2_5", "pm10"))} WHERE isfinite(value)
    WINDOW five AS (PARTITION BY sensor_id, field ORDER BY event_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER five = 5 AND baseline >= 5 AND value > 2 * baseline"""
