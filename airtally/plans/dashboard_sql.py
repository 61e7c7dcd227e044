"""DuckDB SQL reference queries for the jobs in `dashboard`."""

from airtally.plans.common_sql import (
    ARCHIVE_CTE,
    BAND_THRESHOLDS,
    ANOMALY_FLAG,
    NOW,
    LOCATION_OR_UNKNOWN,
    POINTS_CTE,
    WINDOWS_CTE,
    band,
    bucket,
    unpivot_fields,
    round_decimal,
    to_utc,
)

_PANEL_ID = """
    CASE field WHEN 'temperature' THEN 5 WHEN 'humidity' THEN 6 WHEN 'co2_ppm' THEN 7 WHEN 'aqi' THEN 8 ELSE 9 END"""
_UNPIVOTED_POINTS = unpivot_fields("points", "sensor_id, location, event_time")
_BUCKET_END = f"{bucket('event_time', 30)} + INTERVAL 30 SECOND"
_BUCKET_MEANS = f"""
    SELECT sensor_id, location, field, {_BUCKET_END} AS time, avg(value) AS value FROM {_UNPIVOTED_POINTS} GROUP BY ALL"""


def _in_last_minutes(minutes: int, time_col: str = "event_time") -> str:
    return f"{time_col} >= {NOW} - INTERVAL {minutes} MINUTE AND {time_col} < {NOW}"


def _recent_means_sql(minutes: int) -> str:
    return f"""
        SELECT sensor_id, location, field, least({_BUCKET_END}, {NOW}) AS time, avg(value) AS value
        FROM {_UNPIVOTED_POINTS} WHERE {_in_last_minutes(minutes)} GROUP BY ALL"""


def _chart_sql(field: str) -> str:
    band_expr = band("round(value, 6)", BAND_THRESHOLDS[field])
    return f"SELECT *, {band_expr} AS band FROM ({_recent_means_sql(15)}) WHERE field = '{field}'"


def aqi_label(aqi_expr: str) -> str:
    return f"""
        CASE WHEN {aqi_expr} BETWEEN 0 AND 50 THEN 'Bun' WHEN {aqi_expr} BETWEEN 51 AND 100 THEN 'Moderat'
             WHEN {aqi_expr} BETWEEN 101 AND 500 THEN 'Nesănătos' END"""


DASHBOARD_REFRESH = f"""
    WITH {POINTS_CTE}, {WINDOWS_CTE},
    figures AS (
        SELECT 1 AS panel, count(*)::DOUBLE AS value FROM points WHERE {_in_last_minutes(60)}
        UNION ALL SELECT 2, count(*) FROM points WHERE {_in_last_minutes(60)} AND is_anomaly = 1
        UNION ALL SELECT 3, avg(temperature) FROM points WHERE {_in_last_minutes(5)}
        UNION ALL SELECT 4, avg(aqi) FROM points WHERE {_in_last_minutes(5)}
    )
    SELECT {_PANEL_ID} AS panel, * FROM ({_recent_means_sql(15)})
    UNION ALL SELECT panel, NULL, NULL, NULL, {NOW}, value FROM figures
    UNION ALL SELECT 10, NULL, location, NULL, window_end, anomaly_count
    FROM windows WHERE {_in_last_minutes(15, "window_end")}"""

READINGS_LAST_HOUR = f"WITH {POINTS_CTE} SELECT count(*) AS reading_count FROM points WHERE {_in_last_minutes(60)}"

ANOMALIES_LAST_HOUR = f"""
    WITH {POINTS_CTE}
    SELECT count(*) AS anomaly_count, {band("count(*)", {5: "orange", 20: "red"})} AS band
    FROM points WHERE {_in_last_minutes(60)} AND is_anomaly = 1"""

CURRENT_TEMPERATURE = f"""
    WITH {POINTS_CTE}
    SELECT avg(temperature) AS mean_temperature,
           {band("round(avg(temperature), 6)", {10: "green", 30: "orange", 38: "red"}, "blue")} AS band
    FROM points WHERE {_in_last_minutes(5)}"""

CURRENT_AQI = f"""
    WITH {POINTS_CTE}
    SELECT avg(aqi) AS mean_aqi, {band("round(avg(aqi), 6)", BAND_THRESHOLDS["aqi"])} AS band,
           {aqi_label("round(avg(aqi), 6)")} AS label
    FROM points WHERE {_in_last_minutes(5)}"""

TEMPERATURE_SERIES = f"WITH {POINTS_CTE} {_chart_sql('temperature')}"

HUMIDITY_SERIES = f"WITH {POINTS_CTE} {_chart_sql('humidity')}"

CO2_SERIES = f"WITH {POINTS_CTE} {_chart_sql('co2_ppm')}"

AQI_SERIES = f"WITH {POINTS_CTE} {_chart_sql('aqi')}"

PARTICULATE_SERIES = f"""
    WITH {POINTS_CTE}
    SELECT 'PM2.5' AS result, * FROM ({_chart_sql("pm2_5")}) UNION ALL SELECT 'PM10', * FROM ({_chart_sql("pm10")})"""

ANOMALY_WINDOWS = f"""
    WITH {ARCHIVE_CTE}, {WINDOWS_CTE}
    SELECT location, window_end AS time, anomaly_count AS value, {band("anomaly_count", {1: "red"})} AS band
    FROM windows WHERE {_in_last_minutes(15, "window_end")}"""

TEMPERATURE_5M_BY_30S = f"WITH {POINTS_CTE} SELECT * FROM ({_recent_means_sql(5)}) WHERE field = 'temperature'"

LEGEND_SUMMARY = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, field, count(*) AS bucket_count, avg(value) AS mean_value,
           max(value) AS max_value, min(value) AS min_value, arg_max(value, time) AS last_value
    FROM ({_BUCKET_MEANS}) GROUP BY ALL"""

ANOMALY_LEGEND = f"""
    WITH {ARCHIVE_CTE}, {WINDOWS_CTE},
    totals AS (SELECT {LOCATION_OR_UNKNOWN} AS location, sum({ANOMALY_FLAG})::BIGINT AS total FROM sent GROUP BY ALL)
    SELECT location, count(*) AS window_count, sum(anomaly_count)::BIGINT AS sum_value, max(anomaly_count) AS max_value,
           arg_max(anomaly_count, window_end) AS last_value, any_value(total) AS anomaly_count
    FROM windows JOIN totals USING (location) GROUP BY location"""

RANK_AT_TIME = f"""
    WITH {POINTS_CTE}
    SELECT *, row_number() OVER (
        PARTITION BY panel, time ORDER BY round(value, 9) DESC, sensor_id, location, field
    ) AS position
    FROM (SELECT {_PANEL_ID} AS panel, * FROM ({_BUCKET_MEANS}))"""

ANSWER_PANEL_REQUESTS = f"""
    WITH {POINTS_CTE},
    requests AS (
        SELECT * REPLACE ({to_utc("range_start")} AS range_start, {to_utc("range_stop")} AS range_stop)
        FROM panel_requests WHERE every_seconds > 0
    )
    SELECT request_id, sensor_id, location, field,
           least({bucket("event_time", "every_seconds")} + to_seconds(every_seconds), range_stop) AS time,
           avg(value) AS value
    FROM requests JOIN {_UNPIVOTED_POINTS} USING (field)
    WHERE event_time >= range_start AND event_time < range_stop
    GROUP BY ALL"""

_BAND_CASES = " ".join(
    f"WHEN '{field}' THEN {band('shown', thresholds)}"
    for field, thresholds in BAND_THRESHOLDS.items()
)

SERVE_PANEL_VIEWS = f"""
    WITH {POINTS_CTE},
    requests AS (
        SELECT request_id, field, {to_utc("range_start")} AS range_start, {to_utc("range_stop")} AS range_stop,
               (epoch_us(range_stop) - epoch_us(range_start) + 299999999) // 300000000 AS bucket_seconds
        FROM panel_requests WHERE range_start < range_stop
    ),
    means AS (
        SELECT request_id, sensor_id, location, field, bucket_seconds,
               least({bucket("event_time", "bucket_seconds")} + to_seconds(bucket_seconds), range_stop) AS time,
               avg(value) AS value
        FROM requests JOIN {_UNPIVOTED_POINTS} USING (field)
        WHERE event_time >= range_start AND event_time < range_stop
        GROUP BY ALL
    )
    SELECT * EXCLUDE (shown), CASE field {_BAND_CASES} END AS band,
           row_number() OVER (PARTITION BY request_id, time ORDER BY shown DESC, sensor_id, location) AS position,
           avg(value) OVER series AS mean_value, max(value) OVER series AS max_value,
           min(value) OVER series AS min_value, arg_max(value, time) OVER series AS last_value
    FROM (SELECT *, {round_decimal("value", 6)} AS shown FROM means)
    WINDOW series AS (PARTITION BY request_id, sensor_id, location)"""
