"""DuckDB SQL equivalents of the jobs in `streams`."""

from airtally.plans.common_sql import (
    ARCHIVE_CTE,
    BAND_THRESHOLDS,
    ANOMALY_CONDITION,
    ANOMALY_FLAG,
    MESSAGE_POINTS_CTE,
    MESSAGES_CTE,
    LOCATION_OR_UNKNOWN,
    METRIC_COLUMNS,
    band,
    to_utc,
)

STREAM_DEDUP_READINGS = f"WITH {MESSAGES_CTE} SELECT DISTINCT sensor_id, location, event_time, {METRIC_COLUMNS} FROM valid"

STREAM_ENRICH_SAMPLES = f"""
    SELECT sample_id, s.sensor_id, {to_utc("sampled_at")} AS sampled_at, c.sensor_id IS NOT NULL AS listed,
           location, latitude, longitude, temperature, humidity, co2_ppm, pm2_5, pm10
    FROM device_samples AS s LEFT JOIN sensor_catalog AS c ON s.sensor_id = c.sensor_id"""

STREAM_LATEST_STATE = f"""
    WITH {ARCHIVE_CTE}
    SELECT sensor_id, reading_id, location, event_time, {METRIC_COLUMNS}, {ANOMALY_FLAG} AS is_anomaly
    FROM identified WHERE event_time <= arrived_at + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC) = 1"""

STREAM_ANOMALY_SESSIONS = f"""
    WITH {MESSAGES_CTE},
    anomalies AS (SELECT {LOCATION_OR_UNKNOWN} AS location, sensor_id, event_time FROM valid WHERE {ANOMALY_CONDITION}),
    opened AS (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY location ORDER BY event_time) + INTERVAL 2 MINUTE
                  AS opens
        FROM anomalies
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY event_time) AS incident FROM opened
    )
    SELECT location, min(event_time) AS start_time, max(event_time) AS end_time,
           count(*) AS anomaly_count, count(DISTINCT sensor_id) AS sensor_count
    FROM numbered GROUP BY location, incident"""

STREAM_BAND_CHANGES = f"""
    WITH {MESSAGES_CTE},
    newest AS (
        SELECT * FROM valid QUALIFY row_number() OVER (
            PARTITION BY sensor_id, event_time ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC
        ) = 1
    ),
    banded AS (SELECT *, {band("aqi", BAND_THRESHOLDS["aqi"])} AS band FROM newest WHERE isfinite(aqi))
    SELECT sensor_id, event_time, lag(band) OVER (PARTITION BY sensor_id ORDER BY event_time) AS previous_band,
           band, aqi
    FROM banded QUALIFY previous_band IS DISTINCT FROM band"""

STREAM_CORROBORATED_ANOMALIES = f"""
    WITH {MESSAGES_CTE},
    alarms AS (SELECT DISTINCT sensor_id, location, event_time FROM valid WHERE {ANOMALY_CONDITION} AND {LOCATION_OR_UNKNOWN} <> 'unknown')
    SELECT a.sensor_id, a.location, a.event_time, count(DISTINCT b.sensor_id) AS witness_count
    FROM alarms AS a LEFT JOIN alarms AS b
      ON a.location = b.location AND a.sensor_id <> b.sensor_id
     AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
    GROUP BY a.sensor_id, a.location, a.event_time"""

STREAM_SILENCE_ALERTS = f"""
    WITH {MESSAGES_CTE}
    SELECT sensor_id, arrived_at AS last_heard, arrived_at + INTERVAL 5 MINUTE AS alert_at,
           lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS back_at
    FROM (SELECT DISTINCT sensor_id, arrived_at FROM valid)
    QUALIFY coalesce(back_at, max(arrived_at) OVER ()) > alert_at"""

STREAM_LIVE_TOTALS = f"""
    WITH {MESSAGES_CTE}, {MESSAGE_POINTS_CTE},
    clock AS (SELECT max(arrived_at) AS as_of FROM messages)
    SELECT as_of, count(event_time) AS reading_count, count(*) FILTER (is_anomaly = 1) AS anomaly_count,
           avg(temperature) FILTER (event_time >= as_of - INTERVAL 5 MINUTE) AS mean_temperature,
           avg(aqi) FILTER (event_time >= as_of - INTERVAL 5 MINUTE) AS mean_aqi
    FROM clock LEFT JOIN message_points ON event_time >= as_of - INTERVAL 1 HOUR AND event_time < as_of
    GROUP BY as_of"""
