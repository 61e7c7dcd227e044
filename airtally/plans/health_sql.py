"""DuckDB SQL reference queries for the jobs in `health`."""

from airtally.plans.common_sql import (
    ARCHIVE_CTE,
    HAVERSINE_KM,
    NOW,
    LOCATION_OR_UNKNOWN,
    GEOLOCATED_SENSORS_CTE,
    READINGS_CTE,
    METRIC_COLUMNS,
    bucket,
    unpivot_fields,
    round_decimal,
    to_utc,
)

SENSOR_DATA_QUALITY = f"""
    WITH {READINGS_CTE}
    SELECT sensor_id, field, count(*) AS reading_count, count(*) - count(value) AS null_count,
           count(*) FILTER (NOT isfinite(value)) AS nonfinite_count,
           count(*) FILTER (isfinite(value) AND CASE field
               WHEN 'temperature' THEN false WHEN 'humidity' THEN value NOT BETWEEN 0 AND 100
               WHEN 'co2_ppm' THEN value < 300 WHEN 'aqi' THEN value NOT BETWEEN 0 AND 500 ELSE value < 0 END
           ) AS out_of_range_count,
           avg(value) FILTER (isfinite(value)) AS true_mean,
           avg(coalesce(value, 0)) FILTER (isfinite(coalesce(value, 0))) AS zero_filled_mean
    FROM {unpivot_fields("readings", "sensor_id")} GROUP BY sensor_id, field"""

AQI_AUDIT = f"""
    WITH {READINGS_CTE},
    expected AS (
        SELECT sensor_id, event_time, pm2_5, aqi, {round_decimal("least(pm2_5 / 35.4 * 150, 500)", 1)} AS expected_aqi
        FROM readings WHERE isfinite(pm2_5)
    )
    SELECT *, CASE WHEN isfinite(aqi) THEN 'differs' ELSE 'missing' END AS problem
    FROM expected WHERE aqi IS NULL OR NOT isfinite(aqi) OR abs(aqi - expected_aqi) > 0.05"""

STUCK_VALUES = f"""
    WITH {READINGS_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, field ORDER BY event_time)
                  - row_number() OVER (PARTITION BY sensor_id, field, value ORDER BY event_time) AS run
        FROM {unpivot_fields("readings", "sensor_id, event_time")} WHERE isfinite(value) AND field <> 'aqi'
    )
    SELECT sensor_id, field, min(event_time) AS start_time, max(event_time) AS end_time, value, count(*) AS value_count
    FROM numbered GROUP BY sensor_id, field, value, run HAVING count(*) >= 6"""

PEER_DEVIATION = f"""
    WITH {READINGS_CTE},
    hours AS (
        SELECT sensor_id, location, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS mean
        FROM readings WHERE isfinite(temperature) AND location <> 'unknown' GROUP BY ALL
    ),
    compared AS (
        SELECT *, mean - median(mean) OVER peers AS deviation FROM hours
        WINDOW peers AS (PARTITION BY location, hour_start) QUALIFY count(*) OVER peers >= 3
    )
    SELECT sensor_id, location, hour_start::DATE AS day, count(*) AS hour_count,
           avg(deviation) AS mean_deviation, max(abs(deviation)) AS max_abs_deviation
    FROM compared GROUP BY ALL"""

STORE_RECONCILIATION = f"""
    WITH {ARCHIVE_CTE},
    points AS (
        SELECT {LOCATION_OR_UNKNOWN} AS location, sensor_id, event_time, count(*) AS copies, count(DISTINCT reading_id) AS ids,
               count(DISTINCT ({METRIC_COLUMNS})) AS contents
        FROM identified GROUP BY ALL
    )
    SELECT location, event_time::DATE AS day, sum(copies)::BIGINT AS row_count, sum(ids)::BIGINT AS sent_count,
           count(*) AS point_count, count(*) FILTER (ids > 1) AS resent_points,
           count(*) FILTER (contents > 1) AS conflict_points
    FROM points GROUP BY ALL"""

WATERMARK_DELAY_SWEEP = f"""
    WITH {ARCHIVE_CTE},
    used AS (
        SELECT DISTINCT reading_id, event_time, {bucket("arrived_at", 30)} AS batch
        FROM identified WHERE event_time <= arrived_at + INTERVAL 1 MINUTE
    ),
    fronts AS (
        SELECT batch,
               max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM used GROUP BY batch
    ),
    judged AS (
        SELECT delay_seconds, reading_id,
               ({bucket("event_time", 30)} + to_seconds(30 + delay_seconds) <= front)::INT
               + ({bucket("event_time", 30)} + to_seconds(60 + delay_seconds) <= front)::INT AS missed
        FROM (SELECT unnest([0, 30, 120, 600, 3600]) AS delay_seconds)
        LEFT JOIN (used JOIN fronts USING (batch)) ON true
    )
    SELECT delay_seconds, count(reading_id) AS reading_count,
           count(*) FILTER (missed = 1) AS missed_one, count(*) FILTER (missed = 2) AS missed_both
    FROM judged GROUP BY delay_seconds"""

LOST_OFFSETS = f"""
    SELECT msg_partition, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - lag(msg_offset) OVER along - 1 AS missing_count,
           lag({to_utc("arrived_at")}) OVER along AS before_time, {to_utc("arrived_at")} AS after_time
    FROM sensor_messages WINDOW along AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0"""

TOPIC_PARTITION_LOAD = f"""
    WITH batches AS (
        SELECT msg_partition, {bucket(to_utc("arrived_at"), 5)} AS start, count(*) AS messages,
               sum(coalesce(octet_length(payload), 0)) AS bytes
        FROM sensor_messages GROUP BY ALL
    )
    SELECT msg_partition, sum(messages)::BIGINT AS message_count, sum(bytes)::BIGINT AS payload_bytes,
           max(messages) AS peak_messages, first(start ORDER BY messages DESC, start) AS peak_start,
           sum(messages) / (SELECT count(*) FROM sensor_messages) AS share
    FROM batches GROUP BY msg_partition"""

SENSOR_CLOCK_HEALTH = f"""
    WITH {ARCHIVE_CTE},
    sent AS (
        SELECT DISTINCT reading_id, sensor_id, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay,
               CASE WHEN delay BETWEEN -60 AND 30 * 86400 THEN delay END AS plausible
        FROM archive WHERE sensor_id IS NOT NULL
    )
    SELECT sensor_id, count(*) AS reading_count, count(*) - count(delay) AS untimed_count,
           count(*) FILTER (delay < -60) AS ahead_count, count(*) FILTER (delay > 30 * 86400) AS reset_count,
           count(*) FILTER (plausible > 120) AS late_count,
           avg(plausible) AS mean_delay_seconds, max(plausible) AS max_delay_seconds
    FROM sent GROUP BY sensor_id"""

FLEET_STATUS = f"""
    WITH {ARCHIVE_CTE},
    senders AS (
        SELECT sensor_id, count(DISTINCT reading_id) AS readings, max(arrived_at) AS last_heard
        FROM archive WHERE sensor_id IS NOT NULL GROUP BY sensor_id
    )
    SELECT coalesce(s.sensor_id, c.sensor_id) AS sensor_id, c.location AS catalog_location,
           coalesce(readings, 0) AS reading_count, last_heard,
           CASE WHEN c.sensor_id IS NULL THEN 'unlisted' WHEN s.sensor_id IS NULL THEN 'never_seen'
                WHEN last_heard < {NOW} - INTERVAL 5 MINUTE THEN 'silent' ELSE 'active' END AS status
    FROM senders AS s FULL JOIN sensor_catalog AS c ON s.sensor_id = c.sensor_id"""

SENSOR_OUTAGES = f"""
    WITH {ARCHIVE_CTE},
    gaps AS (
        SELECT sensor_id, event_time AS gap_start,
               lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_end
        FROM identified WHERE event_time BETWEEN arrived_at - INTERVAL 30 DAY AND arrived_at + INTERVAL 1 MINUTE
    )
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM gaps WHERE gap_end > gap_start + INTERVAL 3 HOUR"""

SENSOR_LOCATION_HISTORY = f"""
    WITH {READINGS_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
                  - row_number() OVER (PARTITION BY sensor_id, location ORDER BY event_time) AS run
        FROM readings WHERE location <> 'unknown'
    ),
    stays AS (
        SELECT sensor_id, location, min(event_time) AS valid_from, count(*) AS reading_count
        FROM numbered GROUP BY sensor_id, location, run
    )
    SELECT sensor_id, valid_from, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS valid_to,
           stays.location, reading_count, coalesce(stays.location = c.location, false) AS in_catalog
    FROM stays LEFT JOIN sensor_catalog AS c USING (sensor_id)"""

NEAREST_SENSORS = f"""
    WITH {GEOLOCATED_SENSORS_CTE},
    pairs AS (
        SELECT a.sensor_id, b.sensor_id AS neighbor_id, {HAVERSINE_KM} AS distance_km
        FROM placed AS a JOIN placed AS b ON a.sensor_id <> b.sensor_id
    )
    SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY round(distance_km, 6), neighbor_id)::INT
           AS position, neighbor_id, distance_km
    FROM pairs WHERE distance_km <= 5 QUALIFY position <= 3"""
