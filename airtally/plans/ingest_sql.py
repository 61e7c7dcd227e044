"""DuckDB SQL equivalents of the jobs in `ingest`."""

from airtally.plans.common_sql import (
    ANOMALY_FLAG,
    PARSED_TIMESTAMP,
    MESSAGE_POINTS_CTE,
    MESSAGES_CTE,
    JSON_NUMBER_TEMPLATE,
    LOCATION_OR_UNKNOWN,
    METRIC_COLUMNS,
    expand_template,
    explode_windows,
    window_statistics_sql,
)


def _window_entries_cte(*cutoffs: str) -> str:
    """Build CTEs where `entered` has one row per valid message and window still open at its batch's watermark."""
    batch_index = " + ".join(
        f"(arrived_at >= TIMESTAMP '{cutoff}')::INT" for cutoff in cutoffs
    )
    return f"""{MESSAGES_CTE},
    delivered AS (SELECT *, {batch_index} AS delivery FROM valid),
    entered AS (
        SELECT * FROM {explode_windows("delivered")} AS entry
        WHERE coalesce(
            window_end > (SELECT max(event_time) FROM delivered WHERE delivery < entry.delivery) - INTERVAL 2 MINUTE,
            true
        )
    )"""


_FOUR_BATCH_ENTRIES_CTE = _window_entries_cte(
    "2025-07-09 23:30:00", "2025-07-10 00:00:00", "2025-07-10 00:30:00"
)

DECODE_MESSAGES = f"""
    WITH {MESSAGES_CTE}
    SELECT msg_partition, msg_offset, sensor_id, location, latitude, longitude, stamp AS "timestamp", {METRIC_COLUMNS}, event_time
    FROM decoded WHERE sensor_id IS NOT NULL"""

QUARANTINE_MESSAGES = f"""
    WITH {MESSAGES_CTE}
    SELECT msg_partition, msg_offset, arrived_at,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN doc IS NULL THEN 'not_object'
                WHEN sensor_id IS NULL THEN 'no_sensor_id'
                ELSE 'bad_time' END AS reason,
           coalesce(octet_length(payload), 0) AS payload_bytes
    FROM decoded WHERE sensor_id IS NULL OR event_time IS NULL"""

INGEST_READINGS_STREAM = (
    f"WITH {MESSAGES_CTE}, {MESSAGE_POINTS_CTE} SELECT * FROM message_points"
)

WINDOW_STATS_STREAM = (
    f"WITH {MESSAGES_CTE} {window_statistics_sql(explode_windows('valid'))}"
)

WINDOW_STATS_LATE_DATA = (
    f"WITH {_FOUR_BATCH_ENTRIES_CTE} {window_statistics_sql('entered')}"
)

RUN_PROCESSOR_WITH_RESTART = f"""
    WITH {_window_entries_cte("2025-07-10 00:00:00")}, {MESSAGE_POINTS_CTE},
    windows AS ({window_statistics_sql("entered")})
    SELECT location, any_value(point_count) AS point_count, count(window_end) AS window_count,
           coalesce(sum(reading_count), 0)::BIGINT AS window_readings,
           coalesce(sum(anomaly_count), 0)::BIGINT AS window_anomalies
    FROM (SELECT location, count(*) AS point_count FROM message_points GROUP BY location)
    LEFT JOIN windows USING (location)
    GROUP BY location"""

BATCH_WRITE_COUNTS = f"""
    WITH {_FOUR_BATCH_ENTRIES_CTE}
    SELECT delivery, count(*) AS raw_points,
           (SELECT count(DISTINCT (location, window_end)) FROM entered WHERE delivery = d.delivery) AS agg_points
    FROM delivered AS d GROUP BY delivery"""

RECOVER_REJECTED_MESSAGES = f"""
    WITH {MESSAGES_CTE},
    rejects AS (
        SELECT msg_partition, msg_offset, decoded.arrived_at, try(decode(msg_key)) AS key_text,
               try(decode(decoded.payload)::JSON) AS whole
        FROM decoded JOIN sensor_messages USING (msg_partition, msg_offset)
        WHERE sensor_id IS NULL OR event_time IS NULL
    ),
    items AS (
        SELECT *, unnest(docs) AS doc, generate_subscripts(docs, 1)::INT - 1 AS item
        FROM (SELECT *, if(json_type(whole) = 'ARRAY', whole -> '$[*]', [whole]) AS docs FROM rejects)
    ),
    candidates AS (
        SELECT *, {PARSED_TIMESTAMP} AS sent_time FROM (
            SELECT *, doc ->> 'sensor_id' AS sent_id, doc ->> 'location' AS location, doc ->> 'timestamp' AS stamp,
                   {expand_template(JSON_NUMBER_TEMPLATE)}
            FROM items WHERE json_type(doc) = 'OBJECT'
        )
    )
    SELECT msg_partition, msg_offset, item, coalesce(sent_id, key_text) AS sensor_id, {LOCATION_OR_UNKNOWN} AS location,
           coalesce(sent_time, arrived_at) AS event_time, {expand_template("coalesce(@, 0) AS @")}, {ANOMALY_FLAG} AS is_anomaly,
           sent_id IS NULL AS id_from_key, sent_time IS NULL AS time_from_arrival
    FROM candidates WHERE sensor_id IS NOT NULL AND ({expand_template("isfinite(@)", separator=" OR ")})"""
