"""DuckDB SQL equivalents of the jobs in `storage`."""

from airtally.plans.common_sql import (
    ARCHIVE_CTE,
    ANOMALY_FLAG,
    MESSAGE_POINTS_CTE,
    MESSAGES_CTE,
    NOW,
    LOCATION_OR_UNKNOWN,
    POINTS_CTE,
    READINGS_CTE,
    METRIC_COLUMNS,
    WINDOWS_CTE,
    expand_template,
    explode_windows,
)


def _format_tag(name: str) -> str:
    escaped = rf"regexp_replace(nullif({name}, ''), '([, =])', '\\\1', 'g')"
    return rf"'{name}=' || replace(replace(replace({escaped}, chr(9), '\t'), chr(10), '\n'), chr(13), '\r')"


_FIELD_TEMPLATE = "CASE WHEN isfinite(@) THEN '@=' || @ END"

REBUILD_WINDOW_TABLE = f"WITH {ARCHIVE_CTE}, {WINDOWS_CTE} SELECT * FROM windows"

BACKFILL_MERGE = f"""
    WITH {POINTS_CTE}, {MESSAGES_CTE}, {MESSAGE_POINTS_CTE}
    SELECT p.* EXCLUDE (reading_id), 'kept' AS origin
    FROM points AS p ANTI JOIN message_points USING (sensor_id, location, event_time)
    UNION ALL
    SELECT m.*, CASE WHEN reading_id IS NULL THEN 'inserted' ELSE 'replaced' END
    FROM message_points AS m LEFT JOIN points USING (sensor_id, location, event_time)"""

COMPACT_POINT_VERSIONS = f"""
    WITH {POINTS_CTE},
    versions AS (
        SELECT sensor_id, {LOCATION_OR_UNKNOWN} AS location, event_time, count(DISTINCT reading_id) AS version_count
        FROM identified GROUP BY ALL
    )
    SELECT sensor_id, location, event_time, reading_id, {METRIC_COLUMNS}, version_count
    FROM points JOIN versions USING (sensor_id, location, event_time)"""

EXPIRE_OLD_POINTS = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, event_time, {METRIC_COLUMNS} FROM points WHERE event_time >= {NOW} - INTERVAL 7 DAY"""

DOWNSAMPLE_HISTORY = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS time, {expand_template("avg(@) AS @")},
           count(*) AS point_count, sum(is_anomaly)::BIGINT AS anomaly_count
    FROM points GROUP BY ALL"""

INCREMENTAL_HOURLY_ROLLUP = f"""
    WITH {READINGS_CTE}
    SELECT location, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
           {expand_template("@(temperature) FILTER (isfinite(temperature)) AS @_temperature", ("avg", "min", "max"))},
           {expand_template("avg(@) FILTER (isfinite(@)) AS avg_@", ("pm2_5", "aqi"))}
    FROM readings GROUP BY ALL"""

EXPORT_READING_POINTS = f"""
    WITH {POINTS_CTE}
    SELECT sensor_id, location, event_time, concat_ws(
        ' ',
        concat_ws(',', 'sensor_reading', {_format_tag("location")}, {_format_tag("sensor_id")}),
        concat_ws(
            ',',
            {expand_template(_FIELD_TEMPLATE, ("aqi", "co2_ppm", "humidity"))},
            'is_anomaly=' || is_anomaly || 'i',
            {expand_template(_FIELD_TEMPLATE, ("pm10", "pm2_5", "temperature"))}
        ),
        epoch_us(event_time)::HUGEINT * 1000
    ) AS line
    FROM points"""

WITHDRAW_FAULTY_TEMPERATURES = f"""
    WITH {ARCHIVE_CTE},
    judged AS (
        SELECT DISTINCT *, {ANOMALY_FLAG} AS flag_before, temperature IS NOT NULL AND EXISTS (
            FROM sensor_inspections AS finding
            WHERE finding.sensor_id = identified.sensor_id AND inspected_on = event_time::DATE
                  AND verdict IN ('stuck', 'offset', 'noisy')
        ) AS is_withdrawn
        FROM identified
    ),
    repaired AS (SELECT * REPLACE (if(is_withdrawn, NULL, temperature) AS temperature) FROM judged)
    SELECT location, window_end, count(*) FILTER (is_withdrawn) AS withdrawn_count, count(*) AS reading_count,
           {expand_template("coalesce(@(temperature), 0) AS @_temperature", ("avg", "max", "min"))},
           sum(flag_before)::BIGINT AS anomalies_before, sum({ANOMALY_FLAG})::BIGINT AS anomaly_count
    FROM {explode_windows("repaired")} GROUP BY location, window_end HAVING withdrawn_count > 0"""
