"""DuckDB SQL fragments shared by the reference queries in the other `_sql` modules.

The queries define each job's expected result as simply as possible, with no regard for scale. Thresholds and dates
are hard-coded rather than imported, to keep the check independent. All times are UTC timestamps without a time zone.
"""

NOW = "TIMESTAMP '2025-07-09 23:00:10'"
METRICS = ("temperature", "humidity", "co2_ppm", "pm2_5", "pm10", "aqi")
METRIC_COLUMNS = ", ".join(METRICS)
ANOMALY_CONDITION = "(temperature > 38 OR temperature < -5 OR humidity > 92 OR co2_ppm > 1000 OR pm2_5 > 50 OR aqi > 150)"
ANOMALY_FLAG = f"coalesce({ANOMALY_CONDITION}::INT, 0)"
LOCATION_OR_UNKNOWN = "coalesce(nullif(location, ''), 'unknown')"
BAND_THRESHOLDS = {
    "temperature": {38: "red"},
    "humidity": {92: "red"},
    "co2_ppm": {700: "orange", 1000: "red"},
    "pm2_5": {35: "orange", 50: "red"},
    "pm10": {35: "orange", 50: "red"},
    "aqi": {50: "yellow", 100: "orange", 150: "red"},
}


def expand_template(
    template: str, names: tuple[str, ...] = METRICS, separator: str = ", "
) -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(timestamp: str, seconds: int | str) -> str:
    """Return SQL for the start of the epoch-aligned bucket."""
    return f"time_bucket(to_seconds({seconds}), {timestamp}, TIMESTAMP '1970-01-01')"


def band(value: str, thresholds: dict[int, str], default: str = "green") -> str:
    when_clauses = " ".join(
        f"WHEN {value} >= {bound} THEN '{thresholds[bound]}'"
        for bound in sorted(thresholds, reverse=True)
    )
    return f"CASE WHEN {value} IS NULL OR isnan({value}) THEN NULL {when_clauses} ELSE '{default}' END"


def unpivot_fields(table: str, columns: str, fields: tuple[str, ...] = METRICS) -> str:
    """Return a subquery that unpivots `fields` into `field` and `value` columns."""
    return (
        "("
        + expand_template(
            f"SELECT {columns}, '@' AS field, @::DOUBLE AS value FROM {table}",
            fields,
            " UNION ALL ",
        )
        + ")"
    )


def explode_windows(table: str) -> str:
    """Return a subquery that emits each row once for each of its two sliding windows."""
    window_end = f"{bucket('event_time', 30)} + to_seconds(unnest([30, 60]))"
    return f"(SELECT * REPLACE ({LOCATION_OR_UNKNOWN} AS location), {window_end} AS window_end FROM {table})"


def window_statistics_sql(windowed_table: str) -> str:
    return f"""
        SELECT location, window_end,
               {expand_template("coalesce(avg(@), 0) AS avg_@", ("temperature", "humidity", "co2_ppm", "aqi"))},
               coalesce(max(temperature), 0) AS max_temperature, coalesce(min(temperature), 0) AS min_temperature,
               sum({ANOMALY_FLAG})::BIGINT AS anomaly_count, count(*) AS reading_count
        FROM {windowed_table} GROUP BY location, window_end"""


# Materialised to prevent predicate pushdown, because Parquet statistics exclude NaN.
ARCHIVE_CTE = f"""
    archive AS MATERIALIZED (
        SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("arrived_at")} AS arrived_at) FROM sensor_readings
    ),
    identified AS (SELECT * FROM archive WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)"""

POINTS_CTE = f"""{ARCHIVE_CTE},
    points AS (
        SELECT * FROM (
            SELECT sensor_id, {LOCATION_OR_UNKNOWN} AS location, event_time, {expand_template("coalesce(@, 0) AS @")},
                   {ANOMALY_FLAG} AS is_anomaly, reading_id
            FROM identified
        ) QUALIFY row_number() OVER (PARTITION BY sensor_id, location, event_time ORDER BY reading_id DESC) = 1
    )"""

READINGS_CTE = f"""{ARCHIVE_CTE},
    readings AS (
        SELECT * REPLACE ({LOCATION_OR_UNKNOWN} AS location) FROM identified
        QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY reading_id DESC) = 1
    )"""

# Must follow ARCHIVE_CTE or POINTS_CTE in the WITH clause.
WINDOWS_CTE = f"""
    sent AS (SELECT DISTINCT * FROM identified),
    windows AS ({window_statistics_sql(explode_windows("sent"))})"""

JSON_NUMBER_TEMPLATE = "CASE WHEN json_type(doc -> '@') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> '@')::DOUBLE END AS @"
_TIMESTAMP_WITH_ZONE = r"CASE WHEN regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$') THEN stamp ELSE stamp || 'Z' END"
PARSED_TIMESTAMP = to_utc(f"try_cast({_TIMESTAMP_WITH_ZONE} AS TIMESTAMPTZ)")

MESSAGES_CTE = f"""
    messages AS (
        SELECT msg_partition, msg_offset, {to_utc("arrived_at")} AS arrived_at, payload,
               CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text::JSON END AS doc
        FROM (SELECT *, try(decode(payload)) AS text FROM sensor_messages)
    ),
    decoded AS (
        SELECT *, {PARSED_TIMESTAMP} AS event_time FROM (
            SELECT *, doc ->> 'sensor_id' AS sensor_id, doc ->> 'location' AS location, doc ->> 'timestamp' AS stamp,
                   {expand_template(JSON_NUMBER_TEMPLATE, ("latitude", "longitude", *METRICS))}
            FROM messages
        )
    ),
    valid AS (SELECT * EXCLUDE (payload, doc) FROM decoded WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)"""

# Must follow MESSAGES_CTE in the WITH clause.
MESSAGE_POINTS_CTE = f"""
    message_points AS (
        SELECT sensor_id, location, event_time, {expand_template("coalesce(@, 0) AS @")}, {ANOMALY_FLAG} AS is_anomaly
        FROM (SELECT * REPLACE ({LOCATION_OR_UNKNOWN} AS location) FROM valid)
        QUALIFY row_number() OVER (
            PARTITION BY sensor_id, location, event_time ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC
        ) = 1
    )"""

GEOLOCATED_SENSORS_CTE = """
    placed AS (SELECT * FROM sensor_catalog WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

# Great-circle distance between two rows aliased as a and b.
HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""


def round_decimal(value: str, decimals: int) -> str:
    """Return SQL that rounds the decimal representation of `value`, with ties rounded away from zero."""
    return f"coalesce(round(try_cast(({value})::VARCHAR AS DECIMAL(38, 20)), {decimals})::DOUBLE, {value})"
