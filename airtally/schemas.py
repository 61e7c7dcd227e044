"""Explicit schemas for the wire format and input tables. Schema inference is never used."""

METRICS = ("temperature", "humidity", "co2_ppm", "pm2_5", "pm10", "aqi")
MEASURED_METRICS = ("temperature", "humidity", "co2_ppm", "pm2_5", "pm10")
SERIES_TAGS = ("sensor_id", "location")

# Field names and types of a sensor's JSON payload.
WIRE_FIELDS = {
    "sensor_id": "string",
    "location": "string",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "string",
    "temperature": "double",
    "humidity": "double",
    "co2_ppm": "double",
    "pm2_5": "double",
    "pm10": "double",
    "aqi": "double",
}


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


WIRE_READING_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for name, data_type in WIRE_FIELDS.items()
)
MESSAGES_SCHEMA = "msg_offset bigint, msg_partition bigint, arrived_at timestamp, msg_key binary, payload binary"
READINGS_SCHEMA = (
    "reading_id bigint, sensor_id string, location string, latitude double, longitude double, "
    f"event_time timestamp, {double_columns_ddl(METRICS)}, arrived_at timestamp"
)
SAMPLES_SCHEMA = f"sample_id bigint, sensor_id string, sampled_at timestamp, {double_columns_ddl(MEASURED_METRICS)}"
CATALOG_SCHEMA = "sensor_id string, location string, latitude double, longitude double"
INSPECTIONS_SCHEMA = (
    "inspection_id bigint, sensor_id string, inspected_on date, verdict string"
)
PANEL_REQUESTS_SCHEMA = "request_id bigint, field string, range_start timestamp, range_stop timestamp, every_seconds int"
