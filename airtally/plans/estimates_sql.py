"""DuckDB SQL reference queries for the jobs in `estimates` that have an exact expected result."""

from airtally.plans.common_sql import LOCATION_OR_UNKNOWN

HEAVY_SENDERS = f"""
    WITH sent AS (SELECT sensor_id, {LOCATION_OR_UNKNOWN} AS location FROM sensor_readings WHERE sensor_id IS NOT NULL)
    SELECT tag, tag_value, count(*) AS estimated_rows, (SELECT count(*) FROM sent) AS total_rows
    FROM (SELECT 'sensor_id' AS tag, sensor_id AS tag_value FROM sent UNION ALL SELECT 'location', location FROM sent)
    GROUP BY tag, tag_value HAVING count(*) * 100 >= (SELECT count(*) FROM sent)"""
