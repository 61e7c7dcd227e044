"""Repair stored data by recovering rejected readings and removing faulty temperatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    when,
)

from airtally.functions import wire
from airtally.functions.clock import DAY, bucket_index, to_micros, shift_time, utc_day
from airtally.functions.rules import DEFAULT_RULES, Rules, is_anomalous
from airtally.functions.values import null_to_zero
from airtally.operators.messages import ARRIVAL_ORDER
from airtally.operators.readings import POINT_KEY, to_points, fill_missing_location
from airtally.operators.recovery import recovered_points
from airtally.operators.skew import join_lookup
from airtally.operators.versions import latest
from airtally.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    archive_windows,
)
from airtally.session import session_settings
from airtally.sources import periods
from airtally.sources.scratch import materialize
from airtally.sources.store import WINDOW_TABLE, Store
from airtally.sources.tables import KeyedTable

FAULTY_VERDICTS = ("stuck", "offset", "noisy")

_SENSOR_DAY_KEY = ["sensor_id", "day"]
_LOCATION_DAY_KEY = ["location", "day"]


def recover_messages(
    quarantine: KeyedTable, readings: KeyedTable, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Insert points recovered from the quarantine into `readings` and return all of them, including duplicates.

    The latest message for each point is inserted only if the point is not already stored, so nothing is overwritten
    and the operation is idempotent. The quarantine is not modified.
    """
    with session_settings(quarantine.spark, wire.ALLOW_DUPLICATE_KEYS_CONF):
        recovered = materialize(recovered_points(quarantine.read(), rules), "recovered")
    readings.fill_in(
        materialize(
            latest(recovered, POINT_KEY, [*ARRIVAL_ORDER, "item"]), "recovered-points"
        )
    )
    return recovered


def remove_faulty_temperatures(
    store: Store,
    archive: DataFrame,
    inspections: DataFrame,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Null out each sensor's temperatures on the days when any inspection found it faulty.

    Returns the affected stored windows with their `withdrawn_count` and `anomalies_before`. Points preserve neither
    retries nor missing values, so those windows are recomputed from `archive`, which must contain all their readings.
    The operation is idempotent.
    """
    failed_inspections = inspections.filter(col("verdict").isin(*FAULTY_VERDICTS))
    faulty_days = materialize(
        failed_inspections.select("sensor_id", col("inspected_on").alias("day"))
        .dropna()
        .distinct(),
        "faulty",
    )
    day_start = unix_date("day").cast("bigint") * to_micros(DAY)
    days = faulty_days.select(
        day_start.alias("first"), (day_start + to_micros(DAY) - 1).alias("last")
    )
    _remove_temperatures_from_points(
        store,
        faulty_days,
        days.select(*map(timestamp_micros, days.columns)).toDF(*days.columns),
        rules,
    )

    window_micros = to_micros(window_config.size)
    bounds = days.agg(
        null_to_zero(F.min("first") - window_micros),
        null_to_zero(F.max("last") + window_micros),
    ).first()
    archive_in_range = archive.filter(
        col("event_time").between(*(timestamp_micros(lit(bound)) for bound in bounds))
    )
    readings = fill_missing_location(archive_in_range).withColumn(
        "day", utc_day("event_time")
    )
    location_days = materialize(
        _find_affected_location_days(readings, faulty_days, window_config),
        "affected-places",
    )
    affected = join_lookup(readings, location_days, _LOCATION_DAY_KEY)
    repaired = materialize(
        _recompute_affected_windows(affected, faulty_days, window_config, rules),
        "repaired-windows",
    )
    join_keys = list(WINDOW_TABLE.key)
    time_ranges = periods.to_time_ranges(repaired, "window_end")
    stored = _read_current_rows(store.windows, time_ranges, location_days).select(
        *join_keys, _affected_values().alias("stored")
    )
    updates = repaired.join(stored, join_keys).filter(
        _affected_values() != col("stored")
    )
    store.windows.upsert(
        updates, periods.choose_partition_granularity(repaired, "window_end")
    )
    counts = repaired.select(*join_keys, "withdrawn_count", "anomalies_before")
    return _read_current_rows(store.windows, time_ranges, location_days).join(
        counts, join_keys
    )


def _read_current_rows(
    table: KeyedTable, ranges: DataFrame, tag_days: DataFrame
) -> DataFrame:
    """Read the current rows for the given (tag, `day`) pairs, filtering before the shuffle that resolves versions."""
    versions = table.versions(ranges=ranges)
    with_day = versions.withColumn("day", utc_day(table.layout.time))
    return table.resolve(
        join_lookup(with_day, tag_days, tag_days.columns).select(*versions.columns)
    )


def _find_affected_location_days(
    readings: DataFrame, faulty_days: DataFrame, window_config: WindowConfig
) -> DataFrame:
    """Return every (`location`, `day`) pair that a window containing a faulty temperature can overlap."""
    faulty_readings = join_lookup(
        readings.filter(isnotnull("temperature")), faulty_days, _SENSOR_DAY_KEY
    )
    day_bounds = (
        bucket_index(shift_time("event_time", offset), DAY).cast("int")
        for offset in (-window_config.size, window_config.size)
    )
    location_days = faulty_readings.select(
        "location", explode(sequence(*day_bounds)).alias("day")
    ).distinct()
    return location_days.withColumn("day", date_from_unix_date("day"))


def _affected_values() -> Column:
    """Return the window values a repair can change. The mean is rounded because it varies with summation order."""
    return struct(
        F.round("avg_temperature", 10).alias("mean"),
        "max_temperature",
        "min_temperature",
        "anomaly_count",
    )


def _remove_temperatures_from_points(
    store: Store, faulty_days: DataFrame, days: DataFrame, rules: Rules
) -> None:
    """Upsert each repair as a revision of the stored version: a replay cannot undo it, but a correction replaces it."""
    affected = _read_current_rows(store.readings, days, faulty_days).filter(
        isnull("revision")
    )
    nulled = affected.withColumns(
        {"temperature": lit(None).cast("double"), "revision": lit(1)}
    )
    revised = materialize(to_points(nulled, rules), "revised-points")
    store.readings.upsert(
        revised, periods.choose_partition_granularity(revised, "event_time")
    )


def _recompute_affected_windows(
    affected_readings: DataFrame,
    faulty_days: DataFrame,
    window_config: WindowConfig,
    rules: Rules,
) -> DataFrame:
    flagged = join_lookup(
        affected_readings,
        faulty_days.withColumn("is_faulty", lit(True)),
        _SENSOR_DAY_KEY,
        "left",
    )
    readings = flagged.withColumns(
        {
            "is_withdrawn": col("is_faulty") & isnotnull("temperature"),
            "was_anomalous": is_anomalous(rules),
            "temperature": when(isnull("is_faulty"), col("temperature")),
        }
    )
    counts = {
        "withdrawn_count": count_if("is_withdrawn"),
        "anomalies_before": count_if("was_anomalous"),
    }
    return archive_windows(readings, window_config, rules, **counts).filter(
        col("withdrawn_count") > 0
    )
