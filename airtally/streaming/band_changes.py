"""Emit a notice when a sensor's air quality moves into a different colour band."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.bands import METRIC_BANDS, Bands
from airtally.functions.shapes import any_of, union_all
from airtally.functions.values import is_finite
from airtally.operators.messages import ARRIVAL_ORDER, decode_valid_readings
from airtally.operators.ordered import Ordered
from airtally.operators.readings import READING_KEY
from airtally.operators.skew import BusyKeys
from airtally.operators.versions import latest
from airtally.sources.tables import KeyedTable, TableSpec
from airtally.streaming.carry import BatchState, start_stateful_query
from airtally.streaming.runner import RunConfig
from airtally.streaming.timeliness import DEFAULT_TIMELINESS, TimelinessPolicy

_NOTICE_SCHEMA = "sensor_id string, event_time timestamp, previous_band string, band string, aqi double"
_STATE_SCHEMA = f"{_NOTICE_SCHEMA}, arrived_at timestamp, is_notice boolean, is_newest boolean, is_late boolean"

NOTICE_TABLE = TableSpec(
    schema=_NOTICE_SCHEMA, key=READING_KEY, version=("aqi",), time="event_time"
)


def start_band_changes(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    bands: Bands = METRIC_BANDS["aqi"],
    timeliness: TimelinessPolicy = DEFAULT_TIMELINESS,
) -> StreamingQuery:
    """Append a notice for each sensor's first reading and for every reading whose band differs from the previous one.

    Notices cannot be retracted, so no lateness is allowed: a reading that is not newer than its sensor's state is
    recorded as skipped. So is a reading dated too far in the future, which would make all subsequent readings late.
    """

    def process_batch(batch_df: DataFrame, state: BatchState) -> None:
        future_df = batch_df.filter(timeliness.is_ahead())
        valid_df = batch_df.filter(~timeliness.is_ahead())
        flagged_df = state.save(
            _detect_band_changes(valid_df, state.load().filter("is_newest"), bands)
        )
        timeliness.record(
            union_all(future_df, flagged_df.filter("is_late")), state.batch_id
        )
        table.upsert_batch(flagged_df.filter("is_notice"), state.batch_id)

    readings_df = decode_valid_readings(messages).select(
        *ARRIVAL_ORDER, *READING_KEY, "aqi"
    )
    return start_stateful_query(readings_df, _STATE_SCHEMA, process_batch, run)


def _detect_band_changes(
    batch_df: DataFrame, state_df: DataFrame, bands: Bands
) -> DataFrame:
    """Return the batch's notices and late readings, plus each sensor's latest reading as the next state."""
    deduplicated_df = latest(batch_df, READING_KEY, ARRIVAL_ORDER).filter(
        is_finite("aqi")
    )
    band = bands.of(col("aqi")).alias("band")
    combined_df = union_all(
        deduplicated_df.select(
            *READING_KEY, "aqi", band, lit(False).alias("is_state"), "arrived_at"
        ),
        state_df.select(*READING_KEY, "aqi", "band", lit(True).alias("is_state")),
    )
    ordered_readings = (
        Ordered.by(
            combined_df,
            ["sensor_id"],
            ["event_time", "is_state"],
            BusyKeys.of(batch_df, ["sensor_id"]),
        )
        .running(
            sums={"remaining": lit(1)},
            maxima={"is_past": col("is_state")},
            backward=True,
        )
        .with_previous(previous_band="band")
    )
    band_changed = ~col("band").eqNullSafe(col("previous_band"))
    flags = {
        "is_notice": band_changed & ~col("is_past"),
        "is_newest": col("remaining") == 1,
        "is_late": col("is_past") & ~col("is_state"),
    }
    return ordered_readings.rows.withColumns(flags).filter(any_of(map(col, flags)))
