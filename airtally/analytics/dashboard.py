"""The dashboard's ten panels, computed from points and window statistics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    lit,
    rint,
    when,
)

from airtally.functions import bands
from airtally.functions.clock import Span, bucket_end
from airtally.functions.shapes import choose_by_label, explode_labelled_rows, union_all
from airtally.operators import series
from airtally.operators.ordered import Ordered
from airtally.operators.readings import POINT_KEY
from airtally.operators.skew import BusyKeys
from airtally.operators.versions import latest
from airtally.schemas import METRICS, SERIES_TAGS
from airtally.sources.store import Store

TOTALS_SPAN = timedelta(hours=1)
CURRENT_SPAN = timedelta(minutes=5)
CHART_SPAN = timedelta(minutes=15)
BUCKET = timedelta(seconds=30)

# Panel IDs for each statistic and charted field.
STAT_PANELS = {
    "reading_count": 1,
    "anomaly_count": 2,
    "mean_temperature": 3,
    "mean_aqi": 4,
}
CHART_PANELS = {
    "temperature": 5,
    "humidity": 6,
    "co2_ppm": 7,
    "aqi": 8,
    "pm2_5": 9,
    "pm10": 9,
}
ANOMALY_PANEL = 10
PARTICULATE_NAMES = {"pm2_5": "PM2.5", "pm10": "PM10"}

# Round means to this many decimals before ranking, so floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9


def compute_summary_stats(points: DataFrame, now: datetime) -> DataFrame:
    """Compute the last hour's point and anomaly counts and the last five minutes' means in a single pass."""
    is_recent = Span.trailing(now, CURRENT_SPAN).holds("event_time")
    return _filter_trailing_window(points, now, TOTALS_SPAN).agg(
        count("*").alias("reading_count"),
        count_if(col("is_anomaly") == 1).alias("anomaly_count"),
        avg(when(is_recent, col("temperature"))).alias("mean_temperature"),
        avg(when(is_recent, col("aqi"))).alias("mean_aqi"),
    )


def build_stat_panels(points: DataFrame, now: datetime) -> DataFrame:
    """Return the four summary statistics as rows of `panel`, `value` and `time`."""
    return compute_summary_stats(points, now).select(
        explode_labelled_rows(
            "panel",
            {
                panel: {"value": col(name).cast("double")}
                for name, panel in STAT_PANELS.items()
            },
        ),
        lit(now).alias("time"),
    )


def build_reading_count_panel(points: DataFrame, now: datetime) -> DataFrame:
    total = compute_summary_stats(points, now).select("reading_count")
    return total.withColumn("band", bands.READING_TOTAL_BANDS.of(col("reading_count")))


def build_anomaly_count_panel(points: DataFrame, now: datetime) -> DataFrame:
    total = compute_summary_stats(points, now).select("anomaly_count")
    return total.withColumn("band", bands.ANOMALY_TOTAL_BANDS.of(col("anomaly_count")))


def mean_temperature(points: DataFrame, now: datetime) -> DataFrame:
    """Return the mean temperature over all recent points. Sensors that report more often carry more weight."""
    mean = compute_summary_stats(
        _filter_trailing_window(points, now, CURRENT_SPAN), now
    ).select("mean_temperature")
    return mean.withColumn(
        "band", bands.MEAN_TEMPERATURE_BANDS.of(bands.settled("mean_temperature"))
    )


def mean_aqi(points: DataFrame, now: datetime) -> DataFrame:
    mean = compute_summary_stats(
        _filter_trailing_window(points, now, CURRENT_SPAN), now
    ).select("mean_aqi")
    rounded_aqi = bands.settled("mean_aqi")
    return mean.withColumns(
        {
            "band": bands.METRIC_BANDS["aqi"].of(rounded_aqi),
            "label": bands.aqi_label(rounded_aqi),
        }
    )


def build_chart(
    points: DataFrame,
    fields: Sequence[str],
    span: Span,
    every: timedelta = BUCKET,
    by: Sequence[str] = SERIES_TAGS,
) -> DataFrame:
    """Downsample `fields` in a single scan and add each value's colour `band`."""
    return with_band(
        series.unpivot_fields(
            series.downsample(points, fields, every, span, by), fields, by
        ),
        fields,
    )


def with_band(means: DataFrame, fields: Sequence[str] = METRICS) -> DataFrame:
    """Add a colour `band` column based on each row's `field` and `value`."""
    band = choose_by_label(
        "field",
        {field: bands.METRIC_BANDS[field].of(col("judged")) for field in fields},
    )
    return (
        means.withColumn("judged", bands.settled("value"))
        .withColumn("band", band)
        .drop("judged")
    )


def chart_panel_id() -> Column:
    """Map the `field` column to its chart panel ID."""
    return choose_by_label(
        "field", {field: lit(panel) for field, panel in CHART_PANELS.items()}
    )


def build_particulate_chart(
    points: DataFrame, span: Span, every: timedelta = BUCKET
) -> DataFrame:
    """Build the combined PM2.5 and PM10 chart, with each series' display name in `result`."""
    display_name = choose_by_label(
        "field", {field: lit(name) for field, name in PARTICULATE_NAMES.items()}
    )
    return build_chart(points, list(PARTICULATE_NAMES), span, every).select(
        display_name.alias("result"), "*"
    )


def build_anomaly_chart(windows: DataFrame, span: Span) -> DataFrame:
    """Return anomaly counts per location and window. Windows overlap, so each anomaly counts in two adjacent ones."""
    return windows.filter(span.holds("window_end")).select(
        "location",
        col("window_end").alias("time"),
        col("anomaly_count").alias("value"),
        bands.WINDOW_ANOMALY_BANDS.of(col("anomaly_count")).alias("band"),
    )


def refresh(
    store: Store,
    now: datetime,
    duration: timedelta = CHART_SPAN,
    every: timedelta = BUCKET,
) -> DataFrame:
    """Compute all ten panels from the stored tables, as rows of `panel`, tags, `field`, `time` and `value`."""
    span = Span.trailing(now, duration)
    stats = build_stat_panels(store.readings.read(Span.trailing(now, TOTALS_SPAN)), now)
    charts = build_chart(store.readings.read(span), METRICS, span, every).withColumn(
        "panel", chart_panel_id()
    )
    anomalies = build_anomaly_chart(store.windows.read(span), span).withColumn(
        "panel", lit(ANOMALY_PANEL)
    )
    return union_all(stats, charts, anomalies).select(
        "panel", *SERIES_TAGS, "field", "time", "value"
    )


def build_chart_legends(
    points: DataFrame, every: timedelta = BUCKET, span: Span | None = None
) -> DataFrame:
    """Compute legend statistics for each chart series. The mean is over downsampled values, not raw points."""
    summary = series.summarise_series(
        series.downsample(points, METRICS, every, span), METRICS
    )
    return summary.withColumnRenamed("value_count", "bucket_count").drop("sum_value")


def build_anomaly_legends(
    windows: DataFrame, windows_per_reading: int = 2
) -> DataFrame:
    """Compute the anomaly chart's legend statistics per location.

    Overlapping windows inflate `sum_value`; `anomaly_count` is the corrected total.
    """
    counts = windows.select(
        "location", col("window_end").alias("time"), "anomaly_count"
    )
    return series.summarise_series(counts, ["anomaly_count"], ["location"]).select(
        "location",
        col("value_count").alias("window_count"),
        "sum_value",
        "max_value",
        "last_value",
        call_function("div", col("sum_value"), lit(windows_per_reading)).alias(
            "anomaly_count"
        ),
    )


def rank_tooltip_series(
    points: DataFrame,
    every: timedelta = BUCKET,
    span: Span | None = None,
    sized_by: DataFrame | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """Rank the series in each panel and time bucket by descending value, returning the rank as `position`.

    `sized_by` is an optional DataFrame for skew detection that is cheaper to count than `points` and has at least as
    many rows in every bucket. If points can have multiple versions, `version` names the columns that order them;
    deduplicating to the latest version needs no extra shuffle.
    """
    bucket = bucket_end("event_time", every)
    columns_by_field = {
        field: {"panel": lit(panel), "value": col(field)}
        for field, panel in CHART_PANELS.items()
    }

    def compute_chart_values(df: DataFrame) -> DataFrame:
        latest_points = latest(df, [*POINT_KEY, bucket], version) if version else df
        means = series.downsample(latest_points, METRICS, every, span)
        values = means.select(
            *SERIES_TAGS, "time", explode_labelled_rows("field", columns_by_field)
        )
        return values.withColumn("shown", rint(col("value") * 10**_RANKING_DECIMALS))

    sizing_df = points if sized_by is None else sized_by
    hot_keys = BusyKeys.of(
        sizing_df.filter(span.holds("event_time")) if span else sizing_df, [bucket]
    )
    sort_keys = [*series.descending_sort_keys(col("shown")), *SERIES_TAGS, "field"]
    ordered = Ordered.by(
        points,
        ["time", "panel"],
        sort_keys,
        hot_keys,
        compute_chart_values,
        growth=len(columns_by_field),
    )
    ranked = ordered.running(sums={"position": lit(1)})
    return ranked.rows.select(
        "panel", *SERIES_TAGS, "field", "time", "value", "position"
    )


def _filter_trailing_window(
    points: DataFrame, now: datetime, duration: timedelta
) -> DataFrame:
    return points.filter(Span.trailing(now, duration).holds("event_time"))
