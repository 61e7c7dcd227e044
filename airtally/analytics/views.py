"""Display-ready chart data: values with their colour band, tooltip position and series legend statistics."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, max_by, when

from airtally.analytics import dashboard
from airtally.analytics.dashboard import (
    ANOMALY_PANEL,
    BUCKET,
    CHART_PANELS,
    CHART_SPAN,
    STAT_PANELS,
    TOTALS_SPAN,
)
from airtally.analytics.panel_requests import (
    query_requested_series,
    filter_valid_requests,
)
from airtally.functions import bands
from airtally.functions.clock import (
    SECOND,
    Span,
    floor_div,
    to_micros,
    micros_between,
    shift_time,
)
from airtally.functions.shapes import choose_by_label, union_all
from airtally.operators import series
from airtally.operators.ordered import Ordered
from airtally.operators.skew import BusyKeys
from airtally.schemas import SERIES_TAGS, double_columns_ddl
from airtally.sources.frames import empty, limit_files_per_task
from airtally.sources.scratch import materialize
from airtally.sources.store import Store

BUCKETS_PER_RANGE = 300
ALL_PANELS = (
    *STAT_PANELS.values(),
    *dict.fromkeys(CHART_PANELS.values()),
    ANOMALY_PANEL,
)
LEGEND_COLUMNS = ("mean_value", "max_value", "min_value", "last_value")

_STAT_BANDS = {
    "reading_count": bands.READING_TOTAL_BANDS,
    "anomaly_count": bands.ANOMALY_TOTAL_BANDS,
    "mean_temperature": bands.MEAN_TEMPERATURE_BANDS,
    "mean_aqi": bands.METRIC_BANDS["aqi"],
}
_PANEL_SCHEMA = (
    "panel int, sensor_id string, location string, field string, time timestamp, value double, band string, "
    f"label string, position bigint, {double_columns_ddl(LEGEND_COLUMNS)}, sum_value double"
)


def choose_bucket_width(length: timedelta) -> timedelta:
    """Return the smallest multiple of `BUCKET` that yields at most about 300 points per series over `length`."""
    return max(-(-length // (BUCKETS_PER_RANGE * BUCKET)), 1) * BUCKET


def panels(
    store: Store,
    now: datetime,
    shown: Collection[int] = ALL_PANELS,
    length: timedelta = CHART_SPAN,
    every: timedelta | None = None,
) -> DataFrame:
    """Build the panels listed in `shown`, reading only the tables, partitions and columns they need.

    Charts, legends and tooltips cover the `length` before `now`. The bucket width `every` scales with it by default.
    """
    if unknown := set(shown) - set(ALL_PANELS):
        raise ValueError(f"there is no panel {min(unknown)}")
    span, charts = Span.trailing(now, length), []
    if fields := [field for field, panel in CHART_PANELS.items() if panel in shown]:
        means = dashboard.build_chart(
            store.readings.read(span),
            fields,
            span,
            every or choose_bucket_width(length),
        )
        charts.append(means.withColumn("panel", dashboard.chart_panel_id()))
    if ANOMALY_PANEL in shown:
        charts.append(
            dashboard.build_anomaly_chart(store.windows.read(span), span).withColumn(
                "panel", lit(ANOMALY_PANEL)
            )
        )
    empty_df = empty(store.spark, _PANEL_SCHEMA)
    panel_dfs = (
        [
            _with_tooltip_position(
                _with_legend(union_all(empty_df, *charts), "panel"), "panel"
            )
        ]
        if charts
        else []
    )
    if set(shown) & set(STAT_PANELS.values()):
        panel_dfs.append(_build_stats(store, now).filter(col("panel").isin(*shown)))
    return union_all(empty_df, *panel_dfs)


def build_requested_charts(
    store: Store, requests: DataFrame, buckets: int = BUCKETS_PER_RANGE
) -> DataFrame:
    """Build a chart for each request's field and time range, using about `buckets` whole-second buckets.

    Only partitions that overlap a requested range are read, so a single request is cheap. Version deduplication,
    averaging and legend statistics share one shuffle by series; skewed series are pre-aggregated to their means.
    """
    if buckets < 1:
        raise ValueError("a range needs at least one bucket")
    bucket_seconds = -floor_div(
        micros_between("range_stop", "range_start"), buckets * to_micros(SECOND)
    )
    valid_requests = filter_valid_requests(
        requests.withColumn("every_seconds", bucket_seconds)
    )
    ranges = valid_requests.select(
        "range_start", shift_time("range_stop", -timedelta.resolution)
    ).toDF("first", "last")

    def build_charts(series_versions: DataFrame) -> DataFrame:
        means = query_requested_series(
            store.readings.resolve(series_versions),
            valid_requests,
            also_by=["every_seconds"],
        )
        return _with_legend(means, "request_id").drop("sum_value")

    versions = store.readings.versions(ranges=ranges)
    skewed_keys = BusyKeys.of(versions, SERIES_TAGS)
    charts = skewed_keys.route(
        versions,
        lambda unskewed_df: build_charts(skewed_keys.gather(unskewed_df)),
        build_charts,
    )
    return dashboard.with_band(_with_tooltip_position(charts, "request_id")).select(
        "request_id",
        *SERIES_TAGS,
        "field",
        col("every_seconds").alias("bucket_seconds"),
        "time",
        "value",
        "band",
        "position",
        *LEGEND_COLUMNS,
    )


def _build_stats(store: Store, now: datetime) -> DataFrame:
    rounded_value = bands.settled("value")
    band = choose_by_label(
        "panel",
        {
            STAT_PANELS[name]: stat_bands.of(rounded_value)
            for name, stat_bands in _STAT_BANDS.items()
        },
    )
    label = when(
        col("panel") == STAT_PANELS["mean_aqi"], bands.aqi_label(rounded_value)
    )
    stats = dashboard.build_stat_panels(
        store.readings.read(Span.trailing(now, TOTALS_SPAN)), now
    )
    return stats.withColumns({"band": band, "label": label})


def _with_legend(values: DataFrame, chart_id_col: str) -> DataFrame:
    """Add per-series legend statistics to each row. Series have few rows, so window partitions stay small."""
    aggs = (
        avg("value"),
        F.max("value"),
        F.min("value"),
        max_by("value", "time"),
        F.sum("value"),
    )
    series_window = Window.partitionBy(chart_id_col, *SERIES_TAGS, "field")
    legend = {
        name: agg.over(series_window)
        for name, agg in zip((*LEGEND_COLUMNS, "sum_value"), aggs, strict=True)
    }
    return values.withColumns(legend)


def _with_tooltip_position(values: DataFrame, chart_id_col: str) -> DataFrame:
    """Add each value's tooltip `position`. A single chart timestamp can have a row for every sensor."""

    def with_rounded_value(df: DataFrame) -> DataFrame:
        return df.withColumn("settled", bands.settled("value"))

    sort_keys = [*series.descending_sort_keys(col("settled")), *SERIES_TAGS, "field"]
    ordered = Ordered.by(
        limit_files_per_task(materialize(values, "charts")),
        ["time", chart_id_col],
        sort_keys,
        prepare=with_rounded_value,
    )
    return ordered.running(sums={"position": lit(1)}).rows.drop("settled")
