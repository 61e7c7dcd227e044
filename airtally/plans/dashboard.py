"""Dashboard panel, legend and tooltip jobs that query the reading archive or the store under `home`."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.analytics import dashboard, views
from airtally.analytics.dashboard import BUCKET, CHART_SPAN, CURRENT_SPAN, TOTALS_SPAN
from airtally.analytics.panel_requests import query_requested_series
from airtally.functions.clock import Span
from airtally.functions.shapes import union_all
from airtally.operators.readings import get_point_versions, points, deduplicate_readings
from airtally.operators.windows import (
    compute_window_statistics,
    compute_windows_ending_in,
)
from airtally.plans.moments import NOW, RESTART_CUTOFFS
from airtally.sources.dataset import read_archive, read_messages, read_table
from airtally.sources.scratch import materialize, create_unique_folder
from airtally.sources.store import READING_TABLE, Store
from airtally.streaming.processor import Processor
from airtally.streaming.replay import Replay

DEFAULT_SPAN = Span.trailing(NOW, CHART_SPAN)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    length: timedelta = CHART_SPAN,
    every: timedelta = BUCKET,
) -> DataFrame:
    """Populate the reading and window tables, then query all ten panels from them."""
    store = Store(spark, create_unique_folder(spark, "store"))
    store.fill(read_archive(spark, data_dir))
    return dashboard.refresh(store, now, length, every)


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = RESTART_CUTOFFS,
    panels: Sequence[int] = views.ALL_PANELS,
    length: timedelta = CHART_SPAN,
) -> DataFrame:
    """Refresh the panels, legends and tooltips from the running processor's store after each replay batch."""
    home = create_unique_folder(spark, "live-dashboard")
    replay = Replay(read_messages(spark, data_dir), cuts)
    store, snapshots = Store(spark, home), []

    def refresh_panels(_: int) -> None:
        if now := replay.latest_arrival():
            snapshots.append(
                materialize(
                    add_refresh_metadata(views.panels(store, now, panels, length), now),
                    "refresh",
                )
            )

    def add_refresh_metadata(panels_df: DataFrame, now: datetime) -> DataFrame:
        return panels_df.select(
            lit(len(snapshots)).alias("refresh"), lit(now).alias("refreshed_at"), "*"
        )

    replay.play_to(
        *Processor(spark, replay.processor_settings(home)).start(),
        after_each=refresh_panels,
    )
    return (
        union_all(*snapshots)
        if snapshots
        else add_refresh_metadata(views.panels(store, NOW, shown=()), NOW)
    )


def readings_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Count the points in the last hour."""
    return dashboard.build_reading_count_panel(
        _load_points(spark, data_dir, home, Span.trailing(now, TOTALS_SPAN)), now
    ).drop("band")


def anomalies_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Return the number of anomalous points in the last hour, with its colour band."""
    return dashboard.build_anomaly_count_panel(
        _load_points(spark, data_dir, home, Span.trailing(now, TOTALS_SPAN)), now
    )


def current_temperature(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Return the fleet's mean temperature over the last five minutes, with its colour band."""
    return dashboard.mean_temperature(
        _load_points(spark, data_dir, home, Span.trailing(now, CURRENT_SPAN)), now
    )


def current_aqi(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Return the fleet's mean AQI over the last five minutes, with its colour band and label."""
    return dashboard.mean_aqi(
        _load_points(spark, data_dir, home, Span.trailing(now, CURRENT_SPAN)), now
    )


def temperature_series(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return mean temperature per sensor, location and time bucket, with colour bands."""
    return dashboard.build_chart(
        _load_points(spark, data_dir, home, span),
        ["temperature"],
        span,
        _resolve_bucket_size(span, every),
    )


def humidity_series(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return mean humidity per sensor, location and time bucket, with colour bands."""
    return dashboard.build_chart(
        _load_points(spark, data_dir, home, span),
        ["humidity"],
        span,
        _resolve_bucket_size(span, every),
    )


def co2_series(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return mean CO2 per sensor, location and time bucket, with colour bands."""
    return dashboard.build_chart(
        _load_points(spark, data_dir, home, span),
        ["co2_ppm"],
        span,
        _resolve_bucket_size(span, every),
    )


def aqi_series(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return mean AQI per sensor, location and time bucket, with colour bands."""
    return dashboard.build_chart(
        _load_points(spark, data_dir, home, span),
        ["aqi"],
        span,
        _resolve_bucket_size(span, every),
    )


def particulate_series(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return the particulate chart, with PM2.5 and PM10 as two named results."""
    return dashboard.build_particulate_chart(
        _load_points(spark, data_dir, home, span),
        span,
        _resolve_bucket_size(span, every),
    )


def anomaly_windows(
    spark: SparkSession,
    data_dir: str,
    span: Span = DEFAULT_SPAN,
    home: str | None = None,
) -> DataFrame:
    """Count anomalous readings per location and sliding window for the anomaly chart."""
    return dashboard.build_anomaly_chart(
        _load_windows(spark, data_dir, home, span), span
    )


def temperature_5m_by_30s(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Return mean temperature per series in 30-second buckets over the last five minutes."""
    return temperature_series(
        spark, data_dir, Span.trailing(now, CURRENT_SPAN), BUCKET, home
    ).drop("band")


def legend_summary(
    spark: SparkSession,
    data_dir: str,
    span: Span | None = None,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return legend statistics (mean, max, min and latest value) per chart series, over `span` or all time."""
    return dashboard.build_chart_legends(
        _load_points(spark, data_dir, home, span),
        _resolve_bucket_size(span, every),
        span,
    )


def anomaly_legend(
    spark: SparkSession,
    data_dir: str,
    span: Span | None = None,
    home: str | None = None,
) -> DataFrame:
    """Return the anomaly chart's legend and the actual anomaly count per location, over `span` or all time."""
    return dashboard.build_anomaly_legends(_load_windows(spark, data_dir, home, span))


def rank_at_time(
    spark: SparkSession,
    data_dir: str,
    span: Span | None = None,
    every: timedelta | None = None,
    home: str | None = None,
) -> DataFrame:
    """Rank each panel's series in tooltip order per time bucket, over `span` or all time."""
    versions_df = (
        Store(spark, home).readings.versions(span)
        if home
        else get_point_versions(read_archive(spark, data_dir))
    )
    version_cols = READING_TABLE.version if home else ["reading_id"]
    return dashboard.rank_tooltip_series(
        versions_df, _resolve_bucket_size(span, every), span, version=version_cols
    )


def answer_panel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for each panel request, using its metric, time range and bucket width."""
    return query_requested_series(
        points(read_archive(spark, data_dir)),
        read_table(spark, data_dir, "panel_requests"),
    )


def serve_panel_views(
    spark: SparkSession,
    data_dir: str,
    request_id: int | None = None,
    buckets: int = views.BUCKETS_PER_RANGE,
    home: str | None = None,
) -> DataFrame:
    """Build charts from stored readings for one or all requests, with colour bands, tooltip order and legends."""
    store = Store(spark, home or create_unique_folder(spark, "store"))
    requests_df = read_table(spark, data_dir, "panel_requests")
    if not home:
        store.load_archive(read_archive(spark, data_dir))
    selected_df = (
        requests_df
        if request_id is None
        else requests_df.filter(col("request_id") == request_id)
    )
    return views.build_requested_charts(store, selected_df, buckets)


def _load_points(
    spark: SparkSession, data_dir: str, home: str | None, span: Span | None
) -> DataFrame:
    return (
        Store(spark, home).readings.read(span)
        if home
        else points(read_archive(spark, data_dir))
    )


def _load_windows(
    spark: SparkSession, data_dir: str, home: str | None, span: Span | None
) -> DataFrame:
    if home:
        return Store(spark, home).windows.read(span)
    readings_df = deduplicate_readings(read_archive(spark, data_dir))
    return (
        compute_windows_ending_in(readings_df, span)
        if span
        else compute_window_statistics(readings_df)
    )


def _resolve_bucket_size(span: Span | None, every: timedelta | None) -> timedelta:
    if every is not None:
        return every
    return views.choose_bucket_width(span.stop - span.start) if span else BUCKET
