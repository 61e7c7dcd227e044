"""Import another store's history from a line-protocol dump. Every data line is used or rejected with a reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    row_number,
    when,
)

from airtally.functions import line_protocol
from airtally.functions.rules import DEFAULT_RULES, Rules
from airtally.functions.shapes import choose_by_label
from airtally.functions.values import null_to_zero
from airtally.operators.readings import to_points
from airtally.operators.skew import join_lookup
from airtally.operators.windows import WINDOW_COUNT_COLUMNS, WINDOW_VALUE_COLUMNS
from airtally.session import session_settings
from airtally.sources.measurements import READING_MEASUREMENT, WINDOW_MEASUREMENT
from airtally.sources.scratch import materialize, create_unique_folder
from airtally.sources.store import Store

USED, COMMENT = "used", "comment"

_MEASUREMENTS = (READING_MEASUREMENT, WINDOW_MEASUREMENT)
_FILE_BLOCK_COLUMNS = ["file_path", "file_block_start"]
_LINES_PER_TASK = 2**33
# The JVM does not JIT-compile methods above this size, so codegen must not fuse the parsing steps into one.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class ImportReport:
    """Import summary: points and windows `added`, `lines` per outcome, and the Parquet folder of any `rejects`."""

    added: int
    lines: dict[str, int]
    rejects: str | None


def import_lines(
    store: Store, folder: str, rules: Rules = DEFAULT_RULES
) -> ImportReport:
    """Import readings and windows from the text files under `folder`, leaving existing records unchanged.

    Lines for the same point are merged, keeping the last value of each field. Missing values get the usual defaults,
    and readings without an anomaly flag are evaluated against `rules`. Unknown tags and fields are ignored.
    """
    spark = store.spark
    with session_settings(spark, _CODEGEN_LIMIT_CONF):
        lines = materialize(_read_and_parse_lines(spark, folder), "lines")
    block_counts = materialize(
        lines.groupBy(*_FILE_BLOCK_COLUMNS, "outcome", "measurement").count(),
        "line-counts",
    )
    outcome_counts, measurement_counts = (
        dict(block_counts.groupBy(name).sum("count").collect())
        for name in ("outcome", "measurement")
    )
    valid_lines = _add_line_position(
        lines.filter(col("outcome") == USED),
        block_counts.select(*_FILE_BLOCK_COLUMNS).distinct(),
    )
    readings, windows = (
        m.decode(valid_lines, measurement_counts.get(m.name, 0)) for m in _MEASUREMENTS
    )
    added_count = store.readings.fill_in(
        materialize(_build_points(readings, rules), "points")
    )
    added_count += store.windows.fill_in(
        materialize(_build_windows(windows), "windows")
    )
    rejects_path = None
    if outcome_counts.keys() - {USED, COMMENT}:
        rejects_path = (
            f"{create_unique_folder(spark, 'rejected-lines', parent=store.root)}/lines"
        )
        reason = col("outcome").alias("reason")
        lines.filter(_is_rejected()).select("file_path", "line", reason).write.parquet(
            rejects_path
        )
    return ImportReport(added_count, outcome_counts, rejects_path)


def _read_and_parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's source position and `outcome`, with its parsed content if used or its raw text if rejected."""
    source_columns = *(
        f"_metadata.{name}" for name in _FILE_BLOCK_COLUMNS
    ), monotonically_increasing_id().alias("number")
    raw_lines = spark.read.text(folder, recursiveFileLookup=True).select(
        col("value").alias("line"), *source_columns
    )
    content_columns = {m.name: m.content() for m in _MEASUREMENTS}
    classified = (
        line_protocol.parse_lines(raw_lines)
        .withColumns(content_columns)
        .withColumn("outcome", _classify_line())
    )
    return classified.select(
        *_FILE_BLOCK_COLUMNS,
        "number",
        "outcome",
        when(_is_rejected(), col("line")).alias("line"),
        when(col("outcome") == USED, col("measurement")).alias("measurement"),
        "time",
        *content_columns,
    )


def _add_line_position(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a `place` column that orders lines across files. A single numeric key lets lines be merged without a sort."""
    ranked_blocks = blocks.withColumn(
        "block", row_number().over(Window.orderBy(*_FILE_BLOCK_COLUMNS)).cast("bigint")
    )
    position = col("block") * _LINES_PER_TASK + col("number") % _LINES_PER_TASK
    return join_lookup(lines, ranked_blocks, _FILE_BLOCK_COLUMNS).withColumn(
        "place", position
    )


def _is_rejected() -> Column:
    return ~col("outcome").isin(USED, COMMENT)


def _classify_line() -> Column:
    has_values = choose_by_label(
        "measurement", {m.name: m.has_values() for m in _MEASUREMENTS}
    )
    return (
        when(col("line").rlike(r"^\s*(#|$)"), COMMENT)
        .when(~col("is_well_formed"), "malformed")
        .when(has_values.isNull(), "other_measurement")
        .when(isnull("time"), "bad_time")
        .when(~has_values, "no_values")
        .otherwise(USED)
    )


def _build_points(readings: DataFrame, rules: Rules) -> DataFrame:
    points = to_points(readings.withColumnRenamed("is_anomaly", "flag"), rules)
    return points.withColumn(
        "is_anomaly", coalesce((col("flag") != 0).cast("int"), "is_anomaly")
    ).drop("flag")


def _build_windows(windows: DataFrame) -> DataFrame:
    counts = {
        name: null_to_zero(col(name).try_cast("bigint"))
        for name in WINDOW_COUNT_COLUMNS
    }
    return windows.withColumns(
        {name: null_to_zero(name) for name in WINDOW_VALUE_COLUMNS} | counts
    )
