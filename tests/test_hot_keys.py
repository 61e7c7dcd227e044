"""Check that skew-aware operators match plain Python and distribute hot keys across partitions."""

import statistics
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from airtally.analytics.history import compute_rolling_stats
from airtally.operators import skew
from airtally.operators.medians import with_group_medians
from airtally.operators.ordered import Ordered
from airtally.operators.skew import (
    BROADCAST_BYTES_CONF_KEY,
    GROUP_ROWS_CONF_KEY,
    BusyKeys,
    join_lookup,
    measure_size_bytes,
)
from airtally.session import session_settings
from tests.support import make_archive_df, make_df, get_query_plan, reading, values

GROUP_SIZES = {"hot": 150, None: 40, "": 5, "single": 1}
RNG = Random(3)
SERIES = {
    key: [RNG.choice((None, *range(9))) for _ in range(size)]
    for key, size in GROUP_SIZES.items()
}


@pytest.fixture
def rows(spark):
    records = [
        {"key": key, "step": step, "value": value}
        for key in SERIES
        for step, value in enumerate(SERIES[key])
    ]
    return make_df(
        spark,
        Random(4).sample(records, len(records)),
        "key string, step int, value int",
    )


def aggregate_non_null(agg_fn, numbers: list) -> float | None:
    non_null = [number for number in numbers if number is not None]
    return agg_fn(non_null) if non_null else None


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("with_own_row", [False, True])
def test_running_aggregates(rows, backward, with_own_row):
    value_col = col("value")
    aggregated = Ordered.by(rows, ["key"], ["step"]).running(
        {"sum": value_col},
        {"max": value_col},
        {"nearest": value_col},
        backward,
        with_own_row,
    )
    actual = aggregated.rows.collect()
    assert len(actual) == sum(GROUP_SIZES.values())
    for row in actual:
        other_values = (
            SERIES[row.key][: row.step : -1]
            if backward
            else SERIES[row.key][: row.step]
        )
        frame = [*other_values, row.value] if with_own_row else other_values
        assert [row.sum, row.max, row.nearest] == [
            aggregate_non_null(agg_fn, frame) for agg_fn in (sum, max, list.pop)
        ]


@pytest.mark.usefixtures("either_plan")
def test_with_previous_lags_across_block_boundaries(rows):
    actual = (
        Ordered.by(rows, ["key"], ["step"]).with_previous(before="value").rows.collect()
    )
    assert len(actual) == sum(GROUP_SIZES.values())
    assert all(row.before == [None, *SERIES[row.key]][row.step] for row in actual)


@pytest.mark.usefixtures("either_plan")
def test_with_history_spans_multiple_blocks_and_skips_nulls(rows):
    sparse_df = rows.withColumn("rare", when(col("step") % 25 == 0, col("step")))
    actual = (
        Ordered.by(sparse_df, ["key"], ["step"])
        .with_history(["value", "rare"], 30)
        .rows.orderBy("step")
        .collect()
    )
    assert len(actual) == sum(GROUP_SIZES.values())
    for column in ("value", "rare"):
        history = {key: [None] * 30 for key in SERIES}
        for row in (row for row in actual if row[column] is not None):
            assert [row[f"{column}_{lag}"] for lag in range(1, 31)] == history[row.key][
                :30
            ]
            history[row.key].insert(0, row[column])


@pytest.mark.usefixtures("either_plan")
def test_medians_are_exact(rows):
    keyed_df = rows.where(col("key").isNotNull())
    actual = with_group_medians(
        keyed_df, ["key"], ["value"], BusyKeys.of(keyed_df, ["key"])
    ).collect()
    assert len(actual) == sum(GROUP_SIZES.values()) - GROUP_SIZES[None]
    assert all(
        row.value_median == aggregate_non_null(statistics.median, SERIES[row.key])
        for row in actual
    )


@pytest.mark.usefixtures("either_plan")
def test_rolling_window_excludes_reading_exactly_one_day_old(spark):
    archive_df = make_archive_df(
        spark, [reading(day, day * 86_400) for day in range(60)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            values(compute_rolling_stats(archive_df, "pm2_5"), "value_count")
            == [1] * 60
        )


def test_only_keys_above_row_threshold_are_hot(spark, rows):
    assert BusyKeys.of(rows, ["key"]).split(rows)[1] is None
    with session_settings(spark, {GROUP_ROWS_CONF_KEY: "20"}):
        normal_df, hot_df = BusyKeys.of(rows, ["key"]).split(rows)
    assert (set(values(normal_df, "key")), set(values(hot_df, "key"))) == (
        {"", "single"},
        {"hot", None},
    )


@pytest.mark.usefixtures("tight_limits")
def test_all_keys_are_hot_when_max_listed_keys_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    normal_df, hot_df = BusyKeys.of(rows, ["key"]).split(rows)
    assert normal_df is None and hot_df.count() == sum(GROUP_SIZES.values())


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    )
    numbered_df = (
        Ordered.by(df, ["key"], ["id"]).running(sums={"position": lit(1)}).rows
    )
    hot_df = numbered_df.withColumn("task", spark_partition_id()).where(
        col("key") == -1
    )
    mismatch_count = count_if(col("position") != col("id") / 3 + 1).alias("wrong")
    partition_stats = (
        hot_df.groupBy("task").agg(count("*").alias("rows"), mismatch_count).collect()
    )
    assert sum(stats.wrong for stats in partition_stats) == 0
    assert sum(stats.rows for stats in partition_stats) == 200_000
    assert max(stats.rows for stats in partition_stats) < 40_000


def test_lookup_size_includes_nested_strings(spark):
    lookup_df = make_df(
        spark,
        [{"place": {"name": "x" * 1000}}, {"place": None}],
        "place struct<name: string>",
    )
    assert 1000 < measure_size_bytes(lookup_df) < 1100


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    ("note", "is_broadcast"),
    [("short", True), ("long" * 200, False)],
    ids=["small", "large"],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, rows, note, is_broadcast
):
    lookup_df = make_df(
        spark, [{"key": "hot", "note": note}], "key string, note string"
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], "left")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert joined_df.agg(count("*"), count("note")).first() == (
        sum(GROUP_SIZES.values()),
        GROUP_SIZES["hot"],
    )


def test_large_lookup_is_replicated_only_for_hot_key(spark):
    df = spark.range(300_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    )
    lookup_df = spark.range(1000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("note")
    )
    with session_settings(
        spark, {BROADCAST_BYTES_CONF_KEY: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        result = (
            join_lookup(df, lookup_df, ["key"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(result) == 300_000 and (result.note == -result.key).all()
    assert result.task[result.key == 0].value_counts().max() < 35_000
    assert result[result.key > 0].groupby("key").task.nunique().max() == 1
