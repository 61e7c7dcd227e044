"""Tests for skew handling: salted joins, tiled pair generation and connected components."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from airtally.llm.components import with_components
from airtally.llm.joins import join_salted
from airtally.llm.tiles import map_tiles
from airtally.session import session_settings
from airtally.sources.frames import create_small_df
from tests.llm.corpora import find_connected_components

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts_df = df.groupBy("key").count()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = (
            join_salted(df, counts_df, "key", "count", "id")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(joined["id"]) == list(range(30_000))
    assert set(joined["count"][joined["key"] == 0]) == {10_000}
    assert joined["task"].value_counts().max() < 6_000


def test_each_pair_in_cell_appears_in_exactly_one_tile(spark):
    members = [(node, min(node % 9, 4)) for node in range(70)]

    def generate_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        bounds = zip(
            tiles.starts, tiles.left_stops, tiles.right_starts, tiles.stops, strict=True
        )
        pairs = [
            sorted((nodes[left], nodes[right]))
            for start, left_stop, right_start, stop in bounds
            for left in range(start, left_stop)
            for right in range(max(left + 1, right_start), stop)
        ]
        return [pairs]

    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = map_tiles(
            create_small_df(spark, members, "node long, cell long"),
            3,
            generate_pairs,
            "pair array<long>",
        ).collect()
    expected = [
        [left, right]
        for (left, left_cell), (right, right_cell) in combinations(members, 2)
        if left_cell == right_cell
    ]
    assert sorted(row.pair for row in actual) == expected


@pytest.mark.parametrize(
    "settings", [{}, SMALL_ARROW_BATCH_CONF], ids=["whole partitions", "tiny batches"]
)
def test_connected_components_of_chain_star_and_random_graphs(spark, settings):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((599, leaf) for leaf in range(300, 599)),
    ]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(200)]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    with session_settings(spark, settings):
        actual = dict(
            with_components(spark.range(1000).toDF("node"), edges_df).collect()
        )
    assert actual == find_connected_components(range(1000), edges)
