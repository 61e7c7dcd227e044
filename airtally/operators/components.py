"""Connected components by alternating star operations (Kiveris et al., "Connected Components in MapReduce and Beyond").

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from airtally.functions.shapes import union_all
from airtally.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, return each `node` with the smallest node of its component as `root`.

    Roots and isolated nodes are omitted. Each iteration is materialized, so losing an executor recomputes only one.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges.join(
        _find_min_neighbours(edges), col("root") == col("centre"), "left"
    )
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    other_edges = edges.join(min_neighbours, col("node") == col("centre")).filter(
        col("root") != col("smallest")
    )
    return union_all(
        min_neighbours.toDF("node", "root"),
        other_edges.select("root", "smallest").toDF("node", "root"),
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one root."""
    roles = edges.unpivot([], ["node", "root"], "role", "member")
    out_degree = count_if(col("role") == "node")
    unconverged_df = (
        roles.groupBy("member")
        .agg(((out_degree > 0) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
    )
    return unconverged_df.isEmpty()
