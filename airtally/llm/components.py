"""Connected components of a duplicate graph, where one component may contain a large share of all nodes.

Each iteration reattaches every node's children to its smallest parent, as in the large-star step of Kiveris et al.
("Connected Components in MapReduce and Beyond"), and then contracts the edges within each task into stars.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, stack

from airtally.llm.joins import join_salted
from airtally.llm.tasks import Columns, map_batches
from airtally.sources.scratch import materialize


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component into a star, returning an edge from every non-root node to the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest node reachable from each `node`.

    `edges` must be a materialized table pairing each `node` with a smaller `parent`. Every iteration is also
    materialized, so losing an executor recomputes only one iteration.
    """
    while not (
        non_star_df := materialize(_find_non_star_nodes(edges), "unsettled")
    ).isEmpty():
        joined_df = join_salted(edges, non_star_df, "parent", "children", "node")
        reparented_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        partitioned_df = reparented_df.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            map_batches(partitioned_df, _contract_batches, "node long, parent long"),
            "links",
        )
    roots_df = edges.groupBy("node").agg(F.min("parent").alias("component_id"))
    return nodes.join(roots_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "node")
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that violate the star structure: those with multiple parents, or with both a parent and children."""
    endpoints_df = edges.select(
        stack(lit(2), "node", "parent", "parent", lit(None).cast("long")).alias(
            "member", "up"
        )
    )
    node_stats_df = endpoints_df.groupBy(col("member").alias("parent")).agg(
        F.min("up").alias("grandparent"),
        F.max("up").alias("last"),
        count_if(isnull("up")).alias("children"),
    )
    is_internal = isnotnull("grandparent") & (col("children") > 0)
    return node_stats_df.filter(is_internal | (col("grandparent") != col("last"))).drop(
        "last"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract each batch, carrying over the last node's edge because that node may have more edges in the next batch."""
    nodes = parents = np.empty(0, np.int64)
    for batch in batches:
        nodes, parents = contract_edges(
            np.append(nodes[-1:], batch["node"]),
            np.append(parents[-1:], batch["parent"]),
        )
        yield nodes[:-1], parents[:-1]
    yield nodes[-1:], parents[-1:]
