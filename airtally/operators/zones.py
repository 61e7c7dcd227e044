"""Spatial clustering into zones: connected components of points linked by a maximum distance.

To avoid a pairwise join, points are assigned to grid cells small enough that all points in a cell are within range
of each other, and only cells are linked. Each pair of cells is first tested on a sample of their points. If no link
is found and a sample is incomplete, both are halved along every axis and the sub-boxes in range are tested in turn.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    lit,
    shiftright,
    sqrt,
    struct,
    xxhash64,
)

from airtally.functions import geo
from airtally.functions.shapes import union_all
from airtally.operators.components import find_connected_components
from airtally.operators.skew import join_lookup
from airtally.operators.versions import top_n_per_group
from airtally.sources.scratch import materialize

POINTS_PER_ATTEMPT = 32

# The maximum distance (a hop) is 1.75 cells, just over a cell's diagonal, so it reaches at most two cells per axis.
_CELLS_PER_HOP = 1.75
_FORWARD_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
# Below this size, double precision cannot distinguish two positions.
_MIN_BOX_SIZE_KM = 1e-12


def zones(
    locations_df: DataFrame,
    layer_col: str,
    id_col: str,
    max_distance_km: float,
    sample_size: int = POINTS_PER_ATTEMPT,
) -> DataFrame:
    """Assign each location a `zone_id` (its zone's minimum `id_col`) and `zone_size`, clustering layers separately."""
    max_chord_km = geo.arc_to_chord_km(max_distance_km)
    cell = geo.grid_cell(col("spot"), max_chord_km / _CELLS_PER_HOP)
    members_df = materialize(
        locations_df.filter(geo.has_valid_coordinates())
        .select(layer_col, id_col, geo.spot().alias("spot"))
        .withColumn(
            "cell",
            struct(
                col(layer_col).alias("layer"),
                *(cell[axis].alias(axis) for axis in geo.AXES),
            ),
        ),
        "zone-members",
    )
    components_df = find_connected_components(
        _find_cell_edges(
            members_df.select("cell", "spot").distinct(), max_chord_km, sample_size
        )
    )
    cells_df = (
        members_df.groupBy("cell")
        .agg(F.min(id_col).alias("first"), count("*").alias("size"))
        .join(components_df, col("cell") == col("node"), "left")
        .withColumn("root", coalesce("root", "cell"))
    )
    zones_df = cells_df.groupBy("root").agg(
        F.min("first").alias("zone_id"), F.sum("size").alias("zone_size")
    )
    zone_lookup_df = materialize(
        cells_df.join(zones_df, "root").select("cell", "zone_id", "zone_size"), "zones"
    )
    return join_lookup(members_df, zone_lookup_df, ["cell"]).select(
        layer_col, id_col, "zone_id", "zone_size"
    )


def _find_cell_edges(
    points_df: DataFrame, max_chord_km: float, sample_size: int
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) whose closest points are at most `max_chord_km` apart."""
    cell_size_km = max_chord_km / _CELLS_PER_HOP
    edge_dfs, unresolved_pairs_df = [], None
    for depth in range(math.ceil(math.log2(cell_size_km / _MIN_BOX_SIZE_KM))):
        boxes_df = _group_into_boxes(points_df, cell_size_km / 2**depth, sample_size)
        pairs_df = (
            _find_adjacent_cells(boxes_df)
            if unresolved_pairs_df is None
            else _subdivide_pairs(unresolved_pairs_df, boxes_df)
        )
        evaluated_df = materialize(
            _evaluate_box_pairs(pairs_df, cell_size_km / 2**depth, max_chord_km),
            "cell-pairs",
        )
        edge_dfs.append(evaluated_df.filter("linked").select("a", "b"))
        unresolved_pairs_df = (
            evaluated_df.filter(~col("linked"))
            .join(edge_dfs[-1], ["a", "b"], "left_anti")
            .drop("linked")
        )
        if unresolved_pairs_df.isEmpty():
            break
        unresolved_cells_df = unresolved_pairs_df.select(
            explode(array("a", "b")).alias("cell")
        ).distinct()
        points_df = materialize(
            join_lookup(points_df, unresolved_cells_df, ["cell"]), "spots"
        )
    return union_all(*edge_dfs)


def _group_into_boxes(
    points_df: DataFrame, box_size_km: float, sample_size: int
) -> DataFrame:
    """Return each cell's non-empty boxes, with a sample of their points and a flag for whether it is complete."""
    boxed_df = points_df.withColumn("box", geo.grid_cell(col("spot"), box_size_km))
    return (
        top_n_per_group(
            boxed_df, ["cell", "box"], [xxhash64("spot"), "spot"], sample_size + 1
        )
        .groupBy("cell", "box")
        .agg(
            collect_list("spot").alias("spots"),
            (count("*") <= sample_size).alias("complete"),
        )
    )


def _alias_join_side(boxes_df: DataFrame, side: str) -> DataFrame:
    return boxes_df.toDF(side, f"{side}_box", f"{side}_spots", f"{side}_complete")


def _find_adjacent_cells(boxes_df: DataFrame) -> DataFrame:
    """Return each unordered pair of top-level cells that could be within the maximum distance."""
    offsets = array(*(lit(list(offset)) for offset in _FORWARD_OFFSETS))
    neighbour_coords = [
        (col("a")[axis] + col("offset")[index]).alias(axis)
        for index, axis in enumerate(geo.AXES)
    ]
    return (
        boxes_df.select(col("cell").alias("a"), explode(offsets).alias("offset"))
        .select("a", struct(col("a.layer"), *neighbour_coords).alias("b"))
        .join(_alias_join_side(boxes_df, "b"), "b")
        .join(_alias_join_side(boxes_df, "a"), "a")
    )


def _subdivide_pairs(pairs_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Replace both boxes of each pair with their child boxes, up to eight each."""
    for side in ("a", "b"):
        parent = struct(
            *(shiftright(col(f"{side}_box")[axis], 1).alias(axis) for axis in geo.AXES)
        )
        children_df = _alias_join_side(boxes_df, side).withColumn("parent", parent)
        pairs_df = (
            pairs_df.withColumnRenamed(f"{side}_box", "parent")
            .join(children_df, [side, "parent"])
            .drop("parent")
        )
    return pairs_df


def _evaluate_box_pairs(
    pairs_df: DataFrame, box_size_km: float, max_chord_km: float
) -> DataFrame:
    """Return the box pairs that are `linked` or still unresolved."""
    gaps = [
        greatest(F.abs(col("a_box")[axis] - col("b_box")[axis]) - 1, lit(0))
        * box_size_km
        for axis in geo.AXES
    ]
    is_linked = exists(
        "a_spots",
        lambda a: exists("b_spots", lambda b: geo.chord_km(a, b) <= max_chord_km),
    )
    return (
        pairs_df.filter(sqrt(sum(gap * gap for gap in gaps)) <= max_chord_km)
        .withColumn("linked", is_linked)
        .filter(~(col("a_complete") & col("b_complete")) | col("linked"))
        .select("a", "b", "a_box", "b_box", "linked")
    )
