"""Exact geospatial k-nearest-neighbour search that scales linearly regardless of point density.

A fixed grid would compare all pairs in a dense area. Instead, each point gets its own search radius that is known to
contain enough neighbours, and searches a grid with cells of about that size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from airtally.functions import geo
from airtally.operators.skew import join_lookup
from airtally.operators.versions import top_n_per_group
from airtally.sources.scratch import materialize

# Distances are compared to the millimetre. The tolerance keeps all ties at that precision within the radius.
_DECIMALS = 6
_TOLERANCE_KM = 2e-6


def nearest(df: DataFrame, id_col: str, k: int, max_distance_km: float) -> DataFrame:
    """Find each row's `k` nearest neighbours within `max_distance_km`, breaking ties by the lowest ID.

    `id_col` must be unique. The result has that column plus `position`, `neighbor_id` and `distance_km`.
    """
    points = df.filter(geo.has_valid_coordinates()).select(
        id_col, geo.spot().alias("spot")
    )
    # Search for k + 1 because each point matches itself. At most that many co-located points can rank.
    num_candidates = k + 1
    candidates = top_n_per_group(points, ["spot"], [id_col], num_candidates).select(
        col(id_col).alias("neighbor_id"), "spot"
    )
    candidates = materialize(
        _with_search_radius(candidates, num_candidates, max_distance_km), "search-radii"
    )

    order_by = [F.round("distance_km", _DECIMALS), "neighbor_id"]
    nearby_pairs = _join_within_radius(candidates, max_distance_km).filter(
        col("distance_km") <= max_distance_km
    )
    nearest_by_coords = materialize(
        top_n_per_group(nearby_pairs, ["spot"], order_by, num_candidates).drop(
            "position"
        ),
        "nearest-spots",
    )
    neighbours = join_lookup(points, nearest_by_coords, ["spot"]).filter(
        col(id_col) != col("neighbor_id")
    )
    return top_n_per_group(neighbours, [id_col], order_by, k).select(
        id_col, "position", "neighbor_id", "distance_km"
    )


def _cell_size_km(level: Column, max_distance_km: float) -> Column:
    """Return the grid cell size at `level`. Level 0 equals the maximum search radius, and each level halves it."""
    return (max_distance_km + _TOLERANCE_KM) / F.pow(2.0, level)


def _with_search_radius(
    points: DataFrame, num_candidates: int, max_distance_km: float
) -> DataFrame:
    """Add a `radius` guaranteed to contain the `num_candidates` nearest points in range, and the grid `level` to search.

    Any `num_candidates` points give an upper bound on the radius. Adjacent points on a Z-order curve give a tight one.
    """
    max_level = math.ceil(math.log2((max_distance_km + _TOLERANCE_KM) / _TOLERANCE_KM))

    def octant(level: Column) -> Column:
        cell = geo.grid_cell(col("spot"), _cell_size_km(level, max_distance_km))
        return sum(
            pmod(cell[axis], lit(2)) * 2**bit for bit, axis in enumerate(geo.AXES)
        ).cast("tinyint")

    root_cell = geo.grid_cell(col("spot"), _cell_size_km(lit(0), max_distance_km))
    z_order_key = struct(root_cell, transform(sequence(lit(1), lit(max_level)), octant))
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("curve")
        .rowsBetween(-2 * num_candidates, 2 * num_candidates)
    )
    distances = sort_array(
        transform("alongside", lambda other: geo.chord_km(col("spot"), other))
    )
    return (
        points.withColumn("curve", z_order_key)
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
        .withColumn("alongside", collect_list("spot").over(z_order_window))
        .withColumn(
            "radius",
            least(get(distances, num_candidates - 1), lit(max_distance_km))
            + _TOLERANCE_KM,
        )
        .withColumn(
            "level", floor(log2((max_distance_km + _TOLERANCE_KM) / col("radius")))
        )
        .select("neighbor_id", "spot", "radius", "level")
    )


def _join_within_radius(points: DataFrame, max_distance_km: float) -> DataFrame:
    """Join each distinct `spot` to the points within its radius, probing the grid cells it overlaps (at most 27)."""
    coords = col("spot")
    radius = col("radius")
    cell_size = _cell_size_km(col("level"), max_distance_km)
    probes = points.groupBy("spot").agg(
        F.min("radius").alias("radius"), F.max("level").alias("level")
    )
    for axis in geo.AXES:
        cell_range = sequence(
            floor((coords[axis] - radius) / cell_size),
            floor((coords[axis] + radius) / cell_size),
        )
        probes = probes.withColumn(axis, explode(cell_range))

    levels_in_use = points.agg(collect_set("level")).first()[0]
    indexed_points = (
        points.withColumn("level", explode(lit(levels_in_use).cast("array<bigint>")))
        .select(
            "neighbor_id",
            coords.alias("there"),
            "level",
            geo.grid_cell(coords, cell_size).alias("cell"),
        )
        .select("neighbor_id", "there", "level", "cell.*")
    )
    return (
        join_lookup(indexed_points, materialize(probes, "probes"), ["level", *geo.AXES])
        .filter(geo.chord_km(coords, col("there")) <= radius)
        .select(
            "spot", "neighbor_id", geo.arc_km(coords, col("there")).alias("distance_km")
        )
    )
