"""Check nearest neighbours and zones against a brute-force pairwise reference."""

import math
from collections import Counter
from random import Random

import pytest

from airtally.operators.components import find_connected_components
from airtally.operators.neighbours import nearest
from airtally.operators.zones import zones
from tests.support import NAN, make_df, values

LOCATIONS_SCHEMA = "layer int, name string, latitude double, longitude double"
INVALID_COORDINATES = {
    "no fix": (None, 1.0),
    "not a number": (NAN, 1.0),
    "beyond": (999.0, 0.0),
}

NamedCoordinates = dict[str, tuple[float, float]]


def make_random_coordinates(
    label: str, count: int, latitude: float, longitude: float, degrees: float
) -> NamedCoordinates:
    rng = Random(label)
    return {
        f"{label} {i}": (
            min(latitude + rng.uniform(-degrees, degrees), 90.0),
            (longitude + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for i in range(count)
    }


def make_locations_df(spark, coords: NamedCoordinates, layer: int = 0):
    rows = [
        {"layer": layer, "name": name, "latitude": latitude, "longitude": longitude}
        for name, (latitude, longitude) in (coords | INVALID_COORDINATES).items()
    ]
    return make_df(spark, rows, LOCATIONS_SCHEMA)


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(hav))


def smallest_reachable(nodes, has_edge) -> dict:
    roots = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier += [
                    other
                    for other in nodes
                    if other not in roots and has_edge(node, other)
                ]
    return roots


def test_nearest_handles_dense_clusters_pole_and_antimeridian(spark):
    coords = (
        make_random_coordinates("town", 80, 45, 25, 0.2)
        | make_random_coordinates("crowd", 80, 45, 25, 1e-4)
        | make_random_coordinates("rack", 30, 45, 25, 0)
    )
    coords |= (
        make_random_coordinates("pole", 15, 89.99, 0, 0.02)
        | make_random_coordinates("line", 15, -17, 180, 0.03)
        | {"alone": (0.0, 0.0)}
    )
    expected = []
    for name in sorted(coords):
        distances = [
            (haversine_km(coords[name], coords[other]), other)
            for other in coords
            if other != name
        ]
        ranked = sorted((round(km, 6), other, km) for km, other in distances if km <= 5)
        for rank, (_, other, km) in enumerate(ranked[:3], 1):
            expected.append((name, rank, other, pytest.approx(km, abs=1e-9)))
    assert values(nearest(make_locations_df(spark, coords), "name", 3, 5.0)) == expected


@pytest.mark.parametrize("spots_per_try", [32, 1])
def test_zones_are_connected_components_of_nearby_points(spark, spots_per_try):
    coords = make_random_coordinates("town", 90, 45, 25, 0.1) | make_random_coordinates(
        "line", 12, -17, 180, 0.02
    )
    coords |= make_random_coordinates(
        "west", 40, 10, 10, 0.002
    ) | make_random_coordinates("east", 40, 10, 10.022, 0.002)
    roots = smallest_reachable(
        coords, lambda a, b: haversine_km(coords[a], coords[b]) <= 2
    )
    zone_sizes = Counter(roots.values())
    df = make_locations_df(spark, coords).union(
        make_locations_df(spark, {"another day": (45.0, 25.0)}, layer=1)
    )
    assert values(zones(df, "layer", "name", 2.0, spots_per_try)) == [
        *((0, name, roots[name], zone_sizes[roots[name]]) for name in sorted(coords)),
        (1, "another day", "another day", 1),
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots_df = find_connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    assert dict(values(roots_df)) == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
