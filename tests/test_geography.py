"""Tests for proximity search and connected components, validated against brute-force pairwise comparison."""

import math
import random
import statistics
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components, with_component
from skyledger.operators.nearby import with_middle_values
from skyledger.operators.proximity import (
    find_linked_cubes,
    build_neighbourhoods,
    add_spatial_index,
)
from skyledger.reports.places import (
    location_alias_groups,
    neighbour_check,
    rain_systems,
)
from tests.builders import key_of, make_reading, make_silver_df, make_df
from tests.compare import values


def _haversine_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[:2], *b[:2]))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def _generate_points() -> list[tuple[float, float, int]]:
    """Generate (latitude, longitude, day) points covering a dense cluster, duplicates, the antimeridian and the poles."""
    rng = random.Random(5)
    coords = [(rng.gauss(48, 0.12), rng.gauss(11, 0.2)) for _ in range(120)] + [
        (48.2, 11.3)
    ] * 40
    coords += [
        (rng.uniform(-1.5, 1.5), rng.choice([-1, 1]) * rng.uniform(179.3, 180))
        for _ in range(60)
    ]
    coords += [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coords += [(90.0, 0.0), (90.0, 180.0), (-90.0, 3.0)]
    return [(*coord, rng.choice([0, 1, 2, 4])) for coord in coords]


def _group_by_label(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def _find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


POINTS = _generate_points()
NEIGHBOUR_PAIRS = [
    (i, j)
    for i, a in enumerate(POINTS)
    for j, b in enumerate(POINTS)
    if _haversine_km(a, b) <= 30
]


@pytest.fixture(scope="module")
def points(spark):
    rows = ((point_id, *point) for point_id, point in enumerate(POINTS))
    return make_df(spark, "id int, latitude double, longitude double, day int", *rows)


@pytest.mark.parametrize("few", [12, 10**6])
def test_neighbourhoods_contain_each_point_within_radius_exactly_once(points, few):
    indexed_df = add_spatial_index(points, 30)
    sites_df, hierarchy_df, coverage_df, members_df = build_neighbourhoods(
        indexed_df, few
    )
    assert hierarchy_df.filter("zone <> cube").isEmpty() == (few > 12)
    other_points_df = indexed_df.join(members_df, "site").selectExpr(
        "id AS other_id", "other", "point AS there"
    )
    candidates_df = (
        indexed_df.drop("cube")
        .join(sites_df, "site")
        .join(hierarchy_df, "zone")
        .join(coverage_df, "cube")
        .join(other_points_df, "other")
    )
    neighbours_df = candidates_df.filter(
        "whole OR pow(x - there.x, 2) + pow(y - there.y, 2) + pow(z - there.z, 2) <= 1"
    )
    assert values(neighbours_df, "id", "other_id") == NEIGHBOUR_PAIRS


@pytest.mark.parametrize("few", [2, 10**6])
def test_linked_cube_components_match_pairwise_components(points, few):
    indexed_df = add_spatial_index(points, 30, step=F.col("day"))
    edges = [
        (i, j) for i, j in NEIGHBOUR_PAIRS if abs(POINTS[i][2] - POINTS[j][2]) <= 1
    ]
    result_df = with_component(indexed_df, "cube", find_linked_cubes(indexed_df, few))
    assert _group_by_label(
        values(result_df, "id", "component")
    ) == _find_connected_components(range(len(POINTS)), edges)


@pytest.mark.parametrize("at_a_time", [60, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, at_a_time):
    rng = random.Random(6)
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)] + [
        ("hub", f"s{i}") for i in range(200)
    ]
    edges += [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(90)
    ] + [("self", "self")]
    result_df = connected_components(
        make_df(spark, "a string, b string", *edges, *edges[:9]), at_a_time
    )
    assert _group_by_label(
        values(result_df, "node", "component")
    ) == _find_connected_components({node for edge in edges for node in edge}, edges)


@pytest.mark.parametrize("few", [12, 10**6])
def test_neighbour_median_excludes_only_the_location_itself(spark, few, monkeypatch):
    monkeypatch.setattr(
        "skyledger.reports.places.with_middle_values",
        partial(with_middle_values, few=few),
    )
    rng = random.Random(7)
    temps = [rng.randrange(-20, 120) / 10 for _ in POINTS]
    rows = [
        make_reading(f"P{i}", latitude=p[0], longitude=p[1], temp_celsius=temps[i])
        for i, p in enumerate(POINTS)
    ]
    expected = []
    for i, temp in enumerate(temps):
        neighbour_tenths = [
            round(temps[b] * 10) for a, b in NEIGHBOUR_PAIRS if a == i != b
        ]
        if len(neighbour_tenths) >= 2:
            median_tenths = statistics.median(neighbour_tenths)
            expected.append(
                (
                    key_of(f"P{i}"),
                    len(neighbour_tenths),
                    median_tenths / 10,
                    abs(round(temp * 10) - median_tenths) > 50,
                )
            )
    result_df = neighbour_check(make_silver_df(spark, *rows))
    assert values(
        result_df, "location_key", "neighbours", "neighbour_median", "suspect"
    ) == sorted(expected)


def test_aliases_are_grouped_transitively_by_name_and_coordinates(spark):
    silver_df = make_silver_df(
        spark,
        make_reading("Älba", latitude=10.0, longitude=10.0),
        make_reading(" ÄLBA ", latitude=0.0, longitude=179.999),
        make_reading("Brig", latitude=0.0, longitude=-179.999),
        make_reading("Brig", -5, latitude=50.0, longitude=50.0),
        make_reading("Cove", latitude=50.0, longitude=50.0),
        make_reading("älba", country="Elsewhere", latitude=-30.0),
    )
    groups = _group_by_label(
        values(location_alias_groups(silver_df), "city", "group_key")
    )
    assert groups == {
        frozenset({"Älba", " ÄLBA ", "Brig"}),
        frozenset({"Cove"}),
        frozenset({"älba"}),
    }


def test_rain_systems_link_neighbours_on_consecutive_days_and_split_on_dry_days(spark):
    silver_df = make_silver_df(
        spark,
        *(
            make_reading("Alba", hours, precipitation_mm=0.1)
            for hours in [n / 4 for n in range(50)]
        ),
        make_reading("Brig", 24, latitude=1.2, precipitation_mm=6.0),
        make_reading("Brig", 48, latitude=1.2, precipitation_mm=4.99),
        make_reading("Brig", 72, latitude=1.2, precipitation_mm=7.0),
    )
    systems_df = rain_systems(silver_df)
    assert values(
        systems_df,
        "day(start_date)",
        "first_location_key",
        "wet_days",
        "locations",
        "total_rain_mm",
    ) == [
        (1, key_of("Alba"), 2, 2, 11.0),
        (4, key_of("Brig"), 1, 1, 7.0),
    ]
