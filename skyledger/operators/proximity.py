"""Fixed-radius neighbour search on the globe, without materialising every matching pair.

Points are converted to 3D vectors, so the date line and poles need no special handling. Points with
identical coordinates are deduplicated into one *site*, and sites are binned into cubes. Cube pairs are
classified by their bounding boxes: all site pairs within the radius, none, or unresolved. Unresolved pairs
are compared by brute force if they hold few sites; otherwise both cubes are subdivided and compared again.
The result is exact, and a dense area costs a few box comparisons instead of quadratic work.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_eagerly, repartition_across_cores

EARTH_RADIUS_KM = 6371.0
MAX_BRUTE_FORCE_PAIRS = 256

_AXES = ("x", "y", "z")
_SIDES = ("a", "b")
# Cell width, in radii, of the coarser grid used to join top-level cubes.
_CELL_RADII = 4

# Classifications for cube pairs that may contain sites within the radius of each other.
_ALL_NEAR = "all near"
_COMPARE_SITES = "compare sites"
_SUBDIVIDE = "halve"


def _cube_at_depth(depth: int) -> Column:
    """Return a site's cube ID. At depth 0 the edge length is half the radius, so all sites in a cube are neighbours."""
    grid_indices = (F.floor(F.col(axis) * 2.0 ** (depth + 1)) for axis in _AXES)
    return F.concat_ws(":", "step", F.lit(depth), *grid_indices)


def _within_radius(offsets: Iterable[Column]) -> Column:
    return reduce(add, (offset**2 for offset in offsets)) <= 1


def add_spatial_index(
    points_df: DataFrame, radius_km: float, step: Column | int = 0
) -> DataFrame:
    """Add ``site`` and top-level ``cube`` columns derived from ``latitude`` and ``longitude``.

    ``step`` is an optional integer such as a day: rows are neighbours only if their steps differ by at
    most 1. The added ``x``, ``y`` and ``z`` are scaled so that the radius has a chord length of 1.
    """
    scale = 1 / (2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)))
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    coordinates = {
        "step": F.lit(step),
        "x": F.cos(latitude) * F.cos(longitude) * scale,
        "y": F.cos(latitude) * F.sin(longitude) * scale,
        "z": F.sin(latitude) * scale,
    }
    site = F.concat_ws(",", "step", "latitude", "longitude")
    return points_df.withColumns(coordinates).withColumns(
        {"site": site, "cube": _cube_at_depth(0)}
    )


def _compute_bounding_boxes(sites_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each cube's ``box``: its site count and the min and max coordinate on each axis."""
    lower_bounds = (F.min(axis).alias(f"{axis}_low") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"{axis}_high") for axis in _AXES)
    return sites_df.groupBy("cube", *extra_keys).agg(
        F.struct(
            "cube", F.count("*").alias("sites"), *lower_bounds, *upper_bounds
        ).alias("box")
    )


def _pair_adjacent_boxes(sites_df: DataFrame) -> DataFrame:
    """Pair each top-level cube with the bounded set of cubes that may be within the radius of its bounding box."""
    boxes_df = _compute_bounding_boxes(sites_df, "step")
    probes_df = boxes_df.select(
        F.col("box").alias("a"),
        F.explode(F.sequence("step", F.col("step") + 1)).alias("step"),
    )
    for axis in _AXES:
        low = F.col(f"a.{axis}_low") - 1
        high = F.col(f"a.{axis}_high") + 1
        cells = F.sequence(F.floor(low / _CELL_RADII), F.floor(high / _CELL_RADII))
        probes_df = probes_df.withColumn(axis, F.explode(cells))
    cell_keys = (
        F.floor(F.col(f"box.{axis}_low") / _CELL_RADII).alias(axis) for axis in _AXES
    )
    pairs_df = probes_df.join(
        boxes_df.select(F.col("box").alias("b"), "step", *cell_keys), ["step", *_AXES]
    )
    return pairs_df.select(
        F.col("a.cube").alias("top_a"), F.col("b.cube").alias("top_b"), *_SIDES
    )


def _classify_box_pair(few: int) -> Column:
    """Classify the bounding box pair ``a`` and ``b``. Returns null if no site pair can be within the radius."""
    gaps = [
        (
            F.col(f"a.{axis}_low") - F.col(f"b.{axis}_high"),
            F.col(f"b.{axis}_low") - F.col(f"a.{axis}_high"),
        )
        for axis in _AXES
    ]
    return (
        F.when(~_within_radius(F.greatest(*gap, F.lit(0)) for gap in gaps), None)
        .when(_within_radius(F.least(*gap) for gap in gaps), _ALL_NEAR)
        .when(F.col("a.sites") <= few / F.col("b.sites"), _COMPARE_SITES)
        .otherwise(_SUBDIVIDE)
    )


class _Level(NamedTuple):
    """Traversal state at one depth: the remaining sites with their cubes, and the cube pair classifications."""

    sites: DataFrame
    verdicts: DataFrame

    def cube_pairs(self, classification: str) -> DataFrame:
        return self.verdicts.filter(F.col("verdict") == classification)

    def site_pairs(self) -> DataFrame:
        pairs_df = repartition_across_cores(self.cube_pairs(_COMPARE_SITES))
        sites_df = self.sites.select("cube", F.struct("site", *_AXES))
        for side in _SIDES:
            pairs_df = pairs_df.join(
                sites_df.toDF(f"cube_{side}", side), f"cube_{side}"
            )
        return pairs_df.filter(
            _within_radius(F.col(f"a.{axis}") - F.col(f"b.{axis}") for axis in _AXES)
        )


def _traverse_levels(
    indexed_df: DataFrame, few: int, any_link_will_do: bool
) -> Iterator[_Level]:
    """Subdivide and compare cubes, yielding each level, until every pair is resolved.

    With ``any_link_will_do``, stop early for a pair of top-level cubes once a link between them is found.
    """
    result_columns = (
        F.col("a.cube").alias("cube_a"),
        F.col("b.cube").alias("cube_b"),
        _classify_box_pair(few).alias("verdict"),
    )
    sites_df = checkpoint_eagerly(
        indexed_df.select("site", "step", "cube", *_AXES).distinct()
    )
    candidates_df = _pair_adjacent_boxes(sites_df)
    for depth in count(1):
        level = _Level(
            sites_df,
            checkpoint_eagerly(
                candidates_df.select("top_a", "top_b", *result_columns).dropna(
                    subset="verdict"
                )
            ),
        )
        yield level
        candidates_df = level.cube_pairs(_SUBDIVIDE)
        if candidates_df.isEmpty():
            return
        if any_link_will_do:
            candidates_df = candidates_df.join(
                level.cube_pairs(_ALL_NEAR), ["top_a", "top_b"], "left_anti"
            )
        parent_cubes_df = candidates_df.select(
            F.explode(F.array("cube_a", "cube_b")).alias("cube")
        ).distinct()
        sites_df = checkpoint_eagerly(
            sites_df.join(parent_cubes_df, "cube", "left_semi").withColumns(
                {"parent": F.col("cube"), "cube": _cube_at_depth(depth)}
            )
        )
        child_boxes_df = _compute_bounding_boxes(sites_df, "parent").select(
            "parent", "box"
        )
        for side in _SIDES:
            candidates_df = candidates_df.join(
                child_boxes_df.toDF(f"cube_{side}", side), f"cube_{side}"
            )


def find_linked_cubes(
    indexed_df: DataFrame, few: int = MAX_BRUTE_FORCE_PAIRS
) -> DataFrame:
    """Return edges (``a``, ``b``) between different top-level cubes that contain neighbouring sites.

    Two points are in the same connected component if and only if their cubes are.
    """
    edge_dfs = [
        pairs_df.select("top_a", "top_b")
        for level in _traverse_levels(indexed_df, few, any_link_will_do=True)
        for pairs_df in (level.cube_pairs(_ALL_NEAR), level.site_pairs())
    ]
    return (
        reduce(DataFrame.union, edge_dfs).toDF(*_SIDES).filter(F.col("a") != F.col("b"))
    )


class Neighbourhoods(NamedTuple):
    """Neighbour index: a site and its neighbours lie in the ``other`` cubes covered by the cubes that contain its zone.

    The ``other`` cubes are disjoint. All members of a ``whole`` cube are within the radius; the rest need a distance check.
    Sites that share a ``spot`` have the same neighbours, so a zone that needs no distance checks is a single spot.
    """

    spots: DataFrame  # site, zone, spot, point
    nesting: DataFrame  # zone, cube
    covers: DataFrame  # cube, other, whole
    members: DataFrame  # site, other, point


def build_neighbourhoods(indexed_df: DataFrame, few: int) -> Neighbourhoods:
    """Index each site's neighbourhood by cube, so neighbourhood sums can mostly reuse per-cube partial sums."""
    levels = list(_traverse_levels(indexed_df, few, any_link_will_do=False))
    classification = F.col("verdict")
    point = F.struct(*_AXES).alias("point")
    covers_df = (
        reduce(DataFrame.union, (level.verdicts for level in levels))
        .filter(classification != _SUBDIVIDE)
        .select("cube_a", "cube_b", classification == _ALL_NEAR)
        .toDF("cube", "other", "whole")
    )
    membership_dfs = (
        level.sites.select("site", "cube", point, F.lit(depth).alias("depth"))
        for depth, level in enumerate(levels)
    )
    site_window = Window.partitionBy("site")
    # Cubes are nested, so a site's deepest cube (its zone) determines all its ancestors.
    members_df = checkpoint_eagerly(
        reduce(DataFrame.union, membership_dfs)
        .join(covers_df.groupBy("cube").agg(F.every("whole").alias("whole")), "cube")
        .withColumn("zone", F.max_by("cube", "depth").over(site_window))
        .withColumn(
            "spot",
            F.when(F.every("whole").over(site_window), F.col("zone")).otherwise(
                F.col("site")
            ),
        )
    )
    return Neighbourhoods(
        spots=members_df.filter(F.col("cube") == F.col("zone")).select(
            "site", "zone", "spot", "point"
        ),
        nesting=members_df.select("zone", "cube").distinct(),
        covers=covers_df,
        members=members_df.select("site", F.col("cube").alias("other"), "point"),
    )
