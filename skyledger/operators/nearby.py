"""Compute the daily middle-ranked values among all points within a radius of each point.

Each cube's value histogram is built once. The histograms of all cubes fully within the radius of another cube are
merged once per zone in that cube. Only a zone's boundary sites are shuffled individually, and only once per zone: a task
computes their distances to the zone's few hundred sites as a single matrix.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.proximity import Neighbourhoods, build_neighbourhoods
from skyledger.session import checkpoint_eagerly

# Cube pairs with at most this many site pairs are compared by brute force instead of being subdivided.
MAX_DISTANCE_PAIRS = 1 << 16

_MIDDLE_VALUE_COLUMNS = ("low", "middle", "high")
_DAYS_PER_CHUNK = 16
_CELLS_PER_CHUNK = 1 << 17


def _sum_points_by_value(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "day", "value").agg(F.sum("points").alias("points"))


def _build_zone_candidates(
    values: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Count ``points`` per zone, day and value. Candidates that still need a distance check keep their ``point``."""
    counts_df = _sum_points_by_value(
        values.withColumn("points", F.lit(1)), "site"
    ).join(neighbourhoods.members, "site")
    covered_df = _sum_points_by_value(
        _sum_points_by_value(counts_df, "other").join(
            neighbourhoods.covers.filter("whole"), "other"
        ),
        "cube",
    )
    boundary_df = counts_df.join(
        neighbourhoods.covers.filter(~F.col("whole")).join(
            neighbourhoods.nesting, "cube"
        ),
        "other",
    )
    interior_df = _sum_points_by_value(
        covered_df.join(neighbourhoods.nesting, "cube"), "zone"
    )
    return interior_df.unionByName(
        boundary_df.select(*interior_df.columns, "point"), allowMissingColumns=True
    )


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    return np.array([axis.to_numpy() for axis in table["point"].flatten()])


def _compute_day_middle_values(
    spots: np.ndarray, offered: np.ndarray, values: np.ndarray, point_counts: np.ndarray
) -> np.ndarray:
    """Return each spot's count of points within the radius and their three middle values. ``values`` must be ascending."""
    # Candidates known to be within the radius have no coordinates, so the distance check never excludes them.
    outside_radius = (
        sum(
            (spot_axis[:, None] - candidate_axis) ** 2
            for spot_axis, candidate_axis in zip(spots, offered)
        )
        > 1
    )
    ranks = np.where(outside_radius, 0, point_counts).cumsum(axis=1)
    total_counts = ranks[:, -1:]
    return np.column_stack(
        [
            total_counts,
            *(
                values[(ranks >= total_counts // 2 + offset).argmax(axis=1)]
                for offset in range(3)
            ),
        ]
    )


def _compute_zone_middle_values(spots: pa.Table, offered: pa.Table) -> pa.Table:
    offered = offered.sort_by([("day", "ascending"), ("value", "ascending")])
    spot_coords = _extract_coordinates(spots)
    candidate_coords = _extract_coordinates(offered)
    values = offered["value"].to_numpy()
    point_counts = offered["points"].to_numpy()
    days, day_offsets = np.unique(offered["day"], return_index=True)
    results = np.concatenate(
        [
            _compute_day_middle_values(
                spot_chunk,
                candidate_coords[:, start:end],
                values[start:end],
                point_counts[start:end],
            )
            for start, end in pairwise([*day_offsets, len(values)])
            for spot_chunk in np.array_split(
                spot_coords, len(spots) * (end - start) // _CELLS_PER_CHUNK + 1, axis=1
            )
        ]
    )
    keys = {
        "spot": spots["spot"].take(np.tile(np.arange(len(spots)), len(days))),
        "day": days.repeat(len(spots)),
    }
    return pa.table(
        {
            **keys,
            "everyone": results[:, 0].astype(np.int64),
            **dict(zip(_MIDDLE_VALUE_COLUMNS, results[:, 1:].T)),
        }
    )


def with_middle_values(
    values: DataFrame, placed: DataFrame, few: int = MAX_DISTANCE_PAIRS
) -> DataFrame:
    """Add same-day neighbourhood statistics to rows with a ``site`` in ``placed``, an integer ``day`` and a double ``value``.

    ``everyone`` is the neighbour count, including the row itself. When it is at least three, ``low``, ``middle`` and
    ``high`` hold the values at rank ``everyone // 2`` and the next two ranks, enough to derive any leave-one-out median.
    """
    neighbourhoods = build_neighbourhoods(placed, few)
    period = F.floor(F.col("day") / _DAYS_PER_CHUNK).alias("period")
    located_df = values.join(neighbourhoods.spots, "site")
    spots = checkpoint_eagerly(
        located_df.groupBy("zone", period, "spot").agg(F.min("point").alias("point"))
    )
    middle_values_df = (
        spots.groupBy("zone", "period")
        .cogroup(
            _build_zone_candidates(values, neighbourhoods)
            .select("*", period)
            .groupBy("zone", "period")
        )
        .applyInArrow(
            _compute_zone_middle_values,
            "spot string, day int, everyone long, low double, middle double, high double",
        )
    )
    return located_df.join(
        checkpoint_eagerly(middle_values_df), ["spot", "day"]
    ).select(*values.columns, "everyone", *_MIDDLE_VALUE_COLUMNS)
