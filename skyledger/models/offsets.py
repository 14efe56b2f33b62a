"""Temperature offset of each location from its country, estimated by two-way fixed effects least squares.

A daily mean is modelled as a country-day level plus a location offset. Eliminating the offsets
leaves one equation per country-day. The system is solved with matrix-free conjugate gradients, where
each iteration is one pass over the location-days. A few iterations suffice when locations share many
days, while a chain of locations linked by single shared days takes one iteration per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.components import with_component
from skyledger.operators.summary import mean
from skyledger.reports.readings import aggregate_by_location_day
from skyledger.session import broadcast_if_small, checkpoint_eagerly

TOLERANCE_CELSIUS = 0.001

_DAY_KEY = ["country", "day"]
_SOLVER_STATE_COLUMNS = [
    "component",
    "places",
    "level",
    "residual",
    "direction",
    "open",
]


def _day_node_id(day: Column | str) -> Column:
    return F.concat_ws(" ", day, "country")


def _sum_deviations_by_day(daily_means: DataFrame, value_column: str) -> DataFrame:
    """Per country-day, count the locations (``places``) and sum their deviations from their own means (``excess``)."""
    deviation = F.col(value_column) - F.avg(value_column).over(
        Window.partitionBy("location_key")
    )
    by_day = daily_means.withColumn("excess", deviation).groupBy(*_DAY_KEY)
    return by_day.agg(F.count("*").alias("places"), F.sum("excess").alias("excess"))


def _sum_over_component(value: Column) -> Column:
    """Sum over a connected component of days. The window partition size is bounded by the number of calendar days."""
    return F.sum(value).over(Window.partitionBy("component"))


def _update_search_direction(state: DataFrame, tolerance: float) -> DataFrame:
    """Compute the next search ``direction`` from the residuals, and flag unconverged components as ``open``.

    Any two days in a component are linked by at most two location-days per day in it, which bounds the levels' error.
    """
    residual = F.col("residual")
    component_size = _sum_over_component(F.lit(1))
    beta = F.coalesce(
        F.try_divide(_sum_over_component(residual**2 / F.col("places")), "last_norm"),
        F.lit(0),
    )
    next_state = state.withColumn(
        "residual", residual - _sum_over_component(residual) / component_size
    ).withColumns(
        {
            "direction": residual / F.col("places") + beta * F.col("direction"),
            "open": F.nanvl(
                2 * component_size * _sum_over_component(F.abs(residual)), F.lit(0)
            )
            > tolerance,
        }
    )
    return checkpoint_eagerly(next_state.select(*_DAY_KEY, *_SOLVER_STATE_COLUMNS))


def _apply_line_search_step(daily_means: DataFrame, state: DataFrame) -> DataFrame:
    """Update the levels of unconverged components along the search direction to minimise the squared error."""
    residual, direction, deviation_sum, step = map(
        F.col, ("residual", "direction", "excess", "step")
    )
    directions = broadcast_if_small(state.filter("open").select(*_DAY_KEY, direction))
    matvec = _sum_deviations_by_day(daily_means.join(directions, _DAY_KEY), "direction")
    norm = _sum_over_component(residual**2 / F.col("places"))
    optimal_step = F.coalesce(
        F.try_divide(norm, _sum_over_component(direction * deviation_sum)), F.lit(0)
    )
    return (
        state.withColumn("excess", F.lit(0.0))
        .unionByName(matvec, allowMissingColumns=True)
        .groupBy(*_DAY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in _SOLVER_STATE_COLUMNS),
            F.sum(deviation_sum).alias("excess")
        )
        .withColumns({"step": optimal_step, "last_norm": norm})
        .withColumns(
            {
                "level": F.col("level") + step * direction,
                "residual": residual - step * deviation_sum,
            }
        )
    )


def _solve_day_levels(daily_means: DataFrame, tolerance: float) -> DataFrame:
    """Return each country-day's fitted ``level`` and connected ``component``. Days are linked by shared locations."""
    next_day = F.lead("day").over(Window.partitionBy("location_key").orderBy("day"))
    day_pairs = daily_means.withColumn("next_day", next_day).dropna(subset="next_day")
    edges = day_pairs.select(
        _day_node_id("day").alias("a"), _day_node_id("next_day").alias("b")
    )
    initial_state = with_component(
        _sum_deviations_by_day(daily_means, "temp").withColumn(
            "node", _day_node_id("day")
        ),
        "node",
        edges,
    )
    zero_columns = dict.fromkeys(("level", "direction", "last_norm"), F.lit(0.0))
    state = _update_search_direction(
        initial_state.withColumns({"residual": F.col("excess"), **zero_columns}),
        tolerance,
    )
    while not state.filter("open").isEmpty():
        state = _update_search_direction(
            _apply_line_search_step(daily_means, state), tolerance
        )
    return state.select(*_DAY_KEY, "component", "level")


def location_temperature_offsets(
    silver: DataFrame, tolerance: float = TOLERANCE_CELSIUS
) -> DataFrame:
    """Estimate each location's offset to within ``tolerance``. Offsets have mean 0 in each connected component."""
    daily_means = checkpoint_eagerly(
        aggregate_by_location_day(silver, "country", temp=mean("temp_celsius")).select(
            "location_key",
            "country",
            F.unix_date("observation_date").alias("day"),
            "temp",
        )
    )
    offsets = (
        daily_means.join(
            broadcast_if_small(_solve_day_levels(daily_means, tolerance)), _DAY_KEY
        )
        .groupBy("location_key", "country", "component")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.col("temp") - F.col("level")).alias("uncentred"),
        )
    )
    component_means = broadcast_if_small(
        offsets.groupBy("component").agg(F.avg("uncentred").alias("centre"))
    )
    return offsets.join(component_means, "component").select(
        "location_key",
        "country",
        "days",
        (F.col("uncentred") - F.col("centre")).alias("offset_celsius"),
    )
