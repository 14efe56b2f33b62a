"""Anomaly scores for detecting suspicious readings that pass every validation rule.

A hot day raises air temperature, dew point and wet bulb together, while a faulty thermometer raises
only one. Each feature is therefore compared with its baseline for the location, month and time of day,
and the deviations are combined into a Mahalanobis distance, which accounts for their covariance.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_to_period
from skyledger.session import checkpoint_eagerly
from skyledger.weather import location_key

FEATURE_COLUMNS = (
    "temp_celsius",
    "dew_point",
    "wet_bulb",
    "humidity",
    "cloud",
    "pressure",
    "wind_speed",
    "gust_speed",
)
ANOMALY_THRESHOLD = 7

_READING_ID_COLUMNS = ("location_key", "city", "last_updated_epoch")
# The variance added by rounding to one decimal place. It also keeps the covariance matrix invertible.
_ROUNDING_VARIANCE = 0.1**2 / 12
# Larger deviations are certainly faults. They are clipped to this value so they don't dominate the covariance.
_MAX_DEVIATION = 1000
_NUM_REFITS = 3


def _compute_deviations(silver_df: DataFrame) -> DataFrame:
    """Subtract from each feature its trimmed mean (excluding the min and max) over comparable readings."""
    epoch = F.col("last_updated_epoch")
    reading_count = F.col("readings")
    # A location has at most one reading per second, so a window holds at most 403,200 rows.
    baseline_window = Window.partitionBy("location_key", "weeks", "time_of_day")

    def compute_deviation(feature: str) -> Column:
        total, min_value, max_value = (
            F.col(f"{feature}_{stat}") for stat in ("sum", "min", "max")
        )
        baseline = F.when(
            reading_count > 2, (total - min_value - max_value) / (reading_count - 2)
        ).otherwise(total / reading_count)
        return (F.col(feature) - baseline).alias(feature)

    window_stats = {
        f"{feature}_{stat}": agg_fn(feature).over(baseline_window)
        for feature in FEATURE_COLUMNS
        for stat, agg_fn in (("sum", F.sum), ("min", F.min), ("max", F.max))
    }
    return (
        silver_df.select(
            location_key(), F.col("name").alias("city"), epoch, *FEATURE_COLUMNS
        )
        .withColumns(
            {
                "weeks": epoch_to_period(epoch, 28 * SECONDS_PER_DAY),
                "time_of_day": epoch_to_period(
                    F.pmod(epoch, SECONDS_PER_DAY), 4 * SECONDS_PER_HOUR
                ),
            }
        )
        .withColumns({"readings": F.count("*").over(baseline_window), **window_stats})
        .select(*_READING_ID_COLUMNS, *map(compute_deviation, FEATURE_COLUMNS))
    )


def _compute_precision_matrix(deviations_df: DataFrame) -> np.ndarray:
    """Return the inverse covariance matrix of the deviations."""
    columns = [F.col(feature) for feature in FEATURE_COLUMNS]
    pairs = list(combinations_with_replacement(range(len(FEATURE_COLUMNS)), 2))
    moments = deviations_df.agg(
        *(F.avg(columns[i] * columns[j]) for i, j in pairs)
    ).first()
    covariance = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0
    return np.linalg.inv(covariance + _ROUNDING_VARIANCE * np.eye(len(FEATURE_COLUMNS)))


def _weighted_sum(columns: Iterable[Column], weights: np.ndarray) -> Column:
    return reduce(
        add, (column * weight for column, weight in zip(columns, weights.tolist()))
    )


def _with_anomaly_scores(deviations_df: DataFrame, precision: np.ndarray) -> DataFrame:
    """Add the Mahalanobis distance and each feature's z-score conditional on the other features."""
    columns = [F.col(feature) for feature in FEATURE_COLUMNS]
    scales = np.sqrt(np.diag(precision))
    z_scores = {
        f"{feature}_surprise": _weighted_sum(columns, weights)
        for feature, weights in zip(FEATURE_COLUMNS, precision / scales[:, None])
    }
    squared_distance = _weighted_sum(
        (column * F.col(z_score_col) for column, z_score_col in zip(columns, z_scores)),
        scales,
    )
    return deviations_df.withColumns(z_scores).withColumn(
        "score", F.sqrt(F.abs(squared_distance))
    )


def _clip_deviations(
    deviations_df: DataFrame, norm: Column, max_norm: float
) -> DataFrame:
    """Scale down each row's deviations so that their ``norm`` is at most ``max_norm``."""
    with_factor_df = deviations_df.withColumn(
        "factor", max_norm / F.greatest(norm, F.lit(max_norm))
    )
    return with_factor_df.select(
        *(
            (F.col(feature) * F.col("factor")).alias(feature)
            for feature in FEATURE_COLUMNS
        )
    )


def unusual_reading_scores(silver_df: DataFrame) -> DataFrame:
    """Return each reading's anomaly ``score``, an ``unusual`` flag and its most anomalous feature.

    The covariance is estimated from all readings and refitted several times. Each refit clips the previous
    fit's outliers to the anomaly threshold, so that faults are not mistaken for normal variation.
    """
    deviations_df = checkpoint_eagerly(_compute_deviations(silver_df))
    is_anomaly = F.col("score") >= ANOMALY_THRESHOLD
    clipped_df = _clip_deviations(
        deviations_df, F.greatest(*map(F.abs, FEATURE_COLUMNS)), _MAX_DEVIATION
    )
    precision = _compute_precision_matrix(clipped_df)
    for _ in range(_NUM_REFITS):
        precision = _compute_precision_matrix(
            _clip_deviations(
                _with_anomaly_scores(clipped_df, precision),
                F.col("score"),
                ANOMALY_THRESHOLD,
            )
        )
    feature_scores = (
        F.struct(F.abs(f"{name}_surprise").alias("size"), F.lit(name).alias("name"))
        for name in FEATURE_COLUMNS
    )
    return _with_anomaly_scores(deviations_df, precision).select(
        *_READING_ID_COLUMNS,
        "score",
        is_anomaly.alias("unusual"),
        F.greatest(*feature_scores)["name"].alias("suspect_measure"),
    )
