"""K-means clustering of locations with similar weather."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.summary import mean, summarise
from skyledger.session import checkpoint_eagerly
from skyledger.weather import location_key

_FEATURE_COLUMNS = ("temp_celsius", "humidity", "precipitation_mm", "wind_speed")
# K-means can converge to a poor local optimum. Restart while the cost exceeds this fraction of the total sum of squares.
_EARLY_STOP_THRESHOLD = 0.5
_MAX_INITIALIZATIONS = 8


def _standardize_features(
    location_means: DataFrame, columns: list[str]
) -> list[Column]:
    """Return the non-constant columns, scaled to mean 0 and standard deviation 1."""
    stats = (
        F.struct(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
        for name in columns
    )
    return [
        (F.col(name) - avg) / stddev
        for name, (avg, stddev, value_range) in zip(
            columns, location_means.agg(*stats).first()
        )
        if value_range is not None and value_range > 1e-9
    ]


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, spread: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(features)
        )
        if models[-1].summary.trainingCost <= _EARLY_STOP_THRESHOLD * spread:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def climate_groups(silver: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each location's mean weather and k-means cluster. Clusters are numbered in order of smallest location key."""
    aggregations = {f"mean_{feature}": mean(feature) for feature in _FEATURE_COLUMNS}
    location_means = checkpoint_eagerly(
        summarise(silver, [location_key()], aggregations)
    )
    scaled_columns = _standardize_features(location_means, list(aggregations))
    if not scaled_columns:
        return location_means.withColumn("group_no", F.lit(1).cast("bigint"))

    features = location_means.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    clustered = _fit_best_kmeans(
        features, num_clusters, spread=location_means.count() * len(scaled_columns)
    ).transform(features)
    min_keys = (
        clustered.groupBy("prediction")
        .agg(F.min("location_key").alias("first"))
        .collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_keys, key=lambda row: row.first)
    ]
    return clustered.select(
        *location_means.columns,
        F.array_position(F.lit(cluster_order), F.col("prediction")).alias("group_no"),
    )
