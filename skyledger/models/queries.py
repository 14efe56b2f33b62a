"""Query entry points that run the models on a data directory. Each takes ``(spark, data_dir)``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climate, offsets, predictions, unusual
from skyledger.sources.inputs import DAY_REPORTS, SILVER, read_input, read_inputs

# Default train/test split date: the first day that is scored rather than used for training.
CUTOFF = date(2024, 3, 31)


def predict_next_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the temperature of each reading from ``cutoff`` onward, using the preceding readings."""
    return predictions.predict_next_temperature(
        read_input(spark, data_dir, SILVER), cutoff
    )


def predict_next_day_rain(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each day from ``cutoff`` onward is wet, as of the previous day."""
    return predictions.predict_next_day_rain(
        read_input(spark, data_dir, SILVER), cutoff
    )


def impute_feels_like(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute missing feels-like temperatures, and estimate those from ``cutoff`` onward for evaluation."""
    return predictions.impute_feels_like(read_input(spark, data_dir, SILVER), cutoff)


def classify_condition(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the condition code of each reading from ``cutoff`` onward, using its measurements."""
    return predictions.classify_condition(read_input(spark, data_dir, SILVER), cutoff)


def correct_forecast_bias(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Remove the weather service's systematic bias from temperature forecasts from ``cutoff`` onward."""
    return predictions.correct_forecast_bias(
        *read_inputs(spark, data_dir, DAY_REPORTS, SILVER), cutoff
    )


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into up to six groups with similar weather."""
    return climate.climate_groups(read_input(spark, data_dir, SILVER))


def location_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's temperature offset relative to its country."""
    return offsets.location_temperature_offsets(read_input(spark, data_dir, SILVER))


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading, relative to its location and time."""
    return unusual.unusual_reading_scores(read_input(spark, data_dir, SILVER))
