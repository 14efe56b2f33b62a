"""Prediction and imputation models. Each trains on rows before ``cutoff`` (UTC) and scores the later ones."""

import math
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from skyledger.functions.exact import decimal_sum
from skyledger.operators.merge import get_latest_per_key
from skyledger.operators.regression import fit_linear, fit_logistic
from skyledger.operators.series import with_window
from skyledger.operators.summary import mean
from skyledger.reports.readings import (
    BY_LOCATION,
    select_dated_readings,
    select_location_series,
    aggregate_by_location_day,
)
from skyledger.reports.service import FORECAST_VERSION, forecast_temperatures
from skyledger.session import broadcast_if_small, checkpoint_eagerly
from skyledger.weather import LOCATION_DAY_KEY

# A larger difference between two temperatures that should agree is treated as a feed fault.
# Such rows stay in the training set, with the difference clipped to this value.
_FAULT_THRESHOLD_CELSIUS = 15
# The sample count at which a group's mean error has the same weight as its parent group's.
_SHRINKAGE_PRIOR_COUNT = 10
_STANDARD_PRESSURE_MB = 1013

# Features from the last reading of each day, used to predict next-day rain.
_EVENING_FEATURES = (
    "chances_of_rain",
    "chances_of_snow",
    "cloud",
    "humidity",
    "pressure",
    "precipitation_mm",
)
# Features used to predict a reading's condition code.
_CONDITION_FEATURES = (
    "temp_celsius",
    "wet_bulb",
    "humidity",
    "cloud",
    "visibility",
    "precipitation_mm",
    "chances_of_rain",
    "chances_of_snow",
    "wind_speed",
    "pressure",
)


def _date_to_epoch(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_temperature_features(
    silver_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Build baseline temperature and solar angle features for readings within ``max_gap_seconds`` of the previous one.

    The baseline (``start``) is the previous reading, or the one before it if the previous one looks like a spike.
    """
    epoch = F.col("epoch")
    lookback_seconds = 3 * max_gap_seconds

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        reading = F.struct(epoch, F.col("temp_celsius").alias("temp"), "longitude")
        return {
            f"back_{offset}": F.lag(reading, offset).over(window)
            for offset in (1, 2, 3)
        }

    lag_1, lag_2, lag_3 = (F.col(f"back_{offset}") for offset in (1, 2, 3))
    temp_diffs = (
        F.when(
            epoch - lag["epoch"] <= lookback_seconds, F.abs(lag_1["temp"] - lag["temp"])
        )
        for lag in (lag_2, lag_3)
    )
    baseline = F.when(F.least(*temp_diffs) > _FAULT_THRESHOLD_CELSIUS, lag_2).otherwise(
        lag_1
    )

    def compute_solar_angle(epoch_seconds: Column) -> Column:
        return (epoch_seconds / SECONDS_PER_DAY + lag_1["longitude"] / 360) * math.tau

    return (
        with_window(
            select_location_series(silver_df, "temp_celsius", "longitude"),
            BY_LOCATION,
            "epoch",
            build_lag_columns,
            behind=lookback_seconds,
        )
        .filter(epoch - lag_1["epoch"] <= max_gap_seconds)
        .select(
            "location_key",
            epoch.alias("last_updated_epoch"),
            "temp_celsius",
            lag_1["temp"].alias("previous_temp"),
            baseline["temp"].alias("start"),
            compute_solar_angle(baseline["epoch"]).alias("sun_then"),
            compute_solar_angle(epoch).alias("sun_now"),
        )
    )


def predict_next_temperature(
    silver_df: DataFrame, cutoff: date, max_gap_seconds: int = 13 * SECONDS_PER_HOUR
) -> DataFrame:
    """Predict each reading's temperature as an earlier reading plus the fitted diurnal change between the two."""
    features_df = checkpoint_eagerly(
        _build_temperature_features(silver_df, max_gap_seconds)
    )
    is_training = F.col("last_updated_epoch") < _date_to_epoch(cutoff)
    baseline_temp, current_angle, baseline_angle = map(
        F.col, ("start", "sun_now", "sun_then")
    )
    temp_change = _clamp(
        F.col("temp_celsius") - baseline_temp,
        -_FAULT_THRESHOLD_CELSIUS,
        _FAULT_THRESHOLD_CELSIUS,
    )
    fourier_features = [
        trig_fn(current_angle * harmonic) - trig_fn(baseline_angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    predicted_change = fit_linear(
        features_df.filter(is_training), temp_change, fourier_features
    )
    prediction = (
        F.col("previous_temp")
        if predicted_change is None
        else baseline_temp + predicted_change
    )
    return features_df.filter(~is_training).select(
        "location_key",
        "last_updated_epoch",
        "temp_celsius",
        "previous_temp",
        prediction.alias("predicted_temp"),
    )


def predict_next_day_rain(
    silver_df: DataFrame, cutoff: date, wet_threshold_mm: float = 1
) -> DataFrame:
    """Predict the probability of a wet day from the previous day's final conditions and the location's rain history."""
    location_window = Window.partitionBy("location_key").orderBy("observation_date")
    is_wet = F.col("rain") >= wet_threshold_mm
    pressure = F.col("pressure")
    next_date = F.col("tomorrow")
    daily_df = checkpoint_eagerly(
        select_dated_readings(silver_df)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            *(
                F.max_by(name, "last_updated_epoch").alias(name)
                for name in _EVENING_FEATURES
            ),
            F.min_by("pressure", "last_updated_epoch").alias("morning_pressure"),
            decimal_sum("precipitation_mm").alias("rain"),
            F.count("*").alias("readings"),
        )
        .select(
            "*",
            (
                (F.count_if(is_wet).over(location_window) + 1)
                / (F.count("*").over(location_window) + 4)
            ).alias("wet_share"),
            F.lead("observation_date").over(location_window).alias("tomorrow"),
            F.lead(is_wet).over(location_window).alias("wet"),
        )
        .filter(F.datediff(next_date, "observation_date") == 1)
    )
    features = (
        F.greatest("chances_of_rain", "chances_of_snow"),
        F.col("cloud"),
        F.col("humidity"),
        _clamp(pressure - _STANDARD_PRESSURE_MB, -100, 100),
        _clamp(pressure - F.col("morning_pressure"), -100, 100),
        F.log1p("precipitation_mm"),
        F.log1p("rain"),
        F.ln("readings"),
        F.col("wet_share"),
    )
    prediction = fit_logistic(
        daily_df.filter(next_date < cutoff), F.col("wet"), features
    )
    probability = F.lit(0.5) if prediction is None else prediction
    return daily_df.filter(next_date >= cutoff).select(
        "location_key",
        next_date.alias("observation_date"),
        "wet",
        probability.alias("wet_probability"),
    )


def impute_feels_like(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the feels-like temperature from humidity and wind for every reading outside the training set."""
    temp, feels_like, humidity = map(
        F.col, ("temp_celsius", "feels_like_celsius", "humidity")
    )
    air_temp = _clamp(temp, -60, 55)
    wind = _clamp(F.col("wind_speed"), 0, 200)
    # Vapour pressure in millibars, using the Magnus formula.
    vapour_pressure = (
        humidity / 100 * 6.105 * F.exp(17.27 * air_temp / (237.7 + air_temp))
    )
    is_training = feels_like.isNotNull() & (
        F.col("last_updated_epoch") < _date_to_epoch(cutoff)
    )
    offset = _clamp(
        feels_like - temp, -_FAULT_THRESHOLD_CELSIUS, _FAULT_THRESHOLD_CELSIUS
    )
    predicted_offset = fit_linear(
        silver_df.filter(is_training),
        offset,
        (
            vapour_pressure,
            humidity,
            wind,
            air_temp,
            wind * air_temp,
            humidity * air_temp,
        ),
    )
    estimate = temp if predicted_offset is None else temp + predicted_offset
    return silver_df.filter(~is_training).select(
        "name",
        "last_updated_epoch",
        feels_like.isNull().alias("imputed"),
        feels_like,
        estimate.alias("estimate"),
    )


def classify_condition(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the condition code of each reading from ``cutoff`` onward, using a decision tree on its measurements."""
    output_columns = ("name", "last_updated_epoch", "condition_code")
    is_training = F.col("last_updated_epoch") < _date_to_epoch(cutoff)
    features_df = silver_df.select(
        *output_columns,
        array_to_vector(F.array(*_CONDITION_FEATURES)).alias("features"),
    )
    train_df = features_df.filter(is_training)
    test_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        return test_df.select(
            *output_columns, F.lit(None).cast("bigint").alias("predicted_code")
        )
    label_indexer = StringIndexer(inputCol="condition_code", outputCol="label").fit(
        train_df
    )
    model = DecisionTreeClassifier(
        maxDepth=8, maxBins=128, minInstancesPerNode=3, seed=1
    ).fit(label_indexer.transform(train_df))
    predicted_code = F.lit(label_indexer.labels)[F.col("prediction").cast("int")].cast(
        "bigint"
    )
    return model.transform(test_df).select(
        *output_columns, predicted_code.alias("predicted_code")
    )


def _regularized_mean(error: Column) -> Column:
    return F.sum(error) / (F.count("*") + _SHRINKAGE_PRIOR_COUNT)


def correct_forecast_bias(
    reports_df: DataFrame, silver_df: DataFrame, cutoff: date
) -> DataFrame:
    """Remove systematic bias from the weather service's latest forecast for each location and day.

    Bias is estimated globally, then per country, then per location. Each level fits the residuals
    of the previous one, and groups with few samples are shrunk toward their parent's estimate.
    """
    advance_forecasts_df = forecast_temperatures(reports_df).filter(
        F.col("lead_days") > 0
    )
    latest_forecasts_df = get_latest_per_key(
        advance_forecasts_df, LOCATION_DAY_KEY, FORECAST_VERSION
    )
    observed_df = aggregate_by_location_day(
        silver_df, observed_temp=mean("temp_celsius", rounded=True)
    )
    joined_df = checkpoint_eagerly(
        latest_forecasts_df.join(observed_df, list(LOCATION_DAY_KEY))
    )

    day = F.col("observation_date")
    forecast = F.col("forecast_temp")
    train_df = joined_df.filter(day < cutoff)
    error = _clamp(
        forecast - F.col("observed_temp"),
        -_FAULT_THRESHOLD_CELSIUS,
        _FAULT_THRESHOLD_CELSIUS,
    )
    global_bias = F.lit(train_df.agg(F.avg(error)).first()[0] or 0.0)
    country_bias_df = broadcast_if_small(
        train_df.groupBy("country").agg(
            (global_bias + _regularized_mean(error - global_bias)).alias("country_bias")
        )
    )
    location_bias_df = (
        train_df.join(country_bias_df, "country")
        .groupBy("location_key")
        .agg(
            (
                F.max("country_bias") + _regularized_mean(error - F.col("country_bias"))
            ).alias("location_bias")
        )
    )
    corrected_temp = (
        forecast - F.coalesce("location_bias", "country_bias", global_bias)
    ).alias("corrected_temp")
    return (
        joined_df.filter(day >= cutoff)
        .join(country_bias_df, "country", "left")
        .join(location_bias_df, "location_key", "left")
        .select(
            "location_key",
            day.alias("forecast_date"),
            forecast,
            "observed_temp",
            corrected_temp,
        )
    )
