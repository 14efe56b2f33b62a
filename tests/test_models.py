"""Model tests: holdout accuracy, data leakage, and fallback behaviour without training data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import predictions, queries
from skyledger.models.climate import climate_groups
from skyledger.models.offsets import location_temperature_offsets
from skyledger.models.unusual import unusual_reading_scores
from skyledger.sources.inputs import DAY_REPORTS, SILVER, read_input
from tests.builders import key_of, make_reading, make_silver_df
from tests.compare import assert_df_equal, values

CUTOFF_EPOCH = 1711843200
BEFORE_ALL_DATA = date(2000, 1, 1)


@pytest.fixture
def silver(spark, data_dir):
    return read_input(spark, data_dir, SILVER)


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _relative_mae(
    pdf, actual_col: str, prediction_col: str, baseline_col: str
) -> float:
    assert np.isfinite(pdf[prediction_col]).all()
    return (pdf[prediction_col] - pdf[actual_col]).abs().mean() / (
        pdf[baseline_col] - pdf[actual_col]
    ).abs().mean()


def _update_where(silver, condition, **updates):
    return silver.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def test_next_temperature_beats_persistence_baseline(spark, data_dir):
    pdf = _to_pandas(queries.predict_next_temperature(spark, data_dir))
    assert pdf.last_updated_epoch.min() >= CUTOFF_EPOCH
    assert _relative_mae(pdf, "temp_celsius", "predicted_temp", "previous_temp") <= 0.8


def test_next_temperature_does_not_leak_future_data(silver):
    target_epoch = CUTOFF_EPOCH + 2 * 86400
    perturbed_df = _update_where(
        silver,
        F.col("last_updated_epoch") >= target_epoch,
        temp_celsius=50.0,
        longitude=0.0,
    )
    expected_df, actual_df = (
        predictions.predict_next_temperature(df, queries.CUTOFF).where(
            F.col("last_updated_epoch") <= target_epoch
        )
        for df in (silver, perturbed_df)
    )
    assert_df_equal(actual_df.drop("temp_celsius"), expected_df.drop("temp_celsius"))


def test_rain_probability_beats_base_rate(spark, data_dir):
    pdf = _to_pandas(queries.predict_next_day_rain(spark, data_dir))
    full_pdf = _to_pandas(
        queries.predict_next_day_rain(spark, data_dir, BEFORE_ALL_DATA)
    )
    base_rate = full_pdf.wet[full_pdf.observation_date < queries.CUTOFF].mean()
    assert set(full_pdf.wet_probability) == {0.5}
    assert pdf.wet_probability.between(0, 1).all()
    assert ((pdf.wet_probability - pdf.wet) ** 2).mean() <= 0.95 * (
        (base_rate - pdf.wet) ** 2
    ).mean()


def test_rain_probability_does_not_leak_future_data(silver):
    perturbed_df = _update_where(
        silver,
        F.col("last_updated") >= "2024-04-02",
        precipitation_mm=50.0,
        cloud=0,
        pressure=900.0,
    )
    expected_df, actual_df = (
        predictions.predict_next_day_rain(df, queries.CUTOFF).where(
            "observation_date <= '2024-04-02'"
        )
        for df in (silver, perturbed_df)
    )
    assert_df_equal(actual_df.drop("wet"), expected_df.drop("wet"))


def test_forecast_bias_correction_does_not_leak_future_data(spark, data_dir, silver):
    reports_df = read_input(spark, data_dir, DAY_REPORTS)
    expected_df, actual_df = (
        predictions.correct_forecast_bias(reports_df, df, queries.CUTOFF).drop(
            "observed_temp"
        )
        for df in (
            silver,
            _update_where(
                silver, F.col("last_updated") >= str(queries.CUTOFF), temp_celsius=50.0
            ),
        )
    )
    assert_df_equal(actual_df, expected_df)


def test_training_outlier_is_clamped_not_dropped(spark):
    df = make_silver_df(
        spark, make_reading(hours=0, feels_like_celsius=500.0), make_reading(hours=30)
    )
    assert values(predictions.impute_feels_like(df, date(2024, 4, 2)), "estimate") == [
        pytest.approx(25.0)
    ]


def test_rain_probability_is_low_without_rain_in_training_data(spark):
    daily_df = make_silver_df(
        spark, *(make_reading(hours=24 * day) for day in (0, 1, 2, 3, 5))
    )
    ((day, probability),) = values(
        predictions.predict_next_day_rain(daily_df, date(2024, 4, 4)),
        "day(observation_date)",
        "wet_probability",
    )
    assert day == 4
    assert 0 <= probability < 0.1


def test_feels_like_imputation_beats_air_temperature_without_target_leakage(
    spark, data_dir, silver
):
    estimates_df = queries.impute_feels_like(spark, data_dir)
    pdf = _to_pandas(estimates_df)
    assert pdf.imputed.sum() == silver.where("feels_like_celsius IS NULL").count()
    holdout_pdf = _to_pandas(
        estimates_df.where("NOT imputed").join(
            silver.drop("feels_like_celsius"), pdf.columns[:2].tolist()
        )
    )
    assert (
        _relative_mae(holdout_pdf, "feels_like_celsius", "estimate", "temp_celsius")
        <= 0.75
    )

    perturbed_df = _update_where(
        silver, F.col("last_updated_epoch") >= CUTOFF_EPOCH, feels_like_celsius=99.0
    )
    actual_df = predictions.impute_feels_like(perturbed_df, queries.CUTOFF)
    assert_df_equal(
        *(df.drop("imputed", "feels_like_celsius") for df in (actual_df, estimates_df))
    )


def test_condition_classifier_halves_majority_class_error_rate(spark, data_dir, silver):
    pdf = _to_pandas(queries.classify_condition(spark, data_dir))
    train_labels = _to_pandas(
        silver.where(F.col("last_updated_epoch") < CUTOFF_EPOCH)
    ).condition_code
    assert len(pdf) + len(train_labels) == silver.count()
    assert set(pdf.predicted_code) <= set(train_labels)
    baseline_errors = (pdf.condition_code != train_labels.mode()[0]).sum()
    assert (pdf.condition_code != pdf.predicted_code).sum() <= baseline_errors / 2


def test_models_predict_with_single_training_sample(spark):
    df = make_silver_df(
        spark,
        make_reading(hours=22),
        make_reading(hours=23, condition_code=7),
        make_reading(hours=25, condition_code=9),
    )
    cutoff = date(2024, 4, 2)
    later_df = df.where("condition_code > 1")
    assert values(
        predictions.classify_condition(later_df, cutoff), "predicted_code"
    ) == [7]
    assert values(predictions.impute_feels_like(later_df, cutoff), "estimate") == [
        pytest.approx(1.0)
    ]
    assert values(
        predictions.predict_next_temperature(df, cutoff), "predicted_temp"
    ) == [pytest.approx(10.0)]


def test_bias_corrected_forecasts_beat_raw_forecasts(spark, data_dir):
    pdf = _to_pandas(queries.correct_forecast_bias(spark, data_dir))
    assert pdf.forecast_date.min() >= queries.CUTOFF
    assert _relative_mae(pdf, "observed_temp", "corrected_temp", "forecast_temp") <= 0.8


def test_models_use_fallback_without_training_data(spark, data_dir, silver):
    reports_df = read_input(spark, data_dir, DAY_REPORTS)
    fallback_cases = [
        (
            predictions.predict_next_temperature(silver, BEFORE_ALL_DATA),
            "predicted_temp = previous_temp",
        ),
        (
            predictions.impute_feels_like(
                silver.where("temp_celsius = 10"), BEFORE_ALL_DATA
            ),
            "estimate = 10",
        ),
        (
            predictions.classify_condition(silver, BEFORE_ALL_DATA),
            "predicted_code IS NULL",
        ),
        (
            predictions.correct_forecast_bias(reports_df, silver, BEFORE_ALL_DATA),
            "corrected_temp = forecast_temp",
        ),
    ]
    for df, fallback_predicate in fallback_cases:
        assert set(values(df, fallback_predicate)) == {True}


def test_climate_clusters_are_compact_converged_and_numbered_by_min_key(
    spark, data_dir
):
    pdf = _to_pandas(queries.climate_groups(spark, data_dir)).sort_values(
        "location_key"
    )
    features = pdf.filter(like="mean_")
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.group_no).mean().to_numpy()
    distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.group_no - 1]
    assert pdf.group_no.unique().tolist() == [1, 2, 3, 4, 5, 6]
    assert assigned_distances.sum() <= 0.55 * (scaled**2).to_numpy().sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


def test_identical_climates_share_a_cluster(spark):
    same_climate_readings = [make_reading("Alba"), make_reading("Brig")]
    assert values(
        climate_groups(make_silver_df(spark, *same_climate_readings)), "group_no"
    ) == [1, 1]
    clusters_df = climate_groups(
        make_silver_df(spark, *same_climate_readings, make_reading("Cove", humidity=90))
    )
    assert (
        len(set(values(clusters_df, "mean_humidity", "group_no")))
        == len(set(values(clusters_df, "group_no")))
        == 2
    )


def _least_squares_offsets(temps: dict[tuple[str, int], float]) -> dict[str, float]:
    names, days = (sorted(set(column)) for column in zip(*temps))
    design_matrix = [
        [name == other for other in names] + [day == other for other in days]
        for name, day in temps
    ]
    offsets = np.linalg.lstsq(np.array(design_matrix, float), list(temps.values()))[0][
        : len(names)
    ]
    return {
        key_of(name): offset for name, offset in zip(names, offsets - offsets.mean())
    }


def test_offsets_match_dense_least_squares_per_connected_component(spark):
    rng = random.Random(8)
    chain_component = {
        (f"C{n}", day): rng.uniform(-5, 25) for n in range(30) for day in (n, n + 1)
    }
    dense_component = {
        (f"D{n}", day): rng.uniform(-5, 25)
        for n in range(20)
        for day in rng.sample(range(50, 56), 4)
    }
    rows = [
        make_reading(name, 24 * day, temp_celsius=temp)
        for (name, day), temp in (chain_component | dense_component).items()
    ]
    rows += [
        make_reading("Lone", country="Elsewhere"),
        make_reading("C0", 1, temp_celsius=99.0, last_updated="junk"),
    ]
    expected = (
        _least_squares_offsets(chain_component)
        | _least_squares_offsets(dense_component)
        | {key_of("Lone", country="Elsewhere"): 0}
    )
    offsets_df = location_temperature_offsets(
        make_silver_df(spark, *rows), tolerance=1e-6
    )
    assert dict(values(offsets_df, "location_key", "offset_celsius")) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("measure", "fault"),
    [
        ("dew_point", 150),
        ("pressure", 150),
        ("dew_point", -25),
        ("wet_bulb", 15),
        ("cloud", 1e9),
    ],
)
def test_injected_anomalies_are_detected_and_attributed_to_correct_measure(
    silver, measure, fault
):
    # Inject synthetic anomalies into a deterministic sample of readings.
    is_injected = F.pmod(F.xxhash64("name", "last_updated_epoch"), 200) == 0
    scores_df = unusual_reading_scores(
        _update_where(silver, is_injected, **{measure: F.col(measure) + fault})
    )
    pdf = _to_pandas(
        scores_df.withColumnRenamed("city", "name").withColumn("planted", is_injected)
    )
    assert len(pdf) == silver.count()
    assert (pdf.unusual & (pdf.suspect_measure == measure))[pdf.planted].mean() > 0.9
    assert pdf.unusual[~pdf.planted].mean() < 0.02
