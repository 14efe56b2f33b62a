"""Raw data profiling: schema inference, schema drift and value distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.functions.json_text import is_json_object
from skyledger.operators.json_census import describe_paths
from skyledger.plans.silver import flatten_observations
from skyledger.weather import OBSERVATION_FIELDS

# 2 ** 14 registers: a standard error of 0.8 percent, in at most 16 KiB per sketch.
_SKETCH_BITS = 14
# Limits the relative rank error of each quantile to 1 / 10,000.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Keeps the count error for frequent names below 0.1 percent of the total row count.
_MAX_TRACKED_NAMES = 3000


def payload_schema(payloads: DataFrame) -> DataFrame:
    """Return each JSON path in the landed payloads, its type and the number of payloads that populate it."""
    return describe_paths(payloads, "json_str").withColumnRenamed("texts", "payloads")


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Find JSON paths that are added, removed or change type between consecutive batches."""
    schemas = describe_paths(payloads, "json_str", by="batch_id").drop("texts")
    # The unpartitioned window sorts one row per batch, so it scales with the polling schedule, not data volume.
    batch_pairs = (
        payloads.groupBy("batch_id")
        .agg(
            F.min(F.when(is_json_object("json_str"), F.col("landed_at"))).alias(
                "first_landed"
            )
        )
        .filter(F.isnotnull("first_landed"))
        .select(
            "batch_id",
            F.lag("batch_id")
            .over(Window.orderBy("first_landed", "batch_id"))
            .alias("before"),
        )
        .filter(F.isnotnull("batch_id") & F.isnotnull("before"))
    )
    old_schemas = batch_pairs.join(schemas.toDF("before", "path", "old_type"), "before")
    new_schemas = batch_pairs.join(
        schemas.toDF("batch_id", "path", "new_type"), "batch_id"
    )
    change_type = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .otherwise("retyped")
    )
    return (
        old_schemas.join(new_schemas, ["batch_id", "path"], "full")
        .filter(~F.equal_null("old_type", "new_type"))
        .select(
            "batch_id", "path", change_type.alias("change_type"), "old_type", "new_type"
        )
    )


def _count_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``. The columns must share one numeric type."""
    return (
        df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("rows"))
        .select(
            F.lit(columns)[F.col("position")].alias("column_name"),
            F.col("value").cast("double"),
            "rows",
        )
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count, range, mean and stddev per numeric field, before validation.

    All statistics are derived from value frequencies, so each column is read and shuffled once.
    Integers are counted before casting because distinct large values can map to the same double.
    """
    observations = flatten_observations(bronze)
    double_columns, bigint_columns = (
        [f.name for f in OBSERVATION_FIELDS if f.type == dtype]
        for dtype in ("double", "bigint")
    )
    value_counts = _count_values(observations, double_columns).union(
        _count_values(observations, bigint_columns)
    )
    value, frequency = F.col("value"), F.col("rows")
    non_null_count = F.sum(F.when(value.isNotNull(), frequency))
    summary = value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * frequency) / non_null_count).alias("mean_value"),
    )
    variance = F.try_divide(
        F.sum(frequency * (value - F.col("mean_value")) ** 2), non_null_count - 1
    )
    # The summary has one row per field, so it is safe to broadcast.
    stddevs = (
        value_counts.join(F.broadcast(summary), "column_name")
        .groupBy("column_name")
        .agg(F.sqrt(variance).alias("stddev_value"))
    )
    return (
        bronze.sparkSession.tvf.explode(F.lit(double_columns + bigint_columns))
        .toDF("column_name")
        .join(summary.join(stddevs, "column_name"), "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def weather_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate temperature, gust and rainfall quantiles per country in a single pass."""
    columns = {
        "temp_c": "temp_celsius",
        "gust_kph": "gust_speed",
        "precip_mm": "precipitation_mm",
    }

    def summarise_quantiles(column: str) -> Column:
        estimates = F.percentile_approx(
            column, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantiles = (
            estimates[position].alias(name) for position, name in enumerate(_QUANTILES)
        )
        return F.struct(F.count(column).alias("value_count"), *quantiles)

    return (
        flatten_observations(bronze)
        .filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(
            *(
                summarise_quantiles(column).alias(measure)
                for measure, column in columns.items()
            )
        )
        .unpivot("country", list(columns), "measure", "summary")
        .select("country", "measure", "summary.*")
        .filter(F.col("value_count") > 0)
    )


def daily_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of cities and readings per UTC ingestion date."""
    return (
        flatten_observations(bronze)
        .dropna(subset=["name", "last_updated_epoch"])
        .groupBy(timestamp_to_utc_date("ingestion_timestamp").alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("name"), _SKETCH_BITS).alias("cities"),
            F.hll_sketch_agg(
                F.xxhash64("name", "last_updated_epoch"), _SKETCH_BITS
            ).alias("readings"),
        )
    )


def distinct_readings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities and readings per day and per trailing week using only the daily sketches."""
    sketch_columns = ("cities", "readings")
    weekly_counts = (
        sketches.withColumn(
            "ingestion_date",
            F.explode(F.sequence("ingestion_date", F.date_add("ingestion_date", 6))),
        )
        .groupBy("ingestion_date")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
                for name in sketch_columns
            )
        )
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    ).join(weekly_counts, "ingestion_date")


def most_polled(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find names with approximately ``min_share`` of all polls or more, using a frequent-items sketch.

    The threshold is lowered by 25 percent so that sketch error cannot cause false negatives.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("name"),
        F.lit(int(2 / min_share)),
        F.lit(_MAX_TRACKED_NAMES),
    )
    return (
        flatten_observations(bronze)
        .filter(F.isnotnull("name"))
        .agg(F.count("*").alias("total_polls"), top_k.alias("top"))
        .select(F.inline("top").alias("name", "polls"), "total_polls")
        .filter(F.col("polls") >= F.col("total_polls") * 0.75 * min_share)
    )
