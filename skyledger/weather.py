"""The weather data model: fields, validation rules, keys, measures and table schemas."""

from pyspark.sql import Column

from skyledger.functions.keys import surrogate_key
from skyledger.operators.json_columns import Field, build_nested_schema
from skyledger.operators.rules import (
    between,
    non_negative,
    not_null,
    one_of,
    or_null,
    positive,
)
from skyledger.operators.summary import max_of, min_of, mean, row_count, total

SOURCE_SYSTEM = "weather_api"

# Flattened observation columns in schema order, with their types and JSON paths in the API response.
OBSERVATION_FIELDS = (
    Field("temp_celsius", "double", "current.temp_c"),
    Field("feels_like_celsius", "double", "current.feelslike_c"),
    Field("humidity", "bigint", "current.humidity"),
    Field("cloud", "bigint", "current.cloud"),
    Field("uv_index", "double", "current.uv"),
    Field("visibility", "double", "current.vis_km"),
    Field("condition", "string", "current.condition.text"),
    Field("condition_code", "bigint", "current.condition.code"),
    Field("precipitation_mm", "double", "current.precip_mm"),
    Field("chances_of_rain", "bigint", "current.chance_of_rain"),
    Field("will_it_rain", "bigint", "current.will_it_rain"),
    Field("chances_of_snow", "bigint", "current.chance_of_snow"),
    Field("will_it_snow", "bigint", "current.will_it_snow"),
    Field("wind_direction", "string", "current.wind_dir"),
    Field("wind_degree", "bigint", "current.wind_degree"),
    Field("wind_speed", "double", "current.wind_kph"),
    Field("gust_speed", "double", "current.gust_kph"),
    Field("pressure", "double", "current.pressure_mb"),
    Field("dew_point", "double", "current.dewpoint_c"),
    Field("wet_bulb", "double", "current.wetbulb_c"),
    Field("solar_radiation", "double", "current.diff_rad"),
    Field("direct_normal_irradiance", "double", "current.dni"),
    Field("global_total_irradiance", "double", "current.gti"),
    Field("solar_shortwave_radiation", "double", "current.short_rad"),
    Field("last_updated", "string", "current.last_updated"),
    Field("last_updated_epoch", "bigint", "current.last_updated_epoch"),
    Field("country", "string", "location.country"),
    Field("latitude", "double", "location.lat"),
    Field("localtime", "string", "location.localtime"),
    Field("localtime_epoch", "bigint", "location.localtime_epoch"),
    Field("longitude", "double", "location.lon"),
    Field("name", "string", "location.name"),
    Field("region", "string", "location.region"),
    Field("timezone_id", "string", "location.tz_id"),
)
# A minimal set of fields for identifying an API response.
READING_FIELDS = (
    Field("name", "string", "location.name"),
    Field("last_updated_epoch", "bigint", "current.last_updated_epoch"),
    Field("temp_c", "double", "current.temp_c"),
)
LINEAGE = {
    "ingestion_timestamp": "timestamp",
    "batch_id": "string",
    "source_system": "string",
}

# Columns grouped by validation rule. The feels-like temperature and the poll time are not validated.
_REQUIRED_COLUMNS = (
    "temp_celsius",
    "condition",
    "condition_code",
    "wind_direction",
    "dew_point",
    "wet_bulb",
    "last_updated",
    "last_updated_epoch",
    "country",
    "name",
    "region",
    "timezone_id",
    *LINEAGE,
)
_PERCENTAGE_COLUMNS = ("humidity", "cloud", "chances_of_rain", "chances_of_snow")
_NON_NEGATIVE_COLUMNS = (
    "uv_index",
    "visibility",
    "precipitation_mm",
    "wind_speed",
    "gust_speed",
)
_SOLAR_COLUMNS = (
    "solar_radiation",
    "direct_normal_irradiance",
    "global_total_irradiance",
    "solar_shortwave_radiation",
)
_FLAG_COLUMNS = ("will_it_rain", "will_it_snow")

RULES = {
    **{column: not_null(column) for column in _REQUIRED_COLUMNS},
    **{column: between(column, 0, 100) for column in _PERCENTAGE_COLUMNS},
    **{
        column: non_negative(column)
        for column in (*_NON_NEGATIVE_COLUMNS, *_SOLAR_COLUMNS)
    },
    **{column: one_of(column, 0, 1) for column in _FLAG_COLUMNS},
    "wind_degree": between("wind_degree", 0, 360),
    "pressure": positive("pressure"),
    "latitude": between("latitude", -90, 90),
    "longitude": between("longitude", -180, 180),
}
RULES_SOLAR_OPTIONAL = RULES | {
    column: or_null(column, RULES[column]) for column in _SOLAR_COLUMNS
}

# The epoch comes first because Spark sorts fastest on a high-cardinality numeric leading column.
SILVER_KEY = ("last_updated_epoch", "name")
SILVER_VERSION = ("ingestion_timestamp", "batch_id", "localtime_epoch")
FACT_KEY = ("location_key", "observation_epoch")
FACT_VERSION = ("ingestion_timestamp", "batch_id")
LOCATION_DAY_KEY = ("location_key", "observation_date")
# Identifies the rows of a batch that were ingested into bronze together.
BATCH_KEY = ("batch_id", "ingestion_timestamp")

# Fact table columns in schema order.
FACT_COLUMNS = (
    "location_key",
    "condition_code",
    "observation_epoch",
    "observation_date",
    "observation_timestamp",
    "temp_celsius",
    "feels_like_celsius",
    "humidity",
    "cloud",
    "visibility",
    "chances_of_rain",
    "chances_of_snow",
    "will_it_rain",
    "will_it_snow",
    "dew_point",
    "solar_radiation",
    "direct_normal_irradiance",
    "global_total_irradiance",
    "solar_shortwave_radiation",
    "wet_bulb",
    "wind_degree",
    "gust_speed",
    "precipitation_mm",
    "wind_speed",
    "wind_direction",
    "pressure",
    "uv_index",
    "batch_id",
    "ingestion_timestamp",
)

# Daily measures in schema order.
DAILY_MEASURES = {
    "avg_temp_celsius": mean("temp_celsius", rounded=True),
    "max_temp_celsius": max_of("temp_celsius"),
    "min_temp_celsius": min_of("temp_celsius"),
    "avg_feels_like_celsius": mean("feels_like_celsius", rounded=True),
    "avg_humidity": mean("humidity", rounded=True),
    "avg_pressure_mb": mean("pressure", rounded=True),
    "avg_dew_point_celsius": mean("dew_point", rounded=True),
    "avg_wet_bulb_celsius": mean("wet_bulb", rounded=True),
    "total_precipitation_mm": total("precipitation_mm", rounded=True),
    "avg_cloud_cover_pct": mean("cloud", rounded=True),
    "rained_flag": max_of("will_it_rain"),
    "snowed_flag": max_of("will_it_snow"),
    "max_wind_speed_kph": max_of("wind_speed", rounded=True),
    "max_gust_speed_kph": max_of("gust_speed", rounded=True),
    "avg_solar_radiation": mean("solar_radiation", rounded=True),
    "max_uv_index": max_of("uv_index", rounded=True),
    "total_observations": row_count(),
}


def location_key() -> Column:
    """Return the location surrogate key. Different spellings of name, region or country produce different keys."""
    return surrogate_key("name", "region", "country").alias("location_key")


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {type_name}" for name, type_name in column_types.items()
    )


_SILVER_TYPES = {field.name: field.type for field in OBSERVATION_FIELDS} | LINEAGE
_FACT_TYPES = _SILVER_TYPES | {
    "location_key": "string",
    "observation_epoch": "bigint",
    "observation_date": "date",
    "observation_timestamp": "timestamp_ntz",
}

SILVER_COLUMNS = tuple(_SILVER_TYPES)
SILVER_SCHEMA = _to_ddl(_SILVER_TYPES)
QUARANTINE_SCHEMA = f"{SILVER_SCHEMA}, failed_rules string"
FACT_SCHEMA = _to_ddl({column: _FACT_TYPES[column] for column in FACT_COLUMNS})
BRONZE_SCHEMA = f"{build_nested_schema(OBSERVATION_FIELDS)}, {_to_ddl(LINEAGE)}"
DAILY_REPORT_SCHEMA = f"""
    endpoint string,
    location struct<name string, region string, country string, lat double, lon double, tz_id string>,
    forecast struct<forecastday array<struct<
        `date` string,
        `day` struct<maxtemp_c double, mintemp_c double, avgtemp_c double, totalprecip_mm double,
                     daily_chance_of_rain bigint>,
        `hour` array<struct<time_epoch bigint, temp_c double, precip_mm double>>>>>,
    {_to_ddl(LINEAGE)}"""
PAYLOAD_SCHEMA = (
    "payload_id bigint, batch_id string, landed_at timestamp, json_str string"
)
WATCH_LIST_SCHEMA = "location_id bigint, q string, added_on date"
REQUEST_SCHEMA = """
    request_id bigint, location_id bigint, batch_id string, endpoint string, q string, dt date,
    days bigint, requested_at timestamp"""
RESPONSE_SCHEMA = """
    request_id bigint, attempt bigint, status bigint, elapsed_ms bigint, received_at timestamp,
    body string"""
FILE_MANIFEST_SCHEMA = """
    path string, table_name string, folder_day date, size_bytes bigint, added_at timestamp,
    removed_at timestamp"""
RUN_LOG_SCHEMA = """
    batch_id string, bronze_count bigint, silver_count bigint, gold_fact_count bigint, status string,
    execution_timestamp timestamp"""
QUALITY_LOG_SCHEMA = """
    check_name string, target_table string, status string, failed_records bigint,
    execution_timestamp timestamp, batch_id string"""
