"""Test data builders. All locations, readings and API responses are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import weather

HOUR = 3600
DAY = 86400
START = datetime(2024, 4, 1, tzinfo=UTC)
START_EPOCH = int(START.timestamp())


def make_df_from_dicts(spark, rows: list[dict], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_df(spark, ddl: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return make_df_from_dicts(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], ddl
    )


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def key_of(name: str = "Alba", region: str = "North", country: str = "Erewhon") -> str:
    return hashlib.md5(f"{name}||{region}||{country}".encode()).hexdigest()


def make_reading(
    name: str | None = "Alba", hours: float = 0, batch: int = 1, **overrides
) -> dict:
    """Build a valid silver row observed ``hours`` hours after START and ingested ``batch`` days after START."""
    numeric_defaults = {
        field.name: 1 for field in weather.OBSERVATION_FIELDS if field.type != "string"
    }
    return {
        **numeric_defaults,
        "temp_celsius": 10.0,
        "precipitation_mm": 0.0,
        "condition": "Bright",
        "wind_direction": "N",
        "last_updated": f"{at(hours):%Y-%m-%d %H:%M}",
        "last_updated_epoch": int(at(hours).timestamp()),
        "localtime": None,
        "name": name,
        "region": "North",
        "country": "Erewhon",
        "timezone_id": "UTC",
        "ingestion_timestamp": at(24 * batch),
        "batch_id": f"b{batch}",
        "source_system": weather.SOURCE_SYSTEM,
        **overrides,
    }


def make_api_response(row: dict) -> dict:
    """Convert a flat row to the nested structure of an API response."""
    response: dict = {}
    for field in weather.OBSERVATION_FIELDS:
        *parents, leaf = field.path.split(".")
        node = response
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = row[field.name]
    return response


def make_silver_df(spark, *rows: dict) -> DataFrame:
    return make_df_from_dicts(spark, list(rows), weather.SILVER_SCHEMA)


def make_bronze_df(spark, *rows: dict) -> DataFrame:
    nested_rows = [
        make_api_response(row) | {column: row[column] for column in weather.LINEAGE}
        for row in rows
    ]
    return make_df_from_dicts(spark, nested_rows, weather.BRONZE_SCHEMA)


def make_raw_payloads_df(spark, *json_strings: str | None, batch: int = 1) -> DataFrame:
    """Build landed payloads from raw strings, with sequential IDs starting at 0."""
    rows = [
        (payload_id, f"b{batch}", at(24 * batch), json_str)
        for payload_id, json_str in enumerate(json_strings)
    ]
    return make_df(spark, weather.PAYLOAD_SCHEMA, *rows)


def make_payloads_df(spark, *rows: dict) -> DataFrame:
    payload_rows = [
        (
            i,
            row["batch_id"],
            row["ingestion_timestamp"],
            json.dumps(make_api_response(row)),
        )
        for i, row in enumerate(rows)
    ]
    return make_df(spark, weather.PAYLOAD_SCHEMA, *payload_rows)


def make_daily_report(
    endpoint: str, hours: float, *forecast_days: dict, name: str | None = "Alba"
) -> dict:
    """Build a forecast or history response ingested ``hours`` hours after START."""
    return {
        "endpoint": f"{endpoint}.json",
        "location": {"name": name, "region": "North", "country": "Erewhon"},
        "forecast": {"forecastday": list(forecast_days)},
        "ingestion_timestamp": at(hours),
    }


def make_daily_reports_df(spark, *rows: dict) -> DataFrame:
    return make_df_from_dicts(spark, list(rows), weather.DAILY_REPORT_SCHEMA)
