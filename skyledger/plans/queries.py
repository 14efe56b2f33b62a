"""Warehouse jobs exposed as queries over a data directory.

Each takes ``(spark, data_dir)``. Jobs that write use a scratch warehouse and read their results
back from it, so the data directory is never modified.
"""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY, parse_date, epoch_to_period
from skyledger.operators.json_columns import (
    Field,
    build_field_columns,
    array_length_at_path,
)
from skyledger.operators.json_parse import extract_fields
from skyledger.operators.merge import flag_group_membership
from skyledger.operators.rules import Rules
from skyledger.plans import audit, gold, maintenance, polling, recovery, refresh, silver
from skyledger.plans.bronze import (
    parse_and_append,
    ingest_payloads,
    prepare_landed_payloads,
)
from skyledger.plans.warehouse import Warehouse, create_scratch_warehouse
from skyledger.plans.workflow import run_workflow
from skyledger.session import checkpoint_eagerly, repartition_across_cores
from skyledger.sources.inputs import (
    BRONZE,
    FACTS,
    FILE_REGISTER,
    PAYLOADS,
    QUALITY_LOG,
    QUARANTINE,
    REPLIES,
    REQUESTS,
    RUN_LOG,
    SILVER,
    WATCH_LIST,
    read_input,
    read_inputs,
)
from skyledger.sources.service import HISTORY, RecordedService, fetch
from skyledger.weather import (
    LINEAGE,
    OBSERVATION_FIELDS,
    READING_FIELDS,
    RULES_SOLAR_OPTIONAL,
)

# Playback does not validate the API key, but every request must still include one.
_PLAYBACK_KEY = "playback"
_REGISTER_TAKEN_AT = datetime(2024, 5, 12, tzinfo=UTC)
_SECOND_LOAD_FROM = datetime(2024, 4, 23, tzinfo=UTC)
_PLAUSIBILITY_RULES = {
    "temperature": "`current`.temp_c > -80",
    "humidity": "`current`.humidity >= 0",
}


def plan_polls(spark: SparkSession, data_dir: str, batch_id: str = "next") -> DataFrame:
    """Build the next batch: one current weather request and one forecast request per watched location."""
    places = polling.deduplicate_watch_list(read_input(spark, data_dir, WATCH_LIST))
    return polling.current_requests(places, batch_id).union(
        polling.forecast_requests(places, batch_id)
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each request after up to three attempts against recorded responses."""
    requests, responses = read_inputs(spark, data_dir, REQUESTS, REPLIES)
    return fetch(requests, RecordedService(responses), _PLAYBACK_KEY).drop(
        "batch_id", "error"
    )


def _build_playback_poller(spark: SparkSession, data_dir: str) -> polling.Poller:
    service = RecordedService(read_input(spark, data_dir, REPLIES))
    return polling.Poller(
        create_scratch_warehouse(spark, data_dir), service, _PLAYBACK_KEY
    )


def poll_current_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll current weather into bronze and return one row per successful request."""
    poller = _build_playback_poller(spark, data_dir)
    poller.poll_current(read_input(spark, data_dir, REQUESTS))
    bronze = poller.warehouse.bronze.read()
    return bronze.select(
        "request_id", *build_field_columns(bronze, READING_FIELDS), *LINEAGE
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history and return each request with its ingestion status and the metrics for its date."""
    poller = _build_playback_poller(spark, data_dir)
    requests = read_input(spark, data_dir, REQUESTS).filter(
        F.col("endpoint") == HISTORY
    )
    poller.backfill_history(requests)
    responses = poller.warehouse.history.read().select(
        "request_id", "parsed", "forecast.forecastday"
    )
    matching_entries = F.filter(
        "forecastday", lambda entry: entry["date"] == F.col("dt").cast("string")
    )
    history_days = requests.join(responses, "request_id", "left").withColumn(
        "entry", F.get(matching_entries, 0)
    )
    return history_days.select(
        "request_id",
        "q",
        "dt",
        F.isnotnull("parsed").alias("landed"),
        "entry.day.avgtemp_c",
        "entry.day.totalprecip_mm",
        array_length_at_path(history_days, "entry.hour").alias("hour_count"),
    )


def ingest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest forecasts and return one row per successful request and forecast day."""
    poller = _build_playback_poller(spark, data_dir)
    poller.ingest_forecasts(read_input(spark, data_dir, REQUESTS))
    entries = F.posexplode("forecast.forecastday").alias("position", "entry")
    forecast_days = poller.warehouse.forecasts.read().select(
        "request_id", "batch_id", "location.name", entries
    )
    return forecast_days.select(
        "request_id",
        (F.col("position") + 1).cast("bigint").alias("day_number"),
        "batch_id",
        "name",
        parse_date(F.col("entry.date")).alias("forecast_date"),
        *(
            f"entry.day.{name}"
            for name in (
                "mintemp_c",
                "maxtemp_c",
                "totalprecip_mm",
                "daily_chance_of_rain",
            )
        ),
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed payloads, including malformed ones, into a new bronze table and return its rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_payloads(warehouse.bronze, read_input(spark, data_dir, PAYLOADS))
    bronze = warehouse.bronze.read()
    fields = (
        *READING_FIELDS,
        Field("uv", "double", "current.uv"),
        Field("cloud", "double", "current.cloud"),
        Field("condition_text", "string", "current.condition.text"),
        Field("pm2_5", "double", "current.air_quality.pm2_5"),
    )
    alert_count = array_length_at_path(bronze, "alerts").alias("alert_count")
    return bronze.select(
        "payload_id",
        "parsed",
        *build_field_columns(bronze, fields),
        alert_count,
        *LINEAGE,
    )


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payloads to bronze day by day and report per-batch completeness of the fields subject to schema drift."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE)
    raw_records = prepare_landed_payloads(read_input(spark, data_dir, PAYLOADS))
    ingested_at = F.col("ingestion_timestamp")
    for (day,) in sorted(
        raw_records.select(
            epoch_to_period(F.unix_seconds(ingested_at), SECONDS_PER_DAY)
        )
        .distinct()
        .collect()
    ):
        start, end = (
            datetime.fromtimestamp(epoch_day * SECONDS_PER_DAY, UTC)
            for epoch_day in (day, day + 1)
        )
        parse_and_append(
            warehouse.bronze,
            raw_records.filter((ingested_at >= start) & (ingested_at < end)),
        )

    bronze = warehouse.bronze.read()
    paths = ("dni", "air_quality.pm2_5", "air_quality.o3", "uv", "cloud")
    fields = (
        Field(path.rpartition(".")[2], "double", f"current.{path}") for path in paths
    )
    return (
        bronze.select(
            "batch_id",
            *build_field_columns(bronze, fields),
            array_length_at_path(bronze, "alerts").alias("alert"),
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count(name).alias(f"{name}_rows")
                for name in ("dni", "pm2_5", "o3", "alert")
            ),
            *(F.sum(name).alias(f"{name}_total") for name in ("uv", "cloud")),
        )
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flat, typed observation columns directly from each landed payload's raw JSON."""
    payloads = repartition_across_cores(read_input(spark, data_dir, PAYLOADS))
    return extract_fields(
        payloads, "json_str", OBSERVATION_FIELDS, ["payload_id", "batch_id"]
    )


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each bronze row into silver's 37 columns, without validating it."""
    return silver.flatten_observations(read_input(spark, data_dir, BRONZE))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of bronze into silver and return the silver table."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE, silver=SILVER)
    silver.load_silver(warehouse, warehouse.bronze.read())
    return warehouse.silver.read()


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze and return the quarantined rows with the rules they failed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    silver.quarantine_rejects(warehouse, flatten_observations(spark, data_dir))
    return warehouse.quarantine.read()


def custom_rule_split(
    spark: SparkSession, data_dir: str, rules: Rules = _PLAUSIBILITY_RULES
) -> DataFrame:
    """Split bronze by custom rules and return per-batch counts of accepted rows, rejected rows and failures by rule."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    accepted = warehouse.table("silver/accepted")
    rejected = warehouse.table("silver/rejected")
    silver.split_by_rules(
        read_input(spark, data_dir, BRONZE), rules, accepted, rejected
    )
    failed_rules = F.split("failed_rules", ",")
    return (
        accepted.read()
        .unionByName(rejected.read(), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count_if(F.isnull("failed_rules")).alias("accepted_rows"),
            F.count("failed_rules").alias("rejected_rows"),
            *(
                F.count_if(F.array_contains(failed_rules, name)).alias(
                    f"{name}_failures"
                )
                for name in rules
            ),
        )
    )


def reprocess_batches(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Load bronze batches in groups, newest first, then replay the oldest group and return silver."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE, silver=SILVER)
    batches = (
        warehouse.bronze.read()
        .groupBy("batch_id")
        .agg(F.max("ingestion_timestamp").alias("newest"))
    )
    # This unpartitioned window has one row per batch, so it scales with the polling schedule, not the data volume.
    newest_first = Window.orderBy(F.desc("newest"), "batch_id")
    batch_groups = checkpoint_eagerly(
        batches.withColumn("load", F.ntile(loads).over(newest_first))
    )
    for load in (*range(1, loads + 1), loads):
        silver.load_batches(warehouse, batch_groups.filter(F.col("load") == load))
    return warehouse.silver.read().select(
        "name",
        "last_updated_epoch",
        "region",
        "country",
        "temp_celsius",
        "precipitation_mm",
        "localtime_epoch",
        "ingestion_timestamp",
        "batch_id",
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver and return the resulting change feed."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE, silver=SILVER)
    silver.merge_readings(
        warehouse, silver.flatten_observations(warehouse.bronze.read())
    )
    return warehouse.changes.read().drop("silver_version")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine with solar values optional and return the readings that now pass, with their outcomes."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, silver=SILVER, quarantine=QUARANTINE
    )
    outcomes = silver.release_quarantined(warehouse, RULES_SOLAR_OPTIONAL)
    return outcomes.select(
        "name",
        "last_updated_epoch",
        "batch_id",
        "temp_celsius",
        "outcome",
        "rows_cleared",
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension from silver and return the stored table."""
    table = create_scratch_warehouse(spark, data_dir).locations
    table.replace(gold.build_location_dimension(read_input(spark, data_dir, SILVER)))
    return table.read().drop(gold.DESCRIBED_AT)


def dim_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the condition dimension from silver and return the stored table."""
    table = create_scratch_warehouse(spark, data_dir).conditions
    table.replace(gold.build_condition_dimension(read_input(spark, data_dir, SILVER)))
    return table.read().drop(gold.DESCRIBED_AT)


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each silver reading to a fact row with its location key, local date and local timestamp."""
    return gold.to_facts(read_input(spark, data_dir, SILVER))


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver readings into the fact table and return the table."""
    facts = create_scratch_warehouse(spark, data_dir, facts=FACTS).facts
    gold.merge_facts(facts, fact_observations(spark, data_dir))
    return facts.read()


def dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table, keeping the latest row per key, and return the table."""
    facts = create_scratch_warehouse(spark, data_dir, facts=FACTS).facts
    gold.deduplicate_facts(facts)
    return facts.read()


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 daily measures from silver, per location and local date."""
    return gold.daily_metrics(fact_observations(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver and the stored facts, and return daily metrics by city."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver=SILVER, facts=FACTS)
    gold.build_gold(warehouse)
    return gold.read_daily_by_city(warehouse)


def refresh_gold_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a load to gold through silver's change feed and return the daily table with refreshed rows flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE, silver=SILVER)
    gold.build_gold(warehouse)
    silver.merge_readings(
        warehouse, silver.flatten_observations(warehouse.bronze.read())
    )
    affected_keys = refresh.refresh_gold(warehouse)
    return flag_group_membership(warehouse.daily.read(), affected_keys, "refreshed")


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch in bronze, which audits check by default."""
    return audit.latest_batch(read_input(spark, data_dir, BRONZE))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per batch in the bronze, silver, quarantine and fact tables."""
    layers = {
        "bronze_count": BRONZE,
        "silver_count": SILVER,
        "quarantine_count": QUARANTINE,
        "gold_fact_count": FACTS,
    }
    return audit.count_by_batch(
        **{
            count_col: read_input(spark, data_dir, table)
            for count_col, table in layers.items()
        }
    )


def audit_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and the facts, then return the logged checks and row counts for the latest batch."""
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        bronze=BRONZE,
        silver=SILVER,
        quarantine=QUARANTINE,
        facts=FACTS,
        quality_log=QUALITY_LOG,
        run_log=RUN_LOG,
    )
    silver.load_silver(warehouse, warehouse.bronze.read())
    gold.merge_facts(warehouse.facts, gold.to_facts(warehouse.silver.read()))
    return audit.audit_batch(warehouse)


def quality_results_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both data quality checks on every stored batch and return the logged results."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, quarantine=QUARANTINE, facts=FACTS
    )
    silver_batches, quarantine_batches, fact_batches = (
        layer.select("batch_id")
        for layer in read_inputs(spark, data_dir, SILVER, QUARANTINE, FACTS)
    )
    results = audit.log_checks(
        warehouse,
        audit.AuditScope(silver_batches.union(quarantine_batches).union(fact_batches)),
    )
    return results.select(
        "batch_id",
        "check_name",
        "target_table",
        "status",
        "failed_records",
        "execution_timestamp",
    )


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered partitions where compaction would reduce the file count."""
    return maintenance.find_compaction_candidates(
        read_input(spark, data_dir, FILE_REGISTER)
    )


def expire_files(
    spark: SparkSession, data_dir: str, as_of: datetime = _REGISTER_TAKEN_AT
) -> DataFrame:
    """List the registered files that are past retention and safe to delete, without deleting them."""
    return maintenance.find_expired_files(
        read_input(spark, data_dir, FILE_REGISTER), as_of
    )


def full_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five tasks on the landed payloads and return daily metrics by city."""
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        bronze=BRONZE,
        silver=SILVER,
        quarantine=QUARANTINE,
        facts=FACTS,
    )
    run_workflow(warehouse, read_input(spark, data_dir, PAYLOADS))
    return gold.read_daily_by_city(warehouse)


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all downstream layers from bronze and return daily metrics by city."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE)
    recovery.rebuild(warehouse)
    return gold.read_daily_by_city(warehouse, "country")


def _simulate_interruption(table: str) -> None:
    raise InterruptedError(f"stopped after writing {table}")


def resume_stopped_load(
    spark: SparkSession, data_dir: str, second_from: datetime = _SECOND_LOAD_FROM
) -> DataFrame:
    """Exercise recovery by interrupting and resuming the second of two loads. Return row counts per batch and layer."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze=BRONZE)
    recovery.load_pending(warehouse, before=second_from)
    with suppress(InterruptedError):
        recovery.load_pending(warehouse, on_written=_simulate_interruption)

    resumed = Warehouse(spark, warehouse.root)
    recovery.load_pending(resumed)
    return audit.count_by_batch(
        bronze_count=resumed.bronze.read(),
        quarantine_count=resumed.quarantine.read(),
        silver_count=resumed.silver.read(),
        gold_fact_count=resumed.facts.read(),
    )
