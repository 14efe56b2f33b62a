"""End-to-end CLI tests, from the settings file to warehouse tables. No test opens a network connection."""

import json

import pytest

from skyledger import cli, settings
from skyledger.catalog import QUERIES
from skyledger.settings import Settings
from skyledger.sources.service import Service
from skyledger.weather import WATCH_LIST_SCHEMA
from tests.builders import (
    make_api_response,
    make_bronze_df,
    make_reading,
    make_silver_df,
    make_df,
)
from tests.compare import values


def _make_stub_service(*rows: dict) -> Service:
    bodies = {row["name"].lower(): json.dumps(make_api_response(row)) for row in rows}

    class StubService(Service):
        def get(self, request):
            return (
                (200, bodies[request.params["q"]])
                if request.params["q"] in bodies
                else (400, None)
            )

    return StubService()


@pytest.fixture
def command(spark, warehouse, tmp_path):
    """Provide a function that runs a CLI command with the given settings and returns its exit code."""

    def run(*argv: str, **overrides) -> int:
        path = tmp_path / "settings.json"
        path.write_text(json.dumps({"warehouse": warehouse.root, **overrides}))
        return cli.main(["--settings", str(path), *argv], spark)

    return run


def test_run_polls_loads_and_reports_failed_requests(
    command, warehouse, monkeypatch, capsys
):
    # Dummy API key for the test, not a real credential.
    monkeypatch.setenv(cli.SERVICE_KEY_ENV_VAR, "made-up-key")
    service = _make_stub_service(make_reading("Alba"), make_reading("Brig", cloud=-1))
    monkeypatch.setattr(settings, "HttpService", lambda *_: service)
    poll_settings = {
        "base_url": "https://weather.example",
        "places": ["Alba", " alba", "Brig", "Nowhere"],
        "tries": 1,
    }

    assert (
        command("run", "--batch-id", "b7", **poll_settings) == cli.EXIT_REQUESTS_FAILED
    )
    assert values(
        warehouse.run_log.read(), "batch_id", "bronze_count", "silver_count"
    ) == [("b7", 2, 1)]
    assert values(warehouse.failed_requests.read(), "error") == ["status 400"]

    capsys.readouterr()
    command(
        "sql",
        "SELECT city, avg_temp_celsius FROM gld_daily_weather_metrics NATURAL JOIN dim_location",
    )
    assert "|Alba|10.0" in capsys.readouterr().out
    command("dashboard", "health")
    assert "|b7" in capsys.readouterr().out


def test_individual_tasks_process_files_with_rule_overrides(
    spark, command, warehouse, tmp_path
):
    (tmp_path / "landed").mkdir()
    for row in (
        make_reading("Alba", temp_celsius=-99.0),
        make_reading("Brig", cloud=None),
    ):
        (tmp_path / "landed" / f"{row['name']}.json").write_text(
            json.dumps(make_api_response(row))
        )
    assert command("ingest", "--files", str(tmp_path / "landed")) == 0
    command("silver", rule_changes={"plausible": "temp_celsius > -80", "cloud": None})
    assert values(warehouse.quarantine.read(), "name", "failed_rules") == [
        ("Alba", "plausible")
    ]

    command("release")
    with pytest.raises(RuntimeError, match="build it first"):
        command("dashboard", "temperature")
    command("gold")
    command("--output", str(tmp_path / "trends"), "dashboard", "temperature")
    assert values(spark.read.parquet(str(tmp_path / "trends")), "city") == [
        "Alba",
        "Brig",
    ]


def test_backfill_and_forecast_use_stored_watch_list(
    spark, command, warehouse, monkeypatch, tmp_path
):
    # Dummy API key for the test, not a real credential.
    monkeypatch.setenv(cli.SERVICE_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr(
        settings, "HttpService", lambda *_: _make_stub_service(make_reading("Alba"))
    )
    poll_settings = {
        "base_url": "https://weather.example",
        "watch_list": str(tmp_path / "watched"),
    }
    make_df(spark, WATCH_LIST_SCHEMA, (1, "Alba", None)).write.parquet(
        poll_settings["watch_list"]
    )
    assert (
        command("backfill", "2024-04-01", "2024-04-03", **poll_settings)
        == command("forecast", **poll_settings)
        == 0
    )
    assert (warehouse.history.read().count(), warehouse.forecasts.read().count()) == (
        3,
        1,
    )


def test_repair_commands_leave_healthy_warehouse_unchanged(spark, command, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, make_reading()))
    for name in ("resume", "gold", "dedup", "rebuild", "maintain", "audit"):
        assert command(name) == 0
    assert values(warehouse.daily.read(), "total_observations") == [1]
    assert values(warehouse.quality_log.read(), "status") == ["PASSED", "PASSED"]


def test_named_query_runs_without_settings(spark, data_dir, capsys):
    assert cli.main(["--show", "1", "query", "wind_rose", data_dir], spark) == 0
    assert "max_gust_kph" in capsys.readouterr().out


def test_stream_processes_each_file_once(spark, command, tmp_path, capsys):
    for hours in (1, 2):
        make_silver_df(spark, make_reading(hours=hours)).write.parquet(
            str(tmp_path / "arriving" / str(hours))
        )
        command("stream", "daily", str(tmp_path / "arriving"))
    command("sql", "SELECT total_observations AS n FROM live_daily_weather_metrics")
    assert "|2  |" in capsys.readouterr().out


def test_poll_requires_api_key(command, monkeypatch):
    monkeypatch.delenv(cli.SERVICE_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="service key"):
        command("poll", base_url="https://weather.example", places=["Alba"])


def test_rejects_unknown_setting(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"warehouse": "w", "retries": 5}')
    with pytest.raises(ValueError, match="retries"):
        Settings.load(str(path))


def test_lists_every_query_with_one_line_description(capsys):
    assert cli.main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
