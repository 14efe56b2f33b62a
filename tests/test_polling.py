"""Tests for polling the weather API and ingesting its responses. No test opens a connection."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from skyledger import weather
from skyledger.plans.polling import (
    Poller,
    current_requests,
    forecast_requests,
    history_requests,
)
from skyledger.sources import service as calls
from skyledger.sources.service import (
    HttpService,
    RecordedService,
    RetryPolicy,
    Service,
    call_with_retries,
    fetch,
)
from tests.builders import at, make_df
from tests.compare import collect_dicts, values

# Dummy API key for tests, not a real credential.
API_KEY = "made-up-key"
REQUEST = {
    "request_id": 1,
    "batch_id": "b",
    "endpoint": calls.CURRENT,
    "q": "Alba",
    "dt": None,
    "days": None,
}


class ScriptedService(Service):
    def __init__(self, *responses):
        self.replies = responses
        self.calls = []
        self.waits = []

    def get(self, call):
        self.calls.append(call)
        response = self.replies[call.attempt - 1]
        if isinstance(response, Exception):
            raise response
        return response

    def wait(self, seconds):
        self.waits.append(seconds)


def _make_echo_service(down: str = "") -> Service:
    """Return a stub service that echoes request parameters, or returns 503 for the location `down`."""

    class EchoService(Service):
        threads_per_task = 3

        def get(self, call):
            params = {
                name: value for name, value in call.params.items() if name != "key"
            }
            return (
                (503, None)
                if params["q"] == down
                else (200, json.dumps({"asked": params, "down": down}))
            )

        def wait(self, seconds):
            pass

    return EchoService()


@pytest.fixture
def places(spark):
    return make_df(spark, "location_id bigint, q string", (1, "Alba"), (2, "Brig"))


def test_retries_with_backoff_until_success():
    service = ScriptedService((429, None), (401, "{}"), (200, '{"a": 1}'), (200, "{}"))
    result = call_with_retries(REQUEST, service, API_KEY, RetryPolicy(tries=5))
    assert service.waits == [1, 1.5]
    assert [(call.params, call.timeout_seconds) for call in service.calls] == [
        ({"key": API_KEY, "q": "Alba"}, 10)
    ] * 3
    assert (result["attempts"], result["backoff_seconds"], result["payload"]) == (
        3,
        2.5,
        '{"a": 1}',
    )


@pytest.mark.parametrize("body", [None, "", "[]", '{"a": 1', '{"a": NaN}', "{} {}"])
def test_status_200_without_a_json_object_is_retried(body):
    result = call_with_retries(
        REQUEST, ScriptedService(*[(200, body)] * 3), API_KEY, RetryPolicy()
    )
    assert (result["succeeded"], result["attempts"], result["last_status"]) == (
        False,
        3,
        200,
    )
    assert result["payload"] is None


def test_errors_do_not_leak_api_key():
    service = ScriptedService(
        *[TimeoutError(f"no answer from /current.json?key={API_KEY}")] * 3
    )
    result = call_with_retries(REQUEST, service, API_KEY, RetryPolicy())
    assert (result["error"], result["last_status"]) == ("TimeoutError", None)
    assert API_KEY not in repr((result, service.calls))


def test_forecast_request_defaults_to_three_days():
    service = ScriptedService((200, "{}"))
    for days in (None, 7):
        call_with_retries(
            REQUEST | {"endpoint": calls.FORECAST, "days": days},
            service,
            API_KEY,
            RetryPolicy(),
        )
    assert [call.params["days"] for call in service.calls] == [3, 7]


def test_http_service_encodes_params_and_handles_http_errors(monkeypatch):
    sent_requests = []

    def fake_urlopen(url, timeout):
        sent_requests.append(
            (urlsplit(url).path, parse_qs(urlsplit(url).query), timeout)
        )
        if len(sent_requests) == 1:
            raise HTTPError(url, 429, "slow down", {}, None)
        response = io.BytesIO('{"name": "Ä"}'.encode())
        response.status = 200
        return response

    monkeypatch.setattr(calls, "urlopen", fake_urlopen)
    monkeypatch.setattr(Service, "wait", lambda *_: None)
    request = REQUEST | {
        "endpoint": calls.HISTORY,
        "q": "Ä & B",
        "dt": date(2024, 4, 1),
    }
    result = call_with_retries(
        request, HttpService("https://weather.example/v1/"), API_KEY, RetryPolicy()
    )
    assert (
        sent_requests
        == [
            (
                "/v1/history.json",
                {"key": [API_KEY], "q": ["Ä & B"], "dt": ["2024-04-01"]},
                10,
            )
        ]
        * 2
    )
    assert result["payload"] == '{"name": "Ä"}'


@pytest.mark.parametrize("key", [None, "", " "])
def test_poller_fails_fast_without_api_key(warehouse, places, key, tmp_path):
    with pytest.raises(ValueError, match="service key"):
        Poller(warehouse, _make_echo_service(), key).poll_current(
            current_requests(places, "b")
        )
    assert not list(tmp_path.iterdir())


def test_recorded_service_handles_missing_duplicate_and_late_responses(spark):
    request_rows = [
        (n, n, "b", calls.CURRENT, "q", None, None, at(0)) for n in (1, 2, 3)
    ]
    requests_df = make_df(spark, weather.REQUEST_SCHEMA, *request_rows)
    response_rows = [
        (1, 2, 200, "{}"),
        (1, 2, 200, "{}"),
        (2, 1, None, None),
        (2, 3, 500, None),
    ]
    response_rows += [(2, 4, 200, "{}"), (9, 1, 200, "{}")]
    responses_df = make_df(
        spark,
        "request_id bigint, attempt bigint, status bigint, body string",
        *response_rows,
    )
    results_df = fetch(requests_df, RecordedService(responses_df), API_KEY)
    assert values(
        results_df,
        "request_id",
        "succeeded",
        "attempts",
        "last_status",
        "backoff_seconds",
    ) == [
        (1, True, 2, 200, 1.0),
        (2, False, 3, 500, 2.5),
        (3, False, 3, None, 2.5),
    ]


def test_failed_location_is_reported_without_blocking_others(warehouse, places):
    poller = Poller(warehouse, _make_echo_service(down="Brig"), API_KEY)
    failed_df = poller.poll_current(current_requests(places, "b"))
    assert values(warehouse.bronze.read(), "asked.q", "batch_id", "source_system") == [
        ("Alba", "b", "weather_api")
    ]
    assert values(failed_df, "attempts", "error") == [(3, "status 503")]
    assert values(warehouse.failed_requests.read(), "attempts", "error") == [
        (3, "status 503")
    ]
    assert API_KEY not in repr(
        (poller, collect_dicts(warehouse.bronze.read()), collect_dicts(failed_df))
    )


def test_restarted_backfill_skips_already_ingested_requests(warehouse, places):
    requests_df = history_requests(places, "b", date(2024, 4, 1), date(2024, 4, 2))
    assert (
        Poller(warehouse, _make_echo_service(down="Brig"), API_KEY)
        .backfill_history(requests_df)
        .count()
        == 2
    )
    assert (
        Poller(warehouse, _make_echo_service(down="Alba"), API_KEY)
        .backfill_history(requests_df)
        .count()
        == 0
    )
    assert values(warehouse.history.read(), "asked.q", "asked.dt") == [
        (location, day)
        for location in ("Alba", "Brig")
        for day in ("2024-04-01", "2024-04-02")
    ]


def test_ingestion_filters_requests_by_endpoint(warehouse, places):
    requests_df = forecast_requests(places, "b", days=5).union(
        current_requests(places, "b")
    )
    Poller(warehouse, _make_echo_service(), API_KEY).ingest_forecasts(requests_df)
    assert (
        values(warehouse.forecasts.read(), "endpoint", "asked.days")
        == [("forecast.json", 5)] * 2
    )
    assert not warehouse.bronze.exists()
