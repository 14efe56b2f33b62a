"""Weather API client that sends requests from Spark tasks with retries and exponential backoff.

Failed requests are returned as result rows, so they never abort the job. The API key is only
passed to the tasks and sent with each request.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.json_text import decode_object
from skyledger.session import checkpoint_eagerly

# API endpoints.
CURRENT = "current.json"
HISTORY = "history.json"
FORECAST = "forecast.json"
DEFAULT_FORECAST_DAYS = 3

_OUTCOME_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "batch_id": pa.string(),
        "endpoint": pa.string(),
        "succeeded": pa.bool_(),
        "attempts": pa.int64(),
        "last_status": pa.int64(),
        "backoff_seconds": pa.float64(),
        "payload": pa.string(),
        "error": pa.string(),
    }
)
# Responses are much larger than requests, so tasks yield them in small batches.
_RESPONSES_PER_BATCH = 1000


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. The delay after failed attempt n is ``backoff ** (n - 1)`` seconds."""

    tries: int = 3
    timeout_seconds: float = 10.0
    backoff: float = 1.5


@dataclass(frozen=True)
class RequestAttempt:
    """A single request attempt. ``request`` is the full request row, including columns added by ``prepare``."""

    endpoint: str
    params: dict = field(repr=False)
    timeout_seconds: float
    attempt: int
    request: dict


class Service(ABC):
    """Base class for weather API backends. The instance is serialized and sent to every task."""

    threads_per_task = 1

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Prepare the requests for execution, for example by repartitioning them or adding columns."""
        return requests

    @abstractmethod
    def get(self, request_attempt: RequestAttempt) -> tuple[int, str | None]:
        """Return the HTTP status and body. Any exception is treated as a network error."""

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class HttpService(Service):
    """HTTP client for the live API, limited to ``tasks * threads_per_task`` concurrent requests."""

    base_url: str
    tasks: int = 8
    threads_per_task: int = 8

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.tasks, "request_id")

    def get(self, request_attempt: RequestAttempt) -> tuple[int, str | None]:
        url = f"{self.base_url.rstrip('/')}/{request_attempt.endpoint}?{urlencode(request_attempt.params)}"
        try:
            with urlopen(url, timeout=request_attempt.timeout_seconds) as response:
                return response.status, response.read().decode()
        except HTTPError as exc:
            exc.close()
            return exc.code, None


class RecordedService(Service):
    """Replays a table of recorded responses (``request_id``, ``attempt``, ``status``, ``body``).

    Each request is joined to its responses. One response is used per attempt, even if duplicates were recorded.
    """

    def __init__(self, responses: DataFrame, tries: int = RetryPolicy.tries):
        self._replies = responses.where(F.col("attempt").between(1, tries))

    def __getstate__(self) -> dict:
        """Exclude the DataFrame from pickling; tasks read the responses from their joined rows."""
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        recorded_responses = F.collect_set(F.struct("attempt", "status", "body")).alias(
            "recorded"
        )
        return requests.join(
            self._replies.groupBy("request_id").agg(recorded_responses),
            "request_id",
            "left",
        )

    def get(self, request_attempt: RequestAttempt) -> tuple[int, str | None]:
        for response in request_attempt.request["recorded"] or ():
            if (
                response["attempt"] == request_attempt.attempt
                and response["status"] is not None
            ):
                return response["status"], response["body"]
        raise ConnectionError("no reply was recorded")

    def wait(self, seconds: float) -> None:
        """Skip the backoff delay, since waiting cannot change a recorded response."""


def _build_query_params(request: dict, key: str) -> dict:
    params = {"key": key, "q": request["q"]}
    if request["endpoint"] == HISTORY and request["dt"] is not None:
        params["dt"] = request["dt"].isoformat()
    if request["endpoint"] == FORECAST:
        params["days"] = (
            DEFAULT_FORECAST_DAYS if request["days"] is None else request["days"]
        )
    return params


def _get_response_error(status: int, body: str | None) -> str | None:
    """Return an error message for a failed or malformed response, or None if it is valid."""
    if status != 200:
        return f"status {status}"
    return "body is not a JSON object" if decode_object(body) is None else None


def call_with_retries(
    request: dict, service: Service, key: str, policy: RetryPolicy
) -> dict:
    """Send a request, retrying until it succeeds or reaches the attempt limit, and return its outcome."""
    params = _build_query_params(request, key)
    total_backoff_seconds = 0.0
    for attempt in range(1, policy.tries + 1):
        if attempt > 1:
            delay_seconds = policy.backoff ** (attempt - 2)
            service.wait(delay_seconds)
            total_backoff_seconds += delay_seconds
        try:
            status, body = service.get(
                RequestAttempt(
                    request["endpoint"],
                    params,
                    policy.timeout_seconds,
                    attempt,
                    request,
                )
            )
            error = _get_response_error(status, body)
        except Exception as exc:
            # Record only the exception type, because the message may contain the URL with the API key.
            status, body, error = None, None, type(exc).__name__
        if error is None:
            break
    return {
        "request_id": request["request_id"],
        "batch_id": request["batch_id"],
        "endpoint": request["endpoint"],
        "succeeded": error is None,
        "attempts": attempt,
        "last_status": status,
        "backoff_seconds": total_backoff_seconds,
        "payload": None if error else body,
        "error": error,
    }


def fetch(
    requests: DataFrame, service: Service, key: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Eagerly execute all requests and return one outcome row per request.

    The result is checkpointed, so reusing it does not call the API again.
    """
    if not key or not key.strip():
        raise ValueError("a service key is required")
    if policy.tries < 1:
        raise ValueError("at least one try is required")
    send_request = partial(call_with_retries, service=service, key=key, policy=policy)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(service.threads_per_task) as pool:
            map_fn = pool.map if service.threads_per_task > 1 else map
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    outcomes = map_fn(
                        send_request,
                        batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME_SCHEMA)

    prepared_df = service.prepare(
        requests.select("request_id", "batch_id", "endpoint", "q", "dt", "days")
    )
    return checkpoint_eagerly(
        prepared_df.mapInArrow(fetch_partition, from_arrow_schema(_OUTCOME_SCHEMA))
    )
