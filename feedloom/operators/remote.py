"""The two remote calls: fetching feed pages and chat completions.

Both run in ``mapInPandas`` over a table of requests. The request table is
repartitioned to ``parallelism`` first, which caps the number of concurrent calls:
the total rate is the partition count times the per-task rate, since Spark has
no global limiter. Each task paces its own calls, retries retryable failures a
bounded number of times with backoff, and returns one row per request with
status, body and error, passing the request's own columns through.

Calls are at-least-once: a task retry repeats its calls, and sampled replies
differ between repeats. Jobs therefore write raw responses once and parse them
from storage (see ``feedloom.plans.jobs``).
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Callable, Iterator, Optional, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Response = Tuple[Optional[int], Optional[bytes], Optional[str]]


@dataclass(frozen=True)
class CallPolicy:
    """Timeout per call, retries after the first try, backoff base and the minimum pause between calls of a task."""

    timeout_s: float = 30.0
    retries: int = 2
    backoff_s: float = 1.0
    min_interval_s: float = 0.0
    on_error: str = "keep"  # "keep": an error row; "raise": fail the job

    def __post_init__(self):
        if self.retries < 0 or self.timeout_s <= 0 or self.min_interval_s < 0:
            raise ValueError("invalid call policy")
        if self.on_error not in ("keep", "raise"):
            raise ValueError("on_error must be 'keep' or 'raise'")


def retryable_status(status: Optional[int]) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


class HttpTransport:
    """GET a row's ``url``; an HTTP error status keeps its body, a network error gives no status."""

    def __call__(self, request: dict, timeout: float) -> Response:
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout) as r:
                return r.status, r.read(), None
        except urllib.error.HTTPError as e:
            return e.code, e.read(), str(e)
        except Exception as e:  # network failures become error rows, not task failures
            return None, None, str(e) or type(e).__name__


class HttpChatBackend:
    """POST a row's ``request`` JSON to ``<base_url>/chat/completions`` and read the whole reply."""

    def __init__(self, base_url: str, api_key: Optional[str] = None):
        self.url = base_url.rstrip("/") + "/chat/completions"
        self.api_key = api_key

    def __call__(self, request: dict, timeout: float) -> Response:
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = "Bearer " + self.api_key
        req = urllib.request.Request(self.url, data=request["request"].encode("utf-8"), headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as r:
                return r.status, r.read(), None
        except urllib.error.HTTPError as e:
            return e.code, e.read(), None
        except Exception as e:  # network failures become error rows, not task failures
            return None, None, str(e) or type(e).__name__


def _call(call: Callable[[dict, float], Response], request: dict, policy: CallPolicy, pace: list) -> tuple:
    attempts = 0
    while True:
        wait = pace[0] + policy.min_interval_s - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        pace[0] = time.monotonic()
        attempts += 1
        try:
            status, body, error = call(request, policy.timeout_s)
        except Exception as e:  # a failing transport is reported per row
            status, body, error = None, None, str(e) or type(e).__name__
        failed = error is not None or status is None or status != 200
        if not failed or attempts > policy.retries or not retryable_status(status):
            break
        time.sleep(policy.backoff_s * (2 ** (attempts - 1)))
    if failed and policy.on_error == "raise":
        raise RuntimeError(f"call failed after {attempts} attempts: status={status} error={error}")
    return status, body, error, attempts, dt.datetime.now(dt.timezone.utc)


def _remote_map(df: DataFrame, call, policy: CallPolicy, parallelism: int, body_type, time_col: str, batch_rows: int) -> DataFrame:
    out_fields = [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", body_type),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField(time_col, T.TimestampType()),
    ]
    keep = [f for f in df.schema.fields if f.name not in {f2.name for f2 in out_fields}]
    schema = T.StructType(keep + out_fields)
    names = [f.name for f in keep]
    text = isinstance(body_type, T.StringType)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = [0.0]
        for pdf in batches:
            for lo in range(0, len(pdf), batch_rows):
                part = pdf.iloc[lo : lo + batch_rows][names].reset_index(drop=True)
                results = [_call(call, row, policy, pace) for row in part.to_dict("records")]
                cols = list(zip(*results)) if results else [[]] * 5
                body = [b.decode("utf-8", "replace") if (text and isinstance(b, bytes)) else b for b in cols[1]]
                yield part.assign(
                    status=pd.array(cols[0], dtype="Int32"),
                    body=body,
                    error=list(cols[2]),
                    attempts=pd.array(cols[3], dtype="Int32"),
                    **{time_col: pd.to_datetime(list(cols[4]), utc=True)},
                )

    return df.repartition(parallelism).mapInPandas(run, schema)


def feed_fetch(requests: DataFrame, transport=None, parallelism: int = 1, policy: CallPolicy = CallPolicy(min_interval_s=3.0)) -> DataFrame:
    """GET every page request (a table with ``url``) and keep status, body bytes, error and fetch time.

    Select and filter the requests before calling: neither pruning nor filters
    cross a Python stage. Rows are whole pages, so results are yielded a few at a time.
    """
    return _remote_map(requests, transport or HttpTransport(), policy, parallelism, T.BinaryType(), "fetched_at", 8)


def chat_complete(requests: DataFrame, backend, parallelism: int = 1, policy: CallPolicy = CallPolicy()) -> DataFrame:
    """POST every chat request (a table with ``request`` JSON) and keep status, body text, error and arrival time."""
    return _remote_map(requests, backend, policy, parallelism, T.StringType(), "received_at", 64)
