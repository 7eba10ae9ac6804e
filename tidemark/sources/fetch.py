"""Fetching exchange-rate answers, spread over executors.

One request is a ``(logical_date, base_currency)`` row. ``live_calls`` calls a
*transport* for each of them inside ``mapInPandas`` and gives one row per call
with its raw answer, which the ingest lands before it judges it: a fetch has
side effects, and any later action on an unlanded fetch would repeat the calls.

A call fails on a network error, a status other than 2xx (4xx included), an
answer that takes longer than the time limit, or a body that is no JSON object;
it is then repeated after a pause, up to a number of calls. The number of
partitions of the request frame bounds how many calls run at once.

The transport is any picklable callable ``(logical_date, base) -> (status,
body)`` that raises on network errors; ``HttpTransport`` is the plain HTTP
one, calling ``GET {api}/{YYYY-MM-DD}?base={code}`` with a timeout.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.operators.calls import CALL_COLUMNS, CALL_SCHEMA, MAX_CALLS, PAUSE_MS, TIMEOUT_MS
from tidemark.operators.rates import REQUEST

Transport = Callable[[dt.date, str], tuple[int | None, str | None]]


class HttpTransport:
    def __init__(self, api: str, timeout: float = TIMEOUT_MS / 1000):
        if not api:
            raise ValueError("the rate API address is not set")
        self.api = api.rstrip("/")
        self.timeout = timeout

    def url(self, day: dt.date, base: str) -> str:
        return f"{self.api}/{day:%Y-%m-%d}?base={base}"

    def __call__(self, day: dt.date, base: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(self.url(day, base), timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_object(body: str | None) -> bool:
    """Whether a body is a JSON object; ``NaN`` and ``Infinity`` are no JSON values."""
    try:
        return isinstance(json.loads(body or "", parse_int=str, parse_constant=_no_constant), dict)
    except (ValueError, RecursionError):
        return False


def live_calls(
    transport: Transport, max_calls: int = MAX_CALLS, pause: float = PAUSE_MS / 1000, limit_ms: int = TIMEOUT_MS
) -> Callable[[DataFrame], DataFrame]:
    """A source for the live ingest: calls ``transport`` for every request until it
    brings a JSON object within ``limit_ms``, and returns one row per call with its
    raw answer.

    Requests carry ``calls_made``; numbering and the limit go on from there.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, base, made in batch.itertuples(index=False, name=None):
                for call_no in range(made + 1, max_calls + 1):
                    begin = time.monotonic()
                    try:
                        status, body = transport(day, base)
                    except Exception:
                        status, body = None, None
                    elapsed = int((time.monotonic() - begin) * 1000)
                    row = pd.DataFrame([(day, base, call_no, elapsed, status, body)], columns=CALL_COLUMNS)
                    yield row.astype({"status": "Int32"})
                    if elapsed <= limit_ms and status is not None and 200 <= status <= 299 and _is_object(body):
                        break
                    if call_no < max_calls:
                        time.sleep(pause)

    return lambda requests: requests.select(*REQUEST, "calls_made").mapInPandas(run, CALL_SCHEMA)
