"""Fetching API requests on executors, one row per request, failures isolated per row."""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from meteoflow.session import ship_with_tasks

ship_with_tasks(__name__)

# A transport takes (url, timeout seconds) and returns (HTTP status, body text).
Transport = Callable[[str, float], tuple[int, str]]

RESPONSE_SCHEMA = (
    "source string, batch_id bigint, seq int, city string, http_status int, body string, "
    "error string, started_at timestamp_ntz, finished_at timestamp_ntz"
)


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def _fetch(transport: Transport, timeout: float, min_interval: float, key_params: dict[str, str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = -float("inf")
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                url = row.url
                key = key_params.get(row.endpoint)
                if key:
                    url += ("&" if "?" in url else "?") + key
                started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status = body = error = None
                try:
                    status, body = transport(url, timeout)
                except Exception as exc:  # a failure stays in its own row
                    error = f"{type(exc).__name__}: {exc}"
                    if key:  # error texts may echo the address; the key is never stored
                        error = error.replace(key, "<key>")
                last = time.monotonic()  # failed requests are followed by a pause as well
                finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((row.endpoint, row.batch_id, row.seq, row.name, status, body, error, started, finished))
            yield pd.DataFrame(out, columns=["source", "batch_id", "seq", "city", "http_status", "body", "error", "started_at", "finished_at"])

    return run


def fetch_responses(
    requests: DataFrame,
    batch_id: int,
    transport: Transport = urllib_transport,
    timeout: float = 30.0,
    min_interval: float = 1.0,
    partitions: int = 1,
    key_params: dict[str, str] | None = None,
) -> DataFrame:
    """Fetch every request of ``build_requests`` as run ``batch_id``; one response row each.

    Requests are spread over ``partitions`` tasks by endpoint, so each API's requests come
    from one task; each task pauses ``min_interval`` seconds between its calls, so the
    partition count sets the total request rate. Access keys are
    appended here, per endpoint (``key_params``), and never stored. A timeout or error is
    recorded in that request's row (NULL status). Spark may recompute a task, so persist or
    write the result once before using it more than once.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    seq = (F.row_number().over(Window.partitionBy("endpoint").orderBy("ord")) - 1).cast("int")
    numbered = requests.select("ord", "name", "endpoint", "url", seq.alias("seq"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    return numbered.repartitionByRange(partitions, "endpoint").mapInPandas(_fetch(transport, timeout, min_interval, key_params or {}), RESPONSE_SCHEMA)
