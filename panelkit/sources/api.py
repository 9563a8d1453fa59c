"""The statistics API: the request grid and the parallel, retrying fetcher.

A fetch goes in rounds. In each, Spark tasks make one call for every request that still needs one, and
the replies are stored before anything reads them. The stored replies then decide which calls follow: the next
page after a full one, a new attempt after a failure. So the rules that settle a request exist once, for
fetched and for captured replies, and a run that stops goes on after the last complete round.

The transport makes a single call. It is injected, and must be picklable and importable on workers.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.session import ship_package
from panelkit.sinks.commits import store_once
from panelkit.sources.responses import classify_pages, shows

URL_TEMPLATE = ("https://api.example.org/v2/country/{code}/indicator/{indicator}"
                "?format=json&date={start}:{end}&per_page=100")

RESPONSE_SCHEMA = ("response_id long, request_id long, run_id long, country_code string, indicator_code string, page int, "
                   "attempt int, requested_at timestamp, http_status int, error string, elapsed_ms int, body string")

PAGE_SIZE = 100  # records of a full page, after which another one may follow
WAITS = {"timeout": 2.0, "other": 1.0}  # seconds before a new attempt, by the failure before it
_BATCH_ROWS, _BATCH_CHARS = 200, 4_000_000  # replies that a task hands over at once


def request_grid(entities: DataFrame, indicator_codes: Sequence[str], start: int, end: int,
                 url_template: str = URL_TEMPLATE) -> DataFrame:
    """One request per entity × indicator, with its year range and URL.

    `entities` has a `code` column. The indicator list comes from the fixed catalog, so each
    entity row is expanded by a generator instead of a join.
    """
    codes = F.array(*[F.lit(c) for c in indicator_codes])
    g = entities.select(F.col("code").alias("country_code"), F.explode(codes).alias("indicator_code"))
    url = F.lit(url_template)
    for ph, val in (("{code}", F.col("country_code")), ("{indicator}", F.col("indicator_code")),
                    ("{start}", F.lit(str(start))), ("{end}", F.lit(str(end)))):
        url = F.replace(url, F.lit(ph), val)
    return g.select("country_code", "indicator_code", F.lit(start).alias("start_year"),
                    F.lit(end).alias("end_year"), url.alias("url"))


@dataclass
class Reply:
    status: int | None
    body: str | None
    error: str | None
    elapsed_ms: int


class HttpTransport:
    """Plain HTTP GET with a timeout; `page` is appended as a query parameter."""

    def __call__(self, request: dict, page: int, attempt: int, timeout: float) -> Reply:
        url = f"{request['url']}&page={page}"
        t0 = time.monotonic()
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                body = r.read().decode("utf-8", "replace")
                return Reply(r.status, body, None, int((time.monotonic() - t0) * 1000))
        except urllib.error.HTTPError as e:
            try:
                body = e.read().decode("utf-8", "replace")
            except (OSError, http.client.HTTPException):
                body = None  # the error page broke off
            return Reply(e.code, body, f"HTTP {e.code}", int((time.monotonic() - t0) * 1000))
        except TimeoutError:
            return Reply(None, None, "timeout", int((time.monotonic() - t0) * 1000))
        except (urllib.error.URLError, OSError, http.client.HTTPException) as e:
            reason = getattr(e, "reason", e)
            err = "timeout" if isinstance(reason, TimeoutError) else str(reason)
            return Reply(None, None, err, int((time.monotonic() - t0) * 1000))


class ReplayTransport:
    """Serves stored replies from the request's `replies`, a list of (attempt, page, http_status, error, body);
    a call that has none meets a connection error."""

    def __call__(self, request: dict, page: int, attempt: int, timeout: float) -> Reply:
        for r in request["replies"] or ():
            if r["attempt"] == attempt and r["page"] == page:
                return Reply(r["http_status"], r["body"], r["error"], 0)
        return Reply(None, None, "connection error", 0)


Transport = Callable[[dict, int, int, float], Reply]


def make_calls(calls: DataFrame, transport: Transport, timeout: float = 30.0, pause: float = 0.3) -> DataFrame:
    """Make one call per row, one after another in each task, and return the replies.

    `calls` has request_id, country_code, indicator_code, page, attempt and not_before, the earliest time in
    seconds; other columns reach the transport with them. Replies are handed over as they come, so a task's memory doesn't grow
    with its calls. Every action on the result calls again: store it first.
    """
    ship_package(calls.sparkSession)
    schema = pa.schema([("request_id", pa.int64()), ("country_code", pa.string()), ("indicator_code", pa.string()), ("page", pa.int32()), ("attempt", pa.int32()),
                        ("requested_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("error", pa.string()), ("elapsed_ms", pa.int32()), ("body", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, first = [], 0, True
        for b in batches:
            for i in range(b.num_rows):
                call = b.slice(i, 1).to_pylist()[0]
                wait = max(0.0 if first else pause, (call["not_before"] or 0.0) - time.time())
                if wait > 0:
                    time.sleep(wait)
                first, at = False, dt.datetime.now(dt.timezone.utc)
                reply = transport(call, call["page"], call["attempt"], timeout)
                out.append({c: call[c] for c in schema.names[:5]} | {"requested_at": at, "http_status": reply.status, "error": reply.error,
                                                                     "elapsed_ms": reply.elapsed_ms, "body": reply.body})
                size += len(reply.body or "")
                if len(out) >= _BATCH_ROWS or size >= _BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return calls.mapInArrow(run, ", ".join(c for c in RESPONSE_SCHEMA.split(", ") if not c.startswith(("response_id", "run_id"))))


def calls_after(replies: DataFrame, attempts: int = 3, waits: dict[str, float] = WAITS) -> DataFrame:
    """The calls that follow a round: request_id, page, attempt and not_before.

    A full page is followed by the next one; a failed call by page 1 of a new attempt, up to `attempts`. A good last
    page and a reply without data end the request.
    """
    pages = classify_pages(replies)
    ended = F.unix_micros("requested_at") / 1e6 + F.col("elapsed_ms") / 1e3
    full = shows("ok") & (F.col("_records") >= PAGE_SIZE)
    again = ~shows("ok", "no_data") & (F.col("attempt") < attempts)
    wait = F.when(full, 0.0).when(shows("timeout"), waits["timeout"]).otherwise(waits["other"])
    return pages.where(full | again).select(
        "request_id", F.when(full, F.col("page") + 1).otherwise(1).alias("page"),
        F.when(full, F.col("attempt")).otherwise(F.col("attempt") + 1).alias("attempt"), (ended + wait).alias("not_before"))


def fetch_responses(requests: DataFrame, folder: str, run_id: int, transport: Transport | None = None, attempts: int = 3,
                    timeout: float = 30.0, pause: float = 0.3, waits: dict[str, float] = WAITS, partitions: int | None = None,
                    first_request_id: int = 0, first_response_id: int = 0) -> DataFrame:
    """Fetch every request of `requests` (country_code, indicator_code, url) and return all replies, as stored in `folder`.

    Each request gets up to `attempts` attempts of one or more pages; a failed request doesn't stop the run. `partitions` caps
    the calls made at the same time (by default one for each core). Called again with the same folder, the run goes on where it stopped: replies of complete
    rounds are read, not fetched. Identifiers are unique, and no less than the given first ones.
    """
    spark, transport = requests.sparkSession, transport or HttpTransport()
    requests = store_once(requests.withColumn("request_id", F.monotonically_increasing_id() + first_request_id), os.path.join(folder, "requests"))
    calls, rounds = requests.withColumns({"page": F.lit(1), "attempt": F.lit(1), "not_before": F.lit(0.0)}), []
    while True:
        n = len(rounds)
        replies = make_calls(calls.repartition(partitions or spark.sparkContext.defaultParallelism), transport, timeout, pause).withColumns({
            "run_id": F.lit(run_id).cast("long"), "response_id": F.monotonically_increasing_id() + first_response_id})
        path = os.path.join(folder, "replies", f"round={n}")
        replies = store_once(replies.select(*[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]), path)
        rounds.append(path)
        following = store_once(calls_after(replies, attempts, waits), os.path.join(folder, "calls", f"round={n + 1}"))
        if following.isEmpty():
            return spark.read.schema(RESPONSE_SCHEMA).parquet(*rounds)
        first_response_id = replies.agg(F.max("response_id")).first()[0] + 1
        calls = requests.join(following, "request_id")
