"""Jobs that call the statistics service: one run from the service to the warehouse table, and the
completion of earlier runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelkit.plans.common import log
from panelkit.plans.landing import land, panel_files
from panelkit.session import scratch_dir
from panelkit.sinks.commits import store_once
from panelkit.sinks.warehouse import LoadError, ensure_table, full_refresh
from panelkit.sources import api, responses as rs
from panelkit.sources.tables import Tables
from panelkit.spec import DEFAULT_SPEC, PanelSpec

_WORD = 63  # years that one number holds as bits


def api_to_warehouse(spark: SparkSession, tables: Tables, requests: DataFrame, folder: str, table: str, run_id: int, load: bool = True,
                     spec: PanelSpec = DEFAULT_SPEC, **fetch) -> DataFrame:
    """Fetch every request, land the replies, build the wide panel, write its files and load the warehouse table.

    All replies are stored under `folder`/run=`run_id` before anything reads them. Called again with the same run, the job fetches only what isn't
    stored yet: a failure after the fetch costs no further call. A cell takes the first value of its lowest page. Failed
    requests add nothing; if no value arrives at all, the job fails and the table keeps its rows.

    Returned is the table read back. Without `load` the run ends after the files, and the panel is returned without a load time.
    `fetch` goes to `fetch_responses` (transport, attempts, timeout, pause ...).
    """
    started = dt.datetime.now(dt.timezone.utc)
    replies = api.fetch_responses(requests, os.path.join(folder, f"run={run_id}"), run_id, **fetch)
    totals = rs.fetch_audit(rs.request_outcomes(replies)).first()
    if totals is None:
        raise LoadError("there are no requests to fetch")
    log.info("fetched: %s calls, %s rows, %s failed calls", totals.calls, totals.rows_fetched, totals.failed_calls)
    work = scratch_dir(spark, "api_to_warehouse")
    long, _ = land(spark, tables, os.path.join(work, "long"), replies)
    panel = panel_files(spark, tables, long, os.path.join(work, "csv"), F.struct("page", "position"), spec)
    if not load:
        return panel.withColumn(spec.load_time, F.lit(None).cast("timestamp"))
    ensure_table(spark, table, os.path.join(folder, "warehouse", table), spec)
    return full_refresh(spark, panel, table, spec, started)


def answered_requests(responses: DataFrame, start: int, end: int) -> DataFrame:
    """For each country and indicator, the latest request that was answered for every year from `start` to `end`.

    Each request's years are bits of a few numbers, so planning moves one short row per page. Columns: country_code, indicator_code,
    request_id, attempts, records.
    """
    firsts = range(start, end + 1, _WORD)
    pages = rs.settled_pages(responses).where(rs.shows("ok", of="_settled"))

    def bits(first: int):
        inside = F.filter("_values", lambda v: v["year"].between(first, min(end, first + _WORD - 1)))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda a, v: a.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), v["year"] - first)))

    pages = pages.withColumns({f"_years{first}": bits(first) for first in firsts})
    full = F.lit(True)
    for first in firsts:
        full = full & (F.col(f"_years{first}") == (1 << (min(end, first + _WORD - 1) - first + 1)) - 1)
    requests = pages.groupBy("request_id", "country_code", "indicator_code").agg(
        F.max("requested_at").alias("at"), F.max("attempt").alias("attempts"), F.sum("_records").alias("records"),
        *[F.bit_or(f"_years{first}").alias(f"_years{first}") for first in firsts]).where(full)
    best = requests.groupBy("country_code", "indicator_code").agg(F.max(F.struct("at", "request_id", "attempts", "records")).alias("best"))
    return best.select("country_code", "indicator_code", "best.request_id", "best.attempts", "best.records")


def top_up_fetch(requests: DataFrame, responses: DataFrame, folder: str, run_id: int, spec: PanelSpec = DEFAULT_SPEC, **fetch) -> tuple[DataFrame, DataFrame]:
    """Complete earlier fetch runs: fetch only the requests that `responses` doesn't answer in full.

    A request counts as answered if one with the same codes ended well with a record for every year of the panel, null
    values included. Returned are the outcome of each request (with the identifier of the earlier one that was kept), and the earlier responses together with the new ones, which
    are stored in `folder`. New identifiers follow the largest earlier ones.
    """
    key = ["country_code", "indicator_code"]
    answered = answered_requests(responses, spec.start, spec.end)
    plan = store_once(requests.join(answered, key, "left"), os.path.join(folder, "plan"))
    last = responses.agg(F.max("request_id").alias("request"), F.max("response_id").alias("response")).first()
    new = api.fetch_responses(plan.where("request_id is null").select(*requests.columns), folder, run_id,
                              first_request_id=(last.request or 0) + 1, first_response_id=(last.response or 0) + 1, **fetch)
    kept = plan.where("request_id is not null").select(
        *key, F.lit(False).alias("fetched"), F.col("request_id").alias("kept_request_id"), F.lit("ok").alias("status"), F.col("attempts").cast("int").alias("attempts"), "records")
    fetched = rs.request_outcomes(new).select(
        *key, F.lit(True).alias("fetched"), F.lit(None).cast("long").alias("kept_request_id"), "status", "attempts", "records")
    columns = new.columns
    return kept.unionByName(fetched), responses.select(*columns).unionByName(new)
