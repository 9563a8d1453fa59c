"""Fetching from a made-up statistics service that counts its calls."""

import json
import os
import sys
import time
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from panelkit.plans import fetching
from panelkit.sources import api

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this file

CODES = ("GOOD", "SLOW", "PAGES", "BAD", "DOWN", "EMPTY", "TEXT")


def _records(years, value=1.5):
    return [{"date": str(y), "value": value} for y in years]


class Service:
    """Answers by country code, and leaves one file for each call in `log`."""

    def __init__(self, log):
        self.log = str(log)

    def calls(self):
        return sorted(f.rsplit("-", 1)[0] for f in os.listdir(self.log))

    def __call__(self, request, page, attempt, timeout):
        code = request["country_code"]
        open(os.path.join(self.log, f"{code}.{attempt}.{page}-{time.time_ns()}"), "w").close()
        body = [{}, _records(range(2000, 2025))]
        if code == "SLOW" and attempt == 1:
            return api.Reply(None, None, "timeout", 5)
        if code == "DOWN":
            return api.Reply(503, "busy", "HTTP 503", 5)
        if code == "PAGES":
            body[1] = _records(range(1900, 2000), 3) if page == 1 else _records(range(2000, 2025), None if attempt == 1 else 4)
        if code == "BAD":
            body[1][3]["date"] = "2003Q1"
        if code == "TEXT" and attempt < 3:
            body[1][3]["value"] = "n/a"
        if code == "EMPTY":
            body = [{}, None]
        return api.Reply(200, json.dumps(body), None, 5)


EXPECTED = sorted(["GOOD.1.1", "SLOW.1.1", "SLOW.2.1", "PAGES.1.1", "PAGES.1.2", "BAD.1.1", "BAD.2.1", "BAD.3.1", "DOWN.1.1", "DOWN.2.1",
                   "DOWN.3.1", "EMPTY.1.1", "TEXT.1.1", "TEXT.2.1", "TEXT.3.1"])
QUICK = {"pause": 0.0, "waits": {"timeout": 0.0, "other": 0.0}, "partitions": 3}


@pytest.fixture
def service(tmp_path):
    (tmp_path / "log").mkdir()
    return Service(tmp_path / "log")


@pytest.fixture
def tables(spark):
    return SimpleNamespace(
        indicators=spark.createDataFrame([("GDP", "gdp_usd", 1), ("POP", "population", 4)], "indicator_code string, column_name string, wide_position int"),
        economies=spark.createDataFrame([(c, c.title()) for c in CODES], "code string, name string"))


def _requests(spark, codes=CODES):
    return api.request_grid(spark.createDataFrame([(c,) for c in codes], "code string"), ["GDP"], 2000, 2024)


def test_calls_and_waits(spark, service, tmp_path):
    waits = {"timeout": 4.0, "other": 0.1}
    got = api.fetch_responses(_requests(spark), str(tmp_path / "run"), 7, service, pause=0.0, waits=waits, partitions=2, first_response_id=50).collect()
    assert service.calls() == EXPECTED == sorted(f"{r.country_code}.{r.attempt}.{r.page}" for r in got)
    assert len({r.response_id for r in got}) == len(got) and min(r.response_id for r in got) >= 50 and {r.run_id for r in got} == {7}
    assert len({(r.request_id, r.country_code) for r in got}) == len({r.request_id for r in got}) == len(CODES)
    first, second = sorted(r.requested_at for r in got if r.country_code == "SLOW")
    assert (second - first).total_seconds() >= 4.0


def test_a_stored_run_is_not_fetched_again(spark, service, tmp_path):
    runs = [api.fetch_responses(_requests(spark), str(tmp_path / "run"), 7, service, **QUICK).collect() for _ in range(2)]
    assert service.calls() == EXPECTED and sorted(runs[0]) == sorted(runs[1])


def test_a_task_hands_over_replies_as_they_come(spark, monkeypatch):
    monkeypatch.setattr(api, "_BATCH_ROWS", 2)
    calls = _requests(spark).withColumns({"request_id": F.lit(1), "page": F.lit(9), "attempt": F.lit(1), "not_before": F.lit(0.0), "replies": F.lit(None).cast("array<int>")})
    assert [r.error for r in api.make_calls(calls.coalesce(1), api.ReplayTransport(), pause=0.0).collect()] == ["connection error"] * len(CODES)


def test_top_up_fetches_only_what_is_missing(spark, service, tmp_path):
    earlier = api.fetch_responses(_requests(spark, ["GOOD", "PAGES", "DOWN", "TEXT"]), str(tmp_path / "first"), 1, service, **QUICK)
    before = service.calls()
    outcomes, responses = fetching.top_up_fetch(_requests(spark), earlier, str(tmp_path / "second"), 2, transport=service, **QUICK)
    got = {r.country_code: (r.fetched, r.status, r.attempts, r.records) for r in outcomes.collect()}
    assert got == {"GOOD": (False, "ok", 1, 25), "PAGES": (False, "ok", 1, 125), "TEXT": (False, "ok", 3, 25), "SLOW": (True, "ok", 2, 25),
                   "BAD": (True, "bad_record", 3, 0), "DOWN": (True, "http_error", 3, 0), "EMPTY": (True, "no_data", 1, 0)}
    new = [c for c in service.calls()]
    for c in before:
        new.remove(c)
    assert {c.split(".")[0] for c in new} == {"SLOW", "BAD", "DOWN", "EMPTY"}
    assert responses.count() == responses.select("response_id").distinct().count() == len(service.calls())
    # A panel of more years than one number has bits for.
    assert fetching.answered_requests(earlier, 1900, 2024).collect()[0].country_code == "PAGES"


def test_top_up_without_anything_missing(spark, service, tmp_path):
    earlier = api.fetch_responses(_requests(spark, ["GOOD"]), str(tmp_path / "first"), 1, service, **QUICK)
    outcomes, _ = fetching.top_up_fetch(_requests(spark, ["GOOD"]), earlier, str(tmp_path / "second"), 2, transport=service, **QUICK)
    assert [r.fetched for r in outcomes.collect()] == [False] and service.calls() == ["GOOD.1.1"]
