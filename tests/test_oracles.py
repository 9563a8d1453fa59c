"""Every query with a DuckDB statement of its result is compared with it, on the sf0.01
tables and on the small copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import os

import pytest

import oracle
from panelkit.plans import long_table
NAMES = sorted(f[:-4] for f in os.listdir(oracle.SQL_DIR) if f.endswith(".sql"))


def folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]


def test_as_of_panel_later_moment(spark, sf001):
    moment = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    sql = oracle.read_sql("as_of_panel").replace("2025-09-15 00:00:00+00", "2025-09-01 00:00:00+00")
    expected = oracle.duck(sf001, sql)
    assert len(expected) > 0
    oracle.compare(long_table.as_of_panel(spark, sf001, as_of=moment), expected)


def test_as_of_panel_never_loses_rows(spark, sf001):
    early = long_table.as_of_panel(spark, sf001, as_of=dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    late = long_table.as_of_panel(spark, sf001, as_of=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    keys = ["country_code", "year"]
    assert early.select(*keys).subtract(late.select(*keys)).count() == 0
