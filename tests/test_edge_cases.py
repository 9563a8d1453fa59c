"""Hand-built tables for the cases the stored tables may not show."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from panelkit.operators import observations as ob
from panelkit.operators import panel as pn
from panelkit.spec import DEFAULT_SPEC

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
OBS = ("obs_id long, run_id long, country_code string, country_name string, indicator_code string, "
       "indicator_name string, year int, value double, fetched_at timestamp, loaded_at timestamp")
IND = ("indicator_code string, column_name string, indicator_name string, unit string, topic string, "
       "source_note string, wide_position int, view_position int, view_divisor double, view_decimals int")


def _obs(spark, rows):
    full = [(i, 1, c, None, ind, None, y, v, T0 + dt.timedelta(seconds=s), T0) for i, c, ind, y, v, s in rows]
    return spark.createDataFrame(full, OBS)


def _ind(spark):
    return spark.createDataFrame([("A", "gdp_usd", "a", "", "", "", 1, 3, 1e12, 2),
                                  ("B", "population", "b", "", "", "", 4, 6, 1e9, 2)], IND)


def test_null_key_unknown_indicator_and_out_of_range_give_no_row(spark):
    rows = [(1, None, "A", 2001, 1.0, 1), (2, "XAA", "ZZ", 2001, 1.0, 1), (3, "XAA", "A", 1999, 1.0, 1),
            (4, "   ", "A", 2001, 1.0, 1)]
    u = ob.usable(_obs(spark, rows), _ind(spark))
    assert u.count() == 0


def test_only_nan_and_null_are_dropped(spark):
    rows = [(1, "XAA", "A", 2001, float("nan"), 1), (2, "XAA", "A", 2002, 0.0, 1),
            (3, "XAA", "A", 2003, -2.5, 1), (4, "XAA", "A", 2004, None, 1)]
    audit = ob.null_drop_audit(_obs(spark, rows)).collect()
    assert [(r.rows_before, r.rows_after, r.removed) for r in audit] == [(4, 2, 2)]


def _wide_row(code, year, **vals):
    row = [code, "Name, with comma", year] + [vals.get(m, 0.0) for m in DEFAULT_SPEC.measures]
    return tuple(row)


def _responses(spark, rows):
    schema = ("response_id long, request_id long, run_id long, country_code string, indicator_code string, "
              "page int, attempt int, requested_at timestamp, http_status int, error string, elapsed_ms int, body string")
    full = [(i, req, 1, "XAA", "A", page, att, T0, st, err, 10, body)
            for i, (req, page, att, st, err, body) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def _page(records):
    import json
    return json.dumps([{"page": 1, "pages": 1, "per_page": 100, "total": len(records)}, records])


def _panel(spark, rows):
    return spark.createDataFrame([_wide_row(c, y, **v) for c, y, v in rows], DEFAULT_SPEC.wide_schema())


def test_zero_debt_is_not_ranked_lowest(spark):
    p = _panel(spark, [("XAA", 2024, {"debt_pct_gdp": 0.0}), ("XAB", 2024, {"debt_pct_gdp": 40.0}),
                       ("XAC", 2023, {"debt_pct_gdp": 30.0}), ("XAC", 2024, {"debt_pct_gdp": 0.0})])
    got = {r.country_code: (r.year, r.rank) for r in
           pn.latest_ranking(pn.values_of(p, "debt_pct_gdp", end=2024), ascending=True).collect()}
    assert got == {"XAC": (2023, 1), "XAB": (2024, 2)}


def test_gaps_break_changes_and_runs(spark):
    p = _panel(spark, [("XAA", 1, {"gdp_usd": 10.0, "exports_usd": 1.0, "imports_usd": 2.0}),
                       ("XAA", 2, {"gdp_usd": 12.0, "exports_usd": 1.0, "imports_usd": 2.0}),
                       ("XAA", 4, {"gdp_usd": 15.0, "exports_usd": 1.0, "imports_usd": 2.0})])
    ch = {r.year: r.prev_value for r in pn.period_change(pn.values_of(p, "gdp_usd")).collect()}
    assert ch == {1: None, 2: 10.0, 4: None}
    d = pn.deficit_persistence(p).collect()[0]
    assert (d.years_observed, d.deficit_years, d.longest_run, d.run_start, d.run_end) == (3, 3, 2, 1, 2)
    interp = {r.year: (r.value, r.interpolated) for r in pn.gap_interpolation(pn.values_of(p, "gdp_usd")).collect()}
    assert interp[3] == (13.5, True) and interp[4] == (15.0, False)


def test_zero_or_negative_base_gives_null_percent(spark):
    p = _panel(spark, [("XAA", 2000, {"fdi_inflows_usd": -5.0}), ("XAA", 2001, {"fdi_inflows_usd": 5.0})])
    r = pn.endpoint_change(pn.values_of(p, "fdi_inflows_usd")).collect()[0]
    assert r.abs_change == 10.0 and r.pct_change is None
    peak = pn.decline_from_peak(pn.values_of(p, "fdi_inflows_usd")).collect()[0]
    assert peak.peak_value == 5.0 and peak.fall == 0.0


def test_ties_share_rank_and_earliest_peak(spark):
    p = _panel(spark, [("XAA", 2000, {"fdi_inflows_usd": 7.0}), ("XAA", 2003, {"fdi_inflows_usd": 7.0}),
                       ("XAB", 2000, {"fdi_inflows_usd": 7.0}), ("XAC", 2000, {"fdi_inflows_usd": 3.0})])
    peak = {r.country_code: r.peak_year for r in pn.decline_from_peak(pn.values_of(p, "fdi_inflows_usd")).collect()}
    assert peak["XAA"] == 2000
    tb = {r.country_code: r.rank for r in pn.cumulative_ranking(
        pn.values_of(p.where("year = 2000"), "fdi_inflows_usd"), 2).collect()}
    assert tb == {"XAA": 1, "XAB": 1}


def test_restore_missing_turns_signed_zero_to_null(spark):
    p = _panel(spark, [("XAA", 2000, {"debt_pct_gdp": -0.0, "gdp_usd": 0.0})]).withColumn("load_date", F.lit(T0))
    r = pn.restore_missing(p, ["debt_pct_gdp"]).collect()[0]
    assert r.debt_pct_gdp is None and r.gdp_usd == 0.0 and not math.isnan(r.gdp_usd)


def test_growth_contribution_needs_both_ends_and_shares_ties(spark):
    vals = spark.createDataFrame([
        ("B1", "XAA", 2000, 10.0), ("B1", "XAA", 2024, 30.0),   # change 20
        ("B1", "XBB", 2000, 5.0), ("B1", "XBB", 2024, 25.0),    # change 20, tied with XAA
        ("B1", "XCC", 2000, 50.0), ("B1", "XCC", 2024, 40.0),   # change -10
        ("B1", "XDD", 2024, 99.0),                               # no start value: left out
        ("B2", "XEE", 2000, 7.0), ("B2", "XEE", 2024, 7.0),     # the bloc does not change
    ], "bloc string, country_code string, year int, value double")
    out = {r.country_code: r for r in pn.growth_contribution(vals, 2000, 2024).collect()}
    assert set(out) == {"XAA", "XBB", "XCC", "XEE"}
    assert out["XAA"].bloc_change == 30.0
    assert out["XAA"].contribution_pct == pytest.approx(200 / 3)
    assert out["XCC"].contribution_pct == pytest.approx(-100 / 3)
    assert out["XAA"].bloc_growth_pct == pytest.approx((95 / 65 - 1) * 100)
    assert (out["XAA"].rank, out["XBB"].rank, out["XCC"].rank) == (1, 1, 3)
    assert out["XEE"].contribution_pct is None and out["XEE"].bloc_growth_pct == 0.0


def test_leading_members_ties_and_missing_figures(spark):
    figures = spark.createDataFrame(
        [("X", "B", 2.0, None), ("X", "A", 2.0, None), ("X", "C", None, None), ("Y", "D", -1.0, 3.0), ("Y", "E", -2.0, 1.0)],
        "bloc string, country_code string, growth double, debt double")
    got = pn.leading_members(figures, {"growth": "highest", "debt": "lowest"}).collect()
    assert sorted(map(tuple, got)) == [("X", "growth", "A", 2.0), ("Y", "debt", "E", 1.0), ("Y", "growth", "D", -1.0)]
