"""Composite scores for the dashboard's open questions (growth potential, attractiveness to
investors).

No formula for these exists in the reports this library reproduces, so the formulas here are
this library's own and are documented as such: each KPI's per-economy mean over a window of
recent years is standardised across economies (z-score, sign flipped where lower is
better), and the score is the weighted mean of the available standardised KPIs. Economies
with fewer than `min_kpis` KPIs are not scored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from panelkit.functions.order_stats import competition_rank
from panelkit.operators.panel import long_measures
from panelkit.spec import DEFAULT_SPEC, PanelSpec

# Growth potential: momentum, demographics, technology uptake, investment, stability.
GROWTH_WEIGHTS = {
    "gdp_growth_pct": ("higher", 2.0), "population_growth_pct": ("higher", 1.0),
    "internet_users_pct": ("higher", 1.0), "fdi_inflows_usd": ("higher", 1.0),
    "inflation_pct": ("lower", 1.0), "debt_pct_gdp": ("lower", 1.0),
}

# Investor attractiveness: market size and growth, inflows, stability, labour and openness.
INVESTOR_WEIGHTS = {
    "gdp_usd": ("higher", 1.0), "gdp_growth_pct": ("higher", 1.5), "fdi_inflows_usd": ("higher", 1.5),
    "inflation_pct": ("lower", 1.0), "debt_pct_gdp": ("lower", 1.0), "unemployment_pct": ("lower", 1.0),
    "trade_pct_gdp": ("higher", 0.5),
}


def composite_score(panel: DataFrame, weights: Mapping[str, tuple[str, float]], start: int, end: int,
                    min_kpis: int = 3, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """country_code, kpis (used), score and rank (1 = best) over all scored economies."""
    return competition_rank(unranked_score(panel, weights, start, end, min_kpis, spec), "score", ascending=False, name="rank")


def unranked_score(panel: DataFrame, weights: Mapping[str, tuple[str, float]], start: int, end: int,
                   min_kpis: int = 3, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """country_code, kpis (used) and score of each scored economy."""
    p = panel.where(F.col(spec.period).between(start, end))
    long = long_measures(p, list(weights), spec)
    means = long.groupBy(spec.entity, "measure").agg(F.avg("value").alias("mean"))
    stats = means.groupBy("measure").agg(F.avg("mean").alias("mu"), F.stddev_pop("mean").alias("sd"))
    sign = F.lit(0.0)
    wt = F.lit(0.0)
    for m, (direction, w) in weights.items():
        sign = F.when(F.col("measure") == m, F.lit(1.0 if direction == "higher" else -1.0)).otherwise(sign)
        wt = F.when(F.col("measure") == m, F.lit(float(w))).otherwise(wt)
    # stats has one row per measure of `weights`, so its size is bounded by the mapping.
    z = means.join(F.broadcast(stats), "measure").where(F.col("sd") > 0).withColumn(
        "z", sign * (F.col("mean") - F.col("mu")) / F.col("sd")).withColumn("w", wt)
    agg = z.groupBy(spec.entity).agg(
        F.count(F.lit(1)).cast("int").alias("kpis"),
        (F.sum(F.col("z") * F.col("w")) / F.sum("w")).alias("score"))
    return agg.where(F.col("kpis") >= min_kpis)
