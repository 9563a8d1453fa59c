"""Operators on the published wide panel.

The published table uses 0 as filler for missing values, so every operator reads a measure
through `measure_value`, which turns NULL and filler zeros into NULL (0 stays a real value in
the growth and inflation rates). Per-economy work is hash-partitioned by the economy code
once, so the de-duplication and every later per-economy window share one shuffle; rankings
over all economies use the range-partitioned ranking of `order_stats`, never a single-task window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelkit.functions.columns import measure_value, present
from panelkit.functions.order_stats import competition_rank, competition_ranks, exact_median
from panelkit.spec import DEFAULT_SPEC, PanelSpec


def distinct_panel(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, by_entity: bool = False) -> DataFrame:
    """The panel with repeated (entity, period) rows once (such rows are copies).

    With `by_entity` the rows are first hash-partitioned by the entity code; that partitioning
    also serves the de-duplication and any later per-entity window or aggregation.
    """
    p = panel.repartition(spec.entity) if by_entity else panel
    return p.dropDuplicates([spec.entity, spec.period])


def long_measures(panel: DataFrame, measures: Sequence[str] | None = None,
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(entity, period, measure, value) for every non-missing measure value."""
    measures = list(measures or spec.measures)
    real_zero = [m for m in measures if m in spec.zero_is_real]
    long = panel.unpivot([spec.entity, spec.period], measures, "measure", "value")
    keep = F.col("value").isNotNull() & ((F.col("value") != 0) | F.col("measure").isin(real_zero))
    return long.where(keep)


def with_bloc(panel: DataFrame, economies: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel rows of economies that belong to a bloc, with a `bloc` column."""
    blocs = economies.where(F.col("bloc").isNotNull()).select(F.col("code").alias(spec.entity), "bloc")
    return panel.join(blocs, spec.entity)


def restore_missing(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn 0 (either sign) in the chosen columns into NULL; everything else is unchanged."""
    return panel.withColumns(
        {c: F.when(F.col(c) == 0, F.lit(None).cast("double")).otherwise(F.col(c)) for c in columns})


def reporting_view(panel: DataFrame, layout: Sequence[tuple[str, float, int]],
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Name, period and the view measures, each divided and rounded; NULL shows as 0.

    `layout` lists (column, divisor, decimals) in view field order. A catalog row without a
    divisor divides by 1; one without a number of decimals is not rounded.
    """
    def scaled(m, d, k):
        v = F.coalesce(F.col(m), F.lit(0.0)) / F.lit(float(d) if d is not None else 1.0)
        return (F.round(v, int(k)) if k is not None else v).alias(m)

    cols = [scaled(m, d, k) for m, d, k in layout]
    return panel.select(spec.entity_name, spec.period, *cols)


def dataset_profile(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Economies, records, populated indicators, populated cells and the period range."""
    populated = sum((F.max(present(m, spec).cast("int")) for m in spec.measures), F.lit(0))
    cells = sum((present(m, spec).cast("long") for m in spec.measures), F.lit(0))
    return panel.agg(
        F.count_distinct(spec.entity).alias("entities"),
        F.count(F.lit(1)).alias("records"),
        populated.cast("int").alias("populated_indicators"),
        F.sum(cells).cast("long").alias("cells"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"),
    )


def bloc_totals(panel: DataFrame, measures: Sequence[str], spec: PanelSpec = DEFAULT_SPEC,
                group: str = "bloc") -> DataFrame:
    """Per group and period: the sum of each additive measure, member rows and GDP members."""
    sums = [F.sum(measure_value(m, spec)).alias(m) for m in measures]
    return panel.groupBy(group, spec.period).agg(
        *sums, F.count(F.lit(1)).alias("members"),
        F.count(measure_value("gdp_usd", spec)).alias("gdp_members"))


def bloc_dashboard(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, group: str = "bloc") -> DataFrame:
    """Per group and period: total output and its change, largest member and its share, trade
    balance and output-weighted growth."""
    e = spec.entity
    gdp = measure_value("gdp_usd", spec)
    growth = measure_value("gdp_growth_pct", spec)
    exp_, imp = measure_value("exports_usd", spec), measure_value("imports_usd", spec)
    both_trade = exp_.isNotNull() & imp.isNotNull()
    both_growth = gdp.isNotNull() & growth.isNotNull()
    agg = panel.groupBy(group, spec.period).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(gdp).alias("total_gdp"),
        F.min_by(F.col(e), F.when(gdp.isNotNull(), F.struct(-gdp, F.col(e)))).alias("largest_member"),
        F.max(gdp).alias("_largest_gdp"),
        F.sum(F.when(both_trade, exp_ - imp)).alias("trade_balance"),
        F.sum(F.when(both_growth, gdp * growth)).alias("_wg"),
        F.sum(F.when(both_growth, gdp)).alias("_wgdp"),
    )
    prev = Window.partitionBy(group).orderBy(spec.period).rangeBetween(-1, -1)
    prev_total = F.first("total_gdp").over(prev)
    return agg.select(
        group, spec.period, "members", "total_gdp",
        F.when(prev_total > 0, (F.col("total_gdp") / prev_total - 1) * 100).alias("gdp_change_pct"),
        "largest_member",
        F.try_divide(F.col("_largest_gdp"), F.col("total_gdp")).__mul__(100).alias("largest_share_pct"),
        "trade_balance",
        F.try_divide(F.col("_wg"), F.col("_wgdp")).alias("weighted_growth"),
    )


def values_of(panel: DataFrame, measure: str, spec: PanelSpec = DEFAULT_SPEC,
              start: int | None = None, end: int | None = None) -> DataFrame:
    """(entity, period, value) for the non-missing values of one measure, optionally in a range."""
    p = panel
    if start is not None:
        p = p.where(F.col(spec.period) >= start)
    if end is not None:
        p = p.where(F.col(spec.period) <= end)
    return p.where(present(measure, spec)).select(spec.entity, spec.period, F.col(measure).alias("value"))


def endpoint_change(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """First and last observed values per entity, their difference and percent change."""
    y, e = spec.period, spec.entity
    agg = vals.groupBy(e).agg(
        F.min(y).alias("first_year"), F.min_by("value", y).alias("first_value"),
        F.max(y).alias("last_year"), F.max_by("value", y).alias("last_value"))
    return agg.withColumns({
        "abs_change": F.col("last_value") - F.col("first_value"),
        "pct_change": F.when(F.col("first_value") > 0,
                             (F.col("last_value") / F.col("first_value") - 1) * 100),
    })


def period_change(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Change on the previous period's value; NULL when that period has no value (no bridging)."""
    w = Window.partitionBy(spec.entity).orderBy(spec.period).rangeBetween(-1, -1)
    prev = F.first("value").over(w)
    return vals.select(
        spec.entity, spec.period, "value", prev.alias("prev_value")
    ).withColumns({
        "change": F.col("value") - F.col("prev_value"),
        "pct_change": F.when(F.col("prev_value") > 0, (F.col("value") / F.col("prev_value") - 1) * 100),
    })


def bloc_growth(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC, group: str = "bloc") -> DataFrame:
    """Each group's total in its first and last comparable period, with the change between them.

    A group's members are the entities with any value. Only periods in which all of them have one are
    compared, so a gap in the data never looks like a fall. A group without such a period has no row.
    """
    y = spec.period
    totals = vals.groupBy(group, y).agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("members"))
    members = vals.select(group, spec.entity).distinct().groupBy(group).agg(F.count(F.lit(1)).alias("members"))
    ends = totals.join(members, [group, "members"]).groupBy(group, "members").agg(
        F.min(y).alias("first_year"), F.min_by("total", y).alias("first_total"),
        F.max(y).alias("last_year"), F.max_by("total", y).alias("last_total"))
    return ends.withColumns({
        "abs_change": F.col("last_total") - F.col("first_total"),
        "pct_change": F.when(F.col("first_total") > 0, (F.col("last_total") / F.col("first_total") - 1) * 100),
    })


# The questions that members of a group compete in: the column of `member_figures` and whether the highest or the lowest wins.
MEMBER_QUESTIONS = {
    "growth": "highest", "investment": "highest", "trade": "highest", "unemployment": "highest", "debt": "lowest", "shock": "lowest",
    "investors": "highest", "potential": "highest",
}


def member_figures(panel: DataFrame, shock_year: int = 2020, spec: PanelSpec = DEFAULT_SPEC, group: str = "bloc") -> DataFrame:
    """One row per member: mean growth, summed investment, growth in the shock year, and the latest known trade
    balance, unemployment and debt. Missing and infinite values are left out."""
    def known(measure: str) -> Column:
        v = measure_value(measure, spec)
        return F.when(F.abs(v) < float("inf"), v)

    def latest(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col(spec.period)))

    growth = known("gdp_growth_pct")
    return panel.groupBy(group, spec.entity).agg(
        F.avg(growth).alias("growth"), F.sum(known("fdi_inflows_usd")).alias("investment"),
        latest(known("exports_usd") - known("imports_usd")).alias("trade"), latest(known("unemployment_pct")).alias("unemployment"),
        latest(known("debt_pct_gdp")).alias("debt"), F.max(F.when(F.col(spec.period) == shock_year, growth)).alias("shock"))


def leading_members(figures: DataFrame, questions: Mapping[str, str] = MEMBER_QUESTIONS, spec: PanelSpec = DEFAULT_SPEC,
                    group: str = "bloc") -> DataFrame:
    """For each group and question the member with the winning figure, and the figure; the smallest code wins ties.

    All questions are unfolded into rows and answered by one aggregation, whose partial results leave at most one row per question
    and group in each task. Members without a figure don't compete, and a question without any has no row.
    """
    long = figures.unpivot([group, spec.entity], list(questions), "question", "value").where("value is not null")
    sign = F.when(F.col("question").isin(*[q for q, best in questions.items() if best == "highest"]), -1).otherwise(1)
    first = F.min(F.struct((sign * F.col("value")).alias("order"), spec.entity, "value")).alias("first")
    return long.groupBy(group, "question").agg(first).select(group, "question", f"first.{spec.entity}", "first.value")


def share_of_total(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC, group: str = "bloc") -> DataFrame:
    """Each member's share of its group's total per period, and its rank inside the group.

    A group may hold a large share of all economies, so neither the total nor the rank is a
    window over the group: the totals are a map-side combined aggregation joined back, and
    the ranks come from the bucketed exact ranking.
    """
    totals = vals.groupBy(group, spec.period).agg(F.sum("value").alias("bloc_total"))
    ranked = competition_rank(vals, "value", by=[group, spec.period], name="rank").join(
        totals, [group, spec.period])
    return ranked.select(group, spec.period, spec.entity, "value", "bloc_total",
                         F.when(F.col("bloc_total") != 0, F.col("value") / F.col("bloc_total") * 100)
                         .alias("share_pct"), "rank")


def growth_contribution(vals: DataFrame, start: int, end: int, spec: PanelSpec = DEFAULT_SPEC,
                        group: str = "bloc") -> DataFrame:
    """Each member's part in its group's change of a measure from period `start` to `end`.

    Members count when they have a value in both periods. The group's change and growth are
    taken over those members, so a group's contributions add up to 100. Members are ranked
    inside the group by their change, largest first. Both steps are aggregations, so a large
    group is combined map-side instead of gathered into one task.
    """
    e, y = spec.entity, spec.period
    ends = vals.where(F.col(y).isin(start, end)).groupBy(group, e).agg(
        F.max(F.when(F.col(y) == start, F.col("value"))).alias("start_value"),
        F.max(F.when(F.col(y) == end, F.col("value"))).alias("end_value"))
    both = ends.where(F.col("start_value").isNotNull() & F.col("end_value").isNotNull()).withColumn(
        "change", F.col("end_value") - F.col("start_value"))
    totals = both.groupBy(group).agg(F.sum("change").alias("bloc_change"),
                                     F.sum("start_value").alias("_start"), F.sum("end_value").alias("_end"))
    ranked = competition_rank(both, "change", by=[group], name="rank").join(totals, group)
    return ranked.select(
        group, e, "start_value", "end_value", "change", "bloc_change",
        F.when(F.col("_start") > 0, (F.col("_end") / F.col("_start") - 1) * 100).alias("bloc_growth_pct"),
        F.when(F.col("bloc_change") != 0, F.col("change") / F.col("bloc_change") * 100).alias("contribution_pct"),
        "rank")


def growth_ranking(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean rate per entity, ranked from fastest and from slowest over all entities."""
    agg = vals.groupBy(spec.entity).agg(F.count(F.lit(1)).cast("int").alias("years"),
                                        F.avg("value").alias("mean_rate"))
    return competition_ranks(agg, "mean_rate", desc="rank_fastest", asc="rank_slowest").select(
        spec.entity, "years", "mean_rate", "rank_fastest", "rank_slowest")


def cumulative_ranking(vals: DataFrame, k: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Top k entities by a flow summed over the given rows (ties at the boundary all kept)."""
    agg = vals.groupBy(spec.entity).agg(F.sum("value").alias("total"),
                                        F.count(F.lit(1)).cast("int").alias("years"))
    r = competition_rank(agg, "total", ascending=False, name="rank")
    return r.where(F.col("rank") <= k).select(spec.entity, "total", "years", "rank")


def latest_ranking(vals: DataFrame, ascending: bool, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest value per entity with its period, ranked over all entities."""
    agg = vals.groupBy(spec.entity).agg(F.max(spec.period).alias(spec.period),
                                        F.max_by("value", spec.period).alias("value"))
    return competition_rank(agg, "value", ascending=ascending, name="rank").select(
        spec.entity, spec.period, "value", "rank")


def trade_balance(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                  exports: str = "exports_usd", imports: str = "imports_usd") -> DataFrame:
    """Exports − imports where both are known, labelled and ranked within each period."""
    b = panel.where(present(exports, spec) & present(imports, spec)).select(
        spec.entity, spec.period, (F.col(exports) - F.col(imports)).alias("balance"))
    b = b.withColumn("status", F.when(F.col("balance") > 0, "surplus")
                     .when(F.col("balance") < 0, "deficit").otherwise("balanced"))
    return competition_rank(b, "balance", by=[spec.period], ascending=False, name="rank").select(
        spec.entity, spec.period, "balance", "status", "rank")


def deficit_persistence(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                        exports: str = "exports_usd", imports: str = "imports_usd") -> DataFrame:
    """Years observed, years in deficit and the longest run of consecutive deficit years."""
    e, y = spec.entity, spec.period
    b = panel.where(present(exports, spec) & present(imports, spec)).select(
        e, y, (F.col(exports) < F.col(imports)).alias("deficit"))
    counts = b.groupBy(e).agg(F.count(F.lit(1)).cast("int").alias("years_observed"),
                              F.count(F.when(F.col("deficit"), 1)).cast("int").alias("deficit_years"))
    d = b.where("deficit")
    # Consecutive calendar years share year − row_number(), so each island is one group.
    island = F.col(y) - F.row_number().over(Window.partitionBy(e).orderBy(y))
    runs = (d.withColumn("_island", island).groupBy(e, "_island")
             .agg(F.count(F.lit(1)).cast("int").alias("_len"), F.min(y).alias("_start"), F.max(y).alias("_end")))
    best = runs.groupBy(e).agg(F.max_by(F.struct("_len", "_start", "_end"),
                                        F.struct(F.col("_len"), -F.col("_start"))).alias("_best"))
    out = counts.join(best, e, "left")
    return out.select(e, "years_observed", "deficit_years",
                      F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("longest_run"),
                      F.col("_best._start").alias("run_start"), F.col("_best._end").alias("run_end"))


def decline_from_peak(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Peak value (earliest period on ties), latest value and the fall between them."""
    e, y = spec.entity, spec.period
    agg = vals.groupBy(e).agg(
        F.max(F.struct(F.col("value").alias("v"), (-F.col(y)).alias("ny"))).alias("_peak"),
        F.max(y).alias("latest_year"), F.max_by("value", y).alias("latest_value"))
    return agg.select(
        e, F.col("_peak.v").alias("peak_value"), (-F.col("_peak.ny")).cast("int").alias("peak_year"),
        "latest_year", "latest_value",
    ).withColumn("fall", F.col("peak_value") - F.col("latest_value")).withColumn(
        "fall_pct", F.when(F.col("peak_value") > 0, F.col("fall") / F.col("peak_value") * 100))


def shock_impact(vals: DataFrame, shock: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Values before, during and after a shock period; drop into it and rebound out of it."""
    e, y = spec.entity, spec.period
    w = vals.where(F.col(y).between(shock - 1, shock + 1))
    agg = w.groupBy(e).agg(
        F.max(F.when(F.col(y) == shock - 1, F.col("value"))).alias("before"),
        F.max(F.when(F.col(y) == shock, F.col("value"))).alias("during"),
        F.max(F.when(F.col(y) == shock + 1, F.col("value"))).alias("after"))
    return agg.withColumns({
        "drop": F.col("before") - F.col("during"),
        "rebound": F.col("after") - F.col("during"),
    }).withColumns({
        "drop_pct": F.when(F.col("before") > 0, F.col("drop") / F.col("before") * 100),
        "shrank": F.col("during") < F.col("before"),
    })


def kpi_scorecard(panel: DataFrame, directions: Mapping[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity and KPI: count, mean, sample standard deviation and rank of the mean (1 = best)."""
    long = long_measures(panel, list(directions), spec).withColumnRenamed("measure", "kpi")
    agg = long.groupBy(spec.entity, "kpi").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"))
    higher = [k for k, d in directions.items() if d == "higher"]
    agg = agg.withColumn("_score", F.when(F.col("kpi").isin(higher), F.col("mean_value"))
                         .otherwise(-F.col("mean_value")))
    return competition_rank(agg, "_score", by=["kpi"], ascending=False, name="rank").select(
        spec.entity, "kpi", "years", "mean_value", "stddev_value", "rank")


def latest_values(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each entity's latest non-missing value of every measure, with its period."""
    long = long_measures(panel, spec=spec)
    return long.groupBy(spec.entity, "measure").agg(
        F.max(spec.period).alias(spec.period), F.max_by("value", spec.period).alias("value"))


def yearly_ranks(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rank per period (largest first) and the places moved since the previous period."""
    r = competition_rank(vals, "value", by=[spec.period], ascending=False, name="rank")
    prev = F.first("rank").over(Window.partitionBy(spec.entity).orderBy(spec.period).rangeBetween(-1, -1))
    return r.select(spec.entity, spec.period, "value", "rank",
                    (prev - F.col("rank")).cast("int").alias("rank_change"))


def rolling_mean(vals: DataFrame, years: int = 3, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Trailing mean over calendar periods [p − years + 1, p]; gaps shrink the window."""
    w = Window.partitionBy(spec.entity).orderBy(spec.period).rangeBetween(-(years - 1), 0)
    return vals.select(spec.entity, spec.period,
                       F.count("value").over(w).cast("int").alias("n_values"),
                       F.avg("value").over(w).alias("mean_value"))


def rebased_index(vals: DataFrame, base: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """value / base-period value × 100, for entities with a positive base value."""
    base_v = F.max(F.when(F.col(spec.period) == base, F.col("value"))).over(Window.partitionBy(spec.entity))
    return (vals.withColumn("_base", base_v).where(F.col("_base") > 0)
                .select(spec.entity, spec.period, "value",
                        (F.col("value") / F.col("_base") * 100).alias("index")))


def cagr(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Compound annual growth between each entity's first and last observed periods."""
    ends = endpoint_change(vals, spec).select(spec.entity, "first_year", "first_value", "last_year", "last_value")
    span = F.col("last_year") - F.col("first_year")
    ok = (F.col("first_value") > 0) & (F.col("last_value") > 0) & (span > 0)
    return ends.withColumn("cagr_pct", F.when(
        ok, (F.pow(F.col("last_value") / F.col("first_value"), 1 / span) - 1) * 100))


def gap_interpolation(vals: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every period from each entity's first to last value, gaps filled on the straight line
    between the nearest observed periods on either side."""
    e, y = spec.entity, spec.period
    spine = (vals.groupBy(e).agg(F.min(y).alias("_a"), F.max(y).alias("_b"))
                 .select(e, F.explode(F.sequence("_a", "_b")).alias(y)))
    full = spine.join(vals, [e, y], "left")
    point = F.when(F.col("value").isNotNull(), F.struct(F.col(y).alias("py"), F.col("value").alias("pv")))
    w = Window.partitionBy(e).orderBy(y)
    full = full.withColumns({
        "_lo": F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_hi": F.first(point, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)),
    })
    interp = F.col("_lo.pv") + (F.col("_hi.pv") - F.col("_lo.pv")) * (F.col(y) - F.col("_lo.py")) / (
        F.col("_hi.py") - F.col("_lo.py"))
    return full.select(e, y, F.when(F.col("value").isNotNull(), F.col("value")).otherwise(interp).alias("value"),
                       F.col("value").isNull().alias("interpolated"))


def trend_slope(vals: DataFrame, min_points: int = 3, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Least-squares line value = intercept + slope × period per entity, with R²."""
    y = F.col(spec.period).cast("double")
    agg = vals.groupBy(spec.entity).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(F.col("value"), y).alias("slope"),
        F.regr_intercept(F.col("value"), y).alias("intercept"),
        F.regr_r2(F.col("value"), y).alias("_r2"),
        (F.min("value") == F.max("value")).alias("_flat"))
    return agg.where(F.col("n") >= min_points).select(
        spec.entity, "n", "slope", "intercept", F.when(~F.col("_flat"), F.col("_r2")).alias("r2"))


def trend_forecast(vals: DataFrame, horizon: Sequence[int], min_points: int = 3,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Log-linear trend ln(value) = a + b × period per entity; growth rate and projections."""
    pos = vals.where(F.col("value") > 0)
    y = F.col(spec.period).cast("double")
    agg = pos.groupBy(spec.entity).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(F.ln("value"), y).alias("_b"),
        F.regr_intercept(F.ln("value"), y).alias("_a"))
    agg = agg.where(F.col("n") >= min_points)
    return agg.select(spec.entity, "n", ((F.exp("_b") - 1) * 100).alias("trend_growth_pct"),
                      *[F.exp(F.col("_a") + F.col("_b") * h).alias(f"forecast_{h}") for h in horizon])


def value_outliers(panel: DataFrame, threshold: float = 5.0, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Values more than `threshold` robust deviations from their measure-period median."""
    long = long_measures(panel, spec=spec)
    g = ["measure", spec.period]
    med = exact_median(long, "value", g, "median")
    dev = long.join(med, g).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = exact_median(dev, "_dev", g, "mad")
    scored = dev.join(mad, g).where(F.col("mad") > 0).withColumn(
        "score", F.col("_dev") / (1.4826 * F.col("mad")))
    return scored.where(F.col("score") > threshold).select(
        spec.entity, spec.period, "measure", "value", "median", "mad", "score")


def approx_quantiles(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, accuracy: int = 10000) -> DataFrame:
    """Exact count, and median and 90th percentile within rank error n / accuracy, per measure
    and period, from mergeable quantile sketches."""
    long = long_measures(panel, spec=spec)
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return long.groupBy("measure", spec.period).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "measure", spec.period, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
