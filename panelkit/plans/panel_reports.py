"""Jobs over the published wide panel: the reporting view and the dashboard's questions.

Each job reads the stored tables from a folder, removes repeated rows and answers one
question; parameters default to the dashboard's choices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelkit.functions.bounds import small_rows
from panelkit.functions.columns import present
from panelkit.operators import panel as pn
from panelkit.operators import scores as sc
from panelkit.sources.tables import Tables
from panelkit.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC

# Dashboard KPIs and the direction in which each is better.
KPI_DIRECTIONS = {
    "gdp_growth_pct": "higher", "inflation_pct": "lower", "unemployment_pct": "lower",
    "debt_pct_gdp": "lower", "fdi_inflows_usd": "higher", "internet_users_pct": "higher",
    "life_expectancy": "higher",
}

# Additive measures summed per bloc.
BLOC_SUMS = ("gdp_usd", "population", "exports_usd", "imports_usd", "fdi_inflows_usd")


def _panel(spark: SparkSession, sf_dir: str, by_entity: bool = True) -> DataFrame:
    return pn.distinct_panel(Tables(spark, sf_dir).panel_published, SPEC, by_entity=by_entity)


def _bloc_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return pn.with_bloc(pn.distinct_panel(t.panel_published, SPEC), t.economies, SPEC)


def _values(spark, sf_dir, measure, start=None, end=None) -> DataFrame:
    return pn.values_of(_panel(spark, sf_dir), measure, SPEC, start, end)


def _finite(measure: str) -> Column:
    return F.abs(measure) < float("inf")  # NaN is greater than any number


def view_layout(indicators: DataFrame) -> list[tuple[str, float, int]]:
    """(column, divisor, decimals) of the view's measures in field order, from the catalog.

    The catalog is a small dimension table; its size is checked before it is read.
    """
    rows = small_rows(indicators.where(F.col("view_position").isNotNull())
                      .select("column_name", "view_position", "view_divisor", "view_decimals"), "indicator catalog")
    return [(r.column_name, r.view_divisor, r.view_decimals) for r in sorted(rows, key=lambda r: r.view_position)]


def restore_missing(spark: SparkSession, sf_dir: str,
                    columns: Sequence[str] = ("debt_pct_gdp", "health_expenditure_pct_gdp")) -> DataFrame:
    """The published panel once per row, with filler zeros in `columns` turned back into NULL."""
    return pn.restore_missing(_panel(spark, sf_dir, by_entity=False), columns)


def reporting_view(spark: SparkSession, sf_dir: str, view_name: str = "reporting_view") -> DataFrame:
    """The reporting view, registered as a temporary view for dashboard readers."""
    t = Tables(spark, sf_dir)
    view = pn.reporting_view(pn.distinct_panel(t.panel_published, SPEC), view_layout(t.indicators), SPEC)
    view.createOrReplaceTempView(view_name)
    return view


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Economies, records, populated indicators and cells, and the year range."""
    return pn.dataset_profile(_panel(spark, sf_dir, by_entity=False), SPEC)


def bloc_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per bloc and year: sums of the additive measures and member counts."""
    return pn.bloc_totals(_bloc_panel(spark, sf_dir), BLOC_SUMS, SPEC)


def bloc_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One dashboard row per bloc and year."""
    return pn.bloc_dashboard(_bloc_panel(spark, sf_dir), SPEC)


def endpoint_change(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd",
                    start: int | None = None, end: int | None = None) -> DataFrame:
    """First and last value of a measure per economy, with absolute and percent change."""
    return pn.endpoint_change(_values(spark, sf_dir, measure, start, end), SPEC)


def period_change(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd") -> DataFrame:
    """Change on the previous year, NULL across gaps."""
    return pn.period_change(_values(spark, sf_dir, measure), SPEC)


def share_of_total(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd") -> DataFrame:
    """Each member's share of its bloc's total per year, with its rank in the bloc."""
    b = _bloc_panel(spark, sf_dir)
    vals = b.where(present(measure, SPEC)).select(SPEC.entity, SPEC.period, "bloc", F.col(measure).alias("value"))
    return pn.share_of_total(vals, SPEC)


def bloc_growth(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd",
                start: int = SPEC.start, end: int = SPEC.end) -> DataFrame:
    """Each bloc's overall expansion: its members' combined value in the first and last year that
    all of them report, with the absolute and percent change."""
    b = _bloc_panel(spark, sf_dir).where(F.col(SPEC.period).between(start, end) & _finite(measure) & present(measure, SPEC))
    return pn.bloc_growth(b.select(SPEC.entity, SPEC.period, "bloc", F.col(measure).alias("value")), SPEC)


def bloc_answers(spark: SparkSession, sf_dir: str, start: int = SPEC.start, end: int = SPEC.end, score_start: int = 2015) -> DataFrame:
    """The dashboard's nine questions for every bloc in one table: which member leads or lags on growth, investment, trade,
    jobs, debt, the 2020 shock and outlook, and how much the bloc's own output changed."""
    panel = _panel(spark, sf_dir)
    figures = pn.member_figures(_bloc_panel(spark, sf_dir).where(F.col(SPEC.period).between(start, end)), spec=SPEC)
    for question, weights in (("investors", sc.INVESTOR_WEIGHTS), ("potential", sc.GROWTH_WEIGHTS)):
        score = sc.unranked_score(panel, weights, score_start, end, spec=SPEC)
        figures = figures.join(score.select(SPEC.entity, F.col("score").alias(question)), SPEC.entity, "left")
    names = Tables(spark, sf_dir).economies.select(F.col("code").alias(SPEC.entity), F.col("name").alias(SPEC.entity_name))
    columns = ["bloc", "question", SPEC.entity, SPEC.entity_name, "value"]
    change = bloc_growth(spark, sf_dir, start=start, end=end).where("pct_change is not null").select(
        "bloc", F.lit("gdp_change").alias("question"), F.col("pct_change").alias("value"))
    return pn.leading_members(figures, spec=SPEC).join(names, SPEC.entity, "left").select(*columns).unionByName(
        change, allowMissingColumns=True)


def growth_contribution(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd",
                        start: int = SPEC.start, end: int = SPEC.end) -> DataFrame:
    """Each bloc member's part in the bloc's change of a measure between two years, with the
    bloc's overall growth: which members drove the bloc's expansion."""
    b = _bloc_panel(spark, sf_dir)
    vals = b.where(present(measure, SPEC)).select(SPEC.entity, SPEC.period, "bloc", F.col(measure).alias("value"))
    return pn.growth_contribution(vals, start, end, SPEC)


def growth_ranking(spark: SparkSession, sf_dir: str, rate: str = "gdp_growth_pct",
                   start: int = 2000, end: int = 2024) -> DataFrame:
    """Economies ranked by mean growth rate over a year range."""
    return pn.growth_ranking(_values(spark, sf_dir, rate, start, end), SPEC)


def cumulative_ranking(spark: SparkSession, sf_dir: str, measure: str = "fdi_inflows_usd",
                       start: int = 2000, end: int = 2024, k: int = 10) -> DataFrame:
    """Top k economies by a flow summed over a year range."""
    return pn.cumulative_ranking(_values(spark, sf_dir, measure, start, end), k, SPEC)


def latest_ranking(spark: SparkSession, sf_dir: str, measure: str = "unemployment_pct",
                   as_of: int = 2024, ascending: bool = True) -> DataFrame:
    """Economies ranked by their latest known value up to `as_of`."""
    return pn.latest_ranking(_values(spark, sf_dir, measure, None, as_of), ascending, SPEC)


def trade_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exports minus imports per economy and year, labelled and ranked within the year."""
    return pn.trade_balance(_panel(spark, sf_dir, by_entity=False), SPEC)


def deficit_persistence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Years observed, years in deficit and the longest run of deficit years."""
    return pn.deficit_persistence(_panel(spark, sf_dir), SPEC)


def decline_from_peak(spark: SparkSession, sf_dir: str, measure: str = "fdi_inflows_usd") -> DataFrame:
    """Peak, latest value and the fall between them."""
    return pn.decline_from_peak(_values(spark, sf_dir, measure), SPEC)


def shock_impact(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd", shock: int = 2020) -> DataFrame:
    """Values around a shock year, with the drop and the rebound."""
    return pn.shock_impact(_values(spark, sf_dir, measure), shock, SPEC)


def kpi_scorecard(spark: SparkSession, sf_dir: str, start: int = 2000, end: int = 2024) -> DataFrame:
    """Per economy and KPI: mean, stability and rank, with no combined score."""
    p = _panel(spark, sf_dir, by_entity=False).where(F.col(SPEC.period).between(start, end))
    return pn.kpi_scorecard(p, KPI_DIRECTIONS, SPEC)


def latest_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each economy's latest value of every measure, for headline cards."""
    return pn.latest_values(_panel(spark, sf_dir, by_entity=False), SPEC)


def yearly_ranks(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd") -> DataFrame:
    """Countries ranked per year by a measure, with places moved since the year before."""
    t = Tables(spark, sf_dir)
    countries = t.economies.where(F.col("kind") == "country").select(F.col("code").alias(SPEC.entity))
    p = pn.distinct_panel(t.panel_published, SPEC).join(countries, SPEC.entity, "left_semi")
    return pn.yearly_ranks(pn.values_of(p, measure, SPEC), SPEC)


def rolling_mean(spark: SparkSession, sf_dir: str, measure: str = "gdp_growth_pct", years: int = 3) -> DataFrame:
    """Trailing three-year mean over calendar years."""
    return pn.rolling_mean(_values(spark, sf_dir, measure), years, SPEC)


def rebased_index(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd", base: int = 2010) -> DataFrame:
    """Each economy's measure indexed to base year = 100."""
    return pn.rebased_index(_values(spark, sf_dir, measure), base, SPEC)


def cagr(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd", start: int = 2000, end: int = 2024) -> DataFrame:
    """Compound annual growth between first and last observed years in range."""
    return pn.cagr(_values(spark, sf_dir, measure, start, end), SPEC)


def gap_interpolation(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd") -> DataFrame:
    """Interior missing years filled by straight-line interpolation."""
    return pn.gap_interpolation(_values(spark, sf_dir, measure), SPEC)


def trend_slope(spark: SparkSession, sf_dir: str, measure: str = "life_expectancy",
                start: int = 2000, end: int = 2024) -> DataFrame:
    """Least-squares trend line of a measure on year per economy."""
    return pn.trend_slope(_values(spark, sf_dir, measure, start, end), 3, SPEC)


def trend_forecast(spark: SparkSession, sf_dir: str, measure: str = "gdp_usd",
                   start: int = 2000, end: int = 2024) -> DataFrame:
    """Log-linear output trend, its growth rate and a two-year projection."""
    return pn.trend_forecast(_values(spark, sf_dir, measure, start, end), (2025, 2026), 3, SPEC)


def value_outliers(spark: SparkSession, sf_dir: str, threshold: float = 5.0) -> DataFrame:
    """Values far from their measure-year median by a robust (MAD) score."""
    return pn.value_outliers(_panel(spark, sf_dir, by_entity=False), threshold, SPEC)


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per measure and year."""
    return pn.approx_quantiles(_panel(spark, sf_dir, by_entity=False), SPEC)
