"""Jobs over the catalogs and whole-table sketches: the hierarchy, the request grid,
approximate distinct counts, heavy economies and the composite dashboard scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelkit.functions.bounds import small_rows
from panelkit.functions.columns import norm_code
from panelkit.operators import hierarchy as hi
from panelkit.operators import observations as ob
from panelkit.operators import panel as pn
from panelkit.operators import scores as sc
from panelkit.sources import api
from panelkit.sources.tables import Tables
from panelkit.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def ancestor_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ancestor of every economy, with its distance."""
    return hi.ancestor_closure(Tables(spark, sf_dir).economies)


def hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """GDP and population summed over each economy's leaf descendants, per year."""
    t = Tables(spark, sf_dir)
    closure = hi.ancestor_closure(t.economies)
    return hi.hierarchy_rollup(pn.distinct_panel(t.panel_published, SPEC), t.economies, closure, spec=SPEC)


def request_grid(spark: SparkSession, sf_dir: str, kind: str = "country", start: int = 2000, end: int = 2024,
                 url_template: str = api.URL_TEMPLATE) -> DataFrame:
    """One API request per country and wide indicator, with its years and URL."""
    t = Tables(spark, sf_dir)
    wide = t.indicators.where(F.col("wide_position").isNotNull()).select("indicator_code", "wide_position")
    codes = [r.indicator_code for r in sorted(small_rows(wide, "indicator catalog"), key=lambda r: r.wide_position)]
    return api.request_grid(t.economies.where(F.col("kind") == kind), codes, start, end, url_template)


def approx_distinct_entities(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per indicator, an estimate of the economies with usable data (HyperLogLog++, relative
    standard deviation `rsd`; the sketches merge map-side, so no code list is ever shuffled)."""
    t = Tables(spark, sf_dir)
    u = ob.usable(t.observations, t.indicators, SPEC)
    return u.groupBy("indicator_code").agg(F.approx_count_distinct("country_code", rsd).alias("entities"))


def approx_heavy_codes(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Economies holding at least `share` of the distinct landed observations, with counts.

    The counts are exact (distinct obs_id per normalised code, NULL and empty codes as '');
    exact counts meet any error bound an estimate would, at the price of one shuffle by
    (code, obs_id) that partial aggregation keeps close to the distinct row count.
    """
    obs = Tables(spark, sf_dir).observations
    code = F.coalesce(norm_code("country_code"), F.lit(""))
    per = (obs.select(code.alias("country_code"), "obs_id").distinct()
              .groupBy("country_code").agg(F.count(F.lit(1)).alias("rows")))
    total = per.agg(F.sum("rows").alias("n")).first().n or 0
    return per.where(F.col("rows") >= F.lit(share * total))


def growth_potential_score(spark: SparkSession, sf_dir: str, start: int = 2015, end: int = 2024) -> DataFrame:
    """Composite growth-potential score per economy over recent years (this library's formula)."""
    p = pn.distinct_panel(Tables(spark, sf_dir).panel_published, SPEC)
    return sc.composite_score(p, sc.GROWTH_WEIGHTS, start, end, spec=SPEC)


def investor_attractiveness(spark: SparkSession, sf_dir: str, start: int = 2015, end: int = 2024) -> DataFrame:
    """Economies ranked by a composite attractiveness score; rank 1 is the most attractive."""
    p = pn.distinct_panel(Tables(spark, sf_dir).panel_published, SPEC)
    scored = sc.composite_score(p, sc.INVESTOR_WEIGHTS, start, end, spec=SPEC)
    return scored.withColumn("most_attractive", F.col("rank") == 1)
