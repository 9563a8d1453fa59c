"""Jobs over the landed long table: building the wide panel, validation and long-table reports.

Each job takes a session and the folder that holds the stored tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from panelkit.functions.columns import is_number
from panelkit.operators import observations as ob
from panelkit.operators.reshape import measure_pairs, pivot_first, wide_from_usable
from panelkit.plans.common import log, materialise
from panelkit.sources.tables import Tables
from panelkit.spec import DEFAULT_SPEC, PanelSpec


def wide_panel(tables: Tables, spec: PanelSpec = DEFAULT_SPEC, fill: float | None = 0.0,
               audit: Observation | None = None) -> DataFrame:
    """The wide panel from the long table, as a lazy plan (not written)."""
    obs = tables.observations
    if audit is not None:
        obs = obs.observe(audit, F.count(F.lit(1)).alias("rows_before"),
                          F.count(F.when(is_number("value"), 1)).alias("rows_after"))
    rows = ob.usable(obs, tables.indicators, spec, wide_only=True)
    return wide_from_usable(rows, measure_pairs(tables.indicators), tables.economies, spec, fill=fill)


def build_wide_panel_report(spark: SparkSession, sf_dir: str, spec: PanelSpec = DEFAULT_SPEC,
                            out: str | None = None) -> tuple[DataFrame, dict]:
    """Build and write the wide panel; return it read back with the build report.

    The report holds the null-drop audit (stored rows before and after dropping NULL and NaN
    values) and the measures that had no usable value anywhere, gathered during the write
    itself rather than by extra passes over the input.
    """
    t = Tables(spark, sf_dir)
    audit = Observation("null_drop_audit")
    obs = t.observations.observe(audit, F.count(F.lit(1)).alias("rows_before"),
                                 F.count(F.when(is_number("value"), 1)).alias("rows_after"))
    rows = ob.usable(obs, t.indicators, spec, wide_only=True)
    pairs = measure_pairs(t.indicators)
    cells = Observation("filled_cells")
    wide = pivot_first(rows, [spec.entity, spec.period], "indicator_code", "value",
                       ob.first_order(), pairs)
    wide = wide.observe(cells, F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(c)).alias(c) for _, c in pairs])
    wide = wide_from_usable_pivoted(wide, t.economies, spec)
    result = materialise(spark, wide, "wide_panel", out)
    a = audit.get
    c = cells.get
    report = {
        "rows_before": a.get("rows_before", 0),
        "rows_after": a.get("rows_after", 0),
        "removed": a.get("rows_before", 0) - a.get("rows_after", 0),
        "wide_rows": c.get("_rows", 0),
        "missing_measures": [m for m in spec.measures if c.get(m, 0) == 0],
    }
    log.info("wide panel built: %s", report)
    return result, report


def wide_from_usable_pivoted(wide: DataFrame, economies: DataFrame, spec: PanelSpec) -> DataFrame:
    from panelkit.operators.reshape import attach_names, complete_columns, conform_schema, fill_numeric_nulls

    wide = complete_columns(wide, spec.measures, 0.0)
    wide = fill_numeric_nulls(wide, 0.0, columns=list(spec.measures))
    wide = attach_names(wide, economies, spec)
    return conform_schema(wide, spec.wide_schema())


def build_wide_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per economy and year, 18 measures, first usable value per cell, 0.0 when empty."""
    return build_wide_panel_report(spark, sf_dir)[0]


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The first `n` rows of the wide panel in key order, seven columns (a top-n, not a sample)."""
    spec = DEFAULT_SPEC
    wide = wide_panel(Tables(spark, sf_dir), spec)
    return (wide.orderBy(spec.entity, spec.entity_name, spec.period).limit(n)
                .select(spec.entity, spec.entity_name, spec.period, "gdp_usd", "gdp_growth_pct",
                        "population", "inflation_pct"))


def as_of_panel(spark: SparkSession, sf_dir: str,
                as_of: dt.datetime = dt.datetime(2025, 9, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The wide panel as known at `as_of`: rows loaded by then only, empty cells NULL."""
    t = Tables(spark, sf_dir)
    obs = t.observations.where(F.col("loaded_at") <= F.lit(as_of))
    rows = ob.usable(obs, t.indicators, DEFAULT_SPEC, wide_only=True)
    return wide_from_usable(rows, measure_pairs(t.indicators), t.economies, DEFAULT_SPEC, fill=None)


def latest_vintage_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cell's most recently fetched value, with its fetch time and run."""
    t = Tables(spark, sf_dir)
    return ob.latest_vintage(t.observations, t.indicators)


def revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cell: rows, distinct values, runs, first and latest value and their spread."""
    t = Tables(spark, sf_dir)
    return ob.revision_history(t.observations, t.indicators)


def series_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per economy and indicator: the series' span and the years missing inside it."""
    t = Tables(spark, sf_dir)
    return ob.series_gaps(t.observations, t.indicators)


def coverage_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per wide measure and year: economies reporting anything and reporting a usable value."""
    t = Tables(spark, sf_dir)
    return ob.coverage_matrix(t.observations, t.indicators)


def null_drop_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored indicator code: rows before and after dropping NULL and NaN values."""
    return ob.null_drop_audit(Tables(spark, sf_dir).observations)


def missing_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wide measures with no usable value anywhere (their columns will be all zeros)."""
    t = Tables(spark, sf_dir)
    return ob.missing_indicators(t.observations, t.indicators)


def _validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return ob.validate(t.observations, t.economies, t.indicators)


def clean_observations(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Write the conformed long table and return it read back."""
    return materialise(spark, ob.clean_rows(_validated(spark, sf_dir)), "clean_observations", out)


def quarantine_observations(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Write every row that breaks a rule, with the first rule broken, and return it read back."""
    return materialise(spark, ob.quarantine_rows(_validated(spark, sf_dir)), "quarantine", out)


def select_scope(spark: SparkSession, sf_dir: str, entities: list[str] | None = None,
                 indicators: list[str] | None = None, start: int = 2000, end: int = 2024,
                 bloc: str = "Meridian Five") -> DataFrame:
    """Observations of chosen economies (default: one bloc's members), the wide measures and a
    year range, read from stored data with the year filter pushed into the scan."""
    t = Tables(spark, sf_dir)
    spark_ = t.spark
    if entities is None:
        ents = t.economies.where(F.col("bloc") == bloc).select("code")
    else:
        ents = spark_.createDataFrame([(c,) for c in entities], "code string")
    if indicators is None:
        inds = t.indicators.where(F.col("wide_position").isNotNull()).select("indicator_code")
    else:
        inds = spark_.createDataFrame([(c,) for c in indicators], "indicator_code string")
    return ob.select_scope(t.observations, ents, inds, start, end)


def name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored economy names that differ from the catalog's, with the kind of difference."""
    t = Tables(spark, sf_dir)
    return ob.name_variants(t.observations, t.economies)
