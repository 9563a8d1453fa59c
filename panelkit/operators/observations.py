"""Operators on the landed long table of observations.

The long table is the largest input and one economy may hold a large share of its rows, so
every operator here aggregates with map-side combining before it shuffles, and joins the
catalogs rather than collecting them. The indicator catalog is a fixed list of a few dozen
codes and is broadcast; the economy catalog grows with the data and is joined however the
adaptive planner decides from its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from panelkit.functions.bounds import broadcast_if_small
from panelkit.functions.columns import fetch_order, is_number, norm_code
from panelkit.spec import DEFAULT_SPEC, PanelSpec

RULES = ("missing_code", "unknown_entity", "unknown_indicator", "year_out_of_range", "missing_value")


def distinct_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def indicator_codes(indicators: DataFrame, wide_only: bool = False) -> DataFrame:
    """The catalog's codes with their column names, broadcast when the catalog is small."""
    ind = indicators.where(F.col("wide_position").isNotNull()) if wide_only else indicators
    return broadcast_if_small(ind.select("indicator_code", "column_name", "wide_position"))


def usable(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
           wide_only: bool = False, start: int | None = None, end: int | None = None) -> DataFrame:
    """Observations that can fill a cell, with the code normalised.

    Kept: a non-empty code after trimming and upper-casing, a catalog indicator (only the wide
    table's when `wide_only`), a year in range and a value that is neither NULL nor NaN.
    Copies of a row are not removed here; callers whose result depends on them do that.
    """
    start = spec.start if start is None else start
    end = spec.end if end is None else end
    o = obs.withColumn("country_code", norm_code("country_code"))
    o = o.where((F.col("country_code") != "") & F.col("year").between(start, end) & is_number("value"))
    return o.join(indicator_codes(indicators, wide_only).select("indicator_code"), "indicator_code",
                  "left_semi")


def first_order():
    """Arrival order of a record: earliest fetch first, then the smaller obs_id."""
    return fetch_order()


def last_order():
    """The same order, for the latest record of a cell."""
    return fetch_order()


def validate(obs: DataFrame, economies: DataFrame, indicators: DataFrame,
             spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct obs_id once, with `reason` the first rule it breaks (NULL when none).

    Adds the normalised code, the catalog's name for it and the indicator's column name.
    """
    o = distinct_rows(obs, "obs_id")
    o = o.withColumn("_code", norm_code("country_code"))
    eco = economies.select(F.col("code").alias("_code"), F.col("name").alias("_catalog_name"),
                           F.lit(True).alias("_known_entity"))
    ind = indicator_codes(indicators).select(
        "indicator_code", F.col("column_name").alias("_column_name"), F.lit(True).alias("_known_ind"))
    o = o.join(eco, "_code", "left").join(ind, "indicator_code", "left")
    reason = (
        F.when(F.col("country_code").isNull() | (F.trim("country_code") == ""), "missing_code")
        .when(F.col("_known_entity").isNull(), "unknown_entity")
        .when(F.col("_known_ind").isNull(), "unknown_indicator")
        .when(~F.col("year").between(spec.start, spec.end), "year_out_of_range")
        .when(~is_number("value"), "missing_value")
    )
    return o.withColumn("reason", reason)


def clean_rows(validated: DataFrame) -> DataFrame:
    """The conformed long table from validated rows."""
    return validated.where(F.col("reason").isNull()).select(
        "obs_id", "run_id",
        F.col("_code").alias("country_code"),
        F.col("_catalog_name").alias("country_name"),
        "indicator_code",
        F.col("_column_name").alias("indicator_name"),
        "year", "value", "fetched_at", "loaded_at",
    )


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rows that break a rule, with the first rule broken."""
    return validated.where(F.col("reason").isNotNull()).select("obs_id", "reason")


def select_scope(obs: DataFrame, entities: DataFrame, indicators: DataFrame,
                 start: int, end: int) -> DataFrame:
    """Distinct observations of the chosen entities and indicators within [start, end].

    `entities` has a `code` column, `indicators` an `indicator_code` column. NULL and NaN values
    stay; the code is normalised and every other column is kept as stored.
    """
    o = obs.where(F.col("year").between(start, end)).withColumn("country_code", norm_code("country_code"))
    o = o.join(entities.select(F.col("code").alias("country_code")).distinct(), "country_code", "left_semi")
    o = o.join(broadcast_if_small(indicators.select("indicator_code").distinct()), "indicator_code", "left_semi")
    return distinct_rows(o, "obs_id").select(
        "obs_id", "run_id", "country_code", "country_name", "indicator_code", "indicator_name",
        "year", "value", "fetched_at", "loaded_at")


def null_drop_audit(obs: DataFrame, by: Sequence[str] = ("indicator_code",)) -> DataFrame:
    """Rows before and after dropping NULL and NaN values, per group; zeros and negatives stay."""
    o = distinct_rows(obs, "obs_id")
    return (o.groupBy(*by)
             .agg(F.count(F.lit(1)).alias("rows_before"),
                  F.count(F.when(is_number("value"), 1)).alias("rows_after"))
             .withColumn("removed", F.col("rows_before") - F.col("rows_after")))


def missing_indicators(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Wide-table measures without a single usable observation."""
    seen = usable(obs, indicators, spec, wide_only=True).select("indicator_code").distinct()
    return (indicators.where(F.col("wide_position").isNotNull())
            .join(seen, "indicator_code", "left_anti")
            .select("indicator_code", "column_name", "wide_position"))


def coverage_matrix(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Economies reporting anything and economies reporting a usable value, per measure and year."""
    o = (obs.withColumn("country_code", norm_code("country_code"))
            .where((F.col("country_code") != "") & F.col("year").between(spec.start, spec.end))
            .join(indicator_codes(indicators, wide_only=True).select("indicator_code"),
                  "indicator_code", "left_semi"))
    # Copies of an obs_id are identical rows, so they never change a distinct count.
    per_code = (o.groupBy("indicator_code", "year", "country_code")
                 .agg(F.max(is_number("value").cast("int")).alias("has_value")))
    return (per_code.groupBy("indicator_code", "year")
            .agg(F.count(F.lit(1)).alias("entities_reported"),
                 F.sum("has_value").cast("long").alias("entities_with_value")))


def series_gaps(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Span of each (economy, indicator) series and the years missing inside it."""
    u = usable(obs, indicators, spec)
    years = u.groupBy("country_code", "indicator_code", "year").agg(F.count(F.lit(1)).alias("_n"))
    return (years.groupBy("country_code", "indicator_code")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).cast("int").alias("years_present"))
            .withColumn("missing_inside",
                        (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("int")))


def revision_history(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """How each cell's value changed across fetches."""
    u = distinct_rows(usable(obs, indicators, spec), "obs_id")
    cell = ["country_code", "indicator_code", "year"]
    return (u.groupBy(*cell)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("value").alias("n_values"),
                 F.count_distinct("run_id").alias("n_runs"),
                 F.min_by("value", first_order()).alias("first_value"),
                 F.max_by("value", last_order()).alias("latest_value"),
                 (F.max("value") - F.min("value")).alias("value_range")))


def latest_vintage(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every cell's most recently fetched value (latest fetched_at, then largest obs_id)."""
    u = usable(obs, indicators, spec)
    cell = ["country_code", "indicator_code", "year"]
    u = u.withColumn("_order", last_order())
    return u.groupBy(*cell).agg(*[F.max_by(c, "_order").alias(c) for c in ("value", "fetched_at", "run_id")])


def first_values(obs: DataFrame, indicators: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                 wide_only: bool = False) -> DataFrame:
    """Every cell's first usable value (earliest fetched_at, then smallest obs_id), with its obs_id."""
    u = usable(obs, indicators, spec, wide_only=wide_only)
    cell = ["country_code", "indicator_code", "year"]
    u = u.withColumn("_order", first_order())
    return u.groupBy(*cell).agg(F.min_by("value", "_order").alias("value"), F.min_by("obs_id", "_order").alias("obs_id"))


def name_variants(obs: DataFrame, economies: DataFrame) -> DataFrame:
    """Stored economy names that differ from the catalog name, classified by kind.

    The aggregation runs first, so the Unicode classification only sees one row per distinct
    (code, stored name) pair.
    """
    from panelkit.functions.text import classify_name_variant
    from panelkit.session import ship_package

    ship_package(obs.sparkSession)

    o = distinct_rows(obs, "obs_id").withColumn("country_code", norm_code("country_code"))
    eco = economies.select(F.col("code").alias("country_code"), F.col("name").alias("catalog_name"))
    variants = (o.where(F.col("country_code") != "")
                 .groupBy("country_code", F.col("country_name").alias("variant"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    v = variants.join(eco, "country_code")
    v = v.where(~F.col("variant").eqNullSafe(F.col("catalog_name")))
    return v.withColumn("kind", classify_name_variant("variant", "catalog_name")).select(
        "country_code", "variant", "catalog_name", "rows", "kind")
