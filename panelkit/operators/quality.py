"""Checks on stored tables: schema conformance, repeated and conflicting rows, reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from panelkit.spec import DEFAULT_SPEC, PanelSpec


def schema_report(spark: SparkSession, found: T.StructType, contract: T.StructType) -> DataFrame:
    """One row per column in either schema: expected and found type, and a status."""
    exp = {f.name: f.dataType.simpleString() for f in contract.fields}
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for name in list(exp) + [n for n in got if n not in exp]:
        e, g = exp.get(name), got.get(name)
        status = "missing" if g is None else "extra" if e is None else "ok" if e == g else "wrong_type"
        rows.append((name, e, g, status))
    return spark.createDataFrame(rows, "column_name string, expected_type string, found_type string, status string")


def duplicate_audit(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """rows, distinct_keys, extra_copies and conflicting_keys (keys whose rows differ anywhere).

    Whole rows are grouped first, so a key's copies collapse map-side before the key shuffle;
    grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    key = list(key)
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        F.count(F.when(F.col("_variants") > 1, 1)).alias("conflicting_keys"))


def load_reconcile(expected_rows: DataFrame, stored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Expected and stored row counts, whether they match, and keys stored more than once.

    Both sides feed one global aggregate, so no side is collected or cross joined.
    """
    keys = [spec.entity, spec.period]
    e = expected_rows.select(F.lit(1).alias("_e"), F.lit(0).alias("_a"), F.lit(0).alias("_d"))
    s = stored.groupBy(*keys).count().select(
        F.lit(0).alias("_e"), F.col("count").alias("_a"), (F.col("count") > 1).cast("int").alias("_d"))
    agg = e.unionByName(s).agg(
        F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("actual"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("duplicate_keys"))
    return agg.select("expected", "actual", (F.col("expected") == F.col("actual")).alias("matches"),
                      "duplicate_keys", (F.col("expected") == 0).alias("empty_input"))
