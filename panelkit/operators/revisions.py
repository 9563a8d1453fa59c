"""Cell-level merges: applying the revision feed, and comparing two vintages of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelkit.functions.bounds import broadcast_if_small
from panelkit.functions.columns import norm_code
from panelkit.spec import DEFAULT_SPEC, PanelSpec

CELL = ["country_code", "indicator_code", "year"]


def deciding_revisions(revisions: DataFrame, indicators: DataFrame | None = None,
                       normalise: bool = True, spec: PanelSpec = DEFAULT_SPEC,
                       wide_only: bool = False) -> DataFrame:
    """Per cell, the revision with the latest valid_from, then the largest revision_id.

    Repeated deliveries are identical rows and cannot change a max_by, so no de-duplication
    shuffle is needed. Output: cell, value (NULL for a delete), action, valid_from, revision_id
    and `sets`, true when the revision sets a value.
    """
    r = revisions
    if normalise:
        r = r.withColumn("country_code", norm_code("country_code"))
    if indicators is not None:
        ind = indicators.where(F.col("wide_position").isNotNull()) if wide_only else indicators
        r = (r.where(F.col("year").between(spec.start, spec.end))
              .join(broadcast_if_small(ind.select("indicator_code")), "indicator_code", "left_semi"))
    order = F.struct("valid_from", "revision_id")
    best = F.max_by(F.struct("value", "action", "valid_from", "revision_id"), order)
    d = r.groupBy(*CELL).agg(best.alias("_r"))
    d = d.select(*CELL, "_r.value", "_r.action", "_r.valid_from", "_r.revision_id")
    sets = (F.col("action") == "upsert") & F.col("value").isNotNull()
    return d.withColumn("sets", sets)


def apply_revisions(base: DataFrame, decisions: DataFrame) -> DataFrame:
    """Merge deciding revisions into base cells: a setting revision replaces or adds the cell,
    a delete or NULL upsert removes it, cells without revisions keep their base value."""
    j = base.select(*CELL, F.col("value").alias("_base")).join(
        decisions.select(*CELL, F.col("value").alias("_rev"), "sets"), CELL, "full")
    kept = j.where(F.col("sets").isNull() | F.col("sets"))
    return kept.select(
        *CELL,
        F.when(F.col("sets"), F.col("_rev")).otherwise(F.col("_base")).alias("value"),
        F.when(F.col("sets"), F.lit("revised")).otherwise(F.lit("observed")).alias("origin"))


def vintage_diff(old: DataFrame, new: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cells whose presence or value differs between two wide tables.

    A cell is present on a side when that side has the row and the value is neither NULL nor 0.
    The join is on whole rows, and each joined row is then unfolded into its 18 cells.
    """
    keys = [spec.entity, spec.period]
    o = old.select(*keys, *[F.col(m).alias(f"_o_{m}") for m in spec.measures])
    n = new.select(*keys, *[F.col(m).alias(f"_n_{m}") for m in spec.measures])
    j = o.join(n, keys, "full")

    def side(c):
        return F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.col(c))

    cells = F.array(*[F.struct(F.lit(m).alias("measure"), side(f"_o_{m}").alias("old_value"),
                               side(f"_n_{m}").alias("new_value")) for m in spec.measures])
    x = j.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.*")
    status = (F.when(F.col("old_value").isNull() & F.col("new_value").isNotNull(), "added")
              .when(F.col("old_value").isNotNull() & F.col("new_value").isNull(), "removed")
              .when(F.col("old_value") != F.col("new_value"), "changed"))
    return x.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "measure", "status", "old_value", "new_value")
