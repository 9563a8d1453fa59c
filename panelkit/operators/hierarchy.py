"""The economy hierarchy: transitive ancestors and roll-ups over leaf descendants.

The closure is built breadth-first, one parent step per iteration, each step a join of the
current frontier with the parent links. Every frontier is checkpointed to the shared
checkpoint folder, so lineage stays short however deep the hierarchy is and a lost executor
only repeats the current step. The loop runs once per level of depth, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelkit.functions.columns import present
from panelkit.session import checkpoint_root
from panelkit.spec import DEFAULT_SPEC, PanelSpec


def ancestor_closure(economies: DataFrame) -> DataFrame:
    """(code, ancestor_code, depth) for every ancestor reached by following parent links.

    A chain ends at a NULL parent or at a parent that is not an economy (that code is still
    listed); a chain that comes back to an economy already on it stops before the repeat.
    """
    checkpoint_root(economies.sparkSession)
    links = economies.select(F.col("code").alias("_via"), F.col("parent_code").alias("_next"))
    frontier = (economies.where(F.col("parent_code").isNotNull() & (F.col("parent_code") != F.col("code")))
                .select("code", F.col("parent_code").alias("ancestor_code"), F.lit(1).alias("depth"),
                        F.array("code", "parent_code").alias("_path"))).checkpoint()
    levels = [frontier]
    while True:  # ends, because no path repeats an economy
        step = (frontier.join(links, frontier.ancestor_code == links._via)
                .where(F.col("_next").isNotNull() & ~F.array_contains("_path", F.col("_next")))
                .select("code", F.col("_next").alias("ancestor_code"), (F.col("depth") + 1).alias("depth"),
                        F.array_append("_path", F.col("_next")).alias("_path"))).checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("code", "ancestor_code", F.col("depth").cast("int").alias("depth"))


def home_countries(economies: DataFrame, closure: DataFrame) -> DataFrame:
    """For each economy in or below a country: that country's code, region, bloc and income group.

    A country is its own home; any other economy's is its nearest ancestor of that kind.
    """
    countries = economies.where("kind = 'country'").select(
        F.col("code").alias("home_country"), F.col("parent_code").alias("region"), "bloc", "income_group")
    itself = economies.select("code", F.col("code").alias("home_country"), F.lit(0).alias("depth"))
    up = itself.unionByName(closure.withColumnRenamed("ancestor_code", "home_country"))
    nearest = up.join(countries.select("home_country"), "home_country", "left_semi").groupBy("code").agg(
        F.min_by("home_country", "depth").alias("home_country"))
    return nearest.join(countries, "home_country").select("code", *countries.columns)


def leaves(economies: DataFrame) -> DataFrame:
    """Economies that no economy names as its parent."""
    parents = economies.where(F.col("parent_code").isNotNull()).select(F.col("parent_code").alias("code"))
    return economies.select("code").join(parents.distinct(), "code", "left_anti")


def hierarchy_rollup(panel: DataFrame, economies: DataFrame, closure: DataFrame,
                     measures: tuple[str, ...] = ("gdp_usd", "population"),
                     spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """For every economy with descendants: per period and measure, the sum of its leaf
    descendants' non-missing values and how many contributed.

    Large ancestors (the world aggregate covers every leaf) are plain hash aggregations with
    map-side partial sums, so no ancestor's leaves are ever gathered in one task.
    """
    e, y = spec.entity, spec.period
    pairs = (closure.join(leaves(economies), "code", "left_semi")
             .join(economies.select(F.col("code").alias("ancestor_code")), "ancestor_code", "left_semi")
             .select(F.col("code").alias(e), "ancestor_code"))
    vals = None
    for m in measures:
        v = panel.where(present(m, spec)).select(e, y, F.lit(m).alias("measure"), F.col(m).alias("value"))
        vals = v if vals is None else vals.unionByName(v)
    joined = vals.join(pairs, e)
    return joined.groupBy(F.col("ancestor_code").alias("code"), y, "measure").agg(
        F.sum("value").alias("leaf_sum"), F.count(F.lit(1)).alias("leaves"))
