"""Ranks and medians when every evaluation sees the rows in another order."""

import os

import pytest
from pyspark.sql import functions as F

from panelkit.functions.order_stats import competition_rank, exact_median
from panelkit.operators.hierarchy import ancestor_closure


@pytest.fixture
def no_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.set("spark.sql.exchange.reuse", "true")


def _shuffled_means(spark):
    """Means of doubles whose last digits depend on the order of their rows."""
    rows = spark.range(60_000).select((F.col("id") % 2).alias("g"), (F.col("id") % 3001).alias("k"), (F.col("id") * 0.1).alias("v"))
    return rows.repartition(8).orderBy(F.rand()).groupBy("g", "k").agg(F.avg("v").alias("value"))


def test_ranks_keep_every_row(spark, no_reuse):
    ranked = competition_rank(_shuffled_means(spark), "value", by=["g"]).collect()
    assert len(ranked) == 6002
    for g in (0, 1):
        own = sorted((r for r in ranked if r.g == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 3002))
        assert all(a.value > b.value for a, b in zip(own, own[1:]))


def test_medians_do_not_depend_on_order(spark, no_reuse):
    df = spark.range(20_001).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("value")).orderBy(F.rand())
    got = {r.g: r.m for r in exact_median(df, "value", ["g"], "m").collect()}
    assert got == {0: 9999.0, 1: 10000.0, 2: 10001.0}


def test_deep_chains_and_cycles_are_whole(spark):
    chain = [(str(i), str(i + 1) if i < 12 else None) for i in range(13)] + [("a", "b"), ("b", "a")]
    out = {(r.code, r.ancestor_code): r.depth for r in ancestor_closure(spark.createDataFrame(chain, "code string, parent_code string")).collect()}
    assert out == {(str(i), str(j)): j - i for i in range(13) for j in range(i + 1, 13)} | {("a", "b"): 1, ("b", "a"): 1}
