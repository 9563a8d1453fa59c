"""Bucketed ranks and medians equal their single-window and numpy brute-force versions."""

import random

import numpy as np
from pyspark.sql import Window, functions as F

from panelkit.functions.order_stats import competition_rank, exact_median


def _rows(n, groups, seed):
    rnd = random.Random(seed)
    # Few distinct values, so ties are common; some values repeat across groups.
    return [(i, f"g{rnd.randrange(groups)}", float(rnd.choice([-3, -1, 0, 0, 1, 2, 2, 2, 5, 8]) + rnd.randrange(40) / 4))
            for i in range(n)]


def test_rank_matches_window_rank(spark):
    df = spark.createDataFrame(_rows(3000, 4, 1), "id long, g string, v double").repartition(7)
    got = competition_rank(df, "v", by=["g"], ascending=False, name="r", buckets=8)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    diff = got.select("id", "r").exceptAll(want.select("id", F.col("r").cast("int")))
    assert diff.count() == 0


def test_global_rank_ascending_with_single_group(spark):
    df = spark.createDataFrame(_rows(500, 1, 2), "id long, g string, v double")
    got = {r.id: r.r for r in competition_rank(df, "v", ascending=True, name="r", buckets=16).collect()}
    vals = {r.id: r.v for r in df.collect()}
    for i, v in vals.items():
        assert got[i] == 1 + sum(1 for w in vals.values() if w < v)


def test_rank_of_all_equal_values(spark):
    df = spark.createDataFrame([(i, "a", 7.0) for i in range(50)], "id long, g string, v double")
    assert {r.r for r in competition_rank(df, "v", name="r").collect()} == {1}


def test_exact_median_matches_numpy(spark):
    rows = _rows(2001, 5, 3) + [(9000, "solo", 4.0), (9001, "pair", 1.0), (9002, "pair", 4.0)]
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(5)
    got = {r.g: r.m for r in exact_median(df, "v", ["g"], "m", buckets=8).collect()}
    for g in {r[1] for r in rows}:
        assert np.isclose(got[g], np.median([r[2] for r in rows if r[1] == g]))
    assert got["pair"] == 2.5 and got["solo"] == 4.0
