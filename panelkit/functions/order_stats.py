"""Exact ranks and medians that never send a whole group to one task.

A window ordered over a whole group (every economy, or every economy of a year) runs in a
single task. Here ties are first collapsed to one row per distinct value with its count (a
partially aggregated shuffle). The distinct values are then range-partitioned by group and value,
and each range's rows are counted. A row's position is the total count of the group's lower ranges
plus a window inside its own range. Equal values are one row, so a hot value cannot overload a
range, and the result is exact.

Sums of doubles can differ between two evaluations, because rows arrive in another order, and so can
the sampled ends of the ranges. Both are therefore stored once, and every later step reads the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from panelkit.session import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "ranked-values")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranged(tally: DataFrame, by: list[str], key: str, ranges: int | None) -> DataFrame:
    """The rows, stored, with `_range`: the number of their range in the order of group and key.

    Without a number of ranges, the session's shuffle partitions and adaptive execution fit it to the data.
    """
    order = [*by, key]
    t = tally.repartitionByRange(ranges, *order) if ranges else tally.repartitionByRange(*order)
    return _stored(t.withColumn("_range", F.spark_partition_id()))


def _range_offsets(t: DataFrame, by: list[str], weight: str) -> DataFrame:
    """Per (group, range): `_offset` (weight of the group's lower ranges), `_bw` and `_total`.

    One row per group and range, so the windows here are small.
    """
    per = t.groupBy(*by, "_range").agg(F.sum(weight).alias("_bw"))
    below = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumns({"_offset": F.coalesce(F.sum("_bw").over(below), F.lit(0)),
                            "_total": F.sum("_bw").over(Window.partitionBy(*by))})


def rows_before(tally: DataFrame, by: Sequence[str], key: str, weight: str,
                buckets: int | None = None) -> DataFrame:
    """Add `_before` (total weight of smaller keys in the group) and `_total` (the group's weight).

    `tally` must hold one row per distinct (by, key) with NULL-free keys.
    """
    by = list(by)
    t = _ranged(tally, by, key, buckets)
    per = _range_offsets(t, by, weight)
    inside = Window.partitionBy(*by, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (t.join(per.drop("_bw"), [*by, "_range"])
             .withColumn("_before", F.col("_local") + F.col("_offset"))
             .drop("_local", "_offset", "_range"))


def competition_ranks(df: DataFrame, value: str, by: Sequence[str] = (), desc: str | None = "rank",
                      asc: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add SQL rank() in descending order (`desc`) and/or ascending order (`asc`) of `value`.

    Both come from one pass: with `before` rows smaller, `n` equal and `total` in the group, the
    ascending rank is before + 1 and the descending rank is total − before − n + 1. Rows with a
    NULL value must be removed first.
    """
    by = list(by)
    df = _stored(df)
    tally = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    counted = rows_before(tally, by, value, "_n", buckets)
    cols = [*by, value]
    if desc:
        cols.append((F.col("_total") - F.col("_before") - F.col("_n") + 1).cast("int").alias(desc))
    if asc:
        cols.append((F.col("_before") + 1).cast("int").alias(asc))
    return df.join(counted.select(*cols), [*by, value])


def competition_rank(df: DataFrame, value: str, by: Sequence[str] = (), ascending: bool = False,
                     name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add `name`: 1 plus the number of rows of the same `by` group with a strictly better value.

    Ties share a rank, as SQL rank() does. Rows with a NULL value must be removed first.
    """
    if ascending:
        return competition_ranks(df, value, by, desc=None, asc=name, buckets=buckets)
    return competition_ranks(df, value, by, desc=name, asc=None, buckets=buckets)


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str = "median",
                 buckets: int | None = None) -> DataFrame:
    """Median of `value` per `by` group; for an even count the mean of the two middle values.

    Only the one or two ranges holding the middle ranks of each group are windowed. Returns one
    row per group with at least one non-NULL value.
    """
    by = list(by)
    if not by:
        raise ValueError("exact_median needs at least one grouping column")
    tally = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    t = _ranged(tally, by, value, buckets)
    per = _range_offsets(t, by, "_n")
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def holds(r):
        return (F.col("_offset") < r) & (r <= F.col("_offset") + F.col("_bw"))

    targets = per.where(holds(lo) | holds(hi)).select(*by, "_range", "_offset",
                                                      lo.alias("_lo"), hi.alias("_hi"))
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    c = t.join(targets, [*by, "_range"]).withColumn(
        "_before", F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))

    def hit(r):
        return (F.col("_before") < F.col(r)) & (F.col(r) <= F.col("_before") + F.col("_n"))

    return (c.where(hit("_lo") | hit("_hi")).groupBy(*by)
             .agg(((F.max(F.when(hit("_lo"), F.col(value))) + F.max(F.when(hit("_hi"), F.col(value)))) / 2)
                  .alias(name)))
