"""Size checks before broadcasting a join side or reading a table on the driver."""

import pytest

from panelkit.functions.bounds import at_most, broadcast_if_small, small_rows


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_at_most_counts_up_to_the_bound(spark):
    df = spark.range(10)
    assert at_most(df, 10)
    assert not at_most(df, 9)
    assert at_most(spark.range(0), 0)


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    assert _hinted(broadcast_if_small(small, 5))
    assert not _hinted(broadcast_if_small(spark.range(6), 5))
    # The join result is the same either way.
    big = spark.range(100)
    hinted = big.join(broadcast_if_small(small, 5), "id", "left_semi")
    plain = big.join(broadcast_if_small(small, 4), "id", "left_semi")
    assert sorted(r.id for r in hinted.collect()) == sorted(r.id for r in plain.collect()) == [0, 1, 2, 3, 4]


def test_small_rows_refuses_a_large_table(spark):
    assert len(small_rows(spark.range(3), "t", max_rows=3)) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        small_rows(spark.range(3), "t", max_rows=2)
