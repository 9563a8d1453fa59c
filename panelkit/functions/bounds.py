"""Size checks for the small tables a plan broadcasts or reads on the driver.

A broadcast copies one join side to every executor, and a collect brings rows to the driver;
both are only safe for tables whose size does not grow with the data. These helpers check the
size before doing either, reading at most one row past the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F

# Rows above which a join side is left to the planner (a shuffle join, or a broadcast that
# adaptive execution chooses from measured sizes).
BROADCAST_ROWS = 200_000

# Rows above which a catalog read on the driver is refused: its rows become plan columns
# (one wide-table measure each), and no panel has more than a few hundred measures.
CATALOG_ROWS = 2_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` hinted for broadcast when it has at most `max_rows` rows, else `df` unchanged."""
    return F.broadcast(df) if at_most(df, max_rows) else df


def small_rows(df: DataFrame, what: str, max_rows: int = CATALOG_ROWS) -> list[Row]:
    """The rows of a small table, refusing one with more than `max_rows` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is read on the driver")
    return rows
