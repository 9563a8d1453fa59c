"""Column expressions shared by the operators: normalisation, usability and missing rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from panelkit.spec import DEFAULT_SPEC, PanelSpec


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Entity codes compare trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def is_number(c: str | Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def present(measure: str, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """True where the published table holds a real value of `measure`.

    The published table writes missing values as 0, so 0 counts as missing except in the
    rates where 0 is a genuine figure.
    """
    c = F.col(measure)
    cond = c.isNotNull()
    if measure not in spec.zero_is_real:
        cond = cond & (c != 0)
    return cond


def measure_value(measure: str, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """The measure with missing values (NULL, and filler zeros) turned into NULL."""
    return F.when(present(measure, spec), F.col(measure))


def fetch_order(at: str | Column = "fetched_at", number: str | Column = "obs_id") -> Column:
    """One number that orders records by fetch time, then by their own number (neither is negative).

    Aggregations keep the least key of each cell. Unlike a struct, a fixed-width number can be updated in place, so Spark
    aggregates by hash and doesn't sort the rows.
    """
    micros = F.unix_micros(col(at)).cast("decimal(17,0)")
    return micros * F.lit(Decimal(10**19)) + col(number).cast("decimal(19,0)")
