"""The panel contract: keys, period column and the ordered measures of the wide table.

Everything that depends on the measure list (the wide schema, the warehouse DDL, the
reporting view) derives from one PanelSpec, so the list is written down exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 measures of the wide table, in column order.
WIDE_MEASURES = (
    "gdp_usd", "gdp_per_capita", "gdp_growth_pct", "population", "population_growth_pct",
    "life_expectancy", "inflation_pct", "unemployment_pct", "exports_usd", "imports_usd",
    "trade_pct_gdp", "debt_pct_gdp", "govt_expenditure_pct_gdp", "fdi_inflows_usd",
    "co2_per_capita", "literacy_rate", "internet_users_pct", "health_expenditure_pct_gdp",
)

# The 14 measures of the reporting view, in view field order (fields 3 to 16).
VIEW_MEASURES = (
    "gdp_usd", "gdp_per_capita", "gdp_growth_pct", "population", "life_expectancy",
    "inflation_pct", "unemployment_pct", "exports_usd", "imports_usd", "trade_pct_gdp",
    "fdi_inflows_usd", "debt_pct_gdp", "internet_users_pct", "health_expenditure_pct_gdp",
)

# Rates for which a stored 0 is a real value; in every other measure the published table
# uses 0 as filler for a missing value.
ZERO_IS_REAL = ("gdp_growth_pct", "population_growth_pct", "inflation_pct")

# Default years of the panel, inclusive.
START_YEAR = 2000
END_YEAR = 2024


@dataclass(frozen=True)
class PanelSpec:
    """Names and order of the panel's columns.

    `measures` fixes the wide table's column order; `zero_is_real` lists the measures in
    which 0 is a genuine value rather than the filler the published table uses.
    """

    entity: str = "country_code"
    entity_name: str = "country_name"
    period: str = "year"
    measures: tuple[str, ...] = WIDE_MEASURES
    view_measures: tuple[str, ...] = VIEW_MEASURES
    zero_is_real: tuple[str, ...] = ZERO_IS_REAL
    load_time: str = "load_date"
    start: int = START_YEAR
    end: int = END_YEAR
    code_length: int = 20
    name_length: int = 200
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def keys(self) -> tuple[str, str, str]:
        return (self.entity, self.entity_name, self.period)

    @property
    def wide_columns(self) -> tuple[str, ...]:
        return self.keys + self.measures

    def wide_schema(self) -> T.StructType:
        """The 21-column wide table: three keys, then the measures as doubles."""
        return T.StructType(
            [
                T.StructField(self.entity, T.StringType()),
                T.StructField(self.entity_name, T.StringType()),
                T.StructField(self.period, T.IntegerType()),
            ]
            + [T.StructField(m, T.DoubleType()) for m in self.measures]
        )

    def table_schema(self) -> T.StructType:
        """The 22-column warehouse table: the wide table plus its load time."""
        return T.StructType(
            list(self.wide_schema().fields) + [T.StructField(self.load_time, T.TimestampType())]
        )

    def table_ddl_columns(self) -> str:
        """Column list for CREATE TABLE, with the load time defaulting to the insert time."""
        cols = [f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.wide_schema().fields]
        cols.append(f"`{self.load_time}` TIMESTAMP DEFAULT current_timestamp()")
        return ", ".join(cols)


DEFAULT_SPEC = PanelSpec()
