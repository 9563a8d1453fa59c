"""panelkit: indicator-panel analytics on Spark.

An indicator panel records many measures for many economies over years. panelkit lands
JSON API responses as long observations, pivots them into a fixed-schema wide table,
publishes that table to CSV, catalog tables and JDBC with load checks, and answers
comparative questions (growth, shares, rankings, trade balances, shocks) as composable
DataFrame operations.
"""

from panelkit.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
