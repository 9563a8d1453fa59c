"""Readers for the stored tables of a panel deployment.

Every table is one Parquet dataset under a folder given by the caller; reads are lazy, so
Catalyst pushes filters and column pruning into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("economies", "indicators", "observations", "api_responses", "panel_published",
          "revisions", "view_exports")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder `base`."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
