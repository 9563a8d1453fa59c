"""Shared plumbing of the jobs: logging, staging writes and small checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import scratch_dir

log = logging.getLogger("panelkit")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def materialise(spark: SparkSession, df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This runs the plan once and cuts its lineage, so later actions read files instead of
    recomputing, and a lost executor never forces the work to be redone from the inputs.
    """
    path = path or scratch_dir(spark, purpose)
    write_parquet(df, path)
    return spark.read.parquet(path)
