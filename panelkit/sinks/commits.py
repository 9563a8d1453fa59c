"""Results that are stored once: a folder appears whole under its final name, or not at all."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class CommitError(RuntimeError):
    """A written folder could not get its final name."""


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a complete folder to its final name; fails if that is taken."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    s, t = path(source), path(target)
    fs = s.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(t.getParent())
    if fs.exists(t) or not fs.rename(s, t):
        raise CommitError(f"could not commit {source} as {target}")


def store_once(df: DataFrame, path: str) -> DataFrame:
    """The rows stored at `path`; only if there are none yet, `df` is run and its rows stored there.

    A run that stops before the rename leaves nothing at `path`, so the next one starts afresh.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        part = os.path.join(os.path.dirname(path.rstrip("/")), "_unfinished", uuid.uuid4().hex)
        df.write.parquet(part)
        rename(spark, part, path)
    return spark.read.schema(df.schema).parquet(path)
