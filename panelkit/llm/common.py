"""What the corpus operators share: the definition of a word, stored steps and row identity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelkit.session import scratch_dir

# The ASCII white space that separates words; everything else is part of a word.
SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row, however often the body refers to it.

    Spark copies an expression into each place that refers to it, also into lambdas that run once
    per array element. Going through a one-element array binds the value instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Later steps then see the same rows however often they run, also after a lost executor.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(name: str = "text") -> Column:
    """A 64-bit hash that, with doc_id, identifies a document's row."""
    return F.xxhash64(text_or_empty(name))


def pick_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` whose (doc_id, text) is in `chosen`, once each, as one column `row`.

    `chosen` holds doc_id, _key (`text_key`) and _rows, the number of rows of `docs` that share
    both; its other columns are added to the result. Rows stored twice are told apart by nothing,
    so one of them is returned. The columns of `docs` may have any name.
    """
    more = [c for c in chosen.columns if c not in ("doc_id", "_key", "_rows")]
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    c = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("_key").alias("chosen_key"), "_rows", *more)
    hit = keyed.join(c, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")))
    if not chosen.where("_rows > 1").isEmpty():
        hit = hit.where("_rows = 1").unionByName(hit.where("_rows > 1").dropDuplicates(["id", "key"]))
    return hit.select("row", *more)
