"""A keyed table maintained by micro-batch upserts, stored as a log of batch folders.

Each micro-batch writes the keys it changed and their new rows into folders named after its
batch id, replacing those folders if the batch is replayed after a failure, so a restart
never applies a batch twice. Readers take, per key, the rows of the latest batch that touched
it. Every `compact_every` batches the committed batches are folded into a snapshot, so
readers scan the latest complete snapshot and only the batch folders after it. Nothing here
needs a table format beyond Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Keys whose latest batch one task looks up.
KEYS_PER_TASK = 250_000


class UpsertLog:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                 compact_every: int = 50):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        key_fields = [f for f in schema.fields if f.name in self.keys]
        self.key_schema = T.StructType(key_fields)

    def write(self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Replace the rows of the touched keys (default: the keys of `rows`).

        Batch `batch_id` only runs once every earlier batch is committed, so those can be
        folded into a snapshot first; a replay of this batch never changes the snapshot.
        """
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id - 1)
        rows_dir = os.path.join(self.path, "rows", f"batch_id={batch_id}")
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(rows_dir)
        if touched is None:
            touched = self.spark.read.schema(self.schema).parquet(rows_dir).select(*self.keys).distinct()
        touched.select(*self.keys).write.mode("overwrite").parquet(
            os.path.join(self.path, "keys", f"batch_id={batch_id}"))

    def _with_batch(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        base = os.path.join(self.path, part)
        return self.spark.read.schema(self._with_batch(schema)).option("basePath", base).parquet(base)

    def _fs(self):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def snapshot_id(self) -> int | None:
        """The last batch folded into the latest complete snapshot, or None."""
        jvm = self.spark._jvm
        fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "snapshot"))
        if not fs.exists(root):
            return None
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("upto=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "rows/_SUCCESS")):
                done.append(int(name[len("upto="):]))
        return max(done) if done else None

    def _parts(self, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
        """(keys, rows), both with the batch id that wrote them, as of batch `upto` (default:
        the latest): the latest snapshot at or before it and the batch folders after it."""
        snap = self.snapshot_id()
        if snap is not None and upto is not None and snap > upto:
            snap = None
        keys, rows = self._read("keys", self.key_schema), self._read("rows", self.schema)
        if upto is not None:
            keys, rows = keys.where(F.col("batch_id") <= upto), rows.where(F.col("batch_id") <= upto)
        if snap is not None:
            base = os.path.join(self.path, "snapshot", f"upto={snap}")
            keys = self.spark.read.schema(self._with_batch(self.key_schema)).parquet(
                os.path.join(base, "keys")).unionByName(keys.where(F.col("batch_id") > snap))
            rows = self.spark.read.schema(self._with_batch(self.schema)).parquet(
                os.path.join(base, "rows")).unionByName(rows.where(F.col("batch_id") > snap))
        return keys, rows

    def _current(self, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
        keys, rows = self._parts(upto)
        # Few keys repeat, so combining them per split would hold most of them; they are dealt to small tasks first.
        keys = keys.repartition(keys.count() // KEYS_PER_TASK + 1, *self.keys)
        latest = keys.groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return latest, rows.join(latest, [*self.keys, "batch_id"], "left_semi")

    def compact(self, upto: int) -> None:
        """Fold batches up to `upto` into a snapshot; the batch folders stay where they are."""
        snap = self.snapshot_id()
        if snap is not None and snap >= upto:
            return
        latest, rows = self._current(upto)
        base = os.path.join(self.path, "snapshot", f"upto={upto}")
        latest.write.mode("overwrite").parquet(os.path.join(base, "keys"))
        # The rows are written last: their _SUCCESS marks the snapshot complete.
        rows.write.mode("overwrite").parquet(os.path.join(base, "rows"))

    def touched_keys(self) -> DataFrame:
        """Every key any batch touched, with the latest batch that touched it."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """The current rows: for each key, those written by the latest batch touching it."""
        return self._current()[1].drop("batch_id")

    def exists(self) -> bool:
        return os.path.exists(os.path.join(self.path, "keys")) if "://" not in self.path else True


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "update",
                  name: str | None = None) -> None:
    """Process everything the source holds now, then stop; a rerun with the same checkpoint
    resumes after the last committed micro-batch."""

    w = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def staged(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> Iterator[DataFrame]:
    """The micro-batch written once under `folder` and read back.

    A batch function that uses its input several times would otherwise run the stateful plan
    (source read and state-store update) once per use. The staged copy is replaced when a
    batch is replayed and deleted once the batch's writes are done.
    """
    path = os.path.join(folder, f"batch_id={batch_id}")
    df.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
