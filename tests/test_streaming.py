"""Streaming jobs on hand-built feeds: late and repeated deliveries and a restart give the
batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelkit.operators import revisions as rv
from panelkit.session import scratch_dir
from panelkit.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REV = ("revision_id long, country_code string, indicator_code string, year int, value double, action string, "
       "valid_from timestamp, received_at timestamp, source string")


def _rev(i, code, year, value, action, valid_h, recv_h):
    return (i, code, "A", year, value, action, T0 + dt.timedelta(hours=valid_h), T0 + dt.timedelta(hours=recv_h), "office")


WAVES = [
    [_rev(1, "XAA", 2001, 1.0, "upsert", 1, 1), _rev(2, "XAA", 2001, 2.0, "upsert", 5, 5),
     _rev(3, "XAB", 2001, 3.0, "upsert", 2, 2)],
    # A late revision with an older valid_from, a repeated delivery and a delete.
    [_rev(4, "XAA", 2001, 9.0, "upsert", 3, 30), _rev(2, "XAA", 2001, 2.0, "upsert", 5, 5),
     _rev(5, "XAB", 2001, None, "delete", 4, 4), _rev(6, "XAC", 2002, None, "upsert", 1, 1)],
]


def _run(spark, job):
    work = scratch_dir(spark, "stream_test")
    feed = os.path.join(work, "feed")
    schema = spark.createDataFrame([], REV).schema
    out = None
    for wave in WAVES:
        spark.createDataFrame(wave, REV).coalesce(1).write.mode("append").parquet(feed)
        out = job(jobs.feed_files(spark, feed, schema), os.path.join(work, "job"))
    return out


def test_current_values_after_restart(spark):
    got = _run(spark, lambda feed, work: jobs.revisions_current(spark, feed, work))
    assert [(r.country_code, r.value, r.revision_id) for r in got.collect()] == [("XAA", 2.0, 2)]


def test_counts_do_not_double_count(spark):
    got = _run(spark, lambda feed, work: jobs.revision_counts(spark, feed, work)).orderBy("day").collect()
    # Revision 4 arrives on the second day, 27 hours after it took effect.
    assert [(r.revisions, r.deletes, r.late, r.max_delay_s) for r in got] == [(5, 1, 0, 0), (1, 0, 1, 27 * 3600)]


def test_batch_and_stream_agree(spark):
    feed = spark.createDataFrame([r for w in WAVES for r in w], REV)
    batch = rv.deciding_revisions(feed, normalise=False).where("sets").select("country_code", "value")
    stream = _run(spark, lambda f, work: jobs.revisions_current(spark, f, work)).select("country_code", "value")
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_compacted_upsert_log_reads_like_the_full_log(spark):
    from pyspark.sql import types as T

    from panelkit.streaming.upsert_log import UpsertLog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3)],
        [("b", 4), ("d", 4)],
        [("a", 5)],
        [("e", 6)],
    ]
    work = scratch_dir(spark, "upsert_log_test")
    plain = UpsertLog(spark, os.path.join(work, "plain"), ["k"], schema, compact_every=0)
    packed = UpsertLog(spark, os.path.join(work, "packed"), ["k"], schema, compact_every=2)
    for log in (plain, packed):
        for i, rows in enumerate(batches):
            df = spark.createDataFrame(rows, schema)
            # Batch 3 also touches key "c" and removes its row.
            touched = spark.createDataFrame([(k,) for k, _ in rows] + ([("c",)] if i == 3 else []), "k string")
            log.write(df, i, touched=touched)
        # A replay of the last batch, after a failure, with a different result.
        log.write(spark.createDataFrame([("e", 7)], schema), len(batches) - 1)
    assert plain.snapshot_id() is None
    assert packed.snapshot_id() == 3

    def rows(log):
        return sorted((r.k, r.v) for r in log.read().collect())

    assert rows(plain) == rows(packed) == [("a", 5), ("b", 4), ("d", 4), ("e", 7)]
    assert sorted(r.k for r in packed.touched_keys().collect()) == ["a", "b", "c", "d", "e"]
