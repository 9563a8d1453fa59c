"""Streaming jobs: continuous landing and upkeep of cell and panel tables from feeds.

Every job takes a streaming DataFrame and a work folder (its checkpoint and its output
table). State lives in Spark's state store and is checkpointed with the query, so a restart
resumes after the last committed micro-batch. Aggregations use order-independent rules
(latest or earliest by an explicit order, sets of distinct rows), so late and repeated
deliveries give the same result as a batch run over the whole table; no watermark drops any
row, as every row must count however late it is.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from panelkit.functions.bounds import broadcast_if_small, small_rows
from panelkit.functions.columns import is_number, norm_code
from panelkit.sources import responses as rs
from panelkit.spec import DEFAULT_SPEC, PanelSpec
from panelkit.streaming.upsert_log import UpsertLog, run_available, staged

CELL = ["country_code", "indicator_code", "year"]


def revisions_current(spark: SparkSession, feed: DataFrame, work: str) -> DataFrame:
    """Current value of every revised cell: the revision with the latest valid_from, then the
    largest revision_id, decides; a delete or NULL upsert leaves the cell absent."""
    best = F.max_by(F.struct("value", "action", "valid_from", "revision_id"), F.struct("valid_from", "revision_id"))
    agg = feed.groupBy(*CELL).agg(best.alias("_r"))
    schema = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("indicator_code", T.StringType()),
                           T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType()),
                           T.StructField("action", T.StringType()), T.StructField("valid_from", T.TimestampType()),
                           T.StructField("revision_id", T.LongType())])
    log = UpsertLog(spark, os.path.join(work, "current"), CELL, schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(df.select(*CELL, "_r.value", "_r.action", "_r.valid_from", "_r.revision_id"), batch_id)

    run_available(agg, batch, os.path.join(work, "checkpoint"))
    cur = log.read()
    return cur.where((F.col("action") == "upsert") & F.col("value").isNotNull()).select(
        *CELL, "value", "valid_from", "revision_id")


def revision_counts(spark: SparkSession, feed: DataFrame, work: str) -> DataFrame:
    """Per source and UTC arrival day: distinct revisions, deletes, late arrivals (more than an
    hour after valid_from) and the largest delay in whole seconds."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("valid_from")) / F.lit(1_000_000))
    agg = (feed.dropDuplicates(["revision_id"])
           .withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")))
           .groupBy("source", "day")
           .agg(F.count(F.lit(1)).alias("revisions"),
                F.count(F.when(F.col("action") == "delete", 1)).alias("deletes"),
                F.count(F.when(F.col("received_at") > F.col("valid_from") + F.expr("INTERVAL 1 HOUR"), 1)).alias("late"),
                F.max(delay).cast("long").alias("max_delay_s")))
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("day", T.DateType()),
                           T.StructField("revisions", T.LongType()), T.StructField("deletes", T.LongType()),
                           T.StructField("late", T.LongType()), T.StructField("max_delay_s", T.LongType())])
    log = UpsertLog(spark, os.path.join(work, "counts"), ["source", "day"], schema)
    run_available(agg, lambda df, b: log.write(df, b), os.path.join(work, "checkpoint"))
    return log.read()


def fetch_monitor(spark: SparkSession, feed: DataFrame, work: str) -> DataFrame:
    """Per run and UTC hour of requested_at: attempts, successes, failures by kind and mean
    latency; repeated response rows count once."""
    timeout = F.col("http_status").isNull() & (F.col("error") == "timeout")
    agg = (feed.dropDuplicates(["response_id"])
           .groupBy("run_id", F.window("requested_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count(F.when(F.col("http_status") == 200, 1)).alias("ok"),
                F.count(F.when(timeout, 1)).alias("timeouts"),
                F.count(F.when(F.col("http_status").isNotNull() & (F.col("http_status") != 200), 1)).alias("http_errors"),
                F.count(F.when(F.col("http_status").isNull() & ~F.coalesce(timeout, F.lit(False)), 1)).alias("other_errors"),
                F.avg("elapsed_ms").alias("mean_elapsed_ms")))
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("attempts", T.LongType()), T.StructField("ok", T.LongType()),
                           T.StructField("timeouts", T.LongType()), T.StructField("http_errors", T.LongType()),
                           T.StructField("other_errors", T.LongType()), T.StructField("mean_elapsed_ms", T.DoubleType())])
    log = UpsertLog(spark, os.path.join(work, "monitor"), ["run_id", "window_start"], schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(df.select("run_id", F.col("w.start").alias("window_start"), "attempts", "ok", "timeouts",
                            "http_errors", "other_errors", "mean_elapsed_ms"), batch_id)

    run_available(agg, batch, os.path.join(work, "checkpoint"))
    return log.read()


def first_values(spark: SparkSession, feed: DataFrame, indicators: DataFrame, work: str,
                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per cell, the first usable value (earliest fetched_at, then smallest obs_id), kept up to
    date as rows land; a late row fetched earlier replaces the kept value."""
    u = feed.withColumn("country_code", norm_code("country_code")).where(
        (F.col("country_code") != "") & F.col("year").between(spec.start, spec.end) & is_number("value"))
    u = u.join(broadcast_if_small(indicators.select("indicator_code")), "indicator_code", "left_semi")
    agg = u.groupBy(*CELL).agg(F.min_by(F.struct("value", "obs_id"), F.struct("fetched_at", "obs_id")).alias("_v"))
    schema = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("indicator_code", T.StringType()),
                           T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType()),
                           T.StructField("obs_id", T.LongType())])
    log = UpsertLog(spark, os.path.join(work, "cells"), CELL, schema)
    run_available(agg, lambda df, b: log.write(df.select(*CELL, "_v.value", "_v.obs_id"), b),
                  os.path.join(work, "checkpoint"))
    return log.read()


RESPONSE_COLUMNS = ("response_id", "request_id", "run_id", "country_code", "indicator_code", "page", "attempt",
                    "requested_at", "http_status", "error", "elapsed_ms", "body")


def land_responses(spark: SparkSession, feed: DataFrame, indicators: DataFrame, economies: DataFrame,
                   work: str) -> DataFrame:
    """Land records as attempts arrive. Each request's distinct attempt rows are kept in state
    (a handful per request); whenever a request gets a new row its outcome is recomputed and
    its records in the long table are replaced, so a later attempt supersedes an earlier one
    and repeated deliveries change nothing."""
    state = feed.groupBy("request_id").agg(F.collect_set(F.struct(*RESPONSE_COLUMNS)).alias("_rows"))
    long_schema = T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("position", T.IntegerType()),
        T.StructField("run_id", T.LongType()), T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()), T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()), T.StructField("request_id", T.LongType())])
    status_schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
                                  T.StructField("attempts", T.IntegerType()), T.StructField("records", T.LongType())])
    records = UpsertLog(spark, os.path.join(work, "long"), ["request_id"], long_schema)
    statuses = UpsertLog(spark, os.path.join(work, "status"), ["request_id"], status_schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        with staged(spark, df, os.path.join(work, "staged"), batch_id) as df:
            attempts = df.select(F.explode("_rows").alias("r")).select("r.*")
            outcomes = rs.request_outcomes(attempts)
            statuses.write(outcomes.select("request_id", "status", "attempts", "records"), batch_id,
                           touched=df.select("request_id"))
            rec = rs.label_records(rs.good_records(attempts), indicators, economies).where(F.col("value").isNotNull())
            records.write(rec.select(*[f.name for f in long_schema.fields]), batch_id, touched=df.select("request_id"))

    run_available(state, batch, os.path.join(work, "checkpoint"))
    return records.read().select(*rs.LONG_COLUMNS)


def revisions_to_panel(spark: SparkSession, feed: DataFrame, base: DataFrame, indicators: DataFrame,
                       economies: DataFrame, work: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep the wide table current from the revision feed.

    The streaming state is keyed by row (code, year) and holds the deciding revision of each
    of its measures, so each micro-batch emits whole decided rows for the rows it touched.
    Those rows are rebuilt from the base row (or created, with catalog name and 0.0 elsewhere,
    when a setting revision decides a cell of a missing row) and upserted with the batch time
    as load_date. Untouched rows stay as they are.
    """
    ind = indicators.where(F.col("wide_position").isNotNull()).select("indicator_code", "column_name", "wide_position")
    pairs = [(r.indicator_code, r.column_name)
             for r in sorted(small_rows(ind, "indicator catalog"), key=lambda r: r.wide_position)]
    keys = [spec.entity, spec.period]
    f = feed.where(F.col("year").between(spec.start, spec.end)).join(
        broadcast_if_small(ind.select("indicator_code")), "indicator_code", "left_semi")
    order = F.struct("valid_from", "revision_id")
    decided = [F.max_by(F.struct(((F.col("action") == "upsert") & F.col("value").isNotNull()).alias("sets"),
                                 F.col("value").alias("value")),
                        F.when(F.col("indicator_code") == code, order)).alias(f"_d_{m}") for code, m in pairs]
    agg = f.groupBy(*keys).agg(*decided)
    schema = spec.table_schema()
    log = UpsertLog(spark, os.path.join(work, "panel"), keys, schema)
    names = economies.select(F.col("code").alias(spec.entity), F.col("name").alias("_catalog_name"))

    def batch(df: DataFrame, batch_id: int) -> None:
        with staged(spark, df, os.path.join(work, "staged"), batch_id) as df:
            _panel_batch(df, batch_id)

    def _panel_batch(df: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        touched = df.select(*keys)
        # A small batch picks its base rows by broadcast; a large one by a shuffle join.
        old = base.join(broadcast_if_small(touched), keys, "left_semi")
        j = df.join(old, keys, "left").join(names, spec.entity, "left")
        exists = F.col(spec.entity_name).isNotNull() | F.col(spec.load_time).isNotNull()
        any_set = F.lit(False)
        cols = []
        for _, m in pairs:
            d = F.col(f"_d_{m}")
            any_set = any_set | F.coalesce(d["sets"], F.lit(False))
            untouched = F.when(exists, F.col(m)).otherwise(F.lit(0.0))
            new_v = F.when(d.isNull(), untouched).when(d["sets"], d["value"]).otherwise(F.lit(0.0))
            cols.append(new_v.cast("double").alias(m))
        rows = j.where(exists | any_set).select(
            *keys[:1], F.coalesce(F.col(spec.entity_name), F.col("_catalog_name")).alias(spec.entity_name),
            keys[1], *cols, F.lit(now).cast("timestamp").alias(spec.load_time))
        log.write(rows.select(*schema.fieldNames()), batch_id, touched=touched)

    run_available(agg, batch, os.path.join(work, "checkpoint"))
    kept = base.join(log.touched_keys().select(*keys), keys, "left_anti").select(*schema.fieldNames())
    return kept.unionByName(log.read())


def feed_files(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A streaming read of the Parquet files landing in `folder`, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
