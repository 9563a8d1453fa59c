"""Exact deduplication by a minimal perfect hash over the distinct digests of a corpus.

The index maps each known digest to a slot of its own, without gaps: digests are dealt to shards
of about SHARD_SIZE, and each shard stores one displacement for each of its BUCKETS buckets
(hash and displace). A slot holds the full digest and the locator of the document that stays. A
lookup computes the slot with built-in functions and compares all bytes of the digest found there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelkit.llm.common import pick_rows, store, text_key, text_or_empty
from panelkit.session import ship_package

SHARD_SIZE = 1000
BUCKETS = 256
PRIME = 2**31 - 1
_TRIES = 256

_INDEX_SCHEMA = ("shard long, bucket int, displacement long, slots long, slot long, digest string, "
                 "keep_id long, keep_row long, group_size long")


@dataclass(frozen=True)
class DigestIndex:
    shards: int
    displacements: DataFrame  # shard, bucket, displacement, slots
    slots: DataFrame  # shard, slot, digest, keep_id, keep_row, group_size


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, the SHA-256 of the whole text and a row number, stored once for all later steps."""
    return store(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.sha2(text_or_empty().cast("binary"), 256).alias("digest"),
                             text_key().alias("_key"),
                             F.monotonically_increasing_id().alias("row_no")), "digests")


def _digits(start: int, n: int) -> Column:
    return F.conv(F.substring("digest", start, n), 16, 10).cast("long")


def _place(table: pa.Table) -> pa.Table:
    """Give each digest of one shard its slot; returns a row per slot and a row per bucket."""
    hexes = table["digest"].to_pylist()
    n = len(hexes)
    a = np.array([int(h[0:7], 16) for h in hexes])
    b = np.array([int(h[7:14], 16) for h in hexes])
    bucket = np.array([int(h[14:16], 16) for h in hexes])
    free = np.ones(n, bool)
    slot = np.empty(n, np.int64)
    displacement = np.zeros(BUCKETS, np.int64)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.searchsorted(bucket[order], np.arange(1, BUCKETS)))
    for k in sorted(range(BUCKETS), key=lambda i: -len(members[i])):
        own = members[k]
        if len(own) == 0:
            break
        if len(own) == 1:  # any free slot will do; it is stored itself, as a negative number
            slot[own] = np.argmax(free)
            displacement[k] = -1 - slot[own[0]]
        else:
            for first in range(0, 2**31, _TRIES):
                d = np.arange(first, first + _TRIES)[:, None]
                at = (a[own] + d * b[own]) % PRIME % n
                ranked = np.sort(at, axis=1)
                fits = free[at].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if fits.any():
                    i = int(np.argmax(fits))
                    displacement[k], slot[own] = first + i, at[i]
                    break
        free[slot[own]] = False
    shard = table["shard"][0].as_py()
    none = lambda kind, m: pa.nulls(m, kind)
    names = ["shard", "bucket", "displacement", "slots", "slot", "digest", "keep_id", "keep_row", "group_size"]
    rows = pa.table([pa.array([shard] * n, pa.int64()), none(pa.int32(), n), none(pa.int64(), n), none(pa.int64(), n),
                     pa.array(slot), pa.array(hexes, pa.string()),
                     *[table[c].combine_chunks().cast(pa.int64()) for c in names[6:]]], names=names)
    m = BUCKETS
    heads = pa.table([pa.array([shard] * m, pa.int64()), pa.array(np.arange(m, dtype=np.int32)), pa.array(displacement),
                      pa.array([n] * m, pa.int64()), none(pa.int64(), m), none(pa.string(), m),
                      *[none(pa.int64(), m)] * 3], names=names)
    return pa.concat_tables([rows, heads])


def build_index(known: DataFrame) -> DigestIndex:
    """The index over the distinct digests of `known`, as `digests` returns them.

    The winner of a group is its largest doc_id (NULL is smallest), then the largest row number.
    """
    ship_package(known.sparkSession)
    distinct = store(known.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row_no")).alias("w"), F.count(F.lit(1)).alias("group_size")).select(
        "digest", F.col("w.doc_id").alias("keep_id"), F.col("w.row_no").alias("keep_row"), "group_size"), "distinct-digests")
    shards = max(1, math.ceil(distinct.count() / SHARD_SIZE))
    index = store(distinct.withColumn("shard", F.pmod(_digits(17, 14), F.lit(shards)))
                  .groupBy("shard").applyInArrow(_place, _INDEX_SCHEMA), "digest-index")
    return DigestIndex(shards, index.where("digest is null").select("shard", "bucket", "displacement", "slots"),
                       index.where("digest is not null").select("shard", "slot", "digest", "keep_id", "keep_row", "group_size"))


def look_up(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """`rows` with the slot contents of their digest; NULL where the index doesn't hold it."""
    a, b = _digits(1, 7), _digits(8, 7)
    r = rows.withColumns({"shard": F.pmod(_digits(17, 14), F.lit(index.shards)), "bucket": _digits(15, 2).cast("int")})
    d = F.col("displacement")
    r = r.join(index.displacements, ["shard", "bucket"], "left").withColumn(
        "slot", F.when(d < 0, -1 - d).otherwise((a + d * b) % PRIME % F.col("slots")))
    s = index.slots.withColumnRenamed("digest", "found")
    r = r.join(s, ["shard", "slot"], "left")
    same = F.col("found") == F.col("digest")
    return r.select(*rows.columns, *[F.when(same, F.col(c)).alias(c) for c in ("keep_id", "keep_row", "group_size")])


def group_copies(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For each row of `digests`: the document that stays for its text, and whether it is this one.

    Without `history` the index covers `rows` themselves. With the digests of an earlier corpus,
    a text that it holds is a repeat of the earlier document; texts that it lacks are grouped among
    themselves. Empty and NULL texts are equal. Of rows stored twice one stays. An empty table
    gives an empty result.
    """
    found = look_up(rows, build_index(rows if history is None else history))
    if history is None:
        return found.withColumn("kept", F.col("row_no") == F.col("keep_row"))
    old = found.where("group_size is not null").withColumn("kept", F.lit(False))
    new = found.where("group_size is null").drop("keep_id", "keep_row", "group_size")
    groups = new.groupBy("digest").agg(F.max(F.struct("doc_id", "row_no")).alias("w"), F.count(F.lit(1)).alias("group_size"))
    new = new.join(groups, "digest").withColumns({"keep_id": F.col("w.doc_id"), "keep_row": F.col("w.row_no")})
    return old.unionByName(new.withColumn("kept", F.col("row_no") == F.col("keep_row")).drop("w"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without exact copies: of equal texts the row with the largest doc_id stays."""
    rows = digests(docs)
    kept = store(group_copies(rows).where("kept").select("doc_id", "_key"), "kept")
    same = rows.groupBy("doc_id", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    twice = same.where("_rows > 1").select(F.col("doc_id").alias("_id"), F.col("_key").alias("_k"), "_rows")
    chosen = kept.join(twice, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_k")), "left")
    return pick_rows(docs, store(chosen.select("doc_id", "_key", F.coalesce("_rows", F.lit(1)).alias("_rows")), "chosen")).select("row.*")
