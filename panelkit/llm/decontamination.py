"""Passages of evaluation items inside documents, found by a prefix-filtered set join.

A window is `WINDOW` neighbouring words of an item, or the whole of a shorter item. A document that
holds a window holds all its shingles (`SHINGLE` neighbouring words), so one of them is enough to
find it: the necessary prefix of a full containment has one element. The rarest is taken, by its
count in all documents, so that common phrases produce no candidates. A document's shingle that
equals it fixes where the window would begin; that place must lie inside the document, and the words
there must be those of the window.

All steps are built-in Spark functions. Texts are never shuffled: the windows go to them, in blocks
of a fixed size, and only finds are grouped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelkit.functions.bounds import broadcast_if_small
from panelkit.llm.common import store, text_key, text_or_empty

WINDOW = 10
SHINGLE = 4
BLOCK_WINDOWS = 1_000_000  # windows that are sent to all tasks at once, at about 70 bytes each
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and small letters
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOCUMENT = 0  # stands in for a shingle in the one row that every document sends on


def _words(text: Column) -> Column:
    """The words of a text in order, with A-Z read as a-z."""
    # lower() also changes letters outside A-Z, so only texts without any take this faster way.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(low, _SEPARATORS), "")


def _shingle(words: Column, at: Column, width: Column) -> Column:
    """A hash of `width` words (1 to SHINGLE) from place `at` on."""
    return F.xxhash64(F.get(words, at), *[F.when(width > k, F.get(words, at + k)) for k in range(1, SHINGLE)])


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of all items: hash, words, length, shingle width, and the items that have them."""
    w = items.select("item_id", _words(text_or_empty()).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    w = w.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("words"))
    w = w.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return w.select(F.xxhash64("words").alias("window"), "words", F.size("words").alias("length"),
                    F.least(F.size("words"), F.lit(SHINGLE)).alias("width"), "items")


def _places(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Each document's places with the hash of the shingle there for each width, and one place -1 for itself.

    `words` only refers to the whole text, so a place costs no copy of it as long as the steps that
    follow are compiled into the same stage.
    """
    d = docs.select("doc_id", "key", _words(F.col("text")).alias("words"))
    # The outer form keeps the optimizer from adding a filter that would split every text twice.
    d = d.select("*", F.explode_outer(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    width, own = F.lit(widths[0]), F.col("at") < 0
    if len(widths) > 1:
        all_widths = F.array(*map(F.lit, widths))
        d, width = d.withColumn("width", F.explode(F.when(own, F.slice(all_widths, 1, 1)).otherwise(all_widths))), F.col("width")
    return d.withColumn("shingle", F.when(own, F.lit(_DOCUMENT).cast("long")).otherwise(_shingle(F.col("words"), F.col("at"), width)))


def _prefixes(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Each window's rarest shingle in all documents, and its place in the window."""
    places = F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    parts = windows.select("window", "length", "width", "words", places.alias("offset"))
    parts = parts.select("window", "length", "offset", _shingle(F.col("words"), F.col("offset"), F.col("width")).alias("shingle"))
    found = _places(docs, widths).join(F.broadcast(parts.select("shingle").distinct()), "shingle")
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    best = parts.join(counts, "shingle", "left").groupBy("window", "length").agg(F.min(order).alias("best"))
    return best.select("window", "length", "best.shingle", "best.offset")


def _finds(docs: DataFrame, prefixes: DataFrame, widths: list[int], with_documents: bool) -> DataFrame:
    """Where windows begin in documents; `with_documents` adds one row per document, without a window."""
    if with_documents:
        own = prefixes.sparkSession.range(1).select(F.lit(None).cast("long").alias("window"), F.lit(0).alias("length"),
                                                    F.lit(_DOCUMENT).cast("long").alias("shingle"), F.lit(0).alias("offset"))
        prefixes = prefixes.unionByName(own)
    start, words = F.col("at") - F.col("offset"), F.col("words")
    inside = (start >= 0) & (start + F.col("length") <= F.size(words))
    same = F.xxhash64(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.col("length"))) == F.col("window")
    own = (F.col("at") < 0) & F.col("window").isNull()
    hit = _places(docs, widths).join(F.broadcast(prefixes), "shingle").where(own | (inside & same))
    return hit.select("doc_id", "key", F.size(words).alias("n_words"), "window", start.alias("start"),
                      F.when(F.col("window").isNotNull(), F.slice(words, F.greatest(start, F.lit(0)) + 1, F.col("length"))).alias("found"))


def find_items(docs: DataFrame, items: DataFrame, block: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per row of `docs`: its words, those inside windows of `items`, and the items found.

    `docs` has doc_id and text, `items` has item_id and text; other columns are not read. Returned are
    doc_id, n_words, n_hit (words inside a find, each once), and `items`, the sorted item_ids as strings.
    A NULL or empty text has no words, and an item without words has no windows. An item without an id
    marks words but is not listed; items with the same id count as one. Rows stored twice give two rows.
    """
    docs = docs.select("doc_id", text_key().alias("key"), text_or_empty().alias("text"))
    windows = store(item_windows(items), "item-windows")
    widths = sorted(r.width for r in windows.select("width").distinct().collect()) or [SHINGLE]  # SHINGLE values at most
    blocks = max(1, math.ceil(windows.count() / block))
    finds = None
    for b in range(blocks):
        part = windows.where(F.pmod("window", F.lit(blocks)) == b)
        found = _finds(docs, store(_prefixes(docs, part, widths), "item-prefixes"), widths, b == 0)
        finds = found if finds is None else finds.unionByName(found)
    # Equal hashes are no proof: the words found are compared with those of the window.
    w = broadcast_if_small(windows.select("window", "words", "length", "items"))
    hits = finds.join(w, "window", "left").where(F.col("found").isNull() | (F.col("found") == F.col("words")))
    by_doc = Window.partitionBy("doc_id", "key")
    before = F.max(F.col("start") + F.col("length")).over(by_doc.orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("start") + F.col("length") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    rows = hits.withColumn("new", F.when(F.col("window").isNotNull(), new)).groupBy("doc_id", "key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.count_if(F.col("window").isNull()).alias("copies"))
    return rows.select("doc_id", "n_words", "n_hit", "items", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")

