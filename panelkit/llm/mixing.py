"""Mixing sources to target weights, as a deterministic plan of fixed-length word blocks.

The words of each source, in a fixed document order, are cut into blocks. The mix is a list of
slots, each holding one block. A pseudorandom permutation of all slots deals the sources' slots to
output shards: the number that a shard gets from each source is a multinomial draw, given that each
source's total meets its target. A source's n-th slot takes the block that a permutation of the
source's own block numbers puts there, a new permutation for each pass over the source. Blocks and
slots are then joined by block number, and only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelkit.llm.common import WORD, let, pick_rows, store, text_key, text_or_empty

BLOCK = 256  # words
BLOCKS_PER_SHARD = 4096
WEIGHTS = (3, 1, 2)
SHARE = 1.5  # size of the mix, in sizes of all sources together
MOST_PASSES = 2
_ROWS_PER_BUCKET = 20_000
_SLOTS_PER_CHUNK = 20_000


def permuted(x: Column, n: Column, key: Column) -> Column:
    """The place of `x` (0 to n-1) in a pseudorandom permutation of 0 to n-1 chosen by `key`.

    Numbers are written with two digits in a mixed base near the root of n. Adding to one digit a
    hash of the other is reversible, as is the rotation that moves the few numbers beyond the
    largest full square into reach of the second scramble.
    """
    root = F.greatest(F.floor(F.sqrt(n.cast("double"))).cast("long"), F.lit(1))
    bases = F.struct(root.alias("a"), F.greatest(F.floor(n / root).cast("long"), F.lit(1)).alias("b"))

    def scramble(v: Column, s: Column, salt: int) -> Column:
        hi = let(F.floor(v / s["b"]) + F.pmod(F.xxhash64(v % s["b"], key, F.lit(salt)), s["a"]), lambda x: x % s["a"])
        return F.when(v < s["a"] * s["b"], let(hi, lambda x: x * s["b"] + F.pmod(v + F.pmod(F.xxhash64(x, key, F.lit(salt + 1)), s["b"]), s["b"]))).otherwise(v)

    return let(bases, lambda s: let(let(x, lambda v: (scramble(v, s, 1) + F.floor(n / 2) + 1) % n), lambda v: scramble(v, s, 3)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its number in the order of names (NULL last), size and target.

    The sources share SHARE times all words by their weights; none gets more than MOST_PASSES times
    its size, and what that leaves over is shared again by weight among the others.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("no", F.row_number().over(named) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (F.col("no") % len(WEIGHTS) + 1).cast("int"))
    s = s.withColumns({"weight": weight, "most": F.col("source_size") * float(MOST_PASSES)})
    # Sources reach their limit in the order of limit per weight, so one running sum finds them all.
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), "no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every) * SHARE
    s = s.withColumns({"left": total - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
                       "weights": F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))})
    s = s.withColumn("full", F.col("most") * F.col("weights") <= F.col("weight") * F.col("left"))
    # What is left per weight only falls from one source to the next, so the first share is the largest.
    share = F.max(F.when(~F.col("full"), F.col("left") / F.col("weights"))).over(every)
    return s.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * share)).select(
        "source", "no", "source_size", "target")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Each document's words, its source's number, size and target, and its place in the source.

    The order inside a source depends on the rows alone, so another run gives the same mix. It is
    built from totals of hash buckets and windows inside them, so no source is ordered in one task.
    """
    s = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                          F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
                          text_key().alias("_key"), F.monotonically_increasing_id().alias("row_no")), "sizes")
    buckets = s.count() // _ROWS_PER_BUCKET + 1
    targets = store(source_targets(s), "targets")
    t = targets.withColumnRenamed("source", "named")
    s = s.join(t, F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")
    s = s.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    lower = Window.partitionBy("no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = s.groupBy("no", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "below", F.coalesce(F.sum("words").over(lower), F.lit(0))).drop("words")
    inside = Window.partitionBy("no", "bucket").orderBy("doc_id", "_key", "row_no").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("first", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(totals, ["no", "bucket"])
    return store(s.select("doc_id", "_key", "row_no", "no", "size", "source_size", "target",
                          (F.col("first") + F.col("below")).alias("start")), "places")


def slots(sizes: DataFrame) -> DataFrame:
    """The mix as rows: no (source), pass, block, take (words from the block's start) and shard."""
    s = sizes.where("source_size > 0").groupBy("no").agg(F.max("source_size").alias("words"), F.max("target").alias("target"))
    s = s.withColumns({"take": F.round("target").cast("long"), "full": F.floor(F.col("words") / BLOCK),
                       "blocks": F.ceil(F.col("words") / BLOCK)})
    s = s.withColumns({"passes": F.floor(F.col("take") / F.col("words"))})
    s = s.withColumns({"rest": F.col("take") - F.col("passes") * F.col("words")})
    s = s.withColumns({"n": F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK)})
    every = Window.orderBy("no")
    s = s.withColumns({"offset": F.sum("n").over(every) - F.col("n"),
                       "all": F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    s = s.where("n > 0").withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_SLOTS_PER_CHUNK).cast("long"))))
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = s.repartition(tasks, "no", "first").withColumn(
        "k", F.explode(F.sequence("first", F.least(F.col("first") + _SLOTS_PER_CHUNK, F.col("n")) - 1)))
    at = F.col("k") % F.col("blocks")
    s = s.withColumns({"pass": F.floor(F.col("k") / F.col("blocks")), "at": at})
    # The short last block closes each pass, so that every slot before it holds BLOCK words.
    block = F.when(F.col("at") < F.col("full"), permuted(F.col("at"), F.greatest("full", F.lit(1)), F.xxhash64("no", "pass"))).otherwise(F.col("full"))
    take = F.when(F.col("pass") < F.col("passes"), F.lit(BLOCK)).otherwise(F.least(F.lit(BLOCK), F.col("rest") - F.col("at") * BLOCK))
    shard = F.floor(permuted(F.col("offset") + F.col("k"), F.col("all"), F.lit(0)) / BLOCKS_PER_SHARD)
    return s.select("no", "pass", block.alias("block"), take.alias("take"), shard.alias("shard"))


def taken_runs(sizes: DataFrame) -> DataFrame:
    """The runs of words that the mix takes: document row, pass, shard, first word and words."""
    last = F.col("start") + F.col("size") - 1
    parts = sizes.where("size > 0").select(
        "doc_id", "_key", "row_no", "no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor(last / BLOCK))).alias("block"))
    begin = F.greatest(F.col("block") * BLOCK, F.col("start"))
    parts = parts.withColumns({"from": begin - F.col("start"), "in_block": begin - F.col("block") * BLOCK,
                               "words": F.least((F.col("block") + 1) * BLOCK, F.col("start") + F.col("size")) - begin})
    # The plan sees the few rows that the slots are made from, and would broadcast them all.
    runs = parts.join(slots(sizes).hint("merge"), ["no", "block"])
    words = F.least(F.col("words"), F.col("take") - F.col("in_block"))
    return runs.where(words > 0).select("doc_id", "_key", "row_no", "pass", "shard", "from", "size", words.alias("words"))


def taken_words(docs: DataFrame) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    A NULL or empty text has size 0 and is never taken. Documents without a source form one source,
    the last. Rows stored twice count as two documents. An empty table gives an empty result.
    """
    sizes = document_sizes(docs)
    taken = taken_runs(sizes).groupBy("row_no").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of `docs`: a row for each document and pass that takes of it.

    A document taken whole keeps its text; one taken in part keeps the taken words, in order. Of rows
    stored twice, one stands for both. Documents that the mix doesn't take are left out. `n_chars`,
    where `docs` has it, is the length of the new text.
    """
    sizes = document_sizes(docs)
    runs = taken_runs(sizes).groupBy("doc_id", "_key", "row_no", "pass", "size").agg(
        F.sum("words").alias("n"), F.sort_array(F.collect_list(F.struct("from", "words"))).alias("runs"))
    whole = F.col("n") == F.col("size")
    passes = runs.groupBy("doc_id", "_key").agg(F.collect_list(F.when(~whole, F.col("runs")).otherwise(F.array())).alias("_passes"))
    same = sizes.groupBy("doc_id", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    plan = store(passes.join(same, passes["doc_id"].eqNullSafe(same["doc_id"]) & (passes["_key"] == same["_key"]))
                 .select(passes["doc_id"], passes["_key"], "_passes", "_rows"), "mix-plan")
    rows = pick_rows(docs, plan).select("row", F.explode("_passes").alias("runs"))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    rows = rows.withColumn("words", F.when(F.size("runs") > 0, words))
    cut = F.concat_ws("", F.flatten(F.transform("runs", lambda r: F.slice(F.col("words"), (r["from"] + 1).cast("int"), r["words"].cast("int")))))
    rows = rows.select("row", F.when(F.size("runs") > 0, F.rtrim(cut)).otherwise(F.col("row.text")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
