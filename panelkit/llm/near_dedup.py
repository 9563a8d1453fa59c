"""Near duplicates: an exact Jaccard join of word shingles with adaptive multi-match prefixes.

Two sets that overlap enough share at least m elements among the first n - t + m of each, in any common
order (n: size, t: least overlap). First every document shows a short prefix, in the order of the hashes.
An exchange of these finds the elements that occur in several sets. A set with fewer than m of them has no
partner and costs nothing more. Only documents with likely candidates lengthen their prefix, to the whole
set, and must then match in t elements. How many these are depends on the partner's size, so each element
carries the ranges of sizes in which another set has it. A document needs t matches within one such range;
the t - 1 most frequent of them can be skipped, and what is left leads to candidates.

Candidates are verified on whole sets. To avoid all pairs of a large group, each document is first compared
with the most central one of most of its elements' groups, again as long as this finds many links. What is not yet connected is then compared with whole parts of the
groups that it shares elements with, so no connection is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelkit.llm.common import pick_rows, store, text_key, text_or_empty
from panelkit.llm.components import connected_components
from panelkit.llm.hashing import mixed, shingle_set
from panelkit.session import ship_package

WORDS = 5
SIMILAR_PERCENT = 75
_BUCKET_ELEMENTS = 1_000_000
_LEAST_BUCKETS = 48
_PART_ELEMENTS = 100_000  # of the sets that are compared with others in one piece
_WORTHWHILE = 10  # one in so many comparisons with leaders must find a link for another round of them
_LARGE = 1_000  # a component with one in so many of all elements has its total broadcast
_RANGES = 16  # of partner sizes; an even number, so that one begins at a set's own size
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _least_overlap(n):
    """Elements that a set of size n shares with any partner, at least."""
    return -(-n * SIMILAR_PERCENT // 100)


def _matches(n):
    """Matches that a set of size n asks for while its prefix is short."""
    return n // 8 + 1


def _partner_sizes(n: np.ndarray, k: int) -> np.ndarray:
    """The least size in range k of the partners that a set of size n can have; range _RANGES begins above them all."""
    if k in (0, _RANGES):
        return _least_overlap(n) if k == 0 else n * 100 // SIMILAR_PERCENT + 1
    return np.ceil(n * (SIMILAR_PERCENT / 100) ** (1 - 2 * k / _RANGES)).astype(np.int64)


def _overlap(n: np.ndarray, k: int) -> np.ndarray:
    """Elements that a set of size n shares with a partner in range k of sizes, at least."""
    return -(-(n + _partner_sizes(n, k)) * SIMILAR_PERCENT // (100 + SIMILAR_PERCENT))


def _column(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def _batches(rows: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) for f in schema], schema=schema)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text key, the set's hash (`node`, NULL for no words) and its size, stored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes, sizes = [], []
            for t in b.column(2).to_pylist():
                s = shingle_set(t, WORDS)
                sizes.append(len(s))
                nodes.append(_node(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "_key", "node", "size"])

    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("_key"), text_or_empty().alias("text"))
    return store(d.mapInArrow(run, "doc_id long, _key long, node long, size long"), "sets")


def _node(s: np.ndarray) -> int:
    """A hash of a whole set; documents with equal sets are one node."""
    h = mixed(s * _MIX + np.uint64(len(s))).sum(dtype=np.uint64)
    return int(mixed(np.array([h + np.uint64(len(s))]))[0].astype(np.int64))


_PREFIXES = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in ("nodes", "sizes", "counts", "elements")]])
_PREFIX_DDL = "bucket int, nodes binary, sizes binary, counts binary, elements binary"
_SHARED = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in ("nodes", "sizes", "elements", "seen", "ranges")]])
_SHARED_DDL = "bucket int, nodes binary, sizes binary, elements binary, seen binary, ranges binary"
_POSTING_DDL = "element long, node long, size long, central long"


def _packed(nodes: list[int], sizes: list[int], elements: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """The elements of several sets, packed by ranges of elements: one row per bucket."""
    e = np.concatenate(elements)
    of = np.repeat(np.arange(len(nodes)), [len(x) for x in elements])
    bucket = ((e >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((of, bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    node_ids, node_sizes = np.array(nodes, np.int64), np.array(sizes, np.int64)
    rows: dict[str, list] = {f.name: [] for f in _PREFIXES}
    for k in range(buckets):
        part = order[cuts[k]:cuts[k + 1]]
        if len(part):
            who, counts = np.unique(of[part], return_counts=True)
            for name, value in zip(rows, (k, *map(_column, (node_ids[who], node_sizes[who], counts.astype(np.int32), e[part])))):
                rows[name].append(value)
    return _batches(rows, _PREFIXES)


def _prefixes(docs: DataFrame, buckets: int) -> DataFrame:
    """The short prefixes of all sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: dict[int, tuple[int, np.ndarray]] = {}
            for t in b.column(0).to_pylist():
                s = shingle_set(t, WORDS)
                if len(s):
                    seen[_node(s)] = len(s), s[:len(s) - _least_overlap(len(s)) + _matches(len(s))].copy()
            if seen:
                yield _packed(list(seen), [n for n, _ in seen.values()], [e for _, e in seen.values()], buckets)

    return docs.select(text_or_empty().alias("text")).mapInArrow(run, _PREFIX_DDL)


def _whole_sets(sets: DataFrame, buckets: int) -> DataFrame:
    """All elements of the stored sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 4096):
                part = b.slice(lo, 4096)
                elements = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(1)]
                yield _packed(part.column(0).to_pylist(), [len(x) for x in elements], elements, buckets)

    return sets.select("node", "elements").mapInArrow(run, _PREFIX_DDL)


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _ranges_with_others(e: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each posting (element, size of its set), bit k says that another set in range k of sizes has the element."""
    order = np.lexsort((size, e))
    e, n = e[order], size[order]
    group = np.cumsum(np.concatenate([[0], e[1:] != e[:-1]])) << 40
    place = group + n
    bits = np.zeros(len(e), np.int64)
    low = _partner_sizes(n, 0)
    begin = np.searchsorted(place, group + low)
    for k in range(_RANGES):
        high = _partner_sizes(n, k + 1)
        end = np.searchsorted(place, group + high)
        itself = (low <= n) & (n < high)
        bits |= (end - begin > itself).astype(np.int64) << k
        low, begin = high, end
    out = np.empty_like(bits)
    out[order] = bits
    return out


def _shared_elements(buckets: int):
    """For one range of elements: those of two sets or more, with their number of sets and the ranges of sizes
    that others have, packed by ranges of nodes."""
    def run(table: pa.Table) -> pa.Table:
        counts = _joined(table, "counts", np.int32)
        node, size = np.repeat(_joined(table, "nodes", np.int64), counts), np.repeat(_joined(table, "sizes", np.int64), counts)
        e = _joined(table, "elements", np.uint64)
        order = np.lexsort((node, e))
        e, node = e[order], node[order]
        new = np.ones(len(e), bool)  # equal sets of several batches count once
        new[1:] = (e[1:] != e[:-1]) | (node[1:] != node[:-1])
        order, e, node = order[new], e[new], node[new]
        starts = np.flatnonzero(np.concatenate([[True], e[1:] != e[:-1]]))
        seen = np.diff(np.append(starts, len(e)))
        often = np.repeat(seen, seen)
        keep = often > 1
        order, e, node, often = order[keep], e[keep], node[keep], often[keep]
        size = size[order]
        ranges = _ranges_with_others(e, size)
        bucket = (node.astype(np.uint64) * _MIX >> np.uint64(33)).astype(np.int64) % buckets
        by = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
        rows: dict[str, list] = {f.name: [] for f in _SHARED}
        for k in range(buckets):
            p = by[cuts[k]:cuts[k + 1]]
            if len(p):
                for name, value in zip(rows, (k, *map(_column, (node[p], size[p], e[p], often[p].astype(np.int64), ranges[p])))):
                    rows[name].append(value)
        return pa.Table.from_batches([_batches(rows, _SHARED)])

    return run


def _by_node(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sets of one range of nodes: node, size, elements and ranges of sizes in order, and where each set begins and ends.

    A set's rarest elements come first.
    """
    node, size = _joined(table, "nodes", np.int64), _joined(table, "sizes", np.int64)
    e, seen = _joined(table, "elements", np.uint64), _joined(table, "seen", np.int64)
    order = np.lexsort((e, seen, node))
    node, size, e, ranges = node[order], size[order], e[order], _joined(table, "ranges", np.int64)[order]
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.zeros(0, np.int64)
    return node, size, e, ranges, starts, np.append(starts[1:], len(node))[:len(starts)]


def _candidates(table: pa.Table) -> pa.Table:
    """Sets whose short prefix shares enough elements for a partner, which may itself ask for fewer matches."""
    node, size, _, _, starts, ends = _by_node(table)
    enough = starts[ends - starts >= _matches(_least_overlap(size[starts]))]
    return pa.table([node[enough]], names=["node"])


def _postings(table: pa.Table) -> pa.Table:
    """The elements that lead to a set's candidates: for each range of sizes that has enough shared elements
    for a partner, all of them but the t - 1 most frequent.

    `central` grows with the part of a set that others share: the text that a group was copied from has no
    changes of its own.
    """
    node, size, e, ranges, starts, ends = _by_node(table)
    used = np.zeros(len(e), bool)
    for k in range(_RANGES):
        there = ranges >> k & 1
        so_far = np.concatenate([[0], np.cumsum(there)])
        allowed = so_far[ends] - so_far[starts] - _overlap(size[starts], k) + 1
        used |= (there == 1) & (so_far[1:] - np.repeat(so_far[starts], ends - starts) <= np.repeat(allowed, ends - starts))
    central = np.repeat((ends - starts) * 10_000 // size[starts], ends - starts)
    return pa.table([e[used].astype(np.int64), node[used], size[used], central[used]], names=["element", "node", "size", "central"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ok = []
            for x, y in zip(b.column(2), b.column(3)):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                ok.append(100 * both >= SIMILAR_PERCENT * (len(p) + len(q) - both))
            yield b.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b").select("a", "b", "x", "y"))
    return full.mapInArrow(run, "a long, b long")


def _similar(asking: list[np.ndarray], others: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Positions of the sets in `asking` that are similar to any of `others`, each with the position of one such set."""
    sizes = np.array([len(x) for x in others])
    e, owner = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(e, kind="stable")
    e, owner = e[order], owner[order]
    for i, x in enumerate(asking):
        begin = np.searchsorted(e, x)
        n = np.searchsorted(e, x, "right") - begin
        both = np.bincount(owner[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(others))
        like = 100 * both >= SIMILAR_PERCENT * (len(x) + sizes - both)
        if like.any():
            yield i, int(np.argmax(like))


def _part(total: str) -> Column:
    """The part that a node belongs to, of as many as sets with `total` elements need."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(total) / _PART_ELEMENTS))


def _with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """`rows` with the `total` of their component.

    At most _LARGE components can be large. Their totals are broadcast, and their rows are spread over
    all tasks of the other components' join.
    """
    everything = totals.agg(F.sum("total")).first()[0] or 0
    large = totals.where(F.col("total") * _LARGE >= everything).withColumnRenamed("total", "large")
    r = rows.join(F.broadcast(large), "component", "left")
    r = r.withColumn("dealt", F.when(F.col("large").isNull(), F.col("component")).otherwise(F.xxhash64("node")))
    r = r.join(totals.withColumnRenamed("component", "dealt"), "dealt", "left")
    return r.withColumn("total", F.coalesce("large", "total")).drop("large", "dealt")


def _links_between(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that share elements of `postings`.

    A set of the smaller component is compared with whole parts of the larger one, so that a set near a
    large group makes one row for each part, not one for each member. One link to a part is enough, as its
    members are connected already.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for asking, others in zip(b.column(0), b.column(1)):
                (p, x), (q, y) = (([m["node"].as_py() for m in side], [np.frombuffer(m["elements"].as_buffer(), np.uint64) for m in side])
                                  for side in (asking, others))
                found += [(p[i], q[j]) for i, j in _similar(x, y)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    nodes = postings.select("node", "size", "component").distinct()
    totals = store(nodes.groupBy("component").agg(F.sum("size").alias("total")), "component-totals")
    placed = _with_totals(postings, totals).withColumn("part", _part("total"))
    parts = placed.groupBy("element", F.col("component").alias("other"), "part").agg(
        F.first("total").alias("other_total"), F.min("size").alias("least"), F.max("size").alias("most"))
    smaller = F.struct("total", "component") < F.struct(F.col("other_total"), F.col("other"))
    fits = (F.col("size") * 100 >= F.col("least") * SIMILAR_PERCENT) & (F.col("most") * 100 >= F.col("size") * SIMILAR_PERCENT)
    asked = store(placed.drop("part").join(parts, "element").where(smaller & fits).select("node", "size", "other", "part").distinct(), "asked-parts")

    one = F.struct("node", "elements")
    dealt = asked.join(asked.groupBy("other", "part").agg(F.sum("size").alias("asking")), ["other", "part"]).withColumn("turn", _part("asking"))
    asking = dealt.join(sets, "node").groupBy("other", "part", "turn").agg(F.collect_list(one).alias("asking"))
    others = (_with_totals(nodes, totals).select("node", F.col("component").alias("other"), _part("total").alias("part"))
              .join(asked.select("other", "part").distinct(), ["other", "part"], "left_semi")
              .join(sets, "node").groupBy("other", "part").agg(F.collect_list(one).alias("others")))
    return asking.join(others, ["other", "part"]).select("asking", "others").mapInArrow(run, "a long, b long")


def _element_sets(docs: DataFrame, rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole set of each of `nodes`, from one document that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([_column(shingle_set(t, WORDS)) for t in b.column(0).to_pylist()], pa.binary())],
                                             names=["node", "elements"])

    one = rows.join(nodes, "node").groupBy("node").agg(F.min(F.struct("doc_id", "_key")).alias("d"))
    one = store(one.select("d.*", F.col("node").alias("_node")).withColumn("_rows", F.lit(1)), "set-owners")
    text = pick_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")), one)
    return store(text.select("row.text", "_node").mapInArrow(run, "node long, elements binary"), "element-sets")


def _links(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between nodes that connect all similar sets."""
    def shared(packed: DataFrame, buckets: int) -> DataFrame:
        return packed.groupBy("bucket").applyInArrow(_shared_elements(buckets), _SHARED_DDL).groupBy("bucket")

    def enough(elements: float) -> int:
        return max(_LEAST_BUCKETS, math.ceil(elements / _BUCKET_ELEMENTS))

    buckets = enough(0.4 * (rows.agg(F.sum("size")).first()[0] or 0))
    likely = store(shared(_prefixes(docs, buckets), buckets).applyInArrow(_candidates, "node long"), "likely-sets")
    sets = _element_sets(docs, rows, likely)
    buckets = enough((sets.agg(F.sum(F.octet_length("elements"))).first()[0] or 0) / 8)
    open_ones = store(shared(_whole_sets(sets, buckets), buckets).applyInArrow(_postings, _POSTING_DDL), "postings")
    open_ones = open_ones.withColumn("component", F.col("node"))

    links = tried = None
    while True:
        groups = open_ones.groupBy("element").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                                  F.max(F.struct("central", "node", "component")).alias("lead"))
        open_ones = store(open_ones.join(groups.where("lo < hi").drop("lo", "hi"), "element"), "postings")
        led = open_ones.where("component <> lead.component").groupBy(F.col("node").alias("a"), F.col("lead.node").alias("b")).count()
        if tried is not None:
            led = led.join(tried, ["a", "b"], "left_anti")
        best = store(led.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b"), "leads")
        found = store(_verified(best, sets), "links")
        open_ones = open_ones.drop("lead")
        n_found = found.count()
        if not n_found:
            break
        links = found if links is None else links.unionByName(found)
        tried = best if tried is None else tried.unionByName(best)
        parts = connected_components(links)
        open_ones = open_ones.drop("component").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if n_found * _WORTHWHILE < best.count():
            break

    last = store(_links_between(open_ones, sets), "links")
    return last if links is None else links.unionByName(last)


def components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `document_sets`, and the component of each node that has links."""
    rows = document_sets(docs)
    return rows, connected_components(_links(docs, rows))


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its number of shingles and the smallest doc_id among its likes.

    Links also connect documents through others. A NULL, empty or blank text has no shingles and no
    links. Documents with the same shingles are linked, also those with one doc_id. A document without
    doc_id doesn't name a group. An empty table gives an empty result.
    """
    rows, parts = components(docs)
    r = rows.join(parts, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = r.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return r.join(least, "group", "left").select("doc_id", F.col("size").alias("n_shingles"),
                                                 F.coalesce("least", "doc_id").alias("component_id"), "_key")


def drop_similar(docs: DataFrame) -> DataFrame:
    """`docs` with the document of the smallest doc_id from each group of similar ones."""
    g = group_similar(docs)
    kept = g.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).groupBy("doc_id", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    return pick_rows(docs, store(kept, "kept")).select("row.*")
