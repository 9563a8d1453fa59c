"""Removal of long repeated strings by prefix-free parsing of the corpus.

A rolling hash picks a trigger in every string of LENGTH bytes, by its content alone. Neighbouring
strings with the same trigger form a phrase, so repeated text is parsed into repeated phrases wherever it
stands. Sorting the phrases by trigger, content and place in the corpus gives the dictionary of distinct
phrases, the parse (where each occurs) and each phrase's first occurrence. All later ones are repeats in
full. Distinct phrases with one trigger may still share strings: only these are sorted string by string,
which finds the exact ends of each repeated passage.

A passage may stand in a large part of all documents. Each batch of documents therefore settles its own
repeats and sends on only its first occurrence of anything. Where a trigger has many distinct phrases, as at the
edges of such a passage, their strings are dealt by content, not by trigger, so they don't meet in one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import store, text_key, text_or_empty
from panelkit.llm.hashing import mixed, range_hash, running_sums
from panelkit.session import ship_package

LENGTH = 100  # bytes
TRIGGER = 24
_PLACES = LENGTH - TRIGGER + 1  # of a trigger in a string
_POSITION_BITS = np.uint64(32)  # a text has less than 2 GiB
_MANY = 1_000  # distinct phrases of one trigger that are compared in one task
_BUCKET_BYTES = 25_000_000
_LEAST_BUCKETS = 48
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bytes(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _bucket_of(h: np.ndarray, buckets: int) -> np.ndarray:
    return ((h.astype(np.uint64) * _MIX >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the one before in any column, and the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _packed(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per bucket with the bytes of its part of each column."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[k]:cuts[k + 1]] for k in full]
    return pa.table({"bucket": pa.array(full, pa.int32())} | {n: pa.array([_bytes(c[p]) for p in parts], pa.binary()) for n, c in columns.items()})


def _spans(node: np.ndarray, first: np.ndarray, end: np.ndarray, buckets: int) -> pa.Table:
    """Repeated spans packed by document, those of one document merged where they touch. No span may hold another."""
    order = np.lexsort((first, node))
    node, first, end = node[order], first[order], end[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (first[1:] > end[:-1])
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(node))[:len(starts)] - 1
    return _packed(_bucket_of(node[starts], buckets), buckets,
                   {"nodes": node[starts], "firsts": first[starts].astype(np.int32), "ends": end[last].astype(np.int32)})


def _names(ddl: str) -> list[str]:
    return [c.split()[0] for c in ddl.split(", ")]


def _rows(ddl: str, *parts: pa.Table) -> pa.Table:
    """The parts one below the other; a column that a part lacks is NULL there."""
    schema = pa.schema([(n, pa.int32() if n == "bucket" else pa.binary()) for n in _names(ddl)])
    return pa.concat_tables([schema.empty_table(), *parts], promote_options="default")


def _settled(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The spans among the rows, which only pass through, and the other rows."""
    is_span = pc.is_valid(table["ends"])
    return table.filter(is_span).select(_names(_SPANS)), table.filter(pc.invert(is_span))


def phrases(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """The phrases of one text: trigger hash, content hash, first string, number of strings, trigger's place in the first."""
    n = len(data)
    if n < LENGTH:
        return None
    sums = running_sums(np.frombuffer(data, np.uint8))
    at = np.arange(n - TRIGGER + 1)
    h = range_hash(sums, at, at + TRIGGER)
    # The smallest hash wins, and the leftmost of equal ones, so equal strings have equal triggers.
    low = (h >> _POSITION_BITS << _POSITION_BITS) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _PLACES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < _PLACES:
        low = np.minimum(low[:width - _PLACES], low[_PLACES - width:])
    trigger = (low & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    strings = np.diff(np.append(first, len(trigger)))
    place = trigger[first] - first
    return h[trigger[first]], range_hash(sums, first, first + strings + (LENGTH - 1)) + place.astype(np.uint64), first, strings, place


_PHRASES = "bucket int, docs binary, nodes binary, counts binary, triggers binary, contents binary, firsts binary, strings binary, places binary, ends binary"
_FOUND = "bucket int, docs binary, nodes binary, firsts binary, strings binary, places binary, triggers binary, many binary, ends binary"
_SPANS = "bucket int, nodes binary, firsts binary, ends binary"


def _parse(docs: DataFrame, buckets: int) -> DataFrame:
    """The phrases of all texts, packed by trigger. Those that stand earlier in the same batch are spans already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, nodes, texts = b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2)
            order = np.lexsort((nodes, ids))
            own, parts = [], []
            for i in order[_starts(nodes[order])].tolist():  # in the order of the corpus; rows stored twice are one document
                p = phrases(texts[i].as_py().encode("utf-8", "surrogatepass"))
                if p:
                    own.append(i)
                    parts.append(p)
            if not parts:
                continue
            trigger, content, first, strings, place = (np.concatenate([p[k] for p in parts]) for k in range(5))
            ids, nodes = ids[own], nodes[own]
            of = np.repeat(np.arange(len(own)), [len(p[0]) for p in parts])
            again = np.ones(len(of), bool)
            again[np.unique(content, return_index=True)[1]] = False
            spans = _spans(nodes[of[again]], first[again], (first + strings + LENGTH - 1)[again], buckets)

            sent = np.flatnonzero(~again)
            bucket = _bucket_of(trigger[sent], buckets)
            by = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                p = sent[by[cuts[k]:cuts[k + 1]]]
                who, counts = np.unique(of[p], return_counts=True)
                rows.append((k, *map(_bytes, (ids[who], nodes[who], counts.astype(np.int32), trigger[p], content[p], first[p].astype(np.int32),
                                              strings[p].astype(np.uint8), place[p].astype(np.uint8)))))
            found = pa.table([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=_names(_PHRASES)[:-1])
            yield from _rows(_PHRASES, found, spans).to_batches()

    return docs.select("doc_id", "node", "text").mapInArrow(run, _PHRASES)


def _sorted_phrases(buckets: int):
    """For one range of triggers: later occurrences of each phrase as spans, and distinct phrases to be compared."""
    def run(table: pa.Table) -> pa.Table:
        spans, table = _settled(table)
        counts = _joined(table, "counts", np.int32)
        doc, node = (np.repeat(_joined(table, n, np.int64), counts) for n in ("docs", "nodes"))
        trigger, content = _joined(table, "triggers", np.uint64), _joined(table, "contents", np.uint64)
        first, strings, place = _joined(table, "firsts", np.int32), _joined(table, "strings", np.uint8), _joined(table, "places", np.uint8)
        order = np.lexsort((first, node, doc, content, trigger))
        # Rows stored twice are one document.
        order = order[_starts(trigger[order], content[order], node[order], first[order])]
        new_trigger = _starts(trigger[order])
        new_phrase = _starts(trigger[order], content[order])
        group = np.cumsum(new_trigger) - 1
        distinct = np.bincount(group, new_phrase)[group]
        p = order[~new_phrase]
        repeats = _spans(node[p], first[p], first[p] + strings[p] + np.int32(LENGTH - 1), buckets)
        compared = new_phrase & (distinct > 1)
        p = order[compared]
        asked = _packed(_bucket_of(node[p], buckets), buckets, {
            "docs": doc[p], "nodes": node[p], "firsts": first[p], "strings": strings[p], "places": place[p],
            "triggers": trigger[p], "many": (distinct[compared] > _MANY).astype(np.uint8)})
        return _rows(_FOUND, spans, repeats, asked)

    return run


_QUESTIONS = "node long, first_doc long, firsts binary, strings binary, places binary, triggers binary, many binary"
_KINDS = {"firsts": np.int32, "strings": np.uint8, "places": np.uint8, "triggers": np.uint64, "many": np.uint8}


def _questions(table: pa.Table) -> pa.Table:
    """The phrases to be compared, one row per document, in the order of its text."""
    doc, node = _joined(table, "docs", np.int64), _joined(table, "nodes", np.int64)
    columns = {n: _joined(table, n, k) for n, k in _KINDS.items()}
    order = np.lexsort((columns["firsts"], node))
    cuts = np.flatnonzero(_starts(node[order]))
    parts = np.split(order, cuts[1:])
    return pa.table([pa.array(node[order][cuts]), pa.array(doc[order][cuts]), *[pa.array([_bytes(c[p]) for p in parts], pa.binary()) for c in columns.values()]],
                    names=_names(_QUESTIONS))


_CONTENTS = "bucket int, docs binary, nodes binary, firsts binary, strings binary, places binary, triggers binary, data binary, ends binary"


def _strings(data: bytes, first: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string of some phrases starts, and its hash."""
    at = np.repeat(first - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    return at, range_hash(running_sums(np.frombuffer(data, np.uint8)), at, at + LENGTH)


def _contents(asked: DataFrame, buckets: int) -> DataFrame:
    """The bytes of the phrases to be compared, packed by trigger.

    Phrases of a trigger that has many are sent as single strings, packed by their hashes. A string that
    stands earlier in the same batch is a span already.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts: dict[int, list] = {}
            single = []
            # In the order of the corpus; rows stored twice are one document.
            for r in sorted({r["node"]: r for r in b.to_pylist()}.values(), key=lambda r: (r["first_doc"], r["node"])):
                data = r["text"].encode("utf-8", "surrogatepass")
                first, strings, place, trigger, many = (np.frombuffer(r[n], k) for n, k in _KINDS.items())
                if many.any():
                    at, h = _strings(data, first[many == 1].astype(np.int64), strings[many == 1].astype(np.int64))
                    single.append((np.full(len(at), r["first_doc"]), np.full(len(at), r["node"]), at, h))
                for k, f, s, t, p, m in zip(*(x.tolist() for x in (_bucket_of(trigger, buckets), first, strings)), trigger, place.tolist(), many.tolist()):
                    if not m:
                        parts.setdefault(k, []).append((r["first_doc"], r["node"], f, s, p, t, data[f:f + s + LENGTH - 1]))
            out = []
            if parts:
                kinds = (np.int64, np.int64, np.int32, np.uint8, np.uint8, np.uint64)
                rows = [(k, *[_bytes(np.array(v, t)) for v, t in zip(c, kinds)], b"".join(c[6])) for k, c in ((k, list(zip(*x))) for k, x in parts.items())]
                out.append(pa.table([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=_names(_CONTENTS)[:-1]))
            if single:
                doc, node, at, h = (np.concatenate(c) for c in zip(*single))
                again = np.ones(len(h), bool)
                again[np.unique(h, return_index=True)[1]] = False
                out.append(_spans(node[again], at[again], at[again] + LENGTH, buckets))
                doc, node, at, h = (c[~again] for c in (doc, node, at, h))
                out.append(_packed(_bucket_of(h, buckets), buckets, {
                    "docs": doc, "nodes": node, "firsts": at.astype(np.int32), "strings": np.ones(len(h), np.uint8),
                    "places": np.zeros(len(h), np.uint8), "triggers": h}))
            if out:
                yield from _rows(_CONTENTS, *out).to_batches()

    return asked.select("text", *_names(_QUESTIONS)).mapInArrow(run, _CONTENTS)


def _compared(buckets: int):
    """For distinct phrases of one range of triggers, and single strings: the strings that also start earlier in the corpus."""
    def run(table: pa.Table) -> pa.Table:
        spans, table = _settled(table)
        alone = pc.is_null(table["data"])
        whole, alone = table.filter(pc.invert(alone)), table.filter(alone)
        table = pa.concat_tables([whole, alone])
        doc, node = _joined(table, "docs", np.int64), _joined(table, "nodes", np.int64)
        first, strings = _joined(table, "firsts", np.int32).astype(np.int64), _joined(table, "strings", np.uint8).astype(np.int64)
        place, trigger = _joined(table, "places", np.uint8).astype(np.int64), _joined(table, "triggers", np.uint64)
        of = np.repeat(np.arange(len(strings)), strings)
        k = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
        # Strings of whole phrases come first and are hashed here; a single one has its hash as its trigger.
        sums = running_sums(_joined(whole, "data", np.uint8))
        begin = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
        inside = len(of) - len(_joined(alone, "strings", np.uint8))
        at = (begin[of] + k)[:inside]
        h = trigger[of]
        h[:inside] = mixed(range_hash(sums, at, at + LENGTH) + h[:inside] * _MIX + (place[of] - k)[:inside].astype(np.uint64))
        by = np.lexsort((first, node, doc))
        rank = np.empty(len(strings), np.int64)  # place in the corpus; rows stored twice have the same
        rank[by] = np.cumsum(_starts(node[by], first[by]))
        order = np.lexsort((rank[of], h))
        start = np.flatnonzero(_starts(h[order]))
        again = np.zeros(len(of), bool)
        again[order] = rank[of][order] > np.repeat(rank[of][order][start], np.diff(np.append(start, len(of))))
        p, a = of[again], (first[of] + k)[again]
        return _rows(_SPANS, spans, _spans(node[p], a, a + LENGTH, buckets))

    return run


def _merged(table: pa.Table) -> pa.Table:
    """All repeated spans of each document, merged where they touch."""
    node = _joined(table, "nodes", np.int64)
    begin, end = _joined(table, "firsts", np.int32), _joined(table, "ends", np.int32)
    order = np.lexsort((begin, node))
    node, begin, end = node[order], begin[order], end[order]
    cuts = np.flatnonzero(_starts(node))
    rows = []
    for a, z in zip(cuts, np.append(cuts[1:], len(node))):
        reach = np.maximum.accumulate(end[a:z])
        new = np.concatenate([[True], begin[a + 1:z] > reach[:-1]])
        rows.append(_bytes(np.stack([begin[a:z][new], reach[np.append(np.flatnonzero(new)[1:], z - a) - 1]], axis=1)))
    return pa.table([pa.array(node[cuts]), pa.array(rows, pa.binary())], names=["node", "spans"])


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """doc_id, bytes, removed bytes and runs, the hash of what is left and, on demand, the text that is left.

    Removed is each byte covered by a string of LENGTH bytes that also starts earlier: in a document with a
    smaller doc_id (NULL is smallest), or earlier in the same one. Strings don't cross documents and are judged
    on the whole input. Rows stored twice are one document and get the same result. A NULL or empty text has
    no bytes. Where a cut splits a character, the text shows a replacement character. An empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    d = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), F.xxhash64("doc_id", text_key()).alias("node"),
                    text_or_empty().alias("text"))
    total = d.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(_LEAST_BUCKETS, math.ceil(total / _BUCKET_BYTES))
    found = store(_parse(d, buckets).groupBy("bucket").applyInArrow(_sorted_phrases(buckets), _FOUND), "phrases")

    asked = found.where("ends is null").groupBy("bucket").applyInArrow(_questions, _QUESTIONS)
    compared = _contents(d.join(asked, "node"), buckets).groupBy("bucket").applyInArrow(_compared(buckets), _SPANS)

    repeats = found.where("ends is not null").select(*_names(_SPANS))
    spans = store(repeats.unionByName(compared).groupBy("bucket").applyInArrow(_merged, "node long, spans binary"), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text, s in zip(*(b.column(i).to_pylist() for i in range(3))):
                data = text.encode("utf-8", "surrogatepass")
                runs = np.frombuffer(s or b"", np.int32).reshape(-1, 2)
                at, left = 0, []
                for begin, end in runs.tolist():
                    left.append(data[at:begin])
                    at = end
                rest = b"".join([*left, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(),
                             rest.decode("utf-8", "replace") if keep_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    out = d.join(spans, "node", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    return out.withColumn("doc_id", F.when(F.col("doc_id") > -2**63, F.col("doc_id")))
