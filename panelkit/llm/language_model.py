"""A word bigram model with deleted interpolation, in which every training word is a context.

The probability of a word mixes its share after the word before it with its share of all words. The
weight of the first depends on how often that earlier word was seen: contexts are put in levels by
their frequency, and expectation maximisation learns a weight for each level. It reads a part of the
training documents whose own counts are deleted first. After a word that no training document has,
the share of all words counts alone.

Texts are cut into slices. A slice counts its distinct words and pairs, sends each count once to the
bucket of its hash, and gets the corpus's total back. So a bucket gets at most one count from a slice
however common the word or pair is, and no vocabulary has to fit into one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import store, text_key, text_or_empty
from panelkit.llm.hashing import mixed, word_hashes
from panelkit.session import ship_package

SMOOTHING = 0.5  # added to each word's count, and to that of all unknown words together
HELD_OUT = 10  # one of so many training documents teaches the weights
_END = np.uint64(1)  # ends each text, and is the context of the next one's first word
_SLICE_TOKENS = 2_000_000
_TEXTS_AT_ONCE = 200
_BUCKET_BYTES = 25_000_000
_LEAST_BUCKETS = 24
_LEVELS = 66  # of contexts: unseen, then powers of two of their frequency
_BINS, _STEP, _ONE = 1200, 16, 1150  # of the ratio of both estimates, for learning: 16 to a power of two; the bin of 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PAIR_BITS = np.uint64(2**64 - 2**8)  # of a pair's hash; with 10**12 different pairs, one in 65,000 shares its count with another
_RATIO_BITS = np.uint32(2**32 - 2**11)  # of a stored ratio: four digits, while a text's score sums over all its tokens
_HALF = np.uint32(2**10)  # rounds a ratio to these bits

TEST, FIT, TEACH = 0, 1, 2  # documents that aren't counted, are counted, and are counted and teach the weights


def _packed(a: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, compressed: small numbers take little room."""
    data = np.ascontiguousarray(np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _numbers(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _bucket_of(h: np.ndarray, buckets: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _tokens(text: str) -> np.ndarray:
    return np.append(word_hashes(text), _END)


def _distinct(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the place of each value among them, in half the memory of np.unique."""
    order = np.argsort(a)
    a = a[order]
    first = np.ones(len(a), bool)
    np.not_equal(a[1:], a[:-1], out=first[1:])
    a = a[first]
    at = np.empty(len(order), np.int32)
    at[order] = np.cumsum(first, dtype=np.int32) - 1
    return a, at


def _pairs(words: np.ndarray, no: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the distinct pairs of neighbours, and each token's pair. `no` numbers the tokens' words."""
    codes = no.astype(np.int64)
    codes *= len(words)
    codes[1:] += no[:-1]
    codes[:1] += np.flatnonzero(words == _END)[:1]
    codes, at = _distinct(codes)
    h = mixed(mixed(words[codes // len(words)]) + words[codes % len(words)] * _MIX) & _PAIR_BITS
    order = np.argsort(h)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return h[order], place[at]


_COUNTS = "bucket int, slice long, words binary, word_n binary, word_taught binary, pairs binary, pair_n binary, pair_taught binary"
_TEXTS = "docs array<long>, roles binary, sizes binary, vocabulary binary, tokens binary"
_TOTALS = "slice long, bucket int, distinct_words long, word_n binary, word_taught binary, pair_n binary, pair_taught binary"
_FACTS = ("docs array<long>, roles binary, sizes binary, known binary, base binary, ratios binary, levels binary, learned binary, "
          "n_train long, n_taught long, distinct_words long")
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(n, _ARROW[t]) for n, t in (c.split() for c in columns.split(", "))])


def _slices(docs: DataFrame, buckets: int) -> DataFrame:
    """For each slice its counts, one row per bucket, and one row with the texts as numbers of its words."""
    schema = _schema(f"{_COUNTS}, {_TEXTS}")

    def counted(no: int, docs: list, roles: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        sizes, role = np.array([len(t) for t in tokens]), np.array(roles, np.int8)
        every = np.concatenate(tokens)
        tokens.clear()  # a slice's arrays are large, so none outlives its use
        words, at = _distinct(every)
        del every
        pairs, pair_at = _pairs(words, at)
        of = np.repeat(role, sizes)
        rows = [{"bucket": k, "slice": no} for k in range(buckets)]
        for name, keys, index in (("word", words, at), ("pair", pairs, pair_at)):
            n, taught = (np.bincount(index, x, len(keys)).astype(np.int32) for x in (of != TEST, of == TEACH))
            cuts = np.searchsorted(_bucket_of(keys, buckets), np.arange(buckets + 1))  # hashes are sorted, and so are their buckets
            for k, row in enumerate(rows):
                p = slice(cuts[k], cuts[k + 1])
                row |= {f"{name}s": _packed(np.diff(keys[p], prepend=np.uint64(0))), f"{name}_n": _packed(n[p]), f"{name}_taught": _packed(taught[p])}
        # Frequent words get small numbers.
        order = np.argsort(-np.bincount(at), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        rows.append({"bucket": int(_bucket_of(mixed(np.array([no], np.uint64)), buckets)[0]), "slice": no, "docs": docs, "roles": role.tobytes(), "sizes": _packed(sizes),
                     "vocabulary": words[order].tobytes(), "tokens": _packed(rank[at])})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no = TaskContext.get().partitionId() << 32
        ids, roles, tokens, size = [], [], [], 0
        for b in (b.slice(i, _TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            for doc_id, role, text in zip(*(b.column(i).to_pylist() for i in range(3))):
                t = _tokens(text)
                ids.append(doc_id)
                roles.append(role)
                tokens.append(t)
                size += len(t)
                if size >= _SLICE_TOKENS:
                    yield counted(no, ids, roles, tokens)
                    no += 1
                    ids, roles, tokens, size = [], [], [], 0
        if ids:
            yield counted(no, ids, roles, tokens)

    return docs.select("doc_id", "role", "text").mapInArrow(run, f"{_COUNTS}, {_TEXTS}")


def _totals(table: pa.Table) -> pa.Table:
    """For one bucket: the corpus's totals for each count of each slice. Texts pass through."""
    rows = table.to_pylist()
    texts, counts = ([r for r in rows if (r["tokens"] is None) == missing] for missing in (False, True))
    out = [{"slice": r["slice"], "bucket": r["bucket"], "distinct_words": 0} for r in counts]
    for name in ("word", "pair") if counts else ():
        parts = [np.cumsum(_numbers(r.pop(f"{name}s"), np.uint64), dtype=np.uint64) for r in counts]
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        parts = np.concatenate(parts)
        keys, at = _distinct(parts)
        del parts
        for kind in (f"{name}_n", f"{name}_taught"):
            n = np.bincount(at, np.concatenate([_numbers(r.pop(kind), np.int32) for r in counts]), len(keys)).astype(np.int64)
            for row, own in zip(out, np.split(n[at], cuts)):
                row[kind] = _packed(own)
            if kind == "word_n":
                out[0]["distinct_words"] = int((n > 0).sum())
    columns = ["slice", *_schema(_TEXTS).names]
    return pa.Table.from_pylist(out + [{c: r[c] for c in columns} for r in texts], _schema(f"{_TOTALS}, {_TEXTS}"))


def _facts(table: pa.Table) -> pa.Table:
    """For one slice: each token's ratio of both estimates, the context's level, and sums for the documents."""
    rows = table.to_pylist()
    text = next(r for r in rows if r["tokens"] is not None)
    totals = sorted((r for r in rows if r["tokens"] is None), key=lambda r: r["bucket"])
    sizes, roles = _numbers(text["sizes"], np.int64), np.frombuffer(text["roles"], np.int8)
    vocabulary = np.frombuffer(text["vocabulary"], np.uint64)
    order = np.argsort(vocabulary)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    no = place[_numbers(text["tokens"], np.uint32)]
    words = vocabulary[order]
    _, pair = _pairs(words, no)
    word_n, word_taught, pair_n, pair_taught = (np.concatenate([_numbers(r[c], np.int64) for r in totals])
                                                for c in ("word_n", "word_taught", "pair_n", "pair_taught"))
    before = np.concatenate([np.flatnonzero(words == _END), no[:-1]])

    def compared(both: np.ndarray, n: np.ndarray, p: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        after = n[before[p]]
        level = np.where(after > 0, np.log2(np.maximum(after, 1)).astype(np.uint8) + 1, 0).astype(np.uint8)
        return both[pair[p]] / np.maximum(after, 1) / (n[no[p]] + SMOOTHING), level

    ratio, level = compared(pair_n, word_n, slice(None))
    doc = np.repeat(np.arange(len(sizes)), sizes)
    teach = np.flatnonzero(roles[doc] == TEACH)
    r, seen_level = compared(pair_n - pair_taught, word_n - word_taught, teach)
    bins = np.where(r > 0, np.clip(np.log2(np.where(r > 0, r, 1)) * _STEP + _ONE, 1, _BINS - 1), 0).astype(np.int64)
    learned = np.bincount(seen_level * np.int64(_BINS) + bins, minlength=_LEVELS * _BINS)
    at = np.flatnonzero(learned)
    n = word_n[no]
    return pa.Table.from_pylist([{
        "docs": text["docs"], "roles": text["roles"], "sizes": text["sizes"], "known": np.bincount(doc, n > 0, len(sizes)).astype(np.int64).tobytes(),
        "base": np.bincount(doc, np.log10(n + SMOOTHING), len(sizes)).tobytes(), "ratios": _packed(ratio.astype(np.float32).view(np.uint32) + _HALF & _RATIO_BITS), "levels": _packed(level),
        "learned": np.stack([at, learned[at]]).tobytes(), "n_train": int(sizes[roles != TEST].sum()), "n_taught": len(teach),
        "distinct_words": sum(r["distinct_words"] for r in totals)}], _schema(_FACTS))


def learn_weights(learned: np.ndarray, scale: float, rounds: int = 60) -> np.ndarray:
    """The weight of the context's estimate for each level, from counts of (level, bin of the ratio).

    The ratios were taken before multiplying with `scale`. Each round takes the share of the mixture's
    probability that came from the context as its new weight.
    """
    r = np.where(np.arange(_BINS) > 0, scale * 2.0 ** ((np.arange(_BINS) - _ONE + 0.5) / _STEP), 0.0)
    n = learned.sum(axis=1)
    w = np.full(_LEVELS, 0.5)
    for _ in range(rounds):
        part = w[:, None] * r / (w[:, None] * r + 1 - w[:, None])
        w = np.clip((learned * part).sum(axis=1) / np.maximum(n, 1), 1e-6, 1 - 1e-6)
    # A level that no held-out event has keeps to the smoothed share of all words, and so do unseen contexts.
    w = np.where(n > 0, w, 1e-6)
    w[0] = 0
    return w


def score(docs: DataFrame) -> DataFrame:
    """Scores of all texts under a model of those whose `train` is true.

    `docs` has doc_id, text and train. Returned are doc_id, train, the number of tokens (words and one
    end), how many occur in training documents, the number of training tokens, and the logarithm (base 10)
    of the text's probability by smoothed word counts alone (`base_score`) and by the model (`score`).
    A NULL or empty text is its end alone. Rows stored twice get the same scores and count twice in training.
    Without training documents every word is unknown. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    teaches = F.pmod(F.xxhash64("doc_id", text_key()), F.lit(HELD_OUT)) == 0
    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"),
                    F.when(~F.coalesce("train", F.lit(False)), TEST).when(teaches, TEACH).otherwise(FIT).alias("role"))
    buckets = max(_LEAST_BUCKETS, math.ceil((d.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / _BUCKET_BYTES))
    totals = _slices(d, buckets).groupBy("bucket").applyInArrow(_totals, f"{_TOTALS}, {_TEXTS}")
    facts = store(totals.groupBy("slice").applyInArrow(_facts, _FACTS), "token-facts")

    def sum_learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for x in b.column(0).to_pylist():
                at, n = np.frombuffer(x, np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n)], names=["at", "n"])

    learned = np.zeros(_LEVELS * _BINS)
    for r in facts.select("learned").mapInArrow(sum_learned, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():  # at most _LEVELS * _BINS rows
        learned[r["at"]] = r["n"]
    tokens, taught, distinct = (int(x or 0) for x in facts.agg(F.sum("n_train"), F.sum("n_taught"), F.sum("distinct_words")).first())
    all_words = tokens + SMOOTHING * (distinct + 1)
    weights = learn_weights(learned.reshape(_LEVELS, _BINS), all_words - taught)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                n = _numbers(row["sizes"], np.int64)
                w = weights[_numbers(row["levels"], np.uint8)]
                gain = np.log10(1 - w + w * all_words * _numbers(row["ratios"], np.float32))
                base = np.frombuffer(row["base"], np.float64) - n * math.log10(all_words)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["docs"], pa.int64()), pa.array(np.frombuffer(row["roles"], np.int8) != TEST), pa.array(n),
                    pa.array(np.frombuffer(row["known"], np.int64)), pa.array(np.full(len(n), tokens)), pa.array(base),
                    pa.array(base + np.bincount(np.repeat(np.arange(len(n)), n), gain, len(n)))],
                    names=["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return facts.select("docs", "roles", "sizes", "known", "base", "ratios", "levels").mapInArrow(
        sums, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
