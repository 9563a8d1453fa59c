"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces are sorted by length and matched with gaps in rounds, the longest pieces first. In a round
each piece goes to the smallest gap that holds it; pieces that want the same gap are put in order by
rank, and the gaps shrink before the next round. Pieces of one length are interchangeable, and so
are gaps of one size. A round therefore works on the counts of each, at most SEQUENCE of either, and
gives ranges of ranks. Spark counts the lengths, ranks all pieces and looks up their ranges in
parallel; the rows never meet in one task.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from panelkit.llm.common import store, text_or_empty
from panelkit.session import ship_package

SEQUENCE = 2048  # tokens
DOCUMENT_END = 0
_CACHED_WORDS = 1_000_000
# Python's split() takes these for white space, the tokenizers don't.
_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")

_PIECES = ("doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long")


class WordEncoder:
    """Token ids of whole texts, with the ids of each word kept for its next occurrence.

    It fits tokenizers that never join tokens across white space, such as BPE with word ends.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        split = [t.split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        self.known.update(zip(new, self._ids(new)))
        for t, words in zip(texts, split):
            if _SEPARATORS.isdisjoint(t):
                yield b"".join(map(self.known.__getitem__, words))
            else:
                yield self._ids([t])[0]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words that they have met."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's tokens and its end mark, cut into pieces of at most `sequence` tokens.

    `part` and `nth` number the pieces of one length: `nth` counts them within the task `part`.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from panelkit.llm.packing import _encoder  # the worker's own module, not a copy sent with the task

        encoder = _encoder(tokenizer_file)
        seen: Counter[int] = Counter()
        part = TaskContext.get().partitionId()
        end = np.array([DOCUMENT_END], "<u4").tobytes()
        step = 4 * sequence
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo in range(0, len(ids), 256):
                rows = []
                for doc_id, tokens in zip(ids[lo:lo + 256], encoder.encode(texts[lo:lo + 256])):
                    tokens += end
                    for i, at in enumerate(range(0, len(tokens), step)):
                        own = tokens[at:at + step]
                        n = len(own) // 4
                        rows.append((doc_id, i, at // 4, n, zlib.crc32(own), part, seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return text.mapInArrow(cut, _PIECES)


def match_lengths(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Best fit for `counts[length]` pieces of each length, the longest first.

    Returns ranges (length, first rank, first sequence, pieces to a sequence, offset): the pieces of
    that length from that rank on, up to the next range, fill consecutive sequences from the offset.
    """
    ranges: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of (first sequence, how many)
    sizes: list[int] = []  # keys of gaps, in order
    opened = 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(sizes, length)
            if i < len(sizes):
                size = sizes[i]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[i]
            else:
                size, first, n = sequence, opened, -(-left // (sequence // length))
                opened += n
            each = size // length
            used = min(n, -(-left // each))
            placed = min(left, used * each)
            ranges.append((length, rank, first, each, sequence - size))
            whole = placed // each
            leave(size - each * length, first, whole)
            if whole < used:
                leave(size - (placed - whole * each) * length, first + whole, 1)
            leave(size, first + used, n - used)
            rank, left = rank + placed, left - placed
    return ranges


def pack(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece with its sequence and the offset there.

    A NULL or empty text is its end mark alone. Rows stored twice are packed twice. An empty table
    gives an empty result. Only `doc_id` and `text` are read.
    """
    pieces = store(token_pieces(docs, tokenizer_file, sequence), "pieces")
    parts = store(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    below = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `sequence` rows
    found = match_lengths(counts, sequence)
    spark = docs.sparkSession
    ranges = spark.createDataFrame(found, "length int, first_rank long, first_sequence long, each long, begin int")
    ranges = ranges.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first_rank", "first_sequence", "each", "begin"))).alias("ranges"))
    p = pieces.join(parts.select("length", "part", "before"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    p = p.join(F.broadcast(ranges), "length")  # one row per length, at most `sequence`
    p = p.withColumn("r", F.element_at(F.filter("ranges", lambda r: r["first_rank"] <= F.col("rank")), -1))
    nth = F.col("rank") - F.col("r.first_rank")
    return p.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("r.first_sequence") + F.floor(nth / F.col("r.each"))).cast("long").alias("sequence_id"),
                    (F.col("r.begin") + nth % F.col("r.each") * F.col("length")).cast("long").alias("offset"))
