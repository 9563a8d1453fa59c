"""Stretches of words that repeat with a period, found by seeds that are extended along diagonals.

Words that repeat with period q equal those q places on: in a table of all word pairs they lie on the
diagonal with lag q. A run of at least `COPIES` periods guarantees equal k-grams q places apart, where k
may be anything from q up to three periods, so lags are split into classes (k/2, k] that share one index
of k-grams. As k is no less than the period, the next occurrence of a k-gram inside a run is exactly one
period on: it is enough to look at neighbouring occurrences, not at all pairs. Each such pair is a seed,
and is extended in both directions as long as the words agree. A table holds how far each lag has been
covered, so that the many seeds of one run are extended once.

Every text is handled whole and by itself, so the work is spread over Spark's tasks without a shuffle,
and grows with n log n for a text of n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import SPACE, text_or_empty
from panelkit.session import ship_package

COPIES = 4  # periods in a run, at least
LEAST_WORDS = 6
SEED = LEAST_WORDS - 1  # words that a run of the least length has in common with itself, one place on

_SPLIT = str.maketrans(SPACE, " " * len(SPACE))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many places from the start on `a` and `b` have the same values."""
    done, step = 0, 16
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done += step
        step *= 4
    return len(a)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, in order of start, then period.

    `words` has one number for each word, equal for equal words. A run has at least `COPIES` periods and
    `LEAST_WORDS` words, and no word beside it continues its period.
    """
    n, k, runs = len(words), SEED, []
    if n < LEAST_WORDS:
        return runs
    grams = words.astype(np.int64)
    for j in range(1, k):  # names for the k-grams, made one word longer at a time
        grams = np.unique(grams[:-1] * n + words[j:], return_inverse=True)[1]
    while True:
        order = np.argsort(grams, kind="stable")
        lags = np.diff(order)
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            return sorted(runs, key=lambda r: (r[0], r[2]))  # longer grams don't repeat either
        seed = np.flatnonzero(again & (lags <= k) & (lags > (k // 2 if k > SEED else 0)))
        at, lag = order[seed], lags[seed]
        by_lag = np.lexsort((at, lag))
        at, lag = at[by_lag], lag[by_lag]
        cuts = np.flatnonzero(np.diff(lag, prepend=-1, append=-1))
        for low, high in pairwise(cuts.tolist()):
            q, places, covered = int(lag[low]), at[low:high], 0
            i = 0
            while i < len(places):
                p = int(places[i])
                begin = p - _agreeing(words[covered:p][::-1], words[covered + q:p + q][::-1])
                covered = p + _agreeing(words[p:n - q], words[p + q:])
                length = covered + q - begin
                if length >= max(LEAST_WORDS, COPIES * q):
                    runs.append((begin, length, q))
                i = int(np.searchsorted(places, covered))
        if COPIES * k >= n:  # the next class begins with lag k + 1
            return sorted(runs, key=lambda r: (r[0], r[2]))
        # A gram twice as long is a pair of neighbouring ones.
        grams = np.unique(grams[:-k] * n + grams[k:], return_inverse=True)[1]
        k *= 2


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """True for each of `n` words that lies in no run after its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def numbered(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, and a number for each that equal words share."""
    words = [w for w in text.translate(_SPLIT).split(" ") if w]
    numbers: dict[str, int] = {}
    return words, np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, its runs, and the text with one period left of each run.

    `runs` is an array of (start, length, period) in words, by start, then period. `collapsed` holds the
    kept words joined by single spaces. A NULL or empty text has no runs and an empty `collapsed`. Rows stored
    twice give two rows. Only doc_id and text are read, so other columns may have any name.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, texts = [], []
            for text in b.column(1).to_pylist():
                words, numbers = numbered(text)
                found = find_runs(numbers)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(" ".join(w for w, k in zip(words, kept_words(len(words), found)) if k) if found else " ".join(words))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(runs, _RUNS), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return d.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
