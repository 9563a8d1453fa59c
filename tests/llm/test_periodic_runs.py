"""Periodic runs of words, against a plain search over all periods."""

import random

import numpy as np
from hypothesis import given, settings, strategies as st

from panelkit.llm import periodic_runs


def _plain(words):
    """For each period, every longest stretch that has it as its smallest one."""
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                smaller = any(all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, q))
                if not smaller:
                    runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 7)), max_size=8))
def test_runs_equal_a_plain_search(parts):
    words = [w for unit, times in parts for w in unit * times]
    assert periodic_runs.find_runs(np.array(words, np.int64)) == _plain(words)


def test_long_periods_and_very_long_texts():
    rng = random.Random(1)
    unit = [rng.randrange(50) for _ in range(333)]
    words = [*range(100, 200), *(unit * 5)[:1500], *range(300, 330)]
    assert (100, 1500, 333) in periodic_runs.find_runs(np.array(words))
    assert periodic_runs.find_runs(np.zeros(3_000_000, np.int64)) == [(0, 3_000_000, 1)]
    assert periodic_runs.find_runs(np.arange(3_000_000)) == []


def test_collapse(spark):
    """Only ASCII white space separates words, so a no-break space is part of one."""
    texts = [None, "", " \t ", "a b", "x go go go go go go y", "a\xa0b " * 6 + "end", "no no no no no", "one two three\nfour " * 4, "x go go go go go go y"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse(docs).orderBy("doc_id").collect()]
    assert got == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "a b"), (4, [(1, 6, 1)], "x go y"), (5, [(0, 6, 1)], "a\xa0b end"), (6, [], "no no no no no"),
        (7, [(0, 16, 4)], "one two three four"), (8, [(1, 6, 1)], "x go y")]
    assert periodic_runs.collapse(docs.where("false")).count() == 0
