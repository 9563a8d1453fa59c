"""Benchmark passages in documents, against a plain search for every window."""

import random
import re

import pytest

from panelkit.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = []
    for d, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((d, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def _tables():
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["the", "of", "Été", "Straße", "a1", *(f"w{k}" for k in range(40))]) for _ in range(n))
    items = [(i, text(rng.randint(10, 40))) for i in range(12)]
    items += [(12, "of the"), (13, "Rare"), (14, "one two, THREE"), (15, None), (16, "?!"), (None, text(15)), (3, text(12)), items[5]]
    part = lambda i, a, b: " ".join(items[i][1].split()[a:b])
    docs = [(i, text(rng.randint(0, 80))) for i in range(20)]
    docs += [(20, None), (21, ""), (22, items[0][1].upper().replace("É", "é")), (23, f"{text(9)}; {part(1, 0, 10)}! {text(5)}"), (24, part(2, 0, 9)),
             (25, f"{part(3, 0, 12)} {part(4, 0, 12)}"), (26, f"{items[5][1]} {items[5][1]} rare"), (27, items[17][1]), (28, items[18][1]),
             (29, " ".join([text(3000), items[6][1], text(3000)])), (None, items[7][1]), (20, None), (22, items[0][1])]
    return [*docs, docs[25]], items


@pytest.mark.parametrize("block", [decontamination.BLOCK_WINDOWS, 40])
def test_finds_equal_a_plain_search(spark, block):
    docs, items = _tables()
    got = decontamination.find_items(
        spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, key string, window int").repartition(3),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, items int"), block)
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, _plain(docs, items)))


def test_empty_tables(spark):
    docs, items = _tables()
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.find_items(docs.where("false"), items).count() == 0
    assert {r.n_hit for r in decontamination.find_items(docs, items.where("false")).collect()} == {0}
