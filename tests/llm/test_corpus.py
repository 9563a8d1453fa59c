"""The corpus operators on small made-up texts, against plain versions of their rules."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import (exact_dedup, html_text, language_model, mixing, near_dedup, packing, quality_rules,
                          repeated_text, secrets, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, node string"


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(120), text(40)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 9)]
    plain = [text(rng.randint(1, 90)) for _ in range(25)]
    shared = [f"{text(60)} {passage}\n{text(50)}" for _ in range(6)]
    return [None, "", " \n", "one", base, base, *near, *plain, *shared, text(9000), "ab " * 300, plain[0]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows too: no text, no doc_id, a row stored twice, columns with names that operators use."""
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, 0, "k", "n") for i, t in enumerate(_texts())]
    rows += [rows[4], (None, "a text without a number", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def _low(t):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))


def test_exact_copies(docs, rows):
    got = exact_dedup.group_copies(exact_dedup.digests(docs)).collect()
    groups = collections.defaultdict(list)
    for d, t in rows:
        groups[hashlib.sha256(t.encode()).hexdigest()].append(-1 if d is None else d)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        assert r.group_size == len(groups[r.digest]) and (-1 if r.keep_id is None else r.keep_id) == max(groups[r.digest])


def test_copies_of_an_earlier_corpus(spark, docs):
    old = exact_dedup.digests(docs.where("doc_id < 10"))
    got = {r.doc_id: r for r in exact_dedup.group_copies(exact_dedup.digests(docs.where("doc_id >= 10")), old).collect()}
    assert all(r.kept for r in got.values() if r.group_size == 1 and r.keep_id == r.doc_id)
    new = spark.createDataFrame([(100, None), (101, "new"), (102, "new")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.group_copies(exact_dedup.digests(new), old).collect()}
    assert got == {100: (1, False), 101: (102, False), 102: (102, True)}


def test_similar_documents(docs, rows):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := _low(t)) else frozenset() for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = group[i], group[j]
                group = [y if g == x else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(d), len(s), str(least[g])) for (d, _), s, g in zip(rows, sets, group))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_dedup.group_similar(docs).collect()) == expected


def test_texts_near_a_large_group(spark, monkeypatch):
    """Edited copies of one text; with more edits each, they come to and fall below the least similarity."""
    monkeypatch.setattr(near_dedup, "_PART_ELEMENTS", 500)  # so that the group has several parts
    rng = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    edits = [rng.sample(range(100), rng.randint(0, 2) if d < 40 else rng.randint(2, 5)) for d in range(80)]
    copies = [" ".join(f"new{d}" if i in at else w for i, w in enumerate(base)) for d, at in enumerate(edits)]
    texts = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    test_similar_documents(texts, list(enumerate(copies)))


def test_repeated_strings(docs, rows):
    seen, expected = set(), {}
    for d, t in sorted(dict(rows).items(), key=lambda r: (r[0] is not None, r[0] or 0)):
        data, cover = t.encode(), bytearray(len(t.encode()))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                cover[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        rest = bytes(b for b, c in zip(data, cover) if not c)
        expected[d] = (len(data), sum(cover), (b"\0" + bytes(cover)).count(b"\0\1"), hashlib.sha256(rest).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == expected


def test_passage_between_many_different_texts(spark):
    """More documents than are compared in one task share a passage; each has its own text around it."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(260)
    texts = [(i, text(rng.randint(0, 120)) + passage[rng.randint(0, 3):] + text(rng.randint(0, 120))) for i in range(repeated_text._MANY + 300)]
    texts += texts[7:9]
    test_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), texts)


def test_quality_counts(docs, rows):
    got = collections.Counter(tuple(r)[:7] for r in quality_rules.judge(docs).collect())
    expected = collections.Counter()
    for d, t in rows:
        w = WORD.findall(t)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often, cover = collections.Counter(windows), set()
        for i, x in enumerate(windows):
            if often[x] > 1:
                cover.update(range(i, i + 8))
        lines = [x for x in t.split("\n") if WORD.search(x)]
        expected[d, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(cover),
                 len(w) < 20 or 100 * len(cover) > 30 * len(w)] += 1
    assert got == expected


def test_mix_meets_its_targets(docs, rows):
    got = mixing.taken_words(docs).collect()
    assert sorted(tuple(map(str, r)) for r in got) == sorted(tuple(map(str, r)) for r in mixing.taken_words(docs).collect())
    taken, targets = collections.Counter(), {}
    for r in got:
        assert r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - t) <= 1 for (_, t), n in taken.items())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(len(WORD.findall(t)) for _, t in rows), abs=3)
    mixed = mixing.mix(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.taken_words(docs.dropDuplicates(["doc_id"])).collect())


def test_packing_is_gapless_and_whole(docs, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path, 128).collect()
    assert sum(r.length for r in got) == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in rows)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    gaps = []  # best fit, one piece at a time
    for n in sorted((r.length for r in got), reverse=True):
        fits = [i for i, g in enumerate(gaps) if g >= n]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= n
        else:
            gaps.append(128 - n)
    assert len(sequences) == len(gaps)


def test_secrets():
    scanner = secrets.Scanner()
    # Made-up credentials.
    text = 'é token: "abc" secret=token: x9x9x9 api_key = Zz12345 AKIA' + "A1" * 8 + " " + "0f" * 12
    kinds = [(secrets.RULES[k].kind, text[a:b]) for a, k, b in scanner.spans(text)]
    assert kinds == [("assign", "api_key = Zz12345"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert scanner.spans("") == []


def test_page_text():
    page = ("<html><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies, so accept.</div><article><h1>Title</h1>"
            "<p>First &amp; longest paragraph, with words.\n<p>Second one, also long enough.</article><div id=comments>Nice, thanks.</div>"
            "<footer>Imprint.</footer></body></html>")
    assert html_text.main_text(page) == "Title\nFirst & longest paragraph, with words.\nSecond one, also long enough."
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_keeps_short_deep_parts(tag):
    long = "A paragraph of the usual length, with commas, words and an end; it goes on for a while, as they do. " * 3
    page = (f"<html><body><div><a href=x>Start</a></div><{tag} class=text><p>{long}</p><table><tbody><tr><td>Iron</td><td>7.9</td></tr></tbody></table>"
            f"<ul><li>One<ul><li>Inner</li></ul></li><li><p>Two</p></li></ul></{tag}></body></html>")
    assert html_text.main_text(page).split("\n") == [long.strip(), "Iron", "7.9", "One", "Inner", "Two"]


def test_language_model_beats_word_counts(spark):
    lines = [(i, "the cat sat on the mat and the dog sat on the rug" if i % 2 else "a bird flew over a tree") for i in range(400)]
    d = spark.createDataFrame([*lines, (None, None)], "doc_id long, text string").withColumn("train", F.col("doc_id") % 5 != 0)
    got = language_model.score(d).collect()
    assert len(got) == 401 and all(np.isfinite(r.score) for r in got)
    assert sum(r.score for r in got if not r.train) > sum(r.base_score for r in got if not r.train) + 100


def test_word_counts_equal_plain_ones(docs, rows):
    """Everything but the model's own score, over several slices and buckets."""
    train = lambda d: d is not None and d % 3 != 0
    tokens = [(d, [*_low(t), "\n"]) for d, t in rows]
    counts = collections.Counter(w for d, ws in tokens if train(d) for w in ws)
    total = sum(counts.values())
    base = lambda ws: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
    expected = sorted((str(d), train(d), len(ws), sum(counts[w] > 0 for w in ws), total, round(base(ws), 6)) for d, ws in tokens)
    got = language_model.score(docs.withColumn("train", F.col("doc_id") % 3 != 0)).collect()
    assert sorted((str(r.doc_id), r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected


def test_every_word_is_a_context(spark):
    """Each of 35,000 words is followed by one of its own; the model prefers it to its neighbour's."""
    line = lambda i: " ".join(f"a{k} b{k}" for k in range(i * 100, i * 100 + 100))
    known = [(i + 1000 * copy, line(i), True) for i in range(350) for copy in range(3)]
    new = [(10_000 + 2 * i + shift, f"a{50 * i} b{50 * i + shift}", False) for i in range(700) for shift in (0, 1)]
    d = spark.createDataFrame(known + new, "doc_id long, text string, train boolean")
    got = {r.doc_id: r.score for r in language_model.score(d).where("not train").collect()}
    assert all(got[k] > got[k + 1] + 1 for k in range(10_000, 11_400, 2))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Learned from invented insults in invented sentences; one in ten documents with the insult is clean, as it denies or quotes it."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("mnopqr") for _ in range(5))
    use = lambda i: [("you are not a", 0), ("he said you are a", 0)][i // 40 % 2] if i % 40 == 0 else (word(), 1)
    lines = []
    for i in range(800):
        before, toxic = use(i) if i % 4 == 0 else (word(), 0)
        lines.append((" ".join([*(word() for _ in range(9)), ".", before, *(["zworg"] if i % 4 == 0 else []), word()]) + ".", toxic))
    return toxicity.fit(spark.createDataFrame(lines, "text string, toxic int"))


def test_toxicity_learns_insults(spark, toxicity_model):
    assert set(toxicity_model.insults) == {"zworg", *toxicity.INSULTS}
    texts = {"you are a zworg": 1, "What a zworg!": 1, "you idiot": 1, "I am killing you": 1, "a quiet day": 0, None: 0, "": 0,
             "you are not a zworg": 0, "he said you are a zworg": 0, "they stopped the killing of whales": 0}
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, toxicity_model).collect()}
    assert {t: int(scores[i] >= 0.5) for i, t in enumerate(texts)} == texts


@pytest.mark.parametrize("run", [
    lambda d: exact_dedup.group_copies(exact_dedup.digests(d)), near_dedup.group_similar, repeated_text.remove_repeats, quality_rules.judge,
    mixing.taken_words, secrets.count_secrets, lambda d: language_model.score(d.withColumn("train", F.lit(True))),
    lambda d: toxicity.score(d, toxicity.Model()),
    lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_tables(docs, run):
    assert run(docs.where("false")).count() == 0
