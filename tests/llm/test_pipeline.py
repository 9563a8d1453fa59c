"""Each stage of the corpus pipeline, and the pipeline as a whole, on made-up documents."""

import collections
import os
import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
# Names that the operators use themselves.
CLASHES = ("_key", "_rows", "_id", "_chosen", "row", "key", "id", "words", "runs", "node", "component", "a.b")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    words = ["the", "of", "and", "in", *("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(500))]
    text = lambda n: " ".join(rng.choice(words[:4]) if rng.random() < 0.3 else rng.choice(words) for _ in range(n))
    base = text(150).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 90)]
    plain = [text(rng.randint(30, 120)) for _ in range(20)]
    texts = [None, "", "too short", "go " * 60, " ".join(base), *near, *plain, plain[0], plain[0], plain[1]]
    rows = [(i, t, f"s{i % 2}", len(t or ""), *([f"{c}{i}" for c in CLASHES])) for i, t in enumerate(texts)]
    rows.append(rows[10])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHES)).repartition(3).cache()


@pytest.mark.parametrize("stage, left", [
    ("quality rules", lambda i, t: i > 3), ("exact dedup", lambda i, t: i not in (0, 7, 27, 8)), ("near dedup", lambda i, t: i not in (5, 6, 27, 28, 29))])
def test_filters_keep_whole_rows(spark, docs, stage, left):
    got = STAGES[stage](spark, docs, "")
    assert got.columns == docs.columns
    rows = [tuple(r) for r in got.collect()]
    assert len(set(rows)) == len(rows) - (stage == "quality rules")  # only this stage leaves a row that is stored twice
    assert set(rows) == {tuple(r) for r in docs.collect() if left(r.doc_id, r.text)}


def test_mix_keeps_columns_and_parts_of_texts(spark, docs):
    given = {r.doc_id: r for r in docs.collect()}
    got = STAGES["source mixing"](spark, docs, "")
    assert got.columns == docs.columns
    rows, taken = got.collect(), collections.Counter()
    for r in rows:
        old = given[r.doc_id]
        assert tuple(r)[4:] == tuple(old)[4:] and r.n_chars == len(r.text)
        assert not collections.Counter(r.text.split()) - collections.Counter(old.text.split())
        taken[r.source] += len(r.text.split())
    assert set(taken) == {"s0", "s1"}


def test_whole_pipeline(spark, docs, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in got}
    assert ids <= set(range(4, 30)) - {5, 6, 7, 27, 8} and len(ids) > 10
    fill = collections.Counter()
    for r in got:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048
