"""Repaired conversations, against every possible list of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from panelkit.llm.conversations import Edits, Repair, repair

NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _plain(turns):
    """The cheapest edits by trying all, with up to two inserted turns in each place."""
    best = None
    faults = _faults(turns)
    inserts = ["", "u", "a", "ua", "au"]
    for places in itertools.product(inserts, repeat=len(turns) + 1):
        options = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]
        for edits in itertools.product(*options):
            cost, audit, lines = 0, "", []
            for k, place in enumerate(places):
                for r in place:
                    cost, audit = cost + 2, audit + "I"
                    lines.append((NAMES[r], ""))
                if k == len(turns):
                    break
                e, (_, role, text) = edits[k], turns[k]
                audit += e[0]
                cost += {"D": 3, "K": 0, "R": 2}[e[0]] + (e != "D" and faults[k] == "truncated")
                if e != "D":
                    lines.append((role if e == "K" else NAMES[e[1]], text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())
    return best


def _random_turns(rng, n):
    text = lambda: rng.choice(["Yes.", "No!", "Why?  ", "and then", "", " ", "é\n", f"Number {rng.randrange(9)}."])
    return [(rng.choice([None, i]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), text()) for i in range(n)]


def test_repairs_are_the_cheapest():
    rng = random.Random(4)
    for n in (0, 1, 2, 2, 2, *[3] * 25):
        turns = _random_turns(rng, n)
        state = Repair()
        for t in turns:
            state.add(*t)
        got = state.result()
        assert (got["cost"], got["audit"], got["repaired_sha256"]) == _plain(turns), turns
        assert [got[k] for k in ("blank", "duplicate", "truncated")] == [_faults(turns).count(k) for k in ("blank", "duplicate", "truncated")]


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])
def test_shared_edits_compare_like_strings(prime):
    """Also with hashes that nearly always collide."""
    rng = random.Random(prime)
    edits, strings = Edits(prime=prime), [""]
    for _ in range(400):
        to = rng.randrange(max(0, len(strings) - 30), len(strings))
        letter = rng.choice("DIK")
        strings.append(strings[to] + letter)
        assert edits.add(to, letter) == len(strings) - 1
    for _ in range(4000):
        a, b = rng.randrange(len(strings)), rng.randrange(len(strings))
        assert edits.less(a, b) == (strings[a] < strings[b])
    assert all(edits.text(i) == s for i, s in enumerate(strings))


def test_a_very_long_conversation():
    state = Repair()
    for i in range(30_000):
        state.add(i, ("user", "assistant")[i % 2], f"Turn {i}.")
    assert state.result()["audit"] == "K" * 30_000


def test_repair_of_a_table(spark):
    rng = random.Random(6)
    rows = [(c, *t, "x") for c in [None, *range(40)] for t in _random_turns(rng, c or 3 if (c or 3) < 9 else 9)]
    rows += [(50, 1, None, None, "x"), (50, 5, "user", "Hello.", "x"), (50, 5, "user", "Hello.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, present string")
    ids = spark.createDataFrame([(i,) for i in [None, *range(60), 3]], "conv_id long")
    got = {r.conv_id: r for r in repair(turns.repartition(5), ids).collect()}
    assert len(got) == 61
    assert tuple(got[59])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert tuple(got[50])[1:8] == (3, 1, 1, 0, 2, 8, "DKDI")
    for c in [None, *range(40)]:
        state = Repair()
        for t in sorted((r[1:4] for r in rows if r[0] == c), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
            state.add(*t)
        assert {"conv_id": c} | state.result() == got[c].asDict()
    assert repair(turns.where("false")).count() == 0
