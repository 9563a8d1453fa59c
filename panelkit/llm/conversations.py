"""Repair of conversations whose turns are out of order: the cheapest edits that restore the alternation.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Damaged
turns are kept, given another role or deleted, and missing ones inserted. Dynamic programming over the
turns holds, for each role that the repaired conversation may end with, the cheapest edits so far.

Edits are linked nodes that point to the edit before, so all candidates share their common beginnings,
and a step costs one node however long the conversation is. Of equally cheap edits the first in ASCII
order wins. Each node has a rolling hash of all edits up to it and links to its 1st, 2nd, 4th ... ancestor,
so the place where two candidates begin to differ is found in log n steps. Equal hashes are checked
edit by edit, back to the node that both share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import SPACE
from panelkit.session import ship_package

RETYPE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs; the last is for each turn left with a cut-off text
_NAMES = {"u": "user", "a": "assistant"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1

# What a repaired conversation may end with: nothing, the system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})


class Edits:
    """Strings that grow at their end and share their beginnings; 0 is the empty one."""

    def __init__(self, base: int = _BASE, prime: int = _PRIME) -> None:
        self._base, self._prime = base, prime
        self._edit, self._hash, self._length, self._up = [""], [0], [0], [()]

    def add(self, to: int, edit: str) -> int:
        """The string `to` with one more character."""
        up, step = [to], 0
        while len(self._up[up[-1]]) > step:  # the ancestor twice as far is as far again from that one
            up.append(self._up[up[-1]][step])
            step += 1
        self._edit.append(edit)
        self._hash.append((self._hash[to] * self._base + ord(edit)) % self._prime)
        self._length.append(self._length[to] + 1)
        self._up.append(tuple(up))
        return len(self._edit) - 1

    def _cut(self, node: int, length: int) -> int:
        """The first `length` characters of a string."""
        while self._length[node] > length:
            node = self._up[node][(self._length[node] - length).bit_length() - 1]
        return node

    def _first_difference(self, a: int, b: int) -> tuple[int, int]:
        """The shortest beginnings of two strings of one length that differ; (0, 0) if none do."""
        x, y = a, b
        if self._hash[x] != self._hash[y]:
            for step in range(len(self._up[x]) - 1, -1, -1):
                if step < len(self._up[x]) and self._hash[self._up[x][step]] != self._hash[self._up[y][step]]:
                    x, y = self._up[x][step], self._up[y][step]
            differ = (x, y)
            x, y = self._up[x][0], self._up[y][0]
        else:
            differ = (0, 0)
        while x != y:  # the hashes agree from here on; an earlier difference would be a collision
            if self._edit[x] != self._edit[y]:
                differ = (x, y)
            x, y = self._up[x][0], self._up[y][0]
        return differ if self._edit[differ[0]] != self._edit[differ[1]] else (0, 0)

    def less(self, a: int, b: int) -> bool:
        """Whether string `a` comes before `b`."""
        n = min(self._length[a], self._length[b])
        x, y = self._first_difference(self._cut(a, n), self._cut(b, n))
        return self._edit[x] < self._edit[y] if x != y else self._length[a] < self._length[b]

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self._edit[node])
            node = self._up[node][0]
        return "".join(reversed(out))


@dataclass
class Repair:
    """The state of one conversation's repair after some of its turns; texts aren't kept.

    Candidates are (cost, edits, hash of the repaired text). A hash is copied before it is changed.
    """

    edits: Edits = field(default_factory=Edits)
    best: list = field(default_factory=lambda: [(0, 0, hashlib.sha256()), None, None, None])
    seen: set = field(default_factory=set)
    turns: set = field(default_factory=set)
    last: str | None = None
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def __post_init__(self) -> None:
        self._insert()

    def _offer(self, best: list, end: int, cost: int, edits: int, edit: str, text, line: str | None, first: bool) -> None:
        """Make a candidate the one for its `end` if it is cheaper, or as cheap and first in order."""
        old = best[end]
        if old and old[0] < cost:
            return
        node = self.edits.add(edits, edit)
        if old and old[0] == cost and not self.edits.less(node, old[1]):
            return
        if line is not None:
            text = text.copy()
            text.update((line if first else "\n" + line).encode("utf-8", "surrogatepass"))
        best[end] = (cost, node, text)

    def _insert(self) -> None:
        """Offer an inserted turn after each candidate; the user turn comes last, so that it can follow an inserted one."""
        for end in (_NOTHING, _SYSTEM, _ASSISTANT, _USER):
            if self.best[end]:
                cost, edits, text = self.best[end]
                role = "a" if end == _USER else "u"
                self._offer(self.best, _NEXT[end][role], cost + INSERT, edits, "I", text, f"{_NAMES[role]}:", end == _NOTHING)

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn."""
        if turn is not None:
            self.turns.add(turn)
        if self.last is not None and self.last + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = role[:1]
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        words = text.strip(SPACE)
        must_go, extra = True, 0
        if not words:
            self.blank += 1
        elif key in self.seen:
            self.duplicate += 1
        else:
            must_go = False
            if words[-1] not in ".!?":
                self.truncated += 1
                extra = UNFINISHED
        self.seen.add(key)
        best: list = [None] * 4
        for end, old in enumerate(self.best):
            if not old:
                continue
            cost, edits, so_far = old
            self._offer(best, end, cost + DELETE, edits, "D", so_far, None, False)
            if must_go:
                continue
            if role[:1] in _NEXT[end]:
                self._offer(best, _NEXT[end][role[:1]], cost + extra, edits, "K", so_far, f"{role}:{text}", end == _NOTHING)
            new = "a" if end == _USER else "u"
            self._offer(best, _NEXT[end][new], cost + RETYPE + extra, edits, "R", so_far, f"{_NAMES[new]}:{text}", end == _NOTHING)
        self.best = best
        self._insert()

    def result(self) -> dict:
        ends = [b for b in (self.best[_NOTHING], self.best[_ASSISTANT]) if b]
        cost, edits, text = ends[0]
        for b in ends[1:]:
            if b[0] < cost or b[0] == cost and self.edits.less(b[1], edits):
                cost, edits, text = b
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
                "cost": cost, "audit": self.edits.text(edits), "repaired_sha256": text.hexdigest()}


_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation, and the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text; other columns are not read. Turns are taken by number, those
    without one first, and by role and text where numbers are equal. A NULL role or text reads as one space.
    A turn is faulty if it is blank, repeats an earlier one, or breaks off without `.`, `!` or `?`. Blank and
    repeated ones are always deleted.

    `audit` has one letter for each edit: Keep, Retype (written R), Delete, Insert. `gaps` counts missing numbers,
    `illegal` neighbours whose roles don't follow each other. Each conversation of `conversations` (conv_id) gets a row,
    also without turns. Rows of an empty table give none.

    Turns stream through a task in order: of each only a few numbers stay, so a very long conversation
    needs no room for its texts.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("present", F.lit(False)), allowMissingColumns=True)
    order = ["conv_id", "present", F.col("turn").asc_nulls_first(), "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _SCHEMA.split(", ")])
        now, state, out = None, None, []
        for b in batches:
            for conv_id, present, turn, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if state is None or conv_id != now:
                    if state:
                        out.append({"conv_id": now} | state.result())
                    now, state = conv_id, Repair()
                if present:
                    state.add(turn, role, text)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": now} | state.result()], schema)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, _SCHEMA)
