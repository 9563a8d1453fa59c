"""Search for credentials with one automaton for all rules.

The rules' expressions are compiled together: to a nondeterministic automaton, by subset construction
to a deterministic one, and that is minimised into a single array of transitions over bytes. A text is
read once. Where the automaton reports a rule, the rule's own expression is matched from the last place
where no rule was under way, which gives the exact span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import text_or_empty
from panelkit.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    `pattern` is the whole expression. `sign` describes the shortest text that shows a
    match to be under way: literals, classes, groups, ?, *, + and counts. At least `least` characters must lie in
    the pattern's last group (or in the match, without groups), else the match is dropped.
    """

    kind: str
    pattern: str
    sign: str
    least: int


def either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "(" + "|".join(either_case(w) for w in ("password", "passwd", "secret", "token", "api_?key")) + ")"
_VALUE = "[A-Za-z0-9+/_.=-]"

BASE_RULES = (
    Rule("assign", _NAMES + r"""["']?\x20*[:=]\x20*["']?(""" + _VALUE + "+)", _NAMES + r"""["']?\x20*[:=]\x20*["']?""" + _VALUE, 6),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", 20),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24}", 24),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]", 24),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]", 30),
)
RULES = BASE_RULES + MORE_RULES


class _Graph:
    """A nondeterministic automaton: free moves and moves on sets of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.on: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append([])
        return len(self.free) - 1

    def add(self, sign: str) -> tuple[int, int]:
        """Add an expression; returns its first and last state."""
        self.text, self.at = sign, 0
        ends = self._either()
        if self.at != len(sign):
            raise ValueError(f"can't read {sign!r} from {sign[self.at:]!r}")
        return ends

    def _next(self) -> str:
        return self.text[self.at:self.at + 1]

    def _either(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.free[first].append(a)
            self.free[b].append(last)
            if self._next() != "|":
                return first, last
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self._next() not in ("", "|", ")"):
            begin = self.at
            a, b = self._atom()
            end = self.at
            low, high = self._count()
            after = self.at
            for i in range(max(low, high or 0, 1)):
                if i:  # a further copy of the same part
                    self.at = begin
                    a, b = self._atom()
                self.free[last].append(a)
                if i >= low:
                    self.free[last].append(b)
                last = b
            if high is None:  # without an upper bound, the last copy may come again
                loop = self.state()
                self.free[last].append(loop)
                self.free[loop].append(a)
                last = loop
            self.at = after if after > end else end
        return first, last

    def _count(self) -> tuple[int, int | None]:
        m = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(self.text, self.at)
        if not m:
            return 1, 1
        self.at = m.end()
        if m[0][0] != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[m[0]]
        return int(m[1]), int(m[3]) if m[3] else None if m[2] else int(m[1])

    def _atom(self) -> tuple[int, int]:
        c = self._next()
        self.at += 1
        if c == "(":
            ends = self._either()
            self.at += 1
            return ends
        self.at -= 1
        m = re.compile(r"\[(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|.", re.S).match(self.text, self.at)
        self.at = m.end()
        # Sets of bytes are read by the standard library, one byte at a time.
        fits = re.compile(m[0].encode() if len(m[0]) > 1 else re.escape(m[0]).encode(), re.S)
        first, last = self.state(), self.state()
        self.on[first].append((frozenset(b for b in range(256) if fits.fullmatch(bytes([b]))), last))
        return first, last


@dataclass(frozen=True)
class Automaton:
    """`moves[state + byte]` is the next state; states are multiples of 256 and 0 means nothing is under way.

    States from `found` on report the rules in `reports`.
    """

    moves: list[int]
    found: int
    reports: dict[int, tuple[int, ...]]


def _minimised(moves: list[list[int]], reports: list[tuple[int, ...]]) -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """Merge states that no text can tell apart; the first state stays first."""
    group = {r: i for i, r in enumerate(dict.fromkeys(reports))}
    of = [group[r] for r in reports]
    while True:
        signs = [(of[s], *(of[t] for t in row)) for s, row in enumerate(moves)]
        group = {x: i for i, x in enumerate(dict.fromkeys(signs))}
        new = [group[x] for x in signs]
        if len(group) == len(set(of)):
            break
        of = new
    first = {g: s for s, g in reversed(list(enumerate(new)))}
    return [[new[t] for t in moves[first[g]]] for g in range(len(first))], [reports[first[g]] for g in range(len(first))]


@lru_cache(maxsize=8)
def compile_rules(signs: tuple[str, ...]) -> Automaton:
    """One deterministic automaton that reports each sign wherever it ends."""
    graph = _Graph()
    start = graph.state()
    ends = {}
    for i, sign in enumerate(signs):
        a, b = graph.add(sign)
        graph.free[start].append(a)
        ends[b] = i

    def closure(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for t in graph.free[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(s for s in seen if graph.on[s] or s in ends)

    begin = closure({start})  # a match may begin at every byte
    number, order, moves = {begin: 0}, [begin], []
    for states in order:
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for on, t in graph.on[s]:
                for b in on:
                    targets[b].add(t)
        row, known = [], {}
        for t in targets:
            key = frozenset(t)
            if key not in known:
                known[key] = closure(t) | begin
            full = known[key]
            if full not in number:
                number[full] = len(order)
                order.append(full)
            row.append(number[full])
        moves.append(row)
    moves, reports = _minimised(moves, [tuple(sorted(ends[s] for s in states if s in ends)) for states in order])
    # States that report come last, so one comparison finds them.
    rank = sorted(range(len(moves)), key=lambda s: (bool(reports[s]), s))
    place = {s: i * 256 for i, s in enumerate(rank)}
    return Automaton([place[t] for s in rank for t in moves[s]], min((place[s] for s in rank if reports[s]), default=len(moves) * 256),
                     {place[s]: reports[s] for s in rank if reports[s]})


class Scanner:
    """Finds the spans of all rules in one pass over a text's bytes."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.automaton = compile_rules(tuple(r.sign for r in rules))
        self.patterns = [re.compile(r.pattern.encode()) for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in code points; for each rule leftmost and without overlaps."""
        data = text.encode("utf-8", "surrogatepass")
        moves, found, reports = self.automaton.moves, self.automaton.found, self.automaton.reports
        done = [0] * len(self.rules)  # where each rule's next match may begin
        out = []
        state = clear = 0
        for i, byte in enumerate(data):
            state = moves[state + byte]
            if not state:
                clear = i
            elif state >= found:
                for k in reports[state]:
                    while done[k] <= i:  # earlier, shorter matches may come before the reported one
                        m = self.patterns[k].search(data, max(clear, done[k]))
                        if m is None:
                            done[k] = len(data)
                            break
                        done[k] = m.end()
                        last = m.lastindex or 0
                        if m.end(last) - m.start(last) >= self.rules[k].least:
                            out.append((m.start(), k, m.end()))
        out.sort()
        if len(data) != len(text):
            out = [(len(data[:a].decode("utf-8", "surrogatepass")), k, len(data[:b].decode("utf-8", "surrogatepass"))) for a, k, b in out]
        return out


def find_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and the spans (kind, start, end) of each whole text, by start, then in the order of the rules.

    A NULL or empty text has none. Rows stored twice give two rows. Only `doc_id` and `text` are read.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for b in batches:
            spans = [[{"kind": rules[k].kind, "start": a, "end": e} for a, k, e in scanner.spans(t)] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return text.mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def count_secrets(docs: DataFrame) -> DataFrame:
    """Counts of the three base kinds, a digest of their spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*[r.kind for r in BASE_RULES]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == r.kind), False)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return find_spans(docs).select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                                   joined(F.col("spans")).alias("spans"))
