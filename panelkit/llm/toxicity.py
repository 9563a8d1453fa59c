"""Toxicity by a weighted grammar of clauses.

Small transducers for negation, reported speech, insults, threats and their targets are composed into
one table. It reads a clause word by word and ends with the clause's pattern, such as an insult at a
target, a denied insult or a quoted one. A text's score is a logistic function of how often each
pattern occurs in it. Insults and the patterns' weights are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.llm.common import store, text_or_empty
from panelkit.session import ship_package

SAMPLE_DOCS = 20_000  # labelled documents that the model is fitted on, about
LEAST_DOCS = 5  # labelled toxic documents, and different words before it, that an insult needs
CHANCE = 1e-7  # at most, that a term without meaning is found in toxic documents only
PURITY = 0.97  # of the documents with an insult that are toxic
_PREFIXES = (4, 5, 6)

# Words by their part in a clause, in English, German, French and Spanish.
# Threats are verbs in their usual forms: stems, and the endings of their language.
_VERBS = (("kill murder stab stabb strangl strangle shoot shott", " s d ed ing"), ("töt ermord umbring erschieß erstech", "e en et t st est ete"),
          ("assassin poignard étrangl", "er e es é ent ons ez ant erai era"), ("mat asesin apuñal estrangul", "ar o as a an é ó aré ará ando ado"))
THREATS = sorted({stem + e for stems, endings in _VERBS for stem in stems.split() for e in endings.split(" ") if len(stem + e) > 3} | {"tuer", "tuerai", "tuera"})
TARGETS = "you your yourself him her them these those people du dich dir ihr euch sie ihnen tu te toi vous tú usted ustedes ti".split()
SUBJECTS = "he she they er il elle ils elles él ella ellos ellas".split()  # can be insulted, but are not whom a threat is aimed at
DENIALS = "not never no isn don doesn nicht kein keine nie niemals pas jamais aucun nunca jamás".split()
REPORTS = "said says wrote writes called calls told quoted claimed sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó".split()
# Insults before any are learned.
INSULTS = "idiot moron loser scum stupid pathetic worthless disgusting dummkopf abschaum crétin ordure imbécil escoria".split()

SYMBOLS = ("word", "insult", "threat", "target", "subject", "deny", "report", "end")
PATTERNS = ("insult", "insult at target", "threat", "threat at target", "denied", "quoted")
# Weights before any are learned: of no match at all, then of each pattern.
PRIOR = (-3.0, 4.0, 5.0, 1.0, 4.0, 1.0, 2.0)
_DENIAL_REACH = 3  # words after a negation that it covers

_WORDS = re.compile(r"[^\W\d_]+")
_ENDS = ".!?;:\n"
_CLAUSE_END = re.compile(f"[{_ENDS}]")
_WORDS_AND_ENDS = re.compile(rf"{_WORDS.pattern}|[{_ENDS}]")

Step = Callable[[int, str], tuple[int, str]]


def _negation(state: int, symbol: str) -> tuple[int, str]:
    """Insults and threats shortly after a negation are denied."""
    if symbol == "deny":
        return _DENIAL_REACH, "word"
    if symbol == "end":
        return 0, symbol
    return max(0, state - 1), "denied" if state and symbol in ("insult", "threat") else symbol


def _reported(state: int, symbol: str) -> tuple[int, str]:
    """Insults and threats after a verb of speech are quoted."""
    if symbol in ("report", "end"):
        return int(symbol == "report"), "word" if symbol == "report" else symbol
    return state, "quoted" if state and symbol in ("insult", "threat") else symbol


_STRENGTH = ("", "denied", "quoted", "threat", "insult")


def _clause(state: int, symbol: str) -> tuple[int, str]:
    """Remembers the strongest match and a target; at the clause's end gives its pattern."""
    hit, target = divmod(state, 3)
    if symbol == "end":
        name = _STRENGTH[hit]
        return 0, name + " at target" if name == "insult" and target or name == "threat" and target == 2 else name
    if symbol in ("subject", "target"):
        target = max(target, 1 + (symbol == "target"))
    elif symbol in _STRENGTH:
        hit = max(hit, _STRENGTH.index(symbol))
    return 3 * hit + target, ""


def compose(*machines: Step) -> list[dict[str, tuple[int, str]]]:
    """One table of moves in which each machine reads what the one before it writes; state 0 is the start."""
    number = {(0,) * len(machines): 0}
    order, table = list(number), []
    for states in order:
        row = {}
        for symbol in SYMBOLS:
            out, new = symbol, []
            for machine, state in zip(machines, states):
                state, out = machine(state, out)
                new.append(state)
            key = tuple(new)
            if key not in number:
                number[key] = len(order)
                order.append(key)
            row[symbol] = (number[key], out)
        table.append(row)
    return table


@dataclass(frozen=True)
class Model:
    """`insults` are words, or beginnings of words if they end in *."""

    insults: tuple[str, ...] = tuple(INSULTS)
    weights: tuple[float, ...] = PRIOR


@dataclass
class Grammar:
    """Counts the patterns of a text's clauses."""

    insults: tuple[str, ...]
    table: list = field(default_factory=lambda: compose(_negation, _reported, _clause))

    def __post_init__(self) -> None:
        import ahocorasick

        self.words = {w: s for ws, s in ((TARGETS, "target"), (SUBJECTS, "subject"), (DENIALS, "deny"), (REPORTS, "report"), (THREATS, "threat"),
                                         ([i for i in self.insults if i[-1] != "*"], "insult")) for w in ws}
        self.beginnings = tuple(i[:-1] for i in self.insults if i[-1] == "*")
        self.index = ahocorasick.Automaton()
        for w in {*THREATS, *(i.rstrip("*") for i in self.insults)}:
            self.index.add_word(w, len(w))
        self.index.make_automaton()

    def _symbol(self, word: str) -> str:
        known = self.words.get(word)
        return known or ("insult" if self.beginnings and word.startswith(self.beginnings) else "word")

    def counts(self, text: str) -> list[int]:
        """How many clauses have each of PATTERNS. Only clauses that hold an insult or a threat can."""
        low, found, done = text.lower(), Counter(), 0
        for end, length in self.index.iter(low):
            begin = end - length + 1
            if begin < done or begin and low[begin - 1].isalpha():
                continue
            first = max(low.rfind(c, done, begin) for c in _ENDS) + 1 or done
            stop = _CLAUSE_END.search(low, end)
            done = stop.end() if stop else len(low)
            state = 0
            for word in _WORDS.findall(low, first, done):
                state = self.table[state][self._symbol(word)][0]
            found[self.table[state]["end"][1]] += 1
        return [found[p] for p in PATTERNS]


_CONTEXT = {w: s for ws, s in ((DENIALS, "deny"), (REPORTS, "report")) for w in ws}
_USES = compose(_negation, _reported)


def _terms(text: str) -> Iterator[tuple[str, str]]:
    """Each word and its beginnings, with the word before it; words that are denied or quoted are left out.

    Such uses say nothing about a word: a clean text may hold an insult in order to reject it.
    """
    before, state = "", 0
    for w in _WORDS_AND_ENDS.findall(text.lower()):
        if w in _ENDS:
            state = _USES[state]["end"][0]
            continue
        plain = _USES[state]["insult"][1] == "insult"
        state = _USES[state][_CONTEXT.get(w, "word")][0]
        if plain and len(w) > 2:
            yield w, before
            for n in _PREFIXES:
                if len(w) > n:
                    yield w[:n] + "*", before
        before = w


def learn_insults(sample: DataFrame) -> tuple[str, ...]:
    """The built-in insults, and terms that occur almost only in toxic documents, in many of them and in changing company.

    A built-in insult is dropped if clean documents use it more often than toxic ones. Copies of one toxic text share all its words, but always after the same word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: tuple[Counter, Counter] = (Counter(), Counter())
        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                docs[toxic].update({t for t, _ in _terms(text)})
        terms = list(docs[1])  # a term of clean documents only is of no use, but its count elsewhere is
        clean = [t for t in docs[0] if t not in docs[1]]
        yield pa.RecordBatch.from_arrays([pa.array(terms + clean, pa.string()), pa.array([docs[1][t] for t in terms] + [0] * len(clean), pa.int64()),
                                          pa.array([docs[0][t] for t in terms + clean], pa.int64())], names=["term", "toxic", "clean"])

    n = F.col("toxic")
    seen = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = sample.agg(F.avg("toxic")).first()[0]
    least = max(LEAST_DOCS, math.ceil(math.log(CHANCE) / math.log(share)))
    harmless = {r.term for r in seen.where(F.col("term").isin(INSULTS) & (F.col("clean") >= LEAST_DOCS) & (F.col("clean") > n)).collect()}
    pure = {r.term: r.toxic for r in seen.where((n >= least) & (n >= PURITY * (n + F.col("clean")))).collect()}  # a part of the sample's words

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = list({p for text in b.column(0).to_pylist() for p in _terms(text) if p[0] in pure})
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], names=["term", "before"])

    varied = (sample.where("toxic = 1").mapInArrow(company, "term string, before string").distinct()
              .groupBy("term").count().where(F.col("count") >= LEAST_DOCS))
    terms = {r.term: pure[r.term] for r in varied.collect()}
    # A beginning stands for all its words, unless one word makes up nearly all of it.
    chosen: list[str] = []
    for t in sorted((t for t in terms if t[-1] == "*"), key=len):
        own = max((n for w, n in terms.items() if w[-1] != "*" and w.startswith(t[:-1])), default=0)
        if own < 0.9 * terms[t] and not t.startswith(tuple(c[:-1] for c in chosen)):
            chosen.append(t)
    begun = tuple(c[:-1] for c in chosen)
    words = {t for t in terms if t[-1] != "*"} | (set(INSULTS) - harmless)
    return tuple(sorted(chosen + [t for t in words if not (begun and t.startswith(begun))]))


def _features(counts: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(counts), 1)), np.log2(1.0 + counts)])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression on pattern counts, held near PRIOR where the data say little.

    A text with nothing but a pattern that no sample text has scores as under PRIOR.
    """
    x, prior = _features(counts), np.array(PRIOR)
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - (w - prior)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope).clip(-2, 2)
    w[1:] += np.where(counts.any(axis=0), 0, prior[0] - w[0])
    return tuple(float(v) for v in w)


def _pattern_counts(df: DataFrame, insults: tuple[str, ...], keep: str) -> DataFrame:
    """The column `keep` (a long) of `df` and each text's pattern counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([grammar.counts(t) for t in b.column(1).to_pylist()], pa.list_(pa.int64()))],
                                             names=[keep, "patterns"])

    return df.select(F.col(keep).cast("long").alias(keep), text_or_empty().alias("text")).mapInArrow(run, f"{keep} long, patterns array<long>")


def fit(labelled: DataFrame) -> Model:
    """Fit the model on rows of `text` and `toxic` (0 or 1). Without both labels the built-in model is returned."""
    ship_package(labelled.sparkSession)
    sample = store(labelled.where("toxic in (0, 1)").select(text_or_empty().alias("text"), F.col("toxic").cast("int").alias("toxic")), "toxic-sample")
    if sample.select("toxic").distinct().count() < 2:
        return Model()
    insults = learn_insults(sample)
    rows = _pattern_counts(sample, insults, "toxic").collect()  # a few numbers for each document of the bounded sample
    return Model(insults, fit_weights(np.array([r.patterns for r in rows], float), np.array([r.toxic for r in rows], float)))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> DataFrame:
    """About `size` of the labelled documents of `docs`, chosen by a hash of their number."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, size / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")  # at most about `size` rows


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and pattern counts of each whole text.

    A NULL or empty text gets the score of a text without matches. Rows stored twice give two rows.
    """
    ship_package(docs.sparkSession)
    c = _pattern_counts(docs, model.insults, "doc_id")
    z = F.lit(model.weights[0])
    for i, w in enumerate(model.weights[1:]):
        z = z + F.lit(w) * F.log2(1 + F.get("patterns", F.lit(i)))
    return c.select("doc_id", (1 / (1 + F.exp(-z))).alias("score"), "patterns")
