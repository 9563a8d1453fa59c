"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from panelkit.llm.common import SPACE, WORD, let, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a window of the repetition measure
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on with be by as at are this from or "
    "der die das und von zu den mit ist im für auf ein eine dem nicht des sich "
    "de la le les et en du que un une est pour dans par sur au pas "
    "el los las y del se por con una su para es al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while `measure` lies between `low` and `high`, both included."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Measures are ratios, so the same limits hold for short and long texts.
RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.04),
    Rule("duplicate_lines", "dup_line_ratio", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by WINDOW-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Only a text that has a repeated window pays for
    sorting them; the work is n log n in the number of words.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = lambda j, x: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, j: same(j - 1, x) | same(j + 1, x)), lambda x: x["i"]))

        def spans(p: Column) -> Column:
            step = F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))
            return F.aggregate(step, F.lit(0), lambda a, b: a + b)

        return let(let(placed, twice), spans)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)),
                                                lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    found = let(windows, lambda v: F.when(F.size(F.array_distinct(v)) == F.size(v), F.lit(0)).otherwise(covered(v)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole text and the ratios that the rules read."""
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    d = docs.withColumn("_text", text_or_empty()).withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    words = F.col("_words")
    d = d.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": _repeated_words(words).cast("long"),
        "_stops": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
    })
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return d.withColumns({
        "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_ratio": F.col("_stops") / per_word,
        "dup_line_ratio": (F.col("_lines.n") - F.col("_lines.distinct")) / F.greatest(F.col("_lines.n"), F.lit(1)),
    }).drop("_text", "_words", "_lines", "_stops")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of `docs`: the counts, the names of the rules it breaks, and the verdict.

    A NULL or empty text has no words, fails the base limits and is rejected. Other columns of
    `docs` are not read, so names that clash with the measures do no harm.
    """
    m = measures(docs.select("doc_id", "text"))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    broken = F.filter(F.array(*[F.when(~F.col(r.measure).between(r.low, r.high), F.lit(r.name)) for r in rules])
                      if rules else F.array().cast("array<string>"), lambda x: x.isNotNull())
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), broken.alias("broken_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of `docs` that pass the base limits and every rule, with their own columns."""
    inner = docs.select(F.struct("*").alias("_row"), F.lit(0).alias("doc_id"), F.col("text"))
    m = measures(inner)
    ok = (F.col("n_words") >= MIN_WORDS) & (F.col("n_repeat_words") * 100 <= F.col("n_words") * MAX_REPEATED_PERCENT)
    for r in rules:
        ok = ok & F.col(r.measure).between(r.low, r.high)
    return m.where(ok).select("_row.*")
