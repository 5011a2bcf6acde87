"""Keeps or drops documents by a table of thresholds, as one Spark projection.

Each rule bounds a ratio that plain arithmetic on the text gives: its length,
its symbols, its stop words, its repeated lines and passages.  The table
compiles into a single expression of built-in functions, so a filter over a
corpus is one scan without shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "not", "he",
    "this", "are", "or", "his", "from", "at", "which", "but", "have", "an", "had", "they", "you", "were", "their",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "ein", "eine", "als", "auch", "es", "werden", "aus", "er", "hat", "dass", "sie", "nach", "wird", "bei", "einer",
    "le", "la", "les", "et", "du", "un", "une", "est", "que", "dans", "qui", "par", "pour", "au", "sur", "pas", "plus",
    "ne", "se", "ce", "il", "sont", "avec", "ou", "son", "aux", "elle", "cette", "mais", "nous",
    "el", "los", "las", "y", "en", "una", "por", "con", "para", "como", "su", "al", "lo", "más", "pero", "sus", "del",
)

SPACES = " \t\n\x0b\f\r"


class Rule(NamedTuple):
    """Bounds, both inclusive, of one measure; None is no bound."""

    measure: str
    least: float | None
    most: float | None


#: A document must pass all of these.
BASE_RULES = (
    Rule("n_words", 50, None),
    Rule("repeated_word_share", None, 0.5),
)
#: What a kept document must pass besides.
RULES = (
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", None, 0.3),
    Rule("exclamations_per_word", None, 0.3),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more.

    Sorts the hashed runs of the text beside their positions; a run repeats
    where its neighbour in that order has the same hash.
    """
    runs = F.sort_array(F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)),
        lambda i: F.struct(F.xxhash64(*(F.element_at(words, i + k) for k in range(window))).alias("run"),
                           i.alias("at"))))

    def covered(runs: Column) -> Column:
        hit = F.filter(runs, lambda r, i: r["run"].eqNullSafe(F.get(runs, i - 1)["run"])
                       | r["run"].eqNullSafe(F.get(runs, i + 1)["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            hit, lambda r: F.array(*(r["at"] + k for k in range(window)))))))

    return F.when(F.size(words) < window, 0).otherwise(let(runs, covered)).cast("long")


def _measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    n_words = F.size(words).cast("long")
    count = lambda characters: (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")
    return {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": count("#*$%&|<>"),
        "n_exclamations": count("!"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def _ratios(m: Column) -> dict[str, Column]:
    per = lambda part, whole: m[part] / F.greatest(m[whole], F.lit(1))
    return {
        "n_words": m["n_words"],
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "mean_word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    }


def _passes(ratios: dict[str, Column], rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            out = out & (ratios[rule.measure] >= rule.least)
        if rule.most is not None:
            out = out & (ratios[rule.measure] <= rule.most)
    return out


def judge(text: Column, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> Column:
    """A struct of the measures of ``text``, ``base_failed`` and ``kept``.

    Words are cut at ASCII white space, lines at line feeds; lines without a
    word don't count.  A null text has no words, so it fails.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(SPACES)) != "")

    def verdict(m: Column) -> Column:
        ratios = _ratios(m)
        return let(~_passes(ratios, base), lambda failed: F.struct(
            m.alias("measures"), failed.alias("base_failed"), (~failed & _passes(ratios, rules)).alias("kept")))

    return let(F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")), lambda t: let(
        F.struct(*(c.alias(k) for k, c in _measures(t["text"], t["words"], t["lines"]).items())), verdict))


def passing(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged."""
    return docs.filter(judge(F.col(text_col), rules)["kept"])
