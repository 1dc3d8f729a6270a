"""Quality rules for texts, compiled from a table of thresholds into one Spark projection.

Every measure is a ratio of counts taken from the words, symbols and lines of the whole text.  A
text passes when each measure lies within its rule's bounds.  The projection uses built-in
functions only and needs no shuffle.

The rule on stop words holds for texts in ``STOP_WORD_LANGUAGES`` and for those whose language isn't given;
texts in other languages may have none of these words.

A null text counts as empty: no words, so it fails the base rule.  Rows are judged one by one,
repeated rows alike; an empty table gives an empty result.  A long text is judged whole, which takes
some hundred bytes of memory for each of its words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8  # a power of two
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
#: Frequent short words of these languages.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be", "by", "this", "are",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "des", "ein", "eine", "nicht", "sich", "auf",
    "le", "la", "les", "de", "et", "un", "une", "du", "que", "est", "pour", "dans", "par", "qui", "au",
    "el", "los", "en", "y", "las", "del", "se", "por", "con", "para", "lo", "su",
]


class Rule(NamedTuple):
    """A measure must be at least ``low`` and at most ``high``; None leaves that side open."""

    measure: str
    low: float | None
    high: float | None


#: Measures are defined in ``_ratios``.
RULES = [
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.10),
    Rule("stop_word_share", 0.02, None),
    Rule("exclaimed_word_share", None, 0.10),
    Rule("duplicate_line_share", None, 0.50),
]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has a hash per window."""

    def positions(ordered: Column) -> Column:
        same = lambda entry, other: F.coalesce(F.get(ordered, other)["hash"] == entry["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda entry, k: same(entry, k - 1) | same(entry, k + 1))
        return F.sort_array(F.transform(repeated, lambda entry: entry["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _bind(_bind(ordered, positions), covered))


def _repeated_words(words: Column) -> Column:
    def doubled(hashes: Column, span: int) -> Column:
        return _bind(hashes, lambda runs: F.transform(runs, lambda run, k: F.xxhash64(run, F.get(runs, k + span))))

    hashes, span = F.transform(words, lambda word: F.xxhash64(word)), 1
    while span < WINDOW_WORDS:  # runs of 2, 4, then 8 words
        hashes, span = doubled(hashes, span), 2 * span
    return F.when(F.size(words) < WINDOW_WORDS, F.lit(0).cast("long")).otherwise(
        _bind(F.slice(hashes, 1, F.size(words) - (WINDOW_WORDS - 1)), _covered_words))


def measure(text: Column) -> Column:
    """A struct of counts over the whole text."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _bind(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("n_lines"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
            (F.char_length(text) - F.char_length(F.replace(text, F.lit("!!"), F.lit("!")))).alias("n_exclaimed"))

    return _bind(F.array_remove(F.split(text, WHITE_SPACE + "+"), ""), counts)


def _ratios(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["lines"]["n_lines"], F.lit(1))
    return {
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "exclaimed_word_share": m["n_exclaimed"] / words,
        "duplicate_line_share": m["lines"]["n_dup_lines"] / lines,
    }


def _passes(m: Column, rules: list[Rule], language: Column | None) -> Column:
    ratios, verdict = _ratios(m), F.lit(True)
    for rule in rules:
        if rule.measure == "stop_word_share" and language is not None:
            covered = F.coalesce(F.lower(F.substring(language, 1, 2)).isin(STOP_WORD_LANGUAGES), F.lit(True))
            verdict = verdict & (~covered | (ratios[rule.measure] >= rule.low))
        elif rule.low is not None:
            verdict = verdict & (ratios[rule.measure] >= rule.low)
        if rule.high is not None:
            verdict = verdict & (ratios[rule.measure] <= rule.high)
    return verdict


def judge(text: Column, rules: list[Rule] | None = None, language: Column | None = None) -> Column:
    """A struct of the counts, the ratios, ``base_failed`` and ``kept`` for a text column.

    ``language`` is the text's language code, if known.
    """
    rules = RULES if rules is None else rules

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols")],
            m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            *[ratio.alias(name) for name, ratio in _ratios(m).items()],
            failed.alias("base_failed"), (~failed & _passes(m, rules, language)).alias("kept"))

    return _bind(measure(text), verdict)


def quality_report(docs: DataFrame, rules: list[Rule] | None = None, doc_id: str = "doc_id", text: str = "text",
                   language: str | None = None) -> DataFrame:
    """One row per document: its counts, its ratios, ``base_failed`` and ``kept``."""
    known = F.col(language) if language else None
    return docs.select(F.col(doc_id).alias("doc_id"), judge(F.col(text), rules, known).alias("verdict")).select("doc_id", "verdict.*")
