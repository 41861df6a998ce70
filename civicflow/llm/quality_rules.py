"""Heuristic quality rules: a table of thresholds compiled into one Spark
projection over length, symbol, stop-word and line measures.

A null or blank text has no words and fails.  Repeated windows are found by
64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text import documents, words

WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of the words
STOP_WORDS = (
    "the of and to a in is that for it was on are as with be by at "
    "le la les de des un une et est que qui dans pour du par "
    "der die das und ist nicht ein eine zu den von mit für im "
    "el los las y en por con una del se su lo para").split()


@dataclass(frozen=True)
class Rule:
    """A measure, divided by another one, that must lie within limits."""
    name: str
    measure: str
    per: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("words_with_letters", "n_lettered", "n_words", low=0.7),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.6),
    Rule("bullet_lines", "n_bullets", "n_lines", high=0.9),
    Rule("unfinished_lines", "n_ellipses", "n_lines", high=0.3),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it
    is used, inside one expression."""
    return F.transform(F.array(value), use)[0]


def _count(items: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""
    def repeated(ordered: Column) -> Column:
        at = F.sort_array(F.transform(F.filter(ordered, lambda w, k: (
            F.coalesce(F.get(ordered, k - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, k + 1)["hash"] == w["hash"], F.lit(False)))), lambda w: w["at"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(at, start, lambda s, p: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])

    ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(ordered, repeated)).otherwise(F.lit(0).cast("long"))


def repeated_words(tokens: Column) -> Column:
    """Words in windows of eight that occur twice or more in the text."""
    def windows(codes: Column) -> Column:
        return F.when(F.size(codes) > WINDOW, bound(F.transform(
            F.sequence(F.lit(1), F.size(codes) - WINDOW + 1),
            lambda i: F.xxhash64(F.slice(codes, i, WINDOW))), _covered)).otherwise(F.lit(0).cast("long"))
    return bound(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def measures(text: Column) -> Column:
    """All counts that rules refer to, as one struct."""
    text = F.coalesce(text, F.lit(""))

    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _count(lines, lambda x: x.rlike(r"^[\x20\x09-\x0D]*[-*•·]")).alias("n_bullets"),
                _count(lines, lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$")).alias("n_ellipses")]

    def of_words(tokens: Column) -> list[Column]:
        return [F.size(tokens).cast("long").alias("n_words"),
                F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                _count(tokens, lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")).isin(STOP_WORDS)).alias("n_stop_words"),
                _count(tokens, lambda w: w.rlike(r"\p{L}")).alias("n_lettered"),
                repeated_words(tokens).alias("n_repeat_words")]

    written = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(words(text), lambda t: bound(written, lambda n: F.struct(*of_words(t), *of_lines(n))))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: its measures, whether it fails for length or
    repetition, whether it is kept, and the rules it breaks."""
    counted = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    ratio = {r.name: F.col(r.measure) / F.greatest(F.col(r.per), F.lit(1)) for r in rules}
    broken = F.array_compact(F.array(*(F.when(~ratio[r.name].between(r.low, r.high), r.name) for r in rules)))
    judged = counted.withColumns({"base_failed": base, "broken_rules": broken})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judged(documents(spark, root))
