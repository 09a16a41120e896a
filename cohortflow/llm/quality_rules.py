"""Judge documents by a cascade of quality rules that runs the most useful rule first.

Each rule is a condition under which a document is rejected. A document needs only one rule against it, so
the order does not change the verdict, but it changes the work: the cascade times every rule on a
bounded sample, takes the share of documents it rejects, and tries the rules with the most rejections per
second first. Only the number of words is counted for all rules. Each measures the rest itself, so a document
that leaves the cascade at its first rejection is spared the measures of the later rules.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import WORD, bound, shifted_hashes, words

#: Documents on which the rules are timed, and how often each rule goes over them in one job.
SAMPLE_ROWS, ROUNDS = 500, 2
#: A document with fewer words than this is rejected.
MIN_WORDS = 20
#: Highest percentage of words that may stand in repeated eight-word windows.
MAX_REPEAT_PERCENT = 30
#: Words in a window that counts as a repeat when it comes again.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on a text or on its measures; null counts as false."""

    name: str
    rejects: Column


def _repeat_words(tokens: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more, the first occurrence included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k + 1)["h"].eqNullSafe(x["h"])) | ((k > 0) & F.get(s, k - 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])))
        step = lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])

    all_differ = lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    # A repeated window holds a repeated run of four words. Most documents have none, which a hash set
    # tells without looking at the windows.
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(
        bound(shifted_hashes(tokens, 1), lambda two: bound(shifted_hashes(two, 2), lambda four:
              F.when(all_differ(four), 0).otherwise(bound(shifted_hashes(four, 4), covered)))))


def _symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_measures(text: Column) -> Column:
    """A struct of the counts that the base rules and most other rules use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``. All are 0 for a
    null or empty text.
    """
    text = F.coalesce(text, F.lit(""))
    return bound(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _symbols(text).cast("long").alias("n_symbols"),
        _dup_lines(text).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))


def single_measures(text: Column, n_words: Column) -> dict[str, Column]:
    """The counts of ``text_measures``, each computed on its own."""
    text = F.coalesce(text, F.lit(""))
    spaces = F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))
    return {
        "n_words": n_words,
        "word_chars": F.char_length(text) - spaces,
        "n_symbols": _symbols(text),
        "n_dup_lines": _dup_lines(text),
        "n_repeat_words": _repeat_words(words(text)),
    }


def base_rules(measures: Column | dict[str, Column]) -> list[Rule]:
    """Too short, or too much of the text repeats itself."""
    n = measures["n_words"]
    return [Rule("length", n < MIN_WORDS), Rule("repeats", 100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n)]


def prose_rules(text: Column, measures: Column | dict[str, Column]) -> list[Rule]:
    """Rules against text that is not running prose. Their floors leave ordinary prose far inside."""
    n = measures["n_words"]
    return [
        Rule("symbols", 10 * measures["n_symbols"] > n),
        Rule("word_length", bound(measures["word_chars"], lambda chars: (chars < 2 * n) | (chars > 20 * n))),
        Rule("repeated_lines", 10 * measures["n_dup_lines"] > 5 * F.regexp_count(text, F.lit("\n")) + 10),
        Rule("shouting", 2 * F.regexp_count(text, F.lit("[!?]{2,}")) > n),
        Rule("digits", 2 * F.regexp_count(text, F.lit("[0-9]")) > measures["word_chars"]),
    ]


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))


def text_rules(text: Column, n_words: Column) -> list[Rule]:
    """All rules as conditions on the text and its number of words, each with its own measures."""
    measures = single_measures(text, n_words)
    return base_rules(measures) + prose_rules(text, measures)


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[str]:
    """Names of ``rules`` by rejections per second on ``sample``, best first; ties by name.

    The time of a job without a rule is taken off. Each job runs twice and the second run counts, since the
    first compiles the rule. The share of rejected rows counts one more row than was seen, so that rules without
    any rejection are still ordered by their cost.
    """
    rows = sample.withColumn("_round", F.explode(F.sequence(F.lit(1), F.lit(ROUNDS))))

    def timed(condition: Column) -> tuple[float, int, int]:
        for _ in range(2):
            start = time.perf_counter()
            seen = rows.agg(F.count_if(condition).alias("rejected"), F.count("*").alias("rows")).first()
            seconds = time.perf_counter() - start
        return seconds, seen["rejected"], seen["rows"]

    idle, value = timed(F.col("_round") < 0)[0], {}
    for rule in rules:
        seconds, rejected, n = timed(rule.rejects)
        value[rule.name] = (rejected + 1) / (n + 1) / max(seconds - idle, 0.001)
    return sorted(value, key=lambda name: (-value[name], name))


def passes(rules: list[Rule], order: list[str]) -> Column:
    """True unless a rule rejects; later rules are not evaluated after the first rejection."""
    rejects = {rule.name: rule.rejects for rule in rules}
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rejects[name], F.lit(False)).otherwise(verdict)
    return verdict


def best_order(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Names of all rules in the order that suits a sample of ``docs``."""
    sample = docs.select(F.col(text_col).alias("text")).limit(SAMPLE_ROWS).withColumn("n_words", count_words(F.col("text"))).cache()
    try:
        sample.count()
        return order_rules(sample, text_rules(F.col("text"), F.col("n_words")))
    finally:
        sample.unpersist()


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, the measures, ``base_failed`` and ``kept``.

    A null or empty text has measures of 0, fails the base rules and is not kept. Repeated rows are each
    judged. Other columns are ignored. An empty table gives an empty result. All measures are returned, so
    only ``keep_quality`` saves their work.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_measures(F.col(text_col)).alias("m"))
    base, m = base_rules(F.col("m")), F.col("m")
    verdict = passes(base + prose_rules(F.col("text"), m), best_order(docs, text_col))
    return (
        measured.select("id", "m", (base[0].rejects | base[1].rejects).alias("base_failed"), verdict.alias("kept"))
        .select(F.col("id").alias(id_col), "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                "base_failed", "kept")
    )


def keep_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns as they were.

    Null and empty texts go. Repeated rows stay or go together. An empty table stays empty.
    """
    text, order = F.col(text_col), best_order(docs, text_col)
    return docs.where(bound(count_words(text), lambda n: passes(text_rules(text, n), order)))
