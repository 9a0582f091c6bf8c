"""Heuristic quality rules over text, run as a short-circuit cascade.

A document is kept if it breaks no rule. Rules differ a lot in what they cost
and how often they reject, so both are measured on a sample first and the
rules are then tried in order of rejections per second: most bad documents
are turned away by a cheap rule and never reach a dear one. The cascade is one
nested CASE expression, which Spark evaluates lazily. The order changes only
the time taken, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
SAMPLE_ROWS = 2000
WINDOW = 3

LIMITS = {
    "mean_word_chars_from": 2.0,
    "mean_word_chars_to": 15.0,
    "symbols_per_word": 0.3,
    "repeated_lines_from": 3,
    "repeated_line_share": 0.3,
    "capitals_per_letter": 0.5,
    "repeated_word_share": 0.3,
    "words_from": 50,
    "base_repeated_word_share": 0.5,
}


def _repeat_words(words: Column) -> Column:
    """Words covered by a three-word window that the text holds at least twice.

    Windows are hashed and sorted with their position in the low bits, so equal windows become
    neighbours. The position takes bits from the hash, so those that seem to have an equal neighbour are
    sorted once more by their whole hash. The positions that remain, back in order, tell how many
    words they cover together. Everything is linear in the words but for the sorts.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n.cast("double") + 2)).cast("int")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])

    window = F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: window_hash(i).bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long"))
    )
    # Each `let` binds a value once, so that the lambdas below do not compute it per element.
    sorted_windows = _let(F.sort_array(window), lambda s: F.filter(
        s,
        lambda x, i: ((i > 0) & (F.get(s, i - 1).bitwiseAND(F.bitwise_not(place)) == x.bitwiseAND(F.bitwise_not(place))))
        | F.coalesce(F.get(s, i + 1).bitwiseAND(F.bitwise_not(place)) == x.bitwiseAND(F.bitwise_not(place)), F.lit(False)),
    ))
    candidates = F.transform(sorted_windows, lambda x: _let(x.bitwiseAND(place).cast("int"), lambda i: F.struct(window_hash(i).alias("hash"), i.cast("long").alias("start"))))
    repeated = _let(F.sort_array(candidates), lambda s: F.filter(
        s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["hash"] == x["hash"])) | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))
    ))
    starts = F.sort_array(F.transform(repeated, lambda x: x["start"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).cast("long").alias("last")),
        lambda a, p: F.struct((a["words"] + F.least(F.lit(WINDOW).cast("long"), p - a["last"])).alias("words"), p.alias("last")),
        lambda a: a["words"],
    )
    return F.when(n > WINDOW, covered).otherwise(F.lit(0).cast("long"))


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def text_measures(text: Column) -> dict[str, Column]:
    """The measures the rules read, by name. A null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
        "n_repeat_words": _let(F.regexp_extract_all(text, F.lit(f"({WORD})")), _repeat_words),
    }


def quality_rules(text: Column, measures: dict[str, Column] | None = None) -> dict[str, Column]:
    """What each rule rejects: true breaks the rule. Each reads only the measures it needs.

    ``measures`` may name columns that hold them already; else they are taken from the text.
    """
    m = measures or text_measures(text)
    text = F.coalesce(text, F.lit(""))
    n = m["n_words"]
    return {
        "odd_word_length": ~m["word_chars"].between(n * LIMITS["mean_word_chars_from"], n * LIMITS["mean_word_chars_to"]),
        "many_symbols": m["n_symbols"] > n * LIMITS["symbols_per_word"],
        # One or two repeats in a short text are a refrain or a notice, not junk.
        "repeated_lines": (m["n_dup_lines"] >= LIMITS["repeated_lines_from"])
        & (m["n_dup_lines"] > (F.regexp_count(text, F.lit("\n")) + 1) * LIMITS["repeated_line_share"]),
        "mostly_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}")) * LIMITS["capitals_per_letter"],
        "repeated_phrases": m["n_repeat_words"] > n * LIMITS["repeated_word_share"],
    }


def rule_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those that reject most per second of their own time first.

    Both are measured on about ``sample_rows`` documents, drawn from all of ``docs``.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select("text").sample(min(1.0, sample_rows / total), seed=5).checkpoint(eager=True)
    rate = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        rate[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -rate[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True if no rule rejects; rules after the first that rejects are not evaluated."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def passing(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    rules = quality_rules(F.col("text"))
    return docs.where(cascade(rules, rule_order(docs, rules, sample_rows)))


def judge_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict per document: doc_id, the measures, base_failed and kept.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. A document fails the base
    rules if it has fewer than 50 words or if repeated three-word phrases cover more than half of
    them; only the rest enter the cascade. A null or empty text has no words and fails. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    text = F.col("text")
    order = rule_order(docs, quality_rules(text), sample_rows)
    measures = text_measures(text)
    names = {name: F.col(name) for name in measures}
    failed = (names["n_words"] < LIMITS["words_from"]) | (
        names["n_repeat_words"] > names["n_words"] * LIMITS["base_repeated_word_share"]
    )
    measured = docs.select("doc_id", "text", *[c.alias(name) for name, c in measures.items()])
    verdict = F.when(failed, F.lit(False)).otherwise(cascade(quality_rules(text, names), order))
    return measured.select("doc_id", *names, failed.alias("base_failed"), verdict.alias("kept"))
