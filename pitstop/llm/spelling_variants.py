"""Spelling variants of frequent words, found by partition-and-enumerate signatures.

One inserted, deleted or replaced letter changes a word's multiset of letters
by at most two elements: as binary vectors (this letter, for the k-th time),
the two multisets have a Hamming distance of at most two. The alphabet is cut
into ``PARTS`` parts of about equal use. Two vectors at most two apart differ
in one part or in two, and agree in all others. So each multiset gets one
signature for every choice of one or two parts to leave out, which is the
exact content of the rest, and multisets within reach meet by an equi-join on
signatures. A pair meets once: under the signature that leaves out just the
parts in which it differs. What meets is verified: first those parts, then the
edit distance of the words.

Words with the same letters share one row in the join, so it grows with the
number of distinct multisets, not with the pairs of words.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.words import ascii_lower

LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 6
MIN_CHARS = 6
MIN_COUNT = 5
FORM_RATIO = 5


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters of every text, A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"({LETTERS})"))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of at least ``min_chars`` code points that occur at least ``min_count`` times."""
    counted = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _letter_parts(counts: DataFrame) -> list[str]:
    """The alphabet in ``PARTS`` strings of about equal use. One row per letter comes to the driver."""
    letters = counts.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    parts, use = [""] * PARTS, [0] * PARTS
    for row in sorted(letters, key=lambda r: (-r["count"], r["letter"])):
        least = use.index(min(use))
        parts[least] += row["letter"]
        use[least] += row["count"]
    return parts


def _signed_multisets(counts: DataFrame) -> DataFrame:
    """One row per letter multiset and choice of one or two parts: its words, a hash of the other parts, and the parts left out."""
    parts = _letter_parts(counts)
    alphabet = "".join(parts)
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    multisets = counts.groupBy(letters.alias("letters")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    names = [f"part{i}" for i in range(PARTS)]
    # Taking away all other letters leaves the part.
    cut = multisets.select("*", *[F.translate("letters", "".join(set(alphabet) - set(p)), "").alias(name) for name, p in zip(names, parts)])
    choices = [F.struct(F.xxhash64(F.lit(name), *[n for n in names if n != name]).alias("rest"), F.col(name).alias("p"), F.lit(None).cast("string").alias("q")) for name in names]
    choices += [
        # Two parts that differ are one letter less and one letter more: the length stays.
        F.struct(F.xxhash64(F.lit(p + q), F.char_length("letters"), *[n for n in names if n not in (p, q)]).alias("rest"), F.col(p).alias("p"), F.col(q).alias("q"))
        for p, q in combinations(names, 2)
    ]
    return cut.select("letters", "words", F.inline(F.array(*choices)))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): both directions of every pair of words one edit apart; ``counts`` has distinct words and their n."""
    signed = _signed_multisets(counts)
    a, b = signed.alias("a"), signed.alias("b")
    off = lambda part, most: F.levenshtein(F.col(f"a.{part}"), F.col(f"b.{part}"), most)
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.letters") < F.col("b.letters"))).where(
        F.when(F.col("a.q").isNull(), off("p", 2) > 0).otherwise((off("p", 1) == 1) & (off("q", 1) == 1))
    )
    each = met.select(F.explode("a.words").alias("x"), F.col("b.words").alias("ys"))
    pairs = each.select("x", F.explode(F.filter("ys", lambda y: F.levenshtein(F.col("x.word"), y["word"], 1) == 1)).alias("y"))
    both = F.array(F.struct(F.col("x.word"), F.col("y.word").alias("near"), F.col("y.n").alias("near_n")), F.struct(F.col("y.word"), F.col("x.word").alias("near"), F.col("x.n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms. Chains halve in every round."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    while True:
        on = roots.select(F.col("word").alias("_via"), F.col("root").alias("_end"))
        step = roots.join(on, F.col("root") == F.col("_via"), "left").checkpoint(eager=True)
        roots = step.select("word", F.coalesce("_end", "root").alias("root"))
        if step.where("_end IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, form_ratio: float = FORM_RATIO
) -> DataFrame:
    """Frequent words with the spelling each is probably a slip of: word, form, root, n, n_near, form_n.

    ``words`` has a row per occurrence in column ``word``; other columns are not read, null words are
    left out. A word's form is the most frequent word one edit away (of equally frequent ones the first in
    code-point order), if that is at least ``form_ratio`` times as frequent; else null, as is ``form_n``.
    ``root`` follows forms to the last one and is the word itself if it has none. ``n_near`` counts all
    words one edit away. A table without frequent words gives an empty result.
    """
    counts = frequent_words(words, min_chars, min_count).checkpoint(eager=True)
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("top")
    )
    joined = counts.join(best, "word", "left")
    is_form = -F.col("top.minus_n") >= F.col("n") * form_ratio
    formed = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, -F.col("top.minus_n")).alias("form_n"),
    ).checkpoint(eager=True)
    return formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
