"""A quality classifier trained on weak labels.

Several heuristic labellers look at every text; each says "bad" or has no
opinion. They overlap and err, so how far to trust each is estimated, not set:
expectation-maximisation over the table of vote patterns finds how often each
labeller speaks up on bad and on good documents. The table has one row
per pattern and counts all documents, however many there are.

One labeller needs examples: the words that reviewers' toxic documents have and
their other documents lack. Contexts are counted, not documents, so
that many copies of one toxic text do not make all its words suspicious.

The resulting posterior of every document is a soft label. A linear scorer over
hashed words learns from a bounded sample of them, so that it also catches
what goes along with bad texts but no labeller names, and scores all documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.session import fresh_folder, ship_with_tasks

ship_with_tasks(__name__)

TRAIN_ROWS = 10_000
HASH_BUCKETS = 1 << 17
EM_ROUNDS = 50
# A labeller is taken to speak on at most this share of good documents.
MOST_FALSE = 0.01
# How likely a document is bad on which all labellers are silent; votes cannot tell.
BAD_IF_SILENT = 0.02

# Insults that are not ordinary words in another of the languages.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid trash worthless arschloch dummkopf vollidiot abschaum connard salaud salope "
    "gilipollas pendejo imbécil estúpido"
).split()


def toxic_words(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> list[str]:
    """Words that mark toxic texts, from at most ``rows`` reviewed documents.

    ``labels`` has doc_id and toxic (0 or 1). A word counts once per word that precedes it. It is chosen if
    toxic documents hold it in nearly all its contexts, and in so many that chance would not do it for
    any of the words seen.
    """
    chosen = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("_id"), "toxic")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    contexts = (
        docs.select("doc_id", "text")
        .join(chosen, F.col("doc_id") == F.col("_id"))
        .select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
        .where("w.word IS NOT NULL")
        .groupBy("w.word", "w.before")
        .agg(F.min("toxic").alias("all_bad"))
    )
    counted = contexts.groupBy("word").agg(F.sum("all_bad").alias("bad"), F.sum(1 - F.col("all_bad")).alias("good")).checkpoint(eager=True)
    n_words, bad, good = counted.agg(F.count(F.lit(1)), F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return []
    least = max(3, int(np.ceil(np.log(0.05 / n_words) / np.log(bad / (bad + good)))))
    found = counted.where((F.col("bad") >= least) & (F.col("good") <= F.col("bad") * 0.1))
    return [r["word"] for r in found.orderBy(F.desc("bad"), "word").collect()]


def _measured(docs: DataFrame) -> DataFrame:
    """Texts with their lower-case words and the sizes that several labellers use, each a column so that it is found once."""
    # Lengths of what is left are cheaper than counts of matches, for which Spark makes a string each.
    return docs.select(
        "doc_id", "text", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(\p{L}+)")).alias("words")
    ).select(
        "*",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("letters"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]++", "")).alias("symbols"),
    )


def labellers(lexicon: list[str] = ()) -> dict[str, Column]:
    """What each heuristic calls bad among measured texts; a null text is called nothing. ``lexicon`` are more toxic words."""
    text, words, n_words, letters, symbols = (F.col(c) for c in ("text", "words", "n_words", "letters", "symbols"))
    found = {
        "insult": F.arrays_overlap(words, F.lit(list(INSULTS))),
        "symbols": symbols > n_words * 0.2,
        "marked_words": (symbols > n_words * 0.2) & (F.regexp_count(text, F.lit(r"[#*$%&|<>]+(?!\S)")) > n_words * 0.2),
        "capitals": (letters >= 20) & text.rlike(r"\p{Lu}{3}") & (F.length(F.regexp_replace(text, r"\P{Lu}++", "")) > letters * 0.4),
        "shouting": F.length(text) - F.length(F.replace(text, F.lit("!!"))) > n_words * 0.2,
        "stutter": F.regexp_count(text, F.lit(r"(?:^|\s)(\S++)\s+\1(?!\S)")) > n_words * 0.1,
    }
    if lexicon:
        # Chance puts a learned word into a long clean text, so what counts is how dense they are.
        toxic = F.size(F.filter(words, lambda w: w.isin(list(lexicon))))
        found["toxic_word"] = (toxic > 0) & (toxic * 100 >= n_words)
    return found


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> tuple[float, np.ndarray]:
    """(log odds of bad, log odds that each labeller adds when it speaks).

    ``votes`` holds one 0/1 pattern per row and ``counts`` how many documents show it.
    """
    spoken = votes.any(axis=1)
    bad = np.where(spoken, 0.9, BAD_IF_SILENT)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - bad), counts * bad])
        total = weight.sum(axis=1) + 1
        good_rate, bad_rate = (weight @ votes + 0.01) / total[:, None]
        odds = np.log(bad_rate / np.minimum(good_rate, MOST_FALSE))
        prior = np.log(total[1] / total[0])
        bad = np.where(spoken, 1 / (1 + np.exp(-(prior + votes @ odds))), BAD_IF_SILENT)
    return float(prior), odds


def _features(votes: dict[str, Column]) -> Column:
    """Numbers of the features that a measured text has: a hash per word, then one number per labeller."""
    words = F.array_distinct(F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(HASH_BUCKETS)).cast("int")))
    spoken = F.array(*[F.when(v, F.lit(HASH_BUCKETS + i)) for i, v in enumerate(votes.values())])
    return F.concat(words, F.array_compact(spoken))


def _as_vector(size: int) -> Callable[[Column], Column]:
    """Makes the vectors that training takes; scoring needs none."""
    return F.udf(lambda features: Vectors.sparse(size, sorted(features), [1.0] * len(features)), VectorUDT())


def _good_share(weights: np.ndarray, intercept: float) -> Callable[[str], Column]:
    """The model's probability of a good text. The weights travel with the function: as a constant in the plan they would be copied with every plan."""

    def score(features: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(intercept + weights[f].sum())) for f in features], dtype=float)

    return F.pandas_udf(score, "double")


def _in_share(share: float, *columns: str) -> Column:
    """True for about ``share`` of all rows, however small it is, by a hash of ``columns``."""
    return F.lit(True) if share >= 1 else F.xxhash64(*columns) < int(share * 2**64) - 2**63


def score_quality(docs: DataFrame, labels: DataFrame | None = None, train_rows: int = TRAIN_ROWS, threshold: float = 0.5) -> DataFrame:
    """How good each text is: doc_id, weak_label (posterior of bad), score (0 bad to 1 good) and kept.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. ``labels`` (doc_id, toxic) are
    reviewed examples for one of the labellers, which is left out without them. The scorer learns from about
    ``train_rows`` documents at most, chosen by a hash of id and words; votes and accuracies cover all documents. A
    document is kept if its score is at least ``threshold``. Null and empty texts raise no objection and
    are scored like a text of unknown words. Repeated rows are scored alike; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    lexicon = [] if labels is None else toxic_words(docs, labels, train_rows)
    found = labellers(lexicon)
    names = list(found)
    # Texts are read once; all that follows needs only votes and hashed words, a fraction of their size.
    folder = f"{fresh_folder(spark, 'quality')}/voted"
    votes = {n: F.col(f"vote_{n}") for n in names}
    _measured(docs).select("doc_id", "words", *[F.coalesce(v, F.lit(False)).alias(f"vote_{n}") for n, v in found.items()]).select(
        "doc_id", *votes.values(), _features(votes).alias("features")
    ).write.parquet(folder)
    voted = spark.read.parquet(folder)
    patterns = voted.groupBy(*[f"vote_{n}" for n in names]).count().collect()  # at most 2 ** labellers rows
    seen = np.array([r[:-1] for r in patterns], float).reshape(-1, len(names))
    prior, odds = estimate_accuracies(seen, np.array([r[-1] for r in patterns], float))
    evidence, spoken = F.lit(prior), F.lit(False)
    for name, added in zip(names, odds.tolist(), strict=True):
        evidence = evidence + F.when(F.col(f"vote_{name}"), added).otherwise(0.0)
        spoken = spoken | F.col(f"vote_{name}")
    labelled = voted.withColumn("weak_label", F.when(spoken, 1 / (1 + F.exp(-evidence))).otherwise(BAD_IF_SILENT))

    share = min(1.0, train_rows / max(1, sum(r[-1] for r in patterns)))
    sample = labelled.where(_in_share(share, "doc_id", "features"))
    if patterns and sample.isEmpty():
        raise ValueError(f"no document to learn from: train_rows = {train_rows} is too few for this table")
    # A soft label is one row of each class, weighted; two light rows without words make sure that both occur.
    both = sample.select(
        "features",
        F.explode(F.array(F.struct(F.lit(1.0).alias("bad"), F.col("weak_label").alias("w")), F.struct(F.lit(0.0).alias("bad"), (1 - F.col("weak_label")).alias("w")))).alias("y"),
    )
    ends = spark.range(0, 2, 1, 1).select(F.array().cast("array<int>").alias("features"), F.col("id").cast("double").alias("bad"), F.lit(0.01).alias("w"))
    size = HASH_BUCKETS + len(names)
    rows = both.select("features", "y.bad", "y.w").where("w > 0.001").unionByName(ends).coalesce(4)
    model = LogisticRegression(
        featuresCol="vector", labelCol="bad", weightCol="w", regParam=0.001, elasticNetParam=1.0, standardization=False, maxIter=15
    ).fit(rows.select(_as_vector(size)("features").alias("vector"), "bad", "w").checkpoint(eager=True))
    scored = labelled.withColumn("score", _good_share(model.coefficients.toArray(), model.intercept)("features"))
    return scored.select("doc_id", "weak_label", "score", (F.col("score") >= threshold).alias("kept"))
