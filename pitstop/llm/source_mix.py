"""Mix sources to target weights by copying whole documents.

Each source gets a share of all words. A document then counts (target / size of
its source) times in the mix: the whole part is copied for certain, the
fraction is the probability of one more copy. The fractions are rounded by
pivotal sampling, which keeps their sum: two documents meet, one hands its
probability to the other until one of them is settled at 0 or 1, and the
other goes on with the rest.

The meetings form a tree. Documents of one source and similar size are
gathered in blocks of bounded size, each block settles all but one of its
documents, and the remaining ones meet in the blocks of the next level. Since
documents of similar size meet, the words taken stay close to the target, not
just the number of documents. Random numbers are hashes of the two ids, so a
rerun takes the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.sources.checks import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BLOCK = 128


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from ``source`` and ``size`` of every document.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, ... and share all words. A target
    stops at ``max_copies`` times its source's size; the excess goes to the others by weight.
    One row per source meets in a single ordering, never one per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    # Sources reach their limit in the order of size per weight. Once all before one are at their limit,
    # `level` is what the others get per unit of weight; the first source whose limit is above it ends the search.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.lit(max_copies) * F.col("source_size")
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = ordered.select("*", level.alias("level"), full.alias("full"))
    stop = F.min(F.when(F.col("full") >= F.col("level") * F.col("weight"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everywhere)
    return levels.select(
        "source", "source_size", F.least(F.col("full").cast("double"), stop["level"] * F.col("weight")).alias("target")
    )


def _meet(carried: Column, unit: Column) -> Column:
    """One meeting: settles one of the two, carries on the other; the settled one joins the list."""
    a, b = carried["left"], unit
    total = a["p"] + b["p"]
    draw = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    below = total < 1
    # Below one, the loser is settled at 0; else the winner is settled at 1.
    a_settles = F.when(below, draw * total < b["p"]).otherwise(draw * (2 - total) < 1 - b["p"])
    rest = F.when(below, total).otherwise(total - 1)
    settled = F.when(a_settles, a["key"]).otherwise(b["key"])
    going_on = F.when(a_settles, b["key"]).otherwise(a["key"])
    return F.struct(
        F.struct(rest.alias("p"), going_on.alias("key")).alias("left"),
        F.concat(carried["taken"], F.when(below, F.array().cast("array<long>")).otherwise(F.array(settled))).alias("taken"),
    )


def _level(units: DataFrame, by: list[str]) -> DataFrame:
    """Settle each block: its taken keys, and the one unit that goes on."""
    blocks = units.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("size", "key", "p"))).alias("units"))
    line = F.transform("units", lambda u: F.struct(u["p"].alias("p"), u["key"].alias("key")))
    start = F.struct(F.element_at(line, 1).alias("left"), F.array().cast("array<long>").alias("taken"))
    return blocks.select(
        *by,
        F.aggregate(F.slice(line, 2, F.greatest(F.size(line) - 1, F.lit(0))), start, _meet).alias("done"),
        F.element_at("units", F.lit(1))["size"].alias("size"),
    )


def pivotal_rounding(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Keys rounded up, from ``stratum``, ``key`` (distinct longs), ``size`` and ``p`` (0 < p < 1).

    In each stratum the number of keys rounded up is the sum of its ``p``, rounded up or down.
    """
    counts = units.groupBy("stratum", F.floor(F.log2(F.col("size") + 1) * 4).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.max("n")).first()[0] or 0
    counts = broadcast_if_small(counts)
    banded = units.withColumn("band", F.floor(F.log2(F.col("size") + 1) * 4)).join(counts, ["stratum", "band"])
    dealt = banded.withColumn("block", F.pmod(F.xxhash64("key", F.lit(11)), F.ceil(F.col("n") / block)))
    taken = []
    while True:
        done = _level(dealt, ["stratum", "band", "block"]).checkpoint(eager=True)
        taken.append(done.select(F.explode("done.taken").alias("key")))
        units = done.select("stratum", "band", "block", "size", F.col("done.left.key").alias("key"), F.col("done.left.p").alias("p"))
        if most <= block:
            break
        most = math.ceil(most / block)
        dealt = units.withColumn("block", F.floor(F.col("block") / block))
    # One unit is left in each size band; those of a source meet last.
    last = _level(units.drop("band", "block"), ["stratum"]).checkpoint(eager=True)
    taken.append(last.select(F.explode("done.taken").alias("key")))
    final = last.select(F.col("done.left.key").alias("key"), F.col("done.left.p").alias("p"))
    draw = F.pmod(F.xxhash64("key", F.lit(13)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    taken.append(final.where(draw < F.col("p")).select("key"))
    result = taken[0]
    for part in taken[1:]:
        result = result.unionByName(part)
    return result


def mixed_sources(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of every document in the mix: doc_id, source, size, source_size, target, copies and taken.

    Takes ``doc_id``, ``text`` and ``source`` of ``docs``; other columns are not read. ``size`` is the
    number of words, 0 for a null or empty text; such a document, and one without an id, has its certain
    copies only. Rows that repeat an id get the same copies. A source of no words has target 0. An empty
    table gives an empty result.
    """
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint(eager=True)
    targets = broadcast_if_small(source_targets(sizes, max_copies).withColumnRenamed("source", "_source").checkpoint(eager=True))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dealt = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(share + 1e-12).alias("certain"), share.alias("share")
    )
    fraction = F.greatest(F.col("share") - F.col("certain"), F.lit(0.0))
    open_units = (
        dealt.select(F.col("source").alias("stratum"), F.col("doc_id").cast("long").alias("key"), "size", fraction.alias("p"))
        .where("p > 1e-12 AND size > 0 AND key IS NOT NULL")
        .withColumn("stratum", F.struct("stratum"))
        .dropDuplicates(["key"])
    )
    extra = pivotal_rounding(open_units).select(F.col("key").alias("_key"), F.lit(1).alias("_extra"))
    copies = F.col("certain") + F.coalesce("_extra", F.lit(0))
    return dealt.join(extra, F.col("doc_id") == F.col("_key"), "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )
