"""Running sums, maxima and minima per key that survive keys of any size.

A window partitioned by a key puts all rows of that key in one task. That is
right for nearly all keys and the cheapest plan there is. Keys with more than
``PIECE_ROWS`` rows are cut along the order into pieces of about that size:
each piece is scanned on its own, one row per piece is aggregated over the
pieces before it, and the result joins back on (key, piece), which spreads the
key over as many tasks as it has pieces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_ROWS = 1 << 20

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINE = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": F.greatest,
    "min": F.least,
}


def running(
    rows: DataFrame, keys: list[str], order: list[str], value: Column, how: str, name: str,
    include_row: bool = True, piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Add ``name``: ``value`` aggregated over the rows of the same keys up to each row, or before it.

    ``how`` is ``sum``, ``max`` or ``min``. Without ``keys`` the whole table is one key. ``order`` is a total order within a key, lowest first, and begins
    with a whole number that is never null. A null key is a key like any other; where nothing was
    aggregated the result is null. ``rows`` are read more than once.
    """
    end = 0 if include_row else -1
    scan = lambda by: _AGGREGATES[how](value).over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, end))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order[0]).alias("_lo"), F.max(order[0]).alias("_hi"))
    large = sizes.where(F.col("_n") > piece_rows)
    most = large.agg(F.count(F.lit(1)), F.min("_lo"), F.max("_hi"), F.max("_n")).first()
    if not most[0]:
        return rows.withColumn(name, scan(keys))

    width = math.ceil((most[2] - most[1] + 1) / math.ceil(most[3] / piece_rows))
    marked = rows.withColumn("_large", F.lit(True))
    if keys:
        # At most one key in ``piece_rows`` rows is large, which bounds this table.
        marks = F.broadcast(large.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.lit(True).alias("_large")))
        marked = rows.join(marks, _same(keys, "_key"), "left").drop(*[f"_key{i}" for i in range(len(keys))])
    cut = marked.withColumn("_piece", F.when(F.col("_large"), F.floor((F.col(order[0]) - most[1]) / F.lit(width))).cast("long"))
    by_piece = [*keys, "_piece"]
    local = cut.withColumn(name, scan(by_piece))
    totals = cut.where("_large").groupBy(*keys, F.col("_piece").alias("_place")).agg(_AGGREGATES[how](value).alias("_total")).checkpoint(eager=True)
    # The pieces of a key are rows like any other: where they are too many, they are cut in turn.
    before = running(totals, keys, ["_place"], F.col("_total"), how, "_before", include_row=False, piece_rows=piece_rows)
    starts = before.select(*[F.col(k).alias(f"_at{i}") for i, k in enumerate(keys)], F.col("_place").alias("_at_piece"), F.col("_before").alias("_start"))
    joined = local.where("_large").join(starts, [*_same(keys, "_at"), F.col("_piece") == F.col("_at_piece")])
    whole = joined.withColumn(name, _COMBINE[how](F.col("_start"), F.col(name))).select(*rows.columns, name)
    return local.where("_large IS NULL").select(*rows.columns, name).unionByName(whole) if keys else whole


def _same(keys: list[str], prefix: str) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(f"{prefix}{i}")) for i, key in enumerate(keys)]
