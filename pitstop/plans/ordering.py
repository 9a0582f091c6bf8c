"""Global ordinal positions without funnelling the table through one task.

``row_number()`` over a window with no PARTITION BY moves every row to a
single task. Instead the rows are range-partitioned on the sort key (Spark
samples the key to balance the ranges), sorted within each range, and numbered
locally with ``monotonically_increasing_id``, whose upper bits carry the
partition index. One small aggregate gives the row count of each range; a
running sum over those counts (one row per range, so a bounded table) turns
the local numbers into global positions.

The numbered ranges are checkpointed to the shared folder before they are
counted: range bounds come from sampling, so two evaluations of the same
shuffle could cut the ranges differently, and the counts must describe
exactly the ranges that were numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame, order: list[Column], name: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic and recomputation after a failure reproduces it.
    """
    n = num_partitions or shuffle_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_row_id", F.monotonically_increasing_id())
        .select(
            "*",
            F.shiftright("_row_id", _LOCAL_BITS).alias("_range"),
            F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    # One row per range: bounded by the number of partitions, never by the data.
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_row_id", "_range", "_local", "_offset")
    )
