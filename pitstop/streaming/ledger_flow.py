"""Daily points flow maintained from the ledger read as a stream.

Back-dated entries arrive up to 45 days after their date, so no day is ever
final. State is kept in two parts:

* ``days``: one row per calendar day with entries, earned, redeemed and the
  number of distinct members; a micro-batch adds its own per-day sums.
* ``pairs``: the (day, member) pairs already counted, appended per
  micro-batch and partitioned by day, so checking which members of a batch
  are new to a day reads only the days that batch touches.

The ledger has no repeated rows; a replayed micro-batch reads only versions
before its own and rewrites its own version, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.sources.tables import stream_table
from pitstop.streaming.state import VersionedStore, run_available

DAYS = "day date, entries long, earned long, redeemed long, members long"
PAIRS = "member_id long, day date"


def _seen_pairs(store: VersionedStore, before: int, days: list) -> DataFrame:
    spark = store.spark
    paths = [store.path("pairs", v, run) for v, run in store.runs().items() if v < before]
    if not paths or not days:
        return spark.createDataFrame([], PAIRS)
    seen = spark.read.schema(PAIRS).option("basePath", f"{store.root}/pairs").parquet(*paths)
    return seen.where(F.col("day").isin(days)).select("member_id", "day")


def stream_daily_points_flow(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    store = VersionedStore(spark, f"{work_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = store.latest(before=batch_id)
        p = F.col("points_added")
        fresh = (
            batch.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"), "member_id")
            .agg(
                F.count(F.lit(1)).alias("entries"),
                F.sum(F.when(p > 0, p).otherwise(0)).alias("earned"),
                F.sum(F.when(p < 0, p).otherwise(0)).alias("redeemed"),
            )
            .checkpoint(eager=True)
        )
        # Days touched by this micro-batch: bounded by the calendar span, not by the data.
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        new_pairs = (
            fresh.where(F.col("member_id").isNotNull())
            .select("member_id", "day")
            .join(_seen_pairs(store, batch_id, days), ["member_id", "day"], "left_anti")
            .checkpoint(eager=True)
        )
        delta = (
            fresh.groupBy("day")
            .agg(F.sum("entries").alias("d_entries"), F.sum("earned").alias("d_earned"), F.sum("redeemed").alias("d_redeemed"))
            .join(new_pairs.groupBy("day").agg(F.count(F.lit(1)).alias("d_members")), "day", "left")
        )
        totals = store.read("days", prev, DAYS).join(delta, "day", "full_outer").select(
            "day",
            *[
                (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))).cast("long").alias(c)
                for c in ("entries", "earned", "redeemed", "members")
            ],
        )
        store.write("days", totals, batch_id)
        new_pairs.write.mode("overwrite").partitionBy("day").parquet(store.path("pairs", batch_id))
        store.commit(batch_id)

    run_available(stream_table(spark, source, "point_transactions", max_files_per_trigger), handle, f"{work_dir}/checkpoint")


def daily_view(spark: SparkSession, work_dir: str) -> DataFrame:
    store = VersionedStore(spark, f"{work_dir}/state")
    days = store.read("days", store.latest(), DAYS)
    return days.select("day", "entries", "earned", "redeemed", (F.col("earned") + F.col("redeemed")).alias("net"), "members")
