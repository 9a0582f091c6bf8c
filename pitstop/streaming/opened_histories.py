"""Histories of the members whose panel was opened, kept current from the raw request log.

A panel opens with a member's first history request: it shows the newest
entries the ledger held then, and every entry added since. Requests count in
the order of their ids but may arrive in any order, and an earlier one can
change whether later redemptions were covered. So each micro-batch adds its
requests to those kept per member-hash bucket, and works out anew the
histories of just the opened members it names. An entry that arrives before its
member is opened is in the kept requests and so is not lost; members nobody
opened have no history.

The ledger is read once, when the stream first starts: the newest entries of
each member are laid out by bucket, so that opening a panel reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitstop.operators.history import HISTORY_SIZE, recent_transactions
from pitstop.operators.points import admit_points
from pitstop.plans.restore import read_requests
from pitstop.sources.tables import SCHEMAS, stream_table
from pitstop.streaming.state import BucketedView, VersionedStore, run_available

REQUESTS = "request_id long, kind string, member_id long, points string, description string, ts timestamp_ntz, bucket int"
SHOWN = "member_id long, source string, source_id long, points_added long, description string, transaction_date timestamp_ntz"


def _histories(requests: DataFrame, members: DataFrame, stored: DataFrame, n: int) -> DataFrame:
    """What the panels of the opened members show, from all their requests and their newest ``stored`` entries."""
    opened = requests.where("kind = 'history'").groupBy("member_id").agg(F.min("request_id").alias("opened_at"))
    panels = opened.join(requests.where("kind = 'delete_member'"), "member_id", "left_anti").checkpoint(eager=True)
    asked = requests.where("kind = 'add_points'").join(panels, "member_id", "left_semi").withColumn("preset", F.lit(None).cast("string"))
    no_presets = requests.sparkSession.createDataFrame([], SCHEMAS["presets"])
    accepted = admit_points(asked, members, no_presets).where("status = 'ok'").join(asked.select("request_id", "ts"), "request_id")
    added = accepted.select(
        "member_id", F.lit("api_log").alias("source"), F.col("request_id").alias("source_id"),
        F.col("points").alias("points_added"), "description", F.col("ts").alias("transaction_date"),
    )
    entries = added.unionByName(stored.select(*added.columns)).join(panels, "member_id")
    there = (F.col("source") == "point_transactions") | (F.col("source_id") < F.col("opened_at"))
    # Of one moment, entries of the log are newer than stored ones.
    newest = Window.partitionBy("member_id", there).orderBy(F.col("transaction_date").desc_nulls_first(), "source", F.desc("source_id"))
    return entries.withColumn("_rank", F.row_number().over(newest)).where(~there | (F.col("_rank") <= n)).select(*added.columns)


def live_opened_histories(
    spark: SparkSession, source: str, members: DataFrame, transactions: DataFrame, work_dir: str,
    max_files_per_trigger: int | None = None, buckets: int = 64, n: int = HISTORY_SIZE,
) -> None:
    """Process the new requests in ``source`` and write the opened histories after each micro-batch."""
    store, snapshot = VersionedStore(spark, f"{work_dir}/state"), VersionedStore(spark, f"{work_dir}/snapshot")
    view = BucketedView(store, "histories", SHOWN, buckets)
    bucket = view.bucket_of(F.col("member_id"))
    if not snapshot.committed():
        newest = recent_transactions(transactions, n).select(
            "member_id", F.lit("point_transactions").alias("source"), F.col("transaction_id").alias("source_id"),
            "points_added", "description", "transaction_date", bucket.alias("bucket"),
        )
        snapshot.write("entries", newest.repartition("bucket").sortWithinPartitions("bucket"), 0)
        snapshot.commit(0)
    stored = snapshot.read("entries", 0, f"{SHOWN}, bucket int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = ~F.col("quarantined") & F.col("kind").isin("add_points", "delete_member") | (F.col("kind") == "history")
        new = read_requests(batch).where(usable & F.col("member_id").isNotNull()).withColumn("bucket", bucket)
        new = new.select(*[c.split()[0] for c in REQUESTS.split(", ")]).checkpoint(eager=True)
        named = new.select("member_id").distinct()
        touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())
        here = F.col("bucket").isin(touched)
        known = store.read_all("requests", REQUESTS).where(here).join(named, "member_id", "left_semi").select(*new.columns)
        requests = known.unionByName(new).dropDuplicates(["request_id"]).checkpoint(eager=True)
        manifest = view.manifest(store.latest(before=batch_id))
        others = view.read(manifest, touched).join(named, "member_id", "left_anti")
        current = _histories(requests, members, stored.where(here), n)
        store.write("requests", new.sortWithinPartitions("bucket"), batch_id)
        view.write(others.select(*current.columns).unionByName(current), batch_id, manifest, touched)
        store.commit(batch_id)

    run_available(stream_table(spark, source, "api_log", max_files_per_trigger), handle, f"{work_dir}/checkpoint")


def opened_histories(spark: SparkSession, work_dir: str, buckets: int = 64) -> DataFrame:
    """The histories as the latest micro-batch left them."""
    store = VersionedStore(spark, f"{work_dir}/state")
    view = BucketedView(store, "histories", SHOWN, buckets)
    return view.read(view.manifest(store.latest()))
