"""Point requests read as a stream: balances carried across micro-batches.

Each micro-batch is admitted by the batch job's own fold
(``pitstop.operators.points.admit_points``), which follows many members per
task and splits those with many requests. Per member named so far, the state
keeps the balance and the highest request id applied: the balance takes the
place of the stored one, and requests at or below that id are repeated
deliveries and are dropped. Members that do not exist have an id but no
balance. The state lies in member-hash buckets, and a micro-batch reads and
rewrites only those of the members it names.

``foreachBatch`` writes each micro-batch's outcomes, ledger rows, change
events and tier changes under its batch id, so a replay overwrites its own
output and a restart continues from the last finished micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.functions.text import tier_of
from pitstop.operators import points as pts
from pitstop.sources.tables import stream_table
from pitstop.streaming.state import BucketedView, VersionedStore, run_available

OUTCOMES = "request_id long, member_id long, points long, description string, status string, balance_after long"
LEDGER = "transaction_id long, member_id long, points_added long, description string, transaction_date timestamp_ntz"
EVENTS = "request_id long, position int, event string, member_id long, new_total long, transaction_id long"
TIERS = "request_id long, member_id long, balance_before long, balance_after long, tier_before string, tier_after string"
BALANCES = "member_id long, balance long, last_request long"


def tier_changes(outcomes: DataFrame) -> DataFrame:
    """Accepted requests after which the member's tier differs from before the request."""
    ok = outcomes.where(F.col("status") == "ok").select(
        "request_id", "member_id", (F.col("balance_after") - F.col("points")).alias("balance_before"), "balance_after"
    )
    return ok.select(
        "request_id", "member_id", "balance_before", "balance_after",
        tier_of(F.col("balance_before")).alias("tier_before"), tier_of(F.col("balance_after")).alias("tier_after"),
    ).where(F.col("tier_before") != F.col("tier_after"))


def point_events(ledger_rows: DataFrame) -> DataFrame:
    updated = ledger_rows.select(
        "request_id", F.lit(0).alias("position"), F.lit("pointsUpdated").alias("event"), "member_id",
        F.col("balance_after").alias("new_total"), F.lit(None).cast("long").alias("transaction_id"),
    )
    added = ledger_rows.select(
        "request_id", F.lit(1).alias("position"), F.lit("transactionAdded").alias("event"), "member_id",
        F.lit(None).cast("long").alias("new_total"), "transaction_id",
    )
    return updated.unionByName(added)


def _not_applied(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """Requests above the last one applied to their member; a missing member id counts as one member."""
    last = balances.select(F.col("member_id").alias("_member"), "last_request")
    joined = requests.join(last, F.col("member_id").eqNullSafe(F.col("_member")), "left")
    return joined.where(F.col("last_request").isNull() | (F.col("request_id") > F.col("last_request"))).select(*requests.columns)


def _with_balances(members: DataFrame, balances: DataFrame) -> DataFrame:
    """Members with the balance that their requests so far have left."""
    return members.join(balances, "member_id", "left").select(
        "member_id", F.coalesce("balance", "total_points").alias("total_points")
    )


def _balances_after(balances: DataFrame, outcomes: DataFrame) -> DataFrame:
    applied = outcomes.select("member_id", F.col("balance_after").alias("balance"), F.col("request_id").alias("last_request"))
    return balances.unionByName(applied).groupBy("member_id").agg(
        F.max_by("balance", "last_request").alias("balance"), F.max("last_request").alias("last_request")
    )


def stream_points(
    spark: SparkSession, source: str, members: DataFrame, presets: DataFrame, transactions: DataFrame,
    work_dir: str, max_files_per_trigger: int | None = None, buckets: int = 64,
) -> None:
    """Admit every point request file now in ``source``; outputs and state go under ``work_dir``."""
    store = VersionedStore(spark, f"{work_dir}/state")
    view = BucketedView(store, "balances", BALANCES, buckets)
    newest = transactions.agg(F.max("transaction_id").alias("transaction_id")).checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = store.latest(before=batch_id)
        manifest = view.manifest(prev)
        named = batch.select(view.bucket_of(F.col("member_id")).alias("b")).distinct().collect()
        touched = sorted(r["b"] for r in named)
        balances = view.read(manifest, touched)
        requests, current = batch, members
        if prev is not None:
            requests, current = _not_applied(batch, balances), _with_balances(members, balances)
        store.write("outcomes", pts.admit_points(requests, current, presets), batch_id)
        outcomes = spark.read.schema(OUTCOMES).parquet(store.path("outcomes", batch_id))
        ledger_rows = pts.new_ledger_rows(outcomes, batch, newest).checkpoint(eager=True)
        store.write("ledger", ledger_rows.drop("request_id", "balance_after"), batch_id)
        store.write("events", point_events(ledger_rows), batch_id)
        store.write("tiers", tier_changes(outcomes), batch_id)
        view.write(_balances_after(balances, outcomes), batch_id, manifest, touched)
        store.commit(batch_id)

    run_available(stream_table(spark, source, "point_requests", max_files_per_trigger), handle, f"{work_dir}/checkpoint")


def outputs(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    schema = {"outcomes": OUTCOMES, "ledger": LEDGER, "events": EVENTS, "tiers": TIERS}[name]
    return VersionedStore(spark, f"{work_dir}/state").read_all(name, schema)
