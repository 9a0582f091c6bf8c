"""The login limiter on the raw request log read as a stream.

Attempts arrive up to ten minutes after their own timestamp, so a client's
attempts cannot be labelled as they arrive: an earlier attempt may still come.
Each micro-batch therefore buffers new attempts and labels, in timestamp
order, only those older than the newest timestamp seen minus the lateness
bound, with the same exact fold as the batch job (``pitstop.operators.throttle``).
Per client the state is its open window (reset time, count); it is dropped
once the labelled horizon passes the reset time, because any later attempt
opens a new window anyway. A repeated delivery is either among the buffered
attempts or older than the labelled horizon, where no first delivery can be
any more. So the state follows the open windows and the last ten minutes, not
the length of the log.

``finish`` labels whatever is still buffered once the input has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.operators.api_log import login_attempts
from pitstop.operators.throttle import throttle_attempts
from pitstop.session import ship_with_tasks
from pitstop.sources.tables import stream_table
from pitstop.streaming.state import VersionedStore, max_opt, run_available

ship_with_tasks(__name__)

LATENESS_MS = 10 * 60 * 1000
LABELS = "request_id long, client string, ts_ms long, allowed boolean, minutes_left int"
PENDING = "request_id long, client string, ts_ms long"
CLIENTS = "client string, reset_at long, count int"
MARKS = "max_ts long"


def _labelled(attempts: DataFrame, clients: DataFrame) -> DataFrame:
    """Attempts labelled from the windows their clients have open."""
    carried = clients.select("client", F.col("reset_at").alias("open_reset"), F.col("count").alias("open_count"))
    return throttle_attempts(attempts.join(carried, "client", "left"))


def _step(store: VersionedStore, attempts: DataFrame, version: int) -> None:
    prev = store.latest(before=version)
    marks = store.scalar("marks", prev, {"max_ts": None})
    clients = store.read("clients", prev, CLIENTS)
    labelled_to = -(1 << 62) if marks["max_ts"] is None else marks["max_ts"] - LATENESS_MS
    fresh = attempts.select("request_id", "client", "ts_ms").where(F.col("ts_ms") >= labelled_to)
    marks = {"max_ts": max_opt(marks["max_ts"], fresh.agg(F.max("ts_ms")).first()[0])}
    pending = store.read("pending", prev, PENDING).unionByName(fresh).dropDuplicates(["request_id"]).checkpoint(eager=True)
    horizon = -(1 << 62) if marks["max_ts"] is None else marks["max_ts"] - LATENESS_MS
    labelled = _labelled(pending.where(F.col("ts_ms") < horizon), clients).checkpoint(eager=True)
    exits = labelled.groupBy("client").agg(
        F.max_by(F.struct("window_start_ms", "count_after"), F.struct("ts_ms", "request_id")).alias("_e")
    ).select("client", (F.col("_e.window_start_ms") + F.lit(15 * 60 * 1000)).alias("_r"), F.col("_e.count_after").alias("_c"))
    merged = clients.join(exits, "client", "full_outer").select(
        "client", F.coalesce("_r", "reset_at").alias("reset_at"), F.coalesce("_c", "count").cast("int").alias("count")
    )
    store.write("labels", labelled.select("request_id", "client", "ts_ms", "allowed", "minutes_left"), version)
    store.write("pending", pending.where(F.col("ts_ms") >= horizon), version)
    store.write("clients", merged.where(F.col("reset_at") >= horizon), version)
    store.write_scalar("marks", marks, version, MARKS)
    store.commit(version)


def stream_throttle(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the limiter over every file now in ``source``; state and labels go under ``work_dir``."""
    store = VersionedStore(spark, f"{work_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _step(store, login_attempts(batch), batch_id)

    run_available(stream_table(spark, source, "api_log", max_files_per_trigger), handle, f"{work_dir}/checkpoint")


def labels(spark: SparkSession, work_dir: str) -> DataFrame:
    """Labels of all attempts read so far.

    Those still waiting for late ones are labelled as if none came; that is not stored, so a later run may correct it.
    """
    store = VersionedStore(spark, f"{work_dir}/state")
    last = store.latest()
    waiting = _labelled(store.read("pending", last, PENDING), store.read("clients", last, CLIENTS))
    return store.read_all("labels", LABELS).unionByName(waiting.select("request_id", "client", "ts_ms", "allowed", "minutes_left"))
