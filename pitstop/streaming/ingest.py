"""The raw request log read as a stream, parsed into typed commands exactly once.

Repeated deliveries are dropped by the request ids seen so far, which Spark keeps
in the stream's state store; ids may arrive in any order. Each micro-batch classifies
its requests with the batch parser and writes them once: typed commands in a
folder per kind, quarantined rows apart with their raw body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitstop.operators import api_log as api
from pitstop.sources.tables import stream_table
from pitstop.streaming.state import VersionedStore, run_available

def stream_ingest_api_log(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    store = VersionedStore(spark, f"{work_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        api.write_requests(api.classify_requests(batch), store.path("requests", batch_id), mode="overwrite")
        store.commit(batch_id)

    requests = stream_table(spark, source, "api_log", max_files_per_trigger).dropDuplicates(["request_id"])
    run_available(requests, handle, f"{work_dir}/checkpoint")


def _folders(spark: SparkSession, work_dir: str) -> list[str]:
    store = VersionedStore(spark, f"{work_dir}/state")
    return [store.path("requests", version, run) for version, run in sorted(store.runs().items())]


def classified(spark: SparkSession, work_dir: str) -> DataFrame:
    """The classification of every request so far."""
    return api.written_requests(spark, *_folders(spark, work_dir))


def commands(spark: SparkSession, work_dir: str, kind: str) -> DataFrame:
    """The typed commands of one kind so far."""
    return api.written_commands(spark, kind, *_folders(spark, work_dir))
