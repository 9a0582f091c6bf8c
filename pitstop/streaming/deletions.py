"""Deletions of cars and members read as streams, in any order of arrival.

Of all requests for one id, the one with the lowest request id does the
deletion; the others find nothing. A lower one may arrive later, even after a
restart, and then takes the deletion over. So a micro-batch appends revisions:
for each of its requests whether it stands, and for one that lost its place
that it no longer does. A request that fell once never stands again, which
makes reading simple: it stands if no revision says otherwise. Repeated
deliveries repeat a revision and change nothing.

Spark's state store keeps one number per deleted id, however many requests
name it. A much-requested id is read in batches, so it needs no memory of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitstop.operators import registry as reg
from pitstop.session import ship_with_tasks
from pitstop.sources.tables import stream_table
from pitstop.streaming.state import VersionedStore, run_available

ship_with_tasks(__name__)

REVISIONS = "request_id long, id long, stands boolean"


def _revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = state.get[0] if state.exists else None
    for rows in batches:
        requests = rows["request_id"].to_numpy()
        if first is None or requests.min() < first:
            if first is not None:
                yield pd.DataFrame({"request_id": [first], "id": [key[0]], "stands": [False]})
            first = int(requests.min())
        yield pd.DataFrame({"request_id": requests, "id": key[0], "stands": requests == first})
    state.update((first,))


def stream_deletions(spark: SparkSession, source: str, log: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process the new files of ``log`` (``car_deletes`` or ``member_deletes``) under ``source``."""
    store = VersionedStore(spark, f"{work_dir}/state")
    named = {"car_deletes": "car_id", "member_deletes": "member_id"}[log]
    requests = stream_table(spark, source, log, max_files_per_trigger).select("request_id", F.col(named).alias("id"))
    revised = requests.groupBy("id").applyInPandasWithState(_revise, REVISIONS, "first long", "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("revisions", batch, batch_id)
        store.commit(batch_id)

    run_available(revised, handle, f"{work_dir}/checkpoint")


def _requests(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """Every request so far, once, and whether it stands."""
    revisions = VersionedStore(spark, f"{work_dir}/state").read_all("revisions", REVISIONS)
    return revisions.groupBy("request_id", F.col("id").alias(name)).agg(F.min("stands").alias("stands"))


def car_outcomes(spark: SparkSession, work_dir: str, cars: DataFrame) -> DataFrame:
    """Outcome per request so far, as ``registry.delete_cars`` gives it for the same requests."""
    owners = cars.select("car_id", F.col("member_id").alias("_owner"))
    ok = F.col("stands") & F.col("_owner").isNotNull()
    return _requests(spark, work_dir, "car_id").join(owners, "car_id", "left").select(
        "request_id", "car_id", F.when(ok, F.lit("ok")).otherwise(F.lit("car_not_found")).alias("status"), F.when(ok, F.col("_owner")).alias("member_id")
    )


def member_outcomes(spark: SparkSession, work_dir: str, members: DataFrame, cars: DataFrame, transactions: DataFrame) -> DataFrame:
    """Outcome per request so far, as ``registry.delete_members`` gives it for the same requests."""
    requests = _requests(spark, work_dir, "member_id")
    removals = reg.delete_members(requests.where("stands"), members, cars, transactions)
    nothing = F.lit(0).cast("long")
    others = requests.where("NOT stands").select(
        "request_id", "member_id", F.lit("ok").alias("status"), F.lit(False).alias("removed_member"),
        nothing.alias("cars_removed"), nothing.alias("transactions_removed"),
    )
    return removals.unionByName(others)


def write_tables(spark: SparkSession, work_dir: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as a version of their own for the latest micro-batch, unless an earlier run did."""
    version = VersionedStore(spark, f"{work_dir}/state").latest()
    sink = VersionedStore(spark, f"{work_dir}/tables")
    if version is not None and version not in sink.committed():
        for name, table in tables.items():
            sink.write(name, table, version)
        sink.commit(version)


def written_table(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """Table ``name`` as it was after the latest micro-batch."""
    sink = VersionedStore(spark, f"{work_dir}/tables")
    version = sink.latest()
    return spark.read.parquet(sink.path(name, version, sink.runs()[version]))
