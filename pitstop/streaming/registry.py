"""Registrations and car requests read as streams, keeping plate claims.

Each micro-batch is decided by the batch job's own joins and aggregations
(``pitstop.operators.registry``). What earlier micro-batches decided comes
back as two tables: the plates they claimed, with the name a later conflict
reports, block like stored plates, and requests whose ids are among the
outcomes so far are repeated deliveries and are dropped. New ids derive from
the stored tables' highest ids plus the request id, stable across restarts
and never reused.

``foreachBatch`` writes each micro-batch's outcomes, claims, change events and
new members and cars under its batch id, so a replay overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.operators import registry as reg
from pitstop.sources.tables import SCHEMAS, stream_table
from pitstop.streaming.state import VersionedStore, run_available

REGISTERED = (
    "request_id long, status string, full_name string, car_plate string, car_model string, owner_name string, "
    "member_id long, car_id long"
)
ADDED = "request_id long, member_id long, status string, car_plate string, car_model string, owner_name string, car_id long"
CLAIMS = "plate string, owner_name string"


def stream_registrations(
    spark: SparkSession, source: str, members: DataFrame, cars: DataFrame, work_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    _stream_outcomes(
        stream_table(spark, source, "registrations", max_files_per_trigger), work_dir,
        decide=lambda requests, claims: reg.register_members(requests, members, cars, claims),
        claims_of=reg.new_claims,
        event="memberAdded",
        new_rows={"members": reg.registered_members, "cars": reg.registered_cars},
    )


def stream_add_cars(
    spark: SparkSession, source: str, members: DataFrame, cars: DataFrame, work_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    names = members.select("member_id", "full_name")
    _stream_outcomes(
        stream_table(spark, source, "car_requests", max_files_per_trigger), work_dir,
        decide=lambda requests, claims: reg.add_cars(requests, members, cars, claims=claims),
        claims_of=lambda outcomes: reg.new_claims(outcomes.join(names, "member_id")),
        event="carAdded",
        new_rows={"cars": reg.added_cars},
    )


def _stream_outcomes(
    requests: DataFrame, work_dir: str, decide: Callable[[DataFrame, DataFrame | None], DataFrame],
    claims_of: Callable[[DataFrame], DataFrame], event: str, new_rows: dict[str, Callable[[DataFrame], DataFrame]],
) -> None:
    """Decide each micro-batch's new requests, then write their outcomes, claims, events and new table rows."""
    store = VersionedStore(requests.sparkSession, f"{work_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        claims = None
        if store.latest(before=batch_id) is not None:
            batch = batch.join(store.read_all("outcomes", "request_id long"), "request_id", "left_anti")
            claims = store.read_all("claims", CLAIMS)
        outcomes = decide(batch, claims).checkpoint(eager=True)
        store.write("outcomes", outcomes, batch_id)
        store.write("claims", claims_of(outcomes), batch_id)
        store.write(
            "events",
            outcomes.where(F.col("status") == "ok").select(
                "request_id", F.lit(event).alias("event"), "member_id", "car_id"
            ),
            batch_id,
        )
        for table, rows in new_rows.items():
            store.write(table, rows(outcomes), batch_id)
        store.commit(batch_id)

    run_available(requests, handle, f"{work_dir}/checkpoint")


def outcomes(spark: SparkSession, work_dir: str, kind: str) -> DataFrame:
    return VersionedStore(spark, f"{work_dir}/state").read_all("outcomes", REGISTERED if kind == "register" else ADDED)


def added_rows(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Rows that the stream has added to ``members`` or ``cars`` so far."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
    return VersionedStore(spark, f"{work_dir}/state").read_all(table, schema)
