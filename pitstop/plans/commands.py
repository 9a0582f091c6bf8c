"""A mixed batch of front-desk commands, applied in a fixed phase order.

Commands of different kinds interact across keys (deleting a member frees
their plates, a registration creates a member that later phases can see), so
a batch runs in phases, each on the tables the earlier phases left:

  1 register   2 add_car   3 points   4 delete_car   5 delete_member

Each phase is the bulk operator of its kind. The tables each phase produces
are checkpointed to the shared folder: later phases and the change feed read
them several times, and a lost executor then recomputes from the checkpoint
instead of replaying every earlier phase. New ids derive from request ids, so
a rerun after a failed run assigns the same ids and writes the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.operators import points as pts
from pitstop.operators import registry as reg
from pitstop.plans.ordering import with_positions

PHASES = ("register", "add_car", "points", "delete_car", "delete_member")
EVENT_COLUMNS = ("seq", "kind", "request_id", "position", "event", "member_id", "car_id", "new_total", "transaction_id")


@dataclass
class BatchResult:
    outcomes: dict[str, DataFrame]
    members: DataFrame
    cars: DataFrame
    transactions: DataFrame
    ledger_rows: DataFrame


def _pin(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def run_command_batch(
    registrations: DataFrame,
    car_requests: DataFrame,
    point_requests: DataFrame,
    car_deletes: DataFrame,
    member_deletes: DataFrame,
    members: DataFrame,
    cars: DataFrame,
    transactions: DataFrame,
    presets: DataFrame,
) -> BatchResult:
    """Apply the five phases; returns every phase's outcomes and the final tables."""
    registered = _pin(reg.register_members(registrations, members, cars))
    # Unions of a stored table with a checkpointed phase output: short lineage, nothing costly to recompute.
    members1 = members.unionByName(reg.registered_members(registered))
    cars1 = cars.unionByName(reg.registered_cars(registered))

    added = _pin(reg.add_cars(car_requests, members1, cars1))
    cars2 = cars1.unionByName(reg.added_cars(added))

    admitted = _pin(pts.admit_points(point_requests, members1, presets))
    members3 = pts.post_balances(members1, admitted)
    ledger_rows = _pin(pts.new_ledger_rows(admitted, point_requests, transactions))
    transactions3 = transactions.unionByName(
        ledger_rows.select("transaction_id", "member_id", "points_added", "description", "transaction_date")
    )

    deleted_cars = _pin(reg.delete_cars(car_deletes, cars2))
    cars4 = reg.remaining_cars(cars2, deleted_cars)

    deleted_members = _pin(reg.delete_members(member_deletes, members3, cars4, transactions3))
    requested = reg.distinct_requests(member_deletes)
    return BatchResult(
        outcomes={
            "register": registered,
            "add_car": added,
            "points": admitted,
            "delete_car": deleted_cars,
            "delete_member": deleted_members,
        },
        members=reg.without_members(members3, requested),
        cars=reg.without_members(cars4, requested),
        transactions=reg.without_members(transactions3, requested),
        ledger_rows=ledger_rows,
    )


def batch_outcomes(result: BatchResult) -> DataFrame:
    """One row per distinct request of the five logs: kind and status."""
    parts = [df.select(F.lit(kind).alias("kind"), "request_id", "status") for kind, df in result.outcomes.items()]
    return reduce(DataFrame.unionByName, parts)


def command_outcome_summary(result: BatchResult) -> DataFrame:
    return batch_outcomes(result).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("requests"))


def points_reconciliation(
    members: DataFrame, transactions: DataFrame, new_members: DataFrame, new_transactions: DataFrame, registered: DataFrame
) -> DataFrame:
    """Per member after a batch: balance before and after, what the ledger gained, and the difference, which should be 0.

    The first two tables are those before the batch; ``registered`` names the request behind each member it created.
    """
    gained = new_transactions.join(transactions.select("transaction_id"), "transaction_id", "left_anti").groupBy("member_id").agg(
        F.sum("points_added").alias("_gained")
    )
    before = members.select("member_id", F.lit(True).alias("_old"), F.coalesce("total_points", F.lit(0)).alias("_before"))
    joined = new_members.join(before, "member_id", "left").join(gained, "member_id", "left").join(registered, "member_id", "left")
    zero = F.lit(0).cast("long")
    change = joined.select(
        F.when(F.col("_old"), F.lit("members")).otherwise(F.lit("registrations")).alias("source"),
        F.when(F.col("_old"), F.col("member_id")).otherwise(F.col("request_id")).alias("source_id"),
        "member_id", F.coalesce("_before", zero).alias("balance_before"), F.coalesce("_gained", zero).alias("ledger_change"),
        F.coalesce("total_points", zero).alias("balance_after"),
    )
    return change.withColumn("difference", F.col("balance_after") - F.col("balance_before") - F.col("ledger_change"))


def _event(df: DataFrame, kind: str, event: str, position: int = 0, **cols) -> DataFrame:
    fields = {"member_id": None, "car_id": None, "new_total": None, "transaction_id": None}
    fields.update(cols)
    return df.select(
        F.lit(kind).alias("kind"),
        F.lit(PHASES.index(kind)).alias("_phase"),
        "request_id",
        F.lit(position).alias("position"),
        F.lit(event).alias("event"),
        *[(F.col(v) if v else F.lit(None)).cast("long").alias(k) for k, v in fields.items()],
    )


def kind_events(kind: str, outcomes: DataFrame) -> DataFrame:
    """Change events of one command kind, without the batch-wide ``seq``.

    ``outcomes`` are the kind's outcome rows; for ``points`` they are the new
    ledger rows (which carry the balance after each accepted request).
    """
    ok = F.col("status") == "ok"
    if kind == "register":
        return _event(outcomes.where(ok), kind, "memberAdded", member_id="member_id", car_id="car_id")
    if kind == "add_car":
        return _event(outcomes.where(ok), kind, "carAdded", member_id="member_id", car_id="car_id")
    if kind == "points":
        return _event(outcomes, kind, "pointsUpdated", 0, member_id="member_id", new_total="balance_after").unionByName(
            _event(outcomes, kind, "transactionAdded", 1, member_id="member_id", transaction_id="transaction_id")
        )
    if kind == "delete_car":
        return _event(outcomes.where(ok), kind, "carDeleted", member_id="member_id", car_id="car_id")
    if kind == "delete_member":
        return _event(outcomes, kind, "memberDeleted", member_id="member_id")
    raise ValueError(f"unknown command kind {kind}")


def change_feed(result: BatchResult) -> DataFrame:
    """Change events of the accepted requests, numbered by phase, request and position."""
    o = result.outcomes
    events = [
        kind_events("register", o["register"]),
        kind_events("add_car", o["add_car"]),
        kind_events("points", result.ledger_rows),
        kind_events("delete_car", o["delete_car"]),
        kind_events("delete_member", o["delete_member"]),
    ]
    feed = reduce(DataFrame.unionByName, events)
    numbered = with_positions(feed, [F.col("_phase"), F.col("request_id"), F.col("position")], name="seq")
    return numbered.select(*EVENT_COLUMNS).withColumn("position", F.col("position").cast("int"))
