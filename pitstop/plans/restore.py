"""Replay of the raw request log on a snapshot, all kinds of request in their original order.

Requests depend on each other across members, plates and cars: deleting a
member frees their plates, and whoever asks next may take one. Applying them
one at a time is not needed, as every rule can be put as a question about time
spans, with the request id as the clock:

* A stored member exists until the first request that deletes them. Members
  the log creates are never named by it, so they stay.
* A stored car exists until the first request that deletes it or its owner.
* A stored plate is held until its last owned car is gone. After that, the
  first request that asks for it holds it: for good, or until the member it was
  added to is deleted, when the next request after that moment takes over.

The holders of a plate are therefore a chain: each points to the first request
after its own end. All requests get their pointer at once, and pointers that
double their reach in every round mark the chain, so a plate that changed
hands a thousand times takes about ten rounds. Points fall back to the ordered
fold of ``admit_points``, with requests after a member's deletion taken out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import strip_blanks
from pitstop.operators import api_log as api
from pitstop.operators import points as pts
from pitstop.operators.audits import owned_cars
from pitstop.operators.registry import max_id, requested_model, requested_plate
from pitstop.plans.running import running
from pitstop.sources.tables import SCHEMAS

KINDS = ("register", "add_car", "add_points", "delete_car", "delete_member")
NEVER = (1 << 63) - 1


@dataclass
class Restored:
    outcomes: DataFrame
    members: DataFrame
    cars: DataFrame
    transactions: DataFrame
    quarantined: DataFrame


def _text_field(name: str) -> Column:
    """A body field as text: strings as they are, numbers in plain digits, anything else null. Of repeated names the last counts."""
    value = F.from_json("body", f"`{name}` variant", {"allowSingleQuotes": "false"})[name]
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    exact = F.regexp_replace(F.try_variant_get(value, "$", "decimal(38,9)").cast("string"), r"\.?0+\z", "")
    return (
        F.when((kind == "STRING") | (kind == "BIGINT") | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "string"))
        .when((kind == "DOUBLE") & (F.abs(number) < 1e15), F.when(number == F.floor(number), number.cast("long").cast("string")).otherwise(exact))
        .when(kind == "DOUBLE", F.format_string("%.0f", number))
    )


def _id_of(text: Column) -> Column:
    """Text of ASCII digits that fits a bigint as a number, else null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def read_requests(api_log: DataFrame) -> DataFrame:
    """Distinct requests that change tables or name a member, with their inputs; those of a quarantined one are null."""
    rows = api.classify_requests(api_log).where(F.col("kind").isin(*KINDS, "history"))
    good = ~F.col("quarantined")
    given = lambda kinds, value: F.when(good & F.col("kind").isin(*kinds), value)
    return rows.select(
        "request_id", "kind", "quarantined", "method", "path", "body", api.epoch_ms_to_utc("ts_ms").alias("ts"),
        F.coalesce(
            given(["add_points"], _id_of(_text_field("memberId"))),
            given(["add_car", "delete_member"], _id_of(F.col("path_id"))),
            # A history request reads nothing from its body.
            F.when(F.col("kind") == "history", _id_of(F.col("path_id"))),
        ).alias("member_id"),
        given(["delete_car"], _id_of(F.col("path_id"))).alias("car_id"),
        given(["register"], strip_blanks(_text_field("fullName"))).alias("full_name"),
        given(["register", "add_car"], requested_plate(_text_field("carPlate"))).alias("plate"),
        given(["register", "add_car"], requested_model(_text_field("carModel"))).alias("model"),
        # A model of blanks is given, though nothing is left of it.
        given(["register"], F.coalesce(_text_field("carModel") != "", F.lit(False))).alias("model_given"),
        given(["add_points"], _text_field("points")).alias("points"),
        given(["add_points"], _text_field("description")).alias("description"),
    )


def _holders(asking: DataFrame) -> DataFrame:
    """The requests (``request_id``, ``plate``, ``until``) that get their plate, of those that ask for one that is free of stored cars.

    ``until`` is when the request's car goes again, ``NEVER`` if it stays.
    """
    first = asking.groupBy("plate").agg(F.min("request_id").alias("request_id"))
    ending = asking.where(F.col("until") < NEVER)
    # Seen from the end of time, the latest request passed before a moment is the next one after it.
    moments = asking.select("plate", (-F.col("request_id")).alias("at"), F.col("request_id").alias("asks"), F.lit(None).cast("long").alias("holder")).unionByName(
        ending.select("plate", (-F.col("until")).alias("at"), F.lit(None).cast("long").alias("asks"), F.col("request_id").alias("holder"))
    )
    following = running(moments.checkpoint(eager=True), ["plate"], ["at"], F.col("asks"), "min", "heir")
    jumps = following.where("holder IS NOT NULL AND heir IS NOT NULL").select("holder", "heir").checkpoint(eager=True)
    reached = first.select("request_id").checkpoint(eager=True)
    while not jumps.isEmpty():
        further = reached.join(jumps, F.col("request_id") == F.col("holder")).select(F.col("heir").alias("request_id"))
        reached = reached.unionByName(further).distinct().checkpoint(eager=True)
        onward = jumps.select(F.col("holder").alias("_via"), F.col("heir").alias("_end"))
        jumps = jumps.join(onward, F.col("heir") == F.col("_via")).select("holder", F.col("_end").alias("heir")).checkpoint(eager=True)
    return reached


def _plate_requests(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Outcome of every registration and car addition; ``cars`` are the stored ones of existing members, with their end in ``until``."""
    new = requests.where(~F.col("quarantined") & F.col("kind").isin("register", "add_car"))
    named = (F.col("kind") == "add_car") | F.coalesce(F.col("full_name") != "", F.lit(False))
    plated = F.coalesce(F.col("plate") != "", F.lit(False))
    # Nothing is asked for without a plate or a name, so these requests stay out of the joins.
    without = new.where(~(named & plated)).withColumn("taken", F.lit(False))
    stored = cars.where("car_plate <> ''").groupBy(F.upper("car_plate").alias("_plate")).agg(F.max("until").alias("_free_from"))
    asked = new.where(named & plated).join(stored, F.col("plate") == F.col("_plate"), "left").drop("_plate").checkpoint(eager=True)
    free = F.col("_free_from").isNull() | (F.col("_free_from") < F.col("request_id"))
    able = asked.where(free & F.col("known"))
    holders = _holders(able.select("request_id", "plate", "until")).withColumn("_holds", F.lit(True))
    judged = asked.join(holders, "request_id", "left").checkpoint(eager=True)
    # Requests for unknown members never hold a plate, but hear first that it is taken.
    held_until = running(judged, ["plate"], ["request_id"], F.when(F.col("_holds"), F.col("until")), "max", "_held_until", include_row=False)
    taken = ~free | F.coalesce(F.col("_held_until") > F.col("request_id"), F.lit(False))
    outcomes = held_until.withColumn("taken", taken).select(*new.columns, "taken").unionByName(without)
    status = (
        F.when(~named, F.lit("name_required")).when(F.col("taken"), F.lit("plate_taken")).when(~F.col("known"), F.lit("member_not_found")).otherwise(F.lit("ok"))
    )
    return outcomes.withColumn("status", status)


def _free_base(requests: DataFrame, table: DataFrame, column: str) -> int:
    """A number that, added to a request's id, gives an id that neither the table holds nor any request names."""
    low, high = requests.agg(F.coalesce(F.min("request_id"), F.lit(0)), F.coalesce(F.max("request_id"), F.lit(0))).first()
    base = max(max_id(table, column) - low + 1, 0)
    while not requests.where(F.col(column).between(base + low, base + high)).isEmpty():
        base += high - low + 1
    return base


def restore_tables(api_log: DataFrame, members: DataFrame, cars: DataFrame, transactions: DataFrame) -> Restored:
    """Apply every registration, car addition, point request and deletion of the log to the snapshot, in request order.

    ``outcomes`` has a row per request of these kinds: request_id, kind, status and, for points, balance_after.
    The tables are as the last request leaves them. Quarantined requests change nothing.
    """
    everything = read_requests(api_log).checkpoint(eager=True)
    requests = everything.where(F.col("kind").isin(*KINDS))
    good = requests.where(~F.col("quarantined"))
    gone = good.where("kind = 'delete_member'").groupBy("member_id").agg(F.min("request_id").alias("gone_at")).checkpoint(eager=True)
    lives = members.select("member_id").join(gone, "member_id", "left").select(F.col("member_id").alias("_member"), F.coalesce("gone_at", F.lit(NEVER)).alias("until"))

    # Deleting a member takes all cars with their id, so an orphan can go this way too.
    dropped = good.where("kind = 'delete_car'").groupBy("car_id").agg(F.min("request_id").alias("_dropped"))
    ends = cars.join(dropped, "car_id", "left").join(gone, "member_id", "left").select(
        *cars.columns, "_dropped", F.coalesce(F.least("_dropped", "gone_at"), F.lit(NEVER)).alias("until")
    ).checkpoint(eager=True)
    removals = ends.where(F.col("_dropped") == F.col("until")).select(F.col("_dropped").alias("request_id"), F.lit(True).alias("_ok"))
    car_outcomes = good.where("kind = 'delete_car'").join(removals, "request_id", "left").select(
        "request_id", "kind", F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("car_not_found")).alias("status")
    )

    # A request for a member that is gone, or never was, names nobody.
    adding = good.where(F.col("kind").isin("register", "add_car", "add_points"))
    alive = F.coalesce(F.col("request_id") < F.col("until"), F.lit(False))
    aimed = (
        adding.where("member_id IS NOT NULL").join(lives, F.col("member_id") == F.col("_member"), "left").withColumn("known", alive).drop("_member")
        # Registrations name no member; joined, they would all meet on one key.
        .unionByName(adding.where("member_id IS NULL").withColumns({"until": F.lit(NEVER), "known": F.col("kind") == "register"}))
        .checkpoint(eager=True)
    )
    placed = _plate_requests(aimed, owned_cars(members, ends)).checkpoint(eager=True)

    asked = aimed.where("kind = 'add_points'").select(
        "request_id", F.when(F.col("known"), F.col("member_id")).alias("member_id"), "points", "description", F.lit(None).cast("string").alias("preset"), "ts"
    )
    no_presets = members.sparkSession.createDataFrame([], SCHEMAS["presets"])
    admitted = pts.admit_points(asked, members, no_presets).checkpoint(eager=True)

    none = F.lit(None).cast("long").alias("balance_after")
    outcomes = (
        requests.where("quarantined").select("request_id", "kind", F.lit("quarantined").alias("status"), none)
        .unionByName(good.where("kind = 'delete_member'").select("request_id", "kind", F.lit("ok").alias("status"), none))
        .unionByName(car_outcomes.select("*", none))
        .unionByName(placed.select("request_id", "kind", "status", none))
        .unionByName(admitted.select("request_id", F.lit("add_points").alias("kind"), "status", "balance_after"))
    )

    staying = lambda table: table.join(gone, "member_id", "left_anti")
    new_member, new_car = (F.col("request_id") + _free_base(everything, table, name) for table, name in ((members, "member_id"), (cars, "car_id")))
    accepted = placed.where("status = 'ok'")
    registered = accepted.where("kind = 'register'").select(
        new_member.alias("member_id"), "full_name", F.lit(0).cast("long").alias("total_points"), F.col("ts").alias("date_joined")
    )
    brings_car = (F.col("kind") == "add_car") | F.coalesce(F.col("plate") != "", F.lit(False)) | F.col("model_given")
    new_cars = accepted.where(brings_car & (F.col("until") == NEVER)).select(
        new_car.alias("car_id"), F.when(F.col("kind") == "register", new_member).otherwise(F.col("member_id")).alias("member_id"),
        F.col("plate").alias("car_plate"), F.col("model").alias("car_model"),
    )
    ledger = staying(pts.new_ledger_rows(admitted, asked, transactions)).select(*transactions.columns)
    return Restored(
        outcomes=outcomes,
        members=staying(pts.post_balances(members, admitted)).unionByName(registered),
        cars=ends.where(F.col("until") == NEVER).select(*cars.columns).unionByName(new_cars),
        transactions=staying(transactions).select(*transactions.columns).unionByName(ledger),
        quarantined=requests.where("quarantined").select("request_id", "kind", "ts", "method", "path", "body"),
    )
