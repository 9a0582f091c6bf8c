"""Members and cars: bulk registration, car additions and deletions.

Plates are unique across all members. A stored plate counts when its car's
owner exists (orphan cars block nothing), compared upper-cased but untrimmed;
a requested plate is stripped of blanks and upper-cased. Within a batch the
first accepted request for a plate claims it, so later requests for it are
refused. None of these rules needs the requests one at a time: a claim is
the smallest request id per plate among the requests that pass every earlier
check, which is a map-side-combined ``min`` per plate. Everything below is
joins and aggregations.

New ids are the highest stored id plus the request id: unique, above every
existing id, stable when a failed run is repeated, and never reused by a
later batch as long as request ids keep rising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import strip_blanks
from pitstop.operators.audits import stored_plate_owners


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def requested_plate(raw: Column) -> Column:
    """NULL when nothing was typed; otherwise stripped and upper-cased ('' if only blanks)."""
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(F.upper(strip_blanks(raw)))


def requested_model(raw: Column) -> Column:
    """NULL when nothing was typed; otherwise stripped."""
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(strip_blanks(raw))


def max_id(df: DataFrame, col: str) -> int:
    """Highest id of a table (0 when empty), fetched as one number."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def _join_plates(reqs: DataFrame, plates: DataFrame, on: str) -> DataFrame:
    """Left join on the requested plate; requests without one stay out of the join, as they would all meet on one key."""
    has_plate = F.coalesce(F.col("car_plate") != "", F.lit(False))
    joined = reqs.where(has_plate).join(plates, F.col("car_plate") == F.col(on), "left")
    return joined.unionByName(reqs.where(~has_plate), allowMissingColumns=True)


def _with_stored_owner(
    reqs: DataFrame, members: DataFrame, cars: DataFrame, claims: DataFrame | None = None
) -> DataFrame:
    """Attach the holder of each requested plate: a stored owned car, or an earlier claim.

    ``claims`` (plate, owner_name) are plates taken by requests of earlier
    batches, which a stream carries as state; they block like stored plates.
    """
    owners = stored_plate_owners(members, cars).select("plate", "owner_name")
    if claims is not None:
        # A claimed plate may have reached the stored cars since; then the stored owner counts.
        both = owners.withColumn("_later", F.lit(0)).unionByName(claims.select("plate", "owner_name", F.lit(1).alias("_later")))
        owners = both.groupBy("plate").agg(F.min(F.struct("_later", "owner_name"))["owner_name"].alias("owner_name"))
    owners = owners.select(
        F.col("plate").alias("_stored_plate"), F.col("owner_name").alias("_stored_owner"), F.lit(True).alias("_stored")
    )
    joined = _join_plates(reqs, owners, "_stored_plate")
    return joined.withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False))).drop("_stored_plate")


def _claims(candidates: DataFrame, name_col: str) -> DataFrame:
    """First candidate request per plate and the name it reports to later requests."""
    return candidates.groupBy("car_plate").agg(
        F.min(F.struct(F.col("request_id").alias("rid"), F.col(name_col).alias("name"))).alias("_claim")
    ).select(F.col("car_plate").alias("_claim_plate"), F.col("_claim.rid").alias("_claim_rid"), F.col("_claim.name").alias("_claim_name"))


def register_members(
    registrations: DataFrame, members: DataFrame, cars: DataFrame, claims: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Outcome per distinct registration: status, cleaned fields, owner of a taken plate, new ids.

    With ``strict``, fields are stripped before they are looked at, as the dashboard's form does: a plate
    or model of blanks then counts as not given, and brings no car.
    """
    reqs = distinct_requests(registrations)
    if strict:
        reqs = reqs.withColumns({"car_plate": strip_blanks("car_plate"), "car_model": strip_blanks("car_model")})
    reqs = reqs.select(
        "request_id",
        "ts",
        strip_blanks("full_name").alias("full_name"),
        requested_plate(F.col("car_plate")).alias("car_plate"),
        F.col("car_model").alias("_raw_model"),
    )
    reqs = _with_stored_owner(reqs, members, cars, claims)
    has_plate = F.coalesce(F.col("car_plate") != "", F.lit(False))
    named = F.coalesce(F.col("full_name") != "", F.lit(False))
    candidates = reqs.where(named & has_plate & ~F.col("_stored"))
    claimed = _join_plates(reqs, _claims(candidates, "full_name"), "_claim_plate")
    taken_in_batch = has_plate & F.col("_claim_rid").isNotNull() & (F.col("_claim_rid") < F.col("request_id"))
    status = (
        F.when(~named, F.lit("name_required"))
        .when(has_plate & F.col("_stored"), F.lit("plate_taken"))
        .when(taken_in_batch, F.lit("plate_taken"))
        .otherwise(F.lit("ok"))
    )
    owner = F.when(F.col("status") == "plate_taken", F.coalesce(F.col("_stored_owner"), F.col("_claim_name")))
    raw_model_given = F.col("_raw_model").isNotNull() & (F.col("_raw_model") != "")
    has_car = (F.col("status") == "ok") & (has_plate | raw_model_given)
    out = claimed.withColumn("status", status).withColumns(
        {"_member_base": F.lit(max_id(members, "member_id")), "_car_base": F.lit(max_id(cars, "car_id"))}
    )
    return out.select(
        "request_id",
        "status",
        "full_name",
        "car_plate",
        F.when(has_car, requested_model(F.col("_raw_model"))).alias("car_model"),
        owner.alias("owner_name"),
        F.when(F.col("status") == "ok", F.col("_member_base") + F.col("request_id")).alias("member_id"),
        F.when(has_car, F.col("_car_base") + F.col("request_id")).alias("car_id"),
        "ts",
    )


def registered_members(outcomes: DataFrame) -> DataFrame:
    """Member rows created by accepted registrations (0 points, joined at the request time)."""
    return outcomes.where(F.col("status") == "ok").select(
        "member_id", "full_name", F.lit(0).cast("long").alias("total_points"), F.col("ts").alias("date_joined")
    )


def registered_cars(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("car_id").isNotNull()).select("car_id", "member_id", "car_plate", "car_model")


def add_cars(
    car_requests: DataFrame, members: DataFrame, cars: DataFrame, strict: bool = False, claims: DataFrame | None = None
) -> DataFrame:
    """Outcome per distinct car request: status, cleaned plate and model, owner of a taken plate, new car id."""
    reqs = distinct_requests(car_requests).select(
        "request_id",
        "member_id",
        requested_plate(F.col("car_plate")).alias("car_plate"),
        requested_model(F.col("car_model")).alias("_model"),
    )
    names = members.select(F.col("member_id").alias("_mid"), F.col("full_name").alias("_member_name"), F.lit(True).alias("_known"))
    reqs = reqs.join(names, F.col("member_id") == F.col("_mid"), "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    ).drop("_mid")
    reqs = _with_stored_owner(reqs, members, cars, claims)
    has_plate = F.coalesce(F.col("car_plate") != "", F.lit(False))
    needs_car = F.lit(False)
    if strict:
        needs_car = F.coalesce(F.col("car_plate") == "", F.lit(True)) & F.coalesce(F.col("_model") == "", F.lit(True))
    reqs = reqs.withColumn("_needs_car", needs_car)
    candidates = reqs.where(~F.col("_needs_car") & has_plate & ~F.col("_stored") & F.col("_known"))
    claimed = _join_plates(reqs, _claims(candidates, "_member_name"), "_claim_plate")
    taken_in_batch = has_plate & F.col("_claim_rid").isNotNull() & (F.col("_claim_rid") < F.col("request_id"))
    status = (
        F.when(F.col("_needs_car"), F.lit("car_required"))
        .when(has_plate & F.col("_stored"), F.lit("plate_taken"))
        .when(taken_in_batch, F.lit("plate_taken"))
        .when(~F.col("_known"), F.lit("member_not_found"))
        .otherwise(F.lit("ok"))
    )
    out = claimed.withColumn("status", status).withColumn("_car_base", F.lit(max_id(cars, "car_id")))
    ok = F.col("status") == "ok"
    return out.select(
        "request_id",
        "member_id",
        "status",
        "car_plate",
        F.when(ok, F.col("_model")).alias("car_model"),
        F.when(F.col("status") == "plate_taken", F.coalesce(F.col("_stored_owner"), F.col("_claim_name"))).alias("owner_name"),
        F.when(ok, F.col("_car_base") + F.col("request_id")).alias("car_id"),
    )


def added_cars(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") == "ok").select("car_id", "member_id", "car_plate", "car_model")


def delete_cars(car_deletes: DataFrame, cars: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Outcome per distinct delete: ok for the first request naming a stored car, else car_not_found.

    With ``members`` given (the dashboard's rule), a member's last remaining
    car is protected: when a member's named cars, ranked by their first
    request, cover all of the member's cars, every request for the last-ranked
    one is ``last_car`` and that car stays.
    """
    reqs = distinct_requests(car_deletes).select("request_id", "car_id")
    owners = cars.select("car_id", F.col("member_id").alias("_owner"))
    named = reqs.join(owners, "car_id", "left")
    first = named.where(F.col("_owner").isNotNull()).groupBy("car_id").agg(F.min("request_id").alias("_first"))
    out = named.join(first, "car_id", "left")
    deleted = F.col("_first") == F.col("request_id")
    if members is not None:
        protected = _protected_cars(first, cars, members)
        out = out.join(protected, "car_id", "left")
        status = (
            F.when(F.col("_last_car").isNotNull(), F.lit("last_car"))
            .when(deleted, F.lit("ok"))
            .otherwise(F.lit("car_not_found"))
        )
    else:
        status = F.when(deleted, F.lit("ok")).otherwise(F.lit("car_not_found"))
    out = out.withColumn("status", status)
    return out.select(
        "request_id", "car_id", "status",
        F.when(F.col("status").isin("ok", "last_car"), F.col("_owner")).alias("member_id"),
    )


def _protected_cars(first: DataFrame, cars: DataFrame, members: DataFrame) -> DataFrame:
    """Per existing member whose named cars cover all their cars: the last-ranked car."""
    owned = cars.join(members.select("member_id"), "member_id", "left_semi")
    totals = owned.groupBy("member_id").agg(F.count(F.lit(1)).alias("_cars"))
    named = first.join(owned.select("car_id", "member_id"), "car_id").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_named"), F.max_by("car_id", "_first").alias("_last_car")
    )
    return (
        named.join(totals, "member_id")
        .where(F.col("_named") == F.col("_cars"))
        .select(F.col("_last_car").alias("car_id"), "_last_car")
    )


def remaining_cars(cars: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("status") == "ok").select("car_id")
    return cars.join(gone, "car_id", "left_anti")


def delete_members(member_deletes: DataFrame, members: DataFrame, cars: DataFrame, transactions: DataFrame) -> DataFrame:
    """Outcome per distinct member delete; the first request for an id removes the member, cars and ledger rows."""
    reqs = distinct_requests(member_deletes).select("request_id", "member_id")
    first = reqs.groupBy("member_id").agg(F.min("request_id").alias("_first"))
    ids = first.select("member_id")
    had_member = members.select("member_id").join(ids, "member_id", "left_semi").select("member_id", F.lit(True).alias("_had"))
    car_counts = cars.join(ids, "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("_cars"))
    entry_counts = transactions.join(ids, "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("_entries"))
    out = reqs.join(first, "member_id").join(had_member, "member_id", "left").join(car_counts, "member_id", "left").join(
        entry_counts, "member_id", "left"
    )
    is_first = F.col("_first") == F.col("request_id")
    return out.select(
        "request_id",
        "member_id",
        F.lit("ok").alias("status"),
        (is_first & F.coalesce(F.col("_had"), F.lit(False))).alias("removed_member"),
        F.when(is_first, F.coalesce(F.col("_cars"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("cars_removed"),
        F.when(is_first, F.coalesce(F.col("_entries"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("transactions_removed"),
    )


def without_members(df: DataFrame, member_deletes: DataFrame) -> DataFrame:
    """Rows of ``df`` whose member_id was named by a delete request."""
    return df.join(member_deletes.select("member_id").distinct(), "member_id", "left_anti")


def new_claims(outcomes: DataFrame) -> DataFrame:
    """Plates taken by accepted requests, with the name (``full_name``) a later conflict reports."""
    return outcomes.where((F.col("status") == "ok") & (F.col("car_plate") != "")).select(
        F.col("car_plate").alias("plate"), F.col("full_name").alias("owner_name")
    )


def available_plates(requests: DataFrame, members: DataFrame, cars: DataFrame) -> DataFrame:
    """Requests whose cleaned plate is blank or held by no stored car of an existing member."""
    reqs = requests.withColumn("_plate", requested_plate(F.col("car_plate")))
    held = stored_plate_owners(members, cars).select(F.col("plate").alias("_plate"))
    blank = reqs.where(F.col("_plate").isNull() | (F.col("_plate") == ""))
    free = reqs.where(F.col("_plate") != "").join(held, "_plate", "left_anti")
    return blank.unionByName(free).drop("_plate")
