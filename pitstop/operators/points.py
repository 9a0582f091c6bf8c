"""Earning and redeeming points: presets, amount parsing and the overdraft guard.

A point request names a member, an amount as typed, a description and
optionally a preset (a priced service or reward). Requests of one member
apply in request order; a redemption is refused when the balance left by the
accepted requests before it does not cover it. Refused requests change
nothing, so the guard is not a running sum: it is a sequential fold per
member, run with ``pitstop.plans.ordered_fold`` so that a fleet account with
a large share of all requests is split across many tasks.

From an entry balance that covers every redemption of a run of requests, the
exit is the entry plus the run's total. Two numbers say so for any run; lower
entry balances are followed request by request.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import leading_integer_text, nullif_empty, strip_blanks, tier_of
from pitstop.plans.ordered_fold import FoldSpec, OutOfReach, run_fold
from pitstop.sources.checks import broadcast_if_small
from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DEFAULT_DESCRIPTION = "Manual Adjustment"
OUTCOME_COLUMNS = ("request_id", "member_id", "points", "description", "status", "balance_after")
_NEG_INF = -(2**62)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated deliveries carry the same request_id and identical rows."""
    return requests.dropDuplicates(["request_id"])


def resolve_presets(requests: DataFrame, presets: DataFrame) -> DataFrame:
    """A priced preset (exact label match) replaces the amount and the description.

    Open presets (no price), unknown or differently cased labels leave the
    request as typed. Adds ``preset_points`` (NULL when not replaced).
    """
    priced = presets.where(F.col("points").isNotNull()).select(
        F.col("label").alias("_label"), F.col("points").alias("preset_points")
    )
    joined = requests.join(broadcast_if_small(priced), F.col("preset") == F.col("_label"), "left")
    return joined.withColumn(
        "description", F.when(F.col("preset_points").isNotNull(), F.col("_label")).otherwise(F.col("description"))
    ).drop("_label")


def classify_point_requests(
    requests: DataFrame, members: DataFrame, presets: DataFrame, strict: bool = False, dedupe: bool = True
) -> DataFrame:
    """Distinct requests with resolved amount, description, validity and the member's opening balance.

    Streams pass ``dedupe=False`` and drop repeated deliveries in their per-member state instead.
    """
    reqs = resolve_presets(distinct_requests(requests) if dedupe else requests, presets)
    digits = leading_integer_text(F.col("points"))
    reqs = reqs.withColumn("_digits", digits)
    has_number = F.coalesce(F.col("_digits") != F.lit(""), F.lit(False))
    typed = F.when(has_number, F.expr("try_cast(_digits AS BIGINT)")).otherwise(F.lit(0).cast("long"))
    amount = F.coalesce(F.col("preset_points"), typed)
    # Digits that do not even fit 64 bits are out of range as well.
    fits = F.col("preset_points").isNotNull() | ~has_number | F.expr("try_cast(_digits AS BIGINT)").isNotNull()
    in_range = fits & amount.between(INT_MIN, INT_MAX)
    valid = in_range
    description = F.col("description")
    if strict:
        valid = valid & (F.col("preset_points").isNotNull() | has_number)
        description = F.coalesce(nullif_empty(strip_blanks(description)), F.lit(DEFAULT_DESCRIPTION))
    known = members.select("member_id", F.coalesce(F.col("total_points"), F.lit(0)).alias("opening"), F.lit(True).alias("known"))
    return (
        reqs.select("request_id", "member_id", amount.alias("points"), description.alias("description"), valid.alias("valid"), "ts")
        .join(known, "member_id", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    )


# --- the balance fold -------------------------------------------------------


def summarize(rows: pd.DataFrame) -> tuple[int, int]:
    """(least entry balance that covers every redemption of one member's run of requests, total of the run)."""
    prefix = np.cumsum(np.where(rows["valid"].to_numpy(dtype=bool), rows["points"].to_numpy(np.int64), 0))
    redeems = rows["valid"].to_numpy(dtype=bool) & (rows["points"].to_numpy() < 0)
    covered = int((-prefix[redeems]).max()) if redeems.any() else _NEG_INF
    return covered, int(prefix[-1])


def compose(first: tuple[int, int], second: tuple[int, int]) -> tuple[int, int]:
    return max(first[0], second[0] - first[1]), first[1] + second[1]


def advance(run: tuple[int, int], entry: int) -> int:
    covered, total = run
    if entry < covered:
        raise OutOfReach
    return entry + total


def label(rows: pd.DataFrame, entry: int | None) -> pd.DataFrame:
    """Label the requests of several members, sorted; the first member enters with ``entry`` if given."""
    keys = rows["member_id"].to_numpy().tolist()
    pts = rows["points"].to_numpy().tolist()
    valid = rows["valid"].to_numpy(dtype=bool).tolist()
    opening = rows["opening"].to_numpy().tolist()
    status, after = [], []
    b, prev = 0, None
    for i, (k, p, ok) in enumerate(zip(keys, pts, valid)):
        if i == 0 or k != prev:
            b = int(entry) if (i == 0 and entry is not None) else int(opening[i])
            prev = k
        if not ok:
            status.append("invalid_points")
        elif p < 0 and b + p < 0:
            status.append("insufficient_points")
        else:
            b += int(p)
            status.append("ok")
        after.append(b)
    return _labelled(rows, status, after)


def _labelled(rows: pd.DataFrame, status: list, after: list) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "request_id": rows["request_id"].to_numpy(dtype=np.int64),
            "member_id": rows["member_id"].to_numpy(dtype=np.int64),
            "points": rows["points"].to_numpy(dtype=np.int64),
            "readable": rows["readable"].to_numpy(dtype=bool),
            "description": rows["description"].to_numpy(),
            "status": status,
            "balance_after": np.asarray(after, dtype=np.int64),
        }
    )


BALANCE_FOLD = FoldSpec(
    key="member_id",
    order=("request_id",),
    summarize=summarize,
    compose=compose,
    advance=advance,
    label=label,
    state_after=lambda row: int(row["balance_after"]),
    output_schema="request_id long, member_id long, points long, readable boolean, description string, status string, balance_after long",
    dedupe_on="request_id",
)


def admit_points(
    requests: DataFrame, members: DataFrame, presets: DataFrame, strict: bool = False, num_partitions: int | None = None
) -> DataFrame:
    """One outcome per distinct request: resolved amount and description, status, balance after.

    Statuses, first match wins: ``invalid_points`` (amount outside 32 bits, or
    in strict mode not a number), ``member_not_found``, ``insufficient_points``,
    ``ok``. ``balance_after`` is NULL for unknown members.
    """
    classified = classify_point_requests(requests, members, presets, strict, dedupe=False)
    known = classified.where("known")
    # Requests of unknown members are few; repeated deliveries among them are dropped here,
    # those of known members inside the fold, after its sort (no separate shuffle).
    unknown = classified.where(~F.col("known")).dropDuplicates(["request_id"]).select(
        "request_id", "member_id", "points", "description",
        F.when(F.col("valid"), F.lit("member_not_found")).otherwise(F.lit("invalid_points")).alias("status"),
        F.lit(None).cast("long").alias("balance_after"),
    )
    # Amounts beyond 64 bits are NULL; the fold's integers cannot be, so it carries a mark beside them.
    amount = F.coalesce("points", F.lit(0)).alias("points")
    readable = F.col("points").isNotNull().alias("readable")
    folded = run_fold(
        known.select("request_id", "member_id", amount, readable, "valid", "opening", "description"), BALANCE_FOLD, num_partitions
    ).withColumn("points", F.when(F.col("readable"), F.col("points")))
    return folded.select(*OUTCOME_COLUMNS).unionByName(unknown.select(*OUTCOME_COLUMNS))


def post_balances(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Members with accepted points added; members without accepted requests unchanged (NULL kept)."""
    added = outcomes.where(F.col("status") == "ok").groupBy("member_id").agg(F.sum("points").alias("_added"))
    return members.join(added, "member_id", "left").select(
        "member_id",
        "full_name",
        F.when(F.col("_added").isNotNull(), F.coalesce(F.col("total_points"), F.lit(0)) + F.col("_added"))
        .otherwise(F.col("total_points"))
        .alias("total_points"),
        "date_joined",
    )


def new_ledger_rows(outcomes: DataFrame, requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """One ledger row per accepted request, with a fresh transaction id.

    New ids are the highest stored id plus the request id: unique, above every
    existing id, and the same when a failed run is repeated.
    """
    base = int(transactions.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0])
    ts = distinct_requests(requests).select("request_id", "ts")
    ok = outcomes.where(F.col("status") == "ok").join(ts, "request_id")
    return ok.select(
        (F.lit(base) + F.col("request_id")).alias("transaction_id"),
        "member_id",
        F.col("points").alias("points_added"),
        "description",
        F.col("ts").alias("transaction_date"),
        "request_id",
        "balance_after",
    )


def tier_transitions(outcomes: DataFrame, members: DataFrame) -> DataFrame:
    """Members with an accepted request whose tier differs before and after the batch."""
    moved = outcomes.where(F.col("status") == "ok").groupBy("member_id").agg(F.sum("points").alias("_added"))
    before = F.coalesce(F.col("total_points"), F.lit(0))
    joined = members.join(moved, "member_id").select(
        "member_id", before.alias("balance_before"), (before + F.col("_added")).alias("balance_after")
    )
    return joined.select(
        "member_id", "balance_before", "balance_after",
        tier_of(F.col("balance_before")).alias("tier_before"), tier_of(F.col("balance_after")).alias("tier_after"),
    ).where(F.col("tier_before") != F.col("tier_after"))
