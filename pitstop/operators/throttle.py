"""The login limiter applied to a whole request log.

Rule: per client, an attempt opens a window (count 1, reset at +15 minutes)
when the client has no window or the attempt is strictly after the reset
time; otherwise it is allowed while fewer than five attempts were allowed in
the window, else blocked, reporting whole minutes until the reset (0 at the
boundary). Blocked attempts do not extend the window, and every attempt
counts, successful logins included.

The window chain is anchored by the data, so it is a sequential fold per
client (``pitstop.plans.ordered_fold``), vectorised with numpy inside each
partition: the next window of an attempt at ``t`` starts at the first attempt
after ``t + 15 min`` (one ``searchsorted``), so the fold walks windows, not rows.

The transfer function of a partition for a continuing client is exact and
small: the entry window's reset time only decides which of the attempts in
the partition's first fifteen minutes opens the first new window; for each
such candidate the exit state is precomputed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.operators.api_log import LOGIN_LIMIT, LOGIN_WINDOW_MS, login_attempts
from pitstop.plans.ordered_fold import FoldSpec, run_fold
from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

LABEL_SCHEMA = (
    "request_id long, client string, ts_ms long, allowed boolean, minutes_left int, window_start_ms long, count_after int"
)


def _opening(rows: pd.DataFrame, entry):
    """Entry state from the previous partition, else from the rows' carried-in state, if any."""
    if entry is not None or "open_reset" not in rows.columns:
        return entry
    reset = rows["open_reset"].iloc[0]
    if pd.isna(reset):
        return None
    return int(reset), int(rows["open_count"].iloc[0])


def summarize(rows: pd.DataFrame):
    """Exact transfer function for a client filling a partition, run-length compressed.

    Entry (reset_at, count) only matters through ``j``, the index of the first
    attempt after reset_at, which is at most the first attempt later than
    ``t[0] + 15 min`` (the entry window opened no later than ``t[0]``). Window
    chains started from neighbouring candidates soon reach the same attempt
    and then coincide, so consecutive candidates with the same exit window are
    stored once: the summary holds one threshold time and one exit per run.
    """
    t = rows["ts_ms"].to_numpy(dtype=np.int64)
    n = len(t)
    opening = _opening(rows, None)
    limit = min(int(np.searchsorted(t, t[0] + LOGIN_WINDOW_MS, side="right")), n)
    candidates = np.arange(0, limit + 1)
    nxt = np.append(np.searchsorted(t, t + LOGIN_WINDOW_MS, side="right"), n)
    # Follow every candidate's chain at once; stop each one on its last window.
    pos = candidates.copy()
    last = candidates.copy()
    active = pos < n
    while active.any():
        last[active] = pos[active]
        pos[active] = nxt[pos[active]]
        active = pos < n
    exits = [
        (int(t[l]) + LOGIN_WINDOW_MS, min(LOGIN_LIMIT, n - int(l))) if c < n else None
        for c, l in zip(candidates.tolist(), last.tolist())
    ]
    thresholds, run_exits = [], [exits[0]]
    for c in range(1, len(exits)):
        if exits[c] != exits[c - 1]:
            # j >= c exactly when the entry reset time is at or after t[c - 1].
            thresholds.append(int(t[c - 1]))
            run_exits.append(exits[c])
    return thresholds, run_exits, n, opening


def compose(first, second):
    """Transfer function of two consecutive runs of attempts.

    Only an entry window that outlasts the first run reaches the second one as it is; there it meets
    the thresholds that lie beyond those of the first.
    """
    thresholds, run_exits, n, opening = first
    later, later_exits, m, _ = second
    if run_exits[-1] is not None:
        times, exits = thresholds, [advance(second, e) for e in run_exits]
    else:
        place = int(np.searchsorted(np.asarray(later, dtype=np.int64), thresholds[-1], side="right"))
        times, exits = thresholds + later[place:], [advance(second, e) for e in run_exits[:-1]] + later_exits[place:]
    # Chains that have met since need no threshold between them any more.
    kept = [i for i in range(len(times)) if exits[i] != exits[i + 1]]
    return [times[i] for i in kept], [exits[0], *(exits[i + 1] for i in kept)], n + m, opening


def advance(summary, entry):
    thresholds, run_exits, n, opening = summary
    entry = entry if entry is not None else opening
    if entry is None:
        return run_exits[0]
    exit_state = run_exits[int(np.searchsorted(np.asarray(thresholds, dtype=np.int64), entry[0], side="right"))]
    if exit_state is None:
        return entry[0], min(LOGIN_LIMIT, entry[1] + n)
    return exit_state


def label(rows: pd.DataFrame, entry) -> pd.DataFrame:
    """Label the attempts of many clients, sorted by client then time, at once.

    Client codes and times are packed into one sorted int64 key so that a single
    ``searchsorted`` finds every attempt's next window start without crossing
    into the next client; the window chains of all clients then advance together.
    """
    n = len(rows)
    t = rows["ts_ms"].to_numpy(dtype=np.int64)
    codes, _ = pd.factorize(rows["client"], sort=False)
    codes = codes.astype(np.int64)
    t0 = int(t.min())
    span = int(t.max()) - t0 + LOGIN_WINDOW_MS + 1
    packed = codes * span + (t - t0)
    nxt = np.searchsorted(packed, packed + LOGIN_WINDOW_MS, side="right")
    idx = np.arange(n)
    change = np.flatnonzero(np.diff(codes)) + 1
    starts_k = np.concatenate(([0], change))
    ends_k = np.concatenate((change, [n]))
    seg_of = np.repeat(np.arange(len(starts_k)), ends_k - starts_k)
    # Entry state per client: carried from the previous partition (first client) or from the rows.
    reset_in = np.full(len(starts_k), np.iinfo(np.int64).min, dtype=np.int64)
    count_in = np.zeros(len(starts_k), dtype=np.int64)
    has_in = np.zeros(len(starts_k), dtype=bool)
    if "open_reset" in rows.columns:
        open_reset = rows["open_reset"].to_numpy()[starts_k]
        open_count = rows["open_count"].to_numpy()[starts_k]
        present = ~pd.isna(open_reset)
        reset_in[present] = open_reset[present].astype(np.int64)
        count_in[present] = open_count[present].astype(np.int64)
        has_in |= present
    if entry is not None:
        reset_in[0], count_in[0], has_in[0] = int(entry[0]), int(entry[1]), True
    # First attempt of each client after its entry window.
    first_new = starts_k.copy()
    if has_in.any():
        probe = codes[starts_k] * span + (np.maximum(reset_in, t0 - 1) - t0)
        first_new[has_in] = np.searchsorted(packed, probe[has_in], side="right")
        first_new = np.minimum(np.maximum(first_new, starts_k), ends_k)
    flags = np.zeros(n, dtype=bool)
    pos = first_new.copy()
    active = pos < ends_k
    while active.any():
        flags[pos[active]] = True
        pos[active] = nxt[pos[active]]
        active &= pos < ends_k
    owner = np.maximum.accumulate(np.where(flags, idx, -1))
    in_entry = idx < first_new[seg_of]
    k = idx - starts_k[seg_of]
    window_pos = np.where(in_entry, count_in[seg_of] + k, idx - np.maximum(owner, 0))
    allowed = window_pos < LOGIN_LIMIT
    reset = np.where(in_entry, reset_in[seg_of], t[np.maximum(owner, 0)] + LOGIN_WINDOW_MS)
    count = np.minimum(LOGIN_LIMIT, window_pos + 1)
    minutes = np.ceil((reset - t) / 60000.0).astype(np.int64)
    out = pd.DataFrame(
        {
            "request_id": rows["request_id"].to_numpy(dtype=np.int64),
            "client": rows["client"].to_numpy(),
            "ts_ms": t,
            "allowed": allowed,
            "minutes_left": pd.array(np.where(allowed, 0, minutes), dtype="Int32"),
            "window_start_ms": reset - LOGIN_WINDOW_MS,
            "count_after": count.astype(np.int32),
        }
    )
    out.loc[out["allowed"], "minutes_left"] = pd.NA
    return out


THROTTLE = FoldSpec(
    key="client",
    order=("ts_ms", "request_id"),
    summarize=summarize,
    advance=advance,
    compose=compose,
    label=label,
    state_after=lambda row: (int(row["window_start_ms"]) + LOGIN_WINDOW_MS, int(row["count_after"])),
    output_schema=LABEL_SCHEMA,
    dedupe_on="request_id",
)


def throttle_attempts(attempts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Label attempts (request_id, ts_ms, client) as allowed or blocked, with window starts.

    Optional columns ``open_reset`` and ``open_count`` carry a client's open
    window in from earlier data (a stream's state); NULL means no window.
    Repeated deliveries (identical rows) may be present: they are dropped
    after the fold's sort, without a separate shuffle.
    """
    cols = ["request_id", "client", "ts_ms"] + [c for c in ("open_reset", "open_count") if c in attempts.columns]
    return run_fold(attempts.select(*cols), THROTTLE, num_partitions)


def login_throttle(api_log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    labelled = throttle_attempts(login_attempts(api_log, dedupe=False), num_partitions)
    return labelled.select("request_id", "client", "ts_ms", "allowed", "minutes_left")


def throttle_windows(labelled: DataFrame) -> DataFrame:
    """One row per window a client opened, with its attempts and blocked attempts."""
    per_window = labelled.groupBy("client", "window_start_ms").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("allowed"), 0).otherwise(1)).cast("long").alias("blocked"),
    )
    return per_window.select(
        "client", "window_start_ms", (F.col("window_start_ms") + F.lit(LOGIN_WINDOW_MS)).alias("reset_at_ms"),
        "attempts", "blocked",
    )


def blocked_clients(labelled: DataFrame) -> DataFrame:
    """Clients with at least one blocked attempt: attempts, blocks, windows, first and last block."""
    per_window = labelled.groupBy("client", "window_start_ms").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("allowed"), 0).otherwise(1)).alias("blocked"),
        F.min(F.when(~F.col("allowed"), F.col("ts_ms"))).alias("first_blocked_ms"),
        F.max(F.when(~F.col("allowed"), F.col("ts_ms"))).alias("last_blocked_ms"),
    )
    per_client = per_window.groupBy("client").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("blocked").cast("long").alias("blocked"),
        F.count(F.lit(1)).alias("windows"),
        F.min("first_blocked_ms").alias("first_blocked_ms"),
        F.max("last_blocked_ms").alias("last_blocked_ms"),
    )
    return per_client.where("blocked > 0")


# Least spread of each feature, in its own unit, so that one that hardly varies cannot outweigh the rest.
ANOMALY_FEATURES = {"blocked_share": 0.1, "brim_windows": 2.0, "odd_hours": 0.1, "in_step": 1.0}
MAX_DEVIATION = 10.0
STEP_MS = 10_000


def login_anomaly_score(labelled: DataFrame) -> DataFrame:
    """Score clients by how far their logins depart from those of other clients.

    Beside the share of blocked attempts there are three signs that the limit itself does not see:
    windows filled to the brim without a block (a pace kept just below the limit), attempts at hours when
    few others log in, and attempts in step with other clients (one sender behind many addresses). Each is
    measured against the median of all clients in units of its usual spread, from 0 to
    ``MAX_DEVIATION``; the score is their mean.
    """
    hour = F.pmod(F.floor(F.col("ts_ms") / 3_600_000), F.lit(24)).cast("int")
    slot = F.floor(F.col("ts_ms") / STEP_MS)
    # At most 24 rows come back: the hours that hold less than half of an even share.
    by_hour = {r["h"]: r["n"] for r in labelled.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("n")).collect()}
    quiet = [h for h, n in by_hour.items() if 48 * n < sum(by_hour.values())]

    together = labelled.groupBy(slot.alias("slot"), "client").agg(F.count(F.lit(1)).alias("n"))
    crowd = together.groupBy("slot").agg((F.count(F.lit(1)) - 1).alias("others"))
    in_step = together.join(crowd, "slot").groupBy("client").agg((F.sum(F.col("n") * F.col("others")) / F.sum("n")).alias("in_step"))

    per_window = labelled.groupBy("client", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("allowed")).alias("b"), F.count_if(hour.isin(quiet)).alias("q")
    )
    feats = per_window.groupBy("client").agg(
        F.sum("n").cast("long").alias("attempts"),
        (F.sum("b") / F.sum("n")).alias("blocked_share"),
        F.count_if((F.col("b") == 0) & (F.col("n") >= LOGIN_LIMIT - 1)).cast("double").alias("brim_windows"),
        # A few attempts at night say little, so they count for less.
        (F.sum("q") / (F.sum("n") + LOGIN_LIMIT)).alias("odd_hours"),
    ).join(in_step, "client").checkpoint(eager=True)
    median = feats.agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in ANOMALY_FEATURES]).first()
    spread = feats.agg(*[F.percentile_approx(F.abs(F.col(c) - (median[c] or 0.0)), 0.5, 1000).alias(c) for c in ANOMALY_FEATURES]).first()
    deviations = [
        F.least(F.greatest((F.col(c) - (median[c] or 0.0)) / max(1.4826 * (spread[c] or 0.0), least), F.lit(0.0)), F.lit(MAX_DEVIATION))
        for c, least in ANOMALY_FEATURES.items()
    ]
    return feats.select("client", "attempts", *ANOMALY_FEATURES, F.round(sum(deviations[1:], deviations[0]) / len(deviations), 4).alias("score"))
