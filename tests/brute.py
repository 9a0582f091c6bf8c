"""Plain-Python references that apply the shop's rules one request at a time.

They read the parquet files with pyarrow and are deliberately naive: sorted
loops over dictionaries, no Spark. Tests compare the distributed jobs with
them on small tables, including the odd-value copy of the tables.
"""

from __future__ import annotations

import json
import math
import re
import sys
import unicodedata

import pandas as pd
import pyarrow.parquet as pq

BLANKS = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Zs") + "\t\n\x0b\x0c\r  ﻿"
LEADING_INT = re.compile(r"[+-]?[0-9]+")


def load(tables_dir, name: str) -> pd.DataFrame:
    """A table from a folder of parquet files, or from a dict of already loaded tables."""
    if isinstance(tables_dir, dict):
        return tables_dir[name].copy()
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas()


def strip(s):
    return None if s is None else s.strip(BLANKS)


def dedupe(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates("request_id").sort_values("request_id").reset_index(drop=True)


def none(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


# --- login limiter -----------------------------------------------------------------


def body_parsable(body) -> bool:
    if body is None or body == "":
        return True
    try:
        return isinstance(json.loads(body), (dict, list))
    except ValueError:
        return False


def client_of(ff, peer):
    if ff is None:
        return peer
    first = strip(ff.split(",")[0])
    return first if first else peer


def login_throttle(tables_dir: str) -> pd.DataFrame:
    log = load(tables_dir, "api_log")
    log = log[(log.method == "POST") & (log.path == "/api/login")].drop_duplicates("request_id")
    rows = []
    for r in log.itertuples(index=False):
        body = none(r.body)
        if body_parsable(body):
            rows.append((r.request_id, client_of(none(r.forwarded_for), r.peer_ip), int(r.ts_ms)))
    rows.sort(key=lambda x: (x[1], x[2], x[0]))
    state = {}
    out = []
    for rid, client, ts in rows:
        entry = state.get(client)
        if entry is None or ts > entry[1]:
            state[client] = [1, ts + 900000, ts]
            out.append((rid, client, ts, True, None, ts))
            continue
        if entry[0] >= 5:
            out.append((rid, client, ts, False, math.ceil((entry[1] - ts) / 60000), entry[2]))
            continue
        entry[0] += 1
        out.append((rid, client, ts, True, None, entry[2]))
    return pd.DataFrame(out, columns=["request_id", "client", "ts_ms", "allowed", "minutes_left", "window_start_ms"])


# --- points -------------------------------------------------------------------------


def parse_amount(raw):
    s = strip(raw) if raw is not None else None
    m = LEADING_INT.match(s) if s else None
    return (int(m.group(0)), True) if m else (0, False)


def admit_points(tables_dir: str, strict: bool = False) -> pd.DataFrame:
    reqs = dedupe(load(tables_dir, "point_requests"))
    members = load(tables_dir, "members")
    presets = load(tables_dir, "presets")
    priced = {r.label: int(r.points) for r in presets.itertuples() if none(r.points) is not None}
    balance = {int(r.member_id): (0 if none(r.total_points) is None else int(r.total_points)) for r in members.itertuples()}
    out = []
    for r in reqs.itertuples(index=False):
        preset, desc = none(r.preset), none(r.description)
        if preset in priced:
            amount, number = priced[preset], True
            desc = preset
        else:
            amount, number = parse_amount(none(r.points))
        if strict:
            desc = strip(desc) if desc is not None else None
            desc = desc if desc else "Manual Adjustment"
        mid = none(r.member_id)
        mid = None if mid is None else int(mid)
        if not (-(2**31) <= amount <= 2**31 - 1) or (strict and not number):
            status = "invalid_points"
        elif mid is None or mid not in balance:
            status = "member_not_found"
        elif amount < 0 and balance[mid] + amount < 0:
            status = "insufficient_points"
        else:
            status = "ok"
            balance[mid] += amount
        after = balance.get(mid) if mid is not None else None
        out.append((int(r.request_id), mid, amount, desc, status, after))
    return pd.DataFrame(out, columns=["request_id", "member_id", "points", "description", "status", "balance_after"])


# --- registry -------------------------------------------------------------------------


def stored_plates(tables_dir: str) -> dict[str, str]:
    members = load(tables_dir, "members")
    names = {int(r.member_id): none(r.full_name) for r in members.itertuples()}
    cars = load(tables_dir, "cars").sort_values("car_id")
    owners = {}
    for c in cars.itertuples():
        plate = none(c.car_plate)
        if plate is None or int(c.member_id) not in names:
            continue
        owners.setdefault(plate.upper(), names[int(c.member_id)])
    return owners


def clean_plate(raw):
    raw = none(raw)
    return None if raw is None or raw == "" else strip(raw).upper()


def register_members(tables_dir: str) -> pd.DataFrame:
    reqs = dedupe(load(tables_dir, "registrations"))
    owners = stored_plates(tables_dir)
    claimed = {}
    out = []
    for r in reqs.itertuples(index=False):
        name = strip(none(r.full_name))
        plate = clean_plate(r.car_plate)
        raw_model = none(r.car_model)
        owner, model = None, None
        if not name:
            status = "name_required"
        elif plate and plate in owners:
            status, owner = "plate_taken", owners[plate]
        elif plate and plate in claimed:
            status, owner = "plate_taken", claimed[plate]
        else:
            status = "ok"
            if plate:
                claimed[plate] = name
            if plate or raw_model:
                model = strip(raw_model) if raw_model else None
        out.append((int(r.request_id), status, name if name else name, plate, model, owner))
    return pd.DataFrame(out, columns=["request_id", "status", "full_name", "car_plate", "car_model", "owner_name"])


def add_cars(tables_dir: str, strict: bool = False) -> pd.DataFrame:
    reqs = dedupe(load(tables_dir, "car_requests"))
    members = load(tables_dir, "members")
    names = {int(r.member_id): none(r.full_name) for r in members.itertuples()}
    owners = stored_plates(tables_dir)
    claimed = {}
    out = []
    for r in reqs.itertuples(index=False):
        plate = clean_plate(r.car_plate)
        raw_model = none(r.car_model)
        model = None if raw_model is None or raw_model == "" else strip(raw_model)
        mid = none(r.member_id)
        mid = None if mid is None else int(mid)
        owner = None
        if strict and not strip(none(r.car_plate)) and not strip(raw_model):
            status = "car_required"
        elif plate and plate in owners:
            status, owner = "plate_taken", owners[plate]
        elif plate and plate in claimed:
            status, owner = "plate_taken", claimed[plate]
        elif mid is None or mid not in names:
            status = "member_not_found"
        else:
            status = "ok"
            if plate:
                claimed[plate] = names[mid]
        out.append((int(r.request_id), mid, status, plate, model if status == "ok" else None, owner))
    return pd.DataFrame(out, columns=["request_id", "member_id", "status", "car_plate", "car_model", "owner_name"])


def delete_cars(tables_dir: str, strict: bool = False) -> pd.DataFrame:
    reqs = dedupe(load(tables_dir, "car_deletes"))
    cars = load(tables_dir, "cars")
    owner = {int(c.car_id): int(c.member_id) for c in cars.itertuples()}
    protected = set()
    if strict:
        members = set(int(m) for m in load(tables_dir, "members").member_id)
        by_member = {}
        for cid, mid in owner.items():
            if mid in members:
                by_member.setdefault(mid, set()).add(cid)
        first = {}
        for r in reqs.itertuples(index=False):
            cid = int(r.car_id)
            if cid in owner and cid not in first:
                first[cid] = int(r.request_id)
        for mid, cids in by_member.items():
            named = [c for c in cids if c in first]
            if named and len(named) == len(cids):
                protected.add(max(named, key=lambda c: first[c]))
    present = set(owner)
    out = []
    for r in reqs.itertuples(index=False):
        cid = int(r.car_id)
        if cid in protected:
            out.append((int(r.request_id), cid, "last_car", owner[cid]))
        elif cid in present:
            present.discard(cid)
            out.append((int(r.request_id), cid, "ok", owner[cid]))
        else:
            out.append((int(r.request_id), cid, "car_not_found", None))
    return pd.DataFrame(out, columns=["request_id", "car_id", "status", "member_id"])


def delete_members(tables_dir: str) -> pd.DataFrame:
    reqs = dedupe(load(tables_dir, "member_deletes"))
    members = set(int(m) for m in load(tables_dir, "members").member_id)
    cars = load(tables_dir, "cars").member_id.value_counts().to_dict()
    tx = load(tables_dir, "point_transactions").member_id.dropna().astype("int64").value_counts().to_dict()
    seen = set()
    out = []
    for r in reqs.itertuples(index=False):
        mid = int(r.member_id)
        if mid in seen:
            out.append((int(r.request_id), mid, "ok", False, 0, 0))
            continue
        seen.add(mid)
        out.append((int(r.request_id), mid, "ok", mid in members, int(cars.get(mid, 0)), int(tx.get(mid, 0))))
    return pd.DataFrame(
        out, columns=["request_id", "member_id", "status", "removed_member", "cars_removed", "transactions_removed"]
    )


def command_log_quality(tables_dir: str) -> pd.DataFrame:
    out = []
    for name in ("registrations", "car_requests", "point_requests", "car_deletes", "member_deletes", "setting_writes", "api_log"):
        log = load(tables_dir, name)
        time_col = "ts_ms" if name == "api_log" else "ts"
        distinct = log[["request_id", time_col]].drop_duplicates().sort_values("request_id")
        late, latest = 0, None
        for t in distinct[time_col].tolist():
            if latest is not None and t < latest:
                late += 1
            latest = t if latest is None or t > latest else latest
        requests = log.request_id.nunique()
        out.append((name, len(log), requests, len(log) - requests, late))
    return pd.DataFrame(out, columns=["log", "rows", "requests", "repeated", "late"])


def run_command_batch(tables_dir: str) -> pd.DataFrame:
    """The five phases in order, each on the tables the earlier ones left; (kind, request_id, status)."""
    t = {n: load(tables_dir, n) for n in (
        "registrations", "car_requests", "point_requests", "car_deletes", "member_deletes",
        "members", "cars", "point_transactions", "presets",
    )}
    out = []
    regs = register_members(t)
    out += [("register", r, s) for r, s in zip(regs.request_id, regs.status)]
    raw = dedupe(t["registrations"]).set_index("request_id")
    member_base, car_base = int(t["members"].member_id.max()), int(t["cars"].car_id.max())
    new_members, new_cars = [], []
    for r in regs[regs.status == "ok"].itertuples(index=False):
        mid = member_base + r.request_id
        new_members.append((mid, r.full_name, 0, raw.loc[r.request_id, "ts"]))
        raw_model = none(raw.loc[r.request_id, "car_model"])
        if r.car_plate or raw_model:
            new_cars.append((car_base + r.request_id, mid, r.car_plate, r.car_model))
    t["members"] = pd.concat([t["members"], pd.DataFrame(new_members, columns=t["members"].columns)], ignore_index=True)
    t["cars"] = pd.concat([t["cars"], pd.DataFrame(new_cars, columns=t["cars"].columns)], ignore_index=True)

    added = add_cars(t)
    out += [("add_car", r, s) for r, s in zip(added.request_id, added.status)]
    car_base = int(t["cars"].car_id.max())
    ok = added[added.status == "ok"]
    more = pd.DataFrame(
        [(car_base + r.request_id, r.member_id, r.car_plate, r.car_model) for r in ok.itertuples(index=False)],
        columns=t["cars"].columns,
    )
    t["cars"] = pd.concat([t["cars"], more], ignore_index=True)

    admitted = admit_points(t)
    out += [("points", r, s) for r, s in zip(admitted.request_id, admitted.status)]

    deleted = delete_cars(t)
    out += [("delete_car", r, s) for r, s in zip(deleted.request_id, deleted.status)]

    for r in dedupe(t["member_deletes"]).itertuples(index=False):
        out.append(("delete_member", int(r.request_id), "ok"))
    return pd.DataFrame(out, columns=["kind", "request_id", "status"])


ROUTES = [
    ("login", "POST", r"/api/login"),
    ("add_points", "POST", r"/api/add-points"),
    ("register", "POST", r"/api/new-member"),
    ("add_car", "POST", r"/api/add-car/([^/]+)"),
    ("delete_car", "DELETE", r"/api/delete-car/([^/]+)"),
    ("delete_member", "DELETE", r"/api/delete-member/([^/]+)"),
    ("change_password", "POST", r"/api/change-password"),
    ("list_members", "GET", r"/api/members"),
    ("history", "GET", r"/api/transactions/([^/]+)"),
]


def ingest_api_log(tables_dir: str) -> pd.DataFrame:
    log = load(tables_dir, "api_log").drop_duplicates("request_id")
    out = []
    for r in log.itertuples(index=False):
        kind, path_id = "other", None
        for name, method, pattern in ROUTES:
            m = re.fullmatch(pattern, r.path)
            if r.method == method and m:
                kind, path_id = name, (m.group(1) if m.groups() else None)
                break
        body = none(r.body)
        try:
            valid_body = body is None or body == "" or isinstance(json.loads(body), dict)
        except ValueError:
            valid_body = False
        id_ok = path_id is None or (re.fullmatch(r"[0-9]+", path_id) is not None and int(path_id) < 2**63)
        out.append((int(r.request_id), int(r.ts_ms), kind, path_id, valid_body, id_ok, not valid_body or not id_ok or kind == "other"))
    return pd.DataFrame(out, columns=["request_id", "ts_ms", "kind", "path_id", "valid_body", "id_ok", "quarantined"])


def password_change_validation(tables_dir: str) -> pd.DataFrame:
    log = load(tables_dir, "api_log")
    log = log[(log.method == "POST") & (log.path == "/api/change-password")].drop_duplicates("request_id")
    out = []
    for r in log.itertuples(index=False):
        try:
            body = json.loads(none(r.body)) if none(r.body) else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            status = "bad_body"
        else:
            new = body.get("newPassword")
            short = not isinstance(new, str) or len(new.encode("utf-16-le")) // 2 < 4
            status = "too_short" if short else "to_verify"
        out.append((int(r.request_id), status))
    return pd.DataFrame(out, columns=["request_id", "status"])


def tier(balance: int) -> str:
    return "GOLD" if balance >= 1000 else "SILVER" if balance >= 500 else "BRONZE"


def post_balances(tables_dir: str) -> pd.DataFrame:
    members = load(tables_dir, "members")
    outcomes = admit_points(tables_dir)
    added = outcomes[outcomes.status == "ok"].groupby("member_id").points.sum().to_dict()
    rows = []
    for m in members.itertuples(index=False):
        stored = none(m.total_points)
        if m.member_id in added:
            total = (0 if stored is None else int(stored)) + int(added[m.member_id])
        else:
            total = stored
        rows.append((int(m.member_id), none(m.full_name), total, none(m.date_joined)))
    return pd.DataFrame(rows, columns=["member_id", "full_name", "total_points", "date_joined"])


def tier_transitions(tables_dir: str) -> pd.DataFrame:
    members = load(tables_dir, "members")
    opening = {int(m.member_id): 0 if none(m.total_points) is None else int(m.total_points) for m in members.itertuples()}
    outcomes = admit_points(tables_dir)
    rows = []
    for mid, group in outcomes[outcomes.status == "ok"].groupby("member_id"):
        before = opening[int(mid)]
        after = before + int(group.points.sum())
        if tier(before) != tier(after):
            rows.append((int(mid), before, after, tier(before), tier(after)))
    return pd.DataFrame(rows, columns=["member_id", "balance_before", "balance_after", "tier_before", "tier_after"])


def shared_plate_groups(tables_dir: str) -> pd.DataFrame:
    members = set(int(m) for m in load(tables_dir, "members").member_id)

    def key(p):
        p = none(p)
        k = strip(p).upper() if p is not None else None
        return k or None

    holders = {}
    for c in load(tables_dir, "cars").itertuples(index=False):
        k = key(c.car_plate)
        if k and int(c.member_id) in members:
            holders.setdefault(k, set()).add(int(c.member_id))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for k, ids in holders.items():
        first = min(ids)
        for m in ids:
            union(first, m)
    for r in load(tables_dir, "car_requests").itertuples(index=False):
        k = key(r.car_plate)
        mid = none(r.member_id)
        if k in holders and mid is not None and int(mid) in members:
            union(min(holders[k]), int(mid))
    groups = {}
    for m in list(parent):
        groups.setdefault(find(m), []).append(m)
    rows = [(m, min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g]
    return pd.DataFrame(rows, columns=["member_id", "group_id", "group_size"])


# --- raw request log ----------------------------------------------------------------


def as_text(value):
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return str(int(value)) if value == int(value) else repr(value)
    return None


def as_id(text):
    return int(text) if text is not None and text.isascii() and text.isdigit() and int(text) < 2**63 else None


def opened_histories(tables_dir) -> pd.DataFrame:
    """Entries shown in the panels of opened members, one request at a time."""
    log, kinds = load(tables_dir, "api_log").drop_duplicates("request_id"), ingest_api_log(tables_dir)
    bodies, times = dict(zip(log.request_id, log.body)), dict(zip(log.request_id, log.ts_ms))
    balance = {int(m.member_id): none(m.total_points) or 0 for m in load(tables_dir, "members").itertuples()}
    ledger, panels, deleted = {}, {}, set()
    for t in load(tables_dir, "point_transactions").itertuples():
        if none(t.member_id) is not None:
            ledger.setdefault(int(t.member_id), []).append(("point_transactions", int(t.transaction_id), int(t.points_added), none(t.description), none(t.transaction_date)))
    for r in kinds.sort_values("request_id").itertuples():
        if r.kind == "history" and as_id(r.path_id) is not None and as_id(r.path_id) not in panels:
            newest = lambda e: (e[4] is None, e[4] or pd.Timestamp(0), e[0] == "api_log", e[1])
            panels[as_id(r.path_id)] = sorted(ledger.get(as_id(r.path_id), []), key=newest, reverse=True)[:50]
        elif r.kind == "delete_member" and not r.quarantined:
            deleted.add(int(r.path_id))
            balance.pop(int(r.path_id), None)
        elif r.kind == "add_points" and not r.quarantined:
            body = json.loads(none(bodies[r.request_id]) or "{}")
            amount, member = parse_amount(as_text(body.get("points")))[0], as_id(as_text(body.get("memberId")))
            if -(2**31) <= amount < 2**31 and member in balance and (amount >= 0 or balance[member] + amount >= 0):
                balance[member] += amount
                entry = ("api_log", int(r.request_id), amount, as_text(body.get("description")), pd.Timestamp(times[r.request_id], unit="ms"))
                ledger.setdefault(member, []).append(entry)
                if member in panels:
                    panels[member].append(entry)
    rows = [(m, *entry) for m, entries in panels.items() if m not in deleted for entry in entries]
    return pd.DataFrame(rows, columns=["member_id", "source", "source_id", "points_added", "description", "transaction_date"])
