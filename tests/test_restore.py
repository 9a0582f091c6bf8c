"""Replay of the request log against applying one request at a time."""

import json
import random

import pandas as pd
import pytest

import brute
from compare import rows
from pitstop import jobs
from pitstop.plans.restore import restore_tables
from pitstop.sources.tables import SCHEMAS, read_tables


def one_at_a_time(tables) -> tuple[pd.DataFrame, dict]:
    """Outcomes and the final tables, by plain loops; new rows have the request as their id."""
    log, kinds = brute.load(tables, "api_log").drop_duplicates("request_id"), brute.ingest_api_log(tables)
    bodies, times = dict(zip(log.request_id, log.body)), dict(zip(log.request_id, log.ts_ms))
    members = {int(m.member_id): [brute.none(m.full_name), brute.none(m.total_points), brute.none(m.date_joined)] for m in brute.load(tables, "members").itertuples()}
    cars = {int(c.car_id): (int(c.member_id), brute.none(c.car_plate), brute.none(c.car_model)) for c in brute.load(tables, "cars").itertuples()}
    ledger = [(brute.none(t.member_id), t.points_added, brute.none(t.description), brute.none(t.transaction_date)) for t in brute.load(tables, "point_transactions").itertuples()]
    out = []
    for r in kinds.sort_values("request_id").itertuples():
        if r.kind not in ("register", "add_car", "add_points", "delete_car", "delete_member"):
            continue
        status, balance = "ok", None
        body = json.loads(bodies[r.request_id]) if not r.quarantined and brute.none(bodies[r.request_id]) else {}
        text = {name: brute.as_text(body.get(name)) for name in ("fullName", "carPlate", "carModel", "memberId", "points", "description")}
        plate = brute.clean_plate(text["carPlate"])
        taken = bool(plate) and any(p is not None and p.upper() == plate and m in members for m, p, _ in cars.values())
        when = pd.Timestamp(times[r.request_id], unit="ms")
        model = brute.strip(text["carModel"]) if text["carModel"] else None
        if r.quarantined:
            status = "quarantined"
        elif r.kind == "register":
            name = brute.strip(text["fullName"])
            status = "name_required" if not name else "plate_taken" if taken else "ok"
            if status == "ok":
                members[("new", r.request_id)] = [name, 0, when]
                if plate or text["carModel"]:
                    cars[("new", r.request_id)] = (("new", r.request_id), plate, model)
        elif r.kind == "add_car":
            status = "plate_taken" if taken else "member_not_found" if int(r.path_id) not in members else "ok"
            if status == "ok":
                cars[("new", r.request_id)] = (int(r.path_id), plate, model)
        elif r.kind == "delete_car":
            status = "ok" if cars.pop(int(r.path_id), None) else "car_not_found"
        elif r.kind == "delete_member":
            gone = int(r.path_id)
            members.pop(gone, None)
            cars = {c: v for c, v in cars.items() if v[0] != gone}
            ledger = [t for t in ledger if t[0] != gone]
        else:
            amount, member = brute.parse_amount(text["points"])[0], brute.as_id(text["memberId"])
            if not -(2**31) <= amount < 2**31:
                status = "invalid_points"
            elif member not in members:
                status = "member_not_found"
            elif amount < 0 and (members[member][1] or 0) + amount < 0:
                status = "insufficient_points"
            else:
                members[member][1] = (members[member][1] or 0) + amount
                ledger.append((member, amount, text["description"], when))
            balance = members[member][1] or 0 if member in members else None
        out.append((int(r.request_id), r.kind, status, balance))
    final = {
        "members": pd.DataFrame(members.values()),
        "cars": pd.DataFrame([(m if isinstance(m, int) else None, p, d) for m, p, d in cars.values()]),
        "point_transactions": pd.DataFrame(ledger),
    }
    return pd.DataFrame(out, columns=["request_id", "kind", "status", "balance_after"]), final


def check(restored, tables):
    outcomes, final = one_at_a_time(tables)
    assert rows(restored.outcomes.toPandas()) == rows(outcomes)
    stored = set(brute.load(tables, "members").member_id)
    assert rows(restored.members.toPandas()[["full_name", "total_points", "date_joined"]]) == rows(final["members"])
    cars = restored.cars.toPandas()
    orphans = set(brute.load(tables, "cars").member_id) - stored
    cars["member_id"] = [m if m in stored or m in orphans else None for m in cars.member_id]
    assert rows(cars[["member_id", "car_plate", "car_model"]]) == rows(final["cars"])
    assert rows(restored.transactions.toPandas().drop(columns="transaction_id")) == rows(final["point_transactions"])
    for table, key in ((restored.members, "member_id"), (restored.cars, "car_id"), (restored.transactions, "transaction_id")):
        assert table.select(key).distinct().count() == table.count()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_restored_tables(spark, tables, name):
    folder = tables(name)
    check(restore_tables(*read_tables(spark, folder, "api_log", "members", "cars", "point_transactions")), folder)


def made_up(seed: int, requests: int = 400) -> dict:
    """A small shop in which few plates change hands often. All rows are invented for the test."""
    pick = random.Random(seed)
    members = [(i, f"m{i}", pick.choice([None, 0, 50]), None) for i in range(1, 90)]
    cars = [(i, pick.randrange(1, 95), pick.choice(["P1", "p2", "P3", None, ""]), None) for i in range(1, 30)]
    ledger = [(i, pick.randrange(1, 95), pick.randrange(-5, 9), "x", None) for i in range(1, 60)]
    log = []
    for r in range(1000, 1000 + requests):
        plate, member = pick.choice(["P1", " p2 ", "P3", "P4", "", None, 7]), pick.randrange(1, 100)
        method, path, body = pick.choice([
            ("POST", f"/api/add-car/{member}", {"carPlate": plate, "carModel": pick.choice([None, " ", "Tam"])}),
            ("POST", f"/api/add-car/{member}", {"carPlate": plate}),
            ("DELETE", f"/api/delete-member/{member}", None),
            ("DELETE", f"/api/delete-car/{pick.randrange(1, 40)}", None),
            ("DELETE", f"/api/delete-car/{pick.randrange(1, 40)}\n", None),
            ("POST", "/api/add-points", {"memberId": pick.choice([member, str(member), f" {member}", None]), "points": pick.choice([5, "-20", 1e2, -3.9, True, "9" * 30])}),
            *([("POST", "/api/new-member", {"fullName": pick.choice(["New", " "]), "carPlate": plate})] if r % 40 == 0 else []),
        ])
        log += [(r, r * 1000, method, path, None, "10.0.0.1", None if body is None else json.dumps(body))] * pick.choice([1, 1, 1, 2])
    return {"api_log": log, "members": members, "cars": cars, "point_transactions": ledger}


@pytest.mark.parametrize("seed", range(3))
def test_plates_that_change_hands(spark, seed):
    data = made_up(seed)
    restored = restore_tables(*[spark.createDataFrame(part, SCHEMAS[name]) for name, part in data.items()])
    check(restored, {name: pd.DataFrame(part, columns=SCHEMAS[name].fieldNames()) for name, part in data.items()})


def test_restored_tables_are_written(spark, tables, scratch):
    outcomes = jobs.restore_from_api_log(spark, tables("sf0.001"), f"{scratch}/out")
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    assert read("quarantined").count() == outcomes.where("status = 'quarantined'").count()
    created = outcomes.where("kind = 'register' AND status = 'ok'").count()
    stored = spark.read.parquet(f"{tables('sf0.001')}/members.parquet")
    assert read("members").join(stored, "member_id", "left_anti").count() == created > 0
    assert read("cars").count() > 0 and read("point_transactions").count() > 0
