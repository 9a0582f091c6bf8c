"""Hand-built boundary cases for the shop's rules (all names and values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pitstop.operators import directory, history, points, registry, settings, throttle
from pitstop.sources.tables import SCHEMAS

T0 = 1704067200000  # 2024-01-01 00:00 UTC in epoch ms
TS = dt.datetime(2024, 1, 1)


def members_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["members"])


def cars_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cars"])


def presets_df(spark):
    return spark.createDataFrame([("Wash", "earn", 100), ("Voucher", "redeem", -50), ("Other", "earn", None)], SCHEMAS["presets"])


def point_requests(spark, amounts, member_id=1, presets=None):
    presets = presets or [None] * len(amounts)
    rows = [(i + 1, member_id, a, f"d{i + 1}", p, TS) for i, (a, p) in enumerate(zip(amounts, presets))]
    return spark.createDataFrame(rows, SCHEMAS["point_requests"])


def by_id(df, *cols):
    return {r["request_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_overdraft_guard_with_null_opening_balance(spark):
    members = members_df(spark, [(1, "Ann", None, TS)])
    out = points.admit_points(point_requests(spark, ["100", "-150", "-100", "abc", "50.9", "1e3"]), members, presets_df(spark))
    assert by_id(out, "points", "status", "balance_after") == {
        1: (100, "ok", 100),
        2: (-150, "insufficient_points", 100),
        3: (-100, "ok", 0),
        4: (0, "ok", 0),
        5: (50, "ok", 50),
        6: (1, "ok", 51),
    }


def test_strict_mode_rejects_non_numbers_and_defaults_descriptions(spark):
    members = members_df(spark, [(1, "Ann", None, TS)])
    reqs = spark.createDataFrame(
        [(1, 1, "100", "  tyre  ", None, TS), (2, 1, "abc", "x", None, TS), (3, 1, "- 5", "x", None, TS), (4, 1, "12abc", " ", None, TS)],
        SCHEMAS["point_requests"],
    )
    out = points.admit_points(reqs, members, presets_df(spark), strict=True)
    assert by_id(out, "status", "description", "balance_after") == {
        1: ("ok", "tyre", 100),
        2: ("invalid_points", "x", 100),
        3: ("invalid_points", "x", 100),
        4: ("ok", "Manual Adjustment", 112),
    }


def test_negative_opening_balance_accepts_earns_only(spark):
    members = members_df(spark, [(1, "Ann", -20, TS)])
    out = points.admit_points(point_requests(spark, ["+5", "-1"]), members, presets_df(spark))
    assert by_id(out, "status", "balance_after") == {1: ("ok", -15), 2: ("insufficient_points", -15)}


def test_amount_reading(spark):
    members = members_df(spark, [(1, "Ann", 10**6, TS)])
    raw = ["12abc", "-3.9", "1e3", " 40 ", "+15", "- 5", "٣", "0x1A", "99999999999", "", None, " 7﻿"]
    out = points.admit_points(point_requests(spark, raw), members, presets_df(spark))
    got = by_id(out, "points", "status")
    assert [got[i + 1] for i in range(len(raw))] == [
        (12, "ok"), (-3, "ok"), (1, "ok"), (40, "ok"), (15, "ok"), (0, "ok"), (0, "ok"), (0, "ok"),
        (99999999999, "invalid_points"), (0, "ok"), (0, "ok"), (7, "ok"),
    ]


def test_presets_replace_amount_and_description(spark):
    members = members_df(spark, [(1, "Ann", 0, TS)])
    reqs = point_requests(spark, ["5", "5", "5", "5"], presets=["Wash", "Other", "wash", None])
    out = points.admit_points(reqs, members, presets_df(spark))
    assert by_id(out, "points", "description") == {1: (100, "Wash"), 2: (5, "d2"), 3: (5, "d3"), 4: (5, "d4")}


def test_unknown_member_and_null_member(spark):
    members = members_df(spark, [(1, "Ann", 0, TS)])
    reqs = spark.createDataFrame([(1, 9, "5", "x", None, TS), (2, None, "5", "x", None, TS)], SCHEMAS["point_requests"])
    out = points.admit_points(reqs, members, presets_df(spark))
    assert by_id(out, "status", "balance_after") == {1: ("member_not_found", None), 2: ("member_not_found", None)}


def test_login_window_boundaries(spark):
    offsets = [0, 1000, 2000, 3000, 4000, 5000, 900000, 900001]
    attempts = spark.createDataFrame([(i + 1, "10.0.0.1", T0 + o) for i, o in enumerate(offsets)], "request_id long, client string, ts_ms long")
    out = throttle.throttle_attempts(attempts)
    got = {r["ts_ms"] - T0: (r["allowed"], r["minutes_left"]) for r in out.collect()}
    assert got == {
        0: (True, None), 1000: (True, None), 2000: (True, None), 3000: (True, None), 4000: (True, None),
        5000: (False, 15), 900000: (False, 0), 900001: (True, None),
    }


def test_login_client_key(spark):
    from pitstop.functions.text import client_key

    rows = [(None, "p1"), (" 203.0.113.9 , proxy", "p2"), (" , proxy", "p3"), ("", "p4"), (" 10.1.1.1\t", "p5")]
    df = spark.createDataFrame(rows, "forwarded_for string, peer_ip string")
    assert [r[0] for r in df.select(client_key(F.col("forwarded_for"), F.col("peer_ip"))).collect()] == [
        "p1", "203.0.113.9", "p3", "p4", "10.1.1.1",
    ]


def test_registration_rules(spark):
    members = members_df(spark, [(1, "Ann", 0, TS)])
    cars = cars_df(spark, [(10, 1, "sba1a", None), (11, 99, "ORPH1", None)])
    regs = spark.createDataFrame(
        [
            (1, "  ", "N1", None, TS), (2, " Bo ", " sba1a ", None, TS), (3, "Cy", "n1", " GT ", TS),
            (4, "Di", "N1", None, TS), (5, "Ed", "", "", TS), (6, "Flo", "  ", "Van", TS),
            (7, "Gil", None, " ", TS), (8, "Hal", "orph1", None, TS), (9, "Ivy", "N 1", None, TS),
            (10, "\t ", "X9", None, TS),
        ],
        SCHEMAS["registrations"],
    )
    out = registry.register_members(regs, members, cars)
    got = by_id(out, "status", "car_plate", "car_model", "owner_name")
    assert got == {
        1: ("name_required", "N1", None, None),
        2: ("plate_taken", "SBA1A", None, "Ann"),
        3: ("ok", "N1", "GT", None),
        4: ("plate_taken", "N1", None, "Cy"),
        5: ("ok", None, None, None),
        6: ("ok", "", "Van", None),
        7: ("ok", None, "", None),
        8: ("ok", "ORPH1", None, None),
        9: ("ok", "N 1", None, None),
        10: ("name_required", "X9", None, None),
    }
    cars_made = {r["request_id"] for r in out.where(F.col("car_id").isNotNull()).collect()}
    assert cars_made == {3, 6, 7, 8, 9}


def test_display_order(spark):
    names = ["bob", "Alice", "alice", "Zed", "Émile", "Bob", None]
    members = members_df(spark, [(i + 1, n, 0, TS) for i, n in enumerate(names)])
    out = directory.member_directory(members, cars_df(spark, []))
    ordered = [r["full_name"] for r in out.orderBy("position").collect()]
    assert ordered == ["alice", "Alice", "bob", "Bob", "Émile", "Zed", None]


def test_tiers(spark):
    members = members_df(spark, [(i, None, p, TS) for i, p in enumerate([None, -1, 499, 500, 999, 1000])])
    tiers = [r["tier"] for r in directory.member_tiers(members).orderBy("member_id").collect()]
    assert tiers == ["BRONZE", "BRONZE", "BRONZE", "SILVER", "SILVER", "GOLD"]


def test_dashboard_search(spark):
    members = members_df(spark, [(1, "Ann", 10, None), (2, None, 0, TS), (3, "", 0, TS), (4, "Bo%", 600, TS)])
    cars = cars_df(spark, [(5, 1, "ka1", "x"), (6, 1, "KA2", None), (7, 2, "ka3", None), (9, 4, None, "Kart")])
    everyone = directory.member_dashboard(members, cars, "")
    assert sorted(r["member_id"] for r in everyone.collect()) == [1, 4]
    ka = {r["member_id"]: r for r in directory.member_dashboard(members, cars, "KA").collect()}
    assert set(ka) == {1, 4}
    assert ka[1]["car_count"] == 2 and ka[1]["first_plate"] == "KA1" and ka[1]["joined"] == "Unknown"
    assert ka[4]["first_plate"] is None and ka[4]["tier"] == "SILVER"
    assert [r["member_id"] for r in directory.member_dashboard(members, cars, "%").collect()] == [4]


def test_statement_lines(spark):
    tx = spark.createDataFrame(
        [(1, 7, 0, None, dt.datetime(2024, 3, 5, 14, 7)), (2, 7, -5, "", None), (3, 7, 150, "Wash", dt.datetime(2024, 3, 5, 0, 30))],
        SCHEMAS["point_transactions"],
    )
    lines = {r["transaction_id"]: r for r in history.member_statement(tx, 7).collect()}
    assert lines[1]["points_text"] == "+0 pts" and lines[1]["label"] == "No description"
    assert lines[1]["when_text"] == "5 Mar, 02:07 pm"
    assert lines[2]["points_text"] == "-5 pts" and lines[2]["when_text"] == "" and lines[2]["rank"] == 1
    assert lines[3]["when_text"] == "5 Mar, 12:30 am" and lines[3]["credit"] is True


def test_settings_seed_and_upsert(spark):
    stored = spark.createDataFrame([("a", "1")], SCHEMAS["settings"])
    writes = spark.createDataFrame(
        [(1, "a", "2", TS), (2, "b", "3", TS), (3, "b", "4", TS), (4, "c", None, TS), (5, "d", "", TS)], SCHEMAS["setting_writes"]
    )
    seeded = {r["key"]: r["value"] for r in settings.seed_settings(stored, writes).collect()}
    upserted = {r["key"]: r["value"] for r in settings.upsert_settings(stored, writes).collect()}
    assert seeded == {"a": "1", "b": "3", "d": ""}
    assert upserted == {"a": "2", "b": "4", "d": ""}
    looked = {r["key"]: r["value"] for r in settings.lookup_settings(stored, writes).collect()}
    assert looked == {"a": "1", "b": None, "c": None, "d": None}


def test_repeated_car_delete(spark):
    cars = cars_df(spark, [(1, 1, "P1", None), (2, 1, "P2", None)])
    deletes = spark.createDataFrame([(1, 1, TS), (2, 1, TS), (2, 1, TS), (3, 5, TS)], SCHEMAS["car_deletes"])
    out = registry.delete_cars(deletes, cars)
    assert by_id(out, "status", "member_id") == {1: ("ok", 1), 2: ("car_not_found", None), 3: ("car_not_found", None)}


def test_available_plates(spark):
    members = members_df(spark, [(1, "Ann", 0, TS)])
    cars = cars_df(spark, [(10, 1, "sba1a", None), (11, 99, "ORPH1", None)])
    reqs = spark.createDataFrame(
        [(1, "A", " sba1a ", None, TS), (2, "B", "orph1", None, TS), (3, "C", None, None, TS), (4, "D", "  ", None, TS), (5, "E", "N 1", None, TS)],
        SCHEMAS["registrations"],
    )
    free = sorted(r["request_id"] for r in registry.available_plates(reqs, members, cars).collect())
    assert free == [2, 3, 4, 5]


def test_member_count_matches_dashboard(spark):
    members = members_df(spark, [(1, "Ann", 10, None), (2, None, 0, TS), (3, "", 0, TS), (4, "Bo%", 600, TS)])
    cars = cars_df(spark, [(5, 1, "ka1", "x"), (6, 1, "KA2", None), (7, 2, "ka3", None), (9, 4, None, "Kart")])
    for q in ("", "ka", "%", "zzz"):
        expected = directory.member_dashboard(members, cars, q).count()
        assert directory.member_count(members, cars, q).first()["members"] == expected


def test_amounts_beyond_64_bits_are_null(spark):
    members = members_df(spark, [(1, "Ann", 10, TS)])
    requests = point_requests(spark, ["99999999999999999999", "9007199254740993", "5"])
    found = points.admit_points(requests, members, presets_df(spark)).orderBy("request_id").collect()
    assert [(r["points"], r["status"]) for r in found] == [(None, "invalid_points"), (9007199254740993, "invalid_points"), (5, "ok")]


def test_requested_histories(spark):
    # Made-up requests: a repeated delivery, an unknown member, no number, one beyond 64 bits, another method.
    asked = [(1, "GET", "7"), (1, "GET", "7"), (2, "GET", "007"), (3, "GET", "8"), (4, "GET", "x"), (5, "GET", "9" * 20), (6, "POST", "7"), (7, "GET", "7/8")]
    log = spark.createDataFrame([(i, m, f"/api/transactions/{p}") for i, m, p in asked], "request_id long, method string, path string")
    rows = [(i, 7, i, None, None if i == 3 else TS + dt.timedelta(days=i // 2)) for i in range(60)] + [(99, None, 1, "", TS)]
    found = history.requested_histories(log, spark.createDataFrame(rows, SCHEMAS["point_transactions"])).collect()
    newest = [3] + [i for i in range(59, -1, -1) if i != 3][:49]
    got = {r["request_id"]: (r["member_id"], r["entries"] if r["entries"] is None else [e["transaction_id"] for e in r["entries"]]) for r in found}
    assert len(found) == 5
    assert got == {1: (7, newest), 2: (7, newest), 3: (8, []), 4: (None, None), 5: (None, None)}


def test_strict_registration_strips_before_it_looks(spark):
    rows = [(1, "Ann", " \t", "  ", TS), (2, "Bea", " ab1 ", None, TS), (3, " ", "AB1", None, TS), (4, "Cid", "ab1", None, TS)]
    empty = members_df(spark, []), cars_df(spark, [])
    out = by_id(registry.register_members(spark.createDataFrame(rows, SCHEMAS["registrations"]), *empty, strict=True), "status", "car_plate", "car_id")
    assert out[1][:2] == ("ok", None) and out[1][2] is None and out[2][:2] == ("ok", "AB1") and out[2][2]
    assert (out[3][0], out[4][0]) == ("name_required", "plate_taken")
    assert by_id(registry.register_members(spark.createDataFrame(rows, SCHEMAS["registrations"]), *empty), "car_plate", "car_id")[1][1] is not None


def test_unusual_logins_that_the_limit_does_not_see(spark):
    quarter, rows = 15 * 60 * 1000, []

    def log_in(client, ts):
        rows.append((len(rows), client, ts))

    for c in range(60):
        for day in range(6):
            log_in(f"usual-{c}", T0 + day * 86_400_000 + (9 + c % 8) * 3_600_000 + c * 47_000)
    for window in range(30):
        for i in range(4):
            log_in("patient", T0 + 10 * 3_600_000 + window * (quarter + 1000) + i * 60_000)
    for c in range(12):
        for day in range(6):
            log_in(f"in-step-{c}", T0 + day * 86_400_000 + 13 * 3_600_000 + c)
    for day in range(6):
        log_in("nightly", T0 + day * 86_400_000 + 3 * 3_600_000)
    for i in range(8):
        log_in("forgetful", T0 + 11 * 3_600_000 + i * 1000)
    labelled = throttle.throttle_attempts(spark.createDataFrame(rows, "request_id long, client string, ts_ms long"))
    scores = {r["client"]: r for r in throttle.login_anomaly_score(labelled).collect()}
    usual = max(r["score"] for c, r in scores.items() if c.startswith("usual"))
    assert all(scores[c]["score"] > usual for c in ("patient", "nightly", "forgetful", "in-step-0", "in-step-11"))
    assert scores["patient"]["blocked_share"] == 0 and max(r["score"] for r in scores.values()) <= throttle.MAX_DEVIATION
