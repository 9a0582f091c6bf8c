"""Jobs whose rules apply one request at a time, against plain-Python references.

Runs with few and with many partitions: with many, a hot client or member
spans several partitions and the partition stitching is exercised.
"""

import random

import brute
import pandas as pd
import pytest
from compare import diff

from pitstop import jobs
from pitstop.operators import points
from pitstop.plans import commands, ordered_fold
from pitstop.sources.tables import SCHEMAS, read_table, read_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("partitions", [3, 48])
def test_admit_points(spark, tables, scale, strict, partitions):
    d = tables(scale)
    reqs, members, presets = read_tables(spark, d, "point_requests", "members", "presets")
    got = points.admit_points(reqs, members, presets, strict, partitions).toPandas()
    assert diff(got, brute.admit_points(d, strict)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_register_members(spark, tables, scale):
    d = tables(scale)
    got = jobs.register_members(spark, d).drop("member_id", "car_id").toPandas()
    assert diff(got, brute.register_members(d)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_add_cars(spark, tables, scale, strict):
    d = tables(scale)
    got = jobs.add_cars(spark, d, strict=strict).drop("car_id").toPandas()
    assert diff(got, brute.add_cars(d, strict)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_delete_cars(spark, tables, scale, strict):
    d = tables(scale)
    got = jobs.delete_cars(spark, d, strict=strict).toPandas()
    assert diff(got, brute.delete_cars(d, strict)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delete_members(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.delete_members(spark, d).toPandas(), brute.delete_members(d)) is None


def test_new_ids_are_unique_and_unused(spark, tables):
    d = tables("sf0.001")
    regs = jobs.register_members(spark, d).toPandas()
    members, cars = read_tables(spark, d, "members", "cars")
    max_member = members.agg({"member_id": "max"}).first()[0]
    max_car = cars.agg({"car_id": "max"}).first()[0]
    ok = regs[regs.status == "ok"]
    assert ok.member_id.is_unique and (ok.member_id > max_member).all()
    with_car = regs[regs.car_id.notna()]
    assert with_car.car_id.is_unique and (with_car.car_id > max_car).all()


@pytest.fixture
def small_batches(spark):
    """Tasks get their rows a few at a time, so that state is carried from one batch to the next."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_member_short_of_points_over_many_partitions(spark, small_batches, monkeypatch):
    """Refusals depend on all requests before; partitions entered with too little are run again together."""
    pick = random.Random(4)
    rows = [(i, 7, str(pick.choice([5, 10, 20, -15, -40, -60])), None, None, None) for i in range(3000)]
    tables = {"point_requests": rows, "members": [(7, "Fleet", 90, None)], "presets": []}
    frames = {name: spark.createDataFrame(part, SCHEMAS[name]) for name, part in tables.items()}
    rounds, run_again = [], ordered_fold._exits
    monkeypatch.setattr(ordered_fold, "_exits", lambda laid, spec, entries: rounds.append(len(entries)) or run_again(laid, spec, entries))
    got = points.admit_points(*frames.values(), num_partitions=24).toPandas()
    assert diff(got, brute.admit_points({name: pd.DataFrame(part, columns=SCHEMAS[name].fieldNames()) for name, part in tables.items()})) is None
    assert rounds[0] > 10 and len(rounds) < 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_command_log_quality(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.command_log_quality(spark, d).toPandas(), brute.command_log_quality(d)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_command_batch(spark, tables, scale):
    d = tables(scale)
    got = jobs.run_command_batch(spark, d).toPandas()
    assert diff(got, brute.run_command_batch(d)) is None


def test_a_batch_moves_balances_by_what_it_adds_to_the_ledger(spark, tables, scratch, monkeypatch):
    d = tables("odd")
    # The first run fails after some tables are written; the second goes on in the same folder.
    with monkeypatch.context() as m:
        m.setattr(commands, "change_feed", lambda result: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.run_command_batch(spark, d, scratch)
    checked = jobs.points_reconciliation_after_batch(spark, d, scratch)
    assert diff(jobs.run_command_batch(spark, d, scratch).toPandas(), brute.run_command_batch(d)) is None
    rows = checked.toPandas()
    assert (rows.difference == 0).all() and (rows.ledger_change != 0).any() and rows.member_id.is_unique
    deleted = brute.load(d, "member_deletes").member_id
    kept = set(brute.load(d, "members").member_id) - set(deleted)
    registered = brute.register_members(d)
    assert set(rows[rows.source == "members"].source_id) == kept
    assert set(rows[rows.source == "registrations"].source_id) == set(registered[registered.status == "ok"].request_id)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_api_log_classification(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.ingest_api_log(spark, d).toPandas(), brute.ingest_api_log(d)) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_password_change_validation(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.password_change_validation(spark, d).toPandas(), brute.password_change_validation(d)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_balances_and_tier_transitions(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.post_balances(spark, d).toPandas(), brute.post_balances(d)) is None
    assert diff(jobs.tier_transitions(spark, d).toPandas(), brute.tier_transitions(d)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_plate_groups(spark, tables, scale):
    d = tables(scale)
    assert diff(jobs.shared_plate_groups(spark, d).toPandas(), brute.shared_plate_groups(d)) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_throttle_windows_and_blocked_clients(spark, tables, scale):
    d = tables(scale)
    labels = brute.login_throttle(d)
    labels["blocked"] = (~labels.allowed).astype("int64")
    windows = labels.groupby(["client", "window_start_ms"]).agg(attempts=("request_id", "size"), blocked=("blocked", "sum")).reset_index()
    windows.insert(2, "reset_at_ms", windows.window_start_ms + 900000)
    assert diff(jobs.throttle_windows(spark, d).toPandas(), windows) is None
    blocked = labels[~labels.allowed]
    per_client = labels.groupby("client").agg(
        attempts=("request_id", "size"), blocked=("blocked", "sum"), windows=("window_start_ms", "nunique")
    )
    per_client = per_client[per_client.blocked > 0].join(
        blocked.groupby("client").ts_ms.agg(first_blocked_ms="min", last_blocked_ms="max")
    ).reset_index()
    assert diff(jobs.blocked_clients(spark, d).toPandas(), per_client) is None
