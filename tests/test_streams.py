"""Stream jobs equal their batch counterparts for any split into files and across a restart.

Each log is cut into several files in file order; the stream first sees only
some of them, stops, and is restarted with all of them and a different batch
size.
"""

import glob
import os
import time

import brute
import pandas as pd
import pyarrow.parquet as pq
import pytest
from compare import diff

from pitstop import jobs
from pitstop.sources.tables import SCHEMAS, read_tables
from pitstop.streaming import deletions, ingest, ledger_flow, login, opened_histories
from pitstop.streaming import points as spoints
from pitstop.streaming import registry as sreg
from pitstop.streaming.state import BucketedView, VersionedStore

PIECES = 5


def split(tables_dir: str, name: str, scratch: str) -> tuple[str, str]:
    """Write the table as PIECES files; return (source folder, folder holding the later files)."""
    src, later = os.path.join(scratch, "src"), os.path.join(scratch, "later")
    os.makedirs(src)
    os.makedirs(later)
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    n = table.num_rows
    arrived = time.time() - 3600
    for i in range(PIECES):
        start, stop = i * n // PIECES, (i + 1) * n // PIECES
        target = os.path.join(src if i < 2 else later, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(start, stop - start), target)
        # Files arrive one after another; the file source orders them by modification time.
        os.utime(target, (arrived + 60 * i, arrived + 60 * i))
    return src, later


def release(src: str, later: str) -> None:
    for f in sorted(os.listdir(later)):
        os.replace(os.path.join(later, f), os.path.join(src, f))


def run_twice(src, later, start):
    start(src, 1)
    release(src, later)
    start(src, 2)


def same_rows_as_batch(spark, work, tables_dir, job, scratch, **stored):
    """The stream's new rows are those that the batch job appends to the stored tables."""
    job(spark, tables_dir, f"{scratch}/batch")
    for name, table in stored.items():
        appended = spark.read.parquet(f"{scratch}/batch/{name}").exceptAll(table)
        assert diff(sreg.added_rows(spark, work, name).toPandas(), appended.toPandas()) is None and appended.count()


def test_stream_throttle(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "api_log", scratch)
    work = os.path.join(scratch, "work")

    def run(source, files):
        login.stream_throttle(spark, source, work, files)
        labels = login.labels(spark, work)
        assert labels.count() == labels.select("request_id").distinct().count()

    run_twice(src, later, run)
    expected = brute.login_throttle(d).drop(columns=["window_start_ms"])
    assert diff(login.labels(spark, work).toPandas(), expected) is None


def test_stream_points_and_tier_changes(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "point_requests", scratch)
    work = os.path.join(scratch, "work")
    members, presets, tx = read_tables(spark, d, "members", "presets", "point_transactions")
    run_twice(src, later, lambda s, k: spoints.stream_points(spark, s, members, presets, tx, work, k))
    expected = brute.admit_points(d)
    assert diff(spoints.outputs(spark, work, "outcomes").toPandas(), expected) is None
    ok = expected[expected.status == "ok"].copy()
    ok["balance_before"] = ok.balance_after - ok.points

    def tier(b):
        return "GOLD" if b >= 1000 else "SILVER" if b >= 500 else "BRONZE"

    ok["tier_before"] = ok.balance_before.map(tier)
    ok["tier_after"] = ok.balance_after.map(tier)
    changes = ok[ok.tier_before != ok.tier_after][
        ["request_id", "member_id", "balance_before", "balance_after", "tier_before", "tier_after"]
    ]
    assert diff(spoints.outputs(spark, work, "tiers").toPandas(), changes.reset_index(drop=True)) is None
    ledger = spoints.outputs(spark, work, "ledger").toPandas()
    assert len(ledger) == len(ok) and ledger.transaction_id.is_unique


def test_stream_registrations(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "registrations", scratch)
    work = os.path.join(scratch, "work")
    members, cars = read_tables(spark, d, "members", "cars")
    run_twice(src, later, lambda s, k: sreg.stream_registrations(spark, s, members, cars, work, k))
    got = sreg.outcomes(spark, work, "register").toPandas()
    assert diff(got.drop(columns=["member_id", "car_id"]), brute.register_members(d)) is None
    assert got.member_id.dropna().is_unique
    same_rows_as_batch(spark, work, d, jobs.register_members, scratch, members=members, cars=cars)


def test_stream_add_cars(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "car_requests", scratch)
    work = os.path.join(scratch, "work")
    members, cars = read_tables(spark, d, "members", "cars")
    run_twice(src, later, lambda s, k: sreg.stream_add_cars(spark, s, members, cars, work, k))
    got = sreg.outcomes(spark, work, "add_car").toPandas()
    assert diff(got.drop(columns=["car_id"]), brute.add_cars(d)) is None
    same_rows_as_batch(spark, work, d, jobs.add_cars, scratch, cars=cars)


def test_stream_ingest(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "api_log", scratch)
    work = os.path.join(scratch, "work")
    run_twice(src, later, lambda s, k: ingest.stream_ingest_api_log(spark, s, work, k))
    assert diff(ingest.classified(spark, work).toPandas(), jobs.ingest_api_log(spark, d).toPandas()) is None


def test_stream_daily_points_flow(spark, tables, scratch):
    d = tables("sf0.001")
    src, later = split(d, "point_transactions", scratch)
    work = os.path.join(scratch, "work")
    run_twice(src, later, lambda s, k: ledger_flow.stream_daily_points_flow(spark, s, work, k))
    got = ledger_flow.daily_view(spark, work).toPandas()
    assert diff(got, jobs.daily_points_flow(spark, d).toPandas()) is None


@pytest.mark.parametrize("log", ["car_deletes", "member_deletes"])
def test_deletions_in_any_order(spark, tables, scratch, log):
    """Newest requests first, with copies in later files and restarts between them."""
    d, incoming = tables("odd"), os.path.join(scratch, "in")
    os.makedirs(incoming)
    requests = pq.read_table(f"{d}/{log}.parquet").sort_by([("request_id", "descending")])
    work = os.path.join(scratch, "work")
    stored = dict(zip(("members", "cars", "point_transactions"), read_tables(spark, d, "members", "cars", "point_transactions")))
    cut = requests.num_rows // 3
    for i, part in enumerate([requests.slice(0, cut), requests.slice(cut - 20), requests.slice(0, 50)]):
        pq.write_table(part, f"{incoming}/{i}.parquet")
        deletions.stream_deletions(spark, incoming, log, work, 1)
    if log == "car_deletes":
        got, want = deletions.car_outcomes(spark, work, stored["cars"]), brute.delete_cars(d)
    else:
        got, want = deletions.member_outcomes(spark, work, *stored.values()), brute.delete_members(d)
    assert diff(got.toPandas(), want) is None


def test_opened_histories_in_any_order(spark, tables, scratch):
    """Newest requests first, with copies in a later file and a restart after each."""
    d, incoming, work = tables("odd"), os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(incoming)
    log = pq.read_table(f"{d}/api_log.parquet").sort_by([("request_id", "descending")])
    members, tx = read_tables(spark, d, "members", "point_transactions")
    cut = log.num_rows // 2
    for i, part in enumerate([log.slice(0, cut), log.slice(cut - 200)]):
        pq.write_table(part, f"{incoming}/{i}.parquet")
        opened_histories.live_opened_histories(spark, incoming, members, tx, work, 1, buckets=4)
    assert diff(opened_histories.opened_histories(spark, work, buckets=4).toPandas(), brute.opened_histories(d)) is None


def test_deletion_jobs_write_what_remains(spark, tables, scratch):
    d = tables("sf0.001")
    for job, batch, kept in ((jobs.stream_car_deletes, jobs.delete_cars, ["cars", "events"]), (jobs.stream_member_deletes, jobs.delete_members, ["members", "cars", "point_transactions", "events"])):
        work = os.path.join(scratch, job.__name__)
        batch(spark, d, f"{work}-batch")
        for _ in range(2):
            job(spark, d, work)
        for name in kept:
            written = deletions.written_table(spark, work, name).toPandas()
            assert diff(written, spark.read.parquet(f"{work}-batch/{name}").toPandas()) is None and len(written)


@pytest.mark.parametrize("view", ["members", "history"])
def test_live_views_equal_batch_tables(spark, tables, scratch, view):
    from pitstop.operators.directory import member_documents
    from pitstop.operators.history import recent_transactions

    d = tables("sf0.001")
    result = jobs._batch(spark, d)
    if view == "members":
        got = jobs.live_members(spark, d, work_dir=scratch).toPandas()
        expected = member_documents(result.members, result.cars).toPandas()
    else:
        got = jobs.live_history(spark, d, work_dir=scratch).toPandas()
        members, tx = read_tables(spark, d, "members", "point_transactions")
        start = recent_transactions(tx).join(members.select("member_id"), "member_id", "left_semi")
        cols = ["member_id", "transaction_id", "points_added", "description", "transaction_date"]
        expected = (
            start.select(*cols)
            .unionByName(result.ledger_rows.select(*cols))
            .join(result.members.select("member_id"), "member_id", "left_semi")
            .toPandas()
        )
    assert diff(got, pd.DataFrame(expected)) is None


def test_jobs_restart_in_their_folder(spark, tables, scratch):
    d = tables("sf0.001")
    for job in (jobs.change_feed, jobs.live_members, jobs.live_history):
        work = os.path.join(scratch, job.__name__)
        first = job(spark, d, work).toPandas()
        assert len(first) and diff(job(spark, d, work).toPandas(), first) is None


def test_interrupted_write_is_not_read(spark, scratch):
    rows = spark.range(3)
    VersionedStore(spark, scratch).write("t", spark.range(9), 0)
    store = VersionedStore(spark, scratch)
    store.write("t", rows, 0)
    assert store.read_all("t", "id long").count() == 0
    store.commit(0)
    assert store.read_all("t", "id long").count() == 3


def test_plate_named_like_a_salt_key(spark, tables, scratch):
    members, cars = read_tables(spark, tables("sf0.001"), "members", "cars")
    # Made-up registrations: a plate that looks like a salt key, then requests without a plate.
    rows = [(5, "Ann", "#5", "Kombi"), (5 + 1024, "Bea", None, None), (6 + 1024, "Cid", "#5", None)]
    source = os.path.join(scratch, "src")
    requests = spark.createDataFrame([(*r, None) for r in rows], SCHEMAS["registrations"])
    requests.write.parquet(source)
    work = os.path.join(scratch, "work")
    sreg.stream_registrations(spark, source, members, cars, work)
    found = {r["request_id"]: r["status"] for r in sreg.outcomes(spark, work, "register").collect()}
    assert list(found[r[0]] for r in rows) == ["ok", "ok", "plate_taken"]


MANY = 3000


def many_requests(spark, scratch, log, columns):
    """Made-up requests, each naming a member or plate of its own; (source folder, work folder)."""
    source, work = os.path.join(scratch, log), os.path.join(scratch, f"{log}-work")
    spark.sql(f"SELECT {columns}, timestamp_ntz'2024-01-02' AS ts FROM range(1, {MANY + 1})").write.parquet(source)
    return source, work


def many_members(spark):
    return spark.sql(
        f"SELECT id AS member_id, concat('M', id) AS full_name, 498L AS total_points, timestamp_ntz'2024-01-01' AS date_joined FROM range(1, {MANY + 1})"
    )


def empty(spark, *names):
    return [spark.createDataFrame([], SCHEMAS[n]) for n in names]


def accepted_in_bulk(spark, work):
    """Every request is accepted, and none needed a Python call and a state entry of its own."""
    outcomes = VersionedStore(spark, f"{work}/state").read_all("outcomes", "status string")
    return outcomes.where("status = 'ok'").count() == MANY and not os.path.exists(f"{work}/checkpoint/state")


def test_points_of_many_members_are_admitted_in_bulk(spark, scratch):
    columns = "id AS request_id, id AS member_id, '5' AS points, 'Wash' AS description, string(null) AS preset"
    source, work = many_requests(spark, scratch, "point_requests", columns)
    spoints.stream_points(spark, source, many_members(spark), *empty(spark, "presets", "point_transactions"), work)
    assert accepted_in_bulk(spark, work)
    assert spoints.outputs(spark, work, "tiers").where("tier_before = 'BRONZE' AND tier_after = 'SILVER'").count() == MANY


def test_cars_of_many_plates_are_added_in_bulk(spark, scratch):
    columns = "id AS request_id, id AS member_id, concat('P', id) AS car_plate, 'Kombi' AS car_model"
    source, work = many_requests(spark, scratch, "car_requests", columns)
    sreg.stream_add_cars(spark, source, many_members(spark), *empty(spark, "cars"), work)
    assert accepted_in_bulk(spark, work)


def test_members_of_many_plates_are_registered_in_bulk(spark, scratch):
    columns = "id AS request_id, concat('N', id) AS full_name, concat('P', id) AS car_plate, 'Kombi' AS car_model"
    source, work = many_requests(spark, scratch, "registrations", columns)
    sreg.stream_registrations(spark, source, *empty(spark, "members", "cars"), work)
    assert accepted_in_bulk(spark, work)


def test_history_entries_are_written_once(spark, tables, scratch):
    """Later micro-batches append to the histories and do not write them anew."""
    current = jobs.live_history(spark, tables("sf0.001"), work_dir=scratch)
    written = spark.read.parquet(f"{scratch}/view/state/history")
    assert written.count() == written.select("transaction_id").distinct().count() >= current.count() > 0


def test_each_bucket_is_written_as_one_file(spark, scratch):
    """Many tasks have rows of every bucket; they do not each add a small file to it."""
    view = BucketedView(VersionedStore(spark, scratch), "members", "member_id long", buckets=4)
    view.write(spark.range(0, 1000, 1, 8).withColumnRenamed("id", "member_id"), 0, {}, [0, 1, 2, 3])
    assert len(glob.glob(f"{scratch}/members/v=0/run=*/_bucket=*/*.parquet")) == 4
    assert view.written(0).count() == 1000
