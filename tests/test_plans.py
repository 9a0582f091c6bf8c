"""Physical plans keep the work distributed: pushed filters, group limits, no single-task windows on data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitstop import jobs
from pitstop.operators import ledger
from pitstop.plans.running import running
from pitstop.sources.tables import SCHEMAS, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_filter_reaches_the_scan(spark, tables):
    plan = plan_text(jobs.member_statement(spark, tables("sf0.001")))
    assert "EqualTo(member_id,7)" in plan


def test_recent_history_limits_before_the_shuffle(spark, tables):
    plan = jobs.recent_transactions(spark, tables("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("piece_rows", [7, 40])
@pytest.mark.parametrize(("how", "fold"), [("sum", sum), ("max", max), ("min", min)])
def test_running_aggregates_with_large_keys_in_pieces(spark, piece_rows, how, fold):
    pick = random.Random(piece_rows)
    # One key has most rows, one is null, and ids leave gaps.
    rows = [(i, pick.choice([7, 7, 7, None, 1, 2]), pick.choice([None, pick.randrange(-9, 9)])) for i in sorted(pick.sample(range(5000), 600))]
    table = spark.createDataFrame(rows, "id long, key long, v long")
    for keys in (["key"], []):
        for include_row in (True, False):
            want = {}
            for i, key, _ in rows:
                before = [v for j, k, v in rows if (k == key or not keys) and (j < i or include_row and j == i) and v is not None]
                want[i] = fold(before) if before else None
            got = running(table, keys, ["id"], F.col("v"), how, "r", include_row, piece_rows).collect()
            assert {r["id"]: r["r"] for r in got} == want and len(got) == len(rows)


def test_a_large_member_is_spread_over_pieces(spark, tables):
    entries = read_table(spark, tables("sf0.01"), "point_transactions")
    in_pieces = ledger.unspent_points(entries, piece_rows=500)
    assert "_piece" in plan_text(in_pieces) and "SinglePartition" not in plan_text(in_pieces)
    assert in_pieces.exceptAll(ledger.unspent_points(entries)).isEmpty()
    left = in_pieces.groupBy("member_id").agg(F.sum("unspent").alias("left"))
    balances = ledger.ledger_balances(entries).where("net_points > 0")
    assert balances.count() == left.count() == balances.join(left, "member_id").where("left = net_points").count()


def test_double_postings_across_slices_of_time(spark):
    # With a limit of five minutes, slices are an hour wide.
    times = ["09:56:00", "10:00:59", "10:05:59", "10:11:00", "10:11:00", "11:00:00", "11:05:00.000001", "23:59:59", "23:59:59"]
    rows = [(i, 7, 5, None, dt.datetime.fromisoformat(f"2026-01-05 {t}")) for i, t in enumerate(times)]
    rows += [(90, 7, 5, "", rows[0][4]), (91, 8, 5, None, rows[0][4]), (92, None, 5, None, rows[0][4]), (93, 7, 5, None, None), (94, 7, 5, None, dt.datetime(2026, 1, 6, 0, 4, 59))]
    got = ledger.suspected_double_postings(spark.createDataFrame(rows, SCHEMAS["point_transactions"]), minutes=5)
    assert {(r["transaction_id"], r["previous_id"]) for r in got.collect()} == {(1, 0), (2, 1), (4, 3), (8, 7), (94, 8)}
