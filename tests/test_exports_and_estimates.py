"""Exports round-trip exactly; estimates stay inside their stated error bounds."""

import json
import math
import pathlib

import brute
import pandas as pd
from compare import canonical, diff
from conftest import duck

from pitstop import jobs
from pitstop.operators import directory, history


def _ts(v):
    return None if v is None else pd.Timestamp(v).isoformat()


def test_member_documents_round_trip(spark, tables, scratch):
    d = tables("odd")
    written = jobs.export_member_documents(spark, d, out_dir=f"{scratch}/docs").toPandas()
    parsed = [json.loads(doc) for doc in written.document]
    assert all(set(p) == {"member_id", "full_name", "total_points", "date_joined", "cars"} for p in parsed)
    got = pd.DataFrame(
        [(p["member_id"], p["full_name"], p["total_points"], _ts(p["date_joined"]), p["cars"]) for p in parsed],
        columns=["member_id", "full_name", "total_points", "date_joined", "cars"],
    )
    expected = duck(d).sql(directory.MEMBER_DIRECTORY_SQL).df().drop(columns=["position"])
    assert diff(got, expected) is None
    assert (written.member_id.to_numpy() == got.member_id.to_numpy()).all()


def test_statement_documents_round_trip(spark, tables, scratch):
    d = tables("sf0.001")
    written = jobs.member_statements_export(spark, d, out_dir=f"{scratch}/statements").toPandas()
    docs = {r.member_id: json.loads(r.document) for r in written.itertuples()}
    counts = duck(d).sql(
        "SELECT member_id, least(count(*), 50) AS n FROM point_transactions WHERE member_id IS NOT NULL GROUP BY 1"
    ).df()
    assert dict(zip(counts.member_id, counts.n)) == {m: len(doc["lines"]) for m, doc in docs.items()}
    assert (written.lines == written.member_id.map(lambda m: len(docs[m]["lines"]))).all()
    lines = pd.DataFrame(docs[7]["lines"])
    lines["transaction_date"] = lines["transaction_date"].map(_ts)
    expected = duck(d).sql(history.MEMBER_STATEMENT_SQL).df()
    assert diff(lines[list(expected.columns)], expected) is None


def test_active_members_estimate_within_five_percent(spark, tables):
    d = tables("sf0.01")
    got = jobs.approx_active_members_daily(spark, d).toPandas()
    exact = duck(d).sql(
        "SELECT CAST(transaction_date AS DATE) AS day, count(DISTINCT member_id) AS n FROM point_transactions "
        "WHERE transaction_date IS NOT NULL AND member_id IS NOT NULL GROUP BY 1"
    ).df()
    merged = got.assign(day=got.day.map(canonical)).merge(exact.assign(day=exact.day.map(canonical)), on="day")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.members - merged.n).abs() <= 0.05 * merged.n).all()


def test_distinct_clients_estimate_within_five_percent(spark, tables):
    d = tables("sf0.01")
    got = jobs.approx_distinct_clients_hourly(spark, d).toPandas()
    attempts = brute.login_throttle(d)
    attempts["hour"] = pd.to_datetime(attempts.ts_ms // 3_600_000 * 3_600_000, unit="ms")
    exact = attempts.groupby("hour").client.nunique().rename("n").reset_index()
    merged = got.assign(hour=got.hour.map(canonical)).merge(exact.assign(hour=exact.hour.map(canonical)), on="hour")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.clients - merged.n).abs() <= 0.05 * merged.n).all()


def test_balance_quantiles_within_rank_bounds(spark, tables):
    d = tables("sf0.01")
    got = jobs.approx_balance_quantiles(spark, d).toPandas()
    values = sorted(duck(d).sql("SELECT coalesce(total_points, 0) AS v FROM members").df().v.tolist())
    n = len(values)
    assert sorted(got.p.round(4).tolist()) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for p, value in zip(got.p, got.value):
        target = math.ceil(p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert any(abs(pos - target) <= 0.01 * n for pos in positions)


def test_frequent_descriptions_bounds(spark, tables):
    d = tables("sf0.01")
    got = jobs.approx_frequent_descriptions(spark, d).toPandas()
    con = duck(d)
    n = con.sql("SELECT count(*) FROM point_transactions").fetchall()[0][0]
    exact = con.sql(
        "SELECT description, count(*) AS c FROM point_transactions WHERE description IS NOT NULL GROUP BY 1"
    ).df()
    true = dict(zip(exact.description, exact.c))
    must = {k for k, c in true.items() if c >= 0.01 * n}
    assert must <= set(got.description)
    for desc, approx in zip(got.description, got.approx_count):
        assert true[desc] >= 0.009 * n
        assert true[desc] - 0.001 * n <= approx <= true[desc]


def test_anomaly_scores_rank_heavy_clients_first(spark, tables):
    d = tables("sf0.01")
    scores = jobs.login_anomaly_score(spark, d).toPandas()
    attempts = brute.login_throttle(d)
    assert scores.client.is_unique and set(scores.client) == set(attempts.client)
    assert (scores.score >= 0).all()
    top = scores.sort_values("score", ascending=False).head(5)
    assert (top.blocked_share > 0).any()


def test_statement_files_are_much_smaller_than_their_text(spark, tables, scratch):
    written = jobs.member_statements_export(spark, tables("sf0.001"), out_dir=f"{scratch}/statements").toPandas()
    size = sum(f.stat().st_size for f in pathlib.Path(scratch, "statements").iterdir())
    assert 0 < size < written.document.str.len().sum() / 3
