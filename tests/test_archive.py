"""The ledger archive keeps what panels and balances show, and every entry once."""

import pytest

from pitstop import jobs
from pitstop.operators import history, ledger
from pitstop.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_keeps_histories_and_balances(spark, tables, scratch, scale):
    before = read_table(spark, tables(scale), "point_transactions")
    result = jobs.archive_ledger(spark, tables(scale), f"{scratch}/ledger")
    live, archive = result.drop("archived"), spark.read.parquet(f"{scratch}/ledger/archive")
    for shown in (history.recent_transactions, lambda t: ledger.ledger_balances(t).select("member_id", "net_points")):
        old, new = shown(before), shown(live)
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    kept = result.where("archived = 0").select(before.columns)
    assert archive.count() > 0 and not kept.unionByName(archive).exceptAll(before).count()
    assert kept.count() + archive.count() == before.count()
    assert ledger.archive_cutoffs(live).isEmpty()
    # An empty ledger has nothing to archive.
    empty = before.limit(0)
    assert ledger.with_carry_over(*ledger.split_by_cutoff(empty, ledger.archive_cutoffs(empty))).isEmpty()
