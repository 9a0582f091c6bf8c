"""Reports over the points ledger (``point_transactions``).

Aggregations pre-combine on the map side before any shuffle, so a member
with a tenth of the ledger costs one partial row per input partition. Ordered
scans (running totals, back-dating) cut large members into pieces, see
``pitstop.plans.running``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.operators.history import HISTORY_SIZE, recent_transactions
from pitstop.operators.points import DEFAULT_DESCRIPTION
from pitstop.plans.running import PIECE_ROWS, running

# The whole ledger is one key when entries are compared with all before them.
LEDGER_PIECE_ROWS = 1 << 16


def wall_clock(value: dt.datetime) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _earned() -> Column:
    """Sum of positive amounts, 0 when none."""
    p = F.col("points_added")
    return F.sum(F.when(p > 0, p).otherwise(F.lit(0)))


def _redeemed() -> Column:
    """Sum of negative amounts, 0 or less."""
    p = F.col("points_added")
    return F.sum(F.when(p < 0, p).otherwise(F.lit(0)))


def ledger_balances(transactions: DataFrame) -> DataFrame:
    """Net points and entry count per non-NULL member_id."""
    return (
        transactions.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.sum("points_added").alias("net_points"), F.count(F.lit(1)).alias("entries"))
    )


def running_balances(transactions: DataFrame) -> DataFrame:
    """Running ledger total per member after each entry, in transaction_id order."""
    rows = transactions.where(F.col("member_id").isNotNull()).select("transaction_id", "member_id", "points_added")
    return running(rows, ["member_id"], ["transaction_id"], F.col("points_added"), "sum", "running_total")


def unspent_points(transactions: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Earned points that are left if every redemption uses up the oldest ones: one row per entry with points left.

    Laid end to end in order of their ids, a member's earnings cover a stretch, and what they redeemed
    covers its beginning. So each member gets one more row ahead of the first entry, which holds all
    redemptions; where the running total behind it is above zero, that much of the entry is left.
    """
    entries = transactions.where(F.col("member_id").isNotNull()).select("transaction_id", "member_id", "points_added", "transaction_date")
    redeemed = entries.groupBy("member_id").agg((F.min("transaction_id") - 1).alias("transaction_id"), _redeemed().alias("points_added"))
    rows = entries.where("points_added > 0").unionByName(redeemed, allowMissingColumns=True)
    left = running(rows, ["member_id"], ["transaction_id"], F.col("points_added"), "sum", "_left", piece_rows=piece_rows)
    return left.where("points_added > 0 AND _left > 0").select(
        "transaction_id", "member_id", "points_added", "transaction_date", F.least("points_added", "_left").alias("unspent")
    )


def suspected_double_postings(transactions: DataFrame, minutes: int = 60) -> DataFrame:
    """Entries whose latest like entry (same member, points and description) is at most ``minutes`` older.

    Like entries of a busy member can be many, so they are compared per slice of time. The end of each
    slice, as long as the limit, is shown to the next one too, where it only serves as predecessor.
    """
    limit = minutes * 60_000_000
    width = max(12 * limit, 3_600_000_000)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("transaction_date"))
    dated = transactions.where(F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull()).withColumn("_at", micros)
    own = F.floor(F.col("_at") / width)
    reaches = F.floor((F.col("_at") + limit) / width)
    sliced = dated.withColumn("_own", own).withColumn("_slice", F.explode(F.sequence(own, reaches)))
    like = Window.partitionBy("member_id", "points_added", "description", "_slice").orderBy("transaction_date", "transaction_id")
    before = sliced.withColumns({"previous_id": F.lag("transaction_id").over(like), "_before": F.lag("_at").over(like)})
    return before.where((F.col("_slice") == F.col("_own")) & (F.col("_at") - F.col("_before") <= limit)).select(
        "transaction_id", "member_id", "points_added", "description", "transaction_date", "previous_id"
    )


def archive_cutoffs(transactions: DataFrame, keep: int = HISTORY_SIZE) -> DataFrame:
    """(_member, cutoff) of every member with more than ``keep`` + 1 entries: the newest entry that goes to the archive.

    Only ``keep`` + 2 rows per member and input partition are shuffled, however long a member's history is.
    """
    newest = recent_transactions(transactions, keep + 2)
    return (
        newest.groupBy(F.col("member_id").alias("_member"))
        .agg(F.max(F.when(F.col("rank") == keep + 1, _age())).alias("cutoff"), F.max("rank").alias("_entries"))
        .where(F.col("_entries") == keep + 2)
        .drop("_entries")
    )


def _age() -> Column:
    """Grows from the oldest entry to the newest; undated ones count as newest, as on the history panel."""
    return F.struct(F.col("transaction_date").isNull().alias("undated"), F.col("transaction_date").alias("date"), F.col("transaction_id").alias("id"))


def split_by_cutoff(transactions: DataFrame, cutoffs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries that stay in the ledger and those at or before their member's cutoff, both unchanged."""
    marked = transactions.join(cutoffs, F.col("member_id") == F.col("_member"), "left")
    old = F.coalesce(_age() <= F.col("cutoff"), F.lit(False))
    return marked.where(~old).select(transactions.columns), marked.where(old).select(transactions.columns)


def with_carry_over(live: DataFrame, archived: DataFrame) -> DataFrame:
    """The new ledger: ``live`` and one entry per member that stands for their ``archived`` ones.

    It has the id and date of the newest entry it replaces and the sum of all points. ``archived`` tells how many it replaces.
    """
    carried = (
        archived.groupBy("member_id")
        .agg(F.max(_age()).alias("newest"), F.sum("points_added").cast("long").alias("points_added"), F.count(F.lit(1)).alias("archived"))
        .select(
            F.col("newest.id").alias("transaction_id"), "member_id", "points_added", F.lit(DEFAULT_DESCRIPTION).alias("description"),
            F.col("newest.date").alias("transaction_date"), "archived",
        )
    )
    columns = ["transaction_id", "member_id", F.col("points_added").cast("long").alias("points_added"), "description", "transaction_date"]
    return live.select(*columns, F.lit(0).cast("long").alias("archived")).unionByName(carried)


def late_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Entries dated earlier than some entry inserted before them (smaller id)."""
    rows = transactions.where(F.col("transaction_date").isNotNull()).select("transaction_id", "member_id", "transaction_date")
    before = running(
        rows, [], ["transaction_id"], F.col("transaction_date"), "max", "_latest", include_row=False, piece_rows=LEDGER_PIECE_ROWS
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("_latest"))
    return before.where(F.col("transaction_date") < F.col("_latest")).select(
        "transaction_id", "member_id", "transaction_date", F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )


def balance_reconciliation(members: DataFrame, transactions: DataFrame) -> DataFrame:
    sums = ledger_balances(transactions)
    stored = F.coalesce(F.col("total_points"), F.lit(0))
    ledger = F.coalesce(F.col("net_points"), F.lit(0))
    return members.join(sums, "member_id", "left").select(
        "member_id",
        stored.alias("stored"),
        ledger.alias("ledger"),
        (stored - ledger).alias("difference"),
        (stored - ledger == 0).alias("matches"),
    )


def balances_as_of(transactions: DataFrame, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Ledger balance per member counting entries dated at or before ``cutoff``."""
    return (
        transactions.where(
            F.col("member_id").isNotNull() & (F.col("transaction_date") <= wall_clock(cutoff))
        )
        .groupBy("member_id")
        .agg(F.sum("points_added").alias("balance"), F.count(F.lit(1)).alias("entries"))
    )


def daily_points_flow(transactions: DataFrame) -> DataFrame:
    """Entries, earned, redeemed, net and distinct members per calendar day.

    Rows are first combined per (day, member), which also de-duplicates the
    members for the distinct count, then per day.
    """
    per_member = (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("day"), "member_id")
        .agg(F.count(F.lit(1)).alias("entries"), _earned().alias("earned"), _redeemed().alias("redeemed"))
    )
    return daily_totals(per_member)


def daily_totals(per_member: DataFrame) -> DataFrame:
    return per_member.groupBy("day").agg(
        F.sum("entries").cast("long").alias("entries"),
        F.sum("earned").cast("long").alias("earned"),
        F.sum("redeemed").cast("long").alias("redeemed"),
        (F.sum("earned") + F.sum("redeemed")).cast("long").alias("net"),
        F.count("member_id").alias("members"),
    )


def member_activity_summary(members: DataFrame, transactions: DataFrame) -> DataFrame:
    per_member = (
        transactions.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            _earned().alias("earned"),
            _redeemed().alias("redeemed"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    known = members.select("member_id", F.lit(True).alias("known"))
    return per_member.join(known, "member_id", "left").select(
        "member_id", "entries", "earned", "redeemed", "first_date", "last_date",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def dormant_members(
    members: DataFrame, transactions: DataFrame, as_of: dt.datetime = dt.datetime(2026, 7, 1), days: int = 180
) -> DataFrame:
    """Members with no ledger entry in the ``days`` days before ``as_of``."""
    as_of_col = wall_clock(as_of)
    last = (
        transactions.where(F.col("member_id").isNotNull() & (F.col("transaction_date") < as_of_col))
        .groupBy("member_id")
        .agg(F.max("transaction_date").alias("last_activity"))
    )
    horizon = wall_clock(as_of - dt.timedelta(days=days))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("last_activity"), as_of_col)
    return (
        members.select("member_id")
        .join(last, "member_id", "left")
        .where(F.col("last_activity").isNull() | (F.col("last_activity") < horizon))
        .select("member_id", "last_activity", F.floor(gap_us / F.lit(86_400_000_000)).cast("int").alias("days_inactive"))
    )


def top_earners_period(
    transactions: DataFrame,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end: dt.datetime = dt.datetime(2026, 7, 1),
    k: int = 100,
) -> DataFrame:
    d = F.col("transaction_date")
    earned = (
        transactions.where(
            F.col("member_id").isNotNull()
            & (d >= wall_clock(start))
            & (d < wall_clock(end))
            & (F.col("points_added") > 0)
        )
        .groupBy("member_id")
        .agg(F.sum("points_added").alias("earned"))
    )
    top = earned.orderBy(F.desc("earned"), "member_id").limit(k)
    # Numbering runs over the k rows the top-k returned.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("earned"), "member_id")))
    return ranked.select("rank", "member_id", "earned")


def join_cohort_activity(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Active members per (joining-month cohort, activity month)."""
    cohorts = members.where(F.col("date_joined").isNotNull()).select(
        "member_id", F.trunc(F.to_date("date_joined"), "month").alias("cohort")
    )
    active = (
        transactions.where(F.col("transaction_date").isNotNull() & F.col("member_id").isNotNull())
        .select("member_id", F.trunc(F.to_date("transaction_date"), "month").alias("activity_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "member_id")
        .groupBy("cohort", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return counts.join(sizes, "cohort").select("cohort", "activity_month", "active_members", "cohort_size")


def approx_active_members_daily(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per day (relative error about ``rsd``)."""
    return (
        transactions.where(F.col("transaction_date").isNotNull() & F.col("member_id").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("members"))
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_balance_quantiles(members: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of balances (NULL as 0); rank error at most n / accuracy."""
    points = F.coalesce(F.col("total_points"), F.lit(0))
    arr = members.agg(F.percentile_approx(points, list(QUANTILES), accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"), F.col("value").cast("long")
    )


def frequent_descriptions(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Descriptions in at least ``share`` of all ledger rows, with their counts.

    Counts are exact (map-side combined), which always satisfies the
    approximate report's bounds; the total row count comes back as one number.
    """
    total = transactions.count()
    counts = transactions.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.where(F.col("approx_count") >= F.lit(share * total)).select("description", "approx_count")


LEDGER_BALANCES_SQL = """
SELECT member_id, CAST(sum(points_added) AS BIGINT) AS net_points, count(*) AS entries
FROM point_transactions WHERE member_id IS NOT NULL GROUP BY member_id
"""

RUNNING_BALANCES_SQL = """
SELECT transaction_id, member_id, points_added,
       CAST(sum(points_added) OVER (PARTITION BY member_id ORDER BY transaction_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM point_transactions WHERE member_id IS NOT NULL
"""

LATE_LEDGER_ENTRIES_SQL = """
WITH t AS (
  SELECT transaction_id, member_id, transaction_date,
         max(transaction_date) OVER (ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM point_transactions WHERE transaction_date IS NOT NULL)
SELECT transaction_id, member_id, transaction_date,
       CAST(floor((epoch_us(prev) - epoch_us(transaction_date)) / 1000000) AS BIGINT) AS lag_seconds
FROM t WHERE transaction_date < prev
"""

UNSPENT_POINTS_SQL = """
WITH e AS (
  SELECT *, sum(greatest(points_added, 0)) OVER (PARTITION BY member_id ORDER BY transaction_id)
            + sum(least(points_added, 0)) OVER (PARTITION BY member_id) AS remaining
  FROM point_transactions WHERE member_id IS NOT NULL)
SELECT transaction_id, member_id, points_added, transaction_date, CAST(least(points_added, remaining) AS BIGINT) AS unspent
FROM e WHERE points_added > 0 AND remaining > 0
"""

ARCHIVE_LEDGER_SQL = """
WITH e AS (
  SELECT *, row_number() OVER newest AS rank, count(*) OVER (PARTITION BY member_id) AS entries
  FROM point_transactions
  WINDOW newest AS (PARTITION BY member_id ORDER BY transaction_date DESC NULLS FIRST, transaction_id DESC)),
s AS (SELECT *, member_id IS NOT NULL AND entries > 51 AND rank > 50 AS old FROM e)
SELECT transaction_id, member_id, CAST(points_added AS BIGINT) AS points_added, description, transaction_date, CAST(0 AS BIGINT) AS archived
FROM s WHERE NOT old
UNION ALL
SELECT max(transaction_id) FILTER (rank = 51), member_id, CAST(sum(points_added) AS BIGINT), 'Manual Adjustment',
       max(transaction_date) FILTER (rank = 51), count(*)
FROM s WHERE old GROUP BY member_id
"""

SUSPECTED_DOUBLE_POSTINGS_SQL = """
WITH e AS (
  SELECT *, lag(transaction_id) OVER alike AS previous_id, lag(transaction_date) OVER alike AS previous_date
  FROM point_transactions WHERE member_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW alike AS (PARTITION BY member_id, points_added, description ORDER BY transaction_date, transaction_id))
SELECT transaction_id, member_id, points_added, description, transaction_date, previous_id
FROM e WHERE transaction_date - previous_date <= INTERVAL 60 MINUTE
"""

BALANCE_RECONCILIATION_SQL = """
WITH l AS (SELECT member_id, sum(points_added) AS s FROM point_transactions GROUP BY member_id)
SELECT m.member_id, coalesce(m.total_points, 0) AS stored, CAST(coalesce(l.s, 0) AS BIGINT) AS ledger,
       CAST(coalesce(m.total_points, 0) - coalesce(l.s, 0) AS BIGINT) AS difference,
       coalesce(m.total_points, 0) - coalesce(l.s, 0) = 0 AS matches
FROM members m LEFT JOIN l ON l.member_id = m.member_id
"""

BALANCES_AS_OF_SQL = """
SELECT member_id, CAST(sum(points_added) AS BIGINT) AS balance, count(*) AS entries
FROM point_transactions
WHERE member_id IS NOT NULL AND transaction_date <= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY member_id
"""

DAILY_POINTS_FLOW_SQL = """
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS entries,
       CAST(coalesce(sum(points_added) FILTER (WHERE points_added > 0), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(points_added) FILTER (WHERE points_added < 0), 0) AS BIGINT) AS redeemed,
       CAST(sum(points_added) AS BIGINT) AS net,
       count(DISTINCT member_id) AS members
FROM point_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""

MEMBER_ACTIVITY_SUMMARY_SQL = """
SELECT t.member_id, count(*) AS entries,
       CAST(coalesce(sum(points_added) FILTER (WHERE points_added > 0), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(points_added) FILTER (WHERE points_added < 0), 0) AS BIGINT) AS redeemed,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       t.member_id IN (SELECT member_id FROM members) AS known
FROM point_transactions t WHERE t.member_id IS NOT NULL GROUP BY t.member_id
"""

DORMANT_MEMBERS_SQL = """
WITH l AS (
  SELECT member_id, max(transaction_date) AS last_activity FROM point_transactions
  WHERE transaction_date < TIMESTAMP '2026-07-01 00:00:00' AND member_id IS NOT NULL GROUP BY member_id)
SELECT m.member_id, l.last_activity,
       CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_activity)) / 86400000000) AS INTEGER) AS days_inactive
FROM members m LEFT JOIN l ON l.member_id = m.member_id
WHERE l.last_activity IS NULL OR l.last_activity < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY
"""

TOP_EARNERS_PERIOD_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, member_id, earned FROM (
  SELECT member_id, earned, row_number() OVER (ORDER BY earned DESC, member_id) AS rank FROM (
    SELECT member_id, CAST(sum(points_added) AS BIGINT) AS earned FROM point_transactions
    WHERE member_id IS NOT NULL AND points_added > 0
      AND transaction_date >= TIMESTAMP '2026-01-01 00:00:00' AND transaction_date < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY member_id))
WHERE rank <= 100
"""

JOIN_COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT member_id, CAST(date_trunc('month', date_joined) AS DATE) AS cohort FROM members WHERE date_joined IS NOT NULL),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
     a AS (SELECT DISTINCT member_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
           FROM point_transactions WHERE transaction_date IS NOT NULL)
SELECT c.cohort, a.activity_month, count(*) AS active_members, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (member_id) JOIN s USING (cohort)
GROUP BY c.cohort, a.activity_month
"""
