"""Data-quality audits over the stored tables and request logs.

The shop relies on rules its database never enforced: plates unique across
members, cars and ledger rows pointing at an existing member, request logs
delivered once and in order. These jobs count and list the rows that break
them, so a data team can quarantine or repair them before the bulk jobs run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import nullif_empty, plate_key, strip_blanks
from pitstop.plans.running import running

LOG_PIECE_ROWS = 1 << 16


def owned_cars(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Cars whose owner exists; orphan cars hold no plate."""
    return cars.join(members.select("member_id"), "member_id", "left_semi")


def plate_conflict_audit(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Stored plates (upper-cased, untrimmed) held by two or more owned cars."""
    plated = owned_cars(members, cars).select(
        "car_id", "member_id", nullif_empty(F.upper("car_plate")).alias("plate")
    ).where(F.col("plate").isNotNull())
    groups = (
        plated.groupBy("plate")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.sort_array(F.collect_list("car_id")).alias("car_ids"),
            F.sort_array(F.collect_set("member_id")).alias("member_ids"),
            F.min(F.struct("car_id", "member_id")).alias("_first"),
        )
        .where("cars >= 2")
    )
    names = members.select(F.col("member_id").alias("_owner"), F.col("full_name").alias("owner_name"))
    return groups.join(names, F.col("_first.member_id") == F.col("_owner"), "left").select(
        "plate", "cars", "car_ids", "member_ids", "owner_name"
    )


def orphan_audit(members: DataFrame, cars: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cars and ledger rows whose member_id is NULL or names no member."""
    ids = members.select("member_id")
    orphan_cars = cars.join(ids, "member_id", "left_anti").select(
        F.lit("cars").alias("source"), F.col("car_id").alias("row_id"), "member_id"
    )
    orphan_entries = transactions.join(ids, "member_id", "left_anti").select(
        F.lit("point_transactions").alias("source"), F.col("transaction_id").alias("row_id"), "member_id"
    )
    return orphan_cars.unionByName(orphan_entries)


def stored_table_checks(members: DataFrame, cars: DataFrame, transactions: DataFrame) -> DataFrame:
    """Violation counts per (table, check); every check present, 0 when clean."""
    def blank(c):
        return nullif_empty(strip_blanks(c)).isNull()

    def checks(df: DataFrame, table: str, **broken) -> DataFrame:
        """One pass over the table for all of its checks."""
        counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in broken.items()])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check"), F.col(name).alias("violations")) for name in broken])
        return counts.select(F.inline(rows))

    owner = members.select(F.col("member_id").alias("_owner"))
    owned = lambda df: df.join(owner, F.col("member_id") == F.col("_owner"), "left")
    shared = plate_conflict_audit(members, cars).agg(F.coalesce(F.sum("cars"), F.lit(0)).cast("long").alias("violations"))
    parts = [
        checks(
            members, "members", blank_name=blank("full_name"), null_points=F.col("total_points").isNull(),
            negative_points=F.col("total_points") < 0, null_joined=F.col("date_joined").isNull(),
        ),
        checks(owned(cars), "cars", orphan=F.col("_owner").isNull(), blank_plate=blank("car_plate")),
        shared.select(F.lit("cars").alias("table_name"), F.lit("shared_plate").alias("check"), "violations"),
        checks(owned(transactions), "point_transactions", orphan=F.col("_owner").isNull(), null_date=F.col("transaction_date").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)


def out_of_order(requests: DataFrame, time_col: str) -> DataFrame:
    """Distinct request ids whose time is earlier than that of a smaller request id.

    Repeated deliveries are equal and cannot be earlier than themselves, so they need not be dropped first.
    """
    times = requests.select("request_id", F.col(time_col).alias("_t"))
    before = running(times, [], ["request_id", "_t"], F.col("_t"), "max", "_latest", include_row=False, piece_rows=LOG_PIECE_ROWS)
    return before.where(F.col("_t") < F.col("_latest")).select("request_id").distinct()


def command_log_quality(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct requests, repeated deliveries and late arrivals per log."""
    parts = []
    for name, df in logs.items():
        time_col = "ts_ms" if "ts_ms" in df.columns else "ts"
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("requests"), F.lit(0).cast("long").alias("late")
        )
        late = out_of_order(df, time_col).agg(
            F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("requests"), F.count(F.lit(1)).alias("late")
        )
        parts.append(counts.unionByName(late).select(F.lit(name).alias("log"), "rows", "requests", "late"))
    per_log = reduce(DataFrame.unionByName, parts).groupBy("log").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("requests").cast("long").alias("requests"), F.sum("late").cast("long").alias("late")
    )
    return per_log.select("log", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeated"), "late")


def preset_usage(presets: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct requests choosing each preset label (exact match), 0 when unused."""
    chosen = (
        requests.where(F.col("preset").isNotNull())
        .select("request_id", "preset")
        .distinct()
        .groupBy("preset")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return presets.join(chosen, presets["label"] == chosen["preset"], "left").select(
        "label", "kind", F.coalesce(F.col("requests"), F.lit(0)).alias("requests")
    )


def stored_plate_owners(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Per stored plate (upper-cased, untrimmed): the lowest owned car and its owner's name."""
    plated = owned_cars(members, cars).where(F.col("car_plate").isNotNull()).select(
        F.upper("car_plate").alias("plate"), "car_id", "member_id"
    )
    first = plated.groupBy("plate").agg(F.min(F.struct("car_id", "member_id")).alias("_first"))
    names = members.select(F.col("member_id").alias("_owner"), F.col("full_name").alias("owner_name"))
    return first.join(names, F.col("_first.member_id") == F.col("_owner"), "left").select(
        "plate", F.col("_first.car_id").alias("owner_car_id"), F.col("_first.member_id").alias("owner_id"), "owner_name"
    )


def plate_owners(registrations: DataFrame, car_requests: DataFrame, members: DataFrame, cars: DataFrame) -> DataFrame:
    """Every plate named in registration or car requests, with its current holder if any."""
    named = registrations.select(F.lit("registrations").alias("log"), "request_id", "car_plate").unionByName(
        car_requests.select(F.lit("car_requests").alias("log"), "request_id", "car_plate")
    )
    keyed = named.select("log", "request_id", nullif_empty(plate_key("car_plate")).alias("plate")).where(
        F.col("plate").isNotNull()
    )
    asked = keyed.distinct().groupBy("plate").agg(F.count(F.lit(1)).alias("requests"))
    return asked.join(stored_plate_owners(members, cars), "plate", "left").select(
        "plate", "requests", "owner_car_id", "owner_name"
    )


_BLANK = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"


def _strip_sql(column: str) -> str:
    """DuckDB form of ``strip_blanks`` for the reference SQL below."""
    return "regexp_replace(" + column + ", '^" + _BLANK + "+|" + _BLANK + "+$', '', 'g')"


PLATE_CONFLICT_AUDIT_SQL = """
WITH o AS (SELECT c.car_id, c.member_id, upper(c.car_plate) AS plate FROM cars c
           WHERE c.member_id IN (SELECT member_id FROM members) AND c.car_plate IS NOT NULL AND c.car_plate <> ''),
     g AS (SELECT plate, count(*) AS cars, list_sort(list(car_id)) AS car_ids,
                  list_sort(list(DISTINCT member_id)) AS member_ids, arg_min(member_id, car_id) AS owner
           FROM o GROUP BY plate HAVING count(*) >= 2)
SELECT g.plate, g.cars, g.car_ids, g.member_ids, m.full_name AS owner_name
FROM g LEFT JOIN members m ON m.member_id = g.owner
"""

ORPHAN_AUDIT_SQL = """
SELECT 'cars' AS source, car_id AS row_id, member_id FROM cars
WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)
UNION ALL
SELECT 'point_transactions', transaction_id, member_id FROM point_transactions
WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)
"""

PRESET_USAGE_SQL = """
SELECT p.label, p.kind, count(DISTINCT r.request_id) AS requests
FROM presets p LEFT JOIN point_requests r ON r.preset = p.label
GROUP BY p.label, p.kind
"""

PLATE_OWNERS_SQL = (
    """
WITH req AS (
  SELECT DISTINCT 'r' AS log, request_id, upper(""" + _strip_sql("car_plate") + """) AS plate FROM registrations
  UNION
  SELECT DISTINCT 'c', request_id, upper(""" + _strip_sql("car_plate") + """) FROM car_requests),
     asked AS (SELECT plate, count(*) AS requests FROM req WHERE plate IS NOT NULL AND plate <> '' GROUP BY plate),
     owned AS (SELECT upper(c.car_plate) AS plate, c.car_id, c.member_id FROM cars c
               WHERE c.member_id IN (SELECT member_id FROM members) AND c.car_plate IS NOT NULL),
     first AS (SELECT plate, min(car_id) AS owner_car_id, arg_min(member_id, car_id) AS owner FROM owned GROUP BY plate)
SELECT a.plate, a.requests, f.owner_car_id, m.full_name AS owner_name
FROM asked a LEFT JOIN first f ON f.plate = a.plate LEFT JOIN members m ON m.member_id = f.owner
"""
)

STORED_TABLE_CHECKS_SQL = (
    """
WITH shared AS (
  SELECT coalesce(sum(n), 0) AS n FROM (
    SELECT count(*) AS n FROM cars c
    WHERE c.member_id IN (SELECT member_id FROM members) AND c.car_plate IS NOT NULL AND c.car_plate <> ''
    GROUP BY upper(c.car_plate) HAVING count(*) >= 2))
SELECT 'members' AS table_name, 'blank_name' AS "check",
       count(*) FILTER (WHERE coalesce(""" + _strip_sql("full_name") + """, '') = '') AS violations FROM members
UNION ALL SELECT 'members', 'null_points', count(*) FILTER (WHERE total_points IS NULL) FROM members
UNION ALL SELECT 'members', 'negative_points', count(*) FILTER (WHERE total_points < 0) FROM members
UNION ALL SELECT 'members', 'null_joined', count(*) FILTER (WHERE date_joined IS NULL) FROM members
UNION ALL SELECT 'cars', 'orphan', count(*) FILTER (WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)) FROM cars
UNION ALL SELECT 'cars', 'blank_plate', count(*) FILTER (WHERE coalesce(""" + _strip_sql("car_plate") + """, '') = '') FROM cars
UNION ALL SELECT 'cars', 'shared_plate', CAST(n AS BIGINT) FROM shared
UNION ALL SELECT 'point_transactions', 'orphan', count(*) FILTER (WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)) FROM point_transactions
UNION ALL SELECT 'point_transactions', 'null_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM point_transactions
"""
)
