"""The member directory: member documents, display order, search and cards.

A member document is the member row plus the list of their cars in car_id
order, as the member list screen shows it. Cars are grouped once with a
partial (map-side) aggregation, so a fleet account with thousands of cars is
pre-combined on every mapper instead of landing whole on one reducer before
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.text import TIERS, day_month_year, nullif_empty, strip_blanks, tier_of
from pitstop.plans.ordering import with_positions

CAR_FIELDS = ("car_id", "member_id", "car_plate", "car_model")
MEMBER_FIELDS = ("member_id", "full_name", "total_points", "date_joined")


def display_order() -> list[Column]:
    """Names in Unicode root collation (alice < Alice < bob < Émile < Zed), NULL last, then id."""
    return [F.collate(F.col("full_name"), "UNICODE").asc_nulls_last(), F.col("member_id").asc()]


def cars_by_member(cars: DataFrame) -> DataFrame:
    """One row per owner id: ``cars`` array of car structs in ascending car_id order."""
    return cars.groupBy("member_id").agg(
        F.sort_array(F.collect_list(F.struct(*CAR_FIELDS))).alias("cars")
    )


def member_documents(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Members with their cars; ``[]`` when none. Cars of absent members drop out."""
    grouped = cars_by_member(cars)
    empty = F.array().cast("array<struct<car_id:bigint,member_id:bigint,car_plate:string,car_model:string>>")
    return members.join(grouped, "member_id", "left").select(
        *MEMBER_FIELDS, F.coalesce(F.col("cars"), empty).alias("cars")
    )


def member_directory(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Every member document with its 1-based position in display order."""
    docs = member_documents(members, cars)
    return with_positions(docs, display_order()).select(*MEMBER_FIELDS, "cars", "position")


def car_summary(cars: DataFrame, query: str | None = None) -> DataFrame:
    """Per owner: car count, first car (lowest car_id), and whether a car matches ``query``."""
    aggs = [
        F.count(F.lit(1)).alias("car_count"),
        F.min(F.struct("car_id", "car_plate", "car_model")).alias("first_car"),
    ]
    if query is not None:
        q = F.lit(query.lower())
        aggs.append(
            F.bool_or(
                F.coalesce(F.lower("car_plate").contains(q), F.lit(False))
                | F.coalesce(F.lower("car_model").contains(q), F.lit(False))
            ).alias("car_match")
        )
    return cars.groupBy("member_id").agg(*aggs)


def member_dashboard(members: DataFrame, cars: DataFrame, q: str = "") -> DataFrame:
    """Members whose name, or one of whose car plates or models, contains ``q``.

    Matching is case-insensitive and literal; an empty query lists everyone
    with a name. Each match carries tier, balance, car count, first car and
    join date as the member card shows them, and its position in display order.
    """
    named = members.where(F.col("full_name").isNotNull() & (F.col("full_name") != ""))
    summary = car_summary(cars, q)
    query = F.lit(q.lower())
    joined = named.join(summary, "member_id", "left")
    matches = joined.where(
        F.lower("full_name").contains(query) | F.coalesce(F.col("car_match"), F.lit(False))
    )
    points = F.coalesce(F.col("total_points"), F.lit(0))
    cards = matches.select(
        "member_id",
        "full_name",
        points.alias("points"),
        tier_of(points).alias("tier"),
        F.coalesce(F.col("car_count"), F.lit(0)).alias("car_count"),
        F.upper(F.col("first_car.car_plate")).alias("first_plate"),
        F.col("first_car.car_model").alias("first_model"),
        F.coalesce(day_month_year("date_joined"), F.lit("Unknown")).alias("joined"),
    )
    return with_positions(cards, display_order())


def member_cards(members: DataFrame, cars: DataFrame, q: str = "") -> DataFrame:
    """Texts on the cards of the members that ``member_dashboard`` lists: cars beyond the first as '+2 more', points with separators."""
    more = F.when(F.col("car_count") > 1, F.format_string("+%d more", F.col("car_count") - 1)).otherwise(F.lit(""))
    return member_dashboard(members, cars, q).select(
        "position", "member_id", "full_name", F.coalesce("first_plate", F.lit("")).alias("plate"), F.coalesce("first_model", F.lit("")).alias("model"),
        more.alias("more_cars"), "tier", "joined", F.format_number("points", 0).alias("points"),
    )


def member_count(members: DataFrame, cars: DataFrame, q: str = "") -> DataFrame:
    """How many members the dashboard search for ``q`` lists (one row)."""
    named = members.where(F.col("full_name").isNotNull() & (F.col("full_name") != ""))
    matched = named.join(car_summary(cars, q), "member_id", "left").where(
        F.lower("full_name").contains(F.lit(q.lower())) | F.coalesce(F.col("car_match"), F.lit(False))
    )
    return matched.agg(F.count(F.lit(1)).alias("members"))


def car_counts(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Cars per member, members without cars included with 0."""
    counts = cars.groupBy("member_id").agg(F.count(F.lit(1)).alias("cars"))
    return members.select("member_id").join(counts, "member_id", "left").select(
        "member_id", F.coalesce(F.col("cars"), F.lit(0)).alias("cars")
    )


def removable_cars(members: DataFrame, cars: DataFrame) -> DataFrame:
    """Cars whose existing owner keeps at least one other car."""
    owned = cars.join(members.select("member_id"), "member_id", "left_semi")
    counts = owned.groupBy("member_id").agg(F.count(F.lit(1)).alias("owner_cars")).where("owner_cars >= 2")
    return owned.join(counts, "member_id").select("car_id", "member_id", "owner_cars")


def name_key(full_name: Column | str) -> Column:
    """A name as duplicate detection compares it: blanks stripped, lower-cased."""
    return F.lower(strip_blanks(full_name))


def duplicate_member_names(members: DataFrame) -> DataFrame:
    """Name keys shared by two or more members, with their ids ascending."""
    keyed = members.select(nullif_empty(name_key("full_name")).alias("name_key"), "member_id")
    return (
        keyed.where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("members"), F.sort_array(F.collect_list("member_id")).alias("member_ids"))
        .where("members >= 2")
    )


def member_tiers(members: DataFrame) -> DataFrame:
    points = F.coalesce(F.col("total_points"), F.lit(0))
    return members.select("member_id", points.alias("points"), tier_of(points).alias("tier"))


def tier_distribution(members: DataFrame) -> DataFrame:
    """Members and outstanding points per tier; all three tiers always present."""
    per_tier = member_tiers(members).groupBy("tier").agg(
        F.count(F.lit(1)).alias("members"), F.sum("points").alias("points")
    )
    spark = members.sparkSession
    all_tiers = spark.createDataFrame([(t,) for t in TIERS], "tier string")
    return all_tiers.join(F.broadcast(per_tier), "tier", "left").select(
        "tier", F.coalesce("members", F.lit(0)).alias("members"), F.coalesce("points", F.lit(0)).alias("points")
    )


def top_members_by_balance(members: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest balances (NULL as 0), ties by member_id; ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the final numbering runs over ``k`` rows.
    """
    points = F.coalesce(F.col("total_points"), F.lit(0))
    top = members.select("member_id", points.alias("points")).orderBy(F.desc("points"), "member_id").limit(k)
    return _rank_small(top, [F.desc("points"), F.asc("member_id")]).select("rank", "member_id", "points")


def _rank_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of a top-k result; the window holds at most k rows."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def member_document_json(docs: DataFrame) -> DataFrame:
    """One JSON text per member document; NULLs written as null, never dropped."""
    doc = F.struct(
        "member_id", "full_name", "total_points",
        F.date_format("date_joined", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("date_joined"),
        "cars",
    )
    return docs.select("member_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


MEMBER_TIERS_SQL = """
SELECT member_id, coalesce(total_points, 0) AS points,
       CASE WHEN coalesce(total_points, 0) >= 1000 THEN 'GOLD'
            WHEN coalesce(total_points, 0) >= 500 THEN 'SILVER' ELSE 'BRONZE' END AS tier
FROM members
"""

TIER_DISTRIBUTION_SQL = """
WITH t AS (
  SELECT coalesce(total_points, 0) AS points,
         CASE WHEN coalesce(total_points, 0) >= 1000 THEN 'GOLD'
              WHEN coalesce(total_points, 0) >= 500 THEN 'SILVER' ELSE 'BRONZE' END AS tier
  FROM members)
SELECT tiers.tier, count(t.tier) AS members, CAST(coalesce(sum(t.points), 0) AS BIGINT) AS points
FROM (VALUES ('GOLD'), ('SILVER'), ('BRONZE')) tiers(tier) LEFT JOIN t ON t.tier = tiers.tier
GROUP BY tiers.tier
"""

CAR_COUNTS_SQL = """
SELECT m.member_id, count(c.car_id) AS cars
FROM members m LEFT JOIN cars c ON c.member_id = m.member_id
GROUP BY m.member_id
"""

REMOVABLE_CARS_SQL = """
WITH owned AS (SELECT c.car_id, c.member_id FROM cars c WHERE c.member_id IN (SELECT member_id FROM members)),
     n AS (SELECT member_id, count(*) AS owner_cars FROM owned GROUP BY member_id)
SELECT o.car_id, o.member_id, n.owner_cars FROM owned o JOIN n USING (member_id) WHERE n.owner_cars >= 2
"""

TOP_MEMBERS_BY_BALANCE_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, member_id, points FROM (
  SELECT member_id, coalesce(total_points, 0) AS points,
         row_number() OVER (ORDER BY coalesce(total_points, 0) DESC, member_id) AS rank
  FROM members) WHERE rank <= 100
"""

DUPLICATE_MEMBER_NAMES_SQL = r"""
WITH k AS (
  SELECT member_id,
         lower(regexp_replace(full_name,
           '^[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+|[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+$', '', 'g')) AS name_key
  FROM members)
SELECT name_key, count(*) AS members, list_sort(list(member_id)) AS member_ids
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(*) >= 2
"""

MEMBER_DIRECTORY_SQL = """
WITH c AS (
  SELECT member_id,
         list({'car_id': car_id, 'member_id': member_id, 'car_plate': car_plate, 'car_model': car_model} ORDER BY car_id) AS cars
  FROM cars GROUP BY member_id)
SELECT m.member_id, m.full_name, m.total_points, m.date_joined,
       coalesce(c.cars, []) AS cars,
       row_number() OVER (ORDER BY m.full_name COLLATE en ASC NULLS LAST, m.member_id) AS position
FROM members m LEFT JOIN c ON c.member_id = m.member_id
"""

MEMBER_DASHBOARD_SQL = """
WITH first_car AS (
  SELECT member_id, car_plate, car_model FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY car_id) AS k FROM cars) WHERE k = 1),
     counts AS (SELECT member_id, count(*) AS car_count FROM cars GROUP BY member_id),
     m AS (SELECT * FROM members WHERE full_name IS NOT NULL AND full_name <> '')
SELECT m.member_id, m.full_name, coalesce(m.total_points, 0) AS points,
       CASE WHEN coalesce(m.total_points, 0) >= 1000 THEN 'GOLD'
            WHEN coalesce(m.total_points, 0) >= 500 THEN 'SILVER' ELSE 'BRONZE' END AS tier,
       coalesce(n.car_count, 0) AS car_count, upper(f.car_plate) AS first_plate, f.car_model AS first_model,
       coalesce(strftime(m.date_joined, '%-d %b %Y'), 'Unknown') AS joined,
       row_number() OVER (ORDER BY m.full_name COLLATE en ASC NULLS LAST, m.member_id) AS position
FROM m LEFT JOIN counts n ON n.member_id = m.member_id LEFT JOIN first_car f ON f.member_id = m.member_id
"""

MEMBER_CARDS_SQL = (
    "WITH d AS (" + MEMBER_DASHBOARD_SQL + """)
SELECT position, member_id, full_name, coalesce(first_plate, '') AS plate, coalesce(first_model, '') AS model,
       CASE WHEN car_count > 1 THEN '+' || (car_count - 1) || ' more' ELSE '' END AS more_cars, tier, joined, format('{:,}', points) AS points
FROM d
"""
)
