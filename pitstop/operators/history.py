"""Transaction history: newest entries per member and statement lines.

The history panel shows a member's newest fifty entries, newest first, with
undated entries on top (the database sorts NULL first when descending). Ties
on the date are broken by the higher transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.text import day_month_time, nullif_empty, signed_points_text

HISTORY_SIZE = 50


def newest_first() -> list:
    """Date descending with undated entries first, then higher transaction id first."""
    return [F.col("transaction_date").desc_nulls_first(), F.col("transaction_id").desc()]

STATEMENT_FIELDS = (
    "rank", "transaction_id", "points_added", "description", "transaction_date",
    "label", "when_text", "credit", "points_text",
)


def recent_transactions(transactions: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """The newest ``n`` entries of every member.

    ``row_number() <= n`` is planned as a group limit that already keeps at
    most ``n`` rows per member on the map side, so a member with millions of
    entries ships only ``n`` rows per input partition to the shuffle.
    """
    ranked = transactions.where(F.col("member_id").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("member_id").orderBy(*newest_first()))
    )
    return ranked.where(F.col("rank") <= n).select(
        "member_id", "rank", "transaction_id", "points_added", "description", "transaction_date"
    )


def member_history(transactions: DataFrame, member_id: int, n: int = HISTORY_SIZE) -> DataFrame:
    """Newest ``n`` entries of one member (a pushed-down filter and a top-k)."""
    top = transactions.where(F.col("member_id") == F.lit(member_id)).orderBy(*newest_first()).limit(n)
    # The window runs over the n rows the top-k kept.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def requested_histories(api_log: DataFrame, transactions: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """The answer to every history request of the log: request_id, member_id and the member's newest ``n`` entries.

    A path that names no 64-bit number has neither member nor entries; a member without entries has an empty list.
    """
    segment = F.regexp_extract("path", r"\A/api/transactions/([^/]+)\z", 1)
    requests = (
        api_log.where((F.col("method") == "GET") & (segment != ""))
        .select("request_id", F.when(segment.rlike(r"\A[0-9]+\z"), segment.try_cast("long")).alias("member_id"))
        .dropDuplicates(["request_id"])
    )
    asked = transactions.join(requests.select("member_id").distinct(), "member_id", "left_semi")
    entry = F.struct("transaction_id", "points_added", "description", "transaction_date")
    # At most n entries per member reach each group.
    answers = recent_transactions(asked, n).groupBy("member_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", entry.alias("entry")))), lambda e: e["entry"]).alias("entries")
    )
    none = F.when(F.col("member_id").isNotNull(), F.array().cast(answers.schema["entries"].dataType))
    return requests.join(answers, "member_id", "left").select("request_id", "member_id", F.coalesce("entries", none).alias("entries"))


def statement_lines(history: DataFrame) -> DataFrame:
    """Display fields of history rows: label, date text, credit flag, signed amount."""
    return history.select(
        "*",
        F.coalesce(nullif_empty("description"), F.lit("No description")).alias("label"),
        F.coalesce(day_month_time("transaction_date"), F.lit("")).alias("when_text"),
        (F.col("points_added") >= 0).alias("credit"),
        signed_points_text("points_added").alias("points_text"),
    )


def member_statement(transactions: DataFrame, member_id: int = 7) -> DataFrame:
    lines = statement_lines(member_history(transactions, member_id))
    return lines.select(F.col("rank").cast("int").alias("rank"), *STATEMENT_FIELDS[1:])


def statement_documents(transactions: DataFrame) -> DataFrame:
    """One JSON statement per member: their newest fifty statement lines in rank order."""
    lines = statement_lines(recent_transactions(transactions)).withColumn("rank", F.col("rank").cast("int"))
    line = F.struct(
        "rank", "transaction_id", "points_added", "description",
        F.date_format("transaction_date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("transaction_date"),
        "label", "when_text", "credit", "points_text",
    )
    # At most fifty lines per member reach each group.
    per_member = lines.groupBy("member_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return per_member.select(
        "member_id",
        F.size("lines").cast("int").alias("lines"),
        F.to_json(F.struct("member_id", "lines"), {"ignoreNullFields": "false"}).alias("document"),
    )


RECENT_TRANSACTIONS_SQL = """
SELECT member_id, CAST(rank AS INTEGER) AS rank, transaction_id, points_added, description, transaction_date FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id
                               ORDER BY transaction_date DESC NULLS FIRST, transaction_id DESC) AS rank
  FROM point_transactions WHERE member_id IS NOT NULL)
WHERE rank <= 50
"""

MEMBER_STATEMENT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, transaction_id, points_added, description, transaction_date,
       coalesce(nullif(description, ''), 'No description') AS label,
       coalesce(strftime(transaction_date, '%-d %b, %I:%M ') || lower(strftime(transaction_date, '%p')), '') AS when_text,
       points_added >= 0 AS credit,
       CASE WHEN points_added >= 0 THEN '+' ELSE '' END || CAST(points_added AS VARCHAR) || ' pts' AS points_text
FROM (
  SELECT *, row_number() OVER (ORDER BY transaction_date DESC NULLS FIRST, transaction_id DESC) AS rank
  FROM point_transactions WHERE member_id = 7)
WHERE rank <= 50
"""
