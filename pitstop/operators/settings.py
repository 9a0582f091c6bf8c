"""Key/value settings: start-up seeding, upserts and lookups.

The server seeds a missing admin password hash at start-up, replaces it on a
password change and reads it on every authorised call. Applied to a whole log
of setting writes, those become: insert-if-absent with the first write
winning, insert-or-replace with the last write winning, and a lookup join.
Keys compare exactly; a NULL value is not a value and is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _valued(writes: DataFrame) -> DataFrame:
    return writes.where(F.col("value").isNotNull())


def seed_settings(settings: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert keys that are missing (first write wins); stored values never change."""
    first = _valued(writes).groupBy("key").agg(F.min_by("value", "request_id").alias("value"))
    new = first.join(settings.select("key"), "key", "left_anti")
    return settings.select("key", "value").unionByName(new.select("key", "value"))


def upsert_settings(settings: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert or replace keys (last write wins); other stored keys keep their value."""
    last = _valued(writes).groupBy("key").agg(F.max_by("value", "request_id").alias("_new"))
    return settings.join(last, "key", "full_outer").select(
        "key", F.coalesce(F.col("_new"), F.col("value")).alias("value")
    )


def lookup_settings(settings: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored value for each requested key; NULL when absent or empty."""
    wanted = keys.select("key").distinct()
    return wanted.join(settings, "key", "left").select("key", F.nullif(F.col("value"), F.lit("")).alias("value"))


SEED_SETTINGS_SQL = """
WITH w AS (SELECT key, arg_min(value, request_id) AS value FROM setting_writes WHERE value IS NOT NULL GROUP BY key)
SELECT key, value FROM settings
UNION ALL
SELECT key, value FROM w WHERE key NOT IN (SELECT key FROM settings)
"""

UPSERT_SETTINGS_SQL = """
WITH w AS (SELECT key, arg_max(value, request_id) AS value FROM setting_writes WHERE value IS NOT NULL GROUP BY key)
SELECT coalesce(w.key, s.key) AS key, coalesce(w.value, s.value) AS value
FROM settings s FULL OUTER JOIN w ON w.key = s.key
"""

LOOKUP_SETTINGS_SQL = """
SELECT k.key, nullif(s.value, '') AS value
FROM (SELECT DISTINCT key FROM setting_writes) k LEFT JOIN settings s ON s.key = k.key
"""
