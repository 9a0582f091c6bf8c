"""Copy the stored tables out of a live relational database.

Each table is read in parallel over a numeric key range, with the declared
schema forced on the result (``customSchema``) so the database's own column
types never leak into the jobs. The caller supplies the JDBC URL and
connection properties; nothing here opens a connection until a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.sources.tables import SCHEMAS

KEYS = {"members": "member_id", "cars": "car_id", "point_transactions": "transaction_id", "settings": None}


def _custom_schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in SCHEMAS[name].fields)


def read_database_table(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """Read one stored table; keyed tables are split into ``num_partitions`` key ranges."""
    key = KEYS[name]
    reader = spark.read.options(**properties).option("customSchema", _custom_schema(name))
    if key is None:
        return reader.jdbc(url, name).select(*SCHEMAS[name].fieldNames())
    bounds = (
        reader.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {name}) b")
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[name])
    df = reader.jdbc(
        url, name, column=key, lowerBound=bounds["lo"], upperBound=bounds["hi"] + 1, numPartitions=num_partitions
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def import_database_tables(
    spark: SparkSession, url: str, properties: dict[str, str], out_dir: str, num_partitions: int = 64
) -> dict[str, DataFrame]:
    """Copy members, cars, point_transactions and settings to parquet folders under ``out_dir``."""
    copied = {}
    for name in KEYS:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        read_database_table(spark, url, name, properties, num_partitions).write.mode("errorifexists").parquet(path)
        copied[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return copied
