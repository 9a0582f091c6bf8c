"""Declared schemas and readers for the stored tables and request logs.

Every table is read with an explicit schema, never inferred, so a file that
drifts from the expected layout fails loudly at the scan instead of producing
silently retyped columns further down the plan. Parquet keeps the scans
columnar: the jobs select only the columns they need and Catalyst pushes those
projections and their filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # stored tables
    "members": _schema(("member_id", _L), ("full_name", _S), ("total_points", _L), ("date_joined", _TS)),
    "cars": _schema(("car_id", _L), ("member_id", _L), ("car_plate", _S), ("car_model", _S)),
    "point_transactions": _schema(
        ("transaction_id", _L), ("member_id", _L), ("points_added", _L), ("description", _S), ("transaction_date", _TS)
    ),
    "settings": _schema(("key", _S), ("value", _S)),
    "presets": _schema(("label", _S), ("kind", _S), ("points", _L)),
    # request logs, one row per HTTP request
    "registrations": _schema(("request_id", _L), ("full_name", _S), ("car_plate", _S), ("car_model", _S), ("ts", _TS)),
    "car_requests": _schema(("request_id", _L), ("member_id", _L), ("car_plate", _S), ("car_model", _S), ("ts", _TS)),
    "point_requests": _schema(
        ("request_id", _L), ("member_id", _L), ("points", _S), ("description", _S), ("preset", _S), ("ts", _TS)
    ),
    "car_deletes": _schema(("request_id", _L), ("car_id", _L), ("ts", _TS)),
    "member_deletes": _schema(("request_id", _L), ("member_id", _L), ("ts", _TS)),
    "setting_writes": _schema(("request_id", _L), ("key", _S), ("value", _S), ("ts", _TS)),
    # raw HTTP request log
    "api_log": _schema(
        ("request_id", _L), ("ts_ms", _L), ("method", _S), ("path", _S),
        ("forwarded_for", _S), ("peer_ip", _S), ("body", _S),
    ),
}

STORED_TABLES = ("members", "cars", "point_transactions", "settings")
REQUEST_LOGS = ("registrations", "car_requests", "point_requests", "car_deletes", "member_deletes", "setting_writes")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, tables_dir, name) for name in names)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream, in file order: a folder of parquet files, or one file.

    Streaming file sources need a declared schema; the same one the batch
    reader uses keeps stream and batch results comparable.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = path.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.getFileStatus(hadoop_path).isDirectory():
        # A single file: stream its folder, filtered to that file name.
        folder, _, file_name = folder.rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(folder)
