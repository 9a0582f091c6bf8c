"""Writers: parquet tables and JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, read_back: bool = True) -> DataFrame | None:
    """Write ``df`` as parquet to a new folder ``path``; optionally return the table as written.

    Parquet folders cannot be updated in place, so every result goes to a new
    folder; a retried task overwrites only its own files.
    """
    df.write.mode("errorifexists").parquet(path)
    if read_back:
        return df.sparkSession.read.parquet(path)
    return None


def write_json_lines(docs: DataFrame, path: str, compression: str = "none") -> None:
    """Write a single string column as UTF-8 text, one document per line."""
    docs.write.mode("errorifexists").text(path, compression=compression)
