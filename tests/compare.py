"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def canonical(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.generic):
        return canonical(v.item())
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "asDict"):
        return canonical(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canonical(x) for x in v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(canonical(x) for x in r) for r in df.itertuples(index=False, name=None)), key=repr)


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows and columns, else a short description."""
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return f"columns {list(spark_pdf.columns)} != {list(ref_pdf.columns)}"
    a, b = rows(spark_pdf), rows(ref_pdf)
    if a == b:
        return None
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return f"{len(a)} vs {len(b)} rows; only spark {only_a}; only reference {only_b}"
