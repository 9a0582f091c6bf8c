"""Column expressions shared by the jobs."""

from pitstop.functions.text import (
    BLANK_CLASS,
    client_key,
    day_month_year,
    day_month_time,
    leading_integer_text,
    nullif_empty,
    plate_key,
    signed_points_text,
    strip_blanks,
    tier_of,
)

__all__ = [
    "BLANK_CLASS",
    "client_key",
    "day_month_year",
    "day_month_time",
    "leading_integer_text",
    "nullif_empty",
    "plate_key",
    "signed_points_text",
    "strip_blanks",
    "tier_of",
]
