"""Text, number and date expressions, all built from JVM-side functions.

These reproduce how the shop's web forms and server read raw input, so the
bulk jobs classify a request exactly as the live system would have:

* Blanks are trimmed the way JavaScript's ``String.prototype.trim`` does it,
  which strips more than Spark's ``trim`` (tabs, line breaks, no-break and
  other Unicode spaces, line and paragraph separators, the byte-order mark).
* Amounts are read like ``parseInt(text, 10)``: an optional sign and leading
  ASCII digits; anything else reads as no number.
* Tiers follow the balance thresholds shown on member cards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of typed text: ASCII white space (tab,
# line feed, vertical tab, form feed, carriage return, space via \p{Zs}),
# Unicode space separators, U+2028, U+2029 and U+FEFF.
BLANK_CLASS = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_STRIP_PATTERN = rf"\A{BLANK_CLASS}+|{BLANK_CLASS}+\z"

# Loyalty tier thresholds on the current balance (NULL counts as 0).
GOLD_AT = 1000
SILVER_AT = 500
TIERS = ("GOLD", "SILVER", "BRONZE")


def strip_blanks(col: Column | str) -> Column:
    """Remove blanks from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(col), _STRIP_PATTERN, "")


def nullif_empty(col: Column | str) -> Column:
    return F.nullif(_col(col), F.lit(""))


def plate_key(raw: Column | str) -> Column:
    """A requested plate as the uniqueness rule compares it: stripped, upper-cased."""
    return F.upper(strip_blanks(raw))


def leading_integer_text(raw: Column | str) -> Column:
    """The optional sign and leading ASCII digits of a stripped amount, or ''."""
    return F.regexp_extract(strip_blanks(raw), r"^([+-]?[0-9]+)", 1)


def tier_of(points: Column | str) -> Column:
    p = _col(points)
    return (
        F.when(p >= GOLD_AT, F.lit("GOLD"))
        .when(p >= SILVER_AT, F.lit("SILVER"))
        .otherwise(F.lit("BRONZE"))
    )


def client_key(forwarded_for: Column | str, peer_ip: Column | str) -> Column:
    """The client a login attempt is charged to.

    The first entry of X-Forwarded-For, with blanks stripped; when the header
    is missing or its first entry is empty, the peer address as logged.
    """
    first = strip_blanks(F.substring_index(_col(forwarded_for), ",", 1))
    return F.coalesce(nullif_empty(first), _col(peer_ip))


def day_month_year(ts: Column | str) -> Column:
    """'5 Mar 2024' (English month names); NULL for NULL."""
    return F.date_format(_col(ts), "d MMM yyyy")


def day_month_time(ts: Column | str) -> Column:
    """'5 Mar, 02:07 pm': two-digit 12-hour clock, lower-case am/pm; NULL for NULL."""
    c = _col(ts)
    return F.concat(F.date_format(c, "d MMM, hh:mm "), F.lower(F.date_format(c, "a")))


def signed_points_text(points: Column | str) -> Column:
    """'+150 pts', '+0 pts', '-5 pts'."""
    p = _col(points)
    return F.concat(F.when(p >= 0, F.lit("+")).otherwise(F.lit("")), p.cast("string"), F.lit(" pts"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
