"""Column expressions: month buckets, labels, flags, tiers and name keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opportunity tiers by score: 3 or 4 is High, 2 is Medium, 0 or 1 is Low.
TIER_HIGH, TIER_MEDIUM, TIER_LOW = "High", "Medium", "Low"

# Leading/trailing and inner white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_name(quarter: str | Column) -> Column:
    """Label such as ``Q-4``; null when the quarter is null."""
    return F.concat(F.lit("Q-"), _col(quarter).cast("string"))


def year_quarter(year: str | Column, quarter: str | Column) -> Column:
    """Label such as ``2023-Q4``; null when either part is null."""
    return F.concat(_col(year).cast("string"), F.lit("-Q"), _col(quarter).cast("string"))


def flag_or_false(flag: str | Column) -> Column:
    """An unknown (null) flag reads as false."""
    return F.coalesce(_col(flag), F.lit(False))


def indicator(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def tier_of(score: str | Column) -> Column:
    """Opportunity tier of a 0 to 4 score."""
    s = _col(score)
    return F.when(s >= 3, TIER_HIGH).when(s == 2, TIER_MEDIUM).otherwise(TIER_LOW)


def normalize_name(name: str | Column, collapse_inner: bool = False) -> Column:
    """Name key: surrounding white space removed, lower-cased by Unicode rules.

    With ``collapse_inner`` each inner run of white space (line breaks
    included) also becomes one space.
    """
    c = F.regexp_replace(_col(name), _EDGE_SPACE, "")
    if collapse_inner:
        c = F.regexp_replace(c, _INNER_SPACE, " ")
    return F.lower(c)
