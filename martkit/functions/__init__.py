"""Column expressions shared by the marts and queries."""

from martkit.functions.columns import (
    flag_or_false,
    indicator,
    month_start,
    normalize_name,
    quarter_name,
    tier_of,
    year_quarter,
)

__all__ = [
    "flag_or_false",
    "indicator",
    "month_start",
    "normalize_name",
    "quarter_name",
    "tier_of",
    "year_quarter",
]
