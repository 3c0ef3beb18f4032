"""Text rules for free-form categorical fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four weather conditions a feed is meant to carry, in their canonical spelling.
WEATHER_CONDITIONS = ("Sunny", "Cloudy", "Rain", "Snow")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text without leading or trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def fold(c: Column | str) -> Column:
    """Case-folded text with surrounding white space removed (null stays null)."""
    return F.lower(strip_space(c))


def normalize_condition(raw: Column | str) -> Column:
    """One of the four known conditions, ignoring case and surrounding space.

    Any other non-null text (empty text included) is ``Other``; null stays null.
    """
    folded = fold(raw)
    out = F.when(_col(raw).isNull(), F.lit(None).cast("string"))
    for name in WEATHER_CONDITIONS:
        out = out.when(folded == name.lower(), F.lit(name))
    return out.otherwise(F.lit("Other"))
