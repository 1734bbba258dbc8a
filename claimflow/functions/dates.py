"""Strict date parsing and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(c: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string; anything else (other layouts, impossible
    calendar dates such as 2025-02-30, blanks) becomes NULL instead of failing."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(c.cast("date"), "month")


def whole_months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (negative if reversed)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
