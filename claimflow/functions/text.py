"""Text normalisation used when conforming raw dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_trim(c: Column) -> Column:
    """Trim spaces and upper-case (states, statuses)."""
    return F.upper(F.trim(c))


def title_words(c: Column) -> Column:
    """Trim spaces, capitalise each space-separated word and lower-case the rest.

    Spark's ``initcap`` splits words on spaces only, so ``ob/gyn`` becomes
    ``Ob/gyn``; that is the intended behaviour for cities and specialties.
    """
    return F.initcap(F.trim(c))


def blank_or_null(c: Column) -> Column:
    """True when a value is NULL or empty after trimming spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))
