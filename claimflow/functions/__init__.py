"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from claimflow.functions.dates import iso_date, month_start, whole_months_between
from claimflow.functions.hashing import double_text, md5_mod, record_hash
from claimflow.functions.money import (
    cents,
    div_half_up,
    mean_money,
    money,
    money_diff,
    sum_money,
)
from claimflow.functions.text import blank_or_null, title_words, upper_trim

__all__ = [
    "blank_or_null",
    "cents",
    "div_half_up",
    "double_text",
    "iso_date",
    "md5_mod",
    "mean_money",
    "money",
    "money_diff",
    "month_start",
    "record_hash",
    "sum_money",
    "title_words",
    "upper_trim",
    "whole_months_between",
]
