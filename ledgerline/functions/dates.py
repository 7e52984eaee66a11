"""Validation and parsing of booking dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, '-', a one- or two-digit month, '-', then a one- or two-digit day or a
# space followed by one digit.  Nothing may come before or after (\z: no final newline).
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [0-9])\z"


def parse_date_text(text: Column) -> Column:
    """The calendar date a ``YYYY-M-D`` text names, or null when it names none.

    ``2024-1-5`` and ``2024-01- 5`` give 2024-01-05; impossible dates such as ``2023-02-30``,
    the year 0000, other layouts, outer white space and appended times give null.
    """
    shaped = text.rlike(DATE_TEXT_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    compact = F.regexp_replace(text, " ", "")
    return F.when(shaped, F.call_function("try_to_date", compact, F.lit("yyyy-M-d")))


def calendar_parts(date_id: Column) -> dict[str, Column]:
    """The date dimension's columns for a date: text, parts and English names."""
    return {
        "full_date": F.date_format(date_id, "yyyy-MM-dd"),
        "day": F.dayofmonth(date_id),
        "month": F.month(date_id),
        "month_name": F.date_format(date_id, "MMM"),
        "quarter": F.quarter(date_id),
        "year": F.year(date_id),
        "day_of_week": F.date_format(date_id, "EEEE"),
    }


def month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with the month zero-padded."""
    return F.format_string("%04d-%02d", year, month)
