"""Date expressions that are independent of the session time zone and system locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: str | Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the year, quarter, month, ISO week, English month and day names, and weekend flag of a date column."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "week": F.weekofyear(date_col),
        "day_of_week": F.date_format(date_col, "EEEE"),
        "is_weekend": F.weekday(date_col) >= 5,
    }
