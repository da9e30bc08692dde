"""Strict parsers for string columns in raw exports. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by export tools. Matched exactly, without trimming.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dates outside this range are sentinel values such as 9999-12-31, not real sale dates.
FIRST_VALID_DATE = "1677-09-22"
LAST_VALID_DATE = "2262-04-11"

NUMBER_LIMIT = 1_000_000_000
WHITE_SPACE = " \t\r\n"

_NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TRUE = rf"(?i)\A[{WHITE_SPACE}]*true[{WHITE_SPACE}]*\z"
_NA_LIST = ", ".join(f"'{token}'" for token in NA_TOKENS)


def na_to_null_sql(col_name: str) -> str:
    """Return a `selectExpr` expression that replaces NA tokens with null, preserving the column name."""
    return f"CASE WHEN {col_name} NOT IN ({_NA_LIST}) THEN {col_name} END AS {col_name}"


def number(col_name: str) -> Column:
    """Parse a decimal number such as ` 7 ` or `1e1` as a double, if its absolute value is below one billion.

    A cast alone would also accept `2d`, `inf` and hexadecimal notation. The regex is checked first because a
    failed cast is far more expensive than a successful one.
    """
    cast_sql = f"try_cast({col_name} AS double)"
    return _if_matching(
        col_name, _NUMBER, f"if(abs({cast_sql}) < {NUMBER_LIMIT}, {cast_sql}, NULL)"
    )


def parse_integer(col_name: str) -> Column:
    """Parse the column as a number and truncate it towards zero."""
    return number(col_name).cast("int")


def parse_date(col_name: str) -> Column:
    """Parse a strict year-month-day date within the valid range. Zero padding is optional."""
    cast_sql = f"try_cast({col_name} AS date)"
    return _if_matching(
        col_name,
        _DATE,
        f"if({cast_sql} BETWEEN '{FIRST_VALID_DATE}' AND '{LAST_VALID_DATE}', {cast_sql}, NULL)",
    )


def parse_boolean(col_name: str) -> Column:
    """Return whether the value is `true`, ignoring case and surrounding whitespace. Never returns null."""
    return F.expr(f"coalesce({col_name} RLIKE r'{_TRUE}', false)")


def _if_matching(col_name: str, pattern: str, value_sql: str) -> Column:
    return F.expr(f"if({col_name} RLIKE r'{pattern}', {value_sql}, NULL)")
