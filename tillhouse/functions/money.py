"""Rounding and aggregation of monetary amounts.

Amounts are stored as doubles rounded to whole cents, but summed as integers. Totals are therefore exact and
independent of partitioning and task completion order. An amount passed as a string is a column name or a SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A power of two, so splitting a double into blocks and a remainder is lossless.
_BLOCK_EUR = 2**24


def round_to_cents(amount: Column) -> Column:
    """Round a double to cents: multiply by 100, round half to even, then divide by 100.

    `round` and `bround` use the double's decimal string representation and give a different result for about
    1% of sales.
    """
    return F.rint(amount * 100) / 100


def exact_sum(amount: str) -> Column:
    """Return the exact sum as a decimal, or null if there are no non-null amounts.

    Casting every row to decimal would dominate the runtime of most reports, and summing cents alone can overflow
    64 bits on a mistyped sale. Whole blocks of euros and the remaining cents are therefore summed separately.
    """
    blocks = f"bigint(({amount}) / {_BLOCK_EUR}D)"
    cents = f"bigint(rint((({amount}) - {blocks} * {_BLOCK_EUR}D) * 100))"
    return F.expr(
        f"cast(sum({blocks}) AS decimal(19,0)) * {_BLOCK_EUR} + cast(sum({cents}) AS decimal(19,0)) * 0.01"
    )


def as_eur(total: str | Column) -> Column:
    """Cast a decimal total to double for output, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast("double")


def sum_eur(amount: str) -> Column:
    """Return the exact sum as a double, or 0 if there are no non-null amounts."""
    return as_eur(exact_sum(amount))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    operands = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))


def mean_eur(amount: str) -> Column:
    """Return the mean of the non-null amounts, computed from their exact sum."""
    return safe_divide(exact_sum(amount), F.count(amount))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient to two decimals, half away from zero. Return null if the denominator is 0.

    The numerator is an integer or a monetary amount, and the denominator is a count. Using the remainder
    avoids the double rounding that rounding a decimal quotient would introduce.
    """
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    shifted = F.abs(numerator).cast("decimal(31,2)") * 200 + divisor
    hundredths = (shifted - shifted % (divisor * 2)) / (divisor * 2)
    return F.when(numerator < 0, -hundredths).otherwise(hundredths).cast("double") / 100
