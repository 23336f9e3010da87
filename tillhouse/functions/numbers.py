"""Exact arithmetic for money and rates. Operands may be columns, column names or integers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, rint, try_divide, zeroifnull
from pyspark.sql.types import DecimalType

from tillhouse.functions.columns import as_column

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)
SETTING = DecimalType(13, 3)
COORDINATE = DecimalType(10, 7)
ONE_DECIMAL = DecimalType(18, 1)
WHOLE_NUMBER = DecimalType(18, 0)

Operand = Column | str | int


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer part of ``dividend / divisor`` without converting to double."""
    return call_function("div", as_column(dividend), as_column(divisor))


def divide_half_up(
    dividend: Operand, divisor: Operand, result_type: DecimalType
) -> Column:
    """Return ``dividend / divisor`` rounded half-up exactly once, or null if the divisor is zero.

    Decimal division first rounds to an intermediate scale, which can cause double-rounding errors.
    Truncating to one digit beyond the target scale avoids this.
    """
    scale = result_type.scale + 1
    divisor = as_column(divisor)
    truncated = F.when(
        divisor != 0, integer_divide(as_column(dividend) * 10**scale, divisor)
    )
    return (truncated * Decimal(1).scaleb(-scale)).cast(result_type)


def divide_or_zero(
    dividend: Operand, divisor: Operand, result_type: DecimalType
) -> Column:
    """Like ``divide_half_up``, but return zero instead of null, e.g. for a mean or rate over no rows."""
    return zeroifnull(divide_half_up(dividend, divisor, result_type))


def ratio(dividend: Operand, divisor: Operand) -> Column:
    """Return ``dividend / divisor`` as an unrounded double, or null if the divisor is zero.

    Both operands are scaled to integers first, so equal fractions produce identical doubles.
    """
    return try_divide(
        *((as_column(operand) * 1000).cast("double") for operand in (dividend, divisor))
    )


def percent(part: Operand, total: Operand) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return ratio(as_column(part) * 100, total)


def percent_of_positive(part: Operand, total: Operand) -> Column:
    """Like ``percent``, but return zero unless ``total`` is positive."""
    return F.when(as_column(total) > 0, percent(part, total)).otherwise(0.0)


def percent_change(current: Operand, baseline: Operand) -> Column:
    """Return the percentage change from ``baseline`` to ``current``, or null if ``baseline`` is zero."""
    return percent(as_column(current) - as_column(baseline), baseline)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` rounded to the nearest integer, with ties rounded to even."""
    return rint(try_divide(dividend.cast("double"), divisor)).cast("bigint")


def sum_or_zero(amount: Column | str, when: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``when``, returning zero if there are none."""
    return zeroifnull(
        F.sum(amount if when is None else F.when(when, as_column(amount)))
    )


def money_sum(amount: Column | str, when: Column | None = None) -> Column:
    """Return ``sum_or_zero`` rounded to cents."""
    return sum_or_zero(amount, when).cast(MONEY_SUM)
