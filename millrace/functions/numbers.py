"""Exact money arithmetic and ratios that handle division by zero."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.functions.columns import ColumnOrName, as_column

_MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; NaN becomes null."""
    amount = as_column(amount)
    return F.coalesce(
        _to_cents_fast(amount), (amount.cast(_MONEY) * 100).cast("bigint")
    )


def to_money(amount: ColumnOrName, result_type: DecimalType = _MONEY) -> Column:
    """Convert an amount to a two-place decimal, rounding half away from zero; NaN becomes null.

    Decimal sums are exact, so they do not depend on the order in which tasks finish.
    """
    amount = as_column(amount)
    fast_path = _to_cents_fast(amount) * F.lit(Decimal("0.01"))
    return F.coalesce(fast_path.cast(result_type), amount.cast(result_type))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly after ``to_money``. Each amount may use the total's full precision."""
    return F.sum(to_money(amount, MONEY_TOTAL)).cast(MONEY_TOTAL)


def is_finite_amount(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite, without converting it with ``to_money``."""
    return F.abs(as_column(value)) < math.inf


def real_number(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None).cast("double"))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform floor division without floating point. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return F.try_divide(
        as_column(part).cast("double") * 100, as_column(total).cast("double")
    )


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName, result_type: DecimalType
) -> Column:
    """Return ``total / count`` rounded once, half away from zero; null if ``count`` is 0.

    This avoids double rounding: Spark first rounds a decimal quotient to its own scale, and
    rounding that again can be off by one in the last place.
    """
    total = as_column(total)
    count = F.nullif(as_column(count), F.lit(0))
    magnitude = floor_divide(
        F.abs(total) * (2 * 10**result_type.scale) + count, count * 2
    )
    unscaled_value = F.when(total < 0, -magnitude).otherwise(magnitude)
    return (unscaled_value * F.lit(Decimal(1).scaleb(-result_type.scale))).cast(
        result_type
    )


def _to_cents_fast(amount: Column) -> Column:
    """Convert to cents when floating-point rounding is safe; otherwise return null.

    Spark casts a double to a decimal via a string, which is slow. That cast is only needed near
    half-cent boundaries and for very large amounts.
    """
    scaled = amount.cast("double") * 100
    rounded = F.rint(scaled)
    return F.when(
        (F.abs(scaled) < 1e13) & (F.abs(scaled - rounded) < 0.49),
        rounded.cast("bigint"),
    )
