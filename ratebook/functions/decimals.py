"""Exact decimal arithmetic for rates.

Rates are stored as ``decimal(27,18)``. Spark types ``1 / rate`` as
``decimal(38,19)`` (rounded once at 19 places), so casting that to 18 places
rounds twice and is wrong in the last digit for roughly one value in twenty.
Averages have the same problem. Means here work on integer "units" of 1e-18
with exact remainders and round once, half away from zero; reciprocals keep
Spark's 19-place quotient and settle the one ambiguous case (a quotient ending
in 5) with an exact remainder test. Everything is built-in (code-generated)
expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(27,18)"
SCALE = 18

_UNITS_PER_ONE = Decimal(10) ** SCALE          # 1e18: units in 1.0
_UNIT = Decimal("1E-18")


def to_units(value: Column) -> Column:
    """A decimal with at most 18 places as an exact integer count of 1e-18."""
    return (value * F.lit(_UNITS_PER_ONE)).cast("decimal(38,0)")


def _round_half_up_div(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) for integers, numerator >= 0, denominator > 0."""
    remainder = numerator % denominator
    quotient = ((numerator - remainder) / denominator).cast("decimal(38,0)")
    bump = F.when(remainder * 2 >= denominator, F.lit(1)).otherwise(F.lit(0))
    return quotient + bump


def from_units(units: Column) -> Column:
    """Exact inverse of :func:`to_units` for non-negative units, as ``decimal(27,18)``."""
    fraction = (units % F.lit(_UNITS_PER_ONE)).cast("decimal(18,0)")
    whole = ((units - fraction) / F.lit(_UNITS_PER_ONE)).cast("decimal(19,0)")
    return (whole + fraction * F.lit(_UNIT)).cast(RATE_TYPE)


def _signed(magnitude: Column, negative: Column) -> Column:
    return F.when(negative, -magnitude).otherwise(magnitude).cast(RATE_TYPE)


def reciprocal(rate: Column) -> Column:
    """``1 / rate`` rounded half up (away from zero) to 18 places; NULL stays NULL.

    Spark's own division gives the quotient q correctly rounded to 19 places;
    rounding q to 18 places (r) is right unless q ends in a 5, where the true
    quotient may lie just below the half-way point. Only those values (about
    one in ten) take the exact path: with integer units Q of q and U of the
    rate, the true quotient reaches the half-way point exactly when
    Q <= floor(1e37 / U); otherwise the answer is r - 1e-18. A zero rate fails
    the job (whatever the session's ANSI setting), as it has no reciprocal.
    """
    magnitude = F.abs(rate)
    q19 = F.lit(Decimal(1)) / magnitude                      # decimal(38,19), half up
    r18 = q19.cast(RATE_TYPE)
    ambiguous = (q19.cast("decimal(30,19)") - r18.cast("decimal(30,19)")) \
        == F.lit(Decimal("-5E-19"))
    q_units = (q19 * F.lit(Decimal(10) ** 19)).cast("decimal(38,0)")
    units = to_units(magnitude)
    ten_37 = F.lit(Decimal(10) ** 37)
    reaches_half = q_units <= ((ten_37 - ten_37 % units) / units)
    exact = F.when(reaches_half, r18).otherwise((r18 - F.lit(_UNIT)).cast(RATE_TYPE))
    rounded = F.when(ambiguous, exact).otherwise(r18)
    return (F.when(rate.isNull(), F.lit(None).cast(RATE_TYPE))
            .when(rate == 0, F.raise_error(F.lit("zero rate has no reciprocal")).cast(RATE_TYPE))
            .otherwise(_signed(rounded, rate < 0)))


def quotient(a: Column, b: Column) -> Column:
    """``a / b`` for positive rates, rounded half up to 18 places.

    A long division on whole units of 1e-18, nine places at a time.
    """
    divisor = to_units(b)
    whole, rest = _divided(to_units(a), divisor)
    billion = F.lit(Decimal(10) ** 9)
    high, rest = _divided((rest * billion).cast("decimal(38,0)"), divisor)
    low = _round_half_up_div((rest * billion).cast("decimal(38,0)"), divisor)
    places = (high * billion + low).cast("decimal(28,0)")
    return from_units((whole * F.lit(_UNITS_PER_ONE) + places).cast("decimal(38,0)"))


def _divided(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Whole quotient and remainder of integers of zero or more."""
    remainder = numerator % denominator
    return ((numerator - remainder) / denominator).cast("decimal(38,0)"), remainder


def share(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` for an amount with two places and whole numbers, rounded to two
    places, halves away from zero.

    Usual amounts are divided as long integers, which is many times faster than as decimals.
    """
    cents = (F.abs(amount) * 100).cast("decimal(20,0)")
    exact = _round_half_up_div((cents * part.cast("decimal(10,0)")).cast("decimal(38,0)"),
                               whole.cast("decimal(38,0)"))
    # Twice the product stays below 2e18, so it fits.
    fits = (F.abs(amount) < 10 ** 9) & (F.greatest(part, whole) < 10 ** 7)
    twice = whole.cast("long") * 2
    fast = F.call_function("div", cents.cast("long") * part * 2 + whole, twice)
    rounded = F.when(fits, fast.cast("decimal(38,0)")).otherwise(exact)
    money = (rounded.cast("decimal(26,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)")
    return F.when(amount < 0, -money).otherwise(money)


def in_currency(amount: Column, rate: Column) -> Column:
    """``amount * rate`` for an amount with two places, rounded once to two places, halves away
    from zero.

    The full product has too many digits for one decimal, so the rate's fraction goes apart.
    """
    fraction = (rate % 1).cast("decimal(18,18)")
    whole = (rate - rate % 1).cast("decimal(9,0)")
    return (amount * whole + F.round(amount * fraction, 2)).cast("decimal(38,2)")


def exact_product(a: Column, b: Column) -> tuple[Column, Column]:
    """``a * b`` for rates of zero or more, in whole units of 1e-18 and the remaining part.

    The product has up to 36 places, more than a decimal holds beside its whole digits, so
    both factors are split into a high and a low part of nine digits. The second result is
    the rest in units of 1e-36, at least 0 and under 1e18.
    """
    billion = F.lit(Decimal(10) ** 9)

    def split(value: Column) -> tuple[Column, Column]:
        units = to_units(value)
        low = (units % billion).cast("decimal(9,0)")
        return ((units - low) / billion).cast("decimal(18,0)"), low

    (a_high, a_low), (b_high, b_low) = split(a), split(b)
    lower = ((a_high * b_low + a_low * b_high) * billion + a_low * b_low).cast("decimal(38,0)")
    rest = lower % F.lit(_UNITS_PER_ONE)
    carried = ((lower - rest) / F.lit(_UNITS_PER_ONE)).cast("decimal(20,0)")
    return (a_high * b_high + carried).cast("decimal(38,0)"), rest


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to 18 places.

    ``total`` is an exact decimal sum with at most 18 places and ``count`` the
    number of non-null values behind it; a zero count gives NULL.
    """
    units = to_units(F.abs(total))
    magnitude = from_units(_round_half_up_div(units, count.cast("decimal(38,0)")))
    return F.when((count == 0) | total.isNull(), F.lit(None).cast(RATE_TYPE)).otherwise(
        _signed(magnitude, total < 0))


def mean_over(rate: Column) -> tuple[Column, Column]:
    """Aggregate expressions (exact sum, non-null count) for :func:`exact_mean`."""
    return F.sum(rate.cast("decimal(38,18)")), F.count(rate)
