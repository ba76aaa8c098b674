"""Numeric column expressions: text parsing, exact sums and rounding.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.

Rounding: Spark's ``round`` on a double rounds half away from zero at the
decimal places of the value's shortest decimal form (``round(1.005, 2)`` is
1.01), which is the rule every published figure follows.

Exact sums: a sum of doubles depends on the order in which rows arrive, so a
re-run with another partitioning could change the last bit of a total.  Money
and percentages are therefore summed as decimals at a fixed scale and turned
back into a double once, which makes every total independent of row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A number in text: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Decimal scales for exact sums: cents for money, 12 places for products of
# returns and weights.
MONEY_SCALE = 2
PRODUCT_SCALE = 12
_SUM_PRECISION = 28


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """Text to double after trimming white space; anything else is NULL.

    Blanks, ``n/a``, ``NaN`` and thousands separators (``1,250``) give NULL.
    """
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN (as a pandas feed can deliver it) becomes NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero at ``places`` decimals of the shortest form."""
    return F.round(_col(c), places)


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Order-independent sum: add as DECIMAL(28, scale), return a double.

    NULLs are skipped; the sum of no values is NULL.
    """
    dec = DecimalType(_SUM_PRECISION, scale)
    return F.sum(_col(c).cast(dec)).cast("double")


# Values below this magnitude are counted in units of the last place, which
# then fit a double exactly.
FIXED_POINT_LIMIT = 1e3
# The units are added in two parts, so that a sum holds 10**11 rows or more.
LOW_BITS = 24


def fixed_point_sum(c: Column | str, scale: int = PRODUCT_SCALE) -> Column:
    """Order-independent sum of doubles at ``scale`` places, fast path.

    Each value is rounded to ``scale`` places as an integer count of units
    (``rint(x * 10**scale)``) and the integers are added, which is exact and
    associative, so totals do not depend on row order or partitioning.  It
    avoids the per-row decimal conversion of :func:`exact_sum`; the rare
    values of magnitude ``FIXED_POINT_LIMIT`` or more take the decimal path.
    Rounding at the last place is half-even instead of half-up, which can
    only matter for a value lying exactly on a 10**-(scale+1) tie.
    """
    c = _col(c)
    small = F.abs(c) < F.lit(FIXED_POINT_LIMIT)
    units = F.when(small, F.rint(c * F.lit(10.0**scale)).cast("long"))
    high = F.coalesce(F.sum(F.shiftright(units, LOW_BITS)), F.lit(0))
    low = F.coalesce(F.sum(units.bitwiseAND(F.lit((1 << LOW_BITS) - 1))), F.lit(0))
    large = F.sum(F.when(~small, c.cast(DecimalType(38, scale))))
    whole = DecimalType(38, 0)
    exact_units = (high.cast(DecimalType(19, 0)) * F.lit(1 << LOW_BITS).cast(DecimalType(8, 0)) + low).cast(whole)
    # One correctly rounded division gives the double nearest the exact total.
    from_units = exact_units.cast("double") / F.lit(10.0**scale)
    with_large = (from_units.cast(DecimalType(38, scale)) + large).cast("double")
    return F.when(F.count(c) > 0, F.when(large.isNull(), from_units).otherwise(with_large))


# Amounts below this are added as whole units and a fraction.
AMOUNT_LIMIT = 1e9
AMOUNT_SCALE = 8


def exact_total(c: Column | str) -> Column:
    """Order-independent sum of double amounts, each rounded to 8 places.

    Whole parts and fractions are added as two integers, which is much faster
    than a decimal conversion per row; only amounts of AMOUNT_LIMIT or more take
    that path.  The result is a decimal; NULLs are skipped, and the sum of no
    values is NULL.
    """
    c = _col(c)
    small = F.abs(c) < F.lit(AMOUNT_LIMIT)
    whole = F.sum(F.when(small, F.floor(c)))
    fraction = F.sum(F.when(small, F.rint((c - F.floor(c)) * F.lit(10.0**AMOUNT_SCALE)).cast("long")))
    large = F.sum(F.when(~small, c.cast(DecimalType(28, AMOUNT_SCALE))))
    none = F.lit(0).cast(DecimalType(28, AMOUNT_SCALE))
    unit = F.lit(Decimal(1).scaleb(-AMOUNT_SCALE))
    parts = F.coalesce(whole.cast(DecimalType(28, AMOUNT_SCALE)), none) + F.coalesce(
        fraction.cast(DecimalType(19, 0)) * unit, none
    )
    return F.when(F.count(c) > 0, parts + F.coalesce(large, none))


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``round(part / whole * 100, places)``; NULL when whole is 0 or NULL."""
    return F.round(F.try_divide(_col(part), _col(whole)) * F.lit(100.0), places)
