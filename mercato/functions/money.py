"""Exact money arithmetic in whole cents.

Prices arrive as doubles carrying two decimals.  Sums of doubles depend on the
order in which partitions are combined, so every amount is turned into whole
cents (a ``long``) before it is added up; the per-row conversion goes through
``DECIMAL(18, 2)``, the exact decimal the double stands for.  Long sums are
exact and cheap; under ANSI mode an overflow (beyond 92 quadrillion in one
group) fails the job instead of wrapping.  Means and ratios are rounded half
away from zero by integer division on ``DECIMAL(38, 0)``, so no intermediate
rounding can shift a result by a cent; amounts become doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# One amount: up to 16 integer digits and two decimals.
MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """A two-decimal money double as whole cents (``long``); NULL stays NULL."""
    return (_col(amount).cast(MONEY) * 100).cast("long")


def line_cents(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """``quantity * price`` in whole cents; NULL when either side is NULL."""
    return _col(quantity).cast("long") * cents(price)


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """``quantity * price`` as a double computed exactly in cents."""
    return to_money(line_cents(quantity, price))


def to_money(cents_column: Column | str) -> Column:
    """Whole cents back to a money double."""
    return _col(cents_column).cast("double") / 100


def round_div(numerator: Column | str, denominator: Column | str) -> Column:
    """The integer nearest to ``numerator / denominator``, halves away from zero, as double.

    Both sides are integers.  NULL when either is NULL or the denominator is 0.
    """
    num = _col(numerator).cast(_WIDE)
    den = _col(denominator).cast(_WIDE)
    magnitude = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return F.when(den != 0, F.signum(num) * F.signum(den) * magnitude.cast("double") + 0.0)  # no -0.0


def rounded_quotient(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` of two integers, rounded half away from zero to ``scale`` decimals."""
    unit = 10**scale
    return round_div(_col(numerator).cast(_WIDE) * unit, denominator) / unit


def mean_money(total_cents: Column | str, count: Column | str) -> Column:
    """Mean of ``count`` amounts whose exact total is ``total_cents``, rounded to the cent."""
    return round_div(total_cents, count) / 100
