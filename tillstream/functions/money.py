"""Exact money arithmetic.

Prices arrive as doubles, sometimes with float noise (``7.550000000002``).
Casting a double to decimal in Spark goes through its shortest decimal text,
so ``2.675`` becomes exactly ``2.675``, not ``2.67499999...``.  Amounts are
rounded half-up to cents once, after summing; only the final figure is turned
back into a double.

No single decimal has room both for sums of large prices and for the 17
digits of a small one.  An amount is therefore two decimals, one for the whole
part of the price and one for its fraction, each multiplied and summed alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prices below 1e18 with 20 fractional digits: all that a double of a thousandth or more can have.
PRICE_TYPE = T.DecimalType(38, 20)
# The same for prices below 1e16, which leaves room to subtract the whole part exactly. Larger doubles have no fraction.
_BROKEN_TYPE = T.DecimalType(36, 20)
_FRACTION_TYPE = T.DecimalType(21, 20)
QUANTITY_TYPE = T.DecimalType(10, 0)
CENTS = 2
# Published cents amounts (per bucket or in total).
CENTS_TYPE = T.DecimalType(38, 2)
#: The two fields of an amount.
PARTS = ("whole", "fraction")


def exact_price(price: Column) -> Column:
    """The price as a decimal of its shortest decimal form.

    A price that is not a number counts as missing. One too large for the
    type stops the job with an error that names it, for dropping it would make
    every sum above it wrong.
    """
    exact = price.try_cast(PRICE_TYPE)
    too_large = F.raise_error(F.concat(F.lit("unit_price is too large to be summed exactly: "), price.cast("string")))
    missing = price.isNull() | F.isnan(price)
    return F.when(missing | exact.isNotNull(), exact).otherwise(too_large.cast(PRICE_TYPE))


def exact_amount(quantity: Column, price: Column, sign: int | Column = 1) -> Column:
    """Quantity times price as a struct of two exact decimals, null if either is; negative for a ``sign`` of -1.

    The price is split at the next lower whole number, by subtraction: a
    remainder of decimals takes many times as long.
    """
    exact, broken = exact_price(price), price.try_cast(_BROKEN_TYPE)
    fraction = F.coalesce(broken - F.floor(broken), F.lit(0)).cast(_FRACTION_TYPE)
    whole = F.floor(exact).cast(T.DecimalType(18, 0))
    signed = quantity.cast(QUANTITY_TYPE) * F.lit(sign).cast(T.DecimalType(1, 0))
    times = lambda part: (signed.cast(QUANTITY_TYPE) * part)
    return F.when(quantity.isNotNull() & exact.isNotNull(), F.struct(times(whole).alias("whole"), times(fraction).alias("fraction")))


def in_cents(whole: Column, fraction: Column) -> Column:
    """The sum of both parts, rounded half-up to cents (``2.675`` gives ``2.68``, ``-2.675`` gives ``-2.68``)."""
    cent = F.lit("0.01").cast(T.DecimalType(3, 2))
    below = whole.cast(T.DecimalType(38, 0)) + F.floor(fraction, F.lit(CENTS))
    rest, half = F.pmod(fraction, cent), F.lit("0.005").cast(T.DecimalType(4, 3))
    up = (rest > half) | ((rest == half) & (below >= 0))
    return (below + F.when(up, cent).otherwise(F.lit(0).cast(T.DecimalType(3, 2)))).cast(CENTS_TYPE)


def total_cents(amount: Column) -> Column:
    """The exact sum of a column of amounts, rounded half-up to cents; null if there is none."""
    return in_cents(*(F.sum(amount[part]) for part in PARTS))


def total_double(amount: Column) -> Column:
    """The same as a double."""
    return total_cents(amount).cast(T.DoubleType())


def line_revenue(quantity: Column, price: Column) -> Column:
    """Revenue of one line, half-up to cents, as a double; null if either input is."""
    amount = exact_amount(quantity, price)
    return in_cents(amount["whole"], amount["fraction"]).cast(T.DoubleType())


def format_currency(amount: Column) -> Column:
    """``$`` plus the amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(amount.cast(CENTS_TYPE), CENTS))
