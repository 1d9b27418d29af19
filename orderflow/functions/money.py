"""Money: doubles while it is in flight, ``decimal(10,2)`` at rest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_TYPE = "decimal(10,2)"
STORED_LIMIT = 1e8


def order_value() -> Column:
    """Return an order's quantity times unit price, or null if either is null."""
    return F.col("quantity") * F.col("price")


def is_finite(amount: Column | str) -> Column:
    """Check whether an amount is finite. NaN is not, as Spark orders it above infinity. Null input returns null."""
    return F.abs(amount) < float("inf")


def finite_or_null(amount: Column) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return F.when(is_finite(amount), amount)


def round_to_cents(amount: Column | str) -> Column:
    """Round to the nearest cent, with ties rounded away from zero."""
    return F.round(amount, 2)


def to_stored_decimal(amount: Column) -> Column:
    """Cast to the decimal storage type, returning null on overflow or non-finite input."""
    return amount.try_cast(STORED_TYPE)


def money_sum(amount: Column) -> Column:
    """Sum amounts so that the result, to the cent, is independent of row order.

    A plain sum of doubles loses cent precision once the running total is very large. Integer parts
    add exactly, so they are summed separately from the fractional parts, whose total stays small.
    As with ``sum``, nulls are ignored and NaN propagates.
    """
    integer_part = F.rint(amount)
    return F.sum(integer_part) + F.sum(F.nanvl(amount - integer_part, F.lit(0.0)))


def total(amount: Column) -> Column:
    """Sum amounts and round to cents. Returns null if all amounts are null, and NaN if any is NaN."""
    return round_to_cents(money_sum(amount))


def finite_total(amount: Column) -> Column:
    """Sum the finite amounts and round to cents. Returns 0 if there are none."""
    return F.coalesce(total(finite_or_null(amount)), F.lit(0.0))
