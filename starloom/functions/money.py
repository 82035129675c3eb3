"""Exact money arithmetic. Unlike double sums, decimal sums do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"


def cents(amount: Column | str) -> Column:
    """Cast the amount to a decimal, rounding half up to two decimal places."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY)


def cents_or_zero(amount: Column | str) -> Column:
    """Like `cents`, but treat a null amount as zero."""
    return cents(F.coalesce(amount, F.lit(0.0)))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, each rounded to cents, as a double; null if there are no amounts."""
    return F.sum(cents(amount)).cast("double")


def sum_quantity(quantity: str) -> Column:
    """Sum integer quantities as decimals, so that erroneously large values cannot cause an overflow."""
    return F.sum(F.col(quantity).cast("decimal(19,0)"))
