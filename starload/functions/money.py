"""Money as exact decimals: amounts are rounded half up to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(value: Column) -> Column:
    """A double rounded half up to cents."""
    return F.round(value.cast("decimal(30,10)"), 2).cast(MONEY)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit price, exact, rounded to cents; NULL if either is NULL."""
    return F.round(quantity.cast("decimal(20,0)") * unit_price.cast("decimal(30,10)"), 2).cast(MONEY)
