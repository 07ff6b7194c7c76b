"""Calendar helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch n is the day BATCH_EPOCH + (n - 1).
BATCH_EPOCH = "2024-03-01"


def month_of(c: Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")


def date_key(c: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_of_key(k: Column) -> Column:
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_of_key(k: Column) -> Column:
    return F.format_string("%04d-%02d", (k / 10000).cast("int"), ((k / 100) % 100).cast("int"))


def batch_day(batch: Column) -> Column:
    return F.date_add(F.lit(BATCH_EPOCH).cast("date"), (batch - 1).cast("int"))
