"""The date dimension covering every sale date of both channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_key


def sale_dates(orders: DataFrame, store_sales: DataFrame) -> DataFrame:
    return (
        orders.select(F.to_date("order_execution_time").alias("d"))
        .unionByName(store_sales.select(F.col("store_sales_transaction_date").alias("d")))
        .where(F.col("d").isNotNull())
    )


def date_dimension(dates: DataFrame) -> DataFrame:
    """One row per calendar day from the earliest to the latest date, inclusive.

    The range is a single aggregate row; ``sequence`` expands it into at most
    one row per calendar day, a size set by the calendar, not the data.
    """
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")).select(*_calendar_columns())


def date_versions(orders: DataFrame, store_sales: DataFrame) -> DataFrame:
    """The calendar's days with the batch whose sale dates first reach them, as ``batch_id``."""
    parts = [orders.select("batch_id", F.to_date("order_execution_time").alias("d")), store_sales.select("batch_id", F.col("store_sales_transaction_date").alias("d"))]
    spans = parts[0].unionByName(parts[1]).where("d IS NOT NULL").groupBy("batch_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    # One row per batch from here on.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.select("batch_id", F.min("lo").over(upto).alias("lo"), F.max("hi").over(upto).alias("hi"))
    days = spans.select("batch_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    return days.groupBy("calendar_date").agg(F.min("batch_id").alias("batch_id")).select("batch_id", *_calendar_columns())


def _calendar_columns() -> list[Column]:
    d = F.col("calendar_date")
    dow = F.expr("extract(DAYOFWEEK_ISO FROM calendar_date)").cast("int")
    return [
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("iso_day_of_week"),
        F.weekofyear(d).alias("iso_week"),
        F.expr("extract(YEAROFWEEK FROM calendar_date)").cast("int").alias("iso_year"),
        (dow >= 6).alias("is_weekend"),
    ]
