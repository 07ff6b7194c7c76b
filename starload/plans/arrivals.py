"""Sales measured against what was known about their product when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, line_amount
from ..operators.latest import current_image
from .product import product_state_periods


def sales_arrivals(lines: DataFrame, store_sales: DataFrame) -> DataFrame:
    """(channel, sale_id, product_id, quantity, unit_price, arrival_batch_id) from current images."""

    def one(df, channel, key, updated, product, qty, price):
        first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("batch_id").alias("arrival_batch_id"))
        cur = current_image(df, key, updated).select(
            F.col(key).alias("sale_id"),
            F.col(product).alias("product_id"),
            F.col(qty).alias("quantity"),
            F.col(price).alias("unit_price"),
        )
        return cur.join(first.withColumnRenamed(key, "sale_id"), "sale_id").withColumn("channel", F.lit(channel))

    return one(
        lines,
        "online",
        "order_line_item_id",
        "order_line_item_updated_at",
        "order_line_item_product_id",
        "order_line_item_quantity",
        "order_line_item_unit_price",
    ).unionByName(
        one(
            store_sales,
            "store",
            "store_sales_id",
            "store_sales_updated_at",
            "store_sales_product_id",
            "store_sales_quantity",
            "store_sales_unit_price",
        )
    )


def late_arriving_products(lines: DataFrame, store_sales: DataFrame, products: DataFrame) -> DataFrame:
    sales = sales_arrivals(lines, store_sales)
    known = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("batch_id").alias("_product_first")
    )
    j = sales.join(known, "product_id", "left")
    status = F.when(F.col("_product_first").isNull(), F.lit("missing")).when(
        F.col("_product_first") > F.col("arrival_batch_id"), F.lit("late")
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .groupBy("arrival_batch_id", "channel", "status")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


def sales_of_discontinued_products(lines: DataFrame, store_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product, folded up to the sale's arrival batch, was flagged discontinued.

    An as-of join: an equi-join on the product id, then the version whose
    batch range [valid_from, valid_to) holds the arrival batch.
    """
    sales = sales_arrivals(lines, store_sales).where(F.col("product_id").isNotNull())
    periods = product_state_periods(products).select(
        "product_id", "valid_from_batch", "valid_to_batch", "product_discontinued"
    ).where(F.col("product_discontinued"))
    j = sales.join(
        periods,
        (sales.product_id == periods.product_id)
        & (periods.valid_from_batch <= sales.arrival_batch_id)
        & (periods.valid_to_batch.isNull() | (sales.arrival_batch_id < periods.valid_to_batch)),
    )
    return j.groupBy(sales.product_id).agg(
        F.count(F.lit(1)).alias("sold_lines"),
        F.sum("quantity").cast("bigint").alias("sold_quantity"),
        F.coalesce(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))), F.lit(0)).cast(MONEY).alias("sold_amount"),
    )
