"""Which order lines the warehouses' shipments have filled, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sales import LINE_COLUMNS, ORDER_COLUMNS, current_lines, current_orders

BUYER = ["customer_id", "product_id"]


def match_shipments(orders: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Every open or filled order line with the units shipped for it.

    Shipments fill the oldest lines of their customer and product that were ordered by then; units left over are lost.
    With S units shipped and L ordered up to each shipment, the units filled are S plus the least L - S so far,
    if that is negative.  So running sums and minima give all of it, without a loop over shipments.
    """
    o = current_orders(orders, ORDER_COLUMNS).where("customer_id IS NOT NULL AND order_execution_time IS NOT NULL AND NOT coalesce(order_cancelled, false)")
    wanted = current_lines(lines, LINE_COLUMNS).where("order_line_item_product_id IS NOT NULL AND order_line_item_quantity >= 1").join(o, "order_id")
    wanted = wanted.select(
        "order_line_item_id",
        "order_id",
        "customer_id",
        F.col("order_line_item_product_id").alias("product_id"),
        F.col("order_execution_time").alias("at"),
        F.col("order_line_item_quantity").alias("quantity"),
    )
    sent = events.where("inventory_event_type = 'shipment' AND inventory_quantity >= 1 AND inventory_inserted_at IS NOT NULL").select(
        F.col("inventory_ship_customer_id").alias("customer_id"),
        F.col("inventory_product_id").alias("product_id"),
        F.col("inventory_inserted_at").alias("at"),
        F.col("inventory_quantity").alias("sent"),
    )
    sent = sent.where("customer_id IS NOT NULL AND product_id IS NOT NULL").join(wanted.select(*BUYER).distinct(), BUYER, "left_semi")

    # Lines come before shipments of the same moment, which may fill them.
    in_time = Window.partitionBy(*BUYER).orderBy("at", F.col("sent").isNotNull(), "order_line_item_id", "sent")
    upto = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = wanted.unionByName(sent, allowMissingColumns=True)
    zero = F.lit(0)
    both = both.withColumns({"ordered": F.coalesce(F.sum("quantity").over(upto), zero), "shipped": F.coalesce(F.sum("sent").over(upto), zero)})
    lost = F.min(F.when(F.col("sent").isNotNull(), F.col("ordered") - F.col("shipped"))).over(upto)
    # A line is complete once as many units are filled as were ordered up to and with it.
    both = both.withColumn("units", F.when(F.col("sent").isNull(), F.col("ordered")).otherwise(F.col("shipped") + F.least(lost, zero)))
    by_units = Window.partitionBy(*BUYER).orderBy("units", F.col("sent").isNotNull())
    later = by_units.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.max(F.when(F.col("sent").isNotNull(), F.col("units"))).over(Window.partitionBy(*BUYER)), zero)
    both = both.withColumns({"completed_at": F.min(F.when(F.col("sent").isNotNull(), F.col("at"))).over(later), "filled": filled})
    own = F.greatest(zero, F.least(F.col("quantity"), F.col("filled") - F.col("ordered") + F.col("quantity")))
    return both.where("sent IS NULL").select(
        "order_line_item_id", "order_id", *BUYER, F.col("at").alias("ordered_at"), "quantity", own.cast("bigint").alias("shipped_quantity"), "completed_at"
    )
