"""Reports over web orders: cancellations, baskets, repeat buyers, product pairs, value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.money import line_amount
from .sales import LINE_COLUMNS, ORDER_COLUMNS, current_lines, current_orders


def cancelled_order_rate(orders: DataFrame) -> DataFrame:
    o = current_orders(orders, ["order_execution_time", "order_cancelled"]).where(F.col("order_execution_time").isNotNull())
    return (
        o.groupBy(month_of(F.col("order_execution_time")).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("order_cancelled"), 1)).alias("cancelled_orders"))
        .withColumn("cancel_rate", F.col("cancelled_orders") / F.col("orders"))
    )


def counted_orders(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current orders that count (not cancelled, dated, with a current line) and their current lines."""
    o = current_orders(orders, ORDER_COLUMNS).where(
        ~F.coalesce(F.col("order_cancelled"), F.lit(False)) & F.col("order_execution_time").isNotNull()
    ).select("order_id", F.col("order_execution_time"), F.col("customer_id"))
    li = current_lines(lines, LINE_COLUMNS).join(o.select("order_id"), "order_id", "left_semi")
    o = o.join(li.select("order_id").distinct(), "order_id", "left_semi")
    return o, li


def basket_size_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o, li = counted_orders(orders, lines)
    per_order = li.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("order_line_item_quantity").alias("_units")
    )
    return (
        o.join(per_order, "order_id")
        .groupBy(month_of(F.col("order_execution_time")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum("_lines") / F.count(F.lit(1))).alias("avg_lines"),
            (F.coalesce(F.sum("_units"), F.lit(0)) / F.count(F.lit(1))).alias("avg_units"),
            F.max("_lines").alias("max_lines"),
        )
    )


def repeat_purchase_customers(orders: DataFrame) -> DataFrame:
    o = current_orders(orders, ORDER_COLUMNS).where(
        F.col("customer_id").isNotNull()
        & F.col("order_execution_time").isNotNull()
        & ~F.coalesce(F.col("order_cancelled"), F.lit(False))
    )
    return (
        o.groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct(month_of(F.col("order_execution_time"))).alias("active_months"),
            F.min(F.to_date("order_execution_time")).alias("first_order_date"),
            F.max(F.to_date("order_execution_time")).alias("last_order_date"),
        )
        .where(F.col("active_months") >= 2)
    )


def product_pair_affinity(orders: DataFrame, lines: DataFrame, top: int = 100, probe: int = 64) -> DataFrame:
    """The ``top`` product pairs bought together in the most counted orders.

    Pairs are only formed among products frequent enough to reach the top:
    a pair's order count never exceeds either product's, so once ``top``
    pairs with at least L orders are known (from the ``probe`` most ordered
    products), products in fewer than L orders are dropped before pairing.
    """
    o, li = counted_orders(orders, lines)
    items = li.where(F.col("order_line_item_product_id").isNotNull()).select(
        "order_id", F.col("order_line_item_product_id").alias("p")
    ).distinct()
    per_product = items.groupBy("p").agg(F.count(F.lit(1)).alias("n"))

    def pairs(of: DataFrame) -> DataFrame:
        a = of.select("order_id", F.col("p").alias("product_a"))
        b = of.select("order_id", F.col("p").alias("product_b"))
        return (
            a.join(b, "order_id")
            .where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders"))
        )

    leaders = per_product.orderBy(F.desc("n"), "p").limit(probe).select("p")
    probe_counts = pairs(items.join(F.broadcast(leaders), "p", "left_semi"))
    bound = (
        probe_counts.select("orders")
        .orderBy(F.desc("orders"))
        .limit(top)
        .agg(F.count(F.lit(1)).alias("k"), F.min("orders").alias("low"))
        .first()
    )
    floor = int(bound["low"]) if bound is not None and bound["k"] >= top else 1
    frequent = per_product.where(F.col("n") >= floor).select("p")
    counted = pairs(items.join(frequent, "p", "left_semi"))
    w = Window.orderBy(F.desc("orders"), "product_a", "product_b")
    ranked = counted.orderBy(F.desc("orders"), "product_a", "product_b").limit(top)
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product_a", "product_b", "orders")


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    o, li = counted_orders(orders, lines)
    values = (
        li.groupBy("order_id")
        .agg(F.sum(line_amount(F.col("order_line_item_quantity"), F.col("order_line_item_unit_price"))).alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    per = o.join(values, "order_id").withColumn("value", F.col("_v").cast("double"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        per.groupBy(month_of(F.col("order_execution_time")).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
