"""The sales fact across both channels, and the reports over it.

One fact row per current order line (channel ``online``) and per current
store sale (``store``).  Dimension keys that cannot be resolved are -1.

Join order keeps the big tables to one shuffle each: orders are resolved to
customers first, then each line meets its order once; the product and store
lookups are small fixed reference tables that Spark broadcasts when its size
estimate allows and sort-merge joins otherwise.  Store sales without a
loyalty number (a third of them) skip the loyalty join instead of all
landing on the partition of the NULL key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_key, date_of_key, month_of_key
from ..functions.money import MONEY, cents, line_amount
from ..functions.text import address_is_valid, address_parts
from ..operators.latest import current_image
from ..specs import SALES_FACT_SCHEMA

UNKNOWN_KEY = -1
FACT_COLUMNS = [f.name for f in SALES_FACT_SCHEMA.fields]

# What the fact takes from each source.
ORDER_COLUMNS = ["customer_id", "order_execution_time", "order_cancelled"]
LINE_COLUMNS = ["order_id", "order_line_item_product_id", "order_line_item_quantity", "order_line_item_unit_price"]
STORE_SALE_COLUMNS = [
    "store_sales_store_id",
    "store_sales_product_id",
    "store_sales_quantity",
    "store_sales_unit_price",
    "store_sales_transaction_type",
    "store_sales_transaction_date",
    "store_sales_loyalty_number",
]


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_image(orders, "order_id", "order_line_item_updated_at", columns=columns)


def current_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_image(lines, "order_line_item_id", "order_line_item_updated_at", columns=columns)


def current_store_sales(store_sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_image(store_sales, "store_sales_id", "store_sales_updated_at", columns=columns)


def loyalty_owners(dimension: DataFrame) -> DataFrame:
    """(loyalty_number, owner_count, owner_key) from the customer dimension."""
    return (
        dimension.where(F.col("loyalty_number").isNotNull())
        .groupBy("loyalty_number")
        .agg(F.count(F.lit(1)).alias("owner_count"), F.min("customer_key").alias("owner_key"))
    )


def _resolve(df: DataFrame, col: str, keys: DataFrame, key_col: str, out: str) -> DataFrame:
    """Add ``out`` = ``col`` when it names a row of ``keys``, else -1."""
    k = keys.select(F.col(key_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (
        df.join(k, F.col(col) == F.col("_k"), "left")
        .withColumn(out, F.when(F.col("_hit"), F.col(col)).otherwise(F.lit(UNKNOWN_KEY)).cast("bigint"))
        .drop("_k", "_hit")
    )


def online_columns() -> list[Column]:
    """The fact's columns from an order line joined with its order and the keys it names."""
    return [
        F.lit("online").alias("channel"),
        F.col("order_line_item_id").alias("source_id"),
        F.col("order_id"),
        date_key(F.col("order_execution_time")).alias("date_key"),
        F.coalesce(F.col("customer_key"), F.lit(UNKNOWN_KEY)).cast("bigint").alias("customer_key"),
        F.col("product_key"),
        F.lit(UNKNOWN_KEY).cast("bigint").alias("store_key"),
        F.col("order_line_item_quantity").alias("quantity"),
        cents(F.col("order_line_item_unit_price")).alias("unit_price"),
        line_amount(F.col("order_line_item_quantity"), F.col("order_line_item_unit_price")).alias("amount"),
        F.lit("SALE").alias("transaction_type"),
        F.coalesce(F.col("order_cancelled"), F.lit(False)).alias("is_cancelled"),
    ]


def store_columns() -> list[Column]:
    """The fact's columns from a store sale joined with the keys it names."""
    return [
        F.lit("store").alias("channel"),
        F.col("store_sales_id").alias("source_id"),
        F.lit(None).cast("bigint").alias("order_id"),
        date_key(F.col("store_sales_transaction_date")).alias("date_key"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("store_key"),
        F.col("store_sales_quantity").alias("quantity"),
        cents(F.col("store_sales_unit_price")).alias("unit_price"),
        line_amount(F.col("store_sales_quantity"), F.col("store_sales_unit_price")).alias("amount"),
        F.upper(F.trim("store_sales_transaction_type")).alias("transaction_type"),
        F.lit(False).alias("is_cancelled"),
    ]


def online_fact(orders: DataFrame, lines: DataFrame, dimension: DataFrame, products: DataFrame) -> DataFrame:
    o = current_orders(orders, ORDER_COLUMNS).select("order_id", *ORDER_COLUMNS)
    o = _resolve(o, "customer_id", dimension, "customer_key", "customer_key")
    li = current_lines(lines, LINE_COLUMNS)
    j = li.join(o, "order_id", "left")
    j = _resolve(j, "order_line_item_product_id", products, "product_id", "product_key")
    return j.select(*online_columns())


def store_fact(store_sales: DataFrame, dimension: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    s = current_store_sales(store_sales, STORE_SALE_COLUMNS)
    owners = loyalty_owners(dimension)
    with_number = s.where(F.col("store_sales_loyalty_number").isNotNull()).join(
        owners, F.col("store_sales_loyalty_number") == F.col("loyalty_number"), "left"
    )
    with_number = with_number.withColumn(
        "customer_key",
        F.when(F.col("owner_count") == 1, F.col("owner_key")).otherwise(F.lit(UNKNOWN_KEY)).cast("bigint"),
    ).drop("loyalty_number", "owner_count", "owner_key")
    without = s.where(F.col("store_sales_loyalty_number").isNull()).withColumn(
        "customer_key", F.lit(UNKNOWN_KEY).cast("bigint")
    )
    s = with_number.unionByName(without)
    s = _resolve(s, "store_sales_product_id", products, "product_id", "product_key")
    s = _resolve(s, "store_sales_store_id", stores, "store_id", "store_key")
    return s.select(*store_columns())


def sales_fact(
    orders: DataFrame,
    lines: DataFrame,
    store_sales: DataFrame,
    dimension: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    return online_fact(orders, lines, dimension, products).unionByName(
        store_fact(store_sales, dimension, products, stores)
    )


def counted(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales, with signed quantity and amount and the month."""
    sign = F.when(F.col("transaction_type") == "RETURN", F.lit(-1)).otherwise(F.lit(1))
    return fact.where(
        ~F.col("is_cancelled") & F.col("date_key").isNotNull() & F.col("transaction_type").isin("SALE", "RETURN")
    ).withColumns(
        {
            "signed_quantity": F.col("quantity") * sign,
            "signed_amount": (F.col("amount") * sign).cast(MONEY),
            "sales_month": month_of_key(F.col("date_key")),
        }
    )


def _money_sum(c: str):
    return F.sum(c).cast(MONEY)


def sales_by_month_channel(fact: DataFrame) -> DataFrame:
    return (
        counted(fact)
        .groupBy("sales_month", "channel")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("signed_quantity").alias("net_quantity"),
            _money_sum("signed_amount").alias("net_amount"),
        )
    )


def store_daily_net_sales(fact: DataFrame) -> DataFrame:
    return (
        counted(fact.where(F.col("channel") == "store"))
        .groupBy("store_key", date_of_key(F.col("date_key")).alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("transaction_type") == "RETURN", 1)).alias("returns"),
            F.sum("signed_quantity").alias("net_quantity"),
            _money_sum("signed_amount").alias("net_amount"),
        )
    )


def top_products_by_revenue(fact: DataFrame, top: int = 10) -> DataFrame:
    per = (
        counted(fact.where(F.col("product_key") != UNKNOWN_KEY))
        .groupBy("sales_month", "product_key")
        .agg(_money_sum("signed_amount").alias("net_amount"), F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("sales_month").orderBy(F.col("net_amount").desc_nulls_last(), "product_key")
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("sales_month", "rank", "product_key", "net_amount", "lines")
    )


def customer_lifetime_sales(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    c = counted(fact).where(F.col("customer_key") != UNKNOWN_KEY)
    online = F.col("channel") == "online"
    store = F.col("channel") == "store"
    per = c.groupBy("customer_key").agg(
        F.countDistinct(F.when(online, F.col("order_id"))).alias("online_orders"),
        F.sum(F.when(online, F.col("signed_amount"))).alias("_online"),
        F.count(F.when(store, 1)).alias("store_sales"),
        F.sum(F.when(store, F.col("signed_amount"))).alias("_store"),
        F.min(date_of_key(F.col("date_key"))).alias("first_sale_date"),
        F.max(date_of_key(F.col("date_key"))).alias("last_sale_date"),
    )
    zero = F.lit(0).cast(MONEY)
    return (
        dimension.select("customer_key")
        .join(per, "customer_key", "left")
        .select(
            "customer_key",
            F.coalesce("online_orders", F.lit(0)).cast("bigint").alias("online_orders"),
            F.coalesce(F.col("_online").cast(MONEY), zero).alias("online_amount"),
            F.coalesce("store_sales", F.lit(0)).cast("bigint").alias("store_sales"),
            F.coalesce(F.col("_store").cast(MONEY), zero).alias("store_amount"),
            (F.coalesce(F.col("_online"), zero) + F.coalesce(F.col("_store"), zero)).cast(MONEY).alias("total_amount"),
            "first_sale_date",
            "last_sale_date",
        )
    )


def online_sales_by_shipping_state(fact: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    o = current_orders(orders, ["order_shipping_address_id"]).select("order_id", "order_shipping_address_id")
    a = current_image(addresses, "customer_address_id", "customer_address_updated_at", columns=["customer_address"])
    text = F.col("customer_address")
    a = a.select(
        F.col("customer_address_id").alias("order_shipping_address_id"),
        F.when(address_is_valid(text), address_parts(text)["state"]).alias("_state"),
    )
    rows = counted(fact.where(F.col("channel") == "online")).join(o, "order_id", "left")
    rows = rows.join(a, "order_shipping_address_id", "left")
    return (
        rows.withColumn("ship_state", F.coalesce(F.col("_state"), F.lit("UNKNOWN")))
        .groupBy("sales_month", "ship_state")
        .agg(F.countDistinct("order_id").alias("orders"), _money_sum("signed_amount").alias("net_amount"))
    )


def sales_by_product_category_month(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    cats = product_dim.select(
        F.col("product_id").alias("product_key"), F.upper(F.trim("product_category")).alias("_cat")
    )
    rows = counted(fact).join(cats, "product_key", "left")
    return (
        rows.withColumn(
            "category",
            F.when((F.col("product_key") == UNKNOWN_KEY) | F.col("_cat").isNull(), F.lit("UNKNOWN")).otherwise(
                F.col("_cat")
            ),
        )
        .groupBy("sales_month", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("signed_quantity").alias("net_quantity"),
            _money_sum("signed_amount").alias("net_amount"),
        )
    )


def sales_by_store_state(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    states = store_dim.select(F.col("store_id").alias("store_key"), F.col("state").alias("_state"))
    rows = counted(fact.where(F.col("channel") == "store")).join(states, "store_key", "left")
    return (
        rows.withColumn(
            "state",
            F.when((F.col("store_key") == UNKNOWN_KEY) | F.col("_state").isNull(), F.lit("UNKNOWN")).otherwise(
                F.col("_state")
            ),
        )
        .groupBy("sales_month", "state")
        .agg(
            F.countDistinct("store_key").alias("stores"),
            F.count(F.lit(1)).alias("lines"),
            _money_sum("signed_amount").alias("net_amount"),
        )
    )


def approx_distinct_buyers_by_month(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    return (
        counted(fact)
        .where(F.col("customer_key") != UNKNOWN_KEY)
        .groupBy("sales_month", "channel")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", log_buckets)).alias("buyers"))
    )


def sample_fact(fact: DataFrame, fraction: float = 0.01, seed: int = 5) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key."""
    h = F.xxhash64(F.lit(seed), F.col("channel"), F.col("source_id"))
    buckets = 1_000_000
    return fact.where(F.pmod(h, F.lit(buckets)) < F.lit(int(round(fraction * buckets))))


def fact_source_reconciliation(
    fact: DataFrame, orders: DataFrame, lines: DataFrame, store_sales: DataFrame
) -> DataFrame:
    o = current_orders(orders, ORDER_COLUMNS).select("order_id", F.to_date("order_execution_time").alias("sale_date"))
    online = current_lines(lines, LINE_COLUMNS).join(o, "order_id", "left").select(
        F.lit("online").alias("channel"),
        "sale_date",
        line_amount(F.col("order_line_item_quantity"), F.col("order_line_item_unit_price")).alias("amount"),
    )
    store = current_store_sales(store_sales, STORE_SALE_COLUMNS).select(
        F.lit("store").alias("channel"),
        F.col("store_sales_transaction_date").alias("sale_date"),
        line_amount(F.col("store_sales_quantity"), F.col("store_sales_unit_price")).alias("amount"),
    )
    source = (
        online.unionByName(store)
        .groupBy("channel", "sale_date")
        .agg(F.count(F.lit(1)).alias("source_rows"), _money_sum("amount").alias("source_amount"))
    )
    facts = (
        fact.select("channel", date_of_key(F.col("date_key")).alias("sale_date"), "amount")
        .groupBy("channel", "sale_date")
        .agg(F.count(F.lit(1)).alias("fact_rows"), _money_sum("amount").alias("fact_amount"))
    )
    zero = F.lit(0).cast(MONEY)
    j = source.join(facts, [source.channel.eqNullSafe(facts.channel), source.sale_date.eqNullSafe(facts.sale_date)], "full_outer")
    return j.select(
        F.coalesce(source.channel, facts.channel).alias("channel"),
        F.coalesce(source.sale_date, facts.sale_date).alias("sale_date"),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.col("source_amount"), zero).alias("source_amount"),
        F.coalesce(F.col("fact_amount"), zero).alias("fact_amount"),
    ).withColumn(
        "is_balanced",
        (F.col("source_rows") == F.col("fact_rows")) & (F.col("source_amount") == F.col("fact_amount")),
    )
