"""The sales fact as it stood after every batch.

A fact row changes when its line or sale does, when its order does, and when a
customer, product, store or loyalty number it names becomes known.  Each of
these has a stretch of batches per version; cutting a row's stretch at all of
them gives every version of the fact in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import BATCH_EPOCH, batch_day, date_of_key, month_of
from ..functions.money import MONEY
from ..operators.keys import first_batch
from ..operators.latest import latest_in_batch
from ..operators.periods import OPEN, joined_during, periods
from . import sales as S


def _images(df: DataFrame, key: str, updated_at: str, columns: list[str]) -> DataFrame:
    """The last row of each key in each batch, with the columns that ``current_image`` would compare."""
    return latest_in_batch(df.select(key, updated_at, "batch_id", *columns), key, updated_at)


def order_images(orders: DataFrame) -> DataFrame:
    return _images(orders, "order_id", "order_line_item_updated_at", S.ORDER_COLUMNS)


def line_periods(lines: DataFrame) -> DataFrame:
    images = _images(lines, "order_line_item_id", "order_line_item_updated_at", S.LINE_COLUMNS)
    return periods(images, "order_line_item_id")


def sale_periods(store_sales: DataFrame) -> DataFrame:
    images = _images(store_sales, "store_sales_id", "store_sales_updated_at", S.STORE_SALE_COLUMNS)
    return periods(images, "store_sales_id")


def _resolved(rows: DataFrame, ref: str, keys: DataFrame, key: str, out: str) -> DataFrame:
    """``out``: what ``ref`` names, from the first batch of that key on; -1 before and for unknown keys."""
    found = joined_during(rows, F.col(ref), first_batch(keys, key).withColumnRenamed("first_batch_id", "batch_id"), key, "_found", [key])
    return found.withColumn(out, F.coalesce(F.col("_found")[key], F.lit(S.UNKNOWN_KEY)).cast("bigint")).drop("_found")


def loyalty_owners(customers: DataFrame) -> DataFrame:
    """``loyalty_number, batch_id, owner``: the only customer with a number, or -1, from each batch on that changes it.

    ``customers`` has a row per customer_key and batch.  Changes are summed per
    number and batch first, so a number that very many customers hold needs no more rows than there are batches.
    """
    held = periods(customers.select("customer_key", "batch_id", "loyalty_number"), "customer_key").where("loyalty_number IS NOT NULL")
    one, key = F.lit(1).cast("bigint"), F.col("customer_key").cast("decimal(38,0)")
    begins = F.struct(F.col("since").alias("batch_id"), one.alias("n"), key.alias("k"))
    ends = F.struct(F.col("until").alias("batch_id"), (-one).alias("n"), (-key).cast("decimal(38,0)").alias("k"))
    events = held.select("loyalty_number", F.inline(F.array(begins, ends))).where(F.col("batch_id") < OPEN)
    changes = events.groupBy("loyalty_number", "batch_id").agg(F.sum("n").alias("n"), F.sum("k").cast("decimal(38,0)").alias("k"))
    by_batch = Window.partitionBy("loyalty_number").orderBy("batch_id")
    upto = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owner = F.when(F.sum("n").over(upto) == 1, F.sum("k").over(upto).cast("bigint")).otherwise(F.lit(S.UNKNOWN_KEY).cast("bigint"))
    owners = changes.select("loyalty_number", "batch_id", owner.alias("owner"))
    before = F.lag("owner", 1, S.UNKNOWN_KEY).over(by_batch)
    return owners.withColumn("_before", before).where("owner <> _before").drop("_before")


def fact_versions(
    orders: DataFrame, lines: DataFrame, store_sales: DataFrame, owners: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Every version of every fact row: its columns and the batches ``since <= batch < until`` in which they held.

    ``owners`` is what ``loyalty_owners`` returns; ``customers``, ``products`` and ``stores`` are the source rows.
    """
    known = periods(order_images(orders), "order_id")
    known = _resolved(known, "customer_id", customers, "customer_id", "customer_key").withColumnRenamed("since", "batch_id").drop("until")
    online = joined_during(line_periods(lines), F.col("order_id"), known, "order_id", "order", [*S.ORDER_COLUMNS, "customer_key"])
    online = _resolved(online, "order_line_item_product_id", products, "product_id", "product_key")
    online = online.select("*", *[F.col("order")[c].alias(c) for c in (*S.ORDER_COLUMNS, "customer_key")])

    sales = sale_periods(store_sales)
    number = F.col("store_sales_loyalty_number")
    # Sales without a number, a third of all, need no owner and would all meet in one task.
    numbered = joined_during(sales.where(number.isNotNull()), number, owners, "loyalty_number", "owner", ["owner"])
    plain = sales.where(number.isNull()).withColumn("customer_key", F.lit(S.UNKNOWN_KEY).cast("bigint"))
    sales = numbered.withColumn("customer_key", F.coalesce(F.col("owner")["owner"], F.lit(S.UNKNOWN_KEY))).drop("owner").unionByName(plain)
    sales = _resolved(sales, "store_sales_product_id", products, "product_id", "product_key")
    sales = _resolved(sales, "store_sales_store_id", stores, "store_id", "store_key")
    return online.select("since", "until", *S.online_columns()).unionByName(sales.select("since", "until", *S.store_columns()))


def touched_keys(
    orders: DataFrame, lines: DataFrame, store_sales: DataFrame, numbers: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, batches: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Ids of the order lines and of the store sales whose fact rows ``batches`` can change.

    ``numbers`` lists the loyalty numbers whose owner changes.  Of the other
    tables only keys seen for the first time matter, not those with new values.
    """
    new = F.col("batch_id").isin(batches)

    def arrived(df: DataFrame, key: str, ref: str) -> DataFrame:
        return first_batch(df, key).where(F.col("first_batch_id").isin(batches)).select(F.col(key).alias(ref))

    their_orders = orders.select("order_id", "customer_id").join(arrived(customers, "customer_id", "customer_id"), "customer_id", "left_semi")
    order_ids = orders.where(new).select("order_id").unionByName(their_orders.select("order_id")).distinct()
    line_ids = lines.where(new).select("order_line_item_id")
    for ref in (order_ids, arrived(products, "product_id", "order_line_item_product_id")):
        line_ids = line_ids.unionByName(lines.join(ref, ref.columns, "left_semi").select("order_line_item_id"))
    sale_ids = store_sales.where(new).select("store_sales_id")
    for ref in (
        numbers.select(F.col("loyalty_number").alias("store_sales_loyalty_number")).distinct(),
        arrived(products, "product_id", "store_sales_product_id"),
        arrived(stores, "store_id", "store_sales_store_id"),
    ):
        sale_ids = sale_ids.unionByName(store_sales.join(ref, ref.columns, "left_semi").select("store_sales_id"))
    return line_ids.distinct(), sale_ids.distinct()


def sales_restatements(orders: DataFrame, lines: DataFrame, store_sales: DataFrame) -> DataFrame:
    """What each batch changed in the monthly sales per channel reported before it.

    Every version of a sale counts in the batch that brings it and is taken back in the one that ends it.
    """
    online = joined_during(line_periods(lines), F.col("order_id"), order_images(orders), "order_id", "order", S.ORDER_COLUMNS)
    online = online.select("*", *[F.col("order")[c].alias(c) for c in S.ORDER_COLUMNS])
    unresolved = {k: F.lit(S.UNKNOWN_KEY) for k in ("customer_key", "product_key", "store_key")}
    online, store = online.withColumns(unresolved), sale_periods(store_sales).withColumns(unresolved)
    rows = S.counted(online.select("since", "until", *S.online_columns()).unionByName(store.select("since", "until", *S.store_columns())))

    def entry(batch: str, sign: int) -> Column:
        values = {"lines_change": F.lit(1), "quantity_change": F.coalesce("signed_quantity", F.lit(0)), "amount_change": F.coalesce("signed_amount", F.lit(0).cast(MONEY))}
        return F.struct(F.col(batch).alias("batch_id"), *[(v * sign).cast(MONEY if n == "amount_change" else "bigint").alias(n) for n, v in values.items()])

    entries = rows.select("sales_month", "channel", F.inline(F.array(entry("since", 1), entry("until", -1)))).where(F.col("batch_id") < OPEN)
    changes = entries.groupBy("batch_id", "sales_month", "channel").agg(
        F.sum("lines_change").alias("lines_change"), F.sum("quantity_change").alias("quantity_change"), F.sum("amount_change").cast(MONEY).alias("amount_change")
    )
    closed = F.col("sales_month") < month_of(batch_day(F.col("batch_id")))
    return changes.where("lines_change <> 0 OR quantity_change <> 0 OR amount_change <> 0").withColumn("is_closed_month", closed)


def link_sales_to_versions(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with the versions of its customer and product on the day of sale.

    ``customers`` and ``products`` are histories with ``version, valid_from_batch``.  A sale before a key's first version takes the first.
    """
    day = F.datediff(date_of_key(F.col("date_key")), F.lit(BATCH_EPOCH).cast("date")) + 1
    # As batch numbers; no sale is before batch 0, where each first version begins.
    when = F.greatest(F.coalesce(day, F.lit(0)), F.lit(0)).cast("bigint")
    rows = fact.select("channel", "source_id", "customer_key", "product_key", "date_key", when.alias("since"), (when + 1).alias("until"))
    for versions, key, kind, value in ((customers, "customer_key", "customer", "shipping_state"), (products, "product_id", "product", "product_category")):
        begin = F.when(F.col("version") == 1, F.lit(0)).otherwise(F.col("valid_from_batch")).cast("bigint")
        dated = versions.select(key, begin.alias("batch_id"), "version", value)
        # Rows without a key, such as most store sales, match nothing and need no shuffle by it.
        keyed = rows.where(F.col(f"{kind}_key") != S.UNKNOWN_KEY)
        found = joined_during(keyed, F.col(f"{kind}_key"), dated, key, "_version", ["version", value])
        rows = found.unionByName(rows.where(F.col(f"{kind}_key") == S.UNKNOWN_KEY), allowMissingColumns=True)
        dated_sale = F.col("date_key").isNotNull()
        rows = rows.withColumns({f"{kind}_version": F.when(dated_sale, F.col("_version")["version"]), value: F.when(dated_sale, F.col("_version")[value])}).drop("_version")
    return rows.select("channel", "source_id", "customer_key", "customer_version", "shipping_state", "product_key", "product_version", "product_category")
