"""Runnable jobs: each reads the source tables under ``root`` and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per source table.  Jobs
are lazy except where a small scalar is needed to plan (key ranges for dense
numbering) or where the job's purpose is to write (stage, snapshots,
streams); those write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import BATCH_EPOCH
from .operators import keys as K
from .operators import synth
from .operators.latest import current_image
from .plans import arrivals, customer, customer_history, delivery, demand, fact_history, inventory, location, people, product, quality, sales, store, warehouse, web
from .plans import date_dimension as calendar_plan
from .plans.daily import DailyWarehouse, merge_versions, product_table
from .plans.daily_changes import generate_day
from .plans.fact_history import loyalty_owners, sales_restatements
from .plans.fact_table import SalesFactTable
from .plans.held_rows import hold_rows
from .plans.purchase_chance import purchase_chances
from .session import new_work_dir, read_source
from .sources.stage import extract_batches, read_batches
from .streaming import ecom as ecom_stream
from .streaming import inventory as inventory_stream
from .streaming import monitor
from .streaming import sales as sales_stream
from .specs import (
    CUSTOMER_ADDRESS,
    ECOM_CUSTOMER,
    INV_SUPPLIER,
    ORDER1,
    ORDER_LINE_ITEM,
    PRODUCT,
    SOURCE_TABLES,
    STORE,
    STORE_LOCATION,
    STORE_SALES,
)

AS_OF_DATE = "2024-05-01"


def _customers(spark, root):
    return read_source(spark, root, ECOM_CUSTOMER)


def _addresses(spark, root):
    return read_source(spark, root, CUSTOMER_ADDRESS)


def _dimension(spark, root) -> DataFrame:
    return customer.customer_dimension(_customers(spark, root), _addresses(spark, root))


def _versions(spark, root) -> DataFrame:
    return customer.customer_versions(_customers(spark, root), _addresses(spark, root))


def _fact(spark, root, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else _dimension(spark, root)
    return sales.sales_fact(
        read_source(spark, root, ORDER1),
        read_source(spark, root, ORDER_LINE_ITEM),
        read_source(spark, root, STORE_SALES),
        dim,
        read_source(spark, root, PRODUCT),
        read_source(spark, root, STORE),
    )


# --- address, code and key building blocks -------------------------------------------------


def standardize_addresses(spark: SparkSession, root: str) -> DataFrame:
    return customer.standardize_addresses(_addresses(spark, root))


def decode_referral_codes(spark: SparkSession, root: str) -> DataFrame:
    return customer.decode_referral_codes(_customers(spark, root))


def pivot_address_roles(spark: SparkSession, root: str) -> DataFrame:
    return customer.pivot_address_roles(_addresses(spark, root))


def assemble_changes(spark: SparkSession, root: str) -> DataFrame:
    return customer.assemble_changes(_customers(spark, root), _addresses(spark, root))


def changed_keys_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return K.changed_keys(_customers(spark, root), _addresses(spark, root))


def new_keys_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return K.new_keys(_customers(spark, root))


def existing_keys_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return K.existing_keys(_customers(spark, root), _addresses(spark, root))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.surrogate_keys(_customers(spark, root)).select("customer_id", "first_batch_id", "surrogate_key")


def key_high_water(spark: SparkSession, root: str) -> DataFrame:
    return K.key_high_water([(s, read_source(spark, root, s)) for s in SOURCE_TABLES])


def latest_customer_image(spark: SparkSession, root: str) -> DataFrame:
    return current_image(_customers(spark, root), "customer_id", "customer_updated_at")


# --- customer dimension ----------------------------------------------------------------------


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The Type 1 customer dimension after every batch, computed in one plan."""
    return _dimension(spark, root)


def customer_dimension_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer: its dimension row after each batch that changed it."""
    versions = _versions(spark, root)
    return customer.to_dimension(versions, keep=("batch_id",)).select(
        "customer_key", "batch_id", *[c for c in customer.DIM_COLUMNS if c != "customer_key"]
    )


def quarantined_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address rows the customer load sets aside: untyped, keyless, malformed or orphan."""
    return customer.quarantined_addresses(_customers(spark, root), _addresses(spark, root))


def track_activation_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.activation_history(_versions(spark, root))


def dimension_change_log(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.dimension_change_log(_versions(spark, root))


def scd2_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.scd2_history(_versions(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.load_audit(_customers(spark, root), _addresses(spark, root))


def referral_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.referral_mix_by_month(_dimension(spark, root))


def active_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.active_customers_by_state(_dimension(spark, root))


def orders_after_deactivation(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.orders_after_deactivation(
        _dimension(spark, root), sales.current_orders(read_source(spark, root, ORDER1))
    )


def loyalty_match_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.loyalty_match_report(
        sales.current_store_sales(read_source(spark, root, STORE_SALES)), sales.loyalty_owners(_dimension(spark, root))
    )


# --- product, store and date dimensions ---------------------------------------------------


def _product_dim(spark, root):
    return product.product_dimension(read_source(spark, root, PRODUCT), read_source(spark, root, INV_SUPPLIER))


def _store_dim(spark, root):
    return store.store_dimension(read_source(spark, root, STORE), read_source(spark, root, STORE_LOCATION))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _product_dim(spark, root)


def store_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _store_dim(spark, root)


def product_category_history(spark: SparkSession, root: str) -> DataFrame:
    return product.product_category_history(read_source(spark, root, PRODUCT))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return product.product_price_changes(read_source(spark, root, PRODUCT))


def supplier_product_coverage(spark: SparkSession, root: str) -> DataFrame:
    return product.supplier_product_coverage(read_source(spark, root, PRODUCT), read_source(spark, root, INV_SUPPLIER))


def build_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return calendar_plan.date_dimension(
        calendar_plan.sale_dates(read_source(spark, root, ORDER1), read_source(spark, root, STORE_SALES))
    )


# --- sales fact and reports ----------------------------------------------------------------


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def sales_report_by_month_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_month_channel(_fact(spark, root))


def store_daily_net_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_daily_net_sales(_fact(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_revenue(_fact(spark, root))


def customer_lifetime_sales(spark: SparkSession, root: str) -> DataFrame:
    dim = _dimension(spark, root)
    return sales.customer_lifetime_sales(_fact(spark, root, dim), dim)


def online_sales_by_shipping_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.online_sales_by_shipping_state(
        _fact(spark, root), read_source(spark, root, ORDER1), _addresses(spark, root)
    )


def sales_by_product_category_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_product_category_month(_fact(spark, root), _product_dim(spark, root))


def sales_by_store_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_store_state(_fact(spark, root), _store_dim(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_distinct_buyers_by_month(_fact(spark, root))


def sample_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return sales.sample_fact(_fact(spark, root))


def fact_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return sales.fact_source_reconciliation(
        _fact(spark, root),
        read_source(spark, root, ORDER1),
        read_source(spark, root, ORDER_LINE_ITEM),
        read_source(spark, root, STORE_SALES),
    )


# --- quality ----------------------------------------------------------------------------------


def _all_sources(spark, root):
    return {s.name: (s, read_source(spark, root, s)) for s in SOURCE_TABLES}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_all_sources(spark, root))


def quarantine_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and rejected rows of each checked table apart; report the rejects' reasons."""
    src = {name: df for name, (_, df) in _all_sources(spark, root).items()}
    out = new_work_dir(spark, "quarantine")
    written = {}
    for name, (key, tagged) in quality.tag_source_rows(src).items():
        clean, rejected = quality.split_clean_rejected(tagged)
        clean.write.parquet(f"{out}/clean/{name}")
        rejected.write.parquet(f"{out}/rejected/{name}")
        written[name] = (key, spark.read.parquet(f"{out}/rejected/{name}"))
    return quality.quarantine_report(written)


def release_held_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store every row under the batch by which all it names has arrived; report the rows that waited."""
    return hold_rows({name: df for name, (_, df) in _all_sources(spark, root).items()}, new_work_dir(spark, "held"))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(_all_sources(spark, root))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_change_report(_all_sources(spark, root))


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_total_mismatch(read_source(spark, root, ORDER_LINE_ITEM))


# --- web orders -------------------------------------------------------------------------------


def cancelled_order_rate(spark: SparkSession, root: str) -> DataFrame:
    return web.cancelled_order_rate(read_source(spark, root, ORDER1))


def basket_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    return web.basket_size_by_month(read_source(spark, root, ORDER1), read_source(spark, root, ORDER_LINE_ITEM))


def repeat_purchase_customers(spark: SparkSession, root: str) -> DataFrame:
    return web.repeat_purchase_customers(read_source(spark, root, ORDER1))


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return web.product_pair_affinity(read_source(spark, root, ORDER1), read_source(spark, root, ORDER_LINE_ITEM))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return web.approx_order_value_quantiles(read_source(spark, root, ORDER1), read_source(spark, root, ORDER_LINE_ITEM))


def approx_distinct_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    s = sales.current_store_sales(read_source(spark, root, STORE_SALES)).where(
        F.col("store_sales_store_id").isNotNull() & F.col("store_sales_product_id").isNotNull()
    )
    return s.groupBy("store_sales_store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.hll_sketch_estimate(F.hll_sketch_agg("store_sales_product_id", 14)).alias("products")
    )


# --- arrivals and inventory -----------------------------------------------------------------


def late_arriving_products(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.late_arriving_products(
        read_source(spark, root, ORDER_LINE_ITEM), read_source(spark, root, STORE_SALES), read_source(spark, root, PRODUCT)
    )


def sales_of_discontinued_products(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.sales_of_discontinued_products(
        read_source(spark, root, ORDER_LINE_ITEM), read_source(spark, root, STORE_SALES), read_source(spark, root, PRODUCT)
    )


def _inventory_drop(spark, root):
    return spark.read.parquet(f"{root}/inventory_drop.parquet")


def ingest_inventory_csv(spark: SparkSession, root: str) -> DataFrame:
    """Land the drop: events staged by file date, rejected records apart; return all records."""
    return inventory.land_inventory(_inventory_drop(spark, root), new_work_dir(spark, "inventory-landing"))


def _inventory_events(spark, root):
    return inventory.current_events(inventory.ingest_inventory(_inventory_drop(spark, root)))


def inventory_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock per warehouse and product after every day that moved it."""
    return inventory.inventory_balance_history(_inventory_events(spark, root))


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to reorder, from four weeks of sales and the stock on hand."""
    sold, stock = demand.daily_demand(_fact(spark, root)), inventory.inventory_on_hand(_inventory_events(spark, root))
    return demand.replenishment_plan(_product_dim(spark, root), stock, sold, build_date_dimension(spark, root))


def predict_customer_purchases(spark: SparkSession, root: str) -> DataFrame:
    """How likely each customer is to buy in the next four weeks, with a trial on the last four."""
    dim = _dimension(spark, root)
    return purchase_chances(dim, _fact(spark, root, dim))


def match_shipments_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Which order lines were delivered, and when each was complete."""
    return delivery.match_shipments(read_source(spark, root, ORDER1), read_source(spark, root, ORDER_LINE_ITEM), _inventory_events(spark, root))


def link_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each customer account."""
    return people.link_duplicate_customers(_dimension(spark, root))


def inventory_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_on_hand(inventory.current_events(inventory.ingest_inventory(_inventory_drop(spark, root))))


def inventory_vs_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    events = inventory.current_events(inventory.ingest_inventory(_inventory_drop(spark, root)))
    return inventory.inventory_vs_sales_daily(
        events,
        read_source(spark, root, ORDER1),
        read_source(spark, root, ORDER_LINE_ITEM),
        read_source(spark, root, STORE_SALES),
    )


# --- generated rows ---------------------------------------------------------------------------

GENERATED_AT = "2024-06-29 00:00:00"


def _high_water(df: DataFrame, key: str) -> tuple[int, int]:
    r = df.agg(F.max(key).alias("k"), F.max("batch_id").alias("b")).first()
    return int(r["k"] or 0), int(r["b"] or 0)


def generate_rows(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    top_key, top_batch = _high_water(_customers(spark, root), "customer_id")
    return synth.generate_rows(spark, ECOM_CUSTOMER, top_key + 1, n, GENERATED_AT, top_batch + 1)


def attach_references(spark: SparkSession, root: str, n: int = 50_000, seed: int = 7) -> DataFrame:
    top_key, top_batch = _high_water(read_source(spark, root, ORDER1), "order_id")
    rows = synth.generate_rows(spark, ORDER1, top_key + 1, n, GENERATED_AT, top_batch + 1)
    addr = current_image(_addresses(spark, root), "customer_address_id", "customer_address_updated_at")
    candidates = addr.where(F.col("customer_id").isNotNull()).select("customer_address_id", "customer_id")
    return synth.attach_references(
        rows,
        candidates,
        "customer_address_id",
        {"customer_id": "customer_id", "customer_address_id": "order_shipping_address_id"},
        "order_id",
        seed,
    )


def generate_children(spark: SparkSession, root: str, k: int = 3, seed: int = 11) -> DataFrame:
    orders = read_source(spark, root, ORDER1)
    top_batch = int(orders.agg(F.max("batch_id")).first()[0] or 0)
    parents = orders.where(F.col("batch_id") == top_batch).select("order_id")
    if parents.isEmpty():
        raise ValueError(f"no parent rows in batch {top_batch}")
    top_line, _ = _high_water(read_source(spark, root, ORDER_LINE_ITEM), "order_line_item_id")
    keys = synth.fan_out(parents, "order_id", k, top_line + 1, "order_line_item_id")
    rows = synth.fill_rows(keys, ORDER_LINE_ITEM, GENERATED_AT, top_batch)
    products = current_image(read_source(spark, root, PRODUCT), "product_id", "product_updated_at").select(
        "product_id", "product_unit_cost"
    )
    return synth.attach_references(
        rows,
        products,
        "product_id",
        {"product_id": "order_line_item_product_id", "product_unit_cost": "order_line_item_unit_price"},
        "order_line_item_id",
        seed,
    )


def mutate_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 3) -> DataFrame:
    cust = _customers(spark, root)
    _, top_batch = _high_water(cust, "customer_id")
    chosen = synth.sample_keys(cust.where(F.col("customer_id").isNotNull()), "customer_id", n, seed)
    latest = current_image(cust, "customer_id", "customer_updated_at").join(chosen, "customer_id", "left_semi")
    return latest.withColumns(
        {
            "customer_email": F.concat(F.col("customer_email"), F.lit(synth.UPDATE_SUFFIX)),
            "customer_updated_at": F.lit(GENERATED_AT).cast("timestamp_ntz"),
            "batch_id": F.lit(top_batch + 1).cast("bigint"),
        }
    ).select(*ECOM_CUSTOMER.columns)


def generate_daily_changes(spark: SparkSession, root: str, seed: int = 3) -> DataFrame:
    """Stage a generated next day of changes to all source tables; report each changed row."""
    sources = {name: df for name, (_, df) in _all_sources(spark, root).items()}
    return generate_day(sources, new_work_dir(spark, "generated-day"), GENERATED_AT, seed)


# --- stored loads -----------------------------------------------------------------------------

RESUME_STOP_AFTER = 60
REPLAYED_BATCH = 30
LATE_BATCH = 30


def _batch_range(*frames: DataFrame) -> list[int]:
    top = 0
    for df in frames:
        top = max(top, int(df.agg(F.max("batch_id")).first()[0] or 0))
    return list(range(1, top + 1))


def _new_warehouse(spark: SparkSession) -> warehouse.Warehouse:
    return warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))


def load_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Stage, quarantine and merge every batch, publishing a snapshot per batch; return the last."""
    cust, addr = _customers(spark, root), _addresses(spark, root)
    load = warehouse.CustomerLoad(_new_warehouse(spark))
    load.run(cust, addr, _batch_range(cust, addr))
    return load.dimension()


def resume_customer_load(spark: SparkSession, root: str) -> DataFrame:
    """Load batches up to 60, stop, then load everything again with two batches replayed."""
    cust, addr = _customers(spark, root), _addresses(spark, root)
    batches = _batch_range(cust, addr)
    wh = _new_warehouse(spark)
    warehouse.CustomerLoad(wh).run(cust, addr, [b for b in batches if b <= RESUME_STOP_AFTER])
    restarted = warehouse.CustomerLoad(warehouse.Warehouse(spark, wh.root))
    restarted.run(cust, addr, batches + [REPLAYED_BATCH, batches[-1]])
    restarted.run(cust, addr, batches)
    return restarted.dimension()


def customer_as_of_date(spark: SparkSession, root: str, date: str = AS_OF_DATE) -> DataFrame:
    """The stored dimension's snapshot at the end of ``date`` (batch n is 2024-03-01 + n - 1)."""
    import datetime as dt

    batch = (dt.date.fromisoformat(date) - dt.date.fromisoformat(BATCH_EPOCH)).days + 1
    cust, addr = _customers(spark, root), _addresses(spark, root)
    load = warehouse.CustomerLoad(_new_warehouse(spark))
    load.run(cust, addr, _batch_range(cust, addr))
    return load.dimension(as_of=batch)


def replicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_source(spark, root, ORDER_LINE_ITEM)
    table = warehouse.order_line_replica(_new_warehouse(spark))
    warehouse.replicate(spark, lines, ORDER_LINE_ITEM, table, _batch_range(lines))
    return table.snapshot(with_batch=True).select(*ORDER_LINE_ITEM.columns)


def extract_stage_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stage every batch of the nine tables, then count what the stage holds per (table, batch)."""
    sources = [(s, read_source(spark, root, s)) for s in SOURCE_TABLES]
    batches = _batch_range(*[df for _, df in sources])
    stage = _new_warehouse(spark).stage
    parts = []
    all_batches = spark.createDataFrame([(b,) for b in batches], "batch_id bigint")
    for spec, df in sources:
        extract_batches(spark, df, spec, stage, batches)
        staged = read_batches(spark, spec, stage)
        counts = staged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows_staged"), F.countDistinct(spec.key).alias("distinct_keys")
        )
        parts.append(
            all_batches.join(counts, "batch_id", "left").select(
                F.lit(spec.name).alias("source_table"),
                "batch_id",
                F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"),
                F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- streams ----------------------------------------------------------------------------------


def ingest_ecom_stream(spark: SparkSession, root: str) -> DataFrame:
    return ecom_stream.ingest_ecom_stream(spark, root, new_work_dir(spark, "ecom-ingest"), "ecom_feed.parquet")


def stream_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ecom_stream.stream_customer_dimension(spark, root, new_work_dir(spark, "ecom-dimension"), "ecom_feed.parquet")


def stream_feed_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    return monitor.stream_feed_lag_monitor(spark, root, new_work_dir(spark, "ecom-lag"), "ecom_feed.parquet")


def stream_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return sales_stream.stream_sales_fact(
        spark,
        root,
        new_work_dir(spark, "sales-fact"),
        _dimension(spark, root),
        read_source(spark, root, PRODUCT),
        read_source(spark, root, STORE),
        {s.name: f"{s.name}.parquet" for s in (ORDER1, ORDER_LINE_ITEM, STORE_SALES)},
    )


def stream_store_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_stream.stream_store_daily_totals(spark, root, new_work_dir(spark, "store-totals"), "store_sales.parquet")


def stream_inventory_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return inventory_stream.stream_inventory_on_hand(
        spark, root, new_work_dir(spark, "inventory"), "inventory_drop.parquet"
    )


def _all_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {s.name: read_source(spark, root, s) for s in SOURCE_TABLES}


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily cycle over every batch as one catch-up call, then replay the last batch.

    Each call applies the pending batch ids in order; the replay finds its
    batch committed and changes nothing.
    """
    sources = _all_rows(spark, root)
    batches = _batch_range(*sources.values())
    daily = DailyWarehouse(_new_warehouse(spark))
    daily.run(sources, batches)
    daily.run(sources, batches[-1:])
    return daily.summary()


def daily_warehouse_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Load the first batch, then all that wait in one call; return every target's size after each batch."""
    sources = _all_rows(spark, root)
    batches = _batch_range(*sources.values())
    daily = DailyWarehouse(_new_warehouse(spark))
    daily.run(sources, batches[:1])
    daily.run(sources, batches)
    return daily.rows_by_batch()


def backfill_late_batch(spark: SparkSession, root: str, late: int = LATE_BATCH) -> DataFrame:
    """Load every batch but one, then that one; return the stored fact, which is as if it had come in time."""
    sources = _all_rows(spark, root)
    batches = _batch_range(*sources.values())
    daily = DailyWarehouse(_new_warehouse(spark))
    daily.run(sources, [b for b in batches if b != late])
    daily.run(sources, [b for b in batches if b == late])
    return daily.fact.snapshot()


def load_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact by date with every batch readable, check its totals against the sources, and return it."""
    sources = _all_rows(spark, root)
    batches = _batch_range(*sources.values())
    fact = SalesFactTable(_new_warehouse(spark))
    if batches:
        fact.upsert(sources, loyalty_owners(_versions(spark, root)), batches)
        fact.check_totals(sources)
    return fact.snapshot()


def load_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the product dimension with a snapshot per batch, and return the last."""
    products, suppliers = read_source(spark, root, PRODUCT), read_source(spark, root, INV_SUPPLIER)
    table = product_table(_new_warehouse(spark))
    merge_versions(table, product.product_dimension_versions(products, suppliers), _batch_range(products, suppliers), "product_surrogate_key")
    return table.snapshot()


def sales_restatements_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """How each batch changed the monthly sales per channel reported before it."""
    return sales_restatements(*[read_source(spark, root, s) for s in (ORDER1, ORDER_LINE_ITEM, STORE_SALES)])


# --- demand and places --------------------------------------------------------------------------


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's cost with its sales in the four weeks before and after."""
    return demand.price_change_effect(product_price_changes(spark, root), _fact(spark, root), build_date_dimension(spark, root))


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each product's expected daily demand for two weeks, and a trial on the last two weeks of sales."""
    path = new_work_dir(spark, "daily-demand")
    # The forecast reads daily totals many times; the fact is resolved once.
    demand.daily_demand(_fact(spark, root)).write.parquet(path)
    return demand.forecast_demand(spark.read.parquet(path))


def build_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the link from every store and customer address to its location; count them per location."""
    path = new_work_dir(spark, "location-links")
    location.location_links(_store_dim(spark, root), _dimension(spark, root)).write.parquet(path)
    return location.location_dimension(spark.read.parquet(path))


def link_sales_to_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its customer's and product's version on the day of sale."""
    return fact_history.link_sales_to_versions(_fact(spark, root), scd2_customer_history(spark, root), product_category_history(spark, root))
