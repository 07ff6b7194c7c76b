"""History and reports derived from the folded customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.text import address_is_valid
from ..operators.keys import existing_keys, new_keys
from ..specs import ADDRESS_ROLES, CUSTOMER_DIM_SCHEMA
from .customer import assemble_changes, to_dimension

SCD2_TRACKED = (
    "email",
    "is_active",
    "billing_city",
    "billing_state",
    "billing_zip",
    "shipping_city",
    "shipping_state",
    "shipping_zip",
)


def activation_history(versions: DataFrame) -> DataFrame:
    """Every deactivation and reactivation the load applies, with its date."""
    return versions.where(F.col("_reactivated") | F.col("_deactivated")).select(
        "customer_key",
        "batch_id",
        F.when(F.col("_deactivated"), F.lit("deactivated")).otherwise(F.lit("reactivated")).alias("transition"),
        F.col("_changed_on").alias("event_date"),
    )


def dimension_change_log(versions: DataFrame) -> DataFrame:
    """Column-level differences between consecutive versions of each key."""
    dim = to_dimension(versions, keep=("batch_id",))
    compared = [f.name for f in CUSTOMER_DIM_SCHEMA.fields if f.name not in ("surrogate_key", "customer_key")]
    w = Window.partitionBy("customer_key").orderBy("batch_id")
    prev = {c: F.lag(c).over(w) for c in compared}
    has_prev = F.lag("batch_id").over(w).isNotNull()
    diffs = F.array(
        *[
            F.when(
                ~prev[c].eqNullSafe(F.col(c)),
                F.struct(
                    F.lit(c).alias("column_name"),
                    prev[c].cast("string").alias("old_value"),
                    F.col(c).cast("string").alias("new_value"),
                ),
            )
            for c in compared
        ]
    )
    return (
        dim.select("batch_id", "customer_key", has_prev.alias("_has_prev"), diffs.alias("_d"))
        .where("_has_prev")
        .select("batch_id", "customer_key", F.explode(F.array_compact("_d")).alias("d"))
        .select("batch_id", "customer_key", "d.column_name", "d.old_value", "d.new_value")
    )


def scd2_history(versions: DataFrame, tracked=SCD2_TRACKED) -> DataFrame:
    """Type 2 versions: a new one whenever a batch changes a tracked column."""
    w = Window.partitionBy("customer_key").orderBy("batch_id")
    first = F.lag("batch_id").over(w).isNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    opened = versions.select("customer_key", "batch_id", *tracked, (first | changed).alias("_opens")).where("_opens")
    nxt = F.lead("batch_id").over(w)
    return opened.select(
        "customer_key",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("batch_id").alias("valid_from_batch"),
        nxt.alias("valid_to_batch"),
        nxt.isNull().alias("is_current_row"),
        *tracked,
    )


def load_audit(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per batch: rows staged, new and updated keys, quarantined addresses, dimension size."""
    top = customers.select("batch_id").unionByName(addresses.select("batch_id")).agg(F.max("batch_id").alias("hi"))
    batches = top.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("hi"))).alias("batch_id"))
    c_rows = customers.groupBy("batch_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    a_rows = addresses.groupBy("batch_id").agg(F.count(F.lit(1)).alias("address_rows"))
    new = new_keys(customers).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    assembled = assemble_changes(customers, addresses).select("batch_id", F.col("customer_key").alias("customer_id"))
    upd = (
        existing_keys(customers, addresses)
        .join(assembled, ["batch_id", "customer_id"], "left_semi")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("updated_keys"))
    )
    first = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("batch_id").alias("_first")
    )
    typed = addresses.where(F.col("customer_address_type").isin(*ADDRESS_ROLES.values())).distinct()
    bad = typed.join(first, "customer_id", "left").where(
        F.col("customer_id").isNull()
        | ~address_is_valid(F.col("customer_address"))
        | F.col("_first").isNull()
        | (F.col("_first") > F.col("batch_id"))
    )
    quarantined = bad.groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined_addresses"))
    out = batches
    for part in (c_rows, a_rows, new, upd, quarantined):
        out = out.join(part, "batch_id", "left")
    counts = ["customer_rows", "address_rows", "new_keys", "updated_keys", "quarantined_addresses"]
    out = out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("dimension_rows", F.sum("new_keys").over(running).cast("bigint"))


def referral_mix_by_month(dim: DataFrame) -> DataFrame:
    return dim.groupBy(month_of(F.col("start_date")).alias("start_month"), "referral_type").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("is_active"), 1)).alias("active_customers")
    )


def active_customers_by_state(dim: DataFrame) -> DataFrame:
    return dim.groupBy("shipping_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_customers"),
        F.count(F.when(F.col("is_preferred"), 1)).alias("preferred_customers"),
    )


def orders_after_deactivation(dim: DataFrame, current_orders: DataFrame) -> DataFrame:
    gone = dim.where(F.col("is_active") == F.lit(False)).select("customer_key", "deactivation_date")
    o = current_orders.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        F.to_date("order_execution_time").alias("order_date"),
        F.coalesce(F.col("order_cancelled"), F.lit(False)).alias("cancelled"),
    )
    return (
        o.join(gone, "customer_key")
        .where(F.col("order_date") > F.col("deactivation_date"))
        .select("order_id", "customer_key", "order_date", "deactivation_date", "cancelled")
    )


def loyalty_match_report(current_sales: DataFrame, owners: DataFrame) -> DataFrame:
    numbered = current_sales.where(F.col("store_sales_loyalty_number").isNotNull()).join(
        owners, F.col("store_sales_loyalty_number") == F.col("loyalty_number"), "left"
    )
    s = numbered.unionByName(
        current_sales.where(F.col("store_sales_loyalty_number").isNull()), allowMissingColumns=True
    )
    status = (
        F.when(F.col("store_sales_loyalty_number").isNull(), F.lit("no_number"))
        .when(F.col("owner_count") == 1, F.lit("matched"))
        .when(F.col("owner_count") >= 2, F.lit("ambiguous"))
        .otherwise(F.lit("unknown"))
    )
    return (
        s.withColumn("status", status)
        .groupBy(month_of(F.col("store_sales_transaction_date")).alias("sales_month"), "status")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.countDistinct(F.when(F.col("status") == "matched", F.col("owner_key"))).alias("customers"),
        )
    )
