"""The customer dimension: a Type 1 merge of customer and address changes.

The load is a fold over batches in ascending order, where each batch's change
patches the prior row (a NULL keeps the old value).  Folding one batch at a
time would cost one job per batch; instead the whole fold is one plan:

* each (batch, customer) is first reduced to a single sparse change row, so a
  key has at most one row per batch however hot it is in the raw feeds;
* a patched value after batch b is the last non-NULL value of that column in
  batches up to b, which is ``last(..., ignorenulls)`` over a per-key window
  ordered by batch;
* activation changes compare the incoming flag with the folded flag of the
  previous batches, again a window over the same partitioning.

The result holds every version of every key, one row per (key, batch) that
changed it; the dimension after any batch is the latest version per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import address_is_valid, address_parts, decode_referral
from ..operators.keys import dense_sequence
from ..operators.latest import latest_in_batch, latest_per_key
from ..specs import ADDRESS_COLUMNS, ADDRESS_PARTS, ADDRESS_ROLES, CUSTOMER_ATTRIBUTES, CUSTOMER_DIM_SCHEMA

EFFECTIVE_DATE = "2020-10-10"
OPEN_END_DATE = "2099-12-31"
NOT_AVAILABLE = "N/A"

DIM_COLUMNS = [f.name for f in CUSTOMER_DIM_SCHEMA.fields]


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """One row per distinct address text: validity and its five parts."""
    text = F.col("customer_address")
    parts = address_parts(text)
    return addresses.select("customer_address").distinct().select(
        "customer_address",
        address_is_valid(text).alias("is_valid"),
        parts["name"].alias("address_name"),
        parts["street_number"].alias("street_number"),
        parts["city"].alias("city"),
        parts["state"].alias("state"),
        parts["zip"].alias("zip"),
    )


def decode_referral_codes(customers: DataFrame) -> DataFrame:
    return customers.select("customer_referral_type").distinct().select(
        "customer_referral_type", decode_referral(F.col("customer_referral_type")).alias("referral_type")
    )


def pivot_address_roles(addresses: DataFrame) -> DataFrame:
    """One row per (batch, customer) with its chosen billing and shipping parts.

    Per (batch, customer, role) the latest row wins; if its text is invalid
    the role gives nothing, with no fallback to an older row.
    """
    typed = addresses.where(
        F.col("customer_id").isNotNull() & F.col("customer_address_type").isin(*ADDRESS_ROLES.values())
    )
    chosen = latest_per_key(
        typed,
        ["batch_id", "customer_id", "customer_address_type"],
        ["customer_address_updated_at", "customer_address_id"],
    )
    text = F.col("customer_address")
    parts = address_parts(text)
    chosen = chosen.where(address_is_valid(text)).select(
        "batch_id",
        "customer_id",
        "customer_address_type",
        *[parts[p].alias(p) for p in ADDRESS_PARTS],
        F.col("customer_address_updated_at").alias("updated_at"),
    )
    aggs = []
    for role, code in ADDRESS_ROLES.items():
        is_role = F.col("customer_address_type") == code
        for p in (*ADDRESS_PARTS, "updated_at"):
            aggs.append(F.max(F.when(is_role, F.col(p))).alias(f"{role}_{p}"))
    return chosen.groupBy("batch_id", "customer_id").agg(*aggs)


def customer_changes(customers: DataFrame) -> DataFrame:
    """The latest customer row of each (batch, customer), mapped to dimension names."""
    latest = latest_in_batch(customers, "customer_id", "customer_updated_at")
    cols = [F.col("batch_id"), F.col("customer_id").alias("customer_key")]
    for a in CUSTOMER_ATTRIBUTES:
        src = F.col(f"customer_{a}")
        cols.append((decode_referral(src) if a == "referral_type" else src).alias(a))
    cols += [
        F.col("customer_inserted_at").alias("inserted_at"),
        F.col("customer_updated_at").alias("updated_at"),
    ]
    return latest.select(*cols)


def assemble_changes(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One sparse change row per (batch, customer) from either feed."""
    pivot = pivot_address_roles(addresses).withColumnRenamed("customer_id", "customer_key")
    joined = customer_changes(customers).join(pivot, ["batch_id", "customer_key"], "full_outer")
    address_cols = [f"{r}_{p}" for r in ADDRESS_ROLES for p in ADDRESS_PARTS]
    return joined.select(
        "batch_id",
        "customer_key",
        *CUSTOMER_ATTRIBUTES,
        "inserted_at",
        "updated_at",
        *address_cols,
        F.greatest("updated_at", "billing_updated_at", "shipping_updated_at").alias("last_change_at"),
    )


def _event(value: Column) -> Column:
    return F.struct(value.alias("v"))


def fold_customer_changes(changes: DataFrame, keys: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Fold sparse change rows into patched versions, one per (customer_key, batch_id).

    ``keys`` gives (customer_key, first_batch_id, surrogate_key) of every key
    the fold may insert; changes of other keys before their first batch, and
    of keys neither in ``keys`` nor in ``prior``, are left out (their
    addresses are quarantined upstream).  ``prior`` is the dimension the
    batches apply to, or None for an empty one.
    """
    ch = changes.join(keys, "customer_key", "left")
    if prior is not None:
        known = prior.select("customer_key", F.lit(True).alias("_known"))
        ch = ch.join(known, "customer_key", "left")
        ch = ch.where(F.col("_known") | (F.col("batch_id") >= F.col("first_batch_id")))
        is_insert = F.col("_known").isNull() & (F.col("batch_id") == F.col("first_batch_id"))
    else:
        ch = ch.where(F.col("batch_id") >= F.col("first_batch_id"))
        is_insert = F.col("batch_id") == F.col("first_batch_id")

    addr = {c: F.when(is_insert, F.coalesce(F.col(c), F.lit(NOT_AVAILABLE))).otherwise(F.col(c)) for c in ADDRESS_COLUMNS}
    rows = ch.select(
        "customer_key",
        "batch_id",
        F.col("surrogate_key").alias("_new_sk"),
        is_insert.alias("_insert"),
        F.lit(False).alias("_seed"),
        *CUSTOMER_ATTRIBUTES,
        *[addr[c].alias(c) for c in ADDRESS_COLUMNS],
        "inserted_at",
        "updated_at",
        F.to_date("last_change_at").alias("_last_change"),
        F.col("is_active").alias("_incoming_active"),
    )
    seed_act = seed_deact = seed_start = None
    if prior is not None:
        touched = ch.select("customer_key").distinct()
        seed = prior.join(touched, "customer_key", "left_semi").select(
            "customer_key",
            F.lit(-1).cast("bigint").alias("batch_id"),
            F.col("surrogate_key").alias("_new_sk"),
            F.lit(False).alias("_insert"),
            F.lit(True).alias("_seed"),
            *CUSTOMER_ATTRIBUTES,
            *ADDRESS_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("inserted_at"),
            F.lit(None).cast("timestamp_ntz").alias("updated_at"),
            F.col("last_update_date").alias("_last_change"),
            F.lit(None).cast("boolean").alias("_incoming_active"),
            F.col("activation_date").alias("_seed_act"),
            F.col("deactivation_date").alias("_seed_deact"),
            F.col("start_date").alias("_seed_start"),
        )
        rows = rows.withColumns(
            {
                "_seed_act": F.lit(None).cast("date"),
                "_seed_deact": F.lit(None).cast("date"),
                "_seed_start": F.lit(None).cast("date"),
            }
        ).unionByName(seed)
        seed_act, seed_deact, seed_start = F.col("_seed_act"), F.col("_seed_deact"), F.col("_seed_start")

    w = Window.partitionBy("customer_key").orderBy("batch_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    prior_active = F.last("is_active", ignorenulls=True).over(before)
    incoming = F.col("_incoming_active")
    with_flags = rows.withColumns(
        {
            "_reactivated": ~F.col("_insert") & ~F.col("_seed") & (prior_active == F.lit(False)) & (incoming == F.lit(True)),
            "_deactivated": ~F.col("_insert") & ~F.col("_seed") & (prior_active == F.lit(True)) & (incoming == F.lit(False)),
        }
    )
    changed_on = F.to_date("updated_at")
    act_event = F.when(F.col("_insert"), _event(F.to_date("inserted_at"))).when(
        F.col("_reactivated"), _event(changed_on)
    )
    deact_event = (
        F.when(F.col("_insert") | F.col("_reactivated"), _event(F.lit(OPEN_END_DATE).cast("date")))
        .when(F.col("_deactivated"), _event(changed_on))
    )
    start_event = F.when(F.col("_insert"), _event(F.to_date("inserted_at")))
    if seed_act is not None:
        act_event = F.when(F.col("_seed"), _event(seed_act)).otherwise(act_event)
        deact_event = F.when(F.col("_seed"), _event(seed_deact)).otherwise(deact_event)
        start_event = F.when(F.col("_seed"), _event(seed_start)).otherwise(start_event)

    folded = {c: F.last(c, ignorenulls=True).over(upto) for c in (*CUSTOMER_ATTRIBUTES, *ADDRESS_COLUMNS)}
    out = with_flags.select(
        "customer_key",
        "batch_id",
        "_seed",
        "_insert",
        "_reactivated",
        "_deactivated",
        F.first("_new_sk", ignorenulls=True).over(upto).alias("surrogate_key"),
        *[folded[c].alias(c) for c in folded],
        F.last(act_event, ignorenulls=True).over(upto)["v"].alias("activation_date"),
        F.last(deact_event, ignorenulls=True).over(upto)["v"].alias("deactivation_date"),
        F.first(start_event, ignorenulls=True).over(upto)["v"].alias("start_date"),
        F.last("_last_change", ignorenulls=True).over(upto).alias("last_update_date"),
        F.to_date("updated_at").alias("_changed_on"),
        F.lead("batch_id").over(w).isNull().alias("_is_last"),
    )
    return out.where(~F.col("_seed"))


def to_dimension(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape folded versions into the 31 dimension columns (plus ``keep``)."""
    fixed = {
        "effective_date": F.lit(EFFECTIVE_DATE).cast("date"),
        "expiration_date": F.lit(OPEN_END_DATE).cast("date"),
        "is_current_row": F.lit(True),
        "age_cohort": F.lit(NOT_AVAILABLE),
    }
    return versions.select(
        *[
            (fixed[f.name] if f.name in fixed else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in CUSTOMER_DIM_SCHEMA.fields
        ],
        *keep,
    )


def customer_keys(customers: DataFrame, start: int = 1, exclude: DataFrame | None = None) -> DataFrame:
    """(customer_key, first_batch_id, surrogate_key) of keys to insert, numbered from ``start``."""
    fb = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_key"))
        .agg(F.min("batch_id").alias("first_batch_id"))
    )
    if exclude is not None:
        fb = fb.join(exclude.select("customer_key"), "customer_key", "left_anti")
    return dense_sequence(fb, "first_batch_id", "customer_key", start=start)


def customer_versions(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every version of the dimension from an empty start over all batches."""
    return fold_customer_changes(assemble_changes(customers, addresses), customer_keys(customers))


def customer_dimension(customers: DataFrame, addresses: DataFrame, through_batch: int | None = None) -> DataFrame:
    """The Type 1 customer dimension after all batches (or those up to ``through_batch``)."""
    if through_batch is not None:
        customers = customers.where(F.col("batch_id") <= through_batch)
        addresses = addresses.where(F.col("batch_id") <= through_batch)
    return to_dimension(customer_versions(customers, addresses).where("_is_last"))


def quarantined_addresses(
    customers: DataFrame, addresses: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Address rows the load sets aside, with the reason.

    Only rows typed exactly B or S take part in the load; of those, a NULL
    customer id, an invalid text, or a customer with no customer row in this
    or an earlier batch (nor in ``known``, the keys already loaded) is
    rejected.  Rows of any other type are set aside as untyped.
    """
    typed = addresses.where(F.col("customer_address_type").isin(*ADDRESS_ROLES.values()))
    fb = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("batch_id").alias("_first"))
    )
    if known is not None:
        fb = fb.unionByName(
            known.select(F.col("customer_key").alias("customer_id"), F.lit(-1).cast("bigint").alias("_first"))
        ).groupBy("customer_id").agg(F.min("_first").alias("_first"))
    j = typed.join(fb, "customer_id", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("keyless"))
        .when(~address_is_valid(F.col("customer_address")), F.lit("malformed"))
        .when(F.col("_first").isNull() | (F.col("_first") > F.col("batch_id")), F.lit("orphan"))
    )
    untyped = addresses.where(
        ~F.coalesce(F.col("customer_address_type").isin(*ADDRESS_ROLES.values()), F.lit(False))
    ).withColumn("reason", F.lit("untyped"))
    typed_rejects = j.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_first")
    return typed_rejects.unionByName(untyped)
