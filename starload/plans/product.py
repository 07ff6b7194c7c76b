"""The product dimension, its history, and supplier coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.fold import fold_patches, latest_state
from ..operators.keys import dense_sequence
from ..operators.periods import joined_during, periods
from ..specs import INV_SUPPLIER, PRODUCT, PRODUCT_DIM_SCHEMA

PRODUCT_ATTRIBUTES = [c for c in PRODUCT.columns if c not in ("product_id", "batch_id")]
SUPPLIER_ATTRIBUTES = [c for c in INV_SUPPLIER.columns if c not in ("supplier_id", "batch_id")]


def product_versions(products: DataFrame) -> DataFrame:
    return fold_patches(products, "product_id", "product_updated_at", PRODUCT_ATTRIBUTES, "product_inserted_at")


def supplier_state(suppliers: DataFrame) -> DataFrame:
    return latest_state(fold_patches(suppliers, "supplier_id", "supplier_updated_at", SUPPLIER_ATTRIBUTES))


def product_dimension(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per product with its preferred supplier's current name and status."""
    state = latest_state(product_versions(products))
    keyed = dense_sequence(state, "first_batch_id", "product_id", out="product_surrogate_key")
    sup = supplier_state(suppliers).select(
        F.col("supplier_id").alias("product_preferred_supplier_id"), "supplier_name", "supplier_is_active"
    )
    return keyed.join(sup, "product_preferred_supplier_id", "left").select("product_surrogate_key", *_dimension_columns())


def _dimension_columns() -> list[Column]:
    """The dimension's columns from a folded product joined with its supplier."""
    return [
        *[F.col(c) for c in PRODUCT_DIM_SCHEMA.names if c not in ("product_surrogate_key", "start_date", "last_update_date")],
        F.to_date("first_inserted_at").alias("start_date"),
        F.to_date("product_updated_at").alias("last_update_date"),
    ]


def product_dimension_versions(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The dimension's rows, without surrogate keys, and the batches ``since <= batch < until`` in which they held."""
    folded = fold_patches(suppliers, "supplier_id", "supplier_updated_at", SUPPLIER_ATTRIBUTES)
    supplier = ["supplier_name", "supplier_is_active"]
    rows = periods(product_versions(products), "product_id")
    rows = joined_during(rows, F.col("product_preferred_supplier_id"), folded, "supplier_id", "supplier", supplier)
    rows = rows.select("*", *[F.col("supplier")[c].alias(c) for c in supplier])
    return rows.select("since", "until", "first_batch_id", *_dimension_columns())


def product_category_history(products: DataFrame) -> DataFrame:
    """Periods in which each product carried each folded category."""
    v = product_versions(products).select("product_id", "batch_id", "product_category")
    w = Window.partitionBy("product_id").orderBy("batch_id")
    prev = F.lag("product_category").over(w)
    opens = v.withColumn(
        "_opens", F.lag("batch_id").over(w).isNull() | ~prev.eqNullSafe(F.col("product_category"))
    ).where("_opens")
    return opens.select(
        "product_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("batch_id").alias("valid_from_batch"),
        F.lead("batch_id").over(w).alias("valid_to_batch"),
        "product_category",
    )


def product_price_changes(products: DataFrame) -> DataFrame:
    """Every batch that changed a product's folded unit cost."""
    v = product_versions(products).select("product_id", "batch_id", "product_unit_cost")
    w = Window.partitionBy("product_id").orderBy("batch_id")
    old = F.lag("product_unit_cost").over(w)
    return (
        v.select(
            "product_id",
            "batch_id",
            old.alias("old_cost"),
            F.col("product_unit_cost").alias("new_cost"),
            F.lag("batch_id").over(w).isNotNull().alias("_existed"),
        )
        .where(F.col("_existed") & ~F.col("old_cost").eqNullSafe(F.col("new_cost")))
        .select(
            "product_id",
            "batch_id",
            "old_cost",
            "new_cost",
            F.when(F.col("old_cost") != 0, (F.col("new_cost") - F.col("old_cost")) / F.col("old_cost")).alias(
                "pct_change"
            ),
        )
    )


def supplier_product_coverage(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    dim = product_dimension(products, suppliers)
    known = suppliers.select(F.col("supplier_id").alias("product_preferred_supplier_id")).distinct()
    known = known.withColumn("_known", F.lit(True))
    offered = ~F.coalesce(F.col("product_discontinued"), F.lit(False)) & ~F.coalesce(
        F.col("product_no_longer_offered"), F.lit(False)
    )
    return (
        dim.where(F.col("product_preferred_supplier_id").isNotNull())
        .join(known, "product_preferred_supplier_id", "left")
        .groupBy("product_preferred_supplier_id")
        .agg(
            F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
            F.first("supplier_is_active", ignorenulls=True).alias("supplier_is_active"),
            F.coalesce(F.first("_known", ignorenulls=True), F.lit(False)).alias("is_known"),
            F.count(F.lit(1)).alias("products"),
            F.count(F.when(offered, 1)).alias("offered_products"),
        )
        .withColumnRenamed("product_preferred_supplier_id", "supplier_id")
    )


def product_state_periods(products: DataFrame) -> DataFrame:
    """Folded product versions with their batch validity [valid_from, valid_to)."""
    v = product_versions(products)
    w = Window.partitionBy("product_id").orderBy("batch_id")
    return v.withColumn("valid_to_batch", F.lead("batch_id").over(w)).withColumnRenamed(
        "batch_id", "valid_from_batch"
    )
