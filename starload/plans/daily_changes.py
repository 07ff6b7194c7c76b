"""A whole day of generated changes: updates and new rows of every source table, linked as the real feeds are.

Updates come first.  New products, customers and orders follow, as many as
were updated; then every customer of the day gets an address and every order
of the day its lines, whether it is new or updated.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import synth
from ..operators.latest import current_image
from ..sources.stage import extract_batches, read_batches
from ..specs import CUSTOMER_ADDRESS, ECOM_CUSTOMER, INV_SUPPLIER, ORDER1, ORDER_LINE_ITEM, PRODUCT, SOURCE_TABLES, TableSpec

UPDATED_SHARE = 0.01
LINES_PER_ORDER = 5


def _suffixed(rows: DataFrame, spec: TableSpec, at: str, batch: int) -> DataFrame:
    """The rows with the update mark on their updatable column, stamped with the new time and batch."""
    changed = {c: F.concat(c, F.lit(synth.UPDATE_SUFFIX)) for c in spec.mutable}
    stamps = {spec.updated_at: F.lit(at).cast("timestamp_ntz"), spec.batch_column: F.lit(batch).cast("bigint")}
    return rows.withColumns(changed | stamps)


def generate_day(sources: dict[str, DataFrame], stage: str, at: str, seed: int) -> DataFrame:
    """Stage the next batch of all source tables; return one row per changed row.

    ``sources`` holds every change table under its name.  The batch follows
    the greatest one of any table.  Staged rows are whole; the result names
    the operation, the new value of an update and the parent of a new address
    or line.  The same seed gives the same day.
    """
    spark = sources[PRODUCT.name].sparkSession
    sizes = {
        spec.name: sources[spec.name].agg(F.max(spec.key), F.max(spec.batch_column), F.countDistinct(spec.key)).first()
        for spec in SOURCE_TABLES
    }
    batch = 1 + max(r[1] or 0 for r in sizes.values())
    top = {name: r[0] or 0 for name, r in sizes.items()}
    updated = {name: ceil(r[2] * UPDATED_SHARE) for name, r in sizes.items()}

    def updates(spec: TableSpec) -> DataFrame:
        rows = sources[spec.name]
        chosen = synth.sample_many(rows.where(F.col(spec.key).isNotNull()), spec.key, updated[spec.name], seed)
        return _suffixed(current_image(rows.join(chosen, spec.key, "left_semi"), spec.key, spec.updated_at), spec, at, batch)

    def linked(rows: DataFrame, spec: TableSpec, to: TableSpec, copies: dict[str, str]) -> DataFrame:
        rows_to_pick = current_image(sources[to.name], to.key, to.updated_at, columns=list(copies))
        if to.parent:
            rows_to_pick = rows_to_pick.where(F.col(to.parent[0]).isNotNull())
        return synth.attach_references(rows, rows_to_pick, to.key, copies, spec.key, seed)

    def new(spec: TableSpec) -> DataFrame:
        return synth.generate_rows(spark, spec, top[spec.name] + 1, updated[spec.name], at, batch)

    def children(spec: TableSpec, parent: TableSpec, k: int) -> DataFrame:
        parents = read_batches(spark, parent, stage, [batch])
        return synth.fill_rows(synth.fan_out(parents, parent.key, k, top[spec.name] + 1, spec.key), spec, at, batch)

    def inserts(spec: TableSpec) -> DataFrame | None:
        if spec is ECOM_CUSTOMER:
            return new(spec)
        if spec is PRODUCT and updated[spec.name]:
            return linked(new(spec), spec, INV_SUPPLIER, {"supplier_id": "product_preferred_supplier_id"})
        if spec is ORDER1 and updated[spec.name]:
            return linked(new(spec), spec, CUSTOMER_ADDRESS, {"customer_id": "customer_id", "customer_address_id": "order_shipping_address_id"})
        if spec is CUSTOMER_ADDRESS:
            return children(spec, ECOM_CUSTOMER, 1)
        if spec is ORDER_LINE_ITEM and updated[ORDER1.name]:
            copies = {"product_id": "order_line_item_product_id", "product_unit_cost": "order_line_item_unit_price"}
            return linked(children(spec, ORDER1, LINES_PER_ORDER), spec, PRODUCT, copies)
        return None

    report = []
    # Customers and orders precede their addresses and lines, which read them from the stage.
    for spec in SOURCE_TABLES:
        added = inserts(spec)
        rows = updates(spec) if added is None else updates(spec).unionByName(added)
        extract_batches(spark, rows, spec, stage, [batch])
        is_new = F.col(spec.key) > top[spec.name]
        parent = F.col(spec.parent[0]) if spec in (CUSTOMER_ADDRESS, ORDER_LINE_ITEM) else F.lit(None)
        report.append(
            read_batches(spark, spec, stage, [batch]).select(
                F.lit(spec.name).alias("source_table"),
                F.col(spec.key).alias("source_key"),
                F.when(is_new, "insert").otherwise("update").alias("operation"),
                F.when(is_new, parent).cast("bigint").alias("parent_key"),
                F.when(~is_new, spec.mutable[0]).alias("changed_column"),
                F.when(~is_new, F.col(spec.mutable[0])).alias("new_value"),
                F.col(spec.batch_column).alias("batch_id"),
            )
        )
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
