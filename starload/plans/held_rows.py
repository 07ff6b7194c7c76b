"""Source rows that arrive before what they name, held back until it has arrived.

A row is released in the first batch, not before its own, by which every id
it needs has a released row.  Customers, products and stores need nothing, an
order needs its customer, and a line its order, so releases follow from each
other in a fixed order of tables, without a loop over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import first_batch
from ..specs import SPECS

#: What each table's rows need: the column that names it, and where it is found.
NEEDS = {
    "customer_address": {"customer": ("customer_id", "ecom_customer")},
    "order1": {"customer": ("customer_id", "ecom_customer")},
    "order_line_item": {"order": ("order_id", "order1"), "product": ("order_line_item_product_id", "product")},
    "store_sales": {"product": ("store_sales_product_id", "product"), "store": ("store_sales_store_id", "store")},
}


def releases(rows: DataFrame, table: str, known: dict[str, DataFrame]) -> DataFrame:
    """(key, batch_id, released_batch_id, missing) for each key and batch of a table.

    ``known`` gives the first batch with a released row, ``(key,
    first_batch_id)``, of every table that is named.  The release is NULL for
    rows that need something that never arrives.
    """
    key, never = SPECS[table].key, F.lit(None).cast("bigint")
    ready, missing = [F.col("batch_id")], []
    # Only keys and ids travel; repeated rows need the same.
    rows = rows.select(key, "batch_id", *[column for column, _ in NEEDS[table].values()]).distinct()
    for what, (column, named) in NEEDS[table].items():
        first = known[named].select(F.col(SPECS[named].key).alias(f"_{what}_id"), F.col("first_batch_id").alias(f"_{what}"))
        rows = rows.join(first, F.col(column) == F.col(f"_{what}_id"), "left")
        needed, arrived = F.col(column).isNotNull(), F.col(f"_{what}")
        ready.append(F.when(~needed, F.col("batch_id")).otherwise(arrived))
        missing.append(F.when(needed & (arrived.isNull() | (arrived > F.col("batch_id"))), F.lit(what)))
    waits = F.exists(F.array(*ready), lambda b: b.isNull())
    each = rows.select(key, "batch_id", F.when(~waits, F.greatest(*ready)).alias("_ready"), *[m.alias(f"_no_{i}") for i, m in enumerate(missing)])
    return each.groupBy(key, "batch_id").agg(
        F.when(F.count("_ready") == F.count(F.lit(1)), F.max("_ready")).otherwise(never).alias("released_batch_id"),
        F.array_compact(F.array(*[F.max(f"_no_{i}") for i in range(len(missing))])).alias("missing"),
    )


def hold_rows(sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every row under the batch that releases it, and report those that had to wait.

    ``<folder>/<table>`` holds the whole rows of a table once each, one
    partition per ``released_batch_id``; a load reads the partition of its
    batch.  Rows that are never released stay in the partition without a batch.
    """
    spark = sources["order1"].sparkSession
    known = {name: first_batch(sources[name], SPECS[name].key) for name in ("ecom_customer", "product", "store")}
    report = []
    for table in NEEDS:
        key, rows = SPECS[table].key, sources[table]
        found = releases(rows, table, known)
        path = f"{folder}/{table}"
        whole = rows.join(found, [key, "batch_id"])
        whole.repartitionByRange("released_batch_id", key).write.partitionBy("released_batch_id").parquet(path)
        stored = spark.read.schema(whole.schema).parquet(path)
        if table == "order1":
            known[table] = stored.where(F.col("released_batch_id").isNotNull()).groupBy(key).agg(F.min("released_batch_id").alias("first_batch_id"))
        held = stored.where(F.size("missing") > 0)
        report.append(held.select(F.lit(table).alias("source_table"), F.col(key).alias("source_key"), "batch_id", "released_batch_id", "missing").distinct())
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
