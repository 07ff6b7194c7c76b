"""The stored sales fact: files by date, every batch readable.

A batch adds the new versions of the rows it changes to their dates' files.  A
row whose date changes also leaves a mark under its old date, so each date is complete
on its own and a query for a few days reads only their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ..specs import SALES_FACT_SCHEMA
from .fact_history import fact_versions, touched_keys
from .sales import FACT_COLUMNS, fact_source_reconciliation
from .warehouse import Warehouse

SCHEMA = StructType([*SALES_FACT_SCHEMA.fields, StructField("removed", BooleanType())])
KEY = ["channel", "source_id"]


def versions_from(versions: DataFrame, first: int, late: bool) -> DataFrame:
    """What a commit of batches from ``first`` on adds, with ``batch_id`` in place of the stretch.

    A late batch restates its keys for all batches after it, starting with how they stood in ``first``.
    """
    rows = versions.where(F.col("until") > first) if late else versions.where(F.col("since") >= first)
    return rows.withColumn("batch_id", F.greatest("since", F.lit(first)).cast("bigint")).drop("since", "until")


class SalesFactTable:
    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("sales_fact", SCHEMA, ["date_key", *KEY], whole_history=True, partition_by="date_key")

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        return self.table.snapshot(as_of).where("NOT removed").select(*FACT_COLUMNS)

    def upsert(self, staged: dict[str, DataFrame], owners: DataFrame, batches: list[int], before: DataFrame | None = None) -> None:
        """Add what ``batches`` change; ``staged`` holds the source rows of all batches so far, these included.

        ``owners`` and ``before`` are the loyalty numbers' owners with and without these batches.
        """
        done, first = self.table.committed_batches(), min(batches)
        late = any(b > first for b in done)
        orders, lines, sales = staged["order1"], staged["order_line_item"], staged["store_sales"]
        others = staged["ecom_customer"], staged["product"], staged["store"]
        if done:
            numbers = owners if before is None else owners.unionByName(before)
            line_ids, sale_ids = touched_keys(orders, lines, sales, numbers.where(F.col("batch_id") >= first), *others, batches)
            lines, sales = lines.join(line_ids, "order_line_item_id", "left_semi"), sales.join(sale_ids, "store_sales_id", "left_semi")
        versions = fact_versions(orders, lines, sales, owners, *others).withColumn("removed", F.lit(False))

        # A row that moves to another date is marked as gone under the old one.
        w = Window.partitionBy(*KEY).orderBy("since")
        versions = versions.withColumns({"_before": F.lag("date_key").over(w), "_moved": F.lag("since").over(w).isNotNull()})
        moved = F.col("_moved") & ~F.col("_before").eqNullSafe(F.col("date_key"))
        names = ["since", "until", *SCHEMA.names]
        own = F.struct(*names)
        gone = {"date_key": F.col("_before"), "removed": F.lit(True)}
        mark = F.struct(*[gone.get(n, F.col(n)).alias(n) for n in names])
        rows = versions_from(versions.select(F.inline(F.when(moved, F.array(own, mark)).otherwise(F.array(own)))), first, late)
        if late:
            rows = rows.unionByName(self._left_behind(rows, line_ids, sale_ids, first))
        self.table.commit(rows, batches)

    def _left_behind(self, rows: DataFrame, line_ids: DataFrame, sale_ids: DataFrame, first: int) -> DataFrame:
        """Marks under dates that earlier commits gave to rows which a late batch puts elsewhere."""
        touched = line_ids.select(F.lit("online").alias("channel"), F.col("order_line_item_id").alias("source_id")).unionByName(
            sale_ids.select(F.lit("store").alias("channel"), F.col("store_sales_id").alias("source_id"))
        )
        stored = self.table.history().select("date_key", *KEY).distinct().join(touched, KEY, "left_semi")
        stated = rows.where(F.col("batch_id") == first).select(F.col("date_key").alias("_date"), *[F.col(k).alias(f"_{k}") for k in KEY])
        same = F.col("date_key").eqNullSafe(F.col("_date")) & (F.col("channel") == F.col("_channel")) & (F.col("source_id") == F.col("_source_id"))
        marks = stored.join(stated, same, "left_anti")
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SALES_FACT_SCHEMA.fields if f.name not in ("date_key", *KEY)]
        return marks.select("date_key", *KEY, *empty, F.lit(True).alias("removed"), F.lit(first).cast("bigint").alias("batch_id"))

    def check_totals(self, staged: dict[str, DataFrame]) -> None:
        """Raise an error unless rows and amounts equal those of the sources, per channel and day."""
        report = fact_source_reconciliation(self.snapshot(), staged["order1"], staged["order_line_item"], staged["store_sales"])
        wrong = report.where(~F.coalesce("is_balanced", F.lit(False)) & ~(F.col("source_amount").isNull() & F.col("fact_amount").isNull())).take(5)
        if wrong:
            raise ValueError(f"the sales fact differs from its sources: {wrong}")
