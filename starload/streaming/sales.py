"""Streaming upserts into the sales fact and per-store daily totals.

Order, order line and store sale changes arrive as streams; each micro-batch
lands its rows (one folder per epoch, replay-safe) and then upserts only the
fact rows it can have changed: its own lines and sales, plus the landed lines
of any order it carries.  Those rows are recomputed from the current images
of everything landed so far and committed as new versions of the fact, keyed
by (channel, source_id).  A line that arrives before its order is corrected
when the order arrives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.money import MONEY, line_amount
from ..operators.latest import current_image
from ..plans import sales as S
from ..sources import fs
from ..sources.snapshots import VersionedTable
from ..specs import ORDER1, ORDER_LINE_ITEM, SALES_FACT_SCHEMA, STORE_SALES
from .common import file_stream, read_epochs, run_available, write_epoch

FACT_KEYS = ["channel", "source_id"]


class SalesFactStream:
    def __init__(self, spark: SparkSession, work: str, dimension: DataFrame, products: DataFrame, stores: DataFrame):
        self.spark = spark
        self.work = work.rstrip("/")
        self.fact = VersionedTable(spark, f"{self.work}/fact", SALES_FACT_SCHEMA, FACT_KEYS)
        # Reference tables are read once and kept beside the stream's state.
        self.dimension = self._materialize(dimension.select("customer_key", "loyalty_number"), "ref/customer")
        self.products = self._materialize(products.select("product_id").distinct(), "ref/product")
        self.stores = self._materialize(stores.select("store_id").distinct(), "ref/store")

    def _materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def landed(self, spec) -> DataFrame:
        return read_epochs(self.spark, f"{self.work}/landed/{spec.name}", spec.schema)

    def _commit(self, rows: DataFrame, source: str, epoch: int) -> None:
        """Commit recomputed fact rows under the next version id, once per (source, epoch)."""
        done = f"{self.work}/_applied/{source}-{epoch:010d}"
        if fs.exists(self.spark, done):
            return
        version = (self.fact.last_batch() or 0) + 1
        self.fact.commit(rows.withColumn("batch_id", F.lit(version).cast("bigint")), [version])
        fs.write_text_atomically(self.spark, done, str(version))

    def _online_rows(self, line_ids: DataFrame) -> DataFrame:
        lines = self.landed(ORDER_LINE_ITEM).join(line_ids, "order_line_item_id", "left_semi")
        return S.online_fact(self.landed(ORDER1), lines, self.dimension, self.products)

    def on_orders(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{self.work}/landed/{ORDER1.name}", epoch)
        orders = batch.select("order_id").distinct()
        lines = self.landed(ORDER_LINE_ITEM).join(orders, "order_id", "left_semi").select("order_line_item_id")
        self._commit(self._online_rows(lines.distinct()), "order1", epoch)

    def on_lines(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{self.work}/landed/{ORDER_LINE_ITEM.name}", epoch)
        ids = batch.select("order_line_item_id").where(F.col("order_line_item_id").isNotNull()).distinct()
        self._commit(self._online_rows(ids), "order_line_item", epoch)

    def on_store_sales(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{self.work}/landed/{STORE_SALES.name}", epoch)
        ids = batch.select("store_sales_id").where(F.col("store_sales_id").isNotNull()).distinct()
        sales = self.landed(STORE_SALES).join(ids, "store_sales_id", "left_semi")
        self._commit(S.store_fact(sales, self.dimension, self.products, self.stores), "store_sales", epoch)

    def result(self) -> DataFrame:
        return self.fact.snapshot()


def stream_sales_fact(
    spark: SparkSession,
    folder: str,
    work: str,
    dimension: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    patterns: dict[str, str] | None = None,
) -> DataFrame:
    job = SalesFactStream(spark, work, dimension, products, stores)
    patterns = patterns or {}
    for spec, handler in ((ORDER_LINE_ITEM, job.on_lines), (ORDER1, job.on_orders), (STORE_SALES, job.on_store_sales)):
        stream = file_stream(spark, folder, spec.schema, patterns.get(spec.name))
        run_available(stream, f"{work}/_checkpoint/{spec.name}", handler)
    return job.result()


def daily_store_totals(current_sales: DataFrame) -> DataFrame:
    t = F.upper(F.trim("store_sales_transaction_type"))
    sign = F.when(t == "SALE", F.lit(1)).when(t == "RETURN", F.lit(-1))
    counted = current_sales.withColumn("_sign", sign).where(F.col("_sign").isNotNull())
    return counted.groupBy("store_sales_store_id", "store_sales_transaction_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("store_sales_quantity") * F.col("_sign")).cast("bigint").alias("net_quantity"),
        F.coalesce(
            F.sum(line_amount(F.col("store_sales_quantity"), F.col("store_sales_unit_price")) * F.col("_sign")),
            F.lit(0),
        ).cast(MONEY).alias("net_amount"),
    )


def stream_store_daily_totals(spark: SparkSession, folder: str, work: str, pattern: str | None = None) -> DataFrame:
    """Upsert each sale's current image per micro-batch; totals are aggregated over the current images.

    A corrected sale replaces its earlier image, so its old contribution
    disappears from whatever (store, day) it was in; a repeated row is the
    same image again.
    """
    payload = StructType([f for f in STORE_SALES.schema.fields if f.name != "batch_id"])
    table = VersionedTable(spark, f"{work}/current_sales", payload, ["store_sales_id"])
    staged = f"{work}/landed"

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch in table.committed_batches():
            return
        write_epoch(batch, staged, epoch)
        ids = batch.select("store_sales_id").where(F.col("store_sales_id").isNotNull()).distinct()
        rows = read_epochs(spark, staged, STORE_SALES.schema).join(ids, "store_sales_id", "left_semi")
        cur = current_image(rows, "store_sales_id", "store_sales_updated_at").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.commit(cur.withColumn("batch_id", F.lit(epoch).cast("bigint")), [epoch])
        finally:
            cur.unpersist()

    run_available(file_stream(spark, folder, STORE_SALES.schema, pattern), f"{work}/_checkpoint", handle)
    return daily_store_totals(table.snapshot())
