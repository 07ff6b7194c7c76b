"""The warehouse's daily cycle: stage every source, merge the dimensions, upsert the fact.

``DailyWarehouse.run(sources, batch_ids)`` is the daily entry point.  For the
batch ids not yet committed it

1. stages the batches of all nine source tables (one Parquet directory per
   table and batch);
2. merges them into the customer, product, store and date dimensions;
3. upserts the fact rows that they can have changed;
4. registers the five targets as SQL views.

Each target is a table whose commits appear as a whole and list their batch
ids.  A call with several ids, such as a backlog, makes one commit per target, and each
target still reads as it stood after every one of them.  A batch that arrives
after later ones is worked in at its place: what depends on it is stated anew
from that batch on, while surrogate keys given out before stay.  After a stop, a new
call goes on with the targets that are not yet committed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import kept_sequence
from ..operators.periods import OPEN
from ..sources.snapshots import VersionedTable
from ..sources.stage import extract_batches, read_batches
from ..specs import DATE_DIM_SCHEMA, PRODUCT_DIM_SCHEMA, SOURCE_TABLES, STORE_DIM_SCHEMA
from .date_dimension import date_versions
from .fact_history import loyalty_owners
from .fact_table import KEY, SalesFactTable, versions_from
from .product import product_dimension_versions
from .store import store_dimension_versions
from .warehouse import CustomerLoad, Warehouse

STAGED_BY_CUSTOMERS = ("ecom_customer", "customer_address")


def product_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("product_dim", PRODUCT_DIM_SCHEMA, ["product_id"], whole_history=True)


def merge_versions(table: VersionedTable, versions: DataFrame, batches: Iterable[int], surrogate: str | None = None) -> list[int]:
    """Commit the ids of ``batches`` that ``table`` lacks, with the versions they bring; return them.

    ``versions`` covers all batches so far.  With ``surrogate``, keys are numbered: those stored keep their numbers.
    """
    done = table.committed_batches()
    todo = sorted(set(batches) - set(done))
    if not todo:
        return []
    if surrogate is not None:
        key = table.keys[0]
        numbers = kept_sequence(versions.select(key, "first_batch_id").distinct(), key, table.history(), surrogate)
        versions = versions.drop("first_batch_id").join(numbers.select(key, surrogate), key)
    table.commit(versions_from(versions, todo[0], late=any(b > todo[0] for b in done)), todo)
    return todo


class DailyWarehouse:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.customers = CustomerLoad(warehouse)
        self.products = product_table(warehouse)
        self.stores = warehouse.table("store_dim", STORE_DIM_SCHEMA, ["store_id"], whole_history=True)
        self.dates = warehouse.table("date_dim", DATE_DIM_SCHEMA, ["date_key"], whole_history=True)
        self.fact = SalesFactTable(warehouse)

    def committed(self) -> list[int]:
        return self.fact.table.committed_batches()

    def _owners(self) -> DataFrame:
        return loyalty_owners(self.customers.dim.history())

    def run(self, sources: dict[str, DataFrame], batch_ids: Iterable[int]) -> list[int]:
        """Load the batch ids not yet committed and return them."""
        done = set(self.committed())
        todo = sorted(set(int(b) for b in batch_ids) - done)
        if todo:
            before = self._owners() if done else None
            self.customers.run(sources["ecom_customer"], sources["customer_address"], todo)
            for spec in SOURCE_TABLES:
                if spec.name not in STAGED_BY_CUSTOMERS:
                    extract_batches(self.spark, sources[spec.name], spec, self.wh.stage, todo)
            upto = sorted(done | set(todo))
            staged = {spec.name: read_batches(self.spark, spec, self.wh.stage, upto) for spec in SOURCE_TABLES}

            merge_versions(self.products, product_dimension_versions(staged["product"], staged["inv_supplier"]), upto, "product_surrogate_key")
            merge_versions(self.stores, store_dimension_versions(staged["store"], staged["store_location"]), upto, "store_surrogate_key")
            days = date_versions(staged["order1"], staged["store_sales"])
            merge_versions(self.dates, days.withColumnRenamed("batch_id", "since").withColumn("until", F.lit(OPEN)), upto)
            self.fact.upsert(staged, self._owners(), todo, before)
        self.register_views()
        return todo

    # --- reading ------------------------------------------------------------------------------

    def targets(self, as_of: int | None = None) -> dict[str, DataFrame]:
        """The five targets, after the last batch or as they stood after batch ``as_of``."""
        return {
            "customer_dim": self.customers.dimension(as_of),
            "product_dim": self.products.snapshot(as_of),
            "store_dim": self.stores.snapshot(as_of),
            "date_dim": self.dates.snapshot(as_of),
            "sales_fact": self.fact.snapshot(as_of),
        }

    def register_views(self) -> None:
        for name, df in self.targets().items():
            df.createOrReplaceTempView(name)

    def summary(self) -> DataFrame:
        """``target, rows, last_batch_id`` of each target."""
        last = F.lit(max(self.committed(), default=None)).cast("bigint").alias("last_batch_id")
        counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("target"), "rows", last) for name, df in self.targets().items()]
        return reduce(DataFrame.unionByName, counts)

    def rows_by_batch(self) -> DataFrame:
        """``target, batch_id, rows``: the size of each target after every batch.

        No target ever loses a key, so a snapshot holds the keys whose first version is not after it.
        """
        tables = {"customer_dim": self.customers.dim, "product_dim": self.products, "store_dim": self.stores, "date_dim": self.dates}
        held = {name: (table.history(), table.keys) for name, table in tables.items()}
        held["sales_fact"] = self.fact.table.history().where("NOT removed"), KEY
        batches = self.spark.createDataFrame([(b,) for b in self.committed()], "batch_id bigint").withColumn("new", F.lit(0))
        counts = []
        for name, (rows, keys) in held.items():
            new = rows.groupBy(*keys).agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count("*").alias("new"))
            counts.append(batches.unionByName(new).withColumn("target", F.lit(name)))
        upto = Window.partitionBy("target").orderBy("batch_id")
        sizes = reduce(DataFrame.unionByName, counts).groupBy("target", "batch_id").agg(F.sum("new").alias("new"))
        return sizes.select("target", "batch_id", F.sum("new").over(upto).alias("rows"))
