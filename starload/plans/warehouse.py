"""Stored, restartable loads: stage, merge, publish one snapshot per batch.

A load keeps its state in a warehouse folder:

* ``stage/<table>/batch_id=<n>/``: the extracted source batches;
* ``customer_dim/``: the dimension as a versioned table (one committed
  snapshot per batch, with the batch ids recorded in its commit log);
* with each commit of the dimension, its rejected address rows (with a
  reason) and its audit: per batch, rows staged, new, updated and total.

Running a load again skips committed batch ids and resumes from the stored
dimension and its largest surrogate key.  ``reset`` starts a new, empty
generation of the tables; nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark import StorageLevel

from ..operators.keys import first_batch, kept_sequence
from ..operators.latest import latest_in_batch
from ..sources import fs
from ..sources.snapshots import VersionedTable
from ..sources.stage import extract_batches, read_batches
from ..specs import CUSTOMER_ADDRESS, CUSTOMER_DIM_SCHEMA, ECOM_CUSTOMER, ORDER_LINE_ITEM, TableSpec
from . import customer as C


class Warehouse:
    """A warehouse folder with generations, so a reset never deletes data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def generation(self) -> int:
        path = f"{self.root}/_generation.json"
        if not fs.exists(self.spark, path):
            return 1
        return int(json.loads(fs.read_text(self.spark, path))["generation"])

    def reset(self) -> None:
        fs.write_text_atomically(
            self.spark, f"{self.root}/_generation.json", json.dumps({"generation": self.generation + 1})
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, f"gen-{self.generation:04d}", *parts])

    @property
    def stage(self) -> str:
        return self.path("stage")

    def table(self, name: str, schema, keys, **options) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, keys, **options)


def fold_onto(
    table: VersionedTable, customers: DataFrame, addresses: DataFrame, batches: list[int], keep_numbers: bool = False
):
    """Fold ``batches`` of changes onto the table's snapshot just before the first of them.

    Returns the new versions and the prior snapshot (None when the fold
    starts from an empty dimension).  New keys are numbered after the prior
    snapshot's largest surrogate key; with ``keep_numbers``, keys that later
    snapshots already hold keep theirs.
    """
    done = table.committed_batches()
    first = batches[0]
    prior = table.snapshot(as_of=first - 1) if any(b < first for b in done) else None
    if keep_numbers and any(b > first for b in done):
        new = first_batch(customers, "customer_id").withColumnRenamed("customer_id", "customer_key")
        if prior is not None:
            new = new.join(prior.select("customer_key"), "customer_key", "left_anti")
        keys = kept_sequence(new, "customer_key", table.snapshot(), "surrogate_key")
        return C.fold_customer_changes(C.assemble_changes(customers, addresses), keys, prior), prior
    top = 0
    if prior is not None:
        top = int(prior.agg(F.max("surrogate_key")).first()[0] or 0)
    keys = C.customer_keys(customers, start=top + 1, exclude=prior)
    return C.fold_customer_changes(C.assemble_changes(customers, addresses), keys, prior), prior


class CustomerLoad:
    """The customer dimension load over staged batches of customers and addresses."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.dim = warehouse.table("customer_dim", CUSTOMER_DIM_SCHEMA, ["customer_key"])

    def pending(self, batches: Iterable[int]) -> list[int]:
        done = set(self.dim.committed_batches())
        return sorted(set(int(b) for b in batches) - done)

    def run(self, customers: DataFrame, addresses: DataFrame, batches: Iterable[int]) -> list[int]:
        """Stage and apply the batch ids not yet committed; return them.

        Batches apply in ascending order.  A batch id older than some
        committed ones is folded in its place: the load restarts from the
        snapshot just before it and refolds every later committed batch.
        """
        todo = self.pending(batches)
        if not todo:
            return []
        stage = self.wh.stage
        extract_batches(self.spark, customers, ECOM_CUSTOMER, stage, todo)
        extract_batches(self.spark, addresses, CUSTOMER_ADDRESS, stage, todo)
        done = self.dim.committed_batches()
        folded = sorted(set(todo) | {b for b in done if b > todo[0]})
        cust = read_batches(self.spark, ECOM_CUSTOMER, stage, folded)
        addr = read_batches(self.spark, CUSTOMER_ADDRESS, stage, folded)
        versions, prior = fold_onto(self.dim, cust, addr, folded, keep_numbers=True)

        # Versions and rejects feed both the published tables and the audit: keep them
        # once rather than folding twice.
        versions = versions.persist(StorageLevel.MEMORY_AND_DISK)
        new_rows = F.col("batch_id").isin(todo)
        rejected = C.quarantined_addresses(cust, addr, known=prior).where(new_rows)
        rejected = rejected.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            audit = self._audit(cust, addr, versions, rejected, prior, folded).where(new_rows)
            self.dim.commit(
                C.to_dimension(versions, keep=("batch_id",)),
                folded,
                side_outputs={"quarantine": rejected, "audit": audit},
            )
        finally:
            versions.unpersist()
            rejected.unpersist()
        return todo

    def _audit(self, cust, addr, versions, rejected, prior, todo) -> DataFrame:
        batches = self.spark.createDataFrame([(b,) for b in todo], "batch_id bigint")
        parts = [
            cust.groupBy("batch_id").agg(F.count(F.lit(1)).alias("customer_rows")),
            addr.groupBy("batch_id").agg(F.count(F.lit(1)).alias("address_rows")),
            versions.groupBy("batch_id").agg(
                F.count(F.when(F.col("_insert"), 1)).alias("new_keys"),
                F.count(F.when(~F.col("_insert"), 1)).alias("updated_keys"),
            ),
            rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined_addresses")),
        ]
        out = batches
        for p in parts:
            out = out.join(p, "batch_id", "left")
        counts = ["customer_rows", "address_rows", "new_keys", "updated_keys", "quarantined_addresses"]
        out = out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
        base = prior.count() if prior is not None else 0
        # A single window over at most one row per batch of this run.
        running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return out.withColumn("dimension_rows", (F.lit(base) + F.sum("new_keys").over(running)).cast("bigint"))

    def dimension(self, as_of: int | None = None) -> DataFrame:
        return self.dim.snapshot(as_of)

    def audit(self) -> DataFrame | None:
        """Per committed batch: rows staged, new, updated, quarantined and total."""
        return self.dim.side_output("audit")

    def quarantine(self) -> DataFrame | None:
        """Rejected address rows of every committed batch, with their reason."""
        return self.dim.side_output("quarantine")


def replicate(
    spark: SparkSession, source: DataFrame, spec: TableSpec, table: VersionedTable, batches: Iterable[int]
) -> list[int]:
    """Apply change batches to a whole-row replica: each changed key takes its latest image."""
    todo = sorted(set(int(b) for b in batches) - set(table.committed_batches()))
    if not todo:
        return []
    rows = source.where(F.col(spec.batch_column).isin(todo))
    table.commit(latest_in_batch(rows, spec.key, spec.updated_at, spec.batch_column), todo)
    return todo


def order_line_replica(warehouse: Warehouse) -> VersionedTable:
    schema = StructType([f for f in ORDER_LINE_ITEM.schema.fields if f.name != "batch_id"])
    return warehouse.table("order_line_item_replica", schema, ["order_line_item_id"])
