"""Key sets of change batches and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..specs import TableSpec


def first_batch(df: DataFrame, key: str, batch: str = "batch_id") -> DataFrame:
    """(key, first_batch_id): the smallest batch carrying each non-NULL key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(batch).alias("first_batch_id"))


def batch_keys(df: DataFrame, key: str, batch: str = "batch_id") -> DataFrame:
    """Distinct (batch_id, key) pairs with a non-NULL key."""
    return df.where(F.col(key).isNotNull()).select(F.col(batch).alias("batch_id"), F.col(key)).distinct()


def changed_keys(customers: DataFrame, addresses: DataFrame, key: str = "customer_id") -> DataFrame:
    """(batch_id, key, in_customer_feed, in_address_feed) for keys touched through either feed."""
    a = batch_keys(customers, key).withColumn("_c", F.lit(1)).withColumn("_a", F.lit(0))
    b = batch_keys(addresses, key).withColumn("_c", F.lit(0)).withColumn("_a", F.lit(1))
    return (
        a.unionByName(b)
        .groupBy("batch_id", key)
        .agg((F.max("_c") == 1).alias("in_customer_feed"), (F.max("_a") == 1).alias("in_address_feed"))
    )


def new_keys(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """(batch_id, key) of each key's first customer batch; addresses never make a key new."""
    return first_batch(customers, key).select(F.col("first_batch_id").alias("batch_id"), F.col(key))


def existing_keys(customers: DataFrame, addresses: DataFrame, key: str = "customer_id") -> DataFrame:
    """Touched (batch_id, key) pairs whose key had a customer row in an earlier batch."""
    touched = changed_keys(customers, addresses, key).select("batch_id", key)
    fb = first_batch(customers, key)
    return touched.join(fb, key).where(F.col("first_batch_id") < F.col("batch_id")).select("batch_id", key)


def dense_sequence(
    df: DataFrame,
    group: str,
    key: str,
    start: int = 1,
    out: str = "surrogate_key",
    buckets: int = 4096,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in (group, key) order.

    Rows must be unique on ``key``.  A global ``row_number`` would pull every
    row into one task, so the keys are cut into fixed, order-preserving
    ranges (about one per ``rows_per_bucket`` rows, at most ``buckets``);
    each (group, range) is numbered on its own and shifted by the running
    size of all earlier ranges, a table of at most groups × ranges rows that
    one task sorts.  Spark joins it back by broadcast when its runtime size
    allows, by sort-merge otherwise.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("bigint")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    ranges = max(1, min(buckets, -(-int(bounds["n"]) // rows_per_bucket)))
    width = max(1, (hi - lo) // ranges + 1)
    ranged = df.withColumn("_range", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        group,
        "_range",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(group, "_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy(group, "_range").orderBy(key)
    return (
        ranged.join(offsets, [group, "_range"])
        .withColumn(out, (F.row_number().over(within) + F.col("_offset") + F.lit(start - 1)).cast("bigint"))
        .drop("_range", "_offset")
    )


def kept_sequence(first: DataFrame, key: str, assigned: DataFrame, out: str) -> DataFrame:
    """Numbers for the keys of ``first`` (key, first_batch_id): those ``assigned`` stay, new keys get the next free ones."""
    numbers = assigned.select(key, out).distinct()
    top = int(numbers.agg(F.max(out)).first()[0] or 0)
    new = dense_sequence(first.join(numbers, key, "left_anti"), "first_batch_id", key, start=top + 1, out=out)
    return first.join(numbers, key).select(key, "first_batch_id", out).unionByName(new.select(key, "first_batch_id", out))


def surrogate_keys(customers: DataFrame, key: str = "customer_id", start: int = 1) -> DataFrame:
    """(key, first_batch_id, surrogate_key) numbered by first batch, then key."""
    return dense_sequence(first_batch(customers, key), "first_batch_id", key, start=start)


def key_high_water(tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Row count, distinct keys, max key and next free key of each table."""
    parts = []
    for spec, df in tables:
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(spec.key).alias("distinct_keys"),
                F.max(spec.key).alias("max_key"),
            ).select(
                F.lit(spec.name).alias("source_table"),
                "row_count",
                "distinct_keys",
                "max_key",
                (F.coalesce(F.col("max_key"), F.lit(0)) + 1).alias("next_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
