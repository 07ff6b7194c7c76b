"""Seeded generation of related test rows, distributed over the cluster.

Random choices come from hashing (seed, key), never from ``rand``, so output
does not depend on partitioning and repeats for the same seed.  Picks from a
referenced table number its rows densely and join on ``hash mod count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, TimestampNTZType

from ..specs import TableSpec
from .keys import dense_sequence

# Values given to columns with no declared default, by type.
TYPE_DEFAULTS = {
    LongType(): 98,
    StringType(): "AAA",
    DoubleType(): 5.0,
    BooleanType(): True,
    DateType(): "2021-02-11",
    TimestampNTZType(): "2020-11-11 00:00:00",
}

UPDATE_SUFFIX = "_UPD"


def uniform_pick(seed: int, key: Column, n: Column) -> Column:
    """A repeatable index in [1, n] for each key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), n) + 1


def default_value(spec: TableSpec, name: str) -> Column:
    f = spec.field(name)
    value = spec.defaults.get(name, TYPE_DEFAULTS[f.dataType])
    return F.lit(value).cast(f.dataType)


def fill_rows(rows: DataFrame, spec: TableSpec, ts: str, batch: int) -> DataFrame:
    """All columns of ``spec`` for ``rows``: columns ``rows`` already has are kept; the
    batch column, the audit timestamps and every other column get their generated values."""
    cols = []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            c = F.col(f.name)
        elif f.name == spec.batch_column:
            c = F.lit(batch)
        elif f.name in (spec.inserted_at, spec.updated_at):
            c = F.lit(ts)
        else:
            c = default_value(spec, f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def generate_rows(spark: SparkSession, spec: TableSpec, start: int, n: int, ts: str, batch: int) -> DataFrame:
    """``n`` rows with consecutive keys from ``start``, filled with declared and type defaults."""
    return fill_rows(spark.range(start, start + n).withColumnRenamed("id", spec.key), spec, ts, batch)


def attach_references(
    rows: DataFrame, candidates: DataFrame, key: str, copies: dict[str, str], row_key: str, seed: int
) -> DataFrame:
    """Give each row one uniformly chosen candidate and copy its ``copies`` columns together.

    Candidates are numbered densely 1..count; each row's pick is a hash of
    (seed, row key) modulo the count, joined to the candidate number, so all
    copied columns come from the same candidate.
    """
    numbered = dense_sequence(candidates.withColumn("_g", F.lit(0)), "_g", key, out="_pick").drop("_g")
    count = numbered.count()
    if count == 0:
        raise ValueError("the referenced table has no rows to pick from")
    picked = rows.drop(*copies.values()).withColumn("_pick", uniform_pick(seed, F.col(row_key), F.lit(count)))
    src = numbered.select("_pick", *[F.col(s).alias(t) for s, t in copies.items()])
    return picked.join(src, "_pick").select(*rows.columns)


def fan_out(parents: DataFrame, key: str, k: int, start: int, out_key: str) -> DataFrame:
    """``k`` children per parent; the parent of rank r gets keys start + (r-1)·k + i, i < k."""
    if k <= 0:
        return parents.select(F.lit(None).cast("bigint").alias(out_key), key).limit(0)
    ranked = dense_sequence(parents.select(key).distinct().withColumn("_g", F.lit(0)), "_g", key, out="_rank")
    return ranked.select(
        key, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint"))).alias("_i"), "_rank"
    ).select((F.lit(start) + (F.col("_rank") - 1) * k + F.col("_i")).cast("bigint").alias(out_key), key)


def sample_keys(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """min(n, count) distinct keys chosen uniformly without replacement, repeatably for the seed.

    The keys with the ``n`` smallest hashes form a uniform sample; a top-n is a
    sort with a per-partition limit, so at most n rows per task move.
    """
    return (
        keys.select(key)
        .distinct()
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
        .orderBy("_h", key)
        .limit(n)
        .drop("_h")
    )


def sample_many(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """As ``sample_keys``, for an ``n`` that grows with the table: hashes are ranked in ranges, not in one task.

    The hash gives different keys different values, so no two keys share a rank.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = keys.select(key).distinct().select(key, (h < 0).alias("_g"), h.bitwiseAND(F.lit(2**63 - 1)).alias("_h"))
    return dense_sequence(hashed, "_g", "_h", out="_rank").where(F.col("_rank") <= n).select(key)
