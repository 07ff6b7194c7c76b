"""Rows and what they refer to, as both stood after every batch.

A change log gives each key a row per batch that changed it.  ``periods``
turns these into stretches of batches, ``since <= batch < until``.  ``joined_during``
cuts a row's stretch wherever the row it refers to changes, so one plan answers
what a join would have returned after any batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The end of a stretch that is still open.
OPEN = (1 << 62) - 1


def periods(versions: DataFrame, key: str, batch: str = "batch_id") -> DataFrame:
    """``versions`` (one row per key and batch) with ``since, until`` in place of the batch."""
    after = F.lead(batch).over(Window.partitionBy(key).orderBy(batch))
    return versions.withColumns({"since": F.col(batch).cast("bigint"), "until": F.coalesce(after, F.lit(OPEN)).cast("bigint")}).drop(batch)


def joined_during(rows: DataFrame, ref: Column, versions: DataFrame, key: str, out: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` (with ``since, until``) and, as struct ``out``, the columns of what ``ref`` names.

    ``versions`` has a row per key and batch.  ``out`` is NULL for batches before the
    key's first, and for keys that never come.
    """
    stretches = periods(versions.select(key, "batch_id", F.struct(*columns).alias(out)), key)
    stretches = stretches.withColumn("_first", F.lag("since").over(Window.partitionBy(key).orderBy("since")).isNull())
    own = F.struct(F.col("since").alias("_since"), F.col("until").alias("_until"), F.col(out))
    before = F.struct(F.lit(0).cast("bigint").alias("_since"), F.col("since").alias("_until"), F.when(F.lit(False), F.col(out)).alias(out))
    found = stretches.select(F.col(key).alias("_key"), F.inline(F.when(F.col("_first"), F.array(before, own)).otherwise(F.array(own))))
    overlap = (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until"))
    return (
        rows.join(found, (ref == F.col("_key")) & overlap, "left")
        .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
        .drop("_key", "_since", "_until")
    )
