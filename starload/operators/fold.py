"""Patch folds: apply change batches in order, a NULL keeping the old value.

``fold_patches`` returns every version: one row per (key, batch) that carried
a change, holding the patched values after that batch.  Each key first gets
one change row per batch (its latest row in the batch), so the per-key
window below never holds more rows than there are batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .latest import latest_in_batch


def fold_patches(
    df: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
    inserted_at: str | None = None,
    batch: str = "batch_id",
) -> DataFrame:
    """Versions of ``columns`` per (key, batch) with first_batch_id and flags.

    Extra columns: ``first_batch_id``; ``first_inserted_at`` (the first non-NULL
    insert stamp seen); ``last_updated_at`` (the update stamp of the batch's
    change row); ``_is_last`` (true on the key's latest version).
    """
    changes = latest_in_batch(df, key, updated_at, batch)
    w = Window.partitionBy(key).orderBy(batch)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.col(key),
        F.col(batch).alias("batch_id"),
        F.first(batch).over(upto).alias("first_batch_id"),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns],
        F.col(updated_at).alias("last_updated_at"),
        F.lead(batch).over(w).isNull().alias("_is_last"),
    ]
    if inserted_at is not None:
        cols.append(F.first(inserted_at, ignorenulls=True).over(upto).alias("first_inserted_at"))
    return changes.select(*cols)


def latest_state(versions: DataFrame) -> DataFrame:
    return versions.where("_is_last").drop("_is_last")
