"""Last-write-wins reduction of change logs.

A row's *current image* is its row with the greatest batch id, then the
greatest update timestamp.  Remaining ties between different rows are broken
by the other columns in declared order (descending, NULLs last), so the
choice never depends on partitioning and is easy to state in SQL.
``row_number() == 1`` plans as a window group limit, which Spark also applies
before the shuffle, so a hot key is thinned out map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str | Column],
    order_is_unique: bool = False,
) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (NULLs lowest), then by the other columns.

    With ``order_is_unique`` the caller promises that ``order`` never ties
    within a key, and the tie-break on the other columns is left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_cols = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    named = set(keys) | {o for o in order if isinstance(o, str)}
    rest = [] if order_is_unique else [F.col(c).desc_nulls_last() for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(*order_cols, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_image(
    df: DataFrame, key: str, updated_at: str, batch: str = "batch_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: greatest batch id, then greatest update timestamp.

    ``columns`` names what the caller needs besides the key.  Only these are
    read and shuffled, and only these break ties between different rows.
    """
    if columns:
        needed = {key, updated_at, batch, *columns}
        df = df.select(*[c for c in df.columns if c in needed])
    return latest_per_key(df.where(F.col(key).isNotNull()), key, [batch, updated_at])


def latest_in_batch(df: DataFrame, key: str, updated_at: str, batch: str = "batch_id") -> DataFrame:
    """One row per (batch, key): the batch's greatest update timestamp."""
    return latest_per_key(df.where(F.col(key).isNotNull()), [batch, key], [updated_at])
