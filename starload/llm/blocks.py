"""Texts in blocks of bounded size, which ask keyed buckets what the rest of the corpus holds.

Several operators need to know, for very many small keys (words, windows),
what other documents contain.  Sending a row per key and document would cost
many times the size of the texts.  Instead documents are dealt into blocks of
a few megabytes; a block reduces its keys to different ones, packs those of a
bucket into one row, and gets one packed answer per bucket back.  A key that
a third of all documents hold thus travels once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, **more: Column) -> tuple[DataFrame, int]:
    """``doc_id`` (as string), ``text`` (UTF-8 bytes, NULL as empty) and ``block``; and the number of blocks.

    ``more`` names further columns to carry.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    dealt = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        text.alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("block"),
        *[column.alias(name) for name, column in more.items()],
    )
    return dealt.repartition(n, "block"), n


def in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block in an order that is the same each time the block is read."""
    return rows.sort_values(["doc_id", "text"], kind="stable", na_position="first").reset_index(drop=True)


def by_bucket(keys: np.ndarray, buckets: int) -> Iterable[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket that has any; 64-bit keys go by their upper half."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), part


def in_several(parts: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of keys, which of them occur in another array too."""
    if not parts:
        return []
    sizes = [*map(len, parts)]
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), sizes)
    # One sort for all arrays; equal keys keep the order of their arrays, so the first and last tell whether these differ.
    order = np.argsort(keys, kind="stable")
    ranked, owner = keys[order], owner[order]
    first = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]) != 0)
    counts = np.diff(np.append(first, len(keys)))
    shared = np.empty(len(keys), bool)
    shared[order] = np.repeat(owner[first] != owner[first + counts - 1], counts)
    return np.split(shared, np.cumsum(sizes)[:-1])


def answered(requests: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Answer all requests of a bucket together: ``bucket, block, data`` in, the same columns out."""

    def reply(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["bucket", "block"]].assign(data=answer(list(rows["data"])))

    return requests.groupBy("bucket").applyInPandas(reply, "bucket int, block int, data binary")
