"""Exact deduplication through a sharded cuckoo-filter index of text digests.

Texts are equal when they are identical after lower-casing A-Z.  Each map
task first reduces its own rows to one entry per digest, so a text that makes
up a third of the corpus sends one row per task.  The entries are then dealt
by digest; each shard keeps one :class:`CuckooIndex`, merges what arrives
into the entries it finds there and returns one row per distinct text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """A cuckoo filter over live digests that keeps each digest beside its mark.

    A digest has two possible buckets of four slots.  The filter part is an
    array of 16-bit marks; a matching mark is only a hit when the digest stored
    in that slot is equal, so answers are exact.  An insertion that finds no
    slot after ``MAX_KICKS`` moves doubles the table and puts the stored
    digests back.  ``value`` is any object that belongs to a digest.
    """

    def __init__(self, buckets: int = 256):
        self._resize(buckets)

    def __len__(self) -> int:
        return self._live

    def _resize(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._marks = array("H", bytes(2 * SLOTS * buckets))
        self._stored: list = [None] * (SLOTS * buckets)
        self._live = 0

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _place(self, digest: bytes) -> tuple[int, int]:
        return (int.from_bytes(digest[2:4], "little") or 1), int.from_bytes(digest[8:16], "little") & self._mask

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._place(digest)
        for b in (bucket, self._other(bucket, mark)):
            for s in range(b * SLOTS, b * SLOTS + SLOTS):
                if self._marks[s] == mark and self._stored[s][0] == digest:
                    return s
        return -1

    def get(self, digest: bytes, default=None):
        slot = self._slot(digest)
        return default if slot < 0 else self._stored[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert a digest, or replace the value of one that is live."""
        slot = self._slot(digest)
        if slot >= 0:
            self._stored[slot] = (digest, value)
            return
        waiting = [(digest, value)]
        while waiting:
            left = self._insert(waiting.pop())
            if left is not None:
                waiting += [left, *self.items()]
                self._resize(2 * (self._mask + 1))

    def _insert(self, entry):
        """Store an entry; returns the entry left without a slot, if any."""
        mark, bucket = self._place(entry[0])
        for kick in range(MAX_KICKS):
            for b in (bucket, self._other(bucket, mark)):
                for s in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self._marks[s]:
                        self._marks[s], self._stored[s] = mark, entry
                        self._live += 1
                        return None
            bucket = self._other(bucket, mark)
            s = bucket * SLOTS + kick % SLOTS
            old = self._stored[s]
            self._marks[s], self._stored[s], entry = mark, entry, old
            mark = self._place(entry[0])[0]
            bucket = self._other(bucket, mark)
        return entry

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False if it is not in the index."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._marks[slot], self._stored[slot] = 0, None
        self._live -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (x for x in self._stored if x is not None)


def with_digests(docs: DataFrame) -> DataFrame:
    """Add ``_digest``, the SHA-256 of the text with A-Z lower-cased; a NULL text counts as empty."""

    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return docs.withColumn("_digest", F.unhex(F.sha2(lowered.cast("binary"), 256)))


def distinct_texts(hashed: DataFrame) -> DataFrame:
    """One row per distinct text of ``doc_id, _digest``: ``digest, keep_id`` (its largest doc_id) and ``group_size``."""

    def merged(index: CuckooIndex, digest: bytes, top, n: int) -> None:
        entry = index.get(digest)
        if entry is None:
            index.put(digest, [top, n])
        else:
            entry[0] = top if entry[0] is None else entry[0] if top is None else max(entry[0], top)
            entry[1] += n

    def frame(index: CuckooIndex) -> pd.DataFrame:
        rows = [(digest, top, n) for digest, (top, n) in index.items()]
        return pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"]).astype({"keep_id": "Int64"})

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            local = CuckooIndex()
            for digest, doc in zip(batch["_digest"], batch["doc_id"].astype("Int64"), strict=True):
                merged(local, digest, None if doc is pd.NA else doc, 1)
            yield frame(local)

    def consolidate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CuckooIndex()
        for batch in batches:
            for digest, top, n in zip(batch["digest"], batch["keep_id"].astype("Int64"), batch["group_size"], strict=True):
                merged(index, digest, None if top is pd.NA else top, n)
        yield frame(index)

    schema = "digest binary, keep_id long, group_size long"
    return hashed.mapInPandas(combine, schema).repartition("digest").mapInPandas(consolidate, schema)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every document with the copy group it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  The largest doc_id of a group stays.  If rows repeat that
    doc_id with an equal text, one of them stays.  A group without any doc_id
    has a NULL keep_id and keeps one row.
    """
    return _grouped(docs.select("doc_id", "text"), carry=[]).select(
        "doc_id", "keep_id", "group_size", F.col("_kept").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each text, with all their columns."""
    return _grouped(docs, carry=docs.columns).where("_kept").select("_row.*")


def _grouped(docs: DataFrame, carry: list[str]) -> DataFrame:
    row = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("_row")] if carry else []
    hashed = with_digests(docs.select("doc_id", "text", *row)).drop("text")
    both = hashed.join(distinct_texts(hashed.select("doc_id", "_digest")), F.col("_digest") == F.col("digest"))
    # Rows of one doc_id, numbered within each of its texts: of repeated rows one is kept.
    order = Window.partitionBy("doc_id").orderBy("digest")
    return both.withColumn(
        "_kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(order) == F.rank().over(order))
    )
