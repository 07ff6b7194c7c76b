"""Near copies by SimHash: documents whose fingerprints differ in few bits.

Fingerprints within three bits agree in one half but for at most one bit.  So
each half is indexed once for every bit left out, and fingerprints that meet
under such a key are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import written_once

SHINGLE = 3
MAX_DIFFERENCE = 3
SEED = 42
#: Index entries that one task compares.
BUCKET_ENTRIES = 2_000_000
#: Hashes whose bits are counted at once.
COUNTED = 1 << 18
#: For each half and each of its bits, what is left of a fingerprint without the rest.
MASKS = np.array([(0xFFFFFFFF << half) & ~(1 << (half + bit)) for half in (0, 32) for bit in range(32)], "u8")


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(SHINGLE)), strict=False) if len(words) >= SHINGLE else [words]
    n = max(1, len(words) - SHINGLE + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8", n)
    ones = np.zeros(64, "i8")
    for part in np.split(hashes, range(COUNTED, n, COUNTED)):
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def close_pairs(group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Close fingerprints of a group, as few pairs as connect all that are linked within it."""
    while len(group) > 1:
        reached, group = [group[0]], group[1:]
        while reached and len(group):
            own = reached.pop()
            near = np.bitwise_count(group ^ own) <= MAX_DIFFERENCE
            if near.any():
                reached.extend(group[near])
                yield from ((own, other) for other in group[near])
                group = group[~near]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the fingerprints that share an index key."""
    variant, found = rows["variant"].to_numpy("i8"), rows["fingerprint"].to_numpy("i8").view("u8")
    key = found & MASKS[variant]
    order = np.lexsort((key, variant))
    variant, key, found = variant[order], key[order], found[order]
    cuts = np.flatnonzero((key[1:] != key[:-1]) | (variant[1:] != variant[:-1])) + 1
    begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(key)]])
    two = begins[ends - begins == 2]
    two = two[np.bitwise_count(found[two] ^ found[two + 1]) <= MAX_DIFFERENCE]
    more = ends - begins > 2
    pairs = [pair for b, e in zip(begins[more].tolist(), ends[more].tolist(), strict=True) for pair in close_pairs(found[b:e])]
    both = np.concatenate([np.stack([found[two], found[two + 1]], axis=1), np.array(pairs, "u8").reshape(-1, 2)])
    return pd.DataFrame(both.view("i8"), columns=["a", "b"]).drop_duplicates()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint and the group of documents that links lead to.

    Words are lower-cased (A-Z) and split at ASCII white space; three in a row
    are a shingle, repeats count.  Fingerprints link at three or fewer different bits.
    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``: the
    group's smallest doc_id, NULL if it has none.  A text that is NULL or without words
    has fingerprint zero and links like any other.  Repeated rows stay; further columns are left out.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"") for t in batch.column("text")], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = written_once(texts.mapInArrow(describe, f"doc_id {kind}, fingerprint long"))
    # Copies share a fingerprint, so only different ones are compared.
    different = described.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    buckets = max(1, math.ceil(different.count() * len(MASKS) / BUCKET_ENTRIES))
    indexed = different.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in MASKS.view("i8").tolist()])).alias("variant", "mask"))
    bucket = F.pmod(F.xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(buckets))
    entries = indexed.select(bucket.cast("int").alias("bucket"), "variant", "fingerprint")
    links = components(entries.groupBy("bucket").applyInPandas(_links, "a long, b long"))

    placed = different.join(links, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.join(smallest, "root").select(F.col("fingerprint").alias("_own"), "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return described.join(groups, F.col("fingerprint") == F.col("_own")).select("doc_id", digits.alias("fingerprint"), "component_id")
