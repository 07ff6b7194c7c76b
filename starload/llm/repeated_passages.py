"""Removing passages that repeat anywhere in the corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words of one document.  Its
minimiser is the smallest hash among the short word runs inside it, so equal
windows have equal minimisers, and neighbouring windows mostly share theirs.
Consecutive windows with one minimiser travel as one packed string of words
(a super-k-mer) to the minimiser's bucket, where the windows of all blocks
are sorted and counted.  Only minimisers that occur in more than one block
travel; windows repeated inside a block are found there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import BLOCK_BYTES, answered, by_bucket, in_order, in_several, text_blocks
from .word_hashes import BASE, INVERSE, mixed, powers, word_hashes

WINDOW = 35
#: Words in the runs that minimisers are chosen from.
RUN = 8

def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive word hashes, by differences of one running sum."""
    n = len(words)
    if n < k:
        return np.empty(0, "u8")
    sums = np.zeros(n + 1, "u8")
    np.cumsum(mixed(words.astype("u8") + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    return mixed((sums[k:] - sums[: n - k + 1]) * powers(INVERSE, n - k + 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, doubling the span in each step."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class Block:
    """The words of a block's documents, its windows and how they fall into super-k-mers."""

    def __init__(self, texts: list[bytes], window: int):
        hashes, sizes = word_hashes(texts)
        self.ends = np.cumsum(sizes)
        self.hashes = (hashes >> np.uint64(32)).astype("u4")
        self.starts = window_starts(sizes, window)
        self.minimisers = np.empty(0, "u8")
        if len(self.starts):
            run = min(RUN, window)
            self.minimisers = sliding_minimum(run_hashes(self.hashes, run), window - run + 1)[self.starts]

    def asked(self) -> np.ndarray:
        return np.unique(self.minimisers)

    def repeated_here(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window: whether the block has it more than once, and whether this is its first place."""
        found = run_hashes(self.hashes, window)[self.starts]
        _, first, where, counts = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
        is_first = np.zeros(len(found), bool)
        is_first[first] = True
        return counts[where] > 1, is_first

    def super_kmers(self, shared: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first window, number of windows) of each run with one shared minimiser that has a wanted window."""
        if not len(self.starts):
            return np.empty(0, "i8"), np.empty(0, "i8")
        new = np.ones(len(self.starts), bool)
        new[1:] = (self.minimisers[1:] != self.minimisers[:-1]) | (np.diff(self.starts) != 1)
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(self.starts)))
        keep = np.isin(self.minimisers[first], shared) & np.logical_or.reduceat(wanted, first)
        return first[keep], sizes[keep]


def window_starts(sizes: np.ndarray, window: int) -> np.ndarray:
    """Where windows start in texts of these sizes laid end to end."""
    counts = np.maximum(sizes - window + 1, 0)
    begins = np.cumsum(sizes) - sizes
    return spread(begins, counts)


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[0], begins[0]+1, ... (counts[0] of them), begins[1], and so on."""
    total = int(counts.sum())
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(total)


def _packed(*parts: np.ndarray) -> bytes:
    return np.array([len(parts[0])], "<u4").tobytes() + b"".join(p.astype("<u4").tobytes() for p in parts)


def _windows_of(message: bytes, window: int) -> np.ndarray:
    """Hashes of all windows in a message of super-k-mers."""
    values = np.frombuffer(message, "<u4")
    sizes, words = values[1 : 1 + values[0]].astype("i8"), values[1 + values[0] :]
    return run_hashes(words, window)[window_starts(sizes, window)]


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document without the words that lie in a repeated window.

    A window is repeated if its sequence of words also starts anywhere else,
    in the same document or another; all its places are removed, judged on the
    texts as given.  Words are separated by ASCII white space and compared
    unchanged.  Returns ``doc_id, n_words, n_removed, text``, the kept words
    joined by single spaces; a NULL or empty text has no words, and a text
    shorter than a window stays as it is.
    """
    texts, buckets = text_blocks(docs, block_bytes)
    message = "bucket int, block int, data binary"

    def sent(block: int, rows: list[tuple[int, bytes]]) -> pd.DataFrame:
        return pd.DataFrame([(b, block, data) for b, data in rows], columns=["bucket", "block", "data"])

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        keys = Block(list(in_order(rows)["text"]), window).asked()
        return sent(int(rows["block"].iloc[0]), [(b, keys[at].tobytes()) for b, at in by_bucket(keys, buckets)])

    def compare(messages: list[bytes]) -> list[bytes]:
        return [np.packbits(x).tobytes() for x in in_several([np.frombuffer(m, "u8") for m in messages])]

    def shared_minimisers(block: Block, replies: pd.DataFrame) -> np.ndarray:
        keys, told = block.asked(), dict(zip(replies["bucket"], replies["data"], strict=True))
        parts = [keys[at][np.unpackbits(np.frombuffer(told[b], "u1"), count=len(at)).astype(bool)] for b, at in by_bucket(keys, buckets)]
        return np.concatenate(parts) if parts else keys

    def routed(block: Block, shared: np.ndarray):
        """Super-k-mers by bucket, and which windows the block itself repeats."""
        repeated, is_first = block.repeated_here(window)
        first, sizes = block.super_kmers(shared, is_first)
        return repeated, [(b, first[at], sizes[at]) for b, at in by_bucket(block.minimisers[first], buckets)]

    def send(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return sent(0, [])
        block = Block(list(in_order(rows)["text"]), window)
        _, routes = routed(block, shared_minimisers(block, replies))
        out = []
        for bucket, first, sizes in routes:
            lengths = sizes + window - 1
            out.append((bucket, _packed(lengths, block.hashes[spread(block.starts[first], lengths)])))
        return sent(int(rows["block"].iloc[0]), out)

    def count(messages: list[bytes]) -> list[bytes]:
        return [np.packbits(x).tobytes() for x in in_several([_windows_of(m, window) for m in messages])]

    def clean(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "n_words", "n_removed", "text"]
        if rows.empty:
            return pd.DataFrame([], columns=columns)
        rows = in_order(rows)
        block = Block(list(rows["text"]), window)
        minimisers = replies[replies["step"] == 0]
        repeated, routes = routed(block, shared_minimisers(block, minimisers))
        counted = replies[replies["step"] == 1]
        told = dict(zip(counted["bucket"], counted["data"], strict=True))
        for bucket, first, sizes in routes:
            at = spread(first, sizes)
            repeated[at] |= np.unpackbits(np.frombuffer(told[bucket], "u1"), count=len(at)).astype(bool)
        edges = np.zeros(len(block.hashes) + 1, "i8")
        hit = block.starts[repeated]
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + window, -1)
        keep = np.cumsum(edges)[:-1] == 0
        out, begin = [], 0
        for doc, text, end in zip(rows["doc_id"], rows["text"], block.ends, strict=True):
            words = text.split()
            mask = keep[begin:end]
            kept = words if mask.all() else [words[i] for i in np.flatnonzero(mask)]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            begin = end
        return pd.DataFrame(out, columns=columns)

    asked = answered(texts.groupBy("block").applyInPandas(ask, message), compare)
    packed = texts.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(send, message)
    replies = asked.withColumn("step", F.lit(0)).unionByName(answered(packed, count).withColumn("step", F.lit(1)))
    schema = "doc_id string, n_words long, n_removed long, text string"
    cleaned = texts.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(clean, schema)
    return cleaned.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
