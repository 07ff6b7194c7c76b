"""What each of five document filters removes, in every order in which they can run.

Four filters judge a text alone.  The fifth drops copies, which radix tries
find: texts are dealt by their first letters into ranges of about equal size,
with prefixes as long as it takes to part crowded texts, and each range becomes
a compressed trie whose terminals hold the smallest doc_id of their text.  A task that
reads texts already drops what it knows to be a copy, so a text that very many
documents share reaches its range once a task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_once

#: Bytes of text in one trie, about.
RANGE_BYTES = 32_000_000
#: Texts looked at per range to place its ends.
PROBES = 20

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, MARKS, COPY = (1 << i for i in range(5))
_CAPITALS = bytes(range(65, 91))
_MARKS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))


def judge(text: bytes) -> int:
    """Bits of the filters that a text fails on its own."""
    words = text.split()
    points = len(text.translate(None, _CONTINUATION))
    return (
        SHORT * (len(words) < 50)
        | REPETITIVE * (100 * len(set(words)) < 65 * len(words))
        | CAPITALS * (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * points)
        | MARKS * (len(text.translate(None, _MARKS)) < len(text))
    )


class Node:
    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.least = None


class TextTrie:
    """A compressed trie over whole texts; a terminal holds the smallest id of its text."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def put(self, text: bytes, doc) -> Node:
        """Insert a text and return its terminal."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at
            elif not text.startswith(child.label, at):
                child = node.children[text[at]] = self._split(child, text[at : at + len(child.label)])
            node, at = child, at + len(child.label)
        if node.least is None or doc < node.least:
            node.least = doc
        return node

    @staticmethod
    def _split(child: Node, text: bytes) -> Node:
        """A new node above ``child`` for what its label and ``text`` have in common."""
        low, high = 1, min(len(child.label), len(text))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if child.label[:middle] == text[:middle] else (low, middle - 1)
        upper = Node(child.label[:low])
        child.label = child.label[low:]
        upper.children[child.label[0]] = child
        return upper


def range_starts(texts: DataFrame, ranges: int) -> list[bytes]:
    """Prefixes at which the column ``text``, sorted, is cut into ranges of about equal size.

    Different texts count once.  Only crowded prefixes are extended.
    """
    n = texts.count()
    probed = F.pmod(F.xxhash64("text"), F.lit(max(1, n // (ranges * PROBES)))) == 0
    crowd, length, ends = written_once(texts.where(probed).distinct()), 8, []
    while True:
        prefix = F.substring("text", 1, length)
        found = crowd.groupBy(prefix.alias("prefix")).agg(F.count("*").alias("n"), F.max(F.length("text")).alias("longest")).collect()
        crowded = [r["prefix"] for r in found if r["n"] > PROBES // 4 and r["longest"] > length]
        ends += [(bytes(r["prefix"]), r["n"]) for r in found if r["prefix"] not in crowded]
        if not crowded:
            break
        crowd, length = crowd.where(prefix.isin(crowded)), length * 2
    starts, held = [], 0
    for prefix, n in sorted(ends):
        if held >= PROBES:
            starts.append(prefix)
            held = 0
        held += n
    return starts


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for every document: its source and the bits of all filters its text fails.

    A text fails the filter for copies if a row with a smaller doc_id has the
    same text.  A row without doc_id is no copy and has none; rows that share both
    doc_id and text are no copies of each other.  A NULL text counts as empty, a NULL source as ''.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(total / RANGE_BYTES))
    starts = range_starts(texts.select("text"), ranges) if ranges > 1 else []

    names = ["doc_id", "part", "failed", "range", "text"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            if trie.size > RANGE_BYTES:
                trie = TextTrie()
            ids, held = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            ends = [None if doc is None else trie.put(text, doc) for doc, text in zip(ids, held, strict=True)]
            failed, place, open_texts = [], [], []
            for i, (doc, text, end) in enumerate(zip(ids, held, ends, strict=True)):
                copy = end is not None and end.least < doc
                settled = copy or end is None
                failed.append(judge(text) | COPY * copy)
                place.append(i % ranges if settled else bisect_right(starts, text))
                open_texts.append(None if settled else text)
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(place, pa.int32()), pa.array(open_texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = TextTrie(), []
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            ends = [None if t is None else trie.put(t, doc) for doc, t in zip(ids, batch.column("text").to_pylist(), strict=True)]
            waiting.append((batch.select(names[:3]), ids, ends))
        for rows, ids, ends in waiting:
            copies = np.array([end is not None and end.least < doc for doc, end in zip(ids, ends, strict=True)], bool)
            failed = rows.column("failed").to_numpy() | (COPY * copies).astype("i4")
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), pa.array(failed, pa.int32())], names[:3])

    slim = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int"
    dealt = texts.mapInArrow(judged, f"{slim}, range int, text binary").repartitionById(ranges, "range")
    return dealt.mapInArrow(settled, slim)


REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _every_order(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its documents per set of failed filters."""
    failed, counts = rows["failed"].to_numpy(), rows[["documents", "good", "toxic"]].to_numpy("i8")
    report, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, number in enumerate(order, 1):
            own = 1 << number
            fails, gone = failed & own > 0, failed & earlier > 0
            removed, good, toxic = counts[fails & ~gone].sum(axis=0).tolist()
            kept, redundant, only = (int(counts[which, 0].sum()) for which in (~fails & ~gone, fails & gone, failed == own))
            shares[FILTERS[number]] += removed
            report.append(("".join(FILTERS[i] for i in order), step, kept, removed, redundant, only, good, toxic))
            earlier |= own
    out = pd.DataFrame(report, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = [shares[order[step - 1]] for order, step in zip(out["filter_order"], out["step"], strict=True)]
    out.insert(0, "part", rows["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step: what stays, goes, and would have gone anyway.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels``
    (doc_id, quality, toxic) marks 1; of several labels of a document any counts.
    ``shapley`` sums what a filter removes over all orders.  No documents give no rows.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_labelled"))
    marks = marks.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    found = failed_filters(docs).join(marks, F.col("doc_id") == F.col("_labelled"), "left")
    counts = found.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    return counts.groupBy("part").applyInPandas(_every_order, REPORT)
