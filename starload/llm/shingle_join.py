"""Joining documents whose word shingles overlap, with an R-tree over shingle counts.

The Jaccard similarity of two documents' shingle sets decides whether they
link, and links are found exactly, in three steps:

1.  Each set gives out its rarest shingles, just enough of them that two linked
    sets share at least one.  Passages that very many texts hold are not rare,
    so texts that only share those do not meet.
2.  Every set is a point: its shingle counts in 256 groups.  Where sets meet,
    an R-tree over their points finds possible partners, as the sum of the smaller
    counts bounds the overlap.
3.  Pairs that pass the bound are compared shingle by shingle.

Many shingles are held by exactly the same sets, which then meet at one of them only.
All sets that meet are first compared with one of them.  That connects most copies, and
only sets of different groups remain to be compared.  Where many sets meet, those outside
the largest group are compared with their likeliest partners in others, and at last with
all possible ones.  Each step joins groups, so that few pairs remain for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import written_once
from .repeated_passages import run_hashes
from .word_hashes import mixed, word_hashes

SHINGLE = 5
PERCENT = 80
#: Groups whose shingle counts make up a point.
GROUPS = 256
#: Counters by which shingles are ordered from rare to frequent.
FREQUENCIES = 1 << 14
#: Bytes of text hashed at once.
HASHED_BYTES = 1_000_000
#: Points under one node of the tree; meetings of more sets are searched with it.
FANOUT = 32
#: Points that one task joins, about.
TASK_POINTS = 25_000
#: With how many of its likeliest partners in other groups a set is compared, step by step; at last with all.
LIKELIEST = (1, 8, None)


def shingle_sets(texts: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's different shingles; a shorter text is one shingle, an empty one has none."""
    ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)))
    # A few texts at a time: hashing takes many times their bytes.
    for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // HASHED_BYTES)) + 1):
        hashes, sizes = word_hashes([texts[i].lower() for i in group])
        runs, end = run_hashes(hashes, shingle), 0
        for size in sizes.tolist():
            begin, end = end, end + size
            yield np.unique(runs[begin : end - shingle + 1]) if size >= shingle else run_hashes(hashes[begin:end], size) if size else runs[:0]


def rarest(found: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set in the order that all sets use; linked sets share one of theirs.

    Linked sets share ``percent`` of either, so at most the rest can come before the first shared one.
    """
    most = len(found) * (100 - percent) // 100 + 1
    return found[np.lexsort((found, frequencies[(found % np.uint64(FREQUENCIES)).astype("i8")]))[:most]]


def point(found: np.ndarray) -> bytes:
    """How many shingles of a set fall into each group, in as few bytes as hold the largest number."""
    counts = np.bincount((found >> np.uint64(56)).astype("i8"), minlength=GROUPS)
    return counts.astype(f"<u{next(size for size in (1, 2, 4) if counts.max() < 1 << 8 * size)}").tobytes()


def may_link(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these counts can share enough; rows of ``one`` and ``other`` belong together."""
    sizes, others = one.sum(axis=-1, dtype="i8"), other.sum(axis=-1, dtype="i8")
    overlap = np.minimum(one, other).sum(axis=-1, dtype="i8")
    return (100 + percent) * overlap >= percent * (sizes + others)


class CountTree:
    """A packed R-tree over count vectors that answers which points may overlap enough."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1, dtype="i8")
        # Sets of like size and like counts become neighbours, so that a node's largest counts stay tight.
        self.order = np.lexsort((counts[:, 2], counts[:, 1], counts[:, 0], np.log2(sizes).round(1)))
        level = counts[self.order], sizes[self.order], sizes[self.order]
        self.levels = [level]
        while len(level[0]) > FANOUT:
            cuts = np.arange(0, len(level[0]), FANOUT)
            level = np.maximum.reduceat(level[0], cuts), np.minimum.reduceat(level[1], cuts), np.maximum.reduceat(level[2], cuts)
            self.levels.append(level)

    def partners(self, counts: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the points that can share enough with a set of these counts."""
        size, at = int(counts.sum()), None
        for most, least_size, most_size in reversed(self.levels):
            if at is None:
                at = np.arange(len(most))
            else:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(most)]
            at = at[(100 * most_size[at] >= percent * size) & (percent * least_size[at] <= 100 * size)]
            overlap = np.minimum(most[at], counts).sum(axis=1, dtype="i8")
            at = at[(100 + percent) * overlap >= percent * (size + least_size[at])]
        return self.order[at]


def likeliest(tree: CountTree, counts: np.ndarray, known: np.ndarray, most: int | None, percent: int) -> np.ndarray:
    """Pairs of positions in different known groups that may link; of each set outside the largest group, ``most`` at most."""
    _, group, sizes = np.unique(known, return_inverse=True, return_counts=True)
    pairs = []
    # One end of any pair between two groups lies outside the largest.
    for own in np.flatnonzero(group != sizes.argmax()).tolist():
        others = tree.partners(counts[own], percent)
        others = others[group[others] != group[own]]
        if most is not None and len(others) > most:
            overlap = np.minimum(counts[others], counts[own]).sum(axis=1, dtype="i8")
            others = others[np.argsort(-overlap / (counts[others].sum(axis=1, dtype="i8") + counts[own].sum()), kind="stable")[:most]]
        pairs.append(np.stack([np.full(len(others), own), others], axis=1))
    return np.concatenate([*pairs, np.zeros((0, 2), "i8")]).astype("i8")


def counted(points: pd.Series) -> np.ndarray:
    """The counts in points, one row each."""
    return np.array([np.frombuffer(p, f"<u{len(p) // GROUPS}") for p in points], "i4").reshape(-1, GROUPS)


def candidates(meeting: np.ndarray, node: np.ndarray, known: np.ndarray, counts: np.ndarray, most: int | None, percent: int) -> np.ndarray:
    """Pairs of positions that share a meeting, are in different groups and may link.

    ``known`` numbers the groups that sets are already known to belong to.  In large
    meetings a set gets ``most`` partners (None: all).
    """
    order = np.lexsort((node, meeting))
    cuts = np.flatnonzero(np.diff(meeting[order])) + 1
    begins = np.concatenate([[0], cuts]).astype("i8")
    sizes = np.diff(np.append(begins, len(order)))
    large, place = sizes > FANOUT, np.repeat(np.arange(len(sizes)), sizes)
    # All others were compared with the first set of a meeting before.
    compared = np.isin(np.arange(len(order)), begins)
    pairs = []
    for step in range(1, int(sizes[~large].max(initial=1))):
        at = np.flatnonzero((place[step:] == place[:-step]) & ~large[place[step:]] & ~compared[:-step])
        at = at[known[order[at]] != known[order[at + step]]]
        pairs.append(np.stack([order[at], order[at + step]], axis=1))
    for begin, size in zip(begins[large].tolist(), sizes[large].tolist(), strict=True):
        here = order[begin + 1 : begin + size]
        pairs.append(here[likeliest(CountTree(counts[here]), counts[here], known[here], most, percent)])
    found = np.concatenate([*pairs, np.zeros((0, 2), "i8")]).astype("i8")
    # Sets meet at many shingles; one comparison is enough.
    found = found[np.unique(np.sort(node[found], axis=1), axis=0, return_index=True)[1]]
    passed = [may_link(counts[part[:, 0]], counts[part[:, 1]], percent) for part in np.split(found, range(10_000, len(found), 10_000))]
    return found[np.concatenate(passed)]


def _long(values: np.ndarray) -> np.ndarray:
    return values.astype("u8").view("i8")


def set_key(found: np.ndarray) -> int:
    """One number for a whole set; 0 for an empty one."""
    return int(_long(mixed(np.cumsum(mixed(found))[-1:] + np.uint64(len(found))))[0]) if len(found) else 0


def _frequencies(texts: DataFrame, shingle: int) -> np.ndarray:
    """Roughly how many texts hold the shingles of each counter; only the order of shingles depends on it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(FREQUENCIES, "i8")
        for batch in batches:
            for found in shingle_sets([t or b"" for t in batch["text"]], shingle):
                held += np.bincount((found % np.uint64(FREQUENCIES)).astype("i8"), minlength=FREQUENCIES)
        yield pd.DataFrame({"counter": np.arange(FREQUENCIES), "n": held})

    rows = texts.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FREQUENCIES, "i8")
    out[rows["counter"].to_numpy("i8")] = rows["n"].to_numpy("i8")
    return out


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every document with the group of similar documents it belongs to.

    Words are lower-cased (A-Z) and split at ASCII white space.  Two documents
    link when ``100 * shared >= percent * union`` over their sets of shingles.
    Returns ``doc_id, n_shingles, component_id``: the smallest doc_id that links
    lead to.  A NULL or empty text has no shingles and stays alone, also beside
    other empty texts.  A group without any doc_id has a NULL component_id.
    Further columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    frequencies = _frequencies(texts, shingle)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, rows = set(), []
            for doc, found in zip(batch["doc_id"], shingle_sets([t or b"" for t in batch["text"]], shingle), strict=True):
                key = set_key(found)
                # Equal sets are described once a batch.
                new = len(found) and key not in seen
                seen.add(key)
                rows.append((doc, len(found), key, _long(rarest(found, frequencies, percent)) if new else None, point(found) if new else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "rarest", "point"])

    described = written_once(texts.mapInPandas(describe, "doc_id string, n_shingles long, set_key long, rarest array<long>, point binary"))
    slim = described.select("doc_id", "n_shingles", "set_key")

    links = _groups(texts, described, shingle, percent)
    kind = docs.schema["doc_id"].dataType
    grouped = slim.withColumn("doc_id", F.col("doc_id").cast(kind)).join(links, F.col("set_key") == F.col("node"), "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "set_key")).select("doc_id", "n_shingles", "group")
    smallest = grouped.where("n_shingles > 0").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("component_id"))
    both = grouped.join(smallest, (F.col("group") == F.col("_group")) & (F.col("n_shingles") > 0), "left")
    return both.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _distinct_meetings(held: DataFrame) -> DataFrame:
    """The rows ``meeting, set_key`` without meetings of exactly the same sets as another one."""
    members = [F.bit_xor(F.xxhash64("set_key", *salt)).alias(name) for name, salt in (("_one", []), ("_two", [F.lit(1)]))]
    sets = held.groupBy("meeting").agg(F.count("*").alias("_n"), *members)
    return held.join(sets.groupBy("_n", "_one", "_two").agg(F.min("meeting").alias("meeting")), "meeting", "left_semi")


def _groups(texts: DataFrame, described: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, root``: the sets that have links, and one set that stands for all that these connect."""
    by_meeting = Window.partitionBy("meeting")
    held = described.select("set_key", F.explode("rarest").alias("meeting"))
    several = F.min("set_key").over(by_meeting) < F.max("set_key").over(by_meeting)
    held = written_once(held.withColumn("_several", several).where("_several").select("meeting", "set_key").distinct())
    held = written_once(_distinct_meetings(held))
    points = described.where("point IS NOT NULL").groupBy(F.col("set_key").alias("_set")).agg(F.first("point").alias("point"))

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[may_link(counted(batch["in_a"]), counted(batch["in_b"]), percent), ["a", "b"]]

    def pairs(rows: DataFrame, most: int | None) -> DataFrame:
        """``a, b``: sets of ``meeting, set_key, known`` that may link."""
        tasks = max(1, math.ceil(rows.count() / TASK_POINTS))

        def join(rows: pd.DataFrame) -> pd.DataFrame:
            task, held, node = rows["task"].iloc[0], rows["meetings"].tolist(), rows["set_key"].to_numpy("i8")
            meeting, at = np.concatenate(held), np.repeat(np.arange(len(held)), [len(m) for m in held])
            here = meeting % tasks == task
            meeting, at = meeting[here], at[here]
            known, counts = rows["known"].to_numpy("i8"), counted(rows["point"])
            found = at[candidates(meeting, node[at], known[at], counts[at], most, percent)]
            # Sets may meet in several tasks; the one with their smallest common meeting tells.
            tells = [np.intersect1d(held[a], held[b], assume_unique=True)[0] % tasks == task for a, b in found.tolist()]
            return pd.DataFrame(np.sort(node[found[np.array(tells, bool)]], axis=1), columns=["a", "b"])

        sets = rows.groupBy("set_key").agg(F.first("known").alias("known"), F.collect_list("meeting").alias("meetings"))
        dealt = F.explode(F.array_distinct(F.transform("meetings", lambda m: F.pmod(m, F.lit(tasks))))).alias("task")
        placed = sets.join(points, F.col("set_key") == F.col("_set")).select(dealt, "set_key", "known", "meetings", "point")
        return placed.groupBy("task").applyInPandas(join, "a long, b long")

    firsts = held.select(F.min("set_key").over(by_meeting).alias("a"), F.col("set_key").alias("b")).where("a < b").distinct()
    for end in ("a", "b"):
        firsts = firsts.join(points.select(F.col("_set").alias(end), F.col("point").alias(f"in_{end}")), end)
    known = components(_verified(firsts.mapInPandas(bounded, "a long, b long"), texts, described, shingle, percent))
    rest = held.withColumn("size", F.count("*").over(by_meeting))
    for most in LIKELIEST:
        rest = rest.join(known, F.col("set_key") == F.col("node"), "left").withColumn("known", F.coalesce("root", "set_key")).drop("node", "root")
        apart = F.min("known").over(by_meeting) < F.max("known").over(by_meeting)
        rest = written_once(rest.withColumn("_apart", apart).where("_apart").drop("_apart"))
        if not rest.take(1):
            break
        known = _joined(known, _verified(pairs(rest, most), texts, described, shingle, percent))
        # Small meetings are done at once.
        rest = rest.where(F.col("size") > FANOUT).drop("known")
    return known


def _joined(known: DataFrame, links: DataFrame) -> DataFrame:
    """The groups ``node, root`` after further links ``a, b`` between their sets or new ones."""
    # Very many of these links may join the same two groups; one between their roots does.
    roots = known.select(F.col("node").alias("_node"), "root")
    for end in ("a", "b"):
        links = links.join(roots, F.col(end) == F.col("_node"), "left").withColumn(end, F.coalesce("root", end)).drop("_node", "root")
    joined = components(links)
    alone = joined.join(known, "node", "left_anti")
    moved = joined.select(F.col("node").alias("_root"), F.col("root").alias("_joined"))
    grown = known.join(moved, F.col("root") == F.col("_root"), "left").select("node", F.coalesce("_joined", "root").alias("root"))
    return written_once(grown.unionByName(alone))


def _verified(pairs: DataFrame, texts: DataFrame, described: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets do share enough."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s for s in shingle_sets([t or b"" for t in batch["text"]], shingle) if len(s)]
            yield pd.DataFrame({"node": np.array(list(map(set_key, found)), "i8"), "shingles": list(map(_long, found))}).drop_duplicates("node")

    pairs = written_once(pairs)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("_asked")).distinct()
    # One document stands for each set; its text is read again for the set itself.
    speakers = described.join(asked, F.col("set_key") == F.col("_asked")).groupBy("set_key").agg(F.min("doc_id").alias("_speaker"))
    speaking = texts.join(speakers.select("_speaker").distinct(), F.col("doc_id").eqNullSafe(F.col("_speaker")), "left_semi")
    found = written_once(speaking.select("text").mapInPandas(sets, "node long, shingles array<long>").dropDuplicates(["node"]))
    one, other = (found.select(F.col("node").alias(n), F.col("shingles").alias(f"in_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - shared
    return written_once(pairs.join(one, "a").join(other, "b").where(100 * shared >= percent * union).select("a", "b"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents with one of each group of similar ones, the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; they stay if any of them does.
    """
    report = near_duplicates(docs, shingle, percent).groupBy("doc_id").agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")
    )
    gone = report.where(~F.col("stays")).select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
