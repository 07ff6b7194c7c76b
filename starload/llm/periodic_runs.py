"""Runs of words that repeat with a fixed period, found in whole texts and collapsed.

A run of period q and at least four periods covers four neighbouring multiples
of q, which therefore hold the same word.  For every q this grid is compared
first; a text without such a place has no run.  Where there is one, the run's
ends follow from how far the text agrees with itself q words later, forwards
and backwards.  ``CommonWords`` answers that from a difference cover: it sorts
only suffixes that start at covered positions, and any two positions reach a
covered pair within a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Every difference modulo 13 is one between two of these.
COVER_SPAN = 13
COVER = [0, 1, 3, 9]
#: Times a run repeats its period, and words it has, at least.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Words searched together, and pairs of positions compared together.
GROUP_WORDS = 1_000_000
PAIRS = 1_000_000

_SLOT = np.full(COVER_SPAN, -1)
_SLOT[COVER] = range(len(COVER))
_TO_COVER = np.array(
    [[min(d for d in range(COVER_SPAN) if {(a + d) % COVER_SPAN, (b + d) % COVER_SPAN} <= set(COVER)) for b in range(COVER_SPAN)] for a in range(COVER_SPAN)]
)


class CommonWords:
    """How many words two different positions have in common from there on.

    The last word must differ from all others.
    """

    def __init__(self, words: np.ndarray):
        span, per_span = COVER_SPAN, len(COVER)
        self.words = np.concatenate([words, np.arange(-span, 0, dtype=words.dtype)])
        places = (np.arange(0, len(words), span)[:, None] + COVER).ravel()
        places = places[places < len(words)]
        n = len(places)
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, span)[places]
        order = np.lexsort(blocks.T[::-1])
        fresh = np.concatenate([[0], (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)])
        names = np.empty(n, "i8")
        names[order] = np.cumsum(fresh)

        # Names of ever longer pieces, until no two suffixes share one.
        levels = [names]
        while names.max() < n - 1:
            step = per_span << (len(levels) - 1)
            later = np.concatenate([names[step:] + 1, np.zeros(min(step, n), "i8")])
            names = np.unique(names * (n + 1) + later, return_inverse=True)[1]
            levels.append(names)
        self.rank, order = names, np.argsort(names)

        # Words that neighbours in sorted order share, then the least of every 1, 2, 4... neighbours.
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(n - 1, 0), "i8")
        for level in range(len(levels) - 1, -1, -1):
            inside = np.maximum(a, b) < n
            same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
            a, b = a + same * (per_span << level), b + same * (per_span << level)
            shared += same * (span << level)
        going = np.maximum(a, b) < n
        a, b = places[np.where(going, a, 0)], places[np.where(going, b, 0)]
        for i in range(span):
            going &= self.words[a + i] == self.words[b + i]
            shared += going
        self.least = [shared.astype("i4")]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ahead = _TO_COVER[a % COVER_SPAN, b % COVER_SPAN]
        shared, equal = np.zeros(len(a), "i8"), np.ones(len(a), bool)
        for i in range(_TO_COVER.max()):
            near = ahead > i
            at = np.flatnonzero(near & equal)
            equal[at] = self.words[a[at] + i] == self.words[b[at] + i]
            shared += near & equal
        met = np.flatnonzero(equal)
        ranks = np.sort([self._rank(a[met] + ahead[met]), self._rank(b[met] + ahead[met])], axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        for i in np.unique(level).tolist():
            now = level == i
            low, high = ranks[0][now], ranks[1][now] - (1 << i)
            shared[met[now]] += np.minimum(self.least[i][low], self.least[i][high])
        return shared

    def _rank(self, at: np.ndarray) -> np.ndarray:
        return self.rank[at // COVER_SPAN * len(COVER) + _SLOT[at % COVER_SPAN]]


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row with a different mark around each, and where each begins."""
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    begins = np.cumsum(sizes + 1) - sizes
    words = np.zeros(int(sizes.sum()) + len(texts) + 1, "i8")
    marks = np.concatenate([[0], begins + sizes])
    text = np.ones(len(words), bool)
    text[marks] = False
    words[text] = np.concatenate(texts) + len(marks)
    words[marks] = np.arange(len(marks))
    return words, begins


def _grid_hits(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each period with the places that start four equal words one period apart; longer texts come first."""
    for period in range(1, int(sizes[0]) // MIN_REPEATS + 1):
        last = np.searchsorted(-sizes, -MIN_REPEATS * period, side="right") - 1
        grid = words[: begins[last] + sizes[last] : period]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(hits):
            yield period, hits * period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run of each text of word numbers, by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    sizes = np.array([len(texts[i]) for i in order])
    words, begins = _side_by_side([texts[i] for i in order])
    hit = np.zeros(len(order), bool)
    for _, at in _grid_hits(words, begins, sizes):
        hit[np.searchsorted(begins, at, side="right") - 1] = True
    if not hit.any():
        return found

    order = [i for i, h in zip(order, hit, strict=True) if h]
    words, begins = _side_by_side([texts[i] for i in order])
    ahead, back, n = CommonWords(words), CommonWords(words[::-1].copy()), len(words)
    runs = np.zeros((0, 3), "i8")

    def with_runs(waiting: list[tuple[int, np.ndarray]]) -> np.ndarray:
        a = np.concatenate([at for _, at in waiting])
        period = np.repeat([p for p, _ in waiting], [len(at) for _, at in waiting])
        start = a - back(n - a, n - a - period)
        length = a + period + ahead(a, a + period) - start
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        all_runs = np.concatenate([runs, np.stack([start, length, period], axis=1)[long]])
        # Multiples of a run's smallest period find the same run again, later.
        return all_runs[np.sort(np.unique(all_runs[:, 0] * n + all_runs[:, 1], return_index=True)[1])]

    waiting: list[tuple[int, np.ndarray]] = []
    for period, places in _grid_hits(words, begins, sizes[hit]):
        for at in np.split(places, range(PAIRS, len(places), PAIRS)):
            waiting.append((period, at))
            if sum(len(w) for _, w in waiting) >= PAIRS:
                runs, waiting = with_runs(waiting), []
    if waiting:
        runs = with_runs(waiting)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    for text, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
        found[order[text]].append((start - int(begins[text]), length, period))
    return found


def _described(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    if not runs:
        return len(words), [], None, b" ".join(words).decode()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    return len(words), runs, strongest, b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs, and its text with each run cut to one period.

    A run is a stretch of words with smallest period q (words q apart are the
    same) and a length of at least 4 q and 6, which no neighbouring word extends.
    Returns ``doc_id, n_words, runs, strongest, text``: runs as ``start, length,
    period`` counted in words, the one with most repeats (the first of equals),
    and the words left, joined by single spaces.  A NULL text counts as empty and has no runs.
    Repeated rows and NULL ids are kept as they are; further columns are left out.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapsed(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        seen: dict[bytes, int] = {}
        numbered = [np.fromiter(map(seen.setdefault, words, count(len(seen))), "i8", len(words)) for words in texts]
        rows = [_described(words, runs) for words, runs in zip(texts, find_runs(numbered), strict=True)]
        sizes, runs, strongest, left = zip(*rows, strict=True)

        def named(r: tuple[int, int, int] | None) -> dict | None:
            return r and dict(zip(("start", "length", "period"), r, strict=True))

        columns = [ids, pa.array(sizes, pa.int64()), pa.array([[named(r) for r in rs] for rs in runs], pa.list_(run)), pa.array(map(named, strongest), run), pa.array(left, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "strongest", "text"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            begin = held = 0
            for i, text in enumerate(batch.column("text")):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= GROUP_WORDS or i + 1 == len(batch):
                    yield collapsed(batch.column("doc_id").slice(begin, len(texts)), texts)
                    texts, begin, held = [], i + 1, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    one = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<{one}>, strongest {one}, text string")
