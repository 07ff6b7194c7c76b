"""Scoring texts for toxicity with a small bidirectional recurrent network.

A word enters the network as numbers from two sides: how much more often the
word itself occurs in toxic than in clean training texts, and the same for
the character runs it is made of, so that unseen forms of known words count.
A gated recurrent layer reads each window of words in both directions,
attention weighs its states into one vector, and a text gets the score of its
most toxic window.  Windows of 64 words start every 32 words over the whole
text, so that a passage of up to 32 words lies whole in one of them.
Everything is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_once

WINDOW = 64
STRIDE = 32
HIDDEN = 8
#: Labelled texts trained on, at most so many of each class, picked by a hash of doc_id.
SAMPLE = {1: 2000, 0: 3000}
GRAM = 5
GRAM_HASHES = 1 << 20
FOLDS = 3
THRESHOLD = 0.3
CACHED_WORDS = 150_000

_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_SPACES).split()


def grams(word: bytes) -> list[int]:
    """Hashes of the character runs of a word with its ends marked."""
    closed = b"^" + word + b"$"
    return [crc32(closed[i : i + GRAM]) % GRAM_HASHES for i in range(max(1, len(closed) - GRAM + 1))]


def leanings(docs: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size``, log odds between the toxic and clean texts that hold it, drawn to 0 if rare."""
    with_it = [np.bincount(np.concatenate([docs[i] for i in np.flatnonzero(toxic == label)]), minlength=size) for label in (0, 1)]
    n = np.bincount(toxic, minlength=2)
    odds = np.log((with_it[1] + 0.5) / (n[1] + 1)) - np.log((with_it[0] + 0.5) / (n[0] + 1))
    seen = with_it[0] + with_it[1]
    return np.where(seen > 1, np.clip(odds * seen / (seen + 4), -4, 4), 0).astype("f4")


class WordInputs(dict):
    """Row numbers of words in ``table()``, which grows by the inputs of each new word; row 0 stands for no word."""

    def __init__(self, by_word: dict[bytes, float], by_gram: array):
        super().__init__()
        self._by_word, self._by_gram, self._rows = by_word, by_gram, array("f", [0.0] * 4)

    def __missing__(self, word: bytes) -> int:
        lean = [self._by_gram[g] for g in grams(word)]
        self._rows.extend((self._by_word.get(word, 0.0), max(lean), sum(lean) / len(lean), min(len(word), 20) / 20))
        self[word] = number = len(self._rows) // 4 - 1
        return number

    def table(self) -> np.ndarray:
        return np.array(self._rows, "f4").reshape(-1, 4)


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """The overlapping windows of a text's word numbers, filled up with 0; one empty window for no words."""
    count = 1 + max(0, -(-(len(numbers) - WINDOW) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, "i4")
    padded[: len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class Network:
    """Gated recurrent layers in both directions, attention pooling and a logistic output."""

    def __init__(self, inputs: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype("f4")
        self.p = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, "f4")}
        for way in "fb":
            self.p |= {f"x{way}": draw(inputs, 3 * HIDDEN), f"h{way}": draw(HIDDEN, 3 * HIDDEN), f"c{way}": np.zeros(3 * HIDDEN, "f4")}

    def _read(self, way: str, table: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word, (position, window, unit); the gates of one word are tanh curves moved to 0..1."""
        into, across, shift = self.p[f"x{way}"], self.p[f"h{way}"], self.p[f"c{way}"]
        state = np.zeros((len(windows), HIDDEN), "f4")
        states = np.empty((WINDOW, len(windows), HIDDEN), "f4")
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            given, held = table.take(windows[:, t], axis=0) @ into + shift, state @ across
            gates = 0.5 + 0.5 * np.tanh(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:] * (windows[:, t] > 0)[:, None]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, state, held, reset, update, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def forward(self, table: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {way: [] if keep is not None else None for way in "fb"}
        states = np.concatenate([self._read(way, table, windows, steps[way]) for way in "fb"], axis=2)
        there = (windows > 0).T
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * there
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, table: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        error = (1 / (1 + np.exp(-self.forward(table, windows, kept))) - labels).astype("f4") / len(labels)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = weight * np.einsum("tnh,nh->tn", states - pooled, to_pooled)
        g["attend"] = np.einsum("tn,tnh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["attend"]
        for half, way in enumerate("fb"):
            across = self.p[f"h{way}"]
            gx, gh, gc = (np.zeros_like(self.p[f"{k}{way}"]) for k in "xhc")
            back = np.zeros((len(windows), HIDDEN), "f4")
            for t, before, held, reset, update, new in reversed(kept["steps"][way]):
                back = back + to_states[t][:, half * HIDDEN : (half + 1) * HIDDEN]
                to_new = back * update * (1 - new * new)
                to_update = back * (new - before) * 2 * update * (1 - update) * (windows[:, t] > 0)[:, None]
                to_reset = to_new * held[:, 2 * HIDDEN :] * 2 * reset * (1 - reset)
                to_given = np.concatenate([to_reset, to_update, to_new], axis=1)
                to_held = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
                gx += table[windows[:, t]].T @ to_given
                gh += before.T @ to_held
                gc += to_given.sum(axis=0)
                back = back * (1 - update) + to_held @ across.T
            g |= {f"x{way}": gx, f"h{way}": gh, f"c{way}": gc}
        return g

    def fit(self, table: np.ndarray, windows: np.ndarray, labels: np.ndarray, steps: int = 120, batch: int = 384, rate: float = 0.05) -> None:
        rng = np.random.default_rng(0)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(windows), batch)
            for k, g in self.gradients(table, windows[at], labels[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                self.p[k] -= (rate * (1 - step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)).astype("f4")


class Scorer:
    """A trained network with the leanings of words and character runs."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray, share: float):
        """``share`` is the share of toxic texts to expect, where the sample holds another."""
        number: dict[bytes, int] = {}
        split = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], "i4") for t in texts]
        runs = [np.array(grams(w)) for w in number]
        sizes = np.array(list(map(len, runs)), "i8")
        flat, begins = np.concatenate([*runs, np.zeros(0, "i8")]), np.cumsum(sizes) - sizes
        lengths = np.minimum(np.fromiter(map(len, number), "i8"), 20) / 20
        words = [np.unique(w) for w in split]
        by_runs = [np.unique(np.concatenate([*(runs[i] for i in w), np.zeros(0, "i8")])).astype("i8") for w in words]

        fold, tables, windows = np.arange(len(texts)) % FOLDS, [np.zeros((1, 4), "f4")], np.zeros((len(texts), WINDOW), "i8")
        # A text's own label must not speak through its inputs: its fold is read with the other folds' leanings.
        for f in range(FOLDS):
            rest = np.flatnonzero(fold != f)
            by_word = leanings([words[i] for i in rest], toxic[rest], len(number))
            lean = leanings([by_runs[i] for i in rest], toxic[rest], GRAM_HASHES)[flat]
            strongest = np.maximum.reduceat(lean, begins)
            tables.append(np.column_stack([by_word, strongest, np.add.reduceat(lean, begins) / sizes, lengths]).astype("f4"))
            worth = np.concatenate([[0], np.maximum(np.maximum(by_word, strongest), 0)])
            for i in np.flatnonzero(fold == f):
                cut = windows_of(split[i] + 1)
                # Where a text is toxic is unknown: the window that leans most stands for it, in clean texts too.
                best = cut[worth[cut].sum(axis=1).argmax()]
                windows[i] = np.where(best > 0, best + f * len(number), 0)
        self.network = Network(4)
        self.network.fit(np.concatenate(tables), windows, toxic.astype("f4"))
        lean = leanings(words, toxic, len(number)).tolist()
        self.by_word = {w: x for w, x in zip(number, lean, strict=True) if x}
        self.by_gram = array("f", leanings(by_runs, toxic, GRAM_HASHES).tobytes())
        sampled = toxic.mean()
        self.shift = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))

    def scores(self, texts: list[bytes | None], inputs: WordInputs) -> np.ndarray:
        """The score of each text: that of its most toxic window."""
        cut = [windows_of(np.fromiter(map(inputs.__getitem__, w), "i4", len(w))) for w in map(words_of, texts)]
        begins = np.cumsum([0, *map(len, cut)])[:-1]
        windows, table = np.concatenate(cut), inputs.table()
        logits = np.concatenate([self.network.forward(table, windows[i : i + 2048]) for i in range(0, len(windows), 2048)])
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logits, begins) + self.shift, -50, 50)))


def train(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """Train on documents with a label; None unless both classes have at least ``FOLDS`` of them.

    The sample is picked by id, so that only its texts are read.  A document labelled twice counts as toxic if once so.
    """
    one = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    there = written_once(one.join(docs.select("doc_id"), "doc_id", "left_semi"))
    counts = {r["toxic"]: r["count"] for r in there.groupBy("toxic").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < FOLDS:
        return None
    picked = [there.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    # At most SAMPLE ids, which every task can hold.
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id").toArrow().to_pandas()
    rows = rows.sort_values(["toxic", "doc_id", "text"], kind="stable", na_position="first")
    return Scorer([t or b"" for t in rows["text"]], rows["toxic"].to_numpy("i8"), counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All columns of ``docs`` and ``_score``, from 0 to 1, higher for texts more likely to be toxic.

    ``labels`` gives ``doc_id, toxic`` for documents of ``labelled``, or else of ``docs``.  A NULL text
    is scored as an empty one, repeated rows alike.  Without enough labelled texts of both classes every
    score is 0.  A column ``_score`` of ``docs`` is replaced.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(train(docs if labelled is None else labelled, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, inputs = scorer.value, None
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.zeros(len(texts)))
                continue
            if inputs is None or len(inputs) > CACHED_WORDS:
                inputs = WordInputs(model.by_word, model.by_gram)
            parts = [model.scores(list(texts[i : i + 500]), inputs) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts).astype("f8"))

    return docs.withColumn("_score", score(F.col("text").cast("binary")))

