"""Scoring texts with a context-tree weighting model of their bytes, trained on part of the corpus.

Every byte is eight yes-or-no decisions.  Each decision is counted in the
context of the 0, 1, ... up to 6 bytes before it, across words, and a
weighted mixture of the Krichevsky-Trofimov estimates at all these depths
predicts it; the weights follow from how well each depth's counts would have
coded the training data.  A text is its lower-cased words, each closed by a
space, and one end mark.

A byte with its context is a number, and each different one is scored once.
The contexts that end in the same three bytes form a subtree that one task
builds and asks, so no machine holds the whole tree.  Only its top, contexts
of up to two bytes, goes to every task: the alphabet bounds it, not the corpus.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written_once
from .blocks import by_bucket, text_blocks
from .word_hashes import word_hashes

DEPTH = 6
#: Bytes of context that the contexts of a subtree share.
SHARED = 3
#: The end of a text; no word holds white space.
END = b"\n"
#: A larger block repeats more of its contexts, so that fewer travel; it is read a piece at a time.
BLOCK_BYTES = 24_000_000
PIECE_BYTES = 4_000_000

_ASKED = "bucket int, block int, words binary, counts binary, grams binary, met binary"
_COUNTED = "part int, bucket int, grams binary, met binary, tokens long, words long"
_SUMS = "bit int, key long, zeros double, ones double, coded double"


def _running(texts: Iterable[bytes]) -> list[bytes]:
    """Each text as its lower-cased words and an end, a space between them."""
    return [b" ".join([*t.lower().split(), END]) for t in texts]


def _words(texts: list[bytes]) -> np.ndarray:
    """The words of running texts in a row, as 64-bit hashes; 0 stands for the end of a text."""
    hashes, sizes = word_hashes(texts)
    return np.insert(hashes.view("i8"), np.cumsum(sizes), 0)


def _grams(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts below the 6 bytes before it, the nearest on top; zeros stand before a text."""
    data = np.frombuffer(b"".join(chain.from_iterable((bytes(DEPTH), t) for t in texts)), "u1")
    sizes = np.fromiter(map(len, texts), "i8", len(texts)) + DEPTH
    inside = np.ones(len(data), bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    grams = data.astype("i8")
    for back in range(1, DEPTH + 1):
        grams[back:] |= data[:-back].astype("i8") << (8 * (DEPTH + 1 - back))
    return grams[inside]


def _gram_sums(texts: list[bytes], grams: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The sum of the scores of each text's grams, for at most 256 texts.

    A gram leaves one byte free for the number of its text.  Sorted so, equal
    grams lie together and each different one is looked up once.
    """
    number = np.repeat(np.arange(len(texts), dtype="u8"), [*map(len, texts)])
    keys = np.sort(_grams(texts).view("u8") << np.uint64(8) | number)
    own = (keys >> np.uint64(8)).view("i8")
    first = np.diff(own, prepend=-1) != 0
    values = scores[np.searchsorted(grams, own[first])][np.cumsum(first) - 1]
    return np.bincount((keys & np.uint64(255)).view("i8"), values, len(texts))


def _pieces(texts: list[bytes], most: int = 1 << 62) -> Iterator[list[bytes]]:
    """The texts in order, in lists of a few megabytes and at most so many texts."""
    size = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts))) // PIECE_BYTES
    cut = (np.diff(size) > 0) | (np.arange(1, len(texts)) % most == 0) if texts else np.zeros(0, bool)
    cuts = [0, *(np.flatnonzero(cut) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if a < b)


def _summed(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of each one's numbers."""
    if not keys:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(n), len(found)).astype("i8")


def _counted(texts: list[bytes], keys_of: Callable[[list[bytes]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found = [np.unique(keys_of(piece), return_counts=True) for piece in _pieces(texts)]
    return _summed([keys for keys, _ in found], [n for _, n in found])


def _dealt(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    return list(by_bucket(keys.astype("u8") * np.uint64(0x9E3779B97F4A7C15), buckets))


def _by_subtree(grams: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    return _dealt(grams >> (8 * (DEPTH + 1 - SHARED)), parts)


def _deflated(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of equal weight together."""
    return zlib.compress(numbers.astype("<i8").view("u1").reshape(-1, 8).T.tobytes(), 1)


def _inflated(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), "u1").reshape(8, -1).T).view("<i8").ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys by their differences."""
    return _deflated(np.diff(keys, prepend=0))


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_inflated(data))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 or more, by Stirling's series at x + 4."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _coded_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    coded = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return np.where(zeros + ones > 0, coded, 0.0)


class Nodes:
    """The tree's nodes for one bit of a byte, from some depth up to a lesser one.

    A node's key is its context and the bits of the byte so far.  ``deeper``
    is what all nodes below would have coded together, None at full depth.
    ``sums`` holds the same of the next lesser depth: keys, zeros, ones, coded.
    """

    def __init__(self, bit: int, depths: int, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None = None):
        self.levels = []
        for _ in range(depths):
            coded, stop = _coded_log(zeros, ones), np.ones(len(keys))
            if deeper is not None:
                stop = 1 / (1 + np.exp(np.clip(deeper - coded, -500, 500)))
                coded = np.logaddexp(coded, deeper) - np.log(2)
            keys, above = np.unique(keys >> (8 + bit) << bit | keys & ((1 << bit) - 1), return_inverse=True)
            self.levels.append((zeros, ones, stop, above))
            zeros, ones, deeper = (np.bincount(above, x, len(keys)) for x in (zeros, ones, coded))
        self.sums = keys, zeros, ones, deeper

    def mixed(self, state: np.ndarray) -> np.ndarray:
        """The state of the deepest nodes, from that of the nodes above the highest.

        Its rows are the chance of a 1 settled by lesser depths, the weight
        left to greater ones, and the chance if none follow.  A context that
        no training text holds keeps the chance of the longest one that is held.
        """
        for zeros, ones, stop, above in reversed(self.levels):
            settled, rest, chance = state[:, above]
            own = (ones + 0.5) / (zeros + ones + 1)
            state = np.stack([settled + rest * stop * own, rest * (1 - stop), np.where(zeros + ones > 0, settled + rest * own, chance)])
        return state


def _subtree(grams: np.ndarray, met: np.ndarray, bit: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Nodes for one bit of the ascending grams; and for each gram its deepest node and its bit."""
    keys, node = np.unique(grams >> (8 - bit), return_inverse=True)
    value = grams >> (7 - bit) & 1
    ones, total = np.bincount(node, met * value, len(keys)), np.bincount(node, met, len(keys))
    return Nodes(bit, DEPTH - SHARED + 1, keys, total - ones, ones), node, value


def _together(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*map(_unpacked, rows["grams"])]), np.concatenate([*map(_inflated, rows["met"])])


def _merged(rows: pd.DataFrame, keys: str, n: str) -> tuple[np.ndarray, np.ndarray]:
    """The different keys that all blocks sent, and how often training texts hold each."""
    return _summed([*map(_unpacked, rows[keys])], [*map(_inflated, rows[n])])


def _top(counted: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each bit, the keys and states of the nodes right above all subtrees."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        grams, met = _together(rows)
        found = [_subtree(grams, met, bit)[0].sums for bit in range(8)]
        return pd.concat([pd.DataFrame({"bit": bit, "key": k, "zeros": z, "ones": o, "coded": c}) for bit, (k, z, o, c) in enumerate(found)])

    added = counted.groupBy("part").applyInPandas(sums, _SUMS).groupBy("bit", "key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "coded")])
    rows, top = written_once(added).toArrow().to_pandas().sort_values(["bit", "key"]), []
    for bit in range(8):
        keys, *numbers = (rows.loc[rows["bit"] == bit, c].to_numpy() for c in ("key", "zeros", "ones", "coded"))
        nodes = Nodes(bit, SHARED, keys, *numbers)
        top.append((keys, nodes.mixed(np.repeat([[0.0], [1.0], [0.5]], len(nodes.sums[0]), axis=1))))
    return top


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probabilities of every text under the model and under plain word counts.

    ``held_out`` marks the rows that nothing is learned from.  Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``
    and ``bits_per_byte``, the model's code length.  A NULL or empty text is
    the end mark alone.  Without any training text both models are uniform.
    """
    texts, buckets = text_blocks(docs.withColumn("text", F.coalesce("text", F.lit(""))), block_bytes, held_out=held_out)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        running, held, none = _running(rows["text"]), rows["held_out"].tolist(), _packed(np.zeros(0, "i8"))
        sent: dict[int, dict[str, bytes]] = {}
        for keys_name, n_name, keys_of in (("words", "counts", _words), ("grams", "met", _grams)):
            known, n = _counted([t for t, h in zip(running, held, strict=True) if not h], keys_of)
            other, m = _counted([t for t, h in zip(running, held, strict=True) if h], keys_of)
            keys, n = _summed([known, other], [n, 0 * m])
            for bucket, at in _dealt(keys, buckets):
                sent.setdefault(bucket, {}).update({keys_name: _packed(keys[at]), n_name: _deflated(n[at])})
        block, names = int(rows["block"].iloc[0]), ("words", "counts", "grams", "met")
        return pd.DataFrame([(b, block, *[row.get(c, none) for c in names]) for b, row in sent.items()], columns=["bucket", "block", *names])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """The bucket's different grams, dealt out by subtree, and its numbers of tokens and of words."""
        (_, n), (grams, met) = _merged(rows, "words", "counts"), _merged(rows, "grams", "met")
        bucket, none = int(rows["bucket"].iloc[0]), _packed(grams[:0])
        found = [(part, bucket, _packed(grams[at]), _deflated(met[at]), 0, 0) for part, at in _by_subtree(grams, buckets)]
        return pd.DataFrame([*found, (0, bucket, none, none, n.sum(), np.count_nonzero(n))], columns=["part", "bucket", "grams", "met", "tokens", "words"])

    requests = written_once(texts.groupBy("block").applyInPandas(ask, _ASKED))
    counted = written_once(requests.groupBy("bucket").applyInPandas(count, _COUNTED))
    n_train, n_words = (n or 0 for n in counted.agg(F.sum("tokens"), F.sum("words")).first())
    top = docs.sparkSession.sparkContext.broadcast(_top(counted))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        """Log10 probability of each gram of a subtree."""
        grams, met = _together(rows)
        total = np.zeros(len(grams))
        for bit, (keys, state) in enumerate(top.value):
            nodes, node, value = _subtree(grams, met, bit)
            one = nodes.mixed(state[:, np.searchsorted(keys, nodes.sums[0])])[2][node]
            total += np.log10(np.where(value == 1, one, 1 - one))
        ends = np.cumsum([len(_inflated(g)) for g in rows["grams"]])
        return rows[["bucket", "part"]].assign(scores=[x.astype("<f4").tobytes() for x in np.split(total, ends[:-1])])

    def answer(rows: pd.DataFrame, weighed: pd.DataFrame) -> pd.DataFrame:
        (words, n), (grams, _) = _merged(rows, "words", "counts"), _merged(rows, "grams", "met")
        # A part may also come without any gram, next to the row that has them.
        told = {part: s for part, s in zip(weighed["part"], weighed["scores"], strict=True) if s}
        scores = np.zeros(len(grams), "<f4")
        for part, at in _by_subtree(grams, buckets):
            scores[at] = np.frombuffer(told[part], "<f4")
        return pd.DataFrame(
            {
                "bucket": rows["bucket"],
                "block": rows["block"],
                "counts": [_deflated(n[np.searchsorted(words, _unpacked(asked))]) for asked in rows["words"]],
                "scores": [scores[np.searchsorted(grams, _unpacked(asked))].tobytes() for asked in rows["grams"]],
            }
        )

    def score(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
        if rows.empty:
            return pd.DataFrame([], columns=columns)
        running = _running(rows["text"])

        def told(name: str, keys_of: Callable[[list[bytes]], np.ndarray], read: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            """All different keys of the block, and what their buckets answered."""
            keys = np.unique(np.concatenate([np.unique(keys_of(piece)) for piece in _pieces(running)]))
            replied, found = dict(zip(replies["bucket"], replies[name], strict=True)), np.zeros(len(keys))
            for bucket, at in _dealt(keys, buckets):
                found[at] = read(replied[bucket])
            return keys, found

        words, counts = told("counts", _words, _inflated)
        grams, scores = told("scores", _grams, lambda data: np.frombuffer(data, "<f4"))
        base, place, found = np.log10((counts + 1) / (n_train + n_words + 1)), pd.Index(words), []
        for piece in _pieces(running, 256):
            at = place.get_indexer(_words(piece))
            # A running text has a space after each word, and then its end.
            sizes = np.array([t.count(b" ") + 1 for t in piece])
            begins = np.cumsum(sizes) - sizes
            known = np.add.reduceat((counts[at] > 0).astype("i8"), begins)
            found.append((sizes, known, np.add.reduceat(base[at], begins), _gram_sums(piece, grams, scores)))
        sizes, known, plain, total = map(np.concatenate, zip(*found, strict=True))
        coded = np.array([*map(len, running)])
        values = [rows["doc_id"], rows["held_out"], sizes, known, plain, total, -total / np.log10(2) / coded]
        return pd.DataFrame(dict(zip(columns, values, strict=True)))

    weighed = counted.groupBy("part").applyInPandas(weigh, "bucket int, part int, scores binary")
    replies = requests.groupBy("bucket").cogroup(weighed.groupBy("bucket")).applyInPandas(answer, "bucket int, block int, counts binary, scores binary")
    # Dealt out as the texts are, so that these need not move again.
    replies = replies.repartition(buckets, "block")
    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    scored = texts.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(score, schema)
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long")).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
