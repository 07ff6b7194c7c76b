"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

Documents are tokenised, cut at the sequence length, and the pieces dealt
into buckets of a few thousand.  Within a bucket only the counts of piece
lengths matter: each sequence starts with the longest piece left, and a
subset-sum over the remaining lengths (one bit per reachable fill) finds the
multiset that comes closest to the sequence length.  The same choice is
repeated as often as the counts allow, so equal lengths cost no extra work.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 2048
END_ID = 1
#: Documents per packing bucket; a bucket leaves a few unfilled sequences at its end.
BUCKET_DOCS = 6000
CACHED_WORDS = 690_000
JOINED_WORDS = 1000
#: ASCII punctuation but for the apostrophe, which the vocabulary joins with some letters.
MARKS = string.punctuation.replace("'", "")


class WordEncoder(dict):
    """Token ids (little-endian, 4 bytes each) of space-delimited strings, remembered by string.

    The vocabulary's pattern never lets a token cross white space, so a text's
    ids are those of its space-delimited strings in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._closes = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._closes[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of strings of letters, in one call: each is one word to the vocabulary and ends with a closing token."""
        joined = b"".join(self._ids([" ".join(words)]))
        ends = 4 * (1 + np.flatnonzero(self._closes[np.frombuffer(joined, "<u4")]))
        if len(ends) != len(words):  # Unicode normalisation took a letter apart.
            return iter(self._ids(words))
        return (joined[a:b] for a, b in pairwise([0, *ends.tolist()]))

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(words)
        # The vocabulary is lower-case and a letter never joins with a following mark: "Word," is "word" and ",".
        parts, letters, others = [], set(), set()
        for word in new:
            core = word.rstrip(MARKS)
            # Some letters become a letter and a mark in lower case, which may join with what follows.
            if core.isalpha() and core.lower().isalpha():
                tail = word[len(core) :]
                core = core.lower() if core.isascii() else core
                parts.append((word, core, tail))
                letters.add(core)
                others.add(tail)
            else:
                others.add(word)
        letters, others = ([w for w in found if w not in self] for found in (letters, others))
        for start in range(0, len(letters), JOINED_WORDS):
            some = letters[start : start + JOINED_WORDS]
            self.update(zip(some, self._ids_of_letters(some), strict=True))
        self.update(zip(others, self._ids(others), strict=True))
        for word, core, tail in parts:
            self[word] = self[core] + self[tail]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        self.learn(set(words))
        return b"".join(map(self.__getitem__, words))


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, which keeps what it has learned from task to task."""
    return WordEncoder(path)


def pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Documents as token pieces of at most ``sequence`` ids, each text followed by one end id."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text or "") + end
                n = len(ids) // 4
                for start in range(0, n, sequence):
                    part = ids[4 * start : 4 * (start + sequence)]
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), n))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long"
    return slim.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast(kind))


def best_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` whose sum is the largest that fits ``room``, long ones tried first."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & within
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
            if reach >> room:
                break
        if reach >> room:
            break
    fill, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> fill & 1:
            chosen.append(length)
            fill -= length
    return chosen


def fill_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> Iterator[tuple[list[int], int]]:
    """Sequences as (lengths in them, how many such sequences) until every counted piece is placed."""
    counts = {k: v for k, v in counts.items() if v}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = [longest, *best_fill(counts, sequence - longest)]
        counts[longest] += 1
        needs = Counter(chosen)
        times = min(counts[k] // n for k, n in needs.items())
        for k, n in needs.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield chosen, times


def pack(cut: DataFrame, buckets: int, sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``cut`` has at least doc_id, start and length.  Pieces of one document may
    land in different sequences.  The result is the same in every run, apart
    from which of several identical rows takes which place.
    """
    names = [c for c in cut.columns if c != "_bucket"]

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *[c for c in names if c != "length"]], kind="stable").reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        found, first, counted = np.unique(lengths, return_index=True, return_counts=True)
        at = dict(zip(found.tolist(), first.tolist(), strict=True))
        ids, offsets, number = np.zeros(len(rows), "int64"), np.zeros(len(rows), "int64"), 0
        for chosen, times in fill_sequences(dict(zip(found.tolist(), counted.tolist(), strict=True)), sequence):
            for _ in range(times):
                offset = 0
                for length in chosen:
                    row = at[length]
                    at[length] += 1
                    ids[row], offsets[row] = number, offset
                    offset += length
                number += 1
        return rows[names].assign(sequence_id=(int(key[0]) << 32) + ids, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.select(names).schema)
    dealt = cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", F.lit("pack")), F.lit(buckets)))
    return dealt.groupBy("_bucket").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack whole documents.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A NULL or empty text is one piece that holds the end id alone.
    """
    return pack(pieces(docs, vocabulary, sequence), max(1, round(docs.count() / BUCKET_DOCS)), sequence)
