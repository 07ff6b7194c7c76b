"""Periodic runs, SimHash groups and the filter audit on small invented texts, against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash

from starload.llm import filter_audit
from starload.llm.filter_audit import audit_filters, failed_filters
from starload.llm.periodic_runs import CommonWords, collapse_runs, find_runs
from starload.llm.simhash import close_pairs, similar_fingerprints

SCHEMA = "doc_id long, text string, source string, failed int, range int, fingerprint string, node long, bucket string"


def table(spark, texts, sources=None):
    """Rows of (doc_id, text) with columns whose names the operators use inside."""
    rows = [(i, t, sources and sources[n % len(sources)], 1, 2, "x", 3, "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(words):
    """Every maximal run, from its definition."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic(rng):
    words = []
    while rng.random() < 0.8:
        piece = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        words += piece * rng.randint(1, 9)
        words += [rng.choice("abcd") for _ in range(rng.randint(0, 9))]
    return words


def test_common_words_equal_a_plain_comparison():
    rng = np.random.default_rng(3)
    for n in (1, 2, 14, 200):
        words = np.concatenate([np.tile(rng.integers(0, 2, 5), n)[:n], [9]])
        pairs = np.array([(a, b) for a in range(n + 1) for b in range(n + 1) if a != b])
        plain = [next(i for i in range(n + 2) if max(a, b) + i > n or words[a + i] != words[b + i]) for a, b in pairs.tolist()]
        assert CommonWords(words)(pairs[:, 0], pairs[:, 1]).tolist() == plain


def test_runs_equal_their_definition():
    rng = random.Random(5)
    texts = [periodic(rng) for _ in range(400)] + [["a"] * 500, ["a", "b"] * 300, [], ["a"]]
    numbered = [np.array([ord(w) for w in t], "i8") for t in texts]
    assert find_runs(numbered) == [plain_runs(t) for t in texts]


def test_collapsed_documents(spark):
    texts = [(1, "x  a b a b a\ta b a b y"), (2, None), (None, "one two"), (3, ""), (3, ""), (4, "ä ä ä ä ä ä"), (5, "b " * 30000)]
    rows = {r["doc_id"]: r for r in collapse_runs(table(spark, texts)).collect()}
    # The stretch of a and b is broken where two a meet, so neither half is long enough.
    assert rows[1]["runs"] == [] and rows[1]["text"] == "x a b a b a a b a b y"
    assert (rows[2]["n_words"], rows[2]["runs"], rows[2]["strongest"], rows[2]["text"]) == (0, [], None, "")
    assert rows[4]["text"] == "ä" and tuple(rows[4]["strongest"]) == (0, 6, 1)
    assert rows[5]["text"] == "b" and tuple(rows[5]["strongest"]) == (0, 30000, 1)
    assert collapse_runs(table(spark, texts)).count() == len(texts)
    assert collapse_runs(table(spark, texts).limit(0)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    """The smallest id that links lead to, for each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_similar_fingerprints(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(80)]
    for text in texts[:50]:
        edited = text.split()
        edited[-1] = "Changed"
        texts += [" ".join(edited), text.upper()]
    texts += ["", None, " \n", "a b", "É x É x"]
    docs = dict(enumerate(texts))
    found = {r["doc_id"]: r for r in similar_fingerprints(table(spark, docs.items())).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{f:016x}" for i, f in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == groups(docs, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len({r["component_id"] for r in found.values()}) < len(docs) - 50
    assert similar_fingerprints(table(spark, docs.items()).limit(0)).count() == 0
    lone = similar_fingerprints(table(spark, [(None, "a"), (None, "a"), (7, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in lone) == [(0, 0), (0, 0), (7, 7)]


def test_every_close_fingerprint_is_connected():
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(5)]
    near = sorted({s ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for s in seeds for _ in range(60)})
    pairs = {(int(a), int(b)) for a, b in close_pairs(np.array(near, "u8"))}
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    assert groups(near, lambda a, b: (a, b) in pairs or (b, a) in pairs) == groups(near, lambda a, b: (a ^ b).bit_count() <= 3)


def plain_failures(docs):
    """The letters of the filters each row fails."""
    out = []
    for i, text, _ in docs:
        text = text or ""
        words = text.split()
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)) + "D" * any(c in text for c in "#$%&*|")
        out.append(fails + "E" * any(i is not None and j is not None and j < i and (t or "") == text for j, t, _ in docs))
    return out


@pytest.mark.parametrize("range_bytes", [200, 32_000_000])
def test_filter_audit(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "ñu") for b in ("ra", "so", "vi", "den")] + [str(i) for i in range(100)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) for _ in range(60)]
    texts += rng.choices(texts, k=40) + [texts[0] + " end", texts[0][:-1], texts[0] + "$", "", None, "", "long " * 9000]
    rng.shuffle(texts)
    docs = [(i, t, ["a", "b", "", None][i % 4]) for i, t in enumerate(texts)] + [(None, texts[0], "a"), (None, "", "b"), (3, texts[3], "c")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, failed int, part string").repartition(3)
    fails = plain_failures(docs)
    got = sorted((r["doc_id"] or -1, r["part"], r["failed"]) for r in failed_filters(frame).collect())
    assert got == sorted((i or -1, s or "", sum(1 << "ABCDE".index(f) for f in fail)) for (i, _, s), fail in zip(docs, fails, strict=True))

    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(texts), 3)}
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    expected, shares = {}, defaultdict(int)
    for part in {s or "" for _, _, s in docs}:
        rows = [(labels.get(i, (0, False)), fail) for (i, _, s), fail in zip(docs, fails, strict=True) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                gone = set(order[: step - 1])
                removed = [label for label, fail in rows if own in fail and not gone & set(fail)]
                shares[part, own] += len(removed)
                expected[part, order, step] = (
                    sum(not (gone | {own}) & set(fail) for _, fail in rows),
                    len(removed),
                    sum(own in fail and bool(gone & set(fail)) for _, fail in rows),
                    sum(fail == own for _, fail in rows),
                    sum(q == 1 for q, _ in removed),
                    sum(bool(t) for _, t in removed),
                )
    report = audit_filters(frame, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report} == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(report) == len(expected) and audit_filters(frame.limit(0), marks).count() == 0
