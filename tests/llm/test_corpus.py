"""Corpus operators on small invented texts, against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import shingle_join
from starload.llm.blocks import in_several
from starload.llm.context_tree import score_texts
from starload.llm.exact_dedup import CuckooIndex, drop_exact_copies, exact_copies
from starload.llm.fingerprints import _paragraphs, changed_sections, fingerprint, neighbour_report
from starload.llm.mixing import mixed_documents, with_copies
from starload.llm.packing import best_fill, pack_documents, pieces
from starload.llm.personal_data import personal_data
from starload.llm.queries import vocabulary_file
from starload.llm.repeated_passages import drop_repeated_passages
from starload.llm.shingle_join import drop_near_duplicates, near_duplicates
from starload.llm.site_lines import drop_site_lines
from starload.llm.toxicity import Network, score_toxicity

SCHEMA = "doc_id long, text string, source string, digest string, size long, _score string"


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, a shared passage, odd cases and clashing column names."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ñu", "Te") for b in ("ra", "so", "vi", "den")]
    passage = [rng.choice(words) for _ in range(50)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 150))) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[3].lower(), "", None, " \n\t", "x", "aa " * 90]
    for i in range(20):
        edited = texts[i].split()
        edited[rng.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
        texts.append(" ".join([f"own{i}", *passage, f"end{i}."]))
    out = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "x", -1, "y") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_index_finds_inserts_and_deletes_through_growth():
    index, keys = CuckooIndex(buckets=2), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.put(key, i)
    assert len(index) == 3000 and all(index.get(k) == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) is None for k in keys] == [i % 2 == 0 for i in range(3000)]


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256((r[1] or "").encode().lower()).hexdigest()].append(r[0])
    found = exact_copies(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max(i for i in ids if i is not None), len(ids))
    assert drop_exact_copies(docs).count() == len(groups) == sum(r["kept"] for r in found)
    assert exact_copies(empty).count() == 0


def test_best_fill_is_the_largest_sum_that_fits():
    rng = random.Random(1)
    for _ in range(100):
        lengths, room = [rng.randint(1, 30) for _ in range(8)], rng.randint(1, 90)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        chosen = best_fill(dict(Counter(lengths)), room)
        assert sum(chosen) == max(s for s in sums if s <= room) and not Counter(chosen) - Counter(lengths)


def test_packed_pieces_hold_each_token_once(docs, rows, empty):
    packed = pack_documents(docs, vocabulary_file(), sequence=64).toPandas()
    assert (packed.groupby("sequence_id")["length"].sum() <= 64).all()
    inside = packed.sort_values(["sequence_id", "offset"])
    assert (inside.groupby("sequence_id")["length"].cumsum() - inside["length"] == inside["offset"]).all()
    first = packed[packed["start"] == 0]
    assert len(first) == len(rows) and packed["length"].sum() == first["doc_tokens"].sum()
    assert pack_documents(empty, vocabulary_file()).count() == 0


def test_sources_come_near_their_targets(spark, docs, empty):
    many = spark.range(4000).select("id", F.expr("repeat('w ', cast(1 + id % 40 as int))").alias("text"), F.expr("concat('s', id % 4)").alias("source"))
    taken = with_copies(many.withColumnRenamed("id", "doc_id")).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t")).collect()
    assert all(abs(r["n"] - r["t"]) <= 0.01 * r["t"] for r in taken)
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(empty).count() == 0


def test_site_lines_go_only_where_the_site_repeats_them(spark):
    pages = [(i, f"http://a.example/{i}", f"<nav>Home</nav><p>Text {i}</p><script>x</script>") for i in range(5)]
    pages += [(9, "http://b.example/", "<p>Home</p>"), (10, None, None)]
    pages += [(i, f"http://two.example/{i}", f"<nav>Menu</nav><p>Page {i}</p>") for i in (20, 21)]
    found = {r["page_id"]: r["text"] for r in drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(5)}, 9: "Home", 10: "", 20: "Page 20", 21: "Page 21"}


def test_fingerprints(spark, docs, rows, empty):
    found = neighbour_report(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    texts = [r[1] or "" for r in rows[:-2]]
    for text, after, r in zip(texts, texts[1:] + texts[:1], found, strict=True):
        n = len(text) // 4
        assert r["edited_sha256"] == hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()
    assert neighbour_report(empty).count() == 0
    text = "One sentence. " * 100
    pair = spark.createDataFrame([(text, text[:1300] + "Other." + text[1306:])], "a string, b string")
    changed = pair.select(changed_sections(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0]
    assert changed and 0 not in changed


def test_every_character_counts_in_a_fingerprint(spark):
    letters = "".join(chr(97 + i % 23) for i in range(700))
    texts = ["", "x", "y", "abc", "abd", "é😀", "a.b", "a.c", "\n", *(letters[:n] for n in range(60, 70)), *(letters[:n] for n in range(505, 700, 7))]
    texts += [letters[:62] + ".?" + letters[64:], letters[:510] + "!" + letters[511:], letters[:-1] + "z", letters[:63] + "z" + letters[64:]]
    made = spark.createDataFrame([(t,) for t in texts], "text string")
    found = made.select("text", F.array_join(_paragraphs(F.col("text")), "").alias("joined"), F.split_part(fingerprint(F.col("text")), F.lit("|"), F.lit(1)).alias("root")).collect()
    assert all(r["joined"] == r["text"] for r in found)
    assert len({r["root"] for r in found}) == len(set(texts)) == len(texts)


def test_personal_data_in_invented_text(spark):
    # Invented contact data and a made-up credential.
    text = "é mail a.b@c.example, 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111, +1 (555) 010-9999. password=0a1b2c3d4e5f60718293"
    r = personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0]["n_email"], r[0]["n_ip"], r[0]["n_card"], r[0]["n_phone"]) == (1, 1, 1, 1)
    assert f"email:7:{7 + 13}" in r[0]["spans"] and r[1]["spans"] == ""


@pytest.mark.parametrize("block_bytes", [4000, 10**7])
def test_repeated_passages(docs, rows, empty, block_bytes):
    words = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for r, w in zip(rows, words, strict=True):
        keep = np.ones(len(w), bool)
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                keep[i : i + 35] = False
        expected[(r[0], len(w), int((~keep).sum()), b" ".join(x for x, k in zip(w, keep, strict=True) if k).decode())] += 1
    assert Counter(map(tuple, drop_repeated_passages(docs, block_bytes=block_bytes).collect())) == expected
    assert drop_repeated_passages(empty).count() == 0


def test_keys_of_very_many_blocks_are_compared_at_once():
    keys = np.random.default_rng(3).permutation(np.repeat(np.arange(300_000, dtype="u8"), 2))
    parts = np.split(keys, 3000)
    began = time.process_time()
    found = in_several(parts)
    # Time in proportion to the keys is a fraction of a second; to keys times blocks, over a minute.
    assert time.process_time() - began < 10
    alone = {k for part in parts for k, n in Counter(part.tolist()).items() if n == 2}
    assert all(f.tolist() == [k not in alone for k in part.tolist()] for part, f in zip(parts, found, strict=True))
    assert in_several([]) == [] and [x.tolist() for x in in_several([keys[:0], keys[:0]])] == [[], []]


def test_near_duplicates(docs, rows, empty):
    sets = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(lambda: 10**9)
    for r, g in zip(rows, group, strict=True):
        lowest[g] = min(lowest[g], r[0] if r[0] is not None else 10**9)
    expected = Counter((r[0], len(s), lowest[g] if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    assert near_duplicates(empty).count() == 0


def test_text_probabilities(docs, rows, empty):
    held = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = score_texts(docs, held, block_bytes=4000).collect()
    assert len(found) == len(rows) and all(r["score"] < 0 and r["base_score"] < 0 for r in found)
    assert sum(r["n_tokens"] for r in found if not r["held_out"]) == found[0]["train_tokens"]
    usual = [r["bits_per_byte"] for r in found if r["n_tokens"] > 50]
    assert max(usual) < 4
    assert score_texts(empty, F.lit(False)).count() == 0


def test_rare_contexts_count_however_many_there_are(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(30_000)]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(9)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["bits_per_byte"] for r in score_texts(made, F.col("doc_id") == 8, block_bytes=1_000_000).collect()}
    assert found[8] < 3


def plain_log10(train: list[bytes], text: bytes) -> float:
    """The text's probability under a context tree of running text, node by node."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(data):
        for i, byte in enumerate(data):
            before = (bytes(6) + data[:i])[-6:]
            for k in range(8):
                yield before, (k, byte >> (8 - k)), byte >> (7 - k) & 1

    for data in train:
        for before, node, bit in decisions(data):
            for depth in range(7):
                counts[before[6 - depth :], node][bit] += 1
    below = defaultdict(float)
    stop = {}
    for (context, node), (a, b) in sorted(counts.items(), key=lambda x: -len(x[0][0])):
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        deeper = below[context, node]
        stop[context, node] = 1.0 if len(context) == 6 else 1 / (1 + math.exp(min(500, deeper - own)))
        below[context[1:], node] += own if len(context) == 6 else np.logaddexp(own, deeper) - math.log(2)
    total = 0.0
    for before, node, bit in decisions(text):
        settled, rest, chance = 0.0, 1.0, 0.5
        for depth in range(7):
            at = before[6 - depth :], node
            if at not in stop:
                break
            own = (counts[at][1] + 0.5) / (sum(counts[at]) + 1)
            chance = settled + rest * own
            settled, rest = settled + rest * stop[at] * own, rest * (1 - stop[at])
        total += math.log10(chance if bit else 1 - chance)
    return total


def test_text_probabilities_follow_the_running_text(spark):
    texts = ["the red fox ran far", "the red fox sat", "a red fox ran far off", "", "the red fox ran far", "far ran fox red the", "zyx é"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_texts(made, F.col("doc_id") >= 4, block_bytes=300).collect()}
    coded = [b" ".join([*t.encode().split(), b"\n"]) for t in texts]
    assert found == pytest.approx({i: plain_log10(coded[:4], t) for i, t in enumerate(coded)}, rel=1e-4)
    assert found[4] > found[5] + 1


def test_toxicity_is_learned(spark, docs, empty):
    # Invented words; "grobnik" stands for an insult.
    rng, words = random.Random(3), [f"w{i}" for i in range(60)]
    made = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(3, 150))]
        if i % 4 == 0:
            text[rng.randrange(len(text))] = text[0] = "grobnik"
        made.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = score_toxicity(table.where("doc_id >= 300"), table, labelled=table.where("doc_id < 300")).collect()
    assert np.mean([(r["_score"] >= 0.3) == (r["toxic"] == 1) for r in scored]) > 0.9
    assert score_toxicity(docs.select("doc_id", "text"), empty.selectExpr("doc_id", "text", "1 as toxic")).where("_score <> 0").count() == 0
    blank = spark.createDataFrame([(i, None if i % 2 else "", i % 2) for i in range(12)], "doc_id long, text string, toxic int")
    assert score_toxicity(blank, blank).count() == 12


def test_network_gradients_equal_numeric_differences():
    rng = np.random.default_rng(1)
    network, table = Network(4), rng.standard_normal((20, 4)).astype("f8")
    network.p = {k: v.astype("f8") for k, v in network.p.items()}
    windows, labels = rng.integers(0, 20, (5, 64)), np.array([0, 1, 1, 0, 1.0])

    def loss():
        x = network.forward(table, windows)
        return np.mean(np.logaddexp(0, x) - labels * x)

    for name, gradient in network.gradients(table, windows, labels).items():
        at = tuple(rng.integers(0, n) for n in gradient.shape)
        value, step = network.p[name][at], 1e-2
        network.p[name][at] = value + step
        above = loss()
        network.p[name][at] = value - step
        assert (above - loss()) / (2 * step) == pytest.approx(gradient[at], rel=0.02, abs=1e-4)
        network.p[name][at] = value


def test_token_ids_equal_the_tokenizers(spark):
    rng = random.Random(3)
    signs = "abcXYZ İıßñÉ你好привет123.,!?'\"-()\n\t\u0307\u0301😀"
    texts = ["ANKARA VALİSİ.", "SAHİBİ, burada", *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400))]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["ids_crc32"] for r in pieces(made, vocabulary_file()).collect()}
    plain = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    assert found == {i: zlib.crc32(ids) for i, ids in enumerate(plain)}


def test_personal_data_survives_long_numbers(spark):
    texts = ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "a" * 60 + "1", "300.1.1.1 and 10.0.0.255"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_ip"] for r in found] == [1, 0, 0, 1]


def test_documents_keep_columns_named_like_those_used_inside(spark):
    made = spark.createDataFrame([(1, "a b", "x", "y", "z"), (2, "A b", "x", "y", "z")], "doc_id long, text string, _digest string, _gone string, gone string")
    assert list(map(tuple, drop_exact_copies(made).collect())) == [(2, "A b", "x", "y", "z")]
    assert list(map(tuple, drop_near_duplicates(made).collect())) == [(1, "a b", "x", "y", "z")]


def test_near_duplicates_of_large_families(spark, monkeypatch):
    """Meetings of many sets, dealt out over many tasks, give the same groups as comparing every pair."""
    monkeypatch.setattr(shingle_join, "FANOUT", 3)
    monkeypatch.setattr(shingle_join, "TASK_POINTS", 200)
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    # Texts made up for the test: groups of edited copies, and texts that only share a long passage.
    passage, texts = words(60), []
    for copies in (12, 9, 5, 2, 1, 1):
        body = words(60)
        for _ in range(copies):
            edited = body + passage + words(4)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))


def test_groups_of_near_duplicates_are_joined_by_their_roots(spark, monkeypatch):
    calls, found = [], shingle_join.components

    def watched(edges):
        calls.append(({tuple(e) for e in edges.select("a", "b").collect()}, out := found(edges)))
        return out

    monkeypatch.setattr(shingle_join, "components", watched)
    # Made up for the test: a text, and copies with two changed words each that are only near to the text itself.
    body = [f"w{i}" for i in range(100)]
    places = [(5 * a + 2, 5 * b + 2) for a in range(20) for b in range(a)][::4]
    texts = [" ".join(f"{w}x{k}" if i in changed else w for i, w in enumerate(body)) for k, changed in enumerate([*places, ()])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0}
    (_, first), (later, _) = calls
    inner = {r["node"] for r in first.collect() if r["node"] != r["root"]}
    assert later and not inner & {node for edge in later for node in edge}


def test_near_duplicates_compares_few_pairs_of_a_family(spark, monkeypatch):
    """Comparisons follow the number of copies, not its square, and none is made twice."""
    compared, found = [], shingle_join._verified

    def watched(pairs, *others):
        compared.append([tuple(p) for p in pairs.select("a", "b").collect()])
        return found(pairs, *others)

    monkeypatch.setattr(shingle_join, "_verified", watched)
    monkeypatch.setattr(shingle_join, "TASK_POINTS", 200)
    # Made up for the test: copies with one or two changed words; those with two are only near to those with one.
    rng = random.Random(3)
    places = [rng.sample(range(2, 98, 5), 1 + (k % 4 > 0)) for k in range(160)]
    texts = [" ".join(f"x{k}" if i in changed else f"w{i}" for i in range(100)) for k, changed in enumerate(places)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, percent=70).collect()} == {0}
    assert all(len(pairs) == len(set(pairs)) for pairs in compared)
    assert sum(map(len, compared)) < 5 * len(texts)
