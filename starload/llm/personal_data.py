"""Finding personal data by patterns and a classifier trained from weak votes.

Emails, IP addresses, card and phone numbers in their plain forms are found by
patterns and always reported.  Other spans (credentials, phone numbers without
a country code, spelled-out email addresses) are candidates: a pattern, a
word-list and a context labeler each vote on them or abstain.
Expectation-maximisation over the counts of all vote combinations in the
corpus estimates how reliable each labeler is, and a logistic classifier over
the candidates' own features learns the resulting labels and decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Candidate forms: long unbroken strings with a digit, local phone numbers, spelled-out addresses.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63})+")

#: Words that name what follows them, and strings that known credentials start with.
NAMING = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api.?key|credential|phone|tel|call|mobile|mail|contact)\W{0,5}$")
ISSUED = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_[A-Za-z0-9]{36}$|sk_live_|xox[abp]-")
HEX = re.compile(r"[0-9a-f]+$")
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the plain forms; matches that fail their check are dropped without a retry."""
    found = [(0, *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m.group().split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m.group())) <= 19 and luhn(d):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def candidates(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[tuple[int, int, int], tuple, tuple]]:
    """Further spans that may be personal data, each with its votes and features."""
    found = [(0, m) for m in SPELLED_EMAIL.finditer(text)] if "at)" in text or "at]" in text else []
    if DIGIT.search(text):
        found += [(3, m) for m in LOCAL_PHONE.finditer(text)] + [(4, m) for m in LONG.finditer(text) if DIGIT.search(m.group())]
    out = []
    for kind, m in found:
        start, end = m.span()
        if any(a < end and start < b for _, a, b in plain):
            continue
        span, before = m.group(), text[max(0, start - 16) : start]
        digits = sum(c.isdigit() for c in span) / len(span)
        hexed = bool(HEX.match(span))
        upper = span.isupper()
        words = "-" in span or "/" in span or "_" in span
        by_pattern = 1 if ISSUED.match(span) or hexed and len(span) >= 16 or kind != 4 else -1 if digits < 0.1 else 0
        by_list = 1 if NAMING.search(before) else -1 if words and kind == 4 else 0
        by_context = 1 if ASSIGNED.search(before) or upper and digits > 0.1 else -1 if digits > 0.95 and kind == 4 else 0
        features = (kind == 0, kind == 3, hexed, upper, words, 0.1 < digits < 0.95, bool(ASSIGNED.search(before)), len(span) >= 32)
        out.append(((kind, start, end), (by_pattern, by_list, by_context), tuple(map(int, features))))
    return out


def label_odds(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Their rates of voting
    yes, no or nothing are smoothed towards labelers that are right more often
    than not, which also settles which of the two classes is the personal one.
    """
    label = np.clip(0.5 + 0.3 * votes.sum(axis=1), 0.05, 0.95)
    prior = {1: np.array([0.5, 1.0, 3.0]), 0: np.array([3.0, 1.0, 0.5])}
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for truth, weight in ((1, label * counts), (0, (1 - label) * counts)):
            score = np.full(len(votes), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for j in range(votes.shape[1]):
                rate = np.bincount(votes[:, j] + 1, weight, 3) + prior[truth]
                score += np.log(rate / rate.sum())[votes[:, j] + 1]
            odds += score if truth else -score
        label = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return label


def fit_classifier(features: np.ndarray, label: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic weights (the last one constant) for soft labels with counts, by gradient descent."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        w -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ w)) - label)) + 1e-4 * w)
    return w


def train(docs: DataFrame) -> np.ndarray:
    """Fit the classifier on the candidates of all texts.

    What reaches the driver is one count per combination of three votes and
    eight yes-or-no features, at most 27 * 256 rows at any corpus size.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                if text:
                    seen.update((v, f) for _, v, f in candidates(text, plain_spans(text)))
            yield pd.DataFrame([([*v], [*f], n) for (v, f), n in seen.items()], columns=["votes", "features", "n"])

    table = docs.select("text").mapInPandas(counted, "votes array<int>, features array<int>, n long")
    rows = table.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    if not rows:
        return np.zeros(9)
    votes, features = np.array([r["votes"] for r in rows]), np.array([r["features"] for r in rows])
    counts = np.array([r["n"] for r in rows], float)
    return fit_classifier(features, label_odds(votes, counts), counts)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone`` (plain forms only),
    ``base_sha256`` (of the plain spans' list) and ``spans``, all spans as
    ``kind:start:end`` in code points, end exclusive, joined by commas.  A
    NULL text counts as empty and has no spans.
    """
    weights = train(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain = plain_spans(text or "")
                more = [s for s, _, f in candidates(text or "", plain) if 1 / (1 + np.exp(-(np.dot(weights[:-1], f) + weights[-1]))) > THRESHOLD]
                n = Counter(k for k, _, _ in plain)
                sha = hashlib.sha256(written(plain).encode()).hexdigest()
                rows.append((n[0], n[1], n[2], n[3], sha, written(plain + more)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    schema = "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return slim.mapInPandas(find, schema).withColumn("doc_id", F.col("doc_id").cast(kind))
