"""Text quality from weak labels.

A few heuristic labellers vote on each document or abstain.  How often their
votes agree tells how accurate each is, by expectation-maximisation over the
counts of all vote patterns; no true label is needed.  The votes' posterior then
trains a linear scorer on hashed byte pairs, which also judges documents on
which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.annotate import annotate
from platewise.llm.words import SPACED, split_words, utf8_buffer

#: Buckets of the hashed byte pairs.
BUCKETS = 512


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in characters]] = 1
    return table


_UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _marks("abcdefghijklmnopqrstuvwxyz")
_SYMBOLS = _marks("#$%&*!|=<>{}[]^~_\\@+")
_BEYOND = np.concatenate((np.zeros(128, np.int64), np.ones(128, np.int64)))

#: Each labeller's measure with the values up to which it votes good, and from
#: which it votes bad.  Between them, it abstains.
LABELLERS = {
    "shouting": (0.3, 0.6),
    "symbols": (0.02, 0.06),
    "loose_symbols": (0.05, 0.2),
    "marked_words": (0.1, 0.4),
    "long_words": (9.0, 20.0),
    "repetition": (0.6, 0.85),
    "stutter": (0.05, 0.2),
}


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the labellers look at, for each text."""
    data, rows = utf8_buffer(texts)

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        return count(table) / np.maximum(1, of)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[data])))[rows])

    words = split_words(texts, SPACED, with_ends=True)
    n_words = np.diff(words.first)

    def words_with(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[words.first]) / np.maximum(1, n_words)

    last = data[words.ends - 1] if len(words.starts) else np.zeros(0, np.int64)
    size = words.ends - words.starts if len(words.starts) else np.zeros(0, np.int64)
    before = data[np.maximum(words.ends - 2, 0)] if len(words.starts) else last
    distinct = np.array(
        [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], np.float64
    )
    return {
        "shouting": share(_UPPER, count(_UPPER) + count(_LOWER)),
        "symbols": share(_SYMBOLS, np.diff(rows)),
        "loose_symbols": words_with((size == 1) & (_SYMBOLS[last] == 1)),
        "marked_words": words_with((size > 1) & (_SYMBOLS[last] == 1) & (_SYMBOLS[before] == 1)),
        "long_words": np.diff(rows) / np.maximum(1, n_words),
        "stutter": words_with(np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))[: len(words.hashes)]),
        "repetition": 1 - distinct / np.maximum(1, n_words),
    }


def votes(texts: pa.Array) -> list[str]:
    """One character for each labeller: 1 good, 0 bad, - abstains.  All abstain
    on texts without words."""
    found = measures(texts)
    columns = []
    for name, (good, bad) in LABELLERS.items():
        columns.append(np.where(found[name] <= good, "1", np.where(found[name] >= bad, "0", "-")))
    empty = np.diff(split_words(texts, SPACED).first) == 0
    return ["-" * len(columns) if e else "".join(v) for e, v in zip(empty, zip(*columns))]


def posteriors(counts: Mapping[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document with each vote pattern is good.

    Labellers count as independent, given the truth.  The start is what they are
    built for: each sees one kind of bad text, and seldom blames a good one.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    weight = np.array([counts[p] for p in patterns], np.float64)
    cast = np.array([[["0", "1", "-"].index(v) for v in p] for p in patterns])
    given = np.tile(np.array([[0.35, 0.5, 0.15], [0.005, 0.945, 0.05]])[None], (cast.shape[1], 1, 1))
    good = 0.8
    for _ in range(rounds):
        log = np.log([1 - good, good]) + sum(np.log(given[j][:, cast[:, j]]).T for j in range(cast.shape[1]))
        p = np.exp(log - log.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        good = float(np.clip((weight * p[:, 1]).sum() / weight.sum(), 0.01, 0.99))
        for j in range(cast.shape[1]):
            for vote in range(3):
                given[j][:, vote] = (weight[:, None] * p * (cast[:, j] == vote)[:, None]).sum(axis=0) + 1
            given[j] /= given[j].sum(axis=1, keepdims=True)
    return dict(zip(patterns, p[:, 1].tolist()))


def hashed_features(texts: pa.Array) -> np.ndarray:
    """The square roots of the shares of a text's byte pairs in each bucket, and
    one bucket for each vote that a labeller can cast."""
    data, rows = utf8_buffer(texts)
    pairs = np.zeros(len(data), np.int64)
    if len(data):
        pairs[1:] = (data[:-1].astype(np.int64) * 167 + data[1:].astype(np.int64) * 59) % BUCKETS
    out = np.zeros((len(texts), BUCKETS + 3 * len(LABELLERS)), np.float32)
    for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        if b - a > 1:
            out[i, :BUCKETS] = np.sqrt(np.bincount(pairs[a + 1 : b], minlength=BUCKETS) / (b - a - 1))
    for i, cast in enumerate(votes(texts)):
        for j, vote in enumerate(cast):
            out[i, BUCKETS + 3 * j + "01-".index(vote)] = 0.5
    return out


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(hashed_features(texts).astype(np.float64) @ self.weights + self.offset)))


def _fit_linear(features: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 400) -> QualityModel:
    """Logistic regression on soft labels by accelerated gradient steps; ``weight``
    says how many rows each one stands for."""
    share = weight / weight.sum()
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(np.float32)
    w = last = np.zeros(x.shape[1])
    step = 4 / float((x**2).sum(axis=1).max())
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - last)
        p = 1 / (1 + np.exp(-(x @ ahead.astype(np.float32)).astype(np.float64)))
        slope = x.T @ (share * (p - target)).astype(np.float32) + 1e-4 * ahead
        last, w = w, ahead - step * slope
    return QualityModel(w[:-1].copy(), float(w[-1]))


def fit_quality(docs: DataFrame, text: str = "text", most_rows: int = 10_000) -> QualityModel:
    """Fit the scorer to the votes on ``docs``.

    Votes are counted over all documents with a text.  The linear scorer is fitted
    on about ``most_rows`` different texts at most, chosen by their hashes.  A text
    is the likelier chosen the more copies it has, and then weighs as much as its
    copies in a sample of ``most_rows`` documents.  Without texts, every text scores
    0.5.
    """
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    voted = annotate(texts, "text", "votes string", lambda: lambda t: [votes(t)], keep=[])
    counts = {r["votes"]: r["n"] for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return QualityModel(np.zeros(BUCKETS + 3 * len(LABELLERS)), 0.0)
    label = posteriors(counts)
    expected = F.col("copies") * min(1.0, most_rows / sum(counts.values()))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    chosen = (
        hashed.groupBy("hash")
        .agg(F.count("*").alias("copies"))
        .where(F.pmod("hash", F.lit(1 << 40)) < expected * float(1 << 40))
        .select("hash", F.greatest(expected, F.lit(1.0)).alias("weight"))
    )
    sample = annotate(
        hashed.join(F.broadcast(chosen), "hash").select("text", "weight").distinct(),
        "text",
        "votes string, features binary",
        lambda: lambda t: [votes(t), [x.tobytes() for x in hashed_features(t)]],
        keep=["weight"],
    ).collect()
    if not sample:
        return QualityModel(np.zeros(BUCKETS + 3 * len(LABELLERS)), 0.0)
    features = np.frombuffer(b"".join(bytes(r["features"]) for r in sample), np.float32).reshape(len(sample), -1)
    return _fit_linear(features, np.array([label[r["votes"]] for r in sample]), np.array([r["weight"] for r in sample]))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``quality``, from 0 to 1; ``keep`` names the columns to carry along.

    Null and empty texts get what the scorer gives a text without byte pairs.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text, "quality double", lambda: lambda t: [held.value.scores(t)], keep=keep)
