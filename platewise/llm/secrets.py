"""Secrets in texts: credentials of known shapes, and strings too random for prose.

A long run of letters, digits and signs is taken to be written in the smallest
alphabet that holds it.  Three tests then ask whether its characters look drawn at
random from that alphabet: chi-squared for even use, runs between the alphabet's
halves, and the correlation of neighbours.  Ordinary words can pass too, the shorter
the easier.  So runs of one alphabet and about one length are judged together: they
count as secrets only if ordinary text of that length, imitated from the corpus's own
letter pairs, would pass too rarely to explain more than a small share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.annotate import annotate
from platewise.llm.words import blocks, utf8_buffer
from platewise.session import run_folder

#: Known shapes: what to look for, the group whose length counts, and its least length.
SHAPES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    # Greedy, so that a match is the whole run; shorter runs need not be looked at.
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
#: Encodings by name, from the smallest alphabet to the largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "lower case": ascii_lowercase,
    "upper case": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "lower base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "url base64": ascii_uppercase + ascii_lowercase + digits + "-_",
}
#: Runs are judged with others of about their length, from one of these to the next.
LENGTHS = (16, 20, 24, 28, 32, 40, 48, 64, 96)
#: A random string fails the three tests together once in a hundred times.
_MOST = 11.345
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_SIGNS = ascii_uppercase + ascii_lowercase + digits + "+/-_"
_PLACE = np.zeros(256, np.int64)
_PLACE[[ord(c) for c in _SIGNS]] = np.arange(1, len(_SIGNS) + 1)
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("class", pa.int32()), ("passed", pa.bool_())]))


def encoding(run: str) -> int | None:
    """The number of the smallest alphabet that holds ``run``; none for digits alone."""
    held = set(run)
    if held <= set(digits):
        return None
    return next((i for i, letters in enumerate(ALPHABETS.values()) if held <= set(letters)), None)


def looks_random(codes: np.ndarray, size: int) -> np.ndarray:
    """For each row of places in an alphabet of ``size`` characters, whether the three
    tests together find it random."""
    n, length = codes.shape
    counts = np.bincount((codes + np.arange(n)[:, None] * size).ravel(), minlength=n * size).reshape(n, size)
    uneven = (counts**2).sum(axis=1) * size / length - length
    uneven = (uneven - (size - 1)) / np.sqrt(2 * (size - 1) * (length - 1) / length)

    upper = codes >= size // 2
    high = upper.sum(axis=1)
    changes = (upper[:, 1:] != upper[:, :-1]).sum(axis=1)
    expected = 2.0 * high * (length - high) / length
    spread = np.sqrt(np.maximum(expected * (expected - 1) / (length - 1), 1e-9))
    changes = np.where((high > 0) & (high < length), (changes - expected) / spread, np.sqrt(length))

    x = codes - codes.mean(axis=1, keepdims=True)
    power = np.maximum((x**2).sum(axis=1), 1e-9)
    alike = ((x[:, 1:] * x[:, :-1]).sum(axis=1) / power + 1 / length) * np.sqrt(length)
    return np.maximum(uneven, 0) ** 2 + changes**2 + alike**2 <= _MOST


def _shapes(text: str) -> list[tuple[int, int, str]]:
    """(start, number of the kind, end) of the known shapes in ``text``."""
    found = []
    for i, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), i, match.end()))
    return sorted(found)


def scan(text: str) -> list[dict]:
    """All known shapes and all long runs outside them, in order; a run has the class
    it is judged with and whether it passed the tests."""
    known = _shapes(text)
    kinds = list(SHAPES)
    found = [{"kind": kinds[i], "start": a, "end": b, "class": -1, "passed": True} for a, i, b in known]
    starts, reach = [a for a, _, _ in known], np.maximum.accumulate([b for _, _, b in known] or [0])
    for match in _RUN.finditer(text):
        run = match.group()
        run = run.lower() if run[1:].islower() and run.isalpha() else run  # a word's first capital says nothing
        before = np.searchsorted(starts, match.end())  # shapes that begin before the run's end
        which = encoding(run)
        if which is None or (before and reach[before - 1] > match.start()):
            continue
        letters = list(ALPHABETS.values())[which]
        place = np.zeros(128, np.int64)
        place[[ord(c) for c in letters]] = np.arange(len(letters))
        codes = place[np.frombuffer(run.encode(), np.uint8)]
        band = int(np.searchsorted(LENGTHS, len(codes), "right")) - 1
        passed = bool(looks_random(codes[None, :], len(letters))[0])
        found.append({"kind": "random", "start": match.start(), "end": match.end(), "class": which * len(LENGTHS) + band, "passed": passed})
    return sorted(found, key=lambda x: x["start"])


def letter_pairs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each character that a run may hold follows each other one, in all texts."""
    n = len(_SIGNS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            for part in blocks(batch, text):
                places = _PLACE[utf8_buffer(part.column(0))[0]]
                total += np.bincount(places[:-1] * n + places[1:], minlength=n * n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    counted = docs.select(F.col(text).alias(text)).mapInArrow(run, "pair long, n long")
    counts = np.zeros(n * n)
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # one row for each pair
        counts[row["pair"]] = row["n"]
    return counts.reshape(n, n)[1:, 1:]


def ordinary_pass_rates(pairs: np.ndarray, tries: int = 4000) -> np.ndarray:
    """For each class of runs, how often ordinary text passes the tests.

    Ordinary text is imitated by characters that follow each other as ``pairs``
    counts them; of a class's lengths, the shortest is taken, which passes most easily.
    """
    rng = np.random.default_rng(1)
    rates = []
    for letters in ALPHABETS.values():
        own = [_SIGNS.index(c) for c in letters]
        follow = pairs[np.ix_(own, own)] + 0.01
        reached = np.cumsum(follow / follow.sum(axis=1, keepdims=True), axis=1)
        first = np.cumsum(follow.sum(axis=1) / follow.sum())
        codes = np.empty((tries, LENGTHS[-1]), np.int64)
        codes[:, 0] = np.minimum(np.searchsorted(first, rng.random(tries)), len(own) - 1)
        for i in range(1, LENGTHS[-1]):
            after = (reached[codes[:, i - 1]] < rng.random((tries, 1))).sum(axis=1)
            codes[:, i] = np.minimum(after, len(own) - 1)
        rates += [(looks_random(codes[:, :length], len(own)).sum() + 1) / (tries + 1) for length in LENGTHS]
    return np.array(rates)


def find_secrets(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, false_share: float = 0.05
) -> DataFrame:
    """Add ``secrets``: the kind, start and end (in characters, end exclusive) of each
    secret in the text, in order.

    Kinds are those of ``SHAPES``, always reported, and ``random`` for runs outside
    them that pass the tests, in classes where at most ``false_share`` of these are
    expected to be ordinary text.  Every row of ``docs`` gives one row, with the columns
    that ``keep`` names (default: all); a null or empty text has no secrets, and an
    existing column ``secrets`` is replaced.
    """
    spark = docs.sparkSession
    rates = ordinary_pass_rates(letter_pairs(docs, text))

    def derive():
        return lambda texts: [pa.array([scan(x) if x else [] for x in texts.to_pylist()], _FOUND)]

    found = "array<struct<kind string, start int, end int, class int, passed boolean>>"
    scanned, folder = annotate(docs, text, f"secrets {found}", derive, keep), run_folder(spark, "secrets")
    scanned.write.parquet(folder)
    scanned = spark.read.schema(scanned.schema).parquet(folder)
    runs = scanned.select(F.explode("secrets").alias("run")).where("run.class >= 0")
    seen = runs.groupBy("run.class").agg(F.count("*").alias("n"), F.count_if("run.passed").alias("passed"))
    trusted = [r["class"] for r in seen.collect() if rates[r["class"]] * r["n"] <= false_share * r["passed"]]
    sure = F.array(*[F.lit(x) for x in (-1, *sorted(trusted))])
    secrets = F.transform(
        F.filter("secrets", lambda x: x["passed"] & F.array_contains(sure, x["class"])),
        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return scanned.withColumn("secrets", secrets)
