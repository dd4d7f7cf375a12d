"""Document fingerprints from prefix polynomial hashes.

With the hashes of all prefixes of a text, the hash of any span takes one
subtraction and one product.  So two spans are compared in constant time, the
longest common extension of two places is found by binary search, and a
fingerprint can rest on every span of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.words import blocks, mix

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 972_663_749)
#: Characters of a span, and the parts of the hash range that each keep a span.
SPAN, SLOTS = 12, 64


def _power_table(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
    return out


_powers: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}


def _tables(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    size = max(1 << 12, 1 << int(n).bit_length())
    if size not in _powers:
        _powers[size] = [
            (_power_table(b, p, size), _power_table(pow(b, -1, p), p, size)) for b, p in zip(BASES, PRIMES)
        ]
    return _powers[size]


class PrefixHashes:
    """Hashes of all prefixes of a text, modulo two primes."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self._tables = _tables(self.length + 1)
        self._prefixes = []
        for (up, _), prime in zip(self._tables, PRIMES):
            terms = codes * up[: self.length] % np.uint64(prime)
            self._prefixes.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime))))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 62-bit hash of each span; equal spans have equal hashes, wherever
        and in whichever text they stand."""
        out = np.zeros(len(starts), np.uint64)
        for (_, down), prefix, prime in zip(self._tables, self._prefixes, PRIMES):
            p = np.uint64(prime)
            out = (out << np.uint64(31)) | ((prefix[ends] + p - prefix[starts]) % p * down[starts] % p)
        return out

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str) -> np.ndarray:
    """The hash of the whole text, then one 16-bit value for each slot: of the
    spans whose hash falls there the least one's; 0 where there is none.

    Each character ends one span; those of the first characters begin with the
    text, so that short texts have spans as well.
    """
    hashes = PrefixHashes(text)
    out = np.zeros(4 + SLOTS, np.uint16)
    whole = mix(np.array([hashes.span(0, hashes.length) ^ (hashes.length << 40)], np.uint64))
    out[:4] = whole.view(np.uint16)
    if hashes.length:
        ends = np.arange(1, hashes.length + 1)
        starts = np.maximum(ends - SPAN, 0)
        found = np.sort(mix(hashes.spans(starts, ends) + (ends - starts).astype(np.uint64)))
        slot = (found >> np.uint64(58)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
        out[4 + slot[first]] = (found[first] & np.uint64(0xFFFF)).astype(np.uint16) | 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """An estimate of the share of their spans that two texts have in common
    (twice the common ones over the sum of both); 1 for equal fingerprints."""
    if (a == b).all():
        return 1.0
    x, y = a[4:], b[4:]
    filled = (x != 0) | (y != 0)
    agree = ((x == y) & filled).sum() / max(1, filled.sum())
    return float(2 * agree / (1 + agree))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of another text."""
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order; each is compared with the one after it."""
    held = None
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    for batch in batches:
        for part in blocks(batch, "text"):
            rows = []
            for run, ahead, key, text in zip(*(part.column(c).to_pylist() for c in ("run", "ahead", "id", "text"))):
                text = text or ""
                own = fingerprint(text)
                if held and held[0] == run:
                    _, key_before, before, print_before = held
                    changed = edited(before, text)
                    other = fingerprint(changed)
                    rows.append(
                        (
                            key_before,
                            len(before),
                            hashlib.sha256(changed.encode()).hexdigest(),
                            print_before.tobytes().hex(),
                            other.tobytes().hex(),
                            likeness(print_before, other),
                            likeness(print_before, own),
                        )
                    )
                held = None if ahead else (run, key, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def neighbour_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, and its text after an edit.

    The edit replaces the last quarter of a text (in code points, rounded down)
    by the start of the next document's, in the order of the long column
    ``key``; the first document follows the last.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the edited text and to the next document).
    Null texts count as empty, null keys come first, and rows of equal keys
    follow each other by text.  Other columns are ignored.

    Texts move once, into runs of neighbouring keys; the first row of each run is
    sent to the run before it as well.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = source.select(
        F.percentile_approx("id", [i / runs for i in range(1, runs)] or [0.5], 100 * runs)
    ).first()[0]
    cuts = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or [0]))])
    run = F.coalesce(F.size(F.filter(cuts, lambda x: x <= F.col("id"))), F.lit(0))
    placed = source.withColumn("run", run)
    firsts = placed.groupBy("run").agg(F.min(F.struct(F.col("id").isNotNull().alias("known"), "id")).alias("x")).orderBy("run").collect()
    if not firsts:
        before = spark.createDataFrame([], "id long, to int")
    else:
        before = spark.createDataFrame(
            [(r["x"]["id"], firsts[i - 1]["run"]) for i, r in enumerate(firsts)], "id long, to int"
        )
    # One row for each run: bounded by the number of shuffle partitions.
    copies = placed.join(F.broadcast(before), placed["id"].eqNullSafe(before["id"])).select(
        F.col("to").alias("run"), F.lit(1).alias("ahead"), placed["id"], "text"
    )
    ordered = (
        placed.select("run", F.lit(0).alias("ahead"), "id", "text")
        .unionByName(copies)
        .repartitionByRange(runs, "run")
        .sortWithinPartitions("run", "ahead", "id", "text")
    )
    return ordered.mapInArrow(
        _compare_neighbours,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumnRenamed("id", key)
