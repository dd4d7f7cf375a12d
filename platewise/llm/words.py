"""Vectorised splitting and hashing of words in Arrow text columns.

A batch of texts is one UTF-8 buffer, so words of all its rows are found and
hashed together with NumPy, without a Python step per word.  A word's hash
depends on its bytes alone (A-Z counted as a-z), never on its place, batch
or process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = {"up": _powers(_BASE, 1024), "down": _powers(_BASE_INVERSE, 1024)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = 1 << int(n).bit_length()
        _tables.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _tables["up"], _tables["down"]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _classes(separators: bytes) -> np.ndarray:
    kinds = np.ones(256, dtype=np.uint8)
    kinds[list(separators)] = 0
    return kinds


#: Words end at white space only.
SPACED = _classes(bytes([32, *range(9, 14)]))
#: Words hold ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = _classes(
    bytes(b for b in range(128) if not (chr(b).isalnum()))
)


@dataclass
class Words:
    """The words of some texts: row i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray | None
    data: np.ndarray


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, kinds: np.ndarray, with_ends: bool = False) -> Words:
    """Find and hash the words of each text.

    ``kinds`` gives each byte's kind: 0 ends a word; a word also ends between
    kinds 1 and 2.  Other kinds hold together.
    """
    data, rows = utf8_buffer(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(rows), np.int64), none, none, data)
    kind = kinds[data]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (kind[:-1] == 0) | (kind[:-1] * kind[1:] == 2)
    fresh[rows[:-1][rows[:-1] < n]] = True
    starts = np.flatnonzero(fresh & (kind != 0))
    first = np.searchsorted(starts, rows)
    ends = None
    if with_ends:
        last = np.ones(n, dtype=bool)
        last[:-1] = fresh[1:] | (kind[1:] == 0)
        ends = np.flatnonzero(last & (kind != 0)) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, ends, data)
    values = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]
    values[kinds == 0] = 0
    up, down = _power_tables(n)
    hashes = np.add.reduceat(values[data] * up[:n], starts) * down[starts]
    return Words(mix(hashes), first, starts, ends, data)


def prefix_hashes(words: Words, kinds: np.ndarray, which: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For some of the words, the hashes of their first bytes: for each size what
    ``split_words`` gives a word of these bytes alone.  Needs the words' ends."""
    if not len(which):
        return [np.zeros(0, np.uint64) for _ in sizes]
    values = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]
    values[kinds == 0] = 0
    up, down = _power_tables(len(words.data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[words.data] * up[: len(words.data)])))
    start, end = words.starts[which], words.ends[which]
    return [mix((sums[np.minimum(start + k, end)] - sums[start]) * down[start]) for k in sizes]


def blocks(batch: pa.RecordBatch, *columns: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, so
    that working memory follows the longest text and not the batch."""
    total = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        total += np.asarray(pc.fill_null(pc.binary_length(batch.column(name)), 0))
    part = np.cumsum(total) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order; their places count."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int, kinds: np.ndarray = SPACED) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, as sorted hashes.

    A text of fewer words has its whole word sequence as its only member; one
    without words has none.
    """
    words = split_words(texts, kinds)
    runs = window_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            run = np.sort(runs[a : b - size + 1])
            keep = np.ones(len(run), dtype=bool)
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            sets.append(run[keep])
        elif b > a:
            sets.append(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
