"""Search of documents for passages of benchmark items.

Every run of ``window`` words of an item is a pattern.  All patterns are sought
at once in the manner of Wu and Manber, with words in the place of characters:
a table of word pairs tells how far the search may jump, a hash of a pattern's
last pair leads to the few patterns that may end at a place, and a word-by-word
comparison confirms each occurrence.  Places in many texts advance together, so
that the search is a short series of NumPy steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.annotate import annotate
from platewise.llm.words import ALPHANUMERIC, split_words, window_hashes

#: Bytes of item texts that one pass over the documents searches for.
BYTES_PER_PASS = 16 << 20
#: Places of a text that one search walks through.
STRETCH = 256


@dataclass
class Patterns:
    """All patterns of one length, ordered by the hash of their last words."""

    words: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    items: list[tuple[int, ...]]

    @classmethod
    def build(cls, found: dict[bytes, set[int]], length: int) -> Patterns:
        words = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
        width = min(2, length)
        pairs = np.stack([window_hashes(row, width) for row in words])
        order = np.argsort(pairs[:, -1], kind="stable")
        size = 1 << max(16, int(8 * pairs.size).bit_length())
        shifts = np.full(size, length - width + 1, np.uint8 if length < 250 else np.int64)
        for back in range(pairs.shape[1]):
            at = (pairs[:, pairs.shape[1] - 1 - back] & np.uint64(size - 1)).astype(np.int64)
            shifts[at] = np.minimum(shifts[at], back)
        owners = list(found.values())
        return cls(words[order], pairs[order, -1], shifts, [tuple(owners[i]) for i in order])

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern number) of every occurrence inside a row."""
        length = self.words.shape[1]
        width = min(2, length)
        pairs = window_hashes(hashes, width)
        table = (pairs & np.uint64(len(self.shifts) - 1)).astype(np.int64)
        # The pair that ends a pattern starts ``length - width`` words after it.
        low, high = first[:-1] + length - width, first[1:] - width + 1
        low, high = low[high > low], high[high > low]
        count = -(-(high - low) // STRETCH)
        part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(low, count) + part * STRETCH
        end = np.minimum(at + STRETCH, np.repeat(high, count))
        starts, numbers = [], []
        while len(at):
            jump = self.shifts[table[at]].astype(np.int64)
            here = at[jump == 0]
            if len(here):
                a = np.searchsorted(self.suffixes, pairs[here], "left")
                b = np.searchsorted(self.suffixes, pairs[here], "right")
                while len(here := here[a < b]):
                    a, b = a[a < b], b[a < b]
                    start = here - (length - width)
                    same = (hashes[start[:, None] + np.arange(length)] == self.words[a]).all(axis=1)
                    starts.append(start[same])
                    numbers.append(a[same])
                    a = a + 1
            at = at + np.maximum(jump, 1)
            at, end = at[at < end], end[at < end]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *numbers])


def build_patterns(items: Iterable[tuple[str | None, str | None]], window: int) -> tuple[list[Patterns], list[str | None]]:
    """The patterns of each length, and the items' ids to which they refer."""
    ids, texts = map(list, zip(*items))
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    found: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        length = min(window, b - a)
        for k in range(a, b - length + 1 if length else a):
            found[length][words.hashes[k : k + length].tobytes()].add(i)
    return [Patterns.build(x, n) for n, x in sorted(found.items())], ids


def _in_passes(items: DataFrame, key: str, text: str) -> Iterator[list]:
    held, size = [], 0
    for row in items.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BYTES_PER_PASS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to each document what it has in common with benchmark items.

    New columns: ``n_words``; ``n_hit``, its words inside any occurrence of a
    pattern; ``item_ids``, the distinct ids (as strings, sorted) of the items
    whose patterns occur.  An item shorter than ``window`` words is one pattern;
    one without words is none.  Null texts have no words.  An item with a null
    id counts for ``n_hit`` but is not named.  ``keep`` names the document
    columns to carry along (default: all); columns named as a new one are
    replaced.

    The items are a stated set of questions: documents are searched for
    ``BYTES_PER_PASS`` of them at a time, in one narrow pass each.
    """
    spark = docs.sparkSession
    kept = list(docs.columns if keep is None else keep)
    new = "n_words long, n_hit long, item_ids array<string>"
    carried = [*dict.fromkeys([*kept, text])]
    passes = [spark.sparkContext.broadcast(build_patterns(x, window)) for x in _in_passes(benchmark, item_key, item_text)]
    passes = passes or [spark.sparkContext.broadcast(([], []))]

    def search(tables):
        def values(texts: pa.Array):
            patterns, ids = tables.value
            words = split_words(texts, ALPHANUMERIC)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            named: list[set[str]] = [set() for _ in range(len(texts))]
            for group in patterns:
                starts, numbers = group.search(words.hashes, words.first)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + group.words.shape[1], -1)
                rows = np.searchsorted(words.first, starts, "right") - 1
                for row, number in zip(rows.tolist(), numbers.tolist()):
                    named[row].update(ids[i] for i in group.items[number] if ids[i] is not None)
            hit = np.cumsum(edges[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(hit)))[words.first]
            return np.diff(words.first), np.diff(total), hit, words.first, [sorted(x) for x in named]

        return values

    if len(passes) == 1:

        def once():
            find = search(passes[0])

            def values(texts: pa.Array):
                n_words, n_hit, _, _, named = find(texts)
                return n_words, n_hit, pa.array(named, pa.list_(pa.string()))

            return values

        return annotate(docs, text, new, once, keep=kept)

    # Several passes: each adds the places that it hits, as packed bits.
    found = docs.select(*[F.col(f"`{c}`") for c in carried])
    for i, tables in enumerate(passes):

        def one(tables=tables):
            find = search(tables)

            def values(texts: pa.Array):
                n_words, _, hit, first, named = find(texts)
                bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                return n_words, pa.array(bits, pa.binary()), pa.array(named, pa.list_(pa.string()))

            return values

        found = annotate(found, text, f"n_words long, __bits{i} binary, __ids{i} array<string>", one)
    number = range(len(passes))
    hits = F.udf(_count_any, "long", useArrow=True)(*[F.col(f"__bits{i}") for i in number])
    names = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"__ids{i}" for i in number]))))
    kept = [c for c in kept if c.lower() not in ("n_words", "n_hit", "item_ids")]
    return found.select(*[F.col(f"`{c}`") for c in kept], "n_words", hits.alias("n_hit"), names.alias("item_ids"))


def _count_any(*bits: bytes) -> int:
    held = [np.frombuffer(x, np.uint8) for x in bits]
    return int(np.unpackbits(np.bitwise_or.reduce(held)).sum())
