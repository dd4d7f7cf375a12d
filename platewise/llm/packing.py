"""Packing of tokenised documents into sequences of a fixed capacity.

Pieces of equal length are interchangeable, so the packing is worked out from
the number of pieces of each length, a table no longer than the capacity.  It
is a list of patterns (the lengths in a sequence) with the number of sequences
of each, and every piece then finds its place by its rank among its equals.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.annotate import annotate
from platewise.llm.words import split_words
from platewise.operators.positions import with_positions
from platewise.session import ensure_checkpoint_dir

#: 0 white space, 1 ASCII letters, 2 other ASCII; what may join with either, 3.
_CHUNKS = np.full(256, 3, np.uint8)
_CHUNKS[:128] = [1 if chr(b).isalpha() else 2 for b in range(128)]
_CHUNKS[ord("'")] = 3
_CHUNKS[[32, *range(9, 14)]] = 0


class Encoder:
    """Token ids of many texts, each distinct word tokenised once.

    For tokenizers that fold case, drop white space and split words from
    punctuation before they look at the vocabulary.
    """

    #: Distinct words held before the store starts anew.
    MOST_WORDS = 1_000_000

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, _CHUNKS, with_ends=True)
        keys, place, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._keys) > self.MOST_WORDS:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[place[new]].tolist(), words.ends[place[new]].tolist())
            ids = self._ids_of([data[a:b].decode() for a, b in spans])
            slots = len(self._ends) - 1 + np.arange(len(ids))
            self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids])))
            self._ids = np.concatenate((self._ids, np.fromiter((i for x in ids for i in x), np.uint32)))
            self._slots = np.insert(self._slots, at[new], slots)
            self._keys = np.insert(self._keys, at[new], keys[new])
            at = np.searchsorted(self._keys, keys)
        slot = self._slots[at][which] if len(keys) else np.zeros(0, np.int64)
        start, length = self._ends[slot], self._ends[slot + 1] - self._ends[slot]
        edge = np.concatenate(([0], np.cumsum(length)))
        flat = self._ids[np.arange(edge[-1]) + np.repeat(start - edge[:-1], length)]
        rows = edge[words.first]
        found = [flat[a:b] for a, b in zip(rows[:-1], rows[1:])]
        for name in self._special:  # a special token's string may span words
            for i in np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring(texts, name), False))):
                found[i] = np.array(self._ids_of([texts[int(i)].as_py()])[0], np.uint32)
        return found


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) for all pieces.

    First, sets of pieces that dominate every alternative, as Martello and Toth
    define it, are fixed for good: a piece that nothing fits beside stands
    alone; one with a partner that fills the sequence takes it; and one beside
    which only a single piece has room takes the longest that fits.  No packing
    with fewer sequences is lost by that.  What remains is packed by decreasing
    length, each piece where it leaves the least room.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(*lengths: int) -> None:
        n = int(min(left[x] // lengths.count(x) for x in lengths))
        for x in lengths:
            left[x] -= n
        plan.append((lengths, n))

    reduced = True
    while reduced:
        reduced = False
        for length in range(capacity, 0, -1):
            if not left[length]:
                continue
            room = capacity - length
            left[length] -= 1  # the piece itself cannot be its own partner
            held = np.flatnonzero(left[: room + 1])
            two_least = 2 * held[0] if len(held) and left[held[0]] > 1 else held[:2].sum() if len(held) > 1 else capacity + 1
            left[length] += 1
            if not len(held):
                fix(length)
            elif held[-1] == room or two_least > room:
                fix(length, int(held[-1]))
            else:
                continue
            reduced = True

    open_bins: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    open_bins[capacity].append(((), 1 << 62))
    for length in range(capacity, 0, -1):
        while left[length]:
            room = next(r for r in range(length, capacity + 1) if open_bins[r])
            lengths, n = open_bins[room].pop()
            copies = int(min(room // length, left[length]))
            used = int(min(n, left[length] // copies))
            if n > used:
                open_bins[room].append((lengths, n - used))
            open_bins[room - copies * length].append((lengths + (length,) * copies, used))
            left[length] -= used * copies
    return plan + [x for r in range(capacity) for x in open_bins[r]]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length, the ranks from which a new place holds: columns are the
    first rank, that rank's sequence and the offset in it."""
    used = np.zeros(capacity + 1, np.int64)
    found: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((int(used[length]), sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {length: np.array(x, np.int64) for length, x in found.items()}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Give every document a place in one of as few sequences as possible.

    A document is its text's token ids and then ``end_id``; a null or empty text
    is ``end_id`` alone.  Only documents longer than ``capacity`` are cut.
    Returns a row for each piece: ``key``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there).  Repeated rows are packed as often as they occur; other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def derive():
        encode = Encoder(definition.value)

        def values(texts: pa.Array):
            lengths, sums = [], []
            for ids in encode(texts):
                data = np.append(ids, end_id).astype("<u4")
                cuts = range(0, len(data), capacity)
                lengths.append([min(capacity, len(data) - a) for a in cuts])
                sums.append([zlib.crc32(data[a : a + capacity]) for a in cuts])
            return pa.array(lengths, pa.list_(pa.int64())), pa.array(sums, pa.list_(pa.int64()))

        return values

    pieces = (
        annotate(docs.select(key, text), text, "lengths array<long>, sums array<long>", derive, keep=[key])
        .select(F.col(key).alias("id"), F.posexplode(F.arrays_zip("lengths", "sums")).alias("piece", "x"))
        .select("id", "piece", F.col("x.lengths").alias("length"), F.col("x.sums").alias("ids_crc32"))
    )
    # Sorting reads its input twice, once to choose the ranges: keep what was encoded.
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    ranked = with_positions(pieces, ["id", "piece", "ids_crc32"], group=["length"], name="rank")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            rank = rank - 1
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for x in np.unique(length):
                here = length == x
                table = places.value[int(x)]
                row = table[np.searchsorted(table[:, 0], rank[here], "right") - 1]
                sequence[here] = row[:, 1] + rank[here] - row[:, 0]
                offset[here] = row[:, 2]
            names = ["id", "piece", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"],
            )

    placed = ranked.mapInArrow(
        place, "id long, piece int, length long, ids_crc32 long, sequence_id long, offset long"
    )
    start = (F.col("piece").cast("long") * capacity).alias("start")
    return placed.select(
        F.col("id").alias(key), "piece", start, "length", "ids_crc32", "sequence_id", "offset"
    )
