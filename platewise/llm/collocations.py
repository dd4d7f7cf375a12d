"""Phrases whose words stand together far more often than apart.

Most runs of words are rare, and only frequent ones can be collocations.  So runs are
first thinned out by Misra-Gries summaries: runs are dealt by their hash to partitions,
and each partition keeps fewer counters than it has distinct runs, but more than its
occurrences divided by the least count asked for.  Whatever is that frequent then has a
counter left.  Longer runs are only looked at where all their parts survived.  A last
pass over the texts counts the survivors exactly, by their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.words import LOWER, blocks, mix, split_words, window_hashes
from platewise.session import run_folder

#: Words end at spaces, tabs and these; phrases don't reach across these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_KINDS = np.ones(256, np.uint8)
_KINDS[list(b" \t" + BREAKS)] = 0
_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True
#: Runs held in a task before they are counted together.
_HELD = 1 << 20
_SCALE = 2_000_000


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by ``lost`` at most.

    ``lost`` stays below the occurrences added, divided by ``capacity`` + 1.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        self._size += len(keys)
        if self._size > max(self.capacity, _HELD):
            self.merge()

    def merge(self) -> None:
        """Take in what was added, and lower all counters until few enough are left."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self._new))
        self._new, self._size = [], 0
        self.keys, self.counts = count_equal(keys, counts)
        over = len(self.keys) - self.capacity
        if over > 0:
            least = int(np.partition(self.counts, over - 1)[over - 1])
            self.lost += least
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least

    def frequent(self, least: int) -> np.ndarray:
        """All keys added ``least`` times or more, and some others."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def count_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


@dataclass(frozen=True)
class Marks:
    """A fixed number of bits for each partition, to which its runs go by their hash."""

    partitions: int
    slots: int

    def part(self, keys: np.ndarray) -> np.ndarray:
        """The partition of each key: of keys in order, partitions are in order too."""
        return ((keys >> np.uint64(32)) * np.uint64(self.partitions) >> np.uint64(32)).astype(np.int64)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(self.slots)).astype(np.int64)

    def of(self, keys: np.ndarray) -> bytes:
        """The bits of one partition's keys, compressed."""
        own = np.zeros(self.slots, bool)
        own[self.slot(keys)] = True
        return zlib.compress(np.packbits(own, bitorder="little").tobytes(), 1)


class Survivors:
    """The runs that may be frequent, as marks of all partitions.  It may let others
    pass, but never holds back a marked one."""

    def __init__(self, marks: Marks, bits: dict[int, bytes]):
        self.marks, self.bits = marks, bits
        self._whole: np.ndarray | None = None

    def hold(self, keys: np.ndarray) -> np.ndarray:
        if self._whole is None:
            none = bytes(self.marks.slots // 8)
            parts = (zlib.decompress(self.bits[i]) if i in self.bits else none for i in range(self.marks.partitions))
            self._whole = np.frombuffer(b"".join(parts), np.uint8)
        place = self.marks.part(keys) * self.marks.slots + self.marks.slot(keys)
        return (self._whole[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


class Runs:
    """The runs of words in some texts, by number of words."""

    def __init__(self, batch: pa.RecordBatch):
        lang, text = batch.columns
        self.langs = pc.dictionary_encode(lang.cast(pa.string()))
        names = self.langs.dictionary.to_pylist()
        seeds = np.array([zlib.crc32(x.encode()) + 1 for x in names], np.uint64)
        self.words = split_words(text, _KINDS, with_ends=True)
        count = np.diff(self.words.first)
        self.lang = np.repeat(np.asarray(self.langs.indices), count)
        self.seed = mix(seeds)[self.lang] if len(names) else np.zeros(0, np.uint64)
        row = np.repeat(np.arange(len(count)), count)
        breaks = np.concatenate(([0], np.cumsum(_BREAK[self.words.data])))[self.words.starts]
        self.apart = (row[1:] != row[:-1]) | (breaks[1:] != breaks[:-1])

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places where a run of ``size`` words begins, and the runs' hashes, which
        differ by language."""
        n = len(self.words.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        cuts = np.concatenate(([0], np.cumsum(self.apart)))
        at = np.flatnonzero(cuts[size - 1 :] == cuts[:n])
        return at, mix(window_hashes(self.words.hashes, size)[at] ^ self.seed[at] ^ np.uint64(size))

    def surviving(self, size: int, known: dict[int, Broadcast]) -> tuple[np.ndarray, np.ndarray]:
        """Runs of which all parts of a known number of words survived."""
        at, keys = self.of(size)
        for part, survivors in known.items():
            if part > size:
                continue
            places, hashes = (at, keys) if part == size else self.of(part)
            alive = np.zeros(len(self.words.hashes) + 1, np.int64)
            alive[places] = survivors.value.hold(hashes)
            alive = np.concatenate(([0], np.cumsum(alive)))
            n = size - part + 1
            keep = alive[at + n] - alive[at] == n
            at, keys = at[keep], keys[keep]
        return at, keys

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The runs as text, in lower case, with one space between words."""
        places = at[:, None] + np.arange(size)
        starts, length = self.words.starts[places].ravel(), (self.words.ends - self.words.starts)[places].ravel() + 1
        ends = np.cumsum(length)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - length), length)
        data = LOWER[self.words.data[np.minimum(source, len(self.words.data) - 1)]]
        data[ends - 1] = 32
        offsets = np.concatenate(([0], ends[size - 1 :: size]))
        # The last word's space is left out below.
        held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        return pc.binary_slice(held, 0, -1).cast(pa.large_string()).cast(pa.string())


def _survivors(texts: DataFrame, sizes: tuple[int, ...], known: dict[int, Broadcast], least: int, filter_bytes: int) -> dict[int, Broadcast]:
    """The survivors among all runs of ``sizes`` words that occur ``least`` times or more."""
    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = Marks(partitions, max(8, filter_bytes // partitions * 8))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each partition's runs, packed.  The lower half of a hash does: two runs that
        share it can only be taken for a more frequent one.  A row without runs goes before, to tell the
        partition how many occurrences will come."""
        new: list[np.ndarray] = []
        masses = np.zeros(partitions, np.int64)

        def packed() -> pa.RecordBatch:
            keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *new]))
            first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
            counts, keys = np.diff(first, append=len(keys)).astype(np.uint32), keys[first]
            cut = np.searchsorted(marks.part(keys), np.arange(partitions + 1))
            some, lower = np.flatnonzero(np.diff(cut)), keys.astype(np.uint32)
            masses[some] += np.add.reduceat(counts.astype(np.int64), cut[some]) if len(some) else 0
            return _rows(some, 0, [lower[cut[i] : cut[i + 1]].tobytes() for i in some], [counts[cut[i] : cut[i + 1]].tobytes() for i in some])

        size = 0
        for batch in batches:
            for part in blocks(batch, "text"):
                runs = Runs(part)
                new += [runs.surviving(n, known)[1] for n in sizes]
                size += sum(map(len, new[-len(sizes) :]))
                if size > _HELD:
                    yield packed()
                    new.clear()
                    size = 0
        yield packed()
        some = np.flatnonzero(masses)
        yield _rows(some, masses[some], [None] * len(some), [None] * len(some))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def marked() -> pa.RecordBatch:
            keys = (summary or Summary(1)).frequent(least)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([marks.of(keys)], pa.binary())], names=["part", "marks"])

        for batch in batches:
            for at, more, keys, counts in zip(*(batch.column(i) for i in range(4))):
                if at.as_py() != part:
                    if part is not None:
                        yield marked()
                    part, mass, summary = at.as_py(), 0, None
                if not keys.is_valid:
                    mass += more.as_py()
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if part is not None:
            yield marked()

    counted = texts.mapInArrow(count, "part int, mass long, keys binary, counts binary")
    dealt = counted.repartitionById(partitions, "part").sortWithinPartitions("part", F.desc("mass"))
    found = dealt.mapInArrow(thin, "part int, marks binary").collect()  # about filter_bytes at most
    survivors = spark.sparkContext.broadcast(Survivors(marks, {r["part"]: bytes(r["marks"]) for r in found}))
    return {size: survivors for size in sizes}


def _rows(part: np.ndarray, mass, keys: list, counts: list) -> pa.RecordBatch:
    mass = np.broadcast_to(np.asarray(mass, np.int64), part.shape)
    arrays = [pa.array(part, pa.int32()), pa.array(mass), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=["part", "mass", "keys", "counts"])


def count_frequent_phrases(
    docs: DataFrame, most_words: int = 4, least: int = 30, text: str = "text", lang: str = "lang", filter_bytes: int = 1 << 24
) -> DataFrame:
    """How often each phrase of 1 to ``most_words`` words occurs, if ``least`` times or more.

    Columns: lang (a null counts as ``und``), words (array<string>), phrase, n; and for
    each lang a row with a null phrase and the number of all its words.  A-Z counts as a-z.  Empty
    and null texts have no words, repeated rows count each time.  ``filter_bytes`` bounds
    what tells frequent runs from others before they are counted: a larger value spares
    work in a very large corpus and changes no result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    known: dict[int, Broadcast] = {}
    for sizes in [(1,), (2,), tuple(range(3, most_words + 1))][:most_words]:
        known |= _survivors(texts, sizes, known, least, filter_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                runs = Runs(part)
                names = runs.langs.dictionary.cast(pa.string())
                words = np.bincount(runs.lang, minlength=len(names))
                yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.string()), pa.array(words)], names=["lang", "phrase", "n"])
                for size in range(1, most_words + 1):
                    at, keys = runs.surviving(size, known)
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    if len(first):
                        found = [names.take(pa.array(runs.lang[at[first]])), runs.phrases(at[first], size), pa.array(n)]
                        yield pa.RecordBatch.from_arrays(found, names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counted = counted.where((F.col("n") >= least) | F.col("phrase").isNull())
    return counted.select("lang", F.split("phrase", " ").alias("words"), "phrase", "n")


def find_collocations(
    docs: DataFrame, most: int = 2000, most_words: int = 4, least: int = 30, covered_pct: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``most_words`` words.

    A phrase that occurs ``a`` times falls into a first part and a rest, which occur ``l``
    and ``r`` times; its score is ``a`` in two-millionths of l + r, at the cut where that is
    least.  Phrases that mostly (``covered_pct``) stand within one longer phrase are left
    out.  Columns: lang, rank, phrase, a, l, r, n (words of the language), score; ties are
    ranked by ``a``, then by phrase.  Languages without such phrases have no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    count_frequent_phrases(docs, most_words, least, text, lang).write.parquet(folder)
    counts = spark.read.schema("lang string, words array<string>, phrase string, n long").parquet(folder)
    phrases = counts.where(F.size("words") >= 2).select("lang", "phrase", "words", F.col("n").alias("a"))
    totals = counts.where("phrase is null").select("lang", "n")

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    size = F.size("words")
    places = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: part(i, k)))
    )
    longer = phrases.where(size > 2).select("lang", "a", F.explode(F.array_distinct(places)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_pct} * a"))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail"))
    known = counts.where("phrase is not null")
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals, since the product can pass 64 bits.
    score = F.expr(f"cast({_SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    worst = worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language's best are among the best of its parts, so no task ranks them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = worst.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(16)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
