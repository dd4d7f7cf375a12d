"""Similarity join of documents over their sets of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join finds the classes of documents that links hold
together, without listing all pairs of a class:

* A set, sorted by hash, is cut into blocks by position in the hash range.  The
  index has one list for each block's place and content.  Two similar sets
  differ in fewer members than there are blocks, so they agree on a whole block
  and meet in its list; every list of another content is skipped unread.
* In a list, all sets are first compared with one of them, the leader.  Sets
  that are linked to it share its answers, so that only pairs which these
  answers leave open are compared afterwards: sets of different groups that
  share one of their rarest members.

Every comparison is exact, and no link between different sets is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.words import blocks, mix, shingle_sets, window_hashes
from platewise.session import run_folder

#: Parity bits kept of each set: the number in which two sets differ is never
#: above the number of members in which they differ.
PARITY_WORDS = 8
#: Rows of ids that may be sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Parts of the hash range in which members are counted, to tell common ones from rare ones.
COUNTED_PARTS = 1 << 18
#: Rare members before each one that are kept beside it, to tell pairs that have met already.
EARLIER_MEMBERS = 4


def levels(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """(smallest size, largest size, blocks, differences) of each size level.

    A set may be linked to sets of its own level and of the next ones only.
    Blocks outnumber the members in which two linked sets can differ by as many
    as are likely to be empty.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low, low * 10_000 // percent**2)
        most = high * (100 - percent) // percent
        empty = (most + 1) * math.exp(-low / (most + 1))
        spare = math.ceil(empty + 4 * math.sqrt(empty)) if most else 0
        out.append((low, high, most + 1 + spare, most))
        low = high + 1
    return out


def block_signatures(members: np.ndarray, percent: int, known: list) -> np.ndarray:
    """The index lists in which a set (sorted hashes) stands."""
    n, out = len(members), []
    if not known or n > known[-1][1]:
        known[:] = levels(percent, 2 * n)
    at = next(i for i, x in enumerate(known) if n <= x[1])
    for level in (at, at - 1):
        if level < 0 or (level < at and n * percent > known[level][1] * 100):
            continue
        _, _, count, most = known[level]
        place = ((members >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        content = np.add.reduceat(mix(members), start)
        key = place[start] + np.uint64(level << 40)
        if count - len(start) >= count - most:  # all blocks it shares may be empty ones
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), place[start])
            key = np.concatenate((key, empty + np.uint64(level << 40)))
            content = np.concatenate((content, np.zeros(len(empty), np.uint64)))
        out.append(mix(content ^ mix(key + np.uint64(1))))
    return np.concatenate(out).view(np.int64)


def set_identity(members: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    if not len(members):
        return 0
    whole = np.array([mix(members).sum(), np.bitwise_xor.reduce(members), len(members)], np.uint64)
    return int(window_hashes(whole, 3).view(np.int64)[0])


def _profiles(key: str, text: str, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        known: list = []
        for batch in batches:
            for part in blocks(batch, text):
                sets = shingle_sets(part.column(text), size)
                same, bits, lists = [], [], []
                for s in sets:
                    x = set_identity(s)
                    same.append(x)
                    if x in seen or not len(s):  # equal sets stand in equal lists
                        bits.append(None)
                        lists.append(None)
                        continue
                    seen.add(x)
                    parity = np.bincount((s & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                    bits.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
                    lists.append(block_signatures(s, percent, known))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(same, pa.int64()),
                        pa.array(bits, pa.list_(pa.int64())),
                        pa.array(lists, pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "set", "bits", "lists"],
                )

    return run


def _comparer(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text_a", "text_b"):
                keep = []
                for x, y in zip(shingle_sets(part.column("text_a"), size), shingle_sets(part.column("text_b"), size)):
                    both = np.sort(np.concatenate((x, y)))
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _may_link(percent: int, a: str, b: str) -> Column:
    """False only for pairs whose sizes or parity bits rule a link out."""
    smaller, larger = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    differ = sum(
        (F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(PARITY_WORDS)),
        F.lit(0),
    )
    return (100 * smaller >= percent * larger) & (
        differ * (100 + percent) <= (100 - percent) * (smaller + larger)
    )


def _count_members(size: int):
    """How many members of all sets fall into each part of the hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED_PARTS, np.int64)
        for batch in batches:
            for part in blocks(batch, "text"):
                for members in shingle_sets(part.column("text"), size):
                    np.add.at(total, _part(members), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["part", "members"])

    return run


def _part(members: np.ndarray) -> np.ndarray:
    return (members & np.uint64(COUNTED_PARTS - 1)).astype(np.int64)


def rarest(members: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest members, rarest first, that two linked sets have one of them in common.

    Sets that are linked share at least ``percent`` of each one's members, so not all
    of the others and one more can differ.  That holds for any order of all members.
    """
    order = np.lexsort((members, counts[_part(members)]))
    return members[order[: len(members) - -(-percent * len(members) // 100) + 1]]


def _rare_members(size: int, percent: int, counts: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = [rarest(s, counts.value, percent) for s in shingle_sets(part.column("text"), size)]
                row = np.repeat(np.arange(len(found)), [len(x) for x in found])
                keys = pa.array(np.concatenate(found).view(np.int64))
                place = pa.array(np.concatenate([np.arange(len(x)) for x in found]), pa.int32())
                ids = part.column("id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, place, ids], names=["member", "place", "id"])

    return run


def _enough_left(percent: int, n: str, place: str, other: str) -> Column:
    """Whether a set of ``n`` members can be linked to one of ``other`` members, if it shares
    none of its first ``place`` ones."""
    return (100 + percent) * (F.col(n) - F.col(place)) >= percent * (F.col(n) + F.col(other))


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, to be sent to every executor if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def pairs_between_groups(
    sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int, stored: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, n, bits, group) in different groups that may be linked.

    Sets are paired only if they share one of their rarest members.  A passage that very many
    texts have in common, such as a footer, is rare in none of them, and pairs nobody.

    All sets have their members in one order, so two sets share none that come before the first
    one they share.  They are paired there, and only if enough members are left to link them;
    further on, most pairs are known to have met.  Without that, many versions of one text would
    meet at each passage they have in common.
    """
    sets = sets.join(_small(sets.groupBy("group").agg(F.count("*").alias("weight"))), "group")
    sets = stored(sets, "left-weighed")
    held = texts.join(_small(sets.select("id")), "id", "left_semi").select("id", "text")
    counts = np.zeros(COUNTED_PARTS, np.int64)
    counted = held.select("text").mapInArrow(_count_members(shingle_words), "part long, members long")
    # At most COUNTED_PARTS rows, however many texts there are.
    for row in counted.groupBy("part").agg(F.sum("members").alias("members")).collect():
        counts[row["part"]] = row["members"]
    find = _rare_members(shingle_words, percent, sets.sparkSession.sparkContext.broadcast(counts))
    keys = stored(held.mapInArrow(find, "member long, place int, id long"), "rare-members")
    keys = keys.join(_small(sets.select("id", "n", "group", "weight")), "id")
    # The largest group that holds a member is the main one: its sets are not paired with each other.
    mixed = keys.groupBy("member").agg(
        F.min("group").alias("low"),
        F.max("group").alias("high"),
        F.max(F.struct("weight", "group"))["group"].alias("main"),
        F.min("n").alias("least"),
    )
    mixed = stored(mixed.where("low != high").select("member", "main", "least"), "mixed")
    met = keys.select("member", "place", "id", "n").join(_small(mixed), "member")
    met = met.where(_enough_left(percent, "n", "place", "least"))
    before = Window.partitionBy("id").orderBy("place").rowsBetween(-EARLIER_MEMBERS, -1)
    met = met.select("member", "place", "id", "main", F.collect_list("member").over(before).alias("earlier"))
    met = met.join(_small(sets.drop("weight")), "id")
    met = stored(met.select("member", F.struct("id", "n", "bits", "place", "earlier").alias("x"), "group", "main"), "met")
    outside = met.where("group != main").select("member", F.col("x").alias("y"), F.col("group").alias("other"))
    return (
        met.join(outside, "member")
        .where("group = main or group < other")
        .where(_enough_left(percent, "x.n", "x.place", "y.n") & _enough_left(percent, "y.n", "y.place", "x.n"))
        .where(_may_link(percent, "x", "y"))
        .where(~F.arrays_overlap("x.earlier", "y.earlier"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    )


def similar_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    ``key`` is a unique long; a row's component is the smallest key that links
    reach from it, its own included.  Words end at white space, A-Z count as
    a-z.  A text of fewer than ``shingle_words`` words is one shingle; a null
    text or one without words has none and is linked with nothing.  Rows with a
    null key come back unlinked, with a null component.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar-sets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(
        texts.mapInArrow(
            _profiles("id", "text", shingle_words, percent),
            "id long, n long, set long, bits array<long>, lists array<long>",
        ),
        "profiles",
    )
    # One id for each distinct set, its smallest; equal sets need no comparison.
    distinct = stored(
        rows.where("n > 0")
        .groupBy("set")
        .agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("bits").alias("bits"))
        .where("id is not null"),
        "distinct",
    )
    by_list = Window.partitionBy("list")
    shared = (
        rows.where("lists is not null")
        .select("set", F.explode("lists").alias("list"))
        .withColumns({"low": F.min("set").over(by_list), "high": F.max("set").over(by_list)})
        .where("low != high")
        .select("list", "set")
        .distinct()
    )
    entries = stored(
        shared.join(distinct, "set")
        .select("list", F.struct("id", "n", "bits").alias("x"))
        .withColumn("leader", F.min("x").over(by_list)),
        "entries",
    )
    needed = _small(entries.select(F.col("x.id").alias("id")).distinct())
    compared = stored(texts.join(needed, "id"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        a = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        b = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        return pairs.distinct().join(a, "a").join(b, "b").mapInArrow(
            _comparer(shingle_words, percent), "a long, b long"
        )

    to_leader = entries.where("x.id != leader.id").where(_may_link(percent, "x", "leader"))
    links = stored(linked(to_leader.select(F.col("leader.id").alias("a"), F.col("x.id").alias("b"))), "links")
    groups = connected_components(links)

    # What the leaders' answers leave open: sets of a list that are in different groups.
    def grouped(column: str) -> DataFrame:
        return groups.select(F.col("node").alias(f"{column}_id"), F.col("component").alias(f"{column}_group"))

    placed = (
        entries.where("x.id != leader.id")
        .select("list", "x", F.col("x.id").alias("x_id"), F.col("leader.id").alias("leader_id"))
        .join(grouped("x"), "x_id", "left")
        .join(grouped("leader"), "leader_id", "left")
        .select("list", "x.*", F.coalesce("x_group", "x_id").alias("group"), F.coalesce("leader_group", "leader_id").alias("main"))
    )
    placed = stored(placed, "placed")
    unsettled = placed.where("group != main").select("list").distinct()
    left = stored(placed.join(unsettled, "list", "left_semi").select("id", "n", "bits", "group").dropDuplicates(["id"]), "left")
    if not left.isEmpty():
        open_pairs = pairs_between_groups(left, compared, shingle_words, percent, stored)
        more = stored(linked(open_pairs), "more")
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more))
    member = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "set", F.coalesce("component", "id").alias("component")
    )
    return rows.join(member, "set", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
