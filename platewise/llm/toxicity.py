"""Toxicity scores that see through disguised words.

Words are disguised with look-alike digits and signs, repeated letters, signs
between their parts, or gaps between their letters.  Each such word is taken as
the noisy form of a plain one: all readings of its characters form a lattice, and
the Viterbi algorithm finds the likeliest paths under a model of the corpus's
letter triples.  The
plain words of a text, with their beginnings, are then looked up in a lexicon
learned from labelled documents.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.annotate import annotate
from platewise.llm.words import ALPHANUMERIC, LOWER, Words, blocks, mix, prefix_hashes, split_words, utf8_buffer

#: What a sign may stand for; the empty reading drops it.
READINGS = {
    "0": ("o",), "1": ("i", "l"), "2": ("z",), "3": ("e",), "4": ("a",), "5": ("s",), "6": ("g", "b"),
    "7": ("t",), "8": ("b",), "9": ("g",), "@": ("a",), "$": ("s",), "!": ("i", "l", ""), "|": ("l", "i", ""),
    "+": ("t", ""), "*": ("", "a", "e", "i", "o", "u"), "-": ("",), "_": ("",), ".": ("",),
}
#: Bytes of a word's beginnings that the lexicon may hold, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled toxic documents in which a lexicon entry stands at least.
LEAST_DOCUMENTS = 4
#: Entries of a text that count besides its strongest.
FURTHER = 4
_NONE = -8.0
#: Text taken at once, restored words remembered and units held before they are counted:
#: what bounds a task's memory.
_BLOCK_BYTES = 1 << 18
_REMEMBERED = 150_000
_HELD = 1_000_000

_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in "0123456789@$!|+*"]] = True
#: Words that may hold signs.
_SIGNED = ALPHANUMERIC.copy()
_SIGNED[[ord(c) for c in "@$!|+*"]] = 1
_LINK = np.zeros(256, bool)
_LINK[[ord(c) for c in "-_."]] = True
_UNLINK = str.maketrans("", "", "-_.")
_REPEATED = re.compile(r"(\w)\1+")
#: Words of one letter, which may stand before a spaced word.
_ONE_LETTER = "aeiouy"


def _triples(texts: pa.Array) -> np.ndarray:
    """The class of every run of three bytes: letters, or 0 for anything else."""
    data, _ = utf8_buffer(texts)
    x = _LETTER[data]
    return (x[:-2] * 27 + x[1:-1]) * 27 + x[2:] if len(x) > 2 else np.zeros(0, np.int64)


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after two others, from all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for part in blocks(batch, text, size=_BLOCK_BYTES):
                total += np.bincount(_triples(part.column(text)), minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counted = docs.select(F.col(text).alias(text)).mapInArrow(run, "triple long, n long")
    counts = np.full(27**3, 0.1)
    for row in counted.groupBy("triple").agg(F.sum("n").alias("n")).collect():  # 27^3 rows at most
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _likeliest(word: str, model: np.ndarray) -> list[tuple[float, str]]:
    """The likeliest plain word, with its score, for each number of double letters.

    A repeated character stands for one letter or for two.  Fewer letters always
    score higher, so words with none, one, two, and three or more double letters do
    not compete.
    """
    runs: list[tuple[str, int]] = []
    for c in word.lower():
        if runs and runs[-1][0] == c:
            runs[-1] = (c, runs[-1][1] + 1)
        else:
            runs.append((c, 1))
    # A path is its last option and the path before it.
    paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    for c, n in [*runs, (" ", 1)]:
        times = (1, 2) if n > 2 or (n == 2 and c != "!") else (n,)
        options = {x * k for x in READINGS.get(c, (c,)) for k in times}
        after: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
        for (a, b, double), (score, path) in paths.items():
            for option in options:
                x, y, total = a, b, score if option else score - 6.0
                for letter in option:
                    z = int(_LETTER[ord(letter)]) if letter.isascii() else 0
                    total += model[x, y, z]
                    x, y = y, z
                state = (x, y, min(3, double + (len(option) > 1)))
                if state not in after or total > after[state][0]:
                    after[state] = (total, (option, path))
        paths = after
    best: dict[int, tuple[float, tuple | None]] = {}
    for (_, _, double), found in paths.items():
        if double not in best or found[0] > best[double][0]:
            best[double] = found
    out = []
    for score, path in best.values():
        options = []
        while path:
            option, path = path
            options.append(option)
        out.append((score, "".join(reversed(options)).strip()))
    return out


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind ``word``."""
    return max(_likeliest(word, model))[1]


def readings(word: str, model: np.ndarray) -> list[str]:
    """The plain words that may stand behind ``word``, other than itself.  Exclamation
    marks at its end are letters or mere emphasis."""
    joined = word.lower().translate(_UNLINK)
    parts = _REPEATED.split(joined)
    if joined.isalpha() and len(parts) <= 5:  # so few readings that none need be chosen
        every = itertools.product(*[(x, x + x) if i % 2 else (x,) for i, x in enumerate(parts)])
        return sorted({"".join(x) for x in every} - {word.lower()})
    found = {x for form in {word, word.rstrip("!")} for _, x in _likeliest(form, model)}
    return sorted(found - {word.lower()})


def _runs(joined: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of places that are joined to the next."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def disguised(texts: pa.Array) -> list[tuple[int, str]]:
    """(row, word) of what may be a disguised word, each once a row:

    * a word with a letter twice in a row, or with a sign before a letter or, but for
      exclamation marks and signs in threes, at its end;
    * two or three parts linked by hyphens, underscores or full stops, and the whole
      of a longer chain;
    * three or more single characters in a row, whatever stands between them.
    """
    words = split_words(texts, _SIGNED, with_ends=True)
    if not len(words.starts):
        return []
    data, starts, ends = LOWER[words.data], words.starts, words.ends
    letter, sign = _LETTER[data] > 0, _SIGN[data]
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    size = ends - starts
    flags = np.zeros(len(data), bool)
    flags[:-1] = sign[:-1] & letter[1:]
    flags[1:] |= letter[1:] & (data[1:] == data[:-1])
    flags[starts] &= sign[starts]  # the letter before is another word's
    odd = np.add.reduceat(flags.astype(np.int64), starts) > 0
    last = np.maximum.accumulate(np.where(data != ord("!"), np.arange(len(data)), 0))[ends - 1]
    thrice = (last - starts > 1) & (data[last] == data[last - 1]) & (data[last] == data[last - 2])
    lettered = np.add.reduceat(letter.astype(np.int64), starts) > 0
    odd |= lettered & (last > starts) & sign[last] & ~thrice
    odd = np.flatnonzero(odd & (size > 2))
    _, once = np.unique(mix(words.hashes[odd] ^ mix(rows[odd].astype(np.uint64) + np.uint64(1))), return_index=True)
    odd = odd[np.sort(once)]
    text = words.data.tobytes()
    found = [(r, text[a:b].decode()) for r, a, b in zip(rows[odd].tolist(), starts[odd].tolist(), ends[odd].tolist())]

    same_row = rows[1:] == rows[:-1]
    links = np.concatenate(([0], np.cumsum(_LINK[data])))
    gap = starts[1:] - ends[:-1]
    linked = same_row & (gap > 0) & (links[starts[1:]] - links[ends[:-1]] == gap)
    chains = set()
    for a, b in _runs(linked):
        parts = [(i, j) for i in range(a, b) for j in range(i + 1, min(i + 2, b) + 1)]
        for i, j in {*parts, (a, b)}:
            if lettered[i : j + 1].any() and (size[i : j + 1] > 1).any():
                chains.add((int(rows[a]), text[starts[i] : ends[j]].decode()))
    found += sorted(chains)

    single = (size == 1) | ((size == 2) & (data[ends - 1] == ord("!")))
    for a, b in _runs(single[:-1] & single[1:] & same_row):
        spaced = bytes(data[starts[a : b + 1]]).decode()
        if len(spaced) > 2:
            found.append((int(rows[a]), "-".join(spaced)))
        if len(spaced) > 3 and spaced[0] in _ONE_LETTER:
            found.append((int(rows[a]), "-".join(spaced[1:])))
    return found


def _units(words: Words, which: np.ndarray) -> list[np.ndarray]:
    """The hashes of words and of their beginnings.  Beginnings differ from equal
    whole words, so that a short word does not count for longer ones."""
    parts = prefix_hashes(words, ALPHANUMERIC, which, BEGINNINGS)
    size = (words.ends - words.starts)[which] if len(which) else np.zeros(0, np.int64)
    own = words.hashes[which]
    return [own, *(np.where(size >= k, x + np.uint64(k), own) for k, x in zip(BEGINNINGS, parts))]


class Reader:
    """Plain words of texts, disguised ones restored."""

    def __init__(self, model: np.ndarray):
        self._model = model
        # Readings joined by spaces, which words don't hold: less memory than lists.
        # What is not asked for again while the new half fills up is forgotten.
        self._new: dict[str, str] = {}
        self._old: dict[str, str] = {}

    def _restore(self, word: str) -> list[str]:
        found = self._new.get(word)
        if found is None:
            found = self._old.get(word)
            if found is None:
                found = " ".join(readings(word, self._model))
            if len(self._new) >= _REMEMBERED:
                self._old, self._new = self._new, {}
            self._new[word] = found
        return found.split()

    def units(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """(rows, word of each, the distinct words' units), for the words as they
        stand and then for the restored ones."""
        words = split_words(texts, ALPHANUMERIC, with_ends=True)
        _, place, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        yield np.repeat(np.arange(len(texts)), np.diff(words.first)), which, _units(words, place)
        found = [(r, x) for r, w in disguised(texts) for x in self._restore(w)]
        if found:
            plain = split_words(pa.array([x for _, x in found]), ALPHANUMERIC, with_ends=True)
            rows = np.array([r for r, _ in found])[np.searchsorted(plain.first, np.arange(len(plain.hashes)), "right") - 1]
            every = np.arange(len(plain.hashes))
            yield rows, every, _units(plain, every)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of toxic words and beginnings, and the weights of a text's strongest
    evidence, of its further evidence, and of neither."""

    letters: np.ndarray
    entries: np.ndarray
    evidence: np.ndarray
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def gather(self, reader: Reader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's strongest evidence, and what the next ``FURTHER`` entries add: how
        far they lie above the lexicon's weakest.  An entry counts once a text, and a
        word for its strongest entry."""
        best, more = np.full(len(texts), _NONE), np.zeros(len(texts))
        if not len(self.entries):
            return best, more
        pairs = []
        for rows, which, units in reader.units(texts):
            value, held = np.full(len(units[0]), _NONE), np.full(len(units[0]), -1)
            for unit in units:
                at = np.minimum(np.searchsorted(self.entries, unit), len(self.entries) - 1)
                better = (self.entries[at] == unit) & (self.evidence[at] > value)
                value[better], held[better] = self.evidence[at[better]], at[better]
            some = held[which] >= 0
            pairs.append(rows[some] * len(self.entries) + held[which[some]])
        row, entry = np.divmod(np.unique(np.concatenate(pairs)), len(self.entries))
        value = self.evidence[entry]
        order = np.lexsort((-value, row))
        row, value = row[order], value[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best[row[place == 0]] = value[place == 0]
        further = (place > 0) & (place <= FURTHER)
        np.add.at(more, row[further], value[further] - self.evidence.min())
        return best, more

    def scores(self, reader: Reader, texts: pa.Array) -> np.ndarray:
        best, more = self.gather(reader, texts)
        a, b, c = self.weights
        return 1 / (1 + np.exp(-(a * best + b * more + c)))


def _among(units: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which units are entries; ``entries`` are in order, and cost nothing by their number."""
    if not len(entries):
        return np.zeros(len(units), bool)
    return entries[np.minimum(np.searchsorted(entries, units), len(entries) - 1)] == units


def _count_units(text: str, letters: np.ndarray, entries: np.ndarray | None):
    """Count the documents with each unit; of ``entries`` alone, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, n = Reader(letters), [], 0

        def counted() -> pa.RecordBatch:
            unit, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(unit.view(np.int64)), pa.array(count)], names=["unit", "n"])

        for batch in batches:
            for part in blocks(batch, text, size=_BLOCK_BYTES):
                pairs = []
                for rows, which, units in reader.units(part.column(text)):
                    for unit in units:
                        known = np.ones(len(unit), bool) if entries is None else _among(unit, entries)
                        some = known[which]
                        pairs.append(np.stack([rows[some].astype(np.uint64), unit[which[some]]]))
                row, unit = np.concatenate(pairs, axis=1)
                _, once = np.unique(mix(unit ^ mix(row + np.uint64(1))), return_index=True)
                held.append(unit[once])
                n += len(once)
                if n > _HELD:
                    yield counted()
                    held, n = [], 0
        yield counted()

    return run


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_rows: int = 100_000,
) -> ToxicityModel:
    """Learn the lexicon and the score from the labelled rows of ``docs``.

    The letter model counts all documents.  Of ``labels`` (``key``, ``label`` 0 or
    1), about ``most_rows`` are used, chosen by a hash of the key; rows with a null
    label are ignored.  Without toxic rows, every text scores near 0.
    """
    spark = docs.sparkSession
    letters = letter_model(docs, text)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key), F.col(label).alias("toxic"))
    part = int(min(1.0, most_rows / max(1, known.count())) * 1_000_000)
    known = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < part)
    # At most about ``most_rows`` rows of two numbers.
    rows = docs.select(key, text).join(F.broadcast(known), key).select("toxic", text)
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}

    def count(toxic: int, entries: np.ndarray | None, least: int) -> tuple[np.ndarray, np.ndarray]:
        units = rows.where(F.col("toxic") == toxic).select(text).mapInArrow(_count_units(text, letters, entries), "unit long, n long")
        found = units.groupBy("unit").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
        unit = np.array([r["unit"] for r in found], np.int64).view(np.uint64)
        order = np.argsort(unit)
        return unit[order], np.array([r["n"] for r in found], np.float64)[order]

    entries, toxic = count(1, None, LEAST_DOCUMENTS)
    seen, clean_seen = count(0, entries, 1)
    clean = np.zeros(len(entries))
    clean[np.searchsorted(entries, seen)] = clean_seen
    rate = max(totals.get(1, 0), 1) / max(sum(totals.values()), 2)

    def evidence(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return np.log((toxic + 4 * rate) / (clean + 4 * (1 - rate)))

    strong = evidence(toxic, clean) > np.log(rate / (1 - rate)) + 1
    entries, toxic, clean = entries[strong], toxic[strong], clean[strong]
    # A document's own label must not speak for it: its entries are judged by the
    # other documents, separately for toxic and clean ones.
    points = []
    for value in (1, 0):
        model = ToxicityModel(letters, entries, evidence(toxic - value, np.maximum(clean - (1 - value), 0)))
        held = spark.sparkContext.broadcast(model)

        def derive(held=held):
            reader = Reader(held.value.letters)
            return lambda texts: list(held.value.gather(reader, texts))

        found = annotate(
            rows.where(F.col("toxic") == value), text, "best double, more double", derive, keep=[], block_bytes=_BLOCK_BYTES
        )
        # Rounded to tenths: no more rows than the evidence has tenths, squared.
        counted = found.groupBy(F.round("best", 1).alias("best"), F.round("more", 1).alias("more")).count()
        points += [(r["best"], r["more"], value, r["count"]) for r in counted.collect()]
    weights = _fit_weights(np.array(points, np.float64).reshape(-1, 4))
    return ToxicityModel(letters, entries, evidence(toxic, clean), weights)


def _fit_weights(table: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of a label on two numbers, by Newton's method; rows are
    (number, number, label, count).  More evidence never lowers a score."""
    x = np.column_stack([table[:, :2], np.ones(len(table))])
    label, n = table[:, 2], table[:, 3]
    start = np.array([1.0, 0.0, 0.0])
    w = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (n * (p - label)) + 0.01 * (w - start)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        change = np.linalg.solve(curve, slope)
        w = w - np.clip(change, -1, 1)
        if np.abs(change).max() < 1e-6:
            break
    return float(max(w[0], 0.05)), float(max(w[1], 0.0)), float(w[2])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``toxicity``, from 0 to 1; ``keep`` names the columns to carry along.

    A null or empty text scores as one without any entry of the lexicon.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def derive():
        reader = Reader(held.value.letters)
        return lambda texts: [held.value.scores(reader, texts)]

    return annotate(docs, text, "toxicity double", derive, keep=keep, block_bytes=_BLOCK_BYTES)
