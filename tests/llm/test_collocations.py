"""Phrase mining against plain counting in Python, and its summaries against their bound."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from platewise.llm import jobs
from platewise.llm.collocations import Summary, find_collocations


def brute(rows, most, least) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                covered[part] = max(covered[part], a)
        found = []
        for p, a in frequent.items():
            if 100 * covered[p] < 80 * a or not covered[p]:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = ["a", "B", "b", "c", "dé", "É", "x-y", " ", "10", "of", "The", "the", "\U0001f600"]
    rows = [(rng.choice(["en", None, "und", "de"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randrange(60)))) for _ in range(900)]
    return [*rows, ("fr", None), ("fr", ""), ("en", "new york city " * 3000), ("en", "word"), *rows[:50]]


@pytest.mark.parametrize("most", [2000, 25])
def test_phrases_equal_plain_counts(spark, most):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5).selectExpr("lang", "text", "1 as phrase", "2 as N", "'x' as words")
    found = find_collocations(docs, most=most)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, most, 30)


def test_job_equals_plain_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.lang, r.text) for r in jobs.table(spark, folder, "documents").collect()]
    assert sorted(tuple(r) for r in jobs.collocated_phrases(spark, folder).collect()) == brute(rows, 2000, 30)


def test_frequent_keys_keep_a_counter():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(0, 1 << 60, 90_000), np.repeat(np.arange(40), 30)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(part, np.ones(len(part), np.int64))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.lost < 30
    assert set(range(40)) <= set(summary.frequent(30).tolist())
