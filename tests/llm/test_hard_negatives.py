"""Hard negatives against a search of all pairs in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import hard_negatives
from platewise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, id string"


def brute(rows, every: int) -> list[tuple]:
    good = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            good[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = []
    for a in (i for i in good if i % every == 0):
        scores = {i: sum(x * y for x, y in zip(good[a][1], v)) for i, (_, v) in good.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if good[i][0] == good[a][0]][:5]:
            fits = [i for i in ranked if good[i][0] != good[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:10])]
    return sorted(out)


def made_up_rows(n: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    label = rng.integers(0, 5, n)
    vectors = (centres[rng.integers(0, 6, n)] + spread * rng.normal(size=(n, 12))).astype(np.float32)
    vectors[: n // 4] = vectors[0]  # a large group of equal vectors
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, label))]
    odd = [(n, None, 1), (n + 1, [1.0, None], 1), (n + 2, [float("nan")] * 12, 1), (n + 3, [0.5] * 12, None), (n + 4, [1.0, 2.0], 2), (n + 5, [], 3), (None, [1.0], 1)]
    return rows + odd + rows[:5]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rows = made_up_rows(1500, spread)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(docs.withColumnRenamed("id", "anchor"), F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, 50)


def test_without_rows_or_anchors(spark):
    docs = spark.createDataFrame([(1, [1.0], 1, 1, ""), (2, [1.0], 2, 1, "")], SCHEMA)
    assert mine_hard_negatives(docs, F.lit(False)).collect() == []
    assert mine_hard_negatives(docs.limit(0), F.lit(True)).collect() == []
