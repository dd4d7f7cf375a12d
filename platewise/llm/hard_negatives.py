"""Hard negatives: rows of other labels that score nearly as high as a true match.

Rows are dealt to groups by their id and stored, each group with a cover tree.  Every
vector gets one more component, which brings all of a tree to the same length; the
higher an inner product, the nearer two such vectors then are.  A tree's nodes hold a
centre and a covering radius, which bound the scores of all rows below.  A search goes
down from the nodes with the best bounds, leaves out those that lie outside its window of
scores or below what it has found, and scores the rows of the leaves it reaches exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import run_folder

#: Rows of a tree, about, and of a leaf, at most unless its centres lie too close.
TREE_ROWS = 4096
LEAF_ROWS = 64
#: Rows whose nearest rows are searched for at once; their vectors are sent to all tasks.
ANCHORS_AT_ONCE = 1 << 14


#: Numbers of queries, ids of rows found for them, and their scores.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Queries:
    """Vectors, each to be answered by the ``most`` best other rows that have its label (or
    have another) and low <= score <= high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool

    def slices(self, size: int = 4096) -> Iterator[tuple[int, Queries]]:
        for a in range(0, len(self.ids), size):
            cut = slice(a, a + size)
            yield a, replace(self, ids=self.ids[cut], labels=self.labels[cut], vectors=self.vectors[cut], low=self.low[cut], high=self.high[cut])


@dataclass
class CoverTree:
    """Nodes by level.  The rows below a node lie within its radius of its centre; unless
    that takes too many, its children's centres lie more than half that radius apart."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: list[np.ndarray]
    radii: list[np.ndarray]
    #: Where each node's children (or, on the last level, rows) begin and end.
    spans: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        norms = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        order = np.arange(len(ids))
        groups = [order]  # of the level at hand, in order
        centres, radii, spans = [], [], []
        while True:
            middle = [points[g[0]] for g in groups]
            far = [float(np.sqrt(((points[g] - m) ** 2).sum(axis=1).max())) for g, m in zip(groups, middle)]
            centres.append(np.array(middle)[:, :-1])
            radii.append(np.array(far))
            parts = [_cover(points, g, r / 2) if len(g) > LEAF_ROWS else [g] for g, r in zip(groups, far)]
            if all(len(p) == 1 for p in parts):
                break
            spans.append(np.cumsum([0, *map(len, parts)]))
            groups = [g for p in parts for g in p]
        spans.append(np.cumsum([0, *map(len, groups)]))
        order = np.concatenate(groups)
        return cls(ids[order], labels[order], vectors[order], centres, radii, spans)

    def search(self, asks: Queries, least: np.ndarray) -> Found:
        """Each query's best rows in this tree.  ``least`` holds scores that each query has
        reached often enough elsewhere; it is raised in place."""
        queries, low, high = asks.vectors, asks.low, asks.high
        norms = np.sqrt((queries**2).sum(axis=1))
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level, span in enumerate(self.spans):
            reach = norms[query] * self.radii[level][node] * (1 + 1e-9) + 1e-6
            score = (queries @ self.centres[level].T)[query, node]
            open_ = (score + reach >= np.maximum(low, least)[query]) & (score - reach <= high[query])
            query, node, best = query[open_], node[open_], np.minimum(score + reach, high[query])[open_]
            if level + 1 < len(self.spans):
                children = np.diff(span)[node]
                query = np.repeat(query, children)
                node = np.arange(children.sum()) + np.repeat(span[node] - np.cumsum(children) + children, children)
        # Each query's leaves, best bound first; the first ones spare it most of the others.
        order = np.lexsort((-best, query))
        query, node, best = query[order], node[order], best[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        done, size = 0, 1
        while done <= turn.max(initial=-1):
            now = np.flatnonzero((turn >= done) & (turn < done + size) & (best >= least[query]))
            for leaf in np.unique(node[now]):
                asked = query[now[node[now] == leaf]]
                a, b = self.spans[-1][leaf : leaf + 2]
                scores = queries[asked] @ self.vectors[a:b].T
                fits = (scores >= np.maximum(low, least)[asked][:, None]) & (scores <= high[asked][:, None])
                fits &= (self.labels[a:b] == asks.labels[asked][:, None]) == asks.same_label
                fits &= self.ids[a:b] != asks.ids[asked][:, None]
                i, j = np.nonzero(fits)
                found.append((asked[i], self.ids[a:b][j], scores[i, j]))
            found = [best_of(*map(np.concatenate, zip(*found)), asks.most, least)]
            done, size = done + size, size * 2
        return found[0]


def _cover(points: np.ndarray, group: np.ndarray, radius: float) -> list[np.ndarray]:
    """Balls of ``radius`` that hold the whole group, each with its centre first and all
    centres further apart than that; the group itself if that takes too many balls."""
    balls, left = [], group
    while len(left):
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= radius**2
        near[0] = True
        balls.append(left[near])
        left = left[~near]
        if len(balls) * LEAF_ROWS > 8 * len(group):
            return [group[i : i + LEAF_ROWS] for i in range(0, len(group), LEAF_ROWS)]
    return balls


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int, least: np.ndarray) -> Found:
    """The ``most`` best rows of each query, ties by id; raises ``least`` to the last one's score."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    last = place == most - 1
    least[query[last]] = np.maximum(least[query[last]], scores[last])
    keep = place < most
    return query[keep], ids[keep], scores[keep]


def _vectors(column: pa.ChunkedArray | pa.Array, size: int, scale: int) -> np.ndarray:
    """Whole-numbered vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(column), size))
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = np.floor(np.asarray(column.flatten(), np.float64) * scale)
    return out


def _first_of_each(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each id and label: the one with the least vector."""
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    ids, labels = ids[order], labels[order]
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1])
    return ids[first], labels[first], vectors[order][first]


def index_rows(rows: DataFrame, trees: int, size: int, scale: int) -> DataFrame:
    """Store the rows (id, label, vector), dealt by id to ``trees`` cover trees."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "cover-trees")

    def build(group: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(group.column(c), np.int64) for c in ("id", "label"))
        tree = CoverTree.build(*_first_of_each(ids, labels, _vectors(group.column("vector"), size, scale)))
        if np.abs(tree.vectors).max(initial=0) < 1 << 31:
            tree.vectors = tree.vectors.astype(np.int32)
        return pa.table({"tree": pa.array([pickle.dumps(tree)], pa.binary())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(trees)))
    dealt.groupBy("part").applyInArrow(build, "tree binary").write.parquet(folder)
    return spark.read.schema("tree binary").parquet(folder)


def search_index(index: DataFrame, queries: Queries) -> DataFrame:
    """The best rows of all trees for each query: columns query (its number), id, score, rank."""
    held = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks = held.value
        least = np.full(len(asks.ids), -np.inf)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for batch in batches:
            for value in batch.column(0):
                tree = pickle.loads(value.as_buffer())
                tree.vectors = tree.vectors.astype(np.float64)
                for a, part in asks.slices():
                    query, ids, scores = tree.search(part, least[a : a + len(part.ids)])
                    found.append((query + a, ids, scores))
                found = [best_of(*map(np.concatenate, zip(*found)), asks.most, least)]
        query, ids, scores = found[0]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores.astype(np.int64))], names=["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = index.mapInArrow(run, "query long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= queries.most)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window_pct: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other
    labels that score at least and at most so many percent of that row's score.

    A score is the inner product of two vectors whose components x count as floor(scale * x);
    it is exact up to 2^53.  Equal scores are ordered by id.  Rows with a null id, label,
    vector or component, or a component that is no finite number, take no part.  Shorter
    vectors count as ending in zeros; rows repeated under one id and label count once.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    rows = rows.withColumn("anchor", anchors).where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(*columns, "anchor")
    whole = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("size")).first()
    size = whole["size"] or 0
    index = index_rows(rows.drop("anchor"), whole["rows"] // TREE_ROWS + 1, size, scale)

    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(folder)
    parts = whole["anchors"] // ANCHORS_AT_ONCE + 1
    for part in range(parts):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id", F.lit("anchor")), F.lit(parts)) == part)).select("id", "label", "vector").toArrow()
        own = _first_of_each(*(np.asarray(chosen.column(i), np.int64) for i in range(2)), _vectors(chosen.column(2), size, scale))
        none = np.full(len(own[0]), np.inf)
        # At most ANCHORS_AT_ONCE, or about that, times ``positives``.
        near = search_index(index, Queries(*own, -none, none, positives, True)).orderBy("query", "rank").toArrow()
        query, positive, score = (np.asarray(near.column(c), np.int64) for c in ("query", "id", "score"))
        low, high = -(-score * window_pct[0] // 100), score * window_pct[1] // 100
        asked = np.flatnonzero(low <= high)
        query, positive, score = query[asked], positive[asked], score[asked]
        windows = Queries(*(x[query] for x in own), low[asked].astype(float), high[asked].astype(float), negatives, False)
        names = spark.createDataFrame(
            pa.table({"query": np.arange(len(asked)), "anchor_id": own[0][query], "positive_id": positive, "positive_score": score})
        )
        found = search_index(index, windows).join(names, "query")
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.schema(result).parquet(folder)
