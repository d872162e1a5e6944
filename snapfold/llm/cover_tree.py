"""Exact search for the highest inner products by two cover trees.

Vectors are first turned into whole numbers, so that scores are exact.  Queries
and candidates are dealt into blocks of bounded size, and each pair of blocks
is searched by itself.  Both blocks are indexed by a cover tree: a node is a
centre and a radius that covers all below it, and its children's centres stand
more than half that radius apart.  The search goes down both trees together
and leaves out a pair of nodes when centres and radii show that no candidate
below the one can beat the worst score kept for any query below the other.

Defined results: vectors that are NULL, empty, or hold a NULL or a number that
is not finite take no part; a query only meets vectors of its own length and
never its own id.  Ties go to the smaller id; repeated rows are ranked each by
itself.  With fewer candidates than asked for, all are returned.  Components
are taken to be below 2^20 in size after scaling.  Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SCALE = 256
QUERY_BLOCK = 4_000
CANDIDATE_BLOCK = 16_000
LEAF = 256
QUERY_LEAF = 8  # a group of queries should lie close together, as its worst score decides for all


@dataclass
class Node:
    rows: np.ndarray  # of all vectors below
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.linalg.norm(self.centre))


def cover_tree(vectors: np.ndarray, leaf: int = LEAF, rows: np.ndarray | None = None) -> Node:
    """A tree over the given rows of ``vectors``; nodes that do not fall apart into few parts stay leaves."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[np.argmin(((own - own.mean(0)) ** 2).sum(1))]
    away = np.sqrt(((own - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    part, nearest, k = np.zeros(len(rows), int), away, 0
    while nearest.max() > node.radius / 2:
        if (k := k + 1) > len(rows) // leaf + 8:
            return node
        distance = np.sqrt(((own - own[nearest.argmax()]) ** 2).sum(1))
        part = np.where(distance < nearest, k, part)
        nearest = np.minimum(nearest, distance)
    node.children = [cover_tree(vectors, leaf, rows[part == i]) for i in np.unique(part)]
    return node


class Search:
    """The ``k`` best candidates of each query."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0

    def run(self) -> Search:
        waiting = [(cover_tree(self.queries, QUERY_LEAF), cover_tree(self.vectors))]
        while waiting:
            q, c = waiting.pop()
            most = float(q.centre @ c.centre) + q.radius * c.length + c.radius * q.length + q.radius * c.radius
            if most + abs(most) * 1e-12 + 1e-6 < self.scores[q.rows, -1].min():
                continue
            if not q.children and not c.children:
                self._compare(q.rows, c.rows)
            elif q.children and (q.radius >= c.radius or not c.children):
                waiting.extend((child, c) for child in q.children)
            else:  # the most promising part is searched first
                order = sorted(c.children, key=lambda n: float(q.centre @ n.centre) + n.radius * q.length)
                waiting.extend((q, child) for child in order)
        return self

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        self.compared += len(queries) * len(rows)
        scores = self.queries[queries] @ self.vectors[rows].T
        scores[self.query_ids[queries][:, None] == self.ids[rows]] = -np.inf
        worst = self.scores[queries, -1]
        if len(rows) > self.k:
            worst = np.maximum(worst, np.partition(scores, -self.k, 1)[:, -self.k])
        q, c = np.nonzero((scores >= worst[:, None]) & (scores > -np.inf))
        touched = np.unique(q)
        q = np.concatenate([q, np.repeat(touched, self.k)])
        values = np.concatenate([scores[q[: len(c)], c], self.scores[queries[touched]].ravel()])
        ids = np.concatenate([self.ids[rows[c]], self.found[queries[touched]].ravel()])
        order = np.lexsort([ids, -values, q])
        rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.scores[queries[q[order]], rank] = values[order]
        self.found[queries[q[order]], rank] = ids[order]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest inner products."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = vectors.filter(finite & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("id"), F.size(vector).alias("length"), whole_numbers(F.col(vector)).alias("numbers"), is_query.alias("asks")
    )
    n = own.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, groups = -(-n["all"] // candidate_block) or 1, -(-n["asking"] // query_block) or 1

    def deal(rows: DataFrame, parts: int, name: str, others: int, other: str) -> DataFrame:
        # Both sides need keys of one type: whole numbers of other widths go to other partitions.
        rows = rows.withColumn(name, F.pmod(F.xxhash64("id", "numbers"), F.lit(parts)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    asking = deal(own.filter("asks"), groups, "group", blocks, "block").groupBy("length", "group", "block")
    asked = deal(own, blocks, "block", groups, "group").groupBy("length", "group", "block")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        (q, qi), (c, ci) = (
            (np.array(t.column("numbers").combine_chunks().flatten(), float).reshape(t.num_rows, -1), t.column("id").to_numpy())
            for t in (queries, candidates)
        )
        best = Search(q, qi, c, ci, k).run()
        row, at = np.nonzero(best.scores > -np.inf)
        return pa.table({"query_id": qi[row], "vec_id": best.found[row, at], "score": best.scores[row, at].astype(np.int64)})

    found = asking.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
