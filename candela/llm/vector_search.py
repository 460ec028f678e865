"""Exact top-k search by inner product with two cover trees.

Queries and vectors are dealt into blocks, and every block of queries meets every block of vectors in
a task. There both are indexed by a cover tree: each node has one of its points as centre and a covering
radius that holds all of them. For nodes Q and P with centres q, p and radii r, s no pair can score more
than q.p + r|p| + s|q| + rs, so a pair of nodes is passed over when that is below the worst k-th best
score in Q. Spark merges the blocks' best scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points that are scored together, and that need no further nodes.
LEAF = 256
#: How many times smaller the covering radius is a level further down.
SHRINK = 1.3
#: Points that the children of a node must have on average. Points that all stand apart stay in one leaf.
SHARE = 16


@dataclass
class Node:
    places: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, places: np.ndarray | None = None, top: int = 0) -> Node:
    """The cover tree over rows of `points`, centred on row `top`.

    The children cover a node's points with a radius `SHRINK` times smaller. The first keeps its centre,
    each further one is centred on the point farthest from all centres so far, so that siblings are farther
    apart than that radius. Equal points stay in one leaf, and so do those that need too many children.
    """
    places = np.arange(len(points)) if places is None else places
    own, centre = points[places], points[top]
    nearest = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(places, centre, float(nearest.max()), float(np.sqrt(centre @ centre)))
    if len(places) <= LEAF or not 0 < node.radius < np.inf:
        return node
    tops, owner = [top], np.zeros(len(places), int)
    while nearest[pick := int(nearest.argmax())] > node.radius / SHRINK:
        distance = np.sqrt(((own - own[pick]) ** 2).sum(axis=1))
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], len(tops)
        tops.append(int(places[pick]))
        if len(tops) * SHARE > len(places):
            return node
    node.children = [cover_tree(points, places[owner == child], centre) for child, centre in enumerate(tops)]
    return node


class DualTreeSearch:
    """The k best vectors for each query: highest score first, then smallest id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.vector_ids, self.k = queries, query_ids, vectors, vector_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(vectors):
            self.compare(cover_tree(queries), cover_tree(vectors))

    def highest(self, q: Node, p: Node) -> float:
        """More than any pair of points below q and p scores, by a little for rounding."""
        bound = float(q.centre @ p.centre) + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
        return bound + 1e-6 * (1 + abs(bound))

    def compare(self, q: Node, p: Node) -> None:
        if self.highest(q, p) < self.scores[q.places, -1].min():
            return
        if not q.children and not p.children:
            for i in range(0, len(q.places), LEAF):
                for j in range(0, len(p.places), LEAF):
                    self.score(q.places[i:i + LEAF], p.places[j:j + LEAF])
        elif q.children and (not p.children or q.radius > p.radius):
            for child in q.children:
                self.compare(child, p)
        else:
            for child in sorted(p.children, key=lambda c: -self.highest(q, c)):
                self.compare(q, child)

    def score(self, q: np.ndarray, p: np.ndarray) -> None:
        scores = self.queries[q] @ self.vectors[p].T
        better = np.flatnonzero(scores.max(axis=1) >= self.scores[q, -1])
        if not len(better):
            return
        q, scores = q[better], scores[better]
        ids = np.broadcast_to(self.vector_ids[p], scores.shape)
        scores = np.where(ids == self.query_ids[q][:, None], -np.inf, scores)
        scores, ids = np.hstack([self.scores[q], scores]), np.hstack([self.found[q], ids])
        best = np.lexsort((ids, -scores))[:, :self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and v: floor(256 * x) of each component; rows with null or non-finite ones are left out."""
    whole = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    return vectors.where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {whole}").selectExpr(
        "vec_id", "transform(embedding, x -> cast(floor(256 * cast(x AS double)) AS double)) AS v")


def nearest(vectors: DataFrame, k: int = 5, every: int = 50, query_block: int = 4096, block: int = 16_384) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each vec_id divisible by `every`.

    The score is the inner product of components floor(256 * x), exact while it stays below 2**53. A
    query's own vec_id is no candidate; equal scores go by smaller vec_id; fewer candidates than k are
    all returned. Vectors that are null or hold null or non-finite components take no part, and vectors
    of different lengths don't meet. An empty table gives an empty one.
    """
    usable = usable_vectors(vectors)
    n = vectors.count()
    n_blocks, n_query_blocks = -(-n // block) or 1, -(-n // (every * query_block)) or 1
    keys = ["dims", "query_block", "block"]

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(
            F.size("v").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), "vec_id", "v")

    queries = dealt(usable.where(f"vec_id % {int(every)} = 0"), "query_block", n_query_blocks, "block", n_blocks)
    candidates = dealt(usable, "block", n_blocks, "query_block", n_query_blocks)

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> np.ndarray:
            return np.array(t["v"].combine_chunks().flatten()).reshape(len(t), -1) if len(t) else np.zeros((0, 1))
        ids = ours["vec_id"].to_numpy()
        done = DualTreeSearch(matrix(ours), ids, matrix(theirs), theirs["vec_id"].to_numpy(), k)
        real = np.isfinite(done.scores)
        return pa.table({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": done.found[real],
                         "score": done.scores[real].astype(np.int64)})

    best = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
