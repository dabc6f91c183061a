"""Exact top-k search by inner product with cover trees.

Queries meet all rows in blocks.  Each block indexes its queries and its data together in one cover tree: the
children of a node lie more than half its radius apart and cover everything in between.  The search walks pairs
of nodes, the queries of one against the data of the other, most promising first.  Centres and covering radii
bound every product of a pair from above, so a pair goes as soon as its bound is below the worst kth score among
the node's queries.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 256  # points that a node compares directly
MOST_CHILDREN = 64  # points that lie too far apart for so many children share a node
COMPARED = 1024  # vectors of either kind that a leaf multiplies at once
BLOCK_ROWS, BLOCK_QUERIES = 1 << 18, 1 << 16  # memory bounds of a block
TINY = 1e-6  # for rounding in bounds; scores are integers


@dataclass
class Node:
    """Points around a centre: which are queries and which data, and how far each kind reaches."""
    centre: np.ndarray
    queries: np.ndarray
    data: np.ndarray
    query_radius: float
    data_radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, n_queries: int) -> Node:
    """A cover tree over ``points``, the first ``n_queries`` of them queries."""
    def node(members: np.ndarray, centre: int) -> tuple[Node, np.ndarray]:
        far = np.linalg.norm(points[members] - points[centre], axis=1)
        asks = members < n_queries
        return Node(points[centre], members[asks], members[~asks] - n_queries,
                    float(far[asks].max(initial=0)), float(far[~asks].max(initial=0))), far

    root, far = node(np.arange(len(points)), 0)
    todo = [(root, np.arange(len(points)), far)]
    while todo:
        parent, rest, far = todo.pop()
        radius = far.max(initial=0)
        if len(rest) <= LEAF or radius == 0:
            continue
        distance = far
        while len(rest) and len(parent.children) < MOST_CHILDREN:
            centre = rest[0] if parent.children else rest[np.argmin(distance)]
            near = np.linalg.norm(points[rest] - points[centre], axis=1) <= radius / 2
            child, reach = node(rest[near], centre)
            parent.children.append(child)
            todo.append((child, rest[near], reach))
            rest = rest[~near]
        if len(rest):
            parent.children.append(node(rest, rest[0])[0])
    return root


class Best:
    """The k best data vectors of every query so far; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), -1, np.int64)

    def compare(self, asking: np.ndarray, offered: np.ndarray) -> None:
        for start in range(0, len(offered), COMPARED):
            part = offered[start:start + COMPARED]
            scores = self.queries[asking] @ self.data[part].T
            hits = (scores >= self.scores[asking, -1:]) & (self.query_ids[asking][:, None] != self.data_ids[part])
            row, column = np.nonzero(hits)
            if not len(row):
                continue
            changed = np.unique(row)
            old = asking[changed]
            row = np.concatenate([row, np.repeat(changed, self.k)])
            score = np.concatenate([scores[hits], self.scores[old].ravel()])
            ids = np.concatenate([self.data_ids[part][column], self.ids[old].ravel()])
            order = np.lexsort((ids, -score, row))
            row = row[order]
            first = np.searchsorted(row, changed)
            take = order[first[:, None] + np.arange(self.k)]
            self.scores[old], self.ids[old] = score[take], ids[take]


def search(best: Best) -> None:
    """Fill ``best`` by a walk over pairs of nodes."""
    root = cover_tree(np.concatenate([best.queries, best.data]), len(best.queries))
    number = count()

    def bound(a: Node, b: Node) -> float:
        na, nb = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        most = a.centre @ b.centre + a.query_radius * nb + b.data_radius * na + a.query_radius * b.data_radius
        return float(most) * (1 + 1e-12) + TINY

    heap = [(-math.inf, next(number), root, root)]
    while heap:
        most, _, a, b = heapq.heappop(heap)
        if -most < best.scores[a.queries, -1].min():
            continue
        if not a.children and not b.children:
            for start in range(0, len(a.queries), COMPARED):
                best.compare(a.queries[start:start + COMPARED], b.data)
            continue
        for x in a.children or [a]:
            for y in b.children or [b]:
                if len(x.queries) and len(y.data):
                    heapq.heappush(heap, (-bound(x, y), next(number), x, y))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _block(k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if len(queries) and len(data):
            width = max(queries["vector"].map(len).max(), data["vector"].map(len).max())
            ids = queries["vec_id"].to_numpy()
            best = Best(_matrix(queries["vector"], width), ids, _matrix(data["vector"], width), data["vec_id"].to_numpy(), k)
            search(best)
            row, rank = np.nonzero(np.isfinite(best.scores))
            out = pd.DataFrame({"query_id": ids[row], "vec_id": best.ids[row, rank], "score": best.scores[row, rank].astype("int64")})
        return out
    return run


def nearest(data: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner products for every query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``data`` holds vec_id and embedding; ``is_query`` marks the queries among its rows.  Components are taken as
    floor(scale * x), so that scores are whole numbers, exact up to 2^53.  Ties go to the smaller vec_id, and no row is
    its own neighbour.  Vectors that are null or hold a null, infinite or NaN component take no part, nor do rows without
    an id; shorter vectors count as filled up with zeros.  Of repeated query rows one is asked; other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = data.withColumn("is_query", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & finite)
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    # pieces of the data grow with the square root of its rows: so do the copies of the queries, and the rows of a piece
    pieces = max(math.ceil(math.sqrt(n_rows) / 32), math.ceil(n_rows / BLOCK_ROWS), 1)
    groups = max(math.ceil(n_queries / BLOCK_QUERIES), 1)

    def share(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    rows = rows.select("vec_id", whole.alias("vector"), "is_query")
    offered = rows.select("vec_id", "vector", share(pieces).alias("piece"), every(groups).alias("part"))
    asked = (rows.where("is_query").dropDuplicates(["vec_id"])
             .select("vec_id", "vector", share(groups).alias("part"), every(pieces).alias("piece")))
    found = (asked.groupBy("piece", "part").cogroup(offered.groupBy("piece", "part"))
             .applyInPandas(_block(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of every fiftieth row of ``embeddings``."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
