"""Exact top-k search by inner product with M-trees.

Vectors are rounded to integers and split into trees of bounded size. A tree's
pages hold a pivot, a covering radius and the distance of every entry to the
pivot. A query visits pages best first; the triangle inequality over the stored
distances rules out pages and entries before anything is computed for them.

The inner product is no metric. One more coordinate that gives all vectors of a
tree the same length makes it one: the nearest vector then has the highest
product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.session import read_table

#: Vectors in a tree and queries in a block; a task holds one of each. They bound memory, not the result.
TREE_ROWS, BLOCK_ROWS = 2048, 1024
PAGE_ROWS, FANOUT = 256, 8
SCALE = 64


@dataclass
class Page:
    """Entries by row number, their distances to the page's pivot and, above the leaves, their pages and radii."""

    rows: np.ndarray
    to_pivot: np.ndarray
    radii: np.ndarray | None = None
    pages: list[int] | None = None


class MTree:
    """An M-tree over integer vectors; equal scores are ranked by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be in a result that leaves out the query itself.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        ids, vectors = ids[rank <= k], vectors[rank <= k]
        order = np.argsort(ids)
        self.ids, vectors = ids[order], vectors[order]
        self.vectors = vectors
        self.k, plain = k, vectors.astype(np.float64)
        norms = (plain ** 2).sum(axis=1)
        self.longest = norms.max(initial=0)
        self.points = np.column_stack([plain, np.sqrt(self.longest - norms)])
        self.pages: list[Page] = []
        self._page(np.arange(len(self.ids)), 0)

    def _distance(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[pivot]) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, pivot: int) -> int:
        number = len(self.pages)
        self.pages.append(Page(rows, self._distance(rows, pivot)))
        if len(rows) > PAGE_ROWS:
            pivots = rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]
            nearest = np.argmin([self._distance(rows, p) for p in pivots], axis=0)
            if np.bincount(nearest).max() == len(rows):
                nearest = np.arange(len(rows)) * FANOUT // len(rows)
            parts = [(p, rows[nearest == k]) for k, p in enumerate(pivots) if (nearest == k).any()]
            own = np.array([p for p, _ in parts])
            self.pages[number] = Page(own, self._distance(own, pivot), np.array([self._distance(r, p).max() for p, r in parts]),
                                      [self._page(r, p) for p, r in parts])
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of each query's k best vectors other than its own.

        Each query goes to its most promising page next; queries that want the
        same page read it together.
        """
        n = len(self.ids)
        # Floating-point sums of whole numbers are exact up to here; beyond, Python's own numbers are.
        products = float(np.abs(queries.astype(np.float64)).max(initial=0)) * float(np.abs(self.vectors.astype(np.float64)).max(initial=0))
        kind = np.float64 if products * queries.shape[1] * n < 2.0 ** 52 else object
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        own = (queries.astype(np.float64) ** 2).sum(axis=1) + self.longest
        slack = 1e-6 * (1 + np.sqrt(own))  # for rounding; reading more than needed does no harm
        distance = lambda scores, rows: np.sqrt(np.maximum(own[rows, None] - 2.0 * scores.astype(np.float64), 0))
        bound, to_pivot = (np.full((len(queries), len(self.pages)), np.inf) for _ in range(2))
        bound[:, 0], to_pivot[:, :1] = 0, distance(queries @ vectors[:1].T, np.arange(len(queries)))
        # A result's key ranks by score, then by smaller id; the lowest keys stand for no result.
        none = -(int(np.abs(queries.astype(object)).max(initial=0)) * int(np.abs(self.vectors.astype(object)).max(initial=0)) * queries.shape[1] + 1) * n - n
        best, reach = np.full((len(queries), self.k), none, kind), np.full(len(queries), np.inf)
        while True:
            wanted = np.argmin(bound, axis=1)
            active = np.flatnonzero((bound[np.arange(len(queries)), wanted] <= reach) & np.isfinite(bound[np.arange(len(queries)), wanted]))
            if not len(active):
                break
            for number in np.unique(wanted[active]):
                page, asking = self.pages[number], active[wanted[active] == number]
                # An entry is at least this far from a query, by its stored distance to the pivot.
                least = np.abs(to_pivot[asking, number, None] - page.to_pivot) - (0 if page.radii is None else page.radii)
                near = np.flatnonzero((least <= reach[asking, None]).any(axis=0))
                scores = queries[asking] @ vectors[page.rows[near]].T
                if page.pages is not None:
                    children, away = np.array(page.pages)[near], distance(scores, asking)
                    to_pivot[np.ix_(asking, children)] = away
                    bound[np.ix_(asking, children)] = np.maximum(bound[asking, number, None], away - page.radii[near])
                else:
                    keys = np.where(self.ids[page.rows[near]] == query_ids[asking, None], none, scores * n + (n - 1 - page.rows[near]))
                    keys = np.concatenate([best[asking], keys], axis=1)
                    best[asking] = np.partition(keys, keys.shape[1] - self.k, axis=1)[:, -self.k:]
                    last = best[asking].min(axis=1)
                    reach[asking] = np.where(last == none, np.inf, distance((last // n)[:, None], asking)[:, 0] + slack[asking])
                bound[asking, number] = np.inf
        query, place = np.nonzero(best != none)
        keys = best[query, place]
        return query_ids[query], self.ids[(n - 1 - keys % n).astype(np.int64)], np.clip(keys // n, -2 ** 63, 2 ** 63 - 1)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and an integer array ``vector``. A query is
    compared with the vectors of its own length; rows with a null in either
    column take no part. An id that repeats counts
    once, with its smallest vector. Equal scores are ranked by smaller id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors = vectors.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries")).first()
    trees, blocks = -(-sizes["n"] // TREE_ROWS) or 1, -(-sizes["queries"] // BLOCK_ROWS) or 1
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("length", F.size("vector"))
    entries = vectors.withColumn("tree", part(trees, 1)).withColumn("block", every(blocks))
    queries = vectors.filter(is_query).withColumn("block", part(blocks, 2)).withColumn("tree", every(trees))

    def searched(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = MTree(own["vec_id"].to_numpy(), np.stack(own["vector"].to_numpy()), k)
        query_ids, ids, scores = tree.search(asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_numpy()))
        return pd.DataFrame({"query_id": query_ids, "vec_id": ids, "score": scores.astype(np.int64)})

    found = (queries.groupBy("length", "tree", "block").cogroup(entries.groupBy("length", "tree", "block"))
             .applyInPandas(searched, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
