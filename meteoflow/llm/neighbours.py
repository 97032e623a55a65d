"""Approximate nearest neighbours by collision counting.

Every block of vectors is projected onto a few random lines, and each line keeps its own sorted
array. A query opens a window around its own place on every line; a vector collides once for each
window it lies in. Widening the windows stands in for hashing again with a larger radius. As soon
as enough vectors collide on most lines, those vectors are compared exactly.

Inner products become distances by one more coordinate, which brings all vectors of a block to
the same length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.session import read_table

LINES = 64
AGREE = 0.7  # share of lines on which a vector must collide to be compared
WIDEN = 1.15
BLOCK = 16384


class CollisionIndex:
    """Sorted projections of a block of vectors, for searches by largest inner product."""

    def __init__(self, vectors: np.ndarray, least: int, seed: int = 3):
        self.vectors, self.least = vectors, least
        square = (vectors**2).sum(axis=1)
        self.length = float(np.sqrt(square.max()))
        level = np.c_[vectors, np.sqrt(np.maximum(square.max() - square, 0))]
        self.lines = np.random.default_rng(seed).standard_normal((level.shape[1], LINES))
        places = level @ self.lines
        order = np.argsort(places.T, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places.T, order, axis=1)
        # Each vector's place in the sorted arrays tells by one comparison whether a window holds it.
        self.rank = np.empty(order.shape, np.uint16 if len(vectors) <= 1 << 16 else np.uint32)
        np.put_along_axis(self.rank, order, np.arange(len(vectors), dtype=self.rank.dtype)[None, :], axis=1)
        # Windows start a little below the radius that vectors of the block itself need.
        self.reach = float(np.std(places, axis=0).mean()) / 8 or 1.0
        if len(vectors) > least:
            self.reach = 0.9 * float(np.median([self._collide(v)[1] for v in vectors[:: max(1, len(vectors) // 16)]]))

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Vectors that collide often enough, at the first radius where there are enough of them."""
        return self._collide(query)[0] if len(self.vectors) > self.least else np.arange(len(self.vectors))

    def _collide(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        places = query * (self.length / max(float(np.linalg.norm(query)), 1e-300)) @ self.lines[:-1]
        reach = self.reach
        while True:
            spans = np.array([line.searchsorted((p - reach, p + reach)) for line, p in zip(self.sorted, places, strict=True)])
            low, wide = spans[:, :1].astype(self.rank.dtype), np.diff(spans, axis=1).astype(self.rank.dtype)
            hits = np.add.reduce((self.rank - low < wide).view(np.uint8), axis=0, dtype=np.uint8)  # ranks below the window wrap around
            found = np.flatnonzero(hits >= AGREE * LINES)
            if len(found) >= self.least:
                return found, reach
            reach *= WIDEN


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> pd.DataFrame:
    """The best ``k`` of a block for each query, from at least ``share`` of its vectors."""
    index, found = CollisionIndex(vectors, max(2 * k, int(share * len(ids)))), []
    for query_id, query in zip(query_ids, queries, strict=True):
        near = index.candidates(query)
        near = near[ids[near] != query_id]
        scores = vectors[near] @ query
        if len(near) > k:  # keeps every tie with the last place
            best = scores >= np.partition(scores, -k)[-k]
            near, scores = near[best], scores[best]
        best = np.lexsort([ids[near], -scores])[:k]
        found.append((ids[near[best]], scores[best]))
    sizes = [len(f[0]) for f in found]
    return pd.DataFrame({"query_id": np.repeat(query_ids, sizes), "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, share: float = 0.2) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is an SQL condition that picks the
    queries. Every block of vectors meets every block of queries in a task of its own. Vectors that
    are null, zero or not finite throughout take no part, nor does a row without an id; vectors only
    meet others of their own length. Equal rows count once, and equal scores go by the smaller id.
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable & F.col("vec_id").isNotNull()).distinct()
    rows = rows.withColumn("width", F.size("embedding"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if(F.expr(is_query)).alias("q")).first()
    blocks, query_blocks = max(1, -(-counts["n"] // BLOCK)), max(1, -(-counts["q"] // BLOCK))

    def spread(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["width", "block", "query_block"]
    data = spread(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    queries = spread(rows.where(is_query), "query_block", query_blocks, "block", blocks).groupBy(*keys)

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(some["vec_id"].to_numpy(), np.stack(some["embedding"]), asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k, share)

    found = data.cogroup(queries).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), is_query="vec_id % 20 = 0")
