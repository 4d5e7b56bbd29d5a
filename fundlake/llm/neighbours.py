"""Nearest neighbours by Euclidean distance with a vantage-point tree per shard.

Vectors are dealt into shards by a hash of their id, so a shard's size does not depend
on where vectors lie. A shard's tree splits its vectors at the median distance from a
vantage point. A search skips the far side of a split when the triangle inequality shows
that nothing nearer lies there; ``relax`` above one skips more than that, for speed at
the cost of recall, and one gives exact results.

Queries are a stated set. They are taken in blocks, each block meets each shard once,
and only the ``k`` best candidates of each shard are merged. Vectors that are null, all
zero, or hold a null or non-finite component take no part, nor do rows without an id. A
query meets only vectors of its own length, and never one with its own id.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.staging import read

NEIGHBOURS = 10
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_VECTORS = 128
RELAX = 1.0
QUERY_EVERY = 100


class VantageTree:
    """Vantage-point tree over the rows of a matrix, searched for many queries at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, relax: float = 1.0):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.relax = ids[order], vectors[order], relax
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_VECTORS:
            return rows
        vantage = self.vectors[rows[len(rows) // 2]]
        distances = _distances(vantage[None, :], self.vectors[rows])[0]
        radius = np.median(distances)
        inside = distances <= radius
        if inside.all():  # many vectors at one distance
            return rows
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's ``k`` nearest rows; missing ones have distance infinity."""
        self.query_ids, self.queries = ids, queries
        self.best = np.full((len(ids), k), np.inf)
        self.best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(ids)))
        return self.best_ids, self.best

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for at in range(0, len(node), LEAF_VECTORS):
                self._scan(node[at:at + LEAF_VECTORS], active)
            return
        vantage, radius, inner, outer = node
        gap = _distances(vantage[None, :], self.queries[active])[0] - radius
        for near, far, side in ((inner, outer, gap <= 0), (outer, inner, gap > 0)):
            self._visit(near, active[side])
            reach = self.best[active[side], -1] * (1 + 1e-9) + 1e-12
            self._visit(far, active[side][np.abs(gap[side]) * self.relax <= reach])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        k = self.best.shape[1]
        distances = _distances(self.queries[active], self.vectors[rows])
        distances[self.query_ids[active][:, None] == self.ids[rows][None, :]] = np.inf
        known = np.concatenate([self.best[active], distances], axis=1)
        names = np.concatenate([self.best_ids[active], np.broadcast_to(self.ids[rows], distances.shape)], axis=1)
        order = np.lexsort((names, known), axis=1)[:, :k]
        self.best[active] = np.take_along_axis(known, order, axis=1)
        self.best_ids[active] = np.take_along_axis(names, order, axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two small matrices, from plain differences."""
    out = np.empty((len(a), len(b)))
    for at in range(0, len(a), 64):
        difference = a[at:at + 64, None, :] - b[None, :, :]
        np.sqrt(np.einsum("ijk,ijk->ij", difference, difference), out=out[at:at + 64])
    return out


def _search(k: int, relax: float):
    """A function of one shard's queries and one shard's vectors."""

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or vectors.empty:
            return pd.DataFrame([], columns=columns)
        tree = VantageTree(vectors["vec_id"].to_numpy(np.int64), np.stack(vectors["vector"]).astype(np.float64), relax)
        ids = queries["vec_id"].to_numpy(np.int64)
        found, scores = tree.search(ids, np.stack(queries["vector"]).astype(np.float64), k)
        hit = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, k)[hit.ravel()], "vec_id": found[hit], "score": scores[hit]})

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id, vector (doubles) and size of what can take part.

    An id that occurs more than once keeps the smallest of its vectors.
    """
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(values, lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd & some)
    once = valid.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")).groupBy("vec_id")
    return once.agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, relax: float = RELAX) -> DataFrame:
    """Each query's ``k`` nearest vectors: query_id, rank, vec_id and score, the distance.

    Both sides have the columns vec_id and embedding. Ties go to the smaller vec_id.
    """
    asked, given = usable_vectors(queries), usable_vectors(vectors)
    shards = 1 + given.count() // SHARD_VECTORS
    blocks = 1 + asked.count() // BLOCK_QUERIES
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("block", place(blocks)).withColumn("shard", every(shards))
    given = given.withColumn("shard", place(shards)).withColumn("block", every(blocks))
    keys = ["block", "shard", "size"]
    found = asked.groupBy(keys).cogroup(given.groupBy(keys)).applyInPandas(
        _search(k, relax), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
