"""Hard negatives for contrastive training: near in direction, but of another label.

Scores are inner products. An anchor's positives are the highest-scoring rows of its own
label. A positive's negatives are the highest-scoring rows of other labels whose score is a
given part of the positive's, so that neither easy nor mislabelled ones are taken.

Both are found by maximum-inner-product search with shared lists. Anchors are clustered by
direction. Every shard of rows sorts its rows once for each cluster, by an upper bound of
their score with any of its members: the row's length times the cosine of its angle to the
cluster's centre less the cluster's widest angle. Each member walks that list and stops when
the bound certifies that no later row can enter its result. Results are exact; the clusters,
fitted on at most ``SAMPLE`` anchors, decide only how early walks end.

Components are scaled by ``SCALE`` and rounded down, so scores are whole numbers. They are
exact for scaled components up to some ten million in size. Rows without an id, a label or a
vector, or with a null or non-finite component, take no part. An id that occurs more than
once keeps one of its rows. Ties go to the smaller id. Vectors of different lengths never meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from fundlake.llm.staging import Staging

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Percent of the positive's score that a negative's may have.
LOWEST_PART, HIGHEST_PART = 50, 95
SAMPLE = 8192
CLUSTER_ANCHORS = 64
CLUSTERS = 256
BLOCK_ANCHORS = 4096
SHARD_ROWS = 16384
STEP = 512
NONE = np.iinfo(np.int64).min
FARTHEST = 1 << 46


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Columns vec_id, label, vector (whole numbers) and size of the rows that take part."""
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    scaled = F.transform(values, lambda x: F.floor(x * SCALE))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")))
    once = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row"))
    return once.select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size"))


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster_centres(sample: np.ndarray, clusters: int, turns: int = 8) -> np.ndarray:
    """Mean directions of a sample's clusters, by k-means on the sphere."""
    directions = _directions(sample)
    centres = directions[np.linspace(0, len(directions) - 1, clusters).astype(int)]
    for _ in range(turns):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def with_blocks(anchors: DataFrame) -> tuple[DataFrame, int]:
    """The anchors with ``cluster`` and ``block``, and the number of blocks.

    Blocks hold some ``BLOCK_ANCHORS`` anchors, mostly of neighbouring clusters. A cluster
    with more than that is dealt over several, so one common direction costs no task more.
    """
    total = anchors.count()
    sample = anchors.where(F.rand(0) < 2 * SAMPLE / max(total, 1)).limit(SAMPLE).select("vector", "size").toPandas()
    if sample.empty:
        sample = pd.DataFrame({"vector": [[0.0]], "size": [1]})
    size = int(sample["size"].mode()[0])
    rows = np.stack(sample["vector"][sample["size"] == size]).astype(np.float64)
    centres = cluster_centres(rows, min(len(rows), CLUSTERS, 1 + total // CLUSTER_ANCHORS))

    @F.pandas_udf(IntegerType())
    def nearest(vectors: pd.Series) -> pd.Series:
        found = np.zeros(len(vectors), np.int32)
        same = np.flatnonzero(vectors.map(len).to_numpy() == size)
        if len(same):
            found[same] = (np.stack(vectors.iloc[same]) @ centres.T).argmax(axis=1)
        return pd.Series(found)

    placed = Staging(anchors.sparkSession, "anchors").keep(anchors.withColumn("cluster", nearest("vector")))
    counts = dict(placed.groupBy("cluster").count().collect())
    first, parts, filled, block = [0] * len(centres), [1] * len(centres), 0, 0
    for cluster in range(len(centres)):
        held = counts.get(cluster, 0)
        if filled and filled + held > BLOCK_ANCHORS:
            block, filled = block + 1, 0
        first[cluster], parts[cluster] = block, 1 + held // BLOCK_ANCHORS
        block, filled = block + parts[cluster] - 1, filled + held // parts[cluster]
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    part = F.pmod(F.xxhash64("vec_id"), pick(parts)).cast("int")
    return placed.withColumn("block", pick(first) + part), block + 1


class SharedList:
    """One shard's rows, and for each cluster of anchors their order by upper bound."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = np.stack(rows["vector"]).astype(np.float64)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.directions = _directions(self.vectors)

    def order(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows by their upper bound for members of length one, highest first, and the bounds."""
        directions = _directions(members)
        centre = _directions(directions.sum(axis=0, keepdims=True))[0]
        widest = np.arccos(np.clip(directions @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(self.directions @ centre, -1, 1))
        bounds = self.lengths * np.cos(np.maximum(angles - widest, 0))
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def walk(self, members: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
        """Each member's ``k`` highest-scoring rows within each of its score ranges.

        ``lows`` and ``highs`` hold a member's ranges, both ends included. Scores and row
        numbers share one whole number, so that ties fall to the smaller id.
        """
        queries = np.stack(members["vector"]).astype(np.float64)
        ids, labels = members["vec_id"].to_numpy(np.int64), members["label"].to_numpy(np.int64)
        slots, n = int(members["lows"].map(len).max()), len(self.ids)
        lows, highs = np.full((len(ids), slots), FARTHEST), np.full((len(ids), slots), -FARTHEST)
        for i, (low, high) in enumerate(zip(members["lows"], members["highs"], strict=True)):
            lows[i, :len(low)], highs[i, :len(high)] = low, high
        lengths = np.linalg.norm(queries, axis=1)
        best = np.full((len(ids), slots, k), NONE)
        order, bounds = self.order(queries)
        active = np.arange(len(ids))
        for at in range(0, n, STEP):
            most = np.ceil(lengths[active] * bounds[at] * (1 + 1e-9) + 1e-3)[:, None]
            worst = best[active].min(axis=2)
            settled = (most < lows[active]) | ((worst != NONE) & (worst // n > np.minimum(most, highs[active])))
            active = active[~settled.all(axis=1)]
            if not len(active):
                break
            rows = order[at:at + STEP]
            scores = (queries[active] @ self.vectors[rows].T).astype(np.int64)
            fits = (labels[active, None] == self.labels[rows]) == same_label
            fits &= ids[active, None] != self.ids[rows]
            keys = np.where(fits, scores * n + (n - 1 - rows), NONE)
            for slot in range(slots):
                inside = (scores >= lows[active, slot, None]) & (scores <= highs[active, slot, None])
                known = np.concatenate([best[active, slot], np.where(inside, keys, NONE)], axis=1)
                best[active, slot] = np.partition(known, -k, axis=1)[:, -k:]
        member, slot, place = np.nonzero(best != NONE)
        keys = best[member, slot, place]
        return pd.DataFrame({"anchor_id": ids[member], "slot": slot, "vec_id": self.ids[n - 1 - keys % n], "score": keys // n})


def highest_in_ranges(anchors: DataFrame, rows: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """Per anchor and score range (``slot``) the ``k`` highest-scoring rows: vec_id, score and rank.

    ``anchors`` has vec_id, label, vector, size, cluster, block and the arrays lows and highs.
    """

    def search(members: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if members.empty or shard.empty:
            return pd.DataFrame([], columns=["anchor_id", "slot", "vec_id", "score"])
        shared = SharedList(shard)
        return pd.concat([shared.walk(cluster, same_label, k) for _, cluster in members.groupby("cluster")])

    shards = 1 + rows.count() // SHARD_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("shard", every(shards))
    given = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    keys = ["block", "shard", "size"]
    found = asked.groupBy(keys).cogroup(given.groupBy(keys)).applyInPandas(
        search, "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of every anchor and positive, the highest-scoring first.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` says which rows are anchors.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. A positive with a negative score has no hard negatives.
    """
    rows = Staging(vectors.sparkSession, "negatives").keep(usable_rows(vectors))
    anchors, blocks = with_blocks(rows.where(is_anchor))
    whole = anchors.withColumn("lows", F.array(F.lit(-FARTHEST))).withColumn("highs", F.array(F.lit(FARTHEST)))
    near = highest_in_ranges(whole, rows, blocks, True, positives)
    near = Staging(vectors.sparkSession, "positives").keep(near.select("anchor_id", "vec_id", "score", "rank"))
    score = F.col("score")
    low, high = F.ceil(score * LOWEST_PART / 100), F.floor(score * HIGHEST_PART / 100)
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("ranges"))
    ranged = anchors.join(ranges, "vec_id").select(*anchors.columns, F.col("ranges.low").alias("lows"), F.col("ranges.high").alias("highs"))
    far = highest_in_ranges(ranged, rows, blocks, False, negatives)
    chosen = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("slot"))
    return far.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
