"""Hard negatives against a full search, over small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string"


def plain(vectors, labels, every):
    scaled = np.floor(np.array(vectors) * hard_negatives.SCALE).astype(np.int64)
    ids, out = np.arange(len(vectors)), set()
    for anchor in range(0, len(vectors), every):
        scores = scaled @ scaled[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor]
        for p in same[:hard_negatives.POSITIVES]:
            near = [i for i in order if labels[i] != labels[anchor] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(anchor, int(p), k + 1, int(i), int(scores[p]), int(scores[i]))
                    for k, i in enumerate(near[:hard_negatives.NEGATIVES])}
    return out


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_equal_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 10)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(6, 12))[draw.integers(0, 6, 500)] + draw.normal(size=(500, 12)) * spread
    vectors[100:160] = vectors[100]  # many ties, and a cluster larger than a block
    vectors[7] = 0
    labels = np.where(np.arange(500) % 3 == 0, 1, draw.integers(0, 4, 500))
    rows = [(i, v.tolist(), int(n), "clash") for i, (v, n) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1000, None, 1, None), (1010, [math.nan] * 12, 1, None), (1020, [None] * 12, 1, None), (1030, [1.0] * 12, None, None),
           (None, [1.0] * 12, 1, None), (1040, [1.0, 2.0], 1, None), (1050, [], 2, None), rows[5]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == plain(vectors, labels, 5)
    assert len(found) == len({tuple(r) for r in found})


def test_empty_table_and_single_label(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1, "") for i in range(9)], SCHEMA)
    anchors = F.col("vec_id") % 2 == 0
    assert hard_negatives.hard_negatives(table, anchors).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), anchors).count() == 0


def test_walks_stop_once_certified():
    rows = np.concatenate([np.full((600, 2), (100, 0)), np.full((5000, 2), (-100, 1))])
    frame = lambda ids, vectors, label: {"vec_id": ids, "label": [label] * len(ids), "vector": list(vectors)}
    import pandas as pd

    shared = hard_negatives.SharedList(pd.DataFrame(frame(range(5600), rows, 1)))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return np.asarray(super().__getitem__(key))

    shared.vectors = shared.vectors.view(Counted)
    far = hard_negatives.FARTHEST
    members = pd.DataFrame({**frame([9000], [(50, 0)], 1), "lows": [[-far]], "highs": [[far]]})
    found = shared.walk(members, True, 3)
    assert sorted(found["vec_id"]) == [0, 1, 2]
    assert sum(read) < 1100
