"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 64-bit key: the upper half hashes the text and the lower half the
row, so equal texts lie side by side and a text with very many copies can still be cut.
Splitters between shards come from counting: each round counts the exact bytes below
candidate keys over all partitions and refines the candidates around the targets, until
every splitter is within tolerance. Only then are the rows exchanged, once.

A splitter that can keep equal texts together within the tolerance does so. A null text
has no bytes; every row counts ``ROW_BYTES`` besides its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.staging import Staging, read

SHARDS = 24
ROW_BYTES = 8
TOLERANCE = 0.03
# A shard is sorted in cells of about this size, eight at least; one splitter each.
CELL_BYTES = 256 * 1024 * 1024
MIN_CELLS = 8
PROBES = 16
GROUP = 1 << 32
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def row_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def order_key(text: Column, *row: Column) -> Column:
    """The sort key: 32 bits of the text's hash, then 32 bits of the row's."""
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(*row, text), 32))


def _histogram(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows between neighbouring probes, counted over all partitions."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            total += np.bincount(at, batch["size"].to_numpy(), len(total))
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pd.DataFrame({"at": used, "size": total[used].astype(np.int64), "rows": rows[used]})

    found = keys.mapInPandas(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows")).toPandas()
    out = np.zeros((2, len(probes) + 1), np.int64)
    out[:, found["at"].to_numpy(np.int64)] = found.iloc[:, 1:].to_numpy(np.int64).T
    return out[0], out[1]


def _candidates(low: int, high: int) -> list[int]:
    """Keys between two bounds; they fall between groups of equal texts as long as some do."""
    width = high - low
    if width > GROUP:
        return [k for i in range(1, PROBES + 1) if low < (k := (low + width * i // (PROBES + 1)) // GROUP * GROUP) < high] or [
            k for k in (high // GROUP * GROUP,) if low < k < high]
    return sorted({k for i in range(1, PROBES + 1) if low < (k := low + width * i // (PROBES + 1)) < high})


def splitters(keys: DataFrame, targets: list[float], tolerance: list[float]) -> list[int]:
    """Keys with about the target number of bytes below them, each within its tolerance.

    A target is missed by more only if a single row is larger than that.
    """
    low, high = [LOWEST] * len(targets), [HIGHEST] * len(targets)
    below, upto = [0.0] * len(targets), [float("inf")] * len(targets)
    probes = sorted({LOWEST + (1 << 64) * i // (PROBES * (len(targets) + 1)) // GROUP * GROUP
                     for i in range(1, PROBES * (len(targets) + 1))})
    while probes:
        sizes, _ = _histogram(keys, np.array(probes, np.int64))
        sums = np.cumsum(sizes)[:-1]
        wanted: set[int] = set()
        for i, target in enumerate(targets):
            at = int(np.searchsorted(sums, target, side="right"))
            if at > 0 and probes[at - 1] > low[i]:
                low[i], below[i] = probes[at - 1], float(sums[at - 1])
            if at < len(probes) and probes[at] < high[i]:
                high[i], upto[i] = probes[at], float(sums[at])
            if min(target - below[i], upto[i] - target) > tolerance[i]:
                wanted.update(_candidates(low[i], high[i]))
        probes = sorted(wanted)
    return [lo if t - b <= u - t else hi for lo, hi, b, u, t in zip(low, high, below, upto, targets, strict=True)]


def with_shards(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS,
                tolerance: float = TOLERANCE) -> DataFrame:
    """Every row with its ``shard`` and its ``slot``, a gapless position in the shard from 0.

    ``key`` orders the rows (see ``order_key``) and ``size`` is what the shards share
    evenly. Existing columns of these two names are replaced.
    """
    staging = Staging(rows.sparkSession, "shards")
    keys = staging.keep(rows.select(key.alias("key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    cells = max(MIN_CELLS, -(-total // (shards * CELL_BYTES)))
    share = total / shards
    edges = splitters(keys, [share * i for i in range(1, shards)], [share * tolerance] * (shards - 1))
    inner = [share * (i + j / cells) for i in range(shards) for j in range(1, cells)]
    cuts = iter(splitters(keys, inner, [share / cells / 4] * len(inner)))
    bounds: list[int] = []
    for low, high in zip([LOWEST, *edges], [*edges, HIGHEST], strict=True):
        bounds += [min(max(next(cuts), low), high) for _ in range(cells - 1)] + [high]
    places = np.array(bounds[:-1], np.int64)
    _, counts = _histogram(keys, places)
    starts = np.concatenate([np.cumsum(c) - c for c in counts.reshape(shards, cells)])
    staging.drop(keys)

    @F.pandas_udf("struct<cell: int, start: long>")
    def place(values: pd.Series) -> pd.DataFrame:
        cell = np.searchsorted(places, values.to_numpy(), side="right")
        return pd.DataFrame({"cell": cell.astype(np.int32), "start": starts[cell]})

    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.withColumn("__key", key).select(*names, "__key").withColumn("__place", place("__key"))
    order = Window.partitionBy("__place.cell").orderBy("__key")
    slot = F.col("__place.start") + F.row_number().over(order) - 1
    shard = (F.col("__place.cell") / cells).cast("int")
    return placed.select(*names, shard.alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, by the law of near-equal bytes."""
    documents = read(spark, folder, "documents")
    text = F.col("text")
    slim = documents.select("doc_id", row_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                            order_key(text, F.col("doc_id")).alias("key"))
    placed = with_shards(slim, F.col("key"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot."""
    text = F.col("text")
    return with_shards(documents, order_key(text, F.col("doc_id")), row_bytes(text))
