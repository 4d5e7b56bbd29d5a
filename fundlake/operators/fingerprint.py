"""Hashes of whole texts whose lines are rows of a table."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each content while its sorted lines pass; a content may reach over many batches."""
    names = ["sha256", "member_sha256", "lines"]
    current = None
    for batch in batches:
        done, start = [], 0
        runs = pc.run_end_encode(batch.column("sha256"))
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if current is None or current[0] != key:
                if current:
                    done.append(current)
                current = [key, sha256(), -1]  # The header is no data line.
            text = batch.column("line").slice(start, end - start).drop_null().to_pylist()
            current[1].update("".join(f"{line}\r\n" for line in text).encode())
            current[2] += end - start
            start = end
        if done:
            yield _rows(done, names)
    if current:
        yield _rows([current], names)


def _rows(contents: list, names: list[str]) -> pa.RecordBatch:
    keys, digests, lines = zip(*contents, strict=True)
    columns = [pa.array(keys, pa.string()), pa.array([d.hexdigest() for d in digests]), pa.array(lines, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names)


def member_fingerprints(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """SHA-256 of each content's text: its header and then its lines, each ended by CRLF.

    ``heads`` has one row (sha256, header) per content; ``lines`` has sha256, line_no and
    line. Spark sorts the lines, on disk where they exceed memory, and a task holds one
    batch of them at a time, so memory does not grow with the size of a file. Null lines
    count but add no text; lines of one number are taken in order of their text.
    """
    own = lines.join(heads.select("sha256"), "sha256", "left_semi")
    rows = heads.select("sha256", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("line_no"), F.col("header").alias("line"))
    rows = rows.unionByName(own.select("sha256", F.lit(1).alias("part"), "line_no", "line"))
    order = rows.repartition("sha256").sortWithinPartitions("sha256", "part", "line_no", "line")
    return order.select("sha256", "line").mapInArrow(_hash_lines, "sha256 string, member_sha256 string, lines long")
