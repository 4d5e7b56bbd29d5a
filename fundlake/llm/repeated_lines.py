"""Removal of line sequences that repeat anywhere in a corpus.

A hash rolls over each document's lines, two at a time. Where it meets a condition a chunk
ends, so the same passage of lines gives the same chunks wherever it stands. Chunks whose
hash occurs more than once are compared byte by byte, and all occurrences but the first, by
doc_id and position, are removed.

A repeated sequence need not begin and end where chunks do. A sequence of two or more lines
occurs elsewhere exactly if each of its pairs of neighbouring lines does, so the pairs of the
chunks that stay are compared as well, by 128 bits of their SHA-256. Neighbouring chunks
share a line, so each pair lies in one chunk. Together this finds every repeated sequence in
full, however short it is. The first occurrence of a line is never part of a later pair, so
every line stays somewhere.

Blank lines are no evidence: pairs reach over them, and they go with the lines around
them.

Only Spark's own functions run here. Rows with the same doc_id and text count as one
document, and keep the same text. A null text stays null, and a single line is no
sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.staging import Staging, read

# One pair of lines in so many ends a chunk, on average.
PAIRS_PER_CHUNK = 4


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairs(written: Column) -> Column:
    """Each line with the next one: their places and their hash."""
    def pair(x: Column, y: Column) -> Column:
        digest = F.unhex(F.substring(F.sha2(F.concat_ws("\n", x["line"], y["line"]), 256), 1, 32))
        return F.struct(x["at"].alias("at"), y["at"].alias("until"), digest.alias("hash"))

    later = F.slice(written, 2, F.greatest(F.size(written) - 1, F.lit(0)))
    return F.zip_with(F.slice(written, 1, F.size(later)), later, pair)


def _chunk_ends(pairs: Column) -> Column:
    """Numbers of pairs after which a chunk ends; the last pair always ends one."""
    ends = lambda pair, i: (i == F.size(pairs) - 1) | (F.pmod(F.xxhash64(pair["hash"]), F.lit(PAIRS_PER_CHUNK)) == 0)
    return F.filter(F.transform(pairs, lambda pair, i: F.when(ends(pair, i), i + 1)), lambda end: end.isNotNull())


def line_chunks(text: Column) -> Column:
    """The chunks of the lines that are not blank: text and pairs of lines of each."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))

    def cut(written: Column, pairs: Column, ends: Column) -> Column:
        def chunk(end: Column, k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(ends[F.greatest(k - 1, F.lit(0))])
            own = F.transform(F.slice(written, start + 1, end - start + 1), lambda x: x["line"])
            return F.struct(F.array_join(own, "\n").alias("chunk"), F.slice(pairs, start + 1, end - start).alias("pairs"))

        return F.transform(ends, chunk)

    return _bind(F.filter(lines, lambda x: x["line"].rlike(r"\S")), lambda written: _bind(
        _pairs(written), lambda pairs: _bind(_chunk_ends(pairs), lambda ends: cut(written, pairs, ends))))


def _later_chunks(chunks: DataFrame, staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Chunks that equal an earlier one (row, at, until), and the pairs of lines of all others."""
    chunks = chunks.withColumn("key", F.xxhash64("chunk"))
    repeated = chunks.groupBy("key").agg((F.count("*") > 1).alias("twice")).where("twice")
    found = staging.keep(chunks.join(repeated, "key", "left").withColumn("chunk", F.when(F.col("twice"), F.col("chunk"))))
    place = F.struct("row", F.col("pairs")[0]["at"].alias("at"))
    twice = found.where("twice").withColumn("place", place)
    first = staging.keep(twice.groupBy("key", "chunk").agg(F.min(F.struct("place", "pairs")).alias("first")))
    later = twice.join(first.select("key", "chunk", F.col("first.place").alias("head")), ["key", "chunk"])
    later = later.where("place != head").select("place.*", F.element_at("pairs", -1)["until"].alias("until"))
    stay = found.where("twice is null").select("row", "pairs").unionByName(first.select("first.place.row", "first.pairs"))
    return later, stay.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document without repeated lines, with ``removed_chunks`` (sequences) and ``removed_lines``."""
    row = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    named = documents.withColumn("__row", row)
    staging = Staging(documents.sparkSession, "lines")
    chunks = named.select(F.col("__row").alias("row"), F.explode(line_chunks(F.col("text"))).alias("c")).select("row", "c.*")
    later, pairs = _later_chunks(chunks, staging)
    repeated = pairs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    candidates = staging.keep(pairs.join(repeated, "hash", "left_semi"))
    first = candidates.groupBy("hash").agg(F.min(F.struct("row", "at")).alias("first"))
    extra = candidates.join(first, "hash").where(F.struct("row", "at") != F.col("first")).select("row", "at", "until")
    once = later.unionByName(extra).distinct()
    places = F.array_distinct(F.flatten(F.collect_list(F.sequence("at", "until"))))
    removals = once.groupBy("row").agg(places.alias("__places"))
    joined = named.join(removals, named["__row"].eqNullSafe(removals["row"]), "left")
    kept = _bind(F.split("text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places")), lambda i: lines[i]))
    text = F.when(F.col("__places").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    starts = F.array_except("__places", F.transform("__places", lambda i: i + 1))
    names = [c for c in documents.columns if c not in ("removed_chunks", "removed_lines")]
    return joined.select(*[text.alias(c) if c == "text" else named[c] for c in names],
                         F.coalesce(F.size(starts), F.lit(0)).alias("removed_chunks"),
                         F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("removed_lines"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without line sequences that an earlier document holds."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
