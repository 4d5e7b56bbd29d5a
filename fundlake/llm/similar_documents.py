"""Jaccard join of documents on word shingles, by chosen paths.

Every distinct text is reduced to ``HASHES`` minimum hashes of its five-word shingles. A
path picks coordinates of these at random and splits the texts by their values. Buckets
of a few texts are compared in full; larger ones are split again along longer paths.
Similar texts stay together with a probability that a single run leaves too low, so
``RUNS`` runs with other paths raise the recall. A bucket that hardly shrinks when it is
split consists of near copies; its texts are candidates without more splitting.

This gives groups of candidates. Inside each group the exact Jaccard similarity of all
texts decides, in blocks when the group is large, so that no task holds a whole group and
no pair is ever a row: a block returns counts and one link per text.

Texts are identified by a 128-bit hash, and copies of one text count as links too. A text
without words is similar only to its own copies; null texts are similar to nothing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.components import components
from fundlake.llm.shingles import shingles, slices, word_hashes
from fundlake.llm.staging import Staging, read

SIMILARITY = 0.8
HASHES = 64
RUNS = 12
# Texts of a bucket that are compared in full; longer paths split larger buckets.
BUCKET_TEXTS = 256
MAX_PATH = 4
# A bucket that keeps this share of its texts after a further step holds near copies.
DENSE = 0.8
# Share of equal minimum hashes that makes two texts of a bucket candidates. At the
# wanted similarity fewer are equal about once in a hundred thousand pairs.
CANDIDATE = 0.55
BLOCK_TEXTS = 256


def minimum_hashes(hashes: np.ndarray, rows: np.ndarray, count: int = HASHES) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have shingles, and ``count`` minimum hashes of each."""
    owners, starts = np.unique(rows, return_index=True)
    out = np.empty((len(owners), count), np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(11).integers(1 << 31, 1 << 32, (count, 2), dtype=np.uint32) | 1
    for i, (a, b) in enumerate(factors):
        out[:, i] = np.minimum.reduceat(values * a + b, starts) if len(owners) else 0
    return owners, out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("id"), batch.column("text")
        for first, last, data, bounds in slices(texts):
            rows, mins = minimum_hashes(*shingles(*word_hashes(data, bounds)))
            flat = dict(zip(rows.tolist(), mins, strict=True))
            sketches = pa.array([flat[i].tobytes() if i in flat else None for i in range(last - first)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), sketches], ["id", "mins"])


def _chosen(path: Column, i: Column) -> Column:
    """True if a path goes on along coordinate ``i``."""
    return F.pmod(F.xxhash64(path, i), F.lit(1 << 20)) < int((1 << 20) / (SIMILARITY * HASHES))


def _step(path: Column, i: Column, mins: Column) -> Column:
    return F.xxhash64(path, i, F.substring(mins, i * 4 + 1, F.lit(4)))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link per text to the smallest candidate text that its bucket connects it with.

    Rows come in order of their path. The last bucket of a batch waits for its next rows.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        paths = table.column("path").to_numpy()
        earlier = np.flatnonzero(paths != paths[-1]) if len(paths) else paths
        last = int(earlier[-1]) + 1 if len(earlier) else 0
        rest = table.slice(last)
        yield from _compare(table.slice(0, last))
    if rest is not None:
        yield from _compare(rest)


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(table) < 2:
        return
    table = table.combine_chunks()
    paths = table.column("path").to_numpy()
    mins = np.frombuffer(b"".join(table.column("mins").to_pylist()), np.uint32).reshape(len(table), -1)
    label = np.arange(len(table))
    left, right = [], []
    for lag in range(1, BUCKET_TEXTS):
        at = np.flatnonzero(paths[lag:] == paths[:-lag])
        if not len(at):
            break
        for part in np.array_split(at, 1 + len(at) // 50_000):
            near = part[(mins[part] == mins[part + lag]).mean(1) >= CANDIDATE]
            left.append(near)
            right.append(near + lag)
    label = _labels(label, np.concatenate(left or [label[:0]]), np.concatenate(right or [label[:0]]))
    linked = np.flatnonzero(label != np.arange(len(label)))
    ids = table.column("id").combine_chunks()
    yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(label[linked]))], ["a", "b"])


def _labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each position is connected with."""
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def candidate_links(texts: DataFrame, staging: Staging) -> DataFrame:
    """Links a, b that connect all likely similar texts; ``texts`` has the columns id and mins."""
    draw = random.Random(5)
    chosen = [(run, i) for run in range(RUNS) for i in range(HASHES) if draw.random() < 1 / (SIMILARITY * HASHES)]
    first = F.explode(F.array(*[F.struct(F.lit(run).cast("long").alias("path"), F.lit(i).alias("i")) for run, i in chosen]))
    steps = texts.select("id", "mins", first.alias("s")).select(
        "id", _step(F.col("s.path"), F.col("s.i"), F.col("mins")).alias("path"), F.lit(None).cast("long").alias("before"))
    links = None
    for length in range(1, MAX_PATH + 1):
        sizes = steps.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
        members = staging.keep(steps.join(sizes, "path"))
        small = members.where(F.col("n") <= BUCKET_TEXTS).select("id", "path").join(texts.select("id", "mins"), "id")
        found = small.repartition("path").sortWithinPartitions("path").mapInArrow(_alike, "a binary, b binary")
        dense = F.coalesce(F.col("n") >= DENSE * F.col("before"), F.lit(False)) | F.lit(length == MAX_PATH)
        near = members.where((F.col("n") > BUCKET_TEXTS) & dense).select(F.col("id").alias("a"), F.col("least").alias("b"))
        found = found.unionByName(near)
        large = members.where((F.col("n") > BUCKET_TEXTS) & ~dense)
        links = found if links is None else links.unionByName(found)
        if length == MAX_PATH or large.isEmpty():
            return links
        onward = F.filter(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: _chosen(F.col("path"), i))
        wide = large.select("id", "path", "n", F.explode(onward).alias("i")).join(texts.select("id", "mins"), "id")
        steps = wide.select("id", _step(F.col("path"), F.col("i"), F.col("mins")).alias("path"), F.col("n").alias("before"))
    return links


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of rows that follow each other with the same key."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        table = pa.Table.from_batches([batch])
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(place, minlength=len(values))
    columns = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = counts[place] > 1
    owner, column = owner[common], columns[place[common]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        out += held @ held.T
    return out


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside each block: their number and one linked text for every text."""
    for group in _groups(batches, "block"):
        sets = []
        for _, _, data, bounds in slices(group.column("text").chunk(0)):
            hashes, rows = shingles(*word_hashes(data, bounds))
            sets += [np.unique(hashes[a:b]) for a, b in zip(
                np.searchsorted(rows, range(len(bounds) - 1)), np.searchsorted(rows, range(1, len(bounds))), strict=True)]
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = shared_counts(sets).astype(np.float64)
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        side = group.column("side").to_numpy()
        if side.min() != side.max():  # texts of one side meet in a block of their own
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        links = linked @ group.column("copies").to_numpy()
        a, b = np.nonzero(linked)
        label = _labels(np.arange(len(sets)), a, b)
        ids = group.column("id").chunk(0)
        yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(label)), group.column("parts").chunk(0), pa.array(links, pa.int64())],
                                         ["id", "root", "parts", "links"])


def similar_texts(documents: DataFrame, staging: Staging) -> DataFrame:
    """Columns id, root and links of every text that is similar to another document's.

    ``documents`` has the columns id, which identifies the text, and text.
    """
    drawn = documents.mapInArrow(_sketches, "id binary, mins binary")
    texts = staging.keep(drawn.groupBy("id").agg(F.first("mins").alias("mins"), F.count("*").alias("copies")))
    groups = staging.keep(components(candidate_links(texts.where(F.col("mins").isNotNull()), staging), staging))
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts"))
    members = groups.join(sizes, "root").join(texts.select("id", "copies"), F.col("node") == F.col("id")).select(
        "id", F.col("root").alias("group"), "parts", "copies", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("side"))
    once = members.join(documents, "id").dropDuplicates(["id"])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = once.withColumn("other", other).withColumn(
        "block", F.xxhash64("group", F.least("side", "other"), F.greatest("side", "other")))
    checked = placed.select("block", "id", "side", "parts", "copies", "text").repartition("block").sortWithinPartitions("block")
    found = staging.keep(checked.mapInArrow(_verify, "id binary, root binary, parts int, links long"))
    # A group in one block is finished; those in several blocks are joined over all of them.
    whole = found.where("parts = 1").select("id", "root", "links")
    wide = found.where("parts > 1")
    if not wide.isEmpty():
        roots = components(wide.select(F.col("id").alias("a"), F.col("root").alias("b")), staging)
        sums = wide.groupBy("id").agg(F.sum("links").alias("links"))
        joined = sums.join(roots, F.col("id") == F.col("node"), "left")
        whole = whole.unionByName(joined.select("id", F.coalesce("root", "id").alias("root"), "links"))
    all_links = texts.select("id", "copies").join(whole, "id", "left").select(
        "id", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return all_links.where("links > 0")


def text_id(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def with_classes(documents: DataFrame) -> DataFrame:
    """Every document with ``class``, equal for linked texts, and ``links``.

    Links count the other documents whose text is at least ``SIMILARITY`` alike. The class
    is the id of the text that stands for it; a null text has a null class and no links.
    """
    staging = Staging(documents.sparkSession, "similar")
    named = documents.withColumn("__id", text_id(F.col("text")))
    found = similar_texts(named.where(F.col("text").isNotNull()).select(F.col("__id").alias("id"), "text"), staging)
    known = staging.keep(found.select(F.col("id").alias("__id"), F.col("root").alias("__root"), F.col("links").alias("__links")))
    joined = named.join(known, "__id", "left")
    names = [c for c in documents.columns if c not in ("class", "links")]
    return joined.select(*names, F.coalesce("__root", "__id").alias("class"), F.coalesce("__links", F.lit(0)).cast("long").alias("links"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document; a class is named by its smallest doc_id."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = Staging(spark, "classes").keep(with_classes(documents).drop("text"))
    shared = found.where("links > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("class_size"))
    return found.join(shared, "class", "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"), "links")


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar documents, and all others.

    The one with the smallest doc_id stays. Classes are settled on ids alone, and whole
    rows move once. Of rows that are equal in every column, one stays. Rows without a text all stay.
    """
    # Each value with its length before it, so that different rows never look alike.
    values = [F.col(f"`{c}`").cast("string") for c in documents.columns]
    marked = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    row = F.unhex(F.md5(F.concat(*marked).cast("binary")))
    named = documents.where(F.col("text").isNotNull()).withColumn("__row", row)
    found = Staging(spark, "classes").keep(with_classes(named.select("doc_id", "text", "__row")).drop("text"))
    order = Window.partitionBy("class").orderBy(F.col("doc_id").asc_nulls_last(), "__row")
    first = found.where("links > 0").withColumn("rank", F.row_number().over(order)).where("rank = 1")
    chosen = found.where("links = 0").select("__row").unionByName(first.select("__row"))
    kept = named.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
    return kept.unionByName(documents.where(F.col("text").isNull()))
