"""Benchmark decontamination with a generalised suffix automaton of the test items.

Items and documents are reduced to the same words: ASCII letters lower-cased, everything
but digits, letters and non-ASCII characters taken as a separator. One automaton holds
every word sequence of the items. Each document streams through it once, which gives at
each word the longest run of item words that ends there. Runs of ``window`` words, or a
whole item that is shorter than that, are overlaps.

The items are the stated query set. They are taken in blocks of ``BLOCK_CHARACTERS``, so
that the automaton in a task stays bounded however many items there are; documents are
never regrouped. Null or empty texts have no words, on either side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.staging import read

WINDOW = 10
BLOCK_CHARACTERS = 8_000_000
DROP_COVERAGE = 0.5
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("bounds", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    """The text's normalised words."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = [(item, words_of(text)) for item, text in items]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: dict[int, set[str]] = {}
        whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in texts:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.step[state][word]
                if i >= window:
                    state = self.shortest(state)
                    self.owners.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        # Short items that end wherever a state's longest run ends.
        self.ends: list[list[tuple[int, str]] | None] = [None] * len(self.step)
        if whole:
            for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
                self.ends[state] = (whole.get(state, []) + (self.ends[self.link[state]] or [])) or None

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = self._state({}, length[last] + 1, 0)
            at = last
            while at != -1 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at == -1:
                return new
            known = step[at][word]
            if length[known] == length[at] + 1:
                link[new] = known
                return new
        else:
            new, at = None, last
        split = self._state(dict(step[known]), length[at] + 1, link[known])
        link[known] = split
        if new is not None:
            link[new] = split
        while at != -1 and step[at].get(word) == known:
            step[at][word] = split
            at = link[at]
        return split if new is None else new

    def _state(self, step: dict[bytes, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def shortest(self, state: int) -> int:
        """The state of the run's last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def overlaps(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Word ranges covered by overlaps, as a flat list of starts and ends, and their items."""
        step, link, length, ends, window = self.step, self.link, self.length, self.ends, self.window
        root = step[0]
        state = run = 0
        bounds: list[int] = []
        found: set[str] = set()
        for i, word in enumerate(words, 1):
            to = step[state].get(word)
            if to is not None:
                state = to
                run += 1
            elif state:
                while state > 0 and word not in step[state]:
                    state = link[state]
                if state > 0 or word in root:
                    run = length[state] + 1
                    state = step[state][word]
                else:
                    run = 0
            if run >= window:
                found |= self.owners[self.shortest(state)]
                _cover(bounds, i - window, i)
            if run and ends[state]:
                for n, item in ends[state]:
                    if n <= run:
                        found.add(item)
                        _cover(bounds, i - n, i)
        return bounds, found


def _cover(bounds: list[int], start: int, end: int) -> None:
    """Add the range start..end, whose end no earlier range exceeds."""
    while bounds and bounds[-2] >= start:
        del bounds[-2:]
    if bounds and bounds[-1] >= start:
        bounds[-1] = end
    else:
        bounds += (start, end)


def _union(a: list[int], b: list[int]) -> list[int]:
    merged: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if merged and merged[-1] >= start:
            merged[-1] = max(merged[-1], end)
        else:
            merged += (start, end)
    return merged


def _matcher(items, window: int):
    """A column function that adds one block of items to the overlaps found so far."""

    @F.pandas_udf(OVERLAP)
    def match(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ItemAutomaton(items.value, window)
        for texts, bounds, names in batches:
            rows = []
            for text, earlier, owners in zip(texts, bounds, names, strict=True):
                words = words_of(text)
                spans, found = automaton.overlaps(words)
                if len(earlier):
                    spans = _union(spans, [int(x) for x in earlier])
                rows.append((len(words), spans, sorted(found.union(owners))))
            yield pd.DataFrame(rows, columns=OVERLAP.names)

    return match


def with_overlap(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                 column: str = "overlap") -> DataFrame:
    """Every document with its overlap with the items' texts; no row is dropped.

    ``n_words`` counts the document's words, ``bounds`` lists starts and ends (exclusive)
    of its overlapping word ranges, ``items`` the ids, as strings, of the items found.
    ``items`` needs the columns item_id and text; an item without an id counts as "".
    """
    sized = items.where(F.length("text") > 0).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    context = documents.sparkSession.sparkContext
    nothing = F.array().cast("array<int>"), F.array().cast("array<string>")
    out = documents
    for block in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else sized
        rows = context.broadcast([tuple(r) for r in part.collect()])
        before = nothing if block == 0 else (F.col(f"{column}.bounds"), F.col(f"{column}.items"))
        out = out.withColumn(column, _matcher(rows, window)(F.col("text"), *before))
    return out


def hit_words(overlap: Column) -> Column:
    """Number of words inside overlapping ranges."""
    signs = F.transform(overlap["bounds"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signs, F.lit(0).cast("long"), lambda total, x: total + x)


@F.pandas_udf(T.StringType())
def without_words(texts: pd.Series, bounds: pd.Series) -> pd.Series:
    """Texts without the characters of the given word ranges."""
    out = []
    for text, ranges in zip(texts, bounds, strict=True):
        if text and len(ranges):
            places = [m.span() for m in _WORD.finditer(text)]
            kept, at = [], 0
            for start, end in zip(ranges[::2], ranges[1::2], strict=True):
                kept.append(text[at:places[start][0]])
                at = places[end - 1][1]
            text = "".join([*kept, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark's test items."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = with_overlap(documents, read(spark, folder, "benchmark"))
    hits = hit_words(F.col("overlap"))
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))


def remove_benchmark_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with overlapping spans cut out of their text.

    A document of which overlaps cover more than ``DROP_COVERAGE`` is dropped; one
    without an overlap stays as it is.
    """
    found = with_overlap(documents, read(spark, folder, "benchmark"), column="__overlap")
    overlap = F.col("__overlap")
    hits = hit_words(overlap)
    kept = found.where(hits <= overlap["n_words"] * DROP_COVERAGE)
    text = F.when(F.size(overlap["bounds"]) > 0, without_words("text", overlap["bounds"])).otherwise(F.col("text"))
    kept = kept.withColumn("text", text)
    if "n_chars" in documents.columns:
        size = F.when(F.size(overlap["bounds"]) > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", size.cast(documents.schema["n_chars"].dataType))
    return kept.select(*documents.columns)
