"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q, at least twice as long as q and at
least ``MIN_WORDS`` long, that no neighbouring word extends. Words q apart are equal in it.

Periods are searched by octave. A text is exploded into overlapping tiles, a few times as
long as an octave's periods, and short texts are one tile for all octaves. Tiles know
nothing of each other: within one, evenly spaced boundaries are compared with the words one
period later, and Z-values (how far the text from the boundary equals the text a period
later, forwards and backwards) give the equal stretch around each boundary. Stretches are
then shuffled by document and period, where those of neighbouring tiles are stitched, and
the smallest period of each run remains.

Words are separated by ASCII white space. A null or blank text has no words and no runs.
Rows that are equal in doc_id and text share their runs; other columns play no part. Work
on a text of n words grows with n log n, also if it repeats one word throughout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlake.llm.staging import Staging
from fundlake.llm.words import word_blocks

MIN_WORDS = 12
# Periods below this share one set of tiles; each octave above it has its own.
SHARED_PERIODS = 1024
TILE_PERIODS = 6
# Periods below this are compared word by word.
SHORT_PERIODS = 8
# Texts beyond this many bytes have their tiles dealt to other tasks.
LONG_TEXT = 1 << 20
SOLVE_WORDS = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def tile_bounds(words: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text: lowest period, period above the highest, first word, word after the last.

    Neighbouring tiles overlap by two of their longest periods, so every stretch that
    equals itself one period later for at least that period is covered by such stretches
    within tiles.
    """
    if words <= TILE_PERIODS * SHARED_PERIODS:
        yield 1, words // 2 + 1, 0, words
        return
    low, high = 1, SHARED_PERIODS
    while low <= words // 2:
        for start in range(0, words, (TILE_PERIODS - 2) * high):
            stop = min(start + TILE_PERIODS * high, words)
            yield low, high, start, stop
            if stop == words:
                break
        low, high = high, 2 * high


def _numbered_words(text: bytes) -> np.ndarray:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.concatenate([np.zeros(0, np.int32), *(
        np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in word_blocks(text))])


TILES = "row string, low long, high long, start long, words binary"
STRETCHES = "row string, period long, start long, stop long"


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"], strict=True):
            words = _numbered_words(text or b"")
            if len(words) >= MIN_WORDS:
                tiles = [(row, low, high, start, words[start:stop].tobytes()) for low, high, start, stop in tile_bounds(len(words))]
                yield pd.DataFrame(tiles, columns=["row", "low", "high", "start", "words"])


class ZValues:
    """How far a sequence equals itself some words later, for many places at a time.

    Stretches are compared by 64-bit polynomial fingerprints in steps that halve.
    """

    def __init__(self, words: np.ndarray):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * BASE
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.values = mixed ^ (mixed >> np.uint64(32))
        self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.values * self.powers[:-1])])

    def four(self) -> np.ndarray:
        """A fingerprint of the four words from each place on; the last three have none."""
        v = self.values
        return v[:-3] + BASE * (v[1:-2] + BASE * (v[2:-1] + BASE * v[3:]))

    def _equal(self, start: np.ndarray, stop: np.ndarray, later: np.ndarray) -> np.ndarray:
        here = (self.sums[stop] - self.sums[start]) * self.powers[later]
        return here == self.sums[stop + later] - self.sums[start + later]

    def around(self, places: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the equal stretch around each place."""
        start, stop, size = places.copy(), places.copy(), len(self.values)
        step = 1 << max(size, 1).bit_length()
        while step := step >> 1:
            end = np.minimum(stop + step, size - later)
            stop = np.where((end == stop + step) & self._equal(stop, end, later), end, stop)
            begin = np.maximum(start - step, 0)
            start = np.where((begin == start - step) & self._equal(begin, start, later), begin, start)
        return start, stop


def _by_end(found: list[np.ndarray], longer_than: int) -> list[tuple[int, int, int]]:
    """End, period and start of the runs that are long enough, the last to end and shortest period last."""
    period, start, stop = np.concatenate(found, axis=1)
    enough = stop + period - start > longer_than
    order = np.lexsort((-period[enough], (stop + period)[enough]))
    return list(zip(*(c[enough][order].tolist() for c in (stop + period, period, start)), strict=True))


def equal_stretches(words: np.ndarray, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods below ``high`` with the stretches that equal themselves one period later.

    Only stretches that make up a run are given, in arrays of period, start and end. Some
    whose period is a multiple of a shorter one remain.
    """
    found = [np.zeros((3, 0), np.int64)]
    for period in range(1, min(high, SHORT_PERIODS, len(words))):
        same = np.diff(np.concatenate([[0], words[:-period] == words[period:], [0]]))
        start, stop = np.flatnonzero(same == 1), np.flatnonzero(same == -1)
        enough = stop - start >= max(period, MIN_WORDS - period)
        found.append(np.stack([np.full(enough.sum(), period), start[enough], stop[enough]]))
    if high > SHORT_PERIODS and len(words) > 2 * SHORT_PERIODS:
        z = ZValues(words)
        four = z.four()
        nothing = next(x for x in map(np.uint64, count()) if not (four == x).any())
        root, reach = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    octave = SHORT_PERIODS
    while octave < high and 2 * octave <= len(words):
        # Inside a stretch of a shorter period, that period's multiples are no runs of their own.
        for end, shorter, first in _by_end(found[1:], octave):
            root[first:end], reach[first:end] = shorter, end
        # A stretch as long as its period holds a boundary with at least four words after it.
        step = octave // 2
        boundaries = four[::step]
        later = np.concatenate([four[octave:], np.full(2 * octave, nothing)])
        later = np.lib.stride_tricks.sliding_window_view(later, octave)[::step][:len(boundaries)]
        place, period = np.nonzero(later == boundaries[:, None])
        place, period = place * step, period + octave
        new = (period % root[place] > 0) | (place + period > reach[place])
        place, period = place[new], period[new]
        start, stop = z.around(place, period)
        found.append(np.unique(np.stack([period, start, stop])[:, stop - start >= period], axis=1))
        octave *= 2
    return tuple(np.concatenate(found, axis=1))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The equal stretches of every tile; small tiles are joined and solved together."""
    for tiles in batches:
        sizes = tiles["words"].str.len() // 4 + 1
        for _, part in tiles.groupby((sizes.cumsum() - sizes) // SOLVE_WORDS, sort=False):
            # A number that occurs nowhere else ends each tile, so no stretch leaves it.
            numbers = [x for i, w in enumerate(part["words"]) for x in (np.frombuffer(w, np.int32), [-2 - i])]
            period, start, stop = equal_stretches(np.concatenate(numbers), int(part["high"].max()))
            ends = np.cumsum(sizes[part.index].to_numpy())
            tile = np.searchsorted(ends, start, side="right")
            row, low, high, first = (part[c].to_numpy()[tile] for c in ("row", "low", "high", "start"))
            shift = first - np.concatenate([[0], ends])[tile]
            own = (low <= period) & (period < high)
            yield pd.DataFrame({"row": row, "period": period, "start": start + shift, "stop": stop + shift})[own]


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that rows share only if they are equal in id and text, nulls included."""
    name = F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit("-"))
    return F.md5(F.concat(name, F.lit("\n"), F.coalesce(text, F.lit(""))).cast("binary"))


def find_runs(documents: DataFrame) -> DataFrame:
    """Every run of every document: row (see ``row_key``), start, length and period, in words."""
    texts = documents.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.col("text").cast("binary").alias("text"))
    size = F.octet_length("text")
    near = texts.where(size <= LONG_TEXT).mapInPandas(_tiles, TILES)
    dealt = texts.where(size > LONG_TEXT).mapInPandas(_tiles, TILES).repartition("row", "low", "start")
    stretches = near.unionByName(dealt).mapInPandas(_solve, STRETCHES)
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)
    stitched = (
        stretches.withColumn("reach", reach)
        .withColumn("part", F.sum(opens).over(order))
        .groupBy("row", "period", "part")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    )
    return stitched.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """Texts without the words from each start up to its stop, joined by single spaces."""
    out = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        edges = np.zeros(max(stop, default=0) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.subtract.at(edges, stop, 1)
        keep = np.cumsum(edges) == 0
        kept: list[bytes] = []
        at = 0
        for words in word_blocks(text or b""):
            known = keep[at:at + len(words)]
            kept += [*compress(words, known), *words[len(known):]]
            at += len(words)
        out.append(b" ".join(kept).decode())
    return pd.Series(out, dtype=object)


def with_runs(documents: DataFrame) -> DataFrame:
    """The documents with ``runs`` and ``collapsed``; columns of these names are replaced.

    ``runs`` lists start, period and length of every run by start and period. ``collapsed``
    is the text without what runs repeat: each keeps its first period. The runs found grow
    with the corpus, so they are joined by shuffle at any size and never broadcast.
    """
    listed = find_runs(documents).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    listed = Staging(documents.sparkSession, "runs").keep(listed.withColumnRenamed("row", "__row"))
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]
    rows = documents.select(*names, row_key(F.col("doc_id"), F.col("text")).alias("__row")).join(listed.hint("merge"), "__row", "left")
    runs = F.coalesce("runs", F.array().cast(listed.schema["runs"].dataType))
    starts = F.transform("runs", lambda r: r["start"] + r["period"])
    stops = F.transform("runs", lambda r: r["start"] + r["length"])
    return rows.withColumn("runs", runs).select(*names, "runs", _without(F.col("text").cast("binary"), starts, stops).alias("collapsed"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and hashes of all runs and of the collapsed text.

    The longest run has the most words; ties go to the smallest start, then period. Its
    exponent is its length in periods, in thousandths. Without a run these are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = with_runs(documents.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
