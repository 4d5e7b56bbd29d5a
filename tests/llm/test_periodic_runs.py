"""Periodic runs against a plain search of every period, over made-up words."""

import random

import numpy as np
import pytest

from fundlake.llm import periodic_runs


def plain_runs(words):
    """Every run as (start, period, length)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(periodic_runs.MIN_WORDS, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture
def texts(prose):
    draw = random.Random(4)
    few = [" ".join(draw.choices("ab", k=draw.randint(10, 90))) for _ in range(60)]
    planted = []
    for period in (1, 2, 5, 7, 8, 9, 15, 16, 17, 40, 90):
        passage = prose(period).split()
        planted.append(f"{prose(13)} {' '.join(passage * 3 + passage[:period // 2])}\n\t{prose(20)}")
    nested = " ".join(["a a a a a a a b"] * 9)
    return [*few, *planted, nested, "a " * 300, "same words again " * 2, " x  " * 12, "", "  \n", None]


def test_runs_equal_a_plain_search(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, texts[3], "no id"), (None, None, None)]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    given = {**dict(enumerate(texts)), None: texts[3]}
    for row in found:
        text = given[row.doc_id] if row.text is not None else ""
        words = [w.decode() for w in text.encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_tiles_of_a_long_text_are_stitched(spark, prose, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SHARED_PERIODS", 16)
    monkeypatch.setattr(periodic_runs, "LONG_TEXT", 2000)
    passage = prose(130)
    text = f"{prose(301)} {' '.join([passage] * 5)} {'x y ' * 200} {prose(77)}"
    # Tiles are cut here, with the small sizes; workers only solve them.
    words = periodic_runs._numbered_words(text.encode())
    bounds = list(periodic_runs.tile_bounds(len(words)))
    assert len(bounds) > 20
    covered = {}
    for low, high, start, stop in bounds:
        for period, a, b in zip(*periodic_runs.equal_stretches(words[start:stop], high), strict=True):
            if low <= period < high:
                covered.setdefault(int(period), set()).update(range(a + start, b + start))
    for start, period, length in plain_runs(words.tolist()):
        assert covered[period] >= set(range(start, start + length - period))


def test_digests_of_empty_and_long_texts(spark):
    rows = [(1, None), (2, "word " * 400_000), (3, "nothing repeats here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_digests(documents).collect()}
    assert (found[1].n_runs, found[1].start, found[1].exponent_milli) == (0, None, None)
    assert (found[2].n_runs, found[2].start, found[2].length, found[2].period) == (1, 0, 400_000, 1)
    assert found[2].exponent_milli == 400_000_000
    assert found[3].n_runs == 0
    assert periodic_runs.run_digests(documents.limit(0)).count() == 0


def test_equal_neighbouring_texts_stay_apart():
    part = np.arange(20, dtype=np.int64)
    joined = np.concatenate([part, [-2], part, [-3]])
    period, _, _ = periodic_runs.equal_stretches(joined, 40)
    assert len(period) == 0
