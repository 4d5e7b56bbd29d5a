import datetime as dt

from fundlake.operators import replay

COLS = ["url", "fetched_at", "fetch_id", "etag", "sha256", "valid", "short_read"]


def run(spark, rows, force=False):
    df = spark.createDataFrame(rows, COLS)
    return [r["outcome"] for r in replay.replay(df, force).orderBy("fetched_at", "fetch_id").collect()]


def t(h):
    return dt.datetime(2024, 1, 1, h)


def test_same_etag_is_unchanged_and_same_hash_is_republished(spark):
    rows = [("u", t(1), 1, "e1", "A", True, False), ("u", t(2), 2, "e1", "A", True, False),
            ("u", t(3), 3, "e2", "A", True, False), ("u", t(4), 4, "e3", "B", True, False)]
    assert run(spark, rows) == ["ingested", "unchanged", "republished", "ingested"]


def test_a_b_a_counts_as_a_change(spark):
    rows = [("u", t(1), 1, "e1", "A", True, False), ("u", t(2), 2, "e2", "B", True, False),
            ("u", t(3), 3, "e3", "A", True, False)]
    assert run(spark, rows) == ["ingested", "ingested", "ingested"]


def test_invalid_download_leaves_the_current_version(spark):
    rows = [("u", t(1), 1, "e1", "A", True, False), ("u", t(2), 2, "e2", "B", False, False),
            ("u", t(3), 3, "e3", "A", True, False)]
    assert run(spark, rows) == ["ingested", "failed", "republished"]


def test_force_never_skips(spark):
    rows = [("u", t(1), 1, "e1", "A", True, False), ("u", t(2), 2, "e1", "A", True, False)]
    assert run(spark, rows, force=True) == ["ingested", "ingested"]


def test_urls_are_independent(spark):
    rows = [("u", t(1), 1, "e1", "A", True, False), ("v", t(2), 2, "e1", "A", True, False)]
    assert run(spark, rows) == ["ingested", "ingested"]
