"""Joins, searches, shards and mixes, against plain versions over small made-up rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fundlake.llm import mixing, neighbours, sharding, similar_documents
from fundlake.llm.staging import Staging

SCHEMA = "doc_id long, text string"


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_all_pairs(spark, prose):
    texts = []
    for _ in range(15):
        words = prose(80).split()
        for edits in (0, 0, 1, 2, 4):
            copy = list(words)
            for i in range(edits):
                copy[9 + i * 17] = prose(1)
            texts.append(" ".join(copy))
    texts += [prose(60) for _ in range(30)] + ["", "", "two words"]
    rows = similar_documents.with_classes(spark.createDataFrame([*enumerate(texts), (500, None), (None, "alone here")], SCHEMA)).collect()
    sets = [_shingles(t) for t in texts]
    wanted = {i: sum(j != i and (texts[i] == texts[j] or bool(a) and len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets))
              for i, a in enumerate(sets)}
    assert {r.doc_id: r.links for r in rows} == {**wanted, 500: 0, None: 0}
    assert len({r["class"] for r in rows if r.links}) == 16


def test_one_document_of_each_class_stays(spark, prose):
    text = prose(90)
    near = text.replace(text.split()[40], "changed", 1)
    rows = [(3, text), (2, near), (2, near), (7, text), (8, prose(50)), (9, None), (9, None), (10, "")]
    kept = similar_documents.keep_one_of_each_class(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == [2, 8, 9, 9, 10]


def test_different_rows_are_never_taken_for_copies(spark):
    rows = [(1, "abc def", "en", None), (None, "1\nabc def", "en", None), (2, "same text", "en", "x"), (2, "same text", "de", "x"), (3, "", None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, class string")
    kept = similar_documents.keep_one_of_each_class(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "1\nabc def"), (1, "abc def"), (2, "same text"), (3, "")]


def test_nearest_equal_full_search(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    vectors[50:90] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [math.nan] * 8), (1003, [None] * 8), (None, [1.0] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table.where("vec_id % 10 = 0"), table, k=5).collect()
    for query in range(0, 400, 10):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        wanted = np.lexsort((np.arange(400), distance))[:5]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in got] == wanted.tolist()
        assert np.allclose([r.score for r in got], distance[wanted])


def test_shards_share_bytes_and_number_their_rows(spark, prose):
    copied = prose(20)
    texts = [copied if i % 3 == 0 else prose(5 + i % 40) for i in range(3000)]
    documents = spark.createDataFrame([*enumerate(texts), (5000, None), (5001, "")], SCHEMA).withColumn("shard", F.lit("old"))
    text = F.col("text")
    placed = sharding.with_shards(documents, sharding.order_key(text, F.col("doc_id")), sharding.row_bytes(text), shards=6).collect()
    assert len(placed) == 3002
    sizes = [sum(len(r.text or "") + 8 for r in placed if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.08 * min(sizes)
    for shard in range(6):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_weights_meet_tempered_margins(spark, prose):
    rows = [(i, prose(20 + i % 30), "en" if i % 4 else "fr", "big" if i % 3 else f"s{i % 5}") for i in range(1500)]
    documents = spark.createDataFrame([*rows, (2000, None, None, None), (2001, "", "xx", "big")], f"{SCHEMA}, lang string, source string")
    mixed = mixing.with_mix(documents).select("source", "lang", "mix.*").toPandas()
    assert len(mixed) == 1502 and mixed.weight.notna().all()
    for column in ("source", "lang"):
        key = mixed[column].fillna("-")
        before = mixed.tokens.groupby(key).sum() / mixed.tokens.sum()
        wanted = before ** mixing.TEMPER / (before ** mixing.TEMPER).sum()
        after = (mixed.tokens * mixed.weight).groupby(key).sum() / (mixed.tokens * mixed.weight).sum()
        assert np.allclose(after.sort_index(), wanted.sort_index(), atol=0.01)
    assert mixing.with_mix(documents.limit(0)).count() == 0


def test_sampled_tokens_meet_the_targets(spark, prose):
    texts = [prose(20 + i) for i in range(20)]
    rows = [(i, texts[i % 20], "en" if i % 10 else "fr", f"s{i % 3}" if i % 100 else "small") for i in range(20000)]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, lang string, source string")
    mixed = mixing.with_mix(documents).select("doc_id", "source", "lang", "mix.*").toPandas()
    drawn = mixed.tokens * mixed.copies
    assert abs(drawn.sum() / mixed.tokens.sum() - mixing.KEEP_TOKENS) < 0.02
    for column in ("source", "lang"):
        before = mixed.tokens.groupby(mixed[column]).sum() / mixed.tokens.sum()
        wanted = before ** mixing.TEMPER / (before ** mixing.TEMPER).sum()
        assert np.allclose(drawn.groupby(mixed[column]).sum() / drawn.sum(), wanted, atol=0.01)
    kept = mixing.sample_mix(spark, documents, "").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in kept} == dict(mixed[mixed.copies > 0][["doc_id", "copies"]].to_numpy())


def test_topics_follow_the_subject_and_are_balanced(spark, prose):
    """Nine documents in ten are about one subject, in each of two made-up languages."""
    draw = np.random.default_rng(3)
    usual = {lang: prose(60).split() for lang in ("pt", "pl")}
    subject = {(lang, s): prose(25).split() for lang in usual for s in range(2)}
    rows = []
    for i in range(1200):
        lang, about = ("pt", "pl")[i % 2], int(i % 20 >= 18)
        words = [*draw.choice(usual[lang], 40), *draw.choice(subject[lang, about], 40)]
        rows.append((i, " ".join(words), lang, "web", about))
    documents = spark.createDataFrame(rows, f"{SCHEMA}, lang string, source string, about int")
    mixed = mixing.with_mix(documents).select("lang", "about", "mix.*").toPandas()
    topics = mixed.groupby(["lang", "about"]).topic.agg(set)
    assert all(topics[lang, 0].isdisjoint(topics[lang, 1]) for lang in usual)
    weight = mixed.groupby("about").weight.mean()
    assert weight[1] > 1.2 * weight[0]


def test_topics_are_fitted_on_every_document(spark, prose, monkeypatch):
    """Few documents choose the first centres, but all of them are counted."""
    monkeypatch.setattr(mixing, "SEED_DOCUMENTS", 20)
    texts = [prose(30) for _ in range(400)]
    documents = spark.createDataFrame([(i, t, "=pt" if i % 4 else "=pl") for i, t in enumerate(texts)], "doc_id long, text string, __language string")
    model = mixing.fit_topics(documents, Staging(spark, "test"))
    counts = mixing.word_features(pd.Series(texts))
    assert np.allclose(model.weights, np.log(401 / (1 + (counts > 0).sum(0))), atol=1e-4)
    scaled = counts * model.weights
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    assert np.allclose(model.usual, scaled.mean(0), atol=1e-4)
    assert np.allclose(model.by_language["=pl"], (scaled[::4].sum(0) + 10 * scaled.mean(0)) / 110, atol=1e-4)
