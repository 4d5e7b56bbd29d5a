"""Mixing sources, languages and topics to target weights by iterative proportional fitting.

Tokens are counted per source, language and topic. Raking scales these counts until
their margins meet the targets, and the resulting weights become expected numbers of
copies of whole documents. A document that should occur 2.3 times gets two copies, and a
third with a chance of 0.3, so small sources reach their target too. The draw depends only
on a document's id and text, so a repeated run gives the same sample.

Sources and languages are those that the documents name; a missing one is a group of its
own. Documents carry no topic, so topics are groups of documents with like words: k-means
over the words of all documents, taken relative to the usual words of each document's
language, so that a topic is not just a language. A bounded sample only decides where the
groups begin. Every document then belongs to the nearest topic. A null or blank text counts as one token, so that it keeps a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.shingles import slices, word_hashes
from fundlake.llm.staging import Staging, read

TOPICS = 8
WORD_BUCKETS = 512
# Documents on which the first centres are chosen, in expectation.
SEED_DOCUMENTS = 3000
# Passes over all documents for each number of groups, unless no centre moves further than this.
PASSES, LEAST_MOVE = 8, 5e-3
# Vectors are summed as whole numbers of this fraction, so their order makes no difference.
FRACTION = 1 << 20
# Smaller groups of documents are no topics, or a few odd documents would be copied many times.
LEAST_TOPIC = 0.02
# A language's usual words start from those of all languages, which count as so many documents.
LANGUAGE_PRIOR = 10
# Each margin's target shares are its present shares to this power: one keeps the mix,
# zero makes all sources, languages and topics equal.
TEMPER = 0.7
# Tokens of the sample, copies included, as a share of all tokens.
KEEP_TOKENS = 0.8
PRECISION = 1e-4
MAX_ROUNDS = 50

CELL = ["__source", "__language", "__topic"]


def word_features(texts: pd.Series) -> np.ndarray:
    """Damped counts of each text's words, hashed into ``WORD_BUCKETS``."""
    counts = np.zeros((len(texts), WORD_BUCKETS), np.float32)
    for start, end, data, bounds in slices(pa.array(texts, pa.large_string(), from_pandas=True)):
        words, rows = word_hashes(data, bounds)
        cells = rows * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
        counts[start:end] = np.bincount(cells, minlength=(end - start) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    return np.log1p(counts)


@dataclass(frozen=True)
class TopicModel:
    """Weights of word buckets, the usual words of all languages and of each, and topic centres."""

    weights: np.ndarray
    usual: np.ndarray
    by_language: dict[str, np.ndarray]
    centres: np.ndarray

    def points(self, features: np.ndarray, languages: pd.Series) -> np.ndarray:
        usual = np.stack([self.by_language.get(k, self.usual) for k in languages])
        return _unit(features * self.weights) - usual

    def topics(self, features: np.ndarray, languages: pd.Series) -> np.ndarray:
        return _nearest(self.points(features, languages), self.centres) if len(features) else np.zeros(0, int)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def _seeds(points: np.ndarray) -> np.ndarray:
    """First centres: k-means of many groups, begun with points far apart."""
    draw = np.random.default_rng(7)
    centres = points[:1]
    while len(centres) < 4 * TOPICS:
        apart = np.min([((points - c) ** 2).sum(1) for c in centres], axis=0).astype(float)
        if apart.sum() < 1e-9:
            break
        centres = np.concatenate([centres, points[draw.choice(len(points), 1, p=apart / apart.sum())]])
    for _ in range(15):
        own = _nearest(points, centres)
        centres = np.stack([points[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def _means(rows: DataFrame, place: Callable[[np.ndarray, pd.Series], tuple]) -> dict[str, tuple[int, np.ndarray]]:
    """Size and mean of each group of all ``rows``; ``place`` gives their groups and vectors."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            if len(batch):
                groups, vectors = place(_vectors(batch["features"]), batch["__language"])
                numbers, names = pd.factorize(groups)
                own = (numbers == np.arange(len(names))[:, None]).astype(float)
                whole = np.column_stack([np.ones(len(batch)), np.rint(vectors * float(FRACTION))])
                for name, total in zip(names, own @ whole, strict=True):
                    totals[name] = totals.get(name, 0) + total
        if totals:
            yield pd.DataFrame({"name": [str(name) for name in totals], "total": [total.tobytes() for total in totals.values()]})

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(part) for part in parts["total"]], axis=0)
        return pd.DataFrame({"name": parts["name"][:1], "total": [total.tobytes()]})

    schema = "name string, total binary"
    sums = rows.mapInPandas(summed, schema).groupBy("name").applyInPandas(joined, schema).collect()
    totals = {r["name"]: np.frombuffer(r["total"]) for r in sums}
    return {name: (int(t[0]), (t[1:] / (t[0] * FRACTION)).astype(np.float32)) for name, t in sorted(totals.items())}


def _vectors(features: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.float32).reshape(-1, WORD_BUCKETS)


def _centres(rows: DataFrame, model: TopicModel) -> np.ndarray:
    """Centres of k-means over all ``rows``, begun with those of ``model``, of which the largest stay."""
    centres = model.centres
    for _ in range(2):
        for _ in range(PASSES):

            def place(features: np.ndarray, languages: pd.Series, now=centres) -> tuple:
                points = model.points(features, languages)
                return _nearest(points, now), points

            groups = _means(rows, place)
            before, centres = centres, np.stack([groups[str(i)][1] if str(i) in groups else c for i, c in enumerate(centres)])
            if np.linalg.norm(centres - before, axis=1).max() < LEAST_MOVE:
                break
        sizes = np.array([groups[str(i)][0] if str(i) in groups else 0 for i in range(len(centres))])
        largest = np.argsort(-sizes, kind="stable")[:TOPICS]
        centres = centres[largest[sizes[largest] >= min(LEAST_TOPIC * sizes.sum(), sizes.max())]]
    return centres


def fit_topics(documents: DataFrame, staging: Staging) -> TopicModel:
    """Topics of all ``documents``, which have the columns __language and text."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in word_features(texts)], dtype=object)

    written = documents.where(F.length(F.trim("text")) > 0)
    place = F.xxhash64(*[c for c in ("doc_id",) if c in documents.columns], "text", F.lit("topic"))
    rows = staging.keep(written.select(place.alias("place"), "__language", features("text").alias("features")))
    held = _means(rows, lambda counts, _: (np.zeros(len(counts), int), counts > 0))
    if not held:
        nothing = np.zeros(WORD_BUCKETS, np.float32)
        return TopicModel(nothing, nothing, {}, nothing[None])
    number, share = held["0"]
    weights = np.log((1 + number) / (1 + share * number)).astype(np.float32)
    languages = _means(rows, lambda counts, names: (names, _unit(counts * weights)))
    usual = (sum(n * mean for n, mean in languages.values()) / number).astype(np.float32)
    by_language = {name: (n * mean + LANGUAGE_PRIOR * usual) / (n + LANGUAGE_PRIOR) for name, (n, mean) in languages.items()}

    drawn = rows.where(F.pmod("place", F.lit(1 << 30)) < int(min(1.0, SEED_DOCUMENTS / number) * (1 << 30)))
    drawn = drawn.toPandas().sort_values("place")
    if not len(drawn):
        drawn = rows.orderBy("place").limit(1).toPandas()
    model = TopicModel(weights, usual, by_language, np.zeros((1, WORD_BUCKETS), np.float32))
    seeds = _seeds(model.points(_vectors(drawn["features"]), drawn["__language"]))
    model = TopicModel(weights, usual, by_language, _centres(rows, TopicModel(weights, usual, by_language, seeds)))
    staging.drop(rows)
    return model


def _measure(model: TopicModel):
    """A column function of text and language: number of tokens and topic."""

    @F.pandas_udf("tokens long, topic int")
    def measure(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        tokens = [max(1, len(text.split())) if text else 1 for text in texts]
        return pd.DataFrame({"tokens": tokens, "topic": model.topics(word_features(texts), languages)})

    return measure


def _tempered(shares: np.ndarray, temper: float) -> np.ndarray:
    raised = np.where(shares > 0, shares, 0) ** temper * (shares > 0)
    return raised / raised.sum()


def rake(margins: DataFrame, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Factors per pair of (language, topic) that meet both of their target margins.

    ``margins`` has one row per source with its target share, the numbers of the ``pairs``
    it has and its ``tokens`` in each. A source's own factor follows from the others, so each
    round is one pass over the sources, and only the sums per pair come back.
    """
    shape = (len(first), len(second))
    factors = np.ones(shape)
    for _ in range(MAX_ROUNDS):
        now = factors.ravel()

        def fitted(batches: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(now))
            for batch in batches:
                if len(batch):
                    sizes = batch["pairs"].map(len).to_numpy()
                    pairs = np.concatenate(batch["pairs"].to_list())
                    scaled = np.concatenate(batch["tokens"].to_list()) * now[pairs]
                    own = batch["target"].to_numpy() / np.add.reduceat(scaled, np.cumsum(sizes) - sizes)
                    total += np.bincount(pairs, scaled * np.repeat(own, sizes), len(now))
            held = np.flatnonzero(total)
            yield pd.DataFrame({"pair": held, "value": total[held]})

        rows = margins.mapInPandas(fitted, "pair int, value double").groupBy("pair").agg(F.sum("value").alias("value")).collect()
        table = np.zeros(len(now))
        for r in rows:
            table[r["pair"]] = r["value"]
        table = table.reshape(shape)
        if max(np.abs(table.sum(1) - first).max(), np.abs(table.sum(0) - second).max()) < PRECISION:
            break
        for _ in range(20):
            for axis, target in ((1, first), (0, second)):
                sums = table.sum(axis)
                scale = np.expand_dims(np.divide(target, sums, out=np.ones_like(target), where=sums > 0), axis)
                table, factors = table * scale, factors * scale
    return factors


def _cell_weights(cells: DataFrame, temper: float, staging: Staging) -> DataFrame:
    """Every cell with its raked weight. Only sums per language and topic reach the driver."""
    sums = cells.groupBy("__language", "__topic").agg(F.sum("tokens").alias("tokens")).toPandas()
    names = sorted(sums["__language"].unique())
    number = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), TOPICS))
    table[sums["__language"].map(number).to_numpy(int), sums["__topic"].to_numpy(int)] = sums["tokens"]
    total = max(table.sum(), 1.0)
    table /= total

    def per_pair(values: np.ndarray, kind: str) -> DataFrame:
        rows = [(name, topic, values[i, topic].item()) for name, i in number.items() for topic in range(TOPICS)]
        return cells.sparkSession.createDataFrame(rows, f"__language string, __topic int, value {kind}")

    pairs = per_pair(np.arange(table.size).reshape(table.shape), "int")
    held = F.collect_list(F.struct(F.col("value").alias("pair"), (F.col("tokens") / total).alias("tokens")))
    by_source = cells.join(pairs, ["__language", "__topic"]).groupBy("__source").agg(
        held.alias("held"), F.pow(F.sum("tokens") / total, F.lit(temper)).alias("target"))
    by_source = staging.keep(by_source.select("__source", F.col("held.pair").alias("pairs"), F.col("held.tokens").alias("tokens"), "target"))
    scale = by_source.agg(F.sum("target")).first()[0] or 1.0
    margins = by_source.withColumn("target", F.col("target") / scale)
    factors = rake(margins, _tempered(table.sum(1), temper), _tempered(table.sum(0), temper)) if table.any() else table
    scaled = cells.join(per_pair(factors, "double"), ["__language", "__topic"])
    fitted = scaled.groupBy("__source").agg(F.sum(F.col("tokens") / total * F.col("value")).alias("fitted"))
    own = margins.join(fitted, "__source").select("__source", (F.col("target") / F.col("fitted")).alias("own"))
    return staging.keep(scaled.join(own, "__source").select(*CELL, "tokens", (F.col("own") * F.col("value")).alias("__weight")))


def with_mix(documents: DataFrame, temper: float = TEMPER, keep: float = KEEP_TOKENS) -> DataFrame:
    """Every document with ``mix``: topic, tokens, weight, expected copies and the copies drawn."""
    staging = Staging(documents.sparkSession, "mix")
    named = documents.withColumns({
        key: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("")) for key, name in (("__source", "source"), ("__language", "lang"))})
    measure = _measure(fit_topics(named, staging))
    measured = named.withColumn("__measure", measure("text", "__language")).withColumn("__topic", F.col("__measure.topic"))
    cells = staging.keep(measured.groupBy(*CELL).agg(F.sum("__measure.tokens").alias("tokens")))
    weights = _cell_weights(cells, temper, staging)
    all_tokens, weighted = weights.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("__weight"))).first()
    rate = keep * (all_tokens or 0) / (weighted or 1.0)

    expected = F.col("__weight") * rate
    draw = F.shiftrightunsigned(F.xxhash64(*[c for c in ("doc_id",) if c in documents.columns], "text", F.lit("mix")), 11) / float(1 << 53)
    mix = F.struct(F.col("__topic").alias("topic"), F.col("__measure.tokens").alias("tokens"), F.col("__weight").alias("weight"),
                   expected.alias("expected_copies"), F.floor(expected + draw).cast("int").alias("copies"))
    joined = measured.join(weights.select(*CELL, "__weight"), CELL, "left")
    return joined.withColumn("mix", mix).select(*[c for c in documents.columns if c != "mix"], "mix")


def mixing_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, expected copies and drawn copies of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return with_mix(documents).select("doc_id", "source", "lang", "mix.*")


def sample_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The sampled documents, one row per copy, with their columns unchanged."""
    mixed = with_mix(documents.withColumnRenamed("mix", "__mix") if "mix" in documents.columns else documents)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
    kept = mixed.where("mix.copies > 0").select(*[c for c in mixed.columns if c != "mix"], copies.alias("__copy")).drop("__copy")
    return kept.withColumnRenamed("__mix", "mix") if "__mix" in kept.columns else kept
