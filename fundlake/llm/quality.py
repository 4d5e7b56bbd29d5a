"""Quality classifier that compares how well known good and bad text predict a text.

Two zstandard dictionaries are built from labelled text, one from good documents and
one from bad ones. A text of the good kind compresses better with the good dictionary.
The normalised difference of the two compressed sizes, with the text's overall
compressibility beside it, goes through a logistic calibration fitted on labelled rows
and comes out as a score between 0 and 1.

Scoring reads whole texts: a text is compressed in pieces of ``PIECE`` bytes, since a
dictionary helps only near the start of what it compresses, and the sizes are summed.
Texts that are null, empty or blank score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.staging import read

# Labelled documents of each class that a fit reads at most (in expectation), and the
# bytes it takes of each one for a dictionary.
FIT_DOCUMENTS = 1500
DICTIONARY_BYTES = 112 * 1024
EXCERPT_BYTES = 2048
PIECE = 8192
LEVEL = 3
KEEP_SCORE = 0.3
SIZES = T.StructType([T.StructField(n, T.LongType()) for n in ("raw", "good", "bad")])


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the calibration's mean, scale and weights."""

    good: bytes
    bad: bytes
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` labelled documents of each class, none of them held out.

    The choice depends on a hash of the id alone, so a repeated fit sees the same rows.
    Rows whose label is null are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1)))
    picked = known.where(draw < share.otherwise(min(1.0, per_class / sizes.get(0, 1))))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def _dictionary(texts: list[bytes]) -> bytes:
    """The middle of every text, each as long as lets all of them into a dictionary."""
    take = max(1, min(EXCERPT_BYTES, DICTIONARY_BYTES // max(1, len(texts)) - 1))
    parts = [t[(len(t) - take) // 2 if len(t) > take else 0:][:take] for t in texts]
    return b"\n".join(parts) or b"\n" * 8


def compressed_sizes(good: bytes, bad: bytes):
    """A column function: bytes of a text, and of its pieces compressed with each dictionary."""

    @F.pandas_udf(SIZES)
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = []
        for words in (good, bad):
            prepared = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=prepared, write_content_size=False, write_checksum=False).compress)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text or "").strip().encode()
                pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                rows.append((len(data), *(sum(len(pack(p)) for p in pieces) for pack in packers)))
            yield pd.DataFrame(rows, columns=SIZES.names)

    return sizes


def _inputs(raw, good, bad):
    """Calibration inputs; works on numpy arrays and on Spark columns alike."""
    difference = (bad - good) / (bad + good)
    rate = (good + bad) / (2.0 * raw)
    return [difference, rate, difference * difference, rate * rate, difference * rate, 100.0 / (raw + 100.0)]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps, both classes weighted alike.

    A step is halved until it lowers the loss, as whole steps diverge where the classes
    are almost separable.
    """
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    loss = lambda w: (share * (np.logaddexp(0, x @ w) - y * (x @ w))).sum() + penalty / 2 * w @ w
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        while np.abs(step).max() >= 1e-6 and loss(w - step) > loss(w):
            step /= 2
        if np.abs(step).max() < 1e-6:
            break
        w -= step
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                per_class: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit dictionaries and calibration on a bounded sample of labelled documents.

    Half of the sample fills the dictionaries and the other half calibrates, so that the
    calibration sees text that the dictionaries do not hold.
    """
    sample = labelled_sample(documents, labels, label, per_class).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)))
    excerpt = F.expr(f"substring(text, greatest(1, cast(length(text) / 2 as int) - {EXCERPT_BYTES // 2}), {EXCERPT_BYTES})")
    rows = sample.where("fold = 0").select("doc_id", "label", excerpt.alias("text")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    good, bad = (_dictionary([r["text"].encode() for r in rows if r["label"] == k and r["text"]]) for k in (1, 0))
    sized = sample.where("fold = 1").select("label", compressed_sizes(good, bad)("text").alias("s"))
    known = sized.select("label", "s.*").where("raw > 0").toPandas().astype("float64")
    if known["label"].nunique() < 2:
        share = known["label"].mean() if len(known) else 0.5
        return QualityModel(good, bad, (0.0,) * 6, (1.0,) * 6, (8.0 * share - 4.0, *(0.0,) * 6))
    x = np.column_stack(_inputs(*(known[n].to_numpy() for n in SIZES.names)))
    mean, scale = x.mean(0), x.std(0) + 1e-9
    weights = _logistic((x - mean) / scale, known["label"].to_numpy())
    return QualityModel(good, bad, tuple(mean.tolist()), tuple(scale.tolist()), tuple(weights.tolist()))


def with_quality(documents: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """Every row with its quality score between 0 and 1; no row is dropped."""
    sizes = compressed_sizes(model.good, model.bad)(F.col("text"))
    sized = documents.withColumn("__sizes", sizes)
    raw, good, bad = (F.col(f"__sizes.{n}").cast("double") for n in SIZES.names)
    line = F.lit(model.weights[0])
    for x, mean, scale, weight in zip(_inputs(raw, good, bad), model.mean, model.scale, model.weights[1:], strict=True):
        line = line + (x - mean) / scale * weight
    value = F.when(raw > 0, 1 / (1 + F.exp(-line))).otherwise(0.0)
    return sized.withColumn(score, value).drop("__sizes")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the decision at ``KEEP_SCORE``."""
    documents = read(spark, folder, "documents")
    model = fit_quality(documents, read(spark, folder, "labels"))
    scored = with_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    model = fit_quality(documents, read(spark, folder, "labels"))
    return with_quality(documents, model, "__score").where(F.col("__score") >= KEEP_SCORE).drop("__score")
