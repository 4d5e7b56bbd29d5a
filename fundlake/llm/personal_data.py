"""Personal data: direct identifiers by pattern, revealing terms by co-occurrence.

Direct identifiers are e-mail addresses, IP addresses, card numbers and phone numbers.
Text around them can give the same person away, so the corpus decides which terms do:
a term reveals an identifier when a document that holds the term is likely to hold that
identifier too. Both counts run over all distinct texts, so copies of one text do not
count as evidence. Terms whose disclosure exceeds the thresholds are treated like the
identifiers themselves: numbers are generalised and other terms removed.

A null text is treated as an empty one. Spans count code points, their ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.decontaminate import words_of
from fundlake.llm.staging import Staging, read

KINDS = ("email", "ip", "card", "phone", "term")
# Words on each side of an identifier that may reveal it.
NEAR_WORDS = 6
# A term reveals an identifier that at least this many texts hold together with it, that
# at least this share of the term's texts hold, and on which it gives this many bits.
MIN_TEXTS = 4
MIN_SHARE = 0.5
MIN_BITS = 6.0
BLOCK_TERMS = 500_000

NEARBY = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("term", "identifier")]))

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def _emails(text: str) -> list[tuple[int, int]]:
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str | None) -> list[tuple[int, int, int]]:
    """Direct identifiers of a text: start, index in ``KINDS``, end; in order of start, then kind."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


@F.pandas_udf(NEARBY)
def _nearby(texts: pd.Series) -> pd.Series:
    """Each identifier of a text with the terms around it, once each."""
    out = []
    for text in texts:
        pairs = set()
        for start, kind, end in identifiers(text):
            name = f"{KINDS[kind]}:{text[start:end].lower()}"
            before = words_of(text[max(0, start - 40 * NEAR_WORDS):start])[-NEAR_WORDS:]
            after = words_of(text[end:end + 40 * NEAR_WORDS])[:NEAR_WORDS]
            pairs |= {(w.decode("utf-8", "replace"), name) for w in before + after if len(w) >= 3}
        out.append([{"term": t, "identifier": i} for t, i in sorted(pairs)])
    return pd.Series(out, dtype=object)


def _held_terms(terms):
    """A column function: those of the broadcast terms that a text holds."""

    @F.pandas_udf("array<string>")
    def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted = {t.encode() for t in terms.value}
        for texts in batches:
            yield pd.Series([[w.decode() for w in wanted.intersection(words_of(t))] for t in texts], dtype=object)

    return held


def _blocks(terms: DataFrame) -> Iterator:
    """The terms as broadcast lists of bounded size, together covering all of them."""
    blocks = 1 + terms.count() // BLOCK_TERMS
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block) if blocks > 1 else terms
        yield terms.sparkSession.sparkContext.broadcast([r["term"] for r in part.select("term").collect()])


def revealing_terms(documents: DataFrame, staging: Staging) -> DataFrame:
    """Terms that disclose an identifier, with the strongest disclosure of each.

    Columns: term, share (of the term's texts that hold the identifier) and bits (how much
    likelier the identifier is in a text that holds the term).
    """
    texts = documents.where(F.length("text") > 0).select(F.xxhash64("text").alias("text_id"), "text")
    pairs = texts.select("text_id", F.explode(_nearby("text")).alias("p")).select("text_id", "p.*").distinct()
    together = pairs.groupBy("term", "identifier").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_TEXTS)
    together = staging.keep(together)
    total = texts.agg(F.approx_count_distinct("text_id")).first()[0]
    counted = None
    for terms in _blocks(together.select("term").distinct()):
        held = texts.select("text_id", F.explode(_held_terms(terms)("text")).alias("term")).distinct()
        counts = held.groupBy("term").agg(F.count("*").alias("texts"))
        counted = counts if counted is None else counted.unionByName(counts)
    named = together.groupBy("identifier").agg(F.max("both").alias("seen"))
    share = F.col("both") / F.col("texts")
    bits = F.log2(share * max(total, 1) / F.col("seen"))
    rated = together.join(counted, "term").join(named, "identifier").select("term", share.alias("share"), bits.alias("bits"))
    strong = rated.where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS))
    return staging.keep(strong.groupBy("term").agg(F.max("share").alias("share"), F.max("bits").alias("bits")))


def _finder(terms, first: bool):
    """A column function: a text's identifiers and the places of one block of revealing terms."""

    @F.pandas_udf("array<struct<kind: int, start: int, end: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted = {t.encode() for t in terms.value}
        for texts in batches:
            out = []
            for text in texts:
                spans = base = identifiers(text)
                if wanted and not wanted.isdisjoint(words_of(text)):
                    taken = [(start, end) for start, _, end in base]
                    hits = [m.span() for m in _WORD.finditer(text) if words_of(m[0])[0] in wanted]
                    spans = sorted((base if first else []) + _outside(hits, taken))
                elif not first:
                    spans = []
                out.append([{"kind": k, "start": s, "end": e} for s, k, e in spans])
            yield pd.Series(out, dtype=object)

    return find


def _outside(hits: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Term spans that touch no identifier; both lists are in order."""
    out, reach, i = [], 0, 0
    for start, end in hits:
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= start:
            out.append((start, len(KINDS) - 1, end))
    return out


def with_personal_data(documents: DataFrame, terms: DataFrame, column: str = "personal_data") -> DataFrame:
    """Every row with its spans of personal data, ordered by start and then kind.

    ``terms`` is the result of ``revealing_terms``. ``kind`` is an index in ``KINDS``.
    """
    parts = [_finder(block, first=i == 0)(F.col("text")) for i, block in enumerate(_blocks(terms))]
    spans = parts[0] if len(parts) == 1 else F.concat(*parts)
    ordered = F.array_sort(spans, lambda a, b: (
        F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])))
    return documents.withColumn(column, spans if len(parts) == 1 else ordered)


@F.pandas_udf(T.StringType())
def _sanitised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is not None and len(found):
            parts, at = [], 0
            for s in sorted(found, key=lambda x: (x["start"], x["kind"])):
                start, end = max(at, s["start"]), s["end"]
                if end > at:
                    word = text[s["start"]:end]
                    name = KINDS[s["kind"]].upper() if s["kind"] < 4 else "NUMBER" if word.isdigit() else ""
                    parts += [text[at:start], f"<{name}>" if name else ""]
                    at = end
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def sanitised(text: Column, spans: Column) -> Column:
    """The text with identifiers replaced by their kind, numbers generalised, other terms removed."""
    return _sanitised(text, spans)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers and revealing terms of every document, by position."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    terms = revealing_terms(documents, Staging(spark, "personal-data"))
    found = with_personal_data(documents, terms)
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"] < len(KINDS) - 1)
    counts = [_count(spans, k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(spans).alias("spans"))
