"""Toxicity scores from a learned lexicon that tolerates misspellings.

Labelled documents give the lexicon: words, and stems of inflected word families, that
occur significantly more often in toxic documents than chance explains. The lexicon is a
trie, and Levenshtein automata of all its words run over it at once: a state is a set of
(trie node, edits so far), built when first reached, so most words leave the automaton
after two or three letters.

Each hit is judged in its context: hits inside quotation marks count apart from hits in
the author's own voice, and hits near other hits count as a cluster. A logistic
calibration fitted on other labelled documents turns these counts into the score. Whole
texts are scored; a null or empty text has no hits and gets the score of no evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.decontaminate import words_of
from fundlake.llm.quality import _logistic, held_out, labelled_sample
from fundlake.llm.staging import read

# Labelled documents of each class that a fit reads at most (in expectation).
FIT_DOCUMENTS = 6000
STEM_LENGTHS = (4, 5, 6, 7)
FUZZY_LENGTH = 5
CONTEXT_WORDS = 8
PARTIAL_COUNTS = 400_000
TOXIC_SCORE = 0.5
# Marks outside ASCII that end a word as ASCII ones do: quotes, dashes, ellipses, apostrophes.
_MARKS = "\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f"
_MARK = re.compile(f"[{_MARKS}]")
_WORD = re.compile(rf"[^\x00-\x2F\x3A-\x60\x7B-\x7F{_MARKS}]+")
_QUOTES = "\"“”„«»"

EVIDENCE = T.StructType([T.StructField(n, T.IntegerType()) for n in ("own", "stems", "misspelt", "quoted", "clusters")])


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon's words and stems, and the calibration's weights."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[float, ...]


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, the same ones that ``_WORD`` finds."""
    return words_of(_MARK.sub(" ", text.lower())) if text else []


class _State:
    __slots__ = ("kind", "items", "next")

    def __init__(self, items: frozenset, kind: str | None):
        self.items, self.kind, self.next = items, kind, {}


class LexiconAutomaton:
    """Levenshtein automata of all lexicon words, run over their trie together."""

    def __init__(self, words: tuple[str, ...], stems: tuple[str, ...], edits: int = 1):
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, int] = {}
        self.stem: set[int] = set()
        for text in words:
            self.word[self._insert(text)] = len(text)
        for text in stems:
            self.stem.add(self._insert(text))
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({(0, 0)})

    def _insert(self, text: str) -> int:
        node = 0
        for letter in text:
            node = self.children[node].setdefault(letter, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _state(self, items: set[tuple[int, int]]) -> _State:
        todo = list(items)
        while todo:  # a letter of the lexicon word may be missing from the text
            node, edits = todo.pop()
            if edits < self.edits:
                new = {(child, edits + 1) for child in self.children[node].values()} - items
                items |= new
                todo += new
        key = frozenset(items)
        if key not in self.states:
            kind = None
            if any(n in self.stem and e == 0 for n, e in key):
                kind = "stem"
            elif any(n in self.word and e == 0 for n, e in key):
                kind = "own"
            elif any(self.word.get(n, 0) >= FUZZY_LENGTH for n, e in key):
                kind = "misspelt"
            self.states[key] = _State(key, kind)
        return self.states[key]

    def _follow(self, state: _State, letter: str) -> _State:
        items = set()
        for node, edits in state.items:
            child = self.children[node].get(letter)
            if child is not None:
                items.add((child, edits))
            if edits < self.edits:
                items.add((node, edits + 1))
                items |= {(c, edits + 1) for c in self.children[node].values()}
        state.next[letter] = found = self._state(items)
        return found

    def match(self, word: str) -> str | None:
        """``own``, ``stem`` or ``misspelt`` for a word of the lexicon, else None."""
        state = self.start
        for letter in word:
            state = state.next.get(letter) or self._follow(state, letter)
            if state.kind == "stem":
                return "stem"
            if not state.items:
                return None
        return state.kind


def _evidence(text: str, kinds: dict[str, str]) -> tuple[int, ...]:
    """Counts of hits by kind, of quoted hits and of hits close to an earlier one."""
    own = stems = misspelt = quoted = clusters = 0
    last = -CONTEXT_WORDS - 1
    position = 0
    for line in text.lower().split("\n"):
        marks = [i for i, c in enumerate(line) if c in _QUOTES] if any(q in line for q in _QUOTES) else []
        for match in _WORD.finditer(line):
            position += 1
            kind = kinds.get(match[0])
            if kind is None:
                continue
            before = sum(i < match.start() for i in marks)
            if before % 2 and before < len(marks):
                quoted += 1
                continue
            own += kind == "own"
            stems += kind == "stem"
            misspelt += kind == "misspelt"
            clusters += kind != "misspelt" and position - last <= CONTEXT_WORDS
            last = position if kind != "misspelt" else last
    return own, stems, misspelt, quoted, clusters


def evidence(words: tuple[str, ...], stems: tuple[str, ...]):
    """A column function: the evidence counts of a text."""

    @F.pandas_udf(EVIDENCE)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(words, stems)
        seen: dict[bytes, str | None] = {}
        for texts in batches:
            rows = []
            for text in texts:
                kinds = {}
                for word in set(plain_words(text)):
                    if word not in seen:
                        if len(seen) > PARTIAL_COUNTS:
                            seen.clear()
                        seen[word] = automaton.match(word.decode("utf-8", "replace"))
                    if seen[word]:
                        kinds[word.decode("utf-8", "replace")] = seen[word]
                rows.append(_evidence(text, kinds) if kinds else (0, 0, 0, 0, 0))
            yield pd.DataFrame(rows, columns=EVIDENCE.names)

    return count


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents, toxic and in all, per word (kind 0) and per stem (kind 1), summed within the task.

    ``contexts`` marks, in 63 bits, hashes of the words found before the term.
    """
    toxic, every, contexts = Counter(), Counter(), Counter()

    def flush() -> pd.DataFrame:
        rows = [(*term, toxic[term], n, contexts[term]) for term, n in every.items()]
        for counts in (toxic, every, contexts):
            counts.clear()
        return pd.DataFrame(rows, columns=["term", "kind", "toxic", "every", "contexts"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = plain_words(text)
            before = dict(zip(words, [b"", *words], strict=False))
            terms = set()
            for raw, earlier in before.items():
                word, mark = raw.decode("utf-8", "replace"), 1 << crc32(earlier) % 63
                for term in [(word, 0)] * (len(word) >= 3) + [(word[:n], 1) for n in STEM_LENGTHS if len(word) >= n]:
                    terms.add(term)
                    contexts[term] |= mark
            every.update(terms)
            if label:
                toxic.update(terms)
            if len(every) > PARTIAL_COUNTS:
                yield flush()
    yield flush()


def learn_lexicon(sample: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Words and stems that mark toxic documents far beyond chance.

    A term qualifies when four in five of its documents are toxic and when the evidence,
    in nats, exceeds what the best of all terms would reach by luck. Documents in which
    the term follows the same word count as one, so copies of a toxic document do not make
    its other words suspicious. A stem stays only if it marks clearly more documents than
    any single word that starts with it. Its words stay in the lexicon, so that misspelt
    ones are found too.
    """
    size, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == size:
        return (), ()
    base = toxic / size
    counts = sample.select("text", "label").mapInPandas(_term_counts, "term string, kind int, toxic long, every long, contexts long")
    counts = counts.groupBy("term", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every"),
                                                F.bit_count(F.bit_or("contexts")).alias("contexts"))
    share = F.col("toxic") / F.col("every")
    clean = 1 - share
    nats = F.least("every", "contexts") * (share * F.log(share / base) + F.when(clean > 0, clean * F.log(clean / (1 - base))).otherwise(0.0))
    luck = math.log(10.0 * size) + 2.0
    rows = counts.where((F.col("toxic") >= 3) & (share >= 0.8)).where(nats > luck).collect()
    words = {r["term"]: r["toxic"] for r in rows if r["kind"] == 0}
    stems = {r["term"]: r["toxic"] for r in rows if r["kind"] == 1}
    most: dict[str, int] = {}
    for word, n in words.items():
        for k in STEM_LENGTHS:
            most[word[:k]] = max(n, most.get(word[:k], 0))
    kept: list[str] = []
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        longer = [s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem)]
        if stems[stem] <= 1.5 * most.get(stem, 0) or any(stem.startswith(s) for s in kept):
            continue
        if not any(stems[s] >= 0.95 * stems[stem] for s in longer):
            kept.append(stem)
    return tuple(sorted(words)), tuple(kept)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 per_class: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon and its calibration from a bounded sample of labelled documents."""
    sample = labelled_sample(documents, labels, label, per_class)
    words, stems = learn_lexicon(sample)
    counts = sample.select("label", evidence(words, stems)("text").alias("e"))
    known = counts.groupBy("label", "e").count().select("label", "count", "e.*").toPandas().astype("float64")
    if known["label"].nunique() < 2:
        return ToxicityModel(words, stems, (-3.0, *(0.0,) * len(EVIDENCE)))
    known = known.loc[known.index.repeat(known["count"].astype(int))]
    x = np.log1p(known[EVIDENCE.names].to_numpy())
    return ToxicityModel(words, stems, tuple(_logistic(x, known["label"].to_numpy(), penalty=0.1).tolist()))


def with_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """Every row with its toxicity score between 0 and 1; no row is dropped."""
    scored = documents.withColumn("__evidence", evidence(model.words, model.stems)(F.col("text")))
    line = F.lit(model.weights[0])
    for name, weight in zip(EVIDENCE.names, model.weights[1:], strict=True):
        line = line + F.log1p(F.col(f"__evidence.{name}")) * weight
    return scored.withColumn(score, 1 / (1 + F.exp(-line))).drop("__evidence")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the decision at ``TOXIC_SCORE``."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity(documents, read(spark, folder, "labels"))
    scored = with_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
