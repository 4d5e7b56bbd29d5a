"""Training sequences of a fixed length, packed tightly with whole documents.

A document becomes its token ids and an end mark. Only documents longer than a sequence
are cut. Packing looks at lengths alone: pieces are dealt into groups of a bounded size,
and each group packs its own by best-fit decreasing. Dual-feasible functions give a lower
bound of the sequences that a group needs. A group that meets it is certified: where its
pieces are too large to fill the room left, it settles all but its emptiest sequence. Every
other group settles its full sequences. The remaining pieces, and some short ones to fill
gaps with, are exchanged between fewer and larger groups and packed again, until one group is
left or the rounds are used up. So a corpus of mixed lengths loses about one sequence in all,
not one for each group.

A null text counts as empty, and an empty text is its end mark. Repeated rows are packed
like any others. Columns named ``sequence_id`` and ``offset`` are replaced.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.staging import Staging, read
from fundlake.llm.words import word_blocks

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 8192
ROUNDS = 4
# One sequence in so many is exchanged too: those with the most pieces, which fill gaps elsewhere.
FILLER = 5
# After so many words a worker starts a new memory of their ids, and keeps the one before.
KNOWN_WORDS = 500_000
# Rounding functions u(k) tried for the lower bound; larger k add nothing in practice.
ROUNDING = range(1, 33)
ID_BYTES = 4


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    No token spans white space, so a text's ids are those of its words in turn, and a word
    has to be encoded only if it is not remembered. Words that go on occurring move from the
    older memory to the recent one before the older is dropped.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        unseen = words - self.recent.keys()
        new = list(unseen - self.older.keys())
        self.recent.update((w, self.older[w]) for w in unseen & self.older.keys())
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.recent.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of short texts, whose new words are encoded together."""
        words = [text.split() for text in texts]
        self._learn(set(chain.from_iterable(words)))
        return [b"".join(map(self.recent.__getitem__, w)) for w in words]

    def encode_long(self, text: bytes) -> bytes:
        """Ids of one text of any length."""
        out = []
        for words in word_blocks(text):
            self._learn(set(words))
            out.append(b"".join(map(self.recent.__getitem__, words)))
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(model: str) -> Encoder:
    return Encoder(model)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length, ids_crc32 and ids.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space.
    ``start`` counts the document's ids before the piece. ``ids`` can be left out.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    long_text = 1 << 20
    end = array("I", [END_ID]).tobytes()
    types = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(types)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            encoded = iter(encoder.encode([t for t in texts if len(t) <= long_text]))
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = (next(encoded) if len(text) <= long_text else encoder.encode_long(text)) + end
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[at:at + capacity * ID_BYTES]
                    row = (doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    names = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(cut, names)


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound of the sequences that pieces need; ``counts[n]`` of them have length n.

    The largest bound of two families of dual-feasible functions: one drops pieces shorter
    than a threshold and rounds up those that leave no more room than that, the other
    rounds lengths to multiples of a k-th of the capacity.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * sizes)])
    short = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - short + 1]
    bounds = [-(-int((large * capacity + tokens[capacity - short + 1] - tokens[short]).max()) // capacity)]
    for k in ROUNDING:
        parts = (k + 1) * sizes
        rounded = np.where(parts % capacity == 0, k * sizes, parts // capacity * capacity)
        bounds.append(-(-int((rounded * counts).sum()) // (k * capacity)))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by best-fit decreasing.

    Open sequences are kept by their room, and the bits of ``rooms`` say which rooms exist,
    so the tightest fit is the lowest bit from the piece's length on.
    """
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place, count = capacity, count, count + 1
        places[i], offsets[i] = place, capacity - room
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << room - length
    return places, offsets


def _pack_group(capacity: int, first_group: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; pieces marked ``__open`` are to be exchanged."""

    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy().astype(np.int64)
        places, offsets = best_fit(lengths, capacity)
        filled = np.bincount(places, lengths).astype(np.int64)
        wasted = len(filled) * capacity - lengths.sum()
        again = filled < capacity
        if last:
            again[:] = False
        elif wasted >= capacity and len(filled) == least_sequences(np.bincount(lengths, minlength=capacity + 1)):
            again = np.arange(len(filled)) == filled.argmin()
        if again.any():
            again[np.argsort(-np.bincount(places), kind="stable")[:len(filled) // FILLER]] = True
        number = group.column("__group")[0].as_py() + first_group
        out = group.drop_columns(["__group"])
        out = out.append_column("sequence_id", pa.array((number << 32) + places))
        return out.append_column("offset", pa.array(offsets)).append_column("__open", pa.array(again[places]))

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other columns are kept.
    """
    staging = Staging(pieces.sparkSession, "packing")
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = staging.keep(pieces.select(*names))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema.fields)
    settled, first_group = [], 0
    for turn in range(ROUNDS):
        groups = 1 + left.count() // (GROUP_PIECES << turn)
        last = groups == 1 or turn == ROUNDS - 1
        # Row numbers deal evenly, however often a document or a length repeats.
        group = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups))
        packed = staging.keep(left.withColumn("__group", group).groupBy("__group").applyInArrow(
            _pack_group(capacity, first_group, last), f"{kinds}, sequence_id long, offset long, __open boolean"))
        settled.append(packed.where(~F.col("__open")).drop("__open"))
        left = packed.where("__open").select(*names)
        first_group += groups
        if last:
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence in order: sequence_id and ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2048 tokens.

    ``tokenizer`` is by default the lower-casing word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read(spark, folder, "documents"), path, with_ids=False))
