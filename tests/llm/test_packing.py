"""Packing into fixed-length sequences, with a tokenizer made up for the test."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from fundlake.llm import packing

WORDS = {"[UNK]": 1, "a": 2, "b": 3, "c": 4}


@pytest.fixture
def tokenizer(tmp_path):
    made = Tokenizer(models.WordLevel(WORDS, unk_token="[UNK]"))
    made.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    made.save(str(tmp_path / "words.json"))
    return str(tmp_path / "words.json")


def _documents(spark, texts):
    rows = [(i, text, "x", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, offset int")


def test_sequences_give_back_every_document(spark, tokenizer):
    texts = ["a b c " * (i % 23) + "a zz" for i in range(300)] + [None, "", "  ", "b " * 100, "a", "a"]
    pieces = packing.token_pieces(_documents(spark, texts), tokenizer, capacity=32)
    packed = packing.pack(pieces, capacity=32)
    ids = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert r.start == len(found.setdefault(r.doc_id, []))
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.length == 32 or len([t for t in part if t == packing.END_ID]) == 1
        found[r.doc_id] += part
    wanted = {i: [WORDS.get(w, 1) for w in (text or "").split()] + [packing.END_ID] for i, text in enumerate(texts)}
    assert found == wanted
    assert sum(map(len, ids.values())) == sum(map(len, wanted.values()))
    assert max(map(len, ids.values())) <= 32


def test_groups_exchange_until_the_bound_is_met(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    lengths = np.random.default_rng(5).integers(1, 60, 2000).tolist()
    pieces = spark.createDataFrame([(n, None) for n in lengths], "length long, sequence_id long")
    rows = packing.pack(pieces, capacity=100).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert max(ends.values()) <= 100
    assert len(ends) == -(-sum(lengths) // 100)


def _fewest(lengths, capacity, rooms=()):
    """The fewest sequences for a few pieces, by trying every placement."""
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    tries = [_fewest(rest, capacity, (*rooms, capacity - first))]
    for room in {r for r in rooms if r >= first}:
        left = list(rooms)
        left.remove(room)
        tries.append(_fewest(rest, capacity, (*left, room - first)))
    return min(tries)


def test_bound_never_exceeds_the_optimum():
    draw = np.random.default_rng(1)
    met = 0
    for _ in range(60):
        lengths = draw.integers(1, 21, 7)
        bound = packing.least_sequences(np.bincount(lengths, minlength=21))
        best = _fewest(lengths.tolist(), 20)
        assert -(-lengths.sum() // 20) <= bound <= best
        met += bound == best
    assert met > 45
    assert packing.least_sequences(np.bincount([11] * 9, minlength=21)) == 9


def test_empty_table(spark, tokenizer):
    documents = _documents(spark, ["a"]).limit(0)
    assert packing.pack(packing.token_pieces(documents, tokenizer)).count() == 0


def test_long_text_is_encoded_in_blocks(spark, tokenizer):
    text = "a b c zz\n" * 150_000
    rows = packing.token_pieces(_documents(spark, [text, "b"]), tokenizer, with_ids=False).collect()
    assert sum(r.length for r in rows if r.doc_id == 0) == 600_001


def test_remembered_words_keep_their_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 2)
    with open(tokenizer, encoding="utf-8") as model:
        encoder = packing.Encoder(model.read())
    for text in ("a b", "a c new", "b a", "c c b", "zz a b c", ""):
        wanted = [WORDS.get(w, 1) for w in text.split()]
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == wanted
        assert np.frombuffer(encoder.encode_long(text.encode()), "<u4").tolist() == wanted
