"""Operators on texts, against plain versions over small rows that hold odd cases.

All texts, labels and personal data here are made up for the tests.
"""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import decontaminate, personal_data, quality, repeated_lines, toxicity
from fundlake.llm.staging import Staging, read

SCHEMA = "doc_id long, text string"


def test_overlap_equals_window_search(spark, prose):
    long_item, short_item = prose(14), prose(3)
    items = spark.createDataFrame([(1, long_item), (2, short_item), (3, None), (4, ""), (None, long_item)], "item_id long, text string")
    texts = [f"{prose(20)} {long_item.upper()}, {prose(5)}", f"x {short_item}. y", " ".join(long_item.split()[:9]), None, "", prose(30),
             f"{long_item} {long_item}"]
    found = decontaminate.with_overlap(spark.createDataFrame(list(enumerate(texts)), SCHEMA), items)
    rows = found.select("doc_id", "overlap.n_words", decontaminate.hit_words(F.col("overlap")).alias("hits"), "overlap.items").collect()
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in rows} == {
        0: (39, 14, ["", "1"]), 1: (5, 3, ["2"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (30, 0, []), 6: (28, 28, ["", "1"])}


def test_blocks_of_items_give_the_same_overlap(spark, prose, monkeypatch):
    passages = [prose(15) for _ in range(12)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    documents = spark.createDataFrame([(0, " ".join(passages[:4])), (1, f"{passages[5]} {prose(9)} {passages[7]}"), (2, prose(9))], SCHEMA)
    once = decontaminate.with_overlap(documents, items).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 400)
    assert decontaminate.with_overlap(documents, items).collect() == once


def test_identifiers_equal_plain_patterns():
    text = "a@b.c x@y 1.2.3.4.5 999.1.1.1 card 4111 1111 1111 1111 +49 (30) 1234567 + 1 é z.q@x-y.org@k.de"
    spans = [(text[a:b], personal_data.KINDS[k]) for a, k, b in personal_data.identifiers(text)]
    assert spans == [("a@b.c", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+49 (30) 1234567", "phone"), ("z.q@x-y.org", "email")]
    assert personal_data.identifiers(None) == personal_data.identifiers("") == []


def test_terms_that_reveal_an_identifier_are_found_and_removed(spark, prose):
    known = [(i, f"{prose(8)} write to zorblax at mail{i % 2}@example.org {prose(8)}") for i in range(0, 20, 2)]
    other = [(100 + i, f"{prose(12)} write to {prose(12)}") for i in range(700)]
    documents = spark.createDataFrame([*known, *other, (900, "ask zorblax"), (901, None), (902, "")], SCHEMA)
    terms = personal_data.revealing_terms(documents, Staging(spark, "test"))
    assert [r.term for r in terms.collect()] == ["zorblax"]
    found = personal_data.with_personal_data(documents.where("doc_id in (0, 900, 901, 902)"), terms)
    clean = {r.doc_id: r.t for r in found.select("doc_id", personal_data.sanitised(F.col("text"), F.col("personal_data")).alias("t")).collect()}
    assert clean[900] == "ask " and clean[901] is None and clean[902] == ""
    assert "<EMAIL>" in clean[0] and "zorblax" not in clean[0]


def test_repeated_line_sequences_keep_their_first_place(spark, prose):
    block = [prose(6) for _ in range(30)]
    texts = ["\n".join([prose(5), *block]), "\n".join([*(prose(5) for _ in range(3)), *block, prose(5)]), None, "", "one line", "one line"]
    documents = spark.createDataFrame([*enumerate(texts), (5, "one line")], SCHEMA).withColumn("removed_lines", F.lit("x"))
    rows = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(documents).collect()}
    assert rows[0].text == texts[0] and rows[1].removed_lines >= 15
    assert sum(line in rows[1].text for line in block) == 30 - rows[1].removed_lines
    assert [rows[i].text for i in (2, 3, 4, 5)] == texts[2:]


def test_short_repeated_sequences_go_in_full(spark, prose):
    def plain(texts):
        seen, out = set(), []
        for text in texts:
            lines, gone = text.split("\n"), set()
            written = [i for i, line in enumerate(lines) if line.strip()]
            for i, j in zip(written, written[1:], strict=False):
                if (lines[i], lines[j]) in seen:
                    gone |= {*range(i, j + 1)}
                seen.add((lines[i], lines[j]))
            out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
        return out

    texts = []
    for size in (2, 2, 2, 2, 3, 5, 10):
        block = "\n".join(prose(5) for _ in range(size))
        texts += [block, f"{prose(4)}\n{block}\n{prose(4)}", block]
    single = prose(6)
    texts += [f"{single}\n\n\n{prose(4)}", f"{prose(4)}\n\n\n{single}", "x\n\ny", "z\nx\n\ny\n", "a\na\na"]
    rows = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], SCHEMA)).collect()}
    assert [rows[i].text for i in range(len(texts))] == plain(texts)
    assert rows[2].text == "" and (rows[4].removed_chunks, rows[4].removed_lines) == (1, 2)
    assert rows[21].text == texts[21] and rows[22].text == texts[22]


def test_equal_passages_of_lines_are_cut_into_equal_chunks(spark, prose):
    passage = [prose(5) for _ in range(40)]
    texts = ["\n".join([*(prose(4) for _ in range(n)), *passage, prose(4)]) for n in (1, 6)]
    rows = spark.createDataFrame([*enumerate(texts), (2, "one"), (3, ""), (4, None)], SCHEMA)
    chunks = {r.doc_id: r.c for r in rows.select("doc_id", repeated_lines.line_chunks(F.col("text")).alias("c")).collect()}
    held = [{c.chunk for c in chunks[i]} for i in (0, 1)]
    assert len(held[0] & held[1]) >= len(held[0]) - 3 >= 3
    for i, text in enumerate(texts):
        pairs = [(p["at"], p["until"]) for c in chunks[i] for p in c.pairs]
        assert pairs == [(n, n + 1) for n in range(text.count("\n"))]
    assert chunks[2] == chunks[3] == [] and chunks[4] is None


def test_misspelt_and_inflected_words_match_the_lexicon():
    automaton = toxicity.LexiconAutomaton(("moron", "scum"), ("lowei",))
    words = ("moron", "morron", "mron", "m0ron", "maroon", "scun", "loweiung", "lowe", "")
    assert [automaton.match(w) for w in words] == ["own", "misspelt", "misspelt", "misspelt", None, None, "stem", None, None]


def test_marks_outside_ascii_end_words(spark):
    model = toxicity.ToxicityModel(("moron", "idiot"), ("idio",), (0.0,) * 6)
    texts = ["a moron here", "moron\u2026", "a moron\u2019s day", "\u2014moron\u2014", "moron_", "\u201cmoron\u201d", "\u00abmoron\u00bb", "idiiot"]
    documents = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    found = documents.select(toxicity.evidence(model.words, model.stems)("text").alias("e")).collect()
    assert [(r.e.own, r.e.quoted, r.e.misspelt) for r in found] == [(1, 0, 0)] * 5 + [(0, 1, 0)] * 2 + [(0, 0, 1)]


def test_spans_of_terms_and_identifiers_are_in_order(spark):
    documents = spark.createDataFrame([(1, "Zarquon wrote x@y.org to Zarquon"), (2, None)], SCHEMA)
    terms = spark.createDataFrame([("zarquon",)], "term string")
    found = personal_data.with_personal_data(documents, terms).collect()
    assert [[(personal_data.KINDS[s.kind], s.start, s.end) for s in r.personal_data] for r in found] == [
        [("term", 0, 7), ("email", 14, 21), ("term", 25, 32)], []]


def test_identifiers_are_counted_by_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    rows = [(1, "+49 30 1234567, 1.2.3.4, 5.6.7.8"), (2, "a@b.example 4111 1111 1111 1111"), (3, "1.2.3.4"), (4, None),
            (5, f"{'0' * 5000}1.2.3.4")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.personal_data_spans(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 2, 0, 1), (2, 1, 0, 1, 0), (3, 0, 1, 0, 0), (4, 0, 0, 0, 0), (5, 0, 1, 0, 0)]


def test_calibration_converges_on_nearly_separable_classes():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 1))
    y = (x[:, 0] + draw.normal(size=1500) * 0.03 > 0.5).astype(int)
    inputs = np.column_stack([x, x ** 2, x ** 3, x * 1.001 + draw.normal(size=(1500, 1)) * 1e-4])
    weights = quality._logistic(inputs, y)
    assert (((inputs @ weights[1:] + weights[0]) > 0) == y).mean() > 0.97


@pytest.mark.parametrize(("scores", "label", "least"), [
    (quality.quality_scores, "quality", 0.85), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_hold_on_documents_they_did_not_learn_from(spark, tables_dir, scores, label, least):
    folder = re.sub(r"sf0\.001$", "sf0.01", tables_dir)
    scored = scores(spark, folder)
    assert scored.count() == read(spark, folder, "documents").count()
    judged = scored.where("held_out").join(read(spark, folder, "labels"), "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
