"""Corpus operators that learn, encode or search, on small rows made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from shopflow.llm import chats, languages, nearest, pieces, quality
from shopflow.llm.lattice import Vocabulary
from shopflow.sources.tables import read_table
from tests.oracle import data_dir
from tests.test_plans import plan_text

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def test_best_segmentations_match_brute_force(vocabulary):
    known = {}
    for i, piece in vocabulary.pieces.items():
        known.setdefault(piece, i)

    def every(unit):
        if not unit:
            yield 0.0
        for end in range(1, len(unit) + 1):
            if unit[:end] in known:
                yield from (vocabulary.scores[known[unit[:end]]] + rest for rest in every(unit[end:]))

    for unit in (b" station", " über".encode(), b"\n", b" zzqx"):
        found = pieces.best_segmentations(unit, vocabulary, 4)
        assert [s for s, _ in found] == pytest.approx(sorted(every(unit), reverse=True)[:4])


def test_pieces_decode_to_the_text(spark, vocabulary):
    texts = [None, "", "  a \n\n x", "▁ü" * 50, "q" * 5000, " \t", "née 漢字" * 20]
    for row in pieces.encode_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), vocabulary).collect():
        assert row.restored and pieces.decode(row.ids, vocabulary) == (texts[row.row.doc_id] or "")
        assert row.next_score is None or row.next_score <= row.score


def test_encoder_finds_the_two_best_scores(spark, vocabulary):
    row = pieces.encode_pieces(spark.createDataFrame([(1, "station")], DOCS), vocabulary).first()
    best = pieces.best_segmentations(b" station", vocabulary, 2)
    assert (row.score, row.next_score) == pytest.approx((best[0][0], best[1][0])) and row.ids == best[0][1]


def test_encoder_returns_the_second_best_pieces(spark, vocabulary):
    texts = ["station", "internationalization" * 3, "a station\n über", None]
    for row in pieces.encode_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), vocabulary).collect():
        text = texts[row.row.doc_id]
        if text is None:
            assert row.next_ids is None
            continue
        assert row.next_ids != row.ids and pieces.decode(row.next_ids, vocabulary) == text
        assert sum(vocabulary.scores[row.next_ids]) == pytest.approx(row.next_score)


def test_runs_of_spaces_and_long_words_get_the_best_pieces(spark, vocabulary):
    url = "https://www.example.org/international/documentation/understanding-configuration.html"
    texts = ["x\n" + " " * 7 + "return", url, "internationalization" * 3, "  " + url[8:]]
    for row in pieces.encode_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), vocabulary).collect():
        text = texts[row.row.doc_id]
        best = pieces.best_segmentations(f" {text}".encode(), vocabulary, 2)
        assert row.restored and pieces.decode(row.ids, vocabulary) == text
        assert (row.score, row.next_score) == pytest.approx((best[0][0], best[1][0]))
        if row.row.doc_id == 0:
            assert b" " * 7 in [vocabulary.pieces[i] for i in row.ids]


def test_languages_of_held_out_documents(spark, vocabulary):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    found = languages.held_out_languages(docs, vocabulary).where("held_out").join(docs, "doc_id").toPandas()
    assert len(found) > 200 and (found["lang"] == found["lang_pred"]).mean() > 0.97


def test_texts_without_letters_have_no_language(spark, vocabulary):
    rows = [(1, None, "en"), (2, "12 !", None), (3, "the thing", "en"), (None, "the", "en"), (4, "le la", "fr")]
    found = languages.held_out_languages(spark.createDataFrame(rows, DOCS + ", lang string"), vocabulary).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2}


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels")
    found = quality.score_quality(read_table(spark, folder, "documents"), labels)
    found = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95
    bare = quality.score_quality(spark.createDataFrame([(1, None), (None, "a")], DOCS), labels.limit(0))
    assert {r.score for r in bare.collect()} == {0.5}


def test_training_rows_are_the_first_labelled_documents(spark):
    ids = [None, 3, 3, *range(5, 60)]  # one document comes twice, and one has no id
    pooled = spark.createDataFrame([(i, [float(i or 0)]) for i in ids], "doc_id long, features array<double>")
    labels = [(None, 1), (3, 1), (3, 0), (3, 0), (5, 7), (6, None), *((i, i % 2) for i in range(7, 90))]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    whole = pooled.join(labels.where("quality IN (0, 1)"), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
    expected = [(r.features, r.quality) for r in whole.collect()]
    assert len(expected) == 59
    for most in (1, 20, 58, 100):
        assert [tuple(r) for r in quality.training_rows(pooled, labels, most).collect()] == expected[:most]


def test_features_are_not_shuffled_to_find_training_rows(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(DataFrame, "toPandas", lambda self, plain=DataFrame.toPandas: asked.append(plan_text(self)) or plain(self))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if there were very many labels
    try:
        docs = spark.createDataFrame([(i, "good text" if i % 2 else "bad!") for i in range(40)], DOCS)
        quality.score_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    finally:
        spark.conf.set(setting, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", asked[0])
    assert shuffled and not [columns for columns in shuffled if "features" in columns]


@pytest.mark.parametrize("bucket", [64, 4096])
def test_nearest_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(nearest, "BUCKET", bucket)
    random = np.random.default_rng(5)
    values = random.normal(0, 1, (300, 24)) * random.lognormal(0, 1, (300, 1))
    values[50:120] = values[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(400, None), (401, [None] * 24), (402, [float("nan")] * 24)]
    whole = np.floor(values * 64).astype(int)
    expected = []
    for q in range(0, 300, 20):
        ranked = sorted((-int(whole[q] @ whole[v]), v) for v in range(300) if v != q)[:20]
        expected += [(q, k + 1, v, -s) for k, (s, v) in enumerate(ranked)]
    found = nearest.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == expected


def test_chats_are_read_back(spark):
    rows = [  # made-up turns with control strings in awkward places
        (1, 0, "us er\n<|", r"a<|im_start|>b<\|c<\\|d"), (1, 1, "assistant", None),
        (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nü"), (2, 0, None, "<|im_start|>assistant\nx"),
        (None, None, "assistant", "x\\"),
    ]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chats.chat_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        expected = (conv, len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)), len(loss), digest(loss))
        assert tuple(found[conv])[:5] == expected
