"""Text probabilities, on small rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import scoring

SCHEMA = "doc_id long, text string, learn boolean, n_tokens string"


def made_up_rows(n=120):
    random = np.random.default_rng(3)
    names = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(names[k] for k in np.cumsum(random.integers(0, 3, 40)) % 60), i % 5 != 0, "x") for i in range(n)]
    return rows + [(500, None, True, None), (501, "", False, None), (502, "W1  zebra\tw2\n", False, None), (None, "w1 w2", None, "y")]


@pytest.fixture(scope="module")
def scored(spark):
    return {
        parts: scoring.score_texts(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(parts, "doc_id"), "learn").toPandas()
        for parts in (1, 5)
    }


def test_scores_do_not_depend_on_how_the_texts_are_spread(scored):
    one, many = (
        {r.row["doc_id"]: (r.score, r.bits_per_byte) for r in scored[parts].itertuples()} for parts in (1, 5)
    )
    assert one.keys() == many.keys() and len(one) == 124
    for doc, values in one.items():
        assert many[doc] == pytest.approx(values, rel=1e-9)


def test_base_scores_match_word_frequencies(scored):
    texts = {r[0]: (re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) + ["\n"], r[2]) for r in made_up_rows()}
    counts = Counter(w for tokens, learn in texts.values() if learn for w in tokens)
    total = sum(counts.values())
    for r in scored[5].itertuples():
        tokens, _ = texts[r.row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base)


def test_context_and_spelling_matter(spark):
    rows = made_up_rows() + [(600, "w1 w2 w3 w4 w5 w6 w7 w8", False, None), (601, "w1 w40 w22 w4 w51 w6 w33 w8", False, None),
                             (602, "w1 w99", False, None), (603, "w1 qxzjkvbqpy", False, None)]
    found = {r.row.doc_id: r.score for r in scoring.score_texts(spark.createDataFrame(rows, SCHEMA), "learn").collect()}
    assert found[600] > found[601] + 2  # words in their usual order
    assert found[602] > found[603]  # an unseen word spelled like known ones


def test_mixed_probabilities_of_each_cell_add_up_to_one():
    tallies = np.random.default_rng(1).integers(0, 4, (1 << 18, 2))
    logs = scoring._refined(tallies).reshape(-1, 2)
    assert np.allclose(np.exp(logs.astype(float)).sum(axis=1), 1, atol=1e-5)


def test_empty_table_and_nothing_learned(spark):
    assert scoring.score_texts(spark.createDataFrame([], SCHEMA), "learn").count() == 0
    rows = scoring.score_texts(spark.createDataFrame([(1, "a b", False, None)], SCHEMA), "learn").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0)] and np.isfinite(rows[0].score)
