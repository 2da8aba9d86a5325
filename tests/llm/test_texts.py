"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import leaks, licenses, near_copies, repeats, scoring

DOCS = "doc_id long, text string"


def shingles(text, n):
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}


def edited_copies(count, seed):
    rnd = random.Random(seed)
    base = [[rnd.choice("abcdefghijklmnop") * rnd.randrange(1, 3) for _ in range(n)] for n in (1, 2, 5, 12, 13, 40, 60)]
    rows = []
    for i in range(count):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(3)):
            words[rnd.randrange(len(words))] = rnd.choice("qrstuvwxyz")
        rows.append((i if i % 50 else None, " ".join(words)))
    return [*rows, (1000, None), (1001, ""), (7, rows[8][1])]


@pytest.mark.parametrize("ranges", [None, 7, 1_000_003])
def test_repeats_match_brute_force(spark, ranges):
    rnd, window = random.Random(1), 50
    parts = ["ab ", "é", "abc" * 9, " " * 30, "xyz " * 20, "q"]
    rows = [(rnd.randrange(60), "".join(rnd.choice(parts) for _ in range(rnd.randrange(30)))) for _ in range(80)]
    rows += [(3, None), (4, "")]
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - window + 1):
            first[data[k : k + window]] = min(first.get(data[k : k + window], i), i)
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1):
            if first[data[k : k + window]] < i:
                gone[k : k + window] = b"\1" * window
        kept = bytes(x for x, y in zip(data, gone) if not y)
        spans = sum(1 for k in range(len(data)) if gone[k] and not (k and gone[k - 1]))
        expected.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = repeats.repeat_digest(spark.createDataFrame(rows, DOCS), ranges).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(row[2] for row in expected)


def test_repeats_keep_whole_characters_and_other_columns(spark):
    shared = "é" * 60
    rows = [(1, "x" + shared, "a"), (2, "y" + shared[:-1] + "è", "b")]
    cut = repeats.cut_repeats(spark.createDataFrame(rows, DOCS + ", n_bytes string"), whole_characters=True)
    second = {r.row.doc_id: r for r in cut.collect()}[2]
    assert second.kept.decode() == "yè" and second.row.n_bytes == "b"


def copy_groups(rows, n, percent):
    """What ``near_copy_groups`` returns, from a comparison of all pairs."""
    sets, root = [shingles(t, n) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root[k]] = min(least.get(root[k], i), i)
    return [(i, len(sets[k]), least.get(root[k]) if sets[k] else i) for k, (i, _) in enumerate(rows)]


@pytest.mark.parametrize("n, percent, members", [(3, 90, 4000), (5, 80, 4000), (5, 80, 7)])
def test_near_copies_match_brute_force(spark, monkeypatch, n, percent, members):
    monkeypatch.setattr(near_copies, "MEMBERS", members)
    monkeypatch.setattr(near_copies, "OFTEN", members)
    rows = edited_copies(300, 2)
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS), n, percent).collect()
    assert sorted(map(tuple, found), key=str) == sorted(copy_groups(rows, n, percent), key=str)


def test_passages_of_unlike_documents_hide_no_near_copy(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "COMMON", 5)
    rnd, rows = random.Random(5), []
    passage = [f"shared{i}" for i in range(25)]
    for i in range(120):
        own = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice([20, 60, 150]))]
        for _ in range(rnd.choice([1, 1, 3])):
            words = own[:10] + passage + own[10:]
            for _ in range(rnd.randrange(1 + len(own) // 20)):
                words[rnd.randrange(len(words))] = f"edit{rnd.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    common = near_copies.common_ngrams(docs, 5)
    assert len(common) >= 21
    texts = [t.encode() for _, t in rows]
    sizes = np.array([len(t) for t in texts])
    slab = SimpleNamespace(data=np.frombuffer(b"".join(texts), np.uint8), ends=np.cumsum(sizes), ids=np.arange(len(rows)))
    sets = near_copies.ShingleSets(slab, 5)
    assert len(sets.keys(80, common)[0]) < len(sets.keys(80)[0])
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect())) == sorted(copy_groups(rows, 5, 80))


@pytest.mark.parametrize("often, cells", [(1, 50), (3, 1 << 22), (1000, 400)])
def test_blocks_connect_what_all_pairs_connect(monkeypatch, often, cells):
    monkeypatch.setattr(near_copies, "OFTEN", often)
    monkeypatch.setattr(near_copies, "CELLS", cells)
    rnd = random.Random(5)
    sets = [sorted(rnd.sample(range(12), rnd.randrange(4, 12))) for _ in range(60)]
    left = [k % 3 == 0 for k in range(60)]
    table = pa.table({"node": range(60), "tokens": pa.array(sets, pa.list_(pa.int64())), "left_over": left})
    near = lambda a, b: 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})
    pairs = [(a, b) for a in range(60) for b in range(60) if left[a] and not left[b] and near(a, b)]
    found = [(r["a"], r["b"]) for r in near_copies._compare(table, 80).to_pylist()]
    assert found and set(found) <= set(pairs) and _roots(found) == _roots(pairs)


def _roots(links):
    root = list(range(60))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def test_items_match_brute_force(spark):
    rows = edited_copies(120, 3)
    items = [(i, rows[k][1]) for i, k in enumerate((1, 5, 9, 20))] + [(8, None), (9, " ".join(rows[5][1].split()[:2]).upper())]

    def holds(text, item):  # a short item is one shingle of all its words
        n = min(5, len((item or "").split()))
        return n and len(shingles(item, n) & shingles(text, n)) >= 0.8 * len(shingles(item, n))

    expected = {(d, i) for d, text in rows for i, item in items if holds(text, item)}
    assert any(i == 9 and len(text.split()) > 2 for d, text in rows if text for i, item in items if holds(text, item))
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_items(docs, tests).collect()} == expected
    clean = [r for r in rows if not any(holds(r[1], item) for _, item in items)]
    left = leaks.without_items(docs.where("doc_id IS NOT NULL"), tests).collect()
    assert sorted(map(tuple, left), key=str) == sorted((r for r in clean if r[0] is not None), key=str)


def test_word_scores_match_brute_force(spark):
    rows = [(i, t) for i, (_, t) in enumerate(edited_copies(200, 4))] + [(None, "A zz")]
    texts = [(t or "").encode().lower().split() + [None] for _, t in rows]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    counts = Counter(w for words, out in zip(texts, held) if not out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in scoring.held_out_scores(spark.createDataFrame(rows, DOCS)).collect()}
    for (i, _), words, out in zip(rows, texts, held):
        plain = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert tuple(found[i])[1:5] == (out, len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(plain) and found[i].score < 0


def test_letters_of_unseen_words_count(spark):
    rnd = random.Random(6)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(4))
    rows = [(i, " ".join(word() for _ in range(30)), True) for i in range(40)]
    rows += [(100, "nokibatime", False), (101, "xqzvwkjhpf", False), (102, "xqzvwkjhpfxqzvwkjhpf", False)]  # made-up words
    docs = spark.createDataFrame(rows, DOCS + ", learn boolean")
    found = {r.row.doc_id: r for r in scoring.score_texts(docs, "learn").collect()}
    assert found[100].base_score == found[101].base_score
    assert found[100].score > found[101].score + 3 > found[102].score + 6


def test_order_of_words_counts(spark):
    rnd = random.Random(7)
    after = {k: [rnd.randrange(40) for _ in range(2)] for k in range(40)}  # what may follow each word

    def text():
        words = [rnd.randrange(40)]
        while len(words) < 60:
            words.append(rnd.choice(after[words[-1]]))
        return [f"w{k}" for k in words]

    rows = [(i, " ".join(text()), True) for i in range(200)]
    own = text()
    rows += [(300, " ".join(own), False), (301, " ".join(rnd.sample(own, len(own))), False)]
    found = {r.row.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, DOCS + ", learn boolean"), "learn").collect()}
    assert found[300].base_score == pytest.approx(found[301].base_score)
    assert found[300].score > found[301].score + 20 and found[300].score > found[300].base_score + 20


def test_license_names_match_brute_force(spark):
    texts = [None, "", "MIT license, mit LICENSE", "the gnu general public license. CC-BY", "apache licenses", "é mit é license"]
    texts.append("x " * 30 + "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software")
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for i, text in enumerate(texts):
        words, places, labels = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), [], set()
        for name, label in licenses.NAMES:
            size = len(name.split())
            hits = [k for k in range(len(words)) if " ".join(words[k : k + size]) == name]
            places, labels = places + hits, labels | ({label} if hits else set())
        expected = (i, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert tuple(found[i])[:6] == expected
    assert found[6].labels == "mit-notice"


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert not repeats.repeat_digest(none).count() and not near_copies.near_copy_groups(none).count()
    assert not scoring.held_out_scores(none).count() and not licenses.scan_licenses(none).count()


def test_window_hashes_tell_windows_apart():
    from shopflow.llm.hashing import WindowHashes

    data = np.frombuffer(b"abcabcabd" * 5, np.uint8)
    for length in (1, 3, 7):
        codes = WindowHashes(data).of(length)
        windows = [data[k : k + length].tobytes() for k in range(len(data) - length + 1)]
        assert len(codes) == len(windows) and len(set(codes.tolist())) == len(set(windows)) == len(set(zip(codes.tolist(), windows)))


def test_only_sets_that_may_be_similar_are_fetched(spark, monkeypatch):
    # Made-up texts: all share a passage of 120 words, and only the last two are nearly the same.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=6))
    passage = [word() for _ in range(120)]
    rows = [(i, " ".join([*passage, *[word() for _ in range(80)]])) for i in range(30)]
    rows.append((30, rows[29][1] + " end"))
    wanted, listed = set(), near_copies.id_list
    monkeypatch.setattr(near_copies, "id_list", lambda ids: wanted.update(r[0] for r in ids.collect()) or listed(ids))
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: min(i, 29) for i in range(31)}
    assert wanted == {29, 30}


def test_sketches_never_hide_a_similar_set():
    rnd = np.random.default_rng(4)
    for size in (1, 63, 64, 65, 130, 1000):
        pool = rnd.integers(0, 2**63, 2 * size).astype(np.uint64)
        sets = [np.sort(rnd.permutation(pool)[: rnd.integers(1, 2 * size + 1)]) for _ in range(40)]
        sizes = np.array([len(s) for s in sets])
        made = near_copies.ShingleSets.sketches(SimpleNamespace(sizes=sizes, hashes=np.concatenate(sets)))
        assert len(made) == len(sets)
        sketches = near_copies.Sketches(made)
        for a in range(40):
            for b in range(a):
                width = min(sketches.widths[a], sketches.widths[b])
                x, y = (sketches.folded(np.array([i]), width)[0] for i in (a, b))
                assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(sets[a], sets[b]))
