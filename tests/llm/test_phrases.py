"""Phrase mining against a brute-force version, on small rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from shopflow.llm.phrases import mine_phrases

DOCS = "doc_id long, text string, lang string, a long"


def brute_force(rows, least, longest, subsumed, top):
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in kept.items():
            inside = any(
                len(q) > len(p) and 100 * b >= subsumed * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in kept.items()
            )
            if not inside:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], score))
        for i, (_, _, phrase, a, l, r, score) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, i, phrase.decode(), a, l, r, totals[lang], score))
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "été", "a", "b", "ß", "x-y", " ", "zz"]
    runs = ["new york city hall", "of the", "a a a a a", "big\tdata  set"]
    rows = []
    for i in range(150):
        words = [rng.choice(runs) if rng.random() < 0.4 else rng.choice(vocabulary) for _ in range(rng.randrange(12))]
        text = "".join(w + rng.choice([" ", " ", " ", " ", ". ", ",", "\n"]) for w in words)
        rows.append((i, text, rng.choice(["en", "de", None, "und"]), 7))
    rows += [(1, None, "en", 0), (2, "", None, 0), (3, " . ", "fr", 0), (None, "a b " * 3000, "de", 0), *rows[:20]]
    for least, top in ((3, 2000), (5, 7)):
        found = mine_phrases(spark.createDataFrame(rows, DOCS), least=least, top=top)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, least, 4, 80, top)


def test_no_documents_have_no_phrases(spark):
    found = mine_phrases(spark.createDataFrame([], DOCS))
    assert found.count() == 0
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
