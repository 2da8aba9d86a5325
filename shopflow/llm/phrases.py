"""Word sequences that stand together more often than their parts, mined from stripes.

A stripe belongs to a prefix: it counts the words that follow the prefix. Stripes of equal prefixes are added
up word by word. A stripe is held as rows ``prefix, next, a``, so that the stripe of a very frequent word is
spread over many tasks. Its rows are the extensions of the prefix, which are the prefixes of the next longer
stripes; they give the totals of these, and the largest counts give what a phrase is subsumed by.

A phrase is never more frequent than the phrases inside it. So the stripes of a length need rows only where the
two phrases that are one word shorter may be frequent. Tasks look this up in a bitmap of bounded size: a set bit
may be wrong, which costs a row that a later filter drops; an unset bit is always right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.hashing import mixed, words
from shopflow.llm.slabs import Slab, over_slabs, stored

PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_GAPS = _ENDS | np.isin(np.arange(256), list(b" \t"))
BITS_PER_PHRASE = 32  # at which one absent phrase in 32 is taken for a frequent one
MOST_BITS = 1 << 28  # 32 MB on each executor; beyond it, more rows are counted in vain
_BUCKET = 1 << 15  # bits in a row of the bitmap


def mine_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, subsumed: int = 80, top: int = 2000,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Letters A-Z count as a-z. Texts are split into pieces at ``PIECE_ENDS`` and these into words at spaces and
    tabs. A candidate is a phrase of 2 to ``longest`` words that occurs ``a >= least`` times within pieces, overlaps
    included. Cut in two parts that occur ``l`` and ``r`` times, it scores ``floor(2000000 * a / (l + r))``; its
    lowest-scoring cut counts, of equal ones the first. Candidates inside a longer one with ``subsumed`` % of their
    count are left out. Phrases rank by score, then count, then text (by bytes). ``n`` is the number of words of
    the language. A null language is ``und``; a null text has no words. Repeated rows count as often as they stand.

    Words and phrases are told apart by 64-bit hashes while they are counted.
    """
    docs = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.lit(0).alias("id"))
    counted = over_slabs(docs, _count_words, "lang string, id long, word string, a long", "text", "id")
    counted = stored(counted.groupBy("lang", "id", "word").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | F.col("word").isNull()), "words")
    totals = counted.where("word IS NULL").select("lang", F.col("a").alias("n"))
    known = counted.where("word IS NOT NULL").where(F.col("a") >= least)
    levels = [known.select("id", "lang", F.array("word").alias("words"), "a")]
    for length in range(2, longest + 1):
        levels.append(stored(_extended(docs, levels[-1], known, length, least), "phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return _ranked(_scored(phrases.drop("id")), phrases, totals, subsumed, top)


def _extended(docs: DataFrame, shorter: DataFrame, known: DataFrame, length: int, least: int) -> DataFrame:
    """Frequent phrases of ``length`` words, from the stripes of the frequent phrases that are a word shorter."""
    stripes = over_slabs(docs, _stripes(_bitmap(shorter), length), "prefix long, next long, a long", "text", "id")
    merged = stripes.groupBy("prefix", "next").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    prefixes = shorter.select(F.col("id").alias("prefix"), "lang", "words")
    nexts = known.select(F.col("id").alias("next"), "word")
    return merged.join(prefixes, "prefix").join(nexts, "next").select(
        _turned(F.col("prefix")).bitwiseXOR(F.col("next")).alias("id"), "lang", F.concat("words", F.array("word")).alias("words"), "a"
    )


def _bitmap(phrases: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for ids that may belong to ``phrases``."""
    bits = _BUCKET
    while bits < min(MOST_BITS, BITS_PER_PHRASE * phrases.count()):
        bits *= 2
    at = F.col("id").bitwiseAND(F.lit(bits - 1))
    rows = phrases.groupBy(F.shiftright(at, 15).alias("bucket")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit(_BUCKET - 1))).alias("bits"))
    held = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        held[row["bucket"] * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    sent = phrases.sparkSession.sparkContext.broadcast(held)

    def maybe(ids: np.ndarray) -> np.ndarray:
        at = ids & np.uint64(bits - 1)
        return (sent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    return maybe


def _turned(x: Column) -> Column:
    """The 64 bits one place to the left, the first to the end. A phrase's id is the turned id of its prefix,
    XOR the id of its last word."""
    return F.shiftleft(x, 1).bitwiseOR(F.shiftrightunsigned(x, 63))


def _turned_by(x: np.ndarray, places: int) -> np.ndarray:
    return x << np.uint64(places) | x >> np.uint64(64 - places) if places else x


def _read(slab: Slab) -> tuple[np.ndarray, ...]:
    """Start, end, id and language of each word, and whether the next one stands in the same piece."""
    starts, stops, ids = words(slab.data, slab.ends, _GAPS)
    doc = np.searchsorted(slab.ends, starts, "right")
    coded = slab.rows.field("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "big") for x in coded.dictionary.to_pylist()], np.uint64)
    langs = np.asarray(coded.indices)[doc]
    piece = np.cumsum(_ENDS[slab.data], dtype=np.int32)[starts] if len(slab.data) else starts
    joined = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])
    return starts, stops, mixed(ids ^ salts[langs]) if len(ids) else ids, langs, coded.dictionary, joined


def _count_words(slab: Slab) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts, and for each language a row without a word that counts all."""
    starts, stops, ids, langs, names, _ = _read(slab)
    order = np.argsort(ids)
    heads = np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] ^ np.uint64(1)))
    first, counts = order[heads], np.diff(np.append(heads, len(ids)))
    totals = np.bincount(langs, minlength=len(names))
    text = slab.data.copy()
    text[(text >= 65) & (text <= 90)] += 32
    text = text.tobytes()
    found = [text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
    yield pa.record_batch(
        [
            names.take(pa.array(np.append(langs[first], np.arange(len(names))))),
            pa.array(np.append(ids[first], np.zeros(len(names), np.uint64)).view(np.int64)),
            pa.array([*found, *[None] * len(names)], pa.binary()).cast(pa.string()),
            pa.array(np.append(counts, totals)),
        ],
        ["lang", "id", "word", "a"],
    )


def _stripes(maybe: Callable[[np.ndarray], np.ndarray], length: int) -> Callable[[Slab], Iterator[pa.RecordBatch]]:
    def count(slab: Slab) -> Iterator[pa.RecordBatch]:
        *_, ids, _, _, joined = _read(slab)
        n = max(0, len(ids) - length + 1)
        shorter = np.zeros(n + 1 if n else 0, np.uint64)
        for k in range(length - 1):
            shorter ^= _turned_by(ids[k : k + len(shorter)], length - 2 - k)
        whole = np.ones(n, bool)
        for k in range(length - 1):
            whole &= joined[k : k + n]
        likely = maybe(shorter)
        at = np.flatnonzero(whole & likely[:-1] & likely[1:])
        prefix, last = shorter[at], ids[at + length - 1]
        keys = _turned_by(prefix, 1) ^ last
        order = np.argsort(keys)
        heads = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] ^ np.uint64(1)))
        counts = np.diff(np.append(heads, len(keys)))
        first = order[heads]
        yield pa.record_batch(
            [pa.array(prefix[first].view(np.int64)), pa.array(last[first].view(np.int64)), pa.array(counts)], ["prefix", "next", "a"]
        )

    return count


def _scored(phrases: DataFrame) -> DataFrame:
    """``lang, words, a`` of each candidate with its lowest-scoring cut as ``cut`` (score, k, l, r)."""
    parts = phrases.select("lang", F.col("words").alias("part"), F.col("a").alias("f"))
    cuts = phrases.where(F.size("words") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.slice("words", F.lit(1), F.col("k"))).join(parts, ["lang", "part"]).withColumnRenamed("f", "l")
    rest = F.slice("words", F.col("k") + 1, F.size("words"))
    cuts = cuts.withColumn("part", rest).join(parts, ["lang", "part"]).withColumnRenamed("f", "r")
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)")
    return cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _ranked(scored: DataFrame, phrases: DataFrame, totals: DataFrame, subsumed: int, top: int) -> DataFrame:
    # What holds a phrase with k more words also holds one with a single word more, at least as often.
    longer = phrases.where(F.size("words") > 2)
    inner = [longer.select("lang", F.slice("words", at, F.size("words") - 1).alias("words"), "a") for at in (F.lit(1), F.lit(2))]
    held = inner[0].unionByName(inner[1]).groupBy("lang", "words").agg(F.max("a").alias("most"))
    alone = F.coalesce(F.col("most"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * subsumed
    left = scored.join(held, ["lang", "words"], "left").where(alone)
    named = left.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)  # each task sends no more than that
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
