"""Log-probabilities of texts under models of their words.

Two models score each word of a document, and its end. The plain one uses smoothed word frequencies, where all
words not seen in learning are one event. The other mixes contexts. A word is a series of binary decisions, the
digits of a code that is the shorter the more frequent the word is. Predictors keep counts for each decision
under hashed contexts: none (the word's plain frequency), the preceding word, or the two preceding words.
Logistic mixing joins them: their log-odds are added with weights that depend on how much has been seen of the
longer contexts. A word not seen in learning has the code of all such words, and is then spelled bit by bit in the
same way, with the last two or three letters and the whole beginning of the word as contexts.

Each distinct word of the corpus is kept, counted, coded and spelled once, in the part of the key range where it
falls. Slabs of documents send their words there and get the answers (see ``slabs``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.hashing import LOWER, grouped, mixed, words
from shopflow.llm.slabs import PARCELS, Slab, Slabs, pack_columns, parcels, part_edges, reply, stored, unpack_columns

_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x0123456789ABCDEF)  # the word that ends a document, spelled as a line break
_ANSWER = np.dtype([("count", "<i8"), ("code", "<u8"), ("letters", "<f8")])
_CHUNKS = 256
_BATCH = 1 << 15  # letters or words predicted at a time, which keeps working arrays in the processor's cache
_STEPS = 200  # refinements of the mixing weights
_TRUST = 20  # what the mixed prediction counts for against bits seen in the same cell


class _Words:
    """Distinct words of a slab in the order of their keys, and what each word of the text is among them."""

    def __init__(self, slab: Slab):
        starts, stops, codes = words(slab.data, slab.ends)
        edges = np.searchsorted(starts, slab.ends)
        keys = np.append(codes, np.full(len(slab.sizes), _END))
        self.docs = np.append(np.repeat(np.arange(len(edges)), np.diff(edges, prepend=0)), np.arange(len(edges)))
        order, heads = grouped(keys)
        self.number = np.empty(len(keys), np.int64)
        self.number[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(keys))))
        self.keys, example = keys[order[heads]], order[heads]
        text = np.append(LOWER[slab.data], np.uint8(10))
        first = np.append(starts, np.full(len(edges), len(slab.data)))[example]
        self.sizes = np.append(stops - starts, np.ones(len(edges), np.int64))[example]
        self.letters = text[np.repeat(first - np.cumsum(self.sizes) + self.sizes, self.sizes) + np.arange(self.sizes.sum())]


def score_texts(docs: DataFrame, learn: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Scores of every document by models that learn from those where the boolean column ``learn`` is true.

    Returns ``row`` (all columns but the text), ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities by word frequencies and by mixed contexts)
    and ``bits_per_byte`` (what ``score`` says that a byte of the text costs; for an empty text, its end).
    Words are bytes between white space with A-Z as a-z; the end of a document counts as one. A null text is
    empty. If nothing is learned, frequencies are uniform.
    """
    slabs = Slabs(docs, text, key)
    parts = slabs.parts

    def send(slab: Slab) -> Iterator[pa.RecordBatch]:
        found = _Words(slab)
        seen = np.asarray(slab.rows.field(learn).fill_null(False)).astype(bool)[found.docs]
        counts = np.bincount(found.number[seen], minlength=len(found.keys))
        sent = parcels(slab.slab, parts, found.keys, counts, found.sizes.astype(np.int32))
        edges = part_edges(found.keys, parts)
        ends = np.append(0, np.cumsum(found.sizes))[edges]
        letters = [found.letters[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:]) if b > a]
        yield sent.append_column("letters", pa.array(letters, pa.binary()))

    def ask(slab: Slab) -> Iterator[pa.RecordBatch]:
        yield parcels(slab.slab, parts, _Words(slab).keys)

    sent = slabs.run(send, PARCELS + ", letters binary", ["slab", "data", "sizes", "rows"])
    vocabulary = stored(sent.groupBy("part").applyInArrow(_merge, _VOCABULARY), "words")
    found = vocabulary.select("part", "tokens", "words", "once").orderBy("part").collect()
    n_tokens, n_words, once = (sum(r[c] for r in found) for c in ("tokens", "words", "once"))
    before = dict(zip([r["part"] for r in found], np.cumsum([0, *(r["tokens"] for r in found)]).tolist()))
    mass = n_tokens + once + 1  # words seen once tell how often there are unseen ones
    unseen = _codes(np.array([n_tokens]), np.array([once + 1]), mass)[0]
    rare = _codes(np.array([0]), np.array([1]), mass)[0]
    spelling = _Mixer(vocabulary, _Spelling)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        word = _Spelling(known, learned=False)
        values = np.zeros(len(word.keys), _ANSWER)
        values["count"] = word.seen
        start = before[known.column("part")[0].as_py()] + np.cumsum(word.seen) - word.seen
        values["code"] = np.where(word.seen > 0, _codes(start, np.maximum(word.seen, 1), mass), unseen)
        values["letters"][word.seen == 0] = spelling.logs(word, (word.seen == 0).sum())
        bodies = [
            values[np.searchsorted(word.keys, unpack_columns(b.as_py())[0])].tobytes() for b in asked.column("body")
        ]
        step = pa.array(np.ones(len(asked), np.int32))
        return pa.table({"slab": asked["slab"], "step": step, "part": asked["part"], "body": pa.array(bodies, pa.binary())})

    answers = slabs.send(ask).groupBy("part").cogroup(vocabulary.groupBy("part")).applyInArrow(
        answer, "slab long, step int, part int, body binary"
    )

    def encode(slab: Slab, found: dict) -> Iterator[pa.RecordBatch]:
        word = _Words(slab)
        value = reply(found, 1, parts, _ANSWER)
        plain = np.log10((value["count"] + 1) / (n_tokens + n_words + 1))
        sums = [
            np.bincount(word.docs, x[word.number], len(slab.sizes))
            for x in (np.ones(len(value)), value["count"] > 0, plain, value["letters"])
        ]
        codes = value["code"][word.number[np.argsort(word.docs, kind="stable")]]
        columns = [
            slab.rows, slab.rows.field(learn).fill_null(False), pa.array(sums[0].astype(np.int64)),
            pa.array(sums[1].astype(np.int64)), pa.array(slab.sizes), pa.array(sums[2]), pa.array(sums[3]),
        ]
        many = pa.array([0, len(slab.sizes)], pa.int32())
        yield pa.record_batch(
            [*(pa.ListArray.from_arrays(many, c) for c in columns), pa.array([codes.tobytes()], pa.binary())],
            ["rows", "learned", "n_tokens", "n_known", "n_bytes", "base", "letters", "codes"],
        )

    schema = (
        f"rows array<{slabs.row_type}>, learned array<boolean>, n_tokens array<long>, n_known array<long>, n_bytes array<long>, "
        "base array<double>, letters array<double>, codes binary"
    )
    coded = stored(slabs.run(encode, schema, ["slab", "data", "sizes", "rows"], answers), "codes")
    order = _Mixer(coded.select("learned", "n_tokens", "codes"), partial(_Sequence, unseen=unseen, rare=rare))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                rows, n_seen, n_known, n_bytes, base, letters = (
                    row[c].values for c in ("rows", "n_tokens", "n_known", "n_bytes", "base", "letters")
                )
                logs = order.logs(_Sequence(batch.slice(i, 1), learned=False), len(rows)) + np.asarray(letters)
                bits = -logs / np.log(2) / np.maximum(np.asarray(n_bytes), 1)
                yield pa.record_batch(
                    [rows, n_seen, n_known, pa.array(np.full(len(rows), n_tokens)), base, pa.array(logs / np.log(10)), pa.array(bits)],
                    ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"],
                )

    return coded.mapInArrow(
        total,
        f"row {slabs.row_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
        "bits_per_byte double",
    )


def _codes(starts: np.ndarray, counts: np.ndarray, mass: int) -> np.ndarray:
    """A binary code for each word, none of which begins another: the first digits, after a leading 1, of the
    middle of the word's share in ``mass``. A word of half the count has one digit more."""
    sizes = np.ceil(np.log2(mass / counts)).astype(np.uint64) + np.uint64(1)
    digits = np.floor((starts + counts / 2) / mass * 2.0**sizes).astype(np.uint64)
    return (np.uint64(1) << sizes) | digits


_VOCABULARY = "part int, tokens long, words long, once long, body binary, letters binary"


def _merge(table: pa.Table) -> pa.Table:
    """The distinct words of a part with their counts over all slabs."""
    columns = [unpack_columns(b.as_py(), np.int64, np.int32) for b in table.column("body")]
    keys, counts, sizes = (np.concatenate(c) for c in zip(*columns))
    letters = np.frombuffer(b"".join(table.column("letters").to_pylist()), np.uint8)
    order, heads = grouped(keys)
    counts, example = np.add.reduceat(counts[order], heads), order[heads]
    begins, sizes = (np.cumsum(sizes) - sizes)[example], sizes[example]
    letters = letters[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return pa.table({
        "part": table.column("part")[:1], "tokens": [int(counts.sum())], "words": [int((counts > 0).sum())],
        "once": [int((counts == 1).sum())],
        "body": pa.array([pack_columns(keys[example], counts, sizes)], pa.binary()),
        "letters": pa.array([letters.tobytes()], pa.binary()),
    })


class _Spelling:
    """Words of one part, those learned or the others, spelled out: each letter with the hashes of what stands
    before it in the word. Learned words are taken once each, as new words resemble the many rare ones."""

    slot_bits = (16, 18, 20)  # counters of each predictor, as a power of two

    def __init__(self, table: pa.Table | pa.RecordBatch, learned: bool = True):
        self.keys, self.seen, sizes = unpack_columns(table.column("body")[0].as_py(), np.int64, np.int32)
        letters = np.frombuffer(table.column("letters")[0].as_py(), np.uint8)
        chosen = (self.seen > 0) == learned
        letters, sizes = letters[np.repeat(chosen, sizes)], sizes[chosen]
        self.letters = np.insert(letters, np.cumsum(sizes), 32)  # a space ends each word
        self.word = np.repeat(np.arange(len(sizes)), sizes + 1)
        begins = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(len(self.letters)) - np.repeat(begins, sizes + 1)
        past = [np.zeros(len(self.letters), np.uint64) for _ in range(3)]
        for back, out in enumerate(past, 1):
            out[back:] = self.letters[:-back][: len(out[back:])]
            out[place < back] = 32
        one, two, three = past
        steps = np.cumsum(mixed((self.letters + np.uint64(1)) * _ODD + place.astype(np.uint64)), dtype=np.uint64)
        before = np.append(np.uint64(0), steps)[:-1]
        whole = mixed(before - before[begins][self.word] + place.astype(np.uint64))
        last_two = one | two << np.uint64(8)
        self.contexts = [mixed(c) for c in (last_two, last_two | three << np.uint64(16), whole)]

    def batches(self) -> Iterator[tuple[np.ndarray, Iterator]]:
        """Each letter's word, and its eight bits."""
        for at in range(0, len(self.letters), _BATCH):
            yield self.word[at : at + _BATCH], self._bits(slice(at, at + _BATCH))

    def _bits(self, part: slice) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        letters = self.letters[part].astype(np.uint64)
        for k in range(8):
            node = (np.uint64(1 << k) | letters >> np.uint64(8 - k)) * _ODD
            yield letters >> np.uint64(7 - k) & np.uint64(1), [(c[part] ^ node) * _ODD for c in self.contexts]


class _Sequence:
    """Coded words of a slab, all or those of learned documents, with the hashes of the words before them. Each
    learned word that is ``rare`` (seen once) also shows in which contexts an ``unseen`` word may stand."""

    slot_bits = (19, 21, 21)

    def __init__(self, table: pa.RecordBatch, learned: bool = True, unseen: int = 0, rare: int = 0):
        codes = np.frombuffer(table.column("codes")[0].as_buffer(), np.uint64)
        sizes = np.asarray(table.column("n_tokens")[0].values)
        docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        one, two = np.zeros_like(codes), np.zeros_like(codes)
        one[1:], two[2:] = codes[:-1], codes[:-2]
        begins = (np.cumsum(sizes) - sizes)[sizes > 0]
        one[begins] = two[begins] = 0
        two[begins[sizes[sizes > 0] > 1] + 1] = 0
        columns = [docs, codes, mixed(one + np.uint64(1)), mixed(mixed(one + np.uint64(2)) + two)]
        if learned:
            chosen = np.asarray(table.column("learned")[0].values.to_numpy(zero_copy_only=False), bool)[docs]
            columns = [c[chosen] for c in columns]
            again = _digits(columns[1]) == _digits(np.array([rare], np.uint64))
            columns = [np.concatenate([c, c[again]]) for c in columns]
            columns[1][chosen.sum() :] = unseen
        self.columns = columns

    def batches(self) -> Iterator[tuple[np.ndarray, Iterator]]:
        """Each word's document, and the digits of its code. Words with longer codes come first."""
        for at in range(0, len(self.columns[0]), _BATCH):
            sizes = _digits(self.columns[1][at : at + _BATCH])
            order = np.argsort((-sizes).astype(np.int8), kind="stable")  # one byte a number sorts much faster
            docs, *rest = (c[at : at + _BATCH][order] for c in self.columns)
            yield docs, self._bits(sizes[order], *rest)

    def _bits(self, sizes: np.ndarray, codes: np.ndarray, one: np.ndarray, two: np.ndarray) -> Iterator:
        more = np.searchsorted(-sizes, -np.arange(sizes[0]))  # how many codes have more than k digits
        for k, n in enumerate(more):
            left = codes[:n] >> (sizes[:n] - k - 1).astype(np.uint64)
            node = (left >> np.uint64(1)) * _ODD
            yield left & np.uint64(1), [node, (one[:n] ^ node) * _ODD, (two[:n] ^ node) * _ODD]


def _digits(codes: np.ndarray) -> np.ndarray:
    return np.frexp(codes.astype(float))[1] - 1


class _Mixer:
    """Bit predictors with hashed contexts, joined by gated weights.

    ``events`` makes an object with ``slot_bits`` and ``batches()`` from a row of ``table``. One pass counts the bits
    that each predictor's slots meet. From its counts a slot gets a class: one of 16 levels of log-odds and one of 8
    of how much it has seen. A second pass tallies which classes of the three predictors meet which bits, each bit
    without its own count, as those in other texts are. The weights are then refined over these tallies. Both passes
    add up whole numbers, so the result doesn't depend on how the texts are spread over tasks, and its size depends on
    ``slot_bits`` only.
    """

    def __init__(self, table: DataFrame, events: Callable):
        context = table.sparkSession.sparkContext
        self.shifts = [np.uint64(64 - b) for b in getattr(events, "func", events).slot_bits]
        self.offsets = np.cumsum([0, *(1 << 64 - int(s) for s in self.shifts)])
        # Each task makes a whole set of counters, so there are no more tasks than can run at once.
        table = table.coalesce(context.defaultParallelism)
        counts = _tallied(table, events, int(self.offsets[-1]) * 2, self._slots).reshape(-1, 2)
        without = [_classes(np.maximum(counts - own, 0)) for own in ([1, 0], [0, 1])]
        known = context.broadcast(np.stack(without, axis=-1).ravel())
        tallies = _tallied(table, events, 1 << 19, lambda bit, hashes: [self._cells(known.value, self._slots(bit, hashes), bit)])
        self.classes = context.broadcast(np.repeat(_classes(counts), 2))
        self.logs_of = context.broadcast(_refined(tallies.reshape(-1, 2)))

    def _slots(self, bit: np.ndarray, hashes: list[np.ndarray]) -> list[np.ndarray]:
        """The counter of this bit in each predictor."""
        bit = bit.view(np.int64)
        return [((h >> s).view(np.int64) + o) * 2 + bit for h, s, o in zip(hashes, self.shifts, self.offsets)]

    @staticmethod
    def _cells(classes: np.ndarray, slots: list[np.ndarray], bit: np.ndarray) -> np.ndarray:
        """The three classes and the bit as one number: 4, 7, 7 and 1 binary digits."""
        first, second, third = (classes.take(s).astype(np.int64) for s in slots)
        return (third << 12) | (second << 5) | ((first & 15) << 1) | bit.view(np.int64)

    def logs(self, events: _Spelling | _Sequence, size: int) -> np.ndarray:
        """The log probability of all bits of each of ``size`` words or documents."""
        out, classes, table = np.zeros(size), self.classes.value, self.logs_of.value
        for owner, bits in events.batches():
            sums = np.zeros(len(owner))
            for bit, hashes in bits:
                sums[: len(bit)] += table.take(self._cells(classes, self._slots(bit, hashes), bit))
            if len(owner):
                least = int(owner.min())
                part = np.bincount(owner - least, sums)
                out[least : least + len(part)] += part
        return out


def _tallied(table: DataFrame, events: Callable, size: int, places: Callable) -> np.ndarray:
    """How often each of ``size`` places comes up among ``places(bit, hashes)`` of all bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                for _, bits in events(batch.slice(i, 1)).batches():
                    for found in bits:
                        for place in places(*found):
                            np.add.at(out, place, 1)
        for k, part in enumerate(np.split(out, _CHUNKS)):
            if part.any():
                yield pa.record_batch([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), np.int64) for b in table.column("sums"))
        return pa.table({"chunk": table.column("chunk")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk int, sums binary"
    out = np.zeros((_CHUNKS, size // _CHUNKS), np.int64)
    with _small_batches(table.sparkSession):
        for row in table.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).toLocalIterator():
            out[row["chunk"]] = np.frombuffer(row["sums"], np.int64)
    return out.ravel()


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand Python few rows at a time, since a row here holds megabytes. Otherwise a task that
    reads many slabs would get all of them at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _classes(counts: np.ndarray) -> np.ndarray:
    """The class of a slot that met these numbers of 0 and 1: its level of log-odds, and 16 times how much it has seen."""
    zeros, ones = counts.T.astype(np.float32)
    odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
    level = (odds / (np.abs(odds) + 3) + 1) * 8
    return level.astype(np.uint8) | np.minimum(np.log2(zeros + ones + 1), 7).astype(np.uint8) << 4


def _refined(tallies: np.ndarray) -> np.ndarray:
    """Log probabilities of a 0 and a 1 for each cell of three classes, from how often each came up.

    The log-odds of the levels are added with weights. The gate, how much the two longer contexts have seen, chooses
    the weights, and they follow the errors they make until they settle. Where a cell came up often, its own share of
    ones corrects the mixed prediction.
    """
    cells = np.arange(len(tallies))
    levels = np.stack([cells, cells >> 4, cells >> 11]) & 15
    scaled = (levels + 0.5) / 8 - 1
    odds = 3 * scaled / (1 - np.abs(scaled))
    gate = (cells >> 8 & 7) | (cells >> 15 & 7) << 3
    met = np.flatnonzero(tallies.sum(axis=1))
    seen, ones, inputs, own_gate = tallies[met].sum(axis=1), tallies[met, 1], odds[:, met], gate[met]
    mass = np.maximum(np.bincount(own_gate, seen, 64), 1)
    weights, power = np.full((3, 64), 1 / 3), np.full((3, 64), 1e-6)
    for _ in range(_STEPS):
        error = ones - seen / (1 + np.exp(-(weights[:, own_gate] * inputs).sum(axis=0)))
        slope = np.stack([np.bincount(own_gate, error * x, 64) for x in inputs]) / mass
        power += slope**2  # steps shrink as slopes add up
        weights += 0.2 * slope / np.sqrt(power)
    mixed_odds = (weights[:, gate] * odds).sum(axis=0)
    share = (tallies[:, 1] + _TRUST / (1 + np.exp(-mixed_odds))) / (tallies.sum(axis=1) + _TRUST)
    share = np.clip(share, 1e-7, 1 - 1e-7)
    return np.log(np.stack([1 - share, share], axis=1)).astype(np.float32).ravel()


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by models that have not seen a fixed seventh of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return score_texts(docs, "learn").select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
