"""Strict number parsing and cent rounding against a plain Python version, on random text."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from shopflow.functions.numbers import parse_decimal_text, parse_int_truncated, parse_whole_half_up
from shopflow.plans.invoices import invoice_amount

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    value = Decimal(t)
    # Parsing keeps six decimals (half up) and twelve integer digits.
    value = value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 12 else None


def random_texts(seed, n=600):
    rng = random.Random(seed)
    alphabet = "0123456789" * 3 + ".- ,eN/a\t"
    out = [None, "", " ", "-", ".", "1.", ".1", "--1", "1..2", "0", "-0.0", "007", "1e3", "1,5", " 2.5 ", "\t3"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))))
    out += ["123456789012.5", "1234567890123", "0.0000005", "-0.0000005", "2.3456789"]
    return out


def test_parse_matches_python(spark):
    texts = random_texts(7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal_text("t").alias("v")).collect()}
    assert got == {i: python_parse(t) for i, t in enumerate(texts)}


def test_amount_matches_python(spark):
    rng = random.Random(11)
    texts = random_texts(8, 200)
    pairs = [(rng.choice(texts), rng.choice(texts)) for _ in range(400)]
    long = ["0.0049999999", "-0.005", "1", "0.00500000000000000001", "123456789012345.995", "-3", "0.1", "10", "100000000000000000000"]
    pairs += [(q, p) for q in long for p in long if len(q + p) < 38]
    df = spark.createDataFrame([(i, q, p) for i, (q, p) in enumerate(pairs)], "i int, quantity string, unitprice string")
    got = {r.i: r.a for r in df.select("i", invoice_amount().alias("a")).collect()}

    def amount(q, p):
        if not all(t is not None and PLAIN.fullmatch(t.strip(" ")) for t in (q, p)):
            return None
        return (Decimal(q.strip(" ")) * Decimal(p.strip(" "))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    assert got == {i: amount(q, p) for i, (q, p) in enumerate(pairs)}
    assert df.select(F.sum(invoice_amount())).first()[0] == sum(v for v in got.values() if v is not None)


def test_whole_numbers_are_exact_at_any_length(spark):
    texts = ["1.9999999", "-1.9999999", "0.4999999", "0.5", "-0.5", "2147483647.99999999", "1.2.3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_int_truncated("t").alias("cut"), parse_whole_half_up("t").alias("near")).orderBy("i").collect()
    assert [r.cut for r in rows] == [1, -1, 0, 0, 0, 2147483647, None, None]
    assert [r.near for r in rows] == [2, -2, 0, 1, -1, 2147483648, None, None]
