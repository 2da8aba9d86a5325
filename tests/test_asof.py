"""As-of lookups, cancelled lines and row histories against brute-force versions, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators.asof import latest_before
from shopflow.plans import returns
from shopflow.plans.returns import match_cancellations
from shopflow.plans.stores import row_history

T0 = dt.datetime(2011, 3, 1)


@pytest.mark.parametrize("newest_first", [False, True])
def test_latest_before_matches_brute_force(spark, newest_first):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([1, None]), T0 + dt.timedelta(hours=rng.randrange(200)), rng.choice([None, "x", "y", "z"]))
        for _ in range(250)
    ]

    def expected(row):
        step = -1 if newest_first else 1
        seen = [((r[2] - T0) * step, r[3]) for r in rows if r[:2] == row[:2] and r[3] and (r[2] - row[2]) * step < dt.timedelta(0)]
        return (*row, max(seen)[1] if seen else None)

    frame = spark.createDataFrame(rows, "k string, l int, t timestamp, v string")
    found = latest_before(frame, ["k", "l"], "t", ["v"], newest_first)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(expected(row)) for row in rows)
    some = latest_before(frame, ["k", "l"], "t", ["v"], newest_first, wanted=F.col("v") != "x")
    assert sorted(map(repr, map(tuple, some.collect()))) == sorted(repr(expected(row)) for row in rows if row[3] in ("y", "z"))


INVOICES = "invoiceno string, _c0 string, stockcode string, invoicedate string, quantity string"


def matched(spark, rows):
    found = match_cancellations(spark.createDataFrame([(*row, "1") for row in rows], INVOICES)).collect()
    return {(r.invoiceno, r.customer, r.stockcode, r.cancelled_at): (r.purchase_invoiceno, r.purchased_at) for r in found}, len(found)


def test_cancellations_find_the_latest_earlier_purchase(spark):
    day = "2011-03-0{} 10:00:00".format
    at = lambda n: dt.datetime(2011, 3, n, 10)
    found, count = matched(spark, [
        ("1", "7", "A", day(1)), ("2", "7", " A", day(2)), ("10", "7", "A ", "3/2/2011 10:00"), ("3", "7", "A", day(4)),
        ("C4", "7", "A", day(3)), ("C4", "7", " A ", day(3)),  # twice the same line
        ("C5", "7", "A", day(2)),  # a purchase at the same time is not before it
        ("C6", "7", "a", day(5)), ("C7", "8", "A", day(5)), ("C8", None, "A", day(5)), ("C8", "", "A", day(5)),
        ("C9", "7", None, day(5)), ("C9", "7", "A", "soon"), ("5", None, "A", day(1)), ("6", "", "A", day(1)),
    ])
    none = (None, None)
    assert found == {
        ("C4", "7", "A", at(3)): ("2", at(2)), ("C5", "7", "A", at(2)): ("1", at(1)), ("C6", "7", "a", at(5)): none,
        ("C7", "8", "A", at(5)): none, ("C8", None, "A", at(5)): none, ("C8", "", "A", at(5)): none,
        ("C9", "7", None, at(5)): none, ("C9", "7", "A", None): none,
    }
    assert count == len(found)


def test_only_purchases_before_a_cancellation_are_looked_up(spark, monkeypatch):
    looked_up = []
    monkeypatch.setattr(returns, "latest_before", lambda rows, *a, **b: looked_up.append(rows) or latest_before(rows, *a, **b))
    day = "2011-03-0{} 10:00:00".format
    found, _ = matched(spark, [
        ("1", "7", "A", day(1)), (None, "7", "A", day(2)), ("3", "7", "A", day(4)), ("C4", "7", "A", day(3)), ("C5", "7", "A", day(2)),
        ("6", "7", "B", day(1)), ("7", "8", "A", day(1)), ("C8", "9", "A", day(3)),
    ])
    at = lambda n: dt.datetime(2011, 3, n, 10)
    assert found == {("C4", "7", "A", at(3)): (None, at(2)), ("C5", "7", "A", at(2)): ("1", at(1)), ("C8", "9", "A", at(3)): (None, None)}
    purchases = looked_up[0].where("purchase IS NOT NULL").select("customer", "stockcode", "at")
    assert sorted(map(tuple, purchases.collect())) == [("7", "A", at(1)), ("7", "A", at(2))]


def test_a_customer_with_most_lines_is_matched_in_parts(spark):
    rng = random.Random(8)
    times = [T0 + dt.timedelta(minutes=rng.randrange(60 * 24 * 40)) for _ in range(4000)]
    rows = [(f"{'C' * (i % 3 == 0)}{i:05}", "9", "A", str(t)) for i, t in enumerate(times)]
    found, _ = matched(spark, rows)
    bought = sorted((t, row[0]) for row, t in zip(rows, times) if row[0][0] != "C")
    for (_, _, _, cancelled_at), purchase in found.items():
        before = [b for b in bought if b[0] < cancelled_at]
        assert purchase == ((before[-1][1], before[-1][0]) if before else (None, None))


def test_row_history_joins_equal_periods(spark):
    at = lambda n: T0 + dt.timedelta(days=n)
    cells = [
        ("1", "orders", "city", "X", at(0)), ("1", "orders", "state", "MA", at(0)), ("1", "orders", "city", "X", at(1)),
        ("1", "orders", "city", "Y", at(40)), ("1", "audit", "note", "seen", at(41)), ("1", "orders", "zip", "1", at(42)),
        ("1", "orders", "state", "NY", at(43)), ("1", "orders", "city", "X", at(43)), ("2", "orders", "customerid", "5", at(3)),
        ("3", "audit", "note", "seen", at(1)), ("1", "orders", "state", "", at(44)),
    ]
    found = row_history(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        ("1", at(0), at(40), None, None, None, "X", "MA"), ("1", at(40), at(43), None, None, None, "Y", "MA"),
        ("1", at(43), at(44), None, None, None, "X", "NY"), ("1", at(44), None, None, None, None, "X", ""),
        ("2", at(3), None, "5", None, None, None, None),
    ]
