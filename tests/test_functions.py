"""Edge cases of the column expressions and small transforms, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shopflow.functions.numbers import parse_decimal_text, parse_int_truncated
from shopflow.functions.retail import source_label
from shopflow.functions.text import control_trim, register_valid_phone, space_tokens, valid_phone
from shopflow.operators.sales import line_amount, running_total_newest_first
from shopflow.plans.invoices import INVOICE_COLUMNS, calendar, discounts, enrich
from shopflow.plans.text import count_words, tokens


def invoice_rows(spark, rows):
    """Invoice lines with every column as text; ``rows`` give (quantity, unitprice, invoicedate, country)."""
    data = [
        ("2010-12-06.csv", "12", str(536000 + i), "85123A", "desc", q, p, d, c) for i, (q, p, d, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in INVOICE_COLUMNS))


def test_discount_tiers(spark):
    # Made-up invoice amounts for the test, at and around the discount thresholds.
    amounts = ["-5.00", "14.99", "15.00", "15.01", "20.00", "20.01", "n/a"]
    df = discounts(invoice_rows(spark, [("1", a, "2010-12-06 10:00:00", "France") for a in amounts]))
    got = [(r.total_amount, r.reduction, r.reduction_juin, r.net_income) for r in df.orderBy("invoiceno").collect()]
    assert got == [
        (Decimal("-5.00"), 0, 0, Decimal("-5.00")),
        (Decimal("14.99"), 0, 0, Decimal("14.99")),
        (Decimal("15.00"), 0, 3, Decimal("15.00")),
        (Decimal("15.01"), 3, 3, Decimal("12.01")),
        (Decimal("20.00"), 3, 3, Decimal("17.00")),
        (Decimal("20.01"), 3, 5, Decimal("17.01")),
        (None, 0, None, None),
    ]


def test_strict_number_text(spark):
    values = ["22633", "85123A", "1.9", " 12.5", "1,5", "", None, "-3", "1e5", "12.", ".5", "-1.9", "7\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_decimal_text("s").alias("d"), parse_int_truncated("s").alias("i")).collect()
    assert [r.i for r in got] == [22633, None, 1, 12, None, None, None, -3, None, None, None, -1, None]
    assert got[3].d == Decimal("12.5")


def test_invoice_amount_rounds_half_up(spark):
    df = discounts(invoice_rows(spark, [("3", "0.335", "2010-12-06 10:00:00", "x"), ("-1", "1.005", "", "x")]))
    assert [r.total_amount for r in df.orderBy("invoiceno").collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_enrichment_keeps_tier_zero_italy_france(spark):
    rows = [
        ("1", "10", "2010-12-06 10:00:00", "France"),
        ("1", "10", "2010-12-06 10:00:00", "france"),
        ("1", "15", "2010-12-06 10:00:00", "Italy"),
        ("1", "14.99", "2010-12-06 10:00:00", "Italy"),
        ("n/a", "1", "2010-12-06 10:00:00", "Italy"),
    ]
    out = enrich(invoice_rows(spark, rows), as_of="2012-01-01 00:00:00").orderBy("invoiceno").collect()
    assert [(r.country, r.total_amount) for r in out] == [("France", Decimal("10.00")), ("Italy", Decimal("14.99"))]
    assert out[0].stockcode_num is None and out[0].invoice_customer == "536000_12"
    assert out[0].created_date == dt.datetime(2012, 1, 1)


def test_calendar_columns_and_month_ends(spark):
    dates = ["2010-12-06 08:00:00", "2010-12-31 23:59:59", "2011-02-28 00:00:00", "1/31/2011 8:26", "garbage"]
    df = calendar(invoice_rows(spark, [("1", "1", d, "x") for d in dates]), as_of="2012-01-01")
    got = df.orderBy("invoiceno").collect()
    assert [(r.add_month, r.add_date, r.sub_date, r.diff_date, r.quarter, r.date_id) for r in got[:3]] == [
        (dt.date(2011, 2, 6), dt.date(2011, 1, 5), dt.date(2010, 11, 16), 391, 4, 1291593600),
        (dt.date(2011, 2, 28), dt.date(2011, 1, 30), dt.date(2010, 12, 11), 366, 4, 1293753600),
        (dt.date(2011, 4, 30), dt.date(2011, 3, 30), dt.date(2011, 2, 8), 307, 1, 1298851200),
    ]
    assert got[3].invoice_timestamp == dt.datetime(2011, 1, 31, 8, 26) and got[3].add_month == dt.date(2011, 3, 31)
    assert got[0].date_format == "06-12-2010"
    assert all(v is None for v in got[4][9:])


def test_rounding_per_line(spark):
    df = spark.createDataFrame([(1, Decimal("10.505")), (2, Decimal("10.25")), (1, Decimal("4.50"))], "n int, p decimal(18,3)")
    r = df.agg(
        F.sum(line_amount("n", "p", 2)).alias("cents"),
        F.sum(line_amount("n", "p", 0)).alias("whole"),
        F.sum(F.col("n") * F.col("p")).alias("exact"),
    ).first()
    assert (r.cents, r.whole, r.exact) == (Decimal("35.51"), Decimal("37"), Decimal("35.505"))


def test_running_total_ties_and_undated_rows(spark):
    rows = [("S", dt.datetime(2010, 1, 3), Decimal(10)), ("S", dt.datetime(2010, 1, 2), Decimal(20)),
            ("S", dt.datetime(2010, 1, 2), Decimal(5)), ("S", None, Decimal(1)),
            (None, dt.datetime(2010, 1, 1), Decimal(7)), (None, None, None), ("T", None, None)]
    df = spark.createDataFrame(rows, "state string, d timestamp, amount decimal(10,2)")
    out = running_total_newest_first(df, "state", "d", F.col("amount"), "total")
    got = sorted((r.state or "", str(r.d), r.total) for r in out.collect())
    assert got == [
        ("", "2010-01-01 00:00:00", Decimal(7)), ("", "None", Decimal(7)),
        ("S", "2010-01-02 00:00:00", Decimal(35)), ("S", "2010-01-02 00:00:00", Decimal(35)),
        ("S", "2010-01-03 00:00:00", Decimal(10)), ("S", "None", Decimal(36)),
        ("T", "None", None),
    ]


def test_phone_check_and_sql_function(spark):
    # Made-up numbers for the test.
    phones = ["0709789450", "+3307897025", "8794007834", " 0123456789\t", "01234567890", "", None, "01-23-45-67-89",
              "0123456789\n", " 0123456789"]
    df = spark.createDataFrame([(p,) for p in phones], "phone_number string")
    expected = [True, False, False, True, False, False, False, False, True, False]
    assert [r.v for r in df.select(valid_phone("phone_number").alias("v")).collect()] == expected
    register_valid_phone(spark)
    df.createOrReplaceTempView("phones_under_test")
    assert [r.v for r in spark.sql("SELECT valid_phone(phone_number) AS v FROM phones_under_test").collect()] == expected


def test_space_tokens(spark):
    lines = ["a  b ", "", " a", "  ", "x\ty.", None]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert [r.t for r in df.select(space_tokens("line").alias("t")).collect()] == [
        ["a", "", "b"], [""], ["", "a"], [], ["x\ty."], None
    ]


def test_word_count_on_sample_sentences(spark):
    sentences = ["Red boats and blue boats", "left the old harbour, and", "the Harbour slept  and dreamt"]
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(sentences)], "line_id bigint, line string")
    counts = {r.word: r["count"] for r in count_words(lines).collect()}
    assert counts["and"] == 3 and counts["boats"] == 2 and counts["harbour,"] == 1
    toks = tokens(lines)
    assert toks.where(F.col("word") == "Harbour").count() == 1
    assert toks.where(F.col("word").contains("red")).count() == 0


def test_trim_length_upper_and_labels(spark):
    df = spark.createDataFrame([("\t straße \n",), ("  ",), ("😀 ",)], "s string")
    got = df.select(F.length(control_trim("s")).alias("n"), F.upper("s").alias("u")).collect()
    assert [r.n for r in got] == [6, 0, 1] and "STRASSE" in got[0].u
    codes = spark.createDataFrame([(c,) for c in ["OSM", "OD", "O+O", "CAD", "C+O", "osm", "", "BAN"]], "c string")
    assert [r.l for r in codes.select(source_label("c").alias("l")).collect()] == [
        "OpenStreetMap", "OpenData", "OpenData OSM", "Cadastre", "Cadastre OSM", None, None, None
    ]


def test_five_digit_id_checks(spark):
    from shopflow.functions.retail import has_five_digit_run, is_five_digits

    ids = spark.createDataFrame([(1234,), (12345,), (123456,), (-12345,), (None,)], "productid bigint")
    got = [(r.a, r.b) for r in ids.select(is_five_digits("productid").alias("a"), has_five_digit_run("productid").alias("b")).collect()]
    assert got == [(False, False), (True, True), (False, True), (False, True), (None, None)]
