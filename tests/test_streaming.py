"""Streaming jobs on record files landing in two runs that share one checkpoint."""

import datetime as dt
import json
from shopflow.streaming.invoices import append_invoice_files


def order_value(orderid, state="MA", price=10):
    # Made-up order messages for the test.
    return json.dumps({"orderid": orderid, "customerid": "5", "campaignid": "", "orderdate": "2010-01-01 00:00:00",
                       "city": "X", "state": state, "zipcode": "01000", "paymenttype": "VI", "totalprice": price,
                       "numorderlines": 1, "numunit": 2}, separators=(",", ":"))


T0 = dt.datetime(2010, 1, 1, 12, 0, 0)
# Made-up topic records for the test, including a deliberately cut-off value, a placeholder
# message, a redelivery and a late copy with an earlier time.
FIRST = [
    ("orders", 0, 0, T0, None, order_value("1")),
    ("orders", 0, 1, T0 + dt.timedelta(seconds=3), "1", order_value("2", "CA", 5)),
    ("orders", 1, 0, T0 + dt.timedelta(seconds=7), None, '{"orderid":"3","state":'),  # cut off: not JSON
    ("orders", 1, 1, T0 + dt.timedelta(seconds=8), None, order_value("", "", 0)),  # placeholder
]
REST = [
    ("orders", 0, 2, T0 + dt.timedelta(hours=1), None, order_value("2", "CA", 5)),  # redelivered later
    ("orders_retry", 0, 0, T0 - dt.timedelta(hours=1), None, order_value("1", "NY", 7)),  # late, earlier copy
    ("orders", 1, 2, T0 + dt.timedelta(hours=2), None, "[1, 2]"),
]


def test_invoice_files_picked_up_once(spark, tmp_path):
    landing, table, ck = (str(tmp_path / n) for n in ("landing", "t", "ck"))
    (tmp_path / "landing").mkdir()
    header = ",invoiceno,stockcode,description,quantity,unitprice,invoicedate,country\n"
    (tmp_path / "landing" / "2010-12-01.csv").write_text(header + '12,1,A,"x, y",1,2.5,2010-12-01 10:00:00, France\n')
    append_invoice_files(spark, landing, table, ck).awaitTermination()
    (tmp_path / "landing" / "2010-12-02.csv").write_text(header + ',2,B,"",3,1,2010-12-01 10:00:00,\n')
    append_invoice_files(spark, landing, table, ck).awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert rows == [
        ("2010-12-01.csv", "12", "1", "A", "x, y", "1", "2.5", "2010-12-01 10:00:00", " France"),
        ("2010-12-02.csv", None, "2", "B", "", "3", "1", "2010-12-01 10:00:00", None),
    ]


def test_stack_aligns_types_and_keeps_repeats(spark):
    from shopflow.operators.frames import stack

    a = spark.createDataFrame([(1, "x"), (1, "x")], "q int, c string")
    b = spark.createDataFrame([("1.5", "y")], "q string, c string")
    assert sorted(tuple(r) for r in stack([a, b]).collect()) == [("1", "x"), ("1", "x"), ("1.5", "y")]


def test_mapped_store_writer_checks_columns(spark):
    import pytest

    from shopflow.operators.wide_columns import ORDER_MAPPING
    from shopflow.sinks.stores import write_mapped_store

    rows = spark.createDataFrame([("1", "MA")], "order_id string, state string")
    with pytest.raises(ValueError, match="missing"):
        write_mapped_store(rows, ORDER_MAPPING.catalog_json("orders"))
