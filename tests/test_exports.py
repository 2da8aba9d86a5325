"""Exports and stores keep values and their order, on rows made up for the tests."""

import os

from pyspark.sql import functions as F

from shopflow.plans import sales
from shopflow.plans.orders import input_emptiness_check
from shopflow.plans.stores import file_sequence, upsert_orders
from shopflow.session import work_dir
from shopflow.sinks.files import write_csv_by_key
from shopflow.sinks.tables import replace_table

ORDERS = ("orderid bigint, customerid bigint, campaignid int, orderdate timestamp, city string, state string, "
          "zipcode string, paymenttype string, totalprice string, numorderlines int, numunits int")


def test_report_file_keeps_empty_and_quoted_text(spark, monkeypatch):
    rows = [("", "a", 1), ("MA", 'quo"te, comma', 2), (None, " b ", 3)]
    report = spark.createDataFrame(rows, "state string, city string, total_amount bigint")
    monkeypatch.setattr(sales, "sales_report", lambda *args, **kwargs: report)
    assert sorted(map(tuple, sales.report_single_csv_export(spark, "").collect()), key=str) == sorted(rows, key=str)


def test_each_key_gets_the_files_asked_for(spark):
    folder = work_dir(spark, "by_key") + "/out"
    rows = spark.range(4000).select(F.when(F.col("id") % 3 == 0, "01").otherwise("75").alias("code"), "id")
    write_csv_by_key(rows, folder, "code", files_per_key=4)
    for code in ("01", "75"):
        assert len([f for f in os.listdir(f"{folder}/dept={code}") if f.endswith(".csv")]) == 4


def test_replaced_table_takes_new_columns(spark):
    replace_table(spark, spark.createDataFrame([(1, 2)], "x int, y int"), "replaced_columns")
    replace_table(spark, spark.createDataFrame([(3, 4)], "x int, z int"), "replaced_columns")
    assert [r.asDict() for r in spark.table("replaced_columns").collect()] == [{"x": 3, "z": 4}]


def test_later_file_wins_whatever_its_size(spark):
    folder = work_dir(spark, "sequence")
    order = lambda i, city: (i, None, None, None, city, "MA", None, None, None, None, None)
    spark.createDataFrame([order(1, "early")], ORDERS).coalesce(1).write.parquet(folder + "/rows/part=1")
    late = [order(1, "late"), *(order(i, "x" * 50) for i in range(2, 3000))]
    spark.createDataFrame(late, ORDERS).coalesce(1).write.parquet(folder + "/rows/part=2")
    read = spark.read.parquet(folder + "/rows").drop("part")
    found = upsert_orders(spark, "cells_sequence", read, sequence=file_sequence())
    assert [r.city for r in found.where("order_id = 1").collect()] == ["late"]


def test_emptiness_of_tables(spark):
    folder = work_dir(spark, "emptiness")
    spark.range(3).write.parquet(folder + "/full.parquet")
    spark.range(0).write.parquet(folder + "/none.parquet")
    assert dict(input_emptiness_check(spark, folder, ("full", "none")).collect()) == {"full": False, "none": True}
