"""Wide-column order store: mapping, newest versions, copies and puts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators.wide_columns import ORDER_MAPPING, cells_to_rows
from shopflow.plans.stores import copy_orders, upsert_orders

CELLS = "row_key string, family string, qualifier string, value string, version timestamp"
T = dt.datetime(2010, 1, 1)


def store(spark, name, rows):
    spark.createDataFrame(rows, CELLS).write.mode("overwrite").saveAsTable(name)


def test_newest_version_wins_and_other_families_ignored(spark):
    cells = spark.createDataFrame([
        ("1", "orders", "city", "old", T), ("1", "orders", "city", "new", T + dt.timedelta(1)),
        ("1", "orders", "state", "MA", T), ("2", "audit", "note", "x", T), ("3", "orders", "other", "y", T),
    ], CELLS)
    rows = {r.order_id: tuple(r)[1:] for r in cells_to_rows(cells).collect()}
    assert rows == {"1": (None, None, None, "new", "MA"), "3": (None, None, None, None, None)}


def test_catalog_json_lists_every_column():
    catalog = json.loads(ORDER_MAPPING.catalog_json("orders"))
    assert catalog["rowkey"] == "key" and catalog["columns"]["state"] == {"cf": "orders", "col": "state", "type": "string"}


def test_copy_selects_one_state_and_copies_all(spark):
    store(spark, "cells_copy_src", [("1", "orders", "state", "MA", T), ("2", "orders", "state", "NY", T),
                                     ("3", "orders", "state", "MA ", T)])
    selected = copy_orders(spark, "cells_copy_src", "cells_copy_dst", "MA")
    assert [r.order_id for r in selected.collect()] == ["1"]
    assert sorted(r.order_id for r in cells_to_rows(spark.table("cells_copy_dst")).collect()) == ["1", "2", "3"]


def test_upsert_later_row_wins_and_nulls_put_nothing(spark):
    store(spark, "cells_upsert", [("1", "orders", "city", "Old", T + dt.timedelta(days=3000)),
                                  ("1", "orders", "state", "MA", T), ("9", "orders", "city", "Keep", T)])
    schema = "orderid bigint, customerid bigint, campaignid int, orderdate timestamp, city string, state string"
    orders = spark.createDataFrame([(1, 5, None, None, "First", None), (1, None, 2, None, "Second", None),
                                    (2, None, None, None, None, "CA")], schema).coalesce(1)
    for _ in range(2):
        rows = {r.order_id: tuple(r)[1:] for r in upsert_orders(spark, "cells_upsert", orders).collect()}
        assert rows == {"1": ("5", "2", None, "Second", "MA"), "2": (None, None, None, None, "CA"),
                        "9": (None, None, None, "Keep", None)}
    assert spark.table("cells_upsert").where(F.col("row_key") == "1").count() == 2 + 2 * 3


def test_upsert_with_missing_ids_and_empty_orders(spark):
    store(spark, "cells_upsert_odd", [("1", "orders", "city", "Old", T)])
    schema = "orderid bigint, customerid bigint, campaignid int, orderdate timestamp, city string, state string"
    orders = spark.createDataFrame([(None, 5, None, None, "First", None), (None, None, None, None, "", "MA"), (1, *[None] * 5),
                                    (2, *[None] * 5), (3, 7, None, T, "", None), (3, 7, None, T, "", None)], schema).coalesce(1)
    rows = {r.order_id: tuple(r)[1:] for r in upsert_orders(spark, "cells_upsert_odd", orders).collect()}
    assert rows == {None: ("5", None, None, "", "MA"), "1": (None, None, None, "Old", None), "3": ("7", None, "2010-01-01 00:00:00", "", None)}


def test_cells_of_an_order_are_put_into_one_file(spark):
    """Reads then combine them before they travel."""
    store(spark, "cells_together", [])
    orders = spark.range(200).selectExpr("id AS orderid", "id AS customerid", "1 AS campaignid", "timestamp_seconds(id) AS orderdate",
                                         "'Boston' AS city", "'MA' AS state")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        upsert_orders(spark, "cells_together", orders)
    finally:
        spark.conf.set(setting, before)
    files = spark.table("cells_together").groupBy("row_key").agg(F.count("*"), F.countDistinct("_metadata.file_path"))
    assert {tuple(r)[1:] for r in files.collect()} == {(5, 1)}


def test_keyspace_table_read_from_catalog_database(spark):
    from shopflow.sources.stores import read_keyspace_table

    spark.sql("CREATE DATABASE IF NOT EXISTS journeys_under_test")
    rows = spark.createDataFrame([("a", 1), ("b", None)], "journey string, legs int")
    rows.write.mode("overwrite").saveAsTable("journeys_under_test.journey")
    got = read_keyspace_table(spark, "journeys_under_test", "journey", source_format=None)
    assert sorted(got.collect(), key=repr) == sorted(rows.collect(), key=repr)
