"""Connector writers run their whole call path into Spark's no-op sink (the services they
normally reach are not needed for that); argument checks fail before anything is sent."""

import pytest

from shopflow.operators.wide_columns import ORDER_MAPPING
from shopflow.plans.exports import load_search_index, search_documents
from shopflow.plans.messages import keyed_order_messages, order_json_messages, publish_orders
from shopflow.sinks.search import write_documents
from shopflow.sinks.stores import write_mapped_store
from shopflow.sinks.topics import RELIABLE_PRODUCER, publish
from tests.oracle import data_dir


def test_publish_messages(spark):
    folder = data_dir("sf0.001")
    publish(order_json_messages(spark, folder), "broker:9092", "orders", sink_format="noop")
    publish(keyed_order_messages(spark, folder, "customerid"), "broker:9092", "orders", sink_format="noop")
    assert RELIABLE_PRODUCER["kafka.acks"] == "all" and RELIABLE_PRODUCER["kafka.retries"] == "3"


def test_published_orders_are_sent_once_each(spark, tmp_path):
    folder = data_dir("sf0.001")
    for key, expected in ((None, order_json_messages(spark, folder)), ("customerid", keyed_order_messages(spark, folder, "customerid"))):
        target = str(tmp_path / f"topic-{key}")
        publish_orders(spark, folder, "orders", "broker:9092", key, {"path": target}, sink_format="parquet")
        assert sorted(map(str, spark.read.parquet(target).collect())) == sorted(map(str, expected.collect()))


def test_loaded_documents_are_the_order_headers(spark, tmp_path):
    from shopflow.sources.tables import read_table

    index, folder = str(tmp_path / "orders"), data_dir("sf0.001")
    load_search_index(spark, folder, index, id_column="orderid", sink_format="parquet")
    orders = read_table(spark, folder, "shop_orders")
    assert sorted(map(str, spark.read.parquet(index).collect())) == sorted(map(str, orders.collect()))


def test_index_documents_with_and_without_id(spark):
    from shopflow.sources.tables import read_table

    orders = read_table(spark, data_dir("sf0.001"), "shop_orders")
    write_documents(search_documents(orders), "orders", {"es.nodes": "localhost"}, sink_format="noop")
    write_documents(search_documents(orders, "orderid"), "orders", id_column="orderid", sink_format="noop")
    with pytest.raises(ValueError):
        search_documents(orders, "no_such_column")


def test_mapped_store_write(spark):
    rows = spark.createDataFrame(
        [("1", "5", "2", "2010-01-01 00:00:00", "Boston", "MA")],
        "order_id string, customer_id string, campaign_id string, order_date string, city string, state string",
    )
    write_mapped_store(rows, ORDER_MAPPING.catalog_json("orders"), sink_format="noop")
