"""Each batch job equals its expected-result SQL (run by DuckDB) on the small and the dirty tables."""

import pytest

from shopflow.plans import  customers, messages, orders, quality, text
from shopflow.sources.tables import read_table
from tests.oracle import data_dir, diff, rows_of_spark, rows_of_sql


def test_merge_matches_expected_sql_and_is_idempotent(spark, tmp_path):
    from shopflow.sources.tables import read_table
    from shopflow.sinks.tables import replace_table

    folder = data_dir("odd")
    replace_table(spark, read_table(spark, folder, "shop_orders"), "headers_under_test", str(tmp_path))
    records = read_table(spark, folder, "order_messages")
    once = rows_of_spark(messages.merge_order_messages(spark, "headers_under_test", records, str(tmp_path)))
    assert not diff(once, rows_of_sql(folder, messages.ORDER_MESSAGE_MERGE_SQL))
    twice = rows_of_spark(messages.merge_order_messages(spark, "headers_under_test", records, str(tmp_path)))
    assert not diff(twice, once)


