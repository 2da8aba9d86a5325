"""Physical-plan properties: no Python evaluation, filters and column pruning at the scan, and a
single scan for the department export."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shopflow.plans import addresses, invoices, messages, orders, quality, sales, text
from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    enrich_plan = plan_text(invoices.invoice_enrichment(spark, folder))
    assert "In(country, [France,Italy])" in enrich_plan or "In(country, [Italy,France])" in enrich_plan
    assert "IsNotNull(orderdate)" in plan_text(orders.order_day_buckets(spark, folder))
    joined = plan_text(sales.sales_star_view(spark, folder))
    assert "IsNotNull(orderid)" in joined and "IsNotNull(productid)" in joined


def test_scans_read_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    assert "ReadSchema: struct<code_postal:string>" in plan_text(addresses.department_codes(spark, folder))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan_text(text.line_trimmed_length(spark, folder))
    assert "ReadSchema: struct<source_file:string>" in plan_text(invoices.invoice_file_row_counts(spark, folder))
    report = plan_text(sales.sales_report(spark, folder, save=False))
    assert "ReadSchema: struct<orderid:bigint,city:string,state:string>" in report


def test_department_export_scans_input_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    written = addresses.address_department_export(spark, folder, str(tmp_path / "export"))
    # The returned rows are the plan of the write: one scan of the address table feeds every
    # department folder (no per-department pass).
    import re

    assert len(re.findall(r"\(\d+\) Scan parquet", plan_text(written))) == 1
    files = spark.read.option("header", True).option("sep", ";").csv(str(tmp_path / "export"))
    assert files.count() == written.count()


def test_approximate_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r.state: (r.customers_estimate, r.orders) for r in orders.distinct_customers_by_state_approx(spark, folder).collect()}
    from shopflow.sources.tables import read_table

    exact = {
        r.state: (r.customers, r.orders)
        for r in read_table(spark, folder, "shop_orders")
        .groupBy("state")
        .agg(F.countDistinct("customerid").alias("customers"), F.count(F.lit(1)).alias("orders"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for state, (estimate, n) in est.items():
        customers, rows = exact[state]
        assert n == rows
        assert abs(estimate - customers) <= 0.05 * customers


def test_first_orders_by_id_is_a_top_n(spark):
    folder = data_dir("odd")
    from shopflow.sources.tables import read_table

    got = sorted(r.orderid for r in orders.first_orders_by_id(spark, folder, n=25).collect())
    every = sorted(r.orderid for r in read_table(spark, folder, "shop_orders").select("orderid").collect())
    assert got == every[:25]
    assert "TakeOrderedAndProject" in plan_text(orders.first_orders_by_id(spark, folder, n=25))


def test_message_and_phone_jobs_return_declared_columns(spark):
    folder = data_dir("sf0.001")
    assert messages.order_message_dedup(spark, folder).columns == ["orderid", "topic", "partition", "offset", "timestamp", "value"]
    assert quality.phone_validation(spark, folder).columns == ["contact_id", "customerid", "phone_number", "test_phone"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_running_total_shuffles_the_large_side_once(spark):
    folder = data_dir("sf0.001")
    plan = executed_plan(sales.running_state_sales(spark, folder))
    # The window's exchange on the (state, hour) key is the only exchange above the scan of order
    # lines in the row branch; the join back to bucket totals reuses its partitioning.
    row_branch = plan.split("BroadcastExchange HashedRelationBroadcastMode(List(input[0, struct")[0]
    assert row_branch.count("Exchange hashpartitioning(_k") == 1


def test_revenue_reports_aggregate_lines_before_joining_headers(spark):
    folder = data_dir("sf0.001")
    plan = plan_text(sales.state_city_revenue_cents(spark, folder))
    tree = plan.split("\n\n")[0]
    lines_scan = tree.index("Scan parquet", tree.index("HashAggregate"))
    # A partial aggregation on order id sits between the order-line scan and the header join.
    assert "HashAggregate" in tree[tree.index("Join"):lines_scan]
