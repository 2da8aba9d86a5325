"""Sales jobs over order lines, order headers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.sales import (
    line_amount,
    lines_with_orders,
    revenue_by_header,
    running_total_newest_first,
    sales_lines,
)
from shopflow.session import work_dir
from shopflow.sinks.files import write_single_csv
from shopflow.sinks.tables import replace_table
from shopflow.sources.files import read_csv_declared
from shopflow.sources.tables import read_table

SALES_VIEW = "vw_orders"
REPORT_TABLE = "report_orders"

# The report as SQL over the joined sales lines (units x line price, rounded to whole units).
SALES_REPORT_SPARK_SQL = f"""
SELECT state, city, CAST(SUM(ROUND(CAST(numunits AS DECIMAL(10,0)) * totalprice, 0)) AS BIGINT) AS total_amount
FROM {SALES_VIEW}
GROUP BY state, city
"""


def _tables(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "order_lines"),
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "products"),
    )


def sales_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined sales lines: header city, state and date with the line's units and price."""
    return sales_lines(*_tables(spark, tables_dir))


def order_lines_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line attached to its order header(s); lines without a header drop out."""
    lines, orders, _ = _tables(spark, tables_dir)
    return lines_with_orders(lines, orders)


def state_city_revenue_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state and city, each line's units x price rounded to cents before summing."""
    lines, orders, products = _tables(spark, tables_dir)
    out = revenue_by_header(lines, orders, products, ["state", "city"], places=2)
    return out.select("state", "city", F.col("total_amount").cast("decimal(38,2)").alias("total_amount"))


def product_group_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and cent-rounded revenue per product group, over lines with a known product.

    Lines are first totalled per product id: map-side partial aggregation collapses a best-selling
    product's lines before any shuffle, and the join with the product table then moves one row
    per product.
    """
    lines = read_table(spark, tables_dir, "order_lines").where(F.col("productid").isNotNull())
    per_product = lines.groupBy("productid").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("numunits").alias("_units"),
        F.sum(line_amount(places=2)).alias("_revenue"),
    )
    products = read_table(spark, tables_dir, "products").select("productid", "productgroupname")
    joined = per_product.join(products, "productid", "inner")
    return joined.groupBy("productgroupname").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_revenue").cast("decimal(38,2)").alias("revenue"),
    )


def state_day_bucket_revenue(spark: SparkSession, tables_dir: str, bucket: str = "5 days") -> DataFrame:
    """Lines and revenue per state and tumbling bucket of order date (epoch-aligned, half-open)."""
    lines, orders, products = _tables(spark, tables_dir)
    dated = orders.where(F.col("orderdate").isNotNull())
    out = revenue_by_header(
        lines, dated, products, ["state", F.window("orderdate", bucket).alias("w")], places=2,
        out="revenue", lines_out="lines",
    )
    return out.select(
        "state",
        F.col("w.start").alias("bucket_start"),
        F.col("w.end").alias("bucket_end"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def sales_report(spark: SparkSession, tables_dir: str, table_name: str = REPORT_TABLE, save: bool = True) -> DataFrame:
    """Whole-unit revenue per state and city, computed in SQL over the joined-lines view and saved
    as catalog table ``table_name``, replacing any previous one in one metadata step (see
    ``shopflow.sinks.tables.replace_table``). Returns the saved table."""
    sales_star_view(spark, tables_dir).createOrReplaceTempView(SALES_VIEW)
    report = spark.sql(SALES_REPORT_SPARK_SQL)
    if not save:
        return report
    replace_table(spark, report, table_name)
    return spark.table(table_name)


def report_catalog_read(spark: SparkSession, table_name: str = REPORT_TABLE) -> DataFrame:
    """Read the saved sales report back from the catalog by name; a missing table raises."""
    from shopflow.sources.files import read_catalog_table

    return read_catalog_table(spark, table_name)


def running_state_sales(spark: SparkSession, tables_dir: str, bucket: str = "hour", materialize: bool = False) -> DataFrame:
    """Each joined sales line with its state's revenue from the newest order date back to its own.

    Rows with equal dates share a total; undated rows come last and get the state's total. All lines of an order
    have its date, so the running total is worked out over order headers, each with the revenue of its lines, and
    joined to the lines afterwards. With ``materialize`` the lines of known products are written once below the
    shared checkpoint root and read for both uses.
    """
    lines, orders, products = _tables(spark, tables_dir)
    known = lines.where(F.col("orderid").isNotNull()).join(products, "productid").select(
        "orderid", "orderlineid", "productgroupname", line_amount(lines["numunits"], lines["totalprice"]).alias("_value")
    )
    if materialize:
        known = _written(known, "sales_lines")
    per_order = known.groupBy("orderid").agg(F.sum("_value").alias("_revenue"))
    headers = orders.select("orderid", "orderdate", "state").join(per_order, "orderid")
    totals = running_total_newest_first(headers, "state", "orderdate", F.col("_revenue"), "sales_by_state", day_unit=bucket)
    return known.join(totals, "orderid").select(
        F.col("orderid").alias("ordersid"),
        "orderlineid",
        "orderdate",
        "state",
        "productgroupname",
        F.col("sales_by_state").cast("decimal(38,2)").alias("sales_by_state"),
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint root and read again."""
    folder = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


RUNNING_STATE_SALES_SCHEMA = (
    "ordersid bigint, orderlineid bigint, orderdate timestamp, state string, productgroupname string, "
    "sales_by_state decimal(38,2)"
)


def export_running_state_sales(
    spark: SparkSession, tables_dir: str, target: str | None = None, files: int = 1
) -> DataFrame:
    """Write the running state sales as CSV with a header into ``target`` (replaced): one file by
    default, or ``files`` files written by as many tasks for large outputs. The rows are worked out once: they are
    kept below the shared checkpoint root, from where the CSV is written and the returned DataFrame reads them in
    parallel (``RUNNING_STATE_SALES_SCHEMA`` reads the CSV files back exactly)."""
    rows = _written(running_state_sales(spark, tables_dir), "running_state_rows")
    write_single_csv(
        rows, target or work_dir(spark, "running_state_sales"), files=files, timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS", stored=True
    )
    return rows


def report_single_csv_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the state and city report as exactly one CSV file with a header, replacing the
    folder, and return the rows read back from that file."""
    target = target or work_dir(spark, "report_csv")
    report = sales_report(spark, tables_dir, save=False)
    write_single_csv(report, target)
    return read_csv_declared(spark, target, "state string, city string, total_amount bigint", sep=",", keep_text=True)


# Expected-result SQL (DuckDB dialect, tables registered as views under their names), used by tests to
# check the jobs above. Timestamps are compared in UTC; decimals are computed exactly.
_JOINED_SQL = """
    SELECT o.orderid AS ordersid, o.city, o.state, o.orderdate, l.orderlineid, l.numunits, l.totalprice,
           p.productid AS product_id, p.productgroupname
    FROM order_lines l
    JOIN shop_orders o ON l.orderid = o.orderid
    JOIN products p ON l.productid = p.productid
"""

SALES_STAR_VIEW_SQL = _JOINED_SQL

ORDER_LINES_WITH_ORDERS_SQL = """
SELECT l.orderlineid, l.orderid, l.productid, l.numunits, l.totalprice, o.orderid AS ordersid, o.customerid,
       o.orderdate, o.city, o.state, o.numunits AS numunits_orders, o.totalprice AS totalprice_orders
FROM order_lines l JOIN shop_orders o ON l.orderid = o.orderid
"""

STATE_CITY_REVENUE_CENTS_SQL = f"""
SELECT state, city, CAST(SUM(ROUND(CAST(numunits AS DECIMAL(10,0)) * totalprice, 2)) AS DECIMAL(38,2)) AS total_amount
FROM ({_JOINED_SQL}) s GROUP BY state, city
"""

SALES_REPORT_SQL = f"""
SELECT state, city, CAST(SUM(ROUND(CAST(numunits AS DECIMAL(10,0)) * totalprice, 0)) AS BIGINT) AS total_amount
FROM ({_JOINED_SQL}) s GROUP BY state, city
"""

PRODUCT_GROUP_REVENUE_SQL = """
SELECT p.productgroupname, COUNT(*) AS lines, CAST(SUM(l.numunits) AS BIGINT) AS units,
       CAST(SUM(ROUND(CAST(l.numunits AS DECIMAL(10,0)) * l.totalprice, 2)) AS DECIMAL(38,2)) AS revenue
FROM order_lines l JOIN products p ON l.productid = p.productid
GROUP BY p.productgroupname
"""

STATE_DAY_BUCKET_REVENUE_SQL = f"""
SELECT state,
       timezone('UTC', time_bucket(INTERVAL 5 DAY, orderdate, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS bucket_start,
       timezone('UTC', time_bucket(INTERVAL 5 DAY, orderdate, TIMESTAMPTZ '1970-01-01 00:00:00+00')) + INTERVAL 5 DAY AS bucket_end,
       COUNT(*) AS lines,
       CAST(SUM(ROUND(CAST(numunits AS DECIMAL(10,0)) * totalprice, 2)) AS DECIMAL(38,2)) AS revenue
FROM ({_JOINED_SQL}) s WHERE orderdate IS NOT NULL
GROUP BY 1, 2, 3
"""

RUNNING_STATE_SALES_SQL = f"""
SELECT ordersid, orderlineid, orderdate, state, productgroupname,
       CAST(SUM(ROUND(CAST(numunits AS DECIMAL(10,0)) * totalprice, 2))
            OVER (PARTITION BY state ORDER BY orderdate DESC NULLS LAST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS sales_by_state
FROM ({_JOINED_SQL}) s
"""


def order_line_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product group: lines, discounted lines (line amount below unit price x units) and the
    total discount given. Lines are first totalled per product id, so a best-selling product is
    combined map-side before the join with the product table."""
    lines = read_table(spark, tables_dir, "order_lines").where(F.col("productid").isNotNull())
    list_amount = F.col("unitprice") * F.col("numunits").cast("decimal(10,0)")
    gap = list_amount - F.col("totalprice")
    per_product = lines.groupBy("productid").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(gap > 0, F.lit(1))).alias("_discounted"),
        F.sum(F.when(gap > 0, gap)).alias("_discount"),
    )
    products = read_table(spark, tables_dir, "products").select("productid", "productgroupname")
    return (
        per_product.join(products, "productid", "inner")
        .groupBy("productgroupname")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum("_discounted").cast("bigint").alias("discounted_lines"),
            F.sum("_discount").cast("decimal(38,2)").alias("discount"),
        )
    )


ORDER_LINE_DISCOUNTS_SQL = """
SELECT p.productgroupname, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.unitprice * l.numunits - l.totalprice > 0) AS discounted_lines,
       CAST(SUM(CASE WHEN l.unitprice * l.numunits - l.totalprice > 0
                     THEN l.unitprice * l.numunits - l.totalprice END) AS DECIMAL(38,2)) AS discount
FROM order_lines l JOIN products p ON l.productid = p.productid
GROUP BY p.productgroupname
"""


def order_line_ship_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month of order date: lines with a header, shipped and billed lines, average
    and largest days from order date to ship date, and average days to bill date.

    Lines are reduced to one row per order first (sums and counts of ship and bill days since the
    epoch, latest ship day); the header join then moves one row per order, and day differences
    follow exactly as (sum of line days) - (count x order day).
    """
    lines = read_table(spark, tables_dir, "order_lines").where(F.col("orderid").isNotNull())
    ship_day = F.datediff(F.to_date("shipdate"), F.lit("1970-01-01"))
    bill_day = F.datediff(F.to_date("billdate"), F.lit("1970-01-01"))
    per_order = lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(ship_day).alias("_shipped"),
        F.sum(ship_day).alias("_ship_days"),
        F.max(ship_day).alias("_last_ship"),
        F.count(bill_day).alias("_billed"),
        F.sum(bill_day).alias("_bill_days"),
    )
    headers = read_table(spark, tables_dir, "shop_orders").select(
        F.col("orderid").alias("_oid"),
        "state",
        F.trunc(F.to_date("orderdate"), "month").alias("month"),
        F.datediff(F.to_date("orderdate"), F.lit("1970-01-01")).alias("_order_day"),
    )
    joined = per_order.join(headers, F.col("orderid") == F.col("_oid"), "inner")
    ship_total = F.col("_ship_days") - F.col("_shipped") * F.col("_order_day")
    bill_total = F.col("_bill_days") - F.col("_billed") * F.col("_order_day")
    out = joined.groupBy("state", "month").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_shipped").alias("shipped_lines"),
        F.sum("_billed").alias("billed_lines"),
        F.sum(ship_total).alias("_ship_sum"),
        F.sum(bill_total).alias("_bill_sum"),
        F.max(F.col("_last_ship") - F.col("_order_day")).alias("max_days_to_ship"),
    )
    return out.select(
        "state",
        "month",
        "lines",
        "shipped_lines",
        "billed_lines",
        (F.col("_ship_sum") / F.col("shipped_lines")).alias("avg_days_to_ship"),
        F.col("max_days_to_ship").cast("int").alias("max_days_to_ship"),
        (F.col("_bill_sum") / F.col("billed_lines")).alias("avg_days_to_bill"),
    )


ORDER_LINE_SHIP_DELAY_SQL = """
SELECT o.state, CAST(date_trunc('month', CAST(timezone('UTC', o.orderdate) AS DATE)) AS DATE) AS month,
       COUNT(*) AS lines, COUNT(l.shipdate) AS shipped_lines, COUNT(l.billdate) AS billed_lines,
       AVG(date_diff('day', CAST(timezone('UTC', o.orderdate) AS DATE), CAST(timezone('UTC', l.shipdate) AS DATE))) AS avg_days_to_ship,
       CAST(MAX(date_diff('day', CAST(timezone('UTC', o.orderdate) AS DATE), CAST(timezone('UTC', l.shipdate) AS DATE))) AS INTEGER) AS max_days_to_ship,
       AVG(date_diff('day', CAST(timezone('UTC', o.orderdate) AS DATE), CAST(timezone('UTC', l.billdate) AS DATE))) AS avg_days_to_bill
FROM order_lines l JOIN shop_orders o ON l.orderid = o.orderid
GROUP BY 1, 2
"""


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and month of order date: order-header rows, distinct customers and whole-unit
    revenue of their lines with a known product.

    Lines are totalled per order before the header join; distinct customers come from a first
    aggregation per (campaign, month, customer), so no distinct aggregate duplicates rows.
    """
    lines, orders, products = _tables(spark, tables_dir)
    known = lines.join(products.select("productid"), "productid", "left_semi")
    per_order = known.groupBy("orderid").agg(F.sum(line_amount(places=0)).alias("_amount"))
    headers = orders.select(
        F.col("orderid").alias("_oid"), "campaignid", "customerid", F.trunc(F.to_date("orderdate"), "month").alias("month")
    )
    joined = headers.join(per_order, F.col("_oid") == F.col("orderid"), "left")
    per_customer = joined.groupBy("campaignid", "month", "customerid").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_amount").alias("_amount")
    )
    return per_customer.groupBy("campaignid", "month").agg(
        F.sum("_rows").alias("orders"),
        F.count("customerid").alias("customers"),
        F.sum("_amount").cast("bigint").alias("revenue"),
    )


CAMPAIGN_REVENUE_SQL = """
WITH per_order AS (
  SELECT l.orderid, SUM(ROUND(CAST(l.numunits AS DECIMAL(10,0)) * l.totalprice, 0)) AS amount
  FROM order_lines l WHERE l.productid IN (SELECT productid FROM products) GROUP BY l.orderid)
SELECT o.campaignid, CAST(date_trunc('month', CAST(timezone('UTC', o.orderdate) AS DATE)) AS DATE) AS month,
       COUNT(*) AS orders, COUNT(DISTINCT o.customerid) AS customers, CAST(SUM(p.amount) AS BIGINT) AS revenue
FROM shop_orders o LEFT JOIN per_order p ON o.orderid = p.orderid
GROUP BY 1, 2
"""
