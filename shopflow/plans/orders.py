"""Order-header jobs: previews, time buckets, labels, duplicate keys, reconciliation with lines,
orphan lines, wide-column cells and approximate distinct customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import utc_day_label
from shopflow.operators.wide_columns import ORDER_MAPPING, cells_to_rows, rows_to_cells
from shopflow.sources.tables import RAW_TABLES, read_table

ORDER_COLUMNS = (
    "orderid",
    "customerid",
    "campaignid",
    "orderdate",
    "city",
    "state",
    "zipcode",
    "paymenttype",
    "totalprice",
    "numorderlines",
    "numunits",
)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def first_orders_by_id(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` order headers by order id (a top-n: each task keeps its n smallest)."""
    return _orders(spark, tables_dir).orderBy("orderid").limit(n)


def _bucketed(spark: SparkSession, tables_dir: str, length: str, name: str) -> DataFrame:
    orders = _orders(spark, tables_dir).where(F.col("orderdate").isNotNull())
    return orders.select("orderid", "orderdate", F.window("orderdate", length).alias(name)).select(
        "orderid", "orderdate", name, F.col(f"{name}.start").alias("start"), F.col(f"{name}.end").alias("end")
    )


def order_second_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated order header with its 5-second tumbling bucket."""
    return _bucketed(spark, tables_dir, "5 seconds", "sec_period")


def order_day_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated order header with its 5-day tumbling bucket."""
    return _bucketed(spark, tables_dir, "5 days", "day_period")


def order_date_labels(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = "2012-01-01 00:00:00") -> DataFrame:
    """Each order header with the run date and its order date as ``dd/MMMM/yyyy``."""
    now = F.lit(as_of).cast("timestamp")
    return _orders(spark, tables_dir).select(
        "orderid",
        "orderdate",
        utc_day_label(now, "dd/MMMM/yyyy").alias("date_now"),
        now.alias("time_now"),
        utc_day_label("orderdate", "dd/MMMM/yyyy").alias("order_label"),
    )


def order_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on two or more header rows, with the number of rows and of distinct versions."""
    versions = _orders(spark, tables_dir).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("orderid")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def distinct_customers_by_state_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per state (HyperLogLog++ sketches merged map-side) and exact
    order rows. With ``rsd=0.01`` a 5% error is five standard errors away."""
    orders = _orders(spark, tables_dir).select("state", "customerid")
    return orders.groupBy("state").agg(
        F.approx_count_distinct("customerid", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("orders"),
    )


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that cannot join, one row per reason: NULL or unknown order id or product id."""
    lines = read_table(spark, tables_dir, "order_lines").select("orderlineid", "orderid", "productid")
    order_ids = _orders(spark, tables_dir).select(F.col("orderid").alias("_oid")).distinct()
    product_ids = read_table(spark, tables_dir, "products").select(F.col("productid").alias("_pid"))
    flagged = lines.join(order_ids, F.col("orderid") == F.col("_oid"), "left").join(
        product_ids, F.col("productid") == F.col("_pid"), "left"
    )
    reasons = F.array(
        F.when(F.col("orderid").isNull(), F.lit("null_orderid")),
        F.when(F.col("orderid").isNotNull() & F.col("_oid").isNull(), F.lit("unknown_orderid")),
        F.when(F.col("productid").isNull(), F.lit("null_productid")),
        F.when(F.col("productid").isNotNull() & F.col("_pid").isNull(), F.lit("unknown_productid")),
    )
    return flagged.select(
        "orderlineid", "orderid", "productid", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header's claimed line count and units against its distinct order lines."""
    lines = read_table(spark, tables_dir, "order_lines").select("orderid", "orderlineid", "numunits")
    # Copies of a line are combined map-side before any shuffle (a line loaded many times never
    # lands whole in one task); the second aggregation then moves one row per distinct line.
    distinct_lines = (
        lines.where(F.col("orderid").isNotNull())
        .groupBy("orderid", "orderlineid")
        .agg(F.first("numunits", ignorenulls=True).alias("numunits"))
    )
    per_order = distinct_lines.groupBy(F.col("orderid").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_count"), F.sum("numunits").alias("_units")
    )
    headers = _orders(spark, tables_dir).select("orderid", "numorderlines", "numunits")
    joined = headers.join(per_order, F.col("orderid") == F.col("_oid"), "left")
    line_count = F.coalesce(F.col("_count"), F.lit(0)).cast("bigint")
    line_units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return joined.select(
        "orderid",
        "numorderlines",
        "numunits",
        line_count.alias("line_count"),
        line_units.alias("line_units"),
        F.coalesce(F.col("numorderlines") == line_count, F.lit(False)).alias("lines_match"),
        F.coalesce(F.col("numunits") == line_units, F.lit(False)).alias("units_match"),
    )


def input_emptiness_check(spark: SparkSession, tables_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Whether each raw input table holds no rows. Each check reads at most one row."""
    rows = [(name, read_table(spark, tables_dir, name).isEmpty()) for name in tables]
    return spark.createDataFrame(rows, "table_name string, is_empty boolean")


def order_cells_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-column order cells as one row per order, newest version of each cell winning."""
    return cells_to_rows(read_table(spark, tables_dir, "order_cells"), ORDER_MAPPING)


def order_cell_values(orders: DataFrame) -> list:
    """Text values of the mapped order fields, in mapping order."""
    return [
        F.col("customerid").cast("string"),
        F.col("campaignid").cast("string"),
        F.date_format("orderdate", "yyyy-MM-dd HH:mm:ss"),
        F.col("city"),
        F.col("state"),
    ]


def order_cells_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers as wide-column cells: one per order and non-NULL mapped field."""
    orders = _orders(spark, tables_dir)
    return rows_to_cells(orders, ORDER_MAPPING, "orderid", order_cell_values(orders))


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above.
_BUCKET = "timezone('UTC', time_bucket(INTERVAL {n}, orderdate, TIMESTAMPTZ '1970-01-01 00:00:00+00'))"

ORDER_SECOND_BUCKETS_SQL = f"""
SELECT orderid, orderdate, {{'start': s, 'end': s + INTERVAL 5 SECOND}} AS sec_period, s AS start, s + INTERVAL 5 SECOND AS "end"
FROM (SELECT orderid, orderdate, {_BUCKET.format(n='5 SECOND')} AS s FROM shop_orders WHERE orderdate IS NOT NULL) t
"""

ORDER_DAY_BUCKETS_SQL = f"""
SELECT orderid, orderdate, {{'start': s, 'end': s + INTERVAL 5 DAY}} AS day_period, s AS start, s + INTERVAL 5 DAY AS "end"
FROM (SELECT orderid, orderdate, {_BUCKET.format(n='5 DAY')} AS s FROM shop_orders WHERE orderdate IS NOT NULL) t
"""

ORDER_DATE_LABELS_SQL = """
SELECT orderid, orderdate, '01/January/2012' AS date_now, TIMESTAMP '2012-01-01 00:00:00' AS time_now,
       strftime(timezone('UTC', orderdate), '%d/%B/%Y') AS order_label
FROM shop_orders
"""

ORDER_KEY_DUPLICATES_SQL = """
SELECT orderid, SUM(n) AS copies, COUNT(*) AS versions
FROM (SELECT orderid, customerid, campaignid, orderdate, city, state, zipcode, paymenttype, totalprice,
             numorderlines, numunits, COUNT(*) AS n FROM shop_orders GROUP BY ALL) t
GROUP BY orderid HAVING SUM(n) >= 2
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT orderlineid, orderid, productid, 'null_orderid' AS reason FROM order_lines WHERE orderid IS NULL
UNION ALL
SELECT orderlineid, orderid, productid, 'unknown_orderid' FROM order_lines
WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM shop_orders)
UNION ALL
SELECT orderlineid, orderid, productid, 'null_productid' FROM order_lines WHERE productid IS NULL
UNION ALL
SELECT orderlineid, orderid, productid, 'unknown_productid' FROM order_lines
WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM products)
"""

ORDER_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT ON (orderlineid) orderlineid, orderid, numunits FROM order_lines WHERE orderid IS NOT NULL),
     agg AS (SELECT orderid, COUNT(*) AS c, SUM(numunits) AS u FROM d GROUP BY orderid)
SELECT o.orderid, o.numorderlines, o.numunits, COALESCE(c, 0) AS line_count, CAST(COALESCE(u, 0) AS BIGINT) AS line_units,
       COALESCE(o.numorderlines = COALESCE(c, 0), false) AS lines_match,
       COALESCE(o.numunits = COALESCE(u, 0), false) AS units_match
FROM shop_orders o LEFT JOIN agg ON o.orderid = agg.orderid
"""

FIRST_ORDERS_BY_ID_SQL = "SELECT * FROM shop_orders ORDER BY orderid LIMIT 10"

ORDER_CELLS_PIVOT_SQL = """
SELECT row_key AS order_id,
       arg_max(value, version) FILTER (WHERE qualifier = 'customerid') AS customer_id,
       arg_max(value, version) FILTER (WHERE qualifier = 'campaignid') AS campaign_id,
       arg_max(value, version) FILTER (WHERE qualifier = 'orderdate') AS order_date,
       arg_max(value, version) FILTER (WHERE qualifier = 'city') AS city,
       arg_max(value, version) FILTER (WHERE qualifier = 'state') AS state
FROM order_cells WHERE family = 'orders' GROUP BY row_key
"""

ORDER_CELLS_UNPIVOT_SQL = """
SELECT row_key, 'orders' AS family, qualifier, value FROM (
  SELECT CAST(orderid AS VARCHAR) AS row_key, 'customerid' AS qualifier, CAST(customerid AS VARCHAR) AS value FROM shop_orders
  UNION ALL SELECT CAST(orderid AS VARCHAR), 'campaignid', CAST(campaignid AS VARCHAR) FROM shop_orders
  UNION ALL SELECT CAST(orderid AS VARCHAR), 'orderdate', strftime(timezone('UTC', orderdate), '%Y-%m-%d %H:%M:%S') FROM shop_orders
  UNION ALL SELECT CAST(orderid AS VARCHAR), 'city', city FROM shop_orders
  UNION ALL SELECT CAST(orderid AS VARCHAR), 'state', state FROM shop_orders
) t WHERE value IS NOT NULL
"""

INPUT_EMPTINESS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) = 0 AS is_empty" for name in RAW_TABLES
)


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and the sum of their prices per state and payment type (trimmed, upper case;
    ``unknown`` if there is none). Exact copies of a row count once; corrected rows count in full."""
    from shopflow.functions.numbers import parse_decimal_text

    kind = F.upper(F.trim("paymenttype"))
    orders = read_table(spark, tables_dir, "shop_orders").distinct()
    per_order = (
        orders.withColumn("payment_type", F.when(F.length(kind) > 0, kind).otherwise("unknown"))
        .groupBy("state", "payment_type", "orderid")
        .agg(F.sum(parse_decimal_text("totalprice", 38, 18)).alias("value"))
    )
    return per_order.groupBy("state", "payment_type").agg(
        F.count("orderid").alias("orders"), F.round(F.sum("value"), 2).cast("decimal(38,2)").alias("order_value")
    )


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: order rows, distinct orders, first and last order date and the total of the
    parsed order prices. The guest account holds a large share of orders; partial aggregation
    combines its rows map-side, so no task receives all of them."""
    from shopflow.functions.numbers import parse_decimal_text

    orders = _orders(spark, tables_dir)
    per_order = orders.groupBy("customerid", "orderid").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("orderdate").alias("_first"),
        F.max("orderdate").alias("_last"),
        F.sum(parse_decimal_text("totalprice", 38, 18)).alias("_total"),
    )
    return per_order.groupBy("customerid").agg(
        F.sum("_rows").alias("order_rows"),
        F.count(F.lit(1)).alias("orders"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
        F.sum("_total").try_cast("decimal(38,2)").alias("total_price"),
    )


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT customerid, COUNT(*) AS order_rows, COUNT(DISTINCT orderid) AS orders,
       MIN(orderdate) AS first_order, MAX(orderdate) AS last_order,
       CAST(SUM(CASE WHEN regexp_full_match(trim(totalprice), '-?[0-9]+(\\.[0-9]+)?')
                     THEN TRY_CAST(trim(totalprice) AS DECIMAL(18,6)) END) AS DECIMAL(38,2)) AS total_price
FROM shop_orders GROUP BY customerid
"""
