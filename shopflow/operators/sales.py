"""The sales star: order lines joined to their order headers and products, and revenue totals.

Join strategy: the joins are plain equi-joins without hints. Spark broadcasts the product
table only while its measured size stays under ``spark.sql.autoBroadcastJoinThreshold``
(statically from file statistics, and again at run time under adaptive execution); beyond that
it falls back to a sort-merge join, where adaptive skew-join handling splits the partition of a
best-selling product across several tasks. Inner joins drop NULL keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns of the joined sales lines: header fields, then line fields, then product fields.
SALES_COLUMNS = (
    "ordersid",
    "city",
    "state",
    "orderdate",
    "orderlineid",
    "numunits",
    "totalprice",
    "product_id",
    "productgroupname",
)


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of order lines to order headers on ``orderid``.

    One row per matching (line, header) pair. The header's ``orderid``, ``numunits`` and
    ``totalprice`` are renamed ``ordersid``, ``numunits_orders`` and ``totalprice_orders``.
    """
    headers = orders.select(
        F.col("orderid").alias("ordersid"),
        "customerid",
        "orderdate",
        "city",
        "state",
        F.col("numunits").alias("numunits_orders"),
        F.col("totalprice").alias("totalprice_orders"),
    )
    line_cols = lines.select("orderlineid", "orderid", "productid", "numunits", "totalprice")
    joined = line_cols.join(headers, line_cols["orderid"] == headers["ordersid"], "inner")
    return joined.select(
        "orderlineid",
        "orderid",
        "productid",
        "numunits",
        "totalprice",
        "ordersid",
        "customerid",
        "orderdate",
        "city",
        "state",
        "numunits_orders",
        "totalprice_orders",
    )


def sales_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The nine sales columns: lines joined to headers and products, units and price from the line."""
    headers = orders.select(F.col("orderid").alias("ordersid"), "city", "state", "orderdate")
    line_cols = lines.select("orderlineid", "orderid", "productid", "numunits", "totalprice")
    prods = products.select(F.col("productid").alias("product_id"), "productgroupname")
    # The product join comes first: the product table is the one usually broadcast, so lines of
    # unknown products drop out before the shuffle join with the order headers.
    return (
        line_cols.join(prods, F.col("productid") == F.col("product_id"), "inner")
        .join(headers, F.col("orderid") == headers["ordersid"], "inner")
        .select(*SALES_COLUMNS)
    )


def line_amount(numunits: Column | str = "numunits", price: Column | str = "totalprice", places: int = 2) -> Column:
    """``numunits x price`` rounded half up to ``places`` decimals (0 for whole units)."""
    units = F.col(numunits) if isinstance(numunits, str) else numunits
    value = F.col(price) if isinstance(price, str) else price
    return F.round(units.cast("decimal(10,0)") * value, places)


def revenue_by_header(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    keys: list[Column],
    places: int = 2,
    out: str = "total_amount",
    lines_out: str | None = None,
) -> DataFrame:
    """Sum of per-line rounded amounts (and optionally the joined-row count) per group of order
    header ``keys``, over lines joined to their headers and known products.

    Equal to grouping the joined sales lines, but cheaper at scale: lines are first reduced to
    one row per order (map-side partial aggregation; a semi-join keeps lines of known products,
    whose ids are unique), so the join with the headers moves one row per order instead of one
    per line. A header repeated for an order id still counts the order's lines once per copy.
    """
    known = lines.join(products.select("productid"), "productid", "left_semi")
    per_order = known.groupBy("orderid").agg(
        F.sum(line_amount(places=places)).alias("_amount"), F.count(F.lit(1)).alias("_lines")
    )
    headers = orders.select(F.col("orderid").alias("_oid"), *keys)
    joined = per_order.join(headers, per_order["orderid"] == headers["_oid"], "inner")
    aggs = [F.sum("_amount").alias(out)]
    if lines_out:
        aggs.append(F.sum("_lines").alias(lines_out))
    return joined.groupBy(*[F.col(k) if isinstance(k, str) else k for k in headers.columns[1:]]).agg(*aggs)


UNDATED_PARTS = 64  # tasks over which the undated rows of one partition are spread


def running_total_newest_first(
    df: DataFrame, partition: str, order: str, value: Column, out: str, day_unit: str = "hour"
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``partition`` whose ``order`` is later
    than or equal to the row's own (a RANGE frame, so ties share one total). Rows with a NULL
    ``order`` come after all others and so get the partition's grand total.

    A plain window would sort a whole partition in one task, and one state may hold a third of
    all rows. Instead the frame is split in two: a window within (partition, time bucket of
    ``day_unit``), which spreads a hot partition over its buckets, plus the total of all later
    buckets, taken from a small table with one row per (partition, bucket); that table is
    bounded by the calendar, not by the row count. Undated rows need no window, so a hash of the row spreads
    them. Rows and totals meet on one non-NULL struct (struct equality treats NULL fields as equal), the
    window's own key, so the join back needs no new exchange of the large side.
    """
    undated = F.col(order).isNull()
    spread = F.when(undated, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(UNDATED_PARTS)))
    rows = df.withColumn("_amount", value).withColumn(
        "_k", F.struct(F.col(partition).alias("p"), F.date_trunc(day_unit, F.col(order)).alias("d"), spread.alias("s"))
    )
    newest_first = Window.partitionBy("_k").orderBy(F.col(order).desc_nulls_last())
    rows = rows.withColumn("_within", F.when(~undated, F.sum("_amount").over(newest_first)))

    totals = rows.groupBy(F.col("_k.p").alias("p"), F.col("_k.d").alias("d")).agg(F.sum("_amount").alias("_total"))
    by_bucket = Window.partitionBy("p").orderBy(F.col("d").desc_nulls_last())
    later = F.when(
        F.col("d").isNull(), F.sum("_total").over(Window.partitionBy("p"))
    ).otherwise(F.sum("_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    parts = F.when(F.col("d").isNull(), F.sequence(F.lit(0).cast("long"), F.lit(UNDATED_PARTS - 1).cast("long")))
    buckets = totals.select("p", "d", later.alias("_later")).select(
        "p", "d", "_later", F.explode(F.coalesce(parts, F.array(F.lit(None).cast("long")))).alias("s")
    )
    joined = rows.join(buckets.select(F.struct("p", "d", "s").alias("_k"), "_later"), "_k", "inner")
    total = F.coalesce(F.col("_within") + F.col("_later"), F.col("_within"), F.col("_later"))
    return joined.withColumn(out, total).drop("_amount", "_k", "_within", "_later")
