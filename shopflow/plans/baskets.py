"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.pairs import BLOCK, pair_counts
from shopflow.sources.tables import read_table


def product_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each two products that share an order: the orders with both, with either, and their lift.

    The lift compares the orders with both to what chance would give: above 1, the products are bought together
    more often. A product counts once an order; lines without an order or a product are left out. ``block`` is the
    number of products of one order from which several tasks share its pairs.
    """
    held = lines.where("orderid IS NOT NULL AND productid IS NOT NULL").select("orderid", "productid").distinct()
    alone = held.groupBy("productid").agg(F.count("*").alias("n"))
    orders = held.select(F.count_distinct("orderid").alias("all_orders"))
    pairs = pair_counts(held, "orderid", "productid", block).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("groups").alias("orders")
    )
    counted = pairs.join(alone.select(F.col("productid").alias("product_a"), F.col("n").alias("orders_a")), "product_a").join(
        alone.select(F.col("productid").alias("product_b"), F.col("n").alias("orders_b")), "product_b"
    )
    lift = F.col("orders").cast("double") * orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def product_pairs_in_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance, to place offers."""
    return product_pairs(read_table(spark, tables_dir, "order_lines"))


PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH held AS (SELECT DISTINCT orderid, productid FROM order_lines WHERE orderid IS NOT NULL AND productid IS NOT NULL),
alone AS (SELECT productid, COUNT(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.productid AS product_a, b.productid AS product_b, COUNT(*) AS orders
          FROM held a JOIN held b ON a.orderid = b.orderid AND a.productid < b.productid GROUP BY 1, 2)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT COUNT(DISTINCT orderid) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.productid = product_a JOIN alone b ON b.productid = product_b
"""
