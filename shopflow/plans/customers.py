"""What customers do over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the number of months after it in which they ordered again.

    Every customer counts once a month, however many orders there are; rows without a customer or date are left out.
    Orders are reduced to one row for each customer and month before anything else, so that a guest account with a
    large share of all orders is as small as any other.
    """
    month = F.col("orderdate").cast("timestamp_ntz")
    active = orders.where("customerid IS NOT NULL AND orderdate IS NOT NULL").select(
        "customerid", (F.year(month) * 12 + F.month(month) - 1).alias("month")
    ).distinct()
    first = F.min("month").over(Window.partitionBy("customerid"))
    counted = active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_number")).agg(
        F.count("*").alias("customers")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return counted.select(
        start.alias("cohort_month"), "month_number", "customers", size.alias("cohort_size"), (F.col("customers") / size).alias("share")
    )


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month's newcomers order again in each later month."""
    return retention_cohorts(read_table(spark, tables_dir, "shop_orders"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT customerid, date_trunc('month', timezone('UTC', orderdate))::DATE AS month
                FROM shop_orders WHERE customerid IS NOT NULL AND orderdate IS NOT NULL),
first AS (SELECT customerid, MIN(month) AS cohort_month FROM active GROUP BY 1),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, COUNT(*) AS customers,
       cohort_size, COUNT(*) / cohort_size AS share
FROM active JOIN first USING (customerid) JOIN size USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
