"""What customers send back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import parse_invoice_timestamp
from shopflow.operators.asof import latest_before
from shopflow.plans.invoices import INVOICE_TIMESTAMP_SQL
from shopflow.sources.tables import read_table


def match_cancellations(invoices: DataFrame) -> DataFrame:
    """Each distinct cancelled line with the purchase that it most likely reverses.

    That is the latest purchase of the same customer and stock code before the cancellation; of several at that
    time, the one with the greatest invoice number. Lines whose invoice number starts with ``C`` are cancelled, all
    others are purchases. The purchase is NULL if there is none, or if the customer, code or date is missing.
    """
    lines = invoices.select(
        "invoiceno", F.col("_c0").alias("customer"), F.trim("stockcode").alias("stockcode"), parse_invoice_timestamp("invoicedate").alias("at"),
        F.coalesce(F.startswith("invoiceno", F.lit("C")), F.lit(False)).alias("cancelled"),
    )
    traceable = F.coalesce(F.col("customer") != "", F.lit(False)) & F.col("stockcode").isNotNull() & F.col("at").isNotNull()
    cancelled = lines.where("cancelled").drop("cancelled").distinct()
    # Few articles are sent back, so purchases that no later cancellation can reverse are left out first. Then there is one
    # row for each second in which a customer bought an article, however many lines there were. Grouping by structs makes
    # Spark deal rows anew before and after the join; else it couldn't split the join of an article with very many lines.
    returned = lines.where(F.col("cancelled") & traceable).groupBy(F.struct("customer", "stockcode").alias("article")).agg(
        F.max("at").alias("last_return")
    )
    bought = lines.where(~F.col("cancelled") & traceable).join(returned.select("article.*", "last_return"), ["customer", "stockcode"])
    bought = bought.where("at < last_return").groupBy(F.struct("customer", "stockcode", "at").alias("moment")).agg(
        F.max("invoiceno").alias("invoiceno")
    )
    events = bought.select("moment.*", F.struct("moment.at", "invoiceno").alias("purchase")).unionByName(
        cancelled.where(traceable), allowMissingColumns=True
    )
    matched = latest_before(events, ["customer", "stockcode"], "at", ["purchase"], wanted=F.col("purchase").isNull())
    out = matched.drop("purchase").unionByName(cancelled.where(~traceable), allowMissingColumns=True)
    return out.select(
        "invoiceno", "customer", "stockcode", F.col("at").alias("cancelled_at"),
        F.col("before_purchase.invoiceno").alias("purchase_invoiceno"), F.col("before_purchase.at").alias("purchased_at"),
    )


def invoice_cancellation_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled invoice lines and their purchases, to see what customers send back and how soon."""
    return match_cancellations(read_table(spark, tables_dir, "invoices"))


INVOICE_CANCELLATION_MATCH_SQL = f"""
WITH lines AS (SELECT invoiceno, _c0 AS customer, trim(stockcode, ' ') AS stockcode, {INVOICE_TIMESTAMP_SQL} AS moment FROM invoices),
cancelled AS (SELECT DISTINCT * FROM lines WHERE starts_with(invoiceno, 'C')),
bought AS (SELECT customer, stockcode, moment, MAX(invoiceno) AS invoiceno FROM lines
           WHERE NOT coalesce(starts_with(invoiceno, 'C'), false) AND customer <> '' GROUP BY 1, 2, 3)
SELECT c.invoiceno, c.customer, c.stockcode, c.moment AS cancelled_at, b.invoiceno AS purchase_invoiceno, b.moment AS purchased_at
FROM cancelled c LEFT JOIN bought b ON b.customer = c.customer AND b.stockcode = c.stockcode AND b.moment < c.moment
QUALIFY row_number() OVER (PARTITION BY c.invoiceno, c.customer, c.stockcode, c.moment ORDER BY b.moment DESC NULLS LAST) = 1
"""
