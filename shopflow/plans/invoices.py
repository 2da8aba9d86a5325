"""Invoice jobs over the stacked daily invoice files (all columns text, as read with a header)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import add_months_keep_month_end, epoch_seconds_utc, parse_invoice_timestamp
from shopflow.functions.numbers import parse_int_truncated, parsed_product
from shopflow.functions.retail import flat_discount, tiered_discount
from shopflow.sources.files import read_csv_text, with_source_file
from shopflow.sources.tables import read_table

# The eight columns of a daily invoice file, in file order; the first has no header name.
INVOICE_FILE_COLUMNS = ("_c0", "invoiceno", "stockcode", "description", "quantity", "unitprice", "invoicedate", "country")
INVOICE_COLUMNS = ("source_file", *INVOICE_FILE_COLUMNS)

# Countries kept by the enrichment job.
ENRICHMENT_COUNTRIES = ("Italy", "France")


def invoice_amount(quantity: Column | str = "quantity", unitprice: Column | str = "unitprice") -> Column:
    """quantity x unitprice, each strictly parsed from text, rounded half up to cents."""
    return parsed_product(quantity, unitprice)


def read_invoice_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read daily invoice CSV files (a folder, or a list of files) as one text table with the
    name of each row's file in ``source_file``."""
    raw = read_csv_text(spark, paths)
    renamed = raw.toDF(*INVOICE_FILE_COLUMNS) if len(raw.columns) == len(INVOICE_FILE_COLUMNS) else raw
    return with_source_file(renamed).select(*INVOICE_COLUMNS)


def discounts(invoices: DataFrame) -> DataFrame:
    """Add coef, invoice_customer, total_amount, the two discounts and net income to every line."""
    amount = invoice_amount().try_cast("decimal(18,2)")
    return (
        invoices.withColumn("coef", F.lit(50))
        .withColumn("invoice_customer", F.concat_ws("_", "invoiceno", "_c0"))
        .withColumn("total_amount", amount)
        .withColumn("reduction", flat_discount(F.col("total_amount")))
        .withColumn("reduction_juin", tiered_discount(F.col("total_amount")))
        .withColumn("net_income", (F.col("total_amount") - F.col("reduction")).cast("decimal(18,2)"))
    )


def invoice_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with amount, flat and tiered discount, net income and constant columns."""
    inv = read_table(spark, tables_dir, "invoices")
    return discounts(inv).select(
        "source_file",
        "invoiceno",
        "_c0",
        "quantity",
        "unitprice",
        "country",
        "coef",
        "invoice_customer",
        "total_amount",
        "reduction",
        "reduction_juin",
        "net_income",
    )


def enrich(invoices: DataFrame, as_of: dt.datetime | str | None = None, countries=ENRICHMENT_COUNTRIES) -> DataFrame:
    """Enrich invoice lines, then keep undiscounted (tier 0) lines of the given countries."""
    created = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    out = (
        discounts(invoices)
        .withColumn("stockcode_num", parse_int_truncated("stockcode"))
        .withColumn("created_date", created)
        .where((F.col("reduction_juin") == 0) & F.col("country").isin(list(countries)))
    )
    return out.select(
        "source_file",
        "_c0",
        "invoiceno",
        "stockcode",
        "stockcode_num",
        "description",
        "quantity",
        "unitprice",
        "invoicedate",
        "country",
        "coef",
        "invoice_customer",
        "total_amount",
        "created_date",
        "reduction",
        "reduction_juin",
        "net_income",
    )


def invoice_enrichment(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = "2012-01-01 00:00:00") -> DataFrame:
    """Enriched invoice lines sold to Italy or France without a tiered discount (stacked table)."""
    return enrich(read_table(spark, tables_dir, "invoices"), as_of)


def invoice_enrichment_from_files(
    spark: SparkSession, files: str | Iterable[str], as_of: dt.datetime | str = "2012-01-01 00:00:00"
) -> DataFrame:
    """Enriched invoice lines read from daily CSV files (a folder or a list of files), all text."""
    return enrich(read_invoice_files(spark, files), as_of)


def calendar(invoices: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add calendar columns derived from the invoice date; all NULL when the date does not parse."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    d = F.col("invoice_date")
    return (
        invoices.withColumn("invoice_timestamp", parse_invoice_timestamp("invoicedate"))
        .withColumn("invoice_date", F.to_date("invoice_timestamp"))
        .withColumn("add_month", add_months_keep_month_end(d, 2))
        .withColumn("add_date", F.date_add(d, 30))
        .withColumn("sub_date", F.date_sub(d, 20))
        .withColumn("diff_date", F.datediff(today, d))
        .withColumn("quarter", F.quarter(d))
        .withColumn("date_id", epoch_seconds_utc(d))
        .withColumn("date_format", F.date_format(d, "dd-MM-yyyy"))
    )


def invoice_calendar(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2012-01-01") -> DataFrame:
    """Stacked invoice lines with calendar columns of their invoice date."""
    return calendar(read_table(spark, tables_dir, "invoices"), as_of)


def invoice_calendar_from_files(spark: SparkSession, files: str | Iterable[str], as_of: dt.date | str = "2012-01-01") -> DataFrame:
    """Daily invoice CSV files (a folder or a list of files) stacked under one text schema, with
    calendar columns of their invoice date."""
    return calendar(read_invoice_files(spark, files), as_of)


def with_invoice_date(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("invoice_date", F.to_date(parse_invoice_timestamp("invoicedate")))


def invoice_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice date: lines, distinct invoices and total amount.

    Two plain aggregations (per date and invoice, then per date) instead of a distinct aggregate,
    which Spark would evaluate by duplicating every row.
    """
    inv = with_invoice_date(read_table(spark, tables_dir, "invoices"))
    per_invoice = inv.groupBy("invoice_date", "invoiceno").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(invoice_amount()).alias("_amount")
    )
    return per_invoice.groupBy("invoice_date").agg(
        F.sum("_lines").alias("lines"),
        F.count("invoiceno").alias("invoices"),
        F.sum("_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def invoice_country_quarter_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net income after the flat discount per country, year and quarter of invoice date."""
    inv = with_invoice_date(read_table(spark, tables_dir, "invoices"))
    amount = invoice_amount()
    net = amount - flat_discount(amount)
    return inv.groupBy(
        "country",
        F.year("invoice_date").alias("year"),
        F.quarter("invoice_date").alias("quarter"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(net).cast("decimal(38,2)").alias("net_income"))


def late_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines found in a daily file dated after their invoice date."""
    inv = with_invoice_date(read_table(spark, tables_dir, "invoices"))
    file_date = F.when(
        F.col("source_file").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv\z"),
        F.try_to_date(F.substring("source_file", 1, 10), "yyyy-MM-dd"),
    )
    return (
        inv.withColumn("file_date", file_date)
        .where(F.col("invoice_date") < F.col("file_date"))
        .select(
            "source_file",
            "invoiceno",
            "stockcode",
            "invoice_date",
            "file_date",
            F.datediff("file_date", "invoice_date").alias("days_late"),
        )
    )


def invoice_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of repeated invoice lines (equal in all but the file), with the first
    file holding it and the number of copies. NULLs group together, text compares exactly."""
    inv = read_table(spark, tables_dir, "invoices")
    return inv.groupBy(*INVOICE_FILE_COLUMNS).agg(
        F.min("source_file").alias("first_file"),
        F.count(F.lit(1)).alias("copies"),
    )


def invoice_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per daily file plus one total row with a NULL file name."""
    inv = read_table(spark, tables_dir, "invoices").select("source_file")
    files = inv.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    # The total comes from the counts, by a rollup over one row per file; source_file is never NULL,
    # so the rollup's NULL marks the total.
    return files.rollup("source_file").agg(F.sum("rows").alias("rows"))


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above.
_NUM = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}) AS DECIMAL(18,6)) END"
_AMOUNT = f"ROUND(({_NUM.format(c='quantity')}) * ({_NUM.format(c='unitprice')}), 2)"
INVOICE_TIMESTAMP_SQL = (
    "COALESCE(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S'), try_strptime(invoicedate, '%m/%d/%Y %H:%M'))"
)

INVOICE_DISCOUNTS_SQL = f"""
SELECT source_file, invoiceno, _c0, quantity, unitprice, country, 50 AS coef,
       concat_ws('_', invoiceno, _c0) AS invoice_customer,
       CAST(a AS DECIMAL(18,2)) AS total_amount,
       CASE WHEN a > 15 THEN 3 ELSE 0 END AS reduction,
       CASE WHEN a < 15 THEN 0 WHEN a BETWEEN 15 AND 20 THEN 3 WHEN a > 20 THEN 5 END AS reduction_juin,
       CAST(a - CASE WHEN a > 15 THEN 3 ELSE 0 END AS DECIMAL(18,2)) AS net_income
FROM (SELECT *, {_AMOUNT} AS a FROM invoices) t
"""

INVOICE_DAILY_TOTALS_SQL = f"""
SELECT CAST({INVOICE_TIMESTAMP_SQL} AS DATE) AS invoice_date, COUNT(*) AS lines, COUNT(DISTINCT invoiceno) AS invoices,
       CAST(SUM({_AMOUNT}) AS DECIMAL(38,2)) AS total_amount
FROM invoices GROUP BY 1
"""

INVOICE_COUNTRY_QUARTER_INCOME_SQL = f"""
SELECT country, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, COUNT(*) AS lines,
       CAST(SUM(a - CASE WHEN a > 15 THEN 3 ELSE 0 END) AS DECIMAL(38,2)) AS net_income
FROM (SELECT country, CAST({INVOICE_TIMESTAMP_SQL} AS DATE) AS d, {_AMOUNT} AS a FROM invoices) t
GROUP BY 1, 2, 3
"""

LATE_INVOICE_LINES_SQL = f"""
SELECT source_file, invoiceno, stockcode, invoice_date, file_date,
       CAST(date_diff('day', invoice_date, file_date) AS INTEGER) AS days_late
FROM (SELECT source_file, invoiceno, stockcode, CAST({INVOICE_TIMESTAMP_SQL} AS DATE) AS invoice_date,
             CASE WHEN regexp_full_match(source_file, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv')
                  THEN CAST(try_strptime(substr(source_file, 1, 10), '%Y-%m-%d') AS DATE) END AS file_date
      FROM invoices) t
WHERE invoice_date < file_date
"""

INVOICE_LINE_DEDUP_SQL = """
SELECT _c0, invoiceno, stockcode, description, quantity, unitprice, invoicedate, country,
       MIN(source_file) AS first_file, COUNT(*) AS copies
FROM invoices GROUP BY ALL
"""

INVOICE_FILE_ROW_COUNTS_SQL = """
SELECT source_file, COUNT(*) AS rows FROM invoices GROUP BY source_file
UNION ALL SELECT NULL, COUNT(*) FROM invoices
"""

INVOICE_ENRICHMENT_SQL = f"""
SELECT source_file, _c0, invoiceno, stockcode,
       CAST(TRUNC({_NUM.format(c='stockcode')}) AS INTEGER) AS stockcode_num,
       description, quantity, unitprice, invoicedate, country, 50 AS coef,
       concat_ws('_', invoiceno, _c0) AS invoice_customer, CAST(a AS DECIMAL(18,2)) AS total_amount,
       TIMESTAMP '2012-01-01 00:00:00' AS created_date,
       CASE WHEN a > 15 THEN 3 ELSE 0 END AS reduction,
       CASE WHEN a < 15 THEN 0 WHEN a BETWEEN 15 AND 20 THEN 3 WHEN a > 20 THEN 5 END AS reduction_juin,
       CAST(a - CASE WHEN a > 15 THEN 3 ELSE 0 END AS DECIMAL(18,2)) AS net_income
FROM (SELECT *, {_AMOUNT} AS a FROM invoices) t
WHERE a < 15 AND country IN ('Italy', 'France')
"""

INVOICE_CALENDAR_SQL = f"""
SELECT source_file, _c0, invoiceno, stockcode, description, quantity, unitprice, invoicedate, country,
       ts AS invoice_timestamp, d AS invoice_date,
       CAST(CASE WHEN d = last_day(d) THEN last_day(d + INTERVAL 2 MONTH) ELSE d + INTERVAL 2 MONTH END AS DATE) AS add_month,
       CAST(d + INTERVAL 30 DAY AS DATE) AS add_date,
       CAST(d - INTERVAL 20 DAY AS DATE) AS sub_date,
       CAST(date_diff('day', d, DATE '2012-01-01') AS INTEGER) AS diff_date,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) AS date_id,
       strftime(d, '%d-%m-%Y') AS date_format
FROM (SELECT *, {INVOICE_TIMESTAMP_SQL} AS ts, CAST({INVOICE_TIMESTAMP_SQL} AS DATE) AS d FROM invoices) t
"""


def invoice_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer number and country: invoices, cancelled invoices, lines and net income after
    the flat discount, to rank the shop's customers. Lines are first combined per invoice, so
    the final grouping counts invoices without a distinct aggregate."""
    inv = read_table(spark, tables_dir, "invoices")
    amount = invoice_amount()
    per_invoice = inv.groupBy(F.col("_c0").alias("customer"), "country", "invoiceno").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(amount - flat_discount(amount)).alias("_net")
    )
    return per_invoice.groupBy("customer", "country").agg(
        F.count("invoiceno").alias("invoices"),
        F.count(F.when(F.col("invoiceno").startswith("C"), F.lit(1))).alias("cancellations"),
        F.sum("_lines").alias("lines"),
        F.sum("_net").cast("decimal(38,2)").alias("net_income"),
    )


INVOICE_CUSTOMER_SPEND_SQL = f"""
SELECT _c0 AS customer, country, COUNT(DISTINCT invoiceno) AS invoices,
       COUNT(DISTINCT invoiceno) FILTER (WHERE starts_with(invoiceno, 'C')) AS cancellations,
       COUNT(*) AS lines, CAST(SUM(a - CASE WHEN a > 15 THEN 3 ELSE 0 END) AS DECIMAL(38,2)) AS net_income
FROM (SELECT *, {_AMOUNT} AS a FROM invoices) t GROUP BY 1, 2
"""


def invoice_country_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net income after the flat discount per country and calendar month of invoice date, with
    the previous recorded month's net income and the change from it.

    Lines are totalled per (country, month) first; the month-to-month window then runs over at
    most one row per month and country, however many lines a country has.
    """
    inv = with_invoice_date(read_table(spark, tables_dir, "invoices")).where(F.col("invoice_date").isNotNull())
    amount = invoice_amount()
    monthly = inv.groupBy("country", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount - flat_discount(amount)).cast("decimal(38,2)").alias("net_income")
    )
    by_month = Window.partitionBy("country").orderBy("month")
    previous = F.lag("net_income").over(by_month)
    return monthly.select(
        "country",
        "month",
        "lines",
        "net_income",
        previous.alias("previous_net_income"),
        (F.col("net_income") - previous).cast("decimal(38,2)").alias("change"),
    )


INVOICE_COUNTRY_MONTHLY_TREND_SQL = f"""
SELECT country, month, lines, net_income,
       lag(net_income) OVER (PARTITION BY country ORDER BY month) AS previous_net_income,
       CAST(net_income - lag(net_income) OVER (PARTITION BY country ORDER BY month) AS DECIMAL(38,2)) AS change
FROM (SELECT country, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS lines,
             CAST(SUM(a - CASE WHEN a > 15 THEN 3 ELSE 0 END) AS DECIMAL(38,2)) AS net_income
      FROM (SELECT country, CAST({INVOICE_TIMESTAMP_SQL} AS DATE) AS d, {_AMOUNT} AS a FROM invoices) t
      WHERE d IS NOT NULL GROUP BY 1, 2) m
"""
