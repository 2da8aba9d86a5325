"""Data-quality jobs: product id audit and phone-number checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.retail import has_five_digit_run, is_five_digits
from shopflow.functions.text import leading_chars, register_valid_phone, valid_phone
from shopflow.sources.tables import read_table


def product_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product group labels and two checks of the product id's decimal text: exactly five digits,
    and containing a run of five digits."""
    products = read_table(spark, tables_dir, "products")
    return products.select(
        "productid",
        "productgroupcode",
        "productgroupname",
        leading_chars("productgroupname", 2).alias("product_gp"),
        F.length("productgroupname").alias("product_ln"),
        F.concat_ws("|", "productgroupcode", "productgroupname").alias("product_code_name"),
        F.lower("productgroupcode").alias("code_minis"),
        is_five_digits("productid").alias("is_five_digits"),
        has_five_digit_run("productid").alias("has_five_digit_run"),
    )


def phone_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact number flagged when it is ``0`` and nine digits once outer control characters
    and spaces are removed. The check is also registered as SQL function ``valid_phone``."""
    register_valid_phone(spark)
    phones = read_table(spark, tables_dir, "phone_numbers")
    return phones.select("contact_id", "customerid", "phone_number", valid_phone("phone_number").alias("test_phone"))


def customer_valid_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: numbers on file, numbers passing the phone check, and whether any passes."""
    phones = read_table(spark, tables_dir, "phone_numbers")
    return (
        phones.groupBy("customerid")
        .agg(
            F.count(F.lit(1)).alias("numbers"),
            F.count(F.when(valid_phone("phone_number"), F.lit(1))).alias("valid_numbers"),
        )
        .withColumn("any_valid", F.col("valid_numbers") > 0)
    )


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above.
_VALID_PHONE_SQL = (
    "COALESCE(regexp_full_match(regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
    "'0[0-9]{9}'), false)"
)

PRODUCT_AUDIT_SQL = """
SELECT productid, productgroupcode, productgroupname, substr(productgroupname, 1, 2) AS product_gp,
       CAST(length(productgroupname) AS INTEGER) AS product_ln,
       concat_ws('|', productgroupcode, productgroupname) AS product_code_name,
       lower(productgroupcode) AS code_minis,
       regexp_full_match(CAST(productid AS VARCHAR), '[0-9]{5}') AS is_five_digits,
       regexp_matches(CAST(productid AS VARCHAR), '[0-9]{5}') AS has_five_digit_run
FROM products
"""

PHONE_VALIDATION_SQL = f"SELECT contact_id, customerid, phone_number, {_VALID_PHONE_SQL} AS test_phone FROM phone_numbers"

CUSTOMER_VALID_PHONES_SQL = f"""
SELECT customerid, COUNT(*) AS numbers, COUNT(*) FILTER (WHERE {_VALID_PHONE_SQL}) AS valid_numbers,
       COUNT(*) FILTER (WHERE {_VALID_PHONE_SQL}) > 0 AS any_valid
FROM phone_numbers GROUP BY customerid
"""


def product_stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product group and normalised stock flag (Y, N, or NULL for empty, missing or other
    flags): products, products with a price, and their total list price."""
    products = read_table(spark, tables_dir, "products")
    flag = F.upper(F.trim("instockflag"))
    stock = F.when(flag.isin("Y", "N"), flag)
    return products.groupBy("productgroupname", stock.alias("in_stock")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count("fullprice").alias("priced"),
        F.sum("fullprice").cast("decimal(38,2)").alias("list_value"),
    )


PRODUCT_STOCK_VALUE_SQL = """
SELECT productgroupname, CASE WHEN upper(trim(instockflag)) IN ('Y', 'N') THEN upper(trim(instockflag)) END AS in_stock,
       COUNT(*) AS products, COUNT(fullprice) AS priced, CAST(SUM(fullprice) AS DECIMAL(38,2)) AS list_value
FROM products GROUP BY 1, 2
"""
