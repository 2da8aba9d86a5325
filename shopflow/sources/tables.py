"""Input tables kept as one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the shop, by table name.
RAW_TABLES = (
    "shop_orders",
    "order_lines",
    "products",
    "invoices",
    "addresses",
    "order_messages",
    "order_cells",
    "text_lines",
    "phone_numbers",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (Parquet, so filters and column pruning reach the scan)."""
    return spark.read.parquet(table_path(folder, name))
