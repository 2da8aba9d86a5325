"""Export jobs: ORC files, search-index documents and export-folder listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import work_dir
from shopflow.sinks.files import write_orc
from shopflow.sinks.search import write_documents
from shopflow.sources.files import list_data_files
from shopflow.sources.tables import read_table


def orders_orc_export(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    bloom_filter_columns: Sequence[str] = ("orderid", "customerid"),
    dictionary_key_threshold: float = 1.0,
    direct_encoding_columns: Sequence[str] = ("zipcode",),
) -> DataFrame:
    """Write order headers as ORC with the given bloom-filter, dictionary and direct-encoding
    options, and return the files read back."""
    target = target or work_dir(spark, "orders_orc")
    orders = read_table(spark, tables_dir, "shop_orders")
    write_orc(
        orders,
        target,
        bloom_filter_columns=bloom_filter_columns,
        dictionary_key_threshold=dictionary_key_threshold,
        direct_encoding_columns=direct_encoding_columns,
    )
    return spark.read.orc(target)


def search_documents(orders: DataFrame, id_column: str | None = None) -> DataFrame:
    """The documents to index: one per order-header row, columns unchanged. With ``id_column`` the
    column must exist, as its value becomes the document id."""
    if id_column is not None and id_column not in orders.columns:
        raise ValueError(f"{id_column!r} is not a column")
    return orders


def orders_search_index_load(spark: SparkSession, tables_dir: str, id_column: str | None = None) -> DataFrame:
    """The order-header documents sent to the search index in one load (see
    ``shopflow.sinks.search.write_documents`` for the transport)."""
    return search_documents(read_table(spark, tables_dir, "shop_orders"), id_column)


def load_search_index(
    spark: SparkSession,
    tables_dir: str,
    index: str,
    options: Mapping[str, str] | None = None,
    id_column: str | None = None,
    sink_format: str = "org.elasticsearch.spark.sql",
) -> None:
    """Append every order header to the search index ``index`` as a document; ``options`` carries the
    connection settings."""
    write_documents(orders_search_index_load(spark, tables_dir, id_column), index, options, id_column, sink_format)


def export_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files below an export folder with their sizes (hidden, marker and empty files left out)."""
    return list_data_files(spark, folder)


# Expected-result SQL (DuckDB dialect): both jobs hand on the order headers unchanged.
ORDERS_ORC_EXPORT_SQL = "SELECT * FROM shop_orders"
ORDERS_SEARCH_INDEX_LOAD_SQL = "SELECT * FROM shop_orders"
