"""Readers for wide-column databases and stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_keyspace_table(
    spark: SparkSession,
    keyspace: str,
    table: str,
    options: Mapping[str, str] | None = None,
    source_format: str | None = "org.apache.spark.sql.cassandra",
) -> DataFrame:
    """Read ``table`` of ``keyspace`` from a wide-column database.

    ``options`` carries connection settings (``spark.cassandra.connection.host``, credentials).
    With ``source_format=None`` the keyspace is a database of the session catalog.
    """
    if source_format is None:
        return spark.table(f"{keyspace}.{table}")
    reader = spark.read.format(source_format).option("keyspace", keyspace).option("table", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_mapped_store(
    spark: SparkSession, catalog_json: str, options: Mapping[str, str] | None = None,
    source_format: str = "org.apache.hadoop.hbase.spark",
) -> DataFrame:
    """Read an HBase-style table through a JSON column mapping (see ``ColumnMapping.catalog_json``)."""
    reader = spark.read.format(source_format).option("catalog", catalog_json)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
