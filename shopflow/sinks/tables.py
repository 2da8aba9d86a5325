"""Catalog tables replaced in one metadata step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quoted_name(name: str) -> str:
    """A catalog name (``table`` or ``database.table``) with each part back-quoted for SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quoted_path(path: str) -> str:
    """A path as a SQL string literal."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``root`` and point catalog table ``name`` at it.

    Readers see either the old or the new version, never a half-written table: the data is
    complete on storage before the table's location changes. ``df`` may read from ``name``
    itself. Old version folders stay for readers still using them. ``root`` defaults to
    ``shopflow.session.tables_root``. Returns the new folder.
    """
    if root is None:
        from shopflow.session import tables_root

        root = tables_root(spark)
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(path)
    exists = spark.catalog.tableExists(quoted_name(name))
    columns = lambda table: [(f.name, f.dataType.simpleString()) for f in table.schema]
    if exists and columns(spark.table(quoted_name(name))) != columns(df):
        # Other columns need a new catalog entry; the files of the old one stay.
        spark.sql(f"DROP TABLE {quoted_name(name)}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {quoted_name(name)} SET LOCATION {quoted_path(path)}")
        spark.catalog.refreshTable(quoted_name(name))
    else:
        spark.sql(f"CREATE TABLE {quoted_name(name)} USING parquet LOCATION {quoted_path(path)}")
    return path


def create_table_if_missing(
    spark: SparkSession, name: str, ddl_columns: str, bucket_column: str | None = None, buckets: int | None = None,
    root: str | None = None,
) -> None:
    """Create Parquet catalog table ``name`` at a fresh folder under ``root`` unless it exists,
    optionally hash-bucketed into ``buckets`` on ``bucket_column``."""
    if spark.catalog.tableExists(quoted_name(name)):
        return
    if root is None:
        from shopflow.session import tables_root

        root = tables_root(spark)
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    clustered = (
        f" CLUSTERED BY ({quoted_name(bucket_column)}) INTO {int(buckets)} BUCKETS" if bucket_column and buckets else ""
    )
    spark.sql(f"CREATE TABLE {quoted_name(name)} ({ddl_columns}) USING parquet{clustered} LOCATION {quoted_path(path)}")
