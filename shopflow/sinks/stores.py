"""Writers for wide-column stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_mapped_store(
    rows: DataFrame,
    catalog_json: str,
    new_table_regions: int = 3,
    options: Mapping[str, str] | None = None,
    sink_format: str = "org.apache.hadoop.hbase.spark",
) -> None:
    """Put flat rows into an HBase-style table through a JSON column mapping (see
    ``ColumnMapping.catalog_json``): one put per row key, newer cells replacing older ones.

    A table that does not exist yet is created with ``new_table_regions`` regions. Each mapped
    column must be a column of ``rows``.
    """
    import json

    mapped = json.loads(catalog_json)["columns"]
    missing = [name for name in mapped if name not in rows.columns]
    if missing:
        raise ValueError(f"mapped columns missing from the rows: {missing}")
    writer = (
        rows.write.format(sink_format)
        .mode("append")
        .option("catalog", catalog_json)
        .option("newTable", str(new_table_regions))
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
