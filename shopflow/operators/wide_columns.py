"""Wide-column order stores held as cells (row key, family, qualifier, value, version), and the
column mapping between cells and flat rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")


@dataclass(frozen=True)
class ColumnMapping:
    """Maps a flat table to cells: one row-key column and (column, family, qualifier) triples."""

    row_key: str
    columns: tuple[tuple[str, str, str], ...]

    @classmethod
    def build(cls, row_key: str, columns: Sequence[str], family: str, qualifiers: Sequence[str]) -> "ColumnMapping":
        if len(columns) != len(qualifiers):
            raise ValueError("columns and qualifiers must have the same length")
        return cls(row_key, tuple((c, family, q) for c, q in zip(columns, qualifiers)))

    @property
    def families(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(f for _, f, _ in self.columns))

    def catalog_json(self, table: str, namespace: str = "default") -> str:
        """The mapping as a JSON table catalog for an HBase-style connector."""
        cols = {self.row_key: {"cf": "rowkey", "col": "key", "type": "string"}}
        for name, family, qualifier in self.columns:
            cols[name] = {"cf": family, "col": qualifier, "type": "string"}
        return json.dumps(
            {"table": {"namespace": namespace, "name": table}, "rowkey": "key", "columns": cols}
        )


# Order headers in the order store: row key is the order id, family ``orders``.
ORDER_MAPPING = ColumnMapping.build(
    "order_id",
    ["customer_id", "campaign_id", "order_date", "city", "state"],
    "orders",
    ["customerid", "campaignid", "orderdate", "city", "state"],
)


def cells_to_rows(cells: DataFrame, mapping: ColumnMapping = ORDER_MAPPING) -> DataFrame:
    """One flat row per row key holding a cell of a mapped family; each column is the value of
    its cell's newest version, NULL when the row lacks that cell.

    A single aggregation by row key: per column, ``max_by(value, version)`` restricted to that
    column's cells, so the pivot needs one shuffle with map-side partial aggregation.
    """
    mapped = cells.where(F.col("family").isin(list(mapping.families)))
    aggs: list[Column] = []
    for name, family, qualifier in mapping.columns:
        own = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max_by(F.when(own, F.col("value")), F.when(own, F.col("version"))).alias(name))
    return mapped.groupBy(F.col("row_key").alias(mapping.row_key)).agg(*aggs)


def rows_to_cells(
    rows: DataFrame,
    mapping: ColumnMapping,
    key_column: str,
    value_columns: Sequence[Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot flat rows into (row_key, family, qualifier, value) cells; NULL values give no cell.

    ``value_columns`` are text expressions, one per mapped column, in mapping order. Columns named
    in ``keep`` are carried onto every cell of their row.
    """
    entries = [
        F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value"))
        for (_, family, qualifier), value in zip(mapping.columns, value_columns)
    ]
    exploded = rows.select(
        F.col(key_column).cast("string").alias("row_key"), *keep, F.explode(F.array(*entries)).alias("c")
    )
    return exploded.select("row_key", *keep, "c.family", "c.qualifier", "c.value").where(F.col("value").isNotNull())
